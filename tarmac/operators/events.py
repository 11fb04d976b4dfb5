"""Flight events: encode records as JSON messages, decode messages, build live rows.

All of it is stateless column work (``from_json``, ``to_json`` and built-in
expressions), so the same functions serve a batch table of messages and a
streaming DataFrame read from the topic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import (
    delay_category,
    finite_or_null,
    floor_time,
    full_sum,
    iso_date,
    normalize_airline,
    route,
    total,
    utc_text,
    utc_timestamp,
)
from tarmac.functions.labels import UNKNOWN_AIRLINE
from tarmac.functions.numbers import finite_int, parse_decimal

# Fields of one event message, in the order they are written.
EVENT_SCHEMA = (
    "event_time string, flight_date string, airline string, origin string, dest string, "
    "dep_time_blk string, dep_delay double, arr_delay double, cancelled int, "
    "cancellation_code string, distance double"
)
EVENT_FIELDS = [f.strip().split(" ")[0] for f in EVENT_SCHEMA.split(",")]
TEXT_FIELDS = [f.strip().split(" ")[0] for f in EVENT_SCHEMA.split(",") if f.strip().endswith("string")]
# Parsing schema: text fields are read as VARIANT so their JSON type can be
# checked (a number where text is expected is a misfit); numbers stay typed.
_FIELD_TYPES = ", ".join(f"{name}: variant" if name in TEXT_FIELDS else f.strip().replace(" ", ": ")
                         for f, name in zip(EVENT_SCHEMA.split(","), EVENT_FIELDS))
MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]

LIVE_COLUMNS = ["event_time", "flight_date", "airline", "origin", "dest", "route", "dep_time_blk",
                "dep_delay", "arr_delay", "cancelled", "cancellation_code", "distance", "delay_category"]

# Length of the ingest interval that stands in for one micro-batch.
BATCH_SECONDS = 5

COUNTER_COLUMNS = ["flights", "delayed_flights", "flights_with_arr_delay", "cancelled_flights", "total_dep_delay"]


def parsed_object(value: Column) -> Column:
    """The fields of a message as a struct; null when its bytes are not one JSON object."""
    # Inside brackets, whatever follows the first object makes the array longer
    # or malformed, where a plain object would be read as far as it goes.
    text = F.concat(F.lit("["), value.cast("string"), F.lit("]"))
    values = F.from_json(text, f"array<struct<{_FIELD_TYPES}>>", {"allowSingleQuotes": "false"})
    return F.when(F.size(values) == 1, values[0])


def decode_events(messages: DataFrame, keep: Sequence[str] = MESSAGE_KEY) -> DataFrame:
    """Message bytes -> the eleven typed event fields, with ``keep`` columns copied.

    A field whose JSON type does not fit is null while the others survive; a
    value that is not one JSON object gives nulls in all fields.  NaN and
    infinite numbers become null.
    """
    parsed = parsed_object(F.col("value"))
    # One-element ``inline`` generators make each step run once per message:
    # filters on decoded fields cannot be pushed below a generator, whereas
    # below a plain projection Spark would inline (and re-run) the parse and
    # the type checks once per use of a field.
    raw = messages.select(*keep, F.inline(F.array(parsed)))
    fields = []
    for name in EVENT_FIELDS:
        col = F.col(name)
        if name in TEXT_FIELDS:
            col = F.when(F.schema_of_variant(col) == "STRING", F.variant_get(col, "$", "string"))
        elif name in ("dep_delay", "arr_delay", "distance"):
            col = finite_or_null(col)
        fields.append(col.alias(name))
    return raw.select(*keep, F.inline(F.array(F.struct(*fields))))


def flag_live_flights(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every decoded row as a live row, plus ``_valid``: whether it passes validation.

    ``live_flights`` keeps the valid rows; the micro-batch sink uses the flag
    to audit a batch in the same pass.
    """
    c = F.col
    et = utc_timestamp(c("event_time"))
    fd = iso_date(c("flight_date"))
    cancelled = F.coalesce(c("cancelled"), F.lit(0))
    typed = decoded.select(*keep, et.alias("_et"), fd.alias("_fd"), *[c(f) for f in EVENT_FIELDS])
    return typed.select(
        c("_et").alias("event_time"),
        c("_fd").alias("flight_date"),
        normalize_airline(c("airline")).alias("airline"),
        c("origin"), c("dest"),
        route(c("origin"), c("dest")).alias("route"),
        c("dep_time_blk"), c("dep_delay"), c("arr_delay"),
        cancelled.alias("cancelled"),
        F.coalesce(c("cancellation_code"), F.lit("")).alias("cancellation_code"),
        c("distance"),
        delay_category(cancelled, c("dep_delay")).alias("delay_category"),
        *keep,
        (c("_et").isNotNull() & c("_fd").isNotNull()).alias("_valid"),
    )


def live_flights(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Validated live rows: normalized airline, route and delay category.

    Rows whose event_time is not exact ``yyyy-MM-dd HH:mm:ss`` UTC text or whose
    flight_date is not an ISO date are dropped.  ``keep`` columns are carried
    through after the live columns.
    """
    return flag_live_flights(decoded, keep).where(F.col("_valid")).drop("_valid")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """The messages that give no live row, unchanged, with the first ``reason`` that applies.

    Reasons: 'not an object', 'event_time' (missing or not in the accepted form)
    and 'flight_date' (missing or not an ISO date).
    """
    kept = [*MESSAGE_KEY, "ingest_time", "value"]
    rejected = flag_live_flights(decode_events(messages, keep=kept), keep=kept).where(~F.col("_valid"))
    # Only rejected messages are parsed again, to tell an object without fields from other values.
    reason = F.when(parsed_object(F.col("value")).isNull(), "not an object").when(
        F.col("event_time").isNull(), "event_time").otherwise("flight_date")
    return rejected.select(*kept, reason.alias("reason"))


US_DATE_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
# A time with 'T' for the space or with a fraction of a second.
LOOSE_TIME_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?\z"


def repaired_messages(rejected: DataFrame) -> DataFrame:
    """The rejected messages that carry a flight, under their message key, with a ``value`` that gives a live row.

    A flight_date may be written MM/DD/YYYY.  An event_time may have a 'T' or a fraction of a
    second; any other unusable one becomes the message's ingest_time.
    """
    c = F.col
    decoded = decode_events(rejected, keep=[*MESSAGE_KEY, "ingest_time"])
    flight_date = F.coalesce(
        iso_date(c("flight_date")), F.when(c("flight_date").rlike(US_DATE_TEXT), F.try_to_date("flight_date", "MM/dd/yyyy")))
    event_time = F.coalesce(utc_timestamp(F.regexp_replace("event_time", LOOSE_TIME_TEXT, "$1 $2")), c("ingest_time"))
    repaired = decoded.where(flight_date.isNotNull()).withColumns({
        "event_time": utc_text(event_time), "flight_date": F.date_format(flight_date, "yyyy-MM-dd")})
    return repaired.select(*MESSAGE_KEY, F.to_json(F.struct(*EVENT_FIELDS)).cast("binary").alias("value"))


def event_deliveries(messages: DataFrame) -> DataFrame:
    """The messages that give a live row: ``event``, the same for messages with the same bytes, ingest_time and ``delivery``.

    The latter holds where the message was delivered and its live columns.
    """
    kept = ["ingest_time", *MESSAGE_KEY]
    live = live_flights(decode_events(messages, keep=[*kept, "value"]), keep=[*kept, "value"])
    return live.select(F.sha2("value", 256).alias("event"), "ingest_time", F.struct(*kept, *LIVE_COLUMNS).alias("delivery"))


def single_events(deliveries: DataFrame) -> DataFrame:
    """One row per event: the number of its deliveries, the time of the last and the first one itself.

    ``merged_events`` puts the results for several sets of deliveries together.
    """
    return deliveries.groupBy("event").agg(
        F.count(F.lit(1)).alias("deliveries"), F.max("ingest_time").alias("last_ingest"), F.min("delivery").alias("first"))


def merged_events(parts: DataFrame) -> DataFrame:
    return parts.groupBy("event").agg(
        F.sum("deliveries").alias("deliveries"), F.max("last_ingest").alias("last_ingest"), F.min("first").alias("first"))


def batch_time(ingest_time: Column, seconds: int = BATCH_SECONDS) -> Column:
    """End of the epoch-aligned ``seconds`` interval holding ``ingest_time``."""
    return F.timestamp_seconds(F.unix_seconds(floor_time(ingest_time, seconds)) + seconds)


def counter_aggs() -> list[Column]:
    """Additive per-airline counters of live rows."""
    c = F.col
    return [
        F.count(F.lit(1)).alias("flights"),
        F.count_if(c("arr_delay") > 15).alias("delayed_flights"),
        F.count(c("arr_delay")).alias("flights_with_arr_delay"),
        F.coalesce(F.sum("cancelled"), F.lit(0)).cast("long").alias("cancelled_flights"),
        total(full_sum(c("dep_delay"))).alias("total_dep_delay"),
    ]


def airline_counters(live: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per-airline counters of live rows ('UNKNOWN' excluded), grouped also by ``keys``."""
    named = live.where(F.col("airline") != UNKNOWN_AIRLINE)
    return named.groupBy(*keys, "airline").agg(*counter_aggs())


def messages_with_batch(messages: DataFrame) -> DataFrame:
    """Messages tagged with the batch their ingest time stands in for."""
    return messages.withColumn("batch_time", batch_time(F.col("ingest_time")))


def live_airline_counters(messages: DataFrame) -> DataFrame:
    """Per (batch_time, airline) counters, batches stood in by 5-second ingest intervals."""
    live = live_flights(decode_events(messages_with_batch(messages), keep=["batch_time"]), keep=["batch_time"])
    return airline_counters(live, ["batch_time"])


def batch_audit(messages: DataFrame) -> DataFrame:
    """Per batch: messages received, valid live rows, and airline counter rows.

    One scan: every message is tagged with its batch, validity and named
    airline, reduced per (batch, airline), then per batch.
    """
    c = F.col
    flagged = flag_live_flights(decode_events(messages_with_batch(messages), keep=["batch_time"]),
                                keep=["batch_time"])
    tagged = flagged.select(
        "batch_time", "_valid",
        F.when(c("_valid") & (c("airline") != UNKNOWN_AIRLINE), c("airline")).alias("_named"),
    )
    per_airline = tagged.groupBy("batch_time", "_named").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_valid").alias("_v"))
    return per_airline.groupBy("batch_time").agg(
        F.sum("_n").cast("long").alias("kafka_records"),
        F.sum("_v").cast("long").alias("valid_flights"),
        F.count("_named").alias("airline_stat_rows"),
    )


def encode_events(raw: DataFrame, stamp: Column) -> DataFrame:
    """Raw flight records -> one JSON event message per record.

    ``value`` holds the eleven fields with explicit nulls and never NaN or
    Infinity; the fields are also returned as columns.
    """
    c = F.col

    def text(name: str) -> Column:
        return F.when(c(name) != "", c(name))

    parsed = raw.select(
        "FlightDate", "Reporting_Airline", "Origin", "Dest", "DepTimeBlk", "CancellationCode",
        *[parse_decimal(c(name)).alias(f"_n_{name}") for name in ("DepDelay", "ArrDelay", "Cancelled", "Distance")])
    fields = [
        utc_text(stamp).alias("event_time"),
        text("FlightDate").alias("flight_date"),
        text("Reporting_Airline").alias("airline"),
        text("Origin").alias("origin"),
        text("Dest").alias("dest"),
        text("DepTimeBlk").alias("dep_time_blk"),
        finite_or_null(c("_n_DepDelay")).alias("dep_delay"),
        finite_or_null(c("_n_ArrDelay")).alias("arr_delay"),
        F.coalesce(finite_int(c("_n_Cancelled")), F.lit(0)).alias("cancelled"),
        c("CancellationCode").alias("cancellation_code"),
        finite_or_null(c("_n_Distance")).alias("distance"),
    ]
    events = parsed.select(*fields)
    value = F.to_json(F.struct(*[c(f) for f in EVENT_FIELDS]), {"ignoreNullFields": "false"})
    return events.select(value.alias("value"), *EVENT_FIELDS)


def publish_events(events: DataFrame, folder: str) -> None:
    """Write each message's ``value`` as one line of text files in ``folder``.

    Spark's writer commits the job only when every task wrote all its rows, so
    a failed delivery fails the call.
    """
    events.select("value").write.mode("errorifexists").text(folder)


def publish_events_kafka(events: DataFrame, servers: str, topic: str = "flight-events", retries: int = 10) -> None:
    """Send each message's ``value`` to a Kafka topic, unkeyed, acknowledged by all replicas.

    A message that cannot be delivered after ``retries`` attempts fails its
    task and so the call.  Needs the Spark Kafka connector on the classpath.
    """
    (events.select(F.col("value").cast("binary").alias("value")).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic)
     .option("kafka.acks", "all").option("kafka.retries", retries).save())
