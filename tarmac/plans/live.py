"""Live monitoring jobs over the flight-event topic table ``flight_messages``.

Each function takes ``(spark, data_dir)``; ``as_of`` defaults to the largest
valid event time (or batch time for counter panels).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import alerts as A
from tarmac.operators import events as E
from tarmac.operators import live as L
from tarmac.operators.flights import clean_flights
from tarmac.session import run_dir, settled
from tarmac.sources.tables import read_table, write_version
from tarmac.streaming.sinks import LiveTables

DEFAULT_STAMP = "2025-06-01 00:00:00"


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_messages")


def decode_flight_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.decode_events(messages(spark, data_dir))


def live_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.live_flights(E.decode_events(messages(spark, data_dir), keep=[]))


def live_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_rows(spark, data_dir)


def live_airline_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.live_airline_counters(messages(spark, data_dir))


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.batch_audit(messages(spark, data_dir))


def live_flight_count(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return L.live_flight_count(live_rows(spark, data_dir), as_of)


def live_delayed_count(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return L.live_delayed_count(live_rows(spark, data_dir), as_of)


def live_delay_rate(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return L.live_delay_rate(live_rows(spark, data_dir), as_of)


def live_cancellation_rate(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return L.live_cancellation_rate(live_rows(spark, data_dir), as_of)


def live_monitor_snapshot(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return L.live_monitor_snapshot(live_rows(spark, data_dir), as_of)


def severity_gauges(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return L.severity_gauges(live_rows(spark, data_dir), as_of)


def live_status_distribution(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return L.live_status_distribution(live_rows(spark, data_dir), as_of)


def live_delay_rate_by_airline(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return L.live_delay_rate_by_airline(live_airline_counters(spark, data_dir), as_of)


def live_avg_arr_delay_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.live_avg_arr_delay_by_airline(live_rows(spark, data_dir))


def live_cancellation_rate_by_airline(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return L.live_cancellation_rate_by_airline(live_rows(spark, data_dir), as_of)


def live_volume(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return L.live_volume(live_rows(spark, data_dir), as_of)


def latest_events(spark: SparkSession, data_dir: str, as_of=None, k: int = 50) -> DataFrame:
    return L.latest_events(live_rows(spark, data_dir), as_of, k)


def expire_live(spark: SparkSession, data_dir: str, as_of=None, ttl: dt.timedelta = L.TTL) -> DataFrame:
    return L.expire(live_rows(spark, data_dir), as_of, ttl)


def expire_live_counters(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The same one-day retention applied to the airline counters on batch_time."""
    return L.expire(live_airline_counters(spark, data_dir), as_of, column="batch_time")


def rolling_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rolling_delay_rate(live_rows(spark, data_dir))


def delay_alert(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return A.delay_alert(live_rows(spark, data_dir), as_of)


def compare_alert_rules(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The incidents of the live span under other alert thresholds and pending periods."""
    return A.compare_rules(settled(delay_alert(spark, data_dir, as_of)))


def alert_incidents(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """When the delay alert fired, when it ended and its highest rate."""
    return A.incidents(delay_alert(spark, data_dir, as_of))


def live_against_history(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The live delay rate of each airport and departure block beside its usual rate."""
    history = clean_flights(read_table(spark, data_dir, "flight_records")).select(
        F.col("Origin").alias("origin"), F.col("DepTimeBlk").alias("dep_time_blk"),
        F.col("DepDelay").alias("dep_delay"), F.col("Cancelled").alias("cancelled"))
    return L.against_history(expire_live(spark, data_dir, as_of), history)


def encoded_events(spark: SparkSession, data_dir: str, stamp: str = DEFAULT_STAMP) -> DataFrame:
    raw = read_table(spark, data_dir, "flight_records")
    return E.encode_events(raw, L.at(L.epoch_seconds(stamp)))


def encode_flight_events(spark: SparkSession, data_dir: str, stamp: str = DEFAULT_STAMP,
                         folder: str | None = None) -> DataFrame:
    """Encode every flight record as an event message and publish the messages to a folder.

    The write fails unless every message is written.  Returns the encoded
    messages with their fields.
    """
    events = encoded_events(spark, data_dir, stamp)
    E.publish_events(events, folder or f"{run_dir(spark, 'events')}/messages")
    return events


def replay_history_live(spark: SparkSession, data_dir: str, stamp: str = DEFAULT_STAMP) -> DataFrame:
    """Encode every record as an event, decode and validate it, total the counters.

    The encoded messages go through the same decoder and validation as the
    topic; the whole replay counts as one batch.
    """
    encoded = encoded_events(spark, data_dir, stamp).select(F.col("value").cast("binary").alias("value"))
    live = E.live_flights(E.decode_events(encoded, keep=[]))
    return E.airline_counters(live)


def fan_out_batch(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write every stand-in batch's live rows and counters, replacing earlier output per batch."""
    return LiveTables(root or run_dir(spark, "live")).write_batches(messages(spark, data_dir))


def stored_tables(spark: SparkSession, data_dir: str, root: str | None) -> LiveTables:
    tables = LiveTables(root or run_dir(spark, "live"))
    tables.write_batches(messages(spark, data_dir))
    return tables


def maintain_live_tables(spark: SparkSession, data_dir: str, as_of=None, ttl: dt.timedelta = L.TTL,
                         root: str | None = None) -> DataFrame:
    """Store the topic in the live tables, then delete expired rows and merge the batches by date."""
    return stored_tables(spark, data_dir, root).maintain(spark, as_of, ttl)


def live_dashboard(spark: SparkSession, data_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Every dashboard panel from the maintained live tables; the latest events are written as a table beside them."""
    tables = stored_tables(spark, data_dir, root)
    tables.maintain(spark, as_of)
    live, counters = tables.live_rows(spark), tables.counters(spark)
    write_version(L.latest_events(live, as_of), tables.root, "latest_events")
    return L.dashboard(live, counters, as_of)
