"""Live dashboard metrics over live flight rows and per-batch airline counters.

Each panel is a small aggregate over a time range that ends at ``as_of``.  With a
given ``as_of`` the range is a literal that reaches the scan of a stored live
table.  By default ``as_of`` is the largest event time: the rows are then reduced
once to counts per second, and both that moment and the range come from the counts.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import band, floor_time, full_sum, round_mean, round_ratio, utc_text
from tarmac.functions.labels import CANCELLATION_RATE_CUTS, DELAY_RATE_CUTS, DELAYED, SEVERE
from tarmac.session import settled

RECENT = dt.timedelta(minutes=5)
DASHBOARD = dt.timedelta(minutes=30)
TTL = dt.timedelta(days=1)


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
_MICROS = 1_000_000


def epoch_micros(moment) -> int | None:
    """A moment as whole Unix microseconds.

    Accepts Unix seconds, a ``datetime`` (naive ones are read as UTC) or
    ``yyyy-MM-dd HH:mm:ss`` UTC text.  Moments are carried as integer
    microseconds (Spark's own timestamp unit), so they round-trip exactly and
    results do not depend on the session or Python time zone.
    """
    if moment is None:
        return None
    if isinstance(moment, (int, float)):
        return round(moment * _MICROS)
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return (moment - _EPOCH) // dt.timedelta(microseconds=1)


def epoch_seconds(moment) -> float | None:
    """A moment as Unix seconds (see ``epoch_micros``)."""
    micros = epoch_micros(moment)
    return None if micros is None else micros / _MICROS


def at(seconds: float) -> Column:
    """Timestamp literal for Unix seconds (constant-folded, so it reaches the scan)."""
    return F.timestamp_seconds(F.lit(seconds))


def at_micros(micros: int) -> Column:
    """Timestamp literal for Unix microseconds (exact; constant-folded)."""
    return F.timestamp_micros(F.lit(micros))


def _span(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def latest_time(df: DataFrame, column: str = "event_time") -> int | None:
    """Largest value of ``column`` as Unix microseconds (one scalar), or None when empty."""
    return df.agg(F.max(F.unix_micros(F.col(column)))).first()[0]


def resolve_as_of(df: DataFrame, as_of, column: str = "event_time") -> int | None:
    """``as_of`` in microseconds; by default the largest ``column``."""
    return latest_time(df, column) if as_of is None else epoch_micros(as_of)


def in_range(df: DataFrame, as_of: int | None, span: dt.timedelta, column: str = "event_time") -> DataFrame:
    """Rows with ``as_of - span <= column <= as_of`` (``as_of`` in microseconds)."""
    if as_of is None:
        return df.where(F.lit(False))
    return df.where(F.col(column).between(at_micros(as_of - _span(span)), at_micros(as_of)))


def time_range(df: DataFrame, start, end, column: str = "event_time") -> DataFrame:
    """Rows with ``start <= column <= end`` (both ends included); moments as in ``epoch_micros``."""
    return df.where(F.col(column).between(at_micros(epoch_micros(start)), at_micros(epoch_micros(end))))


def _operated() -> Column:
    return F.col("cancelled") == 0


def _late_departure() -> Column:
    return _operated() & F.col("delay_category").isin(DELAYED, SEVERE)


def delay_rate_of(late: Column, operated: Column) -> Column:
    """100 x late / operated, 1 decimal, ties to even; null when nothing operated."""
    return round_ratio(late * 100, operated, 1, half_even=True)


def status_of() -> Column:
    return F.when(F.col("cancelled") == 1, F.lit("Cancelled")).otherwise(F.col("delay_category"))


def second_counts(live: DataFrame) -> DataFrame:
    """Live rows counted per second, airline and status; the counts add up to those of any longer range."""
    return live.groupBy("event_time", "airline", status_of().alias("status")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("arr_delay") > 15).alias("late_arrivals"),
        F.count_if(_operated()).alias("operated"),
        F.count_if(_late_departure()).alias("late_departures"),
        F.count_if(F.col("cancelled") == 1).alias("cancellations"))


def counts_until(live: DataFrame, as_of, span: dt.timedelta) -> tuple[DataFrame, int | None]:
    """The ``second_counts`` of the ``span`` up to ``as_of``, and ``as_of`` in microseconds."""
    if as_of is None:
        counts = settled(second_counts(live))
        as_of = latest_time(counts)
    else:
        as_of = epoch_micros(as_of)
        counts = second_counts(in_range(live, as_of, span))
    return in_range(counts, as_of, span), as_of


def _total(counts: Column | str) -> Column:
    return F.coalesce(F.sum(counts), F.lit(0))


def cancellation_rate_of() -> Column:
    """100 x cancelled / all flights of ``second_counts``, 2 decimals, ties to even."""
    return round_ratio(F.sum("cancellations") * 100, F.sum("flights"), 2, half_even=True)


def live_flight_count(live: DataFrame, as_of=None) -> DataFrame:
    counts, _ = counts_until(live, as_of, RECENT)
    return counts.agg(_total("flights").alias("flights"))


def live_delayed_count(live: DataFrame, as_of=None) -> DataFrame:
    counts, _ = counts_until(live, as_of, DASHBOARD)
    return counts.agg(_total("late_arrivals").alias("delayed_flights"))


def live_delay_rate(live: DataFrame, as_of=None) -> DataFrame:
    counts, _ = counts_until(live, as_of, RECENT)
    return counts.agg(delay_rate_of(F.sum("late_departures"), F.sum("operated")).alias("delay_rate"))


def live_cancellation_rate(live: DataFrame, as_of=None) -> DataFrame:
    counts, _ = counts_until(live, as_of, DASHBOARD)
    return counts.agg(cancellation_rate_of().alias("cancellation_rate"))


def live_monitor_snapshot(live: DataFrame, as_of=None) -> DataFrame:
    """The four headline numbers at one moment, from one pass over the dashboard range."""
    counts, as_of = counts_until(live, as_of, DASHBOARD)
    moment = at_micros(as_of) if as_of is not None else F.lit(None).cast("timestamp")
    recent = F.unix_micros("event_time") >= F.unix_micros(moment) - _span(RECENT)
    return counts.agg(
        _total(F.when(recent, F.col("flights"))).alias("flights"),
        _total("late_arrivals").alias("delayed_flights"),
        delay_rate_of(F.sum(F.when(recent, F.col("late_departures"))), F.sum(F.when(recent, F.col("operated"))))
        .alias("delay_rate"),
        cancellation_rate_of().alias("cancellation_rate"),
    ).select(moment.alias("as_of"), "*")


def severity_gauges(live: DataFrame, as_of=None) -> DataFrame:
    """Delay and cancellation rates at ``as_of`` with their gauge colour bands."""
    snap = live_monitor_snapshot(live, as_of)
    return snap.select(
        "delay_rate", band(F.col("delay_rate"), DELAY_RATE_CUTS).alias("delay_band"),
        "cancellation_rate", band(F.col("cancellation_rate"), CANCELLATION_RATE_CUTS).alias("cancellation_band"),
    )


def live_status_distribution(live: DataFrame, as_of=None) -> DataFrame:
    """Rows of the dashboard range per status with each status's share of the total."""
    counts, _ = counts_until(live, as_of, DASHBOARD)
    counts = counts.groupBy("status").agg(F.sum("flights").alias("flights"))
    # At most four rows, so a whole-frame window costs nothing.
    total = F.sum("flights").over(Window.partitionBy())
    return counts.select("status", "flights", (F.col("flights") * 100.0 / total).alias("pct")) \
        .orderBy(F.desc("flights"), "status")


def live_delay_rate_by_airline(counters: DataFrame, as_of=None) -> DataFrame:
    """Ratio of summed counters per airline over the last 30 minutes of batches."""
    if as_of is None:
        counters = settled(counters)
    as_of = resolve_as_of(counters, as_of, "batch_time")
    merged = in_range(counters, as_of, DASHBOARD, "batch_time").groupBy("airline").agg(
        delay_rate_of(F.sum("delayed_flights"), F.sum("flights")).alias("delay_rate"))
    return merged.orderBy(F.desc_nulls_last("delay_rate"), "airline")


def _named(live: DataFrame) -> DataFrame:
    return live.where(F.col("airline").isNotNull() & (F.col("airline") != ""))


def live_avg_arr_delay_by_airline(live: DataFrame) -> DataFrame:
    """Mean arrival delay per airline over all retained rows, 2 decimals, ties to even."""
    rows = _named(live).where(F.col("arr_delay").isNotNull())
    return rows.groupBy("airline").agg(
        round_mean(full_sum(F.col("arr_delay")), F.count(F.lit(1)), 2, half_even=True).alias("avg_arr_delay")
    ).orderBy(F.desc("avg_arr_delay"), "airline")


def live_cancellation_rate_by_airline(live: DataFrame, as_of=None) -> DataFrame:
    counts, _ = counts_until(live, as_of, DASHBOARD)
    return _named(counts).groupBy("airline").agg(
        F.sum("flights").alias("flights"), cancellation_rate_of().alias("cancellation_rate"),
    ).orderBy(F.desc("cancellation_rate"), "airline")


def live_volume(live: DataFrame, as_of=None, bucket_seconds: int = 10, span: dt.timedelta | None = DASHBOARD) -> DataFrame:
    """Rows per epoch-aligned 10-second bucket of event_time, ascending; ``span=None`` for no range."""
    counts = second_counts(live) if span is None else counts_until(live, as_of, span)[0]
    return counts.groupBy(floor_time(F.col("event_time"), bucket_seconds).alias("time")).agg(
        F.sum("flights").alias("flights")).orderBy("time")


LATEST_COLUMNS = ["event_time", "airline", "origin", "dest", "dep_delay", "arr_delay", "cancelled", "delay_category"]


def latest_events(live: DataFrame, as_of=None, k: int = 50) -> DataFrame:
    """The k newest rows of the dashboard range; ties broken by the other columns.

    ``orderBy(...).limit(k)`` plans as a top-k (TakeOrderedAndProject): each
    task keeps only its k best rows, so nothing large reaches one task.
    """
    order = [F.desc("event_time")] + [F.asc_nulls_first(c) for c in LATEST_COLUMNS[1:]]
    if as_of is not None:
        return in_range(live, epoch_micros(as_of), DASHBOARD).select(*LATEST_COLUMNS).orderBy(*order).limit(k)
    # The newest rows tell the newest moment, so the range is checked on those k rows alone.
    newest = live.select(*LATEST_COLUMNS).orderBy(*order).limit(k)
    latest = F.max(F.unix_micros("event_time")).over(Window.partitionBy())
    return newest.withColumn("_latest", latest).where(
        F.unix_micros("event_time") >= F.col("_latest") - _span(DASHBOARD)).drop("_latest").orderBy(*order)


def expire(df: DataFrame, as_of=None, ttl: dt.timedelta = TTL, column: str = "event_time") -> DataFrame:
    """Keep rows younger than ``ttl`` at ``as_of``: ``column + ttl > as_of``.

    Rows after ``as_of`` are kept; ``as_of`` defaults to the largest ``column``.
    """
    as_of = resolve_as_of(df, as_of, column)
    if as_of is None:
        return df
    return df.where(F.col(column) > at_micros(as_of - _span(ttl)))


def dashboard(live: DataFrame, counters: DataFrame, as_of=None) -> DataFrame:
    """Every panel at one moment as (panel, item, value) rows; single numbers have the item ''."""
    as_of = resolve_as_of(live, as_of)
    moment = None if as_of is None else _EPOCH + dt.timedelta(microseconds=as_of)
    time = utc_text(F.col("time"))
    panels = [
        ("live_flight_count", live_flight_count(live, moment), F.lit(""), "flights"),
        ("live_delayed_count", live_delayed_count(live, moment), F.lit(""), "delayed_flights"),
        ("live_delay_rate", live_delay_rate(live, moment), F.lit(""), "delay_rate"),
        ("live_cancellation_rate", live_cancellation_rate(live, moment), F.lit(""), "cancellation_rate"),
        ("live_status_distribution", live_status_distribution(live, moment), F.col("status"), "flights"),
        ("live_delay_rate_by_airline", live_delay_rate_by_airline(counters, moment), F.col("airline"), "delay_rate"),
        ("live_avg_arr_delay_by_airline", live_avg_arr_delay_by_airline(live), F.col("airline"), "avg_arr_delay"),
        ("live_cancellation_rate_by_airline", live_cancellation_rate_by_airline(live, moment), F.col("airline"),
         "cancellation_rate"),
        ("live_volume", live_volume(live, moment), time, "flights"),
    ]
    return reduce(DataFrame.union, [
        rows.select(F.lit(panel).alias("panel"), item.alias("item"), F.col(value).cast("double").alias("value"))
        for panel, rows, item, value in panels])


def against_history(live: DataFrame, history: DataFrame) -> DataFrame:
    """Delay rate per origin and departure block, live and in the past, and the difference in points.

    Both inputs have origin, dep_time_blk, dep_delay and cancelled.  They are
    counted per airport and block before they meet, so no flight row is joined.
    """
    place = ["origin", "dep_time_blk"]

    def counted(flights: DataFrame, prefix: str) -> DataFrame:
        flown = flights.where(_operated()).dropna(subset=place)
        return flown.groupBy(*place).agg(
            F.count(F.lit(1)).alias(f"{prefix}_flights"), F.count_if(F.col("dep_delay") >= 15).alias(f"{prefix}_late"))

    exact = {name: F.col(name).cast("decimal(18,0)") for name in ("live_flights", "live_late", "usual_flights", "usual_late")}
    difference = exact["live_late"] * exact["usual_flights"] - exact["usual_late"] * exact["live_flights"]
    return counted(live, "live").join(counted(history, "usual"), place, "left").select(
        *place, "live_flights", round_ratio(F.col("live_late") * 100, F.col("live_flights"), 2).alias("live_rate"),
        F.coalesce("usual_flights", F.lit(0)).alias("usual_flights"),
        round_ratio(F.col("usual_late") * 100, F.col("usual_flights"), 2).alias("usual_rate"),
        round_ratio(difference * 100, exact["live_flights"] * exact["usual_flights"], 2).alias("diff_points"))
