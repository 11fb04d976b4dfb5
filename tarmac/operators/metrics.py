"""The seven delay and cancellation metrics and the historical marts.

Every mart is an exact group-by: Spark runs it as a partial aggregate next to
the scan, one shuffle of per-group partial sums, and a final aggregate.  The
shuffle carries one row per group per task, so a hub airport holding a tenth
of all flights costs no more than any other key.

``all_marts`` computes the six keyed marts and the cause totals from a single
pass over the fact rows with ``GROUPING SETS``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.functions import full_sum, merged_sum, round_mean, round_ratio, round_share, total
from tarmac.operators.flights import CAUSE_COLUMNS

METRIC_COLUMNS = ["total_flights", "cancelled", "delayed", "avg_dep_delay", "avg_arr_delay",
                  "delay_rate", "cancellation_rate"]

# Cause names in output order, with the fact column each sums.
CAUSES = [("Carrier", "CarrierDelay"), ("Weather", "WeatherDelay"), ("NAS", "NASDelay"),
          ("Security", "SecurityDelay"), ("Late Aircraft", "LateAircraftDelay")]


def _partials() -> list[Column]:
    """Additive per-group partial sums the seven metrics are finished from."""
    c = F.col
    return [
        F.count(F.lit(1)).alias("total_flights"),
        F.sum(c("Cancelled")).cast("long").alias("cancelled"),
        F.sum(c("is_delayed")).cast("long").alias("delayed"),
        F.sum(c("is_operated")).cast("long").alias("_operated"),
        full_sum(c("DepDelay")).alias("_dep_sum"),
        F.count(c("DepDelay")).alias("_dep_n"),
        full_sum(c("ArrDelay")).alias("_arr_sum"),
        F.count(c("ArrDelay")).alias("_arr_n"),
    ]


def _finish() -> list[Column]:
    c = F.col
    return [
        c("total_flights"),
        F.coalesce(c("cancelled"), F.lit(0)).cast("long").alias("cancelled"),
        F.coalesce(c("delayed"), F.lit(0)).cast("long").alias("delayed"),
        round_mean(c("_dep_sum"), c("_dep_n"), 2).alias("avg_dep_delay"),
        round_mean(c("_arr_sum"), c("_arr_n"), 2).alias("avg_arr_delay"),
        round_ratio(c("delayed") * 100, c("_operated"), 2).alias("delay_rate"),
        round_ratio(c("cancelled") * 100, c("total_flights"), 2).alias("cancellation_rate"),
    ]


def flight_metrics(enriched: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """The seven metrics of enriched flights for any list of grouping keys.

    Null is a group of its own and text keys match exactly.
    """
    grouped = enriched.groupBy(*keys).agg(*_partials())
    return grouped.select(*grouped.columns[: len(keys)], *_finish())


def agg_airline(enriched: DataFrame) -> DataFrame:
    return flight_metrics(enriched, [F.col("Reporting_Airline").alias("airline")])


def agg_airport(enriched: DataFrame) -> DataFrame:
    return flight_metrics(enriched, [F.col("Origin").alias("airport"), F.col("OriginCityName").alias("city"),
                                     F.col("OriginState").alias("state")])


def agg_hour(enriched: DataFrame) -> DataFrame:
    return flight_metrics(enriched, ["dep_hour"])


def agg_month(enriched: DataFrame) -> DataFrame:
    return flight_metrics(enriched, [F.col("Year").alias("year"), F.col("Month").alias("month"), "season"])


def agg_dayofweek(enriched: DataFrame) -> DataFrame:
    return flight_metrics(enriched, [F.col("DayOfWeek").alias("day_of_week")])


def agg_route(enriched: DataFrame) -> DataFrame:
    return flight_metrics(enriched, ["route", F.col("Origin").alias("origin"), F.col("Dest").alias("dest")])


def _cause_rows(totals: DataFrame) -> DataFrame:
    """Five (cause, total, pct) rows from a one-row frame of per-cause exact sums."""
    c = F.col
    structs = [F.struct(F.lit(name).alias("cause"), F.lit(i).alias("_pos"), c(f"_sum_{col}").alias("_minutes"))
               for i, (name, col) in enumerate(CAUSES)]
    rows = totals.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    # Five rows, so a whole-frame window costs nothing.
    everything = Window.partitionBy()
    grand = F.struct(*(F.sum(c("_minutes")[part]).over(everything).alias(part) for part in ("exact", "large")))
    return rows.withColumn("_grand", grand).select(
        "cause",
        total(c("_minutes")).alias("total_delay_minutes"),
        round_share(c("_minutes"), c("_grand"), 2).alias("pct"),
        "_pos",
    ).orderBy("_pos").drop("_pos")


def agg_delay_cause(flights: DataFrame) -> DataFrame:
    """Total minutes per delay cause and each cause's share; always five rows.

    One global aggregate of five sums feeds a five-row unpivot; the share
    divides by the sum of those five totals (null when it is 0).
    """
    totals = flights.agg(*[full_sum(F.col(col)).alias(f"_sum_{col}") for _, col in CAUSES])
    return _cause_rows(totals)


# Grouping sets of ``all_marts``: mart name -> (output name, source column) pairs.
MART_KEYS: dict[str, list[tuple[str, str]]] = {
    "agg_airline": [("airline", "Reporting_Airline")],
    "agg_airport": [("airport", "Origin"), ("city", "OriginCityName"), ("state", "OriginState")],
    "agg_hour": [("dep_hour", "dep_hour")],
    "agg_month": [("year", "Year"), ("month", "Month"), ("season", "season")],
    "agg_dayofweek": [("day_of_week", "DayOfWeek")],
    "agg_route": [("route", "route"), ("origin", "Origin"), ("dest", "Dest")],
}
MART_NAMES = list(MART_KEYS) + ["agg_delay_cause"]


def all_marts(enriched: DataFrame) -> DataFrame:
    """Partial sums for every mart from ONE pass over the enriched rows.

    Spark expands each row into one copy per grouping set before the partial
    aggregate, so the data is scanned once and the shuffle still carries only
    per-group partial sums.  The result is tiny (one row per group of every
    mart plus one cause-totals row) and tagged with ``_gid``, the grouping id.
    Split it with ``mart_from_all``.
    """
    key_cols = sorted({src for pairs in MART_KEYS.values() for _, src in pairs})
    sets = [tuple(src for _, src in pairs) for pairs in MART_KEYS.values()] + [()]
    view = enriched.select(*key_cols, "Cancelled", "is_delayed", "is_operated", "DepDelay", "ArrDelay",
                           *CAUSE_COLUMNS)
    aggs = _partials() + [full_sum(F.col(col)).alias(f"_sum_{col}") for _, col in CAUSES]
    grouped = view.groupingSets(
        [[F.col(k) for k in s] for s in sets], *[F.col(k) for k in key_cols]
    ).agg(*aggs, F.grouping_id().alias("_gid"))
    return grouped


def merged_marts(partials: DataFrame) -> DataFrame:
    """One set of partial sums from those of several histories (the rows of ``all_marts`` of each)."""
    keys = [*sorted({src for pairs in MART_KEYS.values() for _, src in pairs}), "_gid"]
    return partials.groupBy(*keys).agg(*(
        (merged_sum(F.col(name)) if isinstance(partials.schema[name].dataType, StructType) else F.sum(name)).alias(name)
        for name in partials.columns if name not in keys))


def _gid(set_cols: Sequence[str], all_cols: Sequence[str]) -> int:
    """Grouping id Spark assigns to a set: bit i (from the left) set when column i is not grouped."""
    n = len(all_cols)
    return sum(1 << (n - 1 - i) for i, col in enumerate(all_cols) if col not in set_cols)


def mart_from_all(all_partials: DataFrame, mart: str) -> DataFrame:
    """One mart's rows out of the ``all_marts`` result."""
    key_cols = sorted({src for pairs in MART_KEYS.values() for _, src in pairs})
    if mart == "agg_delay_cause":
        gid = _gid((), key_cols)
        return _cause_rows(all_partials.where(F.col("_gid") == gid))
    pairs = MART_KEYS[mart]
    gid = _gid([src for _, src in pairs], key_cols)
    part = all_partials.where(F.col("_gid") == gid)
    return part.select(*[F.col(src).alias(dst) for dst, src in pairs], *_finish())


def mart_row_counts(all_partials: DataFrame) -> DataFrame:
    """(mart, rows) for every mart, from the ``all_marts`` result in one small aggregate."""
    key_cols = sorted({src for pairs in MART_KEYS.values() for _, src in pairs})
    names = F.create_map(*[x for mart, pairs in MART_KEYS.items()
                           for x in (F.lit(_gid([src for _, src in pairs], key_cols)), F.lit(mart))])
    keyed = all_partials.where(F.col("_gid") != _gid((), key_cols)).groupBy("_gid").agg(
        F.count(F.lit(1)).alias("rows"))
    cause = all_partials.sparkSession.range(1).select(
        F.lit("agg_delay_cause").alias("mart"), F.lit(len(CAUSES)).cast("long").alias("rows"))
    return keyed.select(names[F.col("_gid")].alias("mart"), "rows").unionByName(cause)
