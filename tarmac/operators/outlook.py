"""Delay outlook over scored flights (``delay_probability`` per flight).

Bulk requests are answered without a driver loop.  The scored flights are
first reduced to additive sums at the finest grain (airline, origin, dest,
block, weekday); those sums are rolled up once with ``GROUPING SETS`` into
every group a request can ask about.  Each request is expanded into its
candidate groups (at most five back-off levels), joined to the group sums on
the grouping id plus null-safe keys, and reduced per request.  The rolled-up
table is bounded by the number of distinct groups, not by the number of
flights, and adaptive execution broadcasts it when it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import code_label, iso_weekday, risk_level, weekday_name
from tarmac.functions.numbers import round_half_even_int
from tarmac.operators.joins import join_dimension

PRED_COLUMNS = ["FlightDate", "Reporting_Airline", "Origin", "Dest", "DepTimeBlk", "delay_probability",
                "actual_delayed"]
PRED_SCHEMA = ("FlightDate date, Reporting_Airline string, Origin string, Dest string, DepTimeBlk string, "
               "delay_probability double, actual_delayed int")

# Dimensions of a group, in grouping-id bit order.
DIMS = ["k_airline", "k_origin", "k_dest", "k_block", "k_dow"]

# Back-off levels: (level, dimensions besides weekday, label).
LEVELS = [
    (1, ("k_airline", "k_origin", "k_dest", "k_block"), "this airline on this route at this time"),
    (2, ("k_origin", "k_dest", "k_block"), "this route at this time"),
    (3, ("k_origin", "k_dest"), "this route"),
    (4, ("k_origin", "k_block"), "this airport at this time"),
    (5, ("k_origin",), "this airport"),
]
MIN_SAMPLE = 30
CURVE_MIN_N = 10
CURVE_MIN_BLOCKS = 3

QUESTION_COLUMNS = ["origin", "dest", "block", "airline", "dow"]
REQUEST_COLUMNS = ["request_id", *QUESTION_COLUMNS]


def gid(dims: Sequence[str]) -> int:
    """Spark's grouping id for a set: bit (from the left, over DIMS) set when not grouped."""
    n = len(DIMS)
    return sum(1 << (n - 1 - i) for i, d in enumerate(DIMS) if d not in dims)


def finest_sums(preds: DataFrame) -> DataFrame:
    """Additive sums per (airline, origin, dest, block, ISO weekday)."""
    c = F.col
    return preds.groupBy(
        c("Reporting_Airline").alias("k_airline"), c("Origin").alias("k_origin"), c("Dest").alias("k_dest"),
        c("DepTimeBlk").alias("k_block"), iso_weekday(c("FlightDate")).alias("k_dow"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("delay_probability").alias("sum_p"),
        F.count("actual_delayed").alias("n_a"),
        F.sum("actual_delayed").alias("sum_a"),
    )


def group_sums(preds: DataFrame, sets: Sequence[Sequence[str]]) -> DataFrame:
    """Sums rolled up to each grouping set of DIMS, tagged with ``gid``."""
    fine = finest_sums(preds)
    return fine.groupingSets([[F.col(d) for d in s] for s in sets], *[F.col(d) for d in DIMS]).agg(
        F.sum("n").alias("n"), F.sum("sum_p").alias("sum_p"), F.sum("n_a").alias("n_a"),
        F.sum("sum_a").alias("sum_a"), F.grouping_id().alias("gid"),
    )


def _airline_given() -> Column:
    return F.col("airline").isNotNull() & (F.col("airline") != "")


def _request_key(dims: Sequence[str], with_dow: bool) -> Column:
    """Struct (gid, five keys) a request looks up for one set of dimensions."""
    used = list(dims) + (["k_dow"] if with_dow else [])
    source = {"k_airline": "airline", "k_origin": "origin", "k_dest": "dest", "k_block": "block", "k_dow": "dow"}
    fields = [F.lit(gid(used)).alias("gid")]
    for d in DIMS:
        value = F.col(source[d]) if d in used else F.lit(None)
        cast = "int" if d == "k_dow" else "string"
        fields.append(value.cast(cast).alias(d))
    return F.struct(*fields)


def _candidates(requests: DataFrame, keep: Sequence[str], levels=LEVELS) -> DataFrame:
    """Each request expanded into the back-off levels it tries, with the group key of each."""
    has_dow = F.col("dow").isNotNull()
    options = []
    for level, dims, _ in levels:
        key = F.when(has_dow, _request_key(dims, True)).otherwise(_request_key(dims, False))
        tried = _airline_given() if level == 1 else F.lit(True)
        options.append(F.when(tried, F.struct(F.lit(level).alias("level"), key.alias("key"))))
    expanded = requests.select(*keep, F.explode(F.array(*options)).alias("cand"))
    return expanded.where(F.col("cand").isNotNull()).select(*keep, "cand.level", "cand.key.*")


def _level_sets() -> list[list[str]]:
    sets = []
    for _, dims, _ in LEVELS:
        sets.append(list(dims))
        sets.append(list(dims) + ["k_dow"])
    return sets


def _join_groups(cands: DataFrame, groups: DataFrame) -> DataFrame:
    cond = [cands["gid"] == groups["gid"]] + [cands[d].eqNullSafe(groups[d]) for d in DIMS]
    g = groups.select(*[groups[c] for c in ["gid", *DIMS, "n", "sum_p", "n_a", "sum_a"]])
    return cands.join(g, cond, "left").select(cands["*"], g["n"], g["sum_p"], g["n_a"], g["sum_a"])


def _stats(n: Column, sum_p: Column, n_a: Column, sum_a: Column) -> list[Column]:
    return [F.coalesce(n, F.lit(0)).cast("long").alias("n"), (sum_p / n).alias("p"),
            (sum_a / F.when(n_a > 0, n_a)).cast("double").alias("a")]


def segment_stats(preds: DataFrame, requests: DataFrame) -> DataFrame:
    """n, p, a of the scored flights matching every given field of each request."""
    sets = [["k_airline", "k_origin", "k_dest", "k_block"], ["k_origin", "k_dest", "k_block"]]
    sets += [s + ["k_dow"] for s in sets]
    groups = group_sums(preds, sets)
    has_dow = F.col("dow").isNotNull()
    dims_with = F.when(_airline_given(), _request_key(sets[0], False)).otherwise(_request_key(sets[1], False))
    dims_dow = F.when(_airline_given(), _request_key(sets[0], True)).otherwise(_request_key(sets[1], True))
    cands = requests.select("request_id", F.when(has_dow, dims_dow).otherwise(dims_with).alias("key")) \
        .select("request_id", "key.*")
    joined = _join_groups(cands, groups)
    return joined.select("request_id", *_stats(F.col("n"), F.col("sum_p"), F.col("n_a"), F.col("sum_a")))


def delay_outlook(preds: DataFrame, requests: DataFrame, min_sample: int = MIN_SAMPLE,
                  keep: Sequence[str] = REQUEST_COLUMNS) -> DataFrame:
    """Answer each request from the first back-off level holding ``min_sample`` flights.

    Requests are told apart by their ``keep`` columns, which are returned.

    If no level is large enough the last non-empty level answers; if all are
    empty the answer columns are null.  ``exact`` is true when the first level
    tried answered.
    """
    joined = _join_groups(_candidates(requests, keep), group_sums(preds, _level_sets()))
    tried = joined.select(*keep, "level", *_stats(F.col("n"), F.col("sum_p"), F.col("n_a"), F.col("sum_a")))
    return _first_large_enough(tried, min_sample, keep)


def delay_outlook_from_mart(mart: DataFrame, requests: DataFrame, min_sample: int = MIN_SAMPLE,
                            keep: Sequence[str] = REQUEST_COLUMNS) -> DataFrame:
    """The answers of ``delay_outlook``, looked up in the rows of ``outlook_mart``; no scored flight is read."""
    columns = {"k_airline": "airline", "k_origin": "origin", "k_dest": "dest", "k_block": "block", "k_dow": "dow"}
    groups = mart.select(F.col("level").alias("_level"), *(F.col(name).alias(f"_{key}") for key, name in columns.items()), "n", "p", "a")
    tried = _candidates(requests, keep)
    same = [tried["level"] == groups["_level"], *(tried[key].eqNullSafe(groups[f"_{key}"]) for key in columns)]
    found = tried.join(groups, same, "left").select(*keep, "level", F.coalesce("n", F.lit(0)).alias("n"), "p", "a")
    return _first_large_enough(found, min_sample, keep)


def _first_large_enough(tried: DataFrame, min_sample: int, keep: Sequence[str]) -> DataFrame:
    """One answer per request out of the levels it tries (level, n, p, a)."""
    n = F.col("n")
    # Smaller priority wins: big-enough levels in order, then non-empty ones from the last.
    priority = F.when(n >= min_sample, F.col("level")).when(n > 0, 20 - F.col("level"))
    # Primitive min_by values keep this a hash aggregate; the label follows from the level.
    chosen = tried.groupBy(*keep).agg(
        *[F.min_by(F.col(c), priority).alias(c) for c in ("level", "n", "p", "a")], F.min("level").alias("first_level"))
    labels = F.array(*[F.lit(label) for _, _, label in LEVELS])
    level = F.col("level")
    return chosen.select(
        *keep, level, F.when(level.isNotNull(), F.element_at(labels, level)).alias("label"), "n", "p", "a",
        F.when(level.isNotNull(), level == F.col("first_level")).alias("exact"))


def questions(requests: DataFrame) -> DataFrame:
    """The distinct questions of the requests, each with the number of ``requests`` that ask it."""
    return requests.groupBy(*QUESTION_COLUMNS).agg(F.count(F.lit(1)).alias("requests"))


def outlook_mart(preds: DataFrame) -> DataFrame:
    """n, p, a of every group that ``delay_outlook`` can answer from, over all days and per ISO weekday.

    Groups of level 1 need an airline.
    """
    level = F.create_map(*[F.lit(x) for number, dims, _ in LEVELS for key in (dims, (*dims, "k_dow")) for x in (gid(key), number)])
    groups = group_sums(preds, _level_sets()).withColumn("level", level[F.col("gid").cast("int")])
    named = F.col("k_airline").isNotNull() & (F.col("k_airline") != "")
    return groups.where((F.col("level") > 1) | named).select(
        "level", F.col("k_dow").alias("dow"), F.col("k_airline").alias("airline"), F.col("k_origin").alias("origin"),
        F.col("k_dest").alias("dest"), F.col("k_block").alias("block"),
        *_stats(F.col("n"), F.col("sum_p"), F.col("n_a"), F.col("sum_a")))


def score_quality_by_month(preds: DataFrame) -> DataFrame:
    """Per month, how well the probabilities fit what happened: means, Brier score and exact AUC.

    The AUC needs, for every probability, the punctual flights with a lower one.
    They are summed over ranges of probabilities first and then within each range,
    so no task has to put a whole month in order.
    """
    c = F.col
    month = ["year", "month"]
    known = preds.where(c("actual_delayed").isin(0, 1)).select(
        F.year("FlightDate").alias("year"), F.month("FlightDate").alias("month"),
        c("delay_probability").alias("p"), c("actual_delayed").alias("late"))
    scores = known.groupBy(*month, "p").agg(F.count(F.lit(1)).alias("n"), F.sum("late").alias("late"))
    scores = scores.withColumn("punctual", c("n") - c("late")).withColumn("range", F.floor(c("p") * 1024))
    ranges = scores.groupBy(*month, "range").agg(F.sum("punctual").alias("punctual"))
    before = Window.partitionBy(*month).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*month, "range", F.coalesce(F.sum("punctual").over(before), F.lit(0)).alias("below"))
    within = Window.partitionBy(*month, "range").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    placed = scores.withColumn("inside", F.coalesce(F.sum("punctual").over(within), F.lit(0))).join(ranges, [*month, "range"])
    won = c("late").cast("double") * (c("below") + c("inside") + c("punctual") / 2)
    n, late = F.sum("n"), F.sum("late")
    error = c("late") * (1 - c("p")) * (1 - c("p")) + c("punctual") * c("p") * c("p")
    pairs = late.cast("double") * F.sum("punctual")
    return placed.groupBy(*month).agg(
        n.alias("n"), (F.sum(c("p") * c("n")) / n).alias("p"), (late / n).alias("a"), (F.sum(error) / n).alias("brier"),
        F.when(pairs > 0, F.sum(won) / pairs).alias("auc")).orderBy(*month)


def overall_mean(preds: DataFrame) -> float | None:
    """Mean delay probability of all scored flights (one scalar)."""
    return preds.agg(F.avg("delay_probability")).first()[0]


def outlook_report(outlook: DataFrame, overall_p: float | None, carriers: DataFrame) -> DataFrame:
    """Outlook rows plus risk band, comparison with the average flight and airline label."""
    p = F.col("p")
    diff = (p - F.lit(overall_p)) * 100
    names = carriers.select(F.col("code").alias("_code"), F.col("name").alias("_name"))
    joined = join_dimension(outlook, names, outlook["airline"] == names["_code"])
    return joined.select(
        *outlook.columns,
        risk_level(p).alias("risk"),
        diff.alias("diff_points"),
        F.when(diff.isNotNull(), F.when(diff >= 0, "above").otherwise("below")).alias("direction"),
        round_half_even_int(p * 100).alias("late_per_100"),
        code_label(F.col("_name"), F.col("airline")).alias("airline_label"),
    )


def outlook_kpis(preds: DataFrame) -> DataFrame:
    c = F.col
    return preds.agg(
        F.count(F.lit(1)).alias("n"), F.avg("delay_probability").alias("p"),
        F.avg(c("actual_delayed").cast("double")).alias("a"),
        F.count_distinct("Origin").alias("airports"), F.count_distinct("Reporting_Airline").alias("airlines"),
        F.min("FlightDate").alias("d0"), F.max("FlightDate").alias("d1"),
    )


def outlook_kpi_trend(preds: DataFrame, days: int = 28) -> DataFrame:
    """The headline numbers of the ``days`` calendar days that end with each day that has flights.

    A value counts in every window from a day it appears on until its next appearance takes
    over, so each window meets it once: exact distinct counts become plain sums of daily
    rows, and no window reads flights again.  Rows without a date belong to no window.
    """
    c = F.col
    keys = ["Reporting_Airline", "Origin", "Dest"]
    wanted = {"airports": ["Origin"], "airlines": ["Reporting_Airline"], "routes": ["Origin", "Dest"]}
    gids = {name: sum(4 >> i for i, key in enumerate(keys) if key not in grouped) for name, grouped in wanted.items()}
    daily = preds.where("FlightDate IS NOT NULL").groupingSets(
        [[c("FlightDate"), *map(c, grouped)] for grouped in [[], *wanted.values()]], c("FlightDate"), *map(c, keys)
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("delay_probability").alias("sum_p"), F.count("delay_probability").alias("n_p"),
          F.sum("actual_delayed").alias("sum_a"), F.count("actual_delayed").alias("n_a"), F.grouping_id().alias("gid"))
    whole_day = c("gid") == 7
    named = [(c("gid") == gids[name]) & F.concat(*grouped).isNotNull() for name, grouped in wanted.items()]
    following = F.lead("FlightDate").over(Window.partitionBy("gid", *keys).orderBy("FlightDate"))
    last = F.date_add("FlightDate", days - 1)
    spans = daily.withColumn("until", F.when(whole_day, last).otherwise(F.least(last, F.date_sub(following, 1))))
    windows = spans.select("*", F.explode(F.sequence("FlightDate", "until")).alias("day"))

    def over_days(name: str) -> Column:
        return F.sum(F.when(whole_day, c(name)))

    return windows.groupBy("day").agg(
        over_days("n").alias("n"), F.try_divide(over_days("sum_p"), over_days("n_p")).alias("p"),
        F.try_divide(over_days("sum_a"), over_days("n_a")).alias("a"),
        *[F.count_if(is_named).alias(name) for name, is_named in zip(wanted, named)],
        F.max(c("FlightDate") == c("day")).alias("has_flights"),
    ).where("has_flights").drop("has_flights")


CHOICE_FIELDS = ["Origin", "Dest", "Reporting_Airline", "DepTimeBlk"]


def outlook_choices(preds: DataFrame) -> DataFrame:
    """Distinct values of the four selectable columns, as (field, value) rows, in one pass."""
    items = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(f).alias("field"), F.col(f).cast("string").alias("value"))
                      for i, f in enumerate(CHOICE_FIELDS)])
    pairs = preds.select(F.explode(items).alias("x")).select("x.*").distinct()
    return pairs.orderBy("i", F.asc_nulls_last("value")).select("field", "value")


def _n_p() -> list[Column]:
    return [F.count(F.lit(1)).alias("n"), F.avg("delay_probability").alias("p")]


def block_curve(preds: DataFrame, min_n: int = CURVE_MIN_N) -> DataFrame:
    curve = preds.groupBy("Origin", "Dest", F.col("DepTimeBlk").alias("b")).agg(*_n_p())
    return curve.where(F.col("n") >= min_n).orderBy("Origin", "Dest", "b")


def day_curve(preds: DataFrame, requests: DataFrame, min_n: int = CURVE_MIN_N,
              min_blocks: int = CURVE_MIN_BLOCKS) -> DataFrame:
    """Per request, its route's block curve, or its origin's when the route keeps < 3 blocks.

    Airline is ignored; a given weekday filters the rows.  Blocks need
    ``min_n`` flights.  A curve is one row with its few blocks as an array, whose
    length decides the fallback, so the scores are read and rolled up once.
    """
    c = F.col
    scopes = [("route", ["k_origin", "k_dest"]), ("origin", ["k_origin"])]
    sets = [dims + ["k_block"] + dow for _, dims in scopes for dow in ([], ["k_dow"])]
    curves = group_sums(preds, sets).where(c("n") >= min_n).groupBy("gid", "k_origin", "k_dest", "k_dow").agg(
        F.collect_list(F.struct(c("k_block").alias("b"), "n", "sum_p")).alias("blocks"))
    tried = F.array(*[
        F.struct(F.lit(scope).alias("scope"),
                 F.when(c("dow").isNotNull(), gid(dims + ["k_block", "k_dow"])).otherwise(gid(dims + ["k_block"])).alias("gid"),
                 (c("dest") if "k_dest" in dims else F.lit(None).cast("string")).alias("k_dest"))
        for scope, dims in scopes])
    keyed = requests.select("request_id", "block", c("origin").alias("k_origin"), c("dow").cast("int").alias("k_dow"),
                            F.inline(tried))
    cond = [keyed["gid"] == curves["gid"], keyed["k_origin"] == curves["k_origin"],
            keyed["k_dest"].eqNullSafe(curves["k_dest"]), keyed["k_dow"].eqNullSafe(curves["k_dow"])]
    found = keyed.join(curves, cond).select("request_id", "block", "scope", "blocks").where(
        (c("scope") == "origin") | (F.size("blocks") >= min_blocks))
    chosen = found.groupBy("request_id", "block").agg(F.max_by(F.struct("scope", "blocks"), "scope").alias("curve"))
    return chosen.select("request_id", "block", "curve.scope", F.inline("curve.blocks")).select(
        "request_id", "scope", "b", c("n").cast("long").alias("n"), (c("sum_p") / c("n")).alias("p"),
        (c("b") == c("block")).alias("selected"),
    ).orderBy("request_id", "b")


def outlook_by_block(preds: DataFrame) -> DataFrame:
    return preds.groupBy(F.col("DepTimeBlk").alias("b")).agg(*_n_p()).orderBy("b")


def outlook_by_weekday(preds: DataFrame) -> DataFrame:
    d = iso_weekday(F.col("FlightDate"))
    return preds.groupBy(d.alias("d")).agg(*_n_p()).select(
        "d", weekday_name(F.col("d")).alias("day_name"), "n", "p").orderBy("d")


def outlook_by_airline(preds: DataFrame, carriers: DataFrame, min_n: int = 5000) -> DataFrame:
    per = preds.groupBy(F.col("Reporting_Airline").alias("c")).agg(*_n_p()).where(F.col("n") >= min_n)
    names = carriers.select(F.col("code").alias("_code"), F.col("name").alias("_name"))
    return join_dimension(per, names, per["c"] == names["_code"]).select(
        "c", "n", "p", code_label(F.col("_name"), F.col("c")).alias("label")).orderBy("p", "c")


def outlook_heatmap(preds: DataFrame) -> DataFrame:
    d = iso_weekday(F.col("FlightDate"))
    return preds.groupBy(d.alias("d"), F.col("DepTimeBlk").alias("b")).agg(
        F.avg("delay_probability").alias("p")).orderBy("d", "b")


def outlook_heatmap_wide(preds: DataFrame, blocks: Sequence[str] | None = None) -> DataFrame:
    """The heatmap with one row per weekday and one column per block (missing cells null)."""
    d = iso_weekday(F.col("FlightDate"))
    grouped = preds.groupBy(d.alias("d"))
    pivoted = grouped.pivot("DepTimeBlk", list(blocks) if blocks is not None else None)
    return pivoted.agg(F.avg("delay_probability")).orderBy("d")


def busiest_airports(preds: DataFrame, k: int = 12) -> DataFrame:
    """The k origins with most scored flights (ties by code), shown by mean probability."""
    per = preds.groupBy("Origin").agg(*_n_p())
    return per.orderBy(F.desc("n"), "Origin").limit(k).orderBy("p", "Origin")


def airline_labels(preds: DataFrame, carriers: DataFrame) -> DataFrame:
    codes = preds.where(F.col("Reporting_Airline").isNotNull()).select(
        F.col("Reporting_Airline").alias("code")).distinct()
    names = carriers.select(F.col("code").alias("_code"), F.col("name").alias("_name"))
    return join_dimension(codes, names, codes["code"] == names["_code"]).select(
        "code", F.coalesce(F.col("_name"), F.col("code")).alias("name"),
        code_label(F.col("_name"), F.col("code")).alias("label")).orderBy("code")
