"""Delay outlook queries against brute-force DuckDB SQL and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tarmac.operators import outlook as O
from tarmac.plans import outlook as P
from tarmac.plans import outlook_sql as S
from tests.compare import assert_same
from tests.conftest import data_dir

QUERIES = ["load_predictions", "outlook_kpis", "outlook_kpi_trend", "segment_stats", "delay_outlook", "outlook_report",
           "block_curve", "day_curve", "outlook_by_block", "outlook_by_weekday", "outlook_heatmap",
           "airline_labels"]
ORDERED = ["outlook_choices", "busiest_airports"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES + ORDERED)
def test_query_matches_sql(spark, name, scale):
    d = data_dir(scale)
    assert_same(getattr(P, name)(spark, d), d, getattr(S, name.upper() + "_SQL"), ordered=name in ORDERED)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outlook_by_airline_small_threshold(spark, scale):
    d = data_dir(scale)
    assert_same(P.outlook_by_airline(spark, d, min_n=200), d, S.outlook_by_airline_sql(200), ordered=True)
    assert P.outlook_by_airline(spark, d).columns == ["c", "n", "p", "label"]


@pytest.mark.parametrize("min_sample", [5, 10])
def test_delay_outlook_other_thresholds(spark, min_sample):
    d = data_dir("sf0.01")
    got = O.delay_outlook(P.preds(spark, d), P.requests(spark, d), min_sample)
    assert_same(got, d, S.delay_outlook_sql(min_sample))


MON = dt.date(2025, 6, 2)


def _preds(spark, groups):
    """Scored flights: (airline, origin, dest, block, count) groups, all on a Monday."""
    rows = []
    for airline, origin, dest, block, count in groups:
        rows += [(MON, airline, origin, dest, block, 0.25, 1)] * count
    return spark.createDataFrame(rows, O.PRED_SCHEMA)


def _req(spark, airline="AA", origin="ATL", dest="LAX", block="1800-1859", dow=None):
    return spark.createDataFrame([(1, origin, dest, block, airline, dow)],
                                 "request_id long, origin string, dest string, block string, airline string, dow int")


@pytest.mark.parametrize("levels,want_level,want_exact", [
    ((30, 40, 50, 60, 90), 1, True),
    ((29, 29, 29, 30, 90), 4, False),
    ((1, 2, 5, 3, 9), 5, False),
])
def test_back_off_levels(spark, levels, want_level, want_exact):
    n1, n2, n3, n4, n5 = levels
    groups = [("AA", "ATL", "LAX", "1800-1859", n1),
              ("BB", "ATL", "LAX", "1800-1859", n2 - n1),
              ("BB", "ATL", "LAX", "0900-0959", n3 - n2),
              ("BB", "ATL", "SEA", "1800-1859", n4 - n2),
              ("BB", "ATL", "SEA", "0700-0759", n5 - n4 - (n3 - n2))]
    r = O.delay_outlook(_preds(spark, [g for g in groups if g[-1] > 0]), _req(spark)).first()
    assert (r.level, r.n, r.exact) == (want_level, levels[want_level - 1], want_exact)


def test_no_airline_starts_at_level_two(spark):
    r = O.delay_outlook(_preds(spark, [("BB", "ATL", "LAX", "1800-1859", 30)]), _req(spark, airline=None)).first()
    assert (r.level, r.label, r.exact) == (2, "this route at this time", True)


def test_unknown_origin_keeps_request_with_nulls(spark):
    r = O.delay_outlook(_preds(spark, [("BB", "ATL", "LAX", "1800-1859", 30)]), _req(spark, origin="ZZZ")).first()
    assert (r.request_id, r.level, r.n, r.p, r.exact) == (1, None, None, None, None)


def test_weekday_is_never_relaxed(spark):
    r = O.delay_outlook(_preds(spark, [("AA", "ATL", "LAX", "1800-1859", 40)]), _req(spark, dow=2)).first()
    assert r.level is None


def test_day_curve_falls_back_to_origin(spark):
    groups = [("AA", "ATL", "LAX", "0600-0659", 10), ("AA", "ATL", "LAX", "0700-0759", 10),
              ("AA", "ATL", "LAX", "0800-0859", 9), ("AA", "ATL", "SEA", "0800-0859", 5)]
    rows = O.day_curve(_preds(spark, groups), _req(spark, block="0800-0859")).collect()
    assert [(r.scope, r.b, r.n, r.selected) for r in rows] == [
        ("origin", "0600-0659", 10, False), ("origin", "0700-0759", 10, False), ("origin", "0800-0859", 14, True)]


def test_risk_bands(spark):
    df = spark.createDataFrame([(0.1999,), (0.20,), (0.3499,), (0.35,)], "p double")
    from tarmac.functions import risk_level
    assert [r[0] for r in df.select(risk_level(df.p)).collect()] == [
        "Low risk", "Moderate risk", "Moderate risk", "High risk"]


def test_csv_fallback_and_missing(spark, tmp_path):
    d = data_dir("sf0.001")
    csv = str(tmp_path / "scores_csv")
    P.preds(spark, d).write.option("header", True).csv(csv)
    from tarmac.sources.predictions import load_predictions
    got = load_predictions(spark, str(tmp_path / "missing.parquet"), csv)
    assert got.count() == P.preds(spark, d).count()
    assert [f.dataType.simpleString() for f in got.schema] == [
        "date", "string", "string", "string", "string", "double", "int"]
    with pytest.raises(FileNotFoundError):
        load_predictions(spark, str(tmp_path / "missing.parquet"), str(tmp_path / "missing.csv"))


def test_trend_counts_values_once_per_window(spark):
    day = dt.date(2025, 1, 1)
    rows = [(day + dt.timedelta(days=after), airline, origin, dest, "0600-0659", 0.5, late) for after, airline, origin, dest, late in [
        (0, "AA", "ATL", "LAX", 1), (0, "AA", "ATL", "LAX", None), (27, None, "LAX", "ATL", None), (28, "BB", "ATL", "LAX", 0),
        (200, None, "SEA", "ATL", None)]]
    got = O.outlook_kpi_trend(spark.createDataFrame(rows, O.PRED_SCHEMA)).orderBy("day").drop("day").collect()
    assert list(map(tuple, got)) == [(2, 0.5, 1.0, 1, 1, 1), (3, 0.5, 1.0, 2, 1, 2), (2, 0.5, 0.0, 2, 1, 2), (1, 0.5, None, 1, 0, 1)]
