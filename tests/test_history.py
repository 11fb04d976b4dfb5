"""History marts against independent DuckDB SQL, plus hand-worked boundary cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.operators import metrics as M
from tarmac.operators.flights import FLIGHT_COLUMNS, clean_flights, enrich_flights
from tarmac.operators.rotations import knock_on_delays
from tarmac.plans import history as H
from tarmac.plans import history_sql as S
from tests.compare import assert_same
from tests.conftest import data_dir

MARTS = ["agg_airline", "agg_airport", "agg_hour", "agg_month", "agg_dayofweek", "agg_route",
         "agg_delay_cause", "flight_metrics", "airline_scorecard", "profile_raw", "check_row_count",
         "knock_on_delays", "audit_history_values"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", MARTS)
def test_mart_matches_sql(spark, name, scale):
    d = data_dir(scale)
    assert_same(getattr(H, name)(spark, d), d, getattr(S, name.upper() + "_SQL"))


def test_fact_rows_match_sql(spark):
    d = data_dir("odd")
    facts = H.fact_rows(spark, d)
    assert facts.columns == FLIGHT_COLUMNS
    assert_same(facts, d, S.FLIGHTS_SQL)


def _raw(spark, rows):
    cols = ["Year", "Quarter", "Month", "DayofMonth", "DayOfWeek", "FlightDate", "Reporting_Airline",
            "Origin", "OriginCityName", "OriginState", "Dest", "DestCityName", "DestState", "DepTimeBlk",
            "DepDelay", "DepDel15", "ArrDelay", "ArrDel15", "Cancelled", "CancellationCode", "Diverted",
            "Distance", "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]
    full = [dict(zip(cols, ["2024", "1", "1", "5", "5", "2024-01-05", "AA", "DFW", "Dallas, TX", "TX",
                            "LAX", "Los Angeles, CA", "CA", "1800-1859"] + [None] * 13)) | r for r in rows]
    return spark.createDataFrame([[r[c] for c in cols] for r in full], ", ".join(f"{c} string" for c in cols))


def test_cleaning_boundaries(spark):
    raw = _raw(spark, [
        {"Cancelled": "1.00", "DepDelay": " 12.00 "},
        {"Cancelled": "", "DepDelay": "NaN"},
        {"Cancelled": "abc", "DepDelay": "1d"},
        {"Cancelled": "1.90", "DepDelay": "Infinity"},
        {"FlightDate": ""},
        {"FlightDate": "1/5/2024 12:00:00 AM"},
        {"FlightDate": "2024-02-30"},
        {"FlightDate": None},
    ])
    got = clean_flights(raw).select("Cancelled", "DepDelay", "CancellationCode").collect()
    assert [tuple(r) for r in got] == [(1, 12.0, ""), (0, None, ""), (0, None, ""), (1, None, "")]


def test_enrich_boundaries(spark):
    raw = _raw(spark, [
        {"DepTimeBlk": "0001-0559", "Month": "12", "Origin": None},
        {"DepTimeBlk": "1800-1859", "Month": "3", "Dest": None},
        {"DepTimeBlk": None, "Month": "8", "Origin": None, "Dest": None},
        {"DepTimeBlk": "xx00-xx59", "Month": "9"},
        {"DepTimeBlk": "1800-1859", "Month": "abc"},
    ])
    got = enrich_flights(clean_flights(raw)).select("dep_hour", "season", "route").collect()
    assert [tuple(r) for r in got] == [(0, "Winter", "LAX"), (18, "Spring", "DFW"), (None, "Summer", ""),
                                       (None, "Fall", "DFW-LAX"), (18, "Fall", "DFW-LAX")]


def test_metrics_hand_worked(spark):
    raw = _raw(spark, [
        {"DepDelay": "20", "ArrDelay": "30", "DepDel15": "1.00", "Cancelled": "0", "Diverted": "0"},
        {"DepDelay": "40", "ArrDelay": None, "DepDel15": "1.00", "Cancelled": "0", "Diverted": "1"},
        {"Cancelled": "1", "Diverted": "0"},
    ])
    r = M.agg_airline(enrich_flights(clean_flights(raw))).collect()[0]
    assert (r.total_flights, r.cancelled, r.delayed) == (3, 1, 2)
    assert (r.avg_dep_delay, r.avg_arr_delay, r.delay_rate, r.cancellation_rate) == (30.0, 30.0, 200.0, 33.33)
    one = M.agg_airline(enrich_flights(clean_flights(_raw(spark, [{"Cancelled": "1"}])))).collect()[0]
    assert (one.avg_dep_delay, one.delay_rate, one.cancellation_rate) == (None, None, 100.0)


def test_half_away_from_zero(spark):
    # 1.005 and -1.005 are exact decimal halves; double arithmetic would misround them.
    raw = _raw(spark, [{"DepDelay": "1.00"}, {"DepDelay": "1.01"}, {"DepDelay": "-1.00", "Reporting_Airline": "B"},
                       {"DepDelay": "-1.01", "Reporting_Airline": "B"}])
    got = dict(M.agg_airline(enrich_flights(clean_flights(raw))).select("airline", "avg_dep_delay").collect())
    assert got == {"AA": 1.01, "B": -1.01}


def test_delay_cause_shares(spark):
    raw = _raw(spark, [{"CarrierDelay": "30", "NASDelay": "10"}])
    got = [tuple(r) for r in M.agg_delay_cause(clean_flights(raw)).collect()]
    assert got == [("Carrier", 30.0, 75.0), ("Weather", 0.0, 0.0), ("NAS", 10.0, 25.0), ("Security", 0.0, 0.0),
                   ("Late Aircraft", 0.0, 0.0)]
    none = [tuple(r) for r in M.agg_delay_cause(clean_flights(_raw(spark, [{}]))).collect()]
    assert [r[1:] for r in none] == [(0.0, None)] * 5


def test_one_pass_marts_equal_separate(spark):
    enriched = H.enriched_rows(spark, data_dir("odd"))
    partials = M.all_marts(enriched).cache()
    for mart in M.MART_NAMES:
        one = M.mart_from_all(partials, mart)
        alone = getattr(M, mart)(enriched if mart != "agg_delay_cause" else H.fact_rows(spark, data_dir("odd")))
        assert one.columns == alone.columns
        assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, alone.collect()), key=str)
    partials.unpersist()


def test_totals_sum_to_fact_count(spark):
    d = data_dir("odd")
    n = H.fact_rows(spark, d).count()
    for mart in ["agg_airline", "agg_airport", "agg_hour", "agg_month", "agg_dayofweek", "agg_route"]:
        assert getattr(H, mart)(spark, d).agg(F.sum("total_flights")).first()[0] == n


def test_display_labels(spark):
    import datetime as dt

    from tarmac.functions.labels import block_label, date_label, hour_label
    df = spark.createDataFrame([("1800-1859", dt.date(2024, 1, 1))], "b string, d date")
    assert tuple(df.select(block_label(df.b), hour_label(df.b), date_label(df.d)).first()) == (
        "18:00 to 18:59", "18:00", "01 Jan 2024")


def test_previous_flight_of_an_aircraft(spark):
    columns = "Tail_Number, FlightDate, CRSDepTime, Origin, DepDelay, ArrDelay, Cancelled, note".split(", ")
    day = "2025-03-01"
    rows = [
        ("N1", day, "0600", "AAA", "0", "20", "0", None), ("N1", day, "0600", "AAA", "0", "20", "0", None),
        ("N1", day, "0600", "AAA", "0", "20", "0", ""),  # differs from the two before: empty is not missing
        ("N1", day, "0900", "BBB", "17", None, "0", None), ("N1", day, "0900", "BBB", "15", "40", None, None),
        ("N1", day, "1200", "CCC", "90", "80", "0", None),
        ("N1", day, "1500", "CCC", None, "0", "0", None), ("N1", day, "1800", "CCC", "60", "0", "0", None),
        ("N1", day, "1300", "CCC", "60", "0", "1", None), (" ", day, "1300", "CCC", "60", "0", "0", None),
        ("N1", "2025-03-02", "0700", None, "60", "0", "0", None),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in columns))
    assert sorted(map(tuple, knock_on_delays(raw).collect()), key=str) == [
        ("AAA", 2, 0, 0, 0, 0.0), ("BBB", 2, 2, 2, 2, 32.0), ("CCC", 3, 3, 2, 1, 40.0), (None, 1, 0, 0, 0, 0.0)]


def test_audit_adds_up_to_the_facts(spark):
    audit = H.audit_history_values(spark, data_dir("odd"))
    sums = audit.groupBy("column_name").agg(F.sum("file_rows").alias("rows"), F.sum(F.expr("missing + unreadable")).alias("lost"))
    sums = {row.column_name: row for row in sums.collect()}
    assert len(sums) == 18 and {row.rows for row in sums.values()} == {H.raw_flights(spark, data_dir("odd")).count()}
    assert sums["FlightDate"].rows - sums["FlightDate"].lost == H.fact_rows(spark, data_dir("odd")).count()
