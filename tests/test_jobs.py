"""Publishing jobs, sinks, sources and the delay model."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators import events as E
from tarmac.operators import model as ML
from tarmac.plans import history as H
from tarmac.plans import live as P
from tarmac.plans import model as MP
from tarmac.sources import raw as R
from tests.conftest import data_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_load_twice_replaces_and_sorts(spark, tmp_path):
    d = data_dir("sf0.001")
    first = H.load_flight_history(spark, d, table="t_flights", root=str(tmp_path / "a")).count()
    again = H.load_flight_history(spark, d, table="t_flights", root=str(tmp_path / "b"))
    assert again.count() == first == H.fact_rows(spark, d).count()
    keys = [(r.FlightDate, r.Origin or "", r.Reporting_Airline or "") for r in
            again.select("FlightDate", "Origin", "Reporting_Airline").collect()]
    assert keys == sorted(keys)


def test_failed_gate_publishes_nothing(spark, tmp_path):
    d = data_dir("sf0.001")
    ok = H.refresh_history(spark, d, root=str(tmp_path / "ok"))
    before = {r.table_name: r.rows for r in ok.collect()}
    before_airlines = _rows(spark.table("agg_airline"))
    with pytest.raises(H.RowCountMismatch):
        H.refresh_history(spark, data_dir("sf0.01"), expected_rows=1, root=str(tmp_path / "bad"))
    assert spark.table("flights").count() == before["flights"]
    assert _rows(spark.table("agg_airline")) == before_airlines
    again = H.refresh_history(spark, d, root=str(tmp_path / "again"))
    assert {r.table_name: r.rows for r in again.collect()} == before
    assert _rows(spark.table("agg_airline")) == before_airlines


def test_build_marts_rerun_is_identical(spark, tmp_path):
    d = data_dir("sf0.001")
    a = _rows(H.build_marts(spark, d, root=str(tmp_path / "a")))
    route_a = _rows(spark.table("agg_route"))
    b = _rows(H.build_marts(spark, d, root=str(tmp_path / "b")))
    assert a == b and _rows(spark.table("agg_route")) == route_a
    assert dict(a)["agg_delay_cause"] == 5


def test_check_row_count(spark):
    d = data_dir("sf0.001")
    n = H.fact_rows(spark, d).count()
    assert tuple(H.check_row_count(spark, d, expected=n).first()) == (n, n, True)
    assert H.check_row_count(spark, d, expected=n + 1).first().ok is False


def test_read_flight_file(spark):
    d = data_dir("sf0.001")
    raw = spark.read.parquet(f"{d}/flight_records.parquet")
    name = raw.select("source_file").first()[0]
    got = H.read_flight_file(spark, d, name)
    assert got.count() == raw.where(F.col("source_file") == name).count()
    assert len(got.columns) == 54
    with pytest.raises(FileNotFoundError):
        H.read_flight_file(spark, d, "2031/none.csv")


def test_read_raw_csv_tree(spark, tmp_path):
    for year, rows in (("2024", [("2024", "1"), ("2024", "2")]), ("2025", [("2025", "1")])):
        os.makedirs(tmp_path / year)
        with open(tmp_path / year / f"flights_{year}_01.csv", "w") as f:
            f.write("Year,Month\n" + "".join(f"{y},{m}\n" for y, m in rows))
    df = R.read_raw_csv(spark, str(tmp_path))
    assert sorted(map(tuple, df.select("Year", "Month", "source_file").collect())) == [
        ("2024", "1", "2024/flights_2024_01.csv"), ("2024", "2", "2024/flights_2024_01.csv"),
        ("2025", "1", "2025/flights_2025_01.csv")]
    one = R.read_raw_csv(spark, str(tmp_path), "2025/flights_2025_01.csv")
    assert one.count() == 1
    with pytest.raises(FileNotFoundError):
        R.read_raw_csv(spark, str(tmp_path), "2026/none.csv")


def test_csv_with_reordered_header_fails(spark, tmp_path):
    os.makedirs(tmp_path / "m")
    (tmp_path / "m" / "a.csv").write_text("Year,Month\n2024,1\n")
    (tmp_path / "m" / "b.csv").write_text("Month,Year\n2,2024\n")
    with pytest.raises(Exception):
        R.read_raw_csv(spark, str(tmp_path / "m")).collect()


def test_publish_events(spark, tmp_path):
    d = data_dir("sf0.001")
    enc = P.encode_flight_events(spark, d)
    E.publish_events(enc, str(tmp_path / "topic"))
    assert spark.read.text(str(tmp_path / "topic")).count() == enc.count()


def test_model_scores_and_tolerates_unseen(spark, tmp_path):
    d = data_dir("sf0.01")
    summary = MP.train_delay_model(spark, d, root=str(tmp_path)).first()
    assert summary.train_rows > 0 and summary.test_rows > 0 and summary.test_auc > 0.5
    scored = MP.score_flights(spark, d, root=str(tmp_path / "s"), model_path=str(tmp_path / "delay_model"))
    facts = H.fact_rows(spark, d)
    assert scored.count() == facts.where(F.col("ArrDel15").isNotNull()).count()
    assert scored.where(~F.col("delay_probability").between(0, 1) | F.col("delay_probability").isNull()).count() == 0
    assert ML.auc_of(scored) > 0.5
    from pyspark.ml import PipelineModel
    model = PipelineModel.load(str(tmp_path / "delay_model"))
    # Codes never seen in training, made up for the test.
    unseen = facts.limit(3).withColumn("Origin", F.lit("QQQ")).withColumn("Reporting_Airline", F.lit(None).cast("string"))
    assert ML.score(model, unseen).count() == unseen.where(F.col("ArrDel15").isNotNull()).count()


def test_model_backed_outlook_matches_brute_force(spark, tmp_path):
    import duckdb
    import pandas as pd

    from tarmac.operators import outlook as O
    from tarmac.plans import outlook_sql as S
    d = data_dir("sf0.01")
    scored = MP.score_flights(spark, d, root=str(tmp_path))
    got = O.delay_outlook(scored, spark.read.parquet(f"{d}/outlook_requests.parquet")).toPandas()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW scored AS SELECT * FROM read_parquet('{tmp_path}/predictions-*/*.parquet')")
    con.execute(f"CREATE VIEW outlook_requests AS SELECT * FROM read_parquet('{d}/outlook_requests.parquet')")
    want = con.execute(S.delay_outlook_sql(30, scores="scored")).fetchdf()
    cols = ["request_id", "level", "label", "n", "exact"]

    def plain(frame):
        return sorted(tuple(None if pd.isna(v) else (v.item() if hasattr(v, "item") else v) for v in r)
                      for r in frame[cols].itertuples(index=False))

    assert plain(got) == plain(want)
    merged = got.merge(want, on="request_id", suffixes=("", "_sql"))
    assert ((merged.p - merged.p_sql).abs().fillna(0) < 1e-9).all()
    assert got.p.dropna().between(0, 1).all()


def test_heatmap_wide_is_the_long_heatmap_pivoted(spark):
    from tarmac.plans import outlook as PO
    d = data_dir("sf0.01")
    long = {(r.d, r.b): r.p for r in PO.outlook_heatmap(spark, d).collect()}
    wide = PO.outlook_heatmap_wide(spark, d)
    blocks = wide.columns[1:]
    for row in wide.collect():
        for b in blocks:
            assert row[b] == long.get((row.d, b))
    assert len(wide.columns) - 1 == len({b for _, b in long})


def test_counter_retention(spark):
    d = data_dir("sf0.01")
    counters = P.live_airline_counters(spark, d)
    last = counters.agg(F.max("batch_time")).first()[0]
    kept = P.expire_live_counters(spark, d, as_of=last.replace(tzinfo=dt.timezone.utc) if last.tzinfo is None else last)
    cutoff = last - dt.timedelta(days=1)
    assert kept.count() == counters.where(F.col("batch_time") > F.lit(cutoff)).count()


def test_month_predicates_split_evenly():
    from tarmac.sources.jdbc import month_predicates
    assert month_predicates() == [*(f"Month = {m}" for m in range(1, 13)), "Month IS NULL OR Month NOT BETWEEN 1 AND 12"]


def test_dimension_broadcast_only_below_bound(spark):
    from tarmac.operators.joins import join_dimension
    facts = spark.createDataFrame([("AA",), ("BB",)], "code string")
    dim = spark.createDataFrame([("AA", "Alpha"), ("BB", "Beta")], "k string, name string")
    small = join_dimension(facts, dim, facts["code"] == dim["k"], max_rows=10)
    large = join_dimension(facts, dim, facts["code"] == dim["k"], max_rows=1)
    hinted = small._jdf.queryExecution().analyzed().toString()
    plain = large._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in hinted.lower() and "broadcast" not in plain.lower()
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))
