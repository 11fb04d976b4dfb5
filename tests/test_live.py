"""Live path: decoding, live rows, counters, panels and the alert."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from tarmac.operators import events as E
from tarmac.operators import live as L
from tarmac.plans import live as P
from tarmac.plans import live_sql as S
from tests.compare import assert_same
from tests.conftest import data_dir

QUERIES = ["decode_flight_events", "live_flights", "live_airline_counters", "batch_audit", "live_flight_count",
           "live_delayed_count", "live_delay_rate", "live_cancellation_rate", "live_monitor_snapshot",
           "severity_gauges", "live_status_distribution", "live_delay_rate_by_airline",
           "live_avg_arr_delay_by_airline", "live_cancellation_rate_by_airline", "expire_live", "expire_live_counters",
           "rolling_delay_rate"]
ORDERED = ["live_volume", "latest_events", "delay_alert"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES + ORDERED)
def test_query_matches_sql(spark, name, scale):
    d = data_dir(scale)
    assert_same(getattr(P, name)(spark, d), d, getattr(S, name.upper() + "_SQL"), ordered=name in ORDERED)


def _messages(spark, values, ingest="2025-06-01 00:00:01"):
    ts = dt.datetime.fromisoformat(ingest)
    rows = [("flight-events", 0, i, ts, v.encode("utf-8")) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, "
                                       "ingest_time timestamp, value binary")


def _event(**kw):
    base = {"event_time": "2025-06-01 00:00:00", "flight_date": "2025-06-01", "airline": "AA", "origin": "ATL",
            "dest": "LAX", "dep_time_blk": "1800-1859", "dep_delay": 0.0, "arr_delay": 0.0, "cancelled": 0,
            "cancellation_code": None, "distance": 100.0}
    return json.dumps(base | kw)


def _live(spark, values):
    return E.live_flights(E.decode_events(_messages(spark, values), keep=[]))


def test_decode_misfits_and_garbage(spark):
    # Malformed and mistyped messages made up for the test.
    values = ['{"event_time": "x", "dep_delay": "12.5", "cancelled": 1.0, "distance": NaN, "airline": 5, '
              '"origin": true, "dest": " LAX "}',
              '{bad', '', 'plain text', '{"dep_delay": Infinity, "arr_delay": -3, "cancelled": 2, "trace": "zz"}']
    rows = E.decode_events(_messages(spark, values)).orderBy("kafka_offset").collect()
    assert (rows[0].event_time, rows[0].dep_delay, rows[0].cancelled, rows[0].distance) == ("x", None, None, None)
    assert (rows[0].airline, rows[0].origin, rows[0].dest) == (None, None, " LAX ")
    assert all(all(r[f] is None for f in E.EVENT_FIELDS) for r in rows[1:4])
    assert (rows[4].dep_delay, rows[4].arr_delay, rows[4].cancelled) == (None, -3.0, 2)


def test_validation_drops_bad_times_and_dates(spark):
    values = [_event(), _event(event_time="bad"), _event(event_time="2025-06-01T00:00:00"),
              _event(event_time="2025-06-01 00:00:00.5"), _event(flight_date=None),
              _event(flight_date="06/01/2025"), _event(event_time="2025-06-01 24:00:00")]
    assert _live(spark, values).count() == 1


def test_airline_and_category(spark):
    values = [_event(airline=None), _event(airline=" "), _event(airline=" AA "), _event(airline="aa"),
              _event(dep_delay=None), _event(dep_delay=14), _event(dep_delay=15), _event(dep_delay=59),
              _event(dep_delay=60), _event(cancelled=1, dep_delay=90), _event(cancelled=None, origin=None)]
    rows = _live(spark, values).collect()
    assert [r.airline for r in rows[:4]] == ["UNKNOWN", "UNKNOWN", "AA", "aa"]
    assert [r.delay_category for r in rows[4:10]] == [
        "On time", "On time", "Delayed", "Delayed", "Severe delay", "Cancelled"]
    assert (rows[10].cancelled, rows[10].route, rows[10].cancellation_code) == (0, "LAX", "")


def test_counters_and_ratio_of_sums(spark):
    live = _live(spark, [_event(arr_delay=15), _event(arr_delay=16), _event(arr_delay=None)])
    r = E.airline_counters(live).first()
    assert (r.flights, r.delayed_flights, r.flights_with_arr_delay) == (3, 1, 2)
    counters = spark.createDataFrame(
        [(dt.datetime(2025, 6, 1, 0, 0, 5), "AA", 1, 1), (dt.datetime(2025, 6, 1, 0, 0, 10), "AA", 9, 0)],
        "batch_time timestamp, airline string, flights long, delayed_flights long")
    assert L.live_delay_rate_by_airline(counters).first().delay_rate == 10.0


def test_delay_rate_only_cancelled_is_null(spark):
    live = _live(spark, [_event(cancelled=1), _event(cancelled=1)])
    assert L.live_delay_rate(live).first().delay_rate is None


def test_volume_buckets(spark):
    live = _live(spark, [_event(event_time=f"2025-06-01 00:00:{s:02d}") for s in (9, 10, 35)])
    got = [r.time.strftime("%S") for r in L.live_volume(live).collect()]
    assert got == ["00", "10", "30"]


def test_expire_boundary(spark):
    live = _live(spark, [_event(event_time="2025-06-01 00:00:00"), _event(event_time="2025-06-01 00:00:01"),
                         _event(event_time="2025-06-03 00:00:00")])
    kept = L.expire(live, as_of="2025-06-02 00:00:00").count()
    assert kept == 2


def test_counters_are_additive(spark):
    d = data_dir("sf0.01")
    per_batch = P.live_airline_counters(spark, d).groupBy("airline").agg(
        *[F.sum(c).alias(c) for c in E.COUNTER_COLUMNS])
    whole = E.airline_counters(P.live_rows(spark, d))
    a = sorted(map(tuple, per_batch.collect()))
    b = sorted(map(tuple, whole.select("airline", *E.COUNTER_COLUMNS).collect()))
    assert a == b


def test_audit_laws(spark):
    d = data_dir("odd")
    audit = P.batch_audit(spark, d).agg(F.sum("kafka_records"), F.sum("valid_flights")).first()
    assert audit[0] == P.messages(spark, d).count()
    assert audit[1] == P.live_rows(spark, d).count()


def test_encode_round_trip(spark):
    d = data_dir("odd")
    enc = P.encode_flight_events(spark, d)
    assert enc.count() == spark.read.parquet(f"{d}/flight_records.parquet").count()
    decoded = E.decode_events(enc.select(F.col("value").cast("binary").alias("value")), keep=[])
    a = sorted(map(tuple, decoded.collect()), key=str)
    b = sorted(map(tuple, enc.select(*E.EVENT_FIELDS).collect()), key=str)
    assert a == b
    assert enc.where(F.col("value").contains("NaN") | F.col("value").contains("Infinity")).count() == 0


def test_replay_equals_sum_of_splits(spark):
    d = data_dir("sf0.01")
    whole = P.replay_history_live(spark, d)
    raw = spark.read.parquet(f"{d}/flight_records.parquet")
    parts = []
    for half in (raw.where(F.col("Month").isin("1", "2", "3", "4", "5", "6")),
                 raw.where(~F.col("Month").isin("1", "2", "3", "4", "5", "6") | F.col("Month").isNull())):
        enc = E.encode_events(half, L.at(L.epoch_seconds("2025-06-01 00:00:00")))
        live = E.live_flights(E.decode_events(enc.select(F.col("value").cast("binary").alias("value")), keep=[]))
        parts.append(E.airline_counters(live))
    summed = parts[0].unionByName(parts[1]).groupBy("airline").agg(*[F.sum(c).alias(c) for c in E.COUNTER_COLUMNS])
    a = sorted(map(tuple, whole.collect()))
    b = sorted(map(tuple, summed.select("airline", *[F.col(c).cast(t) for c, t in
                                                     zip(E.COUNTER_COLUMNS, ["long"] * 4 + ["double"])]).collect()))
    assert a == b


def test_time_range_inclusive(spark):
    live = _live(spark, [_event(event_time=f"2025-06-01 00:00:{s:02d}") for s in (0, 10, 20)])
    assert L.time_range(live, "2025-06-01 00:00:00", "2025-06-01 00:00:10").count() == 2


def test_times_do_not_depend_on_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2025-06-01 00:00:00",)], "t string")
        from tarmac.functions import utc_timestamp, utc_text
        row = df.select(F.unix_seconds(utc_timestamp(df.t)).alias("s"), utc_text(utc_timestamp(df.t)).alias("x")).first()
        assert (row.s, row.x) == (1748736000, "2025-06-01 00:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_microsecond_as_of_keeps_the_newest_row(spark):
    from tarmac.operators.live import epoch_micros, in_range, latest_time
    df = spark.createDataFrame([(1748736000123457,)], "m long").select(F.timestamp_micros("m").alias("event_time"))
    newest = latest_time(df)
    assert newest == 1748736000123457 == epoch_micros(1748736000.123457)
    assert in_range(df, newest, L.RECENT).count() == 1


def test_repaired_messages(spark):
    # Made-up messages, as the live path would reject them.
    values = ['{"event_time": "2025-06-01T10:00:00.25", "flight_date": "2025-06-01", "airline": "AA", "dep_delay": 20, "cancelled": 0}',
              '{"event_time": "bad", "flight_date": "06/02/2025"}', '{"flight_date": "2025-06-03", "dep_delay": "x"}',
              '{"event_time": "2025-06-01 10:00:00", "flight_date": "02/30/2025"}', '{"event_time": "2025-06-01 10:00:00"}', "junk", "", None]
    ingested = dt.datetime(2025, 6, 5, 1, 2, 3, 900000, tzinfo=dt.timezone.utc)
    rejected = spark.createDataFrame([("t", 0, offset, ingested, None if value is None else value.encode()) for offset, value in enumerate(values)],
                                     "topic string, kafka_partition int, kafka_offset bigint, ingest_time timestamp, value binary")
    live = E.live_flights(E.decode_events(E.repaired_messages(rejected)), keep=["kafka_offset"])
    got = live.selectExpr("kafka_offset", "unix_micros(event_time)", "string(flight_date)", "airline", "delay_category").orderBy("kafka_offset")
    at = [dt.datetime(2025, 6, *when, tzinfo=dt.timezone.utc).timestamp() * 1e6 for when in ((1, 10), (5, 1, 2, 3))]
    assert list(map(tuple, got.collect())) == [
        (0, at[0], "2025-06-01", "AA", "Delayed"), (1, at[1], "2025-06-02", "UNKNOWN", "On time"), (2, at[1], "2025-06-03", "UNKNOWN", "On time")]
