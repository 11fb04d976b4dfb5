"""The stored live tables: retention, merging by date, retries, and the dashboard read from them."""

from __future__ import annotations

import datetime as dt

import pytest

from tarmac.operators import events as E
from tarmac.plans import live as P
from tests.conftest import data_dir
from tests.test_live import _event, _messages


def _batch(spark, *times):
    return _messages(spark, [_event(event_time=time) for time in times])


def _times(tables, spark):
    return sorted((row.batch, str(row.event_time)) for row in tables.live_rows(spark).collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_dashboard_shows_the_panels(spark, scale, tmp_path):
    data = data_dir(scale)
    shown = {(row.panel, row.item): row.value for row in P.live_dashboard(spark, data, root=str(tmp_path)).collect()}
    assert shown["live_flight_count", ""] == P.live_flight_count(spark, data).first()[0]
    assert shown["live_cancellation_rate", ""] == P.live_cancellation_rate(spark, data).first()[0]
    for row in P.live_cancellation_rate_by_airline(spark, data).collect():
        assert shown["live_cancellation_rate_by_airline", row.airline] == row.cancellation_rate
    for row in P.live_volume(spark, data).collect():
        assert shown["live_volume", str(row.time)] == row.flights
    events = spark.read.parquet(f"{tmp_path}/latest_events/*")
    expected = P.latest_events(spark, data)
    assert events.exceptAll(expected).count() == 0 and events.count() == expected.count()


def test_rejected_messages_keep_their_reason(spark):
    # Broken messages made up for the test.
    values = ["{bad", "{} {}", "{}", _event(event_time="bad"), _event(flight_date=None), _event()]
    found = E.rejected_messages(_messages(spark, values)).orderBy("kafka_offset").collect()
    assert [row.reason for row in found] == ["not an object", "not an object", "event_time", "event_time", "flight_date"]
    assert [bytes(row.value).decode() for row in found] == values[:5]
