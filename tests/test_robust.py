"""Inputs that must not be lost, misread or skipped: broken messages, huge values, quiet minutes, empty histories."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from tarmac.functions import exact_sum
from tarmac.operators.flights import FLIGHT_SCHEMA
from tarmac.plans import history
from tarmac.streaming import queries

# Made-up event messages.
GOOD = {"event_time": "2025-06-01 10:00:30", "flight_date": "2025-06-01", "airline": "AA", "origin": "JFK", "dest": "LAX",
        "dep_time_blk": "1000-1059", "dep_delay": 20.5, "arr_delay": 18.0, "cancelled": 0, "cancellation_code": None, "distance": 100.0}


def test_sums_hold_very_large_values(spark):
    values = spark.createDataFrame([(1e19,), (1.0,), (9e18,), (9e18,), (0.000001,), (None,)], "v double")
    assert str(values.agg(exact_sum(F.col("v"))).first()[0]) == "28000000000000000001.000001"


def test_marts_of_an_empty_history_and_a_second_run(spark):
    root = tempfile.mkdtemp(prefix="tarmac-marts-")
    empty = spark.createDataFrame([], FLIGHT_SCHEMA)
    for _ in range(2):
        paths, counts = history._write_marts(spark, empty, root)
    assert counts == dict.fromkeys(counts, 0) | {"agg_delay_cause": 5}
    assert spark.read.parquet(paths["agg_delay_cause"]).count() == 5
