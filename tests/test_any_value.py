"""Very large numbers, times with a line break after them, alerts with any pending period, and tables that change together."""

from __future__ import annotations

import datetime as dt
import json
import random
import sys
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tarmac.functions import full_sum, round_mean, total
from tarmac.operators import metrics, outlook
from tarmac.operators.flights import enrich_flights
from tarmac.plans import outlook as outlook_plans
from tarmac.plans.monthly import load_monthly_files, loaded_files, stored_facts
from tarmac.sources import versions
from tests.test_monthly import listed, write

HUGE = [1e20, 1e25, 1e29, 1e33, -3e40, 1e300, 1.7e308]


@pytest.mark.parametrize("values", [[value, 5.0] for value in HUGE] + [HUGE, [1e15, 0.25], [9e15, 1.0, 2.0], [1.7e308] * 3, [4.005, 4.005], [None]])
def test_means_of_any_finite_values(spark, values):
    found = spark.createDataFrame([(value,) for value in values], "v double").agg(
        round_mean(full_sum(F.col("v")), F.count("v"), 2).alias("mean"), total(full_sum(F.col("v"))).alias("total")).first()
    known = [Fraction(value) for value in values if value is not None]
    if not known:
        assert tuple(found) == (None, 0)
        return
    assert found.mean == pytest.approx(float(sum(known) / len(known)), rel=1e-12, abs=0.006)
    assert found.total == (pytest.approx(float(sum(known)), rel=1e-12) if abs(sum(known)) <= sys.float_info.max else float("inf"))


START = dt.datetime(2025, 6, 1, 23, 40)


def made_up_rates(seed: int) -> list[float | None]:
    """Three days and a bit of rates, one breach longer than a day, and gaps."""
    draw = random.Random(seed)
    rates = []
    while len(rates) < 2000:
        rates += [draw.choice([None, 10.0, 36.0, 36.0, 41.5])] * draw.choice([1, 1, 2, 5, 40])
    return rates[:900] + [50.0] * 1500 + rates[900:]


def test_outlook_from_the_published_mart(spark, sf0001, sf001, odd):
    for folder in (sf001, sf0001, odd):
        mart = outlook_plans.outlook_mart(spark, folder, "outlook_mart_test")
        assert mart.count() == outlook.outlook_mart(outlook_plans.preds(spark, folder)).count()
        answers = outlook_plans.delay_outlook_from_mart(spark, folder, "outlook_mart_test").toPandas().sort_values("request_id", ignore_index=True)
        wanted = outlook_plans.delay_outlook(spark, folder).toPandas().sort_values("request_id", ignore_index=True)
        assert answers["level"].equals(wanted["level"]) and answers["n"].equals(wanted["n"]) and answers["exact"].equals(wanted["exact"])
        assert (answers[["p", "a"]] - wanted[["p", "a"]]).abs().max().max() < 1e-12


def test_a_load_reads_new_files_and_stored_sums_only(spark, tmp_path):
    history = str(tmp_path / "history")
    write(tmp_path / "csv", "2024/flights 01+%.csv")
    load_monthly_files(spark, str(tmp_path / "csv"), history)
    first = listed(stored_facts(spark, history))
    for folder in versions.published_folders(spark, history)["flights"]:
        spark.range(1).select(F.lit("no fact row").alias("Year")).write.mode("overwrite").parquet(folder)
    write(tmp_path / "csv", "2024/flights_02.csv")
    load_monthly_files(spark, str(tmp_path / "csv"), history)
    assert sum(row.total_flights for row in spark.table("agg_month").collect()) == len(first) + 1 == 3


@pytest.mark.parametrize("step", range(13))
def test_a_failed_load_leaves_all_old_tables(spark, tmp_path, monkeypatch, step):
    """Whichever write or publication fails, readers find the tables of the load before; the next load succeeds."""
    history = str(tmp_path / "history")
    write(tmp_path / "csv", "2024/flights 01+%.csv")
    load_monthly_files(spark, str(tmp_path / "csv"), history)
    write(tmp_path / "csv", "2024/flights_02.csv")

    def state():
        return (listed(loaded_files(spark, history)), stored_facts(spark, history).count(), versions.published_folders(spark, history),
                [listed(spark.table(mart)) for mart in metrics.MART_NAMES])

    before, calls = state(), []

    def failing(function):
        def call(*args, **kwargs):
            calls.append(function)
            if len(calls) == step + 1:
                raise OSError("made up for the test")
            return function(*args, **kwargs)
        return call

    with monkeypatch.context() as patch:
        patch.setattr("tarmac.plans.monthly.write_version", failing(versions.publish.__globals__["write_version"]))
        patch.setattr("tarmac.plans.monthly.write_sums", failing(load_monthly_files.__globals__["write_sums"]))
        patch.setattr("tarmac.plans.monthly.write_marts", failing(load_monthly_files.__globals__["write_marts"]))
        patch.setattr(versions, "publish", failing(versions.publish))
        patch.setattr(versions, "commit", failing(versions.commit))
        if step < 12:
            with pytest.raises(OSError):
                load_monthly_files(spark, str(tmp_path / "csv"), history)
            assert state() == before
    load_monthly_files(spark, str(tmp_path / "csv"), history)
    assert stored_facts(spark, history).count() == 3 == sum(row.total_flights for row in spark.table("agg_month").collect())
