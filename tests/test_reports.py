"""Reports over the alert, the scored flights and the history."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tarmac.operators import live as L
from tarmac.operators import outlook as O
from tarmac.plans import live, outlook
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_incident_minutes_are_the_alerting_ticks(spark, scale):
    ticks = live.delay_alert(spark, data_dir(scale)).where("state = 'Alerting'").count()
    assert (live.alert_incidents(spark, data_dir(scale)).agg(F.sum("minutes")).first()[0] or 0) == ticks


def test_score_quality_of_a_small_month(spark):
    day = dt.date(2025, 3, 1)
    scores = [(day, 0.6, 1), (day, 0.3, 1), (day, 0.3, 0), (day, 0.1, 0), (day, 0.9, None), (dt.date(2025, 4, 1), 0.5, 1)]
    found = O.score_quality_by_month(
        spark.createDataFrame(scores, "FlightDate date, delay_probability double, actual_delayed int")).collect()
    assert tuple(found[0]) == pytest.approx((2025, 3, 4, 0.325, 0.5, 0.1875, 0.875))
    assert tuple(found[1]) == (2025, 4, 1, 0.5, 1.0, 0.25, None)


def test_score_quality_against_all_pairs(spark):
    data = data_dir("sf0.001")
    scores = outlook.preds(spark, data).toPandas().dropna(subset=["actual_delayed"])
    scores["month"] = [(day.year, day.month) for day in scores.FlightDate]
    for row in outlook.score_quality_by_month(spark, data).collect():
        month = scores[scores.month == (row.year, row.month)]
        late, punctual = (month[month.actual_delayed == label].delay_probability.to_numpy() for label in (1, 0))
        pairs = late[:, None] - punctual[None, :]
        assert row.n == len(month) and row.auc == pytest.approx(((pairs > 0) + (pairs == 0) / 2).mean())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_questions_give_each_request_its_report(spark, scale):
    data = data_dir(scale)
    asked, report = outlook.requests(spark, data), outlook.outlook_report(spark, data)
    answers = outlook.outlook_report_by_question(spark, data)
    assert answers.agg(F.sum("requests")).first()[0] == asked.count()
    same = [asked[name].eqNullSafe(answers[name]) for name in O.QUESTION_COLUMNS]
    given = asked.join(answers, same).select("request_id", *[asked[name] for name in O.QUESTION_COLUMNS], *answers.columns[6:])
    rounded = [F.round(name, 9).alias(name) if kind == "double" else name for name, kind in report.dtypes]
    assert given.columns == report.columns
    assert given.select(rounded).exceptAll(report.select(rounded)).count() == 0 == report.count() - given.count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_mart_holds_every_outlook_answer(spark, scale):
    data = data_dir(scale)
    mart = outlook.outlook_mart(spark, data, "outlook_groups").alias("mart")
    assert spark.table("outlook_groups").count() == mart.count()
    assert mart.where("level = 5 AND dow IS NULL").agg(F.sum("n")).first()[0] == outlook.preds(spark, data).count()
    answers = outlook.delay_outlook(spark, data).where("level IS NOT NULL").alias("answer")
    used = {"airline": [1], "dest": [1, 2, 3], "block": [1, 2, 4]}
    same = [F.col("mart.level") == F.col("answer.level"), F.col("mart.origin") == F.col("answer.origin"),
            F.col("mart.dow").eqNullSafe(F.col("answer.dow"))]
    same += [F.col(f"mart.{name}").eqNullSafe(F.when(F.col("answer.level").isin(levels), F.col(f"answer.{name}")))
             for name, levels in used.items()]
    found = answers.join(mart, same).where("mart.n = answer.n AND abs(mart.p - answer.p) < 1e-9")
    assert found.count() == answers.count()


def test_live_rates_beside_the_usual_ones(spark):
    columns = "origin string, dep_time_blk string, dep_delay double, cancelled int"
    now = [("ATL", "0600-0659", 15.0, 0), ("ATL", "0600-0659", None, 0), ("ATL", "0600-0659", 1.0, 0),
           ("ATL", "0600-0659", 90.0, 1), ("SEA", "0700-0759", 20.0, 0), (None, "0700-0759", 20.0, 0)]
    past = [("ATL", "0600-0659", 30.0, 0)] * 2 + [("ATL", "0600-0659", 14.9, 0)]
    found = L.against_history(spark.createDataFrame(now, columns), spark.createDataFrame(past, columns)).orderBy("origin")
    assert [tuple(row) for row in found.collect()] == [
        ("ATL", "0600-0659", 3, 33.33, 3, 66.67, -33.33), ("SEA", "0700-0759", 1, 100.0, 0, None, None)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_live_against_history_counts_all_live_flights(spark, scale):
    rows = live.expire_live(spark, data_dir(scale)).where("cancelled = 0 AND origin IS NOT NULL AND dep_time_blk IS NOT NULL")
    assert live.live_against_history(spark, data_dir(scale)).agg(F.sum("live_flights")).first()[0] == rows.count()
