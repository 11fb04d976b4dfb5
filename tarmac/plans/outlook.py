"""Delay-outlook jobs over ``delay_scores``, ``outlook_requests`` and ``carriers``.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import outlook as O
from tarmac.session import run_dir
from tarmac.sources.predictions import load_predictions as _load
from tarmac.sources.tables import publish, read_table, schema_ddl, write_version


def preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, f"{data_dir.rstrip('/')}/delay_scores.parquet",
                 f"{data_dir.rstrip('/')}/delay_scores.csv")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outlook_requests")


def carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "carriers")


def load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return preds(spark, data_dir)


def outlook_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.outlook_kpis(preds(spark, data_dir))


def outlook_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.outlook_kpi_trend(preds(spark, data_dir))


def segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.segment_stats(preds(spark, data_dir), requests(spark, data_dir))


def delay_outlook(spark: SparkSession, data_dir: str, min_sample: int = O.MIN_SAMPLE) -> DataFrame:
    return O.delay_outlook(preds(spark, data_dir), requests(spark, data_dir), min_sample)


def outlook_report(spark: SparkSession, data_dir: str, min_sample: int = O.MIN_SAMPLE) -> DataFrame:
    p = preds(spark, data_dir)
    answers = O.delay_outlook(p, requests(spark, data_dir), min_sample)
    return O.outlook_report(answers, O.overall_mean(p), carriers(spark, data_dir))


def outlook_report_by_question(spark: SparkSession, data_dir: str, min_sample: int = O.MIN_SAMPLE) -> DataFrame:
    """The outlook card of every distinct question, with the number of requests that ask it."""
    p = preds(spark, data_dir)
    asked = O.questions(requests(spark, data_dir))
    answers = O.delay_outlook(p, asked, min_sample, keep=[*O.QUESTION_COLUMNS, "requests"])
    return O.outlook_report(answers, O.overall_mean(p), carriers(spark, data_dir))


def outlook_mart(spark: SparkSession, data_dir: str, table: str = "outlook_mart") -> DataFrame:
    """Replace the published statistics of all outlook groups, the catalog table ``table``."""
    path = write_version(O.outlook_mart(preds(spark, data_dir)), run_dir(spark, "outlook"), "outlook_mart",
                         ["level", "origin", "dest"])
    publish(spark, table, schema_ddl(spark.read.parquet(path)), path)
    return spark.table(table)


def delay_outlook_from_mart(spark: SparkSession, data_dir: str, table: str = "outlook_mart") -> DataFrame:
    """The answers of ``delay_outlook``, looked up in the published statistics, which are made first if there are none."""
    mart = spark.table(table) if spark.catalog.tableExists(table) else outlook_mart(spark, data_dir, table)
    return O.delay_outlook_from_mart(mart, requests(spark, data_dir))


def score_quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.score_quality_by_month(preds(spark, data_dir))


def outlook_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.outlook_choices(preds(spark, data_dir))


def block_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.block_curve(preds(spark, data_dir))


def day_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.day_curve(preds(spark, data_dir), requests(spark, data_dir))


def outlook_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.outlook_by_block(preds(spark, data_dir))


def outlook_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.outlook_by_weekday(preds(spark, data_dir))


def outlook_by_airline(spark: SparkSession, data_dir: str, min_n: int = 5000) -> DataFrame:
    return O.outlook_by_airline(preds(spark, data_dir), carriers(spark, data_dir), min_n)


def outlook_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.outlook_heatmap(preds(spark, data_dir))


def outlook_heatmap_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.outlook_heatmap_wide(preds(spark, data_dir))


def busiest_airports(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    return O.busiest_airports(preds(spark, data_dir), k)


def airline_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.airline_labels(preds(spark, data_dir), carriers(spark, data_dir))
