"""Delay-model jobs: train on history, score it, answer outlook requests from the scores."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import model as ML
from tarmac.operators import outlook as O
from tarmac.plans.history import fact_rows
from tarmac.session import run_dir
from tarmac.sources.tables import read_table


def _fit(spark: SparkSession, data_dir: str, root: str) -> tuple[str, DataFrame]:
    model, summary = ML.train(fact_rows(spark, data_dir))
    path = f"{root.rstrip('/')}/delay_model"
    model.write().overwrite().save(path)
    return path, summary


def train_delay_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fit the model on rows before 2025-07-01, save it, report held-out AUC."""
    _, summary = _fit(spark, data_dir, root or run_dir(spark, "model"))
    return summary


def score_flights(spark: SparkSession, data_dir: str, root: str | None = None,
                  model_path: str | None = None) -> DataFrame:
    """Score every labelled fact row and write the table the outlook reads."""
    root = root or run_dir(spark, "model")
    if model_path is None:
        model_path, _ = _fit(spark, data_dir, root)
    model = PipelineModel.load(model_path)
    out = f"{root.rstrip('/')}/predictions-{uuid.uuid4().hex}"
    ML.score(model, fact_rows(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def model_backed_outlook(spark: SparkSession, data_dir: str, min_sample: int = O.MIN_SAMPLE) -> DataFrame:
    """Train, score, then answer the outlook requests from the fresh scores."""
    scored = score_flights(spark, data_dir)
    return O.delay_outlook(scored, read_table(spark, data_dir, "outlook_requests"), min_sample)
