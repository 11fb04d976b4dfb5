"""Delay model: probability that a flight arrives 15 or more minutes late.

An MLlib pipeline over values known before departure only (airline, origin,
destination, departure block, month, weekday, distance).  Categories are
indexed with ``handleInvalid="keep"`` so codes unseen in training, and nulls,
fall into a spare bucket instead of failing scoring.  Training runs
distributed (logistic regression with L-BFGS over tree aggregates); scoring
is a per-row ``transform`` with no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["Reporting_Airline", "Origin", "Dest", "DepTimeBlk", "Month", "DayOfWeek"]
NUMERIC = ["Distance"]
CUTOFF = dt.date(2025, 7, 1)
OUTPUT_COLUMNS = ["FlightDate", "Reporting_Airline", "Origin", "Dest", "DepTimeBlk", "delay_probability",
                  "actual_delayed"]


def labelled(facts: DataFrame) -> DataFrame:
    """Fact rows with a known arrival outcome, with the label and model inputs."""
    c = F.col
    return facts.where(c("ArrDel15").isNotNull()).select(
        "FlightDate", "Reporting_Airline", "Origin", "Dest", "DepTimeBlk",
        c("Month").cast("string").alias("Month_c"), c("DayOfWeek").cast("string").alias("DayOfWeek_c"),
        F.log1p(F.greatest(F.coalesce(c("Distance"), F.lit(0.0)), F.lit(0.0))).alias("log_distance"),
        F.when(c("ArrDel15") == 1, 1.0).otherwise(0.0).alias("label"),
    )


def pipeline(reg: float = 0.01, iterations: int = 30) -> Pipeline:
    inputs = ["Reporting_Airline", "Origin", "Dest", "DepTimeBlk", "Month_c", "DayOfWeek_c"]
    indexed = [f"{c}_idx" for c in inputs]
    encoded = [f"{c}_vec" for c in inputs]
    return Pipeline(stages=[
        StringIndexer(inputCols=inputs, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + ["log_distance"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=iterations),
    ])


def split(rows: DataFrame, cutoff: dt.date = CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Training rows before ``cutoff``, held-out rows from it on."""
    before = F.col("FlightDate") < F.lit(cutoff)
    return rows.where(before), rows.where(~before)


def _spread(rows: DataFrame) -> DataFrame:
    """Give the fit at least one partition per core.

    A large table already has many more partitions than cores and is left
    alone; a small one (a few files) would otherwise run every iteration on a
    couple of tasks.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if rows.rdd.getNumPartitions() < cores else rows


def train(facts: DataFrame, cutoff: dt.date = CUTOFF) -> tuple[PipelineModel, DataFrame]:
    """Fit on rows before ``cutoff``; return the model and (train_rows, test_rows, test_auc)."""
    # Fitting reads the rows several times (category indexing, regression,
    # evaluation, counts); persisting the narrow labelled rows, spilling to
    # disk when large, avoids re-parsing the raw text for each pass.
    rows = _spread(labelled(facts)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train_rows, test_rows = split(rows, cutoff)
        model = pipeline().fit(train_rows)
        scored = model.transform(test_rows)
        auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                            metricName="areaUnderROC", numBins=0).evaluate(scored)
        n_train, n_test = rows.agg(F.count_if(F.col("FlightDate") < F.lit(cutoff)),
                                   F.count_if(F.col("FlightDate") >= F.lit(cutoff))).first()
    finally:
        rows.unpersist()
    summary = rows.sparkSession.createDataFrame(
        [(n_train, n_test, float(auc))], "train_rows bigint, test_rows bigint, test_auc double")
    return model, summary


def score(model: PipelineModel, facts: DataFrame) -> DataFrame:
    """Every labelled fact row with its delay probability and observed outcome."""
    scored = model.transform(labelled(facts))
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "FlightDate", "Reporting_Airline", "Origin", "Dest", "DepTimeBlk",
        F.least(F.greatest(F.coalesce(p, F.lit(0.0)), F.lit(0.0)), F.lit(1.0)).alias("delay_probability"),
        F.col("label").cast("int").alias("actual_delayed"),
    )


def auc_of(scored: DataFrame, since: dt.date = CUTOFF) -> float:
    """Area under the ROC curve of delay_probability against actual_delayed from ``since`` on."""
    rows = scored.where(F.col("FlightDate") >= F.lit(since)).select(
        F.col("delay_probability").alias("rawPrediction"), F.col("actual_delayed").cast("double").alias("label"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0).evaluate(rows)
