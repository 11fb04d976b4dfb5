"""Loading the scored flights the delay outlook reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.outlook import PRED_COLUMNS, PRED_SCHEMA


def typed_predictions(df: DataFrame) -> DataFrame:
    """Exactly the seven prediction columns, cast to their types."""
    types = dict(f.strip().split(" ") for f in PRED_SCHEMA.split(","))
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in PRED_COLUMNS])


def load_predictions(spark: SparkSession, table: str, csv_fallback: str | None = None) -> DataFrame:
    """The predictions table if readable, else a header CSV export; error when neither exists.

    ``table`` is a catalog table name or a Parquet path.  The CSV export is
    read with inferred types, empty fields as null, and cast to the table's
    types.
    """
    try:
        is_path = "/" in table or ":" in table
        df = spark.read.parquet(table) if is_path else spark.table(table)
        return typed_predictions(df)
    except Exception as table_error:
        if csv_fallback is None:
            raise FileNotFoundError(f"predictions table {table!r} is not readable") from table_error
        try:
            csv = spark.read.option("header", True).option("inferSchema", True).csv(csv_fallback)
            return typed_predictions(csv)
        except Exception as csv_error:
            raise FileNotFoundError(
                f"neither predictions table {table!r} nor CSV export {csv_fallback!r} is readable") from csv_error
