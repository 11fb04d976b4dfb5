"""Reading input tables and publishing output tables.

Inputs are Parquet tables named ``<data_dir>/<name>.parquet``.  Outputs are
Parquet folders.  A published table is replaced by writing a complete new
version folder and only then pointing the catalog table at it, so readers
never see a half-written table and a failed job leaves the old version in
place.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether anything was written to ``path``; a path that cannot be read is an error."""
    try:
        return bool(spark.read.schema("_ int").parquet(path).inputFiles())
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows at ``path``, or none when nothing was written yet."""
    return spark.read.schema(schema).parquet(path) if is_written(spark, path) else spark.createDataFrame([], schema)


def write_version(df: DataFrame, root: str, name: str, sort_by: Sequence[str] = (),
                  global_sort: bool = False) -> str:
    """Write ``df`` as a new version folder of table ``name``; return its path.

    ``global_sort`` range-partitions on ``sort_by`` (one shuffle) so files hold
    disjoint, ordered key ranges and Parquet min/max statistics skip whole
    files on range filters.  Otherwise rows are only sorted within each task.
    """
    path = f"{root.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"
    out = df
    if sort_by:
        out = out.orderBy(*sort_by) if global_sort else out.sortWithinPartitions(*sort_by)
    out.write.mode("errorifexists").parquet(path)
    return path


def ensure_table(spark: SparkSession, name: str, schema: str, location: str) -> None:
    """Create the catalog table ``name`` over ``location`` if it does not exist."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet LOCATION '{location}'")


def publish(spark: SparkSession, name: str, schema: str, version_path: str) -> None:
    """Point table ``name`` at a fully written version folder (created if absent)."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version_path}'")
        spark.catalog.refreshTable(name)
    else:
        ensure_table(spark, name, schema, version_path)


def schema_ddl(df: DataFrame) -> str:
    """DDL column list of a DataFrame's schema."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
