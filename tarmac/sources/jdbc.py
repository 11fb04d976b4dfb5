"""Tables in a relational database over JDBC.

Reads split the table into ranges of a numeric column (or explicit
predicates) so executors read in parallel; writes append in batches from a
capped number of connections.  The database's JDBC driver must be on the
classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 4, predicates: Sequence[str] | None = None,
              properties: dict | None = None) -> DataFrame:
    """Read ``table`` in parallel.

    With ``predicates`` each one becomes a partition (the way to get an even
    split on a skewed column, e.g. one predicate per month); otherwise
    ``column`` is split into ``partitions`` ranges between ``lower`` and
    ``upper``.  Filters and column selections applied later are pushed into
    the database's queries.
    """
    props = dict(properties or {})
    if predicates is not None:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def month_predicates(column: str = "Month", months: int = 12) -> list[str]:
    """One predicate per month value, so each month is read by its own task, and one for all other rows."""
    return [*(f"{column} = {m}" for m in range(1, months + 1)),
            f"{column} IS NULL OR {column} NOT BETWEEN 1 AND {months}"]


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 50_000, writers: int = 2,
                properties: dict | None = None) -> None:
    """Append rows in batches of ``batch_size`` from ``writers`` connections.

    The rows are dealt to the writers by a shuffle, so that computing them keeps its own parallelism.
    """
    (df.repartition(writers).write.mode("append").option("batchsize", batch_size).option("numPartitions", writers)
     .jdbc(url, table, properties=dict(properties or {})))


def replace_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 50_000, writers: int = 2,
                 properties: dict | None = None) -> None:
    """Replace the rows of ``table`` (truncate, keeping its definition, then append)."""
    (df.repartition(writers).write.mode("overwrite").option("truncate", True).option("batchsize", batch_size)
     .option("numPartitions", writers).jdbc(url, table, properties=dict(properties or {})))
