"""Intermediate tables in the cluster's shared folder, and what several operators do with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tarmac.session import run_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write the rows below ``spark.checkpoint.dir`` and read them back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    spark = frame.sparkSession
    path = run_dir(spark, f"llm-{name}")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def with_column(frame: DataFrame, **columns: str) -> StructType:
    """The schema of the rows with more columns, given by name and type."""
    added = [StructField(name, DataType.fromDDL(kind)) for name, kind in columns.items()]
    return StructType([*frame.schema.fields, *added])


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every id in ``links`` (columns a, b): the smallest id it is connected to.

    Alternates two steps until nothing changes: every neighbour larger than an id is
    hung on the smallest id around it, then every smaller one.  The number of rounds
    grows with the logarithm of a component's size, and no component is gathered in
    one task.  Ids without a link do not appear.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        larger = stored(larger, "links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(smaller.union(least).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
                edges.select("b", "b").distinct())
        before = now


def pair_tiles(members: DataFrame, key: str, member: str, rows: int) -> DataFrame:
    """Deal the members of each key into tiles in which every two of them meet.

    A key with more than ``rows`` members is cut into blocks, and each two blocks share
    one tile, so a very large group is spread over many tasks.  Adds ``tile`` and
    ``side`` (the member's block): a tile with one side compares all its rows, one with
    two sides only compares across.  Keys with a single member are left out.
    """
    sizes = members.groupBy(key).agg(F.ceil(F.count("*") / rows).alias("blocks"), F.count("*").alias("members"))
    return (
        members.join(sizes.where("members > 1").drop("members"), key)
        .withColumn("side", F.pmod(F.xxhash64(member), "blocks").cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, cast(blocks - 1 AS int))")))
        .withColumn("tile", F.xxhash64(key, F.least("side", "other"), F.greatest("side", "other")))
        .drop("other", "blocks")
    )
