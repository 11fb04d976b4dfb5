"""Documents dealt to weighted shards by a hash tree of regions, racks and shards.

At each level every child draws a number from a hash of the key and its own name, scaled
by its weight, and the smallest draw wins.  A child's share is its share of the weight.
When a shard is added, only draws of nodes whose weight grew change, and only in their
favour: keys move into those subtrees and nowhere else.

Everything here is a column expression or an aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shards of a rack and racks of a region.
RACK_SHARDS, REGION_RACKS = 4, 3
#: Rows of a shard that are numbered in one task, on average.
SLOT_ROWS = 500_000
LEAST_SLOT_GROUPS = 8


@dataclass(frozen=True)
class Node:
    name: str
    weight: float
    children: tuple[Node, ...] = ()
    shard: int = -1


def tree(weights: list[float]) -> Node:
    """Shards in the order of their numbers, four to a rack and three racks to a region.

    A shard that begins a new region therefore takes rows from all others and moves none between them.
    """
    nodes = [Node(f"shard {n}", weight, shard=n) for n, weight in enumerate(weights)]
    for level, width in (("rack", RACK_SHARDS), ("region", REGION_RACKS), ("all", max(1, len(nodes)))):
        groups = [tuple(nodes[start:start + width]) for start in range(0, len(nodes), width)]
        nodes = [Node(f"{level} {n}", sum(child.weight for child in group), group) for n, group in enumerate(groups)]
    return nodes[0]


def shard_of(key: Column, node: Node) -> Column:
    """The number of the shard below ``node`` that the key belongs to."""
    if not node.children:
        return F.lit(node.shard)
    if len(node.children) == 1:
        return shard_of(key, node.children[0])
    draws = [F.struct(draw(key, child).alias("draw"), F.lit(n).alias("child")) for n, child in enumerate(node.children)]
    chosen = F.least(*draws)["child"]
    if not node.children[0].children:
        return F.element_at(F.array(*(F.lit(child.shard) for child in node.children)), chosen + 1)
    result = F.when(chosen == 0, shard_of(key, node.children[0]))
    for n, child in enumerate(node.children[1:], 1):
        result = result.when(chosen == n, shard_of(key, child))
    return result


def draw(key: Column, node: Node) -> Column:
    """An exponentially distributed number, smaller the larger the weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(node.name)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return -F.log(uniform) / F.lit(node.weight)


def sharded(documents: DataFrame, weights: list[float]) -> DataFrame:
    """One row per document with its shard, and its place there.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard, slot (from 0
    without gaps in each shard) and grown_shard (the shard once there is one more, of
    average weight).

    A null text counts as empty.  doc_id alone decides the shard, so repeated ids share
    one; rows without a doc_id share one too.  Other columns are not looked at.
    """
    text, key = F.coalesce("text", F.lit("")), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1))
    grown = [*weights, sum(weights) / len(weights)]
    rows = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), shard_of(key, tree(weights)).alias("shard"),
        shard_of(key, tree(grown)).alias("grown_shard"))
    return with_slots(rows, documents.count(), len(weights))


def with_slots(rows: DataFrame, count: int, shards: int) -> DataFrame:
    """Number the rows of each shard: in small groups first, which then start where the ones before them end."""
    groups = max(LEAST_SLOT_GROUPS, -(-count // (SLOT_ROWS * shards)))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(groups)))
    sizes = rows.groupBy("shard", "part").count()
    starts = sizes.selectExpr(
        "shard", "part", "sum(count) OVER (PARTITION BY shard ORDER BY part) - count AS start")
    placed = rows.selectExpr(
        "*", "row_number() OVER (PARTITION BY shard, part ORDER BY doc_id, text_crc32, size) - 1 AS place")
    return placed.join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"), "grown_shard")
