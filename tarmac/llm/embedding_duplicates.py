"""Near-duplicate vectors by products of int8 tiles with exact error bounds.

1. Some of the vectors serve as centres.  Each vector belongs to the cell of its closest
   centre, and cells are cut into blocks of bounded size.
2. Every two blocks meet in a tile, unless the angle between their centres less the
   radii of both cells proves that no two of their vectors reach the threshold.
3. A tile is multiplied in int8.  With x = q + e for each vector, where q is its quantised
   form, the product of two vectors differs from that of their quantised forms by at most
   |e1| + |q1| |e2|.  Only pairs for which this leaves the threshold open are multiplied
   again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import connected_components, stored, with_column
from tarmac.llm.words import sorted_groups

THRESHOLD = 0.95
#: Numbers in the vectors of a block, about; larger blocks are sent to fewer tiles.
BLOCK_NUMBERS = 2**21
#: Small tables have several cells too, so that tasks share the work.
LEAST_CELLS, MOST_CELLS = 8, 512
#: Rows and columns of a tile that are multiplied at once.
PIECE_ROWS = 2048


def vector_duplicates(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector with its links and its group of near duplicates.

    Returns vec_id, n_links (other vectors with a cosine of at least ``threshold``),
    component_id (the smallest vec_id reachable by links) and kept (whether the vector
    stands for its group).  All links are found; where few cells are far apart, the work
    grows with the square of the number of distinct vectors.

    Vectors that are null, empty or zero or that hold a null, NaN or infinity have no
    links, and vectors of different length are not compared.  Rows that repeat a vec_id
    are vectors of their own and share the group.  Rows without a vec_id are returned with
    no links, a null group and kept true.  Other columns, labels too, are not looked at.
    """
    rows = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    largest = F.array_max(F.transform("embedding", F.abs))
    usable = (F.size("embedding") > 0) & ~F.exists("embedding", F.isnull) & (largest > 0) & (largest < float("inf"))
    vectors = stored(rows.where(F.col("vec_id").isNotNull() & usable).groupBy("embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")).withColumn("vector", F.xxhash64("embedding")), "vectors")
    tiles = near_tiles(vectors, threshold)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in sorted_groups(batches, "tile"):
            yield tile_links(tile, threshold)

    found = stored(
        tiles.select("tile", "side", "vector", "node", "copies", "embedding").repartition("tile")
        .sortWithinPartitions("tile").mapInArrow(compare, "vector bigint, node bigint, links bigint, tied_to bigint"), "links")
    components = connected_components(found.where("node != tied_to").select(F.col("node").alias("a"), F.col("tied_to").alias("b")))
    links = found.groupBy("vector").agg(F.sum("links").alias("links"))
    groups = (
        vectors.join(links, "vector", "left")
        .join(components, F.col("node") == F.col("id"), "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component_id", "node").alias("component_id")))
    joined = rows.join(groups, "embedding", "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return joined.select(
        "vec_id", F.when(F.col("vec_id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("bigint").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def near_tiles(vectors: DataFrame, threshold: float) -> DataFrame:
    """The vectors with ``tile`` and ``side``, once for each tile in which their block meets another or itself."""
    spark = vectors.sparkSession
    numbers = vectors.agg(F.sum(F.size("embedding"))).first()[0] or 0
    chosen = vectors.orderBy("vector").limit(int(np.clip(numbers // BLOCK_NUMBERS, LEAST_CELLS, MOST_CELLS))).select("embedding").collect()
    centres = [unit(np.array([row.embedding]))[0] for row in chosen]
    of_length = {length: np.array([n for n, centre in enumerate(centres) if len(centre) == length]) for length in set(map(len, centres))}
    shared = spark.sparkContext.broadcast({length: (cells, np.array([centres[n] for n in cells])) for length, cells in of_length.items()})

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            closest = [closest_centre(vector.values.to_numpy(), shared.value) for vector in batch.column("embedding")]
            cells, angles = zip(*closest)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int32()), pa.array(angles, pa.float64())],
                                             [*batch.schema.names, "cell", "angle"])

    members = stored(vectors.mapInArrow(assign, with_column(vectors, cell="int", angle="double")), "cells").withColumn("length", F.size("embedding"))
    cells = stored(members.groupBy("length", "cell").agg(
        F.max("angle").alias("radius"), F.ceil(F.sum("length") / BLOCK_NUMBERS).cast("int").alias("blocks")), "cell-sizes")
    gaps = spark.createDataFrame(
        [(n, [angle(centre @ other) if len(centre) == len(other) else None for other in centres]) for n, centre in enumerate(centres)],
        "cell int, gaps array<double>")
    blocks = cells.withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumn("own", F.struct("cell", "block"))
    others = blocks.select("length", F.col("cell").alias("other_cell"), F.col("radius").alias("other_radius"), F.col("own").alias("other"))
    # The margin is far above what rounding does to three angles.
    apart = F.coalesce(F.get("gaps", "other_cell"), F.lit(0.0)) - F.col("radius") - F.col("other_radius") > angle(threshold) + 1e-6
    meetings = blocks.join(F.broadcast(gaps), "cell", "left").join(F.broadcast(others), "length").where(~apart).select(
        "length", "cell", "block", (F.col("own") > F.col("other")).cast("int").alias("side"),
        F.xxhash64("length", F.least("own", "other"), F.greatest("own", "other")).alias("tile"))
    placed = members.join(cells.select("length", "cell", "blocks"), ["length", "cell"]).withColumn(
        "block", F.pmod(F.xxhash64("vector"), "blocks").cast("int"))
    return placed.join(meetings, ["length", "cell", "block"])


def unit(vectors: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1, very large and very small ones too."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def angle(cosine: float) -> float:
    return float(np.arccos(np.clip(cosine, -1, 1)))


def closest_centre(vector: np.ndarray, centres: dict[int, tuple[np.ndarray, np.ndarray]]) -> tuple[int, float]:
    """The cell of a vector and its angle to the centre; cell -1 if no centre has its length."""
    if len(vector) not in centres:
        return -1, 0.0
    cells, directions = centres[len(vector)]
    cosines = directions @ unit(vector[None])[0]
    return int(cells[cosines.argmax()]), angle(cosines.max())


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 values, scale, length of the quantised vector and length of what it misses."""
    scales = np.abs(vectors).max(axis=1) / 127
    values = np.rint(vectors / scales[:, None]).astype(np.int8)
    restored = values * scales[:, None]
    return values, scales, np.linalg.norm(restored, axis=1), np.linalg.norm(vectors - restored, axis=1)


def close(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which unit vectors have a product of at least ``threshold``."""
    (a, scale_a, length_a, error_a), (b, scale_b, _, error_b) = quantised(left), quantised(right)
    # Sums of up to 1,000 products of int8 values are exact in single precision; scaling them adds less than ``rounding``.
    kind, rounding = np.float32 if left.shape[1] <= 1000 else np.float64, 1e-6
    products = a.astype(kind) @ b.astype(kind).T
    products *= scale_a.astype(kind)[:, None]
    products *= scale_b.astype(kind)
    i, j = np.nonzero(products >= threshold - error_a.max() - length_a.max() * error_b.max() - 2 * rounding)
    near, bounds = products[i, j].astype(float), error_a[i] + length_a[i] * error_b[j] + rounding
    result = np.zeros(products.shape, bool)
    result[i, j] = near - bounds >= threshold
    unsure = np.flatnonzero((near - bounds < threshold) & (near + bounds >= threshold))
    for start in range(0, len(unsure), 50_000):
        some = unsure[start:start + 50_000]
        result[i[some], j[some]] = np.einsum("ij,ij->i", left[i[some]], right[j[some]]) >= threshold
    return result


def connected(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` members, the first one that it is connected to by the pairs (a, b)."""
    first, before = np.arange(count), None
    while before is None or (first != before).any():
        before = first.copy()
        np.minimum.at(first, a, before[b])
        np.minimum.at(first, b, before[a])
        first = first[first]
    return first


def tile_links(tile: pa.Table, threshold: float) -> pa.RecordBatch:
    """For each vector with links in a tile, their number and the smallest vector it is tied to."""
    nodes, copies, sides = (tile.column(name).to_numpy() for name in ("node", "copies", "side"))
    vectors = unit(tile.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(nodes), -1))
    across = sides.min() != sides.max()
    left, right = (np.flatnonzero(sides == side) for side in (sides.min(), sides.max()))
    links, ties = np.zeros(len(nodes), np.int64), [np.empty((2, 0), np.int64)]
    for top in range(0, len(left), PIECE_ROWS):
        for start in range(0 if across else top, len(right), PIECE_ROWS):
            i, j = np.nonzero(close(vectors[left[top:top + PIECE_ROWS]], vectors[right[start:start + PIECE_ROWS]], threshold))
            i, j = left[top + i], right[start + j]
            if not across:
                i, j = i[i < j], j[i < j]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            # One tie for each vector says as much about groups as all links of a piece, which may be millions.
            first = connected(i, j, len(nodes))
            tied = np.flatnonzero(first != np.arange(len(nodes)))
            ties.append(np.stack([tied, first[tied]]))
    first = connected(*np.concatenate(ties, axis=1), len(nodes))
    smallest = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(smallest, first, nodes)
    own = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays(
        [tile.column("vector").combine_chunks().take(pa.array(own)), pa.array(nodes[own]), pa.array(links[own]), pa.array(smallest[first[own]])],
        ["vector", "node", "links", "tied_to"])
