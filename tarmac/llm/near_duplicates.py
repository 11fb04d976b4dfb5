"""Near-duplicate documents by MinHash with sequential Bayesian verification.

A document is the set of its distinct five-word shingles.  Two documents are linked
when their sets overlap by at least ``threshold`` percent of their union.

1. Each text becomes MinHash bands and a signature.  Texts with equal sets are one from here on.
2. Documents that share a band are candidates.
3. The signature splits the range of hash values into ``BINS`` bins and keeps a byte of
   the smallest value in each.  Candidates are compared one batch of bins after another;
   a pair goes as soon as the posterior bound on its similarity, ``CERTAINTY`` standard
   deviations above what was seen, is below the threshold.
4. Survivors are checked on their full shingle sets.  First come pairs that tie each
   group together with few checks, then every surviving pair still in two components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import connected_components, pair_tiles, stored
from tarmac.llm.words import MULTIPLIER, WordHashes, lists, mix, shingles, signed, sorted_groups, texts_of

SHINGLE_WORDS = 5
THRESHOLD = 75
#: A pair at the threshold shares none of 32 bands of 4 values with a chance of 0.000005.
BANDS, BAND_VALUES = 32, 4
#: The first pass, which ties groups together, does with the first bands.
TYING_BANDS = 8
BINS, BATCH = 512, 128
#: A true link is ruled out with a chance of about 0.00001.
CERTAINTY = 4.3
TILE_ROWS = 1024


def near_duplicates(documents: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """One row per document with its group of near duplicates.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable by links)
    and kept (whether the document is the one that stands for its group).

    A null, empty or blank text has no shingles, is linked with nothing and is kept.  A
    text of fewer than five words is one shingle.  Rows with the same doc_id are one
    document.  Rows without a doc_id are matched to equal texts only; if there is none,
    their component_id is null and they are kept.  Other columns are not looked at.
    """
    sketches = stored(documents.select("doc_id", "text").mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>, signature binary"), "sketches")
    nodes = stored(
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest").agg(
            F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.min_by("buckets", "doc_id").alias("buckets"),
            F.min_by("signature", "doc_id").alias("signature")), "nodes")
    signatures = nodes.select("node", "n_shingles", "signature")
    members = stored(in_shared_bands(nodes), "bands")

    tying = surviving_pairs(members.where(F.col("band") < TYING_BANDS).withColumn("component", F.col("node")), signatures, threshold, tying_only=True)
    links = stored(confirmed(stored(tying.distinct(), "pairs"), documents, threshold), "links")
    components = connected_components(links)

    apart = members.join(components, members.node == components.id, "left").select(
        "band", "bucket", "node", F.coalesce("component_id", "node").alias("component"))
    open_buckets = apart.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = stored(apart.join(open_buckets.select("bucket"), "bucket", "left_semi"), "bands")
    rest = surviving_pairs(apart, signatures, threshold, tying_only=False)
    links = links.union(confirmed(stored(rest.distinct(), "pairs"), documents, threshold))
    components = connected_components(links)

    groups = nodes.join(components, nodes.node == components.id, "left").select(
        "digest", F.coalesce("component_id", "node").alias("component_id"))
    result = sketches.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


@cache
def permutations() -> tuple[np.ndarray, np.ndarray]:
    """Factors and offsets of the hash functions, the same in every task."""
    random = np.random.default_rng(20_240_501)
    return (random.integers(0, 2**31, BANDS * BAND_VALUES, np.uint32) * np.uint32(2) + np.uint32(1),
            random.integers(0, 2**32, BANDS * BAND_VALUES, np.uint32))


def minhash(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash function."""
    factors, offsets = permutations()
    least = np.full(BANDS * BAND_VALUES, 0xFFFFFFFF, np.uint32)
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), 2048):
        part = values[start:start + 2048] * factors[:, None]
        part += offsets[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def binned(hashes: np.ndarray) -> np.ndarray:
    """A byte (1 to 255) of the smallest hash in each bin, 0 in an empty one; ``hashes`` are sorted."""
    bins = hashes // np.uint64(2**64 // BINS)
    first = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]][:len(bins)])
    signature = np.zeros(BINS, np.uint8)
    signature[bins[first].astype(np.int64)] = hashes[first] % np.uint64(255) + np.uint64(1)
    return signature


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size and digest, band buckets, and the signature with a short tag of each bucket, of each text."""
    hashes = WordHashes()
    for batch in filter(len, batches):
        sets = [shingles(hashes.of(text.lower().split()), SHINGLE_WORDS) for text in texts_of(batch, "text")]
        least = np.stack([minhash(values) for values in sets])
        buckets = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sets), BANDS))
        for value in np.moveaxis(least.reshape(-1, BANDS, BAND_VALUES), 2, 0):
            buckets = mix(buckets * MULTIPLIER + value)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").cast(pa.int64()),
            pa.array([len(values) for values in sets], pa.int64()),
            pa.array([xxhash.xxh3_128_digest(values) for values in sets], pa.binary()),
            lists(list(signed(buckets)), pa.int64()),
            pa.array([binned(values).tobytes() + tags.tobytes() for values, tags in zip(sets, buckets.astype(np.uint32))], pa.binary()),
        ], ["doc_id", "n_shingles", "digest", "buckets", "signature"])


def in_shared_bands(nodes: DataFrame) -> DataFrame:
    """(band, bucket, node) for the buckets with at least two documents."""
    banded = nodes.select("node", F.posexplode("buckets").alias("band", "bucket"))
    shared = banded.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    return banded.join(shared.select("bucket"), "bucket").select("band", "bucket", "node")


def surviving_pairs(members: DataFrame, signatures: DataFrame, threshold: int, tying_only: bool) -> DataFrame:
    """Candidate pairs (a, b) from different components that their signatures do not rule out."""
    tiles = pair_tiles(members, "bucket", "node", TILE_ROWS).join(signatures, "node").select(
        "tile", "side", "band", "node", "component", "n_shingles", "signature")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        for tile in sorted_groups(batches, "tile"):
            found.append(tile_pairs(tile, threshold / 100, tying_only))
            if sum(map(len, found)) > 50_000:
                yield pairs_batch(found)
                found = []
        yield pairs_batch(found)

    return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "a bigint, b bigint")


def pairs_batch(found: list[np.ndarray]) -> pa.RecordBatch:
    pairs = np.concatenate([np.empty((0, 2), np.int64), *found])
    return pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=1)), pa.array(pairs.max(axis=1))], ["a", "b"])


def tile_pairs(tile: pa.Table, threshold: float, tying_only: bool) -> np.ndarray:
    """The surviving pairs of one tile, or those of them that tie its rows together."""
    nodes, sides, components, sizes = (tile.column(name).to_numpy() for name in ("node", "side", "component", "n_shingles"))
    packed = np.frombuffer(b"".join(tile.column("signature").to_pylist()), np.uint8).reshape(len(nodes), -1)
    signatures, tags = packed[:, :BINS], packed[:, BINS:].copy().view(np.uint32)
    first = np.arange(len(nodes)) if sides.min() == sides.max() else np.flatnonzero(sides == sides.min())
    second = first if len(first) == len(nodes) else np.flatnonzero(sides != sides.min())
    band = tile.column("band")[0].as_py()
    pairs, similarities = [], []
    for start in range(0, len(first), 64):
        i, j = (index.ravel() for index in np.meshgrid(first[start:start + 64], second, indexing="ij"))
        apart = (components[i] != components[j]) & (np.minimum(sizes[i], sizes[j]) >= threshold * np.maximum(sizes[i], sizes[j]))
        if first is second:
            apart &= i < j
        i, j = i[apart], j[apart]
        equal, seen = np.zeros(len(i)), np.zeros(len(i))
        for values in (slice(k, k + BATCH) for k in range(0, BINS, BATCH)):
            left, right = signatures[i, values], signatures[j, values]
            filled = (left | right) > 0
            equal += ((left == right) & filled).sum(axis=1)
            seen += filled.sum(axis=1)
            alive = equal + 1 >= least_equal(seen, sizes[i] + sizes[j], threshold)
            i, j, equal, seen = i[alive], j[alive], equal[alive], seen[alive]
        pairs.append(np.stack([i, j], axis=1))
        similarities.append(equal / np.maximum(seen, 1))
    pairs, similarities = np.concatenate(pairs), np.concatenate(similarities)
    if tying_only:
        pairs = tying(pairs, similarities, len(nodes))
    elif len(pairs):
        # A pair that shares several bands is reported by the first of them.
        pairs = pairs[(tags[pairs[:, 0]] == tags[pairs[:, 1]]).argmax(axis=1) == band]
    return nodes[pairs]


def least_equal(seen: np.ndarray, sizes: np.ndarray, threshold: float) -> np.ndarray:
    """The fewest equal bins with which a pair can still be a link.

    Filled bins are a sample, without replacement, of the union of both sets, which at
    the threshold has ``sizes / (1 + threshold)`` members; the more of it has been seen,
    the narrower the bound.
    """
    unseen = np.clip(1 - seen * (1 + threshold) / sizes, 0.1, 1)
    return threshold * seen - CERTAINTY * np.sqrt(seen * threshold * (1 - threshold) * unseen)


def tying(pairs: np.ndarray, similarities: np.ndarray, rows: int) -> np.ndarray:
    """Stars around the best-connected rows, at most one pair for each row."""
    if len(pairs) < 2:
        return pairs
    close = np.zeros((rows, rows), np.float32)
    close[pairs[:, 0], pairs[:, 1]] = close[pairs[:, 1], pairs[:, 0]] = similarities
    free, chosen = np.ones(rows, bool), []
    degree = (close > 0).sum(axis=1)
    while degree.max() > 0:
        hub = int((degree + close.max(axis=1) / 2).argmax())
        leaves = np.flatnonzero((close[hub] > 0) & free)
        chosen.append(np.stack([np.full(len(leaves), hub), leaves], axis=1))
        free[leaves] = False
        degree = degree - (close[:, leaves] > 0).sum(axis=1)
        degree[hub] = 0
    return np.concatenate(chosen)


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        sets = [signed(shingles(hashes.of(text.lower().split()), SHINGLE_WORDS)) for text in texts_of(batch, "text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), lists(sets, pa.int64())], ["id", "shingles"])


def confirmed(pairs: DataFrame, documents: DataFrame, threshold: int) -> DataFrame:
    """The pairs whose full shingle sets overlap enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(
        full_sets, "id bigint, shingles array<bigint>"), "sets")
    left, right = (sets.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}")) for name in ("a", "b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", (F.size("set_a") + F.size("set_b")).alias("total"), common.alias("common"))
        .where(100 * F.col("common") >= threshold * (F.col("total") - F.col("common")))
        .select("a", "b")
    )
