"""Text quality by gradient-boosted trees over statistics of the text.

The statistics are computed where the texts are; only those of a bounded sample of
labelled documents are collected, and the trees are grown on them with histograms.  Each
tree is complete, so it flattens into arrays and a whole batch walks down at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import lists, texts_of

#: Labelled documents that the trees are grown on, at most.
SAMPLE_ROWS = 20_000
TREES, DEPTH, BINS, LEARNING_RATE = 60, 3, 32, 0.2
#: A split needs this much weight on both sides, and leaves are drawn towards zero.
LEAST_WEIGHT, SHRINKAGE = 1.0, 1.0

_BYTES = np.arange(256)
#: For each statistic of characters, which bytes count.
CLASSES = np.stack([
    np.isin(_BYTES, list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")), np.isin(_BYTES, list(b"abcdefghijklmnopqrstuvwxyz")),
    np.isin(_BYTES, list(b"0123456789")), np.isin(_BYTES, list(b" \t")), _BYTES == 10, np.isin(_BYTES, list(b".,;:?'\"")),
    _BYTES == 33, np.isin(_BYTES, list(b"#$%&*@^~=+")), np.isin(_BYTES, list(b"|<>{}[]\\/_")), _BYTES >= 128,
], axis=1).astype(np.float64)


def statistics(text: bytes) -> list[float]:
    """Length, shares of character classes, word length and how much words and lines repeat."""
    size, words, lines = max(1, len(text)), text.split(), text.split(b"\n")
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ CLASSES / size
    count, distinct = max(1, len(words)), len(set(words))
    return [np.log1p(size), *shares, len(b"".join(words)) / count, distinct / count, np.log1p(count) - np.log1p(distinct),
            len(set(lines)) / len(lines), count / len(lines)]


@dataclass
class Trees:
    """Complete trees as arrays: node n has the children 2n + 1 and 2n + 2."""

    base: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        total, each = np.full(len(rows), self.base), np.arange(len(rows))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[each, features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def grown(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Fit the trees to the log loss.  Without rows of both labels, every score is their mean."""
    mean = np.clip(labels.mean() if len(labels) else 0.5, 0.001, 0.999)
    base, inner = float(np.log(mean / (1 - mean))), 2**DEPTH - 1
    trees = Trees(base, *(np.zeros((0, inner), kind) for kind in (np.int64, np.float64)), np.zeros((0, inner + 1)))
    if len(np.unique(labels)) < 2:
        return trees
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f]) for f in range(rows.shape[1])], axis=1)
    columns = binned + np.arange(rows.shape[1]) * BINS
    total = np.full(len(rows), base)
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        gradients, weights = labels - chance, chance * (1 - chance)
        features, cuts, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(rows), np.int64)
        for parent in range(inner):
            here = np.flatnonzero(node == parent)
            feature, cut = best_split(columns[here], gradients[here], weights[here], rows.shape[1])
            if feature >= 0:
                features[parent], cuts[parent] = feature, edges[cut, feature]
            node[here] = 2 * parent + 1 + (rows[here, features[parent]] > cuts[parent])
        leaf = node - inner
        values = LEARNING_RATE * np.bincount(leaf, gradients, inner + 1) / (np.bincount(leaf, weights, inner + 1) + SHRINKAGE)
        total += values[leaf]
        trees = Trees(base, np.vstack([trees.features, features]), np.vstack([trees.cuts, cuts]), np.vstack([trees.leaves, values]))
    return trees


def best_split(columns: np.ndarray, gradients: np.ndarray, weights: np.ndarray, features: int) -> tuple[int, int]:
    """The feature and bin edge that lower the loss most, or -1 where no split does."""
    sums = [np.bincount(columns.ravel(), np.repeat(values, features), features * BINS).reshape(features, BINS).cumsum(axis=1)
            for values in (gradients, weights)]
    (left, heavy), (whole, weight) = (part[:, :-1] for part in sums), (part[:, -1:] for part in sums)
    gain = left**2 / (heavy + SHRINKAGE) + (whole - left)**2 / (weight - heavy + SHRINKAGE) - whole**2 / (weight + SHRINKAGE)
    gain[(heavy < LEAST_WEIGHT) | (weight - heavy < LEAST_WEIGHT)] = 0
    feature, cut = np.unravel_index(gain.argmax(), gain.shape)
    return (int(feature), int(cut)) if gain[feature, cut] > 1e-9 else (-1, 0)


def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [np.array(statistics(text)) for text in texts_of(batch, "text")]
        yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.int32()), lists(rows, pa.float64())], ["label", "statistics"])


def trained(documents: DataFrame, labels: DataFrame) -> Trees:
    """Trees from labelled documents; ``labels`` has doc_id and label (0 or 1).

    Takes the first ``SAMPLE_ROWS`` labels in the order of a hash of doc_id.  Null labels are left out.
    """
    sample = labels.where("label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(SAMPLE_ROWS)
    rows = documents.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", "label")), "doc_id").select("text", "label")
    found = rows.mapInArrow(measured, "label int, statistics array<double>").toArrow()
    values = found.column("statistics").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    width = len(statistics(b""))
    order = np.lexsort([*values.reshape(-1, width).T, found.column("label").to_numpy()])
    return grown(values.reshape(-1, width)[order], found.column("label").to_numpy()[order])


def scored(documents: DataFrame, trees: Trees) -> DataFrame:
    """(doc_id, score): how likely a text is of good quality, from 0 to 1; null texts count as empty ones."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = np.array([statistics(text) for text in texts_of(batch, "text")])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(trees.scores(rows))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "doc_id bigint, score double")
