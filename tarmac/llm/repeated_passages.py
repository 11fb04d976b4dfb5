"""Removal of passages that an earlier document already has, by joining hashed windows of words.

A window of ``WINDOW`` words is known if a document with a smaller doc_id has it.  Known
windows that follow each other word by word make up a factor, and the words of all factors
are removed.  The windows of a factor may come from different documents.

The index holds every window that can repeat, not every window of the corpus:

1. Texts with the same words are one from here on; the later ones go as a whole.
2. Each window is represented by its smallest hash of ``ANCHOR`` consecutive words, so
   equal windows have equal anchors.  About a fourth of all positions are anchors.
3. Only windows whose anchor occurs in at least two documents are hashed, and the index
   keeps the first document of each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored
from tarmac.llm.words import WordHashes, lists, run_hashes, signed, texts_of

WINDOW = 13
ANCHOR = 6
#: A window in more than one of so many places is common.
COMMON_WINDOWS = 5000


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """One row per document with the words that are left.

    Returns doc_id, n_words, n_removed and kept (the kept words, joined by one space).

    A null, empty or blank text has no words.  A text of fewer than 13 words keeps them
    all.  Rows with the same doc_id are one document and don't repeat each other; rows
    without a doc_id are returned whole and serve nobody as the earlier document.  Other
    columns are not looked at.
    """
    texts = documents.select("doc_id", "text")
    profile = stored(texts.mapInArrow(profiles, "doc_id bigint, n_words bigint, digest binary, anchors array<bigint>"), "anchors")
    first = profile.where(f"n_words >= {WINDOW} AND doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    first = stored(first, "texts")
    later = profile.join(first, "digest").where("doc_id > first_id").select("doc_id", F.lit(True).alias("copy"))
    whole = first.select(F.col("first_id").alias("doc_id")).distinct()

    anchors = profile.join(whole, "doc_id", "left_semi").select("doc_id", F.explode("anchors").alias("anchor"))
    # The anchors of a document are distinct, so a count says enough and moves less than the documents themselves.
    shared = anchors.groupBy("anchor").count().where("count > 1")
    marks = anchors.join(shared.select("anchor"), "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    windows = stored(
        texts.join(marks, "doc_id").mapInArrow(shared_windows, "doc_id bigint, position int, window bigint"), "windows")

    repeats = known_windows(windows).groupBy("doc_id").agg(F.collect_set("position").alias("positions"))
    found = stored(repeats.select("doc_id", "positions", F.lit(False).alias("copy")).unionByName(
        later.distinct().withColumn("positions", F.lit(None).cast("array<int>"))), "repeats")
    found = found.groupBy("doc_id").agg(F.max("copy").alias("copy"), F.first("positions", ignorenulls=True).alias("positions"))
    return texts.join(found, "doc_id", "left").mapInArrow(
        parsed, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def known_windows(windows: DataFrame) -> DataFrame:
    """The windows that a document with a smaller doc_id has too.

    The first documents of very common windows are broadcast, at most ``COMMON_WINDOWS`` of
    them, so that no task has to join all places of one window.
    """
    index = windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("places"))
    index, common = index.where("low < high"), F.col("places") > windows.count() / COMMON_WINDOWS
    marked = windows.join(F.broadcast(index.where(common).select("window", "low")), "window", "left")
    others = marked.where("low IS NULL").drop("low").join(index.where(~common).select("window", "low"), "window")
    return marked.where("low IS NOT NULL").unionByName(others).where("doc_id > low")


def window_anchors(hashes: np.ndarray) -> np.ndarray:
    """For each window of the text, the smallest anchor hash in it."""
    if len(hashes) < WINDOW:
        return np.empty(0, np.uint64)
    return sliding_window_view(run_hashes(hashes, ANCHOR), WINDOW - ANCHOR + 1).min(axis=1)


def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words, digest of the word sequence and distinct anchors of each text."""
    hashes = WordHashes()
    for batch in batches:
        counts, digests, anchors = [], [], []
        for text in texts_of(batch, "text"):
            words = text.split()
            counts.append(len(words))
            digests.append(xxhash.xxh3_128_digest(b" ".join(words)))
            anchors.append(signed(np.unique(window_anchors(hashes.of(words)))))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
            lists(anchors, pa.int64())], ["doc_id", "n_words", "digest", "anchors"])


def shared_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Position and hash of the windows whose anchor another document has too."""
    hashes = WordHashes()
    for batch in batches:
        for doc_id, text, anchors in zip(batch.column("doc_id"), texts_of(batch, "text"), batch.column("anchors")):
            values = hashes.of(text.split())
            positions = np.flatnonzero(np.isin(window_anchors(values).view(np.int64), anchors.values.to_numpy()))
            windows = run_hashes(values, WINDOW)[positions]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(positions), doc_id.as_py())), pa.array(positions, pa.int32()), pa.array(signed(windows)),
            ], ["doc_id", "position", "window"])


def factors(starts: np.ndarray) -> list[tuple[int, int]]:
    """The word spans (start, end) of the factors, from the sorted positions of known windows."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > 1)
    return list(zip(starts[np.r_[0, breaks + 1]].tolist(), (starts[np.r_[breaks, -1]] + WINDOW).tolist()))


def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words of all factors, or of the whole text where it is a copy."""
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, copy, positions in zip(texts_of(batch, "text"), batch.column("copy").to_pylist(), batch.column("positions")):
            words = text.split()
            left = np.full(len(words), not copy)
            if positions.is_valid:
                for start, end in factors(np.sort(positions.values.to_numpy())):
                    left[start:end] = False
            counts.append(len(words))
            removed.append(len(words) - int(left.sum()))
            kept.append(b" ".join(words if left.all() else [words[i] for i in np.flatnonzero(left)]))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
            pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])
