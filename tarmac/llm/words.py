"""Words of a text and 64-bit hashes of word runs, for operators that compare texts by what they share.

Words are the runs of bytes between ASCII white space; texts are handled as UTF-8
bytes, so nothing depends on a platform's idea of white space or of upper case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembered for the frequent ones; it starts afresh when full."""

    def __init__(self, limit: int = 250_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive words, by the position of its first word.

    Runs are put together from runs of 1, 2, 4 and so on words.
    """
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total, done, width = np.full(count, length, np.uint64), 0, 1
    while True:
        factor = np.uint64(pow(int(MULTIPLIER), width, 2**64))
        if length & width:
            total = total * factor + hashes[done:done + count]
            done += width
        if done == length:
            return mix(total)
        hashes = hashes[:-width] * factor + hashes[width:]
        width *= 2


def shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of the word runs; a text with fewer words is one run, an empty one has none."""
    return np.unique(run_hashes(hashes, min(length, len(hashes)))) if len(hashes) else hashes


def texts_of(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column's texts as UTF-8 bytes; a null text is empty."""
    return [text or b"" for text in batch.column(column).cast(pa.binary()).to_pylist()]


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's ``bigint``."""
    return values.view(np.int64)


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One Arrow list for each array."""
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(value) for value in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Consecutive rows with one key value as one table, across batches; the input is sorted by the key."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        if rest and rest[0].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(rest)
            rest = []
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if rest and start:
                yield pa.Table.from_batches(rest)
                rest = []
            rest.append(batch.slice(start, end - start))
    if rest:
        yield pa.Table.from_batches(rest)
