"""The filter audit, whitening and fingerprints against plain Python versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import permutations

import numpy as np
import pytest

from tarmac.llm import filter_audit, fingerprints, queries, whitening

CLASHING = "fails int, digest int, first int, n int, place int, block int, at int, x int"


def made_up_texts(count: int) -> list[str | None]:
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefé", k=draw.randint(1, 12))) for _ in range(60)]
    texts: list[str | None] = [None, "", " \n", "A", "AB C", "字字 漢字かな交じり文", "x" * 3000]
    for _ in range(count):
        text = " ".join(draw.choices(words, k=draw.choice([3, 30, 49, 50, 51, 70, 300])))
        texts.append(draw.choice([text, text, text.upper(), text + " a&b", draw.choice(texts)]))
    return texts


def documents(spark, rows):
    return spark.createDataFrame([(*row, *range(8)) for row in rows], f"doc_id bigint, text string, source string, {CLASHING}").repartition(3)


def test_audit_equals_running_the_filters(spark):
    draw = random.Random(9)
    texts = made_up_texts(150)
    rows = [*((n, text, draw.choice(["a", "a", "b", None])) for n, text in zip(draw.sample(range(500), len(texts)), texts)),
            (None, "AB C", "b"), (None, "AB C", "b"), (501, "twice", "b"), (501, "twice", "b"), (501, "once", "b")]
    labels = [(doc_id, draw.choice([0, 1, None]), draw.choice([0, 1])) for doc_id in range(0, 500, 2)] + [(4, 1, 1), (None, 1, 1)]
    found = filter_audit.audited(documents(spark, rows), spark.createDataFrame(labels, "doc_id int, quality int, toxic int")).collect()
    first: dict[str, int] = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    tests = {
        "A": lambda doc_id, text, words: len(words) < 50, "B": lambda doc_id, text, words: 100 * len(set(words)) < 65 * len(words),
        "C": lambda doc_id, text, words: 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": lambda doc_id, text, words: re.search("[#$%&*|]", text),
        "E": lambda doc_id, text, words: doc_id is not None and first[text] < doc_id}
    good, toxic = ({doc_id for doc_id, *marks in labels if doc_id is not None and marks[n] == 1} for n in (0, 1))
    wanted = {}
    for part in ("a", "b", ""):
        own = [(doc_id, text or "", re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text, source in rows if (source or "") == part]
        fails = [{name for name, test in tests.items() if test(*row)} for row in own]
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = list(range(len(own)))
            for step, name in enumerate(order, 1):
                gone = [n for n in left if name in fails[n]]
                left = [n for n in left if name not in fails[n]]
                total[name] += len(gone)
                wanted[part, order, step] = [
                    len(left), len(gone), sum(name in names for names in fails) - len(gone), sum(names == {name} for names in fails),
                    sum(own[n][0] in good for n in gone), sum(own[n][0] in toxic for n in gone)]
        for (other, order, step), values in wanted.items():
            if other == part:
                values.append(total[order[step - 1]])
    assert {tuple(row)[:3]: list(row)[3:] for row in found} == wanted and len(found) == 3 * 600
    assert sum(values[2] for values in wanted.values()) > 0 < sum(values[3] for values in wanted.values())


def test_whitening_equals_a_full_decomposition(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(700, 40)) * np.linspace(2, 0.1, 40) + 3).astype(np.float32)
    vectors[600:] = vectors[:100]
    odd = [(9001, None), (9002, [1.0, None]), (9003, [float("nan")] * 40), (9004, [float("inf")] * 40), (9005, [1.0]), (9006, []),
           (None, vectors[0].tolist()), (5, vectors[1].tolist())]
    rows = spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id bigint, embedding array<float>").repartition(3)
    found = whitening.fitted(rows)
    x = np.floor(vectors.astype(float) * 64).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    assert found.count == len(distinct) and found.sums == distinct.sum(axis=0).tolist() and found.identity_error < 1e-10
    np.testing.assert_allclose(found.variances, values, rtol=1e-12)
    np.testing.assert_allclose(np.abs((axes * found.components).sum(axis=0)), 1, atol=1e-12)
    np.testing.assert_allclose(found.explained, values / np.trace(np.cov(distinct.T, bias=True)), rtol=1e-10)
    placed = whitening.whitened(rows, found).collect()
    assert len(placed) == 702
    turned = np.sign((axes * found.components).sum(axis=0))
    for row in placed:
        own = x[row.vec_id if row.vec_id is not None else 0] if row.vec_id != 5 else None
        if own is not None:
            assert row.deviation == sum((len(distinct) * int(a) - int(b)) ** 2 for a, b in zip(own, found.sums))
            np.testing.assert_allclose(row.whitened, (own - distinct.mean(axis=0)) @ axes / np.sqrt(values) * turned, atol=1e-8)


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_whitening_without_variance(spark, vectors):
    rows = spark.createDataFrame([*enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = whitening.fitted(rows)
    assert len(found.variances) == 0 and found.identity_error == 0
    assert all(row.whitened == [] and row.deviation == 0 for row in whitening.whitened(rows, found).collect())


def test_large_deviations_are_exact():
    x, count, sums = np.array([[2**40, 5], [7, 8]]), 10**9 + 7, [3 * 10**15 + 1, 10**10]
    wanted = [sum((count * int(a) - b) ** 2 for a, b in zip(row, sums)) for row in x]
    assert [int(value) for value in whitening.deviations(x // 2**20, count, sums).to_pylist()] == [
        sum((count * int(a) - b) ** 2 for a, b in zip(row, sums)) for row in x // 2**20] and wanted[0] > 2**63


def test_components_of_difficult_matrices():
    draw = np.random.default_rng(1)
    for values in (np.r_[5.0, 5, 4, 4, np.linspace(1, 0.9, 196)], np.r_[np.ones(20), np.zeros(40)], np.zeros(30), np.arange(1.0, 6)):
        axes = np.linalg.qr(draw.normal(size=(len(values),) * 2))[0]
        matrix, wanted = (axes * values) @ axes.T, min(16, len(values))
        found, vectors = whitening.leading(matrix.__matmul__, len(values), wanted)
        np.testing.assert_allclose(found, np.sort(values)[::-1][:wanted], atol=1e-13)
        np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-13)


def pieces(text: str) -> list[str]:
    return re.findall("[぀-鿿]|[^ \t\n\x0b\f\r぀-鿿]{1,8}", text)


def kept_runs(hashes: list[int]) -> list[tuple[int, int]]:
    """(position, hash) of the smallest hash of every eight, the last one of equals."""
    width = min(8, len(hashes))
    windows = [range(start, start + width) for start in range(len(hashes) - width + 1)] if hashes else []
    return sorted({max((-(hashes[n] >> 32), n) for n in window)[::-1] for window in windows})


def test_fingerprints_keep_the_smallest_run_of_every_window(spark):
    texts = [text or "" for text in made_up_texts(60)] + ["a a a a a a a a a a a a a a a a a a"]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    kept = fingerprints.fingerprint(rows.text)
    found = rows.select("text", fingerprints.run_hashes(rows.text).alias("runs"), fingerprints.written(kept).alias("written")).collect()
    single = {row.piece: row.hash for row in spark.createDataFrame(
        [(piece,) for text in texts for piece in set(pieces(text))], "piece string").distinct().selectExpr("piece", "xxhash64(piece) AS hash").collect()}
    for row in found:
        own, rolling = [single[piece] % 2**64 for piece in pieces(row.text)], []
        for end in range(4, len(own) + 1):
            value = 0
            for n in own[end - 4:end]:
                value = (value << 1 | value >> 63) % 2**64 ^ n
            rolling.append(value - 2**64 if value >= 2**63 else value)
        assert row.runs == rolling or len(own) < 4 and len(row.runs) == bool(own)
        assert row.written == ",".join(f"{place}:{-rank % 2**32:x}" for place, rank in kept_runs(row.runs))


def test_a_shared_passage_is_always_found(spark):
    draw = random.Random(2)
    words = [f"w{n}" for n in range(500)]
    pairs = []
    for n in range(80):
        shared = draw.choices(words, k=fingerprints.GRAM + fingerprints.WINDOW - 1)
        pairs.append((n, *(" ".join([*draw.choices(words, k=draw.randint(0, 40)), *shared, *draw.choices(words, k=draw.randint(0, 40))]) for _ in "ab")))
    rows = spark.createDataFrame(pairs, "doc_id bigint, a string, b string")
    near = fingerprints.likeness(fingerprints.hashes(fingerprints.fingerprint(rows.a)), fingerprints.hashes(fingerprints.fingerprint(rows.b)))
    assert rows.where(near > 0).count() == 80


def test_neighbours_follow_the_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_ROWS", 7)
    texts = made_up_texts(90)
    ids = random.Random(3).sample(range(-50, 10**12), len(texts))
    rows = sorted(zip(ids, texts), key=lambda row: row[0])
    documents(spark, [(*row, "s") for row in rows]).write.parquet(str(tmp_path / "documents.parquet"))
    found = {row.doc_id: row for row in queries.document_fingerprints(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        row, text, following = found[doc_id], text or "", following or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own, other = ({entry.split(":")[1] for entry in value.split(",") if entry} for value in (row.fingerprint, row.edited_fingerprint))
        assert row.near_edited == pytest.approx(len(own & other) / len(own | other) if own | other else 1)
        assert row.near_next == (1 if text == following else pytest.approx(row.near_next)) and 0 <= row.near_next <= 1


def test_fingerprints_of_odd_tables(spark):
    assert fingerprints.fingerprinted(documents(spark, [])).count() == 0
    one = fingerprints.fingerprinted(documents(spark, [(3, "a b", "s")])).collect()
    assert [(row.doc_id, row.next_text, row.near_next) for row in one] == [(3, "a b", 1.0)]
    rows = fingerprints.fingerprinted(documents(spark, [(None, "b", "s"), (None, "a", "s"), (2, "d", "s"), (2, "c", "s")])).collect()
    assert {(row.text, row.next_text) for row in rows} == {("a", "b"), ("b", "c"), ("c", "d"), ("d", "a")}
