"""Vector near duplicates against brute force."""

from __future__ import annotations

import numpy as np

from tarmac.llm import embedding_duplicates


def test_links_equal_brute_force(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(60, 48))
    near = np.concatenate([centre + random.normal(size=(n % 12, 48)) * 0.2 for n, centre in enumerate(centres)])
    vectors = np.concatenate([random.normal(size=(900, 48)), near, near[:5], 3 * near[:5]]).astype(np.float32)
    ids = random.permutation(len(vectors)).tolist()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    group, before = np.array(ids), None
    while before is None or (group != before).any():
        before, group = group, np.minimum(group, np.where(linked, group, 10**9).min(axis=1))
    odd = [(5001, None), (5002, []), (5003, [0.0] * 48), (5004, [1.0, None]), (5005, [float("nan")] * 48), (5006, [float("inf")] * 48),
           (5007, [1.0, 2.0]), (None, [1.0] * 48)]
    rows = spark.createDataFrame([*zip(ids, vectors.tolist()), *odd], "vec_id bigint, embedding array<float>")
    found = {row.vec_id: tuple(row)[1:] for row in embedding_duplicates.vector_duplicates(rows).collect()}
    wanted = {i: (int(n), int(g), g == i) for i, n, g in zip(ids, linked.sum(axis=1), group)}
    assert {i: found[i] for i in wanted} == wanted
    assert [found[i] for i in range(5001, 5008)] == [(0, i, True) for i in range(5001, 5008)] and found[None] == (0, None, True)


def test_all_links_are_found_in_few_dimensions(spark, monkeypatch):
    # Cells of several blocks, some of them too far apart to be compared.
    monkeypatch.setattr(embedding_duplicates, "BLOCK_NUMBERS", 600)
    random = np.random.default_rng(6)
    vectors = random.normal(size=(3000, 4))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = spark.createDataFrame([*enumerate(vectors.tolist())], "vec_id bigint, embedding array<double>")
    found = {row.vec_id: row.n_links for row in embedding_duplicates.vector_duplicates(rows).collect()}
    assert found == dict(enumerate(((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()))
    tiles = embedding_duplicates.near_tiles(rows.selectExpr("embedding", "vec_id AS vector"), 0.95)
    blocks = tiles.select("length", "cell", "block").distinct().count()
    assert blocks < tiles.select("tile").distinct().count() < blocks * (blocks + 1) / 2


def test_quantised_products_decide_as_exact_ones():
    random = np.random.default_rng(5)
    base = random.normal(size=(200, 32))
    vectors = np.concatenate([base, base + random.normal(size=base.shape) * 0.33])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (embedding_duplicates.close(vectors, vectors, 0.95) == (vectors @ vectors.T >= 0.95)).all()


def test_no_vectors(spark):
    assert embedding_duplicates.vector_duplicates(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
