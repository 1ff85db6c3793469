"""Vector operators against brute force on made-up vectors, odd ones included."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidepool.llm import embedding_dedup, vector_search, vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, cell string"


def made_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((400, 16)).astype(np.float32)
    x[50:90] = x[50] + 0.05 * rng.standard_normal((40, 16))
    x[90:120] = x[90]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, []]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    return x.astype(float), spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 64)
    x, table = made_vectors(spark)
    rows = {r.vec_id: r for r in embedding_dedup.near_duplicates(table).collect()}
    assert len(rows) == 406
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    assert all(rows[i].n_links == linked[i].sum() - 1 for i in range(400))
    assert {rows[i].component_id for i in range(50, 90)} == {50} and {rows[i].component_id for i in range(90, 120)} == {90}
    assert all(rows[i].n_links == 0 and rows[i].kept for i in range(1000, 1006))
    assert embedding_dedup.near_duplicates(table.limit(0)).count() == 0


def test_sample_has_its_share_of_equal_vectors(spark):
    table = spark.range(4000).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0), F.lit(2.0)).alias("embedding"))
    assert 100 < len(vectors.sample_matrix(table, 200, 4000)) < 300
    assert vectors.sample_matrix(table.where("vec_id = 5"), 1, 10**9).tolist() == [[1.0, 2.0]]


def test_search_finds_most_neighbours_in_order(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 64)
    x, table = made_vectors(spark)
    rows = vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0, neighbours=10).collect()
    found = 0
    for query in range(0, 400, 20):
        own = sorted((r for r in rows if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        assert all(abs(r.score - x[query] @ x[r.vec_id]) < 1e-9 and r.vec_id != query for r in own)
        nearest = sorted((-(x[i] * x[query]).sum(), i) for i in range(400) if i != query)[:10]
        found += len({i for _, i in nearest} & {r.vec_id for r in own})
    assert found >= 0.9 * 200
    assert vector_search.nearest_vectors(table.limit(0), F.lit(True)).count() == 0
    few = vector_search.nearest_vectors(table.where("vec_id < 3"), F.lit(True))
    assert few.count() == 6


def test_whitening_equals_eigenvectors(spark):
    rng = np.random.default_rng(3)
    made = rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))
    made[:, 5] = made[:, 0]
    made[100:140] = made[100]
    odd = [None, [float("nan")] * 6, [1.0] * 5 + [None], [], [float("inf")] * 6]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(made)] + [(900 + i, v, "x") for i, v in enumerate(odd)]
    vecs = whitening.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string"))
    model = whitening.fit_whitening(vecs, 16)
    x = np.floor(64 * made).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    values, axes = values[:0:-1], axes[:, :0:-1]
    assert model.rows == len(fit) and model.sums == fit.sum(axis=0).tolist()
    assert np.allclose(model.variance, values, rtol=1e-9) and np.allclose(np.abs(model.components @ axes), np.eye(5), atol=1e-6)
    assert model.identity_error < 1e-9 and abs(model.explained.sum() - 1) < 1e-9
    found = {r.vec_id: r for r in whitening.whiten(vecs, model).collect()}
    assert sorted(found) == list(range(300))
    expected = (x - fit.mean(axis=0)) @ axes / np.sqrt(values)
    for i, row in found.items():
        assert np.allclose(np.abs(row.whitened), np.abs(expected[i]), atol=1e-6)
        assert int(row.deviation) == sum((len(fit) * int(a) - s) ** 2 for a, s in zip(x[i], model.sums))


def test_whitening_of_few_or_large_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [3e9, 2.0])], "vec_id long, embedding array<double>")
    one = whitening.whole_numbers(table.where("vec_id < 3"))
    model = whitening.fit_whitening(one, 16)
    assert model.rows == 1 and not len(model.variance)
    assert [(r.whitened, r.deviation) for r in whitening.whiten(one, model).collect()] == [([], 0)] * 2
    two = whitening.whole_numbers(table)
    model = whitening.fit_whitening(two, 16)
    apart = 64 * (3_000_000_000 - 1)
    assert {int(r.deviation) for r in whitening.whiten(two, model).collect()} == {apart ** 2}
    assert whitening.fit_whitening(whitening.whole_numbers(table.limit(0)), 16) is None
