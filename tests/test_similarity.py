"""Standardisation and neighbour search against brute force."""

import numpy as np
import pytest

from tidepool.operators import similarity


def _z(spark, points, ids=None):
    ids = ids or [f"u{i:03d}" for i in range(len(points))]
    return spark.createDataFrame([(u, [float(x) for x in p]) for u, p in zip(ids, points)],
                                 "user_id string, z array<double>")


def _brute(points, ids, k):
    pts = np.asarray(points, dtype=float)
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    out = {}
    for i, u in enumerate(ids):
        others = sorted((d[i, j], str(ids[j])) for j in range(len(ids)) if j != i)
        out[u] = [x for x, _ in others[:k]]
    return out


def test_standardize_population_deviation(spark):
    table = spark.createDataFrame([("a", 1, 5), ("b", 2, 5), ("c", 3, 5)], "user_id string, x int, y int")
    z = {r["user_id"]: r["z"] for r in similarity.standardize(table).collect()}
    assert [round(z[u][0], 4) for u in "abc"] == [-1.2247, 0.0, 1.2247]
    assert [z[u][1] for u in "abc"] == [0.0, 0.0, 0.0]


def test_worked_neighbours(spark):
    z = _z(spark, [[0], [0], [3], [4], [10]], ["a", "b", "c", "d", "e"])
    nn = similarity.exact_knn(z, z, 2).toPandas()
    means = nn.groupby("query_id").distance.mean().to_dict()
    assert means == {"a": 1.5, "b": 1.5, "c": 2.0, "d": 2.5, "e": 6.5}
    assert set(nn[nn.query_id == "e"].neighbor_id) == {"c", "d"}


@pytest.mark.parametrize("block_rows", [7, 50, 4096])
def test_blocked_search_equals_brute_force(spark, block_rows):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(120, 6)).round(1).tolist()
    points += [points[0]] * 3          # duplicate vectors: distance 0 to other users
    ids = [f"u{i:03d}" for i in range(len(points) - 1)] + [None]   # a NULL id is a user too
    z = _z(spark, points, ids)
    got = similarity.exact_knn(z, z, 5, block_rows=block_rows).toPandas()
    truth = _brute(points, ids, 5)
    for u, dists in truth.items():
        rows = got[got.query_id.isna()] if u is None else got[got.query_id == u]
        assert list(rows.sort_values("rank")["rank"]) == [1, 2, 3, 4, 5]
        assert np.allclose(sorted(rows.distance), dists, atol=1e-9)
        assert not (rows.neighbor_id.isna() if u is None else rows.neighbor_id == u).any()


def test_many_blocks_equal_brute_force(spark):
    # Hundreds of block pairs: every query block must meet every candidate block.
    rng = np.random.default_rng(12)
    points = rng.normal(size=(700, 4)).tolist()
    ids = [f"v{i:04d}" for i in range(700)]
    z = _z(spark, points, ids)
    got = similarity.exact_knn(z, z, 3, block_rows=25).toPandas()
    truth = _brute(points, ids, 3)
    assert len(got) == 3 * len(ids)
    for u, dists in truth.items():
        assert np.allclose(sorted(got[got.query_id == u].distance), dists, atol=1e-9)


def test_inverted_file_recall(spark):
    rng = np.random.default_rng(13)
    centers = rng.normal(scale=4, size=(10, 12))
    points = np.concatenate([c + rng.normal(size=(80, 12)) for c in centers]).tolist()
    ids = [f"w{i:04d}" for i in range(len(points))]
    z = _z(spark, points, ids)
    got = similarity.ivf_knn(z, 5, probes=4).toPandas()
    truth = _brute(points, ids, 5)
    found = sum(r.distance <= truth[r.query_id][-1] + 1e-12 for r in got.itertuples())
    assert found / (5 * len(ids)) >= 0.9


def test_fewer_users_than_k(spark):
    z = _z(spark, [[0.0], [1.0]])
    got = similarity.exact_knn(z, z, 5).toPandas()
    assert len(got) == 2 and set(got.distance) == {1.0}
    lone = _z(spark, [[0.0]])
    assert similarity.exact_knn(lone, lone, 5).count() == 0


def test_near_equal_users_far_from_the_origin(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal(43)
    vectors = 100 * vectors / np.linalg.norm(vectors) + 1e-6 * rng.standard_normal((400, 43))
    z = spark.createDataFrame([(f"u{i}", v.tolist()) for i, v in enumerate(vectors)], "user_id string, z array<double>")
    found = {r.query_id: r.distance for r in similarity.exact_knn(z, z, 1, block_rows=150).collect()}
    distance = np.sqrt(((vectors[:, None] - vectors[None]) ** 2).sum(axis=2))
    np.fill_diagonal(distance, np.inf)
    assert [found[f"u{i}"] for i in range(400)] == pytest.approx(distance.min(axis=1).tolist(), rel=1e-12)


def test_cells_beyond_reach_are_skipped_and_no_neighbour_is_lost():
    rng = np.random.default_rng(8)
    centers = rng.normal(scale=10, size=(20, 5))
    points = (centers[:, None] + rng.normal(size=(20, 50, 5))).reshape(-1, 5)
    distance = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    cell = np.sqrt(((points[:, None] - centers[None]) ** 2).sum(axis=2)).argmin(axis=1)
    radii = np.array([np.sqrt(((points[cell == c] - centers[c]) ** 2).sum(axis=1)).max() for c in range(20)])
    reach = np.sort(distance, axis=1)[:, 5]
    found = similarity.cells_in_reach(points, cell, reach, centers, radii)
    assert found.sum() < 0.2 * found.size
    query, near = np.nonzero(distance <= reach[:, None])
    assert (found[query, cell[near]] | (cell[near] == cell[query])).all()


def test_cells_of_equal_vectors_and_two_tables(spark):
    rng = np.random.default_rng(9)
    points = [*rng.normal(size=(90, 3)).tolist(), *[[1.0, 2.0, 3.0]] * 60]
    z = _z(spark, points)
    queries = z.where("user_id < 'u020' OR user_id > 'u140'")
    got = similarity.exact_knn(queries, z, 4, block_rows=20).toPandas()
    truth = _brute(points, [f"u{i:03d}" for i in range(150)], 4)
    assert len(got) == 4 * 29
    for user, rows in got.groupby("query_id"):
        assert np.allclose(rows.sort_values("rank").distance, truth[user], atol=1e-9)


def test_feature_ranges_rule_out_cells_that_planes_and_radii_leave():
    # Users with a few flags each and one measure: a neighbour mostly has the same flags.
    rng = np.random.default_rng(10)
    points = np.column_stack([*[2.0 * rng.integers(0, 2, 3000) for _ in range(5)], rng.normal(scale=3, size=3000)])
    centers = similarity.spread_centers(points[::5], 16)
    to_center = np.sqrt(((points[:, None] - centers[None]) ** 2).sum(axis=2))
    cell, cells = to_center.argmin(axis=1), np.arange(len(centers))
    radii = np.array([to_center[cell == c, c].max(initial=-np.inf) for c in cells])
    ranges = (np.array([points[cell == c].min(axis=0, initial=np.inf) for c in cells]),
              np.array([points[cell == c].max(axis=0, initial=-np.inf) for c in cells]))
    distance = np.sqrt(((points[:300, None] - points[None]) ** 2).sum(axis=2))
    reach = np.sort(distance, axis=1)[:, 5]
    loose = similarity.cells_in_reach(points[:300], cell[:300], reach, centers, radii)
    found = similarity.cells_in_reach(points[:300], cell[:300], reach, centers, radii, ranges)
    assert found.sum() < 0.7 * loose.sum() and found.sum() < 0.02 * found.size
    query, near = np.nonzero(distance <= reach[:, None])
    assert (found[query, cell[near]] | (cell[near] == cell[query])).all()


def test_queries_of_a_cell_come_in_blocks(spark):
    rng = np.random.default_rng(11)
    points = rng.normal(size=(300, 3)).round(1).tolist()
    z = _z(spark, points)
    got = similarity.exact_knn(z, z, 4, block_rows=3).toPandas()
    truth = _brute(points, [f"u{i:03d}" for i in range(300)], 4)
    assert len(got) == 4 * 300
    for user, rows in got.groupby("query_id"):
        assert np.allclose(rows.sort_values("rank").distance, truth[user], atol=1e-9)
