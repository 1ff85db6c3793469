"""Neighbour summaries, mutual pairs and tier imputation on hand-made points."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tidepool.operators import similarity
from tidepool.plans import analysis
from tidepool.sources.tables import SOURCE_EVENTS_SCHEMA, read_declared


def _z(spark, points, ids):
    return spark.createDataFrame([(u, [float(x) for x in p]) for u, p in zip(ids, points)],
                                 "user_id string, z array<double>")


def test_worked_similarity_summary(spark):
    z = _z(spark, [[0], [0], [3], [4], [10]], ["a", "b", "c", "d", "e"])
    row = analysis._summary(analysis._mean_distance_rows(z, k=2)).first()
    assert (row["most_central_user"], row["most_central_distance"]) == ("a", 1.5)
    assert (row["most_isolated_user"], row["most_isolated_distance"]) == ("e", 6.5)
    assert row["avg_neighbor_distance"] == 2.8


def test_mutual_pairs_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(60, 3)).round(2)
    ids = [f"u{i:02d}" for i in range(60)]
    z = _z(spark, points.tolist(), ids)
    monkeypatch.setattr(analysis, "_z", lambda *_: z)
    got = {(r["user_a"], r["user_b"]) for r in analysis.mutual_neighbors(spark, "unused").collect()}
    d = np.sqrt(((points[:, None] - points[None]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    near = [set(np.argsort(row, kind="stable")[:5]) for row in d]
    expected = {(ids[i], ids[j]) for i in range(60) for j in near[i] if i < j and i in near[j]}
    assert got == expected


def test_tier_imputation_votes(spark, monkeypatch):
    # Made-up users: flags say which tier each labelled user is on.
    rows = [("p1", 0.0, 0, 1), ("p2", 0.1, 0, 1), ("p3", 0.2, 0, 1), ("f1", 5.0, 1, 0),
            ("f2", 5.1, 1, 0), ("q1", 0.05, 0, 0), ("q2", 5.05, 0, 0)]
    table = spark.createDataFrame(rows, "user_id string, x double, tier_free int, tier_pro int")
    table = table.withColumn("tier_starter", F.lit(0)).withColumn("tier_enterprise", F.lit(0))
    monkeypatch.setattr(analysis, "_table", lambda *_: table)
    got = {r["user_id"]: (r["predicted_tier"], r["votes"])
           for r in analysis.tier_imputation_knn(spark, "unused", k=3).collect()}
    assert got == {"q1": ("pro", 3), "q2": ("free", 2)}


def test_declared_column_missing_fails(spark, scratch):
    folder = data_dir("sf0.001")
    spark.read.parquet(f"{folder}/events_rich_source.parquet").drop("payload") \
        .write.parquet(f"{scratch}/events_rich_source.parquet")
    with pytest.raises(ValueError, match="payload"):
        read_declared(spark, scratch, "events_rich_source", SOURCE_EVENTS_SCHEMA)


def test_positions_follow_code_point_order(spark, monkeypatch):
    ids = [None, "b", "a", "B", "a "] + [f"z{i:02d}" for i in range(30)]
    table = spark.createDataFrame([(u, 1.0) for u in ids], "user_id string, x double")
    got = {r["position"]: r["user_id"] for r in analysis._positions(table).collect()}
    ordered = sorted(u for u in ids if u is not None) + [None]
    assert got == {0: ordered[0], 10: ordered[10], 25: ordered[25]}
    assert similarity.feature_columns(table) == ["x"]


def test_saved_cluster_model_scores_other_users(spark, tmp_path):
    fields = "user_id string, events int, spend double, constant int"
    fitted = spark.createDataFrame([("a", 0, 0.0, 1), ("b", 2, 0.0, 1), ("c", 10, 8.0, 1), ("d", 12, 8.0, 1)], fields)
    analysis.fit_cluster_model(fitted, f"file://{tmp_path}/model", k=2)
    # Means 6 and 4, deviations of the square root of 26 and 4; "e" lies on one cluster's mean.
    others = spark.createDataFrame([("e", 1, 0.0, 7), ("f", 11, 12.0, 1)], fields)
    got = {r["user_id"]: r for r in analysis.assign_with_model(others, f"file://{tmp_path}/model").collect()}
    assert abs(got["e"]["distance"]) < 1e-9 and abs(got["f"]["distance"] - 1) < 1e-9
    assert {got["e"]["cluster"], got["f"]["cluster"]} == {0, 1}
