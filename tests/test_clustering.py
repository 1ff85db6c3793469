"""k-means invariants and PCA against numpy."""

import numpy as np

from conftest import data_dir
from tidepool.plans import analysis, jobs


def _z(spark, points):
    return spark.createDataFrame([(f"u{i}", [float(x) for x in p]) for i, p in enumerate(points)],
                                 "user_id string, z array<double>")


def _restarted(points, k, restarts, rng):
    """Lowest cost of plain k-means runs from k-means++ seeds."""
    best = np.inf
    for _ in range(restarts):
        centers = points[rng.integers(len(points))][None]
        while len(centers) < k:
            d2 = ((points[:, None] - centers) ** 2).sum(-1).min(1)
            centers = np.vstack([centers, points[rng.choice(len(points), p=d2 / d2.sum())]])
        labels = None
        while True:
            d2 = ((points[:, None] - centers) ** 2).sum(-1)
            if labels is not None and (labels == d2.argmin(1)).all():
                break
            labels = d2.argmin(1)
            centers = np.array([points[labels == i].mean(0) if (labels == i).any() else centers[i] for i in range(k)])
        best = min(best, d2.min(1).sum())
    return best


def test_saved_model_holds_the_means_of_the_users_it_assigns(spark, scratch):
    folder = data_dir("sf0.001")
    rows = analysis.cluster_model_refresh(spark, folder, "2025-07-01", model_folder=scratch).toPandas()
    table = jobs.feature_table_frame(spark, folder, "2025-07-01")
    values = table.fillna("", "user_id").toPandas().set_index("user_id").astype(float)
    centres = rows.pivot(index="cluster", columns="feature", values="centre")[values.columns]
    scaling = rows.drop_duplicates("feature").set_index("feature").loc[values.columns]
    assert len(rows) == 5 * len(values.columns) and sorted(centres.index) == [0, 1, 2, 3, 4]
    np.testing.assert_allclose(scaling["mean"], values.mean(), atol=1e-9)
    np.testing.assert_allclose(scaling["deviation"], values.std(ddof=0), atol=1e-9)
    z = ((values - values.mean()) / values.std(ddof=0).replace(0, 1)).to_numpy()
    nearest = ((z[:, None] - centres.to_numpy()[None]) ** 2).sum(axis=2).argmin(axis=1)
    for cluster, centre in enumerate(centres.to_numpy()):
        np.testing.assert_allclose(z[nearest == cluster].mean(axis=0), centre, atol=1e-6)
    assigned = analysis.assign_with_model(table, scratch).fillna("", "user_id").toPandas().set_index("user_id")["cluster"]
    assert (assigned.loc[values.index].to_numpy() == nearest).all()
