"""Neighbour analysis, clustering and projection jobs over the user feature table.

Every job builds the feature table of the lake copy's gold rows (``as_of`` is
the run date recency is measured to), standardises it and works on the keyed
z-vectors.  The z table is checkpointed to the shared checkpoint folder when
one is set (so iterative fits and repeated neighbour searches neither recompute
the whole gold-to-features pipeline nor lose it with an executor), and
persisted otherwise.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import clustering, features, flatten, similarity, sync
from tidepool.plans.jobs import as_of_date, feature_table_frame
from tidepool.session import checkpoint_root
from tidepool.sources.lake import read_snapshot, write_snapshot
from tidepool.sources.tables import read_bronze_events, read_source_events

log = logging.getLogger(__name__)

SAMPLE_POSITIONS = (0, 10, 25)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage: reliable checkpoint if the session has a folder, else persist."""
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist()


def _table(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    """The feature table, materialised once for the several passes a job makes."""
    return materialize(feature_table_frame(spark, data_dir, as_of, ordered=False))


def _z(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    # A projection of the materialised table: cheap to recompute, kept in memory.
    return similarity.standardize(_table(spark, data_dir, as_of)).persist()


def _user_key(col: str):
    """Sort key for ids: code point order, NULL last."""
    return [F.col(col).isNull(), F.col(col)]


# -- vectors ---------------------------------------------------------------

def feature_vectors(spark: SparkSession, data_dir: str, as_of: date | str | None = None) -> DataFrame:
    """Each user's 43 features packed into one array; logs user and feature counts."""
    table = _table(spark, data_dir, as_of)
    n_features = len(similarity.feature_columns(table))
    vectors = similarity.feature_vectors(table)
    log.info("feature vectors: %d users, %d features", vectors.count(), n_features)
    return vectors


def standardize(spark: SparkSession, data_dir: str, as_of: date | str | None = None) -> DataFrame:
    """Z-scores of every feature over all users, flags included."""
    return similarity.standardize(_table(spark, data_dir, as_of))


def _positions(table: DataFrame, positions=SAMPLE_POSITIONS) -> DataFrame:
    # Only the first max(position)+1 ids in order are needed: a bounded top-n.
    first = (table.select("user_id").orderBy(F.col("user_id").asc_nulls_last())
             .limit(max(positions) + 1))
    from pyspark.sql import Window
    ranked = first.withColumn("position", (F.row_number().over(
        Window.orderBy(F.col("user_id").asc_nulls_last())) - 1).cast("int"))
    return ranked.where(F.col("position").isin(list(positions))).select("position", "user_id")


def rows_at_positions(spark: SparkSession, data_dir: str, as_of: date | str | None = None,
                      positions=SAMPLE_POSITIONS) -> DataFrame:
    """The users at 0-based positions of the feature table's user_id order."""
    return _positions(_table(spark, data_dir, as_of), positions)


# -- neighbours --------------------------------------------------------------

def knn_query(spark: SparkSession, data_dir: str, as_of: date | str | None = None,
              positions=SAMPLE_POSITIONS, k: int = 5) -> DataFrame:
    """The k nearest users of each sample user, itself first, distances to 4 places."""
    z = _z(spark, data_dir, as_of)
    picked = _positions(z, positions).select("user_id")
    queries = z.join(picked, z["user_id"].eqNullSafe(picked["user_id"]), "left_semi")
    return _knn_query_rows(z, queries, k)


def _knn_query_rows(z: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    others = similarity.exact_knn(queries, z, k - 1, True)
    self_rows = queries.select(F.col("user_id").alias("query_user"), F.lit(1).alias("rank"),
                               F.col("user_id").alias("neighbor_user"),
                               F.lit(0.0).alias("distance"))
    rest = others.select(F.col("query_id").alias("query_user"),
                         (F.col("rank") + 1).cast("int").alias("rank"),
                         F.col("neighbor_id").alias("neighbor_user"),
                         F.round("distance", 4).alias("distance"))
    return self_rows.unionByName(rest)


def knn_all(spark: SparkSession, data_dir: str, as_of: date | str | None = None,
            k: int = 5) -> DataFrame:
    """Exact k nearest neighbours of every user, the user itself first."""
    z = _z(spark, data_dir, as_of)
    return similarity.knn_with_self(z, k).select(
        F.col("query_id").alias("user_id"), "rank",
        F.col("neighbor_id").alias("neighbor_user"), "distance")


def _nearest_others(z: DataFrame, k: int) -> DataFrame:
    return similarity.exact_knn(z, z, k, True)


def _nearest_neighbor_rows(z: DataFrame) -> DataFrame:
    nn = _nearest_others(z, 1)
    joined = z.select("user_id").join(nn, z["user_id"].eqNullSafe(nn["query_id"]), "left")
    return joined.select("user_id", F.col("neighbor_id").alias("nearest_neighbor_1"),
                         F.col("distance").alias("nn_distance_1"))


def nearest_neighbor(spark: SparkSession, data_dir: str,
                     as_of: date | str | None = None) -> DataFrame:
    """Each user's closest other user and the distance to it (NULL with one user)."""
    return _nearest_neighbor_rows(_z(spark, data_dir, as_of))


def _mean_distance_rows(z: DataFrame, k: int = 5) -> DataFrame:
    means = (_nearest_others(z, k).groupBy("query_id")
             .agg(F.avg("distance").alias("avg_distance")))
    joined = z.select("user_id").join(means, z["user_id"].eqNullSafe(means["query_id"]), "left")
    return joined.select("user_id", "avg_distance")


def neighbor_mean_distance(spark: SparkSession, data_dir: str, as_of: date | str | None = None,
                           k: int = 5) -> DataFrame:
    """Each user's mean distance to its k nearest other users."""
    return _mean_distance_rows(_z(spark, data_dir, as_of), k)


def _summary(means: DataFrame) -> DataFrame:
    known = means.where(F.col("avg_distance").isNotNull())
    isolated = F.min(F.struct((-F.col("avg_distance")).alias("a"), *[
        c.alias(f"k{i}") for i, c in enumerate(_user_key("user_id"))]))
    central = F.min(F.struct(F.col("avg_distance").alias("a"), *[
        c.alias(f"k{i}") for i, c in enumerate(_user_key("user_id"))]))
    row = known.agg(isolated.alias("iso"), central.alias("cen"),
                    F.avg("avg_distance").alias("overall"))
    return row.select(
        F.col("iso.k1").alias("most_isolated_user"),
        F.round(-F.col("iso.a"), 4).alias("most_isolated_distance"),
        F.col("cen.k1").alias("most_central_user"),
        F.round(F.col("cen.a"), 4).alias("most_central_distance"),
        F.round("overall", 4).alias("avg_neighbor_distance"))


def similarity_summary(spark: SparkSession, data_dir: str,
                       as_of: date | str | None = None) -> DataFrame:
    """Most isolated and most central users, and the overall mean neighbour distance."""
    return _summary(_mean_distance_rows(_z(spark, data_dir, as_of)))


def mutual_neighbors(spark: SparkSession, data_dir: str, as_of: date | str | None = None,
                     k: int = 5) -> DataFrame:
    """Unordered pairs of users each in the other's k nearest other users.

    Each directed edge is keyed by its unordered pair (smaller id first, NULL
    last); a pair seen from both ends is mutual.  One aggregation, no self-join.
    """
    edges = _nearest_others(_z(spark, data_dir, as_of), k)
    a, b = F.col("query_id"), F.col("neighbor_id")
    a_first = F.when(a.isNull(), F.lit(False)).when(b.isNull(), F.lit(True)).otherwise(a < b)
    keyed = edges.select(F.when(a_first, a).otherwise(b).alias("user_a"),
                         F.when(a_first, b).otherwise(a).alias("user_b"), "distance")
    return (keyed.groupBy("user_a", "user_b")
            .agg(F.count(F.lit(1)).alias("ends"), F.min("distance").alias("distance"))
            .where(F.col("ends") == 2).select("user_a", "user_b", "distance"))


def approx_knn_all(spark: SparkSession, data_dir: str, as_of: date | str | None = None,
                   k: int = 5) -> DataFrame:
    """Approximate k nearest other users of every user (inverted-file search)."""
    z = _z(spark, data_dir, as_of)
    return similarity.ivf_knn(z, k).select(
        F.col("query_id").alias("user_id"), "rank",
        F.col("neighbor_id").alias("neighbor_user"), "distance")


# -- clustering -------------------------------------------------------------

def _clusters(z: DataFrame, k: int = 5) -> DataFrame:
    fitted = clustering.kmeans(z, k)
    log.info("k-means: k=%d, cost %.6f", k, fitted.cost)
    return clustering.assign_clusters(z, fitted.centers)


def kmeans_clusters(spark: SparkSession, data_dir: str, as_of: date | str | None = None,
                    k: int = 5) -> DataFrame:
    """Each user's k-means cluster (best of many restarts, polished)."""
    return _clusters(_z(spark, data_dir, as_of), k).select("user_id", "cluster")


def cluster_distribution(spark: SparkSession, data_dir: str, as_of: date | str | None = None,
                         k: int = 5) -> DataFrame:
    """Users per cluster, in cluster order."""
    clusters = _clusters(_z(spark, data_dir, as_of), k)
    return (clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("users"))
            .orderBy("cluster"))


def _user_clusters(z: DataFrame, k: int = 5) -> DataFrame:
    clusters = materialize(_clusters(z, k))
    nn = _nearest_neighbor_rows(z)
    joined = clusters.join(nn, clusters["user_id"].eqNullSafe(nn["user_id"]), "inner")
    return joined.select(clusters["user_id"], "cluster", "nearest_neighbor_1", "nn_distance_1")


def user_clusters(spark: SparkSession, data_dir: str, as_of: date | str | None = None,
                  k: int = 5) -> DataFrame:
    """Each user's cluster with its nearest other user and that distance."""
    return _user_clusters(_z(spark, data_dir, as_of), k)


def cluster_export(spark: SparkSession, data_dir: str, export_root: str,
                   as_of: date | str | None = None, k: int = 5) -> DataFrame:
    """The clustering job: scale, cluster, find neighbours, export as Parquet.

    Writes the next snapshot of ``<export_root>/user_clusters_knn_kmeans``,
    which replaces the earlier export for readers without deleting it, logs
    users and features loaded and users per cluster, and returns the export
    as read back.
    """
    table = _table(spark, data_dir, as_of)
    z = similarity.standardize(table).persist()
    log.info("cluster export: %d users, %d features", z.count(),
             len(similarity.feature_columns(table)))
    result = _user_clusters(z, k)
    path = f"{export_root.rstrip('/')}/user_clusters_knn_kmeans"
    write_snapshot(spark, path, result)
    exported = read_snapshot(spark, path)
    for row in exported.groupBy("cluster").count().orderBy("cluster").collect():
        log.info("cluster %d: %d users", row["cluster"], row["count"])
    return exported


def cluster_profiles(spark: SparkSession, data_dir: str, as_of: date | str | None = None,
                     k: int = 5) -> DataFrame:
    """Per cluster: users and the mean of key raw (zero-filled) features."""
    table = _table(spark, data_dir, as_of)
    z = similarity.standardize(table).persist()
    clusters = _clusters(z, k)
    joined = table.join(clusters, table["user_id"].eqNullSafe(clusters["user_id"]), "inner")
    return (joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(F.col("total_events").cast("double")).alias("avg_total_events"),
        F.avg(F.col("total_value").cast("double")).alias("avg_total_value"),
        F.avg(F.col("purchase_events").cast("double")).alias("avg_purchase_events"),
        F.avg(F.col("days_active").cast("double")).alias("avg_days_active"),
        F.avg(F.col("mrr_value").cast("double")).alias("avg_mrr_value"))
        .orderBy("cluster"))


def kmeans_elbow(spark: SparkSession, data_dir: str, as_of: date | str | None = None,
                 ks=range(2, 11), restarts: int = 20) -> DataFrame:
    """Clustering cost for each cluster count, to choose k."""
    z = _z(spark, data_dir, as_of)
    fitted = clustering.kmeans_many(z, [int(k) for k in ks], restarts)
    return spark.createDataFrame([(k, r.cost) for k, r in fitted.items()], "k int, cost double")


def tier_imputation_knn(spark: SparkSession, data_dir: str, as_of: date | str | None = None,
                        k: int = 5) -> DataFrame:
    """Predict the tier of users with no tier flag from their k nearest labelled users.

    Majority vote; ties go to the label of the nearest tied neighbour.
    """
    table = _table(spark, data_dir, as_of)
    tiers = features.TIERS
    flags = [F.col(f"tier_{t}") for t in tiers]
    label = F.coalesce(*[F.when(f == 1, F.lit(t)) for f, t in zip(flags, tiers)])
    n_flags = sum(flags[1:], flags[0])
    stats = similarity.scaling_stats(table)
    z = table.select("user_id", similarity.z_expression(stats).alias("z"),
                     label.alias("label"), n_flags.alias("n_flags")).persist()
    queries = z.where(F.col("n_flags") == 0)
    candidates = z.where(F.col("n_flags") == 1)
    neighbours = similarity.exact_knn(queries, candidates, k, exclude_self=False)
    labels = candidates.select(F.col("user_id").alias("neighbor_id"), "label")
    voted = neighbours.join(labels, neighbours["neighbor_id"].eqNullSafe(labels["neighbor_id"]))
    per_label = (voted.groupBy("query_id", "label")
                 .agg(F.count(F.lit(1)).alias("votes"), F.min("rank").alias("nearest")))
    best = per_label.groupBy("query_id").agg(F.min(F.struct(
        (-F.col("votes")).alias("neg_votes"), F.col("nearest"), F.col("label"))).alias("b"))
    return best.select(F.col("query_id").alias("user_id"),
                       F.col("b.label").alias("predicted_tier"),
                       (-F.col("b.neg_votes")).cast("int").alias("votes"))


def fit_cluster_model(table: DataFrame, folder: str, k: int = 5) -> None:
    """Fit scaling and clusters on a feature table and save them as the newest model.

    The model in ``folder`` has a row per feature: mean, deviation and, in the order
    of clusters, the scaled coordinate of every cluster mean.
    """
    stats = similarity.scaling_stats(table)
    z = similarity.apply_scaling(table, stats).persist()
    centers = clustering.kmeans(z, k).centers
    z.unpersist()
    rows = [(i, *stat, [center[i] for center in centers]) for i, stat in enumerate(stats)]
    write_snapshot(table.sparkSession, folder, table.sparkSession.createDataFrame(
        rows, "position int, feature string, mean double, deviation double, centers array<double>"))


def cluster_model_refresh(spark: SparkSession, data_dir: str, as_of: date | str | None = None,
                          k: int = 5, model_folder: str | None = None) -> DataFrame:
    """Fit and save the cluster model, and return it as saved: a row per cluster and feature.

    ``assign_with_model`` scores users from it.  If a run fails, the model saved before
    stays in use.
    """
    model_folder = model_folder or f"{checkpoint_root(spark)}/user-cluster-model"
    fit_cluster_model(_table(spark, data_dir, as_of), model_folder, k)
    model = read_snapshot(spark, model_folder).select("*", F.posexplode("centers").alias("cluster", "centre"))
    return model.select("cluster", "feature", "mean", "deviation", "centre")


def assign_with_model(table: DataFrame, folder: str) -> DataFrame:
    """(user_id, cluster, distance) of a feature table's users under the newest saved model."""
    model = read_snapshot(table.sparkSession, folder).orderBy("position").collect()
    z = similarity.apply_scaling(table, [(r["feature"], r["mean"], r["deviation"]) for r in model])
    return clustering.assign_clusters(z, [list(c) for c in zip(*(r["centers"] for r in model))])


def kmeans_assign_new_users(spark: SparkSession, data_dir: str, as_of: date | str | None = None,
                            k: int = 5, model_folder: str | None = None) -> DataFrame:
    """Score users first seen in the next sync batch against the fitted model.

    The scaler and the k cluster means are fitted on the lake copy's feature table
    and saved in ``model_folder``, by default under the shared checkpoint folder;
    ``assign_with_model`` scores later batches from there.  The new users' features
    come from the batch rows alone.
    """
    as_of = as_of_date(as_of)
    model_folder = model_folder or f"{checkpoint_root(spark)}/user-cluster-model"
    fit_cluster_model(_table(spark, data_dir, as_of), model_folder, k)
    copy = read_bronze_events(spark, data_dir)
    mark = sync.high_water_mark(copy)
    batch = sync.incremental_extract(read_source_events(spark, data_dir), mark)
    known = copy.select("user_id").distinct()
    new_rows = batch.join(known, batch["user_id"].eqNullSafe(known["user_id"]), "left_anti")
    new_table = features.user_feature_table(flatten.gold_events(new_rows), as_of)
    return assign_with_model(new_table, model_folder)


# -- projection ---------------------------------------------------------------

def pca_projection(spark: SparkSession, data_dir: str,
                   as_of: date | str | None = None) -> DataFrame:
    """Every user's coordinates on the first two principal components."""
    z = _z(spark, data_dir, as_of)
    return clustering.project(z, clustering.pca(z, 2))


def pca_explained_variance(spark: SparkSession, data_dir: str,
                           as_of: date | str | None = None) -> DataFrame:
    """Share of total variance of the first two principal components."""
    z = _z(spark, data_dir, as_of)
    ratios = clustering.pca(z, 2).explained
    return spark.createDataFrame([(i + 1, r) for i, r in enumerate(ratios)],
                                 "component int, ratio double")


def knn_analysis_report(spark: SparkSession, data_dir: str, as_of: date | str | None = None,
                        projection_path: str | None = None) -> DataFrame:
    """The neighbour-analysis job in one run, reported as one row.

    Logs the neighbours of the sample users, summarises similarity, writes the
    two-component projection of every user as the next snapshot of
    ``projection_path`` (when given) and returns users, features, the summary
    and the variance shares.
    """
    table = _table(spark, data_dir, as_of)
    z = similarity.standardize(table).persist()
    users, n_features = z.count(), len(similarity.feature_columns(table))
    picked = _positions(z).select("user_id")
    queries = z.join(picked, z["user_id"].eqNullSafe(picked["user_id"]), "left_semi")
    for row in _knn_query_rows(z, queries, 5).orderBy("query_user", "rank").collect():
        log.info("neighbours of %s: %d. %s (%.4f)", row["query_user"], row["rank"],
                 row["neighbor_user"], row["distance"])
    summary = _summary(_mean_distance_rows(z)).first()
    fitted = clustering.pca(z, 2)
    if projection_path:
        write_snapshot(spark, projection_path, clustering.project(z, fitted))
    ratios = fitted.explained + [None] * (2 - len(fitted.explained))
    return spark.createDataFrame(
        [(users, n_features, summary["most_isolated_user"], summary["most_isolated_distance"],
          summary["most_central_user"], summary["most_central_distance"],
          summary["avg_neighbor_distance"], ratios[0], ratios[1])],
        "users bigint, features int, most_isolated_user string, most_isolated_distance double, "
        "most_central_user string, most_central_distance double, avg_neighbor_distance double, "
        "pc1_ratio double, pc2_ratio double")
