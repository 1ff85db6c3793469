"""Feature vectors, standardisation and nearest-neighbour search.

The feature table is never collected: vectors stay in a keyed DataFrame
``(id, vec array<double>)``.  Only bounded statistics reach the driver (a mean
and a deviation per feature).

Exact k-nearest neighbours (``exact_knn``) puts the candidates in cells of
at most about ``block_rows`` users, each around a centre.  A query is first compared
with its own cell; the k-th distance found there is its reach.  Of the other
cells it visits only those that may hold someone within reach, by three bounds
that never lose a neighbour: a cell's radius, the plane between two centres, and
the range of each feature in a cell.  Queries and candidates of a cell meet in
``cogroup`` tasks of bounded size, which compute their part of the distance matrix
with NumPy and emit only each query's ``k`` nearest within its reach.  How many cells can be skipped depends on the data:
``ivf_knn`` is the approximate alternative that always skips most.

Distances are Euclidean.  The expansion ``|q|^2 + |c|^2 - 2 q.c`` sorts out
candidates that are farther than the k-th by more than its rounding error; all
others are recomputed from the differences, so the neighbours are exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root

NEIGHBOR_SCHEMA = "query_id string, neighbor_id string, distance double"

_QUERY_CHUNK = 512
# Pairs whose differences are held in memory at a time.
_PAIR_CHUNK = 100_000
# Users drawn for each cell's centre, and blocks of queries that meet a cell in one task.
_CELL_SAMPLE = 16
_QUERY_BLOCKS = 32


def feature_columns(table: DataFrame, key: str = "user_id") -> list[str]:
    """Every column except the key is a feature, in table order."""
    return [c for c in table.columns if c != key]


def feature_vectors(table: DataFrame, key: str = "user_id") -> DataFrame:
    """``key`` and ``features``: all non-key columns as an array of doubles."""
    cols = feature_columns(table, key)
    return table.select(key, F.array(*[F.col(c).cast("double") for c in cols]).alias("features"))


def scaling_stats(table: DataFrame, key: str = "user_id") -> list[tuple[str, float, float]]:
    """(feature, mean, population deviation) per feature, from one aggregate row."""
    cols = feature_columns(table, key)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = table.agg(*aggs).first()
    return [(c, row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)]


def z_expression(stats: list[tuple[str, float, float]]):
    """array<double> of z-scores from fitted (feature, mean, deviation) triples.

    A zero (or undefined) deviation gives 0 for that feature.
    """
    zs = []
    for c, mean, std in stats:
        x = F.col(c).cast("double")
        if std is None or std == 0 or (isinstance(std, float) and math.isnan(std)):
            zs.append(F.lit(0.0))
        else:
            zs.append((x - F.lit(mean)) / F.lit(std))
    return F.array(*zs)


def apply_scaling(table: DataFrame, stats: list[tuple[str, float, float]],
                  key: str = "user_id", out: str = "z") -> DataFrame:
    """Z-score each feature with fitted (mean, deviation); a zero deviation gives 0."""
    return table.select(key, z_expression(stats).alias(out))


def standardize(table: DataFrame, key: str = "user_id") -> DataFrame:
    """``key`` and ``z``: every feature minus its mean over all rows, divided by
    its population deviation (constant features give 0)."""
    return apply_scaling(table, scaling_stats(table, key), key)


def _block_topk(k: int, exclude_self: bool):
    """cogroup task: the k nearest candidates of each query in one block pair.

    Queries with a ``reach`` get only candidates within it.
    """

    def run(_key, queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": pd.Series([], dtype=object),
                              "neighbor_id": pd.Series([], dtype=object),
                              "distance": pd.Series([], dtype="float64")})
        if len(queries) == 0 or len(candidates) == 0:
            return empty
        q_all = np.stack(queries["vec"].to_numpy()).astype("float64")
        c_all = np.stack(candidates["vec"].to_numpy()).astype("float64")
        q_ids = queries["id"].to_numpy(dtype=object)
        c_ids = candidates["id"].to_numpy(dtype=object)
        # Ids as numbers, a missing id being one of them.
        codes = pd.factorize(np.concatenate([q_ids, c_ids]), use_na_sentinel=False)[0]
        q_codes, c_codes = codes[:len(q_ids)], codes[len(q_ids):]
        among = np.isin(q_codes, c_codes) & exclude_self
        reach = queries["reach"].to_numpy(dtype="float64") if "reach" in queries else np.full(len(q_all), np.inf)
        c_norm = (c_all * c_all).sum(axis=1)
        id_order = np.empty(len(c_ids), dtype="int64")
        by_id = sorted(range(len(c_ids)), key=lambda i: (c_ids[i] is None, (c_ids[i] or "").encode()))
        id_order[by_id] = np.arange(len(c_ids))
        last = min(k, len(c_all)) - 1
        rounding = 8 * (q_all.shape[1] + 4) * np.finfo("float64").eps
        parts = []
        for start in range(0, len(q_all), _QUERY_CHUNK):
            q = q_all[start:start + _QUERY_CHUNK]
            ids = q_ids[start:start + _QUERY_CHUNK]
            d2 = (q * q).sum(axis=1)[:, None] + c_norm[None, :] - 2.0 * (q @ c_all.T)
            own = start + np.flatnonzero(among[start:start + _QUERY_CHUNK])
            d2[own - start] = np.where(q_codes[own][:, None] == c_codes, np.inf, d2[own - start])
            slack = rounding * ((q * q).sum(axis=1) + c_norm.max())
            kth = reach[start:start + _QUERY_CHUNK] ** 2
            many = np.flatnonzero((d2 <= (kth + slack)[:, None]).sum(axis=1) > k)
            kth[many] = np.minimum(kth[many], np.partition(d2[many], last, axis=1)[:, last])
            row, col = np.nonzero((d2 <= (kth + slack)[:, None]) & np.isfinite(d2))
            exact = np.concatenate([np.zeros(0)] + [
                np.sqrt(((q[row[i:i + _PAIR_CHUNK]] - c_all[col[i:i + _PAIR_CHUNK]]) ** 2).sum(axis=1))
                for i in range(0, len(row), _PAIR_CHUNK)])
            # Equal distances go by id, as in the final ranking; a missing id comes last.
            order = np.lexsort((id_order[col], exact, row))
            row, col, exact = row[order], col[order], exact[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            parts.append(pd.DataFrame({"query_id": ids[row[best]], "neighbor_id": c_ids[col[best]],
                                       "distance": exact[best]}))
        return pd.concat(parts, ignore_index=True) if parts else empty

    return run


def _block_of(id_col: str, blocks):
    """Hash block of an id, as int (the exploded block ids are ints too)."""
    return F.pmod(F.xxhash64(id_col), blocks).cast("int")


def exact_knn(queries: DataFrame, candidates: DataFrame, k: int, exclude_self: bool = True,
              block_rows: int = 4096, id_col: str = "user_id", vec_col: str = "z") -> DataFrame:
    """Exact k nearest candidates of every query: (query_id, neighbor_id, distance, rank).

    ``exclude_self`` drops the candidate whose id equals the query's (NULL equal
    to NULL), even when other users share its vector.  Ranks ascend with
    distance; equal distances are ordered by neighbour id.  Fewer than ``k``
    candidates give fewer rows.
    """
    q = queries.select(F.col(id_col).alias("id"), F.col(vec_col).alias("vec"))
    c = candidates.select(F.col(id_col).alias("id"), F.col(vec_col).alias("vec"))
    n_q = q.count()
    n_c = n_q if candidates is queries else c.count()
    if n_q == 0 or n_c == 0:
        return queries.sparkSession.createDataFrame(
            [], NEIGHBOR_SCHEMA + ", rank int")
    cells = math.ceil(n_c / block_rows)
    if cells > 1:
        return _search_cells(q, c, k, exclude_self, n_q, n_c, block_rows)
    # All candidates fit one task, so only the queries are spread.
    bq = max(1, math.ceil(n_q / block_rows))
    q_blocks = q.select("id", "vec", _block_of("id", F.lit(bq)).alias("qb"))
    c_blocks = c.select("id", "vec", F.explode(F.sequence(F.lit(0), F.lit(bq - 1))).alias("qb"))
    partial = (q_blocks.groupBy("qb").cogroup(c_blocks.groupBy("qb"))
               .applyInPandas(_block_topk(k, exclude_self), NEIGHBOR_SCHEMA))
    return top_k(partial, k, distinct_pairs=True)


def _squared_distances(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return (x * x).sum(axis=1)[:, None] + (centers * centers).sum(axis=1) - 2.0 * (x @ centers.T)


def _nearest_cell(centers: np.ndarray):
    """mapInPandas task: the cell of each vector and how far its centre is."""

    def run(batches):
        for pdf in batches:
            for start in range(0, len(pdf), _QUERY_CHUNK):
                part = pdf.iloc[start:start + _QUERY_CHUNK]
                x = np.stack(part["vec"].to_numpy()).astype("float64")
                bucket = _squared_distances(x, centers).argmin(axis=1)
                yield part.assign(bucket=bucket.astype("int32"),
                                  apart=np.sqrt(((x - centers[bucket]) ** 2).sum(axis=1)))

    return run


def spread_centers(sample: np.ndarray, size: int) -> np.ndarray:
    """Means of groups of at most ``size`` vectors, unless more are equal.

    A group is halved at the median of its most varying feature, so crowded regions
    get more centres, and users who differ in a flag get different ones.
    """
    groups, centers = [sample], []
    while groups:
        group = groups.pop()
        feature = group.var(axis=0).argmax()
        values = group[:, feature]
        if len(group) <= size or values.min() == values.max():
            centers.append(group.mean(axis=0))
            continue
        low = values <= np.median(values)
        low = values < values.max() if low.all() else low
        groups += [group[low], group[~low]]
    return np.unique(np.array(centers), axis=0)


def cells_in_reach(x: np.ndarray, home: np.ndarray, reach: np.ndarray,
                   centers: np.ndarray, radii: np.ndarray,
                   ranges: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Which other cells may hold a vector within ``reach`` of each row of ``x``.

    A member of a cell is no farther from its centre than the cell's radius, lies
    on that centre's side of the plane halfway to any other centre, and between the
    cell's least and greatest value of each feature (``ranges``).  All bounds are
    widened by more than the rounding error of the distances.
    """
    squared = np.maximum(_squared_distances(x, centers), 0.0)
    farthest = (np.sqrt((centers * centers).sum(axis=1)) + radii).max() ** 2 + (x * x).sum(axis=1)
    apart = np.sqrt(np.maximum(_squared_distances(centers, centers), 0.0))[home]
    with np.errstate(divide="ignore", invalid="ignore"):
        beyond_plane = (squared - squared[np.arange(len(x)), home][:, None] - 1e-12 * farthest[:, None]) / (2 * apart)
    least = np.fmax(np.sqrt(squared) - radii, np.where(apart > 0, beyond_plane, 0.0))
    widened = reach + 1e-6 * np.sqrt(farthest)
    found = least <= widened[:, None]
    found[np.arange(len(x)), home] = False
    if ranges is not None:
        row, cell = np.nonzero(found)
        for i in range(0, len(row), _PAIR_CHUNK):
            r, c = row[i:i + _PAIR_CHUNK], cell[i:i + _PAIR_CHUNK]
            outside = np.maximum(np.maximum(ranges[0][c] - x[r], x[r] - ranges[1][c]), 0.0)
            found[r, c] = ~(np.sqrt((outside * outside).sum(axis=1)) > widened[r])
    return found


def _visits(centers: np.ndarray, radii: np.ndarray, ranges: tuple[np.ndarray, np.ndarray]):
    """mapInPandas task: one row for each query and other cell within its reach."""

    def run(batches):
        for pdf in batches:
            for start in range(0, len(pdf), _QUERY_CHUNK):
                part = pdf.iloc[start:start + _QUERY_CHUNK]
                row, cell = np.nonzero(cells_in_reach(
                    np.stack(part["vec"].to_numpy()).astype("float64"), part["bucket"].to_numpy(),
                    part["reach"].to_numpy(dtype="float64"), centers, radii, ranges))
                yield part[["id", "vec", "reach"]].iloc[row].assign(bucket=cell.astype("int32"))

    return run


def _cell_centers(candidates: DataFrame, rows: int, cells: int) -> np.ndarray:
    """Centres for about ``cells`` cells or twice as many, from a few users for each."""
    wanted = cells * _CELL_SAMPLE
    drawn = candidates.where(F.pmod(F.xxhash64("id", "vec"), F.lit(rows)) < wanted).select("vec").limit(2 * wanted).collect()
    sample = np.array([r["vec"] for r in drawn or candidates.select("vec").limit(1).collect()], dtype="float64")
    finite = np.isfinite(sample).all(axis=1)
    return spread_centers(sample[finite], _CELL_SAMPLE) if finite.any() else np.zeros((1, sample.shape[1]))


def _search_cells(queries: DataFrame, candidates: DataFrame, k: int, exclude_self: bool,
                  n_q: int, n_c: int, block_rows: int) -> DataFrame:
    """``exact_knn`` over cells; of each, its centre, radius and ranges reach the driver."""
    spark = queries.sparkSession
    centers = _cell_centers(candidates, n_c, math.ceil(n_c / block_rows))
    schema = "id string, vec array<double>, bucket int, apart double"
    members = candidates.mapInPandas(_nearest_cell(centers), schema)
    placed = queries.mapInPandas(_nearest_cell(centers), schema).drop("apart")
    radii = np.full(len(centers), -np.inf)
    ranges = np.full(centers.shape, np.inf), np.full(centers.shape, -np.inf)
    values = [F.col("vec")[i] for i in range(centers.shape[1])]
    for r in members.groupBy("bucket").agg(F.max("apart").alias("radius"), F.array(*map(F.min, values)).alias("least"),
                                           F.array(*map(F.max, values)).alias("greatest")).collect():
        radii[r["bucket"]], ranges[0][r["bucket"]], ranges[1][r["bucket"]] = r["radius"], r["least"], r["greatest"]

    checkpoint_root(spark)
    # However many queries visit a cell, they come in blocks that fit a task.
    query_blocks = math.ceil(n_q / (_QUERY_BLOCKS * block_rows))
    near = top_k(_bucket_search(placed, members, k, block_rows, exclude_self, query_blocks), k,
                 distinct_pairs=True).checkpoint()
    reach = near.where(F.col("rank") == k).select("query_id", F.col("distance").alias("reach"))
    asking = (placed.join(reach, placed["id"].eqNullSafe(reach["query_id"]), "left")
              .select("id", "vec", "bucket", F.coalesce("reach", F.lit(float("inf"))).alias("reach")))
    visits = asking.mapInPandas(_visits(centers, radii, ranges), "id string, vec array<double>, reach double, bucket int")
    far = _bucket_search(visits, members, k, block_rows, exclude_self, query_blocks)
    # Each candidate lives in exactly one cell: no pair is seen twice.
    return top_k(near.drop("rank").unionByName(far), k, distinct_pairs=True)


def top_k(candidates: DataFrame, k: int, distinct_pairs: bool = False) -> DataFrame:
    """Keep each query's ``k`` nearest of several candidate lists, ranked 1..k.

    With ``distinct_pairs`` the ranking window is applied directly, and Spark
    keeps only ``k`` rows per query on the map side before the shuffle
    (window group limit); otherwise repeated pairs are collapsed first.
    """
    best = candidates if distinct_pairs else (
        candidates.groupBy("query_id", "neighbor_id").agg(F.min("distance").alias("distance")))
    w = Window.partitionBy("query_id").orderBy(F.col("distance"),
                                               F.col("neighbor_id").asc_nulls_last())
    return (best.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("int")))


def knn_with_self(z: DataFrame, k: int = 5, block_rows: int = 4096) -> DataFrame:
    """Each user's ``k`` nearest, the user itself first at distance 0."""
    others = exact_knn(z, z, k - 1, True, block_rows) if k > 1 else None
    self_rows = z.select(F.col("user_id").alias("query_id"), F.col("user_id").alias("neighbor_id"),
                         F.lit(0.0).alias("distance"), F.lit(1).alias("rank"))
    if others is None:
        return self_rows
    return self_rows.unionByName(others.withColumn("rank", (F.col("rank") + 1).cast("int")))


def _bucket_search(queries: DataFrame, candidates: DataFrame, k: int,
                   block_rows: int, exclude_self: bool = True, query_blocks: int = 1) -> DataFrame:
    """The nearest candidates of each query that share its bucket, ``k`` per task.

    ``queries`` and ``candidates`` hold (id, vec, bucket) with an int bucket; queries
    may also hold their reach.  A bucket's queries are dealt over ``query_blocks`` at least.
    A crowded bucket is cut into sub-blocks that meet in pairs, so no
    bucket is ever truncated or handled by one task.  The sub-block count of
    each bucket comes from one row per bucket (the caller bounds the number of
    buckets), applied as a literal map.
    """
    counts = candidates.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).collect()
    blocks = {int(r["bucket"]): max(1, math.ceil(r["n"] / block_rows)) for r in counts}
    pairs = [x for b, nb in blocks.items() for x in (F.lit(b), F.lit(nb))]
    nb_of = F.coalesce(F.element_at(F.create_map(*pairs), F.col("bucket")), F.lit(1)) \
        if pairs else F.lit(1)
    spread = F.greatest(F.col("nb"), F.lit(query_blocks))
    side_q = (queries.withColumn("nb", nb_of)
              .select(*queries.columns, _block_of("id", spread).alias("qb"),
                      F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("cb")))
    side_c = (candidates.withColumn("nb", nb_of)
              .select(*[F.col(x).alias(x) for x in ("id", "vec", "bucket")],
                      _block_of("id", F.col("nb")).alias("cb"),
                      F.explode(F.sequence(F.lit(0), spread - 1)).alias("qb")))
    partial = (side_q.groupBy("bucket", "qb", "cb")
               .cogroup(side_c.groupBy("bucket", "qb", "cb"))
               .applyInPandas(_block_topk(k, exclude_self), NEIGHBOR_SCHEMA))
    return partial


def _probe_lists(centers: np.ndarray, probes: int, chunk: int = 1024):
    """mapInPandas task: each user's home list and its ``probes`` nearest lists."""
    c_norm = (centers * centers).sum(axis=1)

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x_all = np.stack(pdf["z"].to_numpy()).astype("float64")
            nearest = []
            for start in range(0, len(x_all), chunk):
                x = x_all[start:start + chunk]
                d2 = (x * x).sum(axis=1)[:, None] + c_norm[None, :] - 2.0 * (x @ centers.T)
                nearest.append(np.argsort(d2, axis=1, kind="stable")[:, :probes])
            order = np.concatenate(nearest)
            yield pd.DataFrame({"id": pdf["user_id"], "vec": pdf["z"],
                                "home": order[:, 0].astype("int32"),
                                "probes": [row.astype("int32") for row in order]})

    return run


def ivf_knn(z: DataFrame, k: int = 5, lists: int | None = None, probes: int = 8,
            block_rows: int = 4096, seed: int = 7) -> DataFrame:
    """Approximate k nearest other users by an inverted-file search.

    MLlib k-means splits the users into ``lists`` (about sqrt(n)) groups.
    Every user is a candidate in its nearest group and is searched for in its
    ``probes`` nearest groups, exactly, with the blocked pairing of
    ``exact_knn``.  Work is about ``n * probes * n / lists`` distances
    instead of ``n^2``; the ``lists`` centres (``lists`` x features numbers)
    are the only data sent to the tasks.  Reported distances are exact; a
    neighbour is missed only when it lives in none of the probed groups.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    n = z.count()
    if n == 0:
        return z.sparkSession.createDataFrame([], NEIGHBOR_SCHEMA + ", rank int")
    lists = lists or max(1, int(round(math.sqrt(n))))
    model = KMeans(k=lists, seed=seed, maxIter=20, featuresCol="v").fit(
        z.select(array_to_vector("z").alias("v")))
    centers = np.array([np.asarray(c, dtype="float64") for c in model.clusterCenters()])
    # Both sides of the search read one evaluation of the assignment.
    probed = z.select("user_id", "z").mapInPandas(
        _probe_lists(centers, min(probes, len(centers))),
        "id string, vec array<double>, home int, probes array<int>").persist()
    candidates = probed.select("id", "vec", F.col("home").alias("bucket"))
    queries = probed.select("id", "vec", F.explode("probes").alias("bucket"))
    return top_k(_bucket_search(queries, candidates, k, block_rows), k)
