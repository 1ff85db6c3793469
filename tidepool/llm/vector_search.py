"""Approximate nearest neighbours by an inverted multi-index.

Each half of a vector is quantised by its own small codebook, so K + K centroids
make K x K cells.  A query visits the cells in the order of their summed distance
from its halves until they hold its share of the vectors, and reranks what it finds
there by the exact measure.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.storage import stored
from tidepool.llm.vectors import comparable, matrix, sample_matrix, with_field

BLOCK_ROWS = 4096


def fit_codebook(rows: np.ndarray, size: int, seed: int, steps: int = 12) -> np.ndarray:
    """``size`` centroids of the rows by k-means."""
    rng = np.random.default_rng(seed)
    centroids = rows[rng.choice(len(rows), size, replace=False)].copy()
    for _ in range(steps):
        nearest = quantise(rows, centroids)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        filled = counts > 0
        centroids[filled] = sums[filled] / counts[filled, None]
    return centroids


def quantise(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid of each row."""
    return ((centroids**2).sum(axis=1) - 2 * rows @ centroids.T).argmin(axis=1)


def visited_cells(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: float) -> list[tuple[int, int]]:
    """Centroid pairs by rising summed distance until their cells hold ``wanted`` vectors.

    ``first`` and ``second`` are the distances of the query's halves from each
    centroid.  The heap holds the next pair of every centroid of the first half
    that has been reached.
    """
    one, other = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen, found = [(first[one[0]] + second[other[0]], 0, 0)], 0, []
    while heap and seen < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(one[i]), int(other[j])
        if counts[cell]:
            found.append(cell)
            seen += counts[cell]
        if j + 1 < len(other):
            heapq.heappush(heap, (first[one[i]] + second[other[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(one):
            heapq.heappush(heap, (first[one[i + 1]] + second[other[0]], i + 1, 0))
    return found


def needed_share(sample: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray], neighbours: int, recall: float) -> float:
    """The share of vectors that queries have to visit to find ``recall`` of their neighbours.

    Measured against brute force within the sample.
    """
    half = len(codebooks[0][0])
    first, second = quantise(sample[:, :half], codebooks[0]), quantise(sample[:, half:], codebooks[1])
    queries = np.arange(0, len(sample), max(1, len(sample) // 200))
    places = []
    for q in queries:
        exact = sample @ sample[q]
        exact[q] = -np.inf
        guess = (codebooks[0] @ sample[q, :half])[first] + (codebooks[1] @ sample[q, half:])[second]
        nearest = np.argpartition(-exact, min(neighbours, len(sample) - 1))[:neighbours]
        places.extend((guess[None, :] >= guess[nearest, None]).mean(axis=1))
    return float(np.quantile(places, recall)) if places else 1.0


def nearest_vectors(vectors: DataFrame, is_query: Column, neighbours: int = 20, recall: float = 0.95,
                    fit_rows: int = 20_000, seed: int = 7) -> DataFrame:
    """The vectors with the largest inner product with each query, itself left out.

    ``vectors`` has vec_id and embedding; the rows where ``is_query`` holds are
    searched for.  Returns query_id, rank (from 1), vec_id and score, the exact
    inner product in double precision; equal scores go by smaller vec_id.  A null or
    zero vector and one with a null or non-finite component takes no part, and only
    vectors of the most common length do.

    Codebooks and the share of vectors to visit are fitted on about ``fit_rows``
    vectors; every vector is indexed.
    """
    usable = vectors.select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query")) \
        .where(comparable("embedding"))
    sizes = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    result = "query_id long, rank int, vec_id long, score double"
    if not sizes:
        return vectors.sparkSession.createDataFrame([], result)
    size, total = sizes[0]
    usable = usable.where(F.size("embedding") == size)
    sample = sample_matrix(usable, fit_rows, total)
    half = max(1, size // 2)
    if size == 1:
        sample = np.column_stack([sample, np.zeros(len(sample))])
    count = min(len(sample), 1024, math.ceil(math.sqrt(total / 64)))
    codebooks = tuple(fit_codebook(part, count, seed) for part in (sample[:, :half], sample[:, half:]))
    share = needed_share(sample, codebooks, max(1, round(neighbours * len(sample) / total)), recall)

    def halves(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[:, :half], x[:, half:] if size > 1 else np.zeros((len(x), 1))

    def index(batches):
        for batch in batches:
            if batch.num_rows:
                one, other = (quantise(part, book) for part, book in zip(halves(matrix(batch.column("embedding"))), codebooks))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(one * count + other, pa.int64())],
                                                 names=[*batch.schema.names, "cell"])

    indexed = stored(usable.mapInArrow(index, with_field(usable.schema, "cell", T.LongType())), "vector-index")
    counts = np.zeros((count, count), np.int64)
    for cell, n in indexed.groupBy("cell").count().collect():
        counts[cell // count, cell % count] = n
    # Neighbouring cells share a block; a cell with more rows than a block has several.
    ends = np.cumsum(counts.ravel())
    first_block = (ends - counts.ravel()) // BLOCK_ROWS
    last_block = np.maximum(first_block, (ends - 1) // BLOCK_ROWS)

    def blocks_of(batches):
        for batch in batches:
            cell, key = batch.column("cell").to_numpy(), batch.column("vec_id").to_numpy()
            block = first_block[cell] + key % (last_block - first_block + 1)[cell]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(block, pa.int64())],
                                             names=[*batch.schema.names, "block"])

    def visits(batches):
        schema = pa.schema([("query_id", pa.int64()), ("query", pa.list_(pa.float64())),
                            ("block", pa.int64()), ("visited", pa.list_(pa.int64()))])
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                x, rows = matrix(batch.column("embedding")), []
                for key, vector, one, other in zip(batch.column("vec_id").to_pylist(), x, *halves(x)):
                    cells = np.array([i * count + j for i, j in visited_cells(
                        -(codebooks[0] @ one), -(codebooks[1] @ other), counts, share * total + neighbours)])
                    by_block: dict[int, list[int]] = {}
                    for cell in np.sort(cells).tolist():
                        for block in range(first_block[cell], last_block[cell] + 1):
                            by_block.setdefault(block, []).append(cell)
                    rows += [(key, vector, block, inside) for block, inside in by_block.items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    entries = indexed.mapInArrow(blocks_of, with_field(indexed.schema, "block", T.LongType()))
    queries = indexed.where("is_query")
    query_parts = max(1, math.ceil(queries.count() / BLOCK_ROWS))
    asked = queries.mapInArrow(visits, "query_id long, query array<double>, block long, visited array<bigint>") \
        .withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(query_parts)))
    entries = entries.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_parts - 1).cast("long"))))

    def rerank(found: pa.Table, wanted: pa.Table) -> pa.Table:
        keys, ranks, ids, scores = [], [], [], []
        if found.num_rows and wanted.num_rows:
            order = np.argsort(found["vec_id"].to_numpy(), kind="stable")
            vec_id, cell = found["vec_id"].to_numpy()[order], found["cell"].to_numpy()[order]
            x = matrix(found["embedding"])[order]
            for key, query, visited in zip(wanted["query_id"].to_pylist(), matrix(wanted["query"]), wanted["visited"]):
                here = np.nonzero(np.isin(cell, visited.values.to_numpy()) & (vec_id != key))[0]
                # Summed row by row, so that equal vectors score exactly alike.
                score = (x[here] * query).sum(axis=1)
                best = np.argsort(-score, kind="stable")[:neighbours]
                keys.append(np.full(len(best), key))
                ids.append(vec_id[here[best]])
                scores.append(score[best])
        none = np.zeros(0, np.int64)
        return pa.table({"query_id": np.concatenate([none, *keys]), "vec_id": np.concatenate([none, *ids]),
                         "score": np.concatenate([none.astype(float), *scores])})

    found = entries.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(
        rerank, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
