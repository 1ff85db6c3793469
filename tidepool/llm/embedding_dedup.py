"""Find near-duplicate embeddings by counting collisions of one-dimensional projections.

Near vectors stay near in almost every projection.  Vectors are projected on many
random directions; a pair collides where one lies in the window around the other,
and pairs that collide often enough are verified by their cosine.  So that this
never compares everything with everything, it runs within cells of vectors on the
same side of a few random planes, several times over with other planes.  Within a
cell, each projection is sorted once, and the window around a vector is a stretch of
that order.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.components import connected_components
from tidepool.llm.storage import stored
from tidepool.llm.vectors import comparable, matrix, with_field

PROJECTIONS = 16
CELL_ROWS = 4096


def collision_rule(cosine: float, recall: float) -> tuple[float, int]:
    """Half the window's width, and how many of the projections have to collide.

    Two unit vectors of that cosine differ by a normal deviate of their distance
    in each projection; the window holds 1.5 standard deviations of it.  The count
    is the largest that such a pair reaches with probability ``recall``.
    """
    width = 1.5 * math.sqrt(2 - 2 * cosine)
    hit = math.erf(1.5 / math.sqrt(2))
    reached = 0.0
    for count in range(PROJECTIONS, 0, -1):
        reached += math.comb(PROJECTIONS, count) * hit**count * (1 - hit) ** (PROJECTIONS - count)
        if reached >= recall:
            return width, count
    return width, 0


def cell_rule(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """Planes per table that leave about ``CELL_ROWS`` vectors in a cell, and tables.

    A pair of that cosine shares a cell of one of the tables with probability
    ``recall``.
    """
    planes = max(0, math.ceil(math.log2(max(1, vectors) / CELL_ROWS)))
    together = (1 - math.acos(cosine) / math.pi) ** planes
    tables = 1 if together == 1 else math.ceil(math.log(1 - recall) / math.log(1 - together))
    return planes, tables


def _joined(label: np.ndarray, linked: np.ndarray, row: int) -> None:
    """Give ``row``, the linked rows and all that they had reached the smallest label."""
    labels = np.unique(np.append(label[linked], label[row]))
    if len(labels) > 1:
        label[np.isin(label, labels[1:])] = labels[0]


def near_duplicates(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.995, seed: int = 7) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    ``vectors`` has vec_id and embedding.  Two vectors are linked when their cosine
    in double precision is at least ``cosine``; pairs of exactly that cosine are
    found with about ``recall`` for cells and again for collisions, nearer ones
    almost surely.  ``component_id`` is the smallest vec_id reachable by links, and
    ``kept`` marks the vector that has it.  A null or zero vector and one with a
    null or non-finite component link with nothing, nor do vectors of different
    lengths.  Equal vectors are compared once and counted as often as they occur.
    """
    spark = vectors.sparkSession
    usable = vectors.select("vec_id", "embedding").where(comparable("embedding"))
    groups = stored(usable.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
                    "distinct-vectors")
    sizes = groups.groupBy(F.size("embedding").alias("size")).count().collect()
    planes, tables = cell_rule(sum(r["count"] for r in sizes), cosine, recall)
    partial = None
    for size in sorted(r["size"] for r in sizes):
        found = _linked_in_cells(groups.where(F.size("embedding") == size), size, planes, tables, cosine, recall, seed)
        partial = found if partial is None else partial.union(found)
    if partial is None:
        partial = spark.createDataFrame([], "node long, links long, root long")
    partial = stored(partial, "vector-links")

    links = partial.groupBy("node").agg(F.sum("links").alias("links"))
    component = connected_components(partial.select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = (groups.join(links, "node", "left").join(component, "node", "left")
             .select("embedding", F.col("copies") - 1 + F.coalesce("links", F.lit(0)),
                     F.coalesce("component", "node")).toDF("embedding", "n_links", "component_id"))
    linked = usable.join(nodes, "embedding").select("vec_id", "n_links", "component_id")
    alone = (vectors.where(~comparable("embedding"))
             .select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _linked_in_cells(groups: DataFrame, size: int, planes: int, tables: int, cosine: float,
                     recall: float, seed: int) -> DataFrame:
    """node, links (vectors linked with it) and root (a node of its component) per cell."""
    rng = np.random.default_rng(seed)
    sides = rng.standard_normal((size, tables * planes))
    directions = rng.standard_normal((size, PROJECTIONS))
    width, least_count = collision_rule(cosine, recall)
    bits = 1 << np.arange(planes, dtype=np.int64)

    def place(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column("embedding"))
            cells = ((x @ sides > 0).reshape(len(x), tables, planes) @ bits).astype(np.int64)
            cells = pa.array(list(cells), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, cells], names=[*batch.schema.names, "cells"])

    groups = groups.select("node", "copies", "embedding")
    placed = stored(groups.mapInArrow(place, with_field(groups.schema, "cells", T.ArrayType(T.LongType()))),
                    "vector-cells")
    entries = placed.select("*", F.posexplode("cells").alias("table", "cell"))
    # Cells with too many rows for one task are compared part by part.
    parts = (placed.select(F.posexplode("cells").alias("table", "cell")).groupBy("table", "cell").count()
             .select("table", "cell", F.ceil(F.col("count") / CELL_ROWS).alias("parts")))
    if tables << planes <= 100_000:
        parts = F.broadcast(parts)
    entries = (entries.join(parts, ["table", "cell"])
               .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
               .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))

    def compare(table: pa.Table) -> pa.Table:
        node, copies, own = (table[c].to_numpy() for c in ("node", "copies", "part"))
        by_node = np.argsort(node)
        node, copies, own = node[by_node], copies[by_node], own[by_node]
        x, cells = matrix(table["embedding"])[by_node], matrix(table["cells"])[by_node]
        nth, low, high = (table[c][0].as_py() for c in ("table", "low", "high"))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        shadow = (x @ directions).astype(np.float32)
        links, label = np.zeros(len(x), np.int64), np.arange(len(x))
        right = np.nonzero(own == high)[0]
        order = np.argsort(shadow[right].T, axis=1)
        ranked = np.take_along_axis(shadow[right].T, order, axis=1)
        for begin in range(0, len(x), 256):
            left = np.arange(begin, min(begin + 256, len(x)))
            left = left[own[left] == low]
            hits = np.zeros((len(left), len(right)), np.int8)
            for p in range(PROJECTIONS):
                first = np.searchsorted(ranked[p], shadow[left, p] - width, "left")
                last = np.searchsorted(ranked[p], shadow[left, p] + width, "right")
                for hit, begins, ends in zip(hits, first, last):
                    hit[order[p, begins:ends]] += 1
            candidate = hits >= least_count
            if low == high:
                candidate &= left[:, None] < right[None, :]
            a, b = np.nonzero(candidate)
            a, b = left[a], right[b]
            for at in range(0, len(a), 50_000):
                i, j = a[at:at + 50_000], b[at:at + 50_000]
                near = np.einsum("ij,ij->i", x[i], x[j]) >= cosine
                # A pair that an earlier table has brought together is counted there.
                near[near] = ~(cells[i[near], :nth] == cells[j[near], :nth]).any(axis=1)
                i, j = i[near], j[near]
                links += np.bincount(i, copies[j], len(x)).astype(np.int64)
                links += np.bincount(j, copies[i], len(x)).astype(np.int64)
                rows, first = np.unique(i, return_index=True)
                for row, linked in zip(rows, np.split(j, first[1:])):
                    _joined(label, linked, row)
        kept = links > 0
        return pa.table({"node": node[kept], "links": links[kept], "root": node[label[kept]]})

    return entries.groupBy("table", "cell", "low", "high").applyInArrow(compare, "node long, links long, root long")
