"""Whitening of embeddings: components of unit variance without correlation.

The scatter of all distinct vectors is factored by a Cholesky decomposition that
always takes the largest remaining variance first.  One-sided Jacobi rotations then
make the columns of the triangular factor orthogonal: their squared lengths are the
eigenvalues of the covariance, and the columns at unit length its components.  The
covariance itself is never multiplied out again, so small eigenvalues stay accurate.

Vectors enter as whole numbers, ``floor(SCALE * c) + OFFSET`` for each entry ``c``,
so that sums over any number of rows are exact in any order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import stored

SCALE = 64
OFFSET = 1_000_000

_BATCH_ROWS = 4096
# Variance below this share of the largest one is rounding error.
_LEAST_SHARE = 1e-12
# Larger entries aren't whole multiples of 1 / SCALE any more.
_LARGEST = 2.0 ** 53 / SCALE


@dataclass(frozen=True)
class Whitening:
    """What fitting found: ``rows`` distinct vectors, their exact sums, and the components.

    ``components`` has one unit vector a row, by falling ``variance``; dimensions that
    depend on others give none.  ``identity_error`` is how far the covariance of the
    whitened fit vectors is from the identity at most.
    """

    rows: int
    sums: list[int]
    components: np.ndarray
    variance: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable(embedding: str) -> Column:
    """Whether a vector is not null or empty and all its entries are finite numbers.

    Entries of 2^47 or more count as infinite.
    """
    return F.coalesce(
        (F.size(embedding) > 0)
        & F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < _LARGEST)), F.lit(False))


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the usable vectors in whole numbers.

    Vectors are expected to have one length; any shorter than the longest are left out.
    """
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE) + OFFSET)
    found = vectors.where(usable("embedding")).select("vec_id", x.alias("x"))
    longest = found.agg(F.max(F.size("x"))).first()[0]
    return found.where(F.size("x") == F.lit(longest))


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == scatter``, one column for each independent dimension.

    Rows stay in the order of ``scatter``; sorted by pivot they would be triangular.
    """
    left = scatter.copy()
    columns = []
    least = _LEAST_SHARE * max(left.diagonal().max(initial=0.0), 0.0)
    done = np.zeros(len(left), bool)
    while not done.all():
        pivot = int(np.where(done, -np.inf, left.diagonal()).argmax())
        if left[pivot, pivot] <= least:
            break
        column = np.where(done, 0.0, left[:, pivot] / np.sqrt(left[pivot, pivot]))
        left -= np.outer(column, column)
        columns.append(column)
        done[pivot] = True
    return np.array(columns).T.reshape(len(left), -1)


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` after rotating pairs of its columns until all are orthogonal."""
    columns = factor.T.copy()
    rounding = max(len(columns), 16) * np.finfo(float).eps
    turned = True
    while turned:
        turned = False
        for i in range(len(columns) - 1):
            for j in range(i + 1, len(columns)):
                a, b = columns[i], columns[j]
                aa, bb, ab = a @ a, b @ b, a @ b
                if abs(ab) <= rounding * np.sqrt(aa * bb):
                    continue
                turned = True
                slope = (bb - aa) / (2 * ab)
                tangent = (1.0 if slope >= 0 else -1.0) / (abs(slope) + np.hypot(1.0, slope))
                cosine = 1 / np.hypot(1.0, tangent)
                sine = cosine * tangent
                columns[i], columns[j] = cosine * a - sine * b, sine * a + cosine * b
    return columns.T


def _scatter(vectors: DataFrame, rows: int, sums: list[int], axes: np.ndarray | None = None) -> np.ndarray:
    """Sum of the outer products of centred vectors, seen along ``axes`` if given.

    Each task adds up its own vectors; what reaches the driver has the size of the result.
    """
    width = len(sums) if axes is None else len(axes)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH_ROWS):
                centred = _centred(batch.slice(at, _BATCH_ROWS).column(0), rows, sums)
                if axes is not None:
                    centred = centred @ axes.T
                total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], ["line", "cells"])

    lines = vectors.select("x").mapInArrow(add_up, "line int, cells array<double>")
    cells = lines.select("line", F.posexplode("cells")).groupBy("line", "pos").agg(F.sum("col").alias("total")).toPandas()
    out = np.zeros((width, width))
    out[cells["line"], cells["pos"]] = cells["total"]
    return (out + out.T) / 2


def _exact(x: pa.Array) -> np.ndarray:
    """Vectors minus the offset, as whole numbers whose products can't overflow."""
    values = x.flatten().to_numpy().reshape(len(x), -1) - OFFSET
    small = np.abs(values).max(initial=0) < (1 << 30) // values.shape[1]
    return values if small else values.astype(object)


def _count_and_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and the exact sum of each dimension; no sums without vectors."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, totals = 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
            # Halves of 32 bits can be added up without overflow.
            low, high = (x & 0xFFFFFFFF).sum(axis=0).tolist(), (x >> 32).sum(axis=0).tolist()
            found = [a + (b << 32) for a, b in zip(low, high)]
            totals = [a + b for a, b in zip(totals, found)] if totals else found
            rows += batch.num_rows
        if totals:
            yield pa.RecordBatch.from_arrays([
                pa.array(range(len(totals)), pa.int32()), pa.array([rows] * len(totals), pa.int64()),
                pa.array([Decimal(t) for t in totals], pa.decimal128(38, 0))], ["place", "rows", "total"])

    parts = vectors.select("x").mapInArrow(add_up, "place int, rows long, total decimal(38,0)")
    found = parts.groupBy("place").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total")).orderBy("place").collect()
    return (found[0]["rows"] if found else 0), [int(f["total"]) for f in found]


def _centred(x: pa.Array, rows: int, sums: list[int]) -> np.ndarray:
    """Vectors minus their mean.  The offset goes first, in whole numbers, to keep all digits."""
    mean = np.array([(s - OFFSET * rows) / rows for s in sums])
    return (x.flatten().to_numpy().reshape(len(x), -1) - OFFSET) - mean


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit up to ``components`` components to the distinct vectors of ``vectors`` (x).

    Gives None for no rows.  One distinct vector has no variance and no components.
    """
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    rows, totals = _count_and_sums(distinct)
    if not rows:
        return None
    scatter = _scatter(distinct, rows, totals) / rows
    columns = orthogonal_columns(pivoted_cholesky(scatter))
    variance = (columns ** 2).sum(axis=0)
    order = np.argsort(-variance, kind="stable")[:components]
    unit = (columns[:, order] / np.sqrt(variance[order])).T
    whitened = _scatter(distinct, rows, totals, unit / np.sqrt(variance[order])[:, None]) / rows
    error = float(np.abs(whitened - np.eye(len(order))).max(initial=0.0))
    return Whitening(rows, totals, unit, variance[order], variance[order] / scatter.trace(), error)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``whitened`` and ``deviation`` of each row of ``vectors`` (vec_id, x).

    ``whitened`` has one value per component.  ``deviation`` is the exact squared
    distance from the mean times the square of ``model.rows``, null beyond 38 digits.
    """
    shape = pa.schema([("vec_id", pa.int64()), ("whitened", pa.list_(pa.float64())), ("deviation", pa.decimal128(38, 0))])
    axes = (model.components / np.sqrt(model.variance)[:, None]).T
    rows, sums = model.rows, [s - OFFSET * model.rows for s in model.sums]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        square = sum(s * s for s in sums)
        # Sums over all rows may be too large for 64 bits, so they are split in two halves.
        low, high = (np.array(part) for part in zip(*((s & 0xFFFFFFFF, s >> 32) for s in sums)))
        for whole in batches:
            for at in range(0, whole.num_rows, _BATCH_ROWS):
                batch = whole.slice(at, _BATCH_ROWS)
                values = _centred(batch.column(1), rows, model.sums) @ axes
                x = _exact(batch.column(1))
                own, with_low, with_high = (x * x).sum(axis=1), x @ low, x @ high
                exact = [rows * rows * int(a) - 2 * rows * (int(b) + (int(c) << 32)) + square
                         for a, b, c in zip(own, with_low, with_high)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array(list(values), shape.field(1).type),
                    pa.array([Decimal(v) if v < 10**38 else None for v in exact], shape.field(2).type)], schema=shape)

    return vectors.select("vec_id", "x").mapInArrow(project, "vec_id long, whitened array<double>, deviation decimal(38,0)")
