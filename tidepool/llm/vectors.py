"""Embedding columns as matrices, and which vectors can be compared."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def comparable(embedding: str) -> Column:
    """Whether a vector is not null or zero and holds only finite numbers."""
    big = F.lit(float("inf"))
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < big))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The rows of a list column, all of one length, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def sample_matrix(vectors: DataFrame, rows: int, total: int) -> np.ndarray:
    """About ``rows`` of ``total`` vectors, chosen by a hash of vec_id, so that copies are chosen apart."""
    chosen = vectors
    if total > rows:
        chosen = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(2**31)) < int(rows / total * 2**31))
    found = chosen.select("embedding").toArrow()["embedding"]
    if not len(found):
        found = vectors.select("embedding").limit(rows).toArrow()["embedding"]
    return matrix(found)


def with_field(schema: T.StructType, name: str, kind: T.DataType) -> T.StructType:
    """The schema with one more column."""
    return T.StructType([*schema.fields, T.StructField(name, kind)])
