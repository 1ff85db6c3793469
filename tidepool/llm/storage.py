"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import checkpoint_root


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new path under the cluster's checkpoint folder; nothing is created yet."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation,
    and every later use sees the same rows.
    """
    path = shared_folder(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
