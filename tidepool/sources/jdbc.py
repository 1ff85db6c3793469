"""Partitioned, read-only JDBC reads of the operational database.

A sync reads only rows past the lake's high-water mark.  The mark is fetched
first and passed as a literal predicate, so the database evaluates the filter
(a scalar subquery would not be pushed down and would ship the whole table).
Large tables are split into ``num_partitions`` range reads over a numeric or
timestamp column so executors fetch in parallel.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators.sync import incremental_extract


def jdbc_scan(spark: SparkSession, url: str, table: str,
              properties: dict[str, str] | None = None,
              partition_column: str | None = None,
              lower_bound: str | int | None = None,
              upper_bound: str | int | None = None,
              num_partitions: int | None = None,
              fetch_size: int = 10000) -> DataFrame:
    """Read ``schema.table`` over JDBC without writing to the source.

    Timestamps without zone are kept as ``timestamp_ntz`` (no shift).  With a
    partition column and bounds the read runs as ``num_partitions`` parallel
    range queries; rows outside the bounds are still read by the edge ranges.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("fetchsize", str(fetch_size))
              .option("preferTimestampNTZ", "true"))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    return reader.load()


def jdbc_extract_after(spark: SparkSession, url: str, table: str,
                       watermark_column: str, mark: datetime,
                       properties: dict[str, str] | None = None, **partitioning) -> DataFrame:
    """Rows with ``watermark_column`` strictly after ``mark``, filtered in the database.

    ``partitioning`` are the range arguments of ``jdbc_scan``.
    """
    source = jdbc_scan(spark, url, table, properties, **partitioning)
    return incremental_extract(source, mark, watermark_column)
