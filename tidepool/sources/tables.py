"""Readers for the operational tables and their declared schemas.

The operational database exposes the events table, the accounts table and the
list of configured syncs.  In a deployment they are read over JDBC
(``tidepool.sources.jdbc``); exported as Parquet they are read from a folder,
one ``<name>.parquet`` per table.  Either way the declared schema is checked so
that a missing column fails the read instead of silently producing NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SOURCE_EVENTS = "events_rich_source"
BRONZE_EVENTS = "events_rich_bronze"
ACCOUNTS = "user_accounts_source"
SYNC_SETTINGS = "sync_settings"

# Lake names of the tables the jobs maintain; the bronze namespace is the one
# the configured syncs name as their target schema.
LAKE_BRONZE = "ducklake_prod_ingestion.events_rich_bronze"
LAKE_GOLD = "gold.events_rich_ml_gold"
LAKE_FEATURES = "ml_datasets.features_for_knn_kmeans"
METRICS_SCHEMA = "metrics"

# Declared columns of the operational events table.
SOURCE_EVENTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("user_attributes", T.StringType()),
    T.StructField("app_version", T.StringType()),
])

# The lake copy predates app_version: the first seven source columns.
BRONZE_EVENTS_SCHEMA = T.StructType(SOURCE_EVENTS_SCHEMA.fields[:7])

ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("mrr_value", T.DecimalType(10, 2)),
    T.StructField("signup_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

SYNC_SETTINGS_SCHEMA = T.StructType([
    T.StructField(c, T.StringType()) for c in (
        "job_name", "source_schema", "source_table", "watermark_column",
        "target_schema", "target_table")
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported table ``<data_dir>/<name>.parquet`` as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def read_declared(spark: SparkSession, data_dir: str, name: str,
                  declared: T.StructType) -> DataFrame:
    """Read a table and check it against its declared columns and types.

    Fails when a declared column is missing or has another type; extra columns
    are kept after the declared ones.  Only the file footers are read for the
    check, and the returned plan still prunes and pushes filters to the scan.
    """
    df = read_table(spark, data_dir, name)
    check_declared(df, declared, name)
    extra = [c for c in df.columns if c not in declared.fieldNames()]
    return df.select(*declared.fieldNames(), *extra)


def check_declared(df: DataFrame, declared: T.StructType, name: str) -> None:
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in actual]
    if missing:
        raise ValueError(f"{name}: declared columns missing: {missing}")
    wrong = [f"{f.name} is {actual[f.name].simpleString()}, declared {f.dataType.simpleString()}"
             for f in declared.fields if actual[f.name] != f.dataType]
    if wrong:
        raise ValueError(f"{name}: column types differ: {wrong}")


def read_source_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operational events table, eight declared columns, read-only."""
    return read_declared(spark, data_dir, SOURCE_EVENTS, SOURCE_EVENTS_SCHEMA)


def read_bronze_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported lake copy of the events (seven columns, repeats kept)."""
    return read_declared(spark, data_dir, BRONZE_EVENTS, BRONZE_EVENTS_SCHEMA)


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, data_dir, ACCOUNTS, ACCOUNTS_SCHEMA)


def read_sync_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, data_dir, SYNC_SETTINGS, SYNC_SETTINGS_SCHEMA)
