"""Ingestion jobs over an exported operational database and a Parquet lake.

Read-only jobs take ``(spark, data_dir)``.  Jobs that change the lake take the
``Lake`` to work on and the source DataFrame, so the same code serves a JDBC
source (``tidepool.sources.jdbc``) and an exported folder.
"""

from __future__ import annotations

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession


from tidepool.operators import features, flatten, metrics, sync
from tidepool.plans.jobs import as_of_date, default_lake
from tidepool.sources.lake import Lake
from tidepool.sources.tables import (LAKE_BRONZE, LAKE_FEATURES, LAKE_GOLD, METRICS_SCHEMA,
                                     read_bronze_events, read_source_events,
                                     read_sync_settings, read_table)

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "gold.events_rich_ml_gold_quarantine"


def source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operational events table, every row and declared column, read-only."""
    return read_source_events(spark, data_dir)


def lake_scan(lake: Lake, name: str = LAKE_BRONZE) -> DataFrame:
    """A lake table by its qualified name, every stored row."""
    return lake.read(name)


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the latest ``ts`` already in the lake copy, or the epoch."""
    return sync.high_water_mark_frame(read_bronze_events(spark, data_dir))


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch the next sync appends: source rows after the copy's mark."""
    mark = sync.high_water_mark(read_bronze_events(spark, data_dir))
    return sync.incremental_extract(read_source_events(spark, data_dir), mark)


def stage_incremental_batch(spark: SparkSession, data_dir: str, stage_dir: str) -> DataFrame:
    """Write the next sync batch once to ``stage_dir`` (a new folder) and read it
    back, so later steps reuse the staged rows instead of re-querying the source."""
    incremental_extract(spark, data_dir).write.mode("errorifexists").parquet(stage_dir)
    return spark.read.parquet(stage_dir)


def sync_batch_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: how many source rows the next sync moves."""
    mark = sync.high_water_mark(read_bronze_events(spark, data_dir))
    return sync.batch_size(read_source_events(spark, data_dir), mark)


def bootstrap_table(spark: SparkSession, data_dir: str, lake_root: str | None = None,
                    target: str = LAKE_BRONZE) -> DataFrame:
    """Create the namespace and an empty target with the source's columns."""
    lake = default_lake(spark, lake_root)
    sync.bootstrap_table(lake, target, read_source_events(spark, data_dir))
    return lake.read(target)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Added, missing and retyped columns of the source against the lake copy."""
    source = read_table(spark, data_dir, "events_rich_source").schema
    target = read_table(spark, data_dir, "events_rich_bronze").schema
    return spark.createDataFrame(sync.schema_drift(source, target), sync.SCHEMA_DRIFT_SCHEMA)


def bronze_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids stored more than once in the lake copy, exact repeats told from versions."""
    return sync.bronze_duplicate_report(read_bronze_events(spark, data_dir))


def sync_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source event the copy lacks or holds in another version, and orphans."""
    copy = read_bronze_events(spark, data_dir)
    mark = sync.high_water_mark(copy)
    return sync.sync_reconciliation(read_source_events(spark, data_dir), copy, mark)


def gold_events_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows without repeated loads, keeping each id's latest version(s)."""
    return flatten.gold_events(sync.latest_versions(read_bronze_events(spark, data_dir)))


def gold_cast_quarantine(spark: SparkSession, data_dir: str,
                         lake_root: str | None = None) -> DataFrame:
    """Write unreadable JSON values to their own table beside gold and return it."""
    lake = default_lake(spark, lake_root)
    quarantined = flatten.gold_cast_quarantine(read_bronze_events(spark, data_dir))
    return lake.replace(QUARANTINE_TABLE, quarantined)


# -- jobs that change the lake ---------------------------------------------

def run_incremental_sync(lake: Lake, source: DataFrame, target: str = LAKE_BRONZE) -> DataFrame:
    """One incremental sync run; returns the target as it stands afterwards."""
    sync.incremental_sync(lake, target, source)
    return lake.read(target)


def run_full_refresh(lake: Lake, source: DataFrame, target: str = LAKE_BRONZE) -> DataFrame:
    return sync.full_refresh(lake, target, source)


def run_delete_insert_upsert(lake: Lake, source: DataFrame, target: str = LAKE_BRONZE) -> DataFrame:
    stage = f"{lake.root}/_staging/upsert-{uuid.uuid4().hex[:12]}"
    return sync.delete_insert_upsert(lake, target, source, stage)


def run_evolving_append(lake: Lake, source: DataFrame, target: str = LAKE_BRONZE) -> DataFrame:
    sync.evolving_append(lake, target, source)
    return lake.read(target)


def run_configured_sync(spark: SparkSession, data_dir: str, lake: Lake) -> DataFrame:
    """Sync every configured table of ``data_dir`` into ``lake`` and report per setting."""
    settings = [row.asDict() for row in read_sync_settings(spark, data_dir).collect()]

    def read_source(schema: str, table: str) -> DataFrame:
        return read_table(spark, data_dir, table)

    report = sync.configured_sync(lake, settings, read_source)
    return spark.createDataFrame(report, sync.CONFIGURED_SYNC_SCHEMA)


def daily_refresh(spark: SparkSession, data_dir: str, lake: Lake,
                  as_of: date | str | None = None) -> DataFrame:
    """Scheduled entry point: sync, rebuild gold, metrics and features, report sizes.

    Stages run in order and the first failure stops the run (later stages
    would otherwise publish tables built from stale inputs).  A rerun after a
    stop repeats no appended rows, because the sync resumes from the mark.
    """
    source = read_source_events(spark, data_dir)
    result = sync.incremental_sync(lake, LAKE_BRONZE, source)
    log.info("daily refresh: batch size %d rows", result.batch_rows)
    sizes = [("events_rich_bronze", lake.read(LAKE_BRONZE).count())]

    sizes.append(("events_rich_ml_gold",
                  lake.replace_counted(LAKE_GOLD, flatten.gold_events(lake.read(LAKE_BRONZE)))))
    gold = lake.read(LAKE_GOLD)

    lake.create_schema(METRICS_SCHEMA)
    for name, builder, order in metrics.METRIC_TABLES:
        sizes.append((name, lake.replace_counted(
            f"{METRICS_SCHEMA}.{name}", metrics.in_stored_order(builder(gold), order()))))

    sizes.append(("features_for_knn_kmeans", lake.replace_counted(
        LAKE_FEATURES, features.user_feature_table(gold, as_of_date(as_of)))))
    return spark.createDataFrame(sizes, "table_name string, row_count bigint")


