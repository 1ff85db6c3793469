"""Incremental copy of operational tables into the lake, and its repairs.

The daily sync keeps no state of its own: the high-water mark is the largest
watermark value already in the target (1970-01-01 00:00:00 when the target is
missing, empty or all NULL).  The batch is every source row strictly after the
mark, so rows tied with the mark, late rows, NULL times and times at or before
the epoch are never taken -- ``full_refresh`` and ``delete_insert_upsert`` are
the repair paths, and ``sync_reconciliation`` explains every difference.

The mark is fetched first (one value) and applied as a literal of the
column's own type, so the source scan -- Parquet or JDBC -- evaluates the
filter itself instead of shipping the whole table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.observation import Observation

from tidepool.sources.lake import Lake, align_to_schema

log = logging.getLogger(__name__)

EPOCH = datetime(1970, 1, 1)
TIMESTAMP_TYPES = (T.TimestampType, T.TimestampNTZType)


@dataclass
class SyncResult:
    """What one sync run did: the mark it used and the rows it appended."""
    target: str
    mark: datetime
    batch_rows: int
    created: bool = False


def timestamp_literal(value: datetime, data_type: T.DataType) -> Column:
    """``value`` as a literal of ``data_type`` (zone-less times are not shifted)."""
    text = value.isoformat(sep=" ")
    return F.lit(text).cast(data_type)


def high_water_mark_frame(target: DataFrame | None, column: str = "ts") -> DataFrame:
    """One row, ``mark``: the largest non-NULL ``column``, or the epoch."""
    if target is None:
        spark = _active_session()
        return spark.createDataFrame([(EPOCH,)], "mark timestamp_ntz")
    data_type = target.schema[column].dataType
    return target.agg(F.coalesce(F.max(column), timestamp_literal(EPOCH, data_type))
                      .alias("mark"))


def high_water_mark(target: DataFrame | None, column: str = "ts") -> datetime:
    """The mark as a value: one global aggregate, one row to the driver."""
    return high_water_mark_frame(target, column).first()["mark"]


def incremental_extract(source: DataFrame, mark: datetime, column: str = "ts") -> DataFrame:
    """Source rows whose ``column`` is strictly after ``mark`` (NULL never passes)."""
    data_type = source.schema[column].dataType
    return source.where(F.col(column) > timestamp_literal(mark, data_type))


def batch_size(source: DataFrame, mark: datetime, column: str = "ts") -> DataFrame:
    """One row, ``batch_rows``: how many rows a sync at ``mark`` would move."""
    return incremental_extract(source, mark, column).agg(F.count(F.lit(1)).alias("batch_rows"))


def bootstrap_table(lake: Lake, target: str, source: DataFrame) -> bool:
    """Create the namespace and an empty ``target`` with the source's columns.

    An existing target keeps its rows and columns.  Returns True if created.
    """
    lake.create_schema(target.split(".")[0])
    return lake.create_if_missing(target, source.schema)


def _target_mark(lake: Lake, target: str, column: str) -> datetime:
    if not lake.exists(target):
        return EPOCH
    return high_water_mark(lake.read(target), column)


def _append_counted(lake: Lake, target: str, batch: DataFrame, name: str) -> int:
    observation = Observation(name)
    lake.append(target, batch.observe(observation, F.count(F.lit(1)).alias("rows")))
    return int(observation.get["rows"])


def incremental_sync(lake: Lake, target: str, source: DataFrame,
                     column: str = "ts") -> SyncResult:
    """Append every source row after the target's mark; create the target first.

    The batch is matched to the target's columns by name (source columns the
    target lacks are not copied) and appended in one job commit, so existing
    rows are never rewritten.  A rerun reads the new mark and appends nothing
    twice.  The number of rows appended is counted while writing and logged.
    """
    created = bootstrap_table(lake, target, source)
    mark = _target_mark(lake, target, column)
    batch = incremental_extract(source, mark, column)
    rows = _append_counted(lake, target, batch, f"sync_{target}")
    log.info("sync %s: mark %s, batch size %d rows", target, mark, rows)
    return SyncResult(target, mark, rows, created)


def full_refresh(lake: Lake, target: str, source: DataFrame) -> DataFrame:
    """Replace ``target`` by exactly the source's rows and columns, in one commit."""
    return lake.replace(target, source)


def delete_insert_upsert(lake: Lake, target: str, source: DataFrame, stage_dir: str,
                         key: str = "id", column: str = "ts") -> DataFrame:
    """Merge the sync batch so each batch row replaces all stored rows of its id.

    The batch is staged once under ``stage_dir`` (a folder this call creates),
    stored rows whose key is in the batch are removed with a left-anti join,
    and the merged table is committed as the next snapshot.  On a plain
    Parquet lake that rewrites the table; a transactional table format would
    turn the same plan into a MERGE.
    """
    current = lake.read(target)
    mark = high_water_mark(current, column)
    batch = align_to_schema(incremental_extract(source, mark, column), current.schema)
    batch.write.mode("errorifexists").parquet(stage_dir)
    staged = lake.spark.read.parquet(stage_dir)
    kept = current.join(staged.select(key).distinct(), key, "left_anti")
    return lake.replace(target, kept.unionByName(staged))


def added_columns(source: T.StructType, target: T.StructType) -> list[T.StructField]:
    names = set(target.fieldNames())
    return [f for f in source.fields if f.name not in names]


def evolving_append(lake: Lake, target: str, source: DataFrame,
                    column: str = "ts") -> SyncResult:
    """Widen the target by the source's new columns, then append the batch by name."""
    created = bootstrap_table(lake, target, source)
    lake.add_columns(target, added_columns(source.schema, lake.schema(target)))
    mark = _target_mark(lake, target, column)
    rows = _append_counted(lake, target, incremental_extract(source, mark, column),
                           f"evolve_{target}")
    log.info("evolving append %s: mark %s, batch size %d rows", target, mark, rows)
    return SyncResult(target, mark, rows, created)


def schema_drift(source: T.StructType, target: T.StructType) -> list[tuple]:
    """Rows (column_name, source_type, target_type, status) from two schemas."""
    src = {f.name: f.dataType.simpleString() for f in source.fields}
    tgt = {f.name: f.dataType.simpleString() for f in target.fields}
    names = list(src) + [n for n in tgt if n not in src]
    rows = []
    for name in names:
        s, t = src.get(name), tgt.get(name)
        status = ("added" if t is None else "missing" if s is None
                  else "retyped" if s != t else "same")
        rows.append((name, s, t, status))
    return rows


SCHEMA_DRIFT_SCHEMA = "column_name string, source_type string, target_type string, status string"


def watermark_problem(schema: T.StructType, column: str) -> str | None:
    """Why ``column`` cannot be a watermark of ``schema``, or None if it can."""
    if column not in schema.fieldNames():
        return f"column {column} does not exist"
    if not isinstance(schema[column].dataType, TIMESTAMP_TYPES):
        return f"column {column} is {schema[column].dataType.simpleString()}, not a timestamp"
    return None


def configured_sync(lake: Lake, settings: list[dict], read_source) -> list[tuple]:
    """Run the incremental sync of every configured table.

    ``settings`` are rows with job_name, source_schema, source_table,
    watermark_column, target_schema and target_table; ``read_source(schema,
    table)`` returns a source DataFrame.  A setting whose watermark column is
    missing or not a timestamp is rejected before any row is read; the others
    still run.  Returns (job_name, status, mark, batch_rows) per setting.
    """
    report = []
    for s in settings:
        source = read_source(s["source_schema"], s["source_table"])
        problem = watermark_problem(source.schema, s["watermark_column"])
        if problem is not None:
            log.warning("sync %s rejected: %s", s["job_name"], problem)
            report.append((s["job_name"], "rejected", None, 0))
            continue
        result = incremental_sync(lake, f"{s['target_schema']}.{s['target_table']}", source,
                                  s["watermark_column"])
        report.append((s["job_name"], "synced", result.mark, result.batch_rows))
    return report


CONFIGURED_SYNC_SCHEMA = "job_name string, status string, mark timestamp_ntz, batch_rows bigint"

SHARED_COLUMNS = ["id", "user_id", "event_type", "ts", "payload", "metadata", "user_attributes"]


def sync_reconciliation(source: DataFrame, copy: DataFrame, mark: datetime) -> DataFrame:
    """Explain every source event the copy lacks or holds only in another version.

    Both sides are reduced to distinct contents (the seven shared columns,
    NULL equal to NULL), then folded per id; each step shuffles by its own
    grouping key, so no id or user concentrates work on one task.
    """
    cols = SHARED_COLUMNS
    tagged = (source.select(*cols, F.lit(True).alias("in_source"), F.lit(False).alias("in_copy"))
              .unionByName(copy.select(*cols, F.lit(False).alias("in_source"),
                                       F.lit(True).alias("in_copy"))))
    contents = tagged.groupBy(*cols).agg(F.max("in_source").alias("s"), F.max("in_copy").alias("c"))
    per_id = contents.groupBy("id").agg(
        F.max("s").alias("in_source"),
        F.max("c").alias("in_copy"),
        F.max(F.col("s") & F.col("c")).alias("matched"),
        F.max(F.when(F.col("s"), F.col("ts"))).alias("source_ts"))
    ts = F.col("source_ts")
    mark_lit = timestamp_literal(mark, source.schema["ts"].dataType)
    epoch = timestamp_literal(EPOCH, source.schema["ts"].dataType)
    status = (F.when(~F.col("in_source"), "orphan")
              .when(F.col("in_copy"), "stale")
              .when(ts.isNull(), "null_ts")
              .when(ts > mark_lit, "pending")
              .when(ts <= epoch, "before_epoch")
              .otherwise("late"))
    return (per_id.where(~(F.col("in_source") & F.col("matched")))
            .select("id", status.alias("status"),
                    F.when(F.col("in_source"), ts).alias("ts")))


def bronze_duplicate_report(copy: DataFrame) -> DataFrame:
    """Ids stored more than once: copies, distinct versions and their ts range."""
    cols = SHARED_COLUMNS
    versions = copy.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("id")
            .agg(F.sum("n").alias("copies"),
                 F.count(F.lit(1)).alias("versions"),
                 F.min("ts").alias("min_ts"),
                 F.max("ts").alias("max_ts"))
            .where(F.col("copies") >= 2))


def latest_versions(copy: DataFrame) -> DataFrame:
    """Collapse exact repeats, then keep each id's versions with the greatest ts.

    A NULL ts loses to any value; differing versions tied at the greatest ts
    are all kept.
    """
    from pyspark.sql import Window
    distinct_rows = copy.select(*SHARED_COLUMNS).distinct()
    newest = F.max("ts").over(Window.partitionBy("id"))
    return (distinct_rows.withColumn("_newest", newest)
            .where(F.col("_newest").isNull() | (F.col("ts") == F.col("_newest")))
            .drop("_newest"))


def _active_session():
    from pyspark.sql import SparkSession
    return SparkSession.getActiveSession()


# Reference SQL (DuckDB) over the tables events_rich_source and
# events_rich_bronze, for testing the sync jobs.
_MARK_SQL = "(SELECT COALESCE(MAX(ts), TIMESTAMP '1970-01-01 00:00:00') FROM events_rich_bronze)"
_SHARED = ", ".join(SHARED_COLUMNS)

HIGH_WATER_MARK_SQL = f"SELECT {_MARK_SQL} AS mark"

INCREMENTAL_EXTRACT_SQL = f"SELECT * FROM events_rich_source WHERE ts > {_MARK_SQL}"

SYNC_BATCH_SIZE_SQL = f"SELECT COUNT(*) AS batch_rows FROM events_rich_source WHERE ts > {_MARK_SQL}"

INCREMENTAL_SYNC_SQL = (f"SELECT {_SHARED} FROM events_rich_bronze UNION ALL "
                        f"SELECT {_SHARED} FROM events_rich_source WHERE ts > {_MARK_SQL}")

FULL_REFRESH_SQL = "SELECT * FROM events_rich_source"

DELETE_INSERT_UPSERT_SQL = (
    f"WITH batch AS (SELECT {_SHARED} FROM events_rich_source WHERE ts > {_MARK_SQL}) "
    f"SELECT {_SHARED} FROM events_rich_bronze WHERE id NOT IN (SELECT id FROM batch) "
    f"UNION ALL SELECT * FROM batch")

EVOLVING_APPEND_SQL = (
    f"SELECT {_SHARED}, CAST(NULL AS VARCHAR) AS app_version FROM events_rich_bronze UNION ALL "
    f"SELECT {_SHARED}, app_version FROM events_rich_source WHERE ts > {_MARK_SQL}")

BOOTSTRAP_TABLE_SQL = "SELECT * FROM events_rich_source WHERE 1 = 0"

SOURCE_SCAN_SQL = "SELECT * FROM events_rich_source"

LAKE_SCAN_SQL = "SELECT * FROM events_rich_bronze"

BRONZE_DUPLICATE_REPORT_SQL = f"""
SELECT id, SUM(n) AS copies, COUNT(*) AS versions, MIN(ts) AS min_ts, MAX(ts) AS max_ts
FROM (SELECT {_SHARED}, COUNT(*) AS n FROM events_rich_bronze GROUP BY ALL)
GROUP BY id HAVING SUM(n) >= 2"""

SYNC_RECONCILIATION_SQL = f"""
WITH s AS (SELECT {_SHARED} FROM events_rich_source),
c AS (SELECT DISTINCT {_SHARED} FROM events_rich_bronze),
matched AS (SELECT s.id FROM s JOIN c ON s.id = c.id
  AND s.user_id IS NOT DISTINCT FROM c.user_id AND s.event_type IS NOT DISTINCT FROM c.event_type
  AND s.ts IS NOT DISTINCT FROM c.ts AND s.payload IS NOT DISTINCT FROM c.payload
  AND s.metadata IS NOT DISTINCT FROM c.metadata
  AND s.user_attributes IS NOT DISTINCT FROM c.user_attributes)
SELECT s.id,
  CASE WHEN s.id IN (SELECT id FROM c) THEN 'stale'
       WHEN s.ts IS NULL THEN 'null_ts'
       WHEN s.ts > {_MARK_SQL} THEN 'pending'
       WHEN s.ts <= TIMESTAMP '1970-01-01 00:00:00' THEN 'before_epoch'
       ELSE 'late' END AS status,
  s.ts
FROM s WHERE s.id NOT IN (SELECT id FROM matched)
UNION ALL
SELECT DISTINCT id, 'orphan', CAST(NULL AS TIMESTAMP) FROM c WHERE id NOT IN (SELECT id FROM s)"""

LATEST_VERSIONS_SQL = f"""
SELECT * FROM (SELECT DISTINCT {_SHARED} FROM events_rich_bronze) d
WHERE ts IS NOT DISTINCT FROM (SELECT MAX(ts) FROM events_rich_bronze b WHERE b.id = d.id)"""
