"""Streaming jobs run until they have consumed everything available.

Each job takes the events source (a Parquet folder, or one Parquet file) and a
work folder that holds its sink, change log and checkpoint.  Running a job
again with the same work folder resumes from the checkpoint and repeats no
row; ``max_files_per_trigger`` bounds the size of each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.sources.lake import Lake, read_snapshot, write_snapshot
from tidepool.sources.tables import LAKE_BRONZE
from tidepool.streaming import events as ev


def _paths(work_dir: str, name: str) -> tuple[str, str]:
    root = work_dir.rstrip("/")
    return f"{root}/{name}", f"{root}/_checkpoints/{name}"


def stream_bronze_append(spark: SparkSession, source_path: str, work_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every source row exactly once to the lake's events table; return the table.

    ``work_dir`` is the root of the lake.
    """
    lake = Lake(spark, work_dir)
    _, checkpoint = _paths(work_dir, "events_rich_bronze")
    stream = ev.read_event_stream(spark, source_path, max_files_per_trigger)
    ev.run_to_completion(ev.start_bronze_append(stream, lake, LAKE_BRONZE, checkpoint))
    return lake.read(LAKE_BRONZE)


def stream_gold_events(spark: SparkSession, source_path: str, work_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Flatten source rows into gold rows as they arrive; return the gold sink."""
    sink, checkpoint = _paths(work_dir, "events_rich_ml_gold_stream")
    stream = ev.read_event_stream(spark, source_path, max_files_per_trigger)
    ev.run_to_completion(ev.start_gold_events(stream, sink, checkpoint))
    return spark.read.parquet(sink)


def stream_hourly_event_counts(spark: SparkSession, source_path: str, work_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly events, users and value per event type, late rows included."""
    changes, checkpoint = _paths(work_dir, "hourly_event_counts_changes")
    stream = ev.read_event_stream(spark, source_path, max_files_per_trigger)
    ev.run_to_completion(ev.start_hourly_event_counts(stream, changes, checkpoint))
    return ev.hourly_event_counts(spark, changes)


def stream_revenue_by_tier(spark: SparkSession, source_path: str, work_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Revenue by tier kept current from the event stream."""
    changes, checkpoint = _paths(work_dir, "revenue_by_tier_changes")
    stream = ev.read_event_stream(spark, source_path, max_files_per_trigger)
    ev.run_to_completion(ev.start_revenue_by_tier(stream, changes, checkpoint))
    return ev.revenue_by_tier(spark, changes)


def stream_incremental_metrics_refresh(spark: SparkSession, source_path: str, work_dir: str,
                                       max_files_per_trigger: int | None = None) -> DataFrame:
    """All five metric tables kept current from the event stream, with exact distinct counts.

    They are published together as one snapshot, which readers see once it is
    complete.  A run that stops before that is made up for by the next one.
    """
    changes, checkpoint = _paths(work_dir, "metric_tables_changes")
    published, _ = _paths(work_dir, "metric_tables")
    stream = ev.read_event_stream(spark, source_path, max_files_per_trigger)
    ev.run_to_completion(ev.start_metric_tables(stream, changes, checkpoint))
    write_snapshot(spark, published, ev.metric_tables(spark, changes))
    return read_snapshot(spark, published)


def stream_dedup_retries(spark: SparkSession, source_path: str, work_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The event stream without client resends (first copy of each kept)."""
    changes, checkpoint = _paths(work_dir, "dedup_retries_changes")
    stream = ev.read_event_stream(spark, source_path, max_files_per_trigger)
    ev.run_to_completion(ev.start_dedup_retries(stream, changes, checkpoint))
    return ev.deduplicated_events(spark, changes)


def stream_abandoned_carts(spark: SparkSession, source_path: str, work_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Filled carts that no purchase has followed within a day, so that users can be reminded.

    Every run publishes the report anew as one snapshot.  A cart that late rows have
    changed is corrected in it, and one that was bought after all is gone.
    """
    changes, checkpoint = _paths(work_dir, "cart_changes")
    published, _ = _paths(work_dir, "abandoned_carts")
    stream = ev.read_event_stream(spark, source_path, max_files_per_trigger)
    ev.run_to_completion(ev.start_cart_events(stream, changes, checkpoint))
    write_snapshot(spark, published, ev.abandoned_carts(spark, changes))
    return read_snapshot(spark, published)


def stream_session_windows(spark: SparkSession, source_path: str, work_dir: str,
                           max_files_per_trigger: int | None = None,
                           gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per user (30-minute inactivity gap) from the event stream."""
    landed, checkpoint = _paths(work_dir, "session_rows")
    stream = ev.read_event_stream(spark, source_path, max_files_per_trigger)
    ev.run_to_completion(ev.start_landing(stream, ["user_id", "ts", "event_type"], landed,
                                          checkpoint))
    return ev.session_windows(spark, landed, gap_minutes)


def late_event_detection(spark: SparkSession, source_path: str, work_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows more than an hour behind the latest time already seen at a smaller id."""
    sink, checkpoint = _paths(work_dir, "late_events")
    state, _ = _paths(work_dir, "late_events_state")
    stream = ev.read_event_stream(spark, source_path, max_files_per_trigger)
    ev.run_to_completion(ev.start_late_event_detection(stream, sink, state, checkpoint))
    return ev.late_event_rows(spark, sink)
