"""Streams over several micro-batches and restarts give the batch answers."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck
from tidepool.sources.lake import Lake
from tidepool.sources.tables import LAKE_BRONZE, read_source_events
from tidepool.streaming import events as ev
from tidepool.streaming import jobs as streams


@pytest.fixture(scope="module")
def split_source(spark, tmp_path_factory):
    """The source table cut by id into five files, streamed one file per batch."""
    folder = str(tmp_path_factory.mktemp("source"))
    source = read_source_events(spark, data_dir("sf0.01"))
    bounds = source.selectExpr("percentile_approx(id, array(0.2, 0.4, 0.6, 0.8))").first()[0]
    edges = [None] + list(bounds) + [None]
    for i in range(5):
        part = source
        if edges[i] is not None:
            part = part.where(source.id > edges[i])
        if edges[i + 1] is not None:
            part = part.where(source.id <= edges[i + 1])
        part.orderBy("id").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def _files(folder):
    return f"{folder}/part*/*.parquet"


CASES = [
    (streams.stream_bronze_append, ev.STREAM_BRONZE_APPEND_SQL),
    (streams.stream_gold_events, ev.STREAM_GOLD_EVENTS_SQL),
    (streams.stream_hourly_event_counts, ev.STREAM_HOURLY_EVENT_COUNTS_SQL),
    (streams.stream_revenue_by_tier, ev.STREAM_REVENUE_BY_TIER_SQL),
    (streams.stream_dedup_retries, ev.STREAM_DEDUP_RETRIES_SQL),
    (streams.stream_session_windows, ev.STREAM_SESSION_WINDOWS_SQL),
    (streams.stream_incremental_metrics_refresh, ev.STREAM_INCREMENTAL_METRICS_REFRESH_SQL),
    (streams.stream_abandoned_carts, ev.STREAM_ABANDONED_CARTS_SQL),
    (streams.late_event_detection, ev.LATE_EVENT_DETECTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_in_batches_equals_batch_answer(spark, scratch, split_source, job, sql):
    got = job(spark, _files(split_source), scratch, max_files_per_trigger=1)
    assert_same_rows(got, duck(data_dir("sf0.01"), sql))


@pytest.mark.parametrize("job,sql", CASES[:3] + CASES[-3:], ids=["append", "gold", "hourly", "metrics", "carts", "late"])
def test_restart_repeats_nothing(spark, scratch, split_source, job, sql):
    job(spark, _files(split_source), scratch, max_files_per_trigger=2)
    again = job(spark, _files(split_source), scratch, max_files_per_trigger=2)
    assert_same_rows(again, duck(data_dir("sf0.01"), sql))


def test_stream_widens_the_synced_table_and_labels_its_batches(spark, scratch, split_source):
    lake = Lake(spark, scratch)
    source = read_source_events(spark, data_dir("sf0.01"))
    lake.replace(LAKE_BRONZE, source.drop("app_version").limit(3))
    table = streams.stream_bronze_append(spark, _files(split_source), scratch, max_files_per_trigger=2)
    assert table.columns == source.columns and table.count() == source.count() + 3
    labels = {path.split("/")[-2].split("-", 2)[2] for path in table.inputFiles() if path.split("/")[-2].count("-") > 1}
    assert sorted(label.rsplit("-", 1)[1] for label in labels) == ["0", "1", "2"] and not any("None" in label for label in labels)
    # A batch that is replayed after its rows were committed, also if the table was rewritten since.
    lake.replace(LAKE_BRONZE, table)
    assert not any(lake.append_once(LAKE_BRONZE, source, label) for label in labels)
    assert lake.read(LAKE_BRONZE).count() == source.count() + 3


def test_rows_of_one_batch_stay_spread_over_tasks(spark, scratch):
    for rows in (90, 100):  # The second attempt repeats the batch and replaces the first.
        spark.range(0, rows, 1, 5).write.parquet(ev.attempt_path(scratch, 0))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.files.openCostInBytes": str(1 << 27)}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = ev.read_batches(spark, scratch).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(found) == 5 and sum(row["count"] for row in found) == 100
