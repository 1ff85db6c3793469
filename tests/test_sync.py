"""Incremental sync, repairs and the lake's commit rules on hand-made rows."""

from datetime import datetime

import pytest

from conftest import assert_same_rows, data_dir, duck
from tidepool.operators import sync
from tidepool.plans import ingest
from tidepool.sources.lake import Lake
from tidepool.sources.tables import (LAKE_BRONZE, SOURCE_EVENTS_SCHEMA, read_bronze_events,
                                     read_source_events)

SCHEMA = SOURCE_EVENTS_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ")


def _event(i, ts, version="v1"):
    return (i, "u", "page_view", ts, '{"v":"%s"}' % version, "{}", "{}", None)


def _lake_with(spark, root, rows):
    lake = Lake(spark, root)
    lake.replace(LAKE_BRONZE, spark.createDataFrame(rows, SCHEMA).drop("app_version"))
    return lake


def test_incremental_sync_edge_rows(spark, scratch):
    day = datetime(2024, 1, 1)
    lake = _lake_with(spark, scratch, [_event(1, day.replace(hour=10)), _event(2, day.replace(hour=11))])
    source = spark.createDataFrame([
        _event(1, day.replace(hour=10)), _event(2, day.replace(hour=11)),
        _event(3, day.replace(hour=12)),                  # after the mark: appended
        _event(4, day.replace(hour=11)),                  # tied with the mark: skipped
        _event(5, day.replace(hour=9)),                   # late: skipped
        _event(6, None),                                  # NULL ts: skipped
        _event(7, datetime(1970, 1, 1)),                  # epoch: skipped
        _event(8, day.replace(hour=13), "v2"),            # appended
    ], SCHEMA)
    result = sync.incremental_sync(lake, LAKE_BRONZE, source)
    assert result.mark == day.replace(hour=11) and result.batch_rows == 2
    ids = sorted(r["id"] for r in lake.read(LAKE_BRONZE).collect())
    assert ids == [1, 2, 3, 8]
    again = sync.incremental_sync(lake, LAKE_BRONZE, source)
    assert again.batch_rows == 0
    assert lake.read(LAKE_BRONZE).count() == 4
    assert lake.read(LAKE_BRONZE).columns == [f.name for f in SOURCE_EVENTS_SCHEMA.fields[:7]]


def test_sync_into_missing_target_uses_epoch(spark, scratch):
    lake = Lake(spark, scratch)
    source = spark.createDataFrame([_event(1, datetime(1970, 1, 1)), _event(2, datetime(2024, 1, 1))],
                                   SCHEMA)
    result = sync.incremental_sync(lake, LAKE_BRONZE, source)
    assert result.created and result.mark == datetime(1970, 1, 1) and result.batch_rows == 1
    assert lake.read(LAKE_BRONZE).columns == [f.name for f in SOURCE_EVENTS_SCHEMA.fields]


def test_upsert_replaces_every_stored_version(spark, scratch):
    day = datetime(2024, 1, 1)
    lake = _lake_with(spark, scratch, [_event(1, day), _event(1, day), _event(2, day.replace(hour=1))])
    source = spark.createDataFrame([_event(1, day.replace(hour=5), "v2"), _event(3, day.replace(hour=6))],
                                   SCHEMA)
    merged = ingest.run_delete_insert_upsert(lake, source)
    got = sorted((r["id"], r["payload"]) for r in merged.collect())
    assert got == [(1, '{"v":"v2"}'), (2, '{"v":"v1"}'), (3, '{"v":"v1"}')]
    again = ingest.run_delete_insert_upsert(lake, source)
    assert again.count() == 3


def test_evolving_append_widens_by_name(spark, scratch):
    lake = _lake_with(spark, scratch, [_event(1, datetime(2024, 1, 1))])
    row = (2, "u", "page_view", datetime(2024, 1, 2), "{}", "{}", "{}", "9.1")
    source = spark.createDataFrame([row], SCHEMA)
    out = ingest.run_evolving_append(lake, source)
    assert out.columns[-1] == "app_version"
    assert sorted((r["id"], r["app_version"]) for r in out.collect()) == [(1, None), (2, "9.1")]


def test_replace_keeps_old_snapshot_until_commit(spark, scratch):
    lake = Lake(spark, scratch)
    lake.replace("s.t", spark.range(3))
    first = lake.current_path("s.t")
    lake.replace("s.t", spark.range(5))
    assert lake.current_path("s.t") != first
    assert spark.read.parquet(first).count() == 3 and lake.read("s.t").count() == 5


def test_bootstrap_is_idempotent(spark, scratch):
    folder = data_dir("sf0.001")
    out = ingest.bootstrap_table(spark, folder, scratch)
    assert out.count() == 0 and out.columns == [f.name for f in SOURCE_EVENTS_SCHEMA.fields]
    lake = Lake(spark, scratch)
    lake.append(LAKE_BRONZE, read_source_events(spark, folder).limit(3))
    again = ingest.bootstrap_table(spark, folder, scratch)
    assert again.count() == 3


def test_configured_sync_rejects_bad_watermarks(spark, scratch):
    folder = data_dir("sf0.01")
    lake = Lake(spark, scratch)
    lake.replace(LAKE_BRONZE, read_bronze_events(spark, folder))
    report = {r["job_name"]: r for r in ingest.run_configured_sync(spark, folder, lake).collect()}
    assert report["accounts_by_user"]["status"] == "rejected"
    assert report["events_by_created"]["status"] == "rejected"
    assert report["events_by_created"]["mark"] is None
    assert report["events_daily"]["status"] == "synced"
    expected = duck(folder, sync.SYNC_BATCH_SIZE_SQL).batch_rows[0]
    assert report["events_daily"]["batch_rows"] == expected
    accounts = duck(folder, "SELECT COUNT(*) n FROM user_accounts_source "
                    "WHERE updated_at > TIMESTAMP '1970-01-01'").n[0]
    assert report["accounts_daily"]["batch_rows"] == accounts


@pytest.mark.parametrize("name,sql", [
    ("sync_reconciliation", sync.SYNC_RECONCILIATION_SQL),
    ("bronze_duplicate_report", sync.BRONZE_DUPLICATE_REPORT_SQL),
    ("incremental_extract", sync.INCREMENTAL_EXTRACT_SQL),
    ("high_water_mark", sync.HIGH_WATER_MARK_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_read_only_sync_jobs_match_sql(spark, scale, name, sql):
    folder = data_dir(scale)
    assert_same_rows(getattr(ingest, name)(spark, folder), duck(folder, sql))


def test_incremental_sync_matches_sql(spark, scratch):
    folder = data_dir("sf0.01")
    lake = Lake(spark, scratch)
    lake.replace(LAKE_BRONZE, read_bronze_events(spark, folder))
    out = ingest.run_incremental_sync(lake, read_source_events(spark, folder))
    assert_same_rows(out, duck(folder, sync.INCREMENTAL_SYNC_SQL))


def test_extract_filter_reaches_the_scan(spark):
    folder = data_dir("sf0.01")
    plan = ingest.incremental_extract(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThan(ts," in plan
