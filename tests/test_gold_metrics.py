"""Gold rows and business metrics against DuckDB SQL of the same rules."""

import pytest

from conftest import assert_same_rows, data_dir, duck
from tidepool.operators import flatten, metrics
from tidepool.plans import jobs

SCALES = ["sf0.01", "odd"]

METRIC_SQL = {
    "daily_activity": metrics.DAILY_ACTIVITY_SQL,
    "ab_variant_purchase_rate": metrics.AB_VARIANT_PURCHASE_RATE_SQL,
    "tier_cohort_matrix": metrics.TIER_COHORT_MATRIX_SQL,
    "session_summary": metrics.SESSION_SUMMARY_SQL,
    "account_activity_summary": metrics.ACCOUNT_ACTIVITY_SUMMARY_SQL,
}
STORED_SQL = {name: getattr(metrics, f"{name.upper()}_SQL") for name, _, _ in metrics.METRIC_TABLES}


@pytest.mark.parametrize("scale", SCALES)
def test_gold_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(jobs.gold_frame(spark, folder), duck(folder, flatten.GOLD_EVENTS_SQL))


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(METRIC_SQL))
def test_metric_matches_sql(spark, scale, name):
    folder = data_dir(scale)
    sql = f"WITH gold AS ({flatten.GOLD_EVENTS_SQL}) {METRIC_SQL[name]}"
    assert_same_rows(getattr(jobs, name)(spark, folder), duck(folder, sql))


@pytest.mark.parametrize("name", sorted(STORED_SQL))
def test_stored_metric_tables(spark, scratch, name):
    folder = data_dir("sf0.01")
    sql = f"WITH gold AS ({flatten.GOLD_EVENTS_SQL}) {STORED_SQL[name]}"
    stored = getattr(jobs, name)(spark, folder, scratch)
    assert_same_rows(stored, duck(folder, sql))


def test_metrics_refresh_reports_sizes(spark, scratch):
    folder = data_dir("sf0.01")
    report = {r["table_name"]: r["row_count"] for r in
              jobs.metrics_refresh(spark, folder, scratch).collect()}
    for name, sql in STORED_SQL.items():
        expected = duck(folder, f"WITH gold AS ({flatten.GOLD_EVENTS_SQL}) {sql}")
        assert report[name] == len(expected)


def test_top_pages_are_the_most_reached(spark):
    folder = data_dir("sf0.01")
    top = jobs.page_performance_top10(spark, folder).toPandas()
    full = duck(folder, f"WITH gold AS ({flatten.GOLD_EVENTS_SQL}) {metrics.PAGE_PERFORMANCE_SQL}")
    assert list(top.position) == list(range(1, 11))
    expected_users = sorted(full.unique_users, reverse=True)[:10]
    assert list(top.unique_users) == expected_users


def test_cohorts_edges(spark):
    from pyspark.sql import functions as F
    ages = spark.createDataFrame([(a,) for a in [-1, 7, 8, 30, 31, 90, 91]], "age int")
    got = [r[0] for r in ages.select(metrics.signup_cohort(F.col("age"))).collect()]
    assert got == ["0-7 days", "0-7 days", "8-30 days", "8-30 days", "31-90 days", "31-90 days",
                   "90+ days"]


def test_estimates_within_bounds(spark):
    folder = data_dir("sf0.01")
    est = jobs.approx_sessions_by_page(spark, folder).toPandas()
    exact = duck(folder, f"WITH gold AS ({flatten.GOLD_EVENTS_SQL}) SELECT payload_page AS page, "
                 "COUNT(DISTINCT metadata_session_id) s, COUNT(DISTINCT user_id) u, COUNT(*) n "
                 "FROM gold GROUP BY 1")
    merged = est.merge(exact, on="page", how="outer")
    assert len(merged) == len(est) == len(exact)
    for _, r in merged.iterrows():
        assert abs(r.approx_sessions - r.s) <= max(2, 0.05 * r.s)
        assert abs(r.approx_users - r.u) <= max(2, 0.05 * r.u)
        assert r.total_events == r.n


def test_percentiles_are_group_values(spark):
    folder = data_dir("sf0.01")
    got = jobs.duration_percentiles_by_device(spark, folder).toPandas()
    gold = duck(folder, flatten.GOLD_EVENTS_SQL)
    for _, r in got.iterrows():
        vals = gold[(gold.payload_device_type == r.device) if r.device is not None
                    else gold.payload_device_type.isna()].payload_duration_ms.dropna()
        vals = sorted(int(v) for v in vals)
        assert r.n_values == len(vals)
        for q, est in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = max(1, -(-q * len(vals) // 1))
            positions = [i + 1 for i, v in enumerate(vals) if v == est]
            assert any(abs(p - target) <= 0.01 * len(vals) + 1 for p in positions)
