"""Business metrics over gold rows.

Every metric is one ``groupBy().agg()``: Spark aggregates partially on the map
side, so a hot key (one account holds a tenth of the rows) only ever ships one
partial row per input partition.  Group keys are compared exactly: NULL is a
group of its own, and case or blank variants are separate groups.

Conventions shared by all metrics:

* users / sessions are exact distinct counts of non-NULL ``user_id`` /
  ``metadata_session_id``;
* means are over non-NULL values, as double, from an exact sum;
* ``r2`` rounds to two places, half away from zero;
* money sums are exact ``decimal(38,2)``.

Some names are kept for continuity although they mislead: ``total_mrr`` adds
the profile's MRR once per event and ``avg_mrr_per_user`` is event-weighted;
"session duration" is the per-event duration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.numeric import mean_double, round2

# Signup-age cohorts: (upper bound inclusive, label), in business order; the
# last label takes everything above the final bound.
COHORTS = [(7, "0-7 days"), (30, "8-30 days"), (90, "31-90 days")]
LAST_COHORT = "90+ days"
COHORT_ORDER = [label for _, label in COHORTS] + [LAST_COHORT]


def _users() -> Column:
    return F.count_distinct("user_id")


def _sessions() -> Column:
    return F.count_distinct("metadata_session_id")


def _money(col: str) -> Column:
    return F.sum(col).cast("decimal(38,2)")


def signup_cohort(age: Column) -> Column:
    """Cohort label of a signup age in days; negative ages fall in the first."""
    expr = None
    for bound, label in COHORTS:
        expr = F.when(age <= bound, label) if expr is None else expr.when(age <= bound, label)
    return expr.otherwise(LAST_COHORT)


def cohort_rank(label: Column) -> Column:
    expr = None
    for i, name in enumerate(COHORT_ORDER, start=1):
        expr = F.when(label == name, i) if expr is None else expr.when(label == name, i)
    return expr.otherwise(len(COHORT_ORDER) + 1)


def revenue_by_tier(gold: DataFrame) -> DataFrame:
    """Users, MRR (event-weighted) and events per profile tier."""
    return (gold.groupBy(F.col("user_attributes_tier").alias("tier"))
            .agg(_users().alias("unique_users"),
                 _money("user_attributes_mrr_value").alias("total_mrr"),
                 mean_double(F.col("user_attributes_mrr_value")).alias("avg_mrr_per_user"),
                 F.count(F.lit(1)).alias("total_events")))


def revenue_by_tier_order() -> list[Column]:
    return [F.col("total_mrr").desc_nulls_last(), F.col("tier").asc_nulls_last()]


def engagement_by_device(gold: DataFrame) -> DataFrame:
    """Sessions, users, mean duration and event value per device type."""
    return (gold.groupBy(F.col("payload_device_type").alias("device"))
            .agg(_sessions().alias("unique_sessions"),
                 _users().alias("unique_users"),
                 round2(mean_double(F.col("payload_duration_ms"))).alias("avg_session_duration_ms"),
                 round2(mean_double(F.col("payload_value"))).alias("avg_event_value"),
                 _money("payload_value").alias("total_event_value"),
                 F.count(F.lit(1)).alias("total_events")))


def engagement_by_device_order() -> list[Column]:
    return [F.col("unique_sessions").desc(), F.col("device").asc_nulls_last()]


def ab_variant_performance(gold: DataFrame) -> DataFrame:
    """Events, users, sessions, mean value and duration per variant and event type."""
    return (gold.groupBy(F.col("metadata_ab_variant").alias("variant"), "event_type")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 _users().alias("unique_users"),
                 _sessions().alias("unique_sessions"),
                 round2(mean_double(F.col("payload_value"))).alias("avg_event_value"),
                 round2(mean_double(F.col("payload_duration_ms"))).alias("avg_duration_ms")))


def ab_variant_order() -> list[Column]:
    return [F.col("variant").asc_nulls_last(), F.col("event_count").desc(),
            F.col("event_type").asc_nulls_last()]


def page_performance(gold: DataFrame) -> DataFrame:
    """Events, users, sessions, mean value and duration, value generated per page."""
    return (gold.groupBy(F.col("payload_page").alias("page"))
            .agg(F.count(F.lit(1)).alias("total_events"),
                 _users().alias("unique_users"),
                 _sessions().alias("unique_sessions"),
                 round2(mean_double(F.col("payload_value"))).alias("avg_event_value"),
                 round2(mean_double(F.col("payload_duration_ms"))).alias("avg_duration_ms"),
                 _money("payload_value").alias("total_value_generated")))


def page_performance_order() -> list[Column]:
    return [F.col("unique_users").desc(), F.col("page").asc_nulls_last()]


def user_lifecycle(gold: DataFrame) -> DataFrame:
    """Users, MRR, events, sessions and event value per signup-age cohort."""
    age = F.col("user_attributes_signup_days_ago")
    return (gold.where(age.isNotNull())
            .groupBy(signup_cohort(age).alias("user_age_cohort"))
            .agg(_users().alias("unique_users"),
                 round2(mean_double(F.col("user_attributes_mrr_value"))).alias("avg_mrr"),
                 F.count(F.lit(1)).alias("total_events"),
                 _sessions().alias("total_sessions"),
                 round2(mean_double(F.col("payload_value"))).alias("avg_event_value")))


def user_lifecycle_order() -> list[Column]:
    return [cohort_rank(F.col("user_age_cohort"))]


def in_stored_order(result: DataFrame, order: list[Column]) -> DataFrame:
    """Sorted by ranges, one file each in the order of their names.  Small tables
    end in one file; pages, which grow with the events, take as many as needed."""
    return result.orderBy(*order)


# The five tables the metrics refresh maintains: name, builder, stored order.
METRIC_TABLES = [
    ("revenue_by_tier", revenue_by_tier, revenue_by_tier_order),
    ("engagement_by_device", engagement_by_device, engagement_by_device_order),
    ("ab_variant_performance", ab_variant_performance, ab_variant_order),
    ("page_performance", page_performance, page_performance_order),
    ("user_lifecycle", user_lifecycle, user_lifecycle_order),
]


def top_pages(page_metrics: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pages reaching the most users, with their 1-based position.

    A global top-n: Spark keeps only ``n`` rows per partition before the single
    final merge (``TakeOrderedAndProject``), so no full sort is needed.
    """
    top = page_metrics.orderBy(*page_performance_order()).limit(n)
    ranked = top.withColumn("position", F.row_number().over(
        _single_window(page_performance_order())).cast("int"))
    return ranked.select("position", *page_metrics.columns)


def _single_window(order: list[Column]):
    from pyspark.sql import Window
    # Applied after limit(n): at most n rows reach this window.
    return Window.orderBy(*order)


def daily_activity(gold: DataFrame) -> DataFrame:
    """Per calendar date of ts: events, users, sessions, purchases, purchase value."""
    is_purchase = F.col("event_type") == "purchase"
    return (gold.groupBy(F.to_date("ts").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("events"),
                 _users().alias("users"),
                 _sessions().alias("sessions"),
                 F.count_if(F.coalesce(is_purchase, F.lit(False))).alias("purchases"),
                 F.sum(F.when(is_purchase, F.col("payload_value"))).cast("decimal(38,2)")
                 .alias("purchase_value")))


def ab_variant_purchase_rate(gold: DataFrame) -> DataFrame:
    """Per variant: users, purchasers, their share, and purchase revenue.

    Two-level aggregation: first per (variant, user) -- spread over the
    cluster by both keys, so a hot user does not land on one task -- then per
    variant.
    """
    is_purchase = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    per_user = (gold.groupBy(F.col("metadata_ab_variant").alias("variant"), "user_id")
                .agg(F.max(is_purchase.cast("int")).alias("purchased"),
                     F.sum(F.when(is_purchase, F.col("payload_value"))).alias("revenue")))
    user_known = F.col("user_id").isNotNull()
    return (per_user.groupBy("variant")
            .agg(F.count_if(user_known).alias("users"),
                 F.count_if(user_known & (F.col("purchased") == 1)).alias("purchasers"),
                 F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
            .select("variant", "users", "purchasers",
                    F.try_divide(F.col("purchasers").cast("double"), F.col("users"))
                    .alias("purchase_rate"),
                    "revenue"))


def tier_cohort_matrix(gold: DataFrame) -> DataFrame:
    """Users, events and mean MRR for each (tier, signup cohort) pair."""
    age = F.col("user_attributes_signup_days_ago")
    return (gold.where(age.isNotNull())
            .groupBy(F.col("user_attributes_tier").alias("tier"),
                     signup_cohort(age).alias("user_age_cohort"))
            .agg(_users().alias("unique_users"),
                 F.count(F.lit(1)).alias("total_events"),
                 round2(mean_double(F.col("user_attributes_mrr_value"))).alias("avg_mrr")))


def session_summary(gold: DataFrame) -> DataFrame:
    """One row per (session id, user id): events, span, time spent, value, purchases."""
    is_purchase = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    return (gold.where(F.col("metadata_session_id").isNotNull())
            .groupBy(F.col("metadata_session_id").alias("session_id"), "user_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"),
                 F.sum(F.col("payload_duration_ms").cast("long")).alias("total_duration_ms"),
                 _money("payload_value").alias("total_value"),
                 F.count_if(is_purchase).alias("purchases")))


def account_activity_summary(accounts: DataFrame, gold: DataFrame) -> DataFrame:
    """Each account with its event activity, including accounts without events.

    Events are aggregated per user first (partial aggregation absorbs hot
    users), then joined to the accounts on the exact user id; both sides are
    keyed by user, so the join is a co-partitioned sort-merge join at scale.
    """
    is_purchase = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    activity = (gold.where(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("events"),
                     F.count_if(is_purchase).alias("purchases"),
                     _money("payload_value").alias("total_value"),
                     F.max("ts").alias("last_event_ts")))
    joined = accounts.select("user_id", "tier", "mrr_value").join(activity, "user_id", "left")
    return joined.select(
        "user_id", "tier", "mrr_value",
        F.coalesce("events", F.lit(0).cast("long")).alias("events"),
        F.coalesce("purchases", F.lit(0).cast("long")).alias("purchases"),
        "total_value", "last_event_ts")


# Reference SQL (DuckDB) for the metrics, over a ``gold`` relation with the
# gold columns.  Means are written as sum / count to stay exact.
REVENUE_BY_TIER_SQL = """
SELECT user_attributes_tier AS tier, COUNT(DISTINCT user_id) AS unique_users,
       CAST(SUM(user_attributes_mrr_value) AS DECIMAL(38,2)) AS total_mrr,
       CAST(SUM(user_attributes_mrr_value) AS DOUBLE) / NULLIF(COUNT(user_attributes_mrr_value), 0)
         AS avg_mrr_per_user,
       COUNT(*) AS total_events
FROM gold GROUP BY 1"""

ENGAGEMENT_BY_DEVICE_SQL = """
SELECT payload_device_type AS device, COUNT(DISTINCT metadata_session_id) AS unique_sessions,
       COUNT(DISTINCT user_id) AS unique_users,
       ROUND(CAST(SUM(payload_duration_ms) AS DOUBLE) / NULLIF(COUNT(payload_duration_ms), 0), 2)
         AS avg_session_duration_ms,
       ROUND(CAST(SUM(payload_value) AS DOUBLE) / NULLIF(COUNT(payload_value), 0), 2) AS avg_event_value,
       CAST(SUM(payload_value) AS DECIMAL(38,2)) AS total_event_value,
       COUNT(*) AS total_events
FROM gold GROUP BY 1"""

AB_VARIANT_PERFORMANCE_SQL = """
SELECT metadata_ab_variant AS variant, event_type, COUNT(*) AS event_count,
       COUNT(DISTINCT user_id) AS unique_users, COUNT(DISTINCT metadata_session_id) AS unique_sessions,
       ROUND(CAST(SUM(payload_value) AS DOUBLE) / NULLIF(COUNT(payload_value), 0), 2) AS avg_event_value,
       ROUND(CAST(SUM(payload_duration_ms) AS DOUBLE) / NULLIF(COUNT(payload_duration_ms), 0), 2)
         AS avg_duration_ms
FROM gold GROUP BY 1, 2"""

PAGE_PERFORMANCE_SQL = """
SELECT payload_page AS page, COUNT(*) AS total_events, COUNT(DISTINCT user_id) AS unique_users,
       COUNT(DISTINCT metadata_session_id) AS unique_sessions,
       ROUND(CAST(SUM(payload_value) AS DOUBLE) / NULLIF(COUNT(payload_value), 0), 2) AS avg_event_value,
       ROUND(CAST(SUM(payload_duration_ms) AS DOUBLE) / NULLIF(COUNT(payload_duration_ms), 0), 2)
         AS avg_duration_ms,
       CAST(SUM(payload_value) AS DECIMAL(38,2)) AS total_value_generated
FROM gold GROUP BY 1"""

_COHORT_SQL = """CASE WHEN user_attributes_signup_days_ago <= 7 THEN '0-7 days'
            WHEN user_attributes_signup_days_ago <= 30 THEN '8-30 days'
            WHEN user_attributes_signup_days_ago <= 90 THEN '31-90 days'
            ELSE '90+ days' END"""

USER_LIFECYCLE_SQL = f"""
SELECT {_COHORT_SQL} AS user_age_cohort, COUNT(DISTINCT user_id) AS unique_users,
       ROUND(CAST(SUM(user_attributes_mrr_value) AS DOUBLE)
             / NULLIF(COUNT(user_attributes_mrr_value), 0), 2) AS avg_mrr,
       COUNT(*) AS total_events, COUNT(DISTINCT metadata_session_id) AS total_sessions,
       ROUND(CAST(SUM(payload_value) AS DOUBLE) / NULLIF(COUNT(payload_value), 0), 2) AS avg_event_value
FROM gold WHERE user_attributes_signup_days_ago IS NOT NULL GROUP BY 1"""

DAILY_ACTIVITY_SQL = """
SELECT CAST(ts AS DATE) AS event_date, COUNT(*) AS events, COUNT(DISTINCT user_id) AS users,
       COUNT(DISTINCT metadata_session_id) AS sessions,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(SUM(payload_value) FILTER (WHERE event_type = 'purchase') AS DECIMAL(38,2)) AS purchase_value
FROM gold GROUP BY 1"""

AB_VARIANT_PURCHASE_RATE_SQL = """
SELECT metadata_ab_variant AS variant, COUNT(DISTINCT user_id) AS users,
       COUNT(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS purchasers,
       CAST(COUNT(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS DOUBLE)
         / NULLIF(COUNT(DISTINCT user_id), 0) AS purchase_rate,
       CAST(SUM(payload_value) FILTER (WHERE event_type = 'purchase') AS DECIMAL(38,2)) AS revenue
FROM gold GROUP BY 1"""

TIER_COHORT_MATRIX_SQL = f"""
SELECT user_attributes_tier AS tier, {_COHORT_SQL} AS user_age_cohort,
       COUNT(DISTINCT user_id) AS unique_users, COUNT(*) AS total_events,
       ROUND(CAST(SUM(user_attributes_mrr_value) AS DOUBLE)
             / NULLIF(COUNT(user_attributes_mrr_value), 0), 2) AS avg_mrr
FROM gold WHERE user_attributes_signup_days_ago IS NOT NULL GROUP BY 1, 2"""

SESSION_SUMMARY_SQL = """
SELECT metadata_session_id AS session_id, user_id, COUNT(*) AS events, MIN(ts) AS first_ts,
       MAX(ts) AS last_ts, CAST(SUM(payload_duration_ms) AS BIGINT) AS total_duration_ms,
       CAST(SUM(payload_value) AS DECIMAL(38,2)) AS total_value,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM gold WHERE metadata_session_id IS NOT NULL GROUP BY 1, 2"""

ACCOUNT_ACTIVITY_SUMMARY_SQL = """
SELECT a.user_id, a.tier, a.mrr_value, COALESCE(e.events, 0) AS events,
       COALESCE(e.purchases, 0) AS purchases, e.total_value, e.last_event_ts
FROM user_accounts_source a LEFT JOIN (
  SELECT user_id, COUNT(*) AS events, COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         CAST(SUM(payload_value) AS DECIMAL(38,2)) AS total_value, MAX(ts) AS last_event_ts
  FROM gold WHERE user_id IS NOT NULL GROUP BY 1) e ON a.user_id = e.user_id"""


# -- estimated metrics -------------------------------------------------------
#
# HyperLogLog++ sketches merge on the map side, so a distinct count over the
# full history costs one pass and a few kilobytes per group; relative standard
# error 1% keeps every group well inside 5%.

DISTINCT_RSD = 0.01
# Rank accuracy of percentile sketches: positions are within n / accuracy.
PERCENTILE_ACCURACY = 10000


def approx_unique_users_by_tier(gold: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users and exact events per profile tier."""
    return (gold.groupBy(F.col("user_attributes_tier").alias("tier"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"),
                 F.count(F.lit(1)).alias("total_events")))


def approx_sessions_by_page(gold: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct sessions and users, exact events, per page path."""
    return (gold.groupBy(F.col("payload_page").alias("page"))
            .agg(F.approx_count_distinct("metadata_session_id", rsd).alias("approx_sessions"),
                 F.approx_count_distinct("user_id", rsd).alias("approx_users"),
                 F.count(F.lit(1)).alias("total_events")))


def duration_percentiles_by_device(gold: DataFrame,
                                   accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of event duration per device.

    Quantile sketches (Greenwald-Khanna) are merged from partial aggregates;
    every estimate is one of the group's own values.
    """
    d = F.col("payload_duration_ms")
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    return (gold.groupBy(F.col("payload_device_type").alias("device"))
            .agg(F.count(d).alias("n_values"), q.alias("q"))
            .select("device", "n_values", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99")))
