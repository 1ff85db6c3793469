"""Single steps of the gold, metric and feature jobs, runnable on their own.

Each function takes ``(spark, data_dir)`` and runs one step over the whole
exported lake copy, so a step's output can be inspected or tested in
isolation: the JSON text before casting, the casts, cohort bucketing, date
arithmetic, filters, and the grouped counts, sums, means and extremes the
metrics are built from.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.json_fields import JSON_COLUMNS, field_text
from tidepool.functions.numeric import mean_double, round2
from tidepool.operators import flatten, metrics
from tidepool.plans.jobs import as_of_date, gold_frame
from tidepool.sources.tables import read_bronze_events

_NUMERIC_FIELDS = [f"{c}_{k}" for c, fields in JSON_COLUMNS.items() for k, t in fields if t != "string"]


def json_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id`` and the text of all 17 JSON fields before any cast (first value
    of a repeated key; NULL unless the column is a well-formed object)."""
    bronze = read_bronze_events(spark, data_dir)
    parsed = flatten.parsed_fields(bronze, JSON_COLUMNS, ["id"])
    return parsed.select("id", *[field_text(c, k, as_written=True).alias(f"{c}_{k}")
                                 for c, fields in JSON_COLUMNS.items() for k, _ in fields])


def strict_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four stored columns with their strict casts (an id outside int fails)."""
    return gold_frame(spark, data_dir).select("id", "user_id", "event_type", "ts")


def lenient_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id`` and the seven numeric JSON fields read leniently (bad text gives NULL)."""
    return gold_frame(spark, data_dir).select("id", *_NUMERIC_FIELDS)


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with a known signup age and its cohort label."""
    age = F.col("user_attributes_signup_days_ago")
    return (gold_frame(spark, data_dir).where(age.isNotNull())
            .select("id", age.alias("signup_days_ago"),
                    metrics.signup_cohort(age).alias("user_age_cohort")))


def purchase_and_wishlist_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose type is exactly 'purchase', 'wishlist_add' or 'wishlist_remove'."""
    gold = gold_frame(spark, data_dir)
    return gold.where(F.col("event_type").isin("purchase", "wishlist_add", "wishlist_remove")) \
        .select("id", "user_id", "event_type")


def event_dates(spark: SparkSession, data_dir: str, as_of: date | str | None = None) -> DataFrame:
    """Each event's calendar date and the calendar days from it to ``as_of``."""
    today = F.lit(as_of_date(as_of)) if as_of is not None else F.current_date()
    return gold_frame(spark, data_dir).select(
        "id", "ts", F.to_date("ts").alias("event_date"),
        F.datediff(today, F.to_date("ts")).cast("long").alias("days_until_as_of"))


def user_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: first and last event time and the lifespan in calendar days (+1)."""
    per_user = gold_frame(spark, data_dir).groupBy("user_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return per_user.select("user_id", "first_ts", "last_ts", (
        F.datediff(F.to_date("last_ts"), F.to_date("first_ts")) + 1).cast("long")
        .alias("user_lifespan_days"))


def events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per event type (exact text; NULL is a group)."""
    return gold_frame(spark, data_dir).groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"))


def distinct_users_sessions_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users and sessions per device type."""
    return gold_frame(spark, data_dir).groupBy(F.col("payload_device_type").alias("device")).agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("metadata_session_id").alias("sessions"))


def value_sums_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact decimal sum of event value per device type (NULL if none)."""
    return gold_frame(spark, data_dir).groupBy(F.col("payload_device_type").alias("device")).agg(
        F.sum("payload_value").cast("decimal(38,2)").alias("total_value"))


def mean_mrr_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the non-NULL MRR values per tier, as double, unrounded and to 2 places."""
    mean = mean_double(F.col("user_attributes_mrr_value"))
    return gold_frame(spark, data_dir).groupBy(F.col("user_attributes_tier").alias("tier")).agg(
        mean.alias("avg_mrr"), round2(mean).alias("avg_mrr_r2"))


# Reference SQL (DuckDB) for the steps, over a ``gold`` relation of gold rows.
EVENTS_BY_TYPE_SQL = "SELECT event_type, COUNT(*) AS events FROM gold GROUP BY 1"

DISTINCT_USERS_SESSIONS_BY_DEVICE_SQL = """
SELECT payload_device_type AS device, COUNT(DISTINCT user_id) AS users,
       COUNT(DISTINCT metadata_session_id) AS sessions FROM gold GROUP BY 1"""

VALUE_SUMS_BY_DEVICE_SQL = """
SELECT payload_device_type AS device, CAST(SUM(payload_value) AS DECIMAL(38,2)) AS total_value
FROM gold GROUP BY 1"""

MEAN_MRR_BY_TIER_SQL = """
SELECT user_attributes_tier AS tier,
       CAST(SUM(user_attributes_mrr_value) AS DOUBLE) / NULLIF(COUNT(user_attributes_mrr_value), 0)
         AS avg_mrr,
       ROUND(CAST(SUM(user_attributes_mrr_value) AS DOUBLE)
             / NULLIF(COUNT(user_attributes_mrr_value), 0), 2) AS avg_mrr_r2
FROM gold GROUP BY 1"""

USER_TIME_SPAN_SQL = """
SELECT user_id, MIN(ts) AS first_ts, MAX(ts) AS last_ts,
       DATEDIFF('day', MIN(ts), MAX(ts)) + 1 AS user_lifespan_days FROM gold GROUP BY 1"""

SIGNUP_COHORTS_SQL = f"""
SELECT id, user_attributes_signup_days_ago AS signup_days_ago,
       {metrics._COHORT_SQL} AS user_age_cohort
FROM gold WHERE user_attributes_signup_days_ago IS NOT NULL"""

PURCHASE_AND_WISHLIST_EVENTS_SQL = """
SELECT id, user_id, event_type FROM gold
WHERE event_type IN ('purchase', 'wishlist_add', 'wishlist_remove')"""

STRICT_CASTS_SQL = "SELECT id, user_id, event_type, ts FROM gold"

LENIENT_CASTS_SQL = f"SELECT id, {', '.join(_NUMERIC_FIELDS)} FROM gold"

EVENT_DATES_SQL = """
SELECT id, ts, CAST(ts AS DATE) AS event_date,
       DATEDIFF('day', ts, DATE '2025-07-01') AS days_until_as_of FROM gold"""
