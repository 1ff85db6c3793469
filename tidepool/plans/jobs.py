"""End-to-end jobs: read the tables in a folder, run the operators, return results.

Each function takes ``(spark, data_dir)`` -- the folder that holds the exported
tables, one ``<name>.parquet`` per table -- and returns a DataFrame.  Jobs that
maintain lake tables also take ``lake_root``; when it is omitted they write
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import accounts, churn, features, flatten, growth, journeys, metrics, products, sync
from tidepool.session import checkpoint_root
from tidepool.sources.lake import Lake
from tidepool.sources.tables import (LAKE_BRONZE, LAKE_FEATURES, LAKE_GOLD, METRICS_SCHEMA, read_accounts,
                                     read_bronze_events)


def default_lake(spark: SparkSession, lake_root: str | None = None) -> Lake:
    """The lake at ``lake_root``, or a new one under the shared checkpoint folder."""
    root = lake_root or f"{checkpoint_root(spark)}/lake-{uuid.uuid4().hex[:12]}"
    return Lake(spark, root)


# -- gold ------------------------------------------------------------------

def gold_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows of the exported lake copy, as a plan (nothing written)."""
    return flatten.gold_events(read_bronze_events(spark, data_dir))


def gold_events(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Rebuild ``gold.events_rich_ml_gold`` in full and return it as stored."""
    lake = default_lake(spark, lake_root)
    return lake.replace(LAKE_GOLD, gold_frame(spark, data_dir))


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.flatten_payload(read_bronze_events(spark, data_dir))


def flatten_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.flatten_metadata(read_bronze_events(spark, data_dir))


def flatten_user_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.flatten_user_attributes(read_bronze_events(spark, data_dir))


# -- metrics ---------------------------------------------------------------

def _metric_job(name: str):
    builder, order = {n: (b, o) for n, b, o in metrics.METRIC_TABLES}[name]

    def job(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
        lake = default_lake(spark, lake_root)
        result = metrics.in_stored_order(builder(gold_frame(spark, data_dir)), order())
        stored = lake.replace(f"{METRICS_SCHEMA}.{name}", result)
        return stored.orderBy(*order())

    job.__name__ = name
    job.__doc__ = (f"Replace ``{METRICS_SCHEMA}.{name}`` from the gold rows of the lake copy "
                   f"and return it in its stored order.\n\n{builder.__doc__}")
    return job


revenue_by_tier = _metric_job("revenue_by_tier")
engagement_by_device = _metric_job("engagement_by_device")
ab_variant_performance = _metric_job("ab_variant_performance")
page_performance = _metric_job("page_performance")
user_lifecycle = _metric_job("user_lifecycle")


def metrics_refresh(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Rebuild the five metric tables from gold in one run and report their sizes.

    Gold is computed once and cached for the five aggregations (each table is
    a small aggregate, replaced whole in its own commit).  The report counts
    the rows each table received, counted while its snapshot was written.
    """
    lake = default_lake(spark, lake_root)
    lake.create_schema(METRICS_SCHEMA)
    gold = gold_frame(spark, data_dir).persist()
    try:
        sizes = []
        for name, builder, order in metrics.METRIC_TABLES:
            rows = lake.replace_counted(f"{METRICS_SCHEMA}.{name}",
                                        metrics.in_stored_order(builder(gold), order()))
            sizes.append((name, rows))
    finally:
        gold.unpersist()
    return spark.createDataFrame(sizes, "table_name string, row_count bigint")


def page_performance_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pages reaching the most users, as the metrics job previews them."""
    return metrics.top_pages(metrics.page_performance(gold_frame(spark, data_dir)), 10)


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_activity(gold_frame(spark, data_dir))


def ab_variant_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.ab_variant_purchase_rate(gold_frame(spark, data_dir))


def tier_cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.tier_cohort_matrix(gold_frame(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.session_summary(gold_frame(spark, data_dir))


def account_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.account_activity_summary(read_accounts(spark, data_dir),
                                            gold_frame(spark, data_dir))


def monthly_recurring_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring revenue of each month and what it gained and lost."""
    return growth.monthly_recurring_revenue(gold_frame(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that view, fill the cart and purchase, per A/B variant."""
    return growth.purchase_funnel(gold_frame(spark, data_dir))


def ab_test_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the purchasing shares of variants A and B differ by more than chance."""
    return growth.ab_test_significance(gold_frame(spark, data_dir))


def as_of_date(value: date | str | None) -> date | None:
    if value is None or isinstance(value, date):
        return value
    return date.fromisoformat(value)


def current_date_literal(as_of: date | None):
    """``as_of`` as a date literal, or the session's current date."""
    return F.lit(as_of) if as_of is not None else F.current_date()


# -- journeys --------------------------------------------------------------

def plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.plan_history(gold_frame(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases by channel; of repeated or corrected events the latest version counts."""
    return journeys.purchase_attribution(flatten.gold_events(sync.latest_versions(read_bronze_events(spark, data_dir))))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.weekly_retention(read_bronze_events(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product page, the five others that most share its visitors."""
    return products.similar_products(products.product_visits(gold_frame(spark, data_dir)))


def churn_prediction(spark: SparkSession, data_dir: str, as_of: date | str | None = None) -> DataFrame:
    """Each user's chance to stay away for the 30 days from ``as_of`` (default: today) on."""
    return churn.churn_prediction(read_bronze_events(spark, data_dir), as_of_date(as_of) or date.today())


# -- accounts --------------------------------------------------------------

def account_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.account_drift_report(read_accounts(spark, data_dir), gold_frame(spark, data_dir))


def erase_deleted_accounts(spark: SparkSession, data_dir: str, lake: Lake) -> DataFrame:
    """Erase users without an account from the lake's events, gold and feature tables; return the events."""
    accounts.erase_deleted_accounts(lake, read_accounts(spark, data_dir), [LAKE_FEATURES, LAKE_GOLD, LAKE_BRONZE])
    return lake.read(LAKE_BRONZE)


# -- features --------------------------------------------------------------

def feature_table_frame(spark: SparkSession, data_dir: str,
                        as_of: date | str | None = None, ordered: bool = True) -> DataFrame:
    """The 44-column feature table as a plan (nothing written)."""
    return features.user_feature_table(gold_frame(spark, data_dir), as_of_date(as_of), ordered)


def _feature_group_job(group: str):
    def job(spark: SparkSession, data_dir: str, as_of: date | str | None = None) -> DataFrame:
        return features.feature_group(gold_frame(spark, data_dir), group, as_of_date(as_of))

    job.__name__ = f"features_{group}"
    job.__doc__ = (f"Per-user ``{group}`` features of the lake copy: "
                   + ", ".join(features.FEATURE_GROUPS[group]) + ".")
    return job


features_engagement = _feature_group_job("engagement")
features_event_mix = _feature_group_job("event_mix")
features_sessions = _feature_group_job("sessions")
features_monetary = _feature_group_job("monetary")
features_device_diversity = _feature_group_job("device_diversity")
features_recency = _feature_group_job("recency")
features_account = _feature_group_job("account")
features_frequency = _feature_group_job("frequency")
features_modal = _feature_group_job("modal")


def features_one_hot(spark: SparkSession, data_dir: str,
                     as_of: date | str | None = None) -> DataFrame:
    """Per-user 0/1 flags of the modal tier, country, variant, device and source."""
    return features.one_hot(features.raw_user_features(gold_frame(spark, data_dir), as_of_date(as_of), features.MODAL_COLUMNS))


def user_feature_table(spark: SparkSession, data_dir: str, as_of: date | str | None = None,
                       lake_root: str | None = None) -> DataFrame:
    """Replace ``ml_datasets.features_for_knn_kmeans`` and return it by user_id."""
    lake = default_lake(spark, lake_root)
    stored = lake.replace(LAKE_FEATURES, feature_table_frame(spark, data_dir, as_of))
    return stored.orderBy(F.col("user_id").asc_nulls_last())


# -- estimated metrics ---------------------------------------------------------

def approx_unique_users_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_unique_users_by_tier(gold_frame(spark, data_dir))


def approx_sessions_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_sessions_by_page(gold_frame(spark, data_dir))


def duration_percentiles_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.duration_percentiles_by_device(gold_frame(spark, data_dir))
