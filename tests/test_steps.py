"""Single job steps against DuckDB SQL of the same rules."""

import pytest

from conftest import assert_same_rows, data_dir, duck
from tidepool.operators import flatten
from tidepool.plans import steps

CASES = {
    "events_by_type": steps.EVENTS_BY_TYPE_SQL,
    "distinct_users_sessions_by_device": steps.DISTINCT_USERS_SESSIONS_BY_DEVICE_SQL,
    "value_sums_by_device": steps.VALUE_SUMS_BY_DEVICE_SQL,
    "mean_mrr_by_tier": steps.MEAN_MRR_BY_TIER_SQL,
    "user_time_span": steps.USER_TIME_SPAN_SQL,
    "signup_cohorts": steps.SIGNUP_COHORTS_SQL,
    "purchase_and_wishlist_events": steps.PURCHASE_AND_WISHLIST_EVENTS_SQL,
    "strict_casts": steps.STRICT_CASTS_SQL,
    "lenient_casts": steps.LENIENT_CASTS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_step_matches_sql(spark, name):
    folder = data_dir("odd")
    sql = f"WITH gold AS ({flatten.GOLD_EVENTS_SQL}) {CASES[name]}"
    assert_same_rows(getattr(steps, name)(spark, folder), duck(folder, sql))


def test_event_dates(spark):
    folder = data_dir("odd")
    sql = f"WITH gold AS ({flatten.GOLD_EVENTS_SQL}) {steps.EVENT_DATES_SQL}"
    assert_same_rows(steps.event_dates(spark, folder, "2025-07-01"), duck(folder, sql))


def test_json_text_is_gold_before_casts(spark):
    folder = data_dir("odd")
    text = steps.json_text(spark, folder)
    gold = flatten.gold_events(spark.read.parquet(f"{folder}/events_rich_bronze.parquet"))
    strings = [c for c in gold.columns if c not in ("id", "user_id", "event_type", "ts")
               and dict(gold.dtypes)[c] == "string"]
    assert text.select("id", *strings).exceptAll(gold.select("id", *strings)).count() == 0
