"""Plan periods, purchase channels and retention against DuckDB SQL and worked cases."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from conftest import assert_same_rows, data_dir, duck
from tidepool.operators import flatten, journeys, sync
from tidepool.plans import jobs

GOLD = f"WITH gold AS ({flatten.GOLD_EVENTS_SQL}) "
LATEST = f"WITH d AS ({sync.LATEST_VERSIONS_SQL}), gold AS ({flatten.gold_sql_over('d')}) "
CASES = [(jobs.plan_history, GOLD + journeys.PLAN_HISTORY_SQL),
         (jobs.purchase_attribution, LATEST + journeys.PURCHASE_ATTRIBUTION_SQL),
         (jobs.weekly_retention, journeys.WEEKLY_RETENTION_SQL)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_journeys_match_sql(spark, scale, job, sql):
    assert_same_rows(job(spark, data_dir(scale)), duck(data_dir(scale), sql))


def test_periods_span_quiet_days_and_join_equal_tiers(spark):
    at = lambda day, hour=0: datetime(2025, 1, day, hour)
    rows = [(1, "a", at(1), "Pro"), (2, " a", at(1, 5), " pro "), (3, "a", at(4), "PRO"), (4, "a", at(4, 1), None),
            (5, "a", at(9), "free"), (6, "a", at(9), "team"), (7, "a", at(9, 1), "  "), (8, "a", None, "free"),
            (9, "a", at(12), "pro"), (10, None, at(1), "pro")]
    gold = spark.createDataFrame(rows * 2, "id int, user_id string, ts timestamp_ntz, user_attributes_tier string")
    found = journeys.plan_history(gold).orderBy("valid_from").collect()
    assert [tuple(r) for r in found] == [("a", "pro", at(1), at(9)), ("a", "team", at(9), at(12)), ("a", "pro", at(12), None)]


def test_purchase_goes_to_latest_channel(spark):
    at = lambda day, hour=0: datetime(2025, 1, day, hour)
    rows = [(1, "a", at(1), "page_view", None, "https://News.example/x?y=1"), (2, "a", at(3), "purchase", "5", "direct"),
            (3, "a", at(3, 1), "purchase", "7", " Mail "), (4, "a ", at(3, 1), "page_view", None, "http://ads.example#top"),
            (5, "b", at(1), "purchase", None, None), (6, "b", at(2), "page_view", None, "mail"), (7, None, at(2), "purchase", "1", "mail")]
    gold = spark.createDataFrame([(*r[:4], r[4] and Decimal(r[4]), r[5]) for r in rows],
                                 "id int, user_id string, ts timestamp_ntz, event_type string, payload_value decimal(10,2), payload_referrer string")
    found = {r.channel: tuple(r)[1:] for r in journeys.purchase_attribution(gold).collect()}
    assert found == {"news.example": (1, 1, Decimal(5)), "ads.example": (1, 1, Decimal(7)), "direct": (1, 1, None)}


def test_retention_counts_weeks_from_monday(spark):
    rows = [("a", datetime(2025, 1, 5, 23)), ("a ", datetime(2025, 1, 6)), ("b", datetime(2025, 1, 1)), ("b", datetime(2025, 1, 20)),
            ("c", datetime(2025, 1, 6)), ("c", None)]
    found = journeys.weekly_retention(spark.createDataFrame(rows * 2, "user_id string, ts timestamp_ntz"))
    assert sorted(map(tuple, found.collect())) == [
        (date(2024, 12, 30), 0, 2, 1.0), (date(2024, 12, 30), 1, 1, 0.5), (date(2024, 12, 30), 3, 1, 0.5), (date(2025, 1, 6), 0, 1, 1.0)]
