"""Account reports, erasure, similar products, carts and churn against DuckDB SQL and worked cases."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from conftest import assert_same_rows, data_dir, duck
from tidepool.operators import accounts, carts, churn, flatten, products
from tidepool.plans import jobs
from tidepool.sources.lake import Lake
from tidepool.sources.tables import LAKE_BRONZE, LAKE_FEATURES, LAKE_GOLD, read_bronze_events

GOLD = f"WITH gold AS ({flatten.GOLD_EVENTS_SQL}) "
CASES = [(jobs.account_drift_report, GOLD + accounts.ACCOUNT_DRIFT_REPORT_SQL),
         (jobs.similar_products, GOLD + products.SIMILAR_PRODUCTS_SQL)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_jobs_match_sql(spark, scale, job, sql):
    assert_same_rows(job(spark, data_dir(scale)), duck(data_dir(scale), sql))


def test_drift_ignores_ties_case_and_accounts_without_tiers(spark):
    held = [("tie", " PRO"), ("other", "free"), ("unknown", None), ("quiet", "pro"), ("silent", "pro")]
    seen = [("tie", "pro"), ("tie", "free"), ("other", "Pro "), ("other", "pro"), ("other", "free"), ("unknown", "trial"), ("quiet", None)]
    found = accounts.account_drift_report(spark.createDataFrame(held, "user_id string, tier string"),
                                          spark.createDataFrame(seen, "user_id string, user_attributes_tier string"))
    assert sorted(map(tuple, found.collect())) == [("other", "free", "pro", 2), ("unknown", None, "trial", 1)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_erasure_leaves_events_of_accounts(spark, scratch, scale):
    lake, folder = Lake(spark, scratch), data_dir(scale)
    lake.replace(LAKE_BRONZE, read_bronze_events(spark, folder))
    lake.replace(LAKE_GOLD, jobs.gold_frame(spark, folder))
    expected = duck(folder, accounts.EVENTS_OF_ACCOUNTS_SQL)
    assert_same_rows(jobs.erase_deleted_accounts(spark, folder, lake), expected)
    assert lake.read(LAKE_GOLD).count() == len(expected) and not lake.exists(LAKE_FEATURES)
    current = lake.current_path(LAKE_BRONZE)
    left = accounts.erase_deleted_accounts(lake, jobs.read_accounts(spark, folder), [LAKE_BRONZE])
    assert lake.current_path(LAKE_BRONZE) == current and left == {LAKE_BRONZE: [current.replace("v00000002", "v00000001")]}


def test_nothing_is_erased_without_accounts(spark, scratch):
    lake = Lake(spark, scratch)
    lake.replace("a.b", spark.createDataFrame([("u",)], "user_id string"))
    with pytest.raises(ValueError, match="nothing erased"):
        accounts.erase_deleted_accounts(lake, spark.createDataFrame([], "user_id string"), ["a.b"])
    assert lake.read("a.b").count() == 1


def test_similar_products_in_parts_and_with_a_user_who_sees_everything(spark, monkeypatch):
    monkeypatch.setattr(products, "PART", 2)
    seen = [("all", p) for p in "abcdefgh"] + [("u", p) for p in "abcde"] + [("v", p) for p in "ab"] + [("w", "h")]
    visits = spark.createDataFrame(seen, "user_id string, product string")
    found = {(r.product, r.similar_product): r.shared_users for r in products.similar_products(visits, top=9).collect()}
    assert found == {(a, b): 3 if {a, b} == {"a", "b"} else 2 for a in "abcde" for b in "abcde" if a != b}
    assert products.similar_products(visits.limit(0)).count() == 0


def test_carts_end_by_purchase_or_after_a_day(spark):
    at = lambda day, hour=0, second=0: datetime(2025, 1, day, hour, 0, second)
    add, buy = "add_to_cart", "purchase"
    rows = [("bought", add, at(1), "1"), ("bought", buy, at(2), "1"),
            ("late", add, at(1), "1"), ("late", add, at(2), None), ("late ", buy, at(3, 0, 1), "9"),
            ("two", add, at(1), None), ("two", add, at(2, 0, 1), "2"), ("two", add, at(2, 0, 1), "3"),
            ("same", add, at(1), "4"), ("same", buy, at(1), "4"), ("same", add, at(1, 1), "5"),
            ("open", add, at(9), "1"), ("buyer", buy, at(1), "1")]
    events = spark.createDataFrame([(*r[:3], r[3] and Decimal(r[3])) for r in rows],
                                   "user_id string, event_type string, ts timestamp_ntz, value decimal(10,2)")
    found = carts.abandoned_carts(events, at(10))
    assert sorted(map(tuple, found.collect())) == [
        ("late", at(1), at(2), 2, Decimal(1)), ("same", at(1, 1), at(1, 1), 1, Decimal(5)),
        ("two", at(1), at(1), 1, None), ("two", at(2, 0, 1), at(2, 0, 1), 2, Decimal(5))]
    assert carts.abandoned_carts(events, None).count() == 0


def test_churn_ranks_held_out_users_and_ignores_the_future(spark):
    as_of = date(2025, 5, 16)
    events = read_bronze_events(spark, data_dir("sf0.1"))
    found = jobs.churn_prediction(spark, data_dir("sf0.1"), as_of).toPandas().set_index("user_id").churn_probability
    past = events.where(events.ts < str(as_of))
    again = churn.churn_prediction(past, as_of).toPandas().set_index("user_id").churn_probability
    assert (found - again).abs().max() < 1e-6 and found.between(0, 1).all()
    truth = duck(data_dir("sf0.1"), f"""
        SELECT trim(user_id, ' ') AS user_id, count(*) FILTER (ts < '{as_of}') AS n,
            count(*) FILTER (ts >= '{as_of}' AND ts < '{as_of + timedelta(days=30)}') = 0 AS away
        FROM events_rich_bronze WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1 HAVING n > 0""").set_index("user_id")
    assert set(found.index) == set(truth.index)
    away, share = truth.away.astype(bool), truth.away.mean()

    def ranking(score):
        ranks, n = score.reindex(truth.index).rank(), away.sum()
        return (ranks[away].sum() - n * (n + 1) / 2) / (n * (len(away) - n))

    assert ranking(found) >= ranking(-truth.n) - 0.02
    assert ((found.reindex(truth.index) - away) ** 2).mean() < share * (1 - share)


def test_churn_without_known_outcomes_is_even(spark):
    rows = spark.createDataFrame([("a ", datetime(2025, 1, 1)), ("a", datetime(2025, 1, 2)), (None, datetime(2025, 1, 1)), ("b", None)],
                                 "user_id string, ts timestamp_ntz")
    assert list(map(tuple, churn.churn_prediction(rows, date(2025, 1, 3)).collect())) == [("a", 0.5)]
    assert churn.churn_prediction(rows, date(2025, 1, 1)).count() == 0
