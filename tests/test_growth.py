"""Recurring revenue, funnel and A/B test against DuckDB SQL and worked cases."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from conftest import assert_same_rows, data_dir, duck
from tidepool.operators import flatten, growth
from tidepool.plans import jobs

GOLD = ("id int, user_id string, event_type string, ts timestamp_ntz, metadata_session_id string, "
        "metadata_ab_variant string, user_attributes_mrr_value decimal(10,2)")


def _gold(spark, rows):
    """Made-up gold rows: user, event type, (month, day, hour), session, variant, revenue."""
    return spark.createDataFrame(
        [(i, user, event, ts and datetime(2025, *ts), session, variant, mrr and Decimal(mrr))
         for i, (user, event, ts, session, variant, mrr) in enumerate(rows)], GOLD)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["monthly_recurring_revenue", "purchase_funnel"])
def test_growth_matches_sql(spark, scale, name):
    folder = data_dir(scale)
    sql = f"WITH gold AS ({flatten.GOLD_EVENTS_SQL}) {getattr(growth, f'{name.upper()}_SQL')}"
    assert_same_rows(getattr(jobs, name)(spark, folder), duck(folder, sql))


def test_revenue_is_carried_through_quiet_months(spark):
    rows = [("a", "login", (1, 3, 0), None, None, "10"), (" a ", "login", (1, 9, 0), None, None, "20"),
            ("b", "login", (2, 1, 0), None, None, "5"), ("a", "login", (3, 1, 0), None, None, "15"),
            ("b", "login", (3, 2, 0), None, None, "0"), ("a", "login", None, None, None, "99"),
            ("a", "login", (5, 1, 0), None, None, "30"), ("a", "login", (5, 1, 0), None, None, None)]
    found = [tuple(map(lambda x: x if isinstance(x, (date, int)) else int(x), r))
             for r in growth.monthly_recurring_revenue(_gold(spark, rows * 2)).orderBy("month").collect()]
    assert found == [(date(2025, 1, 1), 1, 20, 20, 0, 0, 0), (date(2025, 2, 1), 2, 25, 5, 0, 0, 0),
                     (date(2025, 3, 1), 1, 15, 0, 0, 5, 5), (date(2025, 5, 1), 1, 30, 0, 15, 0, 0)]


def test_funnel_steps_follow_each_other(spark):
    rows = [("u", "page_view", (1, 1, 5), "same time", "A", None), ("u", "add_to_cart", (1, 1, 5), "same time", "A", None),
            ("u", "purchase", (1, 1, 5), "same time", "A", None),
            ("u", "add_to_cart", (1, 1, 1), "too early", "A", None), ("u", "page_view", (1, 1, 2), "too early", "A", None),
            ("u", "purchase", (1, 1, 3), "too early", "A", None),
            ("u", "page_view", None, "no time", None, None), ("u", "page_view", (1, 1, 1), None, "B", None)]
    found = {(r.variant, r.step): (r.sessions, r.step_rate) for r in growth.purchase_funnel(_gold(spark, rows)).collect()}
    assert found == {("A", 1): (2, 1.0), ("A", 2): (1, 0.5), ("A", 3): (1, 1.0),
                     (None, 1): (0, 0.0), (None, 2): (0, None), (None, 3): (0, None)}


def test_significance_of_a_worked_case(spark):
    def users(a, b):
        return _gold(spark, [(f"{v}{i}", "purchase" if i < bought else "login", None, None, v, None)
                             for v, (n, bought) in {"A": a, "B": b}.items() for i in range(n)]
                     + [("both", "purchase", None, None, "A", None), ("both ", "login", None, None, "B", None)])
    one, other = (growth.ab_test_significance(users(*sides)).first() for sides in [((50, 10), (40, 16)), ((40, 16), (50, 10))])
    assert tuple(one)[:6] == (50, 40, 10, 16, 0.2, 0.4)
    # 0.2 / sqrt(26/90 * 64/90 * (1/50 + 1/40)), and the chance of a normal value that far out.
    assert one.z == pytest.approx(2.0801, abs=1e-4) and one.p_value == pytest.approx(0.037516, abs=1e-5)
    assert (other.z, other.p_value) == (pytest.approx(-one.z), pytest.approx(one.p_value))
    nobody = growth.ab_test_significance(users((3, 0), (0, 0))).first()
    assert tuple(nobody) == (3, 0, 0, 0, 0.0, None, None, None, None)
