"""Per-user features against DuckDB SQL, plus a hand-worked user."""

from datetime import date, datetime

import pytest

from conftest import assert_same_rows, data_dir, duck
from tidepool.operators import features, flatten
from tidepool.plans import jobs

AS_OF = date(2025, 7, 1)


def _raw_sql(tail: str) -> str:
    return (f"WITH gold AS ({flatten.GOLD_EVENTS_SQL}), "
            f"raw AS ({features.RAW_USER_FEATURES_SQL}) {tail}")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("group", sorted(features.FEATURE_GROUPS))
def test_feature_group_matches_sql(spark, scale, group):
    folder = data_dir(scale)
    got = getattr(jobs, f"features_{group}")(spark, folder, AS_OF)
    assert_same_rows(got, duck(folder, _raw_sql(features.feature_group_sql(group))))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feature_table_matches_sql(spark, scratch, scale):
    folder = data_dir(scale)
    got = jobs.user_feature_table(spark, folder, AS_OF, scratch)
    assert got.columns == ["user_id"] + features.FEATURE_COLUMNS
    assert_same_rows(got, duck(folder, _raw_sql(features.USER_FEATURE_TABLE_SQL)))
    flags = got.toPandas()
    for prefix, _, values in features.ONE_HOT_GROUPS:
        sums = flags[[f"{prefix}_{v.lower()}" for v in values]].sum(axis=1)
        assert set(sums.unique()) <= {0, 1}


def test_one_user_worked_example(spark):
    # A made-up user with three events across a midnight and a device tie.
    rows = [
        (1, "u1", "purchase", datetime(2024, 1, 1, 23, 59),
         '{"value":10.00,"device_type":"web"}', '{"session_id":"s1"}',
         '{"tier":"pro","mrr_value":49.99}'),
        (2, "u1", "wishlist_add", datetime(2024, 1, 2, 0, 1),
         '{"device_type":"tablet"}', '{"session_id":"s1"}', '{"tier":"pro","mrr_value":49.99}'),
        (3, "u1", "rating", datetime(2024, 1, 4, 12, 0),
         '{"value":5.00}', '{"session_id":"s2"}', '{"tier":"pro","mrr_value":49.99}'),
    ]
    schema = ("id bigint, user_id string, event_type string, ts timestamp_ntz, payload string, "
              "metadata string, user_attributes string")
    gold = flatten.gold_events(spark.createDataFrame(rows, schema))
    r = features.user_feature_table(gold, date(2024, 2, 1)).first().asDict()
    assert (r["total_events"], r["days_active"], r["user_lifespan_days"]) == (3, 3, 4)
    assert (r["total_sessions"], float(r["total_value"]), r["avg_event_value"]) == (2, 15.0, 7.5)
    assert (r["revenue_per_event"], r["device_types_used"]) == (5.0, 2)
    assert (r["events_per_day"], r["sessions_per_day"]) == (0.75, 0.5)
    assert r["days_since_last_event"] == 28
    assert (r["purchase_events"], r["wishlist_events"], r["rating_events"]) == (1, 1, 1)
    assert r["tier_pro"] == 1 and r["device_tablet"] == 1 and r["device_web"] == 0


@pytest.mark.parametrize("group, read", [
    ("event_mix", "user_id:string,event_type:string"), ("recency", "user_id:string,ts:timestamp_ntz,user_attributes:string"),
    ("monetary", "user_id:string,payload:string")])
def test_feature_groups_read_only_their_columns(spark, capsys, group, read):
    getattr(jobs, f"features_{group}")(spark, data_dir("sf0.001"), AS_OF).explain("formatted")
    assert f"ReadSchema: struct<{read}>" in capsys.readouterr().out
