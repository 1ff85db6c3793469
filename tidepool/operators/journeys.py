"""What users do over time: their plans, what brought them in before a purchase, and whether they come back.

User ids that differ only in leading or trailing spaces are one user.  Rows without a
user or a time are left out, and repeated rows never change a result.  Where order
matters, each user's days are worked through on their own first, so that one user with
a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIRECT = "direct"


def _timed(events: DataFrame, *columns: Column) -> DataFrame:
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return known.select(F.trim("user_id").alias("user_id"), "ts", *columns)


def plan_history(gold: DataFrame) -> DataFrame:
    """user_id, tier, valid_from and valid_to of every period in which a user kept a tier.

    Case and outer spaces of tiers don't matter.  Of several rows at one time, the
    greatest id counts.  ``valid_to`` is the start of the next period, NULL for the last.
    """
    tiers = _timed(gold, F.col("id"), F.lower(F.trim("user_attributes_tier")).alias("tier")).where("tier <> ''")
    at_times = tiers.groupBy("user_id", "ts").agg(F.max(F.struct("id", "tier"))["tier"].alias("tier"))

    def changes(rows: DataFrame, *keys: str | Column) -> DataFrame:
        before = F.lag("tier").over(Window.partitionBy(*keys).orderBy("ts"))
        return rows.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("tier"))).drop("before")

    periods = changes(changes(at_times, "user_id", F.to_date("ts")), "user_id")
    following = F.lead("ts").over(Window.partitionBy("user_id").orderBy("ts"))
    return periods.select("user_id", "tier", F.col("ts").alias("valid_from"), following.alias("valid_to"))


def channel(referrer: str) -> Column:
    """The host of a referring address, or the referrer's name; NULL for direct visits."""
    name = F.lower(F.trim(referrer))
    name = F.when(name.contains("://"), F.regexp_extract(name, "://([^/?#]*)", 1)).otherwise(name)
    return F.when(~name.isin("", DIRECT), name)


def purchase_attribution(gold: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue of each channel that last brought the buyer in.

    ``gold`` has one row per event.  A purchase belongs to the latest channel of its
    user up to its own time, or to ``direct``.
    """
    events = _timed(gold, F.col("id"), F.to_date("ts").alias("day"), F.col("event_type"), F.col("payload_value"),
                    channel("payload_referrer").alias("channel"))
    visit = F.when(F.col("channel").isNotNull(), F.struct("ts", "id", "channel"))
    earlier_days = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (events.groupBy("user_id", "day").agg(F.max(visit).alias("last"))
            .select("user_id", "day", F.max("last").over(earlier_days)["channel"].alias("earlier")))
    so_far = Window.partitionBy("user_id", "day").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    purchases = events.withColumn("today", F.max(visit).over(so_far)["channel"]).where("event_type = 'purchase'")
    credited = purchases.join(days, ["user_id", "day"]).withColumn("channel", F.coalesce("today", "earlier", F.lit(DIRECT)))
    per_buyer = credited.groupBy("channel", "user_id").agg(F.count("*").alias("purchases"), F.sum("payload_value").alias("revenue"))
    return per_buyer.groupBy("channel").agg(F.sum("purchases").alias("purchases"), F.count("*").alias("buyers"),
                                            F.sum("revenue").cast("decimal(38,2)").alias("revenue"))


def weekly_retention(events: DataFrame) -> DataFrame:
    """How many users of each week's newcomers are active in that week and every later one.

    Weeks start on Monday.  Weeks in which nobody of a cohort is active have no row.
    """
    weeks = _timed(events).select("user_id", F.to_date(F.date_trunc("week", "ts")).alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    number = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int")
    active = (weeks.withColumn("cohort_week", first).groupBy("cohort_week", number.alias("week_number"))
              .agg(F.count("*").alias("active_users")))
    # One row per cohort and week is left here; week 0 has the whole cohort.
    cohort = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return active.withColumn("retention", F.col("active_users") / cohort)


# The same results in DuckDB SQL, by joins instead of windows.  The first two read ``gold``.
PLAN_HISTORY_SQL = """
, known AS (
    SELECT trim(user_id, ' ') AS u, ts, id, lower(trim(user_attributes_tier, ' ')) AS tier FROM gold
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND trim(user_attributes_tier, ' ') <> ''),
held AS (SELECT u, ts, max({'id': id, 'tier': tier}).tier AS tier FROM known GROUP BY u, ts),
starts AS (
    SELECT * FROM held ASOF LEFT JOIN (SELECT u AS u0, ts AS ts0, tier AS tier0 FROM held) ON u = u0 AND ts > ts0
    WHERE tier IS DISTINCT FROM tier0)
SELECT u AS user_id, tier, ts AS valid_from,
    (SELECT min(later.ts) FROM starts later WHERE later.u = starts.u AND later.ts > starts.ts) AS valid_to
FROM starts"""

PURCHASE_ATTRIBUTION_SQL = """
, named AS (
    SELECT trim(user_id, ' ') AS u, ts, id, event_type, payload_value, lower(trim(payload_referrer, ' ')) AS r
    FROM gold WHERE user_id IS NOT NULL AND ts IS NOT NULL),
visits AS (
    SELECT u, max({'id': id, 'c': c}).c AS c, ts
    FROM (SELECT *, CASE WHEN contains(r, '://') THEN regexp_extract(r, '://([^/?#]*)', 1) ELSE r END AS c FROM named)
    WHERE c NOT IN ('', 'direct') GROUP BY u, ts),
credited AS (
    SELECT p.*, coalesce(c, 'direct') AS channel
    FROM (SELECT * FROM named WHERE event_type = 'purchase') p ASOF LEFT JOIN visits v ON p.u = v.u AND p.ts >= v.ts)
SELECT channel, count(*) AS purchases, count(DISTINCT u) AS buyers, sum(payload_value)::DECIMAL(38,2) AS revenue
FROM credited GROUP BY channel"""

WEEKLY_RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT trim(user_id, ' ') AS u, date_trunc('week', ts)::DATE AS week
    FROM events_rich_bronze WHERE user_id IS NOT NULL AND ts IS NOT NULL),
cohorts AS (SELECT u, min(week) AS cohort_week FROM active GROUP BY u)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_number, count(*) AS active_users,
    count(*) / (SELECT count(*) FROM cohorts c WHERE c.cohort_week = cohorts.cohort_week) AS retention
FROM active JOIN cohorts USING (u) GROUP BY cohort_week, week"""
