"""Carts that users fill and leave."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PATIENCE = "INTERVAL 24 HOURS"


def _latest(rows: DataFrame, name: str, value: Column, last_row: int) -> DataFrame:
    """Adds the user's latest non-NULL ``value`` up to the row ``last_row`` places from each.

    ``rows`` has user_id, day and ts, each user's ts once.  Days are scanned on their own,
    and only one value a day is carried on, so that no task holds all rows of a user.
    """
    user, day = Window.partitionBy("user_id").orderBy("day"), Window.partitionBy("user_id", "day").orderBy("ts")
    newest = F.max_by(value, F.when(value.isNotNull(), F.col("ts")))
    earlier = F.last("of_day", ignorenulls=True).over(user.rowsBetween(Window.unboundedPreceding, -1))
    days = rows.groupBy("user_id", "day").agg(newest.alias("of_day")).select("user_id", "day", earlier.alias("earlier"))
    today = F.last(value, ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, last_row))
    return rows.withColumn(name, today).join(days, ["user_id", "day"]).withColumn(name, F.coalesce(name, "earlier")).drop("earlier")


def abandoned_carts(rows: DataFrame, now: datetime | None) -> DataFrame:
    """One row per cart that no purchase has followed within 24 hours by ``now``.

    ``rows`` are the ``add_to_cart`` and ``purchase`` events, each once, with user_id, ts
    and value.  A cart is a run of a user's adds; a purchase ends it, as do more than 24
    hours without an add.  At equal times, purchases come after adds.
    """
    added, patience = F.col("event_type") == "add_to_cart", F.expr(PATIENCE)
    times = (rows.groupBy(F.trim("user_id").alias("user_id"), F.to_date("ts").alias("day"), "ts")
             .agg(F.count_if(added).alias("adds"), F.sum(F.when(added, F.col("value"))).alias("value"),
                  F.max(~added).alias("bought")))
    before = _latest(times, "before", F.struct("ts", "bought"), -1)
    starts = F.col("before").isNull() | F.col("before.bought") | (F.col("ts") > F.col("before.ts") + patience)
    starting = before.withColumn("starts", F.when((F.col("adds") > 0) & starts, F.col("ts"))).drop("before")
    carts = (_latest(starting, "first_added", F.col("starts"), 0).where("first_added IS NOT NULL")
             .groupBy("user_id", "first_added")
             .agg(F.max(F.when(F.col("adds") > 0, F.col("ts"))).alias("last_added"), F.sum("adds").alias("items"),
                  F.sum("value").cast("decimal(38,2)").alias("cart_value"),
                  F.min(F.when(F.col("bought"), F.col("ts"))).alias("purchased")))
    due = F.col("last_added") + patience
    over = due < F.lit(now and now.isoformat(sep=" ")).cast("timestamp_ntz")
    return carts.where(over & (F.col("purchased").isNull() | (F.col("purchased") > due))).drop("purchased")


# Reference SQL (DuckDB) over ``gold``, which has each event once.
ABANDONED_CARTS_SQL = """
, e AS (
    SELECT trim(user_id, ' ') AS u, ts, event_type, payload_value AS v FROM gold
    WHERE user_id IS NOT NULL AND ts IS NOT NULL),
p AS (SELECT u, ts FROM e WHERE event_type = 'purchase'),
a AS (
    SELECT u, ts, count(*) AS n, sum(v) AS v, lag(ts) OVER (PARTITION BY u ORDER BY ts) AS prev
    FROM e WHERE event_type = 'add_to_cart' GROUP BY u, ts),
s AS (
    SELECT *, prev IS NULL OR ts > prev + INTERVAL 24 HOUR
        OR EXISTS (SELECT 1 FROM p WHERE p.u = a.u AND p.ts >= a.prev AND p.ts < a.ts) AS starts FROM a),
c AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY u ORDER BY ts) AS cart FROM s),
carts AS (
    SELECT u AS user_id, min(ts) AS first_added, max(ts) AS last_added, sum(n)::BIGINT AS items,
        sum(v)::DECIMAL(38,2) AS cart_value
    FROM c GROUP BY u, cart)
SELECT * FROM carts
WHERE last_added + INTERVAL 24 HOUR < (SELECT max(ts) FROM e) AND NOT EXISTS (
    SELECT 1 FROM p WHERE p.u = user_id AND p.ts BETWEEN last_added AND last_added + INTERVAL 24 HOUR)"""
