"""What drives revenue: recurring revenue by month, the purchase funnel, and A/B tests.

All three read gold rows and combine per user or session before anything is shuffled
again, and repeated rows never change a result.  In revenue and A/B tests, user ids that
differ only in leading or trailing spaces are one user.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FUNNEL_STEPS = ["page_view", "add_to_cart", "purchase"]


def monthly_recurring_revenue(gold: DataFrame) -> DataFrame:
    """Users that pay and their monthly revenue, and how it changed, per month with events.

    A user's revenue in a month is that of their latest event before its end, also in
    months without one.  So it changes only in months where the user has events, and
    totals are running sums of those changes: nothing is carried forward row by row.
    A change counts as new from 0, churned to 0, and else as expansion or contraction.
    """
    value = F.col("user_attributes_mrr_value")
    latest = (gold.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & value.isNotNull())
              .groupBy(F.trim("user_id").alias("user"), F.trunc(F.to_date("ts"), "month").alias("month"))
              .agg(F.max(F.struct("ts", "id", value.alias("now")))["now"].alias("now")))
    zero = F.lit(0).cast("decimal(10,2)")
    before = F.coalesce(F.lag("now").over(Window.partitionBy("user").orderBy("month")), zero)
    rise = F.col("now") - F.col("before")

    def total(condition: Column, amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, amount)), zero).cast("decimal(38,2)")

    changes = latest.withColumn("before", before).groupBy("month").agg(
        F.sum((F.col("now") > 0).cast("int") - (F.col("before") > 0).cast("int")).alias("more_users"),
        total((rise > 0) & (F.col("before") == 0), rise).alias("new_mrr"),
        total((rise > 0) & (F.col("before") != 0), rise).alias("expansion_mrr"),
        total((rise < 0) & (F.col("now") != 0), -rise).alias("contraction_mrr"),
        total((rise < 0) & (F.col("now") == 0), -rise).alias("churned_mrr"))
    # One row per calendar month is left here.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net = F.col("new_mrr") + F.col("expansion_mrr") - F.col("contraction_mrr") - F.col("churned_mrr")
    return changes.select(
        "month", F.sum("more_users").over(so_far).alias("paying_users"),
        F.sum(net).over(so_far).cast("decimal(38,2)").alias("mrr"),
        "new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr")


def purchase_funnel(gold: DataFrame) -> DataFrame:
    """How many sessions of each A/B variant view a page, then fill the cart, then purchase.

    A step is reached by the first event of its type at or after the time of the step
    before.  A session seen in several variants counts in each; events without a time
    make it count but reach nothing.
    """
    events = (gold.where(F.col("metadata_session_id").isNotNull())
              .select("metadata_session_id", F.col("metadata_ab_variant").alias("variant"),
                      F.when(F.col("event_type").isin(FUNNEL_STEPS), F.col("event_type")).alias("event_type"), "ts").distinct())
    visit = Window.partitionBy("metadata_session_id", "variant")
    reached = F.col("event_type") == FUNNEL_STEPS[0]
    for number, event_type in enumerate(FUNNEL_STEPS, 1):
        if number > 1:
            reached = (F.col("event_type") == event_type) & (F.col("ts") >= F.col(f"reached_{number - 1}"))
        events = events.withColumn(f"reached_{number}", F.min(F.when(reached, F.col("ts"))).over(visit))
    steps = [f"reached_{number}" for number in range(1, len(FUNNEL_STEPS) + 1)]
    visits = events.groupBy("metadata_session_id", "variant").agg(*[F.first(step).alias(step) for step in steps])
    counts = visits.groupBy("variant").agg(F.count("*").alias("reached_0"), *[F.count(step).alias(step) for step in steps])
    rows = [F.struct(F.lit(number).alias("step"), F.lit(event_type).alias("event_type"), F.col(f"reached_{number}").alias("sessions"),
                     F.try_divide(F.col(f"reached_{number}").cast("double"), F.col(f"reached_{number - 1}")).alias("step_rate"))
            for number, event_type in enumerate(FUNNEL_STEPS, 1)]
    return counts.select("variant", F.inline(F.array(*rows)))


def ab_test_significance(gold: DataFrame) -> DataFrame:
    """Whether variants A and B differ in the share of users who purchase: a two-proportion z-test.

    Users seen in both variants are left out.  What would need a division by zero is NULL.
    """
    variant = F.col("metadata_ab_variant")
    users = (gold.where(variant.isin("A", "B") & F.col("user_id").isNotNull()).groupBy(F.trim("user_id").alias("user"))
             .agg(F.min(variant).alias("variant"), F.max(variant).alias("other"),
                  F.max(F.coalesce(F.col("event_type") == "purchase", F.lit(False))).alias("purchased"))
             .where("variant = other"))
    counts = users.agg(*[F.count_if(F.expr(condition)).alias(name) for name, condition in [
        ("users_a", "variant = 'A'"), ("users_b", "variant = 'B'"),
        ("purchasers_a", "variant = 'A' AND purchased"), ("purchasers_b", "variant = 'B' AND purchased")]])

    def ratio(a: Column, b: Column) -> Column:
        return F.try_divide(a.cast("double"), b.cast("double"))

    rates = counts.select("*", ratio(F.col("purchasers_a"), F.col("users_a")).alias("rate_a"),
                          ratio(F.col("purchasers_b"), F.col("users_b")).alias("rate_b"))
    share = ratio(F.col("purchasers_a") + F.col("purchasers_b"), F.col("users_a") + F.col("users_b"))
    spread = F.sqrt(share * (1 - share) * (ratio(F.lit(1), F.col("users_a")) + ratio(F.lit(1), F.col("users_b"))))
    tested = rates.withColumn("difference", F.col("rate_b") - F.col("rate_a")).withColumn("z", ratio(F.col("difference"), spread))

    @F.pandas_udf("double")
    def two_sided(z: pd.Series) -> pd.Series:
        # One row; Spark has no normal distribution of its own.
        return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)), na_action="ignore")

    return tested.withColumn("p_value", two_sided("z"))


# The same results in DuckDB SQL over ``gold``, from every user in every month and by joins.
MONTHLY_RECURRING_REVENUE_SQL = """
, known AS (
    SELECT trim(user_id, ' ') AS u, ts, id, user_attributes_mrr_value AS v FROM gold
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND user_attributes_mrr_value IS NOT NULL),
months AS (SELECT DISTINCT date_trunc('month', ts)::DATE AS month FROM known),
held AS (
    SELECT month, u, max({'ts': ts, 'id': id, 'v': v}).v AS v
    FROM months JOIN known ON ts < month + INTERVAL 1 MONTH GROUP BY month, u),
moved AS (SELECT *, coalesce(lag(v) OVER (PARTITION BY u ORDER BY month), 0) AS b FROM held)
SELECT month, count(*) FILTER (WHERE v > 0) AS paying_users, sum(v)::DECIMAL(38,2) AS mrr,
    coalesce(sum(v - b) FILTER (WHERE v > b AND b = 0), 0)::DECIMAL(38,2) AS new_mrr,
    coalesce(sum(v - b) FILTER (WHERE v > b AND b <> 0), 0)::DECIMAL(38,2) AS expansion_mrr,
    coalesce(sum(b - v) FILTER (WHERE v < b AND v <> 0), 0)::DECIMAL(38,2) AS contraction_mrr,
    coalesce(sum(b - v) FILTER (WHERE v < b AND v = 0), 0)::DECIMAL(38,2) AS churned_mrr
FROM moved GROUP BY month"""

PURCHASE_FUNNEL_SQL = """
, visits AS (
    SELECT metadata_session_id AS s, metadata_ab_variant AS v, min(ts) FILTER (WHERE event_type = 'page_view') AS t1
    FROM gold WHERE metadata_session_id IS NOT NULL GROUP BY ALL),
carts AS (
    SELECT s, v, t1, min(ts) AS t2 FROM visits LEFT JOIN gold
    ON metadata_session_id = s AND metadata_ab_variant IS NOT DISTINCT FROM v AND event_type = 'add_to_cart' AND ts >= t1
    GROUP BY ALL),
purchases AS (
    SELECT s, v, t1, t2, min(ts) AS t3 FROM carts LEFT JOIN gold
    ON metadata_session_id = s AND metadata_ab_variant IS NOT DISTINCT FROM v AND event_type = 'purchase' AND ts >= t2
    GROUP BY ALL),
counts AS (SELECT v, count(*) AS n0, count(t1) AS n1, count(t2) AS n2, count(t3) AS n3 FROM purchases GROUP BY v)
SELECT v AS variant, 1 AS step, 'page_view' AS event_type, n1 AS sessions, n1 / nullif(n0, 0) AS step_rate FROM counts
UNION ALL SELECT v, 2, 'add_to_cart', n2, n2 / nullif(n1, 0) FROM counts
UNION ALL SELECT v, 3, 'purchase', n3, n3 / nullif(n2, 0) FROM counts"""
