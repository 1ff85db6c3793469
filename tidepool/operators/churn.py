"""How likely users are to stay away, learned from what users did before."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AWAY_DAYS = 30


def active_days(events: DataFrame, until: date) -> DataFrame:
    """user_id (without outer spaces), day and number of events, for all days before ``until``."""
    known = events.where(F.col("user_id").isNotNull() & (F.col("ts") < F.lit(until).cast("timestamp_ntz")))
    return known.groupBy(F.trim("user_id").alias("user_id"), F.to_date("ts").alias("day")).agg(F.count("*").alias("events"))


def behaviour(days: DataFrame, until: date) -> DataFrame:
    """What each user did before ``until``, and whether nothing followed (``away``, 0 or 1)."""
    ago = F.date_diff(F.lit(until), F.col("day"))
    before = ago > 0
    measures = {
        "events": F.sum(F.when(before, F.col("events"))), "days": F.count(F.when(before, True)),
        "last": F.min(F.when(before, ago)), "first": F.max(ago),
        **{f"events_{n}": F.sum(F.when(before & (ago <= n), F.col("events")).otherwise(0)) for n in (7, 30, 90)}}
    users = days.groupBy("user_id").agg((F.min(ago) > 0).cast("double").alias("away"),
                                        *[F.log1p(value).alias(name) for name, value in measures.items()])
    return users.where("first > 0")


def churn_prediction(events: DataFrame, as_of: date) -> DataFrame:
    """For every user seen before ``as_of``, the chance of no event in the next 30 days.

    A logistic regression learns from the users of 30 days before ``as_of``, of whom it
    is known by then who came back.  Where all of them did the same, or there are none,
    everyone gets their share, counted with one more user of either kind.  Rows without
    a user or a time, and those from ``as_of`` on, have no influence.
    """
    days = active_days(events, as_of)
    known = behaviour(days, as_of - timedelta(days=AWAY_DAYS))
    users, away = known.agg(F.count("*"), F.coalesce(F.sum("away"), F.lit(0.0))).first()
    scored = behaviour(days, as_of)
    if away in (0, users):
        return scored.select("user_id", F.lit((away + 1) / (users + 2)).alias("churn_probability"))
    measures = [name for name in known.columns if name not in ("user_id", "away")]
    vectors = VectorAssembler(inputCols=measures, outputCol="features").transform(known)
    model = LogisticRegression(labelCol="away", regParam=0.001).fit(vectors.select("features", "away"))
    # Applied as an expression: the model itself holds on to the session, which may not be sent to tasks.
    odds = sum((F.col(name) * float(weight) for name, weight in zip(measures, model.coefficients)), F.lit(model.intercept))
    return scored.select("user_id", (1 / (1 + F.exp(-odds))).alias("churn_probability"))
