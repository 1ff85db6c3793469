"""Order-dependent jobs as parallel prefix scans.

Both jobs look at "the previous row" in some order -- a user's previous event
in time (sessions) or the largest time seen at a smaller id (late events).  A
window partitioned by the user alone would put the account that holds a
tenth of all rows on one task, and an unpartitioned window puts everything on
one task.  Instead rows are cut into buckets (a user's clock hour; a range
of ids), each bucket is scanned on its own, and the value carried in from
earlier buckets comes from a tiny per-bucket summary -- the textbook
two-level prefix scan.  Per-task work is bounded by the bucket size.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(rows: DataFrame, gap_minutes: int = 30, user: str = "user_id",
               ts: str = "ts", bucket_unit: str = "hour") -> DataFrame:
    """Sessions per user: a row more than ``gap_minutes`` after the user's
    previous row starts a new session (a gap of exactly the limit does not).

    ``rows`` needs ``user``, ``ts`` and ``event_type`` without NULL user or ts.
    Rows are scanned in (user, ``bucket_unit``) buckets, so the largest task
    holds one user's rows of one hour, however active that user is.
    Returns (user_id, session_start, session_end, events, purchases).
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    base = rows.select(F.col(user).alias("user_id"), F.col(ts).alias("ts"),
                       F.coalesce(F.col("event_type") == "purchase", F.lit(False)).alias("buy"),
                       F.date_trunc(bucket_unit, ts).alias("bucket"))
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("ts")
    across = Window.partitionBy("user_id").orderBy("bucket")

    # The latest time of the user's previous non-empty bucket.
    last_before = (base.groupBy("user_id", "bucket").agg(F.max("ts").alias("last_ts"))
                   .withColumn("prev_bucket_last", F.lag("last_ts").over(across))
                   .select("user_id", "bucket", "prev_bucket_last"))
    prev = F.coalesce(F.lag("ts").over(in_bucket), F.col("prev_bucket_last"))
    flagged = (base.join(last_before, ["user_id", "bucket"])
               .withColumn("starts", prev.isNull() | (F.col("ts") > prev + gap)))

    # Start of the session a row belongs to: the latest start at or before it,
    # carried in from earlier buckets when the bucket opens mid-session.
    start_before = (flagged.groupBy("user_id", "bucket")
                    .agg(F.max(F.when(F.col("starts"), F.col("ts"))).alias("last_start"))
                    .withColumn("carried_start", F.max("last_start").over(
                        across.rowsBetween(Window.unboundedPreceding, -1)))
                    .select("user_id", "bucket", "carried_start"))
    # A range frame includes rows with an equal ts, so ties cannot hide a start.
    running = F.max(F.when(F.col("starts"), F.col("ts"))).over(
        in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    assigned = (flagged.join(start_before, ["user_id", "bucket"])
                .withColumn("session_start", F.coalesce(running, F.col("carried_start"))))
    return (assigned.groupBy("user_id", "session_start")
            .agg(F.max("ts").alias("session_end"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if("buy").alias("purchases")))


def late_events(rows: DataFrame, carried_max: datetime | None = None,
                lateness: str = "1 HOUR", rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Rows more than ``lateness`` behind the largest ts at a smaller id.

    ``rows`` holds ``id`` and ``ts``; ``carried_max`` is the largest ts of rows
    before all of them (from earlier micro-batches).  NULL ts rows are never
    flagged and do not raise the maximum.  Returns (id, ts, prior_max,
    lateness_seconds) with lateness in whole seconds, rounded down.
    """
    stats = rows.agg(F.min("id").alias("lo"), F.max("id").alias("hi"),
                     F.count(F.lit(1)).alias("n")).first()
    if not stats["n"]:
        return rows.sparkSession.createDataFrame(
            [], "id bigint, ts timestamp_ntz, prior_max timestamp_ntz, lateness_seconds bigint")
    buckets = max(1, math.ceil(stats["n"] / rows_per_bucket))
    span = stats["hi"] - stats["lo"] + 1
    bucketed = rows.withColumn(
        "bucket", F.floor((F.col("id") - F.lit(stats["lo"])) * F.lit(buckets) / F.lit(span))
        .cast("long"))
    # One row per bucket: the largest ts of all earlier buckets.
    before = (bucketed.groupBy("bucket").agg(F.max("ts").alias("bucket_max"))
              .withColumn("earlier_max", F.max("bucket_max").over(
                  Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)))
              .select("bucket", "earlier_max"))
    within = F.max("ts").over(Window.partitionBy("bucket").orderBy("id")
                              .rowsBetween(Window.unboundedPreceding, -1))
    carried = (F.lit(carried_max.isoformat(sep=" ")).cast("timestamp_ntz")
               if carried_max is not None else F.lit(None).cast("timestamp_ntz"))
    scanned = (bucketed.join(F.broadcast(before), "bucket")
               .withColumn("prior_max", F.greatest(carried, F.col("earlier_max"), within)))
    late = scanned.where(F.col("ts").isNotNull()
                         & (F.col("ts") < F.col("prior_max") - F.expr(f"INTERVAL {lateness}")))
    return late.select("id", "ts", "prior_max",
                       F.expr("timestampdiff(SECOND, ts, prior_max)").cast("long")
                       .alias("lateness_seconds"))
