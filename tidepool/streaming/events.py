"""Structured Streaming versions of the event jobs.

The operational events table is read as a stream of rows in id order (a file
source over its exported files here; a change feed in a deployment).  Every
query keeps its progress -- and, where it aggregates, its state -- under its
checkpoint folder, so a stopped query resumes without losing or repeating
rows.

Aggregations that must count every row however late it arrives cannot use a
watermark to finish windows, and exact distinct counts are not streaming
aggregates.  They are therefore split into a keyed streaming aggregate that
Spark keeps in its state store (one small row per key, e.g. (hour, event
type, user)) and written in update mode by ``foreachBatch`` to a change log
partitioned by batch id.  A replayed batch writes a new attempt folder with
the same rows and readers use the newest attempt of each batch, so the log
is exactly-once without deleting anything.  The current result is the newest version of each
key, folded by an ordinary aggregation -- which also turns per-user keys
into exact distinct-user counts.
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.numeric import round2
from tidepool.operators import carts, flatten, metrics
from tidepool.operators.ordering import late_events, sessionize
from tidepool.sources.lake import Lake
from tidepool.sources.tables import SOURCE_EVENTS_SCHEMA

log = logging.getLogger(__name__)


# -- source and running ---------------------------------------------------------

def read_event_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the events table from a Parquet folder or a single Parquet file.

    The declared schema is imposed (streams do not infer).  A single file is
    addressed by a glob that matches exactly it, since file streams watch
    folders.
    """
    reader = spark.readStream.schema(SOURCE_EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not path.endswith("/"):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- appends ------------------------------------------------------------------

def start_bronze_append(stream: DataFrame, lake: Lake, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append every row, unchanged, to a lake table, which is created or widened if need be.

    Each micro-batch is one append, labelled with the query's id and the batch's number:
    a batch that is replayed after a failure is not appended again.
    """
    if not lake.create_if_missing(table, stream.schema):
        known = set(lake.schema(table).names)
        lake.add_columns(table, [field for field in stream.schema if field.name not in known])

    def append(batch: DataFrame, batch_id: int) -> None:
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        lake.append_once(table, batch, f"{query_id}-{batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_gold_events(stream: DataFrame, sink_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Flatten rows into gold columns (plus ``app_version``) as they arrive."""
    gold = flatten.gold_events(stream, extra=["app_version"])
    writer = (gold.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink_path)


# -- keyed aggregates through a change log ---------------------------------------

def attempt_path(base: str, batch_id: int) -> str:
    """A new folder for one attempt at one micro-batch (attempts sort by time)."""
    return f"{base}/batch_id={batch_id}/attempt=a{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows written under ``path``, taking only the newest attempt of each batch.

    A batch replayed after a failure writes again to a new attempt folder;
    both attempts hold the same rows, and readers use one of them.  The short list
    of attempts goes to the rows: a batch may be the whole table, too much for the
    one task that would get all rows of an attempt in a shuffle.
    """
    rows = spark.read.parquet(path)
    newest = rows.select("batch_id", "attempt").distinct().groupBy("batch_id").agg(
        F.max("attempt").alias("attempt"))
    return rows.join(F.broadcast(newest), ["batch_id", "attempt"], "left_semi").drop("attempt")


def _write_changes(changes_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(attempt_path(changes_path, batch_id))
    return write


def start_keyed_aggregate(stream: DataFrame, keys: list[Column], aggs: list[Column],
                          changes_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Maintain ``groupBy(keys).agg(aggs)`` in the state store; log updated keys."""
    updated = stream.groupBy(*keys).agg(*aggs)
    writer = (updated.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_write_changes(changes_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_per_key(spark: SparkSession, changes_path: str, keys: list[str]) -> DataFrame:
    """The newest logged version of every key (keys compared NULL-equal)."""
    log_df = read_batches(spark, changes_path)
    values = [c for c in log_df.columns if c not in keys and c != "batch_id"]
    newest = log_df.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _gold_stream(stream: DataFrame) -> DataFrame:
    return flatten.gold_events(stream)


HOURLY_KEYS = ["window_start", "event_type", "user_id"]


def start_hourly_event_counts(stream: DataFrame, changes_path: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Per (clock hour, event type, user): rows and value, kept current."""
    gold = _gold_stream(stream).where(F.col("ts").isNotNull())
    keys = [F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("window_start"),
            F.col("event_type"), F.col("user_id")]
    aggs = [F.count(F.lit(1)).alias("events"), F.sum("payload_value").alias("value")]
    return start_keyed_aggregate(gold, keys, aggs, changes_path, checkpoint, available_now)


def hourly_event_counts(spark: SparkSession, changes_path: str) -> DataFrame:
    """Hourly events, exact distinct users and value per event type."""
    per_user = latest_per_key(spark, changes_path, HOURLY_KEYS)
    return (per_user.groupBy("window_start", "event_type")
            .agg(F.sum("events").cast("long").alias("events"),
                 F.count("user_id").alias("users"),
                 F.sum("value").cast("decimal(38,2)").alias("value")))


REVENUE_KEYS = ["tier", "user_id"]


def start_revenue_by_tier(stream: DataFrame, changes_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Per (profile tier, user): rows and MRR sum and count, kept current."""
    gold = _gold_stream(stream)
    mrr = F.col("user_attributes_mrr_value")
    keys = [F.col("user_attributes_tier").alias("tier"), F.col("user_id")]
    aggs = [F.count(F.lit(1)).alias("events"), F.sum(mrr).alias("mrr_sum"),
            F.count(mrr).alias("mrr_count")]
    return start_keyed_aggregate(gold, keys, aggs, changes_path, checkpoint, available_now)


def revenue_by_tier(spark: SparkSession, changes_path: str) -> DataFrame:
    """The revenue-by-tier metric over every row the stream has seen."""
    per_user = latest_per_key(spark, changes_path, REVENUE_KEYS)
    out = per_user.groupBy("tier").agg(
        F.count("user_id").alias("unique_users"),
        F.sum("mrr_sum").cast("decimal(38,2)").alias("total_mrr"),
        F.try_divide(F.sum("mrr_sum").cast("double"), F.sum("mrr_count")).alias("avg_mrr_per_user"),
        F.sum("events").cast("long").alias("total_events"))
    return out.orderBy(*metrics.revenue_by_tier_order())


# What each metric table is grouped by, and which columns it has beside events and users.
METRIC_TABLES = {
    "revenue_by_tier": ("user_attributes_tier", ["total_mrr", "avg_mrr"]),
    "engagement_by_device": ("payload_device_type", ["unique_sessions", "avg_event_value", "avg_duration_ms", "total_value"]),
    "ab_variant_performance": ("metadata_ab_variant", ["unique_sessions", "avg_event_value", "avg_duration_ms"]),
    "page_performance": ("payload_page", ["unique_sessions", "avg_event_value", "avg_duration_ms", "total_value"]),
    "user_lifecycle": ("cohort", ["unique_sessions", "avg_event_value", "avg_mrr"]),
}
METRIC_KEYS = ["table_name", "group_value", "event_type", "kind", "member"]


def start_metric_tables(stream: DataFrame, changes_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """State of all five metric tables: one small row per group and user or session.

    Each event counts once in every table, under its user; its session is only
    noted.  So the rows of a group give exact distinct counts and sums.
    """
    age = F.col("user_attributes_signup_days_ago")
    gold = _gold_stream(stream).withColumn("cohort", F.when(age.isNotNull(), metrics.signup_cohort(age)))
    groups = F.array(*[F.struct(
        F.lit(name).alias("table_name"), F.col(group).alias("group_value"),
        (F.col("event_type") if name == "ab_variant_performance" else F.lit(None).cast("string")).alias("event_type"))
        for name, (group, _) in METRIC_TABLES.items()])
    amounts = {"value": F.col("payload_value"), "duration": F.col("payload_duration_ms"), "mrr": F.col("user_attributes_mrr_value")}
    types = dict(gold.select(*[amount.alias(name) for name, amount in amounts.items()]).dtypes)
    members = F.array(
        F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("member"), F.lit(1).alias("event"),
                 *[amount.alias(name) for name, amount in amounts.items()]),
        F.struct(F.lit("session").alias("kind"), F.col("metadata_session_id").alias("member"), F.lit(0).alias("event"),
                 *[F.lit(None).cast(types[name]).alias(name) for name in amounts]))
    rows = (gold.select(groups.alias("groups"), F.inline(members)).where("kind = 'user' OR member IS NOT NULL")
            .select(F.inline("groups"), "kind", "member", "event", *amounts)
            .where("table_name <> 'user_lifecycle' OR group_value IS NOT NULL")
            .where("table_name <> 'revenue_by_tier' OR kind = 'user'"))
    aggs = [F.sum("event").alias("events")]
    aggs += [make(name).alias(f"{name}_{label}") for name in amounts for label, make in (("sum", F.sum), ("count", F.count))]
    return start_keyed_aggregate(rows, [F.col(key) for key in METRIC_KEYS], aggs, changes_path, checkpoint, available_now)


def metric_tables(spark: SparkSession, changes_path: str) -> DataFrame:
    """The five metric tables over every row the stream has seen, stacked."""
    def mean(name: str) -> Column:
        return F.try_divide(F.sum(f"{name}_sum").cast("double"), F.sum(f"{name}_count"))

    latest = latest_per_key(spark, changes_path, METRIC_KEYS)
    of_table = {
        "unique_sessions": F.count(F.when(F.col("kind") == "session", F.col("member"))),
        "avg_event_value": round2(mean("value")), "avg_duration_ms": round2(mean("duration")),
        "total_value": F.sum("value_sum").cast("decimal(38,2)"), "total_mrr": F.sum("mrr_sum").cast("decimal(38,2)"),
        "avg_mrr": mean("mrr")}
    found = latest.groupBy("table_name", "group_value", "event_type").agg(
        F.sum("events").cast("long").alias("total_events"),
        F.count(F.when(F.col("kind") == "user", F.col("member"))).alias("unique_users"),
        *[total.alias(name) for name, total in of_table.items()])
    # Revenue per tier has an unrounded mean, revenue per cohort a rounded one.
    found = found.withColumn("avg_mrr", F.when(F.col("table_name") == "user_lifecycle", round2(F.col("avg_mrr"))).otherwise(F.col("avg_mrr")))
    has = {name: [table for table, (_, columns) in METRIC_TABLES.items() if name in columns] for name in of_table}
    return found.select("table_name", "group_value", "event_type", "total_events", "unique_users",
                        *[F.when(F.col("table_name").isin(has[name]), F.col(name)).alias(name) for name in of_table])


RESEND_KEYS = ["user_id", "event_type", "ts", "payload", "metadata", "user_attributes"]


def start_dedup_retries(stream: DataFrame, changes_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Per resend group (six content columns): the copy with the smallest id so far."""
    row = F.struct(*[F.col(c) for c in SOURCE_EVENTS_SCHEMA.fieldNames()])
    keys = [F.col(c) for c in RESEND_KEYS]
    aggs = [F.min_by(row, F.col("id")).alias("first")]
    return start_keyed_aggregate(stream, keys, aggs, changes_path, checkpoint, available_now)


def deduplicated_events(spark: SparkSession, changes_path: str) -> DataFrame:
    """One row per resend group, the first (smallest id) copy, all eight columns."""
    log_df = read_batches(spark, changes_path)
    first = log_df.groupBy(*RESEND_KEYS).agg(F.min_by(F.col("first"), F.col("first.id")).alias("r"))
    return first.select(*[F.col(f"r.{c}").alias(c) for c in SOURCE_EVENTS_SCHEMA.fieldNames()])


CART_KEYS = ["user_id", "event_type", "ts", "content"]


def start_cart_events(stream: DataFrame, changes_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Adds to carts and purchases, each once however often it is sent, kept in the state store.

    All other events share one row without keys, which tells the latest time seen.
    """
    content = F.sha2(F.to_json(F.struct("payload", "metadata", "user_attributes")), 256)
    gold = flatten.gold_events(stream.withColumn("content", content), extra=["content"])
    gold = gold.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    keys = [F.when(F.col("event_type").isin("add_to_cart", "purchase"), F.col(key)).alias(key) for key in CART_KEYS]
    aggs = [F.max("payload_value").alias("value"), F.max("ts").alias("latest")]
    return start_keyed_aggregate(gold, keys, aggs, changes_path, checkpoint, available_now)


def abandoned_carts(spark: SparkSession, changes_path: str) -> DataFrame:
    """Carts left without a purchase, by all events the stream has seen."""
    seen = latest_per_key(spark, changes_path, CART_KEYS)
    return carts.abandoned_carts(seen.where("event_type IS NOT NULL"), read_batches(spark, changes_path).agg(F.max("latest")).first()[0])


# -- order-dependent jobs over landed rows ---------------------------------------

def start_landing(stream: DataFrame, columns: list[str], sink_path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Land the given columns of every row (exactly once) for order-dependent jobs."""
    writer = (stream.select(*columns).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink_path)


def session_windows(spark: SparkSession, landed_path: str, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per user from the landed rows (late rows merge sessions)."""
    rows = spark.read.parquet(landed_path)
    return sessionize(rows.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()),
                      gap_minutes)


def start_late_event_detection(stream: DataFrame, sink_path: str, state_path: str,
                               checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Flag rows more than an hour behind the latest ts seen at a smaller id.

    The running maximum is carried between micro-batches in ``state_path``
    (one row per batch, beside the checkpoint): batch n reads the state of the
    batches before it and writes its own, so a replayed batch recomputes the
    same result into a new attempt folder.  Within a batch the scan is
    parallel (``late_events``).
    """
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        carried = None
        if batch_id > 0 and _exists(spark, state_path):
            carried = (read_batches(spark, state_path).where(F.col("batch_id") < batch_id)
                       .agg(F.max_by("running_max", "batch_id")).first()[0])
        rows = batch.select("id", "ts").persist()
        late_events(rows, carried).write.mode("errorifexists").parquet(
            attempt_path(sink_path, batch_id))
        newest = rows.agg(F.max("ts")).first()[0]
        running = max([v for v in (carried, newest) if v is not None], default=None)
        spark.createDataFrame([(running,)], "running_max timestamp_ntz").write.mode(
            "errorifexists").parquet(attempt_path(state_path, batch_id))
        rows.unpersist()

    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(process))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def late_event_rows(spark: SparkSession, sink_path: str) -> DataFrame:
    return read_batches(spark, sink_path).drop("batch_id")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


# Reference SQL (DuckDB) for the final results of the streams over the table
# events_rich_source.
def _gold_of_source(extra: tuple[str, ...] = ()) -> str:
    return flatten.gold_sql_over("events_rich_source", extra)


STREAM_BRONZE_APPEND_SQL = "SELECT * FROM events_rich_source"

STREAM_GOLD_EVENTS_SQL = _gold_of_source(("app_version",))

STREAM_HOURLY_EVENT_COUNTS_SQL = f"""
WITH gold AS ({_gold_of_source()})
SELECT CAST(date_trunc('hour', ts) AS TIMESTAMP) AS window_start, event_type, COUNT(*) AS events,
       COUNT(DISTINCT user_id) AS users, CAST(SUM(payload_value) AS DECIMAL(38,2)) AS value
FROM gold WHERE ts IS NOT NULL GROUP BY 1, 2"""

STREAM_REVENUE_BY_TIER_SQL = f"WITH gold AS ({_gold_of_source()}) {metrics.REVENUE_BY_TIER_SQL}"

STREAM_INCREMENTAL_METRICS_REFRESH_SQL = f"""
WITH gold AS ({_gold_of_source()})
SELECT 'revenue_by_tier' AS table_name, tier AS group_value, NULL::VARCHAR AS event_type, total_events, unique_users,
       NULL::BIGINT AS unique_sessions, NULL::DOUBLE AS avg_event_value, NULL::DOUBLE AS avg_duration_ms,
       NULL::DECIMAL(38,2) AS total_value, total_mrr, avg_mrr_per_user AS avg_mrr FROM ({metrics.REVENUE_BY_TIER_SQL})
UNION ALL SELECT 'engagement_by_device', device, NULL, total_events, unique_users, unique_sessions, avg_event_value,
       avg_session_duration_ms, total_event_value, NULL, NULL FROM ({metrics.ENGAGEMENT_BY_DEVICE_SQL})
UNION ALL SELECT 'ab_variant_performance', variant, event_type, event_count, unique_users, unique_sessions, avg_event_value,
       avg_duration_ms, NULL, NULL, NULL FROM ({metrics.AB_VARIANT_PERFORMANCE_SQL})
UNION ALL SELECT 'page_performance', page, NULL, total_events, unique_users, unique_sessions, avg_event_value,
       avg_duration_ms, total_value_generated, NULL, NULL FROM ({metrics.PAGE_PERFORMANCE_SQL})
UNION ALL SELECT 'user_lifecycle', user_age_cohort, NULL, total_events, unique_users, total_sessions, avg_event_value,
       NULL, NULL, NULL, avg_mrr FROM ({metrics.USER_LIFECYCLE_SQL})"""

STREAM_DEDUP_RETRIES_SQL = """
SELECT id, user_id, event_type, ts, payload, metadata, user_attributes, app_version FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, event_type, ts, payload, metadata,
                               user_attributes ORDER BY id) AS rn
  FROM events_rich_source) WHERE rn = 1"""

STREAM_ABANDONED_CARTS_SQL = (f"WITH d AS ({STREAM_DEDUP_RETRIES_SQL}), gold AS ({flatten.gold_sql_over('d')}) "
                              f"{carts.ABANDONED_CARTS_SQL}")

STREAM_SESSION_WINDOWS_SQL = """
WITH r AS (SELECT user_id, ts, event_type, LAG(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev
           FROM events_rich_source WHERE user_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT *, SUM(CASE WHEN prev IS NULL OR ts > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM r)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM f GROUP BY user_id, sid"""

LATE_EVENT_DETECTION_SQL = """
SELECT id, ts, prior_max, (epoch_us(prior_max) - epoch_us(ts)) // 1000000 AS lateness_seconds
FROM (SELECT id, ts, MAX(ts) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS prior_max FROM events_rich_source)
WHERE ts IS NOT NULL AND ts < prior_max - INTERVAL 1 HOUR"""
