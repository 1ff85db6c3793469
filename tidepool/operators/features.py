"""Per-user behaviour features for neighbour search and clustering.

One row per distinct ``user_id`` of the gold rows (NULL is one user; ids are
compared exactly).  All raw features come from one pass over gold and two
aggregation levels (``user_aggregates``): every (user, kind, value) triple --
event type, calendar date, device, session, tier, profile country, variant,
source, plus one ``row`` entry carrying the numeric inputs -- is aggregated
once, then folded per user into counts, sums, extremes, distinct counts and
modes.  The first shuffle is keyed by the value too, so the account that
holds a tenth of all rows is spread over many tasks instead of collecting
its sessions in one, and no join is needed.

Modes take the most frequent non-NULL value; ties go to the smallest value by
code point, so reruns are reproducible.

``user_feature_table`` zero-fills the 20 numeric features and one-hot encodes
the modal values over fixed vocabularies (unknown or NULL gives all zeros).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.numeric import safe_ratio

# Fixed one-hot vocabularies: (feature prefix, modal column, values in order).
TIERS = ["free", "starter", "pro", "enterprise"]
COUNTRIES = ["AU", "BR", "CA", "DE", "FR", "GB", "JP", "US"]
VARIANTS = ["A", "B"]
DEVICES = ["mobile_android", "mobile_ios", "tablet", "web"]
SOURCES = ["api", "email", "mobile", "push", "web"]
ONE_HOT_GROUPS = [
    ("tier", "user_tier", TIERS),
    ("country", "user_country", COUNTRIES),
    ("variant", "ab_variant", VARIANTS),
    ("device", "primary_device", DEVICES),
    ("source", "primary_source", SOURCES),
]
ONE_HOT_COLUMNS = [f"{prefix}_{value.lower()}" for prefix, _, values in ONE_HOT_GROUPS
                   for value in values]

# Numeric features in table order, with their types.
NUMERIC_FEATURES = [
    ("total_events", "bigint"), ("unique_event_types", "bigint"), ("days_active", "bigint"),
    ("user_lifespan_days", "bigint"), ("purchase_events", "bigint"),
    ("wishlist_events", "bigint"), ("rating_events", "bigint"), ("total_sessions", "bigint"),
    ("avg_session_duration_ms", "double"), ("max_session_duration_ms", "int"),
    ("total_value", "decimal(38,2)"), ("avg_event_value", "double"),
    ("revenue_per_event", "double"), ("device_types_used", "bigint"),
    ("days_since_last_event", "bigint"), ("account_age_days", "int"),
    ("prev_purchase_count", "int"), ("mrr_value", "double"), ("events_per_day", "double"),
    ("sessions_per_day", "double"),
]
FEATURE_COLUMNS = [name for name, _ in NUMERIC_FEATURES] + ONE_HOT_COLUMNS
MODAL_COLUMNS = ["user_tier", "user_country", "ab_variant", "primary_device", "primary_source"]

# Column groups of the raw feature table, as published one by one.
FEATURE_GROUPS = {
    "engagement": ["total_events", "unique_event_types", "days_active", "user_lifespan_days"],
    "event_mix": ["purchase_events", "wishlist_events", "rating_events"],
    "sessions": ["total_sessions", "avg_session_duration_ms", "max_session_duration_ms"],
    "monetary": ["total_value", "avg_event_value", "revenue_per_event"],
    "device_diversity": ["device_types_used"],
    "recency": ["days_since_last_event", "account_age_days"],
    "account": ["prev_purchase_count", "mrr_value"],
    "frequency": ["events_per_day", "sessions_per_day"],
    "modal": MODAL_COLUMNS,
}

# Categorical kinds counted per user: kind -> gold expression.
_DISTINCT_KINDS = {
    "event_type": "unique_event_types",
    "date": "days_active",
    "device": "device_types_used",
    "session": "total_sessions",
}
_MODAL_KINDS = {
    "tier": "user_tier",
    "ua_country": "user_country",
    "variant": "ab_variant",
    "device": "primary_device",
    "source": "primary_source",
}


def _kind_values() -> list[tuple[str, Column]]:
    return [
        ("event_type", F.col("event_type")),
        ("date", F.to_date("ts").cast("string")),
        ("device", F.col("payload_device_type")),
        ("session", F.col("metadata_session_id")),
        ("tier", F.col("user_attributes_tier")),
        ("ua_country", F.col("user_attributes_country")),
        ("variant", F.col("metadata_ab_variant")),
        ("source", F.col("metadata_source")),
    ]


def _flag(cond: Column) -> Column:
    """1 when ``cond`` holds, else 0 (NULL counts as not holding)."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def _row_inputs() -> dict[str, tuple[Column, list]]:
    """Per-row inputs, carried only by the ``row`` kind, and the aggregates made of each."""
    event = F.col("event_type")
    return {
        "ts": (F.col("ts"), [("first_ts", F.min), ("last_ts", F.max)]),
        "is_purchase": (_flag(event == "purchase"), [("purchase_events", F.sum)]),
        "is_wishlist": (_flag(event.isin("wishlist_add", "wishlist_remove")), [("wishlist_events", F.sum)]),
        "is_rating": (_flag(event == "rating"), [("rating_events", F.sum)]),
        "duration": (F.col("payload_duration_ms"),
                     [("dur_sum", F.sum), ("dur_n", F.count), ("max_session_duration_ms", F.max)]),
        "amount": (F.col("payload_value"), [("amount_sum", F.sum), ("amount_n", F.count)]),
        "signup_age": (F.col("user_attributes_signup_days_ago"), [("account_age_days", F.max)]),
        "prev_purchases": (F.col("payload_previous_purchase_count"), [("prev_purchase_count", F.max)]),
        "mrr": (F.col("user_attributes_mrr_value"), [("mrr_sum", F.sum), ("mrr_n", F.count)]),
    }


# Inputs and kinds that features are made of, beside the kinds named above.
_FEATURE_INPUTS = {
    "user_lifespan_days": ["ts"], "days_since_last_event": ["ts"], "events_per_day": ["ts"],
    "sessions_per_day": ["ts", "session"],
    "purchase_events": ["is_purchase"], "wishlist_events": ["is_wishlist"], "rating_events": ["is_rating"],
    "avg_session_duration_ms": ["duration"], "max_session_duration_ms": ["duration"],
    "total_value": ["amount"], "avg_event_value": ["amount"], "revenue_per_event": ["amount"],
    "account_age_days": ["signup_age"], "prev_purchase_count": ["prev_purchases"], "mrr_value": ["mrr"],
}


def _needed(columns: list[str]) -> set[str]:
    """The inputs and kinds that the given raw features are made of."""
    by_kind = [(name, kind) for kinds in (_DISTINCT_KINDS, _MODAL_KINDS) for kind, name in kinds.items()]
    return ({part for name in columns for part in _FEATURE_INPUTS.get(name, [])}
            | {kind for name, kind in by_kind if name in columns})


def _long_rows(gold: DataFrame, needed: set[str]) -> DataFrame:
    """Each gold row as one ``row`` entry (numeric inputs) plus one entry per
    needed categorical kind with a non-NULL value."""
    inputs = {name: column for name, (column, _) in _row_inputs().items() if name in needed}
    types = dict(gold.select(*[c.alias(n) for n, c in inputs.items()]).dtypes)
    empty = [F.lit(None).cast(types[n]).alias(n) for n in inputs]
    entries = [F.struct(F.lit("row").alias("kind"), F.lit(None).cast("string").alias("value"),
                        *[c.alias(n) for n, c in inputs.items()])]
    entries += [F.struct(F.lit(kind).alias("kind"), value.alias("value"), *empty)
                for kind, value in _kind_values() if kind in needed]
    long = gold.select("user_id", F.inline(F.array(*entries)))
    return long.where((F.col("kind") == "row") | F.col("value").isNotNull())


def user_aggregates(gold: DataFrame, columns: list[str]) -> DataFrame:
    """The per-user aggregates that the raw features ``columns`` need, from one pass over gold.

    Level one groups by (user, kind, value): categorical values are counted
    once per user, and the ``row`` kind accumulates the numeric inputs.  The
    shuffle is keyed by the value too, so a user with a huge number of
    sessions or days is spread over many tasks, and the one-per-user ``row``
    group ships a single partial row per map task.  Level two folds the
    groups per user into counts, sums, extremes, distinct counts and modes.
    Gold columns that no wanted feature is made of are not read.
    """
    needed = _needed(columns)
    made = [(name, aggregate, source) for source, (_, aggregates) in _row_inputs().items() if source in needed
            for name, aggregate in aggregates]
    level1 = _long_rows(gold, needed).groupBy("user_id", "kind", "value").agg(
        F.count(F.lit(1)).alias("n"), *[aggregate(source).alias(name) for name, aggregate, source in made])
    aggs = [F.sum(F.when(F.col("kind") == "row", F.col("n"))).alias("total_events")]
    # Counts of level one add up.
    aggs += [(F.sum if aggregate is F.count else aggregate)(name).alias(name) for name, aggregate, _ in made]
    aggs += [F.count_if(F.col("kind") == kind).alias(name) for kind, name in _DISTINCT_KINDS.items() if kind in needed]
    for kind, name in _MODAL_KINDS.items():
        if kind in needed:
            best = F.min(F.when(F.col("kind") == kind,
                                F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("v"))))
            aggs.append(best.getField("v").alias(name))
    return level1.groupBy("user_id").agg(*aggs)


def raw_user_features(gold: DataFrame, as_of: date | None = None, columns: list[str] | None = None) -> DataFrame:
    """Raw (un-filled) features and modal values, one row per user: all, or only ``columns``.

    ``as_of`` is the date recency is measured to; the session's current date
    when omitted.
    """
    columns = columns or [*(name for name, _ in NUMERIC_FEATURES), *MODAL_COLUMNS]
    today = F.lit(as_of) if as_of is not None else F.current_date()
    lifespan = (F.datediff(F.to_date("last_ts"), F.to_date("first_ts")) + 1).cast("long")
    total_value = F.col("amount_sum").cast("decimal(38,2)")
    made = {
        "user_lifespan_days": lifespan,
        "avg_session_duration_ms": safe_ratio(F.col("dur_sum"), F.col("dur_n")),
        "total_value": total_value,
        "avg_event_value": safe_ratio(F.col("amount_sum"), F.col("amount_n")),
        "revenue_per_event": safe_ratio(total_value, F.col("total_events")),
        "days_since_last_event": F.datediff(today, F.to_date("last_ts")).cast("long"),
        "mrr_value": safe_ratio(F.col("mrr_sum"), F.col("mrr_n")),
        "events_per_day": safe_ratio(F.col("total_events"), lifespan),
        "sessions_per_day": safe_ratio(F.col("total_sessions"), lifespan),
    }
    return user_aggregates(gold, columns).select(
        "user_id", *[made.get(name, F.col(name)).alias(name) for name in columns])


def feature_group(gold: DataFrame, group: str, as_of: date | None = None) -> DataFrame:
    """``user_id`` and one published column group of the raw features."""
    return raw_user_features(gold, as_of, FEATURE_GROUPS[group])


def one_hot(raw: DataFrame) -> DataFrame:
    """``user_id`` and the 23 0/1 flags of the modal values."""
    return raw.select("user_id", *_one_hot_columns())


def _one_hot_columns() -> list[Column]:
    cols = []
    for prefix, modal, values in ONE_HOT_GROUPS:
        for value in values:
            cols.append(F.when(F.col(modal) == value, 1).otherwise(0)
                        .alias(f"{prefix}_{value.lower()}"))
    return cols


def user_feature_table(gold: DataFrame, as_of: date | None = None,
                       ordered: bool = True) -> DataFrame:
    """The 44-column feature table (user_id + 20 numeric + 23 flags).

    Numeric NULLs become 0; the modal strings are replaced by their flags.
    ``ordered`` sorts by user_id (code point order, NULL last) as the table is
    stored; jobs that only consume the rows skip that global sort.
    """
    raw = raw_user_features(gold, as_of)
    filled = []
    for name, type_name in NUMERIC_FEATURES:
        filled.append(F.coalesce(F.col(name), F.lit(0).cast(type_name)).alias(name))
    table = raw.select("user_id", *filled, *_one_hot_columns())
    return table.orderBy(F.col("user_id").asc_nulls_last()) if ordered else table


# Reference SQL (DuckDB) for the raw features over a ``gold`` relation, with
# the same mode tie rule (most rows, then the smallest value).  Uses the
# ``as_of`` date 2025-07-01.
def _modal_sql(column: str, alias: str) -> str:
    return f"""{alias} AS (
  SELECT user_id, {column} AS {alias} FROM (
    SELECT user_id, {column}, ROW_NUMBER() OVER (PARTITION BY user_id
           ORDER BY COUNT(*) DESC, {column}) AS rn
    FROM gold WHERE {column} IS NOT NULL GROUP BY user_id, {column}) WHERE rn = 1)"""


RAW_USER_FEATURES_SQL = (
    "WITH " + ",\n".join(_modal_sql(c, a) for c, a in [
        ("user_attributes_tier", "user_tier"), ("user_attributes_country", "user_country"),
        ("metadata_ab_variant", "ab_variant"), ("payload_device_type", "primary_device"),
        ("metadata_source", "primary_source")]) + """,
base AS (
  SELECT user_id, COUNT(*) AS total_events, COUNT(DISTINCT event_type) AS unique_event_types,
         COUNT(DISTINCT CAST(ts AS DATE)) AS days_active,
         DATEDIFF('day', MIN(ts), MAX(ts)) + 1 AS user_lifespan_days,
         COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchase_events,
         COUNT(*) FILTER (WHERE event_type IN ('wishlist_add', 'wishlist_remove')) AS wishlist_events,
         COUNT(*) FILTER (WHERE event_type = 'rating') AS rating_events,
         COUNT(DISTINCT metadata_session_id) AS total_sessions,
         CAST(SUM(payload_duration_ms) AS DOUBLE) / NULLIF(COUNT(payload_duration_ms), 0)
           AS avg_session_duration_ms,
         MAX(payload_duration_ms) AS max_session_duration_ms,
         CAST(SUM(payload_value) AS DECIMAL(38,2)) AS total_value,
         CAST(SUM(payload_value) AS DOUBLE) / NULLIF(COUNT(payload_value), 0) AS avg_event_value,
         CAST(SUM(payload_value) AS DOUBLE) / COUNT(*) AS revenue_per_event,
         COUNT(DISTINCT payload_device_type) AS device_types_used,
         DATEDIFF('day', MAX(ts), DATE '2025-07-01') AS days_since_last_event,
         MAX(user_attributes_signup_days_ago) AS account_age_days,
         MAX(payload_previous_purchase_count) AS prev_purchase_count,
         CAST(SUM(user_attributes_mrr_value) AS DOUBLE)
           / NULLIF(COUNT(user_attributes_mrr_value), 0) AS mrr_value,
         COUNT(*) / (DATEDIFF('day', MIN(ts), MAX(ts)) + 1) AS events_per_day,
         COUNT(DISTINCT metadata_session_id) / (DATEDIFF('day', MIN(ts), MAX(ts)) + 1)
           AS sessions_per_day
  FROM gold GROUP BY user_id)
SELECT b.*, t.user_tier, c.user_country, v.ab_variant, d.primary_device, s.primary_source
FROM base b
LEFT JOIN user_tier t ON b.user_id IS NOT DISTINCT FROM t.user_id
LEFT JOIN user_country c ON b.user_id IS NOT DISTINCT FROM c.user_id
LEFT JOIN ab_variant v ON b.user_id IS NOT DISTINCT FROM v.user_id
LEFT JOIN primary_device d ON b.user_id IS NOT DISTINCT FROM d.user_id
LEFT JOIN primary_source s ON b.user_id IS NOT DISTINCT FROM s.user_id""")


def _one_hot_sql() -> str:
    return ", ".join(
        f"CASE WHEN {modal} = '{value}' THEN 1 ELSE 0 END AS {prefix}_{value.lower()}"
        for prefix, modal, values in ONE_HOT_GROUPS for value in values)


def feature_group_sql(group: str) -> str:
    """Reference SQL (DuckDB) for one column group, over a ``raw`` relation."""
    return f"SELECT user_id, {', '.join(FEATURE_GROUPS[group])} FROM raw"


ONE_HOT_SQL = f"SELECT user_id, {_one_hot_sql()} FROM raw"

USER_FEATURE_TABLE_SQL = (
    "SELECT user_id, "
    + ", ".join(f"COALESCE({name}, CAST(0 AS {type_name.upper()})) AS {name}"
                for name, type_name in NUMERIC_FEATURES)
    + f", {_one_hot_sql()} FROM raw")
