"""Gold layer: one typed, flat row per stored event.

``gold_events`` turns the lake copy's seven columns into the 21 gold columns:
``id`` as int (an id outside int fails the job), ``user_id``, ``event_type``
and ``ts`` unchanged, then the seven payload, six metadata and four
user-attribute fields named ``<json column>_<key>``.  Text fields keep their
text exactly; numeric fields are read leniently (see
``tidepool.functions.numeric.lenient_number``), so unreadable values become
NULL and never fail the job.  No row is filtered or deduplicated.

The plan is a few narrow projections (parse each JSON column once, look up its
fields, then cast), so the whole layer is a single map-only stage that scales
with the number of input files and never shuffles; jobs that need only some
fields parse only the JSON columns those fields come from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.json_fields import JSON_COLUMNS, field_text, is_object, parse_fields
from tidepool.functions.numeric import lenient_number, strict_int

KEY_COLUMNS = ["id", "user_id", "event_type", "ts"]

GOLD_COLUMNS = KEY_COLUMNS + [
    f"{column}_{key}" for column, fields in JSON_COLUMNS.items() for key, _ in fields]


def parsed_fields(df: DataFrame, columns: dict[str, list[tuple[str, str]]], keep: list[str]) -> DataFrame:
    """``keep``, the JSON ``columns`` and what ``is_object`` and ``field_text`` need of them."""
    return parse_fields(df, {column: [k for k, _ in fields] for column, fields in columns.items()}, keep)


def _typed(df: DataFrame, columns: dict[str, list[tuple[str, str]]], keep: list[str]) -> DataFrame:
    """``keep`` and the typed fields of the JSON ``columns``."""
    fields = [(column, key, type_name) for column, found in columns.items() for key, type_name in found]
    texts = parsed_fields(df, columns, keep).select(*keep, *[
        field_text(column, key, as_written=type_name == "string").alias(f"{column}_{key}")
        for column, key, type_name in fields])
    return texts.select(*keep, *[
        (F.col(f"{column}_{key}") if type_name == "string" else lenient_number(F.col(f"{column}_{key}"), type_name))
        .alias(f"{column}_{key}") for column, key, type_name in fields])


def gold_events(bronze: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Flatten stored events into the 21 gold columns (repeats kept).

    ``extra`` columns of the input are passed through unchanged after them.
    """
    extra = list(extra or [])
    typed = _typed(bronze, JSON_COLUMNS, KEY_COLUMNS + extra)
    return typed.select(
        strict_int(F.col("id")).alias("id"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("event_type").cast("string").alias("event_type"),
        *GOLD_COLUMNS[3:],
        *extra,
    )


def flatten_column(events: DataFrame, column: str) -> DataFrame:
    """``id`` (as stored) and the typed fields of one JSON column."""
    return _typed(events, {column: JSON_COLUMNS[column]}, ["id"])


def flatten_payload(events: DataFrame) -> DataFrame:
    return flatten_column(events, "payload")


def flatten_metadata(events: DataFrame) -> DataFrame:
    return flatten_column(events, "metadata")


def flatten_user_attributes(events: DataFrame) -> DataFrame:
    return flatten_column(events, "user_attributes")


def _duckdb_gold_sql(relation: str = "events_rich_bronze", extra: tuple[str, ...] = ()) -> str:
    """DuckDB text of the gold rules, used to test ``gold_events`` independently."""
    checked = ", ".join(
        f"CASE WHEN json_valid({c}) THEN {c} END AS {c}__j" for c in JSON_COLUMNS)
    fields = []
    for column, keys in JSON_COLUMNS.items():
        obj = f"CASE WHEN json_type({column}__j) = 'OBJECT' THEN {column}__j END"
        for key, type_name in keys:
            text = f"json_extract_string({obj}, '$.{key}')"
            if type_name != "string":
                text = f"TRY_CAST({text} AS {type_name.upper()})"
            fields.append(f"{text} AS {column}_{key}")
    return (
        "SELECT CAST(id AS INTEGER) AS id, user_id, event_type, ts, "
        + ", ".join(fields + list(extra))
        + f" FROM (SELECT *, {checked} FROM {relation}) AS b")


# Reference SQL (DuckDB) for the gold rows of events_rich_bronze.
GOLD_EVENTS_SQL = _duckdb_gold_sql()


def gold_sql_over(relation: str, extra: tuple[str, ...] = ()) -> str:
    """Reference SQL (DuckDB) for the gold rows of another relation with the same columns."""
    return _duckdb_gold_sql(relation, extra)


QUARANTINE_SCHEMA = "id bigint, json_column string, json_key string, reason string, raw string"


def gold_cast_quarantine(events: DataFrame) -> DataFrame:
    """JSON values that are present but unreadable, one row per row and problem.

    ``malformed``: a non-NULL JSON column that is not a well-formed object
    (including the literal ``null``); ``json_key`` is NULL and ``raw`` is the
    whole text.  ``bad_value``: the column is an object and the key holds a
    non-null value whose typed gold field is NULL; ``raw`` is the value's text.
    Absent keys and JSON null are not problems.  Same single map-only stage as
    the gold layer: problems are built as an array per row and exploded.
    """
    parsed = parsed_fields(events, JSON_COLUMNS, ["id"])
    problems = []
    for column, fields in JSON_COLUMNS.items():
        obj = is_object(column)
        problems.append(F.when(F.col(column).isNotNull() & ~obj, F.struct(
            F.lit(column).alias("json_column"), F.lit(None).cast("string").alias("json_key"),
            F.lit("malformed").alias("reason"), F.col(column).alias("raw"))))
        for key, type_name in fields:
            if type_name == "string":
                continue
            text = field_text(column, key)
            bad = obj & text.isNotNull() & lenient_number(text, type_name).isNull()
            problems.append(F.when(bad, F.struct(
                F.lit(column).alias("json_column"), F.lit(key).alias("json_key"),
                F.lit("bad_value").alias("reason"), text.alias("raw"))))
    found = F.filter(F.array(*problems), lambda p: p.isNotNull())
    return (parsed.select("id", F.explode(found).alias("p"))
            .select("id", "p.json_column", "p.json_key", "p.reason", "p.raw"))


def _duckdb_quarantine_sql() -> str:
    parts = []
    for column, keys in JSON_COLUMNS.items():
        parts.append(
            f"SELECT id, '{column}' AS json_column, NULL AS json_key, 'malformed' AS reason, "
            f"{column} AS raw FROM b WHERE {column} IS NOT NULL "
            f"AND ({column}__j IS NULL OR json_type({column}__j) <> 'OBJECT')")
        for key, type_name in keys:
            if type_name == "string":
                continue
            obj = f"CASE WHEN json_type({column}__j) = 'OBJECT' THEN {column}__j END"
            text = f"json_extract_string({obj}, '$.{key}')"
            parts.append(
                f"SELECT id, '{column}', '{key}', 'bad_value', {text} FROM b "
                f"WHERE {text} IS NOT NULL AND TRY_CAST({text} AS {type_name.upper()}) IS NULL")
    checked = ", ".join(
        f"CASE WHEN json_valid({c}) THEN {c} END AS {c}__j" for c in JSON_COLUMNS)
    return (f"WITH b AS (SELECT *, {checked} FROM events_rich_bronze) "
            + " UNION ALL ".join(parts))


# Reference SQL (DuckDB) for the quarantined values of events_rich_bronze.
GOLD_CAST_QUARANTINE_SQL = _duckdb_quarantine_sql()
