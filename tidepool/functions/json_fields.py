"""Column expressions that read top-level fields out of JSON object text.

Rules every reader of the gold layer can rely on:

* A field is NULL when the column is NULL, is not a well-formed JSON object
  (truncated text, the literal ``null``, an array, a bare string), lacks the
  key, or holds JSON ``null`` there.  Keys match exactly, at top level only.
* A key given twice yields its *first* value.
* Strings are unquoted and kept exactly; other values are kept as JSON text
  (nested objects and lists as compact JSON).

Each JSON column is parsed once, into a variant, which Spark gives only for well-formed
text without repeated keys (unless ``spark.sql.variant.allowDuplicateKeys`` is set).
Fields are then looked up in it, so a job that needs only some fields extracts
no others, and columns without any are never parsed.  The few texts without a variant
are read again with ``json_object_keys`` and ``from_json``, which tell malformed text from
repeated keys.  Neither way keeps numbers as written (``1.10`` becomes ``1.1``), and
``from_json`` takes the *last* of repeated keys, so rows with repeats, and text fields that
hold a number, a list or an object, are read by ``exact_text`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The JSON fields of each event column, with their gold types, in gold order.
PAYLOAD_FIELDS = [
    ("page", "string"),
    ("duration_ms", "int"),
    ("value", "decimal(10,2)"),
    ("device_type", "string"),
    ("referrer", "string"),
    ("session_number", "int"),
    ("previous_purchase_count", "int"),
]
METADATA_FIELDS = [
    ("source", "string"),
    ("country", "string"),
    ("session_id", "string"),
    ("ab_variant", "string"),
    ("user_tier", "string"),
    ("days_since_signup", "int"),
]
USER_ATTRIBUTE_FIELDS = [
    ("tier", "string"),
    ("signup_days_ago", "int"),
    ("country", "string"),
    ("mrr_value", "decimal(10,2)"),
]
JSON_COLUMNS = {
    "payload": PAYLOAD_FIELDS,
    "metadata": METADATA_FIELDS,
    "user_attributes": USER_ATTRIBUTE_FIELDS,
}

_OPEN, _CLOSE = "\ufdd0", "\ufdd1"
# A whole string, or else a number or null outside strings.
_STRING_OR_BARE = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+-]*+|null)'


def parse_fields(df: DataFrame, columns: dict[str, list[str]], keep: list[str]) -> DataFrame:
    """``keep``, the JSON ``columns`` and, for ``is_object`` and ``field_text``, what was found in them.

    ``<column>__one`` tells whether the text was read as one object, ``<column>__<key>``
    holds its fields as text, and ``<column>__again`` what a second reading found.
    """
    # Text after the object is either malformed in a list or moves the mark at its end.
    parsed = df.select(*keep, *columns, *[
        F.try_parse_json(F.concat(F.lit("["), F.col(c), F.lit(f',"{_OPEN}"]'))).alias(f"{c}__v") for c in columns])
    found = []
    for c, keys in columns.items():
        text, read = F.col(c), F.col(f"{c}__v")
        found.append(((F.try_variant_get(read, "$[1]", "string") == _OPEN) & text.rlike(r"^\s*\{")).alias(f"{c}__one"))
        found += [F.try_variant_get(read, f"$[0].{k}", "string").alias(f"{c}__{k}") for k in keys]
        names = F.json_object_keys(text)
        struct = T.StructType([T.StructField(k, T.StringType()) for k in keys])
        unread = read.isNull() & names.isNotNull() & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1) & text.rlike(r'^\s*\{\s*["}]')
        found.append(F.when(unread, F.struct(
            (F.size(names) != F.size(F.array_distinct(names))).alias("repeats"),
            F.from_json(text, struct, {"allowSingleQuotes": "false"}).alias("s"))).alias(f"{c}__again"))
    return parsed.select(*keep, *columns, *found)


def is_object(column: str) -> Column:
    """Whether a column of ``parse_fields`` held a well-formed JSON object."""
    return F.coalesce(F.col(f"{column}__one"), F.lit(False)) | F.col(f"{column}__again").isNotNull()


def exact_text(text: Column, key: str) -> Column:
    """The first value of ``key`` in a well-formed object, numbers exactly as written.

    Numbers and nulls outside strings are quoted between two marks before the object
    is read, so that they count as values and are copied as they are; the marks are
    characters that no text may use, and go again with their quotes.
    """
    marked = F.regexp_replace(text, _STRING_OR_BARE, f"$1{_OPEN}$2{_CLOSE}")
    for found, becomes in [(_OPEN + _CLOSE, ""), (_OPEN, f'"{_OPEN}'), (_CLOSE, f'{_CLOSE}"')]:
        marked = F.replace(marked, F.lit(found), F.lit(becomes))
    # Few rows get here.  Spark keeps the code of a lambda out of the code compiled for
    # the other rows, which would get too long for the JVM to optimise.
    return F.transform(F.array(F.get_json_object(marked, f"$.{key}")), lambda value: F.when(
        value != f"{_OPEN}null{_CLOSE}", F.regexp_replace(value, f'"?{_OPEN}|{_CLOSE}"?', "")))[0]


def field_text(column: str, key: str, as_written: bool = False) -> Column:
    """The text of ``key`` in a column of ``parse_fields``, by the first-value rule (see module doc).

    Numbers keep the digits they are written with if ``as_written``; fields that are
    read as numbers don't need that.
    """
    again = F.col(f"{column}__again")
    value = F.when(F.col(f"{column}__one"), F.col(f"{column}__{key}")).otherwise(again["s"][key])
    exact = again["repeats"]
    if as_written:
        exact = F.coalesce(exact, F.lit(False)) | value.rlike(r'^(-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?$|"?-?Infinity"?$|[{\[])')
    return F.when(exact, exact_text(F.col(column), key)).otherwise(value)
