"""A Parquet lake of qualified tables with all-or-nothing replacement.

A table ``schema.table`` lives under ``<root>/<schema>/<table>/`` as numbered
snapshot folders ``v00000001``, ``v00000002`` ...  A snapshot counts only once
Spark's job commit has written its ``_SUCCESS`` marker, so readers always see
either the previous snapshot or the complete new one:

* ``replace`` writes the next snapshot; the old one stays readable until the
  new one is committed (one commit, never a half-written table).
* ``append`` writes a folder of its own beside the snapshot, ``v00000001-00000001``
  ..., so existing rows are never rewritten and a stopped append leaves nothing
  that readers see.  ``append_once`` adds a label, by which a repeated append is told.
* ``add_columns`` widens the table by appending no rows with the wider schema;
  reads merge file schemas, so earlier rows read NULL in new columns.

Every write takes a number past all folders there are.  What a stopped run has left
is never read and never in the way of the next run.

Rows are always written with the table's column order, so merged file schemas
keep that order.  Earlier snapshots are kept (time travel, rollback); removing
them is an operator's decision, never done implicitly.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Snapshot number and, for appended rows, the number and the name of the append.
_FOLDER = re.compile(r"^v(\d{8})(?:-(\d{8})(?:-([\w-]+))?)?$")


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf), hpath


def _folders(spark: SparkSession, folder: str) -> list[tuple[int, int, str, bool]]:
    """Snapshot and append number (0 for the snapshot itself) of each folder, the name
    of the append or "", and whether its write was committed."""
    fs, base = _hadoop(spark, folder)
    if not fs.exists(base):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(base):
        match = _FOLDER.match(status.getPath().getName())
        if match and status.isDirectory():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(match.group(1)), int(match.group(2) or 0), match.group(3) or "", done))
    return sorted(found)


def _next_snapshot(spark: SparkSession, folder: str) -> str:
    last = max((version for version, *_ in _folders(spark, folder)), default=0)
    return f"{folder.rstrip('/')}/v{last + 1:08d}"


def snapshot_versions(spark: SparkSession, folder: str) -> list[int]:
    """Committed snapshot numbers under ``folder`` (those with ``_SUCCESS``)."""
    return [version for version, part, _, done in _folders(spark, folder) if done and not part]


def current_snapshot(spark: SparkSession, folder: str) -> str | None:
    versions = snapshot_versions(spark, folder)
    return f"{folder.rstrip('/')}/v{versions[-1]:08d}" if versions else None


def write_snapshot(spark: SparkSession, folder: str, df: DataFrame) -> int:
    """Write ``df`` as the next snapshot of ``folder``; return the rows written.

    Earlier snapshots stay where they are; readers switch to the new one once
    its commit marker exists.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.observation import Observation

    target = _next_snapshot(spark, folder)
    observation = Observation(f"snapshot_{target[-8:]}")
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode(
        "errorifexists").parquet(target)
    return int(observation.get["rows"])


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest committed snapshot of ``folder`` with what was appended to it."""
    path = current_snapshot(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot under {folder}")
    current = int(path[-8:])
    appended = [f"{path}-{part:08d}{name and '-' + name}" for version, part, name, done in _folders(spark, folder)
                if version == current and part and done]
    return spark.read.option("mergeSchema", "true").parquet(path, *appended)


class Lake:
    """Qualified-name tables over one root folder (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths -----------------------------------------------------------
    def table_path(self, name: str) -> str:
        schema, table = _split(name)
        return f"{self.root}/{schema}/{table}"

    def _hadoop(self, path: str):
        return _hadoop(self.spark, path)

    def _snapshots(self, name: str) -> list[int]:
        return snapshot_versions(self.spark, self.table_path(name))

    def current_path(self, name: str) -> str | None:
        return current_snapshot(self.spark, self.table_path(name))

    def earlier_versions(self, name: str) -> list[str]:
        """Folders of the table that a newer snapshot has replaced, unfinished ones included."""
        base, current = self.table_path(name), self._snapshots(name)[-1]
        return [f"{base}/v{version:08d}" + (f"-{part:08d}" if part else "") + (f"-{label}" if label else "")
                for version, part, label, _ in _folders(self.spark, base) if version < current]

    # -- catalog ---------------------------------------------------------
    def create_schema(self, schema: str) -> None:
        """Create the namespace folder if it is missing (no-op otherwise)."""
        fs, path = self._hadoop(f"{self.root}/{schema}")
        if not fs.exists(path):
            fs.mkdirs(path)

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def schema(self, name: str) -> T.StructType:
        return self.read(name).schema

    def read(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise FileNotFoundError(f"lake table {name} does not exist under {self.root}")
        return read_snapshot(self.spark, self.table_path(name))

    # -- writes ----------------------------------------------------------
    def create_if_missing(self, name: str, schema: T.StructType) -> bool:
        """Create an empty table with ``schema``; leave an existing one untouched.

        Returns True when the table was created.
        """
        if self.exists(name):
            return False
        self.create_schema(_split(name)[0])
        empty = self.spark.createDataFrame([], schema)
        empty.write.mode("errorifexists").parquet(_next_snapshot(self.spark, self.table_path(name)))
        return True

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the table's next snapshot and return the table as read back."""
        self.replace_counted(name, df)
        return self.read(name)

    def replace_counted(self, name: str, df: DataFrame) -> int:
        """Like ``replace``; returns the number of rows written, counted while writing."""
        self.create_schema(_split(name)[0])
        return write_snapshot(self.spark, self.table_path(name), df)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows matched to the table's columns by name.

        Columns the table lacks are not written (use ``add_columns`` first to
        widen it); table columns missing from ``df`` are filled with NULL.
        """
        self._append(name, align_to_schema(df, self.schema(name)))

    def append_once(self, name: str, df: DataFrame, label: str) -> bool:
        """Like ``append``, unless an append of that label was committed before.

        The label, of letters, digits, ``_`` and ``-``, is part of the folder's name, so
        rows and label are committed together.  It also counts when later snapshots have
        replaced the rows.  Returns True when the rows were written.
        """
        if any(done and label == known for *_, known, done in _folders(self.spark, self.table_path(name))):
            return False
        self._append(name, align_to_schema(df, self.schema(name)), label)
        return True

    def _append(self, name: str, df: DataFrame, label: str = "") -> None:
        path = self.current_path(name)
        last = max(part for version, part, *_ in _folders(self.spark, self.table_path(name))
                   if version == int(path[-8:]))
        df.write.mode("errorifexists").parquet(f"{path}-{last + 1:08d}{label and '-' + label}")

    def add_columns(self, name: str, fields: list[T.StructField]) -> None:
        """Widen the table's schema by ``fields``; existing rows read NULL there."""
        if not fields:
            return
        current = self.schema(name)
        wider = T.StructType(list(current.fields) + [
            T.StructField(f.name, f.dataType, True) for f in fields])
        self._append(name, self.spark.createDataFrame([], wider))


def align_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, casting to the table types."""
    from pyspark.sql import functions as F

    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _split(name: str) -> tuple[str, str]:
    parts = name.split(".")
    if len(parts) != 2 or not all(parts):
        raise ValueError(f"expected a qualified name schema.table, got {name!r}")
    return parts[0], parts[1]
