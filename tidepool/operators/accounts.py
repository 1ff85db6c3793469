"""Events held against the accounts table: plans that differ, and events of deleted accounts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.sources.lake import Lake

log = logging.getLogger(__name__)


def account_drift_report(accounts: DataFrame, gold: DataFrame) -> DataFrame:
    """Accounts whose plan is not the tier that most of their events carry.

    Case and outer spaces of tiers don't matter.  Where several tiers are equally
    frequent, an account with one of them is not reported, and another is reported with
    the greatest of them.  Accounts without a tier are reported, those without any tier
    in their events are not.
    """
    tiers = gold.select("user_id", F.lower(F.trim("user_attributes_tier")).alias("tier")).where("tier IS NOT NULL")
    counts = tiers.groupBy("user_id", "tier").agg(F.count("*").alias("rows"))
    held = accounts.select("user_id", F.lower(F.trim("tier")).alias("account_tier"))
    own = F.when(F.col("tier") == F.col("account_tier"), F.col("rows"))
    compared = counts.join(held, "user_id").groupBy("user_id", "account_tier").agg(
        F.max(F.struct("rows", "tier")).alias("modal"), F.coalesce(F.max(own), F.lit(0)).alias("own"))
    return compared.where("own < modal.rows").select(
        "user_id", "account_tier", F.col("modal.tier").alias("event_tier"), F.col("modal.rows").alias("event_tier_rows"))


def ids_without_account(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each user_id of ``rows``, without outer spaces, that no account has."""
    trimmed = F.trim("user_id").alias("user_id")
    found = rows.where("user_id IS NOT NULL").select(trimmed).distinct()
    return found.join(accounts.select(trimmed), "user_id", "left_anti")


def erase_deleted_accounts(lake: Lake, accounts: DataFrame, tables: list[str]) -> dict[str, list[str]]:
    """Replace each table by its rows that belong to an account or have no user_id.

    ``accounts`` lists all accounts that still exist; if it is empty, nothing is changed
    and ``ValueError`` is raised.  User ids are equal apart from outer spaces.  Tables
    that don't exist, or have nothing to erase, stay as they are, so a run that was
    stopped is simply repeated.

    Earlier versions of a table still hold the erased rows, as the lake never deletes
    files.  Returns the folders of those versions by table: remove them to complete the
    erasure, once no reader needs them.
    """
    if accounts.isEmpty():
        raise ValueError("the accounts table is empty: nothing erased")
    for table in filter(lake.exists, tables):
        rows = lake.read(table)
        gone = ids_without_account(rows, accounts)
        if not gone.isEmpty():
            lake.replace(table, rows.join(gone, F.trim(rows["user_id"]) == gone["user_id"], "left_anti"))
    left = {table: lake.earlier_versions(table) for table in filter(lake.exists, tables)}
    for table, folders in left.items():
        if folders:
            log.warning("%s: %d earlier versions may hold erased rows and must be removed", table, len(folders))
    return left


# Reference SQL (DuckDB); the first reads ``gold``.
ACCOUNT_DRIFT_REPORT_SQL = """
, counted AS (
    SELECT user_id, lower(trim(user_attributes_tier, ' ')) AS tier, count(*) AS n FROM gold
    WHERE user_attributes_tier IS NOT NULL GROUP BY ALL),
modal AS (SELECT * FROM counted c WHERE n = (SELECT max(n) FROM counted o WHERE o.user_id = c.user_id))
SELECT a.user_id, lower(trim(a.tier, ' ')) AS account_tier, max(m.tier) AS event_tier, max(n) AS event_tier_rows
FROM user_accounts_source a JOIN modal m ON a.user_id = m.user_id
GROUP BY a.user_id, a.tier
HAVING NOT coalesce(bool_or(m.tier = lower(trim(a.tier, ' '))), false)"""

EVENTS_OF_ACCOUNTS_SQL = """
SELECT * FROM events_rich_bronze
WHERE user_id IS NULL OR trim(user_id, ' ') IN (SELECT trim(user_id, ' ') FROM user_accounts_source)"""
