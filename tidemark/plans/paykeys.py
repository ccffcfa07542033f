"""Instant-payment key jobs over weekly snapshots of registered keys.

A key is its ``key_value`` text, compared exactly.  A month's last snapshot is the
greatest snapshot date inside that calendar month; status 10 means active.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import month_start
from tidemark.functions.keys import latest_rows, newest_first
from tidemark.session import work_database
from tidemark.sources.readers import read_table

ACTIVE = 10  # status of an active key


def keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_keys")


def month_end_snapshots(snapshots: DataFrame) -> DataFrame:
    """The last snapshot date of every month: one row per month, a small table."""
    return snapshots.groupBy(month_start("snapshot").alias("month")).agg(
        F.max("snapshot").alias("snapshot")
    )


def active_at_month_end(snapshots: DataFrame) -> DataFrame:
    """Rows with an active status in their month's last snapshot, tagged with the month."""
    ends = month_end_snapshots(snapshots)
    return snapshots.where(F.col("status") == ACTIVE).join(ends, "snapshot")


def month_end_rows(snapshots: DataFrame) -> DataFrame:
    """One row per month and key active in the month's last snapshot."""
    return latest_rows(
        active_at_month_end(snapshots),
        ["month", "key_value"],
        newest_first("registered_at", "branch", "account"),
        ["month", "key_value", "key_type", "branch", "account", "holder_type", "registered_at"],
    )


def month_end_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys active in each month's last snapshot; published partitioned by month."""
    rows = month_end_rows(keys(spark, data_dir))
    db = work_database(spark)
    table = f"{db}.month_end_active_keys"
    rows.hint("rebalance", "month").write.format("parquet").partitionBy("month").saveAsTable(table)
    return spark.table(table).select(*rows.columns)


def month_end_active_by_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of keys active at each month's end, by cleaned holder type."""
    active = active_at_month_end(keys(spark, data_dir))
    holder = F.upper(F.trim(F.col("holder_type")))
    per_key = active.groupBy("month", "key_value").agg(F.min(holder).alias("holder"))
    return per_key.groupBy("month", "holder").agg(F.count(F.lit(1)).alias("active_keys"))


def payment_keys_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known row of every key."""
    return latest_rows(
        keys(spark, data_dir),
        ["key_value"],
        newest_first("snapshot", "status", "registered_at", "branch", "account"),
    )


def key_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status transitions of each key between consecutive snapshots it appears in.

    Statuses are first reduced to one per (key, snapshot), so the window per key
    holds at most one row per snapshot.
    """
    per_snapshot = keys(spark, data_dir).groupBy("key_value", "snapshot").agg(
        F.max("status").alias("status")
    )
    w = Window.partitionBy("key_value").orderBy("snapshot")
    with_prev = per_snapshot.select(
        "key_value",
        "snapshot",
        F.lag("status").over(w).alias("old_status"),
        F.col("status").alias("new_status"),
        F.row_number().over(w).alias("_n"),
    )
    return with_prev.where(
        (F.col("_n") > 1) & ~F.col("old_status").eqNullSafe(F.col("new_status"))
    ).drop("_n")


def new_keys_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys first seen in each month, by their type in that first snapshot."""
    first = keys(spark, data_dir).groupBy("key_value").agg(
        F.min(F.struct("snapshot", "key_type")).alias("_first")
    )
    return first.groupBy(
        month_start("_first.snapshot").alias("month"), F.col("_first.key_type").alias("key_type")
    ).agg(F.count(F.lit(1)).alias("new_keys"))


def payment_key_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose owning account changes between consecutive snapshots they appear in.

    A key's owner in a snapshot is the (branch, account) of its row there with the
    greatest status, then registration time (NULL lowest), then branch and account,
    the same choice as for its latest known row.  One row per key and snapshot whose
    owner differs from the key's owner in its previous snapshot; a key's first
    snapshot yields no row.  Owners are reduced to one per (key, snapshot) before
    the window, so a key's window holds at most one row per snapshot.
    """
    return owner_moves(keys(spark, data_dir))


def owner_moves(snapshots: DataFrame) -> DataFrame:
    """Owner changes of each key between consecutive snapshots (see payment_key_moves)."""
    owners = latest_rows(
        snapshots,
        ["key_value", "snapshot"],
        newest_first("status", "registered_at", "branch", "account"),
        ["key_value", "snapshot", "branch", "account"],
    )
    w = Window.partitionBy("key_value").orderBy("snapshot")
    with_prev = owners.select(
        "key_value",
        "snapshot",
        F.lag("branch").over(w).alias("old_branch"),
        F.lag("account").over(w).alias("old_account"),
        F.col("branch").alias("new_branch"),
        F.col("account").alias("new_account"),
        F.row_number().over(w).alias("_n"),
    )
    moved = ~F.col("old_branch").eqNullSafe(F.col("new_branch")) | ~F.col(
        "old_account"
    ).eqNullSafe(F.col("new_account"))
    return with_prev.where((F.col("_n") > 1) & moved).drop("_n")
