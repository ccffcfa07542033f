"""Payment-slip jobs: issuing pending slips, current slips and slip marts.

A slip is identified by (bank, product, packed_account, slip_number, seq_no) in every
slip table.  ``issued_slips`` may carry a slip more than once: its *current* row is
the one from the greatest batch, then the greatest amount, then the greatest id, so
a slip re-sent in a later batch replaces its earlier versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import month_start, packed_account, packed_branch, slip_id
from tidemark.functions.keys import latest_rows, newest_first
from tidemark.plans.targets import quarantine
from tidemark.session import work_database
from tidemark.sources.readers import read_table
from tidemark.sources.schemas import SLIP_KEY

KEY = list(SLIP_KEY)
PERCENTILE_ACCURACY = 10000  # rank error of approximate percentiles is 1 / accuracy


def slip_order() -> Column:
    """Greater for the current version of an issued slip."""
    return newest_first("batch", "amount", "slip_id")


def current_slips(issued: DataFrame) -> DataFrame:
    """One row per slip: its current version, all columns unchanged."""
    return latest_rows(issued, KEY, slip_order())


def issued(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "issued_slips")


def issued_slips_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each issued slip."""
    return current_slips(issued(spark, data_dir))


def day_totals(current: DataFrame, *group: str | Column) -> DataFrame:
    """Slip count and exact amount total per group of current slips."""
    return current.groupBy(*group).agg(
        F.count(F.lit(1)).alias("slips"),
        F.sum("amount").cast("decimal(25,2)").alias("total_amount"),
    )


def enriched_slips(pending: DataFrame, qr: DataFrame) -> DataFrame:
    """Pending slips with their QR code and derived id, one row per slip.

    A slip's registration day is the greatest non-NULL one among its pending rows;
    its QR row is the one from the greatest batch, then issue day, then payload.
    QR rows of slips that were never pending are ignored.
    """
    slips = pending.groupBy(*KEY).agg(F.max("registered").alias("registered"))
    codes = latest_rows(qr, KEY, newest_first("batch", "issued", "qr_code"), KEY + ["issued", "qr_code"])
    joined = slips.join(codes, KEY, "left")
    return joined.select(
        slip_id("bank", "product", "packed_account", "slip_number", "registered").alias("slip_id"),
        *KEY,
        "registered",
        "issued",
        "qr_code",
        (F.col("qr_code").isNotNull() & (F.col("qr_code") != "")).alias("has_qr"),
    )


def slip_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich pending slips with QR codes and ids; publish partitioned by registration day."""
    rows = enriched_slips(read_table(spark, data_dir, "pending_slips"), read_table(spark, data_dir, "qr_details"))
    db = work_database(spark)
    table = f"{db}.issued_slip_register"
    rows.hint("rebalance", "registered").write.format("parquet").partitionBy("registered").saveAsTable(table)
    return spark.table(table).select(*rows.columns)


def qr_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of pending slips per registration day with a usable QR code."""
    rows = enriched_slips(read_table(spark, data_dir, "pending_slips"), read_table(spark, data_dir, "qr_details"))
    per_day = rows.groupBy("registered").agg(
        F.count(F.lit(1)).alias("pending"),
        F.sum(F.col("has_qr").cast("bigint")).alias("with_qr"),
    )
    return per_day.withColumn("coverage", F.col("with_qr") / F.col("pending"))


def unmatched_qr(spark: SparkSession, data_dir: str) -> DataFrame:
    """QR records of slips that were never pending."""
    qr = read_table(spark, data_dir, "qr_details").groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("qr_rows"), F.max("batch").alias("last_batch")
    )
    pending = read_table(spark, data_dir, "pending_slips").select(*KEY)
    return qr.join(pending, KEY, "left_anti")


def issued_without_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issued slips that never appear in the pending register."""
    per_slip = issued(spark, data_dir).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("issued_rows"),
        F.min("batch").alias("first_batch"),
        F.max("batch").alias("last_batch"),
        F.max("registered").alias("registered"),
    )
    pending = read_table(spark, data_dir, "pending_slips").select(*KEY)
    return per_slip.join(pending, KEY, "left_anti")


def slip_batch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch of issued slips, the registration months it touches."""
    return (
        issued(spark, data_dir)
        .groupBy("batch", month_start("registered").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def split_packed_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch and account of every packed account number in the slip tables."""
    ids = (
        read_table(spark, data_dir, "pending_slips").select("packed_account")
        .unionByName(read_table(spark, data_dir, "qr_details").select("packed_account"))
        .unionByName(issued(spark, data_dir).select("packed_account"))
        .distinct()
    )
    return ids.select(
        "packed_account",
        packed_branch("packed_account").alias("branch"),
        packed_account("packed_account").alias("account"),
    )


def branch_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count and total of current issued slips per branch."""
    current = current_slips(issued(spark, data_dir))
    return day_totals(current, "registered", packed_branch("packed_account").alias("branch"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current slip amounts per product."""
    current = current_slips(issued(spark, data_dir)).where(F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        current.groupBy("product")
        .agg(q.alias("_q"))
        .select("product", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def approx_distinct_accounts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct paying accounts per registration day."""
    return (
        issued(spark, data_dir)
        .groupBy("registered")
        .agg(F.approx_count_distinct("packed_account", rsd=0.01).cast("double").alias("accounts_estimate"))
    )


def slip_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issued slips whose id breaks the pattern or is shared with another slip;
    flagged rows go to a quarantine table apart from the marts."""
    combos = issued(spark, data_dir).select("slip_id", *KEY, "registered").distinct()
    expected = slip_id("bank", "product", "packed_account", "slip_number", "registered")
    sharing = (
        combos.select("slip_id", *KEY)
        .distinct()
        .groupBy("slip_id")
        .agg(F.count(F.lit(1)).alias("_slips"))
    )
    flagged = (
        combos.join(sharing, "slip_id")
        .select(
            "slip_id",
            *KEY,
            "registered",
            F.coalesce(F.col("slip_id") == expected, F.lit(False)).alias("pattern_ok"),
            (F.col("_slips") > 1).alias("shared"),
        )
        .where(~F.col("pattern_ok") | F.col("shared"))
    )
    return quarantine(spark, flagged, "slip_id_quarantine")


def slips_with_payment_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly current slips, split by whether the paying account held an active
    payment key in the month's last snapshot.

    Slips are first totalled per (month, branch, account), so an account paying a
    large share of the slips reaches the join as one row.
    """
    from tidemark.plans.paykeys import active_at_month_end

    per_account = (
        current_slips(issued(spark, data_dir))
        .groupBy(
            month_start("registered").alias("month"),
            packed_branch("packed_account").alias("branch"),
            packed_account("packed_account").alias("account"),
        )
        .agg(F.count(F.lit(1)).alias("_slips"), F.sum("amount").alias("_amount"))
    )
    active = (
        active_at_month_end(read_table(spark, data_dir, "payment_keys"))
        .select("month", "branch", "account")
        .distinct()
        .withColumn("_key", F.lit(True))
    )
    joined = per_account.join(active, ["month", "branch", "account"], "left")
    has_key = F.col("_key").isNotNull()
    return joined.groupBy("month").agg(
        F.sum("_slips").alias("slips"),
        F.sum(F.when(has_key, F.col("_slips")).otherwise(0)).alias("slips_with_key"),
        F.sum(F.when(has_key, F.col("_amount"))).cast("decimal(25,2)").alias("amount_with_key"),
    )


def slip_amount_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slips re-sent in a later batch with another amount: the corrections that move
    the daily and monthly totals.

    Each slip's version in a batch is its row there with the greatest amount (NULL
    lowest), then the greatest id.  One row per slip and batch whose amount differs
    from the slip's version in its previous batch (NULL differs from any value).
    """
    per_batch = latest_rows(
        issued(spark, data_dir),
        KEY + ["batch"],
        newest_first("amount", "slip_id"),
        KEY + ["batch", "amount"],
    )
    w = Window.partitionBy(*KEY).orderBy("batch")
    with_prev = per_batch.select(
        *KEY,
        "batch",
        F.lag("batch").over(w).alias("previous_batch"),
        F.lag("amount").over(w).alias("old_amount"),
        F.col("amount").alias("new_amount"),
    )
    return with_prev.where(
        F.col("previous_batch").isNotNull() & ~F.col("old_amount").eqNullSafe(F.col("new_amount"))
    )
