"""The monthly account mart, kept up to date from two inputs that arrive separately.

Issued slips arrive by batch, payment keys as weekly snapshots.  Each input has its own
checkpoint.  An update

1. folds the new slip batches into the table of current slips;
2. logs the months that new slips (old months of moved slips included) and new snapshots
   touch, before anything stored changes;
3. rebuilds only those months of the mart, then closes their log entries;
4. moves both checkpoints on.

A run that stops in between leaves its months in the log; the next run takes the same
input again, which changes nothing by itself, and rebuilds them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import month_start, packed_account, packed_branch
from tidemark.plans import jobstate, paykeys, publish
from tidemark.plans.current import ensure_current, upsert_current
from tidemark.plans.slips import KEY, slip_order
from tidemark.session import unique_name, work_database
from tidemark.sources import catalog
from tidemark.sources.readers import read_table
from tidemark.sources.schemas import INT, ISSUED_SLIPS, LONG, DATE, DecimalType, schema

MART_SCHEMA = schema(
    ("branch", INT), ("account", INT), ("slips", LONG), ("total_amount", DecimalType(25, 2)), ("active_keys", LONG), ("month", DATE)
)
SLIPS_JOB = "account_months_slips"
KEYS_JOB = "account_months_keys"
FIRST_RUN_UNTIL = "2024-03-31"  # last day of the first of two updates


def account_months(slips: DataFrame, keys: DataFrame) -> DataFrame:
    """Current slips and month-end active keys per month, branch and account.

    Both sides are totalled per account first, so a busy account joins as one row.
    Slips without a branch have rows of their own and meet no key.
    """
    group = ["month", "branch", "account"]
    place = [month_start("registered"), packed_branch("packed_account"), packed_account("packed_account")]
    totals = slips.groupBy(*[column.alias(name) for column, name in zip(place, group)]).agg(
        F.count(F.lit(1)).alias("slips"), F.sum("amount").cast("decimal(25,2)").alias("total_amount")
    )
    active = keys.groupBy(*group).agg(F.count(F.lit(1)).alias("active_keys"))
    return totals.join(active, group, "full").fillna(0, ["slips", "active_keys"]).select(*group, "slips", "total_amount", "active_keys")


def after_checkpoint(spark: SparkSession, job_table: str, job_name: str, rows: DataFrame, day: str) -> tuple[DataFrame, date | None]:
    """The input's rows after its checkpoint, and the last day among them."""
    checkpoint = jobstate.read_checkpoint(spark, job_table, job_name)
    if checkpoint is not None:
        rows = rows.where(F.col(day) > F.lit(checkpoint).cast("date"))
    return rows, rows.agg(F.max(day)).first()[0]


def update_account_months(spark: SparkSession, db: str, slips: DataFrame, snapshots: DataFrame) -> list[date]:
    """Bring the mart in ``db`` up to date with both inputs; return the months rebuilt.

    ``snapshots`` must still hold the earlier snapshots of a month that gets a new one.
    """
    current, mart, job_table = f"{db}.account_slips", f"{db}.account_months", f"{db}.job_state"
    log = f"{mart}__months"
    ensure_current(spark, current, ISSUED_SLIPS, "registered")
    catalog.ensure_table(spark, mart, MART_SCHEMA, ["month"])
    jobstate.ensure_job_table(spark, job_table)
    new_slips, last_batch = after_checkpoint(spark, job_table, SLIPS_JOB, slips, "batch")
    new_snapshots, last_snapshot = after_checkpoint(spark, job_table, KEYS_JOB, snapshots, "snapshot")

    def note_months(days: list[tuple]) -> None:
        months = sorted({day.replace(day=1) for (day,) in days})
        publish.write_entry(spark, log, unique_name("months"), [(month,) for month in months])

    if last_snapshot is not None:
        note_months(new_snapshots.select("snapshot").distinct().collect())
    if last_batch is not None:
        upsert_current(
            spark, current, KEY, slip_order(), "registered", new_slips.select(*ISSUED_SLIPS.fieldNames()), before_change=note_months
        )
    waiting = publish.open_entries(spark, log, mart, ["month"])
    months = sorted({month for _, _, touched in waiting for (month,) in touched})
    if months:
        rebuilt = account_months(
            spark.table(current).where(month_start("registered").isin(months)),
            paykeys.month_end_rows(snapshots.where(month_start("snapshot").isin(months) & (F.col("snapshot") >= months[0]))),
        )
        catalog.replace_partitions(spark, mart, ["month"], rebuilt, [(month,) for month in months])
    for entry, _, _ in waiting:
        publish.write_entry(spark, log, entry, closed=True)
    for job_name, last in ((SLIPS_JOB, last_batch), (KEYS_JOB, last_snapshot)):
        if last is not None:
            jobstate.patch_job(spark, job_table, job_name, checkpoint=last.isoformat())
    return months


def account_month_mart(spark: SparkSession, data_dir: str, first_run_until: str = FIRST_RUN_UNTIL) -> DataFrame:
    """Slips and active payment keys per account and month, stored by month.

    The mart is built from what had arrived by ``first_run_until``, then updated with the
    rest, which rewrites only the months that the rest touches.
    """
    db = work_database(spark)
    slips, snapshots = read_table(spark, data_dir, "issued_slips"), paykeys.keys(spark, data_dir)
    until = F.lit(first_run_until).cast("date")
    update_account_months(spark, db, slips.where(F.col("batch") <= until), snapshots.where(F.col("snapshot") <= until))
    update_account_months(spark, db, slips, snapshots)
    return spark.table(f"{db}.account_months").select("month", "branch", "account", "slips", "total_amount", "active_keys")
