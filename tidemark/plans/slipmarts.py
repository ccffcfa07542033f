"""Incrementally maintained slip marts: daily and monthly totals of current slips.

State is a table of current slips (one row per slip, partitioned by registration
day).  Each increment of issued rows, in any batch order:

1. reduces the increment to one candidate row per slip;
2. merges it with the stored current rows of the same slips (``max`` by version is
   associative, so replays and repeats change nothing);
3. rewrites only the registration days holding an old or new current row of those
   slips;
4. recomputes the daily totals of those days, and the monthly totals of their
   months, from the stored current rows.

The days of step 3 are logged before the stored rows change and stay logged until step 4
is done, so a run that stops in between has its days, old ones of moved slips included,
recomputed by the next.

A re-sent slip therefore moves or corrects its earlier contribution instead of
adding to it, however late it arrives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import month_start
from tidemark.plans import jobstate, publish
from tidemark.plans.current import upsert_current
from tidemark.plans.slips import KEY, day_totals, slip_order
from tidemark.session import unique_name, work_database
from tidemark.sources import catalog
from tidemark.sources.readers import read_table
from tidemark.sources.schemas import DATE, INT, ISSUED_SLIPS, LONG, DecimalType, schema

DAILY_SCHEMA = schema(
    ("product", INT),
    ("slips", LONG),
    ("total_amount", DecimalType(25, 2)),
    ("registered", DATE),
)
MONTHLY_SCHEMA = schema(("slips", LONG), ("total_amount", DecimalType(25, 2)), ("month", DATE))
MONTHLY_JOB = "monthly_slip_totals"


@dataclass(frozen=True)
class SlipMarts:
    """Table names of the current-slip state and the marts built from it."""

    current: str
    daily: str | None = None
    monthly: str | None = None

    @classmethod
    def create(cls, spark: SparkSession, db: str, daily: bool = True, monthly: bool = True) -> SlipMarts:
        marts = cls(
            current=f"{db}.current_slips",
            daily=f"{db}.daily_slip_totals" if daily else None,
            monthly=f"{db}.monthly_slip_totals" if monthly else None,
        )
        catalog.ensure_table(spark, marts.current, ISSUED_SLIPS, ["registered"])
        if marts.daily:
            catalog.ensure_table(spark, marts.daily, DAILY_SCHEMA, ["registered"])
        if marts.monthly:
            catalog.ensure_table(spark, marts.monthly, MONTHLY_SCHEMA, ["month"])
        return marts


def refresh(spark: SparkSession, marts: SlipMarts, increment: DataFrame) -> list:
    """Fold an increment of issued rows into the state and the marts.

    Returns the registration days rewritten.
    """
    log = f"{marts.current}__days"
    upsert_current(
        spark, marts.current, KEY, slip_order(), "registered",
        increment.select(*ISSUED_SLIPS.fieldNames()),
        before_change=lambda touched: publish.write_entry(spark, log, unique_name("days"), touched),
    )
    waiting = publish.open_entries(spark, log, marts.current, ["registered"])
    days = sorted({day for _, _, touched in waiting for (day,) in touched})
    if not days:
        return []
    current = spark.table(marts.current)
    if marts.daily:
        daily = day_totals(current.where(F.col("registered").isin(days)), "registered", "product")
        catalog.replace_partitions(spark, marts.daily, ["registered"], daily, [(d,) for d in days])
    if marts.monthly:
        months = sorted({d.replace(day=1) for d in days})
        in_months = month_start("registered").isin(months)
        monthly = day_totals(current.where(in_months), month_start("registered").alias("month"))
        catalog.replace_partitions(spark, marts.monthly, ["month"], monthly, [(m,) for m in months])
    for entry, _, _ in waiting:
        publish.write_entry(spark, log, entry, closed=True)
    return days


def daily_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total of current slips per registration day and product,
    published partitioned by day."""
    marts = SlipMarts.create(spark, work_database(spark), daily=True, monthly=False)
    refresh(spark, marts, read_table(spark, data_dir, "issued_slips"))
    return spark.table(marts.daily).select("registered", "product", "slips", "total_amount")


def month_recompute(spark: SparkSession, data_dir: str, job_name: str = MONTHLY_JOB) -> DataFrame:
    """Monthly totals of current slips, recomputing only months new batches touch.

    The job's stored checkpoint splits the feed into the run already done and the
    batches that arrived since; the second run rewrites only the months its batches
    (and the earlier versions of their slips) touch, then records its last batch.
    """
    db = work_database(spark)
    marts = SlipMarts.create(spark, db, daily=False, monthly=True)
    job_table = f"{db}.job_state"
    jobstate.ensure_job_table(spark, job_table, read_table(spark, data_dir, "job_state"))
    slips = read_table(spark, data_dir, "issued_slips")
    checkpoint = jobstate.read_checkpoint(spark, job_table, job_name)
    if checkpoint is not None:
        refresh(spark, marts, slips.where(F.col("batch") <= F.lit(checkpoint).cast("date")))
        slips = slips.where(F.col("batch") > F.lit(checkpoint).cast("date"))
    last = slips.agg(F.max("batch")).first()[0]
    if last is not None:
        refresh(spark, marts, slips)
        jobstate.patch_job(spark, job_table, job_name, checkpoint=last.isoformat())
    return spark.table(marts.monthly).select("month", "slips", "total_amount")
