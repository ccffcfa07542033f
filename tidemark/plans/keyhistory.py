"""A lasting history of payment keys, extended as snapshots arrive.

One row per period in which a key kept the same type, owner and status in successive
snapshots.  The table is partitioned by the day a period ended, so an extension rewrites
only the open periods and adds partitions for those that the new snapshots end; closed
history is never read or written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.keys import latest_rows, newest_first
from tidemark.plans import publish
from tidemark.plans.paykeys import keys
from tidemark.session import work_database
from tidemark.sources import catalog
from tidemark.sources.schemas import DATE, INT, STRING, schema

STATE = ["key_type", "branch", "account", "holder_type", "status"]
HISTORY_SCHEMA = schema(
    ("key_value", STRING), ("key_type", INT), ("branch", INT), ("account", INT), ("holder_type", STRING), ("status", INT),
    ("valid_from", DATE), ("last_seen", DATE), ("valid_to", DATE),
)
FIRST_LOAD_UNTIL = "2024-03-31"  # last snapshot day of the first of two loads


def periods(seen: DataFrame, days: list, last_day=None) -> DataFrame:
    """Join rows of successive snapshots into periods.

    ``seen`` has one row per key and snapshot (``last_seen``), with the day its period is
    known to have begun.  ``days`` are the snapshot days in order, ``last_day`` the one
    before them, if any.  A key has at most one row per day, so its window stays small.
    """
    calendar = ([last_day] if last_day is not None else []) + list(days)
    places = seen.sparkSession.createDataFrame(
        [(day, place, after) for place, (day, after) in enumerate(zip(calendar, calendar[1:] + [None]))],
        "last_seen date, place int, next_day date",
    )
    by_key = Window.partitionBy("key_value").orderBy("place")
    state = F.struct(*STATE)
    goes_on = (F.lag("place").over(by_key) == F.col("place") - 1) & F.lag(state).over(by_key).eqNullSafe(state)
    return (
        seen.join(places, "last_seen")
        .withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
        .withColumn("period", F.sum("starts").over(by_key))
        .groupBy("key_value", *STATE, "period")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_seen").alias("last_seen"),
            F.max_by("next_day", "place").alias("valid_to"),
        )
        .drop("period")
    )


def extend_history(spark: SparkSession, table: str, snapshots: DataFrame) -> list:
    """Add the snapshots newer than the stored history to it; return their days.

    The open periods tell how far the history goes, so no checkpoint can disagree with it.
    Snapshots up to that day are taken as known and skipped.
    """
    catalog.ensure_table(spark, table, HISTORY_SCHEMA, ["valid_to"])
    publish.recover(spark, table, ["valid_to"])
    still_open = spark.table(table).where(F.col("valid_to").isNull())
    last_day = still_open.agg(F.max("last_seen")).first()[0]
    new = snapshots if last_day is None else snapshots.where(F.col("snapshot") > F.lit(last_day))
    days = sorted(row[0] for row in new.select("snapshot").distinct().collect())
    if not days:
        return []
    newest = latest_rows(
        new, ["key_value", "snapshot"], newest_first("status", "registered_at", "branch", "account", "key_type", "holder_type")
    )
    columns = ["key_value", *STATE, "valid_from", "last_seen"]
    seen = newest.withColumns({"valid_from": F.col("snapshot"), "last_seen": F.col("snapshot")}).select(*columns)
    extended = periods(still_open.select(*columns).unionByName(seen), days, last_day)
    publish.replace(spark, table, ["valid_to"], extended, [(None,), *[(day,) for day in days]])
    return days


def payment_key_history(spark: SparkSession, data_dir: str, first_load_until: str = FIRST_LOAD_UNTIL) -> DataFrame:
    """Periods in which each payment key kept the same owner and status.

    The history is loaded from the snapshots up to ``first_load_until`` and then extended
    by the later ones.
    """
    table = f"{work_database(spark)}.payment_key_periods"
    snapshots = keys(spark, data_dir)
    extend_history(spark, table, snapshots.where(F.col("snapshot") <= F.lit(first_load_until).cast("date")))
    extend_history(spark, table, snapshots)
    return spark.table(table).select("key_value", *STATE, "valid_from", "valid_to")
