"""Hourly change counts per change type, from the change feed read as a stream.

Counts are of distinct changes, and a change may arrive any time after its
extraction, so no watermark can bound the state.  The set of changes already
counted is kept in a table partitioned by UTC day; each micro-batch adds the
changes not seen before (a partition-pruned anti join) and recounts only the days
it touched.  Replaying a micro-batch adds nothing, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import utc_date, utc_hour_start
from tidemark.functions.keys import keys_match
from tidemark.session import work_database
from tidemark.sources import catalog
from tidemark.sources.readers import read_stream
from tidemark.sources.schemas import DATE, LONG, STRING, TIMESTAMP, schema
from tidemark.streaming.runner import checkpoint_location, run_available

SEEN = schema(("window_start", TIMESTAMP), ("op", STRING), ("change_id", LONG), ("day", DATE))
COUNTS = schema(("window_start", TIMESTAMP), ("op", STRING), ("changes", LONG), ("day", DATE))


def hourly_changes(rows: DataFrame) -> DataFrame:
    """Distinct (hour, op, change) of rows with an extraction time."""
    return (
        rows.where(F.col("seq").isNotNull())
        .select(
            utc_hour_start("seq").alias("window_start"),
            "op",
            "change_id",
            utc_date("seq").alias("day"),
        )
        .distinct()
    )


def fold_counts(spark: SparkSession, seen: str, counts: str, micro: DataFrame) -> None:
    changes = hourly_changes(micro)
    days = [(r[0],) for r in changes.select("day").distinct().collect()]
    if not days:
        return
    known = spark.table(seen).where(catalog.in_partitions(["day"], days))
    fresh = changes.alias("c").join(
        known.alias("k"), keys_match("c", "k", ["window_start", "op", "change_id"], True), "left_anti"
    )
    catalog.write_partitions(fresh, seen, "append")
    recount = (
        spark.table(seen)
        .where(catalog.in_partitions(["day"], days))
        .groupBy("day", "window_start", "op")
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    catalog.replace_partitions(spark, counts, ["day"], recount, days)


def ensure_tables(spark: SparkSession, db: str) -> tuple[str, str]:
    """Create the seen-changes and hourly-counts tables of ``db``; return their names."""
    seen, counts = f"{db}.seen_changes", f"{db}.hourly_changes"
    catalog.ensure_table(spark, seen, SEEN, ["day"])
    catalog.ensure_table(spark, counts, COUNTS, ["day"])
    return seen, counts


def change_rate_windows(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Hourly distinct change counts per change type, maintained from the feed stream."""
    db = work_database(spark)
    seen, counts = ensure_tables(spark, db)

    def handle(micro: DataFrame, batch_id: int) -> None:
        fold_counts(micro.sparkSession, seen, counts, micro)

    stream = read_stream(spark, data_dir, "change_feed", files_per_trigger)
    run_available(stream, handle, checkpoint_location(spark, f"{db}_rates"))
    spark.catalog.refreshTable(counts)
    return spark.table(counts).select("window_start", "op", "changes")
