"""Looking up keys in a stored target without rebuilding or changing it.

Targets meant for lookups store a Bloom filter of each key column with every Parquet row
group.  A short list of keys is pushed into the scan as equalities, so row groups without
any of them are skipped unread.  A long list would meet nearly every row group; it is
joined instead, and Spark picks the join by the sizes it measures.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.keys import keys_match
from tidemark.plans.feed import change_feed
from tidemark.plans.syncjob import run_sync
from tidemark.plans.targets import APPLY, SNAPSHOT_BATCH, STEP_BATCH, TARGET_KEYS, TARGET_PARTITIONS, TARGET_SCHEMA, status_sync_job
from tidemark.session import work_database
from tidemark.sources import catalog

PUSHED_KEYS = 64  # longest list of values pushed into the scan


def one_of(column: str, values: Sequence[object]) -> Column:
    """Equality with any of the values, NULL included.

    Written as equalities, since Parquet tests only these against Bloom filters; a long
    IN list reaches it as a range.
    """
    tests = [F.col(column).isNull() if value is None else F.col(column) == F.lit(value) for value in values]
    return reduce(Column.__or__, tests, F.lit(False))


def stored_rows(target: DataFrame, wanted: DataFrame, keys: Sequence[str], pushed_keys: int = PUSHED_KEYS) -> DataFrame:
    """``wanted`` (distinct keys) with the target's rows of each key.

    Every key has a row for each target row that has it, or one with ``found`` false and
    NULL in the other columns.  NULL key parts match NULL.
    """
    for key in keys:
        values = [row[0] for row in wanted.select(key).distinct().limit(pushed_keys + 1).collect()]
        if len(values) <= pushed_keys:
            target = target.where(one_of(key, values))
    rest = [column for column in target.columns if column not in keys]
    return (
        wanted.alias("w")
        .join(target.withColumn("found", F.lit(True)).alias("t"), keys_match("w", "t", keys, True), "left")
        .select(*[f"w.{key}" for key in keys], F.coalesce("t.found", F.lit(False)).alias("found"), *[f"t.{column}" for column in rest])
    )


def target_lookup(spark: SparkSession, data_dir: str, stored_until: str = SNAPSHOT_BATCH, batch: str = STEP_BATCH) -> DataFrame:
    """What the delete-honouring target holds for every key the next batch names."""
    job = status_sync_job(work_database(spark), APPLY)
    catalog.ensure_table(spark, job.target.name, TARGET_SCHEMA, TARGET_PARTITIONS, lookup_keys=TARGET_KEYS)
    feed = change_feed(spark, data_dir)
    run_sync(spark, job, feed, until=stored_until)
    wanted = feed.where(F.col("batch") == F.lit(batch)).select(*TARGET_KEYS).distinct()
    found = stored_rows(spark.table(job.target.name), wanted, TARGET_KEYS)
    return found.select(*TARGET_KEYS, "found", "change_id", "status", "created", "source_batch")
