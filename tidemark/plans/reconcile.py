"""Comparing a synced target with the newest versions in its feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.keys import keys_match
from tidemark.operators import changes as ch
from tidemark.plans.feed import FEED, change_feed
from tidemark.plans.targets import APPLY, TARGET_COLUMNS, TARGET_KEYS, stored_sync, target_mapping


def differences(target: DataFrame, source: DataFrame) -> DataFrame:
    """Rows that only one side has, by change id, with what is wrong about them.

    ``source`` has one row per key.  ``missing`` rows are the source's; of the target's,
    ``outdated`` ones have another row there and ``undeleted`` ones none.
    """
    missing = source.join(target, "change_id", "left_anti").select(F.lit("missing").alias("kind"), *TARGET_COLUMNS)
    current = source.select(*TARGET_KEYS, F.lit(True).alias("known"))
    left_over = target.join(source, "change_id", "left_anti").alias("t").join(current.alias("s"), keys_match("t", "s", TARGET_KEYS), "left")
    kind = F.when(F.col("s.known"), "outdated").otherwise("undeleted")
    return missing.unionByName(left_over.select(kind.alias("kind"), *[f"t.{column}" for column in TARGET_COLUMNS]))


def target_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the stored delete-honouring target that disagree with the feed's newest versions."""
    job, _ = stored_sync(spark, data_dir, APPLY)
    newest = ch.map_columns(ch.latest(change_feed(spark, data_dir), FEED), target_mapping())
    return differences(spark.table(job.target.name), newest)
