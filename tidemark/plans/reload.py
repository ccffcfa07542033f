"""Clearing a stored target and loading the whole feed into it again.

This is how a target changes its sync options, such as whether deletes count.  The new rows
are staged and logged first.  From then on a run that stops is finished by the next sync,
which finds the checkpoint cleared and publishes the stage; before that the old
target and its checkpoint are untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.keys import keys_match
from tidemark.operators.merge import sync_changes
from tidemark.plans import jobstate
from tidemark.plans.feed import change_feed
from tidemark.plans.syncjob import SyncJob, ensure_target, log_commit, publish_stage, run_sync_job
from tidemark.plans.targets import APPLY, CASCADE_JOB, IGNORE, status_sync_job
from tidemark.session import unique_name, work_database
from tidemark.sources import catalog


def reload_target(spark: SparkSession, job: SyncJob, changes: DataFrame, job_table: str, job_name: str) -> str | None:
    """Make ``job``'s target hold what the whole feed gives, whatever it held before.

    The table keeps its schema and partitioning.  Returns the new checkpoint, the last batch of
    the feed; without any batch the target ends up empty.
    """
    ensure_target(spark, job)
    target, batch = job.target, job.feed.batch
    last = changes.agg(F.max(batch)).first()[0]
    # Rows that arrive meanwhile belong to the next run.
    changes = changes.where(F.col(batch) <= F.lit(last))
    rows = sync_changes(changes, job.feed, job.mapping, target.keys, target.partitions, job.options)
    commit = unique_name("reload")
    stage = f"{target.name}__{commit}"
    catalog.ensure_table(spark, stage, job.schema, target.partitions)
    catalog.write_partitions(rows, stage, "append")
    old = [tuple(part) for part in catalog.partition_list(spark, target.name).collect()]
    if last is not None:
        log_commit(spark, job, commit, stage, last, old, "staged")
    jobstate.patch_job(spark, job_table, job_name, stat=jobstate.RUNNING, checkpoint=None)
    catalog.truncate_table(spark, target.name)
    publish_stage(spark, job, stage, old)
    jobstate.patch_job(spark, job_table, job_name, stat=jobstate.STOPPED, checkpoint=last)
    if last is not None:
        log_commit(spark, job, commit, stage, last, old, "published")
    catalog.drop_table(spark, stage)
    return last


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of a slip-status target that another version of it lacks or has from another change."""
    ident = ["key_1", "key_2", "created"]
    both = old.alias("o").join(new.alias("n"), keys_match("o", "n", ident, True), "full_outer")
    in_old, in_new = F.col("o.change_id").isNotNull(), F.col("n.change_id").isNotNull()
    return both.where(~F.col("o.change_id").eqNullSafe(F.col("n.change_id"))).select(
        *[F.when(in_old, F.col(f"o.{name}")).otherwise(F.col(f"n.{name}")).alias(name) for name in ident],
        F.when(in_old & in_new, "changed").when(in_old, "removed").otherwise("added").alias("kind"),
        F.col("o.change_id").alias("old_change_id"),
        F.col("o.status").alias("old_status"),
        F.col("n.change_id").alias("new_change_id"),
        F.col("n.status").alias("new_status"),
    )


def delete_policy_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a target that ignored deletes so that it honours them; list every row that changed."""
    db = work_database(spark)
    job_table = f"{db}.job_state"
    jobstate.ensure_job_table(spark, job_table)
    feed = change_feed(spark, data_dir)
    job = status_sync_job(db, IGNORE)
    run_sync_job(spark, job, feed, job_table, CASCADE_JOB)
    before = f"{db}.before_switch"
    spark.table(job.target.name).write.format("parquet").saveAsTable(before)
    reload_target(spark, status_sync_job(db, APPLY), feed, job_table, CASCADE_JOB)
    return changed_rows(spark.table(before), spark.table(job.target.name))
