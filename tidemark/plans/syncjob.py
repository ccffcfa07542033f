"""Applying a change feed to a stored, partitioned target.

One commit covers any number of pending batches:

1. pick the pending batches (strictly after the checkpoint, up to an optional bound)
   and fix the last one at the start, so rows of a batch still arriving are left out;
2. find the target partitions they touch (partition values only reach the driver);
3. merge the change set with the stored rows of those partitions in one plan
   (see :mod:`tidemark.operators.merge`);
4. write the merged partitions to a staging table and log the commit as staged;
5. publish: overwrite the staged partitions of the target in one write and drop
   touched partitions left empty;
6. advance the checkpoint, log the commit as published, drop the staging table.

That is one staging write and one target write per commit, however many batches and
partitions it covers.  A crash after step 4 leaves a complete stage; the next run
publishes it before reading the feed again, because replaying the feed cannot
restore unchanged rows lost in a half-finished overwrite.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.keys import keys_match
from tidemark.operators import changes as ch
from tidemark.operators.merge import change_set, merge
from tidemark.plans import jobstate
from tidemark.session import unique_name
from tidemark.sources import catalog
from tidemark.sources.schemas import STRING, schema
from tidemark.specs import FeedSpec, SyncOptions, TableSpec

COMMIT_LOG_SCHEMA = schema(
    ("commit_id", STRING),
    ("stage", STRING),
    ("last_batch", STRING),
    ("touched", STRING),
    ("state", STRING),
)


@dataclass(frozen=True)
class SyncJob:
    """Everything needed to apply a feed to a stored target."""

    feed: FeedSpec
    mapping: Mapping[str, str | Column]
    target: TableSpec
    schema: StructType
    options: SyncOptions = SyncOptions()

    @property
    def commit_log(self) -> str:
        return f"{self.target.name}__commits"


def ensure_target(spark: SparkSession, job: SyncJob) -> None:
    catalog.ensure_table(spark, job.target.name, job.schema, job.target.partitions)
    catalog.ensure_table(spark, job.commit_log, COMMIT_LOG_SCHEMA)


def touched_partitions(
    spark: SparkSession, job: SyncJob, ups: DataFrame, dels: DataFrame | None
) -> list[tuple]:
    """Target partitions a change set rewrites: where its upserts and tombstones land,
    and with table scope also where the stored rows of its keys live."""
    parts = list(job.target.partitions)
    touched = ups.select(*parts)
    if dels is not None:
        touched = touched.unionByName(dels.select(*parts))
    if job.options.scope == "table":
        keys = list(job.target.keys)
        changed_keys = ups.select(*keys)
        if dels is not None:
            changed_keys = changed_keys.unionByName(dels.select(*keys))
        stored = spark.table(job.target.name).alias("s").join(
            changed_keys.distinct().alias("k"), keys_match("s", "k", keys, True), "left_semi"
        )
        touched = touched.unionByName(stored.select(*parts))
    return [tuple(r) for r in touched.distinct().collect()]


def publish_stage(spark: SparkSession, job: SyncJob, stage: str, touched: Sequence[tuple]) -> None:
    catalog.replace_partitions(spark, job.target.name, job.target.partitions, stage, touched)


def log_commit(spark: SparkSession, job: SyncJob, commit_id: str, stage: str, last: str, touched, state: str) -> None:
    row = (commit_id, stage, last, json.dumps([list(t) for t in touched]), state)
    catalog.write_partitions(spark.createDataFrame([row], COMMIT_LOG_SCHEMA), job.commit_log, "append")


def leftover_stage(spark: SparkSession, job: SyncJob, checkpoint: str | None) -> dict | None:
    """A complete stage that was never published, newer than ``checkpoint``."""
    log = spark.table(job.commit_log)
    states = log.groupBy("commit_id").agg(
        F.max(F.when(F.col("state") == "published", 1).otherwise(0)).alias("done"),
        F.first("stage").alias("stage"),
        F.first("last_batch").alias("last_batch"),
        F.first("touched").alias("touched"),
    )
    open_ = states.where(F.col("done") == 0)
    if checkpoint is not None:
        open_ = open_.where(F.col("last_batch") > F.lit(checkpoint))
    rows = open_.orderBy(F.col("last_batch").desc()).limit(1).collect()
    if not rows or not spark.catalog.tableExists(rows[0]["stage"]):
        return None
    r = rows[0]
    return {
        "commit_id": r["commit_id"],
        "stage": r["stage"],
        "last_batch": r["last_batch"],
        "touched": [tuple(t) for t in json.loads(r["touched"])],
    }


def publish_leftover(
    spark: SparkSession, job: SyncJob, checkpoint: str | None, on_commit: Callable[[str], None] | None = None
) -> str | None:
    """Publish a stage that an earlier run completed but did not publish, if there is one.

    Returns the checkpoint that the target then has.
    """
    leftover = leftover_stage(spark, job, checkpoint)
    if leftover is None:
        return checkpoint
    last = leftover["last_batch"]
    publish_stage(spark, job, leftover["stage"], leftover["touched"])
    if on_commit is not None:
        on_commit(last)
    log_commit(spark, job, leftover["commit_id"], leftover["stage"], last, leftover["touched"], "published")
    return last


def run_sync(
    spark: SparkSession,
    job: SyncJob,
    changes: DataFrame,
    checkpoint: str | None = None,
    until: str | None = None,
    on_commit: Callable[[str], None] | None = None,
    stage_only: bool = False,
    batches_per_commit: int | None = None,
) -> str | None:
    """Apply the batches after ``checkpoint`` (up to ``until``).

    All pending batches go in one commit by default; ``batches_per_commit`` splits
    them into commits of that many batches, in order (1 records progress after every
    batch).  Returns the last applied batch, or ``checkpoint`` when nothing was
    pending (in which case nothing is written).  ``on_commit(batch)`` runs after each
    publish and before its stage is released; it is where the checkpoint is
    recorded.  ``stage_only`` stages the commit without publishing it; the next run
    publishes the stage before anything else, exactly as after a crash between the
    two steps.
    """
    ensure_target(spark, job)
    checkpoint = publish_leftover(spark, job, checkpoint, on_commit)
    pending = ch.pending(changes, job.feed, checkpoint, until)
    if batches_per_commit:
        # Batch values only: one per ingestion batch, whatever the data volume.
        batches = sorted(r[0] for r in pending.select(job.feed.batch).distinct().collect())
        for end in range(batches_per_commit, len(batches) + batches_per_commit, batches_per_commit):
            last = batches[min(end, len(batches)) - 1]
            checkpoint = _commit(spark, job, changes, checkpoint, last, on_commit, stage_only)
            if stage_only:
                break
        return checkpoint
    last = pending.agg(F.max(job.feed.batch).alias("b")).first()["b"]
    if last is None:
        return checkpoint
    return _commit(spark, job, changes, checkpoint, last, on_commit, stage_only)


def _commit(
    spark: SparkSession,
    job: SyncJob,
    changes: DataFrame,
    checkpoint: str | None,
    last: str,
    on_commit: Callable[[str], None] | None,
    stage_only: bool,
) -> str | None:
    """One commit: the batches after ``checkpoint`` up to and including ``last``."""
    pending = ch.pending(changes, job.feed, checkpoint, last)

    ups, dels = change_set(pending, job.feed, job.mapping, job.options)
    # Rows with a NULL key part that never match would be added again by a replay.
    replayable = job.options.null_safe and not stage_only
    if replayable and catalog.is_empty(spark, job.target.name):
        # First load: no stored row is at stake and every partition is new, so the
        # merge is published straight away without listing touched partitions.
        merged = merge(ups, dels, None, job.target.keys, job.target.partitions, job.options)
        catalog.write_partitions(merged, job.target.name, "overwrite")
        if on_commit is not None:
            on_commit(last)
        return last
    ups = ups.persist(StorageLevel.MEMORY_AND_DISK)
    if dels is not None:
        dels = dels.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = touched_partitions(spark, job, ups, dels)
        stored = spark.table(job.target.name).where(catalog.in_partitions(job.target.partitions, touched))
        merged = merge(ups, dels, stored, job.target.keys, job.target.partitions, job.options)
        if replayable and stored.isEmpty():
            # No stored row is at stake: a crash mid-write is repaired by replaying
            # the same batches, so publish straight from the merge.
            catalog.write_partitions(merged, job.target.name, "overwrite")
            if on_commit is not None:
                on_commit(last)
            return last

        commit_id = unique_name("commit")
        stage = f"{job.target.name}__{commit_id}"
        catalog.ensure_table(spark, stage, job.schema, job.target.partitions)
        catalog.write_partitions(merged, stage, "append")
        log_commit(spark, job, commit_id, stage, last, touched, "staged")
    finally:
        ups.unpersist()
        if dels is not None:
            dels.unpersist()
    if stage_only:
        return checkpoint

    publish_stage(spark, job, stage, touched)
    if on_commit is not None:
        on_commit(last)
    log_commit(spark, job, commit_id, stage, last, touched, "published")
    catalog.drop_table(spark, stage)
    return last


def run_sync_job(
    spark: SparkSession,
    job: SyncJob,
    changes: DataFrame,
    job_table: str,
    job_name: str,
    until: str | None = None,
    batches_per_commit: int | None = None,
) -> str | None:
    """Run a named sync from its stored checkpoint, recording status and progress.

    Marks the job running, applies the pending batches, stores the new checkpoint
    after every commit (see :func:`run_sync`) and marks the job stopped.  On error the job is marked failed and the error is
    re-raised.  The running status is informational, not a lock: one writer per
    target is assumed.
    """
    jobstate.patch_job(spark, job_table, job_name, stat=jobstate.RUNNING)
    try:
        checkpoint = jobstate.read_checkpoint(spark, job_table, job_name)

        def record(batch: str) -> None:
            jobstate.patch_job(spark, job_table, job_name, checkpoint=batch)

        last = run_sync(
            spark, job, changes, checkpoint, until, on_commit=record, batches_per_commit=batches_per_commit
        )
    except Exception:
        jobstate.patch_job(spark, job_table, job_name, stat=jobstate.FAILED)
        raise
    jobstate.patch_job(spark, job_table, job_name, stat=jobstate.STOPPED)
    return last
