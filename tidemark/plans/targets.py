"""Jobs that keep the slip-status target in step with the change feed.

The target holds the current row of every (key_1, key_2) in the partition named by
its registration date (``created``).  Each job runs a configuration of the merge in
:mod:`tidemark.operators.merge`; the stored ones publish through
:mod:`tidemark.plans.syncjob` into a fresh database in the shared work folder and
return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.keys import blank_as_null, keys_match, latest_rows, newest_first
from tidemark.operators import changes as ch
from tidemark.operators.merge import APPLIED, change_set, merge, sync_changes
from tidemark.plans import jobstate
from tidemark.plans.feed import FEED, KEYS, change_feed, job_checkpoint, validate_feed
from tidemark.plans.syncjob import ensure_target, run_sync, run_sync_job, SyncJob
from tidemark.session import work_database
from tidemark.sources import catalog
from tidemark.sources.readers import read_table
from tidemark.sources.schemas import LONG, STRING, schema
from tidemark.specs import SyncOptions, TableSpec

TARGET_SCHEMA = schema(
    ("change_id", LONG),
    ("key_1", STRING),
    ("key_2", STRING),
    ("status", STRING),
    ("source_batch", STRING),
    ("created", STRING),
)
TARGET_COLUMNS = ["change_id", "key_1", "key_2", "status", "created", "source_batch"]
TARGET_KEYS = ("key_1", "key_2")
TARGET_PARTITIONS = ("created",)


def target_mapping() -> dict:
    """Feed columns to target columns; empty ``created`` is stored as NULL."""
    return {
        "change_id": "change_id",
        "key_1": "key_1",
        "key_2": "key_2",
        "status": "status",
        "created": blank_as_null("created"),
        "source_batch": "batch",
    }


APPLY = SyncOptions(deletes="apply")
IGNORE = SyncOptions(deletes="ignore")
AS_WRITTEN = SyncOptions(deletes="apply", versions="all", null_safe=False)
AS_WRITTEN_IGNORE = SyncOptions(deletes="ignore", versions="all", null_safe=False)
TABLE_SCOPE = SyncOptions(deletes="apply", scope="table")

# Job names and points in time the stored jobs use.
STATUS_JOB = "slip_status_sync"  # delete-ignoring sync
CASCADE_JOB = "slip_status_sync_cascade"  # delete-honouring sync
SNAPSHOT_BATCH = "2024-03-31"  # state the one-batch steps start from
STEP_BATCH = "2024-04-01"  # batch the one-batch steps apply
FINAL_BATCH = "2024-06-30"


def status_sync_job(db: str, options: SyncOptions, name: str = "slip_status") -> SyncJob:
    """The slip-status sync job writing table ``name`` in database ``db``."""
    return SyncJob(
        feed=FEED,
        mapping=target_mapping(),
        target=TableSpec(f"{db}.{name}", TARGET_KEYS, TARGET_PARTITIONS),
        schema=TARGET_SCHEMA,
        options=options,
    )


def _read_target(spark: SparkSession, job: SyncJob) -> DataFrame:
    return spark.table(job.target.name).select(*TARGET_COLUMNS)


def stored_sync(
    spark: SparkSession,
    data_dir: str,
    options: SyncOptions,
    until: str | None = None,
    job_name: str = CASCADE_JOB,
) -> tuple[SyncJob, str]:
    """Sync the whole feed (up to ``until``) into a new target; record the checkpoint."""
    db = work_database(spark)
    job = status_sync_job(db, options)
    job_table = f"{db}.job_state"
    jobstate.ensure_job_table(spark, job_table)
    run_sync_job(spark, job, change_feed(spark, data_dir), job_table, job_name, until=until)
    return job, job_table


def sync_apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job: apply the whole feed honouring deletes to an empty target."""
    job, _ = stored_sync(spark, data_dir, APPLY)
    return _read_target(spark, job)


def sync_ignore_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whole feed ignoring deletes; deleted keys keep their last live row."""
    job, _ = stored_sync(spark, data_dir, IGNORE, job_name=STATUS_JOB)
    return _read_target(spark, job)


def sync_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete-honouring sync with every live row of a batch written, NULL keys unmatched."""
    job, _ = stored_sync(spark, data_dir, AS_WRITTEN)
    return _read_target(spark, job)


def sync_as_written_ignore_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete-ignoring sync with every live row of a batch written, NULL keys unmatched."""
    job, _ = stored_sync(spark, data_dir, AS_WRITTEN_IGNORE, job_name=STATUS_JOB)
    return _read_target(spark, job)


def sync_table_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete-honouring sync matching on key alone: one row per key, no stale rows."""
    job, _ = stored_sync(spark, data_dir, TABLE_SCOPE)
    return _read_target(spark, job)


def state_as_of(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_BATCH) -> DataFrame:
    """The delete-honouring target as it stood after batch ``as_of``."""
    feed = ch.pending(change_feed(spark, data_dir), FEED, None, as_of)
    return sync_changes(feed, FEED, target_mapping(), TARGET_KEYS, TARGET_PARTITIONS, APPLY).select(
        *TARGET_COLUMNS
    )


def state_diff(
    spark: SparkSession, data_dir: str, old: str = SNAPSHOT_BATCH, new: str = FINAL_BATCH
) -> DataFrame:
    """Rows added, removed or rewritten in the target between two batches.

    Both states come from one change set (each batch's versions do not depend on
    other batches); each state's batch bound reaches the scan, so the older state
    reads only its own batches.
    """
    ident = ["key_1", "key_2", "created"]
    ups, dels = change_set(change_feed(spark, data_dir), FEED, target_mapping(), APPLY)

    def state(as_of: str) -> DataFrame:
        upto = F.col(f"{APPLIED}.batch") <= F.lit(as_of)
        return merge(
            ups.where(upto), dels.where(upto), None, TARGET_KEYS, TARGET_PARTITIONS, APPLY
        ).select(*TARGET_COLUMNS)

    a = state(old).alias("o")
    b = state(new).alias("n")
    joined = a.join(b, keys_match("o", "n", ident, True), "full_outer")
    in_old = F.col("o.change_id").isNotNull()
    in_new = F.col("n.change_id").isNotNull()
    kind = (
        F.when(in_old & in_new, F.lit("changed"))
        .when(in_new, F.lit("added"))
        .otherwise(F.lit("removed"))
    )
    return joined.where(~F.col("o.change_id").eqNullSafe(F.col("n.change_id"))).select(
        *[F.when(in_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in ident],
        kind.alias("kind"),
        F.col("o.status").alias("old_status"),
        F.col("n.status").alias("new_status"),
        F.col("o.change_id").alias("old_change_id"),
        F.col("n.change_id").alias("new_change_id"),
    )


def current_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delete-honouring target computed from the whole feed, without storing it."""
    return sync_changes(
        change_feed(spark, data_dir), FEED, target_mapping(), TARGET_KEYS, TARGET_PARTITIONS, APPLY
    ).select(*TARGET_COLUMNS)


def status_counts_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored status value in the delete-honouring target."""
    return current_target(spark, data_dir).groupBy("status").agg(F.count(F.lit(1)).alias("rows"))


def target_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions of the stored target with their row counts, NULL included."""
    job, _ = stored_sync(spark, data_dir, APPLY)
    return spark.table(job.target.name).groupBy("created").agg(F.count(F.lit(1)).alias("rows"))


def partition_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the NULL partition, then an absent one, from the stored target."""
    job, _ = stored_sync(spark, data_dir, APPLY)
    catalog.drop_partitions(spark, job.target.name, ["created"], [(None,)])
    catalog.drop_partitions(spark, job.target.name, ["created"], [("1999-01-01",)])
    return _read_target(spark, job)


def _one_batch_step(spark: SparkSession, data_dir: str, step: str) -> DataFrame:
    """Sync up to the snapshot batch, then apply one step of the next batch in place."""
    job = status_sync_job(work_database(spark), APPLY)
    feed = change_feed(spark, data_dir)
    run_sync(spark, job, feed, until=SNAPSHOT_BATCH)
    batch_rows = ch.with_change(feed.where(F.col("batch") == F.lit(STEP_BATCH)), FEED)
    ups, dels = change_set(batch_rows, FEED, target_mapping(), APPLY)
    if step == "deletes":
        changed = dels
        ups = None
    elif step == "upserts":
        changed = ups
        dels = None
    else:
        changed = ups
    touched = [tuple(r) for r in changed.select("created").distinct().collect()]
    if not touched:
        return _read_target(spark, job)
    stored = spark.table(job.target.name).where(catalog.in_partitions(TARGET_PARTITIONS, touched))
    if step == "replace":
        result = ups.select(*stored.columns)
    else:
        result = merge(ups, dels, stored, TARGET_KEYS, TARGET_PARTITIONS, APPLY)
    stage = f"{job.target.name}__step"
    catalog.ensure_table(spark, stage, TARGET_SCHEMA, TARGET_PARTITIONS)
    catalog.write_partitions(result, stage, "append")
    catalog.replace_partitions(spark, job.target.name, TARGET_PARTITIONS, stage, touched)
    catalog.drop_table(spark, stage)
    return _read_target(spark, job)


def apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the delete step of one batch, rewriting the partitions its tombstones name."""
    return _one_batch_step(spark, data_dir, "deletes")


def upsert_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the upsert step of one batch, rewriting the partitions its upserts land in."""
    return _one_batch_step(spark, data_dir, "upserts")


def partition_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the partitions a batch's upserts land in wholesale with those upserts."""
    return _one_batch_step(spark, data_dir, "replace")


def sync_resumable(spark: SparkSession, data_dir: str, job_name: str = STATUS_JOB) -> DataFrame:
    """Run the delete-ignoring job from its stored checkpoint into an empty target."""
    db = work_database(spark)
    job = status_sync_job(db, IGNORE)
    job_table = f"{db}.job_state"
    jobstate.ensure_job_table(spark, job_table, read_table(spark, data_dir, "job_state"))
    run_sync_job(spark, job, change_feed(spark, data_dir), job_table, job_name)
    return _read_target(spark, job)


def sync_restart(spark: SparkSession, data_dir: str, job_name: str = CASCADE_JOB) -> DataFrame:
    """Restart the delete-honouring job left running, onto its partly synced target.

    The target is first brought to the job's stored checkpoint, as the crashed run
    left it; the restart then publishes any complete leftover stage and applies the
    remaining batches.
    """
    db = work_database(spark)
    job = status_sync_job(db, APPLY)
    job_table = f"{db}.job_state"
    jobstate.ensure_job_table(spark, job_table, read_table(spark, data_dir, "job_state"))
    checkpoint = job_checkpoint(spark, data_dir, job_name)
    feed = change_feed(spark, data_dir)
    ensure_target(spark, job)
    if checkpoint is not None:
        run_sync(spark, job, feed, checkpoint=None, until=checkpoint)
    run_sync_job(spark, job, feed, job_table, job_name)
    return _read_target(spark, job)


def _row_lives(ups: DataFrame, dels: DataFrame) -> DataFrame:
    """Upsert rows with the first later batches that replace (``_next_upsert``) and
    delete (``_next_delete``) them."""
    by_group = Window.partitionBy("key_1", "key_2", "created").orderBy("_b")
    lives = ups.withColumn("_next_upsert", F.lead("_b").over(by_group))

    # Batches deleting each key, and batches whose tombstones name each partition:
    # at most one entry per batch, so a hot key costs no more than any other.
    deleted = dels.select(*KEYS, "created", F.col(f"{APPLIED}.batch").alias("_d"))
    by_key = deleted.groupBy(*KEYS).agg(F.collect_set("_d").alias("_by_key"))
    by_part = deleted.groupBy("created").agg(F.collect_set("_d").alias("_by_part"))
    looked_up = (
        lives.alias("u")
        .join(by_key.alias("k"), keys_match("u", "k", KEYS, True), "left")
        .join(by_part.alias("p"), F.col("u.created").eqNullSafe(F.col("p.created")), "left")
    )
    later_kills = F.filter(
        F.array_intersect(F.col("k._by_key"), F.col("p._by_part")), lambda b: b > F.col("u._b")
    )
    return looked_up.select("u.*", F.array_min(later_kills).alias("_next_delete"))


def target_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row the delete-honouring target ever held, with the batch that wrote it, the
    batch that ended it, and whether a delete or a newer row did."""
    ups, dels = change_set(change_feed(spark, data_dir), FEED, target_mapping(), APPLY)
    lives = _row_lives(ups.withColumn("_b", F.col(f"{APPLIED}.batch")), dels)
    end = F.least("_next_upsert", "_next_delete")
    by_delete = F.col("_next_delete") == end  # a batch's deletes run before its upserts
    return lives.select(
        "change_id", "key_1", "key_2", "status", "created",
        F.col("_b").alias("valid_from"),
        end.alias("valid_to"),
        F.when(by_delete, "delete").when(end.isNotNull(), "upsert").alias("ended_by"),
    )


def sync_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each batch: target size, and the batch's tombstones, upserts and partitions.

    Each upsert row lives from its batch until the first later batch that removes
    it: the next upsert of its key and partition, or the next batch holding a
    tombstone of its key and one naming its partition.  Target size after a batch is
    then a running sum of +1/-1 events, computed without replaying the feed per batch.
    """
    feed = change_feed(spark, data_dir)
    ups, dels = change_set(feed, FEED, target_mapping(), APPLY)
    lives = _row_lives(ups := ups.withColumn("_b", F.col(f"{APPLIED}.batch")), dels)
    ends = lives.select("_b", F.least("_next_upsert", "_next_delete").alias("_end"))
    delta = (
        ends.select(F.col("_b").alias("batch"), F.lit(1).alias("d"))
        .unionByName(ends.where(F.col("_end").isNotNull()).select(F.col("_end").alias("batch"), F.lit(-1).alias("d")))
        .groupBy("batch")
        .agg(F.sum("d").alias("d"))
    )
    batches = feed.select("batch").distinct()
    tomb_counts = (
        ch.tombstones(feed, FEED).groupBy("batch").agg(F.count_distinct("change_id").alias("tombstones"))
    )
    upsert_counts = ups.groupBy(F.col("_b").alias("batch")).agg(F.count(F.lit(1)).alias("upserts"))
    touched = (
        ups.select(F.col("_b").alias("batch"), "created")
        .unionByName(dels.select(F.col(f"{APPLIED}.batch").alias("batch"), "created"))
        .groupBy("batch")
        .agg(
            (F.count_distinct("created") + F.max(F.col("created").isNull().cast("int"))).alias(
                "touched_partitions"
            )
        )
    )
    per_batch = (
        batches.join(delta, "batch", "left")
        .join(tomb_counts, "batch", "left")
        .join(upsert_counts, "batch", "left")
        .join(touched, "batch", "left")
    )
    running = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select(
        "batch",
        F.sum(F.coalesce("d", F.lit(0))).over(running).cast("bigint").alias("target_rows"),
        F.coalesce("tombstones", F.lit(0)).cast("bigint").alias("tombstones"),
        F.coalesce("upserts", F.lit(0)).cast("bigint").alias("upserts"),
        F.coalesce("touched_partitions", F.lit(0)).cast("bigint").alias("touched_partitions"),
    )


def quarantine(spark: SparkSession, rejected: DataFrame, name: str) -> DataFrame:
    """Write rejected rows, with their reason, to a quarantine table and read it back."""
    db = work_database(spark)
    table = f"{db}.{name}"
    rejected.write.format("parquet").mode("overwrite").saveAsTable(table)
    return spark.table(table)


def publish_checked(spark: SparkSession, checked: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Store checked rows once and read them back as (valid rows, quarantined rows).

    ``reason`` names the rule a row breaks, NULL for none.  The two kinds are partitions of
    one table, so a sync that reads the valid rows opens no quarantined file.
    """
    table = f"{work_database(spark)}.{name}"
    marked = checked.withColumn("quarantined", F.col("reason").isNotNull())
    marked.write.format("parquet").partitionBy("quarantined").saveAsTable(table)
    stored = spark.table(table)
    return (
        stored.where(~F.col("quarantined")).drop("quarantined", "reason"),
        stored.where(F.col("quarantined")).drop("quarantined"),
    )


def sync_valid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the change records that pass the feed's rules, honouring deletes."""
    valid, _ = validate_feed(spark, change_feed(spark, data_dir))
    job = status_sync_job(work_database(spark), APPLY)
    run_sync(spark, job, valid)
    return _read_target(spark, job)


def table_ensure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the target with its declared schema and partitioning unless it exists.

    The target is ensured, filled from the feed, then ensured again: the second call
    finds the table and leaves it, rows included.  Returns the table's rows.
    """
    db = work_database(spark)
    job = status_sync_job(db, APPLY)
    catalog.ensure_table(spark, job.target.name, TARGET_SCHEMA, TARGET_PARTITIONS)
    run_sync(spark, job, change_feed(spark, data_dir))
    if catalog.ensure_table(spark, job.target.name, TARGET_SCHEMA, TARGET_PARTITIONS):
        raise RuntimeError(f"{job.target.name} was created twice")
    return _read_target(spark, job)


def stale_moved_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a moved key left behind in the partition-scoped, delete-honouring target.

    A key whose registration date changes gets a row in each partition it passes
    through, because partition-scoped upserts and deletes never look at other
    partitions.  Every row of a key other than its newest (greatest source batch,
    then change id) is such a leftover; it is listed with the partition and batch of
    the key's newest row.  Table-scoped sync leaves none of these.
    """
    current = current_target(spark, data_dir)
    newest = latest_rows(
        current,
        list(TARGET_KEYS),
        newest_first("source_batch", "change_id"),
        ["key_1", "key_2", "change_id", "created", "source_batch"],
    )
    return (
        current.alias("r")
        .join(newest.alias("n"), keys_match("r", "n", list(TARGET_KEYS), True))
        .where(F.col("r.change_id") != F.col("n.change_id"))
        .select(
            *[F.col(f"r.{c}") for c in TARGET_COLUMNS],
            F.col("n.created").alias("current_created"),
            F.col("n.source_batch").alias("current_batch"),
        )
    )
