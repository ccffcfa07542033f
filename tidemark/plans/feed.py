"""Jobs reading the slip-status change feed: versions, tombstones, audits, checks.

The feed (``change_feed``) carries slip-status changes keyed by (key_1, key_2).
``op`` is the change type (``"D"`` exactly is a delete), ``seq`` the extraction time
ordering a key's versions, ``batch`` the daily ingestion batch.  Redelivered rows are
exact copies sharing a ``change_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import is_iso_date, utc_date
from tidemark.functions.keys import blank_as_null
from tidemark.operators import changes as ch
from tidemark.sources.readers import read_table
from tidemark.specs import DELETE_CODE, FeedSpec

FEED = FeedSpec(keys=("key_1", "key_2"), batch="batch", op="op", seq="seq", tiebreak=("change_id",))
KEYS = ["key_1", "key_2"]

# Default job whose checkpoint decides which batches are pending.
STATUS_JOB = "slip_status_sync"
# Batch read by the single-batch scan.
SCAN_BATCH = "2024-02-29"
HOT_KEY_COUNT = 20


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_feed")


def target_layout(df: DataFrame, key_names: tuple[str, str] = ("key_1", "key_2")) -> DataFrame:
    """Feed rows in the target's layout: keys, status, stored partition, source batch."""
    return ch.map_columns(
        df,
        {
            "change_id": "change_id",
            key_names[0]: "key_1",
            key_names[1]: "key_2",
            "status": "status",
            "created": blank_as_null("created"),
            "source_batch": "batch",
        },
    )


def latest_apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every key; a key whose newest change is a delete has none."""
    return ch.latest(change_feed(spark, data_dir), FEED, deletes="apply")


def latest_ignore_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last live version of every key; deletes are ignored."""
    return ch.latest(change_feed(spark, data_dir), FEED, deletes="ignore")


def rank_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with a change type, numbered per key newest first.

    Keys are ranked in daily buckets of extraction time, so a hot key is spread
    over many tasks.
    """
    return ch.rank_versions(change_feed(spark, data_dir), FEED, bucket=utc_date("seq"))


def tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delete records, superseded ones and repeats included, in the target layout."""
    return target_layout(ch.tombstones(change_feed(spark, data_dir), FEED))


def live_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All non-delete changes in the target layout, before any choice of version."""
    return target_layout(ch.live_changes(change_feed(spark, data_dir), FEED), ("id_1", "id_2"))


def pending_changes(spark: SparkSession, data_dir: str, job_name: str = STATUS_JOB) -> DataFrame:
    """Feed rows of batches strictly after the job's stored checkpoint."""
    return ch.pending(change_feed(spark, data_dir), FEED, job_checkpoint(spark, data_dir, job_name))


def touched_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, the target partitions its deletes and upserts land in."""
    feed = change_feed(spark, data_dir).withColumn("created", blank_as_null("created"))
    return ch.touched_partitions(ch.with_change(feed, FEED), FEED, ["created"])


def feed_batch_scan(spark: SparkSession, data_dir: str, batch: str = SCAN_BATCH) -> DataFrame:
    """All rows of one ingestion batch, late rows and repeats included."""
    return change_feed(spark, data_dir).where(F.col("batch") == F.lit(batch))


def dedup_changes(feed: DataFrame) -> DataFrame:
    """One row per change_id.  Copies are identical, so any copy will do; the
    aggregation is partial, so copies collapse before the shuffle."""
    return feed.dropDuplicates(["change_id"])


def feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed without redelivered copies."""
    return dedup_changes(change_feed(spark, data_dir))


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch volumes by change type, distinct keys, repeats and late rows."""
    feed = change_feed(spark, data_dir)
    # Copies of a change are identical rows, so grouping by the change's columns
    # gives one group per change (a hash aggregation with a count per group).  Few changes
    # have copies, so they are dealt out first: the task reading a file need not hold them all.
    per_change = feed.repartition("change_id").groupBy("change_id", "batch", "op", "seq", "key_1", "key_2").agg(
        F.count(F.lit(1)).alias("copies")
    )
    op = F.col("op")
    late = utc_date("seq") < F.date_sub(F.try_to_date("batch", "yyyy-MM-dd"), 1)
    return per_change.groupBy("batch").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("changes"),
        _count_if(op == "I").alias("inserts"),
        _count_if(op == "U").alias("updates"),
        _count_if(op == DELETE_CODE).alias("deletes"),
        _count_if(op.isNull()).alias("null_ops"),
        _count_if(op.isNotNull() & ~op.isin("I", "U", DELETE_CODE)).alias("other_ops"),
        _count_if(late.isNotNull() & late).alias("late"),
        F.count_distinct(F.struct("key_1", "key_2")).alias("keys"),
    )


def moving_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose live changes name more than one partition."""
    live = ch.live_changes(change_feed(spark, data_dir), FEED)
    created = blank_as_null("created")
    per_key_part = live.where(created.isNotNull()).select(*KEYS, "created").distinct()
    return (
        per_key_part.groupBy(*KEYS)
        .agg(
            F.count(F.lit(1)).alias("partitions"),
            F.min("created").alias("min_created"),
            F.max("created").alias("max_created"),
        )
        .where(F.col("partitions") >= 2)
    )


def _feed_order() -> Column:
    """Feed order: batch, then seq with NULL first, then change_id."""
    return F.struct(F.col("batch"), F.col("seq").isNotNull(), F.col("seq"), F.col("change_id"))


def orphan_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletes of keys with no live row ordered before them."""
    feed = change_feed(spark, data_dir).withColumn("_at", _feed_order())
    first_live = (
        ch.live_changes(feed, FEED).groupBy(*KEYS).agg(F.min("_at").alias("_first_live"))
    )
    dels = dedup_changes(ch.tombstones(feed, FEED))
    return (
        dels.alias("d")
        .join(
            first_live.alias("l"),
            F.col("d.key_1").eqNullSafe(F.col("l.key_1")) & F.col("d.key_2").eqNullSafe(F.col("l.key_2")),
            "left",
        )
        .where(F.col("l._first_live").isNull() | (F.col("l._first_live") > F.col("d._at")))
        .select("d.change_id", "d.key_1", "d.key_2", "d.batch", blank_as_null("d.created").alias("created"))
    )


def misplaced_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletes naming another partition than their key's latest live row before them.

    A key's rows are ordered by (batch, seq, change_id).  The lookup runs per
    (key, batch) so a hot key spreads over its batches; the last live row of earlier
    batches is carried forward over a table with one row per (key, batch).
    """
    feed = dedup_changes(
        change_feed(spark, data_dir)
        .where(F.col("op").isNotNull())
        .withColumn("created", blank_as_null("created"))
        .withColumn("_at", _feed_order())
    )
    is_live = F.col("op") != F.lit(DELETE_CODE)
    live_mark = F.when(is_live, F.struct(F.col("_at"), F.col("created").alias("c")))

    in_batch = Window.partitionBy(*KEYS, "batch").orderBy("_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    dels = feed.withColumn("_prev", F.last(live_mark, ignorenulls=True).over(in_batch)).where(
        ~is_live
    )
    per_batch = feed.groupBy(*KEYS, "batch").agg(F.max(live_mark).alias("_last"))
    earlier = Window.partitionBy(*KEYS).orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_batch.select(
        *KEYS, "batch", F.last("_last", ignorenulls=True).over(earlier).alias("_carry")
    )
    joined = dels.alias("d").join(
        carried.alias("c"),
        F.col("d.key_1").eqNullSafe(F.col("c.key_1"))
        & F.col("d.key_2").eqNullSafe(F.col("c.key_2"))
        & (F.col("d.batch") == F.col("c.batch")),
        "left",
    )
    before = F.coalesce(F.col("d._prev"), F.col("c._carry"))
    return joined.where(before.isNotNull() & ~F.col("d.created").eqNullSafe(before["c"])).select(
        "d.change_id",
        "d.key_1",
        "d.key_2",
        "d.batch",
        F.col("d.created").alias("tombstone_created"),
        before["c"].alias("live_created"),
    )


def hot_keys(spark: SparkSession, data_dir: str, top: int = HOT_KEY_COUNT) -> DataFrame:
    """The holders (key_1) with the most distinct changes, ranked.

    The distinct count is planned as hash aggregations on (holder, change) and then
    on holder, so a holder with a large share of the changes is spread by change
    before it is counted; only the top rows of each task reach the final sort.
    """
    counts = (
        change_feed(spark, data_dir)
        .where(F.col("key_1").isNotNull())
        .groupBy("key_1")
        .agg(F.count_distinct("change_id").alias("changes"))
    )
    top_rows = counts.orderBy(F.col("changes").desc(), F.col("key_1").asc()).limit(top)
    w = Window.orderBy(F.col("changes").desc(), F.col("key_1").asc())
    return top_rows.select(F.row_number().over(w).alias("position"), "key_1", "changes")


def approx_distinct_keys_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct (key_1, key_2) per batch, from a HyperLogLog++ sketch."""
    return (
        change_feed(spark, data_dir)
        .groupBy("batch")
        .agg(
            F.approx_count_distinct(F.struct("key_1", "key_2"), rsd=0.01)
            .cast("double")
            .alias("keys_estimate")
        )
    )


# Validation rules for change records, checked in this order.
VALID_OPS = ("I", "U", "D")


def feed_rule_violation() -> Column:
    """Name of the first rule a change record breaks, NULL when it passes."""
    created = F.col("created")
    bad_created = (F.col("op") != F.lit(DELETE_CODE)) & (
        created.isNull() | (created == "") | ~is_iso_date(created)
    )
    return (
        F.when(F.col("key_1").isNull() | F.col("key_2").isNull(), F.lit("null_key"))
        .when(F.col("op").isNull(), F.lit("null_op"))
        .when(~F.col("op").isin(*VALID_OPS), F.lit("unknown_op"))
        .when(F.col("seq").isNull(), F.lit("null_seq"))
        .when(bad_created, F.lit("bad_created"))
    )


def validate_feed(spark: SparkSession, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Publish distinct change records as (valid rows, quarantined rows with reason)."""
    from tidemark.plans.targets import publish_checked

    checked = dedup_changes(feed).withColumn("reason", feed_rule_violation())
    return publish_checked(spark, checked, "change_feed_checked")


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records breaking a feed rule, with the first broken rule."""
    _, bad = validate_feed(spark, change_feed(spark, data_dir))
    return bad.select("change_id", "reason", "batch")


def job_checkpoint(spark: SparkSession, data_dir: str, job_name: str) -> str | None:
    """Greatest non-NULL checkpoint stored for ``job_name`` in the input job_state."""
    row = (
        read_table(spark, data_dir, "job_state")
        .where(F.col("job_name") == F.lit(job_name))
        .agg(F.max("checkpoint").alias("c"))
        .first()
    )
    return row["c"]
