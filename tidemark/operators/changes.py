"""Reading a change feed: tombstones, live changes, version ranking, latest state.

A feed row is a tombstone when its change type equals ``"D"`` exactly; rows with a
NULL change type carry no change and are set aside; every other code (even ``"d"``)
is an upsert.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.keys import dealt_out, latest_rows, newest_first
from tidemark.specs import DELETE_CODE, FeedSpec


def version_order(feed: FeedSpec) -> list[str]:
    """Columns ordering a key's versions, most significant first."""
    cols = [feed.seq] if feed.seq else []
    return cols + list(feed.tiebreak)


def with_change(df: DataFrame, feed: FeedSpec) -> DataFrame:
    """Rows that carry a change: those with a change type (all rows without an op column)."""
    if feed.op is None:
        return df
    return df.where(F.col(feed.op).isNotNull())


def is_tombstone(feed: FeedSpec) -> Column:
    if feed.op is None:
        return F.lit(False)
    return F.col(feed.op) == F.lit(DELETE_CODE)


def tombstones(df: DataFrame, feed: FeedSpec) -> DataFrame:
    """Every delete record, superseded ones and repeats included."""
    return df.where(is_tombstone(feed))


def live_changes(df: DataFrame, feed: FeedSpec) -> DataFrame:
    """Every non-delete change: NULL-op rows and exact ``"D"`` rows are dropped."""
    if feed.op is None:
        return df
    return df.where(F.col(feed.op).isNotNull() & (F.col(feed.op) != F.lit(DELETE_CODE)))


def rank_versions(
    df: DataFrame,
    feed: FeedSpec,
    name: str = "version_rank",
    bucket: Column | None = None,
) -> DataFrame:
    """Number each key's rows 1, 2, ... newest first (NULL order values last).

    Rows with a NULL change type are dropped; tombstones keep their rank.  A key's
    rows are split into buckets of its first order column (``bucket``, by default
    the value itself) so that one key with a large share of the rows is ranked by
    many tasks: a row's rank is its rank inside its bucket plus the number of the
    key's rows in newer buckets, which comes from a small per-(key, bucket) count.
    """
    order_cols = version_order(feed)
    rows = with_change(df, feed)
    if bucket is None:
        bucket = F.col(order_cols[0])
    rows = rows.withColumn("_bucket", bucket)
    keys = list(feed.keys)
    newest_bucket_first = F.col("_bucket").desc_nulls_last()
    counts = rows.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    newer = Window.partitionBy(*keys).orderBy(newest_bucket_first).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *keys, "_bucket", F.coalesce(F.sum("_n").over(newer), F.lit(0)).alias("_offset")
    )
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(
        *[F.col(c).desc_nulls_last() for c in order_cols]
    )
    ranked = rows.withColumn("_r", F.row_number().over(in_bucket))
    cond = None
    for c in keys + ["_bucket"]:
        one = F.col(f"r.{c}").eqNullSafe(F.col(f"o.{c}"))
        cond = one if cond is None else cond & one
    return (
        ranked.alias("r")
        .join(offsets.alias("o"), cond)
        .select(
            *[F.col(f"r.{c}") for c in df.columns],
            (F.col("r._r") + F.col("o._offset")).cast("int").alias(name),
        )
    )


def latest(
    df: DataFrame,
    feed: FeedSpec,
    deletes: str = "apply",
    per_batch: bool = False,
) -> DataFrame:
    """Each key's newest row, all columns unchanged.

    ``deletes="apply"``: tombstones take part in the choice and a key whose newest
    row is a tombstone yields nothing.  ``deletes="ignore"``: tombstones are dropped
    first, so a deleted key keeps its last live row.  ``per_batch`` chooses within
    each (batch, key) instead of over the whole feed.

    Rows are dealt out by batch and key before they are aggregated.  A well compressed
    file holds millions of changes, mostly of different keys, which the task reading it
    would otherwise have to sort at once.  A hot key is still spread over its batches.
    """
    rows = with_change(df, feed) if deletes == "apply" else live_changes(df, feed)
    group, order = [feed.batch, *feed.keys], newest_first(*version_order(feed))
    newest = latest_rows(dealt_out(rows, group), group, order)
    if not per_batch:
        newest = latest_rows(newest, feed.keys, order)
    if deletes == "apply":
        newest = newest.where(~is_tombstone(feed))
    return newest


def map_columns(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select and rename columns: ``{target_name: source column or expression}``."""
    cols = []
    for target, source in mapping.items():
        col = F.col(source) if isinstance(source, str) else source
        cols.append(col.alias(target))
    return df.select(*cols)


def pending(df: DataFrame, feed: FeedSpec, checkpoint: str | None, until: str | None = None) -> DataFrame:
    """Rows of batches strictly after ``checkpoint`` (all when ``None``), up to ``until``.

    The comparison is a plain predicate on the batch column, so Catalyst prunes
    batch partitions and pushes the filter into the scan.
    """
    out = df
    if checkpoint is not None:
        out = out.where(F.col(feed.batch) > F.lit(checkpoint))
    if until is not None:
        out = out.where(F.col(feed.batch) <= F.lit(until))
    return out


def touched_partitions(
    changes: DataFrame, feed: FeedSpec, partition: Sequence[str], deletes: str = "apply"
) -> DataFrame:
    """Per batch, the partition values its deletes and upserts land in.

    An upsert lands where its key's newest row of the batch says; every tombstone
    names a partition whether or not it is its key's newest row.
    """
    parts = list(partition)
    cols = [feed.batch] + parts
    upserts = latest(changes, feed, deletes=deletes, per_batch=True).select(*cols)
    if deletes == "ignore" or feed.op is None:
        return upserts.distinct()
    deleted = tombstones(changes, feed).select(*cols)
    return upserts.unionByName(deleted).distinct()
