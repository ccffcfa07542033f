"""Merging a change set into a keyed, partitioned target.

The batch-by-batch rule: for each batch in ascending order, first remove target
rows whose key is the key of one of the batch's tombstones and whose partition is
the partition of one of the batch's tombstones (the two tests are independent),
then let each upsert replace the target row with its key and partition.

Applied to a run of batches this has a closed form: a row written by batch ``b``
survives exactly when no later batch removes it, either by an upsert on the same
key and partition or by the delete rule above.  Rows already in the target count as
older than every batch.  So all pending batches merge in one plan:

* the last writer of each (key, partition) is a ``max_by`` aggregation;
* it is removed when a later batch holds a tombstone of its key *and* a tombstone
  naming its partition: tombstones are folded into the batches deleting each key and
  the batches naming each partition (at most one entry per batch), looked up with
  one join each, and intersected.

Nothing pairs a key with every tombstone partition, and no lookup grows with the
number of feed rows of a key, so the work stays linear in the change set.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import dealt_out, keys_match, latest_rows
from tidemark.operators import changes as ch
from tidemark.specs import FeedSpec, SyncOptions

APPLIED = "_applied"  # (epoch, batch): 0 for rows already in the target, 1 for the feed


def applied_at(batch: str | Column, epoch: int = 1) -> Column:
    """The order in which a row was applied: feed batches after existing rows."""
    b = F.col(batch) if isinstance(batch, str) else batch
    return F.struct(F.lit(epoch).alias("epoch"), b.cast("string").alias("batch"))


def change_set(
    changes: DataFrame,
    feed: FeedSpec,
    mapping: Mapping[str, str | Column],
    options: SyncOptions,
) -> tuple[DataFrame, DataFrame | None]:
    """Split a feed into the upserts to write and the tombstones to apply.

    Both come back in the target's layout (``mapping``) plus the ``_applied`` order.
    Upserts are each key's newest row of its batch (``versions="latest"``, with
    tombstones taking part in the choice when deletes apply) or every live row
    (``versions="all"``).  The feed is projected to the mapped columns and the
    ordering columns first, so wide payload the target does not keep is never read.
    """
    control = [F.col(k).alias(f"_key{i}") for i, k in enumerate(feed.keys)]
    control.append(F.col(feed.batch).alias("_batch"))
    if feed.op is not None:
        control.append(F.col(feed.op).alias("_op"))
    order = ch.version_order(feed)
    control += [F.col(c).alias(f"_ord{i}") for i, c in enumerate(order)]
    inner = FeedSpec(
        keys=tuple(f"_key{i}" for i in range(len(feed.keys))),
        batch="_batch",
        op="_op" if feed.op is not None else None,
        seq="_ord0" if order else None,
        tiebreak=tuple(f"_ord{i}" for i in range(1, len(order))),
    )
    targets = list(mapping)
    rows = ch.with_change(changes, feed).select(*control, *[_mapped(mapping, t) for t in targets])
    if options.versions == "latest":
        ups = ch.latest(rows, inner, deletes=options.deletes, per_batch=True)
    else:
        ups = ch.live_changes(rows, inner)
    ups = ups.select(*targets, applied_at("_batch").alias(APPLIED))
    if options.deletes == "ignore" or feed.op is None:
        return ups, None
    dels = ch.tombstones(rows, inner).select(*targets, applied_at("_batch").alias(APPLIED))
    return ups, dels


def _mapped(mapping: Mapping[str, str | Column], target: str) -> Column:
    source = mapping[target]
    col = F.col(source) if isinstance(source, str) else source
    return col.alias(target)


def merge(
    upserts: DataFrame | None,
    deletes: DataFrame | None,
    existing: DataFrame | None,
    keys: Sequence[str],
    partitions: Sequence[str],
    options: SyncOptions = SyncOptions(),
) -> DataFrame:
    """Target rows after applying ``upserts`` and ``deletes`` on top of ``existing``.

    ``upserts`` and ``deletes`` are in the target layout with an ``_applied`` column
    (see :func:`change_set`); ``existing`` is in the plain target layout.  Either
    change input may be ``None``.  The result has the target's columns only.
    """
    keys, partitions = list(keys), list(partitions)
    parts: list[DataFrame] = []
    if existing is not None:
        parts.append(existing.withColumn(APPLIED, applied_at(F.lit(""), epoch=0)))
    if upserts is not None:
        parts.append(upserts)
    if not parts:
        raise ValueError("nothing to merge: give existing rows or upserts")
    columns = [c for c in parts[0].columns if c != APPLIED]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)

    never_matched = None
    if not options.null_safe:
        has_null = F.lit(False)
        for k in keys:
            has_null = has_null | F.col(k).isNull()
        never_matched = rows.where(has_null)
        rows = rows.where(~has_null)

    group = keys + partitions if options.scope == "partition" else keys
    if options.versions == "latest":
        last = latest_rows(dealt_out(rows, group), group, F.col(APPLIED), columns + [APPLIED])
    else:
        last_at = rows.groupBy(*group).agg(F.max(APPLIED).alias(APPLIED))
        last = rows.alias("r").join(
            last_at.alias("m"),
            keys_match("r", "m", group + [APPLIED], null_safe=True),
            "left_semi",
        )

    if deletes is not None:
        last = _drop_deleted(last, deletes, keys, partitions, options)

    out = last.select(*columns)
    if never_matched is not None:
        out = out.unionByName(never_matched.select(*columns))
    return out


def _drop_deleted(
    last: DataFrame,
    deletes: DataFrame,
    keys: list[str],
    partitions: list[str],
    options: SyncOptions,
) -> DataFrame:
    """Rows of ``last`` that no later batch's tombstones remove.

    Tombstones are reduced to two lookups: per key, the batches deleting it; per
    partition, the batches whose tombstones name it.  Each holds at most one entry
    per batch, however many rows the feed has, so a hot key costs no more than any
    other.  A row is removed when some batch after the one that wrote it is in both
    its key's and its partition's list (with table scope, in its key's list alone).
    Both lookups join one row per key or partition, so no row is duplicated.
    """
    # One column for the whole key, in which NULL equals NULL, so the join keeps the tasks that
    # rows are dealt out to.  Keys that never match with NULL parts are not in ``last``.
    key = F.struct(*keys).alias("_key")
    by_key = deletes.groupBy(key).agg(F.collect_set(f"{APPLIED}.batch").alias("_by_key"))
    out = dealt_out(last.select("*", key), ["_key"]).join(by_key, "_key", "left").drop("_key")
    # Plain batch names: sets of structs are compared pair by pair.
    written, is_stored = F.col(f"{APPLIED}.batch"), F.col(f"{APPLIED}.epoch") == 0
    later = F.filter("_by_key", lambda b: is_stored | (b > written))
    if options.scope == "table":
        hits = later
    else:
        by_part = deletes.groupBy(*partitions).agg(F.collect_set(f"{APPLIED}.batch").alias("_by_part"))
        out = out.alias("l").join(
            by_part.alias("p"), keys_match("l", "p", partitions, True), "left"
        ).select("l.*", "p._by_part")
        hits = F.array_intersect(later, F.col("_by_part"))
    removed = F.coalesce(F.size(hits) > 0, F.lit(False))
    return out.where(~removed).drop("_by_key", "_by_part")


def sync_changes(
    changes: DataFrame,
    feed: FeedSpec,
    mapping: Mapping[str, str | Column],
    keys: Sequence[str],
    partitions: Sequence[str],
    options: SyncOptions = SyncOptions(),
    existing: DataFrame | None = None,
) -> DataFrame:
    """Apply every batch of ``changes`` in order to ``existing`` (empty when ``None``)."""
    ups, dels = change_set(changes, feed, mapping, options)
    return merge(ups, dels, existing, keys, partitions, options)


def patch_by_key(
    table: DataFrame,
    patches: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Set patched fields of keyed rows, keeping the rest; insert absent keys.

    ``patches`` holds one row per key with, for each field ``f``, the value in ``f``
    and a flag ``f__set`` saying whether the patch sets it (a patch may set NULL).
    Fields a patch does not set keep their stored value, or NULL for a new key.
    """
    keys = list(keys)
    cols = []
    for c in table.columns:
        if c in keys:
            cols.append(F.coalesce(F.col(f"t.{c}"), F.col(f"p.{c}")).alias(c))
        elif c in fields:
            cols.append(
                F.when(F.col(f"p.{c}__set"), F.col(f"p.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
            )
        else:
            cols.append(F.col(f"t.{c}").alias(c))
    return (
        table.alias("t")
        .join(patches.alias("p"), keys_match("t", "p", keys, True), "full_outer")
        .select(*cols)
    )
