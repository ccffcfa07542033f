"""Tables holding the current row of every key, maintained increment by increment.

Such a table is partitioned by a column of the row (a day, a batch).  Folding in an
increment touches only the keys it names: their stored rows are merged with the
incoming ones by a version order, and only the partitions holding an old or a new
row of those keys are rewritten.  Because the merge keeps the greatest version, an
increment applied twice, or increments applied out of order, give the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.functions.keys import keys_match, latest_rows
from tidemark.plans import publish
from tidemark.sources import catalog


def ensure_current(spark: SparkSession, table: str, schema: StructType, partition: str) -> None:
    catalog.ensure_table(spark, table, schema, [partition])


def upsert_current(
    spark: SparkSession,
    table: str,
    keys: Sequence[str],
    order: Column,
    partition: str,
    increment: DataFrame,
    before_change: Callable[[list[tuple]], None] | None = None,
) -> list:
    """Fold ``increment`` into ``table``; return the partition values rewritten.

    ``order`` is greater for newer versions of a key's row.  ``before_change`` gets the
    partition values about to be rewritten, while the table still has its old rows.
    """
    publish.recover(spark, table, [partition])
    keys = list(keys)
    columns = spark.table(table).columns
    incoming = latest_rows(increment.select(*columns), keys, order)
    stored = spark.table(table)
    incoming_keys = incoming.select(*keys)
    previous = stored.alias("s").join(
        incoming_keys.alias("i"), keys_match("s", "i", keys, True), "left_semi"
    )
    merged = latest_rows(previous.unionByName(incoming), keys, order)
    touched = [
        (r[0],)
        for r in previous.select(partition).union(merged.select(partition)).distinct().collect()
    ]
    if not touched:
        return []
    if before_change is not None:
        before_change(touched)
    in_touched = stored.where(catalog.in_partitions([partition], touched))
    if in_touched.isEmpty():
        # Nothing stored is at stake, so a failed write is repaired by folding the
        # same increment again: write the new rows directly.
        catalog.write_partitions(merged.select(*columns), table, "overwrite")
        return [t[0] for t in touched]
    kept = (
        in_touched
        .alias("s")
        .join(incoming_keys.alias("i"), keys_match("s", "i", keys, True), "left_anti")
    )
    publish.replace(spark, table, [partition], kept.unionByName(merged.select(*kept.columns)), touched)
    return [t[0] for t in touched]
