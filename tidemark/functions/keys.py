"""Key matching, version ordering and newest-row selection.

Everything here stays inside Catalyst: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keys_match(left: str, right: str, columns: Sequence[str], null_safe: bool = True) -> Column:
    """Join condition equating ``columns`` of two aliased DataFrames.

    ``null_safe`` makes NULL equal to NULL (``<=>``); otherwise a NULL never matches.
    Spark still plans either form as an equi-join (hash or sort-merge), since it
    rewrites ``<=>`` into equality on a coalesced value plus a null flag.
    """
    conds = []
    for c in columns:
        lc, rc = F.col(f"{left}.{c}"), F.col(f"{right}.{c}")
        conds.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def blank_as_null(column: str | Column) -> Column:
    """The column with empty text turned into NULL."""
    c = F.col(column) if isinstance(column, str) else column
    return F.nullif(c, F.lit(""))


def newest_first(*columns: str) -> Column:
    """An orderable struct that is greater for newer rows.

    Each column is preceded by its not-NULL flag, so NULL counts as the oldest
    value of that column and the ``max`` of the struct picks the newest row.
    """
    parts = []
    for c in columns:
        parts.append(F.col(c).isNotNull())
        parts.append(F.col(c))
    return F.struct(*parts)


def dealt_out(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The same rows, those with equal ``columns`` in one task.

    There are as many tasks as ``spark.sql.shuffle.partitions`` says.  Without a number,
    adaptive execution joins small ones until they hold 64 MB of compressed rows, and sorting
    those takes ten times as much memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def latest_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order: Column,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The greatest row by ``order`` within each group, as one row per group.

    Implemented as a ``max_by`` aggregation rather than a window: the aggregation is
    partial, so each task reduces its rows to one per group before the shuffle and a
    hot group (one key holding a large share of rows) arrives pre-reduced.
    Groups compare NULL equal to NULL.
    """
    columns = list(columns if columns is not None else df.columns)
    payload = F.struct(*[F.col(c) for c in columns])
    return (
        df.groupBy(*group_by)
        .agg(F.max_by(payload, order).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in columns])
    )
