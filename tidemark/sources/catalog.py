"""Catalog tables the jobs write: ensure, scan, partition listing, drop and replace.

Targets are partitioned Parquet tables in the session catalog.  Parquet tables do not
support ``MERGE`` or row-level ``DELETE``, so changes are published by rewriting
whole partitions: a dynamic partition overwrite replaces exactly the partitions that
have output rows, and partitions a change leaves empty are dropped afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import session_conf

OVERWRITE_MODE_CONF = "spark.sql.sources.partitionOverwriteMode"


def quote_name(name: str) -> str:
    """Backquote each part of a possibly qualified table name."""
    return ".".join(f"`{p.replace('`', '``')}`" for p in name.split("."))


def sql_literal(value: object) -> str:
    """A SQL literal for a partition value; quotes are escaped, NULL stays NULL."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def ensure_table(
    spark: SparkSession, name: str, schema: StructType, partitions: Sequence[str] = (), lookup_keys: Sequence[str] = ()
) -> bool:
    """Create ``name`` empty with ``schema`` and ``partitions`` unless it exists.

    Returns True when the table was created, False when an existing one was left alone.
    Files of the table carry Bloom filters of the ``lookup_keys``, sized by their values.
    Partition columns are stored last, as the catalog orders them.
    """
    if table_exists(spark, name):
        return False
    empty = spark.createDataFrame([], schema)
    ordered = [c for c in empty.columns if c not in partitions] + list(partitions)
    writer = empty.select(*ordered).write.format("parquet").mode("ignore")
    if partitions:
        writer = writer.partitionBy(*partitions)
    for key in lookup_keys:
        writer = writer.option(f"parquet.bloom.filter.enabled#{key}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
    writer.saveAsTable(name)
    return True


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    """The table's partition columns, in order."""
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def partition_filter(partitions: Sequence[str], values: dict[str, object]) -> Column:
    """Predicate selecting one partition: every given column equals its value.

    NULL matches NULL.  An empty spec is rejected rather than selecting everything.
    """
    if not values:
        raise ValueError("a partition spec needs at least one column")
    cond = None
    for col, value in values.items():
        if col not in partitions:
            raise ValueError(f"{col!r} is not a partition column")
        c = F.col(col).eqNullSafe(F.lit(value))
        cond = c if cond is None else cond & c
    return cond


def in_partitions(partitions: Sequence[str], values: Sequence[Sequence[object]]) -> Column:
    """Predicate selecting the listed partitions (tuples in ``partitions`` order).

    Literal values let Catalyst prune the scan to those partitions; NULL matches NULL.
    """
    return in_partitions_of(partitions, partitions, values)


def in_partitions_of(
    partitions: Sequence[str], expressions: Sequence[str | Column], values: Sequence[Sequence[object]]
) -> Column:
    """Like :func:`in_partitions`, but tests expressions yielding the partition values."""
    cols = [F.col(e) if isinstance(e, str) else e for e in expressions]
    if len(cols) == 1:
        present = [v[0] for v in values if v[0] is not None]
        if present and isinstance(expressions[0], str) and all(isinstance(value, str) for value in present):
            # As text: hundreds of literals made one by one take longer than reading the partitions.
            cond = F.expr(f"{quote_name(expressions[0])} in ({', '.join(map(sql_literal, present))})")
        else:
            cond = cols[0].isin(present) if present else F.lit(False)
        if any(v[0] is None for v in values):
            cond = cond | cols[0].isNull()
        return cond
    if not values:
        return F.lit(False)
    # One flat membership test: Spark looks thousands of partitions up in a set, and fields of
    # a struct match NULL with NULL.
    def together(fields: Sequence[Column]) -> Column:
        return F.struct(*[field.alias(name) for field, name in zip(fields, partitions)])

    return together(cols).isin([together([F.lit(x) for x in v]) for v in values])


def partition_scan(spark: SparkSession, name: str, partitions: Sequence[str], values: dict) -> DataFrame:
    """Rows of one partition (or of all partitions matching a partial spec)."""
    return spark.table(name).where(partition_filter(partitions, values))


NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"  # directory name the catalog gives NULL


def is_empty(spark: SparkSession, name: str) -> bool:
    """True when the table holds no rows; answered from the catalog for a
    partitioned table (no partitions), by a one-row probe otherwise."""
    if partition_columns(spark, name):
        return partition_list(spark, name).isEmpty()
    return spark.table(name).isEmpty()


def partition_list(spark: SparkSession, name: str) -> DataFrame:
    """The table's partitions from the catalog, as typed and decoded values.

    ``SHOW PARTITIONS`` answers from metadata without reading data files, but it
    returns ``col=value/...`` names with special characters percent-escaped and NULL
    written as a placeholder; these are decoded here (a literal ``+`` is protected
    from URL decoding first).
    """
    parts = partition_columns(spark, name)
    types = {f.name: f.dataType for f in spark.table(name).schema.fields}
    listing = spark.sql(f"SHOW PARTITIONS {quote_name(name)}")
    spec = F.str_to_map(F.col("partition"), F.lit("/"), F.lit("="))
    cols = []
    for p in parts:
        raw = spec.getItem(p)
        decoded = F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))
        value = F.when(raw != F.lit(NULL_PARTITION), decoded)
        cols.append(value.cast(types[p]).alias(p))
    return listing.select(*cols)


def write_partitions(
    df: DataFrame, name: str, mode: str = "append", tasks: int | None = None, partitions: Sequence[str] | None = None
) -> None:
    """Write rows into an existing table, by position in the table's column order.

    ``mode="overwrite"`` replaces only the partitions that receive rows (dynamic
    partition overwrite); it is set on the session around the write because the
    writer option is ignored for catalog inserts.  ``tasks`` deals the partitions out to so
    many tasks, which writes many tiny ones faster than by size.  The table's partition
    columns are looked up unless ``partitions`` names them.
    """
    spark = df.sparkSession
    ordered = df.select(*spark.table(name).columns)
    partitions = partition_columns(spark, name) if partitions is None else partitions
    if partitions and tasks:
        ordered = ordered.repartition(tasks, *partitions)
    elif partitions:
        # Group rows by partition value so each partition gets few, large files;
        # adaptive execution still splits a partition value holding many rows.
        ordered = ordered.hint("rebalance", *partitions)
    if mode == "overwrite":
        with session_conf(spark, OVERWRITE_MODE_CONF, "dynamic"):
            ordered.write.insertInto(name, overwrite=True)
    elif mode == "append":
        ordered.write.insertInto(name, overwrite=False)
    else:
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")


def drop_partitions(
    spark: SparkSession, name: str, partitions: Sequence[str], values: Iterable[Sequence[object]]
) -> int:
    """Drop the listed partitions and their rows; absent ones are skipped.

    ``values`` holds one tuple per partition, in ``partitions`` order.  Returns the
    number of partition specs sent.
    """
    specs = []
    for row in values:
        pairs = ", ".join(f"`{c}` = {sql_literal(v)}" for c, v in zip(partitions, row))
        specs.append(f"PARTITION ({pairs})")
    for start in range(0, len(specs), 500):
        chunk = ", ".join(specs[start : start + 500])
        spark.sql(f"ALTER TABLE {quote_name(name)} DROP IF EXISTS {chunk}")
    return len(specs)


def truncate_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"TRUNCATE TABLE {quote_name(name)}")


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")


def replace_partitions(
    spark: SparkSession,
    name: str,
    partitions: Sequence[str],
    staged: DataFrame | str,
    touched: Sequence[Sequence[object]],
) -> None:
    """Make each touched partition hold exactly its staged rows.

    ``staged`` is the name of a staging table, or a DataFrame (kept in memory and
    on local disk for the duration, so it is computed once).  Staged partitions are
    overwritten in one write; touched partitions with no staged rows are dropped.
    Partitions not touched keep their files.
    """
    if not partitions:
        # An unpartitioned table is replaced whole, emptied included.
        write_partitions(spark.table(staged) if isinstance(staged, str) else staged, name, "overwrite")
        return
    if isinstance(staged, str):
        write_partitions(spark.table(staged), name, mode="overwrite")
        # Which partitions received rows: from the staging table's catalog entry.
        present_rows = partition_list(spark, staged).collect()
    else:
        rows = staged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Listed first: overwriting a table drops what is kept in memory of it.
            present_rows = rows.select(*partitions).distinct().collect()
            write_partitions(rows, name, mode="overwrite")
        finally:
            rows.unpersist()
    present = {tuple(r) for r in present_rows}
    emptied = [tuple(t) for t in touched if tuple(t) not in present]
    if emptied:
        drop_partitions(spark, name, partitions, emptied)
