"""Replacing several partitions of a table so that a stopped run loses nothing.

The new rows are first written to a staging table and the replacement is logged; only
then are the table's partitions overwritten.  A run that stops in between leaves a
complete stage, which the next run publishes before it reads the table.  Logs are
append-only tables of entries that are open until an entry with the same id closes them.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tidemark.session import unique_name
from tidemark.sources import catalog
from tidemark.sources.schemas import BOOLEAN, STRING, schema

LOG_SCHEMA = schema(("entry", STRING), ("stage", STRING), ("touched", STRING), ("closed", BOOLEAN))


def log_name(table: str) -> str:
    return f"{table}__publishes"


def write_entry(
    spark: SparkSession, log: str, entry: str, touched: Sequence[Sequence[object]] = (), stage: str = "", closed: bool = False
) -> None:
    catalog.ensure_table(spark, log, LOG_SCHEMA)
    row = (entry, stage, json.dumps([list(t) for t in touched], default=str), closed)
    catalog.write_partitions(spark.createDataFrame([row], LOG_SCHEMA), log, "append")


def open_entries(spark: SparkSession, log: str, table: str, partitions: Sequence[str]) -> list[tuple[str, str, list[tuple]]]:
    """Entries not closed yet, oldest first: id, stage and partition values of ``table``."""
    if not spark.catalog.tableExists(log):
        return []
    states = spark.table(log).groupBy("entry").agg(F.max("closed").alias("closed"), F.max("stage").alias("stage"), F.max("touched").alias("touched"))
    kinds = [spark.table(table).schema[p].dataType for p in partitions]

    def value(kind, text):
        return date.fromisoformat(text) if text is not None and isinstance(kind, DateType) else text

    return [
        (r["entry"], r["stage"], [tuple(map(value, kinds, t)) for t in json.loads(r["touched"])])
        for r in states.where("not closed").orderBy("entry").collect()
    ]


def recover(spark: SparkSession, table: str, partitions: Sequence[str]) -> None:
    """Publish what an earlier run staged for ``table`` and did not finish publishing.

    The stage stays, since another run made it; its log entry is closed.
    """
    for entry, stage, touched in open_entries(spark, log_name(table), table, partitions):
        catalog.replace_partitions(spark, table, partitions, stage, touched)
        write_entry(spark, log_name(table), entry, closed=True)


def replace(spark: SparkSession, table: str, partitions: Sequence[str], rows: DataFrame, touched: Sequence[Sequence[object]]) -> None:
    """Make each touched partition hold exactly its part of ``rows``, which may be read
    from the table itself."""
    entry = unique_name("publish")
    stage = f"{table}__{entry}"
    stored = spark.table(table).schema
    catalog.ensure_table(spark, stage, StructType(list(stored.fields)), partitions)
    catalog.write_partitions(rows, stage, "append")
    write_entry(spark, log_name(table), entry, touched, stage)
    catalog.replace_partitions(spark, table, partitions, stage, touched)
    write_entry(spark, log_name(table), entry, closed=True)
    catalog.drop_table(spark, stage)
