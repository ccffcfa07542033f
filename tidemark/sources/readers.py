"""Readers for the input tables, batch and streaming.

Each table is one Parquet dataset under a data folder.  Reading with the declared
schema lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The file source lists a folder or a glob.  A single file is turned into a glob
    that matches only itself, so one-file tables can be streamed as they are.
    """
    if path.endswith(".parquet"):
        return path[:-1] + "[t]"
    return path


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read input table ``name`` as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_source_path(table_path(data_dir, name)))
