"""Reading input tables, and tables kept in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import unique_name, work_root
from tidemark.sources.readers import table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Input table ``name`` of a data folder, with the schema its files carry."""
    return spark.read.parquet(table_path(data_dir, name))


def saved(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once to the shared work folder and read them back.

    What reads the result never computes ``rows`` again, not even after executors are
    lost, since the files lie in the folder named by ``spark.checkpoint.dir``.
    """
    spark = rows.sparkSession
    path = f"{work_root(spark)}/{unique_name(name)}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
