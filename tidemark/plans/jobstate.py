"""The job-state table: one row per job with its status and last applied batch.

It is a small table partitioned by job name, so updating one job rewrites one
partition.  Only job state ever reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.keys import latest_rows, newest_first
from tidemark.operators.merge import patch_by_key
from tidemark.sources import catalog
from tidemark.sources.schemas import INT, STRING, schema

STOPPED = 0  # job finished normally
RUNNING = 1  # job in progress, or left so by a crash
FAILED = 2  # job stopped by an error (recorded before the error is re-raised)

JOB_STATE_SCHEMA = schema(("job_name", STRING), ("stat", INT), ("checkpoint", STRING))


def current_job_rows(state: DataFrame) -> DataFrame:
    """One row per job: of several stored rows, the greatest checkpoint, then stat."""
    return latest_rows(state, ["job_name"], newest_first("checkpoint", "stat"))


def ensure_job_table(spark: SparkSession, name: str, initial: DataFrame | None = None) -> None:
    """Create the job-state table, seeded with ``initial`` rows when it is new."""
    if catalog.ensure_table(spark, name, JOB_STATE_SCHEMA, ["job_name"]) and initial is not None:
        catalog.write_partitions(initial.select("job_name", "stat", "checkpoint"), name, "append")


def read_checkpoint(spark: SparkSession, table: str, job_name: str) -> str | None:
    """The job's last applied batch: the greatest non-NULL checkpoint of its rows."""
    row = (
        spark.table(table)
        .where(F.col("job_name") == F.lit(job_name))
        .agg(F.max("checkpoint").alias("checkpoint"))
        .first()
    )
    return None if row is None else row["checkpoint"]


def read_status(spark: SparkSession, table: str, job_name: str) -> int | None:
    rows = current_job_rows(spark.table(table).where(F.col("job_name") == F.lit(job_name))).collect()
    return rows[0]["stat"] if rows else None


def patch_job(spark: SparkSession, table: str, job_name: str, **fields: object) -> None:
    """Set the given fields (``stat``, ``checkpoint``) of one job; insert it if absent.

    The job's partition is rewritten with a single row.
    """
    state = spark.table(table).where(F.col("job_name") == F.lit(job_name))
    patch_cols = [F.lit(job_name).alias("job_name")]
    for col, dtype in (("stat", "int"), ("checkpoint", "string")):
        patch_cols.append(F.lit(fields.get(col)).cast(dtype).alias(col))
        patch_cols.append(F.lit(col in fields).alias(f"{col}__set"))
    patch = spark.range(1).select(*patch_cols)
    updated = patch_by_key(current_job_rows(state), patch, ["job_name"], ["stat", "checkpoint"])
    # Materialise before overwriting the partition the update was read from.
    rows = updated.select("job_name", "stat", "checkpoint").collect()
    catalog.write_partitions(spark.createDataFrame(rows, JOB_STATE_SCHEMA), table, "overwrite", tasks=1)


def store_checkpoint(spark: SparkSession, table: str, job_name: str, checkpoint: str) -> None:
    """Record the last applied batch of a running job, whatever its row held before."""
    # Without Python rows, which would start a Python worker for every commit.
    row = spark.range(1).select(F.lit(job_name).alias("job_name"), F.lit(RUNNING).alias("stat"), F.lit(checkpoint).alias("checkpoint"))
    catalog.write_partitions(row, table, "overwrite", tasks=1, partitions=["job_name"])


def job_status_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's stored status and checkpoint, flagging jobs left running or stored twice."""
    from tidemark.sources.readers import read_table

    state = read_table(spark, data_dir, "job_state")
    counts = state.groupBy("job_name").agg(F.count(F.lit(1)).alias("stored_rows"))
    return current_job_rows(state).join(counts, "job_name").select(
        "job_name",
        "stat",
        "checkpoint",
        F.coalesce(F.col("stat") == RUNNING, F.lit(False)).alias("running"),
        "stored_rows",
    )


def fold_job_log(state: DataFrame, log: DataFrame) -> DataFrame:
    """Apply the latest requested patch of each job and field to the job-state rows.

    Per job and field the winning patch is the latest (``logged_at``, then
    ``log_id``); a ``STAT`` value that is not an integer sets NULL.  Fields without
    a patch keep the stored value; jobs only in the log are inserted.
    """
    field = F.upper(F.col("field"))
    winners = latest_rows(
        log.withColumn("field", field),
        ["job_name", "field"],
        newest_first("logged_at", "log_id"),
        ["job_name", "field", "value"],
    )
    patches = winners.groupBy("job_name").agg(
        F.max(F.when(F.col("field") == "STAT", F.col("value").try_cast("int"))).alias("stat"),
        F.max((F.col("field") == "STAT").cast("int")).cast("boolean").alias("stat__set"),
        F.max(F.when(F.col("field") == "CHECKPOINT", F.col("value"))).alias("checkpoint"),
        F.max((F.col("field") == "CHECKPOINT").cast("int")).cast("boolean").alias("checkpoint__set"),
    )
    return patch_by_key(current_job_rows(state), patches, ["job_name"], ["stat", "checkpoint"])


def patch_job_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the patch log into the job-state table and write it back, one row per job.

    The table is first stored with one row per job; then only the partitions of
    jobs named in the log are rewritten, so jobs without patches keep their files.
    """
    from tidemark.session import work_database
    from tidemark.sources.readers import read_table

    state = read_table(spark, data_dir, "job_state")
    log = read_table(spark, data_dir, "job_log")
    db = work_database(spark)
    table = f"{db}.job_state"
    ensure_job_table(spark, table, current_job_rows(state))
    patched = log.select("job_name").distinct()
    folded = fold_job_log(spark.table(table).join(patched, "job_name", "left_semi"), log)
    touched = [(r.job_name,) for r in patched.collect()]
    catalog.replace_partitions(
        spark, table, ["job_name"], folded.select("job_name", "stat", "checkpoint"), touched
    )
    return spark.table(table).select("job_name", "stat", "checkpoint")
