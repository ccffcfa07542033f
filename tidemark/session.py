"""Session helpers: the shared work folder, temporary settings and unique names."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder jobs write their tables and stream checkpoints under.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  When that is
    unset and Spark runs in local mode, a fresh folder is created and set, so local
    runs and tests work out of the box; on a cluster the setting is required, since
    a machine-local folder is not visible to every executor.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder every executor can reach before running jobs"
        )
    root = tempfile.mkdtemp(prefix="tidemark-")
    spark.conf.set(CHECKPOINT_DIR_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def unique_name(prefix: str) -> str:
    """A catalog-safe name unique to this call."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def work_database(spark: SparkSession, prefix: str = "tidemark") -> str:
    """Create a fresh database located in the shared work folder and return its name."""
    name = unique_name(prefix)
    location = f"{work_root(spark)}/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session setting for the duration of a block and restore it afterwards."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
