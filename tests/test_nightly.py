"""Sync jobs that continue a stored target over several runs."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tidemark.operators.merge import sync_changes
from tidemark.plans import jobstate, reload, targets
from tidemark.plans.feed import FEED, change_feed
from tidemark.plans.syncjob import run_sync
from tidemark.session import work_database
from tidemark.sources import catalog


@pytest.fixture(scope="module")
def few_batches(spark, tmp_path_factory):
    """A data folder with four batches of the odd rows' change feed."""
    folder = str(tmp_path_factory.mktemp("feed"))
    feed = spark.read.parquet(os.path.join(data_root(), "odd", "change_feed.parquet"))
    sizes = feed.groupBy("batch").count().orderBy(F.desc("count"), "batch").limit(4)
    batches = sorted(row["batch"] for row in sizes.collect())
    feed.where(F.col("batch").isin(batches)).coalesce(1).write.parquet(f"{folder}/change_feed.parquet")
    return folder, batches


def rows(frame):
    return Counter(map(tuple, frame.select(*targets.TARGET_COLUMNS).collect()))


def whole(spark, folder, options):
    feed = change_feed(spark, folder)
    return rows(
        sync_changes(feed, FEED, targets.target_mapping(), targets.TARGET_KEYS, targets.TARGET_PARTITIONS, options)
    )


@pytest.mark.parametrize("options", [targets.APPLY, targets.AS_WRITTEN, targets.AS_WRITTEN_IGNORE])
def test_a_run_stopped_before_its_checkpoint_adds_no_row_twice(spark, few_batches, options):
    folder, _ = few_batches
    job = targets.status_sync_job(work_database(spark), options)

    def lost(batch):
        raise ConnectionError("made up for the test")

    with pytest.raises(ConnectionError):
        run_sync(spark, job, change_feed(spark, folder), on_commit=lost)
    run_sync(spark, job, change_feed(spark, folder))
    assert rows(spark.table(job.target.name)) == whole(spark, folder, options)


@pytest.fixture(scope="module")
def few_partitions(spark, few_batches, tmp_path_factory):
    """The same batches with the rows of a few registration dates only."""
    folder = str(tmp_path_factory.mktemp("small"))
    feed = spark.read.parquet(f"{few_batches[0]}/change_feed.parquet")
    kept = feed.where("created is null or created like '%-05'").coalesce(1)
    kept.write.parquet(f"{folder}/change_feed.parquet")
    return folder, sorted(row["batch"] for row in kept.select("batch").distinct().collect())


def state_after(spark, folder, batch, options=targets.APPLY):
    feed = change_feed(spark, folder).where(F.col("batch") <= batch)
    return rows(sync_changes(feed, FEED, targets.target_mapping(), targets.TARGET_KEYS, targets.TARGET_PARTITIONS, options))


@pytest.mark.parametrize("step", ["log_commit", "patch_job", "truncate_table", "publish_stage"])
def test_a_stopped_reload_leaves_the_old_or_the_new_target(spark, few_partitions, monkeypatch, step):
    folder, batches = few_partitions
    db = work_database(spark)
    state, feed = f"{db}.job_state", change_feed(spark, folder)
    jobstate.ensure_job_table(spark, state)
    old, new = (targets.status_sync_job(db, options) for options in (targets.IGNORE, targets.APPLY))
    reload.run_sync_job(spark, old, feed, state, "job")
    owner = {"patch_job": jobstate, "truncate_table": catalog}.get(step, reload)

    def stops(*args, **fields):
        raise ConnectionError("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(owner, step, stops)
        with pytest.raises(ConnectionError):
            reload.reload_target(spark, new, feed, state, "job")
    reload.run_sync_job(spark, new, feed, state, "job")
    cleared = step in ("truncate_table", "publish_stage")
    assert rows(spark.table(new.target.name)) == whole(spark, folder, targets.APPLY if cleared else targets.IGNORE)
    assert jobstate.read_checkpoint(spark, state, "job") == batches[-1]
    assert reload.reload_target(spark, new, feed, state, "job") == batches[-1]
    assert rows(spark.table(new.target.name)) == whole(spark, folder, targets.APPLY)
