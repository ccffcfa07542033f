"""Publishing to stored tables: touched partitions only, empty ones dropped, awkward
partition values, crash between staging and publishing, job state."""

import os
from urllib.parse import urlparse

import pytest
from tidemark.sources.schemas import LONG, STRING, schema

from tidemark.plans import jobstate
from tidemark.plans.syncjob import SyncJob, run_sync, run_sync_job
from tidemark.session import work_database
from tidemark.sources import catalog
from tidemark.specs import FeedSpec, SyncOptions, TableSpec

FEED_SCHEMA = "change_id long, k string, created string, op string, seq long, batch string"
TARGET_SCHEMA = schema(("change_id", LONG), ("k", STRING), ("source_batch", STRING), ("created", STRING))
FEED = FeedSpec(keys=("k",), seq="seq", tiebreak=("change_id",))
MAPPING = {"change_id": "change_id", "k": "k", "created": "created", "source_batch": "batch"}


def make_job(spark, options=SyncOptions()):
    db = work_database(spark, "t")
    return SyncJob(FEED, MAPPING, TableSpec(f"{db}.target", ("k",), ("created",)), TARGET_SCHEMA, options)


def location(spark, table):
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    loc = [r.data_type for r in rows if r.col_name == "Location"][0]
    return urlparse(loc).path


def files_by_partition(spark, table):
    root = location(spark, table)
    out = {}
    for d in sorted(os.listdir(root)):
        full = os.path.join(root, d)
        if os.path.isdir(full):
            out[d] = sorted(
                (f, os.stat(os.path.join(full, f)).st_mtime_ns)
                for f in os.listdir(full)
                if not f.startswith((".", "_"))
            )
    return out


def rows(spark, table):
    return sorted((r.change_id, r.k, r.created) for r in spark.table(table).collect())


def test_commit_rewrites_only_touched_partitions(spark):
    job = make_job(spark)
    feed = spark.createDataFrame(
        [
            (1, "a", "p1", "I", 1, "b1"),
            (2, "b", "p2", "I", 1, "b1"),
            (3, "c", "p3", "I", 1, "b1"),
            (4, "a", "p1", "U", 1, "b2"),
            (5, "c", "p3", "D", 1, "b2"),
        ],
        FEED_SCHEMA,
    )
    assert run_sync(spark, job, feed, until="b1") == "b1"
    before = files_by_partition(spark, job.target.name)
    assert run_sync(spark, job, feed, checkpoint="b1") == "b2"
    after = files_by_partition(spark, job.target.name)
    assert after["created=p2"] == before["created=p2"]
    assert after["created=p1"] != before["created=p1"]
    # p3 was emptied by a delete: its directory and catalog entry are gone
    assert "created=p3" not in after
    parts = [r.created for r in catalog.partition_list(spark, job.target.name).collect()]
    assert sorted(parts) == ["p1", "p2"]
    assert rows(spark, job.target.name) == [(2, "b", "p2"), (4, "a", "p1")]
    # nothing pending: no file is rewritten
    assert run_sync(spark, job, feed, checkpoint="b2") == "b2"
    assert files_by_partition(spark, job.target.name) == after


AWKWARD = [None, "", "10:00", "x/y=z", "a+b", "o'k", "50%"]


def test_awkward_partition_values_round_trip(spark):
    job = make_job(spark)
    data = [(i + 1, f"k{i}", v, "I", 1, "b1") for i, v in enumerate(AWKWARD)]
    feed = spark.createDataFrame(data, FEED_SCHEMA)
    run_sync(spark, job, feed)
    listed = {r.created for r in catalog.partition_list(spark, job.target.name).collect()}
    # empty text is stored as the NULL partition
    assert listed == {None, "10:00", "x/y=z", "a+b", "o'k", "50%"}
    stored = {r.created for r in spark.table(job.target.name).collect()}
    assert stored == listed
    for value in ["10:00", "x/y=z", "a+b", "o'k", "50%", None]:
        catalog.drop_partitions(spark, job.target.name, ["created"], [(value,)])
    assert spark.table(job.target.name).count() == 0
    catalog.drop_partitions(spark, job.target.name, ["created"], [("absent",)])


def test_partition_scan_needs_a_spec(spark):
    job = make_job(spark)
    catalog.ensure_table(spark, job.target.name, TARGET_SCHEMA, ["created"])
    with pytest.raises(ValueError):
        catalog.partition_scan(spark, job.target.name, ["created"], {})
    assert catalog.partition_scan(spark, job.target.name, ["created"], {"created": None}).count() == 0


def test_restart_publishes_a_leftover_stage(spark):
    job = make_job(spark)
    feed = spark.createDataFrame(
        [
            (1, "a", "p1", "I", 1, "b1"),
            (2, "b", "p1", "I", 1, "b1"),
            (3, "a", "p1", "U", 1, "b2"),
            (4, "c", "p2", "I", 1, "b2"),
            (5, "b", "p1", "D", 1, "b3"),
        ],
        FEED_SCHEMA,
    )
    run_sync(spark, job, feed, until="b1")
    # stage b2 and stop before publishing, as a crash between the two would
    assert run_sync(spark, job, feed, checkpoint="b1", until="b2", stage_only=True) == "b1"
    assert rows(spark, job.target.name) == [(1, "a", "p1"), (2, "b", "p1")]
    # the restart publishes the stage first, then applies b3
    assert run_sync(spark, job, feed, checkpoint="b1") == "b3"
    assert rows(spark, job.target.name) == [(3, "a", "p1"), (4, "c", "p2")]
    before = files_by_partition(spark, job.target.name)
    assert run_sync(spark, job, feed, checkpoint="b3") == "b3"
    assert files_by_partition(spark, job.target.name) == before


def test_job_state_records_progress_and_failure(spark):
    job = make_job(spark)
    job_table = job.target.name + "_jobs"
    jobstate.ensure_job_table(spark, job_table)
    feed = spark.createDataFrame([(1, "a", "p1", "I", 1, "b1"), (2, "b", "p1", "I", 1, "b2")], FEED_SCHEMA)
    run_sync_job(spark, job, feed, job_table, "demo", until="b1")
    assert jobstate.read_checkpoint(spark, job_table, "demo") == "b1"
    assert jobstate.read_status(spark, job_table, "demo") == jobstate.STOPPED
    run_sync_job(spark, job, feed, job_table, "demo")
    assert jobstate.read_checkpoint(spark, job_table, "demo") == "b2"
    later = spark.createDataFrame([(3, "c", "p1", "I", 1, "b3")], FEED_SCHEMA)
    with pytest.raises(Exception):
        # a feed without its order column cannot be applied
        run_sync_job(spark, job, later.drop("seq"), job_table, "demo")
    assert jobstate.read_status(spark, job_table, "demo") == jobstate.FAILED
    assert jobstate.read_checkpoint(spark, job_table, "demo") == "b2"
    assert spark.table(job_table).count() == 1


def test_table_scope_rewrites_old_partition_of_a_moved_key(spark):
    job = make_job(spark, SyncOptions(scope="table"))
    feed = spark.createDataFrame(
        [(1, "a", "p1", "I", 1, "b1"), (2, "b", "p1", "I", 1, "b1"), (3, "a", "p2", "U", 1, "b2")],
        FEED_SCHEMA,
    )
    run_sync(spark, job, feed, until="b1")
    run_sync(spark, job, feed, checkpoint="b1")
    assert rows(spark, job.target.name) == [(2, "b", "p1"), (3, "a", "p2")]


def test_truncate_keeps_the_table_and_drop_removes_it(spark):
    job = make_job(spark)
    feed = spark.createDataFrame([(1, "a", "p1", "I", 1, "b1")], FEED_SCHEMA)
    run_sync(spark, job, feed)
    catalog.truncate_table(spark, job.target.name)
    assert catalog.table_exists(spark, job.target.name)
    assert spark.table(job.target.name).count() == 0
    catalog.drop_table(spark, job.target.name)
    assert not catalog.table_exists(spark, job.target.name)


def test_one_commit_per_batch_equals_one_commit(spark):
    feed = spark.createDataFrame(
        [
            (1, "a", "p1", "I", 1, "b1"),
            (2, "b", "p2", "I", 1, "b1"),
            (3, "a", "p1", "U", 1, "b2"),
            (4, "b", "p2", "D", 1, "b3"),
            (5, "c", "p2", "I", 1, "b3"),
        ],
        FEED_SCHEMA,
    )
    whole = make_job(spark)
    run_sync(spark, whole, feed)
    stepwise = make_job(spark)
    seen = []
    assert run_sync(spark, stepwise, feed, on_commit=seen.append, batches_per_commit=1) == "b3"
    assert seen == ["b1", "b2", "b3"]
    assert rows(spark, stepwise.target.name) == rows(spark, whole.target.name) == [(3, "a", "p1"), (5, "c", "p2")]


def test_unpartitioned_target(spark):
    db = work_database(spark, "t")
    unpartitioned = schema(("change_id", LONG), ("k", STRING), ("source_batch", STRING), ("created", STRING))
    job = SyncJob(FEED, MAPPING, TableSpec(f"{db}.flat", ("k",), ()), unpartitioned, SyncOptions(scope="table"))
    feed = spark.createDataFrame(
        [(1, "a", "p1", "I", 1, "b1"), (2, "b", "p2", "I", 1, "b1"), (3, "a", "p1", "D", 1, "b2")],
        FEED_SCHEMA,
    )
    run_sync(spark, job, feed, until="b1")
    assert rows(spark, job.target.name) == [(1, "a", "p1"), (2, "b", "p2")]
    run_sync(spark, job, feed, checkpoint="b1")
    assert rows(spark, job.target.name) == [(2, "b", "p2")]


def test_table_scan_reads_the_stored_rows(spark):
    job = make_job(spark)
    run_sync(spark, job, spark.createDataFrame([(1, "a", "p1", "I", 1, "b1")], FEED_SCHEMA))
    assert [r.k for r in catalog.table_scan(spark, job.target.name).collect()] == ["a"]
