"""Plans stay inside Catalyst: filters reach the scan, unused columns are not read,
stored-table reads are pruned to partitions, and no Python runs per row."""

import os

import pytest

from tests.conftest import data_root
from tidemark.jobs import JOBS
from tidemark.operators import changes as ch
from tidemark.operators.merge import APPLIED, applied_at, merge, sync_changes
from tidemark.plans import targets
from tidemark.plans.feed import FEED, change_feed
from tidemark.session import work_database
from tidemark.sources import catalog
from tidemark.sources.schemas import LONG, STRING, schema


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf():
    return os.path.join(data_root(), "sf0.001")


def test_pending_batches_filter_reaches_the_scan(spark, sf):
    text = plan(ch.pending(change_feed(spark, sf), FEED, "2024-03-01"))
    assert "PushedFilters: [IsNotNull(batch), GreaterThan(batch,2024-03-01)]" in text


def test_merge_does_not_read_the_free_text_column(spark, sf):
    out = sync_changes(
        change_feed(spark, sf), FEED, targets.target_mapping(), targets.TARGET_KEYS, targets.TARGET_PARTITIONS
    )
    text = plan(out)
    assert "ReadSchema" in text and "detail" not in text


def test_stored_target_reads_only_touched_partitions(spark):
    db = work_database(spark, "plan")
    name = f"{db}.t"
    catalog.ensure_table(spark, name, schema(("k", STRING), ("n", LONG), ("created", STRING)), ["created"])
    catalog.write_partitions(spark.createDataFrame([("a", 1, "p1"), ("b", 2, "p2"), ("c", 3, None)], "k string, n long, created string"), name)
    df = spark.table(name).where(catalog.in_partitions(["created"], [("p1",), (None,)]))
    text = plan(df)
    assert "PartitionFilters: [" in text and "created" in text.split("PartitionFilters: [")[1].split("]")[0]
    assert sorted(r.k for r in df.collect()) == ["a", "c"]


def test_thousands_of_partitions_of_two_levels_are_pruned(spark):
    name = f"{work_database(spark, 'plan')}.t"
    catalog.ensure_table(spark, name, schema(("n", LONG), ("day", STRING), ("branch", LONG)), ["day", "branch"])
    rows = [(1, "d1", 1), (2, "d1", 2), (3, "d2", 1), (4, None, 2), (5, "d2", None), (6, None, None)]
    catalog.write_partitions(spark.createDataFrame(rows, "n long, day string, branch long"), name)
    wanted = [("d1", 2), (None, 2), ("d2", None), *((f"other {i}", i) for i in range(3000))]
    df = spark.table(name).where(catalog.in_partitions(["day", "branch"], wanted))
    assert sorted(row.n for row in df.collect()) == [2, 4, 5]
    assert len(df.inputFiles()) == 3
    assert spark.table(name).where(catalog.in_partitions(["day", "branch"], [])).isEmpty()


@pytest.mark.parametrize(
    "name",
    ["latest_apply_deletes", "rank_versions", "state_diff", "sync_progress", "misplaced_tombstones",
     "batch_audit", "slip_id_audit", "slips_with_payment_key", "key_status_changes", "approx_amount_quantiles"],
)
def test_no_python_per_row(spark, sf, name):
    text = plan(JOBS[name](spark, sf))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_newest_row_uses_a_partial_aggregate(spark, sf):
    text = plan(JOBS["latest_apply_deletes"](spark, sf))
    assert "partial_max_by" in text


@pytest.mark.parametrize("name", ["state_as_of", "latest_apply_deletes", "batch_audit"])
def test_tasks_reading_the_feed_do_not_hold_its_rows(spark, sf, name):
    steps = plan(JOBS[name](spark, sf)).splitlines()
    scans = [at for at, step in enumerate(steps) if "FileScan parquet" in step]
    # The steps above a scan, up to the shuffle that its tasks write.
    read = [next(steps[above + 1 : at] for above in range(at, -1, -1) if "Exchange" in steps[above]) for at in scans]
    assert scans and not any("max_by" in step or "HashAggregate(keys=[change_id" in step for own in read for step in own)


def test_small_tasks_that_choose_newest_rows_are_not_joined(spark):
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert tasks > 1
    rows = [(n, f"key{n}", "1", "OPEN", "2024-01-01", "I", n, "2024-01-02") for n in range(50)]
    feed = spark.createDataFrame(
        rows, "change_id long, key_1 string, key_2 string, status string, created string, op string, seq long, batch string"
    )
    assert ch.latest(feed, FEED, per_batch=True).rdd.getNumPartitions() == tasks
    ups = feed.select("key_1", "key_2", "status", "created", applied_at("batch").alias(APPLIED))
    assert merge(ups, None, None, targets.TARGET_KEYS, targets.TARGET_PARTITIONS).rdd.getNumPartitions() == tasks


def test_small_tasks_that_merge_with_stored_rows_are_not_joined(spark):
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = [(f"key{n}", "1", "OPEN", "2024-01-01", f"2024-01-{n % 9 + 2:02}") for n in range(50)]
    changes = spark.createDataFrame(rows, "key_1 string, key_2 string, status string, created string, batch string")
    changes = changes.withColumn(APPLIED, applied_at("batch")).drop("batch")
    stored = changes.drop(APPLIED)
    for dels, existing in ((None, stored), (changes, None), (changes, stored)):
        merged = merge(changes, dels, existing, targets.TARGET_KEYS, targets.TARGET_PARTITIONS)
        assert merged.rdd.getNumPartitions() >= tasks
