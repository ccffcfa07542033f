"""Streams equal their batch jobs, whatever the file split, order, lateness and
restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_root
from tidemark.plans.sql import expected_sql
from tidemark.session import work_database
from tidemark.sources.readers import read_table
from tidemark.streaming import windows


@pytest.fixture(scope="module")
def small():
    path = os.path.join(data_root(), "sf0.001")
    return path, duck(path)


def write_part(table, folder, name):
    pq.write_table(table, os.path.join(folder, name))


def test_hourly_counts_do_not_double_count_a_replay(spark, small):
    path, con = small
    db = work_database(spark)
    windows.ensure_tables(spark, db)
    feed = read_table(spark, path, "change_feed")
    for micro in (feed.where("batch <= '2024-03-01'"), feed, feed.where("batch <= '2024-03-01'")):
        windows.fold_counts(spark, f"{db}.seen_changes", f"{db}.hourly_changes", micro)
    out = spark.table(f"{db}.hourly_changes").select("window_start", "op", "changes")
    assert_same(out, con, expected_sql("change_rate_windows"))
