"""The merge on a small hand-made feed covering each rule, under five option sets."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators.merge import sync_changes
from tidemark.specs import FeedSpec, SyncOptions

SCHEMA = "change_id long, k1 string, k2 string, created string, op string, seq long, batch string"
ROWS = [
    (1, "a", "x", "p1", "I", 1, "b1"),
    (2, "a", "x", "p1", "U", 1, "b2"),
    (3, "a", "y", "p1", "I", 1, "b1"),
    (4, "b", "x", "p1", "I", 1, "b2"),
    (5, "b", "x", "p1", "U", 2, "b2"),
    (6, "c", "x", "p2", "I", 1, "b1"),
    (7, "c", "x", "p2", "D", 1, "b2"),
    (8, "d", "x", "p1", "I", 1, "b2"),
    (9, "d", "x", "p1", "D", 2, "b2"),
    (10, "e", "x", "p1", "I", 1, "b1"),
    (11, "e", "x", "p1", "D", 1, "b2"),
    (12, "e", "x", "p1", "I", 2, "b2"),
    (13, "f", "x", "p1", "I", 1, "b1"),
    (14, "f", "x", "p3", "U", 1, "b2"),
    (15, "g", "x", "p4", "I", 1, "b1"),
    (16, "g", "x", "p5", "D", 1, "b3"),
    (17, "h", "x", "p1", "I", 1, "b1"),
    (18, "h", "x", "p2", "D", 1, "b2"),
    (19, "i", "x", "p1", "D", 1, "b3"),
    (20, "j", "x", "p1", None, 1, "b1"),
    (21, None, "x", "p1", "I", 1, "b1"),
    (22, None, "x", "p1", "U", 1, "b2"),
    (23, "l", "x", "p1", "I", 9, "b1"),
    (24, "l", "x", "p1", "U", 1, "b3"),
]
FEED = FeedSpec(keys=("k1", "k2"), seq="seq", tiebreak=("change_id",))
MAPPING = {"change_id": "change_id", "k1": "k1", "k2": "k2", "created": "created", "source_batch": "batch"}

CASES = [
    (SyncOptions("apply", "latest", "partition", True), [2, 3, 5, 12, 13, 14, 15, 22, 24]),
    (SyncOptions("ignore", "latest", "partition", True), [2, 3, 5, 6, 8, 12, 13, 14, 15, 17, 22, 24]),
    (SyncOptions("apply", "latest", "table", True), [2, 3, 5, 12, 14, 22, 24]),
    (SyncOptions("apply", "all", "partition", False), [2, 3, 4, 5, 8, 12, 13, 14, 15, 21, 22, 24]),
    (SyncOptions("ignore", "all", "partition", False), [2, 3, 4, 5, 6, 8, 12, 13, 14, 15, 17, 21, 22, 24]),
]


@pytest.mark.parametrize("options,expected", CASES, ids=lambda v: str(v)[:60])
def test_golden_feed(spark, options, expected):
    feed = spark.createDataFrame(ROWS, SCHEMA)
    out = sync_changes(feed, FEED, MAPPING, ("k1", "k2"), ("created",), options)
    got = sorted(r.change_id for r in out.collect())
    assert got == expected


def test_later_batch_beats_higher_seq(spark):
    feed = spark.createDataFrame(ROWS, SCHEMA).where(F.col("k1") == "l")
    out = sync_changes(feed, FEED, MAPPING, ("k1", "k2"), ("created",))
    assert [r.source_batch for r in out.collect()] == ["b3"]


def test_existing_rows_are_older_than_the_feed(spark):
    existing = spark.createDataFrame(
        [(100, "a", "x", "p1", "b0"), (101, "z", "z", "p9", "b0"), (102, "c", "x", "p2", "b0")],
        "change_id long, k1 string, k2 string, created string, source_batch string",
    )
    feed = spark.createDataFrame(ROWS, SCHEMA)
    out = sync_changes(feed, FEED, MAPPING, ("k1", "k2"), ("created",), existing=existing)
    got = sorted(r.change_id for r in out.collect())
    # a/x is replaced by the feed, z/z is untouched, c/x is deleted in b2
    assert got == [2, 3, 5, 12, 13, 14, 15, 22, 24, 101]
