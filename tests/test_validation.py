"""Checked feeds: what passes goes on to the syncs, the rest to a quarantine."""

from collections import Counter

from pyspark.sql import functions as F

from tidemark.operators.merge import sync_changes
from tidemark.plans import feed, targets


def rows(frame, columns):
    return Counter(map(tuple, frame.select(*columns).collect()))


def test_sync_of_valid_changes(spark, odd_dir):
    changes = feed.change_feed(spark, odd_dir).distinct()
    passing = changes.where(feed.feed_rule_violation().isNull())
    expected = sync_changes(
        passing, feed.FEED, targets.target_mapping(), targets.TARGET_KEYS, targets.TARGET_PARTITIONS, targets.APPLY
    )
    found = targets.sync_valid_changes(spark, odd_dir)
    assert rows(found, targets.TARGET_COLUMNS) == rows(expected, targets.TARGET_COLUMNS)
    assert found.where(F.col("created").isNull()).isEmpty()
