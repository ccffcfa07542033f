"""Estimating jobs stay within their stated error of the exact answer."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tidemark.plans import feed, slips
from tidemark.sources.readers import read_table


@pytest.fixture(scope="module")
def sf():
    return os.path.join(data_root(), "sf0.01")


def test_distinct_keys_per_batch_within_five_percent(spark, sf):
    est = {r.batch: r.keys_estimate for r in feed.approx_distinct_keys_per_batch(spark, sf).collect()}
    exact = {
        r.batch: r.n
        for r in read_table(spark, sf, "change_feed")
        .groupBy("batch")
        .agg(F.count_distinct(F.struct("key_1", "key_2")).alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for b, n in exact.items():
        assert abs(est[b] - n) <= 0.05 * n


def test_distinct_accounts_daily_within_five_percent(spark, sf):
    est = {r.registered: r.accounts_estimate for r in slips.approx_distinct_accounts_daily(spark, sf).collect()}
    exact = {
        r.registered: r.n
        for r in read_table(spark, sf, "issued_slips")
        .groupBy("registered")
        .agg(F.count_distinct("packed_account").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n


def test_amount_quantiles_rank_error(spark, sf):
    result = {r.product: r for r in slips.approx_amount_quantiles(spark, sf).collect()}
    amounts = {}
    current = slips.current_slips(read_table(spark, sf, "issued_slips")).where(F.col("amount").isNotNull())
    for r in current.select("product", F.col("amount").cast("double").alias("a")).collect():
        amounts.setdefault(r.product, []).append(r.a)
    assert result.keys() == amounts.keys()
    for product, values in amounts.items():
        n = len(values)
        for q, got in ((0.5, result[product].p50), (0.9, result[product].p90), (0.99, result[product].p99)):
            assert got in values
            assert sum(v <= got for v in values) / n >= q - 0.01
            assert sum(v >= got for v in values) / n >= 1 - q - 0.01
