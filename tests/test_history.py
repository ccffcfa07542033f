"""Laws that tie the target's history and the account mart to the other jobs."""

import pytest
from pyspark.sql import functions as F

from tidemark.plans import accountmart, paykeys, slipmarts, targets


@pytest.fixture(params=["sf_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_history_holds_the_target_after_any_batch(spark, folder):
    history = targets.target_history(spark, folder).cache()
    ids = lambda rows: sorted(row["change_id"] for row in rows.select("change_id").collect())
    assert ids(history.where("valid_to is null")) == ids(targets.sync_apply_deletes(spark, folder))
    sizes = targets.sync_progress(spark, folder).orderBy("batch").collect()
    batch = sizes[len(sizes) // 2]
    held = history.where((F.col("valid_from") <= batch["batch"]) & (F.col("valid_to").isNull() | (F.col("valid_to") > batch["batch"])))
    assert held.count() == batch["target_rows"]
    assert history.where("(valid_to is null) <> (ended_by is null) or valid_to <= valid_from").isEmpty()


def test_account_mart_adds_up(spark, folder):
    mart = accountmart.account_month_mart(spark, folder).cache()
    months = mart.where("slips > 0").groupBy("month").agg(F.sum("slips"), F.sum("total_amount")).collect()
    assert sorted(map(tuple, months)) == sorted(map(tuple, slipmarts.month_recompute(spark, folder).collect()))
    assert mart.agg(F.sum("active_keys")).first()[0] == paykeys.month_end_active(spark, folder).count()
    assert mart.groupBy("month", "branch", "account").count().where("count > 1").isEmpty()
