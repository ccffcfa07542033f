"""Runs that stop while they publish, and the runs after them."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.operators.merge import sync_changes
from tidemark.plans import publish, slipmarts
from tidemark.session import work_database
from tidemark.sources import catalog
from tidemark.sources.schemas import ISSUED_SLIPS
from tidemark.specs import FeedSpec


class Stopped(Exception):
    """Stands for a lost driver."""


def slips(spark, *rows):
    """Made-up issued slips: number, registration day, batch day, amount."""
    made = [
        {
            "slip_id": f"1-1-30011234567-{number}-{day}", "bank": 1, "product": 1, "packed_account": 30011234567,
            "slip_number": number, "seq_no": 1, "amount": Decimal(amount), "registered": date.fromisoformat(day),
            "batch": date.fromisoformat(batch),
        }
        for number, day, batch, amount in rows
    ]
    return spark.createDataFrame([tuple(row[name] for name in ISSUED_SLIPS.fieldNames()) for row in made], ISSUED_SLIPS)


def totals(spark, marts):
    daily = {(r["registered"].isoformat(), r["slips"], int(r["total_amount"])) for r in spark.table(marts.daily).collect()}
    return daily, {(r["month"].isoformat(), r["slips"]) for r in spark.table(marts.monthly).collect()}


@pytest.mark.parametrize("stop_at", ["totals", "half of the current slips"])
def test_a_moved_slip_counts_once_after_a_stopped_run(spark, monkeypatch, stop_at):
    marts = slipmarts.SlipMarts.create(spark, work_database(spark))
    slipmarts.refresh(spark, marts, slips(spark, (1, "2024-01-01", "2024-01-01", 10), (2, "2024-01-01", "2024-01-01", 5)))
    moved = slips(spark, (1, "2024-02-05", "2024-02-05", 10))
    real = catalog.replace_partitions

    def stops(spark, name, partitions, staged, touched):
        if stop_at == "totals" and name == marts.daily:
            raise Stopped
        if stop_at != "totals" and name == marts.current:
            # The old day is gone, the new one not yet written.
            catalog.drop_partitions(spark, name, partitions, [(date(2024, 1, 1),)])
            raise Stopped
        real(spark, name, partitions, staged, touched)

    monkeypatch.setattr(catalog, "replace_partitions", stops)
    with pytest.raises(Stopped):
        slipmarts.refresh(spark, marts, moved)
    monkeypatch.setattr(catalog, "replace_partitions", real)
    slipmarts.refresh(spark, marts, moved)
    assert totals(spark, marts) == (
        {("2024-01-01", 1, 5), ("2024-02-05", 1, 10)},
        {("2024-01-01", 1), ("2024-02-01", 1)},
    )
    assert publish.open_entries(spark, f"{marts.current}__days", marts.current, ["registered"]) == []


def test_deletes_of_thousands_of_batches_for_one_key(spark):
    batches = spark.range(6000).select(F.format_string("%05d", "id").alias("batch"))
    dead = batches.select("batch", F.lit("k").alias("key"), F.lit("D").alias("op"), F.lit("p").alias("part"))
    live = batches.select("batch", F.explode(F.array(*map(F.lit, "abck"))).alias("key"), F.lit("I").alias("op"), F.lit("p").alias("part"))
    changes = dead.unionByName(live.where("key <> 'k' or batch = '03000'")).withColumn("seq", F.col("batch"))
    feed = FeedSpec(keys=("key",), batch="batch", op="op", seq="seq", tiebreak=())
    state = sync_changes(changes, feed, {"key": "key", "part": "part"}, ("key",), ("part",))
    assert sorted(row["key"] for row in state.collect()) == ["a", "b", "c"]
