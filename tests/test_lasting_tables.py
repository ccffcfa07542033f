"""Stored tables that later input extends: what an extension rewrites, and what it must leave."""

import datetime as dt
import os
import random
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from tidemark.plans import accountmart, keyhistory, lookup
from tidemark.session import work_database
from tidemark.sources import catalog
from tidemark.sources.schemas import ISSUED_SLIPS, PAYMENT_KEYS

DAYS = [dt.date(2024, 1, 5) + dt.timedelta(days=7 * week) for week in range(9)]


def key_rows(count: int, seed: int) -> list[tuple]:
    """Payment keys made up for the test: some change owner or status, some miss a snapshot."""
    rng = random.Random(seed)
    rows = []
    for day in DAYS:
        for key in range(count):
            if rng.random() < 0.8:
                status = rng.choice([10, 10, 10, 20, None])
                rows.append((day, 1, rng.choice([1, 1, 2]), 7, "PF", status, f"key{key}", None))
    return rows + rows[:5]


def files(table: str, spark) -> dict[str, float]:
    paths = {row[0].removeprefix("file:") for row in spark.table(table).select(F.input_file_name()).distinct().collect()}
    return {path: os.path.getmtime(path) for path in paths}


def test_history_is_the_same_however_snapshots_arrive(spark):
    db = work_database(spark)
    rows = spark.createDataFrame(key_rows(12, seed=3), PAYMENT_KEYS)
    keyhistory.extend_history(spark, f"{db}.at_once", rows)
    for last in (DAYS[2], DAYS[3], DAYS[7]):
        keyhistory.extend_history(spark, f"{db}.in_steps", rows.where(F.col("snapshot") <= F.lit(last)))
    closed = files(f"{db}.in_steps", spark)
    assert keyhistory.extend_history(spark, f"{db}.in_steps", rows) == [DAYS[8]]
    assert sorted(map(repr, spark.table(f"{db}.in_steps").collect())) == sorted(map(repr, spark.table(f"{db}.at_once").collect()))
    # Files of periods that had ended before are still the same ones.
    after = files(f"{db}.in_steps", spark)
    assert {p: t for p, t in closed.items() if "__HIVE_DEFAULT" not in p}.items() <= after.items()
    assert keyhistory.extend_history(spark, f"{db}.in_steps", rows) == []


def slip(number: int, registered: dt.date, batch: dt.date, amount: str) -> tuple:
    values = {
        "slip_id": f"1-1-30011234567-{number}", "bank": 1, "product": 1, "packed_account": 30011234567, "slip_number": number,
        "seq_no": 1, "amount": Decimal(amount), "registered": registered, "batch": batch,
    }
    return tuple(values[name] for name in ISSUED_SLIPS.fieldNames())


def test_account_mart_rebuilds_only_touched_months(spark):
    db = work_database(spark)
    january, february, march = dt.date(2024, 1, 9), dt.date(2024, 2, 9), dt.date(2024, 3, 9)
    slips = [slip(1, january, january, "5.00"), slip(2, february, february, "7.00"), slip(3, march, march, "1.00")]
    keys = [(DAYS[0], 1, 3001, 1234567, "PF", 10, "k", None)]

    def update():
        months = accountmart.update_account_months(
            spark, db, spark.createDataFrame(slips, ISSUED_SLIPS), spark.createDataFrame(keys, PAYMENT_KEYS)
        )
        rows = spark.table(f"{db}.account_months").orderBy("month").collect()
        return [m.month for m in months], [(r["month"].month, r["slips"], r["total_amount"], r["active_keys"]) for r in rows]

    one, two, three = (1, 1, Decimal(5), 1), (2, 1, Decimal(7), 0), (3, 1, Decimal(1), 0)
    assert update() == ([1, 2, 3], [one, two, three])
    assert update() == ([], [one, two, three])
    slips.append(slip(3, january, dt.date(2024, 4, 1), "2.00"))  # moves from March to January
    assert update() == ([1, 3], [(1, 2, Decimal(7), 1), two])
    keys.append((DAYS[5], 1, 3001, 1234567, "PF", 10, "k", None))  # a snapshot of February
    assert update() == ([2], [(1, 2, Decimal(7), 1), (2, 1, Decimal(7), 1)])


def test_short_key_lists_reach_the_bloom_filters(spark):
    table = f"{work_database(spark)}.holders"
    rows = spark.range(2000).select(
        F.format_string("%012d", F.col("id") * 2).alias("holder"), F.col("id").alias("n"), (F.col("id") % 4).cast("string").alias("part")
    )
    catalog.ensure_table(spark, table, rows.schema, ["part"], lookup_keys=["holder"])
    catalog.write_partitions(rows, table)
    wanted = spark.createDataFrame([(f"{n:012d}",) for n in (10, 11)] + [(None,)], "holder string")
    found = lookup.stored_rows(spark.table(table), wanted, ["holder"])
    assert {tuple(r) for r in found.select("holder", "found", "n").collect()} == {
        (f"{10:012d}", True, 5), (f"{11:012d}", False, None), (None, False, None)
    }
    assert "EqualTo(holder,000000000010)" in found._jdf.queryExecution().toString()
    skipped = 0
    for path in files(table, spark):
        probe = f"SELECT count(*) FROM parquet_bloom_probe('{path}', 'holder', '{11:012d}') WHERE bloom_filter_excludes"
        skipped += duckdb.sql(probe).fetchall()[0][0]
    assert skipped >= 3
    joined = lookup.stored_rows(spark.table(table), wanted, ["holder"], pushed_keys=1)
    assert sorted(map(repr, joined.collect())) == sorted(map(repr, found.collect()))
