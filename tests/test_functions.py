"""Column functions and small operators on rows built here, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.columns import is_iso_date, packed_account, packed_branch, slip_id, utc_date, utc_hour_start
from tidemark.functions.keys import latest_rows, newest_first
from tidemark.operators.merge import patch_by_key


def test_split_packed_account(spark):
    # account numbers made up for the test
    rows = [(10000001,), (12340056789,), (1234567,), (12345,), (21474836480000001,), (None,), (-12345678,)]
    df = spark.createDataFrame(rows, "packed long").select(
        "packed", packed_branch("packed").alias("branch"), packed_account("packed").alias("account")
    )
    got = {r.packed: (r.branch, r.account) for r in df.collect()}
    assert got[10000001] == (1, 1)
    assert got[12340056789] == (1234, 56789)
    assert got[1234567] == (None, 1234567)
    assert got[12345] == (None, 12345)
    assert got[21474836480000001] == (None, 1)
    assert got[None] == (None, None)
    assert got[-12345678] == (-1, 2345678)


def test_slip_id_and_dates(spark):
    # slips made up for the test; 2024-02-30 is a deliberately invalid date
    df = spark.createDataFrame(
        [(901, 1, 10000001, 1000, dt.date(2024, 1, 1), "2024-02-30"), (1, 2, 3, 4, None, "2024-02-29")],
        "bank int, product int, packed long, number long, registered date, text string",
    )
    rows = df.select(
        slip_id("bank", "product", "packed", "number", "registered").alias("id"),
        is_iso_date("text").alias("ok"),
    ).collect()
    assert rows[0].id == "901-1-10000001-1000-2024-01-01" and rows[0].ok is False
    assert rows[1].id is None and rows[1].ok is True


def test_utc_buckets_ignore_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30),)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        row = df.select(utc_date("ts").alias("d"), F.unix_seconds(utc_hour_start("ts")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.d == dt.date(2024, 1, 1)
    assert row.h % 3600 == 0


def test_latest_rows_prefers_non_null_order_values(spark):
    df = spark.createDataFrame(
        [("k", None, 9), ("k", 1, 1), ("j", None, 1), ("j", None, 2), (None, 5, 1), (None, 6, 0)],
        "k string, seq int, id int",
    )
    got = {r.k: (r.seq, r.id) for r in latest_rows(df, ["k"], newest_first("seq", "id")).collect()}
    assert got == {"k": (1, 1), "j": (None, 2), None: (6, 0)}


def test_patch_can_set_null_and_insert(spark):
    table = spark.createDataFrame([("a", 1, "c1"), ("b", 0, "c2")], "job_name string, stat int, checkpoint string")
    patches = spark.createDataFrame(
        [("a", None, True, None, False), ("z", 1, True, "c9", True)],
        "job_name string, stat int, stat__set boolean, checkpoint string, checkpoint__set boolean",
    )
    out = patch_by_key(table, patches, ["job_name"], ["stat", "checkpoint"])
    got = {r.job_name: (r.stat, r.checkpoint) for r in out.collect()}
    assert got == {"a": (None, "c1"), "b": (0, "c2"), "z": (1, "c9")}
