"""Slip marts and the slip register maintained from streams.

Daily totals: every micro-batch of issued slips is folded into the current-slip
state and the days it touches are recomputed (see :mod:`tidemark.plans.slipmarts`).

Slip register: pending slips and QR records arrive on two streams, in either order
and possibly re-sent.  Both are read as one stream of tagged rows; each micro-batch
updates a pending-slip table (greatest registration day per slip) and a QR table
(current QR row per slip), then rewrites the register rows of the slips it named.
Every update keeps the greatest version, so order and repeats do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.keys import newest_first
from tidemark.plans import publish, slipmarts
from tidemark.plans.current import ensure_current, upsert_current
from tidemark.plans.slips import KEY, enriched_slips
from tidemark.session import work_database
from tidemark.sources import catalog
from tidemark.sources.readers import read_stream
from tidemark.sources.schemas import BOOLEAN, DATE, INT, LONG, PENDING_SLIPS, STRING, schema
from tidemark.streaming.runner import checkpoint_location, run_available


def daily_consolidation_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Daily slip counts and totals per product, maintained from issued slips as a stream."""
    db = work_database(spark)
    marts = slipmarts.SlipMarts.create(spark, db, daily=True, monthly=False)

    def handle(micro: DataFrame, batch_id: int) -> None:
        slipmarts.refresh(micro.sparkSession, marts, micro)

    stream = read_stream(spark, data_dir, "issued_slips", files_per_trigger)
    run_available(stream, handle, checkpoint_location(spark, f"{db}_daily"))
    spark.catalog.refreshTable(marts.daily)
    return spark.table(marts.daily).select("registered", "product", "slips", "total_amount")


PENDING_STATE = schema(
    ("bank", INT),
    ("product", INT),
    ("packed_account", LONG),
    ("slip_number", LONG),
    ("seq_no", INT),
    ("registered", DATE),
    ("_day", DATE),
)
QR_STATE = schema(
    ("bank", INT),
    ("product", INT),
    ("packed_account", LONG),
    ("slip_number", LONG),
    ("seq_no", INT),
    ("issued", DATE),
    ("qr_code", STRING),
    ("batch", DATE),
)
REGISTER = schema(
    ("slip_id", STRING),
    ("bank", INT),
    ("product", INT),
    ("packed_account", LONG),
    ("slip_number", LONG),
    ("seq_no", INT),
    ("issued", DATE),
    ("qr_code", STRING),
    ("has_qr", BOOLEAN),
    ("registered", DATE),
)
TAGGED = schema(
    *[(f.name, f.dataType) for f in PENDING_SLIPS.fields],
    ("issued", DATE),
    ("qr_code", STRING),
    ("_kind", STRING),
)
REGISTER_COLUMNS = [
    "slip_id", "bank", "product", "packed_account", "slip_number", "seq_no",
    "registered", "issued", "qr_code", "has_qr",
]


def tag(rows: DataFrame, kind: str) -> DataFrame:
    """Pending or QR rows in the shared layout of the tagged stream."""
    cols = []
    for f in TAGGED.fields:
        if f.name == "_kind":
            cols.append(F.lit(kind).alias("_kind"))
        elif f.name in rows.columns:
            cols.append(F.col(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def tagged_slip_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Pending slips and QR records as one stream; ``_kind`` tells them apart."""
    pending = tag(read_stream(spark, data_dir, "pending_slips", files_per_trigger), "pending")
    qr = tag(read_stream(spark, data_dir, "qr_details", files_per_trigger), "qr")
    return pending.unionByName(qr)


def fold_slip_micro_batch(spark: SparkSession, db: str, micro: DataFrame) -> None:
    pending_t, qr_t, register_t = f"{db}.pending_state", f"{db}.qr_state", f"{db}.slip_register"
    pend = micro.where(F.col("_kind") == "pending")
    qr = micro.where(F.col("_kind") == "qr")
    # Pending state keeps the greatest registration day; _day partitions it (NULL allowed).
    upsert_current(
        spark, pending_t, KEY, newest_first("registered"), "_day",
        pend.select(*KEY, "registered", F.col("registered").alias("_day")),
    )
    upsert_current(spark, qr_t, KEY, newest_first("batch", "issued", "qr_code"), "batch", qr)

    named = micro.select(*KEY).distinct()
    pending_rows = spark.table(pending_t).join(named, KEY, "left_semi")
    fresh = enriched_slips(pending_rows.select(*KEY, "registered"), spark.table(qr_t).join(named, KEY, "left_semi"))
    publish.recover(spark, register_t, ["registered"])
    register = spark.table(register_t)
    old = register.join(named, KEY, "left_semi")
    days = [(r[0],) for r in old.select("registered").union(fresh.select("registered")).distinct().collect()]
    if not days:
        return
    kept = register.where(catalog.in_partitions(["registered"], days)).join(named, KEY, "left_anti")
    publish.replace(spark, register_t, ["registered"], kept.unionByName(fresh.select(*kept.columns)), days)


def ensure_state(spark: SparkSession, db: str) -> None:
    """Create the pending, QR and register tables of database ``db`` if missing."""
    ensure_current(spark, f"{db}.pending_state", PENDING_STATE, "_day")
    ensure_current(spark, f"{db}.qr_state", QR_STATE, "batch")
    catalog.ensure_table(spark, f"{db}.slip_register", REGISTER, ["registered"])


def slip_issue_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The enriched slip register maintained from pending-slip and QR streams."""
    db = work_database(spark)
    ensure_state(spark, db)

    def handle(micro: DataFrame, batch_id: int) -> None:
        fold_slip_micro_batch(micro.sparkSession, db, micro)

    run_available(tagged_slip_stream(spark, data_dir, files_per_trigger), handle, checkpoint_location(spark, f"{db}_slips"))
    spark.catalog.refreshTable(f"{db}.slip_register")
    return spark.table(f"{db}.slip_register").select(*REGISTER_COLUMNS)
