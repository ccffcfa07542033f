"""Declared schemas of the inputs the jobs read.

Feeds are read with these schemas rather than with whatever the files carry, so a
file with a missing or re-typed column fails loudly instead of changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG, INT, STRING = LongType(), IntegerType(), StringType()
DATE, TIMESTAMP, BOOLEAN = DateType(), TimestampType(), BooleanType()


def schema(*fields: tuple[str, DataType]) -> StructType:
    """A schema of nullable fields, from (name, type) pairs."""
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CHANGE_FEED = schema(
    ("change_id", LONG),
    ("key_1", STRING),
    ("key_2", STRING),
    ("status", STRING),
    ("created", STRING),
    ("op", STRING),
    ("seq", TIMESTAMP),
    ("batch", STRING),
    ("detail", STRING),
)
GROUP_FEED = schema(
    ("group_id", LONG),
    ("account_id", LONG),
    ("created", STRING),
    ("batch", STRING),
)
JOB_STATE = schema(("job_name", STRING), ("stat", INT), ("checkpoint", STRING))
JOB_LOG = schema(
    ("log_id", LONG),
    ("job_name", STRING),
    ("field", STRING),
    ("value", STRING),
    ("logged_at", TIMESTAMP),
)
PENDING_SLIPS = schema(
    ("bank", INT),
    ("product", INT),
    ("packed_account", LONG),
    ("slip_number", LONG),
    ("seq_no", INT),
    ("registered", DATE),
    ("batch", DATE),
)
QR_DETAILS = schema(
    ("bank", INT),
    ("product", INT),
    ("packed_account", LONG),
    ("slip_number", LONG),
    ("seq_no", INT),
    ("issued", DATE),
    ("qr_code", STRING),
    ("batch", DATE),
)
ISSUED_SLIPS = schema(
    ("slip_id", STRING),
    ("bank", INT),
    ("product", INT),
    ("packed_account", LONG),
    ("slip_number", LONG),
    ("seq_no", INT),
    ("amount", DecimalType(15, 2)),
    ("registered", DATE),
    ("batch", DATE),
)
PAYMENT_KEYS = schema(
    ("snapshot", DATE),
    ("key_type", INT),
    ("branch", INT),
    ("account", INT),
    ("holder_type", STRING),
    ("status", INT),
    ("key_value", STRING),
    ("registered_at", TIMESTAMP),
)

SCHEMAS: dict[str, StructType] = {
    "change_feed": CHANGE_FEED,
    "group_feed": GROUP_FEED,
    "job_state": JOB_STATE,
    "job_log": JOB_LOG,
    "pending_slips": PENDING_SLIPS,
    "qr_details": QR_DETAILS,
    "issued_slips": ISSUED_SLIPS,
    "payment_keys": PAYMENT_KEYS,
}

# Columns identifying one payment slip in every slip table.
SLIP_KEY = ("bank", "product", "packed_account", "slip_number", "seq_no")
