"""Domain columns: packed account numbers and slip ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACCOUNT_WIDTH = 7  # the account is the last 7 digits of a packed account number


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def packed_account(packed: str | Column, width: int = ACCOUNT_WIDTH) -> Column:
    """Account part of a packed number: its last ``width`` digits (all of a shorter one).

    Works on the decimal text of integer input; never fails on odd values.
    """
    text = _as_col(packed).cast("string")
    return F.right(text, F.lit(width)).try_cast("int")


def packed_branch(packed: str | Column, width: int = ACCOUNT_WIDTH) -> Column:
    """Branch part of a packed number: the digits before its last ``width`` digits.

    NULL when there are none or the value does not fit a 32-bit integer.
    """
    text = _as_col(packed).cast("string")
    prefix_len = F.length(text) - F.lit(width)
    prefix = F.when(prefix_len > 0, F.substring(text, F.lit(1), prefix_len))
    return prefix.try_cast("int")


def slip_id(bank: str, product: str, packed: str, number: str, registered: str) -> Column:
    """The dash-joined slip id: bank-product-packed_account-slip_number-YYYY-MM-DD.

    NULL when any part is NULL.
    """
    return F.concat(
        F.col(bank).cast("string"),
        F.lit("-"),
        F.col(product).cast("string"),
        F.lit("-"),
        F.col(packed).cast("string"),
        F.lit("-"),
        F.col(number).cast("string"),
        F.lit("-"),
        F.date_format(F.col(registered), "yyyy-MM-dd"),
    )


def is_iso_date(text: str | Column) -> Column:
    """True when the text is a valid calendar date written as YYYY-MM-DD."""
    c = _as_col(text)
    return c.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def month_start(day: str | Column) -> Column:
    """First day of the day's month, as a date."""
    return F.trunc(_as_col(day), "month")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(_as_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the whole UTC hour holding a timestamp."""
    seconds = F.unix_seconds(_as_col(ts))
    return F.timestamp_seconds(F.floor(seconds / F.lit(3600)) * F.lit(3600))
