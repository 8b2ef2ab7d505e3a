"""Deterministic, time-ordered version 7 UUIDs as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case or upper-case hyphenated 8-4-4-4-12 hexadecimal UUID.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def is_uuid(c: Column) -> Column:
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))


def uuid7(ts: Column, *key: Column) -> Column:
    """A version 7 UUID whose first 48 bits are the Unix milliseconds of ``ts`` and whose other 74 bits come from
    SHA-256 of the key columns, so the same key always gives the same id (a retried job publishes the same ids).

    Layout: ``mmmmmmmm-mmmm-7rrr-vrrr-rrrrrrrrrrrr`` with ``m`` the millisecond time, ``v`` one of 8, 9, a, b
    (variant bits 10) and ``r`` hash digits.
    """
    millis = F.floor(F.unix_micros(ts) / 1000)
    ms_hex = F.lpad(F.lower(F.hex(millis)), 12, "0")
    digest = F.sha2(F.concat_ws("\u0001", *[k.cast("string") for k in key]), 256)
    variant_digit = F.lower(F.hex(F.conv(F.substring(digest, 4, 1), 16, 10).cast("int") % 4 + 8))
    return F.concat(
        F.substring(ms_hex, 1, 8),
        F.lit("-"),
        F.substring(ms_hex, 9, 4),
        F.lit("-7"),
        F.substring(digest, 1, 3),
        F.lit("-"),
        variant_digit,
        F.substring(digest, 5, 3),
        F.lit("-"),
        F.substring(digest, 8, 12),
    )
