"""Casting landed strings into curated types; failures read NULL, never raise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of API timestamps, e.g. 2026-09-15T03:58:00+0000; the offset is honoured.
API_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ssZ"
# Format of API report dates, e.g. 2026-08-10.
API_DATE_FORMAT = "yyyy-MM-dd"


def to_bigint(c: Column) -> Column:
    return c.try_cast("bigint")


def to_int(c: Column) -> Column:
    return c.try_cast("int")


def to_ts(c: Column) -> Column:
    return F.try_to_timestamp(c, F.lit(API_TIMESTAMP_FORMAT))


def to_date(c: Column) -> Column:
    return F.try_to_timestamp(c, F.lit(API_DATE_FORMAT)).cast("date")


def cast_to(c: Column, kind: str) -> Column:
    if kind == "bigint":
        return to_bigint(c)
    if kind == "int":
        return to_int(c)
    if kind == "ts":
        return to_ts(c)
    if kind == "date":
        return to_date(c)
    if kind == "str":
        return c
    return c.try_cast(kind)
