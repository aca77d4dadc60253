"""Date arithmetic for report periods, windows and the retention limit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Retention limit of the ads API: reports reach back at most this many calendar months.
RETENTION_MONTHS = 37
# Default attribution lag: days re-read before the cursor so restated rows are picked up.
DEFAULT_LAG_DAYS = 7
# Default history for a tenant's first insights load when its own setting is NULL.
DEFAULT_INITIAL_LOAD_DAYS = 365
# Default grid anchor for N-day report periods (first day of the data's activity).
DEFAULT_ANCHOR = dt.date(2026, 8, 1)


def as_date(value) -> Column:
    """A Python date, ISO string or Column as a DATE column."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.to_date(F.lit(str(value)))


def period_start(day: Column, days: int, anchor=DEFAULT_ANCHOR) -> Column:
    """First day of the ``days``-long period holding ``day``, on a grid through ``anchor``.

    ``anchor + N * floor((day - anchor) / N)``; days before the anchor fall in earlier periods.
    """
    if days == 1:
        return day
    offset = F.pmod(F.datediff(day, as_date(anchor)), F.lit(days))
    return F.date_sub(day, offset)


def period_stop(start: Column, days: int) -> Column:
    return F.date_add(start, days - 1)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))
