"""Cursor, lookback start and run windows on hand-worked cases."""

import datetime as dt

import pytest

from adtide.plans.cursor import cursor_high_water, lookback_start, report_windows

AS_OF = dt.date(2024, 1, 30)
CASES = [
    # cursor, initial days, increment, cap, start, windows, last until
    (None, 30, 1, None, dt.date(2023, 12, 24), 38, dt.date(2024, 1, 30)),
    (None, 365, 1, None, dt.date(2023, 1, 23), 373, dt.date(2024, 1, 30)),
    (dt.date(2024, 1, 29), 30, 1, None, dt.date(2024, 1, 22), 9, dt.date(2024, 1, 30)),
    (dt.date(2024, 1, 20), 30, 1, 8, dt.date(2024, 1, 13), 8, dt.date(2024, 1, 20)),
    (dt.date(2024, 1, 20), 30, 7, None, dt.date(2024, 1, 13), 3, dt.date(2024, 2, 2)),
    (dt.date(2024, 1, 20), 30, 7, 10, dt.date(2024, 1, 13), 2, dt.date(2024, 1, 26)),
    (dt.date(2019, 1, 1), 30, 1, 30, dt.date(2020, 12, 30), 30, dt.date(2021, 1, 28)),
    (dt.date(2024, 2, 10), 30, 1, None, dt.date(2024, 2, 3), 0, None),
]


@pytest.mark.parametrize("cursor,initial,days,cap,start,windows,last", CASES)
def test_windows(spark, cursor, initial, days, cap, start, windows, last):
    tenants = spark.createDataFrame([("t0", initial)], "tenant_id string, initial_load_days int")
    fact = spark.createDataFrame([("t0", cursor)] if cursor else [], "tenant_id string, date_start date")
    cur = cursor_high_water(tenants, fact, AS_OF)
    starts = lookback_start(cur, AS_OF)
    row = starts.collect()[0]
    assert row["start_date"] == start
    assert row["clamped"] == (cursor == dt.date(2019, 1, 1))
    w = report_windows(starts, AS_OF, days, cap).orderBy("window_pos").collect()
    assert len(w) == windows
    assert [r["window_pos"] for r in w] == list(range(windows))
    if windows:
        assert w[0]["since"] == start and w[-1]["until"] == last
        assert all(r["until"] == r["since"] + dt.timedelta(days=days - 1) for r in w)


def test_cursor_defaults_to_global_history(spark):
    tenants = spark.createDataFrame([("t0", None), ("t1", 30)], "tenant_id string, initial_load_days int")
    fact = spark.createDataFrame([("t1", dt.date(2024, 1, 10))], "tenant_id string, date_start date")
    got = {r["tenant_id"]: (r["cursor"], r["from_history"]) for r in cursor_high_water(tenants, fact, AS_OF).collect()}
    assert got == {"t0": (AS_OF - dt.timedelta(days=365), False), "t1": (dt.date(2024, 1, 10), True)}
