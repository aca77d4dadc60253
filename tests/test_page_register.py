"""Pages that land late, again or under a number already used all reach the fact (made-up pages)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adtide.plans import insights_load
from adtide.plans.history_import import import_history, page_contributions
from adtide.plans.insights_load import insights_incremental_load, read_fact
from adtide.plans.warehouse import Warehouse
from tests.landed import insight, page, pages_df

DAY = lambda n: dt.datetime(2024, 1, n)
FIRST = [
    page("t", "insights", 1, 0, [insight("1", "2024-01-02", "1"), insight("2", "2024-01-02", "2")], DAY(3)),
    page("t", "insights", 2, 0, [insight("1", "2024-01-02", "10"), insight("3", "2024-01-04", "3")], DAY(5)),
]
LATE = page("t", "insights", 1, 1, [insight("4", "2024-01-01", "4"), insight("1", "2024-01-02", "99")], DAY(6))
# The newer copy no longer has ad 1, whose row of load 1 stands again, nor the 4th of January.
NEWER = page("t", "insights", 2, 0, [insight("5", "2024-01-02", "5")], DAY(7))
BROKEN = page("t", "insights", 2, 0, None, DAY(8), body='{"data": [')
SAVED = [
    page("t", "insights", 1, 0, [insight("1", "2024-01-02", "7"), insight("9", "2024-01-02", "9")], DAY(2)),
    page("t", "insights", 2, 0, [insight("9", "2024-01-01", "8")], DAY(2)),
]


def _fact(wh):
    rows = read_fact(wh).select("ad_id", F.dayofmonth("date_start"), F.col("spend").cast("int"), "recovered")
    return sorted(map(tuple, rows.collect()))


@pytest.fixture(scope="module")
def all_at_once(spark, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("run")))
    import_history(wh, pages_df(spark, [*FIRST, LATE, NEWER, BROKEN]), pages_df(spark, SAVED))
    return wh


def test_the_last_usable_copy_stands_and_sources_stay_apart(all_at_once):
    assert _fact(all_at_once) == [(1, 2, 99, False), (2, 2, 2, False), (4, 1, 4, False), (5, 2, 5, False), (9, 1, 8, True), (9, 2, 9, True)]
    rows = page_contributions(all_at_once).collect()
    state = lambda r: (r["recovered"], r["load_id"], r["page_no"], r["state"], r["records"], r["rows_in_fact"])
    assert sorted(map(state, rows), key=str) == sorted([
        (False, 1, 0, "merged", 2, 1), (False, 1, 1, "merged", 2, 2), (False, 2, 0, "superseded", 2, 0), (False, 2, 0, "merged", 1, 1),
        (False, 2, 0, "unusable", None, 0), (True, 1, 0, "merged", 2, 1), (True, 2, 0, "merged", 1, 1),
    ], key=str)


def test_runs_in_any_order_end_alike_also_after_a_stop(spark, scratch, monkeypatch, all_at_once):
    wh = Warehouse(spark, scratch)
    nothing = pages_df(spark, [FIRST[0]]).where("false")
    import_history(wh, nothing, pages_df(spark, SAVED))
    import_history(wh, pages_df(spark, FIRST), pages_df(spark, SAVED))
    landed = pages_df(spark, [*FIRST, LATE, NEWER, BROKEN])
    with monkeypatch.context() as patch:
        patch.setattr(insights_load, "replace_partitions", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            import_history(wh, landed, pages_df(spark, SAVED))
    import_history(wh, landed, pages_df(spark, SAVED))
    assert _fact(wh) == _fact(all_at_once)
    key = ["recovered", "load_id", "page_no", "body_sha256", "copies", "state", "rows_in_fact"]
    assert sorted(map(tuple, page_contributions(wh).select(*key).collect())) == sorted(map(tuple, page_contributions(all_at_once).select(*key).collect()))


def test_a_late_page_keeps_the_lookback_of_its_load(spark, scratch):
    tenants = spark.createDataFrame([("t", 30)], "tenant_id string, initial_load_days int")
    load = lambda rows: insights_incremental_load(spark, tenants, pages_df(spark, rows), Warehouse(spark, scratch), DAY(31).date()).first()
    far = page("t", "insights", 3, 0, [insight("6", "2024-01-25", "6")], DAY(26))
    assert tuple(load([*FIRST, far]))[1:3] == (3, 5)
    assert tuple(load([*FIRST, far, LATE]))[1:3] == (1, 2)
    assert tuple(load([*FIRST, far, LATE, LATE]))[1:3] == (0, 0)
    assert [r[:3] for r in _fact(Warehouse(spark, scratch))] == [(1, 2, 10), (2, 2, 2), (3, 4, 3), (4, 1, 4), (6, 25, 6)]
