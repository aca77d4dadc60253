"""The insights fact: rejects, merge rules, and the incremental load, on made-up pages."""

import datetime as dt
from decimal import Decimal as D

from adtide.operators.insights import curated_insights, rejects
from adtide.plans.insights_load import curated_view, insights_incremental_load, read_fact
from adtide.plans.warehouse import Warehouse
from tests.landed import insight, page, pages_df, window

DAY = "2024-01-10"


def fact_rows(df):
    return {(r["ad_id"], r["date_start"].isoformat()): r for r in df.collect()}


def test_rejects_name_the_first_failing_column(spark):
    recs = [
        insight("1", DAY),
        insight("2", None),
        insight("3", DAY, spend="n/a"),
        insight("4", DAY, spend="1,234.50"),
        insight("5", DAY, spend=""),
        insight("6", "2024-01-01"),
        insight("7", DAY, impressions="x", spend="n/a"),
        insight(None, DAY),
    ]
    df = pages_df(spark, [page("t0", "insights", 1, 0, recs, request=window("2024-01-03", "2024-01-10"))])
    got = {r["position"]: (r["failed_column"], r["reason"], r["raw_value"]) for r in rejects(df).collect()}
    assert got == {
        1: ("date_start", "missing", None),
        2: ("spend", "bad_value", "n/a"),
        3: ("spend", "bad_value", "1,234.50"),
        4: ("spend", "bad_value", ""),
        5: ("date_start", "outside_window", "2024-01-01"),
        6: ("impressions", "bad_value", "x"),
    }
    kept = curated_insights(df).collect()
    assert sorted((r["ad_id"] is None, r["ad_id"]) for r in kept) == [(False, 1), (True, None)]


def test_merge_rules(spark):
    big = "23851234567890123"
    rows = [
        page("t0", "insights", 1, 0, [insight("1", DAY, spend="1"), insight("2", DAY, spend="2"),
                                      insight(big, DAY, spend="9")]),
        page("t0", "insights", 2, 0, [insight("1", DAY, spend="4"), insight("3", DAY, spend="3")]),
        page("t0", "insights", 2, 1, [insight("1", DAY, spend="5")]),
        page("t0", "insights", 2, 2, [insight("9", DAY, country="AR"), insight("9", DAY, country="BR")]),
    ]
    got = fact_rows(curated_insights(pages_df(spark, rows)))
    assert {k[0]: v["spend"] for k, v in got.items()} == {1: D(5), 2: D(2), 3: D(3), int(big): D(9), 9: D(1)}
    assert got[(1, DAY)]["load_id"] == 2


def test_a_new_field_reads_null_in_older_rows(spark):
    rows = [
        page("t0", "insights", 1, 0, [insight("1", "2024-01-09")]),
        page("t0", "insights", 2, 0, [insight("1", DAY, inline_link_clicks="7")]),
    ]
    got = fact_rows(curated_insights(pages_df(spark, rows)))
    assert got[(1, "2024-01-09")]["inline_link_clicks"] is None
    assert got[(1, DAY)]["inline_link_clicks"] == 7


def test_incremental_load_equals_full_merge_and_reruns_change_nothing(spark, scratch):
    wh = Warehouse(spark, scratch)
    tenants = spark.createDataFrame([("t0", 30), ("t1", None)], "tenant_id string, initial_load_days int")
    day1 = [page("t0", "insights", 1, 0, [insight("1", DAY, spend="1"), insight("2", DAY, spend="2")],
                 landed=dt.datetime(2024, 1, 11, 2))]
    day2 = day1 + [page("t0", "insights", 2, 0, [insight("1", DAY, spend="5"), insight("3", DAY, spend="3")],
                        landed=dt.datetime(2024, 1, 12, 2))]
    first = insights_incremental_load(spark, tenants, pages_df(spark, day1), wh, dt.date(2024, 1, 11)).collect()
    assert {r["tenant_id"]: (r["loads_applied"], r["rows_merged"]) for r in first} == {"t0": (1, 2), "t1": (0, 0)}
    second = insights_incremental_load(spark, tenants, pages_df(spark, day2), wh, dt.date(2024, 1, 12)).collect()
    assert {r["tenant_id"]: (r["loads_applied"], r["rows_merged"], r["cursor"]) for r in second} == {
        "t0": (1, 2, dt.date(2024, 1, 10)), "t1": (0, 0, None)}
    stored = curated_view(read_fact(wh)).collect()
    assert {r["ad_id"]: r["spend"] for r in stored} == {1: D(5), 2: D(2), 3: D(3)}
    again = insights_incremental_load(spark, tenants, pages_df(spark, day2), wh, dt.date(2024, 1, 12)).collect()
    assert all(r["loads_applied"] == 0 and r["rows_merged"] == 0 for r in again)
    assert sorted(map(tuple, curated_view(read_fact(wh)).collect())) == sorted(map(tuple, stored))


def test_rows_before_the_lookback_are_ignored(spark, scratch):
    wh = Warehouse(spark, scratch)
    tenants = spark.createDataFrame([("t0", 30)], "tenant_id string, initial_load_days int")
    first = [page("t0", "insights", 1, 0, [insight("1", "2024-01-20")], landed=dt.datetime(2024, 1, 21))]
    insights_incremental_load(spark, tenants, pages_df(spark, first), wh, dt.date(2024, 1, 21))
    late = first + [page("t0", "insights", 2, 0, [insight("1", "2024-01-05", spend="7"), insight("1", "2024-01-14")],
                         landed=dt.datetime(2024, 1, 22))]
    out = insights_incremental_load(spark, tenants, pages_df(spark, late), wh, dt.date(2024, 1, 22)).collect()
    assert out[0]["rows_merged"] == 1
    days = sorted(r["date_start"].isoformat() for r in read_fact(wh).collect())
    assert days == ["2024-01-14", "2024-01-20"]


def test_full_merge_over_given_tables_has_one_row_per_key(spark, sf001):
    from adtide.sources.tables import api_pages

    fact = curated_insights(api_pages(spark, sf001))
    keys = ["tenant_id", "campaign_id", "adset_id", "ad_id", "date_start"]
    assert fact.count() == fact.select(*keys).distinct().count()
