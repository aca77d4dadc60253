"""Landed page handling and current entity snapshots, on pages the tests build."""

import datetime as dt
import json

from adtide.operators import audits, entities
from adtide.plans.entity_load import current_table, entity_schemas, entity_snapshot_load
from adtide.plans.warehouse import Warehouse
from adtide.sources.pages import page_records, quarantined_pages
from tests.landed import T0, page, pages_df


def campaign(i, status="ACTIVE", name=None):
    return {"id": str(i), "name": name or f"C{i}", "effective_status": status, "daily_budget": "2500",
            "updated_time": "2024-01-01T10:00:00-0500"}


def test_page_size_never_changes_records(spark):
    recs = [campaign(i) for i in range(101)]
    small = [page("t0", "campaigns", 1, n, recs[n * 50:(n + 1) * 50]) for n in range(3)]
    small.append(page("t0", "campaigns", 1, 3, []))
    big = [page("t0", "campaigns", 1, 0, recs)]
    def ids(rows):
        return sorted(r["id"] for r in entities.current_snapshot(pages_df(spark, rows), "campaigns").collect())

    assert ids(small) == ids(big) == list(range(101))
    assert page_records(pages_df(spark, small)).count() == 101


def test_copies_and_malformed_pages(spark):
    good = page("t0", "campaigns", 1, 0, [campaign(1)], landed=T0)
    text = json.dumps({"data": [campaign(1), campaign(2)]})
    rows = [
        good,
        good,  # exact repeat
        page("t0", "campaigns", 1, 0, None, landed=T0 + dt.timedelta(minutes=5), body=text[:30]),  # truncated copy, made up for the test
        page("t0", "campaigns", 1, 1, None, body=json.dumps({"data": {"id": "3"}})),  # no data array
        page("t0", "campaigns", 1, 2, None, body=json.dumps([{"id": "4"}])),  # not an object
        page("t0", "campaigns", 1, 3, [campaign(5, name="old")], landed=T0),
        page("t0", "campaigns", 1, 3, [campaign(5, name="new")], landed=T0 + dt.timedelta(hours=1)),
    ]
    df = pages_df(spark, rows)
    got = {r["id"]: r["name"] for r in entities.current_snapshot(df, "campaigns").collect()}
    assert got == {1: "C1", 5: "new"}
    reasons = sorted((r["page_no"], r["reason"]) for r in quarantined_pages(df).collect())
    assert reasons == [(0, "duplicate"), (0, "malformed"), (1, "malformed"), (2, "malformed"), (3, "duplicate")]
    summary = audits.landing_load_summary(df).collect()[0]
    assert (summary["pages"], summary["malformed_pages"], summary["records"]) == (4, 2, 2)


def test_snapshot_is_latest_load_with_last_record_and_typed_values(spark):
    rows = [
        page("t0", "campaigns", 1, 0, [campaign(1), campaign(2)]),
        page("t0", "campaigns", 2, 0, [campaign(2, name="first"), campaign(3)]),
        page("t0", "campaigns", 2, 1, [campaign(2, name="last"), {"id": "23851234567890123", "daily_budget": "x"}]),
    ]
    got = {r["id"]: r for r in entities.current_snapshot(pages_df(spark, rows), "campaigns").collect()}
    assert sorted(got) == [2, 3, 23851234567890123]
    assert got[2]["name"] == "last" and got[2]["load_id"] == 2
    assert got[2]["daily_budget"] == 2500
    assert got[2]["updated_time"] == dt.datetime(2024, 1, 1, 15, 0, 0)
    assert got[23851234567890123]["daily_budget"] is None


def test_status_filter_and_leads_follow_kept_ads(spark):
    ads = [{"id": "1", "effective_status": "ACTIVE"}, {"id": "2", "effective_status": "PAUSED"}, {"id": "3"}]
    leads = [{"id": "7", "ad_id": "1"}, {"id": "8", "ad_id": "2"}, {"id": "9"}]
    df = pages_df(spark, [page("t0", "ads", 1, 0, ads), page("t0", "leads", 1, 1, leads)])
    out = entities.current_entities(df, {"ads": ["ACTIVE"]})
    assert [r["id"] for r in out["ads"].collect()] == [1]
    assert [r["id"] for r in out["leads"].collect()] == [7]
    everything = entities.current_entities(df, {"ads": []})
    assert sorted(r["id"] for r in everything["ads"].collect()) == [1, 2, 3]
    assert sorted(r["id"] for r in everything["leads"].collect()) == [7, 8]


def test_snapshot_load_replaces_loaded_tenants_only(spark, scratch):
    wh = Warehouse(spark, scratch)
    tenants = spark.createDataFrame([("t0",), ("t1",)], "tenant_id string")
    first = pages_df(spark, [page("t0", "campaigns", 1, 0, [campaign(1), campaign(2)]),
                             page("t1", "campaigns", 5, 0, [campaign(9)])])
    entity_snapshot_load(spark, tenants, first, wh)
    second = pages_df(spark, [page("t0", "campaigns", 2, 0, [campaign(2), campaign(3)])])
    for _ in range(2):  # a rerun appends nothing
        result = entity_snapshot_load(spark, tenants, second, wh)
    schema = entity_schemas(second)["campaigns"]
    held = sorted((r["tenant_id"], r["id"]) for r in current_table(wh, "campaigns", schema).collect())
    assert held == [("t0", 2), ("t0", 3), ("t1", 9)]
    counts = {(r["tenant_id"], r["table_name"]): r["row_count"] for r in result.collect()}
    assert counts[("t0", "campaigns")] == 2 and counts[("t0", "ads")] == 0
    empty = pages_df(spark, [page("t0", "campaigns", 3, 0, [])])
    entity_snapshot_load(spark, tenants, empty, wh)
    held = sorted((r["tenant_id"], r["id"]) for r in current_table(wh, "campaigns", schema).collect())
    assert held == [("t1", 9)]
