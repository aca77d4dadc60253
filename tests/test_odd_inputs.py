"""Odd rows in otherwise good input: unknown zones, cut-off bodies, placeholder ids (all made up)."""

import datetime as dt

from pyspark.sql import functions as F
from adtide.operators.audits import snapshot_changes
from adtide.operators.insights import curated_insights
from adtide.operators.reports import HOURLY, with_hour_in_account_tz
from adtide.sources.pages import page_records, quarantined_pages
from tests.landed import insight, page, pages_df


def test_unknown_time_zones_read_as_utc(spark):
    events = spark.createDataFrame([(t, dt.datetime(2024, 1, 1, 12)) for t in "abcd"], "tenant_id string, event_time timestamp")
    tenants = spark.createDataFrame([("a", "Mars/Base"), ("b", "America/Bogota"), ("c", "")], "tenant_id string, account_tz string")
    hours = {r["tenant_id"]: r[HOURLY][:2] for r in with_hour_in_account_tz(events, tenants).collect()}
    assert hours == {"a": "12", "b": "07", "c": "12", "d": "12"}


def test_placeholder_ids_are_kept_as_null(spark):
    pages = pages_df(spark, [page("t", "insights", 1, 0, [insight("no_ad_id", "2024-01-01", campaign_id="no_campaign_id")])])
    row = curated_insights(pages).first()
    assert row["ad_id"] is None and row["campaign_id"] is None and row["adset_id"] == 20


def test_only_changed_values_count_as_changes(spark):
    old = [{"id": "1", "targeting": {"a": 1, "b": 2}}, {"id": "2", "n": "5"}]
    new = [{"targeting": {"b": 2, "a": 1}, "id": "1"}, {"id": "2", "n": 5}]
    pages = pages_df(spark, [page("t", "ads", 1, 0, old), page("t", "ads", 2, 0, new)])
    assert [r["id"] for r in snapshot_changes(pages).select(F.col("id").cast("string")).collect()] == ["2"]


def test_only_bodies_that_are_one_json_object_are_used(spark):
    good = '{"data": [{"id": "1"}]}'
    bodies = [good, good + " trailing", good + ", " + good, good[:-4], "[" + good + "]", "", '{"error": {}}', " " + good + "\n"]
    pages = pages_df(spark, [page("t", "ads", 1, i, None, body=body) for i, body in enumerate(bodies)])
    assert sorted(r["page_no"] for r in page_records(pages).collect()) == [0, 7]
    assert quarantined_pages(pages).count() == 6
