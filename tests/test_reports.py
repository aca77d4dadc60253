"""Delivery reports: laws that hold for any input, and hand-made edge cases."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from adtide.operators import attribution, events, reports
from adtide.sources.tables import delivery_events, tenants

EVENT_DDL = (
    "event_id bigint, tenant_id string, account_id string, campaign_id bigint, adset_id bigint, ad_id bigint, "
    "person_id bigint, event_time timestamp, received_at timestamp, event_type string, action_type string, "
    "spend decimal(18,6), action_value decimal(18,6), action_target_id string, action_destination string, "
    "age string, gender string, country string, region string, dma string, publisher_platform string, "
    "platform_position string, impression_device string"
)
T = dt.datetime(2026, 8, 10, 12, 0, 0)


def ev(i, kind, at, person=1, ad=3, action=None, spend=None):
    return (i, "t0", "9", 1, 2, ad, person, at, at, kind, action, spend, None, None, None,
            "25-34", "female", "CO", None, None, "web", "feed", "desktop")


def test_attribution_window_edges(spark):
    rows = [
        ev(1, "click", T),
        ev(2, "conversion", T + dt.timedelta(hours=24), action="purchase"),
        ev(3, "conversion", T + dt.timedelta(hours=24, seconds=1), action="purchase"),
        ev(4, "conversion", T, action="lead"),  # same instant as the click: not after it
        ev(5, "conversion", T + dt.timedelta(days=2), person=None, action="lead"),
        ev(5, "conversion", T + dt.timedelta(days=2), person=None, action="lead"),  # redelivered copy
        ev(6, "impression", T - dt.timedelta(days=27, hours=23)),
    ]
    df = spark.createDataFrame(rows, EVENT_DDL)
    got = {(r["date_start"], r["action_type"]): tuple(r)[6:] for r in attribution.report_attribution(df).collect()}
    day = T.date()
    assert got[(day, "lead")] == (1, 0, 0, 0, 0, 0, 1)
    assert got[(day + dt.timedelta(days=1), "purchase")] == (2, 1, 2, 2, 0, 0, 0)
    assert got[(day + dt.timedelta(days=2), "lead")] == (1, 0, 0, 0, 0, 0, 0)


def test_windows_nest(spark, sf001):
    rows = attribution.report_attribution(delivery_events(spark, sf001)).collect()
    assert rows
    for r in rows:
        assert r["1d_click"] <= r["7d_click"] <= r["28d_click"] <= r["conversions"]
        assert r["1d_view"] <= r["7d_view"] <= r["28d_view"] <= r["conversions"]


def _totals(df):
    return df.agg(F.sum("impressions"), F.sum("clicks"), F.sum("spend")).first()


@pytest.mark.parametrize("preset", sorted(reports.PRESETS))
def test_additive_columns_agree_across_presets_levels_and_periods(spark, sf001, preset):
    ev_df = delivery_events(spark, sf001)
    ten = tenants(spark, sf001)
    base = _totals(reports.composed_report(ev_df))
    assert _totals(reports.composed_report(ev_df, preset=preset, tenants=ten)) == base
    assert _totals(reports.composed_report(ev_df, level="account", days=7, preset=preset, tenants=ten)) == base


def test_reach_is_recounted_not_summed(spark, sf001):
    rows = reports.report_by_level(delivery_events(spark, sf001))
    sums = {r["level"]: r["reach"] for r in rows.groupBy("level").agg(F.sum("reach").alias("reach")).collect()}
    assert sums["account"] <= sums["campaign"] <= sums["adset"] <= sums["ad"]
    assert sums["account"] < sums["ad"]


def test_approximate_reach_within_two_percent(spark, sf001):
    ev_df = delivery_events(spark, sf001)
    approx = events.approx_reach_by_campaign_day(ev_df)
    exact = reports.ad_report(ev_df).groupBy("tenant_id", "campaign_id", "date_start").agg(F.sum("impressions").alias("i"))
    distinct = (
        ev_df.dropDuplicates(["event_id"])
        .groupBy("tenant_id", "campaign_id", F.to_date("event_time").alias("date_start"))
        .agg(
            F.count_distinct(F.when(F.col("event_type") == "impression", F.col("person_id"))).alias("reach"),
            F.count_distinct(F.when(F.col("event_type") == "click", F.col("person_id"))).alias("clickers"),
        )
    )
    joined = approx.join(distinct, ["tenant_id", "campaign_id", "date_start"]).join(
        exact, ["tenant_id", "campaign_id", "date_start"], "left")
    for r in joined.collect():
        for est, true in ((r["reach_estimate"], r["reach"]), (r["clickers_estimate"], r["clickers"])):
            assert (est == 0) if true == 0 else abs(est - true) <= 0.02 * true
        assert r["impressions"] == (r["i"] or 0)


def test_monthly_reach_estimate(spark, sf001):
    ev_df = delivery_events(spark, sf001)
    exact = (
        ev_df.where("event_type = 'impression'")
        .groupBy("tenant_id", "account_id", F.trunc(F.to_date("event_time"), "month").alias("month"))
        .agg(F.count_distinct("person_id").alias("reach"))
    )
    for r in events.approx_monthly_reach_by_account(ev_df).join(exact, ["tenant_id", "account_id", "month"]).collect():
        assert abs(r["reach_estimate"] - r["reach"]) <= 0.02 * r["reach"]


def test_report_on_made_up_events_counts_copies_once(spark):
    rows = [
        ev(1, "impression", T, spend=D("0.5")),
        ev(1, "impression", T, spend=D("0.5")),  # redelivered copy
        ev(2, "impression", T, person=None, spend=D("0.25")),
        ev(3, "click", T, action="link_click", spend=D("0")),
    ]
    r = reports.ad_report(spark.createDataFrame(rows, EVENT_DDL)).collect()[0]
    assert (r["impressions"], r["clicks"], r["spend"], r["reach"], r["unique_clicks"]) == (2, 1, D("0.75"), 1, 1)
    assert (r["frequency"], r["ctr"], r["cpm"], r["cpc"]) == (D("2"), D("50"), D("375"), D("0.75"))


def test_hour_labels_follow_the_account_zone(spark):
    rows = [ev(1, "impression", dt.datetime(2026, 8, 10, 3, 30))]
    ten = spark.createDataFrame([("t0", "America/Bogota")], "tenant_id string, account_tz string")
    got = reports.ad_report(spark.createDataFrame(rows, EVENT_DDL), "ads_insights_hourly_advertiser", ten).collect()[0]
    assert got[reports.HOURLY] == "22:00:00 - 22:59:59"
    assert got["date_start"] == dt.date(2026, 8, 10)
