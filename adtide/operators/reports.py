"""Delivery reports recomputed from the event-level log.

The ads API aggregates delivery for a level (account, campaign, ad set, ad), a time increment
and a breakdown preset. We compute the same from ``delivery_events``:

- impressions and clicks count rows of those event types, spend sums spend;
- reach and unique clicks count distinct people among impressions and among clicks, recounted
  at each report grain (they never add up across rows);
- frequency, CTR, unique CTR, CPC, CPM and CPP are exact ratios rounded to 6 places.

Redelivered copies of an event share its event_id and are counted once. The plan is three
aggregations, each pre-aggregated map-side before its shuffle: (grain, person, event) removes
copies and spreads even a hot ad over event ids; (grain, person) gives the per-person counts a
distinct count needs; (grain) gives the row. No stage ever holds one ad's or one person's rows in
a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtide.functions.dates import DEFAULT_ANCHOR, period_start, period_stop, utc_day
from adtide.functions.ratios import exact_ratio

# Report levels and the ids each keeps; finer ids read NULL.
LEVELS = {
    "account": ("account_id",),
    "campaign": ("account_id", "campaign_id"),
    "adset": ("account_id", "campaign_id", "adset_id"),
    "ad": ("account_id", "campaign_id", "adset_id", "ad_id"),
}
ID_COLUMNS = ("account_id", "campaign_id", "adset_id", "ad_id")
HOURLY = "hourly_stats_aggregated_by_advertiser_time_zone"
# Breakdown presets of the insights API and the dimensions each adds to the grain.
PRESETS = {
    "ads_insights": (),
    "ads_insights_age_and_gender": ("age", "gender"),
    "ads_insights_country": ("country",),
    "ads_insights_platform_and_device": ("publisher_platform", "platform_position", "impression_device"),
    "ads_insights_region": ("region",),
    "ads_insights_dma": ("dma",),
    "ads_insights_hourly_advertiser": (HOURLY,),
}
METRIC_COLUMNS = (
    "impressions", "clicks", "spend", "reach", "unique_clicks",
    "frequency", "ctr", "unique_ctr", "cpc", "cpm", "cpp",
)
_ID_TYPES = {"account_id": "string", "campaign_id": "bigint", "adset_id": "bigint", "ad_id": "bigint"}


def with_hour_in_account_tz(events: DataFrame, tenants: DataFrame | None) -> DataFrame:
    """Add the hourly breakdown label ``HH:00:00 - HH:59:59`` in the tenant's account time zone.

    The tenants table holds one row per configured client, so AQE broadcasts it; tenants
    without a known zone use UTC.
    """
    if tenants is None:
        zoned = events.withColumn("_tz", F.lit("UTC"))
    else:
        known = F.try_to_timestamp(F.concat(F.lit("2020-01-01 00:00:00 "), "account_tz"), F.lit("yyyy-MM-dd HH:mm:ss VV"))
        zones = tenants.select("tenant_id", F.when(known.isNotNull(), F.col("account_tz")).alias("_tz"))
        zoned = events.join(zones, "tenant_id", "left")
    local = F.from_utc_timestamp(
        F.to_utc_timestamp(F.col("event_time"), F.current_timezone()), F.coalesce(F.col("_tz"), F.lit("UTC"))
    )
    h = F.hour(local)
    label = F.format_string("%02d:00:00 - %02d:59:59", h, h)
    return zoned.withColumn(HOURLY, label).drop("_tz")


def _grain_events(
    events: DataFrame, level: str, days: int, anchor, dims: Sequence[str], tenants: DataFrame | None
) -> tuple[DataFrame, list[str]]:
    if level not in LEVELS:
        raise ValueError(f"unknown level {level!r}; expected one of {sorted(LEVELS)}")
    if days < 1:
        raise ValueError("time increment must be at least 1 day")
    if HOURLY in dims:
        events = with_hour_in_account_tz(events, tenants)
    ids = [
        (F.col(c) if c in LEVELS[level] else F.lit(None).cast(_ID_TYPES[c])).alias(c) for c in ID_COLUMNS
    ]
    start = period_start(utc_day(F.col("event_time")), days, anchor)
    staged = events.select(
        "tenant_id", *ids, start.alias("date_start"), *[F.col(d) for d in dims],
        "person_id", "event_id", "event_type", "spend",
    )
    grain = ["tenant_id", *ID_COLUMNS, "date_start", *dims]
    return staged, grain


def distinct_events(staged: DataFrame) -> DataFrame:
    """Remove redelivered copies: copies are identical rows sharing an event_id."""
    return staged.dropDuplicates()


def per_person(staged: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Counts per grain and person: the input every distinct count is taken from."""
    return _person_counts(distinct_events(staged), grain)


def _person_counts(distinct: DataFrame, grain: Sequence[str]) -> DataFrame:
    return distinct.groupBy(*grain, "person_id").agg(
        F.count_if(F.col("event_type") == "impression").alias("_imps"),
        F.count_if(F.col("event_type") == "click").alias("_clicks"),
        F.sum("spend").alias("_spend"),
    )


def _totals(person_rows: DataFrame, grain: Sequence[str]) -> DataFrame:
    known = F.col("person_id").isNotNull()
    return person_rows.groupBy(*grain).agg(
        F.sum("_imps").alias("impressions"),
        F.sum("_clicks").alias("clicks"),
        F.sum("_spend").cast("decimal(28,6)").alias("spend"),
        F.count_if(known & (F.col("_imps") > 0)).alias("reach"),
        F.count_if(known & (F.col("_clicks") > 0)).alias("unique_clicks"),
    )


def with_ratios(df: DataFrame) -> DataFrame:
    """Add the six standard delivery ratios, exact to 6 places, NULL on a zero divisor."""
    out = "decimal(18,6)"
    imps, clicks, reach, uniq, spend = (
        F.col("impressions"), F.col("clicks"), F.col("reach"), F.col("unique_clicks"), F.col("spend")
    )
    return df.select(
        "*",
        exact_ratio(imps, reach, 6, out).alias("frequency"),
        exact_ratio(clicks, imps, 6, out, factor=100).alias("ctr"),
        exact_ratio(uniq, reach, 6, out, factor=100).alias("unique_ctr"),
        exact_ratio(spend, clicks, 6, out).alias("cpc"),
        exact_ratio(spend, imps, 6, out, factor=1000).alias("cpm"),
        exact_ratio(spend, reach, 6, out, factor=1000).alias("cpp"),
    )


def delivery_report(
    events: DataFrame,
    level: str = "ad",
    days: int = 1,
    anchor=DEFAULT_ANCHOR,
    preset: str = "ads_insights",
    tenants: DataFrame | None = None,
) -> DataFrame:
    """The general report: any level, N-day increment and breakdown preset.

    Columns: tenant_id, the four ids (finer than the level NULL), date_start, date_stop, the
    preset's dimensions, then the metrics.
    """
    if preset not in PRESETS:
        raise ValueError(f"unknown breakdown preset {preset!r}")
    dims = list(PRESETS[preset])
    staged, grain = _grain_events(events, level, days, anchor, dims, tenants)
    rows = with_ratios(_totals(per_person(staged, grain), grain))
    return rows.select(
        "tenant_id", *ID_COLUMNS, "date_start", period_stop(F.col("date_start"), days).alias("date_stop"),
        *dims, *METRIC_COLUMNS,
    )


def ad_report(events: DataFrame, preset: str = "ads_insights", tenants: DataFrame | None = None,
              days: int = 1, anchor=DEFAULT_ANCHOR) -> DataFrame:
    """Ad-level report with the ad's parent ids (no account column)."""
    rep = delivery_report(events, "ad", days, anchor, preset, tenants)
    return rep.drop("account_id")


def daily_ad_events(events: DataFrame) -> DataFrame:
    """What the daily ad-level report needs of each event; copies are equal rows."""
    return _grain_events(events, "ad", 1, DEFAULT_ANCHOR, [], None)[0]


def daily_ad_report(distinct: DataFrame) -> DataFrame:
    """``ad_report`` by day of ``daily_ad_events`` that hold no copies any more."""
    grain = ["tenant_id", *ID_COLUMNS, "date_start"]
    rows = with_ratios(_totals(_person_counts(distinct, grain), grain))
    return rows.select(*[c for c in grain if c != "account_id"], F.col("date_start").alias("date_stop"), *METRIC_COLUMNS)


def composed_report(events: DataFrame, level: str = "ad", days: int = 1, anchor=DEFAULT_ANCHOR,
                    preset: str = "ads_insights", tenants: DataFrame | None = None) -> DataFrame:
    """The general report with the preset's dimension values gathered in ``dims`` (preset order)."""
    dims = list(PRESETS[preset])
    rep = delivery_report(events, level, days, anchor, preset, tenants)
    dims_col = F.array(*[F.col(d).cast("string") for d in dims]) if dims else F.array().cast("array<string>")
    return rep.select(
        "tenant_id", *ID_COLUMNS, "date_start", "date_stop", dims_col.alias("dims"), *METRIC_COLUMNS
    )


def totals_by_level(people: DataFrame, period: Sequence[str] = (), sums: Sequence[str] = ("_imps", "_clicks")) -> DataFrame:
    """Totals of every account, campaign, ad set and ad from one row per ad and person.

    Someone who saw several ads of a campaign counts for it once, at the first of these ads. A
    person's ads lie side by side in one sort, so each row tells for all levels whether it counts,
    and only the totals of the ads are copied to the levels, not the people.
    """
    keys = ["tenant_id", *period]
    counted = {}
    for level, ids in LEVELS.items():
        finer = ID_COLUMNS[len(ids):]
        for kind in ("_imps", "_clicks"):
            first = F.col("person_id").isNotNull() & (F.col(kind) > 0)
            if finer:
                before = Window.partitionBy(*keys, "person_id", *ids).orderBy(*finer).rowsBetween(Window.unboundedPreceding, -1)
                first &= F.coalesce(F.max(kind).over(before), F.lit(0)) == 0
            counted[f"{kind}_{level}"] = first
    ads = people.select(*keys, *ID_COLUMNS, *sums, *[first.alias(name) for name, first in counted.items()])
    ads = ads.groupBy(*keys, *ID_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in sums], *[F.count_if(F.col(name)).alias(name) for name in counted]
    )
    levels = [
        F.struct(
            F.lit(level).alias("level"),
            *[(F.col(c) if c in ids else F.lit(None).cast(_ID_TYPES[c])).alias(c) for c in ID_COLUMNS],
            F.col(f"_imps_{level}").alias("reach"),
            F.col(f"_clicks_{level}").alias("unique_clicks"),
        )
        for level, ids in LEVELS.items()
    ]
    rows = ads.select(*keys, *sums, F.inline(F.array(*levels)))
    return rows.groupBy("level", "tenant_id", *ID_COLUMNS, *period).agg(
        F.sum("_imps").alias("impressions"), F.sum("_clicks").alias("clicks"),
        *[F.sum(name).alias(name) for name in sums if name not in ("_imps", "_clicks")],
        F.sum("reach").alias("reach"), F.sum("unique_clicks").alias("unique_clicks"),
    )


def report_by_level(events: DataFrame) -> DataFrame:
    """Account, campaign, ad-set and ad rows at once, distinct counts recounted per level."""
    staged, grain = _grain_events(events, "ad", 1, DEFAULT_ANCHOR, [], None)
    rows = totals_by_level(per_person(staged, grain), ["date_start"], ["_imps", "_clicks", "_spend"])
    rows = with_ratios(rows.withColumn("spend", F.col("_spend").cast("decimal(28,6)")))
    return rows.select("level", "tenant_id", *ID_COLUMNS, "date_start", *METRIC_COLUMNS)


def _action_events(events: DataFrame) -> DataFrame:
    return distinct_events(
        events.select(
            "tenant_id", "campaign_id", "adset_id", "ad_id", utc_day(F.col("event_time")).alias("date_start"),
            "event_id", "event_type", "action_type", "action_target_id", "action_destination",
            "action_value", "spend",
        )
    )


def report_actions(events: DataFrame) -> DataFrame:
    """Action counts and values per ad, day, action type, target and destination."""
    keys = ["tenant_id", "campaign_id", "adset_id", "ad_id", "date_start",
            "action_type", "action_target_id", "action_destination"]
    return (
        _action_events(events)
        .where(F.col("action_type").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("actions"), F.sum("action_value").cast("decimal(28,6)").alias("action_value"))
    )


def report_action_costs(events: DataFrame) -> DataFrame:
    """Per ad, day and action type: actions, value, cost per action and website CTR.

    One aggregation groups by (ad-day, action type) with NULL types kept; the ad-day's spend and
    impressions are then summed over its few action-type rows with a window, avoiding a join.
    """
    day_key = ["tenant_id", "campaign_id", "adset_id", "ad_id", "date_start"]
    by_type = _action_events(events).groupBy(*day_key, "action_type").agg(
        F.count(F.lit(1)).alias("actions"),
        F.sum("action_value").cast("decimal(28,6)").alias("action_value"),
        F.sum("spend").alias("_spend"),
        F.count_if(F.col("event_type") == "impression").alias("_imps"),
    )
    day = Window.partitionBy(*day_key)
    rows = (
        by_type.withColumn("_day_spend", F.sum("_spend").over(day))
        .withColumn("_day_imps", F.sum("_imps").over(day))
        .where(F.col("action_type").isNotNull())
    )
    out = "decimal(18,6)"
    return rows.select(
        *day_key, "action_type", "actions", "action_value",
        exact_ratio(F.col("_day_spend"), F.col("actions"), 6, out).alias("cost_per_action"),
        F.when(
            F.col("action_type") == "link_click",
            exact_ratio(F.col("actions"), F.col("_day_imps"), 6, out, factor=100),
        ).cast(out).alias("website_ctr"),
    )
