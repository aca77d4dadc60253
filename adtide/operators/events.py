"""Analytics over the event-level delivery log.

Every function counts a redelivered event once (copies are identical rows sharing an
event_id), except the arrival-lag profile, which measures the deliveries themselves.
Approximate distinct counts use mergeable HLL sketches, so monthly reach is a union of daily
sketches rather than a second pass over the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtide.functions.dates import DEFAULT_LAG_DAYS, utc_day

# HLL sketch size (log2 of buckets): relative standard error 1.04 / sqrt(2^16) = 0.41%, so a
# 2% bound sits beyond 4.8 standard errors. Small counts are held exactly in list mode.
HLL_LG_K = 16
_US_PER_SECOND = 1_000_000
_US_PER_DAY = 86_400_000_000


def dedupe_events(events: DataFrame) -> DataFrame:
    """The event log without redelivered copies, all columns unchanged.

    Copies are identical rows, so grouping by every column finds them without sorting.
    """
    return events.distinct()


def surplus_copies(events: DataFrame) -> DataFrame:
    """Event ids delivered more than once, with the copy count; reads two columns."""
    copies = events.groupBy("event_id", "tenant_id").agg(F.count("*").alias("copies"))
    return copies.where(F.col("copies") > 1).select(
        "event_id", "tenant_id", "copies", (F.col("copies") - 1).alias("surplus")
    )


def _distinct(events: DataFrame, *cols) -> DataFrame:
    """Project what a query needs, then drop copies (the projection keeps event_id)."""
    return events.select("event_id", *cols).dropDuplicates()


def approx_reach_by_campaign_day(events: DataFrame) -> DataFrame:
    ev = _distinct(
        events, "tenant_id", "campaign_id", utc_day(F.col("event_time")).alias("date_start"), "event_type",
        "person_id",
    )
    imp = F.col("event_type") == "impression"
    clk = F.col("event_type") == "click"
    return ev.groupBy("tenant_id", "campaign_id", "date_start").agg(
        F.count_if(imp).alias("impressions"),
        F.count_if(clk).alias("clicks"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(imp, F.col("person_id")), HLL_LG_K))
        .cast("double").alias("reach_estimate"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(clk, F.col("person_id")), HLL_LG_K))
        .cast("double").alias("clickers_estimate"),
    )


def approx_monthly_reach_by_account(events: DataFrame) -> DataFrame:
    """Daily sketches per account, unioned into calendar months."""
    ev = _distinct(
        events.where(F.col("event_type") == "impression"),
        "tenant_id", "account_id", utc_day(F.col("event_time")).alias("day"), "person_id",
    )
    daily = ev.groupBy("tenant_id", "account_id", "day").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.hll_sketch_agg(F.col("person_id"), HLL_LG_K).alias("sketch"),
    )
    return (
        daily.groupBy("tenant_id", "account_id", F.trunc("day", "month").alias("month"))
        .agg(F.sum("impressions").alias("impressions"), F.hll_union_agg("sketch").alias("sketch"))
        .select(
            "tenant_id", "account_id", "month", "impressions",
            F.hll_sketch_estimate("sketch").cast("double").alias("reach_estimate"),
        )
    )


def frequency_histogram(events: DataFrame, top_bucket: int = 10) -> DataFrame:
    """People per campaign by impressions received: buckets 1..9 and ``10`` for 10 or more."""
    ev = _distinct(
        events.where((F.col("event_type") == "impression") & F.col("person_id").isNotNull()),
        "tenant_id", "campaign_id", "person_id",
    )
    per_person = ev.groupBy("tenant_id", "campaign_id", "person_id").agg(F.count(F.lit(1)).alias("k"))
    return per_person.groupBy(
        "tenant_id", "campaign_id", F.least(F.col("k"), F.lit(top_bucket)).cast("int").alias("bucket")
    ).agg(F.count(F.lit(1)).alias("people"), F.sum("k").alias("impressions"))


def cumulative_reach_by_campaign(events: DataFrame) -> DataFrame:
    """Running distinct reach per campaign and day, from each person's first day.

    A person counts once, on the first day they saw the campaign; running sums over a campaign's
    days (one row per active day) give cumulative reach and impressions.
    """
    ev = _distinct(
        events.where(F.col("event_type") == "impression"),
        "tenant_id", "campaign_id", utc_day(F.col("event_time")).alias("date_start"), "person_id",
    )
    key = ["tenant_id", "campaign_id", "date_start"]
    daily = ev.groupBy(*key).agg(F.count(F.lit(1)).alias("impressions"))
    first_seen = (
        ev.where(F.col("person_id").isNotNull())
        .groupBy("tenant_id", "campaign_id", "person_id")
        .agg(F.min("date_start").alias("date_start"))
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("new_people"))
    )
    running = Window.partitionBy("tenant_id", "campaign_id").orderBy("date_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        daily.join(first_seen, key, "left")
        .select(*key, F.coalesce(F.col("new_people"), F.lit(0)).alias("new_people"), "impressions")
        .select(
            *key,
            F.sum("new_people").over(running).alias("cumulative_reach"),
            "new_people",
            F.sum("impressions").over(running).alias("cumulative_impressions"),
        )
    )


def arrival_lag_profile(events: DataFrame) -> DataFrame:
    """Rows and the largest lag per event day and lag bucket; every delivery counts."""
    lag = F.unix_micros("received_at") - F.unix_micros("event_time")
    hour = 3600 * _US_PER_SECOND
    bucket = (
        F.when(lag < 0, "negative")
        .when(lag < hour, "under_1h")
        .when(lag < 24 * hour, "1h_to_24h")
        .when(lag < 7 * _US_PER_DAY, "1d_to_7d")
        .otherwise("over_7d")
    )
    staged = events.select(utc_day(F.col("event_time")).alias("date_start"), lag.alias("_lag"), bucket.alias("lag_bucket"))
    agg = staged.groupBy("date_start", "lag_bucket").agg(
        F.count(F.lit(1)).alias("rows"), F.max("_lag").alias("_max")
    )
    # floor division in integers: exact for negative lags too
    floor_seconds = ((F.col("_max") - F.pmod(F.col("_max"), F.lit(_US_PER_SECOND))) / _US_PER_SECOND).cast("bigint")
    return agg.select("date_start", "lag_bucket", "rows", floor_seconds.alias("max_lag_seconds"))


def late_beyond_lookback(events: DataFrame, lag_days: int = DEFAULT_LAG_DAYS) -> DataFrame:
    """Rows received at or after the start of UTC day (event day + lag + 1), per ad and day."""
    day = utc_day(F.col("event_time"))
    cutoff_us = (F.unix_date(day).cast("bigint") + lag_days + 1) * F.lit(_US_PER_DAY)
    ev = _distinct(
        events.where(F.unix_micros("received_at") >= cutoff_us),
        "tenant_id", "campaign_id", "adset_id", "ad_id", day.alias("date_start"), "event_type", "spend",
    )
    return ev.groupBy("tenant_id", "campaign_id", "adset_id", "ad_id", "date_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_type") == "impression").alias("impressions"),
        F.count_if(F.col("event_type") == "click").alias("clicks"),
        F.sum("spend").cast("decimal(28,6)").alias("spend"),
    )


def off_target_delivery(events: DataFrame, ad_sets: DataFrame) -> DataFrame:
    """Impressions outside the ad set's targeted countries, per ad set and country.

    Impressions are first reduced to (tenant, ad set, country) totals, so the join to the ad
    sets meets one small row per combination instead of every event.
    """
    ev = _distinct(
        events.where(F.col("event_type") == "impression"), "tenant_id", "adset_id", "country", "spend"
    )
    totals = ev.groupBy("tenant_id", "adset_id", "country").agg(
        F.count(F.lit(1)).alias("impressions"), F.sum("spend").cast("decimal(28,6)").alias("spend")
    )
    targets = ad_sets.select(
        "tenant_id", F.col("id").alias("adset_id"), F.col("targeting.geo_locations.countries").alias("_countries")
    ).where(F.size("_countries") > 0)
    return (
        totals.join(targets, ["tenant_id", "adset_id"], "inner")
        .where(~F.coalesce(F.array_contains("_countries", F.col("country")), F.lit(False)))
        .select("tenant_id", "adset_id", "country", "impressions", "spend")
    )
