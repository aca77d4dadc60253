"""Conversion attribution under the six API windows.

A conversion counts in window ``Nd_click`` (``Nd_view``) when the latest earlier click
(impression) of the same person on the same ad happened at most N*24 hours before it, strictly
earlier in time. Credit goes to the conversion's ad and UTC day. Windows nest (1d <= 7d <= 28d),
so they are never added up.

The "latest earlier touch" is an as-of lookup. Rather than one window over each (ad, person) —
a bot-like viewer on a hot ad would put a huge group in one task — it is split by UTC hour:

1. touches of earlier hours: per (ad, person, hour) the hour's latest touch of each kind, then a
   running max over that person's hours (a group of one small row per active hour);
2. touches earlier in the same hour: a window over (ad, person, hour) ordered by time with a
   frame ending just before the conversion's microsecond.

The two halves meet in an equi-join on (tenant, ad, person, hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtide.functions.dates import utc_day

# Attribution windows: name -> (touch event type, days).
WINDOWS = {
    "1d_click": ("click", 1),
    "7d_click": ("click", 7),
    "28d_click": ("click", 28),
    "1d_view": ("impression", 1),
    "7d_view": ("impression", 7),
    "28d_view": ("impression", 28),
}
MAX_WINDOW_DAYS = 28
_US_PER_DAY = 86_400_000_000
_US_PER_HOUR = 3_600_000_000
ATTRIBUTION_KEY = ["tenant_id", "campaign_id", "adset_id", "ad_id", "date_start", "action_type"]


def attribution_events(events: DataFrame) -> DataFrame:
    """What attribution needs of each event; copies are equal rows."""
    return events.select(
        "tenant_id", "campaign_id", "adset_id", "ad_id", "person_id", "event_id", "event_time",
        "event_type", "action_type",
    )


def _prepared(events: DataFrame) -> DataFrame:
    return (
        events.withColumn("_us", F.unix_micros("event_time"))
        .withColumn("date_start", utc_day(F.col("event_time")))
        .withColumn("_hour", F.floor(F.col("_us") / F.lit(_US_PER_HOUR)).cast("bigint"))
    )


def conversion_credits(events: DataFrame) -> DataFrame:
    """One row per conversion with the latest earlier click and view (microseconds).

    ``events`` are ``attribution_events`` without copies.
    """
    ev = _prepared(events)
    person_key = ["tenant_id", "ad_id", "person_id"]
    known = ev.where(F.col("person_id").isNotNull())
    is_click = F.col("event_type") == "click"
    is_view = F.col("event_type") == "impression"
    is_conv = F.col("event_type") == "conversion"

    hours = known.where(is_click | is_view | is_conv).groupBy(*person_key, "_hour").agg(
        F.max(F.when(is_click, F.col("_us"))).alias("_hour_click"),
        F.max(F.when(is_view, F.col("_us"))).alias("_hour_view"),
    )
    before = Window.partitionBy(*person_key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    prior = hours.select(
        *person_key, "_hour",
        F.max("_hour_click").over(before).alias("_prior_click"),
        F.max("_hour_view").over(before).alias("_prior_view"),
    )

    earlier_same_hour = (
        Window.partitionBy(*person_key, "_hour").orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    )
    same_hour = (
        known.where(is_click | is_view | is_conv)
        .select(
            "*",
            F.max(F.when(is_click, F.col("_us"))).over(earlier_same_hour).alias("_same_click"),
            F.max(F.when(is_view, F.col("_us"))).over(earlier_same_hour).alias("_same_view"),
        )
        .where(is_conv)
    )
    credited = same_hour.join(prior, [*person_key, "_hour"], "left").select(
        "tenant_id", "campaign_id", "adset_id", "ad_id", "person_id", "event_id", "date_start", "action_type",
        "_us",
        F.greatest("_same_click", "_prior_click").alias("last_click_us"),
        F.greatest("_same_view", "_prior_view").alias("last_view_us"),
    )
    anonymous = ev.where(is_conv & F.col("person_id").isNull()).select(
        "tenant_id", "campaign_id", "adset_id", "ad_id", "person_id", "event_id", "date_start", "action_type",
        "_us", F.lit(None).cast("bigint").alias("last_click_us"), F.lit(None).cast("bigint").alias("last_view_us"),
    )
    return credited.unionByName(anonymous)


def attribution_report(credits: DataFrame) -> DataFrame:
    """Conversions per ad, day and action type, and the count credited under each window."""
    counts = []
    for name, (kind, days) in WINDOWS.items():
        last = F.col("last_click_us" if kind == "click" else "last_view_us")
        counts.append(F.count_if(last.isNotNull() & (F.col("_us") - last <= days * _US_PER_DAY)).alias(name))
    return credits.groupBy(*ATTRIBUTION_KEY).agg(F.count(F.lit(1)).alias("conversions"), *counts)


def report_attribution(events: DataFrame) -> DataFrame:
    return attribution_report(conversion_credits(attribution_events(events).dropDuplicates()))
