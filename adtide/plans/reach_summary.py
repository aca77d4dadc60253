"""Exact reach over any period, from a stored summary of who saw which ad on which day.

Reach can't be added up over days, so the summary keeps people: one row per day, ad and person with
the person's impressions and clicks. It serves every level and range. A refresh compares each day's
number of landed events with the number it was built from, and builds only days that differ anew,
so late rows change the day they happened on and nothing else is read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.functions.dates import utc_day
from adtide.functions.ratios import exact_ratio
from adtide.operators.reports import totals_by_level
from adtide.plans.insights_load import within_days
from adtide.plans.warehouse import Warehouse
from adtide.streaming.event_store import overwrite_days

SUMMARY = "reach_days"
_IDS = ("tenant_id", "account_id", "campaign_id", "adset_id", "ad_id")
_BUILT = "date_start date, landed bigint"


def refresh_reach_summary(wh: Warehouse, events: DataFrame) -> None:
    """Brings the summary up to date; a stop on the way is made up for by the next refresh."""
    dated = events.withColumn("date_start", utc_day(F.col("event_time")))
    landed = dated.groupBy("date_start").agg(F.count("*").alias("landed"))
    empty = wh.spark.createDataFrame([], _BUILT)
    built = wh.read(empty.schema, "registry", SUMMARY).groupBy("date_start").agg(F.max("landed").alias("built"))
    stale = landed.join(built, "date_start", "left").where(~F.col("landed").eqNullSafe(F.col("built"))).select("date_start", "landed")
    path = wh.path("staging", SUMMARY, wh.new_run_id())
    stale.write.parquet(f"{path}/days")
    stale = wh.spark.read.parquet(f"{path}/days")
    if stale.isEmpty():
        return
    kinds = within_days(dated, stale).where("event_type IN ('impression', 'click')").select("event_id", "date_start", *_IDS, "person_id", "event_type").distinct()
    count = lambda kind: F.count_if(F.col("event_type") == kind)
    people = kinds.groupBy("date_start", *_IDS, "person_id").agg(count("impression").alias("impressions"), count("click").alias("clicks"))
    # Objects with other events only have a row too, as they belong in the report.
    others = within_days(dated, stale).select("date_start", *_IDS).distinct().withColumns({"impressions": F.lit(0).cast("long"), "clicks": F.lit(0).cast("long")})
    overwrite_days(wh.spark, people.unionByName(others, allowMissingColumns=True), wh, SUMMARY, f"{path}/people")
    stale.write.mode("append").parquet(wh.path("registry", SUMMARY))


def reach_of_period(wh: Warehouse, since: dt.date, until: dt.date) -> DataFrame:
    """Impressions, clicks, reach and frequency of every object with events in the range.

    Each level counts people on their own.
    """
    days = wh.read(None, SUMMARY).where(F.col("date_start").between(F.lit(since), F.lit(until)))
    people = days.groupBy(*_IDS, "person_id").agg(F.sum("impressions").alias("_imps"), F.sum("clicks").alias("_clicks"))
    frequency = exact_ratio(F.col("impressions"), F.col("reach"), 6, "decimal(18,6)")
    return totals_by_level(people).select("level", *_IDS, "impressions", "clicks", "reach", "unique_clicks", frequency.alias("frequency"))
