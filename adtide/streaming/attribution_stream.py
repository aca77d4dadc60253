"""Windowed conversion attribution kept current from the event stream.

A batch can change credit for its own conversions and, through newly arrived touches, for
conversions up to 28 days after those touches. Each batch stores its new distinct events, works
out each tenant's conversion days it affects, and recomputes attribution for those days from the
stored events (including the 28 days of touches before them), replacing their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.functions.dates import utc_day
from adtide.operators.attribution import MAX_WINDOW_DAYS, attribution_events, attribution_report, conversion_credits, report_attribution
from adtide.plans.warehouse import Warehouse
from adtide.streaming.event_store import add_batch, of_touched, replace_touched, stored_events
from adtide.streaming.source import FILES_PER_BATCH, run_stream

EVENTS = "attribution_events"
REPORT = "attribution_report"


def affected_days(batch: DataFrame) -> DataFrame:
    """Each tenant's conversion days whose credit the batch may change: its conversions' days, and
    the 28 days following each of its touches."""
    kinds = batch.select("tenant_id", "event_day", (F.col("event_type") == "conversion").alias("converted")).distinct()
    following = F.sequence("event_day", F.date_add("event_day", MAX_WINDOW_DAYS))
    spread = F.when(F.col("converted"), F.array("event_day")).otherwise(following)
    return kinds.select("tenant_id", F.explode(spread).alias("date_start")).distinct()


def apply_events(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    events = attribution_events(batch).withColumn("event_day", utc_day(F.col("event_time")))
    add_batch(wh, EVENTS, events, batch_id)
    days_path = wh.path("staging", EVENTS, f"days-{batch_id}")
    affected_days(events).write.mode("overwrite").parquet(days_path)
    days = wh.spark.read.parquet(days_path)
    # stored events of the affected days and of the 28 days before each of them
    before = F.sequence(F.date_sub("date_start", MAX_WINDOW_DAYS + 1), F.col("date_start"))
    needed = days.select("tenant_id", F.explode(before).alias("event_day")).distinct()
    credits = conversion_credits(stored_events(wh, EVENTS, events, needed))
    report = of_touched(attribution_report(credits), days, "date_start")
    replace_touched(wh, REPORT, report, days, wh.path("staging", REPORT, f"batch-{batch_id}"))


def run_attribution_stream(
    spark: SparkSession,
    source: str,
    events_schema: T.StructType,
    wh: Warehouse,
    checkpoint: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    apply = lambda events, batch_id: apply_events(wh, events, batch_id)
    run_stream(spark, source, events_schema, apply, checkpoint or wh.path("checkpoints", REPORT), files_per_batch)
    empty = report_attribution(spark.createDataFrame([], events_schema)).schema
    return wh.read(empty, REPORT).select(*empty.names)
