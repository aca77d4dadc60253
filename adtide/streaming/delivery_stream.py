"""Daily delivery report kept current from the event stream, and its batch twin.

Every micro-batch stores its new distinct events, then recomputes the report for each tenant's UTC
days that the batch touched from all stored events of those days, replacing their rows. Late
rows therefore update their own day, redeliveries count once, and no row is dropped for
lateness (no watermark is needed because the state is the table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.operators.reports import ad_report, daily_ad_events, daily_ad_report
from adtide.plans.warehouse import Warehouse
from adtide.streaming.event_store import add_batch, replace_touched, stored_events
from adtide.streaming.source import FILES_PER_BATCH, run_stream

EVENTS = "stream_events"
REPORT = "delivery_report"
REFRESHES = T.StructType([T.StructField("until", T.TimestampType()), T.StructField("batch_id", T.LongType())])


def apply_events(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    events = daily_ad_events(batch).withColumnRenamed("date_start", "event_day")
    touched = add_batch(wh, EVENTS, events, batch_id)
    report = daily_ad_report(stored_events(wh, EVENTS, events, touched).withColumnRenamed("event_day", "date_start"))
    replace_touched(wh, REPORT, report, touched.withColumnRenamed("event_day", "date_start"), wh.path("staging", REPORT, f"batch-{batch_id}"))


def run_delivery_stream(
    spark: SparkSession,
    source: str,
    events_schema: T.StructType,
    wh: Warehouse,
    checkpoint: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Consume the event files of ``source`` in arrival order and return the stored report."""
    apply = lambda events, batch_id: apply_events(wh, events, batch_id)
    run_stream(spark, source, events_schema, apply, checkpoint or wh.path("checkpoints", REPORT), files_per_batch)
    return read_report(wh, events_schema)


def read_report(wh: Warehouse, events_schema: T.StructType) -> DataFrame:
    empty = ad_report(wh.spark.createDataFrame([], events_schema)).schema
    cols = empty.names
    return wh.read(empty, REPORT).select(*cols)


def refresh_report(spark: SparkSession, events: DataFrame, wh: Warehouse, until) -> DataFrame:
    """Adds the rows received since the last refresh through ``until``; only their days are rewritten.

    The first refresh takes all earlier rows. One through a time already covered changes nothing.
    """
    done = wh.read(REFRESHES, "registry", "refreshes").agg(F.max(F.struct("until", "batch_id"))).first()[0]
    if done is None or done["until"] < until:
        batch_id = 0 if done is None else done["batch_id"] + 1
        new = F.col("received_at") <= F.lit(until)
        if done is not None:
            new &= F.col("received_at") > F.lit(done["until"])
        apply_events(wh, events.where(new), batch_id)
        spark.createDataFrame([(until, batch_id)], REFRESHES).coalesce(1).write.mode("append").parquet(wh.path("registry", "refreshes"))
    return read_report(wh, events.schema)
