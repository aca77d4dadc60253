"""Store of distinct delivery events, fed by micro-batches.

Events are kept partitioned by UTC event day and batch id, with the columns that their reader needs.
A batch keeps only event ids not stored by an earlier batch (copies are identical, so the first
arrival stands), and rewrites its own (day, batch) partitions, so a replayed batch writes the same
rows again.

A batch touches some days of some tenants. Reports are worked out again for these only, so what a
tenant's events cost doesn't depend on how many other tenants' batches come before or after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.plans.insights_load import within_days
from adtide.plans.warehouse import Warehouse


def of_touched(rows: DataFrame, touched: DataFrame, day: str, how: str = "left_semi") -> DataFrame:
    """Rows of the tenants' touched days, or with ``left_anti`` all others."""
    tenant = F.col("rows.tenant_id").eqNullSafe(F.col("touched.tenant_id"))
    return rows.alias("rows").join(touched.alias("touched"), tenant & (F.col(f"rows.{day}") == F.col(f"touched.{day}")), how)


def stored_schema(events_schema: T.StructType) -> T.StructType:
    return T.StructType(
        list(events_schema.fields)
        + [T.StructField("event_day", T.DateType()), T.StructField("batch_id", T.LongType())]
    )


def add_batch(wh: Warehouse, name: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Store the batch's new distinct events; returns each tenant's days that the batch touched.

    ``batch`` has the columns to keep and ``event_day``. Copies within the batch and in the store are
    found by one exchange of the batch by event id.
    """
    path = wh.path("staging", name, f"touched-{batch_id}")
    batch.select("tenant_id", "event_day").distinct().write.mode("overwrite").parquet(path)
    touched = wh.spark.read.parquet(path)
    schema = stored_schema(batch.drop("event_day").schema)
    earlier = of_touched(within_days(wh.read(schema, name), touched, "event_day"), touched, "event_day").where(F.col("batch_id") < F.lit(batch_id)).select("event_id")
    fresh = batch.repartition("event_id").distinct().join(earlier, "event_id", "left_anti")
    (
        fresh.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .select(*schema.names)
        .hint("rebalance", "event_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_day", "batch_id")
        .parquet(wh.path(name))
    )
    return touched


def stored_events(wh: Warehouse, name: str, batch: DataFrame, touched: DataFrame) -> DataFrame:
    """The touched tenants' stored events of the touched days, without copies, in the batch's columns."""
    stored = wh.read(stored_schema(batch.drop("event_day").schema), name)
    return of_touched(within_days(stored, touched, "event_day"), touched, "event_day").select(*batch.columns)


def replace_touched(wh: Warehouse, name: str, report: DataFrame, touched: DataFrame, stage: str) -> None:
    """Puts the touched tenants' new rows in the place of their old ones; other tenants keep theirs."""
    others = of_touched(within_days(wh.read(report.schema, name), touched), touched, "date_start", "left_anti")
    overwrite_days(wh.spark, report.unionByName(others), wh, name, stage)


def overwrite_days(spark: SparkSession, df: DataFrame, wh: Warehouse, name: str, stage: str) -> None:
    """Replace the ``date_start`` partitions present in ``df`` (staged first: the target may be an input)."""
    df.write.mode("overwrite").parquet(stage)
    (
        spark.read.parquet(stage)
        .hint("rebalance", "date_start")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date_start")
        .parquet(wh.path(name))
    )
