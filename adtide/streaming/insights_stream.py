"""The insights load driven as a stream over landed pages.

Every micro-batch stores the valid records of its pages with the page's landing time, then works
out the fact again for the days it touched, from the newest copy of each page and by the fact's own
rules. So the order of arrival doesn't matter, a page that lands again with other values or fewer
records replaces its earlier copy whole, and a replayed batch writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.operators.insights import fact_columns, latest_per_key, merge_key, valid_records
from adtide.plans.insights_load import within_days
from adtide.plans.warehouse import Warehouse
from adtide.sources.pages import used_pages
from adtide.streaming.event_store import overwrite_days
from adtide.streaming.source import FILES_PER_BATCH, run_stream

RECORDS, PAGES, FACT = "stream_records", "stream_pages", "stream_fact"
_PAGE = ["tenant_id", "load_id", "page_no"]


def _records(pages: DataFrame, resource: str, batch_id: int) -> DataFrame:
    columns = [*fact_columns(resource), "page_no", "position", "landed_at"]
    return valid_records(pages, resource).select(*columns, F.lit(batch_id).cast("bigint").alias("batch_id"))


def _store(rows: DataFrame, path: str, *partitions: str) -> None:
    """Writes a batch's rows; a replay of the batch replaces them."""
    rows.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def merge_pages(spark: SparkSession, wh: Warehouse, pages: DataFrame, batch_id: int, resource: str = "insights") -> None:
    own = F.col("batch_id") == batch_id
    rows = _records(pages, resource, batch_id)
    _store(rows, wh.path(RECORDS, resource), "date_start", "batch_id")
    stored = wh.read(rows.schema, RECORDS, resource)

    # the days of each page tell which ones a newer copy touches, also where it has fewer records
    days = stored.where(own).groupBy(*_PAGE).agg(F.collect_set("date_start").alias("days"))
    seen = used_pages(pages, [resource]).select(*_PAGE, "landed_at").join(days, _PAGE, "left")
    seen = seen.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    _store(seen, wh.path(PAGES, resource), "batch_id")
    known = wh.read(seen.schema, PAGES, resource)
    touched = known.join(known.where(own).select(*_PAGE), _PAGE, "left_semi").select(F.explode("days").alias("date_start")).distinct()

    newest = known.groupBy(*_PAGE).agg(F.max(F.struct("landed_at", "batch_id")).alias("copy")).select(*_PAGE, "copy.*")
    current = within_days(stored, touched).join(newest, [*_PAGE, "landed_at", "batch_id"], "left_semi")
    merged = latest_per_key(current, merge_key(resource))
    # an empty row a day, so that a day left without records is replaced too
    merged = merged.unionByName(touched, allowMissingColumns=True)
    overwrite_days(spark, merged, wh, f"{FACT}/{resource}", wh.path("staging", FACT, f"{resource}-{batch_id}"))


def run_insights_stream(
    spark: SparkSession,
    source: str,
    pages_schema: T.StructType,
    wh: Warehouse,
    checkpoint: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    resource: str = "insights",
) -> DataFrame:
    """Consume the landed page files of ``source`` and return the merged fact."""
    apply = lambda pages, batch_id: merge_pages(spark, wh, pages, batch_id, resource)
    run_stream(spark, source, pages_schema, apply, checkpoint or wh.path("checkpoints", FACT, resource), files_per_batch)
    schema = _records(spark.createDataFrame([], pages_schema), resource, 0).schema
    return wh.read(schema, FACT, resource).where("load_id is not null").select(*fact_columns(resource))
