"""History of campaigns, ad sets and ads over all landed snapshots.

Each snapshot replaces the one before, so current tables can't tell what an object was called or
budgeted last month. The landed pages can: an object's version lasts for as many of the tenant's
entity loads in a row as it is present with the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.functions.casts import to_bigint
from adtide.sources.pages import ENTITY_RESOURCES, page_records

TRACKED_RESOURCES = ("campaigns", "ad_sets", "ads")
_TEXTS = ("name", "status", "effective_status")
_BUDGETS = ("daily_budget", "lifetime_budget")
_RECORD = T.StructType([T.StructField(n, T.StringType()) for n in ("id", *_TEXTS, *_BUDGETS)])


def entity_loads(pages: DataFrame) -> DataFrame:
    """Each tenant's entity loads, numbered, with the time the load and the next one landed."""
    is_entity = F.col("resource").isin(list(ENTITY_RESOURCES))
    loads = pages.groupBy("tenant_id", "load_id").agg(F.min("landed_at").alias("valid_from"), F.bool_or(is_entity).alias("_entity"))
    in_order = Window.partitionBy("tenant_id").orderBy("load_id")
    return loads.where("_entity").select(
        "tenant_id", "load_id", "valid_from",
        F.row_number().over(in_order).alias("load_no"),
        F.lead("valid_from").over(in_order).alias("valid_to"),
    )


def entity_history(pages: DataFrame) -> DataFrame:
    """One row per object and version; ``valid_to`` is NULL for what is in the current snapshot."""
    r = F.col("record")
    budget = lambda name: F.when(F.col("resource") != "ads", to_bigint(r[name])).alias(name)
    values = F.struct(*[r[n].alias(n) for n in _TEXTS], *[budget(n) for n in _BUDGETS])
    present = (
        page_records(pages, TRACKED_RESOURCES, _RECORD)
        .select("tenant_id", "resource", to_bigint(r["id"]).alias("id"), "load_id", F.struct("page_no", "position").alias("at"), values.alias("values"))
        .where(F.col("id").isNotNull())
        .groupBy("tenant_id", "resource", "id", "load_id")
        .agg(F.max_by("values", "at").alias("values"))
        .join(entity_loads(pages), ["tenant_id", "load_id"])
    )
    in_order = Window.partitionBy("tenant_id", "resource", "id").orderBy("load_no")
    before = F.lag(F.struct("load_no", "values")).over(in_order)
    goes_on = (before["load_no"] == F.col("load_no") - 1) & before["values"].eqNullSafe(F.col("values"))
    started = present.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    versions = started.withColumn("version", F.sum("starts").over(in_order)).groupBy("tenant_id", "resource", "id", "version").agg(
        F.min("load_id").alias("first_load_id"),
        F.max("load_id").alias("last_load_id"),
        F.min_by("valid_from", "load_no").alias("valid_from"),
        F.max_by("valid_to", "load_no").alias("valid_to"),
        F.first("values").alias("values"),
    )
    return versions.select("tenant_id", "resource", "id", "first_load_id", "last_load_id", "valid_from", "valid_to", "values.*")
