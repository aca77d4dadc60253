"""Audits of the landing zone: records, unusable pages, loads, schema drift, changes, restatements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtide.operators.insights import FACT_KEY, valid_records
from adtide.sources.pages import ENTITY_RESOURCES, PAGE_KEY, page_records, quarantined_pages, ranked_pages


def top_level_fields(record: Column) -> Column:
    """Distinct top-level field names of a raw JSON record (case-sensitive)."""
    return F.array_distinct(F.json_object_keys(record))


def landed_records(pages: DataFrame) -> DataFrame:
    """One row per record of every resource, with page, position, id text and field count."""
    recs = page_records(pages)
    return recs.select(
        *PAGE_KEY,
        F.col("position").cast("int").alias("position"),
        F.get_json_object("record", "$.id").alias("record_id"),
        F.size(top_level_fields(F.col("record"))).cast("int").alias("n_fields"),
    )


def quarantine_bad_pages(pages: DataFrame) -> DataFrame:
    return quarantined_pages(pages)


def landing_load_summary(pages: DataFrame) -> DataFrame:
    """Per tenant, resource and load: pages, pages without a valid copy, records, landing times."""
    ranked = ranked_pages(pages)
    used = (F.col("copy_rank") == 1) & F.col("valid")
    return ranked.groupBy("tenant_id", "resource", "load_id").agg(
        F.count_distinct("page_no").alias("pages"),
        F.count_if((F.col("copy_rank") == 1) & ~F.col("valid")).alias("malformed_pages"),
        F.coalesce(F.sum(F.when(used, F.size("records"))), F.lit(0)).cast("bigint").alias("records"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def landed_field_inventory(pages: DataFrame) -> DataFrame:
    """Which top-level fields each resource carries, in how many records, since which load."""
    recs = page_records(pages).select(
        "tenant_id", "resource", "load_id", F.explode(top_level_fields(F.col("record"))).alias("field_name")
    )
    return recs.groupBy("resource", "field_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("load_id").alias("first_load_id"),
        F.max("load_id").alias("last_load_id"),
        F.count_distinct("tenant_id").alias("tenants"),
    )


def _canonical(record: Column) -> Column:
    """The record with fields sorted at every depth, so only real differences of values count.

    A record that names a field twice has no sorted form and is compared as text.
    """
    return F.coalesce(F.to_json(F.try_parse_json(record)), record)


def snapshot_changes(pages: DataFrame) -> DataFrame:
    """Ids added, removed or changed between each tenant's last two entity snapshots."""
    loads = (
        pages.where(F.col("resource").isin(list(ENTITY_RESOURCES)))
        .select("tenant_id", "load_id")
        .distinct()
        .withColumn("_rank", F.dense_rank().over(Window.partitionBy("tenant_id").orderBy(F.col("load_id").desc())))
        .where(F.col("_rank") <= 2)
    )
    recs = page_records(pages.join(loads.select("tenant_id", "load_id"), ["tenant_id", "load_id"], "left_semi"),
                        ENTITY_RESOURCES)
    recs = recs.join(loads, ["tenant_id", "load_id"]).select(
        "tenant_id", "resource", "_rank", "page_no", "position",
        F.get_json_object("record", "$.id").alias("id"), _canonical(F.col("record")).alias("content"),
    ).where(F.col("id").isNotNull())
    last = Window.partitionBy("tenant_id", "resource", "_rank", "id").orderBy(
        F.col("page_no").desc(), F.col("position").desc()
    )
    snap = recs.withColumn("_rn", F.row_number().over(last)).where("_rn = 1")
    newer = snap.where("_rank = 1").select("tenant_id", "resource", "id", F.col("content").alias("_new"))
    older = snap.where("_rank = 2").select("tenant_id", "resource", "id", F.col("content").alias("_old"))
    change = (
        F.when(F.col("_old").isNull(), "added")
        .when(F.col("_new").isNull(), "removed")
        .when(F.col("_new") != F.col("_old"), "changed")
    )
    return (
        newer.join(older, ["tenant_id", "resource", "id"], "full_outer")
        .select("tenant_id", "resource", "id", change.alias("change"))
        .where(F.col("change").isNotNull())
    )


def restatement_audit(pages: DataFrame) -> DataFrame:
    """Per tenant and day: loads, keys, keys restated by later loads, first versus final spend."""
    rows = valid_records(pages, "insights")
    key = list(FACT_KEY)
    order = F.struct("page_no", "position")
    per_load = rows.groupBy(*key, "load_id").agg(F.max_by("spend", order).alias("spend"))
    per_key = per_load.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_loads"),
        F.min_by("spend", F.col("load_id")).alias("_first"),
        F.max_by("spend", F.col("load_id")).alias("_final"),
    )
    by_day = per_key.groupBy("tenant_id", "date_start").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("_loads") >= 2).alias("restated_keys"),
        F.sum("_first").cast("decimal(28,6)").alias("spend_first"),
        F.sum("_final").cast("decimal(28,6)").alias("spend_final"),
    )
    loads = per_load.groupBy("tenant_id", "date_start").agg(F.count_distinct("load_id").alias("loads"))
    return by_day.join(loads, ["tenant_id", "date_start"]).select(
        "tenant_id", "date_start", "loads", "keys", "restated_keys", "spend_first", "spend_final"
    )
