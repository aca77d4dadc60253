"""The daily run, KPI view registration and the sync audit.

``run_load`` resolves each tenant's account, replaces entity snapshots and merges insights
for the resolved tenants, then registers the KPI views. An unresolved tenant is reported and
skipped; it never stops the others. Counts are read back from the stored tables, so a second
run with the same inputs returns the same rows and changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.operators.accounts import resolve_accounts
from adtide.operators.kpis import KPI_VIEWS
from adtide.operators.insights import valid_records
from adtide.plans.entity_load import SNAPSHOT_REGISTRY, current_table, entity_schemas, entity_snapshot_load
from adtide.plans.insights_load import (
    APPLIED_SCHEMA,
    as_stored,
    curated_view,
    insights_incremental_load,
    read_fact,
)
from adtide.plans.warehouse import Warehouse
from adtide.sources.pages import ENTITY_RESOURCES

CURATED_TABLES = (*ENTITY_RESOURCES, "insights")
VIEW_RESULT = T.StructType(
    [
        T.StructField("view_name", T.StringType()),
        T.StructField("registered", T.BooleanType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def register_kpi_views(spark: SparkSession, fact: DataFrame, enabled: bool = True) -> DataFrame:
    """Create or replace the three KPI views over ``fact``; a failing view is reported, not raised."""
    rows = []
    for name, build in KPI_VIEWS.items():
        if not enabled and not spark.catalog.tableExists(name):
            rows.append((name, False, None))
            continue
        try:
            if enabled:
                build(fact).createOrReplaceTempView(name)
            rows.append((name, True, int(spark.table(name).count())))
        except Exception:
            rows.append((name, False, None))
    return spark.createDataFrame(rows, VIEW_RESULT)


def fact_schema(pages: DataFrame) -> T.StructType:
    """Schema of the stored insights fact (from the typing plan; no data is read)."""
    return as_stored(valid_records(pages.limit(0)), "insights").schema


def stored_table(wh: Warehouse, name: str, pages: DataFrame) -> DataFrame:
    """A curated table as the daily run last stored it; ``pages`` only gives the schema."""
    if name == "insights":
        return curated_view(read_fact(wh, "insights", fact_schema(pages)))
    return current_table(wh, name, entity_schemas(pages)[name])


def table_counts(wh: Warehouse, pages: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows each tenant currently holds per curated table (tenant_id, table_name, row_count)."""
    schemas = entity_schemas(pages)
    parts = [
        current_table(wh, t, schemas[t]).groupBy("tenant_id").agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("table_name", F.lit(t))
        for t in ENTITY_RESOURCES
    ]
    parts.append(
        read_fact(wh, "insights", schema).groupBy("tenant_id").agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("table_name", F.lit("insights"))
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_load(
    spark: SparkSession,
    tenants: DataFrame,
    accounts: DataFrame,
    pages: DataFrame,
    wh: Warehouse,
    as_of: dt.date,
    load_ads: bool = True,
    load_insights: bool = True,
    views: bool = True,
    states: dict[str, Sequence[str] | None] | None = None,
) -> DataFrame:
    """The whole daily run; one row per tenant and curated table with rows held and status."""
    resolved = resolve_accounts(tenants, accounts)
    matched = tenants.join(resolved.where("matched").select("tenant_id"), "tenant_id", "left_semi")
    if load_ads:
        entity_snapshot_load(spark, matched, pages, wh, states)
    if load_insights:
        insights_incremental_load(spark, matched, pages, wh, as_of)
    schema = fact_schema(pages)
    if views:
        register_kpi_views(spark, curated_view(read_fact(wh, "insights", schema)), True)
    held = table_counts(wh, pages, schema)
    status = (
        F.when(~F.coalesce(F.col("matched"), F.lit(False)), "unresolved")
        .when(F.col("table_name").isin(list(ENTITY_RESOURCES)) & F.lit(not load_ads), "skipped")
        .when((F.col("table_name") == "insights") & F.lit(not load_insights), "skipped")
        .otherwise("loaded")
    )
    return (
        tenants.select("tenant_id", F.explode(F.array(*[F.lit(t) for t in CURATED_TABLES])).alias("table_name"))
        .join(resolved.select("tenant_id", "matched"), "tenant_id", "left")
        .join(held, ["tenant_id", "table_name"], "left")
        .select(
            "tenant_id", "table_name",
            F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
            status.alias("status"),
        )
    )


def sync_audit(spark: SparkSession, wh: Warehouse, tenants: DataFrame, pages: DataFrame, as_of: dt.date) -> DataFrame:
    """Per tenant: each curated table and KPI view, whether present, rows and fact coverage."""
    schema = fact_schema(pages)
    held = table_counts(wh, pages, schema)
    snapshots = wh.read(SNAPSHOT_REGISTRY, "registry", "snapshots").select("tenant_id", "table_name").distinct()
    applied = wh.read(APPLIED_SCHEMA, "registry", "applied_loads").where(F.col("resource") == "insights").select(
        "tenant_id", F.lit("insights").alias("table_name")
    ).distinct()
    present = snapshots.unionByName(applied).withColumn("_present", F.lit(True))
    coverage = read_fact(wh, "insights", schema).groupBy("tenant_id").agg(
        F.min("date_start").alias("first_day"),
        F.max("date_start").alias("last_day"),
        F.count_distinct("date_start").alias("distinct_days"),
    ).withColumn("table_name", F.lit("insights"))
    objects = [(t, "table") for t in CURATED_TABLES] + [(v, "view") for v in KPI_VIEWS]
    object_list = F.array(
        *[F.struct(F.lit(n).alias("object_name"), F.lit(k).alias("object_type")) for n, k in objects]
    )
    views_present = spark.createDataFrame(
        [(v, bool(spark.catalog.tableExists(v))) for v in KPI_VIEWS], "object_name string, _view boolean"
    )
    is_table = F.col("object_type") == "table"
    is_fact = F.col("object_name") == "insights"
    rows = (
        tenants.select("tenant_id", F.explode(object_list).alias("o"))
        .select("tenant_id", "o.object_name", "o.object_type")
        .join(views_present, "object_name", "left")
        .join(present.withColumnRenamed("table_name", "object_name"), ["tenant_id", "object_name"], "left")
        .join(held.withColumnRenamed("table_name", "object_name"), ["tenant_id", "object_name"], "left")
        .join(coverage.withColumnRenamed("table_name", "object_name"), ["tenant_id", "object_name"], "left")
    )
    return rows.select(
        "tenant_id", "object_name", "object_type",
        F.when(is_table, F.coalesce(F.col("_present"), F.lit(False))).otherwise(F.coalesce(F.col("_view"), F.lit(False)))
        .alias("present"),
        F.when(is_table, F.coalesce(F.col("row_count"), F.lit(0))).cast("bigint").alias("row_count"),
        F.when(is_fact, F.col("first_day")).alias("first_day"),
        F.when(is_fact, F.col("last_day")).alias("last_day"),
        F.when(is_fact, F.col("distinct_days")).cast("bigint").alias("distinct_days"),
        F.when(is_fact, F.datediff(F.lit(as_of), F.col("last_day"))).cast("int").alias("lag_days"),
    )
