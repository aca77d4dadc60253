"""Entity snapshot load: replace each loaded tenant's campaigns, ad sets, ads, creatives, leads.

Every run writes its rows to partitions of its own, ``curated/<table>/tenant_id=/run_id=``, and
the registry then names the run as the tenant's current one for each table. So a snapshot replaces
the one before exactly, also where it is empty or its status filter leaves nothing; a tenant not
loaded in the run keeps its rows; and a stopped run has changed nothing. A tenant whose current
rows come from the same pages and filter is not loaded again.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.operators.entities import current_entities, snapshot_records_all
from adtide.plans.warehouse import Warehouse
from adtide.sources.pages import ENTITY_RESOURCES, PAGE_KEY, quarantined_pages

SNAPSHOT_REGISTRY = T.StructType(
    [
        T.StructField("tenant_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("n_pages", T.LongType()),
        T.StructField("states", T.StringType()),
        T.StructField("run_no", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def current_commits(wh: Warehouse) -> DataFrame:
    """The latest registry row of each tenant and table."""
    registry = wh.read(SNAPSHOT_REGISTRY, "registry", "snapshots")
    latest = registry.groupBy("tenant_id", "table_name").agg(F.max_by(F.struct(*SNAPSHOT_REGISTRY.names[2:]), "run_no").alias("c"))
    return latest.select("tenant_id", "table_name", "c.*")


def _stored(wh: Warehouse, table: str, schema: T.StructType) -> DataFrame:
    return wh.read(T.StructType([*schema.fields, T.StructField("run_id", T.StringType())]), "curated", table)


def current_table(wh: Warehouse, table: str, schema: T.StructType) -> DataFrame:
    """Current rows of a curated entity table: those of each tenant's current run."""
    runs = current_commits(wh).where(F.col("table_name") == table).select("tenant_id", "run_id")
    return _stored(wh, table, schema).join(runs, ["tenant_id", "run_id"], "left_semi").select(*schema.names)


def _landed_loads(pages: DataFrame) -> DataFrame:
    """Each tenant's greatest entity load with the number of its page rows; bodies aren't read."""
    loads = pages.groupBy("tenant_id", "load_id").agg(F.count("*").alias("n_pages"))
    return loads.groupBy("tenant_id").agg(F.max(F.struct("load_id", "n_pages")).alias("l")).select("tenant_id", "l.*")


def entity_snapshot_load(
    spark: SparkSession,
    tenants: DataFrame,
    pages: DataFrame,
    wh: Warehouse,
    states: dict[str, Sequence[str] | None] | None = None,
) -> DataFrame:
    """Replace loaded tenants' entity tables; one row per loaded tenant and table with its rows.

    The tenants loaded are those in ``tenants`` with landed entity pages; each is replaced by
    its greatest entity load.
    """
    run_id = wh.new_run_id()
    chosen = json.dumps({name: sorted(kept) for name, kept in sorted((states or {}).items()) if kept})
    in_scope = pages.where(F.col("resource").isin(list(ENTITY_RESOURCES))).join(
        tenants.select("tenant_id"), "tenant_id", "left_semi"
    )
    landed = _landed_loads(in_scope)
    commits = current_commits(wh)
    done = commits.where(F.col("states") == chosen).select("tenant_id", "load_id", "n_pages")
    landed.join(done, ["tenant_id", "load_id", "n_pages"], "left_anti").write.parquet(wh.path("staging", run_id, "entity_loads"))
    loads = spark.read.parquet(wh.path("staging", run_id, "entity_loads"))
    if not loads.isEmpty():
        _replace(wh, in_scope, loads, states, chosen, run_id)
    return current_commits(wh).join(landed.select("tenant_id"), "tenant_id", "left_semi").select("tenant_id", "table_name", "row_count")


def _replace(wh: Warehouse, pages: DataFrame, loads: DataFrame, states, chosen: str, run_id: str) -> None:
    keys = loads.select("tenant_id", "load_id")
    # unusable pages of the loaded snapshots are kept apart from curated data, with the reason
    unusable = quarantined_pages(pages.join(keys, ["tenant_id", "load_id"], "left_semi")).withColumn("run_id", F.lit(run_id))
    known = wh.read(unusable.schema, "quarantine", "pages").select(*PAGE_KEY, "landed_at")
    unusable.join(known, [*PAGE_KEY, "landed_at"], "left_anti").write.mode("append").parquet(wh.path("quarantine", "pages"))

    snapshot_records_all(pages, keys).write.parquet(wh.path("staging", run_id, "records"))
    records = wh.spark.read.parquet(wh.path("staging", run_id, "records"))
    run_no = (wh.read(SNAPSHOT_REGISTRY, "registry", "snapshots").agg(F.max("run_no")).first()[0] or 0) + 1
    counts = []
    for table, rows in current_entities(pages, states, records).items():
        (
            rows.withColumn("run_id", F.lit(run_id))
            .hint("rebalance", "tenant_id")
            .write.mode("append")
            .partitionBy("tenant_id", "run_id")
            .parquet(wh.path("curated", table))
        )
        written = _stored(wh, table, rows.schema).where(F.col("run_id") == run_id).groupBy("tenant_id").agg(F.count("*").alias("row_count"))
        counts.append(loads.join(written, "tenant_id", "left").withColumn("table_name", F.lit(table)))
    commits = counts[0]
    for more in counts[1:]:
        commits = commits.unionByName(more)
    commits = commits.withColumns(
        {
            "row_count": F.coalesce("row_count", F.lit(0)).cast("bigint"),
            "states": F.lit(chosen),
            "run_no": F.lit(run_no).cast("bigint"),
            "run_id": F.lit(run_id),
        }
    )
    commits.select(*SNAPSHOT_REGISTRY.names).coalesce(1).write.mode("append").parquet(wh.path("registry", "snapshots"))


def entity_schemas(pages: DataFrame) -> dict[str, T.StructType]:
    """Curated schemas of the five entity tables (from the typing plan, no data read)."""
    return {name: df.schema for name, df in current_entities(pages.limit(0)).items()}
