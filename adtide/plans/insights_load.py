"""Incremental insights load: merge landed pages not merged before into the stored fact.

A register names every landed copy of a page that was merged, by its source, page, landing time and
content digest. A run finds what is new by comparing it with the narrow columns of the landed pages,
so a page that lands after its load was merged still counts, and load ids of different sources may
clash. Records of all used pages stay stored. When a newer copy replaces an older one, the days of
both are merged again from these records.

A row dated before the lookback start in force when its load is applied (cursor minus lag, bounded
by retention) is ignored; the rest upsert by key, the newest load winning and, within a load, the
last record in page order. A load keeps its lookback start, so its late pages are treated alike.

Writes are crash-safe and idempotent:

1. merged rows of the touched (tenant, day) partitions and all else that the run will record are
   staged in a run folder, then the run is registered as pending;
2. the staged partitions replace the fact's (dynamic partition overwrite, nothing else moves);
3. rejected rows, unusable pages, merged pages and loads are recorded, and the run as finished.

The next run first finishes any pending run from its staged rows, so cursors are never taken from
a half-written fact. A run stopped before step 1 ends has changed nothing. A second run finds no
new pages and changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.functions.dates import DEFAULT_INITIAL_LOAD_DAYS, DEFAULT_LAG_DAYS, RETENTION_MONTHS, utc_day
from adtide.operators.insights import fact_columns, latest_per_key, merge_key, typed_copies
from adtide.plans.warehouse import Warehouse
from adtide.sources.pages import PAGE_KEY

APPLIED_SCHEMA = T.StructType(
    [
        T.StructField("tenant_id", T.StringType()),
        T.StructField("resource", T.StringType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("recovered", T.BooleanType()),
        T.StructField("threshold", T.DateType()),
        T.StructField("run_id", T.StringType()),
    ]
)
#: A page of one source: ``recovered`` tells recovered pages from landed ones.
PAGE = ("recovered", "tenant_id", "load_id", "page_no")
#: One body of a page, and one landing of it.
VERSION = (*PAGE, "body_sha256")
REGISTER_SCHEMA = T.StructType(
    [
        T.StructField("resource", T.StringType()),
        T.StructField("recovered", T.BooleanType()),
        T.StructField("tenant_id", T.StringType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body_sha256", T.StringType()),
        T.StructField("body_length", T.IntegerType()),
        T.StructField("copies", T.LongType()),
        T.StructField("records", T.LongType()),
        T.StructField("rejected", T.LongType()),
        T.StructField("run_id", T.StringType()),
    ]
)
MERGES_SCHEMA = T.StructType(
    [
        T.StructField("resource", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)
# Columns kept with each stored fact row so a later merge can order versions of a key.
ORDER_COLUMNS = ["page_no", "position", "recovered"]


def as_stored(rows: DataFrame, resource: str, recovered: bool = False) -> DataFrame:
    """Typed records with the columns of the stored fact.

    ``recovered`` marks rows that fill gaps: they give way to any other row of their key.
    """
    return rows.withColumn("recovered", F.lit(recovered)).select(*fact_columns(resource), *ORDER_COLUMNS)


def latest_stored(rows: DataFrame, resource: str) -> DataFrame:
    """The row that stands for each key of the stored fact."""
    return latest_per_key(rows, merge_key(resource), F.coalesce("recovered", F.lit(False)))


def within_days(stored: DataFrame, touched: DataFrame, day: str = "date_start") -> DataFrame:
    """Stored rows of the touched days. The days, a list no longer than the calendar, go into the
    filter as values, so that only their partitions are read."""
    days = [row[0] for row in touched.select(day).distinct().collect()]
    return stored.where(F.col(day).isin(days))


def read_fact(wh: Warehouse, resource: str = "insights", schema: T.StructType | None = None) -> DataFrame:
    """The stored fact with its ordering columns (empty with ``schema`` when never written)."""
    return wh.read(schema, "fact", resource).where(F.col("load_id").isNotNull())


def register(wh: Warehouse, resource: str) -> DataFrame:
    """Every landing of a page body that was merged. One seen again with more copies counts once."""
    rows = wh.read(REGISTER_SCHEMA, "registry", "pages").where(F.col("resource") == resource)
    last = [F.max(name).alias(name) for name in ("body_length", "copies", "records", "rejected")]
    return rows.groupBy(*VERSION, "landed_at").agg(*last)


def used_versions(registered: DataFrame) -> DataFrame:
    """The body that stands for each page: of the usable ones, that which landed last."""
    order = Window.partitionBy(*PAGE).orderBy(F.desc("landed_at"), "body_sha256")
    usable = registered.where(F.col("records").isNotNull())
    return usable.withColumn("_rn", F.row_number().over(order)).where("_rn = 1").select(*VERSION, "landed_at")


def curated_view(stored: DataFrame, resource: str = "insights") -> DataFrame:
    return stored.select(*fact_columns(resource))


def _thresholds(per_load: DataFrame, lag: int) -> DataFrame:
    """Lookback start in force for each new load, replaying the tenant's loads in order.

    A load is applied as of its run day (the day it landed): the cursor is the newest day kept
    so far, or the run day minus the tenant's initial history on a first load; the start is the
    cursor minus the lag, never before the run day minus the retention limit. A load whose
    newest day is at or after its start advances the cursor.

    ``per_load`` holds one small row per (tenant, new load). The replay is a left fold over the
    tenant's new loads sorted by id, run JVM-side with ``aggregate``; its input is one entry per
    load (never record data), bounded by the loads landed since the previous run.
    """
    entry = T.StructType([T.StructField("load_id", T.LongType()), T.StructField("threshold", T.DateType())])
    loads = per_load.groupBy("tenant_id").agg(
        F.array_sort(F.collect_list(F.struct("load_id", "run_day", "newest"))).alias("loads"),
        F.first("stored_cursor", ignorenulls=True).alias("stored_cursor"),
        F.first("initial_days").alias("initial_days"),
    )
    zero = F.struct(
        F.col("stored_cursor").alias("cursor"), F.array().cast(T.ArrayType(entry)).alias("out")
    )

    def step(acc, x):
        current = F.coalesce(acc["cursor"], F.date_sub(x["run_day"], F.col("initial_days")))
        start = F.greatest(F.date_sub(current, lag), F.add_months(x["run_day"], -RETENTION_MONTHS))
        advanced = F.when(x["newest"] >= start, F.greatest(acc["cursor"], x["newest"])).otherwise(acc["cursor"])
        return F.struct(
            advanced.alias("cursor"),
            F.array_append(acc["out"], F.struct(x["load_id"].alias("load_id"), start.alias("threshold"))).alias("out"),
        )

    folded = loads.select("tenant_id", F.explode(F.aggregate("loads", zero, step)["out"]).alias("t"))
    return folded.select("tenant_id", "t.load_id", "t.threshold")


def _record_state(wh: Warehouse, resource: str, run_id: str, state: str) -> None:
    row = wh.spark.createDataFrame([(resource, run_id, state)], MERGES_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(wh.path("registry", "merges"))


def _append_once(wh: Warehouse, rows: DataFrame, run_id: str, *parts: str) -> None:
    """Appends a run's rows unless a stopped attempt of the same run already did."""
    if wh.read(rows.schema, *parts).where(F.col("run_id") == run_id).isEmpty():
        rows.write.mode("append").parquet(wh.path(*parts))


def replace_partitions(wh: Warehouse, resource: str, merged: DataFrame) -> None:
    """The merged rows replace the fact's partitions of their tenants and days."""
    (
        merged.hint("rebalance", "tenant_id", "date_start")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("tenant_id", "date_start")
        .parquet(wh.path("fact", resource))
    )


def finish_merge(wh: Warehouse, resource: str, run_id: str) -> None:
    """Steps 2 and 3 of a staged run; doing them again changes nothing."""
    staged = lambda name: wh.spark.read.parquet(wh.path("staging", run_id, resource, name))
    replace_partitions(wh, resource, staged("merged"))
    _append_once(wh, staged("quarantined"), run_id, "quarantine", "pages")
    _append_once(wh, staged("rejected"), run_id, "rejects", resource)
    _append_once(wh, staged("pages"), run_id, "registry", "pages")
    _append_once(wh, staged("applied"), run_id, "registry", "applied_loads")
    _record_state(wh, resource, run_id, "finished")


def _new_pages(wh: Warehouse, pages: DataFrame, resource: str, recovered: bool) -> DataFrame:
    """Landings with more copies than the register has, found without reading page contents."""
    landing = ["tenant_id", "load_id", "page_no", "landed_at"]
    pages = pages.where(F.col("resource") == resource)
    seen = register(wh, resource).where(F.col("recovered") == recovered)
    if seen.isEmpty():
        return pages
    seen = seen.groupBy(*landing).agg(F.sum("copies").alias("seen"))
    landed = pages.groupBy(*landing).agg(F.count("*").alias("landed"))
    more = landed.join(seen, landing, "left").where(F.coalesce("seen", F.lit(0)) < F.col("landed"))
    return pages.join(more.select(*landing), landing, "left_semi")


def _unused(found: DataFrame, used: DataFrame) -> DataFrame:
    """One row per landed copy that isn't used, with the reason."""
    marked = found.join(used.withColumn("_used", F.lit(1)), [*VERSION, "landed_at"], "left")
    surplus = F.col("copies") - F.coalesce("_used", F.lit(0))
    reason = F.when(F.col("records").isNull(), "malformed").otherwise("duplicate")
    one_each = marked.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), surplus.cast("int"))))
    return one_each.select(*PAGE_KEY, "landed_at", reason.alias("reason"), "body_length", "run_id")


def _stored_records(wh: Warehouse, resource: str, schema: T.StructType) -> DataFrame:
    """Records of every page body that finished runs used."""
    merges = wh.read(MERGES_SCHEMA, "registry", "merges").where((F.col("resource") == resource) & (F.col("state") == "finished"))
    runs = [row["run_id"] for row in merges.select("run_id").distinct().collect()]
    return wh.read(T.StructType([*schema.fields, T.StructField("run_id", T.StringType())]), "records", resource).where(F.col("run_id").isin(runs)).drop("run_id")


def merge_pages(
    wh: Warehouse, pages: DataFrame, resource: str, recovered: bool = False, thresholds: Callable[[DataFrame, DataFrame], DataFrame] | None = None
) -> tuple[DataFrame, DataFrame] | None:
    """Merges the pages that aren't in the register yet; None if there are none.

    ``thresholds`` gets the valid records of new pages and their loads, and gives each load's first
    day to keep as ``tenant_id, load_id, threshold``; without it, every day is kept. Returns the loads that new pages belong to
    and the rows kept of them. Landed rows come before recovered ones of the same key.
    """
    finish_pending_merges(wh, resource)
    run_id = wh.new_run_id()

    def staged(name: str, rows: DataFrame) -> DataFrame:
        path = wh.path("staging", run_id, resource, name)
        rows.write.parquet(path)
        return wh.spark.read.parquet(path)

    run, source = F.lit(run_id).alias("run_id"), F.lit(recovered)
    typed = staged("typed", typed_copies(_new_pages(wh, pages, resource, recovered), resource).withColumn("recovered", source))
    copies = F.count_if(F.coalesce("position", F.lit(0)) == 0)
    rejected = F.count_if(F.col("reject").isNotNull())
    found = typed.groupBy("resource", *VERSION, "landed_at").agg(
        F.max("body_length").alias("body_length"), copies.alias("copies"), F.max("records").alias("records"),
        (rejected / copies).cast("long").alias("rejected"), F.max(run).alias("run_id"),
    )
    found = staged("pages", found.select(*REGISTER_SCHEMA.names))
    if found.isEmpty():
        return None

    known = register(wh, resource).join(found.select(*PAGE).distinct(), list(PAGE), "left_semi")
    used = staged("used", used_versions(known.unionByName(found.select(*known.columns))))
    fresh = used.join(known, list(VERSION), "left_anti")
    loads = staged("loads", found.join(known, list(VERSION), "left_anti").select("tenant_id", "load_id").distinct())
    own = typed.join(fresh.select(*VERSION), list(VERSION), "left_semi")
    columns = [*fact_columns(resource), *ORDER_COLUMNS, "body_sha256"]
    valid = own.where(F.col("position").isNotNull() & F.col("reject").isNull())
    starts = loads.withColumn("threshold", F.lit(None).cast("date"))
    if thresholds:
        starts = staged("thresholds", thresholds(valid, loads))
        valid = valid.join(starts, ["tenant_id", "load_id"]).where(F.col("date_start") >= F.col("threshold"))
    records = wh.path("records", resource, f"run_id={run_id}")
    valid.select(*columns).hint("rebalance", "date_start").write.partitionBy("date_start").parquet(records)
    schema = valid.select(*columns).schema
    kept = wh.spark.read.schema(schema).parquet(records).select(*columns)

    touched = kept.select("tenant_id", "date_start").distinct()
    if known.isEmpty():
        rows = read_fact(wh, resource, schema)
    else:  # a page has a newer copy, so what the older one gave or hid is decided again
        stored = _stored_records(wh, resource, schema)
        former = stored.join(used.select(*PAGE, F.col("body_sha256").alias("_used")), list(PAGE)).where("body_sha256 <> _used")
        touched = staged("touched", touched.union(former.select("tenant_id", "date_start")).distinct())
        others = register(wh, resource).join(used, list(PAGE), "left_anti")
        current = used_versions(others).unionByName(used).select(*VERSION)
        rows = within_days(stored, touched).join(current, list(VERSION), "left_semi")
    rows = within_days(rows, touched).join(touched, ["tenant_id", "date_start"], "left_semi")
    merged = latest_stored(rows.select(*columns).unionByName(kept), resource)
    if not known.isEmpty():  # an empty row, so that a day left without records is replaced too
        merged = merged.unionByName(touched, allowMissingColumns=True)
    staged("merged", merged)
    staged("quarantined", _unused(found, used))
    staged("rejected", own.where(F.col("reject").isNotNull()).select(
        "tenant_id", "resource", "load_id", "page_no", F.col("position").cast("int").alias("position"),
        "reject.failed_column", "reject.reason", "reject.raw_value", run,
    ))
    staged("applied", starts.select("tenant_id", F.lit(resource).alias("resource"), "load_id", source.alias("recovered"), "threshold", run))
    _record_state(wh, resource, run_id, "pending")
    finish_merge(wh, resource, run_id)
    return loads, kept


def finish_pending_merges(wh: Warehouse, resource: str) -> None:
    """Finishes runs that stopped after staging. With one writer at a time there is one at most."""
    merges = wh.read(MERGES_SCHEMA, "registry", "merges").where(F.col("resource") == resource)
    states = merges.groupBy("run_id").agg(F.bool_or(F.col("state") == "finished").alias("finished"))
    for row in states.where(~F.col("finished")).collect():
        finish_merge(wh, resource, row["run_id"])


def insights_incremental_load(
    spark: SparkSession,
    tenants: DataFrame,
    pages: DataFrame,
    wh: Warehouse,
    as_of: dt.date,
    lag_days: int = DEFAULT_LAG_DAYS,
    resource: str = "insights",
) -> DataFrame:
    """Apply new landed loads of ``resource`` for ``tenants``; one summary row per tenant.

    Columns: tenant_id, loads_applied, rows_merged, cursor. Everything derived from state that
    this run changes is written to the run's staging folder before the fact and the registers
    change, so a recomputed partition never sees the updated state.
    """
    finish_pending_merges(wh, resource)
    pages = pages.where(utc_day(F.col("landed_at")) <= F.lit(as_of)).join(tenants.select("tenant_id"), "tenant_id", "left_semi")
    history = tenants.select(
        "tenant_id",
        F.coalesce(F.col("initial_load_days"), F.lit(DEFAULT_INITIAL_LOAD_DAYS)).alias("initial_days"),
    )
    first_landed = pages.where(F.col("resource") == resource).groupBy("tenant_id", "load_id").agg(utc_day(F.min("landed_at")).alias("run_day"))

    def thresholds(valid: DataFrame, loads: DataFrame) -> DataFrame:
        before = wh.read(APPLIED_SCHEMA, "registry", "applied_loads").where((F.col("resource") == resource) & ~F.col("recovered"))
        before = before.groupBy("tenant_id", "load_id").agg(F.min("threshold").alias("threshold"))
        newest = valid.groupBy("tenant_id", "load_id").agg(F.max("date_start").alias("newest"))
        cursors = read_fact(wh, resource, schema).where(~F.col("recovered")).groupBy("tenant_id").agg(F.max("date_start").alias("stored_cursor"))
        per_load = (
            loads.join(before, ["tenant_id", "load_id"], "left_anti")
            .join(first_landed, ["tenant_id", "load_id"])
            .join(newest, ["tenant_id", "load_id"], "left")
            .join(cursors, "tenant_id", "left")
            .join(history, "tenant_id", "inner")
        )
        return _thresholds(per_load, lag_days).unionByName(before.join(loads, ["tenant_id", "load_id"], "left_semi"))

    schema = as_stored(typed_copies(pages.limit(0), resource), resource).schema
    merged = merge_pages(wh, pages, resource, thresholds=thresholds)
    none = spark.createDataFrame([], "tenant_id string, load_id bigint")
    loads, kept = merged or (none, none)
    in_load = kept.select(*(merge_key(resource) if merged else ["tenant_id"]), "load_id").distinct()

    counts = loads.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("loads_applied"))
    merged_rows = in_load.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("rows_merged"))
    cursor = read_fact(wh, resource, schema).groupBy("tenant_id").agg(
        F.max("date_start").alias("cursor")
    )
    return (
        tenants.select("tenant_id")
        .join(counts, "tenant_id", "left")
        .join(merged_rows, "tenant_id", "left")
        .join(cursor, "tenant_id", "left")
        .select(
            "tenant_id",
            F.coalesce(F.col("loads_applied"), F.lit(0)).cast("bigint").alias("loads_applied"),
            F.coalesce(F.col("rows_merged"), F.lit(0)).cast("bigint").alias("rows_merged"),
            F.col("cursor"),
        )
    )
