"""Stateful runs over the smallest given tables: backfill, daily run, audit and publishing."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adtide import jobs
from adtide.operators.insights import curated_insights
from adtide.plans.cursor import cursor_high_water, lookback_start
from adtide.plans.warehouse import Warehouse
from adtide.sources.tables import api_pages
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def small():
    return tables_dir("sf0.001")


def test_backfill_ends_equal_to_one_uncapped_merge(spark, small, scratch):
    as_of = dt.date(2026, 10, 31)
    out = {r["tenant_id"]: r for r in jobs.backfill_capped_runs(spark, small, 30, scratch, as_of).collect()}
    tenants = spark.read.parquet(f"{small}/tenants.parquet")
    empty = curated_insights(api_pages(spark, small)).limit(0)
    starts = {r["tenant_id"]: r["start_date"] for r in lookback_start(cursor_high_water(tenants, empty, as_of), as_of).collect()}
    fact = curated_insights(api_pages(spark, small))
    for tenant, start in starts.items():
        rows = fact.where((F.col("tenant_id") == tenant) & F.col("date_start").between(start, as_of))
        want = rows.agg(F.count(F.lit(1)), F.sum("spend")).first()
        assert (out[tenant]["fact_rows"], out[tenant]["spend_total"]) == (want[0], want[1])
        assert out[tenant]["rounds"] >= 1
    with pytest.raises(ValueError):
        jobs.backfill_capped_runs(spark, small, 8, scratch, as_of)


def test_run_is_idempotent_and_audit_reports_it(spark, small, scratch):
    first = sorted(map(tuple, jobs.run_load(spark, small, scratch).collect()))
    second = sorted(map(tuple, jobs.run_load(spark, small, scratch).collect()))
    assert first == second
    statuses = {r[3] for r in first}
    assert statuses <= {"loaded", "unresolved"}
    held = {(r[0], r[1]): r[2] for r in first}
    fact = curated_insights(api_pages(spark, small))
    for tenant, n in ((r["tenant_id"], r["n"]) for r in fact.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("n")).collect()):
        if ("unresolved" not in {r[3] for r in first if r[0] == tenant}):
            assert held[(tenant, "insights")] == n
    audit = jobs.sync_audit(spark, small, os.path.join(scratch, "audit"))
    rows = audit.collect()
    assert len(rows) == 9 * spark.read.parquet(f"{small}/tenants.parquet").count()
    for r in rows:
        if r["object_type"] == "view":
            assert r["row_count"] is None and r["present"]
        if r["object_name"] == "insights" and r["last_day"] is not None:
            assert r["lag_days"] == (jobs.default_as_of(api_pages(spark, small)) - r["last_day"]).days


def test_publish_writes_and_reads_back_each_tenant(spark, small, scratch):
    out = jobs.publish_tenant_databases(spark, small, scratch).collect()
    tenants = spark.read.parquet(f"{small}/tenants.parquet").count()
    assert len(out) == tenants * 6
    pages = api_pages(spark, small)
    fact = curated_insights(pages)
    for r in out:
        if r["table_name"] == "insights":
            assert r["rows_written"] == fact.where(F.col("tenant_id") == r["tenant_id"]).count()


def test_delivery_report_refresh_equals_full_report(spark, small, scratch):
    wh_root = os.path.join(scratch, "report")
    got = jobs.delivery_report_incremental(spark, small, warehouse=wh_root)
    full = jobs.report_metrics(spark, small)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, full.collect()))
    assert Warehouse(spark, wh_root).exists("delivery_report")
