"""Insights loads that stop half-way end with the same fact when run again (made-up pages)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adtide.plans import insights_load
from adtide.plans.insights_load import insights_incremental_load
from adtide.plans.warehouse import Warehouse
from tests.landed import insight, page, pages_df, window

AS_OF = dt.date(2024, 1, 31)


def _load(spark, root, pages):
    tenants = spark.createDataFrame([("t", 30)], "tenant_id string, initial_load_days int")
    return insights_incremental_load(spark, tenants, pages, Warehouse(spark, root), AS_OF)


def _fact(spark, root):
    rows = insights_load.read_fact(Warehouse(spark, root)).select("ad_id", F.col("date_start").cast("string"), F.col("spend").cast("string"))
    return sorted(map(tuple, rows.collect()))


@pytest.mark.parametrize("stop", ["before the fact", "within the fact", "before the registry"])
def test_a_stopped_merge_is_finished_by_the_next_run(spark, scratch, monkeypatch, stop):
    days = [f"2024-01-{d:02d}" for d in range(5, 25)]
    first = [page("t", "insights", 1, i, [insight("7", day)], dt.datetime(2024, 1, 25), window(day, day)) for i, day in enumerate(days)]
    later = [page("t", "insights", 2, 0, [insight("7", "2024-01-24", "9.00"), insight("8", "2024-01-24")], dt.datetime(2024, 1, 26))]
    _load(spark, f"{scratch}/whole", pages_df(spark, first))
    _load(spark, f"{scratch}/whole", pages_df(spark, first + later))

    replace, append = insights_load.replace_partitions, insights_load._append_once

    def stopped(wh, resource, merged):
        if stop == "within the fact":
            replace(wh, resource, merged.where("date_start >= '2024-01-20'"))
        raise RuntimeError("stopped")

    def not_recorded(wh, rows, run_id, *parts):
        if parts[0] == "registry":
            raise RuntimeError("stopped")
        append(wh, rows, run_id, *parts)

    with monkeypatch.context() as patch:
        if stop == "before the registry":
            patch.setattr(insights_load, "_append_once", not_recorded)
        else:
            patch.setattr(insights_load, "replace_partitions", stopped)
        with pytest.raises(RuntimeError):
            _load(spark, f"{scratch}/stopped", pages_df(spark, first))
    _load(spark, f"{scratch}/stopped", pages_df(spark, first + later))
    assert _fact(spark, f"{scratch}/stopped") == _fact(spark, f"{scratch}/whole")
    assert len(_fact(spark, f"{scratch}/whole")) == 21
