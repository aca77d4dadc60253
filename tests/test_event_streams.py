"""Reports kept current from several batches of made-up events, against reports over all of them."""

import datetime as dt
from decimal import Decimal as D

import pytest

from adtide.operators.attribution import report_attribution
from adtide.operators.reports import ad_report
from adtide.plans.warehouse import Warehouse
from adtide.streaming import attribution_stream, delivery_stream
from tests.test_reports import EVENT_DDL

REST = (None, None, None, "25-34", "male", "CO", None, None, "web", "feed", "desktop")


def event(n, tenant, person, day, hour, kind):
    at = dt.datetime(2026, 8, day, hour)
    action = "purchase" if kind == "conversion" else None
    return (n, tenant, "9", 1, 2, 3, person, at, at + dt.timedelta(days=n % 5), kind, action, D(n), *REST)


@pytest.mark.parametrize(
    ("stream", "run", "whole"),
    [
        (delivery_stream, delivery_stream.run_delivery_stream, ad_report),
        (attribution_stream, attribution_stream.run_attribution_stream, report_attribution),
    ],
)
def test_a_batch_reads_again_only_the_tenants_it_touches(spark, scratch, monkeypatch, stream, run, whole):
    read, stored_events = [], stream.stored_events

    def recorded(*args):
        events = stored_events(*args)
        read.append({row[0] for row in events.select("tenant_id").distinct().collect()})
        return events

    monkeypatch.setattr(stream, "stored_events", recorded)
    first = [event(1, "a", 7, 5, 9, "impression"), event(2, "a", 7, 6, 9, "conversion"), event(3, "b", 7, 6, 9, "conversion")]
    # a late click of one tenant revises its earlier conversion; an event comes again
    second = [event(4, "b", 7, 6, 8, "click"), event(3, "b", 7, 6, 9, "conversion"), event(5, "b", None, 6, 9, "conversion")]
    wh = Warehouse(spark, f"{scratch}/state")
    for rows in (first, second):
        batch = spark.createDataFrame(rows, EVENT_DDL)
        batch.coalesce(1).write.mode("append").parquet(f"{scratch}/events")
        report = run(spark, f"{scratch}/events", batch.schema, wh)
    expected = whole(spark.createDataFrame(first + second, EVENT_DDL))
    assert report.columns == expected.columns
    assert sorted(map(str, report.collect())) == sorted(map(str, expected.collect()))
    assert read == [{"a", "b"}, {"b"}]
