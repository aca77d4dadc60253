"""History, past totals, requested fields, gaps, imports and exports over made-up landed pages."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adtide.operators.dashboards import monthly_client_report
from adtide.operators.history import entity_history
from adtide.operators.insights import curated_insights, record_faults, requested_insights, totals_as_of
from adtide.plans.cursor import coverage_gaps
from adtide.plans.entity_load import current_table, entity_schemas, entity_snapshot_load
from adtide.plans.history_import import import_history
from adtide.plans.warehouse import Warehouse
from adtide.streaming.insights_stream import run_insights_stream
from tests.landed import PAGE_DDL, insight, page, pages_df, window

DAY = lambda n: dt.datetime(2024, 1, n)


def _rows(df, *columns):
    return sorted(tuple(str(v) if v is not None else None for v in r) for r in df.select(*columns).collect())


def test_versions_end_when_values_change_or_the_object_vanishes(spark):
    ad = lambda status: {"id": "1", "name": "a", "status": status, "daily_budget": "5"}
    loads = [[ad("ON")], [ad("ON")], [ad("OFF")], [], [ad("OFF")]]
    pages = pages_df(spark, [page("t", "ads", i, 0, records, DAY(i)) for i, records in enumerate(loads, 1)])
    history = entity_history(pages)
    assert _rows(history, "first_load_id", "last_load_id", "status", F.to_date("valid_from"), F.to_date("valid_to"), "daily_budget") == [
        ("1", "2", "ON", "2024-01-01", "2024-01-03", None),
        ("3", "3", "OFF", "2024-01-03", "2024-01-04", None),
        ("5", "5", "OFF", "2024-01-05", None, None),
    ]


def test_only_requested_fields_can_reject_and_new_ones_stay_text(spark):
    records = [insight("1", "2024-01-01", clicks="n/a", new_field={"x": 1}), insight("2", "2024-01-01", spend="n/a")]
    pages = pages_df(spark, [page("t", "insights", 1, 0, records)])
    asked = requested_insights(pages, ["spend", "new_field", "never_seen", "country", "spend"])
    assert asked.columns[5:] == ["spend", "new_field", "never_seen"]
    assert _rows(asked, "ad_id", "spend", "new_field", "never_seen") == [("1", "1.000000", '{"x":1}', None)]
    with pytest.raises(ValueError):
        requested_insights(pages, ["spend"], "no such preset")


def test_every_fault_of_a_record_is_listed_in_order(spark):
    records = [insight("x", None, spend=""), insight("1", "2024-02-01", reach="--"), insight("1", "2024-01-01"), 5]
    pages = pages_df(spark, [page("t", "insights", 1, 0, records, request=window("2024-01-01", "2024-01-02"))])
    assert _rows(record_faults(pages), "position", "fault_no", "failed_column", "reason", "raw_value") == [
        ("0", "1", "date_start", "missing", None), ("0", "2", "ad_id", "bad_value", "x"), ("0", "3", "spend", "bad_value", ""),
        ("1", "1", "reach", "bad_value", "--"), ("1", "2", "date_start", "outside_window", "2024-02-01"),
        ("3", "1", "date_start", "missing", None),
    ]


def test_records_are_parsed_once(spark):
    pages = pages_df(spark, [page("t", "insights", 1, 0, [insight("1", "2024-01-01")])])
    plan = curated_insights(pages)._jdf.queryExecution().optimizedPlan().toString()
    # the page, its text form and records (only for pages with odd records), and the small request
    assert plan.count("from_json") <= 7


def test_past_totals_use_only_what_had_landed(spark):
    pages = pages_df(spark, [
        page("t", "insights", 1, 0, [insight("1", "2024-01-01", "1"), insight("2", "2024-01-02", "2")], DAY(3)),
        page("t", "insights", 2, 0, [insight("1", "2024-01-01", "5"), insight("3", "2024-01-03", None)], DAY(5)),
    ])
    assert _rows(totals_as_of(pages, DAY(4)), "date_start", "spend_then", "spend_now", "changed_rows") == [
        ("2024-01-01", "1.000000", "5.000000", "1"), ("2024-01-02", "2.000000", "2.000000", "0"), ("2024-01-03", None, None, "1"),
    ]


def test_gaps_and_what_the_lookback_misses(spark):
    days = spark.createDataFrame([("t", DAY(n).date()) for n in (1, 2, 5, 9, 20)], "tenant_id string, date_start date")
    starts = spark.createDataFrame([("t", DAY(7).date()), ("u", DAY(1).date())], "tenant_id string, start_date date")
    assert _rows(coverage_gaps(days, starts, DAY(10).date()), "gap_start", "gap_end", "days", "unreachable_days") == [
        ("2024-01-03", "2024-01-04", "2", "2"), ("2024-01-06", "2024-01-08", "3", "1"), ("2024-01-10", "2024-01-10", "1", "0"),
    ]


def test_an_import_adds_only_what_is_missing_and_only_once(spark, scratch):
    pages = pages_df(spark, [page("t", "insights", 1, 0, [insight("1", "2024-01-02", "1")])])
    saved = pages_df(spark, [page("t", "insights", 9, 0, [insight("1", "2024-01-02", "7"), insight(None, "2024-01-02", "8"), insight("1", "2024-01-01", "9")])])
    wh = Warehouse(spark, scratch)
    want = [("2024-01-01", "9.000000", "True"), ("2024-01-02", "1.000000", "False"), ("2024-01-02", "8.000000", "True")]
    for _ in range(2):
        assert _rows(import_history(wh, pages, saved), "date_start", "spend", "recovered") == want


def test_snapshots_replace_exactly_and_reruns_add_nothing(spark, scratch):
    tenants = spark.createDataFrame([("t",)], "tenant_id string")
    ads = [{"id": "1", "effective_status": "PAUSED"}]
    pages = pages_df(spark, [page("t", "ads", 1, 0, ads), page("t", "ads", 1, 0, None, body="{")])
    wh, schema = Warehouse(spark, scratch), entity_schemas(pages)["ads"]
    sizes = []
    for states in (None, None, {"ads": ["ACTIVE"]}, None):
        counts = {r["table_name"]: r["row_count"] for r in entity_snapshot_load(spark, tenants, pages, wh, states).collect()}
        assert counts["ads"] == current_table(wh, "ads", schema).count() == (0 if states else 1)
        sizes.append((spark.read.parquet(wh.path("registry", "snapshots")).count(), spark.read.parquet(wh.path("quarantine", "pages")).count()))
    assert sizes == [(5, 1), (5, 1), (10, 1), (15, 1)]


def test_monthly_report_compares_with_the_month_before(spark):
    buy = {"actions": [{"action_type": "purchase", "value": "2"}], "action_values": [{"action_type": "purchase", "value": "30"}]}
    pages = pages_df(spark, [page("t", "insights", 1, 0, [insight("1", "2024-01-05", "10"), insight("1", "2024-02-05", "15", **buy), insight("1", "2024-04-05", "1")])])
    leads = spark.createDataFrame([("t", DAY(9)), ("t", None)], "tenant_id string, created_time timestamp")
    tenants = spark.createDataFrame([("t", "T", "act_7")], "tenant_id string, client_name string, account_id string")
    accounts = spark.createDataFrame([("t", 0, "act_7", "", "x", "EUR")], "tenant_id string, list_position int, id string, account_id string, name string, currency string")
    report = monthly_client_report(tenants, accounts, curated_insights(pages), leads)
    assert _rows(report, "month", "currency", "leads", "purchases", "roas", "spend_change") == [
        ("2024-01-01", "EUR", "1", None, None, None), ("2024-02-01", "EUR", "0", "2.000000", "2.0000", "0.5000"), ("2024-04-01", "EUR", "0", None, None, None),
    ]


def test_stream_takes_the_newest_copy_of_a_page(spark, scratch):
    first = page("t", "insights", 2, 0, [insight("1", "2024-01-01", "1"), insight("2", "2024-01-02", "1")], DAY(3))
    older = page("t", "insights", 1, 0, [insight("1", "2024-01-01", "9")], DAY(2))
    again = page("t", "insights", 2, 0, [insight("3", "2024-01-01", "5")], DAY(4))
    wh, schema = Warehouse(spark, f"{scratch}/state"), spark.createDataFrame([], PAGE_DDL).schema
    for rows in ([first], [older], [again]):
        pages_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/pages")
        fact = run_insights_stream(spark, f"{scratch}/pages", schema, wh)
    batch = curated_insights(pages_df(spark, [first, older, again]))
    assert _rows(fact, "ad_id", "date_start", "spend") == _rows(batch, "ad_id", "date_start", "spend") == [("1", "2024-01-01", "9.000000"), ("3", "2024-01-01", "5.000000")]
