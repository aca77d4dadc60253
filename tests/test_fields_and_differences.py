"""Field types, chosen fields, lookups, differing facts and stored reach over made-up rows."""

import datetime as dt
import json

from pyspark.sql import functions as F
from adtide.operators.differences import fact_differences
from adtide.operators.entities import current_entities, requested_entities
from adtide.operators.insights import curated_insights
from adtide.plans.reach_summary import reach_of_period, refresh_reach_summary
from adtide.plans.warehouse import Warehouse
from tests.landed import insight, page, pages_df


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


ADS = page("t", "ads", 1, 0, [{"id": "1", "name": " A ", "effective_status": "ACTIVE", "new": {"k": [1, 2]}}, {"id": "2", "name": "b"}])
LEADS = page("t", "leads", 1, 0, [{"id": "5", "ad_id": "1"}, {"id": "6", "ad_id": "3"}])


def test_requested_fields_and_statuses(spark):
    pages = pages_df(spark, [ADS, LEADS])
    asked = requested_entities(pages, "ads", ["new", "id", "name", "none", "new"], ["ACTIVE"])
    assert asked.columns == ["tenant_id", "id", "new", "name", "none"] and _rows(asked) == [("t", 1, '{"k":[1,2]}', " A ", None)]
    assert _rows(requested_entities(pages, "leads", [])) == [("t", 5)]
    assert requested_entities(pages, "leads", [], ["ACTIVE"]).isEmpty()
    assert current_entities(pages, {"leads": ["ACTIVE"]})["leads"].isEmpty()


def test_only_differing_values_are_named(spark):
    day, other = "2024-01-01", "2024-01-02"
    # Equal sums on the first day, with two values swapped; the other day is only on one side.
    old = [insight("1", day, "1.00"), insight("2", day, "2.00"), insight("3", day, None), insight(None, day), insight("1", other)]
    new = [insight("1", day, "2.00"), insight("2", day, "1.00"), insight("4", day, None), insight(None, day)]
    facts = [curated_insights(pages_df(spark, [page("t", "insights", 1, 0, records)])) for records in (old, new)]
    assert _rows(fact_differences(*facts), "ad_id", "difference", "column_name", F.col("recovered_value").cast("int"), F.col("current_value").cast("int")) == [
        (1, "changed", "spend", 1, 2), (2, "changed", "spend", 2, 1), (3, "only_recovered", None, None, None), (4, "only_current", None, None, None),
    ]
    assert fact_differences(facts[0], facts[0]).isEmpty()


def test_reach_of_a_range_and_late_events(spark, scratch):
    event = lambda i, day, person, ad=1, kind="impression": (i, "t", "7", 10, 20, ad, person, dt.datetime(2024, 1, day), kind)
    ddl = "event_id bigint, tenant_id string, account_id string, campaign_id bigint, adset_id bigint, ad_id bigint, person_id bigint, event_time timestamp, event_type string"
    first = [event(1, 1, 5), event(1, 1, 5), event(2, 2, 5), event(3, 2, 6, 2), event(4, 3, 8), event(5, 2, None), event(6, 2, 5, 3, "conversion")]
    wh = Warehouse(spark, scratch)
    reach = lambda: _rows(reach_of_period(wh, dt.date(2024, 1, 1), dt.date(2024, 1, 2)), "level", "ad_id", "impressions", "clicks", "reach", "unique_clicks")
    refresh_reach_summary(wh, spark.createDataFrame(first, ddl))
    assert reach() == [
        ("account", None, 4, 0, 2, 0), ("ad", 1, 3, 0, 1, 0), ("ad", 2, 1, 0, 1, 0), ("ad", 3, 0, 0, 0, 0), ("adset", None, 4, 0, 2, 0), ("campaign", None, 4, 0, 2, 0),
    ]
    refresh_reach_summary(wh, spark.createDataFrame([*first, event(3, 2, 6, 2), event(9, 1, 9, 1, "click")], ddl))
    assert ("ad", 1, 3, 1, 1, 1) in reach() and ("account", None, 4, 1, 2, 1) in reach()
