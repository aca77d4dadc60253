"""Physical plans: built-in operators only, scans pruned and filtered, no cartesian products."""

from adtide import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, sf001):
    for name in ("report_metrics", "report_by_level", "report_attribution", "campaign_daily", "curated_ads",
                 "approx_reach_by_campaign_day", "cumulative_reach_by_campaign"):
        text = plan(getattr(jobs, name)(spark, sf001))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text, name
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = plan(jobs.off_target_delivery(spark, sf001))
    events_scan = [line for line in text.splitlines() if "delivery_events" in line and "ReadSchema" in line][0]
    pushed = events_scan.split("PushedFilters: ")[1].split("], ")[0]
    assert "EqualTo(event_type,impression)" in pushed
    read = events_scan.split("ReadSchema: ")[1]
    assert "received_at" not in read and "person_id" not in read and "age" not in read
    pages = plan(jobs.curated_campaigns(spark, sf001))
    assert "EqualTo(resource,campaigns)" in pages


def test_people_are_not_copied_to_every_level(spark, sf001):
    for name in ("report_by_level", "reach_any_period"):
        copies = [line for line in plan(getattr(jobs, name)(spark, sf001)).splitlines() if "Generate" in line or "Expand" in line]
        assert copies and not any("person_id" in line for line in copies), name
