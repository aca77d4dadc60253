"""A backfill that goes on days later rereads restated days and takes in new tenants (made-up pages)."""

import datetime as dt

from adtide.plans.backfill import backfill_capped_runs
from adtide.plans.warehouse import Warehouse
from tests.landed import insight, page, pages_df


def test_a_later_run_goes_on_from_the_last_covered_day(spark, scratch):
    day = lambda n: f"2024-01-{n:02d}"
    first = [page("t", "insights", 1, 0, [insight("1", day(n), "1") for n in range(1, 21)])]
    more = [page("t", "insights", 2, 0, [insight("1", day(n), "5") for n in range(18, 23)]), page("u", "insights", 2, 0, [insight("1", day(5), "7")])]

    def run(names, rows, as_of):
        tenants = spark.createDataFrame([(name, 15) for name in names], "tenant_id string, initial_load_days int")
        found = backfill_capped_runs(spark, tenants, pages_df(spark, rows), Warehouse(spark, scratch), dt.date(2024, 1, as_of), 10, lag_days=3)
        return {r["tenant_id"]: (r["rounds"], r["fact_rows"], int(r["spend_total"])) for r in found.collect()}

    assert run("t", first, 20)["t"][1:] == (19, 19)
    later = run("tu", first + more, 22)
    assert (later["t"][1:], later["u"][1:]) == ((21, 16 + 25), (1, 7))
    assert run("tu", first + more, 22) == later
