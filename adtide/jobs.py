"""Ready-to-run jobs: each takes a session and the folder of landed tables, returns a DataFrame.

These are the entry points a scheduler calls. Parameters default to the values the daily run
uses; ``as_of`` defaults to the day of the latest landed page, so a rerun over the same landing
zone is reproducible. Jobs that keep state write below a fresh folder in the cluster's shared
checkpoint folder unless a ``warehouse`` root is passed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions.dates import DEFAULT_ANCHOR, DEFAULT_LAG_DAYS, utc_day
from adtide.operators import accounts as acc
from adtide.operators import attribution, audience, audits, dashboards, differences, entities, events, history, insights, kpis, nested, reports
from adtide.plans import cursor as cur
from adtide.plans.backfill import backfill_capped_runs as run_backfill
from adtide.plans.entity_load import entity_snapshot_load as run_entity_load
from adtide.plans.current_tables import export_counts, export_relational, store_current_tables
from adtide.plans.history_import import import_history, page_contributions
from adtide.plans.insights_load import insights_incremental_load as run_insights_load
from adtide.plans.publish import derby_url, publish_tenant_databases as run_publish
from adtide.plans.publish_changes import publish_changes as run_publish_changes
from adtide.plans.reach_summary import reach_of_period, refresh_reach_summary
from adtide.plans.run import register_kpi_views as run_register_views
from adtide.plans.run import run_load as run_daily
from adtide.plans.run import stored_table
from adtide.plans.run import sync_audit as run_sync_audit
from adtide.plans.schema_versions import refresh_schema_versions
from adtide.plans.warehouse import Warehouse
from adtide.session import fresh_dir
from adtide.sources import tables as src
from adtide.streaming.attribution_stream import run_attribution_stream
from adtide.streaming.delivery_stream import refresh_report, run_delivery_stream
from adtide.streaming.insights_stream import run_insights_stream
from adtide.streaming.source import landed_files

# Default cap of a backfill run, in days (one month of history per run).
DEFAULT_BACKFILL_CAP_DAYS = 30
# Fields that a request without its own list asks for, and the moment that past totals default to.
DEFAULT_REQUESTED_FIELDS = ("spend", "inline_link_clicks", "country")
DEFAULT_CUTOFF = dt.datetime(2026, 10, 15)
# Moment of the last publication that a run without its own databases starts from.
DEFAULT_PUBLISHED_AT = dt.datetime(2026, 10, 28, tzinfo=dt.timezone.utc)


def default_as_of(pages: DataFrame) -> dt.date:
    """The UTC day of the latest landed page: the day of the most recent run."""
    return pages.agg(F.max(utc_day(F.col("landed_at")))).first()[0]


def _pages(spark, d):
    return src.api_pages(spark, d)


def _events(spark, d):
    return src.delivery_events(spark, d)


def _current(spark, d, name, warehouse=None):
    """A curated table, as the daily run stored it in ``warehouse`` or else from the landed pages."""
    pages = _pages(spark, d)
    if warehouse:
        return stored_table(Warehouse(spark, warehouse), name, pages)
    if name == "insights":
        return insights.curated_insights(pages)
    return entities.current_entities(pages)["leads"] if name == "leads" else entities.current_snapshot(pages, name)


# Landed pages and curated entities ---------------------------------------------------------

def curated_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entities.current_snapshot(_pages(spark, tables_dir), "campaigns")


def curated_ad_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entities.current_snapshot(_pages(spark, tables_dir), "ad_sets")


def curated_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entities.current_snapshot(_pages(spark, tables_dir), "ads")


def curated_ad_creatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entities.current_snapshot(_pages(spark, tables_dir), "ad_creatives")


def curated_leads(spark: SparkSession, tables_dir: str, ad_states: Sequence[str] | None = None) -> DataFrame:
    return entities.current_entities(_pages(spark, tables_dir), {"ads": ad_states})["leads"]


def curated_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.curated_insights(_pages(spark, tables_dir))


def curated_insights_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.curated_insights(_pages(spark, tables_dir), "insights_country")


def requested_insights(spark: SparkSession, tables_dir: str, fields: Sequence[str] = DEFAULT_REQUESTED_FIELDS,
                       preset: str = "ads_insights") -> DataFrame:
    return insights.requested_insights(_pages(spark, tables_dir), fields, preset)


def report_as_of(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    return insights.totals_as_of(_pages(spark, tables_dir), cutoff)


def record_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fault of every rejected record, in the landed and in the recovered pages."""
    faults = [
        insights.record_faults(read(spark, tables_dir)).select(F.lit(name).alias("source_table"), "*")
        for name, read in (("api_pages", src.api_pages), ("recovered_pages", src.recovered_pages))
    ]
    return faults[0].unionByName(faults[1])


def entity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.entity_history(_pages(spark, tables_dir))


def insights_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.rejects(_pages(spark, tables_dir))


def landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.landed_records(_pages(spark, tables_dir))


def quarantine_bad_pages(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Pages that can't be used, written apart from curated data."""
    path = _warehouse(spark, warehouse, "quarantine").path("quarantine", "landed_pages")
    audits.quarantine_bad_pages(_pages(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def landing_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.landing_load_summary(_pages(spark, tables_dir))


def landed_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.landed_field_inventory(_pages(spark, tables_dir))


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.snapshot_changes(_pages(spark, tables_dir))


def restatement_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.restatement_audit(_pages(spark, tables_dir))


def ads_by_effective_status(spark: SparkSession, tables_dir: str, states: Sequence[str] | None = ("ACTIVE",)) -> DataFrame:
    return dashboards.ads_by_effective_status(curated_ads(spark, tables_dir), states)


def resolve_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.resolve_accounts(src.tenants(spark, tables_dir), src.ad_accounts(spark, tables_dir))


def enrich_ads_with_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.enrich_ads(curated_ads(spark, tables_dir), src.lookup_responses(spark, tables_dir))


def failed_ad_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.failed_lookups(curated_ads(spark, tables_dir), src.lookup_responses(spark, tables_dir))


# Nested data as relational tables ----------------------------------------------------------

def flat_ad_sets(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    return nested.flat_ad_sets(_current(spark, tables_dir, "ad_sets", warehouse))


def ad_set_target_countries(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    return nested.ad_set_target_countries(_current(spark, tables_dir, "ad_sets", warehouse))


def flat_ads(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    return nested.flat_ads(_current(spark, tables_dir, "ads", warehouse))


def flat_ad_creatives(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    return nested.flat_ad_creatives(_current(spark, tables_dir, "ad_creatives", warehouse))


def insight_action_lists(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    return nested.insight_action_lists(_current(spark, tables_dir, "insights", warehouse))


def lead_field_answers(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    return nested.lead_field_answers(_current(spark, tables_dir, "leads", warehouse))


def ad_spec_entries(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    return nested.ad_spec_entries(_current(spark, tables_dir, "ads", warehouse))


def insights_action_pivot(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    return nested.insights_action_pivot(_current(spark, tables_dir, "insights", warehouse))


# KPI views and dashboards -----------------------------------------------------------------

def insights_with_metrics(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    return kpis.insights_with_metrics(_current(spark, tables_dir, "insights", warehouse))


def campaign_daily(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    return kpis.campaign_daily(_current(spark, tables_dir, "insights", warehouse))


def daily_summary(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    return kpis.daily_summary(_current(spark, tables_dir, "insights", warehouse))


def orphan_insights(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    return dashboards.orphan_insights(_current(spark, tables_dir, "insights", warehouse), _current(spark, tables_dir, "ads", warehouse))


def hierarchy_mismatches(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    return dashboards.hierarchy_mismatches(_current(spark, tables_dir, "ads", warehouse), _current(spark, tables_dir, "ad_sets", warehouse))


def ads_with_hierarchy(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    return dashboards.ads_with_hierarchy(
        _current(spark, tables_dir, "ads", warehouse), _current(spark, tables_dir, "ad_sets", warehouse), _current(spark, tables_dir, "campaigns", warehouse)
    )


def campaign_lifetime_summary(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    return dashboards.campaign_lifetime_summary(_current(spark, tables_dir, "campaigns", warehouse), _current(spark, tables_dir, "insights", warehouse))


def creative_performance(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    return dashboards.creative_performance(_current(spark, tables_dir, "insights", warehouse), _current(spark, tables_dir, "ads", warehouse))


def leads_daily_by_campaign(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    return dashboards.leads_daily_by_campaign(_current(spark, tables_dir, "leads", warehouse))


def cost_per_lead(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    return dashboards.cost_per_lead(campaign_daily(spark, tables_dir, warehouse), leads_daily_by_campaign(spark, tables_dir, warehouse))


def entity_status_counts(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    return dashboards.entity_status_counts(
        _current(spark, tables_dir, "campaigns", warehouse), _current(spark, tables_dir, "ad_sets", warehouse), _current(spark, tables_dir, "ads", warehouse)
    )


def budget_pacing(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                  minor_units: int = dashboards.DEFAULT_MINOR_UNITS) -> DataFrame:
    return dashboards.budget_pacing(campaign_daily(spark, tables_dir, warehouse), _current(spark, tables_dir, "campaigns", warehouse), minor_units)


def duplicate_lead_contacts(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    leads = _current(spark, tables_dir, "leads", warehouse)
    return dashboards.duplicate_lead_contacts(nested.lead_field_answers(leads), leads)


def off_target_delivery(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    return events.off_target_delivery(_events(spark, tables_dir), _current(spark, tables_dir, "ad_sets", warehouse))


# Cursor and run windows --------------------------------------------------------------------

def cursor_high_water(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    pages = _pages(spark, tables_dir)
    as_of = as_of or default_as_of(pages)
    return cur.cursor_high_water(src.tenants(spark, tables_dir), insights.valid_records(pages), as_of)


def lookback_start(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                   lag_days: int = DEFAULT_LAG_DAYS) -> DataFrame:
    pages = _pages(spark, tables_dir)
    as_of = as_of or default_as_of(pages)
    return cur.lookback_start(cursor_high_water(spark, tables_dir, as_of), as_of, lag_days)


def report_windows(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, days: int = 1,
                   cap: int | None = None) -> DataFrame:
    pages = _pages(spark, tables_dir)
    as_of = as_of or default_as_of(pages)
    return cur.report_windows(lookback_start(spark, tables_dir, as_of), as_of, days, cap)


def coverage_gaps(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                  lag_days: int = DEFAULT_LAG_DAYS) -> DataFrame:
    pages = _pages(spark, tables_dir)
    as_of = as_of or default_as_of(pages)
    starts = lookback_start(spark, tables_dir, as_of, lag_days)
    return cur.coverage_gaps(insights.valid_records(pages), starts, as_of)


# Delivery reports from the event log ------------------------------------------------------

def report_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ad_report(_events(spark, tables_dir))


def report_age_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ad_report(_events(spark, tables_dir), "ads_insights_age_and_gender")


def report_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ad_report(_events(spark, tables_dir), "ads_insights_country")


def report_platform_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ad_report(_events(spark, tables_dir), "ads_insights_platform_and_device")


def report_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ad_report(_events(spark, tables_dir), "ads_insights_region")


def report_dma(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ad_report(_events(spark, tables_dir), "ads_insights_dma")


def report_hourly_advertiser_tz(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ad_report(
        _events(spark, tables_dir), "ads_insights_hourly_advertiser", src.tenants(spark, tables_dir)
    )


def report_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_by_level(_events(spark, tables_dir))


def report_time_increment(spark: SparkSession, tables_dir: str, days: int = 7, anchor=DEFAULT_ANCHOR) -> DataFrame:
    return reports.ad_report(_events(spark, tables_dir), days=days, anchor=anchor)


def report_composed(spark: SparkSession, tables_dir: str, level: str = "ad", days: int = 1, anchor=DEFAULT_ANCHOR,
                    preset: str = "ads_insights") -> DataFrame:
    return reports.composed_report(
        _events(spark, tables_dir), level, days, anchor, preset, src.tenants(spark, tables_dir)
    )


def report_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_actions(_events(spark, tables_dir))


def report_action_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_action_costs(_events(spark, tables_dir))


def report_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.report_attribution(_events(spark, tables_dir))


# Event-log analytics ----------------------------------------------------------------------

def dedupe_delivery_events(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Distinct events; surplus copies (event id and copy count) are written apart to ``quarantine``.

    By default the quarantine is a fresh folder in the shared checkpoint folder.
    """
    log = _events(spark, tables_dir)
    quarantine = quarantine or fresh_dir(spark, "event-quarantine")
    events.surplus_copies(log).write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/surplus_copies")
    return events.dedupe_events(log)


def approx_reach_by_campaign_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.approx_reach_by_campaign_day(_events(spark, tables_dir))


def approx_monthly_reach_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.approx_monthly_reach_by_account(_events(spark, tables_dir))


def frequency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.frequency_histogram(_events(spark, tables_dir))


def cumulative_reach_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.cumulative_reach_by_campaign(_events(spark, tables_dir))


def arrival_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.arrival_lag_profile(_events(spark, tables_dir))


def late_beyond_lookback(spark: SparkSession, tables_dir: str, lag_days: int = DEFAULT_LAG_DAYS) -> DataFrame:
    return events.late_beyond_lookback(_events(spark, tables_dir), lag_days)


def delivery_report_incremental(spark: SparkSession, tables_dir: str, t1=None, t2=None,
                                warehouse: str | None = None) -> DataFrame:
    """Refresh the stored report with rows received through ``t2``; a new one starts at ``t1``.

    By default ``t2`` is the latest arrival and ``t1`` thirty days earlier.
    """
    ev = _events(spark, tables_dir)
    if t2 is None:
        t2 = ev.agg(F.max("received_at")).first()[0]
    if t1 is None:
        t1 = t2 - dt.timedelta(days=30)
    wh = Warehouse(spark, warehouse or fresh_dir(spark, "delivery-report"))
    refresh_report(spark, ev, wh, t1)
    return refresh_report(spark, ev, wh, t2)


# Stateful runs ----------------------------------------------------------------------------

def _warehouse(spark: SparkSession, warehouse: str | None, name: str) -> Warehouse:
    return Warehouse(spark, warehouse or fresh_dir(spark, name))


def entity_snapshot_load(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                         states: dict | None = None) -> DataFrame:
    tenants = src.tenants(spark, tables_dir)
    resolved = acc.resolve_accounts(tenants, src.ad_accounts(spark, tables_dir)).where("matched")
    loaded = tenants.join(resolved.select("tenant_id"), "tenant_id", "left_semi")
    wh = _warehouse(spark, warehouse, "entity-load")
    return run_entity_load(spark, loaded, _pages(spark, tables_dir), wh, states)


def insights_incremental_load(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                              as_of: dt.date | None = None, lag_days: int = DEFAULT_LAG_DAYS) -> DataFrame:
    pages = _pages(spark, tables_dir)
    as_of = as_of or default_as_of(pages)
    wh = _warehouse(spark, warehouse, "insights-load")
    return run_insights_load(spark, src.tenants(spark, tables_dir), pages, wh, as_of, lag_days)


def backfill_capped_runs(spark: SparkSession, tables_dir: str, cap_days: int = DEFAULT_BACKFILL_CAP_DAYS,
                         warehouse: str | None = None, as_of: dt.date | None = None,
                         lag_days: int = DEFAULT_LAG_DAYS) -> DataFrame:
    pages = _pages(spark, tables_dir)
    as_of = as_of or default_as_of(pages)
    wh = _warehouse(spark, warehouse, "backfill")
    return run_backfill(spark, src.tenants(spark, tables_dir), pages, wh, as_of, cap_days, lag_days)


def run_load(spark: SparkSession, tables_dir: str, warehouse: str | None = None, as_of: dt.date | None = None,
             load_ads: bool = True, load_insights: bool = True, views: bool = True,
             states: dict | None = None) -> DataFrame:
    pages = _pages(spark, tables_dir)
    as_of = as_of or default_as_of(pages)
    wh = _warehouse(spark, warehouse, "run")
    return run_daily(
        spark, src.tenants(spark, tables_dir), src.ad_accounts(spark, tables_dir), pages, wh, as_of,
        load_ads, load_insights, views, states,
    )


def register_kpi_views(spark: SparkSession, tables_dir: str, enabled: bool = True) -> DataFrame:
    return run_register_views(spark, _current(spark, tables_dir, "insights"), enabled)


def sync_audit(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
               as_of: dt.date | None = None) -> DataFrame:
    """Run the daily load into a warehouse, then audit what it holds."""
    pages = _pages(spark, tables_dir)
    as_of = as_of or default_as_of(pages)
    wh = _warehouse(spark, warehouse, "audit")
    tenants = src.tenants(spark, tables_dir)
    run_daily(spark, tenants, src.ad_accounts(spark, tables_dir), pages, wh, as_of)
    return run_sync_audit(spark, wh, tenants, pages, as_of)


def history_import(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Fill gaps of the stored fact from pages that an earlier collector saved."""
    wh = _warehouse(spark, warehouse, "history-import")
    return import_history(wh, _pages(spark, tables_dir), src.recovered_pages(spark, tables_dir))


def insights_page_register(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge every landed and recovered insights page once, and tell what each one gave to the fact."""
    wh = _warehouse(spark, warehouse, "page-register")
    import_history(wh, _pages(spark, tables_dir), src.recovered_pages(spark, tables_dir))
    source = F.when(F.col("recovered"), "recovered_pages").otherwise("api_pages").alias("source_table")
    return page_contributions(wh).select(source, "*").drop("recovered")


def fact_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values in which the fact of the earlier collector's pages differs from the current one."""
    folder = fresh_dir(spark, "fact-differences")
    facts = []
    for name, read in (("recovered", src.recovered_pages), ("current", src.api_pages)):
        insights.curated_insights(read(spark, tables_dir)).write.parquet(f"{folder}/{name}")
        facts.append(spark.read.parquet(f"{folder}/{name}"))
    return differences.fact_differences(*facts)


def schema_versions(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """The type of each landed field, and the loads that widened it."""
    return refresh_schema_versions(_warehouse(spark, warehouse, "schema-versions"), _pages(spark, tables_dir))


def requested_entities(spark: SparkSession, tables_dir: str, resource: str = "ad_sets",
                       fields: Sequence[str] = ("name", "daily_budget", "bid_constraints", "targeting"),
                       states: Sequence[str] = ()) -> DataFrame:
    """Current objects of one resource with the fields and statuses that the caller asks for."""
    return entities.requested_entities(_pages(spark, tables_dir), resource, fields, states)


def lookup_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.lookup_changes(_pages(spark, tables_dir), src.lookup_responses(spark, tables_dir))


def unusable_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.unusable_lookups(_pages(spark, tables_dir), src.lookup_responses(spark, tables_dir))


def reach_any_period(spark: SparkSession, tables_dir: str, since: dt.date = dt.date(2026, 8, 10),
                     until: dt.date = dt.date(2026, 10, 20), warehouse: str | None = None) -> DataFrame:
    """Exact reach of every account, campaign, ad set and ad from ``since`` through ``until``."""
    wh = _warehouse(spark, warehouse, "reach")
    refresh_reach_summary(wh, _events(spark, tables_dir))
    return reach_of_period(wh, since, until)


def campaign_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.campaign_overlap(_events(spark, tables_dir))


def learned_lookback(spark: SparkSession, tables_dir: str, share: float = 0.95) -> DataFrame:
    return audience.learned_lookback(src.tenants(spark, tables_dir), _events(spark, tables_dir), share)


def monthly_client_report(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """The monthly report, read from stored tables; without a ``warehouse`` they are stored first."""
    if warehouse:
        tables = {name: _current(spark, tables_dir, name, warehouse) for name in ("insights", "leads")}
    else:
        tables = store_current_tables(_warehouse(spark, None, "monthly-report"), _pages(spark, tables_dir))
    accounts = src.ad_accounts(spark, tables_dir)
    return dashboards.monthly_client_report(src.tenants(spark, tables_dir), accounts, tables["insights"], tables["leads"])


def relational_export(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the curated tables as flat tables with child tables; rows per tenant and table."""
    wh = _warehouse(spark, warehouse, "relational-export")
    exported = export_relational(wh, store_current_tables(wh, _pages(spark, tables_dir)))
    return export_counts(src.tenants(spark, tables_dir), exported)


def publish_tenant_databases(spark: SparkSession, tables_dir: str, databases_dir: str | None = None) -> DataFrame:
    """Publish current tables and their child tables to one embedded database per tenant.

    Returns the rows held in each of the six main tables.
    """
    wh = _warehouse(spark, None, "publish")
    exported = export_relational(wh, store_current_tables(wh, _pages(spark, tables_dir)))
    base = databases_dir or fresh_dir(spark, "databases")
    written = run_publish(spark, src.tenants(spark, tables_dir), {name: rows for name, (rows, _) in exported.items()}, derby_url(base))
    return written.where(F.col("table_name").isin([name for name, (_, parent) in exported.items() if parent is None]))


def publish_changes(spark: SparkSession, tables_dir: str, since: dt.datetime = DEFAULT_PUBLISHED_AT,
                    databases_dir: str | None = None) -> DataFrame:
    """Send each client's database only what differs from the current tables.

    Without ``databases_dir``, new databases are first filled from the pages landed before ``since``.
    """
    wh = _warehouse(spark, None, "publish-changes")
    tenants, pages = src.tenants(spark, tables_dir), _pages(spark, tables_dir)
    url_for = derby_url(databases_dir or fresh_dir(spark, "databases"))
    if not databases_dir:
        run_publish_changes(tenants, store_current_tables(wh, pages.where(F.col("landed_at") < F.lit(since))), url_for)
    return run_publish_changes(tenants, store_current_tables(wh, pages), url_for)


# Streams ----------------------------------------------------------------------------------

def insights_stream_load(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """The insights fact kept current from landed pages as they arrive."""
    wh = _warehouse(spark, warehouse, "insights-stream")
    fact = run_insights_stream(spark, landed_files(tables_dir, "api_pages"), _pages(spark, tables_dir).schema, wh)
    return fact.select(*insights.FACT_KEY, "impressions", "clicks", "reach", "spend", "load_id")


def stream_delivery_daily(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """The daily delivery report kept current from the event stream."""
    wh = _warehouse(spark, warehouse, "delivery-stream")
    return run_delivery_stream(spark, landed_files(tables_dir, "delivery_events"), _events(spark, tables_dir).schema, wh)


def stream_attribution_daily(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Conversion attribution kept current from the event stream."""
    wh = _warehouse(spark, warehouse, "attribution-stream")
    return run_attribution_stream(spark, landed_files(tables_dir, "delivery_events"), _events(spark, tables_dir).schema, wh)
