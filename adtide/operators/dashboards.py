"""Dashboard tables joining current entities with the merged fact and leads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtide.functions.dates import utc_day
from adtide.functions.ratios import exact_ratio
from adtide.operators.accounts import resolve_accounts
from adtide.operators.entities import filter_status
from adtide.operators.nested import action_total

# Minor currency units per unit: budgets arrive in cents.
DEFAULT_MINOR_UNITS = 100


def ads_by_effective_status(ads: DataFrame, states: Sequence[str] | None = ("ACTIVE",)) -> DataFrame:
    return filter_status(ads, list(states) if states is not None else None).select(
        "tenant_id", "id", "effective_status", "name", "adset_id", "campaign_id"
    )


def ads_with_hierarchy(ads: DataFrame, ad_sets: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Ads with their ad set's and campaign's names and the campaign objective."""
    sets = ad_sets.select("tenant_id", F.col("id").alias("adset_id"), F.col("name").alias("adset_name"))
    camps = campaigns.select(
        "tenant_id", F.col("id").alias("campaign_id"), F.col("name").alias("campaign_name"), "objective"
    )
    return (
        ads.select("tenant_id", F.col("id").alias("ad_id"), F.col("name").alias("ad_name"), "adset_id",
                   "campaign_id", "effective_status")
        .join(sets, ["tenant_id", "adset_id"], "left")
        .join(camps, ["tenant_id", "campaign_id"], "left")
        .select("tenant_id", "ad_id", "ad_name", "adset_id", "adset_name", "campaign_id", "campaign_name",
                "objective", "effective_status")
    )


def hierarchy_mismatches(ads: DataFrame, ad_sets: DataFrame) -> DataFrame:
    """Ads whose ad set is missing, or whose campaign differs from the ad set's."""
    sets = ad_sets.select(
        "tenant_id", F.col("id").alias("adset_id"), F.col("campaign_id").alias("adset_campaign_id"),
        F.lit(True).alias("_found"),
    )
    joined = ads.select(
        "tenant_id", F.col("id").alias("ad_id"), "adset_id", F.col("campaign_id").alias("ad_campaign_id")
    ).join(sets, ["tenant_id", "adset_id"], "left")
    issue = F.when(F.col("_found").isNull(), "missing_adset").when(
        ~F.col("ad_campaign_id").eqNullSafe(F.col("adset_campaign_id")), "campaign_differs"
    )
    return joined.select(
        "tenant_id", "ad_id", "adset_id", "ad_campaign_id", "adset_campaign_id", issue.alias("issue")
    ).where(F.col("issue").isNotNull())


def orphan_insights(fact: DataFrame, ads: DataFrame) -> DataFrame:
    """Fact rows whose ad left the current snapshot, per tenant and ad."""
    current = ads.select("tenant_id", F.col("id").alias("ad_id"))
    return (
        fact.where(F.col("ad_id").isNotNull())
        .join(current, ["tenant_id", "ad_id"], "left_anti")
        .groupBy("tenant_id", "ad_id")
        .agg(
            F.count_distinct("date_start").alias("days"),
            F.sum("spend").cast("decimal(28,6)").alias("spend"),
            F.max("date_start").alias("last_day"),
        )
    )


def campaign_lifetime_summary(campaigns: DataFrame, fact: DataFrame) -> DataFrame:
    """One line per current campaign with lifetime totals; the fact is reduced before the join."""
    totals = fact.where(F.col("campaign_id").isNotNull()).groupBy("tenant_id", "campaign_id").agg(
        F.min("date_start").alias("first_day"),
        F.max("date_start").alias("last_day"),
        F.count_distinct("date_start").alias("days"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("spend").cast("decimal(28,6)").alias("spend"),
    )
    rows = campaigns.select(
        "tenant_id", F.col("id").alias("campaign_id"), "name", "objective", "effective_status"
    ).join(totals, ["tenant_id", "campaign_id"], "left")
    return rows.select(
        "tenant_id", "campaign_id", "name", "objective", "effective_status", "first_day", "last_day", "days",
        "impressions", "clicks", "spend",
        exact_ratio(F.col("spend"), F.col("impressions"), 4, "decimal(28,4)", factor=1000).alias("cpm"),
        exact_ratio(F.col("spend"), F.col("clicks"), 4, "decimal(28,4)").alias("cpc"),
    )


def creative_performance(fact: DataFrame, ads: DataFrame) -> DataFrame:
    """Totals per creative across the current ads that use it."""
    per_ad = fact.where(F.col("ad_id").isNotNull()).groupBy("tenant_id", "ad_id").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("spend").alias("spend"),
    )
    creative = ads.select("tenant_id", F.col("id").alias("ad_id"), F.col("creative.id").alias("creative_id"))
    rows = per_ad.join(creative, ["tenant_id", "ad_id"], "inner").groupBy("tenant_id", "creative_id").agg(
        F.count("ad_id").alias("ads"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("spend").cast("decimal(28,6)").alias("spend"),
    )
    return rows.select(
        "*",
        exact_ratio(F.col("clicks"), F.col("impressions"), 4, "decimal(28,4)", factor=100,
                    positive_divisor=True).alias("ctr_porcentaje"),
    )


def leads_daily_by_campaign(leads: DataFrame) -> DataFrame:
    return leads.groupBy(
        "tenant_id", "campaign_id", utc_day(F.col("created_time")).alias("date_start")
    ).agg(
        F.count("id").alias("leads"),
        F.count_distinct("ad_id").alias("ads"),
        F.count_distinct("form_id").alias("forms"),
    )


def cost_per_lead(campaign_day: DataFrame, leads_daily: DataFrame) -> DataFrame:
    key = ["tenant_id", "campaign_id", "date_start"]
    spend = campaign_day.where(F.col("campaign_id").isNotNull() & F.col("date_start").isNotNull()).select(
        *key, F.col("spend_total").alias("spend")
    )
    leads = leads_daily.where(F.col("campaign_id").isNotNull() & F.col("date_start").isNotNull()).select(
        *key, F.col("leads").alias("_leads")
    )
    joined = spend.join(leads, key, "full_outer").select(
        *key, "spend", F.coalesce(F.col("_leads"), F.lit(0)).alias("leads")
    )
    return joined.select(
        "*", exact_ratio(F.col("spend"), F.col("leads"), 4, "decimal(28,4)").alias("cost_per_lead")
    )


def entity_status_counts(campaigns: DataFrame, ad_sets: DataFrame, ads: DataFrame) -> DataFrame:
    parts = [
        df.select("tenant_id", F.lit(name).alias("resource"), "effective_status")
        for name, df in (("campaigns", campaigns), ("ad_sets", ad_sets), ("ads", ads))
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.groupBy("tenant_id", "resource", "effective_status").agg(F.count(F.lit(1)).alias("rows"))


def budget_pacing(campaign_day: DataFrame, campaigns: DataFrame, minor_units: int = DEFAULT_MINOR_UNITS) -> DataFrame:
    """Daily spend against the daily budget (budgets are in minor currency units)."""
    budgets = campaigns.where(F.col("daily_budget").isNotNull()).select(
        "tenant_id", F.col("id").alias("campaign_id"),
        (F.col("daily_budget").cast("decimal(28,6)") / F.lit(minor_units)).cast("decimal(28,6)").alias("budget"),
    )
    rows = campaign_day.join(budgets, ["tenant_id", "campaign_id"], "inner")
    return rows.select(
        "tenant_id", "campaign_id", "date_start", F.col("spend_total").alias("spend"), "budget",
        exact_ratio(F.col("spend_total"), F.col("budget"), 4, "decimal(28,4)").alias("pacing"),
    )


def normalize_email(c):
    """Trim Unicode white space at both ends and lower-case."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def duplicate_lead_contacts(answers: DataFrame, leads: DataFrame) -> DataFrame:
    """E-mail addresses given by two or more distinct leads of one tenant."""
    emails = answers.where(F.col("field_name") == "email").select(
        "tenant_id", "lead_id", normalize_email(F.col("value")).alias("email")
    ).where(F.col("email").isNotNull() & (F.col("email") != ""))
    created = leads.select("tenant_id", F.col("id").alias("lead_id"), "created_time")
    per_lead = emails.dropDuplicates().join(created, ["tenant_id", "lead_id"], "left")
    return (
        per_lead.groupBy("tenant_id", "email")
        .agg(
            F.count_distinct("lead_id").alias("leads"),
            F.min("created_time").alias("first_created"),
            F.max("created_time").alias("last_created"),
        )
        .where(F.col("leads") >= 2)
    )


def monthly_client_report(tenants: DataFrame, accounts: DataFrame, fact: DataFrame, leads: DataFrame) -> DataFrame:
    """Per tenant and calendar month: delivery, leads, purchases, return on spend, and the change of
    spend from the month before. The currency is that of the tenant's own ad account."""
    money = "decimal(28,6)"
    sums = {"impressions": "bigint", "clicks": "bigint", "spend": money, "leads": "bigint", "purchases": money, "purchase_value": money}
    delivered = fact.select(
        "tenant_id", F.trunc("date_start", "month").alias("month"), "impressions", "clicks", "spend", F.lit(0).alias("leads"),
        action_total(F.col("actions"), "purchase").alias("purchases"),
        action_total(F.col("action_values"), "purchase").alias("purchase_value"),
    )
    answered = leads.where(F.col("created_time").isNotNull()).select(
        "tenant_id", F.trunc(utc_day(F.col("created_time")), "month").alias("month"), F.lit(1).alias("leads")
    )
    months = delivered.unionByName(answered, allowMissingColumns=True).groupBy("tenant_id", "month").agg(
        *[F.sum(name).cast(kind).alias(name) for name, kind in sums.items()]
    )
    before = F.lag(F.struct("month", "spend")).over(Window.partitionBy("tenant_id").orderBy("month"))
    last = F.when(before["month"] == F.add_months("month", -1), before["spend"])
    months = months.withColumn("last_spend", last)

    own = resolve_accounts(tenants, accounts).where("matched").select("tenant_id", "list_position", F.col("matched_id").alias("id"))
    currencies = accounts.join(own, ["tenant_id", "list_position", "id"]).groupBy("tenant_id").agg(F.min("currency").alias("currency"))
    ratio = lambda n, d: exact_ratio(n, d, 4, "decimal(28,4)")
    return months.join(tenants.select("tenant_id", "client_name"), "tenant_id").join(currencies, "tenant_id", "left").select(
        "tenant_id", "month", "client_name", "currency", *sums,
        ratio(F.col("purchase_value"), F.col("spend")).alias("roas"),
        ratio(F.col("spend") - F.col("last_spend"), F.col("last_spend")).alias("spend_change"),
    )
