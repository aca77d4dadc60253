"""Who was reached, and how late deliveries arrive: counts of people and of days, kept small early."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtide.functions.dates import DEFAULT_LAG_DAYS, utc_day
from adtide.functions.ratios import exact_ratio


def campaign_overlap(events: DataFrame) -> DataFrame:
    """People that two campaigns of one tenant both reached.

    People who saw the same campaigns are counted together first. Pairs are then formed once for
    each such set of campaigns, not for each person, so a viewer of everything adds one set.
    """
    seen = events.where("event_type = 'impression' AND person_id IS NOT NULL")
    people = seen.groupBy("tenant_id", "person_id").agg(F.array_sort(F.collect_set("campaign_id")).alias("campaigns"))
    sets = people.groupBy("tenant_id", "campaigns").agg(F.count("*").alias("people"))
    reach = sets.select("tenant_id", F.explode("campaigns").alias("id"), "people").groupBy("tenant_id", "id").agg(F.sum("people").alias("reach"))
    first = sets.select("tenant_id", "people", "campaigns", F.posexplode("campaigns").alias("at", "campaign_a"))
    pairs = first.select("tenant_id", "people", "campaign_a", F.explode(F.expr("slice(campaigns, at + 2, size(campaigns))")).alias("campaign_b"))
    both = pairs.groupBy("tenant_id", "campaign_a", "campaign_b").agg(F.sum("people").alias("people_both"))
    for side in ("a", "b"):
        both = both.join(reach.select("tenant_id", F.col("id").alias(f"campaign_{side}"), F.col("reach").alias(f"reach_{side}")), ["tenant_id", f"campaign_{side}"])
    share = exact_ratio(F.col("people_both"), F.least("reach_a", "reach_b"), 6, "decimal(18,6)")
    return both.select("tenant_id", "campaign_a", "campaign_b", "reach_a", "reach_b", "people_both", share.alias("overlap_share"))


def learned_lookback(tenants: DataFrame, events: DataFrame, share: float = 0.95) -> DataFrame:
    """The days a tenant's next load must look back to cover ``share`` of its late events.

    Delays are whole days, so a tenant's events shrink to one count per delay, and the quantile
    over these is exact.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"not a share: {share}")
    delay = F.datediff(utc_day(F.col("received_at")), utc_day(F.col("event_time")))
    late = events.select("event_id", "tenant_id", delay.alias("delay")).where("delay >= 1").distinct()
    delays = late.groupBy("tenant_id", "delay").agg(F.count("*").alias("events"))
    up_to = Window.partitionBy("tenant_id").orderBy("delay")
    delays = delays.withColumns({"covered": F.sum("events").over(up_to), "total": F.sum("events").over(Window.partitionBy("tenant_id"))})
    enough = F.col("covered") >= F.col("total") * F.lit(Decimal(str(share)))
    lags = delays.groupBy("tenant_id").agg(
        F.first("total").alias("late_events"), F.min(F.when(enough, F.struct("delay", (F.col("total") - F.col("covered")).alias("missed")))).alias("lag")
    )
    zero = F.lit(0).cast("long")
    return tenants.select("tenant_id").join(lags, "tenant_id", "left").select(
        "tenant_id",
        F.coalesce("late_events", zero).alias("late_events"),
        F.coalesce("lag.delay", F.lit(DEFAULT_LAG_DAYS)).cast("int").alias("lag_days"),
        F.coalesce("lag.missed", zero).alias("missed_events"),
    )
