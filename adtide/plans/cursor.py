"""Insights cursor, lookback start and the report-window spine of a run.

- cursor: the latest loaded ``date_start`` per tenant, or ``as_of`` minus the tenant's initial
  history when nothing is loaded yet;
- lookback start: the cursor minus the attribution lag (restated rows are re-read), never
  earlier than the 37-month retention limit; the lag applies on a first load too;
- windows: tumbling N-day report windows from the start through ``as_of``, at most
  ``ceil(cap / N)`` of them; the last may end after ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtide.functions.dates import DEFAULT_INITIAL_LOAD_DAYS, DEFAULT_LAG_DAYS, RETENTION_MONTHS, as_date


def cursor_high_water(tenants: DataFrame, fact: DataFrame, as_of) -> DataFrame:
    loaded = fact.groupBy("tenant_id").agg(F.max("date_start").alias("_max"))
    history = F.date_sub(
        as_date(as_of), F.coalesce(F.col("initial_load_days"), F.lit(DEFAULT_INITIAL_LOAD_DAYS))
    )
    return tenants.select("tenant_id", "initial_load_days").join(loaded, "tenant_id", "left").select(
        "tenant_id",
        F.coalesce(F.col("_max"), history).alias("cursor"),
        F.col("_max").isNotNull().alias("from_history"),
    )


def lookback_start(cursors: DataFrame, as_of, lag_days: int = DEFAULT_LAG_DAYS) -> DataFrame:
    back = F.date_sub(F.col("cursor"), lag_days)
    limit = F.add_months(as_date(as_of), -RETENTION_MONTHS)
    return cursors.select(
        "tenant_id", "cursor",
        F.greatest(back, limit).alias("start_date"),
        (limit > back).alias("clamped"),
    )


def report_windows(starts: DataFrame, as_of, days: int = 1, cap: int | None = None) -> DataFrame:
    """One row per tenant and window: ``window_pos``, ``since``, ``until``."""
    if days < 1:
        raise ValueError("time increment must be at least 1 day")
    span = F.datediff(as_date(as_of), F.col("start_date"))
    count = F.floor(span / F.lit(days)) + 1
    if cap is not None:
        count = F.least(count, F.lit(-(-cap // days)))
    positions = F.when((span >= 0) & (count > 0), F.sequence(F.lit(0), (count - 1).cast("int")))
    return starts.select("tenant_id", "start_date", F.explode(positions).alias("window_pos")).select(
        "tenant_id",
        F.col("window_pos").cast("int").alias("window_pos"),
        F.date_add(F.col("start_date"), F.col("window_pos") * days).alias("since"),
        F.date_add(F.col("start_date"), F.col("window_pos") * days + days - 1).alias("until"),
    )


def coverage_gaps(days: DataFrame, starts: DataFrame, as_of) -> DataFrame:
    """Runs of days without data per tenant, from its first loaded day through ``as_of``.

    ``days`` holds the loaded ``tenant_id, date_start``. ``unreachable_days`` counts the days before
    the lookback start, which the next run will not ask for.
    """
    end = as_date(as_of)
    loaded = days.select("tenant_id", "date_start").where(F.col("date_start") <= end).distinct()
    following = F.lead("date_start").over(Window.partitionBy("tenant_id").orderBy("date_start"))
    gaps = loaded.withColumn("next", F.coalesce(following, F.date_add(end, 1))).select(
        "tenant_id",
        F.date_add("date_start", 1).alias("gap_start"),
        F.date_sub("next", 1).alias("gap_end"),
        (F.datediff("next", "date_start") - 1).alias("days"),
    )
    unreachable = F.greatest(F.lit(0), F.least(F.col("days"), F.datediff("start_date", "gap_start")))
    return gaps.where("days > 0").join(starts.select("tenant_id", "start_date"), "tenant_id").select(
        "tenant_id", "gap_start", "gap_end", "days", unreachable.alias("unreachable_days")
    )
