"""Capped backfill: repeat day-capped insights runs from an empty fact until every tenant is current.

Each round covers, per tenant, the days from its start through the earlier of start + cap - 1
and as_of, and merges the landed records dated in them (newest load wins). The next round
starts at the last covered day minus the lag, so restated days are re-read. The last covered day
of every tenant is stored after each round, so a stopped backfill resumes where it left off, and a
run on a later day goes on from there, with tenants that are new since. A
cap of at most lag + 1 days could never advance and is refused.

Rounds are sequential by definition; each round is one Spark job over all tenants at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.functions.dates import DEFAULT_LAG_DAYS
from adtide.operators.insights import valid_records
from adtide.plans.cursor import cursor_high_water, lookback_start
from adtide.plans.insights_load import as_stored, latest_stored, read_fact, within_days
from adtide.plans.warehouse import Warehouse


def _last_round(wh: Warehouse, *state_dir: str) -> int | None:
    """The last round whose covered days were stored, or None before the first."""
    state = T.StructType([T.StructField("tenant_id", T.StringType()), T.StructField("round", T.IntegerType())])
    return wh.read(state, *state_dir).agg(F.max("round")).first()[0]


def backfill_capped_runs(
    spark: SparkSession,
    tenants: DataFrame,
    pages: DataFrame,
    wh: Warehouse,
    as_of: dt.date,
    cap_days: int,
    lag_days: int = DEFAULT_LAG_DAYS,
    resource: str = "insights",
) -> DataFrame:
    """Run capped rounds until all tenants are current; one row per tenant.

    Columns: tenant_id, rounds, fact_rows, spend_total (of the final fact).
    """
    if cap_days <= lag_days + 1:
        raise ValueError(f"cap of {cap_days} days cannot advance past a {lag_days}-day lookback")
    # parsed once; every round reads only the days it covers
    records_dir = ("backfill", "staging", f"records-{wh.new_run_id()}")
    typed = as_stored(valid_records(pages, resource), resource)
    schema = typed.schema
    typed.hint("rebalance", "date_start").write.partitionBy("date_start").parquet(wh.path(*records_dir))
    records = wh.read(schema, *records_dir)
    fact_path = ("backfill", "fact", resource)
    state_dir = ("backfill", "state")

    empty = read_fact(wh, resource, schema).limit(0)
    first = lookback_start(cursor_high_water(tenants, empty, as_of), as_of, lag_days).select(
        "tenant_id", F.col("start_date").alias("first_start"), F.lit(None).cast("date").alias("covered"), F.lit(0).cast("bigint").alias("rounds")
    )
    round_no = _last_round(wh, *state_dir)
    if round_no is None:
        round_no = 0
        first.write.mode("overwrite").parquet(wh.path(*state_dir, f"round={round_no}"))
    else:
        state = spark.read.parquet(wh.path(*state_dir, f"round={round_no}"))
        added = first.join(state, "tenant_id", "left_anti")
        if not added.isEmpty():
            round_no += 1
            state.unionByName(added).write.mode("overwrite").parquet(wh.path(*state_dir, f"round={round_no}"))
    while True:
        state = spark.read.parquet(wh.path(*state_dir, f"round={round_no}"))
        start = F.when(F.col("covered").isNull(), F.col("first_start")).otherwise(F.date_sub("covered", lag_days))
        active = state.withColumn("next_start", start).where(
            (F.col("next_start") <= F.lit(as_of)) & F.coalesce(F.col("covered") < F.lit(as_of), F.lit(True))
        )
        if active.isEmpty():
            break
        window = active.select(
            "tenant_id", F.col("next_start").alias("_since"),
            F.least(F.date_add("next_start", cap_days - 1), F.lit(as_of)).alias("_until"),
        )
        days = window.agg(F.min("_since"), F.max("_until")).first()
        batch = records.where(F.col("date_start").between(*days)).join(window, "tenant_id").where(
            F.col("date_start").between(F.col("_since"), F.col("_until"))
        ).select(*schema.names)
        stored = wh.read(schema, *fact_path)
        touched = batch.select("tenant_id", "date_start").distinct()
        previous = within_days(stored, touched).join(touched, ["tenant_id", "date_start"], "left_semi")
        merged = latest_stored(previous.unionByName(batch), resource).select(*schema.names)
        stage = wh.path("backfill", "staging", f"round={round_no + 1}")
        merged.write.mode("overwrite").parquet(stage)
        (
            spark.read.parquet(stage)
            .hint("rebalance", "tenant_id", "date_start")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("tenant_id", "date_start")
            .parquet(wh.path(*fact_path))
        )
        advanced = state.join(window, "tenant_id", "left").select(
            "tenant_id", "first_start", F.coalesce("_until", "covered").alias("covered"),
            (F.col("rounds") + F.when(F.col("_until").isNotNull(), 1).otherwise(0)).alias("rounds"),
        )
        round_no += 1
        advanced.write.mode("overwrite").parquet(wh.path(*state_dir, f"round={round_no}"))

    final_state = spark.read.parquet(wh.path(*state_dir, f"round={round_no}"))
    totals = wh.read(schema, *fact_path).groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("spend").cast("decimal(28,6)").alias("spend_total")
    )
    return final_state.join(totals, "tenant_id", "left").select(
        "tenant_id", "rounds",
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
        "spend_total",
    )
