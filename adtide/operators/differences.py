"""Comparison of two versions of a fact, from digests of days down to single values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.operators.insights import FACT_KEY

MEASURES = ("reach", "impressions", "frequency", "clicks", "unique_clicks", "ctr", "unique_ctr", "cpc", "cpm", "cpp", "spend")
_DAY = ("tenant_id", "date_start")


def day_digests(fact: DataFrame) -> DataFrame:
    """Rows and an order-independent digest of keys and measures, per tenant and day."""
    columns = [*FACT_KEY, *MEASURES]
    # NULLs are skipped by the hash, so their places are hashed too.
    nulls = reduce(lambda a, b: F.concat(a, b), [F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), nulls, *columns)).alias(f"digest_{seed}") for seed in (1, 2)]
    return fact.groupBy(*_DAY).agg(F.count("*").alias("rows"), *digests)


def fact_differences(recovered: DataFrame, current: DataFrame) -> DataFrame:
    """Each value that differs between two facts, on the days that both have.

    Days with equal digests are left out before rows are compared. Both facts are read twice, so
    they should be written tables.
    """
    sides = {"recovered": recovered, "current": current}
    days = [day_digests(fact).select(*_DAY, F.struct("rows", "digest_1", "digest_2").alias(name)) for name, fact in sides.items()]
    differing = days[0].join(days[1], list(_DAY)).where("recovered <> current").select(*_DAY)

    tagged = [fact.join(differing, list(_DAY), "left_semi").select(*FACT_KEY, F.lit(name).alias("side"), F.struct(*MEASURES).alias("row")) for name, fact in sides.items()]
    pairs = tagged[0].unionByName(tagged[1]).groupBy(*FACT_KEY).agg(
        *[F.first(F.when(F.col("side") == name, F.col("row")), ignorenulls=True).alias(name) for name in sides]
    )
    value = lambda side, name: F.col(f"{side}.{name}").cast("decimal(28,6)")
    entry = lambda kind, name, old, new: F.struct(F.lit(kind).alias("difference"), name.alias("column_name"), old.alias("recovered_value"), new.alias("current_value"))
    none, number = F.lit(None).cast("string"), F.lit(None).cast("decimal(28,6)")
    changed = [
        F.when(~value("recovered", m).eqNullSafe(value("current", m)), entry("changed", F.lit(m), value("recovered", m), value("current", m)))
        for m in MEASURES
    ]
    found = (
        F.when(F.col("current").isNull(), F.array(entry("only_recovered", none, number, number)))
        .when(F.col("recovered").isNull(), F.array(entry("only_current", none, number, number)))
        .otherwise(F.array_compact(F.array(*changed)))
    )
    return pairs.select(*FACT_KEY, F.explode(found).alias("d")).select(*FACT_KEY, "d.*")
