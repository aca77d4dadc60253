"""The daily insights fact: typing, quarantine of bad records, and the keyed merge.

Landed insights records are typed column by column. A record enters the fact only when its
``date_start`` is present, every present scalar casts, and the date lies inside the window
its page's report request asked for; otherwise it goes to the rejects with the first failing
column. The fact's key is (tenant, campaign, ad set, ad, date_start), NULL ids comparing equal;
among records of one key the newest load wins, and within a load the last record in page order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.functions.casts import cast_to, to_date
from adtide.schemas import (
    ACTION_LISTS,
    ATTRIBUTION_WINDOWS,
    DIMENSION_FIELDS,
    INSIGHT_ADDED,
    INSIGHT_DIMENSIONS,
    INSIGHT_IDS,
    INSIGHT_SCALARS,
    LANDED_INSIGHT,
    PRESET_RESOURCES,
)
from adtide.sources.pages import INSIGHT_RESOURCES, copy_records, page_records

FACT_KEY = ("tenant_id", "campaign_id", "adset_id", "ad_id", "date_start")
_CHECKED = INSIGHT_SCALARS + INSIGHT_ADDED
_KINDS = dict(_CHECKED)
# Output column order of the fact (before breakdown dimensions are inserted).
FACT_COLUMNS = (
    ["tenant_id"]
    + [n for n, _ in INSIGHT_SCALARS]
    + list(ACTION_LISTS)
    + [n for n, _ in INSIGHT_ADDED]
    + ["load_id"]
)


def _typed_actions(raw: Column) -> Column:
    def entry(a: Column) -> Column:
        return F.struct(
            a["action_type"].alias("action_type"),
            a["value"].try_cast("decimal(18,6)").alias("value"),
            *[a[w].try_cast("decimal(18,6)").alias(w) for w in ATTRIBUTION_WINDOWS],
        )

    return F.transform(raw, entry)


def _faults(raw: Column, typed: dict[str, Column], since: Column, until: Column) -> list[Column]:
    """What can keep a record out of a fact, the deciding fault first; NULL where it is fine.

    Each is a struct (failed_column, reason, raw_value).
    """
    def fault(found: Column, name: str, reason: str, value: Column) -> Column:
        return F.when(found, F.struct(F.lit(name).alias("failed_column"), F.lit(reason).alias("reason"), value.alias("raw_value")))

    since_d, until_d = to_date(since), to_date(until)
    day = typed["date_start"]
    outside = (since_d.isNotNull() & (day < since_d)) | (until_d.isNotNull() & (day > until_d))
    return [
        fault(raw["date_start"].isNull(), "date_start", "missing", F.lit(None).cast("string")),
        *[fault(raw[name].isNotNull() & value.isNull(), name, "bad_value", raw[name]) for name, value in typed.items()],
        fault(outside, "date_start", "outside_window", raw["date_start"]),
    ]


def _landed(pages: DataFrame, resource: str, fields: Sequence[str], read: Callable = page_records) -> DataFrame:
    """Records of an insights resource as ``raw`` structs of the key and ``fields``, as landed."""
    if resource not in INSIGHT_RESOURCES:
        raise ValueError(f"not an insights resource: {resource}")
    known = {f.name: f for f in LANDED_INSIGHT.fields}
    names = dict.fromkeys([*FACT_KEY[1:], *fields, *INSIGHT_DIMENSIONS[resource]])
    record = T.StructType([known.get(n) or T.StructField(n, T.StringType()) for n in names])
    raw = F.col("record")
    for name in INSIGHT_IDS:  # absent ids may be landed as "no_<column>"
        raw = raw.withField(name, F.nullif(F.col("record")[name], F.lit(f"no_{name}")))
    return read(pages, [resource], record).withColumn("raw", raw).drop("record")


def typed_records(pages: DataFrame, resource: str = "insights", measures: Sequence[str] | None = None) -> DataFrame:
    """Every landed record of an insights resource, typed, with its ``reject`` (NULL if valid).

    Columns: page key, position, landing time, fact columns, breakdown dimensions and ``reject``.
    ``measures`` reads only the key and those fields, so that no other value can reject a record;
    fields without a type of their own stay text.
    """
    wanted = [*_KINDS, *ACTION_LISTS] if measures is None else [*FACT_KEY[1:], *measures]
    return _typed(_landed(pages, resource, wanted), resource, wanted)


def typed_copies(pages: DataFrame, resource: str = "insights") -> DataFrame:
    """The same for the records of every landed copy of a page, whichever will be used.

    Adds the copy's digest, length and number of records. A copy without records is one row
    without a ``position``.
    """
    wanted = [*_KINDS, *ACTION_LISTS]
    return _typed(_landed(pages, resource, wanted, copy_records), resource, wanted, "body_sha256", "body_length", "records")


def _typed(landed: DataFrame, resource: str, wanted: list[str], *copy: str) -> DataFrame:
    r = F.col("raw")
    typed = {name: cast_to(r[name], kind) for name, kind in _CHECKED if name in wanted}
    lists = [name for name in ACTION_LISTS if name in wanted]
    texts = [name for name in dict.fromkeys(wanted) if name not in typed and name not in lists]
    return landed.select(
        "tenant_id",
        "resource",
        "load_id",
        "page_no",
        "position",
        "landed_at",
        *copy,
        *[value.alias(name) for name, value in typed.items()],
        *[_typed_actions(r[name]).alias(name) for name in lists],
        *[r[name].alias(name) for name in [*texts, *INSIGHT_DIMENSIONS[resource]]],
        F.when(F.col("position").isNotNull(), F.coalesce(*_faults(r, typed, F.col("since"), F.col("until")))).alias("reject"),
    )


def record_faults(pages: DataFrame) -> DataFrame:
    """Every fault of each rejected record, numbered from the one that decides the rejection."""
    r = F.col("raw")
    typed = {name: cast_to(r[name], kind) for name, kind in _CHECKED}
    parts = []
    for resource in INSIGHT_RESOURCES:
        faults = F.array_compact(F.array(*_faults(r, typed, F.col("since"), F.col("until"))))
        found = _landed(pages, resource, list(_KINDS)).select(
            "tenant_id", "resource", "load_id", "page_no", F.col("position").cast("int").alias("position"),
            F.posexplode(faults).alias("fault_no", "fault"),
        )
        parts.append(found.withColumn("fault_no", F.col("fault_no") + 1).select("*", "fault.*").drop("fault"))
    return parts[0].unionByName(parts[1])


def rejects(pages: DataFrame) -> DataFrame:
    """Landed insights records that cannot enter a fact, with the failing column and reason."""
    parts = [
        typed_records(pages, res)
        .where(F.col("reject").isNotNull())
        .select(
            "tenant_id", "resource", "load_id", "page_no",
            F.col("position").cast("int").alias("position"),
            "reject.failed_column", "reject.reason", "reject.raw_value",
        )
        for res in INSIGHT_RESOURCES
    ]
    return parts[0].unionByName(parts[1])


def valid_records(pages: DataFrame, resource: str = "insights", measures: Sequence[str] | None = None) -> DataFrame:
    """Typed records that may enter the fact, still carrying load, page and position."""
    return typed_records(pages, resource, measures).where(F.col("reject").isNull()).drop("reject", "resource")


def merge_key(resource: str = "insights") -> list[str]:
    """Fact key of a resource: the ad-day key plus the resource's breakdown dimensions."""
    return list(FACT_KEY) + list(INSIGHT_DIMENSIONS[resource])


def latest_per_key(rows: DataFrame, key: list[str], *first: Column) -> DataFrame:
    """One row per key: the greatest load_id, then the last page and position.

    Columns in ``first`` order the rows of a key before all that.

    The window partitions on the full key (ad and day), so one hot ad spreads over its days
    and the rows of a key are only its restatements.
    """
    order = Window.partitionBy(*key).orderBy(
        *first, F.col("load_id").desc(), F.col("page_no").desc(), F.col("position").desc()
    )
    return rows.withColumn("_rn", F.row_number().over(order)).where("_rn = 1").drop("_rn")


def fact_columns(resource: str = "insights") -> list[str]:
    dims = list(INSIGHT_DIMENSIONS[resource])
    cols = list(FACT_COLUMNS)
    at = cols.index("date_start") + 1
    return cols[:at] + dims + cols[at:]


def curated_insights(pages: DataFrame, resource: str = "insights") -> DataFrame:
    """The merged fact over every landed load: newest load wins per key."""
    merged = latest_per_key(valid_records(pages, resource), merge_key(resource))
    return merged.select(*fact_columns(resource))


def requested_insights(pages: DataFrame, fields: Sequence[str], preset: str = "ads_insights") -> DataFrame:
    """The merged fact with the requested fields only, new ones included.

    Dimension names among ``fields`` are ignored: the preset decides the breakdown. A field that
    the winning record lacks reads NULL, never a value of an older load.
    """
    if preset not in PRESET_RESOURCES:
        raise ValueError(f"no landed insights for preset: {preset}")
    resource = PRESET_RESOURCES[preset]
    key = merge_key(resource)
    measures = [f for f in dict.fromkeys(fields) if f not in DIMENSION_FIELDS and f not in key]
    return latest_per_key(valid_records(pages, resource, measures), key).select(*key, *measures)


def totals_as_of(pages: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Daily totals of the fact as it stood at ``cutoff`` (UTC), beside today's.

    ``changed_rows`` counts the day's keys that only one of the facts has, or whose values differ.
    """
    values = ("impressions", "clicks", "spend")
    moment = F.lit(cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=dt.timezone.utc))
    facts = {"then": curated_insights(pages.where(F.col("landed_at") < moment)), "now": curated_insights(pages)}
    then, now = (fact.select(*FACT_KEY, F.struct(*values).alias("row"), F.lit(name).alias("fact")) for name, fact in facts.items())
    rows = then.unionByName(now).groupBy(*FACT_KEY).agg(
        *[F.max(F.when(F.col("fact") == name, F.col("row"))).alias(name) for name in facts]
    )
    return rows.groupBy("tenant_id", "date_start").agg(
        *[F.sum(f"{name}.{v}").alias(f"{v}_{name}") for v in values for name in facts],
        F.count_if(~F.col("then").eqNullSafe(F.col("now"))).alias("changed_rows"),
    )
