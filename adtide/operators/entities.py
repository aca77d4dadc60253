"""Current entity snapshots: campaigns, ad sets, ads, creatives and leads.

Each entity load lands the tenant's full list of a resource. The current snapshot of a
resource is its records in the tenant's greatest entity load; records missing from it are
gone, and a load with no records of the resource leaves the tenant none. A repeated id keeps
its last record in page order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.functions.casts import cast_to, to_bigint, to_int
from adtide.schemas import CURATED_KINDS, LANDED
from adtide.sources.pages import ENTITY_RESOURCES, latest_entity_loads, page_records


def _typed(landed: Column, resource: str, fields: Sequence[str] | None = None) -> list[Column]:
    """The curated columns, or the given fields; one without a curated type stays text."""
    kinds = dict(CURATED_KINDS[resource])
    cols = []
    for name in kinds if fields is None else fields:
        kind = kinds.get(name, "str")
        c = landed[name]
        if kind == "targeting":
            c = F.when(
                c.isNotNull(),
                F.struct(
                    to_int(c["age_min"]).alias("age_min"),
                    to_int(c["age_max"]).alias("age_max"),
                    c["geo_locations"].alias("geo_locations"),
                ),
            )
        elif kind == "creative":
            c = F.when(c.isNotNull(), F.struct(to_bigint(c["id"]).alias("id")))
        elif kind != "struct":
            c = cast_to(c, kind)
        cols.append(c.alias(name))
    return cols


def snapshot_records(pages: DataFrame, resource: str, loads: DataFrame | None = None) -> DataFrame:
    """Raw records of ``resource`` in each tenant's snapshot load, with page position.

    ``loads`` (tenant_id, load_id) picks the load per tenant; by default the greatest entity
    load. The join key is one row per tenant, so AQE broadcasts it once its measured size is
    below the broadcast threshold and falls back to a shuffle join otherwise.
    """
    if resource not in ENTITY_RESOURCES:
        raise ValueError(f"not an entity resource: {resource}")
    if loads is None:
        loads = latest_entity_loads(pages)
    wanted = pages.where(F.col("resource") == resource).join(loads, ["tenant_id", "load_id"], "left_semi")
    return page_records(wanted, [resource])


def curate(records: DataFrame, resource: str, fields: Sequence[str] | None = None) -> DataFrame:
    """Type raw records of one resource and keep the last record per tenant and id.

    ``fields``, which must name ``id``, replace the curated columns.
    """
    names = [n for n, _ in CURATED_KINDS[resource]] if fields is None else list(fields)
    known = {f.name: f for f in LANDED[resource].fields}
    landed = F.from_json("record", T.StructType([known.get(n) or T.StructField(n, T.StringType()) for n in names]))
    typed = records.select(
        "tenant_id", "load_id", "page_no", "position", F.struct(*_typed(landed, resource, names)).alias("r")
    )
    last = Window.partitionBy("tenant_id", typed["r"]["id"]).orderBy(
        F.col("page_no").desc(), F.col("position").desc()
    )
    kept = typed.withColumn("_rn", F.row_number().over(last)).where((F.col("_rn") == 1) & F.col("r.id").isNotNull())
    load = ["load_id"] if fields is None else []
    return kept.select("tenant_id", *[F.col("r")[n].alias(n) for n in names], *load)


def requested_entities(pages: DataFrame, resource: str, fields: Sequence[str], states: Sequence[str] = ()) -> DataFrame:
    """The current snapshot with the requested fields, newly landed ones included.

    A field without a curated type is text as delivered, and NULL where no record has it. With
    ``states``, records without an ``effective_status`` match none.
    """
    asked = [f for f in dict.fromkeys(fields) if f not in ("tenant_id", "id")]
    hidden = [f for f in ("effective_status" if states else None, "ad_id" if resource == "leads" else None) if f and f not in asked]
    rows = curate(snapshot_records(pages, resource), resource, ["id", *asked, *hidden])
    if states:
        rows = filter_status(rows, states)
    if resource == "leads":
        rows = leads_for_ads(rows, curate(snapshot_records(pages, "ads"), "ads", ["id"]))
    return rows.select("tenant_id", "id", *asked)


def current_snapshot(pages: DataFrame, resource: str, loads: DataFrame | None = None) -> DataFrame:
    """Curated current rows of an entity resource, one per tenant and id."""
    return curate(snapshot_records(pages, resource, loads), resource)


def filter_status(df: DataFrame, states: Sequence[str] | None) -> DataFrame:
    """Keep rows whose ``effective_status`` is listed; ``None`` or ``[]`` keeps every row.

    Matching is exact; a NULL status never matches a non-empty list.
    """
    if "effective_status" not in df.columns:
        raise ValueError("status filter needs an effective_status column")
    if not states:
        return df
    return df.where(F.col("effective_status").isin(list(states)))


def leads_for_ads(leads: DataFrame, ads: DataFrame) -> DataFrame:
    """Leads whose ad is among ``ads`` of the same tenant (a semi join; NULL ad ids drop)."""
    keys = ads.select("tenant_id", F.col("id").alias("ad_id"))
    return leads.join(keys, ["tenant_id", "ad_id"], "left_semi").select(*leads.columns)


def current_entities(
    pages: DataFrame,
    states: dict[str, Sequence[str] | None] | None = None,
    records: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """All five current entity tables; ``states`` optionally filters each resource by status.

    Creatives and leads have no status, so a list for them keeps none. Leads follow the kept ads. ``records`` may hold the snapshot records of every entity
    resource already exploded (``snapshot_records_all``), so a load parses its pages once.
    """
    states = states or {}
    loads = None if records is not None else latest_entity_loads(pages)

    def snapshot(resource: str) -> DataFrame:
        if records is None:
            return current_snapshot(pages, resource, loads)
        return curate(records.where(F.col("resource") == resource), resource)

    def of_states(df: DataFrame, wanted: Sequence[str] | None) -> DataFrame:
        return filter_status(df, wanted) if "effective_status" in df.columns else df.where(F.lit(not wanted))

    out = {}
    for resource in ("campaigns", "ad_sets", "ads", "ad_creatives"):
        out[resource] = of_states(snapshot(resource), states.get(resource))
    leads = of_states(snapshot("leads"), states.get("leads"))
    out["leads"] = leads_for_ads(leads, out["ads"])
    return out


def snapshot_records_all(pages: DataFrame, loads: DataFrame | None = None) -> DataFrame:
    """Raw records of every entity resource in each tenant's snapshot load, in one pass."""
    if loads is None:
        loads = latest_entity_loads(pages)
    wanted = pages.where(F.col("resource").isin(list(ENTITY_RESOURCES))).join(
        loads, ["tenant_id", "load_id"], "left_semi"
    )
    return page_records(wanted, ENTITY_RESOURCES)
