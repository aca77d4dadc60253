"""Landed API pages: validity, superseded copies, and records in page order.

A landed page is one HTTP response body ``{"data": [record, ...], "paging": {...}}``.
The same page (tenant, resource, load, page number) may land more than once: exact repeats,
and truncated copies next to good ones. The usable copy of a page is its valid copy with the
latest ``landed_at``; every other row is quarantined as ``malformed`` (not a JSON object with a
``data`` array) or ``duplicate``. Records keep ``(page_no, position)`` order, so page size
never changes the records a load yields.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENTITY_RESOURCES = ("campaigns", "ad_sets", "ads", "ad_creatives", "leads")
INSIGHT_RESOURCES = ("insights", "insights_country")
PAGE_KEY = ("tenant_id", "resource", "load_id", "page_no")

_REQUEST = T.StructType(
    [
        T.StructField("level", T.StringType()),
        T.StructField("time_increment", T.StringType()),
        T.StructField("since", T.StringType()),
        T.StructField("until", T.StringType()),
    ]
)


def _only(pages: DataFrame, resources: Iterable[str] | None) -> DataFrame:
    if resources is None:
        return pages
    return pages.where(F.col("resource").isin(list(resources)))


def _data(body: Column, record: T.DataType) -> Column:
    """The ``data`` list of a body that is one JSON object and nothing else, NULL otherwise.

    Read as the only element of a list, so that text after the object is an error too. The
    parsed list is passed on through a one-element array, which keeps Spark from parsing again
    for each use.
    """
    page = T.StructType([T.StructField("data", T.ArrayType(record))])
    read = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(page))
    return F.get(F.transform(F.array(read), lambda found: F.when(F.size(found) == 1, found[0]["data"])), F.lit(0))


def _records(body: Column, record: T.DataType) -> Column:
    """The page's records, typed in the same parse.

    A record that isn't an object voids a typed list, so only then is the page read as text and
    each record typed by itself.
    """
    if isinstance(record, T.StringType):
        return _data(body, record)
    one_by_one = F.transform(_data(body, T.StringType()), lambda text: F.from_json(text, record))
    return F.coalesce(_data(body, record), one_by_one)


def ranked_pages(
    pages: DataFrame, resources: Iterable[str] | None = None, record: T.DataType = T.StringType()
) -> DataFrame:
    """Every landed page row with ``records`` (NULL when malformed), ``valid`` and ``copy_rank``.

    ``copy_rank`` is 1 for the copy a page's records come from: valid before invalid, then the
    latest ``landed_at``. The window shuffles on the page key only, which never skews: a page
    has a handful of copies at most.
    """
    parsed = _only(pages, resources).select(
        *PAGE_KEY,
        "landed_at",
        "request",
        F.length("body").alias("body_length"),
        _records(F.col("body"), record).alias("records"),
        F.xxhash64("body").alias("_body_hash"),
    )
    parsed = parsed.withColumn("valid", F.col("records").isNotNull())
    order = Window.partitionBy(*PAGE_KEY).orderBy(
        F.col("valid").desc(), F.col("landed_at").desc(), F.col("_body_hash")
    )
    return parsed.withColumn("copy_rank", F.row_number().over(order)).drop("_body_hash")


def used_pages(
    pages: DataFrame, resources: Iterable[str] | None = None, record: T.DataType = T.StringType()
) -> DataFrame:
    """The one usable copy of each page."""
    return ranked_pages(pages, resources, record).where(F.col("valid") & (F.col("copy_rank") == 1))


def page_records(
    pages: DataFrame, resources: Iterable[str] | None = None, record: T.DataType = T.StringType()
) -> DataFrame:
    """One row per record of the usable pages: page key, ``position`` and ``record``.

    Records are JSON text unless ``record`` names the type to read them as. An empty page yields no rows. ``since``/``until`` come from the page's report request
    (NULL for entity pages).
    """
    used = used_pages(pages, resources, record)
    request = F.from_json("request", _REQUEST)
    return used.select(
        *PAGE_KEY,
        "landed_at",
        request["since"].alias("since"),
        request["until"].alias("until"),
        F.posexplode("records").alias("position", "record"),
    )


def copy_records(
    pages: DataFrame, resources: Iterable[str] | None = None, record: T.DataType = T.StringType()
) -> DataFrame:
    """Records of every landed copy of a page, with the copy's digest, for a choice made later.

    One row per record, and one with a NULL ``position`` for a copy without any; ``records`` is
    the copy's number of records, NULL when it is malformed. Copies aren't compared here, so page
    contents are read where they lie and never shuffled.
    """
    request = F.from_json("request", _REQUEST)
    parsed = _only(pages, resources).select(
        *PAGE_KEY,
        "landed_at",
        F.sha2(F.col("body").cast("binary"), 256).alias("body_sha256"),
        F.length("body").cast("int").alias("body_length"),
        request["since"].alias("since"),
        request["until"].alias("until"),
        _records(F.col("body"), record).alias("found"),
    )
    count = F.when(F.col("found").isNotNull(), F.size("found")).cast("long")
    return parsed.select("*", count.alias("records"), F.posexplode_outer("found").alias("position", "record")).drop("found")


def quarantined_pages(pages: DataFrame, resources: Iterable[str] | None = None) -> DataFrame:
    """Landed page rows that are not used, with the reason: ``malformed`` or ``duplicate``."""
    ranked = ranked_pages(pages, resources)
    return ranked.where(~F.col("valid") | (F.col("copy_rank") > 1)).select(
        *PAGE_KEY,
        "landed_at",
        F.when(F.col("valid"), F.lit("duplicate")).otherwise(F.lit("malformed")).alias("reason"),
        F.col("body_length").cast("int").alias("body_length"),
    )


def latest_entity_loads(pages: DataFrame) -> DataFrame:
    """Each tenant's greatest entity load id: the load its current snapshots come from.

    Reads only key columns, so the body is never scanned for it. One row per tenant.
    """
    return (
        pages.where(F.col("resource").isin(list(ENTITY_RESOURCES)))
        .groupBy("tenant_id")
        .agg(F.max("load_id").alias("load_id"))
    )
