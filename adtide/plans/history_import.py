"""Insights pages of two sources in one stored fact: landed ones and ones recovered from elsewhere.

The import adds what the fact lacks and changes nothing it has: rows of landed pages come before
recovered ones of the same key, whatever their load ids. Both go through the staged merge, so a
stopped run is finished by the next one, and pages already merged are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.operators.insights import merge_key, typed_copies
from adtide.plans.insights_load import PAGE, VERSION, as_stored, merge_pages, read_fact, register, used_versions
from adtide.plans.warehouse import Warehouse


def import_history(wh: Warehouse, pages: DataFrame, recovered_pages: DataFrame, resource: str = "insights") -> DataFrame:
    """The stored fact after the import, with ``recovered`` true for added rows.

    Landed pages that the fact lacks are merged first.
    """
    merge_pages(wh, pages, resource)
    merge_pages(wh, recovered_pages, resource, recovered=True)
    schema = as_stored(typed_copies(pages.limit(0), resource).withColumn("recovered", F.lit(False)), resource).schema
    columns = [*merge_key(resource), "reach", "impressions", "clicks", "spend", "load_id", "recovered"]
    return read_fact(wh, resource, schema).select(*columns)


def page_contributions(wh: Warehouse, resource: str = "insights") -> DataFrame:
    """What each merged page body gave to the stored fact, one row per body of a page.

    ``state`` is ``merged`` for the body in use, ``superseded`` for usable ones that landed before
    it, and ``unusable`` for bodies that can't be read.
    """
    landings = register(wh, resource)
    bodies = landings.groupBy(*VERSION).agg(
        F.max("landed_at").alias("landed_at"), F.sum("copies").alias("copies"), F.max("records").alias("records"), F.max("rejected").alias("rejected")
    )
    used = used_versions(landings).select(*VERSION, F.lit(True).alias("used"))
    given = wh.read(None, "fact", resource).where("load_id IS NOT NULL").groupBy(*VERSION).agg(F.count("*").alias("rows_in_fact"))
    state = F.when(F.col("records").isNull(), "unusable").when(F.col("used"), "merged").otherwise("superseded")
    of_used = lambda name: F.when(F.col("used"), F.coalesce(name, F.lit(0))).otherwise(0).cast("long").alias(name)
    return bodies.join(used, list(VERSION), "left").join(given, list(VERSION), "left").select(
        *PAGE, "body_sha256", "landed_at", "copies", state.alias("state"), "records", of_used("rejected"), of_used("rows_in_fact")
    )
