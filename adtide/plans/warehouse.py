"""Layout of the written state, as plain Parquet folders under one root.

- ``curated/<table>``: entity snapshots partitioned by ``tenant_id`` and ``run_id``; no run touches
  another's files;
- ``registry/snapshots``: append-only commits. The latest one names a tenant's current run of each
  table, so an empty snapshot empties the tenant without deleting files;
- ``fact/<resource>``: the merged insights fact partitioned by ``tenant_id`` and ``date_start``,
  rewritten only in touched partitions (dynamic partition overwrite);
- ``registry/applied_loads``: insights loads already merged, per tenant;
- ``staging/<run>``: merged partitions staged before they replace the fact, so the fact is never
  read and overwritten by one write;
- ``rejects``, ``quarantine``: rows and pages that cannot be used, kept apart from curated data.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adtide.session import fresh_dir


class Warehouse:
    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or fresh_dir(spark, "warehouse")).rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def new_run_id(self) -> str:
        return uuid.uuid4().hex[:16]

    def exists(self, *parts: str) -> bool:
        """Whether a Parquet table was written at this location."""
        try:
            self.spark.read.parquet(self.path(*parts))
        except AnalysisException:
            return False
        return True

    def read(self, schema: T.StructType | None, *parts: str) -> DataFrame:
        """A stored table, or an empty one of ``schema`` when nothing was written yet.

        With a schema, partition columns take its types instead of inferred ones (a tenant id
        made of digits must stay a string).
        """
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        try:
            return reader.parquet(self.path(*parts))
        except AnalysisException:
            if schema is None:
                raise
            return self.spark.createDataFrame([], schema)
