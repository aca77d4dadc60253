"""Reading landed tables as file streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FILES_PER_BATCH = 64


def landed_files(tables_dir: str, name: str) -> str:
    """Path pattern of a landed table, be it one file or a folder that files are added to."""
    return f"{tables_dir.rstrip('/')}/{name}[.]parquet"


def run_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    apply: Callable[[DataFrame, int], None],
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Applies every micro-batch of files that arrived since the checkpoint, then returns."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
