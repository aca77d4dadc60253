"""Mixing sources to target weights by systematic sampling.

Each source's target is its share of the mix by weight, limited to a number of passes over the
source; what a limit cuts off goes to the other sources by weight. Within a source every document
expects the same number of copies (target / source size). The expectations are summed in a fixed
order, shifted by one random offset per source, and a document is emitted once for each integer
that its stretch of the sum crosses.

Documents are ordered by size class, then size, so each stretch of the sum takes large and small
documents alike and the words taken stay near the target. The running sum is built in two steps,
over small cells and within them, so no task holds a whole source.

A null text has size 0. Sources are ordered by code point with null last. Equal rows are
interchangeable. An empty table, or one without words, gives no copies. Input columns named like
an added column are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtide.llm.words import whole_text, word_count

#: Weights by rank of the source, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix in percent of all words, and passes over one source at most.
MIX_PERCENT = 150
MAX_PASSES = 2
#: Size classes per doubling of the size, and cells into which hashing splits each class.
CLASSES_PER_DOUBLING = 4
CELLS_PER_CLASS = 16

_ADDED = ("size", "source_size", "target", "copies", "taken")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, mix_percent: int = MIX_PERCENT, max_passes: int = MAX_PASSES) -> DataFrame:
    """Targets for ``source, source_size``, one row per source.

    Sources reach their limit in order of limit per weight, so running sums in that order show
    which are limited and what one unit of weight gives the rest. The windows hold one row per
    source of the mix, never documents.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    pattern = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.get(pattern, (F.row_number().over(by_name) - 1) % len(weights)))
    limit = F.col("source_size") * float(max_passes)
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    wanted = F.sum("source_size").over(everything) * (mix_percent / 100)
    unit = (wanted - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    shared = ranked.withColumn("unit", unit).withColumn("limited", limit <= F.col("unit") * F.col("weight"))
    rest = F.min(F.when(~F.col("limited"), F.struct(limit / F.col("weight"), F.col("unit")))).over(everything)["unit"]
    return shared.withColumn("rest", rest).select(
        "source", "source_size", F.when(F.col("limited"), limit).otherwise(F.col("rest") * F.col("weight")).alias("target")
    )


def mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", seed: int = 17) -> DataFrame:
    """Adds ``size, source_size, target, copies, taken`` to every document."""
    size_class = F.floor(F.log2(F.col("size") + 1) * CLASSES_PER_DOUBLING).cast("int")
    sized = docs.drop(*_ADDED).withColumn("size", word_count(whole_text(text)))
    sized = sized.withColumns({"_class": size_class, "_cell": F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(CELLS_PER_CLASS)).cast("int")})

    cells = sized.groupBy(F.col(source).alias("source"), F.col("_class").alias("class"), F.col("_cell").alias("cell")).agg(
        F.count("*").alias("n"), F.sum("size").alias("words")
    )
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")))
    in_order = Window.partitionBy("source").orderBy("class", "cell").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), F.col("source")), F.lit(1 << 40)) / float(1 << 40)
    placed = cells.withColumn("before", F.coalesce(F.sum("n").over(in_order), F.lit(0))).withColumn("offset", offset)
    placed = placed.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).select(
        F.struct("source", "class", "cell").alias("_at"), F.struct("before", "offset", "source_size", "target").alias("_plan")
    )

    own = F.struct(F.col(source).alias("source"), F.col("_class").alias("class"), F.col("_cell").alias("cell"))
    row = F.row_number().over(Window.partitionBy(source, "_class", "_cell").orderBy("size", key))
    numbered = sized.withColumn("_row", row).join(placed, own.eqNullSafe(F.col("_at")))
    rate = F.coalesce(F.try_divide(F.col("_plan.target"), F.col("_plan.source_size")), F.lit(0.0))
    reach = lambda rows: F.floor(F.col("_plan.offset") + rate * rows)
    last = F.col("_plan.before") + F.col("_row")
    return (
        numbered.withColumn("copies", (reach(last) - reach(last - 1)).cast("int"))
        .withColumns({"source_size": F.col("_plan.source_size"), "target": F.col("_plan.target"), "taken": F.col("copies") * F.col("size")})
        .drop("_class", "_cell", "_row", "_at", "_plan")
    )


def emit(mixed: DataFrame) -> DataFrame:
    """One row per copy that the mix takes, without the added columns."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).drop("_copy", *_ADDED)
