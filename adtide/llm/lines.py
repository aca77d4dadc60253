"""Line deduplication: drops lines that many documents share.

The store of known lines is a set of sorted runs of line hashes with the number of documents that
hold each line. A new batch of documents is merge-anti-joined with the runs, which leaves the lines
that still need counting, and these become a run of their own. When a level has as many runs as
``RUNS_PER_LEVEL``, they are merged into one run of the next level, so a line's counts lie in few
runs however many batches arrive. Only lines that already reached the limit are left out of a later
batch; their count can't change the verdict any more.

A line is compared by its key: white space at both ends is stripped and A-Z are lower-cased. Keys
are told apart by 128 bits of hashes. A null or empty text is one empty line. Lines with an empty
key never count as repeated. Repeated rows are documents of their own. Input columns named like an
added column are replaced. An empty table gives an empty run and loses nothing.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.llm.words import whole_text
from adtide.session import fresh_dir

#: A line that this many documents hold is dropped from all of them.
MIN_DOCUMENTS = 10
#: Runs of one level that are merged into one run of the next.
RUNS_PER_LEVEL = 4

_WHITE = " \t\n\x0b\x0c\r"
_KEY = ("key_a", "key_b")
_TEXT = ("text_a", "text_b")
_ADDED = ("n_lines", "n_dropped", "kept")


def _hashes(value: Column, names: tuple[str, str]) -> list[Column]:
    return [F.xxhash64(value).alias(names[0]), F.xxhash64(F.lit(1), value).alias(names[1])]


def line_key(line: Column) -> Column:
    """The line as it is compared."""
    bare = F.btrim(line, F.lit(_WHITE))
    plain = F.octet_length(bare) == F.char_length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


class LineRuns:
    """Counts of lines over batches of documents, kept as levelled sorted runs below ``folder``.

    ``levels`` lists the current runs by level. Pass it on to continue with the runs of an earlier
    session. Runs that were merged into others stay on disk until the folder is removed.
    """

    def __init__(self, spark: SparkSession, folder: str, min_documents: int = MIN_DOCUMENTS, levels: Iterable[Iterable[str]] = ()):
        self.spark, self.folder, self.min_documents = spark, folder, min_documents
        self.levels = [list(level) for level in levels]
        self._written = sum(map(len, self.levels))

    def _counts(self, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.parquet(*paths)

    def _paths(self) -> list[str]:
        return [path for level in self.levels for path in level]

    def _add_run(self, counts: DataFrame, level: int) -> None:
        self._written += 1
        path = f"{self.folder}/level{level}-{self._written}"
        counts.sortWithinPartitions(*_KEY).write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def add(self, docs: DataFrame, text: str = "text") -> None:
        """Counts the lines of one more batch of documents."""
        keys = F.array_distinct(F.transform(_lines(whole_text(text)), line_key))
        found = docs.select(F.explode(keys).alias("key")).where("key <> ''")
        counts = found.select(*_hashes(F.col("key"), _KEY)).groupBy(*_KEY).agg(F.count("*").alias("documents"))
        if paths := self._paths():
            settled = self._counts(paths).where(F.col("documents") >= self.min_documents)
            counts = counts.join(settled.hint("merge"), list(_KEY), "left_anti")
        self._add_run(counts, 0)
        for level, runs in enumerate(self.levels):
            if len(runs) >= RUNS_PER_LEVEL:
                merged = self._counts(runs).groupBy(*_KEY).agg(F.sum("documents").alias("documents"))
                self.levels[level] = []
                self._add_run(merged, level + 1)

    def frequent(self) -> DataFrame:
        """Hashes of the lines that enough documents hold, one row per line."""
        counts = self._counts(self._paths()).groupBy(*_KEY).agg(F.sum("documents").alias("documents"))
        return counts.where(F.col("documents") >= self.min_documents).select(*_KEY)


def _without(lines: Column, places: Column) -> Column:
    """The lines at all other places: the stretches between dropped lines, put together again."""
    ends = F.concat(F.array(F.lit(-1)), places, F.array(F.size(lines)))
    between = lambda i: F.slice(lines, F.get(ends, i) + 2, F.get(ends, i + 1) - F.get(ends, i) - 1)
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(places)), between))


def drop_lines(docs: DataFrame, frequent: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``n_lines`` (before dropping), ``n_dropped`` and ``kept``, the text of the other lines.

    Both tables of decisions are written before they are joined, so Spark knows their sizes: it
    broadcasts a small one and merges a large one.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "lines")
    frequent.write.parquet(f"{folder}/frequent")
    frequent = spark.read.parquet(f"{folder}/frequent")

    whole = whole_text(text)
    placed = docs.select(*_hashes(whole, _TEXT), F.posexplode(_lines(whole)).alias("place", "line"))
    placed = placed.select(*_TEXT, "place", *_hashes(line_key(F.col("line")), _KEY))
    dropped = placed.join(frequent, list(_KEY), "left_semi").groupBy(*_TEXT).agg(F.sort_array(F.collect_set("place")).alias("_places"))
    dropped.write.parquet(f"{folder}/dropped")
    dropped = spark.read.parquet(f"{folder}/dropped")

    own = docs.drop(*_ADDED, *_TEXT).withColumns(dict(zip(_TEXT, _hashes(whole, _TEXT))))
    # The split text goes through a one-element array, so that it is made once for all its uses.
    result = lambda lines: F.struct(
        F.size(lines).cast("long").alias("n_lines"),
        F.when(F.col("_places").isNull(), whole).otherwise(F.array_join(_without(lines, F.col("_places")), "\n")).alias("kept"),
    )
    joined = own.join(dropped, list(_TEXT), "left")
    joined = joined.withColumn("_result", F.explode(F.transform(F.array(_lines(whole)), result)))
    count = F.coalesce(F.size("_places"), F.lit(0)).cast("long")
    return joined.withColumns({"n_lines": F.col("_result.n_lines"), "n_dropped": F.when(F.col("_places").isNull(), 0).otherwise(count), "kept": F.col("_result.kept")}).drop(
        "_places", "_result", *_TEXT
    )
