"""Quality rules judged with the record of each document's host.

Rules are counted per document, their failures summed per host, and each host's failure rate is
shrunk towards the corpus by a beta prior fitted to all hosts, so that a host with few documents
is not judged by chance. The verdicts join back to the documents: where a host fails often, one
failed rule is enough to reject a document; elsewhere a single failure is taken as chance and two
are needed. A document that fails no rule is always kept, whatever its host.

Null texts are empty and fail the base rule. Null hosts are one host. Repeated rows are judged
alike. Input columns named like an added column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.llm.words import whole_text, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Symbols per hundred words, duplicate lines per hundred words, and mean word length allowed.
MAX_SYMBOL_PERCENT = 10
MAX_DUPLICATE_LINE_PERCENT = 3
WORD_LENGTH = (2, 20)
#: Shrunk failure rate from which a host's documents are held to every rule.
STRICT_FROM = 0.05

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_ADDED = (*COUNTS, "base_failed", "n_failed", "kept", "host_rate")


def _repeated_words(tokens: Column) -> Column:
    """Words inside a three-word window that occurs at least twice in the text.

    Windows are sorted by hash with their positions; equal neighbours repeat. Their positions,
    sorted again, add up to the words covered.
    """
    windows = F.when(
        F.size(tokens) > 3,
        F.sort_array(
            F.transform(
                F.sequence(F.lit(1), F.size(tokens) - 2),
                lambda i: F.struct(F.xxhash64(F.get(tokens, i - 1), F.get(tokens, i), F.get(tokens, i + 1)).alias("h"), i.alias("i")),
            )
        ),
    ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))

    def repeats(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

    positions = F.flatten(F.transform(F.array(windows), repeats))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
    step = lambda done, i: F.struct(i.alias("last"), (done["n"] + F.least(F.lit(3), i - done["last"])).alias("n"))
    return F.aggregate(positions, start, step, lambda done: done["n"])


def count_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the counts that the rules use, computed over each whole text."""
    whole = whole_text(text)
    tokens = words(whole)
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(t: Column) -> Column:
        return F.struct(
            F.size(t).cast("long").alias("n_words"),
            F.length(F.array_join(t, "")).cast("long").alias("word_chars"),
            _repeated_words(t).cast("long").alias("n_repeat_words"),
        )

    counted = F.transform(F.array(tokens), counts)[0]
    repeated_lines = F.transform(F.array(lines), lambda a: F.size(a) - F.size(F.array_distinct(a)))[0]
    kept = docs.drop(*_ADDED).withColumns(
        {
            "_counted": counted,
            "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": repeated_lines.cast("long"),
        }
    )
    return kept.withColumns({c: F.col("_counted")[c] for c in ("n_words", "word_chars", "n_repeat_words")}).drop("_counted")


def _failures() -> tuple[Column, Column]:
    n = F.col("n_words")
    base = (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n)
    further = [
        100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * n,
        100 * F.col("n_dup_lines") > MAX_DUPLICATE_LINE_PERCENT * n,
        (F.col("word_chars") < WORD_LENGTH[0] * n) | (F.col("word_chars") > WORD_LENGTH[1] * n),
    ]
    return base, sum((f.cast("int") for f in further), base.cast("int"))


def host_rates(judged: DataFrame, host: str = "source") -> DataFrame:
    """Per host: documents, failing documents, and the failure rate shrunk by the beta prior.

    The prior has the mean of all documents and the spread between hosts beyond what chance
    explains. With one host, or no such spread, every host gets the corpus rate.
    """
    hosts = judged.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n"), F.sum((F.col("n_failed") > 0).cast("long")).alias("failed")
    )
    rate = F.col("failed") / F.col("n")
    prior = hosts.agg(
        F.sum("failed").alias("f"), F.sum("n").alias("n"), F.count("*").alias("hosts"), F.sum(F.col("n") * rate * rate).alias("squares")
    )
    mean = F.try_divide(F.col("f"), F.col("n"))
    spread = F.try_divide(F.col("squares"), F.col("n")) - mean * mean
    chance = mean * (1 - mean) * F.try_divide(F.col("hosts"), F.col("n"))
    strength = F.least(F.lit(1e6), F.greatest(F.lit(1.0), F.coalesce(F.try_divide(mean * (1 - mean), F.greatest(spread - chance, F.lit(1e-9))), F.lit(1.0))))
    fitted = prior.select(F.struct(F.coalesce(mean, F.lit(0.0)).alias("mean"), strength.alias("strength"))).scalar()
    return hosts.withColumn("prior", fitted).select(
        "host",
        "n",
        "failed",
        ((F.col("failed") + F.col("prior.mean") * F.col("prior.strength")) / (F.col("n") + F.col("prior.strength"))).alias("host_rate"),
    )


def judge(counted: DataFrame, host: str = "source") -> DataFrame:
    """Adds ``base_failed``, ``n_failed``, ``host_rate`` and ``kept`` to counted documents."""
    base, failed = _failures()
    judged = counted.withColumns({"base_failed": base, "n_failed": failed})
    verdicts = host_rates(judged, host).select(F.col("host").alias("_host"), "host_rate")
    allowed = F.when(F.col("host_rate") >= STRICT_FROM, 0).otherwise(1)
    joined = judged.join(verdicts, F.col(host).eqNullSafe(F.col("_host")), "left").drop("_host")
    return joined.withColumn("kept", ~F.col("base_failed") & (F.col("n_failed") <= allowed))
