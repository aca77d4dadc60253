"""Named corpus queries: each applies one operator to its whole table and returns digests or counts.

Every query takes the session and the folder of the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.llm import alignment, bpe, extraction, licences, lines, mixing, neardup, personal, phrases, quality, repeats, topk, warc
from adtide.llm.words import whole_text
from adtide.session import fresh_dir
from adtide.sources.tables import read_table

#: File in the tokenizer folder with the ranks used for the token counts.
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Files there with the two tokenizers that are aligned.
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file in the given folder, or in the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ranks_path(folder: str | None = None) -> str:
    """The rank file in the tokenizer folder."""
    return tokenizer_path(RANKS_FILE, folder)


def _sha256(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per document, with digests of the ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents")
    encoded = docs.select("doc_id", bpe.encode_text(spark, ranks_path(), F.col("text")).alias("ids"))
    decoded = encoded.withColumn("decoded", bpe.decode_ids(spark, ranks_path(), F.col("ids")))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best others, by inner product in 64ths, of every twentieth vector."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = read_table(spark, tables_dir, "embeddings").where(topk.usable(F.col("embedding"))).select("vec_id", whole.alias("vector"))
    best = topk.top_k(vectors, F.col("vec_id") % 20 == 0, 20, "vec_id")
    return best.withColumnRenamed("id", "vec_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a weighted mix of all sources takes of each document."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    path = fresh_dir(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return neardup.group_near_duplicates(read_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and the verdict on each document, given its source's record."""
    docs = read_table(spark, tables_dir, "documents")
    counted = quality.count_rules(docs).select("doc_id", "source", *quality.COUNTS).checkpoint()
    return quality.judge(counted).select("doc_id", *quality.COUNTS, "base_failed", "kept", "n_failed", "host_rate")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract_pages(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when every passage of 400 bytes that recurs is removed."""
    docs = read_table(spark, tables_dir, "documents")
    whole = whole_text()
    own = docs.select("doc_id", F.octet_length(whole).cast("long").alias("n_bytes"), _sha256(whole).alias("whole_sha256"), repeats.text_id(whole).alias("id"))
    cut = repeats.repeated_passages(docs).select("id", "n_removed", "n_spans", _sha256(F.col("kept")).alias("kept_sha256"))
    zero = F.lit(0).cast("bigint")
    return own.join(cut, "id", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", zero).alias("n_removed"),
        F.coalesce("n_spans", zero).alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"),
    )


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence families named in each document."""
    found = licences.scan_licences(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "licences", "n_notices", "n_unknown", "best_probability")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in each document, as counts and positions."""
    found = personal.find_personal_data(read_table(spark, tables_dir, "documents")).select("doc_id", "pii_spans")
    spans = F.col("pii_spans")
    base = [kind.name for kind in personal.BASE_KINDS]
    return found.select(
        "doc_id",
        *[personal.count_kind(spans, kind).alias(f"n_{kind}") for kind in base],
        _sha256(personal.spans_text(F.filter(spans, lambda s: s["kind"].isin(base)))).alias("base_sha256"),
        personal.spans_text(spans).alias("spans"),
    )


def table_batches(spark: SparkSession, tables_dir: str, name: str, count: int) -> list[DataFrame]:
    """The table in up to ``count`` batches of whole files, as if it had arrived in so many loads."""
    files = sorted(read_table(spark, tables_dir, name).inputFiles())
    return [spark.read.parquet(*files[i::count]) for i in range(min(count, len(files)))]


def shared_lines(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """What each document loses when lines that ten documents share are dropped."""
    runs = lines.LineRuns(spark, fresh_dir(spark, "line-runs"))
    for batch in table_batches(spark, tables_dir, "documents", batches):
        runs.add(batch)
    kept = lines.drop_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"), runs.frequent())
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256(F.col("kept")).alias("kept_sha256"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers cover each other in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return alignment.align(docs, *map(tokenizer_path, ALIGNED_FILES))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 most telling phrases of each language."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"), 2000)
