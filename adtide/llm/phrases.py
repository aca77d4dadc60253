"""Phrase collocations by dynamic itemset counting.

The corpus is dealt into shards. Words are counted from the first shard on. As soon as both shorter
phrases inside a longer one (all words but the last, all but the first) have reached the threshold,
the longer one is counted too, from the next shard on, whatever its length. Once every shard has had
its turn, the rest is counted over all shards at once: each shard makes up for the phrases that it
has not been counted for. Scanning ends when no further phrase reaches the threshold.

Between scans only bit arrays of fixed size go to the tasks: phrases that have reached the threshold
by now, and those that had when a shard was last scanned, which tell what it has been counted for.
They are Bloom filters. A false hit makes a task count a phrase that holds a rarer one; its count
stays below the threshold, so the result is exact.

Most phrases counted are rare, so counts hold a phrase's 64-bit hash and one block of text with the
phrase, not its words. At the end that block spells out each frequent phrase.

Everything is separate per language; null is the language ``und``. A null or empty text has no
words. Repeated rows count each time. An empty table gives no phrases.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtide.llm.bytehash import Rolling, mixed, slices, text_bytes
from adtide.llm.words import whole_text
from adtide.session import fresh_dir

#: Occurrences that a phrase needs, and its most words.
MIN_COUNT = 100
MAX_WORDS = 5
#: Parts into which the corpus is dealt; longer phrases can start after each.
SHARDS = 3
#: A phrase goes if a longer one around it has at least this percentage of its count.
COVERED_PERCENT = 100
#: Bits of each filter sent to the tasks (8 MB), and the bits that Spark packs into one value.
FILTER_BITS = 1 << 26
_PACKED_BITS = 1 << 15
#: Text of one block whose words are numbered together.
BLOCK_BYTES = 1 << 22
BLOCKS_PER_BUCKET = 4

_OTHER, _SPACE, _BREAK = range(3)
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b" \t")] = _SPACE
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BLOCKS = "lang string, words array<string>, codes array<int>, n_words long"
_COUNTS = "hash long, size int, block long, n long"
_NAMES = "hash long, size int, lang string, phrase string"


def _numbered(texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """The distinct words of the texts, and each text's words as numbers from 1, with 0 between pieces."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _KINDS[data] == _OTHER
    edges = inside[1:] != inside[:-1]
    edges[offsets] |= inside[offsets] & inside[offsets + 1]  # a text may end in a word and the next start with one
    start = np.flatnonzero(edges & inside[1:])
    end = np.flatnonzero(edges & inside[:-1])
    if not len(start):
        return [], np.zeros(0, np.int32)
    _, first, code = np.unique(Rolling(data).of(start, end), return_index=True, return_inverse=True)
    raw = data.tobytes()
    words = [raw[a:b].decode() for a, b in zip(start[first].tolist(), end[first].tolist())]
    breaks = np.concatenate([[0], np.cumsum(_KINDS[data] == _BREAK)])[start] + np.searchsorted(offsets, start, "right")
    new_piece = np.flatnonzero(np.diff(breaks)) + 1
    return words, np.insert(code.astype(np.int32) + 1, new_piece, 0)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, texts = batch.column(0), batch.column(1)
        for lang in pc.unique(langs).to_pylist():
            for block in slices(texts.filter(pc.equal(langs, lang)), BLOCK_BYTES):
                words, codes = _numbered(block)
                columns = [pa.array([lang], pa.string()), pa.array([words], pa.list_(pa.string())), pa.array([codes], pa.list_(pa.int32()))]
                columns.append(pa.array([np.count_nonzero(codes)], pa.int64()))
                yield pa.RecordBatch.from_arrays(columns, ["lang", "words", "codes", "n_words"])


def _packed(bits: np.ndarray) -> bytes:
    return pa.compress(bits, "zstd", asbytes=True)


def _unpacked(bits: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(bits, FILTER_BITS // 8, "zstd", asbytes=True), np.uint8)


def _holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    found = np.ones(len(hashes), bool)
    for place in (hashes % FILTER_BITS, (hashes >> np.uint64(32)) % FILTER_BITS):
        found &= (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
    return found


def _found(lang: str, words: pa.Array, codes: np.ndarray, max_words: int, reached, before) -> Iterator[tuple]:
    """Size, start and hash of a block's words, and of the phrases whose two inner phrases have reached the threshold.

    ``before`` is the filter with which the block was last scanned; phrases found then are left out.
    """
    name = np.frombuffer(f"{lang}\n".encode(), np.uint8)
    seed = Rolling(name).of(np.array([0]), np.array([len(name)]))
    data, offsets = text_bytes(words)
    own = np.zeros(len(words) + 1, np.uint64)
    own[1:] = mixed(Rolling(data).of(offsets[:-1], offsets[1:]) ^ seed)

    start = np.flatnonzero(codes)
    hashes, known = own[codes[start]], np.full(len(start), before is not None)
    yield 1, start, hashes
    for size in range(2, max_words + 1 if reached is not None else 2):
        held = _holds(reached, hashes)
        start, hashes, known = start[held], hashes[held], known[held]
        if len(start) < 2:
            return
        if before is not None:
            known[known] = _holds(before, hashes[known])
        # Both inner phrases are frequent where two held phrases start at neighbouring words.
        pair = np.flatnonzero(np.diff(start) == 1)
        known = known[pair] & known[pair + 1]
        start, hashes = start[pair], mixed(hashes[pair] + own[codes[start[pair] + size - 1]] * np.uint64(2 * size + 1))
        yield size, start[~known], hashes[~known]


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    for lang, words, codes, block, shard in zip(*(batch.column(i) for i in range(5))):
        yield lang.as_py(), words.values, codes.values.to_numpy(), block.as_py(), shard.as_py()


def _counter(count_words: bool, max_words: int, filters):
    """Counts, block by block, the phrases whose two inner phrases the first filter holds.

    The others are those with which each shard was last scanned, or a single one for all shards.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached, *before = map(_unpacked, filters.value)
        for batch in batches:
            for lang, words, codes, block, shard in _rows(batch):
                for size, _, hashes in _found(lang, words, codes, max_words, reached, before[shard % len(before)] if before else None):
                    if len(hashes) and (size > 1 or count_words):
                        hashes, n = np.unique(hashes, return_counts=True)
                        same = lambda value, kind: pa.repeat(pa.scalar(value, kind), len(n))
                        columns = [pa.array(hashes.view(np.int64)), same(size, pa.int32()), same(block, pa.int64()), pa.array(n)]
                        yield pa.RecordBatch.from_arrays(columns, ["hash", "size", "block", "n"])

    return count


def _speller(max_words: int, filters):
    """Spells out the phrases whose hash, combined with the block's, the second filter holds."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached, wanted = map(_unpacked, filters.value)
        for batch in batches:
            for lang, words, codes, block, _ in _rows(batch):
                for size, start, hashes in _found(lang, words, codes, max_words, reached, None):
                    hashes, first = np.unique(hashes, return_index=True)
                    here = _holds(wanted, hashes ^ np.array([block]).view(np.uint64))
                    hashes, start = hashes[here], start[first[here]]
                    if len(hashes):
                        parts = [words.take(pa.array(codes[start + i] - 1)) for i in range(size)]
                        phrase = pc.binary_join_element_wise(*parts, " ") if size > 1 else parts[0]
                        same = lambda value, kind: pa.repeat(pa.scalar(value, kind), len(hashes))
                        columns = [pa.array(hashes.view(np.int64)), same(size, pa.int32()), same(lang, pa.string()), phrase]
                        yield pa.RecordBatch.from_arrays(columns, ["hash", "size", "lang", "phrase"])

    return spell


def _filter(hashes: DataFrame) -> np.ndarray:
    """A filter of the values in the column ``hash``; its size doesn't depend on their number."""
    places = [F.pmod(h, F.lit(FILTER_BITS)) + 1 for h in (F.col("hash"), F.shiftrightunsigned("hash", 32))]
    placed = hashes.select(F.explode(F.array(*places)).alias("place"))
    # Dealt by part first: otherwise every task would send a bit array for every part.
    placed = placed.select(F.bitmap_bucket_number("place").alias("part"), F.bitmap_bit_position("place").alias("bit")).repartition("part")
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in placed.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
        at = (row["part"] - 1) * _PACKED_BITS // 8
        bits[at : at + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _by_bucket(found: DataFrame, buckets: int) -> DataFrame:
    """The counts of each phrase added up, with each bucket whole in one task, so that it becomes one file."""
    # Spark's own bucket number, so that tasks and the buckets of the stored table agree.
    bucket = F.pmod(F.hash("hash"), F.lit(buckets)).alias("bucket")
    dealt = found.select(bucket, "*").repartitionById(buckets, "bucket")
    return dealt.groupBy("bucket", "hash", "size").agg(F.max("block").alias("block"), F.sum("n").alias("n")).drop("bucket")


def _reached(counts: DataFrame, min_count: int) -> DataFrame:
    return counts.groupBy("hash", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, size, a`` of all phrases with ``min_count`` occurrences, and ``lang, n``, all words."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "phrases")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), whole_text().alias("text"))
    blocks = texts.mapInArrow(_blocks, _BLOCKS).withColumn("shard", F.pmod(F.xxhash64("codes"), F.lit(shards)).cast("int"))
    blocks = blocks.withColumn("block", F.xxhash64("lang", "words", "codes"))
    blocks.write.partitionBy("shard").parquet(f"{folder}/blocks")
    stored = spark.read.schema(f"{_BLOCKS}, block long, shard int").parquet(f"{folder}/blocks")
    blocks = stored.select("lang", "words", "codes", "block", "shard")
    stored.groupBy("lang").agg(F.sum("n_words").alias("n"), F.count("*").alias("blocks")).write.parquet(f"{folder}/words")
    words = spark.read.schema("lang string, n long, blocks long").parquet(f"{folder}/words")

    # Counts lie in buckets by hash, so that adding them up over all scans moves no rows.
    n_blocks = words.agg(F.sum("blocks")).first()[0] or 0
    buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + n_blocks // BLOCKS_PER_BUCKET)
    table = f"phrase_counts_{uuid.uuid4().hex}"

    def sent(*filters: np.ndarray):
        return spark.sparkContext.broadcast(tuple(map(_packed, filters)))

    # After the shards' own scans, each scan of all shards completes the counts of one more size at least.
    reached, scan = [np.zeros(FILTER_BITS // 8, np.uint8)], 0
    while scan < shards or (scan < shards + max_words - 1 and (reached[-1] != reached[0 if scan == shards else -2]).any()):
        if scan < shards:
            part, before = blocks.where(F.col("shard") == scan), []
        else:
            part, before = blocks, reached[:shards] if scan == shards else reached[-2:-1]
        filters = sent(reached[-1], *before)
        found = _by_bucket(part.mapInArrow(_counter(scan < shards, max_words, filters), _COUNTS), buckets).withColumn("scan", F.lit(scan))
        found.write.mode("append").partitionBy("scan").bucketBy(buckets, "hash").option("path", f"{folder}/counts").saveAsTable(table)
        filters.destroy()
        counts = spark.table(table)
        # Later scans count only phrases that no shard has been counted for.
        open_counts = counts.where((F.col("size") < max_words) & (F.col("scan") >= (scan if scan > shards else 0)))
        reached.append(reached[-1] | _filter(_reached(open_counts, min_count)))
        scan += 1

    totals = counts.groupBy("hash", "size").agg(F.max("block").alias("block"), F.sum("n").alias("a"))
    totals.where(F.col("a") >= min_count).write.parquet(f"{folder}/totals")
    spark.sql(f"DROP TABLE {table}")  # the name only; the files are in the run's folder
    totals = spark.read.schema("hash long, size int, block long, a long").parquet(f"{folder}/totals")
    filters = sent(reached[-1], _filter(totals.select(F.col("hash").bitwiseXOR(F.col("block")).alias("hash"))))
    names = blocks.mapInArrow(_speller(max_words, filters), _NAMES).dropDuplicates(["hash", "size"])
    totals.join(names, ["hash", "size"]).select("lang", "phrase", "size", "a").write.parquet(f"{folder}/frequent")
    filters.destroy()
    return spark.read.schema("lang string, phrase string, size int, a long").parquet(f"{folder}/frequent"), words.where("n > 0").select("lang", "n")


def _part(words: Column, start: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(docs: DataFrame, top: int, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, shards: int = SHARDS) -> DataFrame:
    """The best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase's score is 1000 times its count over what chance would give its two parts, at the cut
    where that is least.
    """
    frequent, words = count_phrases(docs, min_count, max_words, shards)
    phrases = frequent.where("size > 1").withColumn("words", F.split("phrase", " "))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.col("size") - k + 1), lambda i: _part(F.col("words"), i, k)))))
    around = phrases.where("size > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = F.coalesce(100 * F.col("longer") >= COVERED_PERCENT * F.col("a"), F.lit(False))
    free = phrases.join(around, ["lang", "phrase"], "left").where(~covered)

    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    parts = free.withColumn("k", cut).withColumns(
        {"left": _part(F.col("words"), 1, F.col("k")), "right": _part(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k"))}
    )
    for side, count in (("left", "l"), ("right", "r")):
        parts = parts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    parts = parts.join(words, "lang").withColumns({"above": whole("a") * whole("n") * 1000, "below": whole("l") * whole("r")})
    scored = parts.withColumn("score", F.expr("above div below"))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ranked = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
