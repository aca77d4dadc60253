"""Repeated passages: removes every byte covered by a long string that occurs more than once.

Texts are compared as UTF-8 bytes and matches never cross texts. The corpus is cut by a
prefix-free parse: a rolling hash picks trigger positions by content alone, so equal passages get
equal triggers wherever they stand. Each string of the watched length belongs to the first
trigger inside it, and all starts that share a trigger form one phrase.

Phrases of the whole corpus are then ordered by the text after their trigger, which every string
of the phrase contains:

* a phrase whose text occurs once holds no repeated string and is dropped;
* where all occurrences are alike, every string of the phrase is repeated;
* elsewhere the phrase is cut finer and compared again, down to single start positions.

So only the borders of repeated passages are examined closely, on pieces cut from the texts there,
and rows stay in proportion to the corpus however often a passage occurs. Equal texts are parsed once, and all pieces of a batch are
parsed together. Judgements use the input, not what is left of it. Null texts are empty; texts shorter than the length lose nothing. Equality is
that of 64-bit hashes (128 bits to find equal texts).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtide.llm.bytehash import Rolling, mixed, slices, text_bytes
from adtide.llm.words import whole_text
from adtide.session import fresh_dir

LENGTH = 400
#: Start positions that may share a trigger, from the coarse parse to single positions.
STEPS = (200, 32, 6, 1)
#: Bytes hashed to choose triggers.
TRIGGER_BYTES = 16

_PHRASES = "array<struct<place:bigint,content:bigint,first:int,last:int>>"
_RANGES = "array<struct<first:int,last:int>>"
_PIECES = "array<struct<start:int,data:binary>>"


def _triggers(roll: Rolling, spots: np.ndarray, step: int) -> np.ndarray:
    """For each run of ``step`` neighbours in ``spots``, the index of the one with the smallest hash."""
    if step == 1:
        return np.arange(len(spots))
    n = len(spots)
    packed = np.full(-(-n // step) * step, np.iinfo(np.uint64).max)
    packed[:n] = (roll.of(spots, spots + TRIGGER_BYTES) >> np.uint64(32) << np.uint64(32)) | np.arange(n, dtype=np.uint64)
    blocks = packed.reshape(-1, step)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(backward[: n - step + 1], forward[step - 1 : n])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _stretches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given stretches, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def _phrases(pieces: pa.Array, length: int, step: int) -> pa.Array:
    """Place hash, content hash, first and last start of each phrase, as one list per piece."""
    data, offsets = text_bytes(pieces)
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    held = np.flatnonzero(counts)
    roll, sizes = Rolling(data), counts[held] + step - 1
    # Triggers are looked for only where a watched string can hold them, in all pieces at once.
    spots = _stretches(offsets[held], sizes)
    starts = _stretches(np.cumsum(sizes) - sizes, counts[held])
    trigger = _triggers(roll, spots, step)[starts] if len(held) else starts
    head = np.flatnonzero(np.append(len(trigger) > 0, trigger[1:] != trigger[:-1]))
    first, last, at = spots[starts[head]], spots[starts[np.append(head[1:], len(trigger))[: len(head)] - 1]], spots[trigger[head]]
    place = roll.of(at, at + (length - step + 1))
    # A single start is alike wherever its place is, so that its content needs no hash.
    content = np.zeros_like(place) if step == 1 else mixed(roll.of(first, last + length) + (at - first).astype(np.uint64) * np.uint64(0x100000001) + (last - at).astype(np.uint64))
    piece = np.searchsorted(offsets, first, "right") - 1
    fields = [place.view(np.int64), content.view(np.int64), (first - offsets[piece]).astype(np.int32), (last - offsets[piece]).astype(np.int32)]
    ends = np.searchsorted(piece, np.arange(len(pieces) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(list(map(pa.array, fields)), ["place", "content", "first", "last"]))


def _parse(length: int, step: int):
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pieces in batches:
            yield pa.concat_arrays([_phrases(pieces[:0], length, step), *(_phrases(part, length, step) for part in slices(pieces))])

    return F.arrow_udf(parse, _PHRASES)


def _ranges(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, first and last start of every range, in order."""
    ends = lists.offsets.to_numpy()
    row = np.repeat(np.arange(len(lists)), np.diff(ends))
    first, last = (lists.values.field(name).to_numpy()[ends[0] : ends[-1]].astype(np.int64) for name in ("first", "last"))
    order = np.lexsort((first, row))
    return row, first[order], last[order]


def _joined(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`_ranges`, with ranges side by side made one."""
    row, first, last = _ranges(lists)
    apart = np.flatnonzero((row[1:] != row[:-1]) | (first[1:] > last[:-1] + 1)) + 1
    heads = np.append(0, apart)[: len(row)]
    return row[heads], first[heads], last[np.append(apart, len(row))[: len(row)] - 1]


def _whole_ranges():
    """Each list of ranges with those side by side made one."""

    def join(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ranges in batches:
            row, first, last = _joined(ranges)
            fields = [pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))]
            ends = np.searchsorted(row, np.arange(len(ranges) + 1)).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, ["first", "last"]))

    return F.arrow_udf(join, _RANGES)


def _open_pieces(length: int):
    """The bytes of all strings that start in the given ranges; ranges side by side are one piece."""

    def pick(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pieces, ranges in batches:
            data, offsets = text_bytes(pieces)
            row, first, last = _joined(ranges)
            raw, begin = memoryview(data), offsets[row]
            parts = [bytes(raw[a:b]) for a, b in zip((begin + first).tolist(), (begin + last + length).tolist())]
            fields = [pa.array(first.astype(np.int32)), pa.array(parts, pa.binary())]
            counts = np.searchsorted(row, np.arange(len(pieces) + 1)).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(counts), pa.StructArray.from_arrays(fields, ["start", "data"]))

    return F.arrow_udf(pick, _PIECES)


def _without(texts: pa.Array, ranges: pa.Array, length: int) -> pa.Array:
    """The texts without the strings that start in the ranges, with the bytes and runs removed."""
    data, offsets = text_bytes(texts)
    row, first, last = _ranges(ranges)
    edges = np.zeros(len(data) + 1, np.int32)
    np.add.at(edges, offsets[row] + first, 1)
    np.add.at(edges, offsets[row] + last + length, -1)
    gone = np.cumsum(edges[:-1]) > 0
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    opens[begins] = gone[begins]
    removed, spans = (np.append(0, np.cumsum(flags))[offsets] for flags in (gone, opens))
    kept = [None, pa.py_buffer((offsets - removed).astype(np.int32)), pa.py_buffer(data[~gone])]
    columns = [pa.Array.from_buffers(pa.binary(), len(texts), kept), pa.array(np.diff(removed)), pa.array(np.diff(spans))]
    return pa.StructArray.from_arrays(columns, ["kept", "n_removed", "n_spans"])


def _cut(length: int):
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, ranges in batches:
            done, parts = 0, [_without(texts[:0], ranges[:0], length)]
            for part in slices(texts):
                parts.append(_without(part, ranges[done : done + len(part)], length))
                done += len(part)
            yield pa.concat_arrays(parts)

    return F.arrow_udf(cut, "struct<kept:binary,n_removed:bigint,n_spans:bigint>")


def text_id(text: Column) -> Column:
    """Two 64-bit hashes that stand for a whole text."""
    return F.struct(F.xxhash64(text).alias("x"), F.xxhash64(F.lit(1), text).alias("y"))


def _judged(phrases: DataFrame) -> DataFrame:
    """Per piece, the start ranges found repeated and those still open."""
    # Over a window, so that each phrase is made and moved once.
    same = Window.partitionBy("place")
    alike = F.min("content").over(same) == F.max("content").over(same)
    shared = phrases.withColumns({"n": F.sum("copies").over(same), "alike": alike}).where("n > 1")
    one = lambda wanted: F.collect_list(F.when(F.col("alike") == wanted, F.struct("first", "last"))).cast(_RANGES)
    # Dealt before the lists are made: single ranges take less room on the way than lists of one.
    ranges = shared.select("key", "alike", "first", "last").repartition("key")
    return ranges.groupBy("key").agg(one(True).alias("repeated"), one(False).alias("open"))


def _compared(pieces: DataFrame, length: int, step: int) -> DataFrame:
    """``id, copies, repeated, pieces`` of the pieces that share a phrase with another one.

    ``pieces`` are the parts to cut finer, with their starts in the text.
    """
    phrases = pieces.select("key", "copies", F.explode(_parse(length, step)("data")).alias("p")).select("key", "copies", "p.*")
    return pieces.join(_judged(phrases), "key").select(
        "id", "copies", _whole_ranges()("repeated").alias("repeated"), _open_pieces(length)("data", "open").alias("pieces")
    )


def repeated_passages(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """``id, kept, n_removed, n_spans`` of every distinct text that loses bytes.

    ``id`` is the text's :func:`text_id`; ``kept`` holds the remaining bytes, which may begin or
    end within a character.
    """
    # a piece's id is its text's id and its start there; whole texts start at 0
    own = text_id(F.col("data")).withField("start", F.lit(0))
    texts = docs.select(whole_text(text).alias("data")).select(own.alias("id"), "data")
    # phrases carry one hash of the id, and texts are dealt by it
    key = F.xxhash64("id").alias("key")
    texts = texts.select(key, "*").repartition("key").groupBy("key", "id").agg(F.first("data").alias("data"), F.count("*").alias("copies"))
    steps = [min(step, length - TRIGGER_BYTES) for step in STEPS if step == 1 or length > 2 * TRIGGER_BYTES]

    # Kept as compressed files, since checkpoints are not compressed.
    folder, pieces, found = fresh_dir(docs.sparkSession, "passages"), texts, []
    for step in steps:
        compared = _compared(pieces, length, step)
        compared.write.parquet(f"{folder}/{step}")
        compared = docs.sparkSession.read.schema(compared.schema).parquet(f"{folder}/{step}")
        in_text = lambda r: F.struct((r["first"] + F.col("id.start")).alias("first"), (r["last"] + F.col("id.start")).alias("last"))
        found.append(compared.select(F.xxhash64(F.col("id").withField("start", F.lit(0))).alias("key"), F.transform("repeated", in_text).alias("repeated")))
        pieces = compared.select("id", "copies", F.explode("pieces").alias("piece")).select(
            F.col("id").withField("start", F.col("id.start") + F.col("piece.start")).alias("id"), "copies", "piece.data"
        ).select(key, "*")
    ranges = reduce(DataFrame.union, found).where(F.size("repeated") > 0).groupBy("key").agg(F.flatten(F.collect_list("repeated")).alias("ranges"))
    cut = texts.join(ranges, "key").select(F.col("id").dropFields("start").alias("id"), _cut(length)("data", "ranges").alias("c"))
    return cut.select("id", "c.*")


def remove_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """Adds ``kept`` (remaining bytes), ``n_removed`` and ``n_spans`` to every document."""
    cut = repeated_passages(docs, text, length).withColumnRenamed("id", "_id")
    whole = whole_text(text)
    joined = docs.drop("kept", "n_removed", "n_spans").withColumn("_own", text_id(whole)).join(cut, F.col("_own") == F.col("_id"), "left")
    return joined.withColumns(
        {
            "kept": F.coalesce("kept", whole.cast("binary")),
            "n_removed": F.coalesce("n_removed", F.lit(0).cast("bigint")),
            "n_spans": F.coalesce("n_spans", F.lit(0).cast("bigint")),
        }
    ).drop("_own", "_id")
