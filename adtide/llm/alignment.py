"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both tokenizers start a new token at a single space between two other characters, so texts are cut
there, and the distinct pieces of a block of documents are aligned once. All tokens of both sides
are sorted by start. A group begins where a start reaches the largest end so far; within a group
every stretch between two starts links the two tokens that cover it.

How often the corpus links two ids is summed over all blocks. Each block then gets the counts of
its own pairs back, so no task holds the counts of all pairs, and documents are summed up in place.

A null or empty text has no tokens, nor has one that a tokenizer doesn't give back byte for byte.
Repeated rows count each time. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtide.llm.bytehash import slices
from adtide.llm.words import whole_text
from adtide.session import fresh_dir

#: Text of one block whose distinct pieces are aligned together.
BLOCK_BYTES = 1 << 22
#: Pieces that a tokenizer gets at once.
_ENCODED_AT_ONCE = 20_000
#: A single space between two characters that no tokenizer takes for white space.
_CUT = re.compile("(?<=[^\\s\u180e]) (?=[^\\s\u180e])")


def _byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for the characters from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokens:
    """Side A: a byte-level BPE tokenizer, from the content of its JSON file."""

    def __init__(self, content: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(content.decode())
        self._tokenizer.encode_special_tokens = True
        signs = _byte_signs()
        vocabulary = self._tokenizer.get_vocab()
        self.tokens = [b""] * (max(vocabulary.values()) + 1)
        for entry, number in vocabulary.items():
            self.tokens[number] = bytes(signs[sign] for sign in entry) if all(s in signs for s in entry) else entry.encode()

    def encode(self, pieces: list[str]) -> list[list[int]]:
        return [found.ids for found in self._tokenizer.encode_batch([f" {p}" for p in pieces], add_special_tokens=False)]


class PieceTokens:
    """Side B: a sentence-piece model with byte fallback, which puts a space before the text itself."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=content)
        size = self._model.get_piece_size()
        entries = [self._model.id_to_piece(i) for i in range(size)]
        self.tokens = [bytes([int(e[3:5], 16)]) if self._model.is_byte(i) else e.replace("▁", " ").encode() for i, e in enumerate(entries)]

    def encode(self, pieces: list[str]) -> list[list[int]]:
        return self._model.encode(pieces, num_threads=1)


def link_tokens(starts: tuple[np.ndarray, np.ndarray], ends: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links the tokens of two sides that cover the same bytes without gaps.

    Returns the linked tokens' places on side A and on side B, and the group of each token, side A first.
    """
    side = np.repeat([0, 1], [len(starts[0]), len(starts[1])])
    start, end = np.concatenate(starts), np.concatenate(ends)
    order = np.lexsort((side, start))
    start, reach = start[order], np.maximum.accumulate(end[order])
    group = np.cumsum(np.concatenate([[True], start[1:] >= reach[:-1]])) - 1 if len(start) else start
    last = np.flatnonzero(np.concatenate([start[1:] != start[:-1], [True]])) if len(start) else start
    seen = np.cumsum(side[order] == 0) - 1, np.cumsum(side[order] == 1) - 1
    groups = np.empty(len(order), np.int64)
    groups[order] = group
    return seen[0][last], seen[1][last], groups


def _spread(sizes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Places of the members of the chosen sets, where sets of these sizes follow one another."""
    first = np.cumsum(sizes) - sizes
    n = sizes[chosen]
    return np.repeat(first[chosen] - (np.cumsum(n) - n), n) + np.arange(n.sum())


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over sets of values that follow one another."""
    total = np.concatenate([[0], np.cumsum(values)])
    end = np.cumsum(sizes)
    return total[end] - total[end - sizes]


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(values.astype(np.int32).tobytes(), "zstd", asbytes=True)


def _unpacked(value: pa.Scalar, count: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(value.as_buffer(), count * 4, "zstd", asbytes=True), np.int32) if count else np.zeros(0, np.int32)


class _Aligner:
    """Aligns the distinct pieces of a block and sums them up for its documents."""

    def __init__(self, a: ByteTokens, b: PieceTokens):
        self._sides = a, b
        self._lengths = [np.array([len(t) for t in side.tokens]) for side in self._sides]

    def _encoded(self, pieces: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Ids and their number by piece on each side, and which pieces both sides give back."""
        same, ids, counts = np.ones(len(pieces), bool), [], []
        for side in self._sides:
            parts, sizes = [], []
            for at in range(0, len(pieces), _ENCODED_AT_ONCE):
                some = pieces[at : at + _ENCODED_AT_ONCE]
                found = side.encode(some)
                same[at : at + len(some)] &= [b"".join(map(side.tokens.__getitem__, i)) == b" " + p.encode() for i, p in zip(found, some)]
                parts.append(np.fromiter((i for f in found for i in f), np.int64))
                sizes.extend(map(len, found))
            ids.append(np.concatenate(parts) if parts else np.zeros(0, np.int64))
            counts.append(np.array(sizes, np.int64))
        for i in (0, 1):
            ids[i] = ids[i][np.repeat(same, counts[i])]
            counts[i] = np.where(same, counts[i], 0)
        return ids, counts, same

    def block(self, texts: pa.Array) -> dict[str, object]:
        number: dict[str, int] = {}
        units, sizes = [], []
        for text in texts.to_pylist():
            found = [number.setdefault(piece, len(number)) for piece in _CUT.split(text)] if text else []
            units.append(np.array(found, np.int64))
            sizes.append(len(found))
        pieces = list(number)
        (a, b), (n_a, n_b), same = self._encoded(pieces)
        for i, found in enumerate(units):
            if not same[found].all():
                units[i], sizes[i] = found[:0], 0
        units, sizes = np.concatenate(units), np.array(sizes, np.int64)

        ends = [np.cumsum(lengths[ids]) for lengths, ids in zip(self._lengths, (a, b))]
        starts = [end - lengths[ids] for end, lengths, ids in zip(ends, self._lengths, (a, b))]
        at_a, at_b, group = link_tokens(tuple(starts), tuple(ends))
        pair, link = np.unique(a[at_a] << 32 | b[at_b], return_inverse=True)
        owner = np.repeat(np.arange(len(pieces)), n_a)[at_a]
        n_links = np.bincount(owner, minlength=len(pieces))
        times = np.zeros(len(pair), np.int64)
        np.add.at(times, link, np.bincount(units, minlength=len(pieces))[owner])

        groups_a, groups_b = group[: len(a)], group[len(a) :]
        n_groups = np.zeros(len(pieces), np.int64)
        first = np.concatenate([[True], groups_a[1:] != groups_a[:-1]]) if len(a) else np.zeros(0, bool)
        n_groups += np.bincount(np.repeat(np.arange(len(pieces)), n_a)[first], minlength=len(pieces))
        written = _written(a, b, groups_a, groups_b, n_groups)
        bounds = np.concatenate([[0], np.cumsum(sizes)]).tolist()
        listed = units.tolist()
        digests = [
            hashlib.sha256(";".join(map(written.__getitem__, listed[i:j])).encode()).hexdigest() if j > i else ""
            for i, j in zip(bounds, bounds[1:])
        ]
        by_text = lambda n: _sums(n[units], sizes)
        return {
            "n_a": by_text(n_a), "n_b": by_text(n_b), "n_groups": by_text(n_groups), "n_links": by_text(n_links), "groups_sha256": digests,
            "n_pieces": sizes, "pieces": _packed(units), "piece_links": _packed(n_links), "n_piece_links": len(pieces), "links": _packed(link),
            "pairs": pair, "times": times,
        }


def _written(a: np.ndarray, b: np.ndarray, groups_a: np.ndarray, groups_b: np.ndarray, n_groups: np.ndarray) -> list[str]:
    """Each piece's groups as text: ids of side A, ``|``, ids of side B, with ``;`` between groups."""
    total = int(n_groups.sum())
    in_a, in_b = np.bincount(groups_a, minlength=total), np.bincount(groups_b, minlength=total)
    ids_a, ids_b = list(map(str, a.tolist())), list(map(str, b.tolist()))
    end_a, end_b = np.cumsum(in_a).tolist(), np.cumsum(in_b).tolist()
    groups, i, j = [], 0, 0
    for p, q in zip(end_a, end_b):
        groups.append(f"{','.join(ids_a[i:p])}|{','.join(ids_b[j:q])}")
        i, j = p, q
    ends = np.cumsum(n_groups).tolist()
    return [";".join(groups[i:j]) for i, j in zip([0, *ends], ends)]


_BY_TEXT = ("n_a", "n_b", "n_groups", "n_links")
_BLOCK = [(name, pa.list_(pa.int64())) for name in (*_BY_TEXT, "n_pieces", "pairs", "times")] + [
    ("groups_sha256", pa.list_(pa.string())),
    ("pieces", pa.binary()),
    ("piece_links", pa.binary()),
    ("links", pa.binary()),
    ("n_piece_links", pa.int64()),
]
_BLOCK_TYPES = {pa.list_(pa.int64()): "array<long>", pa.list_(pa.string()): "array<string>", pa.binary(): "binary", pa.int64(): "long"}


def _aligned_blocks(a: bytes, b: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(ByteTokens(a), PieceTokens(b))
        for batch in batches:
            keys, at = batch.column(0), 0
            for texts in slices(batch.column(1), BLOCK_BYTES):
                block = aligner.block(texts)
                own = pa.array([keys.slice(at, len(texts)).to_pylist()], pa.list_(keys.type))
                at += len(texts)
                yield pa.RecordBatch.from_arrays([own, *[pa.array([block[name]], kind) for name, kind in _BLOCK]], ["keys", *[name for name, _ in _BLOCK]])

    return run


def _summed_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document from blocks and the counts of their pairs."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            values = lambda name: row[name].values.to_numpy(zero_copy_only=False)
            sizes = values("n_pieces")
            pieces = _unpacked(row["pieces"], int(sizes.sum()))
            piece_links = _unpacked(row["piece_links"], row["n_piece_links"].as_py()).astype(np.int64)
            links = _unpacked(row["links"], int(piece_links.sum()))
            sums = []
            for name in ("best", "count"):
                known = np.zeros(len(values("pairs")), np.int64)
                if row["known"].is_valid and len(known):
                    found = row["known"].values
                    known[np.searchsorted(values("pairs"), found.field("pair").to_numpy())] = found.field(name).to_numpy()
                sums.append(_sums(_sums(known[links], piece_links)[pieces], sizes))
            columns = [row["keys"].values, *[row[name].values for name in _BY_TEXT], *map(pa.array, sums), row["groups_sha256"].values]
            yield pa.RecordBatch.from_arrays(columns, ["key", *_BY_TEXT, "n_best", "count_sum", "groups_sha256"])


def align(docs: DataFrame, byte_bpe: str, piece_bpe: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` by ``key``, one row per document.

    ``byte_bpe`` and ``piece_bpe`` are the tokenizers' files, read here and sent to the tasks.
    ``n_best`` counts links whose pair is the most frequent one of its B id, ``count_sum`` adds up
    how often the corpus links each pair.
    """
    spark = docs.sparkSession
    contents = []
    for path in (byte_bpe, piece_bpe):
        with open(path, "rb") as file:
            contents.append(file.read())
    key_type = docs.schema[key].dataType.simpleString()
    schema = ", ".join([f"keys array<{key_type}>", *[f"{name} {_BLOCK_TYPES[kind]}" for name, kind in _BLOCK]])
    folder = fresh_dir(spark, "alignment")
    blocks = docs.select(F.col(key), whole_text(text).alias("text")).mapInArrow(_aligned_blocks(*contents), schema)
    blocks.withColumn("block", F.monotonically_increasing_id()).write.parquet(folder)
    blocks = spark.read.parquet(folder)

    counted = blocks.select(F.explode(F.arrays_zip("pairs", "times")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("count"))
    # One B id has at most as many pairs as side A has ids.
    of_b = Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1))
    best = counted.withColumn("best", (F.col("count") == F.max("count").over(of_b)).cast("long"))
    asked = blocks.select("block", F.explode("pairs").alias("pair"))
    known = asked.join(best, "pair").groupBy("block").agg(F.collect_list(F.struct("pair", "count", "best")).alias("known"))
    columns = ", ".join([f"key {key_type}", *[f"{name} long" for name in (*_BY_TEXT, "n_best", "count_sum")], "groups_sha256 string"])
    summed = blocks.drop("times").join(known, "block", "left").mapInArrow(_summed_documents, columns)
    return summed.withColumnRenamed("key", key)
