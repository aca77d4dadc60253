"""Byte-level BPE encoding and decoding.

Texts are cut into words, and the distinct words of a block of documents are encoded once, all
together: an inverted index from token pair to word positions lists where each merge applies,
merges are replayed in rank order over the whole block, and a merge touches only its neighbours'
pairs. Words are independent, so blocks of any size give the same tokens. All steps work on whole
arrays; words are told apart by 64-bit hashes.

Tokens stay Spark columns: encoding adds an array of ids, decoding gives the bytes back. A null or
empty text has no tokens. Nothing is shuffled, so skewed sources or copies do not matter.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from adtide.llm.bytehash import Rolling, slices, text_bytes

#: Words remembered by one task before it starts afresh.
REMEMBERED_WORDS = 500_000
#: Text whose new words are encoded together; the working arrays take many times its size.
ENCODED_BYTES = 1 << 22
#: Text cut into words at once, and token pairs looked up at once.
CUT_BYTES = 1 << 19
LOOKED_UP = 1 << 18
#: Texts decoded at once.
DECODED_TEXTS = 1000

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
#: Endings that stay with their apostrophe.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _classes() -> np.ndarray:
    """Letter, number, space or other, for every code point."""
    table = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    for kind, pattern in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}"), (_SPACE, r"\s")):
        table[np.frombuffer("".join(regex.findall(pattern, every)).encode("utf-32-le"), np.uint32)] = kind
    return table


def word_starts(points: np.ndarray, text_starts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where words start in texts laid end to end.

    A word is a run of letters, of numbers or of other characters, with one ASCII space before it.
    Other white space stays together but for the last character before a word. An apostrophe
    takes one of a few endings with it.
    """
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kind = classes[points]
    first = np.zeros(n + 4, bool)
    first[text_starts[text_starts < n]] = True
    run = first[:n].copy()
    run[1:] |= kind[1:] != kind[:-1]
    starts = np.zeros(n + 4, bool)
    starts[:n] = run
    after_space = np.flatnonzero(run[1:] & ~first[1:n] & (kind[:-1] == _SPACE)) + 1
    starts[after_space - 1] = True
    starts[after_space[points[after_space - 1] == 0x20]] = False

    padded = np.concatenate((points, np.zeros(4, points.dtype)))
    quotes = np.flatnonzero(run & starts[:n] & (points == 0x27))
    for ending in _ENDINGS:
        fits = np.ones(len(quotes), bool)
        for i, letter in enumerate(ending, 1):
            fits &= (padded[quotes + i] == ord(letter)) & ~first[quotes + i]
        at = quotes[fits]
        starts[at + 1] = False
        starts[at + 1 + len(ending)] = True
    return np.flatnonzero(starts[:n])


class Merges:
    """The vocabulary as merges: which token two neighbouring tokens make."""

    def __init__(self, ranks: dict[bytes, int]):
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        made = {
            left << 32 | right: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None
        }
        self._pairs = np.array(sorted(made), np.int64)
        self._made = np.array([made[p] for p in self._pairs.tolist()], np.int64)

    def made(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, or -1."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where((self._pairs[at] == pairs) & (left >= 0) & (right >= 0), self._made[at], -1)

    def replay(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words one after another, and the number of tokens of each word.

        ``data`` holds the words' bytes end to end; ``lengths`` are at least 1.
        """
        ends = np.cumsum(lengths + 1)
        token = np.full(int(ends[-1]), -1, np.int64)
        inside = np.ones(len(token), bool)
        inside[ends - 1] = False
        token[inside] = self.byte_ids[data]
        word = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths + 1)
        after, before = np.arange(1, len(token) + 1, dtype=np.int32), np.arange(-1, len(token) - 1, dtype=np.int32)
        again = np.zeros(len(lengths), bool)

        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def post(places: np.ndarray, made: np.ndarray) -> None:
            """Adds places to the lists of the merges that apply there."""
            places, made = places[made >= 0], made[made >= 0]
            order = np.argsort(made, kind="stable")
            places, made = places[order], made[order]
            cuts = np.flatnonzero(made[1:] != made[:-1]) + 1
            for rank, some in zip(made[np.concatenate(([0], cuts))].tolist() if len(made) else [], np.split(places, cuts)):
                if rank not in index:
                    index[rank] = []
                    heappush(waiting, rank)
                index[rank].append(some)

        parts = [token[i : i + LOOKED_UP + 1] for i in range(0, len(token) - 1, LOOKED_UP)]
        made = np.concatenate([self.made(part[:-1], part[1:]).astype(np.int32) for part in parts])
        post(np.flatnonzero(made >= 0), made[made >= 0])
        heapify(waiting)
        while waiting:
            rank = heappop(waiting)
            lists = index.pop(rank)
            here = np.unique(np.concatenate(lists)) if len(lists) > 1 else lists[0]
            here = here[token[here] >= 0]
            here = here[self.made(token[here], token[after[here]]) == rank]
            if len(here) > 1 and (joined := after[here[:-1]] == here[1:]).any():
                # neighbours that overlap: from the left, every second one merges
                run_start = np.concatenate(([True], ~joined))
                spot = np.arange(len(here))
                here = here[(spot - np.maximum.accumulate(np.where(run_start, spot, 0))) % 2 == 0]
            if not len(here):
                continue
            there = after[here]
            beyond = after[there]
            token[here], token[there] = rank, -2
            after[here], before[beyond] = beyond, here
            left = before[here]
            left, own = left[left >= 0], here[left >= 0]
            places = np.concatenate((left, here))
            new = np.concatenate((self.made(token[left], token[own]), self.made(token[here], token[beyond])))
            again[word[places[(new >= 0) & (new < rank)]]] = True
            post(places, new)
        if again.any():
            return self._with_ordered(data, lengths, token, ends, again)
        return token[token >= 0].astype(np.int32), np.add.reduceat(token >= 0, ends - lengths - 1)

    def _with_ordered(self, data, lengths, token, ends, again):
        """Words in which a merge opened one of lower rank are replayed alone, step by step."""
        starts, parts, last = np.cumsum(lengths) - lengths, [], 0
        counts = np.add.reduceat(token >= 0, ends - lengths - 1)
        for w in np.flatnonzero(again).tolist():
            begin = int(ends[w] - lengths[w] - 1)
            parts.append(token[last:begin])
            ids = self.byte_ids[data[starts[w] : starts[w] + lengths[w]]]
            while len(ids) > 1 and ((made := self.made(ids[:-1], ids[1:])) >= 0).any():
                at = int(np.argmin(np.where(made >= 0, made, np.iinfo(np.int64).max)))
                ids = np.concatenate((ids[:at], made[at : at + 1], ids[at + 2 :]))
            parts.append(ids)
            counts[w], last = len(ids), int(ends[w])
        out = np.concatenate((*parts, token[last:]))
        return out[out >= 0].astype(np.int32), counts


def _pick(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The chosen stretches of an array, end to end."""
    ends = np.cumsum(lengths)
    return data[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)]


class Encoder:
    """Encodes texts and remembers the words it has seen."""

    def __init__(self, ranks: dict[bytes, int]):
        self._merges, self._classes = Merges(ranks), _classes()
        tokens = pa.array([t for t in ranks], pa.binary()).cast(pa.large_binary())
        _, offsets, data = tokens.buffers()
        offsets = np.frombuffer(offsets, np.int64)
        hashes = Rolling(np.frombuffer(data, np.uint8)).of(offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        self._vocabulary, self._ranks = hashes[order], np.array(list(ranks.values()), np.int64)[order]
        self._forget()

    def _forget(self) -> None:
        self._known, self._number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._ids, self._starts, self._counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        """One list of token ids per text."""
        if len(self._known) > REMEMBERED_WORDS:
            self._forget()
        new_data, new_lengths, new_hashes, blocks = [], [], [], []
        total = len(self._known)
        for part in slices(texts, CUT_BYTES):
            data, offsets = text_bytes(part)
            lead = np.flatnonzero((data & 0xC0) != 0x80)
            points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
            starts = word_starts(points, np.searchsorted(lead, offsets[:-1]), self._classes)
            starts = lead[starts]
            ends = np.append(starts[1:], len(data))[: len(starts)]
            hashes = Rolling(data).of(starts, ends)
            distinct, at, which = np.unique(hashes, return_index=True, return_inverse=True)
            place = np.searchsorted(self._known, distinct)
            missing = np.ones(len(distinct), bool)
            inside = place < len(self._known)
            missing[inside] = self._known[place[inside]] != distinct[inside]
            fresh = at[missing]
            new_data.append(_pick(data, starts[fresh], ends[fresh] - starts[fresh]))
            new_lengths.append(ends[fresh] - starts[fresh])
            new_hashes.append(distinct[missing])
            self._number = np.insert(self._number, place[missing], total + np.arange(len(fresh)))
            self._known = np.insert(self._known, place[missing], distinct[missing])
            total += len(fresh)
            numbers = self._number[np.searchsorted(self._known, distinct)]
            blocks.append((numbers[which].astype(np.int32), np.diff(np.searchsorted(starts, offsets))))
        if new_data:
            self._learn(np.concatenate(new_data), np.concatenate(new_lengths), np.concatenate(new_hashes))
        lists = []
        for found, per_text in blocks:
            counts = self._counts[found]
            ends = np.concatenate(([0], np.cumsum(counts)))
            offsets = ends[np.concatenate(([0], np.cumsum(per_text)))].astype(np.int32)
            lists.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(_pick(self._ids, self._starts[found], counts))))
        return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))

    def _learn(self, data: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> None:
        if not len(lengths):
            return
        at = np.minimum(np.searchsorted(self._vocabulary, hashes), len(self._vocabulary) - 1)
        whole = self._vocabulary[at] == hashes
        counts = np.ones(len(lengths), np.int64)
        ids = np.zeros(0, np.int32)
        if not whole.all():
            ids, counts[~whole] = self._merges.replay(data[np.repeat(~whole, lengths)], lengths[~whole])
        flat = np.empty(int(counts.sum()), np.int32)
        is_whole = np.repeat(whole, counts)
        flat[is_whole], flat[~is_whole] = self._ranks[at[whole]], ids
        self._starts = np.concatenate((self._starts, len(self._ids) + np.cumsum(counts) - counts))
        self._ids, self._counts = np.concatenate((self._ids, flat)), np.concatenate((self._counts, counts))


def encode_text(spark: SparkSession, ranks_path: str, text: Column) -> Column:
    """The text's token ids as ``array<int>``.

    The encoder's tables, of fixed size, are built here once and sent to every task.
    """
    encoder = spark.sparkContext.broadcast(Encoder(read_ranks(ranks_path)))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(encoder.value.encode, slices(texts, ENCODED_BYTES))

    return encode(text)


def decode_ids(spark: SparkSession, ranks_path: str, ids: Column) -> Column:
    """The bytes that the token ids stand for; they are the text's UTF-8."""
    ranks = read_ranks(ranks_path)
    token_bytes = np.full(max(ranks.values()) + 1, b"", object)
    for token, rank in ranks.items():
        token_bytes[rank] = token
    tokens = spark.sparkContext.broadcast(token_bytes)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            for start in range(0, len(lists), DECODED_TEXTS):
                some = lists[start : start + DECODED_TEXTS]
                yield pa.array((b"".join(tokens.value[one.values.to_numpy()]) if one.is_valid else b"" for one in some), type=pa.binary(), size=len(some))

    return decode(ids)
