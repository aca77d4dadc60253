"""Near duplicates by MinHash: an inverted join over signature coordinates, confirmed on full sets.

A text's set holds its distinct five-word shingles. Two texts are linked when their sets have a
similarity (shared / all) of at least the threshold, and links form groups.

1. Every distinct set gets a signature of ``COORDINATES`` minima, and is posted under each
   coordinate-value pair. Sets that are equal are one node from here on, so exact copies, however
   many, cost nothing more.
2. Similar sets agree in at least ``MATCHES`` coordinates (a pair exactly at a similarity of 0.75
   misses that with a chance of 8 in a million). So a set without that many shared pairs has no
   partner, and of the others the most common ``MATCHES - 1`` pairs are skipped: two sets that
   agree often enough still meet under a rarer pair. Passages that very many texts share are
   thereby mostly skipped.
3. Under each pair, sets are first compared with the one whose values are the most common there:
   the agreeing coordinates are counted, then the link is confirmed on the full sets. This links a
   large group through its centre in as many comparisons as it has members.
4. Where sets that meet under a pair are still in different groups, the sets under that pair are
   compared in blocks of bounded size, each one task's work. Sets that share no pair never meet.
   Blocks return only which groups are joined, so no table of all pairs arises.

Null and empty texts have an empty set, are linked with nothing and are kept. Texts of fewer than
five words have their whole word sequence as one shingle. Repeated rows form one group. Texts
that share a key or have none are grouped by their own words; a row without a key is never dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.llm.bytehash import Rolling, mixed, slices, text_bytes
from adtide.llm.components import connected_components
from adtide.llm.words import whole_text

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
COORDINATES = 32
MATCHES = 13
#: Shingles of one side of a block when sets that meet under one pair are compared.
BLOCK_SHINGLES = 100_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FACTORS = np.random.default_rng(31).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = np.random.default_rng(32).integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for part in slices(texts):
        data, offsets = text_bytes(part)
        data = _LOWER[data]
        space = _SPACE[data]
        before = np.concatenate(([True], space[:-1])) if len(data) else np.zeros(0, bool)
        before[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(~space & before)
        after = np.concatenate((space[1:], [True])) if len(data) else np.zeros(0, bool)
        after[offsets[1:][offsets[1:] > 0] - 1] = True
        ends = np.flatnonzero(~space & after) + 1
        words = Rolling(data).of(starts, ends)
        count = max(0, len(words) - SHINGLE_WORDS + 1)
        whole = np.zeros(count, np.uint64)
        for i, factor in enumerate(_PLACES):
            whole += words[i : i + count] * factor
        whole = mixed(whole)
        first = np.searchsorted(starts, offsets)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(whole[a : b - SHINGLE_WORDS + 1])
            elif b > a:
                yield mixed((words[a:b] * _PLACES[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function, with the coordinate's number in the low bits."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[at : at + 4096, None] * _FACTORS).min(axis=0), out=least)
    return (least & ~np.uint64(COORDINATES - 1)) | np.arange(COORDINATES, dtype=np.uint64)


def _fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        sizes, nodes, signatures = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.uint64), np.zeros((len(texts), COORDINATES), np.uint64)
        for i, shingles in enumerate(shingle_sets(texts)):
            if len(shingles):
                sizes[i], signatures[i] = len(shingles), signature(shingles)
                nodes[i] = mixed(np.bitwise_xor.reduce(mixed(shingles), keepdims=True) + np.uint64(len(shingles)))[0]
        offsets = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * COORDINATES)
        lists = pa.ListArray.from_arrays(offsets, pa.array(signatures.view(np.int64).ravel()))
        yield pa.StructArray.from_arrays([pa.array(sizes), pa.array(nodes.view(np.int64)), lists], ["n", "node", "signature"])


def _shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        sets = list(shingle_sets(texts))
        offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
        flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _row(key: str, text: str) -> Column:
    return F.xxhash64(F.col(key), whole_text(text)).alias("row")


def fingerprints(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, row, n, node, signature`` per document.

    ``node`` stands for the set, null if it is empty; ``row`` tells texts under one key apart.
    """
    fingerprint = F.arrow_udf(_fingerprint, "struct<n:bigint,node:bigint,signature:array<bigint>>")
    made = docs.select(F.col(key).alias("key"), _row(key, text), fingerprint(whole_text(text)).alias("f"))
    return made.select("key", "row", "f.n", F.when(F.col("f.n") > 0, F.col("f.node")).alias("node"), "f.signature")


def _postings(nodes: DataFrame) -> DataFrame:
    """``pair, node, weight``: each set under its rarer shared coordinate-value pairs."""
    posted = nodes.select("node", F.explode("signature").alias("pair"))
    shared = posted.groupBy("pair").agg(F.count("*").alias("n")).where("n > 1")
    by_node = posted.join(shared, "pair").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "pair"))).alias("pairs"))
    return by_node.where(F.size("pairs") >= MATCHES).select(
        "node",
        F.aggregate("pairs", F.lit(0).cast("bigint"), lambda total, p: total + p["n"]).alias("weight"),
        F.explode(F.slice("pairs", F.lit(1), F.size("pairs") - (MATCHES - 1))["pair"]).alias("pair"),
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``a, b`` pairs that agree in enough coordinates and whose full sets are similar enough."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("signature").alias(f"signature_{name}"), F.col("shingles").alias(f"shingles_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    either = F.size("shingles_a") + F.size("shingles_b") - shared
    agree = F.size(F.array_intersect("signature_a", "signature_b")) >= MATCHES
    return both.where(F.when(agree, 100 * shared >= percent * either).otherwise(False)).select("a", "b")


def _meeting(postings: DataFrame, centre: Column) -> DataFrame:
    """``a, b``: every set with the chosen one of each pair that it is posted under."""
    centres = postings.groupBy("pair").agg(centre.alias("centre"))
    met = postings.join(centres, "pair").where("node <> centre")
    return met.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()


def _links_within(block: pa.Table, percent: int) -> pa.Table:
    """Links between groups among the sets of one block: each root with the smallest it is joined to."""
    lists = pa.concat_arrays(block["shingles"].chunks)
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    _, shingle, times = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    posted = np.repeat(np.arange(len(sizes)), sizes)[np.argsort(shingle, kind="stable")]
    starts, ends = np.cumsum(times) - times, np.cumsum(sizes)
    roots, first, group = np.unique(block["root"].to_numpy(), return_index=True, return_inverse=True)
    largest = first[np.bincount(group).argmax()]
    for i in range(len(sizes)):
        if group[i] == group[largest]:
            continue  # its links to other groups are found from their side
        own = shingle[ends[i] - sizes[i] : ends[i]]
        own = own[times[own] > 1]
        count = times[own]
        at = np.arange(int(count.sum())) + np.repeat(starts[own] - (np.cumsum(count) - count), count)
        shared = np.bincount(posted[at], minlength=len(sizes))
        near = 100 * shared >= percent * (sizes[i] + sizes - shared)
        near[i] = True  # shingles of its own alone aren't counted
        joined = np.unique(group[near])
        group[np.isin(group, joined)] = joined[0]
    least = roots[group[first]]
    return pa.table({"a": least[least != roots], "b": roots[least != roots]})


def _links_between_groups(postings: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Further ``a, b`` links: roots of groups whose sets meet under a pair and are similar enough."""
    placed = postings.join(roots, "node", "left").select("pair", "node", F.coalesce("root", "node").alias("root"))
    # pairs with the same sets under them are looked at once
    members = F.bit_xor(F.xxhash64("node")).alias("members")
    split = placed.groupBy("pair").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"), members)
    split = split.where("low <> high and n > 2").groupBy("n", "members").agg(F.min("pair").alias("pair"))
    unsettled = placed.join(split.select("pair"), "pair").join(sets.select("node", F.size("shingles").alias("size")), "node").checkpoint()

    # members of a pair's largest group are compared with the others only
    by_root = unsettled.groupBy("pair", "root").agg(F.sum("size").alias("n"))
    by_pair = by_root.groupBy("pair").agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("all"))
    blocks = lambda n: F.ceil(n / BLOCK_SHINGLES).cast("int")
    by_pair = by_pair.select(
        "pair", F.col("main.root").alias("main"), blocks(F.col("main.n")).alias("main_blocks"), blocks(F.col("all") - F.col("main.n")).alias("rest_blocks")
    )
    is_main = F.col("root") == F.col("main")
    block = F.pmod(F.xxhash64("node"), F.when(is_main, F.col("main_blocks")).otherwise(F.col("rest_blocks"))).cast("int")
    rest = F.sequence(F.lit(0), F.col("rest_blocks") - 1)
    with_rest = F.transform(rest, lambda r: F.struct(F.least(r, F.col("block")).alias("x"), F.greatest(r, F.col("block")).alias("y")))
    with_main = F.transform(F.sequence(F.lit(1), F.col("main_blocks")), lambda m: F.struct(F.col("block").alias("x"), (-m).alias("y")))
    of_main = F.transform(rest, lambda r: F.struct(r.alias("x"), (-1 - F.col("block")).alias("y")))
    # a pair whose sets fit into one block is compared as a whole
    whole = F.array(F.struct(F.lit(0).alias("x"), F.lit(0).alias("y")))
    fits = (F.col("main_blocks") == 1) & (F.col("rest_blocks") == 1)
    dealt = (
        unsettled.join(by_pair, "pair")
        .withColumn("block", block)
        .select("pair", "node", "root", F.explode(F.when(fits, whole).when(is_main, of_main).otherwise(F.concat(with_rest, with_main))).alias("at"))
        .join(sets.select("node", "shingles"), "node")
        .select("pair", "at.x", "at.y", "root", "shingles")
    )
    return dealt.groupBy("pair", "x", "y").applyInArrow(lambda table: _links_within(table, percent), "a bigint, b bigint").distinct()


def group_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``key, n_shingles, component_id, kept`` for every document.

    ``component_id`` is the smallest key of the document's group; that document is kept.
    """
    prints = fingerprints(docs, text, key).checkpoint()
    nodes = prints.where("node is not null").groupBy("node").agg(F.min("key").alias("key"), F.min("row").alias("row"), F.min("signature").alias("signature"))
    postings = _postings(nodes).checkpoint()

    wanted = postings.select("node").distinct().join(nodes, "node").select("row", "node", "signature")
    texts = docs.select(_row(key, text), whole_text(text).alias("text"))
    sets = wanted.join(texts, "row").select("node", "signature", F.arrow_udf(_shingles, "array<bigint>")("text").alias("shingles")).dropDuplicates(["node"]).checkpoint()

    centre = F.max(F.struct("weight", "node"))["node"]
    links = _confirmed(_meeting(postings, centre), sets, percent).checkpoint()
    more = _links_between_groups(postings, connected_components(links, rounds=1), sets, percent).checkpoint()
    roots = connected_components(links.union(more))

    placed = nodes.select("node", "key").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = placed.groupBy("root").agg(F.min("key").alias("component_id"))
    groups = placed.join(smallest, "root").select("node", "component_id")
    # empty sets get a value of their own each, so that they don't meet in one task
    own = prints.select("key", F.col("n").alias("n_shingles"), F.coalesce("node", F.xxhash64("key")).alias("node"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key"))
    return own.join(groups, "node", "left").select(
        F.col("key").alias(key), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("key")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The documents without those that are not their group's smallest key."""
    dropped = group_near_duplicates(docs, text, key, percent).where(~F.col("kept")).select(F.col(key).alias("_dropped"))
    return docs.join(dropped, F.col(key) == F.col("_dropped"), "left_anti")
