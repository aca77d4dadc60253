"""Repeated lines, phrases and token alignment against plain Python over made-up texts."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtide.llm import alignment, lines, phrases, queries

SCHEMA = "doc_id long, text string, lang string, kept string, n long"


def _rows():
    rng = random.Random(7)
    words = ["alpha", "Beta", "gamma", "delta", "été", "日本", "x", "it's", "<|endoftext|>", "<s>"]
    say = lambda n: rng.choice((" ", "  ", "\t")).join(rng.choice(words) for _ in range(n))
    texts = [None, "", "\n", " \n\n ", "one", "a" * 3000, "New York City. new york city\n" * 15, " odd᠎ space\x85 here", "é ́x"]
    texts += [f"{say(9)}, of the people\nShared Line \n{say(5)}\n  shared line\n{say(3)} of the people; {say(4)}" for _ in range(30)]
    texts += ["the same text\nwith two lines"] * 6 + [f"with TWO lines\r\n{say(4)}" for _ in range(5)]
    texts += ["É line\né line"] * 4 + [say(3000)]
    return [(i, t, (None, "", "en", "en")[i % 4], "old", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).checkpoint()


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_lines_of_many_documents_go(spark, docs, scratch):
    key = lambda line: _lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = collections.Counter(k for _, text, *_ in _rows() for k in {key(x) for x in (text or "").split("\n")})
    # Seven batches of different sizes, so that runs are merged and lines settle on the way.
    runs = lines.LineRuns(spark, f"{scratch}/runs")
    for part in range(7):
        runs.add(docs.where(f"doc_id % 7 = {part}"))
    assert len(runs.levels) == 2
    again = lines.LineRuns(spark, f"{scratch}/runs", levels=runs.levels)
    found = {r["doc_id"]: r for r in lines.drop_lines(docs, again.frequent()).collect()}
    for i, text, *_ in _rows():
        whole = (text or "").split("\n")
        stay = [line for line in whole if not key(line) or holders[key(line)] < lines.MIN_DOCUMENTS]
        assert (found[i]["n_lines"], found[i]["n_dropped"], found[i]["kept"]) == (len(whole), len(whole) - len(stay), "\n".join(stay))
        assert found[i]["n"] == 1


def _best_phrases(min_count, top):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang, *_ in _rows():
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", _lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        inside = {q[i : i + k] for q in often for k in range(2, len(q)) for i in range(len(q) - k + 1) if f[q] >= f[q[i : i + k]]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, p.decode(), -a, l, r, total[lang], -score


@pytest.mark.parametrize("min_count, shards", [(9, 3), (30, 1)])
def test_phrases_equal_brute_force(docs, monkeypatch, min_count, shards):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 400)  # many blocks, so that all shards have some
    found = phrases.collocations(docs, 50, min_count=min_count, shards=shards)
    expected = set(_best_phrases(min_count, 50))
    assert expected and {tuple(r) for r in found.collect()} == expected


def test_few_scans_count_all_phrases(docs, monkeypatch):
    scans, counter = [], phrases._counter
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 400)
    monkeypatch.setattr(phrases, "_counter", lambda *given: scans.append(given) or counter(*given))
    phrases.count_phrases(docs, min_count=9, max_words=5, shards=3)
    assert 3 < len(scans) <= 3 + 4  # the shards, then at most one scan of all for each size from 2 to 5


def test_each_bucket_of_counts_lies_in_one_task(spark):
    found = spark.range(5000).selectExpr("xxhash64(id % 999) AS hash", "1 AS size", "id AS block", "1L AS n")
    dealt = phrases._by_bucket(found, 7).select(F.pmod(F.hash("hash"), F.lit(7)).alias("bucket"), F.spark_partition_id().alias("task"), "n")
    tasks = dealt.groupBy("bucket").agg(F.countDistinct("task").alias("tasks"), F.min("task").alias("task"), F.sum("n").alias("n")).collect()
    assert {(r["tasks"], r["task"]) for r in tasks} == {(1, i) for i in range(7)} and sum(r["n"] for r in tasks) == 5000


def test_counts_hold_no_texts_and_a_filter_takes_few_jobs(spark):
    assert "string" not in phrases._COUNTS
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    hashes = spark.range(1000).select(F.xxhash64("id").alias("hash")).localCheckpoint()
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        spark.sparkContext.setJobGroup("filter", "filter")
        bits = phrases._filter(hashes)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("filter")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    assert 0 < len(jobs) < 5
    assert phrases._holds(bits, np.array([r["hash"] for r in hashes.collect()]).view(np.uint64)).all()


def test_alignment_equals_brute_force(docs, monkeypatch):
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    paths = [queries.tokenizer_path(name) for name in queries.ALIGNED_FILES]
    contents = [open(path, "rb").read() for path in paths]
    bytes_a, bytes_b = alignment.ByteTokens(contents[0]).tokens, alignment.PieceTokens(contents[1]).tokens
    side_a = tokenizers.Tokenizer.from_file(paths[0])
    side_a.encode_special_tokens = True
    side_b = sentencepiece.SentencePieceProcessor(model_file=paths[1])

    links, groups = {}, {}
    for i, text, *_ in _rows():
        a = side_a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = side_b.encode(text) if text else []
        if b"".join(bytes_a[x] for x in a) != b"".join(bytes_b[x] for x in b) or text and b"".join(bytes_a[x] for x in a) != f" {text}".encode():
            a, b = [], []
        cover_a = [k for k, x in enumerate(a) for _ in bytes_a[x]]
        cover_b = [k for k, x in enumerate(b) for _ in bytes_b[x]]
        links[i] = [(a[p], b[q]) for p, q in sorted(set(zip(cover_a, cover_b)))]
        ends = [k + 1 for k in range(len(cover_a)) if cover_a[k : k + 2] != [cover_a[k]] * 2 and cover_b[k : k + 2] != [cover_b[k]] * 2]
        groups[i] = [tuple([ids[k] for k in sorted(set(cover[s:e]))] for ids, cover in ((a, cover_a), (b, cover_b))) for s, e in zip([0, *ends], ends)]
    count = collections.Counter(pair for of_text in links.values() for pair in of_text)
    best = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 500)
    found = alignment.align(docs, *paths).collect()
    assert len(found) == len(links)
    for r in found:
        own = links[r["doc_id"]]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups[r["doc_id"]])
        assert (r["n_groups"], r["n_links"]) == (len(groups[r["doc_id"]]), len(own))
        assert (r["n_best"], r["count_sum"]) == (sum(count[p] == best[p[1]] for p in own), sum(count[p] for p in own))
        assert r["groups_sha256"] == (hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_empty_tables(spark, docs, scratch):
    none = docs.where("false")
    runs = lines.LineRuns(spark, f"{scratch}/runs")
    runs.add(none)
    assert lines.drop_lines(none, runs.frequent()).count() == 0
    assert phrases.collocations(none, 5).count() == 0
    assert alignment.align(none, *[queries.tokenizer_path(name) for name in queries.ALIGNED_FILES]).count() == 0
    assert os.path.isdir(f"{scratch}/runs")
