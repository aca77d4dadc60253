"""Document operators against plain Python over made-up texts, odd rows included."""

import collections
import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adtide.llm import bpe, licences, mixing, neardup, personal, quality, queries, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, kept string, SIZE int"


def _rows():
    rng = random.Random(4)
    say = lambda n: " ".join("".join(rng.choice("abcdeilnorst") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    base = [say(120) for _ in range(4)]
    texts = [None, "", " \n\t ", "one", "One", "x" * 5000, "1 " * 3000, "é ß 日本 😀 " * 40, "# $ " * 60, "same words here " * 40]
    texts += base + base[:2] * 3
    for text in base * 4:  # near copies: some words changed
        words = text.split()
        for _ in range(rng.randrange(1, 9)):
            words[rng.randrange(len(words))] = say(1)
        texts.append(" ".join(words))
    texts += [f"{say(60)}\n{base[0]}\n{say(30)}" for _ in range(4)]
    # invented contact data; the card number is a well-known test number
    texts += [f"{say(9)} a.b@mail.example.com, +1 (555) 010-9999 or 10.0.0.255 {say(3)} card 4111 1111 1111 1111 and 999.1.1.1"]
    texts += ["a@b.c_d@e.f.g 4111 1111 1111 1112 +12345", "account GB82 WEST 1234 5698 7654 32 at the bank"]
    return [(i, t, (None, "a", "b", "c")[i % 4], "old", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def texts():
    return {i: t or "" for i, t, *_ in _rows()}


def test_tokens_decode_to_the_text_and_follow_the_merge_order(spark, docs, texts):
    tiktoken = pytest.importorskip("tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    path = queries.ranks_path()
    expected = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    rows = docs.withColumn("ids", bpe.encode_text(spark, path, F.col("text"))).withColumn("back", bpe.decode_ids(spark, path, F.col("ids")))
    for r in rows.collect():
        assert r["ids"] == expected.encode_ordinary(texts[r["doc_id"]])
        assert bytes(r["back"]).decode() == texts[r["doc_id"]]


def test_near_duplicate_groups_equal_brute_force(docs, texts):
    sets = {}
    for i, text in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r["doc_id"]: r for r in neardup.group_near_duplicates(docs).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == group
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert neardup.drop_near_duplicates(docs).count() == len(set(group.values()))


def test_sets_of_one_block_join_their_groups():
    rng = random.Random(8)
    for _ in range(200):
        # made-up sets around common ones, some with many shingles that no other set has
        sets = [sorted(set(range(20 * (k % 3), 20 * (k % 3) + rng.randrange(12, 20))) | {1000 * k + j for j in range(rng.randrange(1, 8))}) for k in range(1, 10)]
        roots = [rng.choice((k, max(1, k - 3))) for k in range(1, 10)]
        expected = {r: r for r in roots}
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(set(a) & set(b)) >= 75 * len(set(a) | set(b)):
                    low, high = sorted((expected[roots[i]], expected[roots[j]]))
                    expected = {r: low if g == high else g for r, g in expected.items()}
        block = pa.table({"root": pa.array(roots, pa.int64()), "shingles": pa.array(sets, pa.list_(pa.int64()))})
        found = neardup._links_within(block, 75)
        assert dict(zip(found["b"].to_pylist(), found["a"].to_pylist())) == {r: g for r, g in expected.items() if r != g}


def test_groups_without_a_common_centre_are_found(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", 400)  # many small blocks
    rng = random.Random(9)
    words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    # windows over one long text: only neighbours are similar, so each chain has no centre
    rows = [(i, " ".join(words[6 * i : 6 * i + 100])) for i in range(25)] + [(100 + i, " ".join(words[200 + 40 * i : 300 + 40 * i])) for i in range(3)]
    texts = dict(rows)
    shingles = {i: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = neardup.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == group


def test_texts_under_one_key_or_none_keep_their_links(spark):
    say = lambda name, last: " ".join(f"{name}{i}" for i in range(60)) + f" {last}"
    rows = [(1, say("a", 1)), (2, say("a", 2)), (2, say("b", 1)), (3, say("b", 2)), (None, say("c", 1)), (4, say("c", 2)), (5, None)]
    found = neardup.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    key = lambda pair: (pair[0] is not None, pair)
    expected = [(1, 1), (2, 1), (2, 2), (3, 2), (None, 4), (4, 4), (5, 5)]
    assert sorted(((r["doc_id"], r["component_id"]) for r in found), key=key) == sorted(expected, key=key)


def test_quality_counts_and_verdicts(docs, texts):
    for r in quality.judge(quality.count_rules(docs)).collect():
        w = WORD.findall(texts[r["doc_id"]])
        grams = list(zip(w, w[1:], w[2:]))
        times = collections.Counter(grams)
        repeated = {k for i, g in enumerate(grams) if times[g] > 1 for k in (i, i + 1, i + 2)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(repeated))
        failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
        assert r["base_failed"] == failed and not (failed and r["kept"])
        assert r["kept"] or r["n_failed"]


def test_personal_data_positions_and_redaction(docs, texts):
    found = personal.find_personal_data(docs)
    spans = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"] : s["end"]]) for s in r["pii_spans"]] for r in found.collect()}
    last = max(texts)
    assert spans[last - 2] == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert spans[last - 1] == [("email", "a@b.c"), ("email", "_d@e.f.g")]
    assert spans[last] == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert not any(spans[i] for i in range(last - 2))
    clean = {r["doc_id"]: r["text"] for r in personal.redact(found).collect()}
    assert clean[last] == "account <iban> at the bank" and clean[0] is None


def test_repeated_passages_equal_brute_force(docs, texts):
    length = 100
    data = {i: t.encode() for i, t in texts.items()}
    times = collections.Counter(d[k : k + length] for d in data.values() for k in range(len(d) - length + 1))
    for r in repeats.remove_repeats(docs, length=length).collect():
        own = data[r["doc_id"]]
        gone = {q for k in range(len(own) - length + 1) if times[own[k : k + length]] > 1 for q in range(k, k + length)}
        assert bytes(r["kept"]) == bytes(b for q, b in enumerate(own) if q not in gone)
        assert (r["n_removed"], r["n_spans"]) == (len(gone), sum(q - 1 not in gone for q in gone))


def test_encoding_takes_memory_in_proportion_to_few_copies_of_the_text():
    texts = pa.array([" ".join(f"{i * 7919 % 99991:x}" for i in range(k, k + 2000)) for k in range(0, 600_000, 2000)])  # made-up words
    encoder = bpe.Encoder(bpe.read_ranks(queries.ranks_path()))
    tracemalloc.start()
    try:
        encoder.encode(texts)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 20 * texts.nbytes


def test_each_phrase_is_parsed_and_moved_once(spark):
    pieces = spark.range(9).selectExpr("id", "id AS key", "1L AS copies", "CAST(repeat(string(id), 900) AS binary) AS data")
    plan = repeats._compared(pieces, 400, 32)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse(data") == 1


def test_repeated_starts_side_by_side_are_one_range(spark):
    data = " ".join(str(i * i) for i in range(300))  # made-up text without repeats of its own
    pieces = spark.createDataFrame([(i, i, 1, bytearray(data.encode())) for i in range(2)], "id long, key long, copies long, data binary")
    for step in (32, 1):
        found = [[tuple(r) for r in row["repeated"]] for row in repeats._compared(pieces, 400, step).collect()]
        assert found == [[(0, len(data) - 400)]] * 2


def test_mix_meets_targets_and_limits(spark):
    rows = [(i, "w " * (1 + i % 50), (None, "a", "b", "c")[min(3, i % 9)]) for i in range(3000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    by_source = mixed.groupBy("source").agg(F.sum("size").alias("size"), F.first("source_size").alias("stated"), F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert sum(r["target"] for r in by_source) == pytest.approx(1.5 * sum(r["size"] for r in by_source))
    for r in by_source:
        assert r["size"] == r["stated"] and r["target"] <= 2 * r["size"] + 1e-6
        assert abs(r["taken"] - r["target"]) < 0.05 * r["target"]
    assert mixed.where("copies > 2 or copies < 0").isEmpty()
    assert mixing.emit(mixed).count() == mixed.agg(F.sum("copies")).first()[0]


def test_licence_families_on_held_out_notices(spark):
    rows = licences.examples(seed=99, variations=5)
    model, temperature = licences.train(spark)
    scored = licences.classify(spark.createDataFrame(rows, "truth string, paragraph string"), model, temperature)
    right, wrong_family = scored.agg(F.avg((F.col("truth") == F.col("family")).cast("int")), F.avg((~F.col("family").isin("unknown", "none") & (F.col("truth") != F.col("family"))).cast("int"))).first()
    assert right > 0.9 and wrong_family < 0.02


MIT_TEXT = """MIT License

Copyright (c) 2020 Some Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GPL_TEXT = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.
"""


def _licences_of(spark, texts):
    rows = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [(r["licences"], r["n_unknown"]) for r in sorted(rows, key=lambda r: r["doc_id"])]


def test_wrapped_licence_headers_are_recognised(spark):
    in_comment = "".join(f" * {line}".rstrip() + "\n" for line in GPL_TEXT.splitlines())
    beside_prose = "Some words of prose without an end\nReleased under the MIT License\nLicensed under CC BY 4.0\nmore words"
    texts = [MIT_TEXT, BSD_TEXT, GPL_TEXT, f"/*\n{in_comment} */\nint main() {{}}\n", beside_prose, "All rights reserved."]
    found = _licences_of(spark, texts)
    assert found == [("MIT", 0), ("BSD-3-Clause", 0), ("GPL-3.0", 0), ("GPL-3.0", 0), ("CC-BY-4.0,MIT", 0), ("", 1)]


def test_neighbouring_licences_are_told_apart(spark):
    lesser = GPL_TEXT.replace("GNU General", "GNU Lesser General")
    expected = {
        GPL_TEXT.replace("version 3", "version 2"): "GPL-2.0",
        lesser: "LGPL-3.0",
        lesser.replace("version 3", "version 2.1"): "LGPL-2.1",
        GPL_TEXT.replace("GNU General", "GNU Affero General"): "AGPL-3.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 7.": "",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        BSD_TEXT[: BSD_TEXT.index("3. ")]: "BSD-2-Clause",
        BSD_TEXT: "BSD-3-Clause",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": "MPL-2.0",
        "Released under the ISC License": "ISC",
    }
    assert dict(zip(expected, [found for found, _ in _licences_of(spark, list(expected))])) == expected


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert neardup.group_near_duplicates(none).isEmpty()
    assert quality.judge(quality.count_rules(none)).isEmpty()
    assert mixing.mix(none).isEmpty()
    assert repeats.remove_repeats(none).isEmpty()
    assert personal.find_personal_data(none).isEmpty()
