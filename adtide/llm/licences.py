"""Licence notices: a trained paragraph classifier, confirmed against known wording.

Texts are split into passages: wrapped lines are joined again, without their comment signs, and a
passage ends with its paragraph or sentence, since each known wording is one sentence. Passages
with a legal term are classified by a logistic regression over hashed one- and two-word features.
Besides the licence families it knows two classes: ``unknown`` for notices of
other licences and ``none`` for ordinary text that uses legal words and for
clauses that only accompany a notice, such as disclaimers. Its probabilities are
calibrated by a temperature fitted on held-out examples, and a family below ``MIN_PROBABILITY``
counts as unknown. A family is possible only if the passage holds most words of one of its known
wordings and the words that tell it from its neighbours, such as the version; the probabilities are
those among the possible classes.

Training uses variations of the wordings below, a few thousand short rows at every corpus size.
Scoring is a Spark ML model and column functions. Null and empty texts have no notices. Repeated
rows are scored alike; columns named like an added one are replaced.
"""

from __future__ import annotations

import random
import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.llm.words import whole_text

_MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
_BSD_GRANT = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"


def _gnu(name: str, short: str, version: str) -> tuple[str, ...]:
    return (
        f"This work is licensed under the {name}, version {version}",
        f"{name} Version {version}",
        f"Licensed under the {short}v{version}",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {name}, either version {version} of the License, or any later version",
        f"This program is free software; you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version",
        *(f"SPDX-License-Identifier: {short}-{version if '.' in version else version + '.0'}{ending}" for ending in ("", "-only", "-or-later")),
    )


#: Known wordings of each family.
WORDINGS = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
        "Apache License Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "MIT": (
        "MIT License",
        "Released under the MIT License",
        _MIT_GRANT,
        f"{_MIT_GRANT} (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
        "SPDX-License-Identifier: MIT",
    ),
    "GPL-2.0": _gnu("GNU General Public License", "GPL", "2"),
    "GPL-3.0": _gnu("GNU General Public License", "GPL", "3"),
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "LGPL", "3"),
    "AGPL-3.0": _gnu("GNU Affero General Public License", "AGPL", "3"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License, version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License, version 2.0",
        "SPDX-License-Identifier: EPL-2.0",
    ),
    "BSD-2-Clause": (
        "Released under the BSD 2-Clause License",
        f"{_BSD_GRANT}: must reproduce the above",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License",
        f"{_BSD_GRANT}: must reproduce the above endorse or promote",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "ISC": (
        "ISC License",
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        "SPDX-License-Identifier: ISC",
    ),
    "CC0-1.0": (
        "Licensed under CC0 1.0",
        "This work is licensed under a Creative Commons CC0 1.0 Universal License",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
        "SPDX-License-Identifier: Unlicense",
    ),
}


def _gnu_words(short: str, version: str) -> str:
    kind = {"GPL": "(?!.*(?:lesser|library|affero|lgpl|agpl))", "LGPL": "(?=.*(?:lesser|library|lgpl))", "AGPL": "(?=.*(?:affero|agpl))"}[short]
    return rf"{kind}.*(?:version |\bv ?|gpl[ -]?v?){version}(?![.\d])"


#: What the words of a notice must match to be of the family and not of one with nearly the same wording.
TELLING_WORDS = {
    "Apache-2.0": r".*apache.*\b2\.0",
    "MIT": r".*(?:\bmit\b|free of charge)",
    "GPL-2.0": _gnu_words("GPL", r"2(?:\.0)?"),
    "GPL-3.0": _gnu_words("GPL", r"3(?:\.0)?"),
    "LGPL-2.1": _gnu_words("LGPL", r"2\.1"),
    "LGPL-3.0": _gnu_words("LGPL", r"3(?:\.0)?"),
    "AGPL-3.0": _gnu_words("AGPL", r"3(?:\.0)?"),
    "MPL-2.0": r".*(?:mozilla|mpl).*2\.0",
    "EPL-2.0": r".*(?:eclipse|epl).*2\.0",
    "BSD-2-Clause": r"(?!.*(?:endorse|advertising|[34]-clause)).*(?:must reproduce|2-clause)",
    "BSD-3-Clause": r"(?!.*(?:advertising|[24]-clause)).*(?:endorse|3-clause)",
    "ISC": r".*(?:\bisc\b|fee.* provided that)",
    "CC0-1.0": r".*\bcc0\b",
    "Unlicense": r".*unlicense|.*unencumbered",
}
_CC_TERMS = {"NC": ("NonCommercial", "non[ -]?commercial"), "SA": ("ShareAlike", "share[ -]?alike"), "ND": ("NoDerivatives", "no[ -]?deriv")}
for _terms in ((), ("NC",), ("SA",), ("ND",), ("NC", "SA"), ("NC", "ND")):
    for _version, _kind in (("4.0", "International"), ("3.0", "Unported")):
        _short, _long = "-".join(("BY", *_terms)), "-".join(("Attribution", *(_CC_TERMS[t][0] for t in _terms)))
        WORDINGS[f"CC-{_short}-{_version}"] = (
            f"Licensed under CC {_short} {_version}",
            f"This work is licensed under a Creative Commons {_long} {_version} {_kind} License",
            f"SPDX-License-Identifier: CC-{_short}-{_version}",
        )
        _stated = "".join(f"(?{'=' if t in _terms else '!'}.*(?:{words}|-{t.lower()}\\b))" for t, (_, words) in _CC_TERMS.items())
        TELLING_WORDS[f"CC-{_short}-{_version}"] = rf"{_stated}.*\b{re.escape(_version)}"

_OTHER_NOTICES = (
    "Licensed under the {} License",
    "Released under the {} Public License, version {}",
    "This work is licensed under the terms of the {} agreement",
    "All rights reserved by {}, no licence is granted",
    "SPDX-License-Identifier: {}",
)
_ORDINARY = (
    "The {} driver lost the license plate of the {} car",
    "She asked for permission to enter the {} with {}",
    "His rights and the copyright lawyer of {} were discussed in {}",
    "The warranty of the {} ended when {} broke",
    "A fishing licence from {} costs {}",
)
#: Clauses that stand beside the notices of several licences and name none.
_ACCOMPANYING = (
    "Copyright (c) 2020 {} {}",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE",
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "See the GNU General Public License for more details",
    "You should have received a copy of the GNU General Public License along with this program",
    "You may obtain a copy of the License at {}",
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    "See the License for the specific language governing permissions and limitations under the License",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED",
)
UNKNOWN, NONE = "unknown", "none"
CLASSES = (*WORDINGS, UNKNOWN, NONE)

LEGAL_TERM = r"(?i)licen[cs]|copyright|permission|redistribut|warrant|rights reserved|creative commons|public domain"
VARIATIONS = 60
FEATURES = 1 << 13
MIN_PROBABILITY = 0.6
#: Share of a known wording's distinct words that a paragraph must hold.
MIN_SHARED_WORDS = 0.8

_TOKEN = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
#: Comment signs at the start or end of a line.
_COMMENT_SIGNS = r"(?m)^[ \t]*+(?:(?://+|/?\*+/?|#+|;+|--+|%+|>+|<!--)[ \t]*+)*+|(?<![*#])(?:\*++/?|#++|-->)[ \t\r]*+$|\r$"
#: Line breaks inside a wrapped paragraph: after a long line, or where the next one goes on in lower case.
_WRAPS = r"\n(?=[Vv]ersion \d)|\n(?<=[^\n]{40}\n)(?=\S)|\n(?<=[^\n]{20}\n)(?=[a-z(])"
#: Conditions that tell the BSD licences apart; they stand in paragraphs of their own.
_BSD_CONDITIONS = r"(?i)must\s+reproduce\s+the\s+above|advertising\s+materials|endorse\s+or\s+promote"
#: Passages end at line breaks, sentence ends, and before list items and the usual openings of a notice.
_PASSAGE_ENDS = (
    r"""\n+|(?<=[^\s.]{2}[.!?]["')\]]?)(?<![Vv]ers?\.)\s+|(?<=[。！？])|(?<=[:;])\s+(?=\(?\w{1,2}[.)]\s)"""
    r"|(?<![\w-])(?=(?:SPDX-License-Identifier|(?:Licensed|Released) under|Permission (?:is hereby|to use)|Redistribution and use"
    r"|This (?:\w+ ){1,3}(?:licensed|free software)|Copyright|All [Rr]ights [Rr]eserved)\b)"
)
_ADDED = ("licences", "n_notices", "n_unknown", "best_probability")


def examples(seed: int, variations: int = VARIATIONS) -> list[tuple[str, str]]:
    """``family, paragraph`` rows: wordings with words lost and invented words around them."""
    rng = random.Random(seed)
    invent = lambda: "".join(rng.choice("aeioubdfglmnrst") for _ in range(rng.randrange(3, 10)))
    around = lambda: " ".join(invent() for _ in range(rng.randrange(4)))
    rows = []
    for family, wordings in WORDINGS.items():
        for wording in wordings:
            for _ in range(variations):
                notice = " ".join(w for w in wording.split() if rng.random() > 0.04)
                told = re.match(TELLING_WORDS[family], " ".join(re.findall(_TOKEN, notice.lower())))
                rows.append((family, f"{around()} {notice if told else wording} {around()}"))
    for name, patterns in ((UNKNOWN, _OTHER_NOTICES), (NONE, _ORDINARY + _ACCOMPANYING)):
        for pattern in patterns:
            rows += [(name, f"{around()} {pattern.format(invent(), invent())} {around()}") for _ in range(2 * variations)]
    return rows


def passages(text: Column) -> Column:
    """The text's passages, in order. A BSD grant is followed by what tells its conditions apart."""
    unwrapped = F.regexp_replace(F.regexp_replace(text, _COMMENT_SIGNS, ""), _WRAPS, " ")

    def split(part: Column) -> Column:
        conditions = F.array_join(F.regexp_extract_all(part, F.lit(_BSD_CONDITIONS), F.lit(0)), " ")
        return F.transform(F.split(part, _PASSAGE_ENDS, -1), lambda p: F.when(p.startswith("Redistribution and use"), F.concat_ws(" ", p, conditions)).otherwise(p))

    return F.flatten(F.transform(F.split(unwrapped, "(?=Redistribution and use)", -1), split))


def tokens(paragraph: Column) -> Column:
    return F.regexp_extract_all(F.lower(paragraph), F.lit(_TOKEN), F.lit(0))


def _features(rows: DataFrame, paragraph: str) -> DataFrame:
    """Adds ``_words`` and ``_grams``, the paragraph's words and its one- and two-word features."""
    pairs = F.zip_with(F.col("_words"), F.slice("_words", F.lit(2), F.size("_words")), lambda a, b: F.concat_ws(" ", a, b))
    return rows.withColumn("_words", tokens(F.col(paragraph))).withColumn("_grams", F.concat("_words", F.filter(pairs, lambda p: p.contains(" "))))


def train(spark: SparkSession, seed: int = 5) -> tuple[PipelineModel, float]:
    """The fitted classifier and its temperature."""

    def labelled(own_seed: int) -> DataFrame:
        rows = [(float(CLASSES.index(family)), text) for family, text in examples(own_seed)]
        return _features(spark.createDataFrame(rows, "label double, paragraph string"), "paragraph")

    hashing = HashingTF(inputCol="_grams", outputCol="_vector", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(featuresCol="_vector", rawPredictionCol="_raw", probabilityCol="_p", predictionCol="_class", regParam=0.001, maxIter=60)
    model = Pipeline(stages=[hashing, regression]).fit(labelled(seed))
    held_out = model.transform(labelled(seed + 1)).select("label", vector_to_array("_raw").alias("raw"))
    scales = [0.5, 0.75, 1.0, 1.5, 2.0, 3.0]
    loss = lambda t: F.avg(-F.log(F.greatest(F.lit(1e-12), F.get(_softmax(F.col("raw"), t), F.col("label").cast("int")))))
    losses = held_out.agg(*[loss(t).alias(str(i)) for i, t in enumerate(scales)]).first()
    return model, min(zip(losses, scales))[1]


def _softmax(raw: Column, temperature: float) -> Column:
    grown = F.transform(raw, lambda x: F.exp((x - F.array_max(raw)) / temperature))
    total = F.aggregate(grown, F.lit(0.0), lambda a, x: a + x)
    return F.transform(grown, lambda x: x / total)


def classify(paragraphs: DataFrame, model: PipelineModel, temperature: float, paragraph: str = "paragraph") -> DataFrame:
    """Adds ``family`` and ``probability`` to every paragraph."""
    scored = model.transform(_features(paragraphs, paragraph)).withColumn("_all", _softmax(vector_to_array("_raw"), temperature))
    said = F.array_join("_words", " ")

    def possible(family: str) -> Column:
        known = F.array(*[F.array(*map(F.lit, sorted(set(re.findall(_TOKEN, wording.lower()))))) for wording in WORDINGS[family]])
        return said.rlike(f"^(?:{TELLING_WORDS[family]})") & F.exists(known, lambda words: F.size(F.array_intersect("_words", words)) >= MIN_SHARED_WORDS * F.size(words))

    names = F.array(*map(F.lit, CLASSES))
    likeliest = lambda values: F.get(names, F.array_position(values, F.array_max(values)).cast("int") - 1)
    scored = scored.withColumn("_possible", F.array(*map(possible, WORDINGS), F.lit(True), F.lit(True)))
    scored = scored.withColumn("_left", F.zip_with("_all", "_possible", lambda p, may: F.when(may, p).otherwise(0.0)))
    total = F.aggregate("_left", F.lit(0.0), lambda a, p: a + p)
    scored = scored.withColumns({"probability": F.array_max("_left") / F.greatest(total, F.lit(1e-300)), "family": likeliest(F.col("_left"))})
    none = likeliest(F.col("_all")) == NONE
    sure = (F.col("family") != NONE) & (F.col("probability") >= MIN_PROBABILITY)
    family = F.when(none, NONE).when(sure, F.col("family")).otherwise(UNKNOWN)
    return scored.withColumn("family", family).drop("_words", "_grams", "_vector", "_raw", "_p", "_class", "_all", "_possible", "_left")


def scan_licences(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Adds the confirmed families (sorted, comma-joined), and counts of notices and unknown ones."""
    model, temperature = train(docs.sparkSession)
    legal = F.filter(passages(whole_text(text)), lambda passage: passage.rlike(LEGAL_TERM))
    holding = docs.where(whole_text(text).rlike(LEGAL_TERM)).select(F.col(key).alias("_key"), F.explode(legal).alias("paragraph"))
    # counted by condition: a filter would be pushed down and compute the classes once more
    is_notice, known = F.col("family") != NONE, ~F.col("family").isin(UNKNOWN, NONE)
    per_doc = classify(holding, model, temperature).groupBy("_key").agg(
        F.array_join(F.sort_array(F.collect_set(F.when(known, F.col("family")))), ",").alias("licences"),
        F.count_if(is_notice).alias("n_notices"),
        F.count_if(F.col("family") == UNKNOWN).alias("n_unknown"),
        F.max(F.when(is_notice, F.col("probability"))).alias("best_probability"),
    )
    joined = docs.drop(*_ADDED).join(per_doc, F.col(key) == F.col("_key"), "left").drop("_key")
    zero = F.lit(0).cast("bigint")
    return joined.withColumns(
        {"licences": F.coalesce("licences", F.lit("")), "n_notices": F.coalesce("n_notices", zero), "n_unknown": F.coalesce("n_unknown", zero)}
    )
