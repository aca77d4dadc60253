"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything is a Spark expression over one row, so nothing is shuffled and no document needs
another. Positions are code points, ends exclusive. A null text is treated as empty; a text
without findings gets an empty span list. Repeated rows each get their own result, and input
columns named like an added column are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.llm.words import whole_text

#: Characters of text before and after a span in which context words count.
CONTEXT_CHARS = 40
#: Spans scoring below this are left out.
MIN_SCORE = 0.5
CONTEXT_BONUS = 0.3

_SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
_FOUND = "array<struct<start:int,end:int,value:string,near:string>>"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``marker`` is a cheap test that every text with a match passes. Patterns use possessive
    repeats, so very long runs of matching characters need neither deep recursion nor retries.
    """

    name: str
    pattern: str
    marker: str
    score: float
    context: str


#: Kinds reported for every confirmed match.
BASE_KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        0.9,
        r"mail|contact|write to",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".", 0.6, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "", 0.7, r"card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", 0.7, r"phone|call|tel|mobile|fax"),
)
#: Kinds that the checksum or the words around them must support.
FURTHER_KINDS = (
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        "",
        0.8,
        r"iban|account|bank",
    ),
    Kind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "-",
        0.3,
        r"ssn|social security|tax id|national id",
    ),
)


def _matches(text: Column, kind: Kind) -> Column:
    """Leftmost non-overlapping matches with position, value and the text around each.

    Splitting by the pattern gives the text between matches, so positions are running sums of
    lengths.
    """
    pattern = F.lit(kind.pattern)
    none = F.array().cast(_FOUND)
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, kind.pattern, -1)

    def located(pair: Column) -> Column:
        step = lambda done, at: F.struct(
            (done["pos"] + F.length(at["gap"]) + F.length(at["value"])).alias("pos"),
            F.concat(
                done["found"],
                F.array(
                    F.struct(
                        (done["pos"] + F.length(at["gap"])).alias("start"),
                        (done["pos"] + F.length(at["gap"]) + F.length(at["value"])).alias("end"),
                        at["value"].alias("value"),
                        F.concat(F.right(at["gap"], F.lit(CONTEXT_CHARS)), F.lit(" "), F.left(at["after"], F.lit(CONTEXT_CHARS))).alias("near"),
                    )
                ),
            ).alias("found"),
        )
        rows = F.arrays_zip(
            F.slice(pair["between"], 1, F.size(pair["values"])).alias("gap"),
            pair["values"].alias("value"),
            F.slice(pair["between"], 2, F.size(pair["values"])).alias("after"),
        )
        return F.aggregate(rows, F.struct(F.lit(0).alias("pos"), none.alias("found")), step)["found"]

    both = F.array(F.struct(values.alias("values"), between.alias("between")))
    found = F.flatten(F.transform(both, lambda b: F.when(F.size(b["values"]) > 0, located(b)).otherwise(none)))
    return F.when(_may_hold(text, kind), found).otherwise(none)


def _may_hold(text: Column, kind: Kind) -> Column:
    if kind.name == "card":
        return text.rlike(r"[0-9](?:[\x20-]?[0-9]){12}")
    if kind.name == "iban":
        return text.rlike(r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}")
    return text.contains(kind.marker)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Card checksum: every second digit from the right doubled, the sum divisible by ten."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Account-number checksum: first four characters moved to the end, letters as 10 to 35."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.left(plain, F.lit(4)))

    def step(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substring(moved, place, F.lit(1)))
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)"


def _confirmed(kind: Kind, value: Column) -> Column:
    if kind.name == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind.name == "card":
        digits = _digits(value)
        return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)
    if kind.name == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind.name == "iban":
        return passes_mod97(value)
    return F.lit(True)


def _scored(kind: Kind, found: Column) -> Column:
    confirmed = F.filter(found, lambda m: _confirmed(kind, m["value"]))
    scored = F.transform(
        confirmed,
        lambda m: F.struct(
            F.lit(kind.name).alias("kind"),
            m["start"].alias("start"),
            m["end"].alias("end"),
            (F.lit(kind.score) + F.when(F.lower(m["near"]).rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)).alias("score"),
        ),
    )
    return F.filter(scored, lambda s: s["score"] >= MIN_SCORE).cast(_SPANS)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``pii_spans``: kind, start, end and score of each finding, by kind, then start."""
    spans = [_scored(k, _matches(whole_text(text), k)) for k in BASE_KINDS + FURTHER_KINDS]
    return docs.withColumn("pii_spans", F.concat(*spans))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with each finding replaced by ``<kind>``; overlapping findings become one.

    Needs ``pii_spans`` and drops it. Texts without findings stay as they are, nulls included.
    """
    whole = whole_text(text)
    by_start = F.sort_array(F.transform("pii_spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def cut(done: Column, span: Column) -> Column:
        piece = F.concat(F.substring(whole, done["pos"] + 1, span["start"] - done["pos"]), F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(
            F.greatest(done["pos"], span["end"]).alias("pos"),
            F.when(span["start"] >= done["pos"], F.concat(done["parts"], F.array(piece))).otherwise(done["parts"]).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("pos"), F.array().cast("array<string>").alias("parts"))
    finish = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(whole, done["pos"] + 1, F.length(whole)))
    clean = F.when(F.size("pii_spans") > 0, F.aggregate(by_start, start, cut, finish)).otherwise(F.col(text))
    return docs.withColumn(text, clean).drop("pii_spans")
