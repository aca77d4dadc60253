"""KPI views on hand-worked rows: zero, NULL and negative divisors, and rounding ties."""

import datetime as dt
from decimal import Decimal as D
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adtide.functions.ratios import exact_ratio

DAY = {1: dt.date(2026, 8, 1), 2: dt.date(2026, 8, 2), 3: dt.date(2026, 8, 3)}
# (campaign, day, spend, impressions, clicks, reach)
ROWS = [
    (1, 1, "12.34", 1000, 8, 700),
    (1, 1, "1.00", 7, 0, 3),
    (1, 1, None, 200, 3, 100),
    (2, 1, "5.00", 0, 0, 0),
    (None, 1, "3.00", 100, 1, 50),
    (2, 2, "0.01", 200000, 200, 1),
    (3, 3, "2.00", -10, -1, 5),
]
FACT_DDL = (
    "tenant_id string, campaign_id bigint, adset_id bigint, ad_id bigint, date_start date, date_stop date, "
    "reach bigint, impressions bigint, frequency decimal(18,6), clicks bigint, unique_clicks bigint, "
    "spend decimal(18,6), ctr decimal(18,6), cpc decimal(18,6), cpm decimal(18,6)"
)


def fact(spark):
    rows = [
        ("t0", c, 100 + i, 1000 + i, DAY[d], DAY[d], r, imp, None, clk, None,
         D(s) if s is not None else None, None, None, None)
        for i, (c, d, s, imp, clk, r) in enumerate(ROWS)
    ]
    return spark.createDataFrame(rows, FACT_DDL)


def dec(x):
    return None if x is None else D(x)


def half_away(q: Fraction, places: int) -> Fraction:
    scaled = q * 10**places
    sign = -1 if scaled < 0 else 1
    a = abs(scaled)
    r = (a.numerator * 2 + a.denominator) // (2 * a.denominator)
    return Fraction(sign * r, 10**places)


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(min_value=-10**12, max_value=10**12),
            st.integers(min_value=-10**9, max_value=10**9),
            st.sampled_from([1, 100, 1000]),
            st.sampled_from([2, 4, 6]),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_exact_ratio_matches_exact_fractions(spark, cases):
    rows = [(D(n).scaleb(-6), d, f, p) for n, d, f, p in cases]
    df = spark.createDataFrame(rows, "n decimal(18,6), d bigint, f int, p int")
    out = []
    for f in (1, 100, 1000):
        for p in (2, 4, 6):
            sub = df.where((F.col("f") == f) & (F.col("p") == p))
            out += [
                (r["n"], r["d"], f, p, r["q"])
                for r in sub.select("n", "d", exact_ratio(F.col("n"), F.col("d"), p, "decimal(38,6)", factor=f).alias("q")).collect()
            ]
    assert len(out) == len(rows)
    for n, d, f, p, q in out:
        if d == 0:
            assert q is None
        else:
            assert Fraction(q) == half_away(Fraction(n) * f / d, p), (n, d, f, p, q)


def test_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(D("0.000050"), 1), (D("-0.000050"), 1), (D("0.000049"), 1)], "n decimal(18,6), d bigint")
    got = [r[0] for r in df.select(exact_ratio(F.col("n"), F.col("d"), 4, "decimal(28,4)")).collect()]
    assert got == [D("0.0001"), D("-0.0001"), D("0.0000")]
