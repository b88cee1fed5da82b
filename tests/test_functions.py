"""Exact ratios, strict date and number readers, null markers and normal forms."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.functions.exact import exact_ratio
from salesmart.functions.parsing import exact_number, is_fraction, is_negative, parse_date, whole_number
from salesmart.functions.text import _normal, null_if_marker


def _half_away(fr: Fraction, places: int) -> Decimal:
    scaled = abs(fr) * 10 ** places
    whole = (2 * scaled.numerator + scaled.denominator) // (2 * scaled.denominator)
    value = Decimal(whole).scaleb(-places)
    return -value if fr < 0 else value


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**9, 10**9)),
                min_size=1, max_size=20))
def test_exact_ratio_matches_rational_arithmetic(spark, pairs):
    rows = [(Decimal(n).scaleb(-2), d) for n, d in pairs]
    df = spark.createDataFrame(rows, "n decimal(20,2), d bigint")
    got = [r[0] for r in df.select(exact_ratio(F.col("n"), F.col("d"), 2, 0)).collect()]
    for (n, d), value in zip(pairs, got):
        if d == 0:
            assert value is None
        else:
            assert value == _half_away(Fraction(n, 100 * d), 2)


def test_exact_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("100.00"), 20001)],
                               "n decimal(20,2), d bigint")
    got = [r[0] for r in df.select(exact_ratio(F.col("n"), F.col("d"), 2, 0)).collect()]
    assert got == [Decimal("0.03"), Decimal("-0.03"), Decimal("0.00")]
    assert Decimal("0.025").quantize(Decimal("0.01"), ROUND_HALF_UP) == Decimal("0.03")


def test_dates_in_every_layout_and_invalid_ones(spark):
    cases = {
        "2/24/2003 0:00": dt.date(2003, 2, 24), "2/24/2003": dt.date(2003, 2, 24),
        "2003-02-24": dt.date(2003, 2, 24), "2003-2-4": dt.date(2003, 2, 4),
        "3/4/2022": dt.date(2022, 3, 4), "2/24/2003 13:05:09": dt.date(2003, 2, 24),
        "2021/11/22": dt.date(2021, 11, 22), "20241029": dt.date(2024, 10, 29),
        "Aug 20, 2022": dt.date(2022, 8, 20), "25/12/2022": dt.date(2022, 12, 25),
        "2022-03-04T10:15:00Z": dt.date(2022, 3, 4), "  11/28/2022 0:00 ": dt.date(2022, 11, 28),
        "2/30/2021": None, "2022-02-29": None, "0000-00-00": None, "45123": None,
        "2/24/2003 25:61": None, "TBD": None, "not-a-date": None, "": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.d for r in df.select("t", parse_date(F.col("t")).alias("d")).collect()}
    assert got == cases


def test_numbers_are_read_exactly_and_strictly(spark):
    texts = ["30.0", "1e1", " 123", "12.345", "-0.004", "$12.50", "1,204.00", "12.5.1", "inf",
             "twelve", "1O", "-", "34.5", "99999999999999999999999", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", exact_number(F.col("t")).alias("x"),
                     whole_number(exact_number(F.col("t")), F.col("t")).alias("w")).collect()
    got = {r.t: (r.x, r.w) for r in rows}
    assert got["30.0"][1] == 30 and got["1e1"][1] == 10 and got[" 123"][1] == 123
    assert got["12.345"][0] == Decimal("12.345")
    assert got["-0.004"][0] == Decimal("-0.004")
    for bad in ["$12.50", "1,204.00", "12.5.1", "inf", "twelve", "1O", "-",
                "99999999999999999999999", None]:
        assert got[bad] == (None, None), bad
    assert got["34.5"][0] == Decimal("34.5") and got["34.5"][1] is None


def test_null_markers_are_exact(spark):
    texts = ["NA", " NA", "na", "N/A", "", "#N/A", "null", "USA", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(null_if_marker(F.col("t"))).collect()]
    assert got == [None, " NA", "na", None, None, None, None, "USA", None]


def test_normal_form_is_idempotent_and_folds_case_space_and_composition():
    decomposed = "Cafe\u0301  Sol "  # e followed by a combining acute accent
    assert _normal(decomposed) == _normal("café sol") == "café sol"
    for text in ["USA ", "  Ünited\tKingdom", "STRASSE", decomposed]:
        assert _normal(_normal(text)) == _normal(text)


def test_fractions_and_signs_are_told_from_the_digits(spark):
    fractions = {"1e-19": True, "-1e-19": True, "123456789012345678901.5": True, "1.5e1": False, "1.25e1": True,
                 "100e-2": False, "10.0e-2": True, "0e-5": False, "0.000": False, "1e99": False, "x.5": False, "7": False}
    negative = {"-1e-19", "-0.004"}
    df = spark.createDataFrame([(t,) for t in [*fractions, "-0.004", "-0", "-0.0e3"]], "t string")
    got = df.select("t", is_fraction(F.col("t")).alias("f"), is_negative(F.col("t")).alias("n")).collect()
    assert {r.t: r.f for r in got if r.t in fractions} == fractions
    assert {r.t for r in got if r.n} == negative
