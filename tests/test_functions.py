"""Column functions on small rows built here, including odd ones."""

import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mietwerk.functions import literals as L
from mietwerk.operators.projection import HANDICAP_CODES, KITCHEN_CODES


def _eval(spark, values, fn, t="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {t}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_to_int(spark):
    vals = ["+7", "3.0", "EG", "01067", " 10117 ", "10115.0", "k.A.", "", None, "true", "false",
            "1e3", "3.5", "2147483648", "-2147483648", " 12 "]
    assert _eval(spark, vals, L.to_int) == [7, None, None, 1067, 10117, None, None, None, None, 1, 0,
                                            None, None, None, -2147483648, 12]


def test_to_double(spark):
    vals = ["1e3", "1.200", "1,5", "1d", ".5", "0x1p3", "nan", "inf", "1_000", "", None, "true", "-2.5E-1", "1e999"]
    assert _eval(spark, vals, L.to_double) == [1000.0, 1.2, None, None, 0.5, None, None, None, None, None,
                                               None, 1.0, -0.25, None]


def test_strict_offer_id(spark):
    vals = ["007", "+7", "12x", "1.0", "", None, " 42 ", "9223372036854775808", "true"]
    assert _eval(spark, vals, L.strict_offer_id) == [7, 7, None, None, None, None, 42, None, None]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(min_value=-(2 ** 31), max_value=2 ** 31 - 1), min_size=1, max_size=20))
def test_to_int_agrees_with_python_int(spark, xs):
    assert _eval(spark, [str(x) for x in xs], L.to_int) == xs


def test_decode_codes(spark):
    df = spark.createDataFrame([(v,) for v in ["0", "4", "5", "-1", "2.0", "x", None, " 1 "]], "x string")
    value, bad = L.decode_code(F.col("x"), KITCHEN_CODES)
    got = [(r[0], r[1]) for r in df.select(value, bad).collect()]
    assert got == [(None, False), (0, False), (None, True), (None, True), (None, True), (None, True),
                   (None, True), (1, False)]
    value, bad = L.decode_code(F.col("x"), HANDICAP_CODES)
    assert [r[0] for r in df.select(bad).collect()][:3] == [False, True, True]


def test_flags_types_and_rooms(spark):
    assert _eval(spark, ["y", "n", "Y", "negotiable", "", " y", None], L.yes_no_flag) == [1, 0, None, None, None, None, None]
    assert _eval(spark, ["haus_miete", "wohnung_miete", "wohnen_auf_zeit", None, "HAUS_MIETE"],
                 L.recode_property_type) == ["Haus", "Wohnung", "wohnen_auf_zeit", None, "HAUS_MIETE"]
    assert _eval(spark, [0.0, -0.0, None, 2.5, -1.0], L.default_rooms, "double") == [1.0, 1.0, 1.0, 2.5, -1.0]
    assert _eval(spark, [None, 0, 3], L.zero_fill, "int") == [0, 0, 3]


def test_price_per_sqm(spark):
    df = spark.createDataFrame([("500", "50"), ("500", "0"), ("500", ""), ("500", None), ("-10", "5")], "r string, a string")
    assert [r[0] for r in df.select(L.price_per_sqm("r", "a")).collect()] == [10.0, None, None, None, -2.0]


def test_first_token(spark):
    assert _eval(spark, ["1.200 €"], lambda c: L.first_token(c, drop_dots=True)) == ["1200"]
    assert _eval(spark, [" 65,5 m²", "65,5 m²", "65,5"], lambda c: L.first_token(c, strip="after")) == ["", "65,5", "65,5"]
    assert _eval(spark, [" 3.150 € "], lambda c: L.first_token(c, strip="before")) == ["3.150"]


def test_run_stamp(spark):
    ts = datetime.datetime(2026, 3, 2, 7, 5, 59, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    assert df.select(L.run_stamp("t")).first()[0] == "260302_0705"


@pytest.mark.parametrize("title,swap", [("WohnungsTAUSCH 1", True), ("Flat Swap", True),
                                        ("Wärmetauscher", True), ("Wohnung", False), (None, True)])
def test_swap_titles(spark, title, swap):
    from mietwerk.operators.listings import is_swap
    df = spark.createDataFrame([(title,)], "t string")
    assert df.select(is_swap(F.col("t"))).first()[0] is swap
