"""Text-to-number cleaning and card splitting on hand-made edge cases."""

import datetime as dt

import pytest

from propwatch.functions.text import card_tokens, clean_area, clean_date, clean_price, clean_rooms, strip_ws, token_count

NBSP = "\u00a0"


def _one(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"t {dtype}")
    return [r[0] for r in df.select(fn("t")).collect()]


def test_rooms(spark):
    vals = ["3 szoba", "3", "2 - 4 szoba", "2-4 szoba", "2 + 1 szoba", "", None, "3 boa", "1 - 2 - 3 szoba",
            "-3 szoba", "99999999999 szoba", "3 Szoba"]
    assert _one(spark, clean_rooms, vals) == [3, 3, 4, None, None, None, None, 3, None, None, None, None]


def test_area(spark):
    vals = ["64 m²", "35 - 90 m²", "64.5 m²", "1 200 m²", "64 m2", f"64{NBSP}m²"]
    assert _one(spark, clean_area, vals) == [64, 90, None, None, None, None]


def test_price(spark):
    vals = ["54 900 000 Ft", "45 - 80 M Ft", "45,5 - 80 M Ft", "1 - 2148 M Ft", "45 M Ft", "45 - 80,5 M Ft",
            f"54{NBSP}900{NBSP}000 Ft", " 54 900 000 Ft ", "Ár megegyezés szerint", "1 - 99999999999999 M Ft",
            "3000000000 Ft"]
    assert _one(spark, clean_price, vals) == [54900000, 80000000, 80000000, 2148000000, None, None, None, None,
                                              None, None, 3000000000]


def test_date(spark):
    vals = ["2026-02-07", "2026-2-7", "2026-02-30", "2026-13-01", "26-1-1", None, "2026-1-9", " 2026-01-09"]
    d = dt.date
    assert _one(spark, clean_date, vals) == [d(2026, 2, 7), d(2026, 2, 7), None, None, None, None, d(2026, 1, 9), None]


def test_strip_unicode_white_space(spark):
    vals = [f"{NBSP} a b \n", "\t\u2003x\u3000", None, "   "]
    assert _one(spark, strip_ws, vals) == ["a b", "x", None, ""]


@pytest.mark.parametrize("text,tokens,n", [
    ("LK1 | 3 szoba | 64 m²", ["LK1", "3 szoba", "64 m²"], 3),
    ("LK1|3 szoba|64 m²| Erkély", ["LK1", "3 szoba", "64 m²", "Erkély"], 4),
    (f"{NBSP}LK1 |\n2 szoba", ["LK1", "2 szoba"], 2),
    ("a||", ["a", "", ""], 3),
    ("", [""], 1),
    (None, None, None),
])
def test_card_tokens(spark, text, tokens, n):
    df = spark.createDataFrame([(text,)], "t string")
    r = df.select(card_tokens("t").alias("k"), token_count("t").alias("n")).first()
    assert r["k"] == tokens and r["n"] == n


def test_a_final_newline_is_not_part_of_a_number(spark):
    row = spark.createDataFrame([("3\n", "64\n", "54 900 000\n")], "r string, a string, p string").select(
        clean_rooms("r"), clean_area("a"), clean_price("p")).first()
    assert tuple(row) == (None, None, None)
