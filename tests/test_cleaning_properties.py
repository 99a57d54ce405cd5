"""Randomized check of the cleaning expressions against a direct Python reading of the rules."""

import datetime as dt
import random
import re

from propwatch.functions.text import WHITE_SPACE, clean_area, clean_date, clean_price, clean_rooms, strip_ws

INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)


def _upper(v):
    if "-" in v:
        i = v.find(" - ")
        return v[i + 3:] if i >= 0 else ""
    return v


def _int(t, bounds):
    t = t.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+", t):
        n = int(t)
        return n if bounds[0] <= n <= bounds[1] else None
    return None


def py_rooms(v):
    return None if v is None else _int(_upper(v).rstrip(" szoba"), INT32)


def py_area(v):
    return None if v is None else _int(_upper(v).rstrip(" m²"), INT32)


def py_price(v):
    if v is None:
        return None
    if "-" in v:
        n = _int(_upper(v).strip(" MFt"), INT64)
        if n is None:
            return None
        n *= 1_000_000
        return n if INT64[0] <= n <= INT64[1] else None
    return _int(v.rstrip("Ft").replace(" ", ""), INT64)


def py_date(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", v):
        return None
    y, m, d = (int(x) for x in v.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _samples(seed, n):
    rnd = random.Random(seed)
    pieces = ["0", "1", "2", "3", "45", "80", "900", "000", "2148", "99999999999", " ", " - ", "-", "+", ",", ".",
              "5", "szoba", "s", "z", "o", "b", "a", "m²", "m2", "m", "²", "M", "Ft", "F", "t", " ", "Ár"]
    out = [None, ""]
    for _ in range(n):
        out.append("".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 6))))
    return out


def _dates(seed, n):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        y = rnd.choice(["2026", "2025", "1999", "26", "20266"])
        m = rnd.choice(["1", "01", "2", "02", "12", "13", "0", "00", "7"])
        d = rnd.choice(["1", "01", "9", "28", "29", "30", "31", "32", "0"])
        sep = rnd.choice(["-", "-", "-", "/"])
        out.append(f"{y}{sep}{m}-{d}" + rnd.choice(["", "", " "]))
    return out


def test_cleaning_matches_the_rules(spark):
    values = _samples(7, 3000)
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select("t", clean_rooms("t").alias("r"), clean_area("t").alias("a"),
                    clean_price("t").alias("p")).collect()
    for row in got:
        v = row["t"]
        assert (row["r"], row["a"], row["p"]) == (py_rooms(v), py_area(v), py_price(v)), repr(v)


def test_dates_match_the_rules(spark):
    values = _dates(11, 2000) + ["2026-2-29", "2024-2-29", "2026-02-07", None]
    got = spark.createDataFrame([(v,) for v in values], "t string").select("t", clean_date("t").alias("d")).collect()
    for row in got:
        assert row["d"] == py_date(row["t"]), repr(row["t"])


def test_strip_matches_python_strip(spark):
    rnd = random.Random(3)
    chars = list(WHITE_SPACE) + ["a", "b", " ", "|", "\u200b", "x"]
    values = ["".join(rnd.choice(chars) for _ in range(rnd.randint(0, 8))) for _ in range(2000)]
    got = spark.createDataFrame([(v,) for v in values], "t string").select("t", strip_ws("t").alias("s")).collect()
    for row in got:
        assert row["s"] == row["t"].strip(), repr(row["t"])
