"""Exact medians of large groups, price-change lags and price estimates, against plain versions."""

import contextlib
import io
import math
from datetime import date, datetime, timedelta
from statistics import median

import numpy as np
from pyspark.sql import functions as F

from propwatch.operators import analytics as an
from propwatch.operators.common import large_group_median
from propwatch.sources.tables import read_table


def test_median_of_large_groups(spark):
    draws = np.random.default_rng(1)
    rows = [(None if g == 3 else g, int(v)) for g, n in enumerate([1, 2, 5000, 777, 4000])
            for v in (draws.integers(0, 10 ** (g + 1), n))] + [(2, None), (9, None)]
    rows += [(7, 5)] * 3000 + [(7, 6)] * 3000
    table = spark.createDataFrame(rows, "g int, v long").repartition(5)
    got = {r.g: (r.n, r.m) for r in large_group_median(table, ["g"], F.col("v"), "m").collect()}
    plain: dict = {}
    for g, v in rows:
        if v is not None:
            plain.setdefault(g, []).append(v)
    assert got == {g: (len(v), median(v)) for g, v in plain.items()}


def test_lag_of_price_changes(spark):
    start = datetime(2026, 3, 2, 8)
    at = lambda hours: start + timedelta(hours=hours)
    updates = [(1, "A", at(0), "10 Ft"), (1, "A", at(0), "10 Ft"), (2, "A", at(30), "11 Ft"), (3, "A", at(31), "10 Ft"),
               (4, "B", at(5), "7 Ft"), (5, "a", at(0), "10 Ft"), (6, "A", at(31), "12 Ft"), (7, "C", at(900), "1 Ft")]
    cards = [("A | 2 | 3", " 10 Ft ", at(-1)), (" A | 2 | 3", "10Ft", at(26)), ("A | 2 | 3", "10 Ft", at(27)),
             ("A | 2", "10 Ft", at(40)), ("A", "12 Ft", at(80.25)), (None, "7 Ft", at(6)), ("B | 1", None, at(6)), ("B |", "8 Ft", at(6))]
    out = an.photo_refresh_lag(spark.createDataFrame(updates, "update_id long, identifier string, changed_at timestamp_ntz, price string"),
                               spark.createDataFrame(cards, "card_text string, price string, scraped_at timestamp_ntz"))
    got = {r.update_id: (r.seen_at, r.lag_hours) for r in out.collect()}
    none = (None, None)
    assert got == {1: (at(26), 26.0), 2: none, 3: none, 4: none, 5: none, 6: (at(80.25), 49.25), 7: none}


def test_estimates_beat_the_median_and_ignore_own_prices(spark, small):
    gold = read_table(spark, small, "gold_listings")
    homes = an.asking_price_estimates(gold).toPandas()
    assert homes.identifier.is_unique and np.isfinite(homes.estimated_price_huf).all() and (homes.estimated_price_huf > 0).all()
    priced = homes[homes.price_huf > 0]
    error = np.abs(np.log(priced.estimated_price_huf / priced.price_huf)).mean()
    plain = np.abs(np.log(priced.price_huf.median() / priced.price_huf)).mean()
    assert error <= 0.97 * plain, (error, plain)

    one = priced.identifier.iloc[0]
    raised = gold.withColumn("price_huf", F.when(F.col("identifier") == one, F.col("price_huf") * 3).otherwise(F.col("price_huf")))
    again = an.asking_price_estimates(raised).where(F.col("identifier") == one).first()
    assert again.estimated_price_huf == homes[homes.identifier == one].estimated_price_huf.iloc[0]

    few = gold.where(F.col("identifier") == one)
    assert all(r.estimated_price_huf is None for r in an.asking_price_estimates(few).collect())
    assert an.asking_price_estimates(gold.limit(0)).count() == 0 and math.isfinite(error)


def test_market_trend(spark):
    day = lambda n: date(2026, 1, n)
    versions = [("A", 1, 60, 30, day(1), day(3), "Active"), ("A", 1, 90, 30, day(3), None, "Active"),
                ("B", 1, 80, 20, day(2), day(4), "Active"), ("C", 1, None, 20, day(1), day(2), "Active"),
                ("D", 1, 50, 10, day(1), None, "Inactive"), ("A", 2, 10, 0, day(5), day(5), "Active"), ("E", 2, 10, 0, day(4), day(9), "Active")]
    history = spark.createDataFrame(versions, "identifier string, district int, price_huf long, area_m2 int, valid_from date, "
                                              "valid_to date, is_active string")
    got = {(r.day.day, r.district): (r.listings, r.median_price_per_m2) for r in an.market_trend(history, day(5)).collect()}
    assert got == {(1, 1): (2, 2.0), (2, 1): (2, 3.0), (3, 1): (2, 3.5), (4, 1): (1, 3.0), (5, 1): (1, 3.0),
                   (4, 2): (1, None), (5, 2): (1, None)}


def test_market_trend_repeats_no_version_for_its_days(spark):
    day = lambda n: date(2026, 1, 1) + timedelta(n)
    # Overlapping versions of one home count it once a day; most others stay on offer for 400 days.
    versions = [("A", 1, 10, 1, day(0), day(3), "Active"), ("A", 1, 30, 1, day(1), day(2), "Active"),
                ("A", 1, 50, 1, day(1), None, "Active")]
    versions += [(f"L{n}", 2, n, 1, day(0), None, "Active") for n in range(1, 1001)]
    history = spark.createDataFrame(versions, "identifier string, district int, price_huf long, area_m2 int, valid_from date, "
                                              "valid_to date, is_active string")
    trend = an.market_trend(history, day(399))
    got = {((r.day - day(0)).days, r.district): (r.listings, r.median_price_per_m2) for r in trend.collect()}
    assert [got[n, 1] for n in range(4)] == [(1, 10.0), (1, 30.0), (1, 30.0), (1, 50.0)]
    assert {got[n, 2] for n in range(400)} == {(1000, 500.5)} and len(got) == 800

    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        trend.explain()
    repeated = [line for line in text.getvalue().splitlines() if "Generate explode(sequence" in line]
    assert repeated and not any("identifier" in line or "per_m2" in line for line in repeated)
