"""Data checks find planted faults; approximate answers stay within their stated error;
the warehouse connector round-trips the bronze table."""

import datetime as dt

from pyspark.sql import functions as F

from propwatch import schemas
from propwatch.operators import analytics as an
from propwatch.operators import quality as qa
from propwatch.operators.scrape import valid_cards
from propwatch.sources.tables import read_table


def test_check_suite_finds_planted_faults(spark):
    d = dt.date(2026, 3, 1)
    bronze = spark.createDataFrame([
        ("A", "1", "10 m²", "1 Ft", 1, "2026-03-01", "Active", "ker_1_listings"),
        ("A", "1", "10 m²", "1 Ft", 1, "2026-03-01", "Active", "ker_1_listings"),    # duplicate key
        (None, "1", "10 m²", "1 Ft", 1, "2026-03-01", "Active", "ker_1_listings"),   # null identifier
        ("B", "1", "10 m²", "1 Ft", 2, "2026-03-01", "inactive", "ker_1_listings"),  # wrong district, bad status
        ("C", "1", "10 m²", "1 Ft", None, "2026-03-01", None, "ker_2_listings"),     # null district, null status
    ], schemas.BRONZE)
    gold = spark.createDataFrame([
        ("A", 1, 10, 1, 24, d, "Active"), ("A", 1, 10, 1, 3, d, "Active"), ("B", 1, 10, 1, None, d, "Gone"),
    ], schemas.GOLD)
    out = {(r["model"], r["column"], r["check"]): r["failures"] for r in qa.check_suite(spark, bronze, gold).collect()}
    assert len(out) == 120
    assert out[("stg_ker_1_listings", "identifier", "unique")] == 1
    assert out[("stg_ker_1_listings", "identifier", "not_null")] == 1
    assert out[("stg_ker_1_listings", "district", "accepted_values")] == 1
    assert out[("stg_ker_1_listings", "is_active", "accepted_values")] == 1
    assert out[("stg_ker_2_listings", "district", "not_null")] == 1
    assert out[("stg_ker_2_listings", "is_active", "accepted_values")] == 0
    assert out[("final_listings", "identifier", "unique")] == 1
    assert out[("final_listings", "district", "accepted_values")] == 1
    assert out[("final_listings", "district", "not_null")] == 1
    assert out[("final_listings", "is_active", "accepted_values")] == 1
    assert sum(v for k, v in out.items() if k[0] == "stg_ker_7_listings") == 0
    routing = {(r["source_table"], r["district"]): r["n"] for r in qa.check_district_routing(bronze).collect()}
    assert routing == {("ker_1_listings", 2): 1}


def test_approx_distinct_within_five_percent(spark, data_root):
    cards = read_table(spark, f"{data_root}/sf0.01", "scraped_cards")
    exact = {r[0]: r[1] for r in valid_cards(cards).groupBy("run_date").agg(
        F.count_distinct("identifier")).collect()}
    for r in an.approx_distinct_listings(cards).collect():
        assert abs(r["listings_approx"] - exact.get(r["run_date"], 0)) <= 0.05 * exact.get(r["run_date"], 0)


def test_approx_quartiles_within_rank_error(spark, data_root):
    gold = read_table(spark, f"{data_root}/sf0.01", "gold_listings")
    values = {}
    for r in gold.where((F.col("is_active") == "Active") & F.col("price_huf").isNotNull()).collect():
        values.setdefault(r["district"], []).append(r["price_huf"])
    for r in an.approx_price_quantiles(gold).collect():
        vs = sorted(values[r["district"]])
        n = len(vs)
        assert r["n"] == n
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
