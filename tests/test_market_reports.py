"""Market reports on small tables with results worked out by hand."""

from datetime import date

import pytest

from propwatch import schemas
from propwatch.operators import analytics as an
from propwatch.operators import changes as ch
from propwatch.plans import daily, jobs

GOLD = [("A", 2, 50, 50_000_000, 1, date(2026, 1, 1), "Active"), ("B", 2, 100, 50_000_000, 1, date(2026, 1, 1), "Active"),
        ("C", 2, 10, 40_000_000, 1, date(2026, 1, 1), "Active"), ("D", 2, 50, 90_000_000, 2, date(2026, 1, 1), "Active"),
        ("E", 2, 50, 90_000_000, 1, date(2026, 1, 1), "Inactive"), ("F", None, 50, 9, 1, None, "Active")]


def test_comparable_price_gap(spark):
    got = {r[0]: (r.comparables, r.median_price_per_m2, r.vs_median)
           for r in an.comparable_price_gap(spark.createDataFrame(GOLD, schemas.GOLD)).collect()}
    assert got == {"A": (3, 1e6, 1.0), "B": (3, 1e6, 0.5), "C": (3, 1e6, 4.0), "D": (1, 1.8e6, 1.0)}


def _cards(spark, rows):
    full = [(i, date(2026, 3, d), 1, district, 1, i, f"{ident} | 2 szoba | 50 m²", price, None)
            for i, (d, district, ident, price) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.TABLE_SCHEMAS["scraped_cards"])


def test_matched_price_index_ignores_a_changing_mix(spark):
    cards = _cards(spark, [(2, 1, "A", "100 Ft"), (2, 1, "B", "100 Ft"), (3, 1, "A", "200 Ft"), (3, 1, "B", "50 Ft"),
                           (3, 1, "C", "900 Ft"), (4, 1, "A", "400 Ft"), (4, 2, "Z", "5 Ft")])
    got = {(r.run_date.day, r.district): (r.matched, round(r.price_index, 6)) for r in an.matched_price_index(cards).collect()}
    assert got == {(2, 1): (0, 100), (3, 1): (2, 100), (4, 1): (1, 200), (2, 2): (0, 100), (3, 2): (0, 100), (4, 2): (0, 100)}


def test_days_on_market_span_a_break(spark):
    def version(ident, start, end, status):
        return (ident + start, ident, 1, 1, 1, 4, None, status, None, date.fromisoformat(start),
                date.fromisoformat(end) if end else None)

    history = spark.createDataFrame([
        version("A", "2026-01-01", "2026-01-05", "Active"), version("A", "2026-01-05", "2026-01-08", "Inactive"),
        version("A", "2026-01-08", "2026-01-11", "Active"), version("B", "2026-01-02", None, "Active"),
        version("C", "2026-01-02", None, "Inactive")], schemas.HISTORY)
    got = {r[0]: (r.district, r.removed_on, r.days_on_market) for r in an.listing_days_on_market(history).collect()}
    assert got == {"A": (4, date(2026, 1, 11), 10), "B": (4, None, None)}


def test_district_models_can_be_queried_by_name(spark, small):
    report = jobs.district_models_in_sql_job(spark, small).collect()
    assert len(report) == 23
    bronze = jobs._t(spark, small, "bronze_listings")
    assert sum(r.listings for r in report) == bronze.count()
    assert spark.sql("SELECT * FROM stg_ker_5_listings").columns == schemas.GOLD_COLS


def test_turnover_carries_the_stock_from_week_to_week(spark, small):
    rows = jobs.district_turnover_job(spark, small).collect()
    by = {(r.week_start, r.district): r for r in rows}
    weeks = sorted({r.week_start for r in rows})
    assert len(weeks) == 2 and weeks[0] == date(2026, 3, 2)
    for r in rows:
        if r.week_start == weeks[0]:
            assert r.opening_stock + r.added + r.relisted - r.removed == by[weeks[1], r.district].opening_stock


def test_bronze_from_landing_holds_every_landed_listing(spark, small, scratch):
    landing = jobs.raw_landing_write_job(spark, small)
    runs = jobs._t(spark, small, "search_runs")
    pipe = daily.load_landing(spark, daily.layer_store(spark, scratch), landing, runs)
    out = {(r.source_table, r.identifier): r for r in pipe.current_bronze().collect()}
    assert set(out) == {(f"ker_{r.district}_listings", r.identifier) for r in landing.select("district", "identifier").collect()}
    assert {r.is_active for r in out.values()} == {"Active", "Inactive"}


def test_drilldown_of_nothing_has_a_city_row(spark):
    gold = spark.createDataFrame(GOLD, schemas.GOLD)
    assert [tuple(r)[:4] for r in an.district_drilldown(gold, status="Sold").collect()] == [("city", None, None, 0)]


@pytest.mark.parametrize("status", ["COMPLETE\u00a0", " complete\t"])
def test_status_is_compared_without_surrounding_white_space(spark, status):
    runs = spark.createDataFrame([(1, date(2026, 3, 2), 1, 1, "u", 1, status, None)], schemas.TABLE_SCHEMAS["search_runs"])
    assert an.scrape_completeness(runs).first().complete
    assert ch.complete_districts(runs, "2026-03-02").first().complete
