"""Runs that start from landed result pages, on small made-up pages with results worked out by hand."""

from datetime import date, datetime

from propwatch import schemas
from propwatch.plans import daily

DAY = "2026-03-12"


def page(n, search, district, page_no, html, day=DAY):
    url = f"https://homes.example/{search}" + (f"?page={page_no}" if page_no else "")
    return (n, date.fromisoformat(day), search, district, page_no, url, 200, datetime(2026, 3, 12, 8, n), html)


def card(facts, price):
    return (f'<a class="card wide"><div class="facts">{facts}</div>'
            + (f'<div class="price">{price}</div>' if price else "") + "</a>")


def stored(identifier, district, price="50 000 000 Ft", status="Active"):
    return (identifier, "2", "50 m²", price, district, "2026-03-01", status, f"ker_{district}_listings")


def frames(spark, pages, bronze):
    return (spark.createDataFrame(pages, schemas.LANDED_PAGES), spark.createDataFrame(bronze, schemas.BRONZE),
            spark.createDataFrame([], schemas.GOLD), spark.createDataFrame([], schemas.HISTORY))


LANDING = 'Homes for sale <a class="pager last" href="?page=2">last</a>'


def test_as_written_run_pairs_by_position_and_skips_unsearched_districts(spark, scratch):
    pages = [
        page(1, 10, 1, 0, LANDING),
        page(2, 10, 1, 1, card("LK00000001 | 2 | 50 m²", None) + card("LK00000002 | 3 | 70 m²", "60 000 000 Ft")),
        page(3, 10, 1, 2, card("LK00000009 | 1 | 30 m²", "70 000 000 Ft")),
        page(4, 10, 1, 3, card("LK00000003 | 2 | 50 m²", "50 000 000 Ft")),  # behind the last page
        page(5, 20, 2, 0, "Homes for sale"),
        page(6, 20, 2, 1, card("LK00000005 | 2 | 40 m²", "45 000 000 Ft")),
    ]
    bronze = [stored("LK00000001", 1), stored("LK00000002", 1), stored("LK00000003", 1), stored("LK00000004", 3)]
    pages, bronze, _, history = frames(spark, pages, bronze)
    gold = spark.createDataFrame([("LK00000004", 2, 50, 50_000_000, 3, date(2026, 3, 1), "Active")], schemas.GOLD)
    store = daily.layer_store(spark, scratch)
    got = {r.identifier: (r.price, r.date_updated, r.is_active, r.source_table)
           for r in daily.daily_run_as_written(spark, store, pages, bronze, gold, history, DAY).collect()}
    one, two, three = (f"ker_{d}_listings" for d in (1, 2, 3))
    assert got == {
        "LK00000001": ("60 000 000 Ft", DAY, "Active", one),  # its own price is missing, so the next one moves up
        "LK00000002": ("70 000 000 Ft", DAY, "Active", one),
        "LK00000003": ("50 000 000 Ft", DAY, "Inactive", one),
        "LK00000004": ("50 000 000 Ft", "2026-03-01", "Active", three),
        "LK00000005": ("45 000 000 Ft", DAY, "Active", two),  # first load of an empty district table
    }
    assert store.read(daily.GOLD, DAY).count() == 5 and store.read(daily.HISTORY, DAY).count() == 5


def test_as_written_run_stops_before_writing_when_the_source_is_down(spark, scratch):
    tables = frames(spark, [page(1, 10, 1, 0, "Maintenance")], [stored("LK00000001", 1)])
    store = daily.layer_store(spark, scratch)
    assert daily.daily_run_as_written(spark, store, *tables, DAY).collect() == tables[1].collect()
    assert store.versions(daily.BRONZE) == []


def test_catch_up_reads_cards_then_pages_and_skips_unhealthy_days(spark, scratch):
    pages, bronze, gold, history = frames(spark, [
        page(1, 10, 1, 0, LANDING), page(2, 10, 1, 1, card("LK00000002 | 3 | 70 m²", "60 000 000 Ft")),
        page(3, 10, 1, 0, "Maintenance", "2026-03-13"),
        page(4, 10, 1, 1, card("LK00000007 | 3 | 70 m²", "60 000 000 Ft"), "2026-03-13"),
    ], [stored("LK00000001", 1)])
    seen = datetime(2026, 3, 11, 9)
    cards = spark.createDataFrame([(1, date(2026, 3, 11), 10, 1, 1, 1, "LK00000001 | 2 | 50 m²", "55 000 000 Ft", seen)],
                                  schemas.SCRAPED_CARDS)
    runs = spark.createDataFrame([(i, date(2026, 3, i), 10, 1, "", 1, "complete", seen) for i in (11, 12)],
                                 schemas.SEARCH_RUNS)
    districts = spark.createDataFrame([(1, "I", "i", "I. district")], schemas.DISTRICTS)
    store = daily.layer_store(spark, scratch)
    run = lambda: sorted((r.identifier, r.price_huf, r.is_active) for r in daily.catch_up(
        spark, store, bronze, gold, history, cards, pages, runs, districts).collect())
    expected = [("LK00000001", 55_000_000, "Inactive"), ("LK00000002", 60_000_000, "Active")]
    assert run() == expected
    assert store.versions(daily.BRONZE) == ["2026-03-11", "2026-03-12"]
    assert run() == expected  # nothing is left to do
    assert store.read("district_summary", "2026-03-12").count() > 0
