"""Multi-day jobs against a brute-force replay: the one-day reference SQL applied in DuckDB
day after day, each day reading the tables the previous day produced."""

import duckdb
import pytest

from propwatch import schemas
from propwatch.plans import daily, reference_sql

from helpers import TABLES, norm

FIRST_DAY = "DATE '2026-03-02'"
FIRST_DAY_TEXT = "'2026-03-02'"
GOLD_DAY = "DATE '2026-03-01'"


def _for_day(sql, day):
    return sql.replace(FIRST_DAY, f"DATE '{day}'").replace(FIRST_DAY_TEXT, f"'{day}'").replace(GOLD_DAY, f"DATE '{day}'")


def _counter(rel):
    from collections import Counter

    return Counter(tuple(norm(x) for x in r) for r in rel.fetchall())


class DuckReplay:
    def __init__(self, root):
        self.con = duckdb.connect()
        for t in TABLES:
            self.con.execute(f"CREATE TABLE {t} AS SELECT * FROM '{root}/{t}.parquet'")
        self.days = [r[0].isoformat() for r in self.con.sql(
            "SELECT DISTINCT run_date FROM scraped_cards ORDER BY 1").fetchall()]

    def step_bronze(self, day):
        state = _for_day(reference_sql.load("snapshot_changes_full").replace(
            "SELECT * FROM state WHERE change_type IS NOT NULL", "SELECT * FROM state"), day)
        self.con.execute(f"CREATE OR REPLACE TABLE next_state AS {state}")
        counts = self.con.sql(
            "SELECT CAST(? AS DATE), TRY_CAST(regexp_extract(source_table, '^ker_([0-9]+)_listings$', 1) AS INTEGER),"
            " change_type, count(*) FROM next_state WHERE change_type IS NOT NULL GROUP BY ALL", params=[day]).fetchall()
        self.con.execute("CREATE OR REPLACE TABLE bronze_listings AS SELECT identifier, room, area, price, district, "
                         "date_updated, is_active, source_table FROM next_state")
        return counts

    def step_gold(self, day):
        self.con.execute(f"CREATE OR REPLACE TABLE next_gold AS {reference_sql.load('bronze_to_gold')}")
        self.con.execute("CREATE OR REPLACE TABLE gold_listings AS SELECT * FROM next_gold")

    def step_history(self, day):
        sql = _for_day(reference_sql.load("gold_to_history"), day)
        self.con.execute(f"CREATE OR REPLACE TABLE next_history AS {sql}")
        self.con.execute("CREATE OR REPLACE TABLE listing_history AS SELECT * FROM next_history")


def test_a_replay_cuts_the_cards_of_all_days_at_once(spark, scratch, monkeypatch):
    from datetime import date, datetime

    def by_day(cards):
        raise AssertionError("cards cut for a single day")

    monkeypatch.setattr(daily.ch, "latest_scrape", by_day)

    def card(n, day, text, price):
        row = {"card_id": n, "run_date": date(2026, 3, day), "search_id": 1, "district": 1, "page_no": 1, "card_no": n,
               "card_text": text, "price": price, "scraped_at": datetime(2026, 3, day, 18)}
        return tuple(row[c] for c in schemas.TABLE_SCHEMAS["scraped_cards"].fieldNames())

    cards = spark.createDataFrame([card(1, 2, "A | 2 szoba | 50 m²", "30 000 000 Ft"), card(2, 2, "B | 1 szoba", "1 Ft"),
                                   card(3, 3, "A | 2 szoba | 50 m²", "29 000 000 Ft")], schemas.TABLE_SCHEMAS["scraped_cards"])
    runs = spark.createDataFrame([], schemas.TABLE_SCHEMAS["search_runs"])
    bronze, store = spark.createDataFrame([], schemas.BRONZE), daily.layer_store(spark, scratch)
    for _ in range(2):  # the second replay finds every day finished
        state = daily.replay_card_days(spark, store, bronze, cards, runs).current_bronze()
        assert [(r.identifier, r.price, r.date_updated) for r in state.collect()] == [("A", "29 000 000 Ft", "2026-03-03")]
