"""Explicit schemas of the landed and stored tables, bound by name (no inference)."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DateType()
_TS = T.TimestampNTZType()  # wall-clock times of the scraper, without time zone


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DISTRICTS = _schema(("district", _I), ("numeral", _S), ("slug", _S), ("label", _S))

SEARCH_RUNS = _schema(
    ("run_id", _L), ("run_date", _D), ("search_id", _L), ("district", _I), ("base_url", _S),
    ("pages_expected", _I), ("status", _S), ("finished_at", _TS),
)

LANDED_PAGES = _schema(
    ("page_id", _L), ("run_date", _D), ("search_id", _L), ("district", _I), ("page_no", _I),
    ("url", _S), ("status", _I), ("fetched_at", _TS), ("html", _S),
)

SCRAPED_CARDS = _schema(
    ("card_id", _L), ("run_date", _D), ("search_id", _L), ("district", _I), ("page_no", _I),
    ("card_no", _I), ("card_text", _S), ("price", _S), ("scraped_at", _TS),
)

# Bronze: the stored text state, one row per (district table, identifier).
BRONZE = _schema(
    ("identifier", _S), ("room", _S), ("area", _S), ("price", _S), ("district", _I),
    ("date_updated", _S), ("is_active", _S), ("source_table", _S),
)
BRONZE_COLS = [f.name for f in BRONZE.fields]

# Gold: the typed current state.
GOLD = _schema(
    ("identifier", _S), ("room", _I), ("area_m2", _I), ("price_huf", _L), ("district", _I),
    ("date_updated", _D), ("is_active", _S),
)
GOLD_COLS = [f.name for f in GOLD.fields]

# Type-2 history of gold.
HISTORY = _schema(
    ("scd_id", _S), ("identifier", _S), ("room", _I), ("area_m2", _I), ("price_huf", _L),
    ("district", _I), ("date_updated", _D), ("is_active", _S), ("updated_at", _D),
    ("valid_from", _D), ("valid_to", _D),
)
HISTORY_COLS = [f.name for f in HISTORY.fields]

TABLE_SCHEMAS = {
    "districts": DISTRICTS,
    "search_runs": SEARCH_RUNS,
    "landed_pages": LANDED_PAGES,
    "scraped_cards": SCRAPED_CARDS,
    "bronze_listings": BRONZE,
    "gold_listings": GOLD,
    "listing_history": HISTORY,
}

ACTIVE = "Active"
INACTIVE = "Inactive"
