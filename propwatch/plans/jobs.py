"""Jobs over a folder of landed tables: one function per report or maintenance step.

Every job takes ``(spark, root)`` where ``root`` holds ``<table>.parquet`` files, reads
the tables it needs, and returns a DataFrame. Jobs that maintain a layer write it
to a fresh folder under the shared checkpoint folder and return what was written.
Defaults of the run-date parameters are the first scraped day of the sample period.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwatch import schemas
from propwatch.functions.text import clean_area, clean_date, clean_price, clean_rooms
from propwatch.operators import analytics as an
from propwatch.operators import changes as ch
from propwatch.operators import gold as gd
from propwatch.operators import history as hi
from propwatch.operators import pages as pg
from propwatch.operators import quality as qa
from propwatch.operators import scrape as sc
from propwatch.operators.common import spread
from propwatch.plans import daily
from propwatch.session import work_dir
from propwatch.sources import store as st
from propwatch.sources.html_cards import CARD_SCHEMA
from propwatch.sources.tables import read_table

FIRST_SCRAPE_DAY = "2026-03-02"
GOLD_AS_OF = "2026-03-01"
HISTORY_PROBE_DAY = "2026-02-15"
FIRST_PAGES_DAY = "2026-03-12"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _written(spark: SparkSession, df: DataFrame, name: str, partition_by=None, schema=None) -> DataFrame:
    """Write ``df`` as a new table in a fresh work folder and return it read back."""
    path = work_dir(spark, name)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    reader = spark.read if schema is None else spark.read.schema(schema)
    out = reader.parquet(path)
    return out.select(*df.columns)


# ---------------------------------------------------------------------------- cleaning


def _clean_one(spark, root, column, fn, out_name):
    b = _t(spark, root, "bronze_listings")
    return b.select("source_table", "identifier", column, fn(column).alias(out_name))


def clean_rooms_job(spark, root):
    return _clean_one(spark, root, "room", clean_rooms, "room_n")


def clean_area_job(spark, root):
    return _clean_one(spark, root, "area", clean_area, "area_m2")


def clean_price_job(spark, root):
    return _clean_one(spark, root, "price", clean_price, "price_huf")


def clean_date_job(spark, root):
    return _clean_one(spark, root, "date_updated", clean_date, "date_value")


def clean_listings_job(spark, root):
    return gd.clean_listings(_t(spark, root, "bronze_listings"))


def staging_views_job(spark, root):
    return gd.staging_views(_t(spark, root, "bronze_listings"))


def union_districts_job(spark, root):
    return gd.union_districts(_t(spark, root, "bronze_listings"))


def cleaning_failures_job(spark, root):
    return qa.cleaning_failures(_t(spark, root, "bronze_listings"))


# ---------------------------------------------------------------------------- gold


def high_watermark_job(spark, root):
    return gd.high_watermark(_t(spark, root, "gold_listings"))


def newer_than_watermark_job(spark, root):
    return gd.newer_than_watermark(gd.clean_listings(_t(spark, root, "bronze_listings")),
                                   _t(spark, root, "gold_listings"))


def gold_replace_by_key_job(spark, root):
    gold = _t(spark, root, "gold_listings")
    delta = gd.newer_than_watermark(gd.clean_listings(_t(spark, root, "bronze_listings")), gold)
    return _written(spark, gd.replace_by_key(gold, delta), "gold", schema=schemas.GOLD)


def gold_incremental_job(spark, root):
    gold = _t(spark, root, "gold_listings") if st.path_exists(spark, f"{root}/gold_listings.parquet") else None
    return _written(spark, gd.gold_incremental(_t(spark, root, "bronze_listings"), gold), "gold",
                    schema=schemas.GOLD)


def bronze_to_gold_job(spark, root):
    out = gd.bronze_to_gold(_t(spark, root, "bronze_listings"), _t(spark, root, "gold_listings"))
    return _written(spark, out, "gold", schema=schemas.GOLD)


def gold_full_build_job(spark, root):
    return _written(spark, gd.gold_full_build(_t(spark, root, "bronze_listings")), "gold", schema=schemas.GOLD)


def gold_matches_rebuild_job(spark, root):
    bronze, gold = _t(spark, root, "bronze_listings"), _t(spark, root, "gold_listings")
    return gd.multiset_difference(gd.bronze_to_gold(bronze, gold), gd.gold_full_build(bronze),
                                  schemas.GOLD_COLS, ("incremental_only", "rebuild_only"))


def price_band_scope_job(spark, root):
    return gd.price_band_scope(_t(spark, root, "gold_listings"))


def silver_dedup_job(spark, root):
    return gd.silver_dedup(gd.union_districts(_t(spark, root, "bronze_listings")))


# ---------------------------------------------------------------------------- history


def scd2_history_job(spark, root):
    out = hi.scd2_history(_t(spark, root, "listing_history"), _t(spark, root, "gold_listings"))
    return _written(spark, out, "history", schema=schemas.HISTORY)


def gold_to_history_job(spark, root, run_date: str = GOLD_AS_OF):
    out = hi.gold_to_history(_t(spark, root, "listing_history"), _t(spark, root, "gold_listings"), run_date)
    return _written(spark, out, "history", schema=schemas.HISTORY)


def scd2_hard_deletes_job(spark, root, run_date: str = GOLD_AS_OF):
    return hi.scd2_hard_deletes(_t(spark, root, "listing_history"), _t(spark, root, "gold_listings"), run_date)


def history_as_of_job(spark, root, as_of: str = HISTORY_PROBE_DAY):
    return hi.history_as_of(_t(spark, root, "listing_history"), as_of)


def history_integrity_job(spark, root):
    return hi.history_integrity(_t(spark, root, "listing_history"))


def price_drop_events_job(spark, root):
    return hi.price_drop_events(_t(spark, root, "listing_history"))


# ---------------------------------------------------------------------------- checks


def check_suite_job(spark, root):
    out = qa.check_suite(spark, _t(spark, root, "bronze_listings"), _t(spark, root, "gold_listings"))
    return _written(spark, out, "check_results")


def check_unique_job(spark, root, table: str = "gold_listings", column: str = "identifier"):
    return qa.check_unique(_t(spark, root, table), column)


def check_not_null_job(spark, root, table: str = "gold_listings", column: str = "district"):
    return qa.check_not_null(_t(spark, root, table), column)


def check_accepted_values_job(spark, root, table: str = "bronze_listings", column: str = "is_active",
                              values=(schemas.ACTIVE, schemas.INACTIVE)):
    return qa.check_accepted_values(_t(spark, root, table), column, values)


def check_district_routing_job(spark, root):
    return qa.check_district_routing(_t(spark, root, "bronze_listings"))


def cross_district_identifiers_job(spark, root):
    return an.cross_district_identifiers(_t(spark, root, "bronze_listings"))


# ---------------------------------------------------------------------------- as-written ingest


def _written_scrape(spark, root, run_date):
    return sc.written_scrape(_t(spark, root, "scraped_cards"), run_date)


_SCRAPE_COLS = ["card_id", "run_date", "district", "page_no", "card_no", "identifier", "room", "area", "price"]


def split_card_text_job(spark, root):
    s = sc.split_card_text(sc.one_per_card(_t(spark, root, "scraped_cards")))
    return s.select("card_id", "identifier", "room", "area", "price", "n_tokens")


def filter_identifier_length_job(spark, root, run_date: str = FIRST_SCRAPE_DAY):
    cards = _t(spark, root, "scraped_cards").where(F.col("run_date") == F.lit(run_date).cast("date"))
    s = sc.filter_identifier_length(sc.split_card_text(sc.one_per_card(cards)))
    return s.select(*_SCRAPE_COLS)


def drop_incomplete_job(spark, root, run_date: str = FIRST_SCRAPE_DAY):
    cards = _t(spark, root, "scraped_cards").where(F.col("run_date") == F.lit(run_date).cast("date"))
    s = sc.drop_incomplete(sc.split_card_text(sc.one_per_card(cards)))
    return s.select(*_SCRAPE_COLS)


def stamp_first_load_job(spark, root, run_date: str = FIRST_SCRAPE_DAY):
    out = ch.stamp_first_load(_written_scrape(spark, root, run_date), _t(spark, root, "bronze_listings"), run_date)
    return out.select(*_SCRAPE_COLS, "date_updated", "is_active")


def missing_listings_job(spark, root, run_date: str = FIRST_SCRAPE_DAY):
    return ch.missing_listings(_t(spark, root, "bronze_listings"), _written_scrape(spark, root, run_date))


def listings_in_keyset_job(spark, root, run_date: str = FIRST_SCRAPE_DAY):
    bronze = _t(spark, root, "bronze_listings")
    keys = ch.missing_listings(bronze, _written_scrape(spark, root, run_date))
    return ch.listings_in_keyset(bronze, keys)


def mark_inactive_job(spark, root, run_date: str = FIRST_SCRAPE_DAY):
    bronze = _t(spark, root, "bronze_listings")
    return ch.mark_inactive(ch.missing_listings(bronze, _written_scrape(spark, root, run_date)), run_date)


def matched_listings_job(spark, root, run_date: str = FIRST_SCRAPE_DAY):
    m = ch.matched_listings(_t(spark, root, "bronze_listings"), _written_scrape(spark, root, run_date))
    return m.select(*ch.MATCHED_COLS)


def price_changes_job(spark, root, run_date: str = FIRST_SCRAPE_DAY):
    m = ch.matched_listings(_t(spark, root, "bronze_listings"), _written_scrape(spark, root, run_date))
    return ch.price_changes(m, run_date).select(*ch.PRICE_CHANGE_COLS)


def _written_frame(spark, root, run_date):
    bronze = _t(spark, root, "bronze_listings")
    scrape = _written_scrape(spark, root, run_date)
    marked = ch.mark_inactive(ch.missing_listings(bronze, scrape), run_date)
    repriced = ch.price_changes(ch.matched_listings(bronze, scrape), run_date)
    return ch.union_changes(marked, repriced)


def union_changes_job(spark, root, run_date: str = FIRST_SCRAPE_DAY):
    return _written_frame(spark, root, run_date).select(*ch.UNION_COLS)


def dedup_keep_last_job(spark, root, run_date: str = FIRST_SCRAPE_DAY):
    return ch.dedup_keep_last(_written_frame(spark, root, run_date)).select(*schemas.BRONZE_COLS)


def snapshot_changes_job(spark, root, run_date: str = FIRST_SCRAPE_DAY):
    return ch.snapshot_changes(_t(spark, root, "bronze_listings"), _written_scrape(spark, root, run_date), run_date)


def fold_first_load_job(spark, root, run_date: str = FIRST_SCRAPE_DAY):
    return ch.fold_first_load(_written_scrape(spark, root, run_date), run_date)


def ingest_day_job(spark, root, run_date: str = FIRST_SCRAPE_DAY):
    """As-written ingest into a district-table store: the given tables become the store's
    first version. The change set is stored once; only district tables that it names are
    read again and get a new version."""
    path = work_dir(spark, "bronze_store")
    st.bronze_store_rows(_t(spark, root, "bronze_listings"), path)
    bronze = st.bronze_read(spark, path)
    changes = _written(spark, ch.ingest_day(bronze, _written_scrape(spark, root, run_date), run_date), "changes")
    changed = [r.source_table for r in changes.select("source_table").distinct().collect()]  # district tables
    if changed:
        st.bronze_store_rows(ch.upsert(st.bronze_read(spark, path, changed), changes), path)
    return st.bronze_read(spark, path)


# ---------------------------------------------------------------------------- corrected ingest


def _state(spark, root, run_date):
    cards = _t(spark, root, "scraped_cards").where(F.col("run_date") == F.lit(run_date).cast("date"))
    return daily.ingest_state(_t(spark, root, "bronze_listings"), cards, _t(spark, root, "search_runs"), run_date)


def scrape_to_bronze_job(spark, root, run_date: str = FIRST_SCRAPE_DAY):
    out = _state(spark, root, run_date).select(*schemas.BRONZE_COLS)
    return _written(spark, out, "bronze", partition_by=["source_table"], schema=schemas.BRONZE)


def snapshot_changes_full_job(spark, root, run_date: str = FIRST_SCRAPE_DAY):
    return ch.change_set(_state(spark, root, run_date))


def change_summary_job(spark, root, run_date: str = FIRST_SCRAPE_DAY):
    return ch.change_summary(ch.change_set(_state(spark, root, run_date)))


def bronze_upsert_job(spark, root, run_date: str = FIRST_SCRAPE_DAY):
    u = ch.change_set(_state(spark, root, run_date)).select(*schemas.BRONZE_COLS)
    out = ch.upsert(_t(spark, root, "bronze_listings"), u)
    return _written(spark, out, "bronze", partition_by=["source_table"], schema=schemas.BRONZE)


def _replay(spark, root):
    store = daily.layer_store(spark, work_dir(spark, "replay"))
    return daily.replay_card_days(spark, store, _t(spark, root, "bronze_listings"),
                                  _t(spark, root, "scraped_cards"), _t(spark, root, "search_runs"))


def replay_card_days_job(spark, root):
    return _replay(spark, root).current_bronze().select(*schemas.BRONZE_COLS)


def daily_change_counts_job(spark, root):
    return _replay(spark, root).change_counts()


def history_backfill_from_cards_job(spark, root):
    store = daily.layer_store(spark, work_dir(spark, "backfill"))
    pipe = daily.history_backfill(
        spark, store, _t(spark, root, "bronze_listings"), _t(spark, root, "gold_listings"),
        _t(spark, root, "listing_history"), _t(spark, root, "scraped_cards"), _t(spark, root, "search_runs"))
    return pipe.current(daily.HISTORY).select(*schemas.HISTORY_COLS)


def daily_listings_run_job(spark, root, run_date: str = FIRST_PAGES_DAY):
    store = daily.layer_store(spark, work_dir(spark, "daily"))
    out = daily.daily_listings_run(
        spark, store, _t(spark, root, "landed_pages"), _t(spark, root, "search_runs"),
        _t(spark, root, "bronze_listings"), _t(spark, root, "gold_listings"),
        _t(spark, root, "listing_history"), run_date)
    return out.select(*schemas.BRONZE_COLS)


def daily_run_as_written_job(spark, root, run_date: str = FIRST_PAGES_DAY):
    store = daily.layer_store(spark, work_dir(spark, "daily_as_written"))
    out = daily.daily_run_as_written(
        spark, store, _t(spark, root, "landed_pages"), _t(spark, root, "bronze_listings"),
        _t(spark, root, "gold_listings"), _t(spark, root, "listing_history"), run_date)
    return out.select(*schemas.BRONZE_COLS)


def catch_up_run_job(spark, root):
    store = daily.layer_store(spark, work_dir(spark, "catch_up"))
    return daily.catch_up(
        spark, store, *[_t(spark, root, name) for name in (
            "bronze_listings", "gold_listings", "listing_history", "scraped_cards", "landed_pages", "search_runs",
            "districts")]).select(*schemas.GOLD_COLS)


def quarantine_invalid_job(spark, root):
    """Valid and rejected cards, computed once and stored as two tables."""
    cards = sc.split_card_text(sc.one_per_card(_t(spark, root, "scraped_cards")))
    q = sc.quarantine(cards).select("card_id", "run_date", "district", "identifier", "reasons", "valid")
    q = q.persist(StorageLevel.DISK_ONLY)
    valid = _written(spark, q.where("valid"), "valid_cards")
    rejected = _written(spark, q.where(~F.col("valid")), "quarantined_cards")
    q.unpersist()
    return valid.unionByName(rejected)


def raw_landing_write_job(spark, root):
    kept = sc.drop_incomplete(sc.filter_identifier_length(
        sc.split_card_text(sc.one_per_card(_t(spark, root, "scraped_cards")))))
    path = work_dir(spark, "landing")
    sc.write_landing(kept.select(*_SCRAPE_COLS), path)
    return sc.read_landing(spark, path)


# ---------------------------------------------------------------------------- bronze store


def bronze_scan_job(spark, root, district: int = 13):
    b = _t(spark, root, "bronze_listings")
    return b.where(F.col("source_table") == f"ker_{district}_listings")


def bronze_write_job(spark, root):
    path = work_dir(spark, "bronze_store")
    st.bronze_write(_t(spark, root, "bronze_listings"), path)
    return st.bronze_read(spark, path)


def warehouse_jdbc_job(spark, root):
    from propwatch.sources.warehouse import Warehouse

    wh = Warehouse.embedded(spark, work_dir(spark, "warehouse"))
    wh.write_bronze(_t(spark, root, "bronze_listings"))
    return wh.read_bronze()


# ---------------------------------------------------------------------------- analytics


def district_summary_job(spark, root):
    return an.district_summary(_t(spark, root, "gold_listings"), _t(spark, root, "districts"))


def first_load_district_summary_job(spark, root, run_date: str = FIRST_SCRAPE_DAY):
    return an.first_load_district_summary(_t(spark, root, "scraped_cards"), _t(spark, root, "districts"), run_date)


def district_drilldown_job(spark, root):
    return an.district_drilldown(_t(spark, root, "gold_listings"))


def listing_timeline_job(spark, root):
    return an.listing_timeline(_t(spark, root, "scraped_cards"))


def relisted_listings_job(spark, root):
    return an.relisted_listings(_t(spark, root, "scraped_cards"))


def district_moves_job(spark, root):
    return an.district_moves(_t(spark, root, "scraped_cards"))


def repeated_cards_job(spark, root):
    return an.repeated_cards(_t(spark, root, "scraped_cards"))


def district_price_trend_job(spark, root):
    return an.district_price_trend(_t(spark, root, "scraped_cards"))


def active_inventory_daily_job(spark, root):
    return an.active_inventory_daily(_t(spark, root, "scraped_cards"))


def approx_price_quantiles_job(spark, root):
    return an.approx_price_quantiles(_t(spark, root, "gold_listings"))


def approx_distinct_listings_job(spark, root):
    return an.approx_distinct_listings(_t(spark, root, "scraped_cards"))


def late_cards_job(spark, root):
    return an.late_cards(_t(spark, root, "scraped_cards"))


def card_shape_report_job(spark, root):
    return an.card_shape_report(_t(spark, root, "scraped_cards"))


def scrape_completeness_job(spark, root):
    return an.scrape_completeness(_t(spark, root, "search_runs"))


def positional_zip_job(spark, root):
    return pg.positional_zip(_t(spark, root, "scraped_cards"))


# ---------------------------------------------------------------------------- pages


def seed_urls_job(spark, root):
    return pg.seed_urls(_t(spark, root, "districts"))


def last_page_job(spark, root):
    return pg.last_page(_t(spark, root, "landed_pages"))


def page_frontier_job(spark, root):
    return pg.page_frontier(_t(spark, root, "landed_pages"))


def resolve_pages_job(spark, root):
    pages = _t(spark, root, "landed_pages")
    return pg.resolve_pages(pg.page_frontier(pages), pages)


def extract_cards_job(spark, root):
    return pg.page_cards(_t(spark, root, "landed_pages"))


def source_health_job(spark, root):
    return pg.source_health(_t(spark, root, "landed_pages"))


def page_fetch_report_job(spark, root):
    pages = _t(spark, root, "landed_pages")
    return pg.page_fetch_report(pg.page_frontier(pages), pages)


# ---------------------------------------------------------------------------- streaming


def _stream_dirs(spark, name):
    base = work_dir(spark, name)
    return f"{base}/sink", f"{base}/checkpoint"


def stream_extract_cards_job(spark, root):
    from propwatch.streaming.pages import extracted_cards, start_extract_cards

    sink, ckpt = _stream_dirs(spark, "stream_cards")
    start_extract_cards(spark, root, sink, ckpt).awaitTermination()
    return extracted_cards(spark, sink).select(*[f.name for f in CARD_SCHEMA.fields])


def stream_source_health_job(spark, root):
    from propwatch.streaming.pages import source_health_view, start_source_health

    sink, ckpt = _stream_dirs(spark, "stream_health")
    start_source_health(spark, root, sink, ckpt).awaitTermination()
    return source_health_view(spark, sink)


def stream_card_counts_job(spark, root):
    from propwatch.streaming.cards import card_counts_view, start_card_counts

    sink, ckpt = _stream_dirs(spark, "stream_counts")
    start_card_counts(spark, root, sink, ckpt).awaitTermination()
    return card_counts_view(spark, sink)


def stream_daily_ingest_job(spark, root):
    from propwatch.streaming.ingest import start_daily_ingest

    base = work_dir(spark, "stream_ingest")
    store = daily.layer_store(spark, f"{base}/store")
    q, pipe = start_daily_ingest(
        spark, root, _t(spark, root, "bronze_listings"), store, f"{base}/checkpoint")
    q.awaitTermination()
    return pipe.current_bronze().select(*schemas.BRONZE_COLS)


def stream_daily_run_job(spark, root):
    """Bronze, gold and history brought up to date by a stream of scrape manifests; returns the history."""
    from propwatch.streaming.ingest import start_daily_run

    base = work_dir(spark, "stream_run")
    start = tuple(_t(spark, root, name) for name in ("bronze_listings", "gold_listings", "listing_history"))
    q, pipe = start_daily_run(spark, root, start, daily.layer_store(spark, f"{base}/store"), f"{base}/checkpoint")
    q.awaitTermination()
    return pipe.current(daily.HISTORY).select(*schemas.HISTORY_COLS)


# ---------------------------------------------------------------------------- market reports


def price_change_events_job(spark, root):
    return an.price_change_events(_t(spark, root, "scraped_cards"))


def district_stock_flow_job(spark, root):
    return an.district_stock_flow(_t(spark, root, "scraped_cards"))


def comparable_price_gap_job(spark, root):
    return an.comparable_price_gap(_t(spark, root, "gold_listings"))


def matched_price_index_job(spark, root):
    return an.matched_price_index(_t(spark, root, "scraped_cards"))


def listing_days_on_market_job(spark, root):
    return an.listing_days_on_market(history_backfill_from_cards_job(spark, root))


def district_turnover_job(spark, root):
    return daily.district_turnover(_replay(spark, root))


def bronze_from_landing_job(spark, root):
    """Store the scrape as raw landing data, then load bronze from what was stored."""
    landing = raw_landing_write_job(spark, root)
    store = daily.layer_store(spark, work_dir(spark, "from_landing"))
    return daily.load_landing(spark, store, landing, _t(spark, root, "search_runs")).current_bronze() \
        .select(*schemas.BRONZE_COLS)


def district_models_in_sql_job(spark, root):
    """Publish every district's typed staging model under its name for SQL, and report what each holds."""
    path = work_dir(spark, "bronze_store")
    st.bronze_store_rows(_t(spark, root, "bronze_listings"), path)
    names = gd.publish_district_models(path, _t(spark, root, "districts"))
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{n}' AS model, count(*) AS listings, count_if(is_active = 'Active') AS active, "
        f"max(date_updated) AS latest_update FROM {n}" for n in names))


def photo_refresh_lag_job(spark, root):
    """How long price changes on the site took to reach a scrape, by card rows and by landed result pages."""
    cards = spread(_t(spark, root, "scraped_cards"), "card_id")
    cards = sc.one_per_card(cards, "card_text", "price", "scraped_at").drop("card_id")
    landed = _t(spark, root, "landed_pages")
    pages = pg.page_cards(landed).join(landed.select("page_id", F.col("fetched_at").alias("scraped_at")), "page_id").select(
        "card_text", "price", "scraped_at")
    return an.photo_refresh_lag(_t(spark, root, "site_price_updates"), cards.unionByName(pages))


def asking_price_estimates_job(spark, root):
    return an.asking_price_estimates(_t(spark, root, "gold_listings"))


def market_trend_from_history_job(spark, root):
    """Homes on offer and median price per m² for every tracked day, from history brought up to the last scrape."""
    last = _t(spark, root, "scraped_cards").agg(F.max("run_date")).first()[0]
    return an.market_trend(history_backfill_from_cards_job(spark, root), last)
