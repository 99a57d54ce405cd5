"""Single steps of the daily ingest and of the gold model, on small tables with results worked out by hand."""

from datetime import date

from propwatch import schemas
from propwatch.operators import changes as ch
from propwatch.operators import gold as gd
from propwatch.operators import quality as qa
from propwatch.operators import scrape as sc
from propwatch.plans import jobs

DAY = "2026-03-02"
#: A stays, B is repriced, C is gone, D was gone before, and district 2 has a listing A of its own.
STORED = [
    ("A", "2 szoba", "50 m²", "10 Ft", 1, "2026-02-01", "Active", "ker_1_listings"),
    ("B", "3 szoba", "60 m²", "20 Ft", 1, "2026-02-01", "Inactive", "ker_1_listings"),
    ("C", "1 szoba", "30 m²", "30 Ft", 1, "2026-02-01", "Active", "ker_1_listings"),
    ("D", None, None, None, 1, "2026-01-01", "Inactive", "ker_1_listings"),
    ("A", "5 szoba", "90 m²", "90 Ft", 2, "2026-02-01", "Active", "ker_2_listings"),
]


def _bronze(spark):
    return spark.createDataFrame(STORED, schemas.BRONZE)


def _scrape(spark, rows):
    """Split cards from (district, identifier, room, area, price), in card order."""
    full = [(i, 1, 1, i, *r) for i, r in enumerate(rows, 1)]
    return spark.createDataFrame(full, "card_id long, search_id long, page_no int, card_no int, district int, "
                                       "identifier string, room string, area string, price string")


def _seen(spark):
    return _scrape(spark, [(1, "A", "2 szoba", "50 m²", "10 Ft"), (1, "B", "4 szoba", "61 m²", "21 Ft"),
                           (1, "B", "4 szoba", "62 m²", "22 Ft"), (1, "B", "4 szoba", "63 m²", "20 Ft"),
                           (1, "N", "1 szoba", "20 m²", "5 Ft"), (2, "A", "5 szoba", "90 m²", "90 Ft"),
                           (3, "X", "1 szoba", "10 m²", "1 Ft"), (3, "X", "2 szoba", "11 m²", "2 Ft")])


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_stored_listings_not_seen_today(spark):
    missing = ch.missing_listings(_bronze(spark), _seen(spark))
    assert _rows(missing, "identifier", "district") == [("C", 1), ("D", 1)]
    marked = ch.mark_inactive(missing, DAY)
    assert _rows(marked, "identifier", "price", "date_updated", "is_active") == [
        ("C", "30 Ft", DAY, "Inactive"), ("D", None, DAY, "Inactive")]
    keys = spark.createDataFrame([("ker_2_listings", "A"), ("ker_2_listings", "A"), ("ker_9_listings", "B")],
                                 "source_table string, identifier string")
    assert _rows(ch.listings_in_keyset(_bronze(spark), keys), "identifier", "district") == [("A", 2)]


def test_repriced_listings_and_the_change_set(spark):
    matched = ch.matched_listings(_bronze(spark), _seen(spark))
    assert _rows(matched, "identifier", "district", "price_new", "price_existing") == [
        ("A", 1, "10 Ft", "10 Ft"), ("A", 2, "90 Ft", "90 Ft"), ("B", 1, "20 Ft", "20 Ft"),
        ("B", 1, "21 Ft", "20 Ft"), ("B", 1, "22 Ft", "20 Ft")]
    repriced = ch.price_changes(matched, DAY)
    assert _rows(repriced, "identifier", "area", "price", "date_updated", "is_active") == [
        ("B", "61 m²", "21 Ft", DAY, "Inactive"), ("B", "62 m²", "22 Ft", DAY, "Inactive")]
    gone = ch.mark_inactive(ch.missing_listings(_bronze(spark), _seen(spark)), DAY)
    both = ch.union_changes(gone, repriced)
    assert _rows(both, "branch", "identifier", "card_id") == [(1, "C", None), (1, "D", None), (2, "B", 2), (2, "B", 3)]
    assert _rows(ch.dedup_keep_last(both), "identifier", "price") == [("B", "22 Ft"), ("C", "30 Ft"), ("D", None)]
    assert _rows(ch.snapshot_changes(_bronze(spark), _seen(spark), DAY), "identifier", "change_type") == [
        ("B", "repriced"), ("C", "removed"), ("D", "removed")]


def test_first_load_and_upsert(spark):
    stamped = ch.stamp_first_load(_seen(spark), _bronze(spark), DAY)
    assert _rows(stamped, "identifier", "price", "date_updated", "is_active", "source_table") == [
        ("X", "1 Ft", DAY, "Active", "ker_3_listings"), ("X", "2 Ft", DAY, "Active", "ker_3_listings")]
    folded = ch.fold_first_load(_seen(spark).where("district = 3"), DAY)
    assert _rows(folded, "identifier", "room", "area", "price") == [("X", "1 szoba", "10 m²", "2 Ft")]
    state = ch.upsert(_bronze(spark), ch.ingest_day(_bronze(spark), _seen(spark), DAY))
    assert _rows(state, *schemas.BRONZE_COLS) == sorted([
        STORED[0], ("B", "3 szoba", "60 m²", "22 Ft", 1, DAY, "Inactive", "ker_1_listings"),
        ("C", "1 szoba", "30 m²", "30 Ft", 1, DAY, "Inactive", "ker_1_listings"),
        ("D", None, None, None, 1, DAY, "Inactive", "ker_1_listings"), STORED[4],
        ("X", "1 szoba", "10 m²", "2 Ft", 3, DAY, "Active", "ker_3_listings")], key=repr)


def test_scraped_rows_are_split_and_filtered(spark):
    cards = spark.createDataFrame([(1, " 123 | 2 szoba | 50 m² ", " 9 Ft"), (2, "12345678901|1|2", "9 Ft"), (3, "7|8", None),
                                   (4, None, "1 Ft")], "card_id long, card_text string, price string")
    split = sc.split_card_text(cards)
    assert _rows(split.where("card_id = 1"), "identifier", "room", "area", "price", "n_tokens") == [
        ("123", "2 szoba", "50 m²", "9 Ft", 3)]
    assert _rows(sc.filter_identifier_length(split), "card_id") == [(1,), (3,), (4,)]
    assert _rows(sc.drop_incomplete(split), "card_id") == [(1,), (2,)]


GOLD = [("A", 2, 50, 30_000_000, 1, date(2026, 2, 1), "Active"), ("B", 2, 50, 20_000_000, 1, date(2026, 2, 5), "Gone"),
        ("B", 2, 50, 200_000_001, 2, None, "Active"), (None, 2, 50, None, None, date(2026, 1, 1), None)]


def test_gold_steps(spark):
    gold = spark.createDataFrame(GOLD, schemas.GOLD)
    assert gd.high_watermark(gold).first().mark == date(2026, 2, 5)
    silver = spark.createDataFrame([("B", 1, 1, 1, 3, date(2026, 2, 5), "Active"), ("B", 1, 1, 2, 3, date(2026, 2, 6), "Active"),
                                    ("Z", 1, 1, 3, 3, None, "Active")], schemas.GOLD)
    newer = gd.newer_than_watermark(silver, gold)
    assert _rows(newer, "price_huf") == [(2,)]
    assert newer.count() and gd.newer_than_watermark(silver, gold.limit(0)).count() == 0
    assert _rows(gd.replace_by_key(gold, newer), "identifier", "price_huf") == [("A", 30_000_000), ("B", 2), (None, None)]
    assert _rows(gd.price_band_scope(gold), "price_huf") == [(20_000_000,), (30_000_000,)]


def test_column_checks(spark):
    gold = spark.createDataFrame(GOLD, schemas.GOLD)
    assert _rows(qa.check_unique(gold, "identifier"), "value", "n") == [("B", 2)]
    assert _rows(qa.check_not_null(gold, "district"), "identifier") == [(None,)]
    assert _rows(qa.check_accepted_values(gold, "is_active", ["Active"]), "value", "n") == [("Gone", 1)]


def test_a_district_model_reads_its_own_folder(spark, small):
    jobs.district_models_in_sql_job(spark, small)
    files = spark.table("stg_ker_5_listings").inputFiles()
    assert files and all("/_source_table=ker_5_listings/" in f for f in files)
