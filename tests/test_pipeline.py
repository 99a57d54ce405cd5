"""Laws of the incremental jobs: replays are idempotent, stopped runs resume, results do not
depend on input partitioning, streaming equals batch, only changed district tables are rewritten."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from propwatch import schemas
from propwatch.operators import changes as ch
from propwatch.plans import daily, jobs
from propwatch.sources.tables import read_table

from helpers import rows_of


def _tables(spark, root):
    return {t: read_table(spark, root, t) for t in
            ["bronze_listings", "scraped_cards", "search_runs", "gold_listings", "listing_history", "landed_pages"]}


def test_reapplying_a_day_changes_nothing(spark, small):
    t = _tables(spark, small)
    r = "2026-03-02"
    cards = t["scraped_cards"].where(F.col("run_date") == r)
    once = daily.ingest_state(t["bronze_listings"], cards, t["search_runs"], r).select(*schemas.BRONZE_COLS)
    twice = daily.ingest_state(once, cards, t["search_runs"], r)
    assert twice.where(F.col("change_type").isNotNull()).count() == 0
    assert rows_of(twice.select(*schemas.BRONZE_COLS)) == rows_of(once)


def test_replay_resumes_and_ignores_partitioning(spark, small, scratch):
    t = _tables(spark, small)
    full = daily.replay_card_days(spark, daily.layer_store(spark, f"{scratch}/a"), t["bronze_listings"],
                                  t["scraped_cards"], t["search_runs"]).current_bronze()
    # A run stopped after three days, then restarted on the same store.
    store = daily.layer_store(spark, f"{scratch}/b")
    pipe = daily.ListingPipeline(spark, store, t["bronze_listings"])
    for d in daily.run_dates(t["scraped_cards"])[:3]:
        pipe.ingest(t["scraped_cards"].where(F.col("run_date") == d), t["search_runs"], d)
    resumed = daily.replay_card_days(spark, store, t["bronze_listings"], t["scraped_cards"].repartition(5),
                                     t["search_runs"]).current_bronze()
    assert rows_of(resumed) == rows_of(full)
    # Replaying everything again on a finished store changes nothing.
    again = daily.replay_card_days(spark, store, t["bronze_listings"], t["scraped_cards"],
                                   t["search_runs"]).current_bronze()
    assert rows_of(again) == rows_of(full)


def test_ingest_day_writes_only_changed_tables(spark, small, scratch, monkeypatch):
    import propwatch.plans.jobs as j

    monkeypatch.setattr(j, "work_dir", lambda spark, name: f"{scratch}/{name}")
    out = j.ingest_day_job(spark, small)
    path = f"{scratch}/bronze_store"
    bronze = read_table(spark, small, "bronze_listings")
    changes = ch.ingest_day(bronze, j._written_scrape(spark, small, "2026-03-02"), "2026-03-02")
    changed = {r[0] for r in changes.select("source_table").distinct().collect()}
    versions = sorted(v for v in os.listdir(path) if v.startswith("as_of="))
    assert len(versions) == 2
    second = {p.split("=", 1)[1] for p in os.listdir(f"{path}/{versions[1]}") if p.startswith("_source_table=")}
    assert second == changed
    first = {p.split("=", 1)[1] for p in os.listdir(f"{path}/{versions[0]}") if p.startswith("_source_table=")}
    assert changed < first or changed == first
    assert rows_of(out) == rows_of(ch.upsert(bronze, changes).select(*schemas.BRONZE_COLS))


def test_gold_incremental_without_gold_is_full_build(spark, small):
    from propwatch.operators import gold as gd

    b = read_table(spark, small, "bronze_listings")
    assert rows_of(gd.gold_incremental(b, None)) == rows_of(gd.gold_full_build(b))
    empty = spark.createDataFrame([], schemas.GOLD)
    assert gd.gold_incremental(b, empty).count() == 0
    assert rows_of(gd.bronze_to_gold(b, empty)) == rows_of(gd.gold_full_build(b))
    assert jobs.FIRST_SCRAPE_DAY == "2026-03-02"


def test_daily_run_reports_change_counts(spark, small, scratch):
    t = _tables(spark, small)
    store = daily.layer_store(spark, scratch)
    daily.daily_listings_run(spark, store, t["landed_pages"], t["search_runs"], t["bronze_listings"],
                             t["gold_listings"], t["listing_history"], "2026-03-12")
    report = store.read(daily.CHANGE_COUNTS, "2026-03-12")
    changed = daily.ListingPipeline(spark, store, t["bronze_listings"]).changes("2026-03-12")
    assert report.agg(F.sum("n")).first()[0] == changed.count() > 0


def test_landing_rewrite_replaces_one_date(spark, small, scratch):
    from propwatch.operators import scrape as sc

    cards = sc.written_scrape(read_table(spark, small, "scraped_cards"), "2026-03-02").unionByName(
        sc.written_scrape(read_table(spark, small, "scraped_cards"), "2026-03-03"))
    cols = ["card_id", "run_date", "district", "page_no", "card_no", "identifier", "room", "area", "price"]
    sc.write_landing(cards.select(*cols), scratch)
    before = rows_of(sc.read_landing(spark, scratch).where(F.col("run_date") == "2026-03-03").select(*cols))
    one = cards.where((F.col("run_date") == "2026-03-02") & (F.col("district") == 1)).select(*cols)
    sc.write_landing(one, scratch)
    after = sc.read_landing(spark, scratch)
    assert rows_of(after.where(F.col("run_date") == "2026-03-03").select(*cols)) == before
    assert rows_of(after.where(F.col("run_date") == "2026-03-02").select(*cols)) == rows_of(one)


def test_command_line_lists_every_job():
    from propwatch.__main__ import job_names

    names = job_names()
    assert "district_summary" in names and "replay_card_days" in names and len(names) >= 84


def test_as_written_policy_replays_the_legacy_ingest(spark, small, scratch):
    from propwatch.operators import scrape as sc

    t = _tables(spark, small)
    pipe = daily.replay_card_days(spark, daily.layer_store(spark, scratch), t["bronze_listings"],
                                  t["scraped_cards"], t["search_runs"], policy=daily.AS_WRITTEN)
    # Day by day with the as-written operators.
    state = t["bronze_listings"]
    for d in daily.run_dates(t["scraped_cards"]):
        changes = ch.ingest_day(state, sc.written_scrape(t["scraped_cards"], d), d)
        state = ch.upsert(state, changes.select(*schemas.BRONZE_COLS)).checkpoint()
    assert rows_of(pipe.current_bronze()) == rows_of(state)
    # The legacy ingest never inserts keys into districts that already hold rows.
    assert pipe.current_bronze().count() == t["bronze_listings"].count()


@pytest.mark.parametrize("partitions", [4, 12])
def test_replay_resumes_under_other_shuffle_partitions(spark, small, scratch, partitions):
    """A stored state is read as it was written, also by a session that has never seen its tables."""
    t = _tables(spark, small)
    dates = sorted(r[0] for r in t["scraped_cards"].select("run_date").distinct().collect())[:4]
    cards = t["scraped_cards"].where(F.col("run_date").isin(dates))
    args = t["bronze_listings"], t["search_runs"]
    whole = daily.replay_card_days(spark, daily.layer_store(spark, f"{scratch}/a"), args[0], cards, args[1])
    first = daily.layer_store(spark, f"{scratch}/b")
    daily.replay_card_days(spark, first, args[0], cards.where(F.col("run_date") < dates[2]), args[1])
    for table in spark.catalog.listTables():
        if table.name.startswith("propwatch_") and scratch in str(
                spark.sql(f"DESCRIBE TABLE EXTENDED {table.name}").where("col_name = 'Location'").first()):
            spark.sql(f"DROP TABLE {table.name}")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        resumed = daily.replay_card_days(spark, daily.layer_store(spark, f"{scratch}/b"), args[0], cards, args[1])
        assert rows_of(resumed.current_bronze()) == rows_of(whole.current_bronze())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
