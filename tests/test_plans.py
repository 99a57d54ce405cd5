"""Physical plans keep the properties the jobs are designed for: no cartesian products or
nested-loop joins, Python only in the HTML stage, filters and column pruning at the scan."""

import contextlib
import io
import re

import pytest

from propwatch import schemas
from propwatch.plans import jobs

PLANNED = [
    "district_summary", "first_load_district_summary", "district_drilldown", "clean_listings",
    "newer_than_watermark", "silver_dedup", "gold_matches_rebuild", "snapshot_changes_full", "change_summary",
    "snapshot_changes", "ingest_day_changes", "scd2_hard_deletes", "history_integrity", "price_drop_events",
    "listing_timeline", "relisted_listings", "district_moves", "repeated_cards", "cross_district_identifiers",
    "district_price_trend", "active_inventory_daily", "approx_price_quantiles", "approx_distinct_listings",
    "late_cards", "card_shape_report", "scrape_completeness", "positional_zip", "page_frontier", "resolve_pages",
    "extract_cards", "source_health", "page_fetch_report", "last_page", "check_district_routing",
]
HTML_JOBS = {"page_frontier", "resolve_pages", "extract_cards", "page_fetch_report", "last_page"}


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _job(name):
    if name == "ingest_day_changes":
        def run(spark, root):
            from propwatch.operators import changes as ch

            return ch.ingest_day(jobs._t(spark, root, "bronze_listings"),
                                 jobs._written_scrape(spark, root, "2026-03-02"), "2026-03-02")
        return run
    return getattr(jobs, f"{name}_job")


@pytest.mark.parametrize("name", PLANNED)
def test_plan_shape(spark, small, name):
    plan = _plan(_job(name)(spark, small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    python = any(k in plan for k in ("PythonMapInArrow", "MapInArrow", "ArrowEvalPython", "BatchEvalPython",
                                     "FlatMapGroupsInPandas", "MapInPandas"))
    assert python == (name in HTML_JOBS)


def test_one_day_scrape_is_filtered_at_the_scan(spark, small):
    plan = _plan(jobs.snapshot_changes_full_job(spark, small))
    assert "EqualTo(run_date,2026-03-02)" in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(jobs.check_district_routing_job(spark, small))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("price" not in s and "room" not in s for s in scans)


def test_daily_state_join_reads_stored_state_without_shuffle(spark, small, scratch):
    from pyspark.sql import functions as F

    from propwatch.plans import daily

    t = {n: jobs._t(spark, small, n) for n in ["bronze_listings", "scraped_cards", "search_runs"]}
    pipe = daily.ListingPipeline(spark, daily.layer_store(spark, scratch), t["bronze_listings"])
    pipe.ingest(t["scraped_cards"].where(F.col("run_date") == "2026-03-02"), t["search_runs"], "2026-03-02")
    nxt = daily.ingest_state(pipe.bronze_before("2026-03-03"),
                             t["scraped_cards"].where(F.col("run_date") == "2026-03-03"), t["search_runs"],
                             "2026-03-03")
    plan = _plan(nxt)
    assert "Bucketed: true" in plan
    # One exchange on the state key: the day's scrape. The stored state is not shuffled.
    assert plan.count("hashpartitioning(source_table") == 1


def test_daily_history_update_shuffles_no_stored_listing(spark, scratch):
    from propwatch.operators import history as hi
    from propwatch.plans import daily

    store = daily.layer_store(spark, scratch)
    gold = spark.createDataFrame([("A", 2, 50, 100, 1, None, "Active")], schemas.GOLD)
    store.write(gold, daily.GOLD, "2026-03-02")
    store.write(spark.createDataFrame([], schemas.HISTORY), daily.HISTORY_OPEN, "2026-03-02")
    store.write(spark.createDataFrame([], "identifier string, valid_to date"), daily.HISTORY_ENDS, "2026-03-02")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        parts = hi.gold_to_history_parts(*[store.read(layer, "2026-03-02") for layer in (
            daily.HISTORY_OPEN, daily.HISTORY_ENDS, daily.GOLD)], "2026-03-03")
        assert all("Exchange" not in _plan(part) for part in parts)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_completeness_of_districts_never_shuffles_the_state(spark, small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert "hashpartitioning(_n" not in _plan(jobs.snapshot_changes_full_job(spark, small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("name", PLANNED)
def test_building_a_query_starts_no_job(spark, small, name):
    spark.sparkContext.setJobGroup(f"building-{name}", name)
    _job(name)(spark, small)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(f"building-{name}")


def test_partitions_grow_with_the_stored_input(spark, scratch):
    from propwatch.operators.common import spread

    spark.range(2_500_000).selectExpr("id", "rand(1) AS x").coalesce(1).write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    assert spread(rows, "id").rdd.getNumPartitions() == 8
    assert spread(rows, "id", stored_mb=1).rdd.getNumPartitions() > 16


def test_daily_steps_over_large_tables_work_in_small_partitions(spark, small, scratch):
    from pyspark.sql import functions as F

    from propwatch.plans import daily
    from propwatch.session import settings

    # Made-up listings with random texts, so that they take 12 MB.
    spark.range(400_000).select(
        F.format_string("X%d", "id").alias("identifier"), F.md5(F.col("id").cast("string")).alias("room"),
        F.lit("50 m²").alias("area"), F.lit("1 Ft").alias("price"), F.lit(1).alias("district"),
        F.lit("2026-03-01").alias("date_updated"), F.lit("Active").alias("is_active"),
        F.lit("ker_1_listings").alias("source_table")).coalesce(2).write.parquet(f"{scratch}/bronze")
    bronze = spark.read.schema(schemas.BRONZE).parquet(f"{scratch}/bronze")
    cards = jobs._t(spark, small, "scraped_cards").where("run_date = DATE'2026-03-02'")
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        store = daily.layer_store(spark, f"{scratch}/store")
        state = daily.ListingPipeline(spark, store, bronze).ingest(cards, jobs._t(spark, small, "search_runs"), "2026-03-02")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    buckets = {int(re.search(r"-buckets(\d+)/", f)[1]) for f in state.inputFiles()}
    assert len(buckets) == 1 and buckets.pop() > 2
    assert state.where("identifier LIKE 'X%'").count() == 400_000


@pytest.mark.parametrize("name", ["repeated_cards", "positional_zip", "listing_timeline", "photo_refresh_lag"])
def test_large_groupings_size_their_own_partitions(spark, small, name):
    assert _plan(_job(name)(spark, small)).count("REPARTITION_BY_NUM") >= 2


def test_late_cards_reads_three_columns(spark, small):
    scan = [line for line in _plan(jobs.late_cards_job(spark, small)).splitlines() if line.startswith("ReadSchema")]
    assert all(line.count(":") == 4 for line in scan)  # one after ReadSchema, one per column


def test_page_text_is_never_shuffled(spark, small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for name in ("extract_cards", "page_frontier"):
            plan = _plan(_job(name)(spark, small))
            exchanges = [part for part in plan.split("\n\n") if ") Exchange" in part.split("\n")[0]]
            assert exchanges and all("html" not in part for part in exchanges)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
