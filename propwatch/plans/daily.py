"""Multi-day jobs: each day's bronze, gold and history are written as a new version
before the next day starts, which cuts the lineage between days and lets a stopped
job resume from the last finished day.

Only run dates (a handful of values) and one health flag per run reach the driver;
all listing rows stay on the executors.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propwatch import schemas
from propwatch.functions.text import district_of_table, table_of
from propwatch.operators import changes as ch
from propwatch.operators import gold as gd
from propwatch.operators import history as hi
from propwatch.operators.analytics import district_drilldown, district_summary
from propwatch.operators.common import stored_partitions
from propwatch.operators.pages import page_cards, page_frontier, paired_page_cards, source_health
from propwatch.operators.scrape import valid_cards, written_scrape
from propwatch.sources.store import LayerStore

BRONZE, GOLD, HISTORY, CHANGE_COUNTS = "bronze", "gold", "history", "change_counts"
# History is stored as append-only closed versions plus each day's set of open versions and, per listing,
# the end of its last closed version.
HISTORY_CLOSED, HISTORY_OPEN, HISTORY_ENDS = "history_closed", "history_open", "history_ends"
CARDS = "valid_cards"  # the cut cards of the days that a replay has before it
HISTORY_START = "history_start"  # the settled history before the first update
CHANGE_SCHEMA = T.StructType([*schemas.BRONZE.fields, T.StructField("change_type", T.StringType())])


def layer_store(spark: SparkSession, root: str, buckets: int | None = None) -> LayerStore:
    """A store whose bronze versions are bucketed on (source_table, identifier), the key of
    the daily state join, and gold and history on the identifier, so a day shuffles its changes
    only. ``buckets``, for new versions, defaults to the session's shuffle partitions so the
    shuffled side lines up with the stored buckets; a ``ListingPipeline`` over large tables takes more."""
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_listing = dict.fromkeys((GOLD, HISTORY_START, HISTORY_OPEN, HISTORY_ENDS), (n, ["identifier"]))
    return LayerStore(spark, root, bucketed={BRONZE: (n, ch.KEY), **by_listing})


def run_dates(cards: DataFrame) -> list[str]:
    """Distinct run dates of the scraped cards, ascending (one value per scraped day)."""
    rows = cards.select("run_date").distinct().orderBy("run_date").collect()
    return [r[0].isoformat() for r in rows]


CORRECTED, AS_WRITTEN = "corrected", "as_written"


def ingest_state(bronze: DataFrame, day_cards: DataFrame, search_runs: DataFrame, run_date: str,
                 policy: str = CORRECTED, cut: bool = False) -> DataFrame:
    """Next bronze state (with change_type) from one day's cards and manifests. ``cut`` cards are valid ones
    whose text has been split already.

    ``corrected`` (default) inserts new listings, marks removals only in completely
    scraped districts and reactivates returns; ``as_written`` reproduces the legacy
    ingest (first load of empty districts, otherwise removed and repriced rows only,
    manifests ignored)."""
    if policy == AS_WRITTEN:
        return ch.upsert(bronze, ch.ingest_day(bronze, written_scrape(day_cards, run_date), run_date))
    if policy != CORRECTED:
        raise ValueError(f"unknown ingest policy {policy!r}")
    return ch.scrape_state(bronze, ch.latest_rows(day_cards) if cut else ch.latest_scrape(day_cards),
                           ch.complete_districts(search_runs, run_date), run_date)


def _day(cards: DataFrame, run_date: str) -> DataFrame:
    return cards.where(F.col("run_date") == F.lit(run_date).cast("date"))


class ListingPipeline:
    """Bronze -> gold -> history maintenance over a ``LayerStore``.

    ``start_*`` frames are the state before the first stored version."""

    def __init__(self, spark: SparkSession, store: LayerStore, start_bronze: DataFrame,
                 start_gold: DataFrame | None = None, start_history: DataFrame | None = None,
                 policy: str = CORRECTED):
        self.spark = spark
        self.policy = policy
        self.store = store
        self.start_bronze = start_bronze
        self.start_gold = start_gold
        self.start_history = start_history
        self.last_counts: dict = {}
        start = [df for df in (start_bronze, start_gold, start_history) if df is not None]
        store.split_finer(stored_partitions(*start, stored_mb=4))

    # -- state access ----------------------------------------------------------------
    def bronze_before(self, run_date: str) -> DataFrame:
        v = self.store.latest(BRONZE, before=run_date)
        return self.start_bronze if v is None else self.store.read(BRONZE, v, schemas.BRONZE)

    def _layer_before(self, layer, schema, start, run_date):
        v = self.store.latest(layer, before=run_date)
        return start if v is None else self.store.read(layer, v, schema)

    def current_bronze(self) -> DataFrame:
        v = self.store.latest(BRONZE)
        return self.start_bronze if v is None else self.store.read(BRONZE, v, schemas.BRONZE)

    def current(self, layer: str) -> DataFrame | None:
        if layer == HISTORY:
            return self._history(self.store.latest(HISTORY_OPEN))
        v = self.store.latest(layer)
        start = {BRONZE: self.start_bronze, GOLD: self.start_gold}[layer]
        schema = {BRONZE: schemas.BRONZE, GOLD: schemas.GOLD}[layer]
        return start if v is None else self.store.read(layer, v, schema)

    def _start_history(self) -> DataFrame:
        stored = self.store.latest(HISTORY_START)
        if stored is not None:
            return hi.with_ids(self.store.read(HISTORY_START, stored, schemas.HISTORY))
        if self.start_history is None:
            return self.spark.createDataFrame([], schemas.HISTORY)
        return hi.settle(self.start_history)

    def _history(self, upto: str | None) -> DataFrame:
        """All versions as of the open set written for ``upto`` (the starting history when
        None): the starting closed versions, every closed version written up to then, and
        that day's open versions."""
        start = self._start_history()
        if upto is None:
            return start
        closed_days = [v for v in self.store.versions(HISTORY_CLOSED) if v <= upto]
        parts = [start.where(F.col("valid_to").isNotNull())]
        if closed_days:
            parts.append(hi.with_ids(self.store.read_all(HISTORY_CLOSED, closed_days).select(*schemas.HISTORY_COLS)))
        parts.append(hi.with_ids(self.store.read(HISTORY_OPEN, upto, schemas.HISTORY).select(*schemas.HISTORY_COLS)))
        return reduce(DataFrame.unionByName, parts)

    def history_at(self, run_date: str) -> DataFrame:
        """The history as written by the update of ``run_date``."""
        return self._history(run_date)

    # -- steps ---------------------------------------------------------------------------
    def ingest(self, day_cards: DataFrame, search_runs: DataFrame, run_date: str, cut: bool = False) -> DataFrame:
        """Write the bronze version of ``run_date`` from the state before it.

        The version keeps each row's ``change_type`` (null when unchanged), so the day's
        change set is a pushed-down filter on the written files, not a second write."""
        before = self.bronze_before(run_date)
        if before is self.start_bronze and self.policy == CORRECTED:
            before = before.repartition(*ch.KEY)  # else every scan task would first sort all rows it reads
        state = ingest_state(before, day_cards, search_runs, run_date, self.policy, cut)
        seen = Observation(f"ingest-{run_date}")
        state = state.observe(seen, *[F.count_if(F.col("change_type") == t).alias(t) for t in ch.CHANGE_TYPES])
        self.store.write(state, BRONZE, run_date, ["source_table"])
        self.last_counts = seen.get  # totals per change type, gathered during the write
        return self.store.read(BRONZE, run_date, schemas.BRONZE)

    def report_changes(self, run_date: str) -> DataFrame:
        """Write and return the changed-listing counts per (district, change type) of a day."""
        counts = ch.change_summary(self.changes(run_date)).withColumn("run_date", F.lit(run_date).cast("date"))
        self.store.write(counts, CHANGE_COUNTS, run_date)
        return self.store.read(CHANGE_COUNTS, run_date)

    def refresh_gold(self, run_date: str) -> DataFrame:
        bronze = self.store.read(BRONZE, run_date, schemas.BRONZE)
        prior = self._layer_before(GOLD, schemas.GOLD, self.start_gold, run_date)
        self.store.write(gd.bronze_to_gold(bronze, prior), GOLD, run_date)
        return self.store.read(GOLD, run_date, schemas.GOLD)

    def refresh_history(self, run_date: str) -> DataFrame:
        """Type-2 update at ``run_date``: appends the versions it closes and writes the new open set; closed
        history is neither read nor rewritten."""
        gold = self.store.read(GOLD, run_date, schemas.GOLD)
        before = self.store.latest(HISTORY_OPEN, before=run_date)
        if before in self.store.versions(HISTORY_ENDS):
            opened, ends = self.store.read(HISTORY_OPEN, before, schemas.HISTORY), self.store.read(HISTORY_ENDS, before)
        else:
            if before is None and self.start_history is not None:
                moved = hi.without_ids(self.start_history).repartition("identifier")  # ids are made again after the shuffle
                self.store.write(hi.without_ids(hi.settle(hi.with_ids(moved))), HISTORY_START, run_date)
            prior = self._history(before)
            opened = prior.where(F.col("valid_to").isNull())
            ends = hi.last_ends(prior.where(F.col("valid_to").isNotNull()))
        closed, still_open = hi.gold_to_history_parts(opened, ends, gold, run_date)
        self.store.write(hi.without_ids(closed), HISTORY_CLOSED, run_date)
        closed = self.store.read(HISTORY_CLOSED, run_date, schemas.HISTORY)
        self.store.write(hi.later_ends(ends, closed), HISTORY_ENDS, run_date)
        self.store.write(hi.without_ids(still_open), HISTORY_OPEN, run_date)
        return self.history_at(run_date)

    def finished_layers(self, run_date: str) -> list[str]:
        """Which of bronze, gold and history have been written for ``run_date``; history counts with its last part."""
        return [name for name, layer in ((BRONZE, BRONZE), (GOLD, GOLD), (HISTORY, HISTORY_OPEN))
                if run_date in self.store.versions(layer)]

    def finish_day(self, day_cards: DataFrame, search_runs: DataFrame, run_date: str) -> None:
        """Bring bronze, gold and history to ``run_date``; layers that a stopped run finished are kept."""
        done = self.finished_layers(run_date)
        if BRONZE not in done:
            self.ingest(day_cards, search_runs, run_date)
        if GOLD not in done:
            self.refresh_gold(run_date)
        if HISTORY not in done:
            self.refresh_history(run_date)

    def pending(self, dates: list[str], layer: str = BRONZE) -> list[str]:
        """Dates after the last finished version of ``layer`` (resume point)."""
        last = self.store.latest(layer)
        return [d for d in dates if last is None or d > last]

    def changes(self, run_date: str) -> DataFrame:
        """Changed rows of the bronze version of ``run_date``, with their change type."""
        df = self.store.read(BRONZE, run_date, CHANGE_SCHEMA)
        return ch.change_set(df).select(*schemas.BRONZE_COLS, "change_type")

    def change_counts(self) -> DataFrame:
        """Changed keys per (run_date, district, change_type) over all stored days: the
        days' change rows (a pushed-down filter on each version) in one aggregation."""
        days = [self.changes(v).select("source_table", "change_type").withColumn("run_date", F.lit(v).cast("date"))
                for v in self.store.versions(BRONZE)]
        if not days:
            return self.spark.createDataFrame([], "run_date date, district int, change_type string, n bigint")
        rows = reduce(DataFrame.unionByName, days)
        return rows.groupBy("run_date", district_of_table("source_table").alias("district"), "change_type").agg(
            F.count(F.lit(1)).alias("n"))


def replay_card_days(spark: SparkSession, store: LayerStore, bronze: DataFrame, cards: DataFrame,
                     search_runs: DataFrame, policy: str = CORRECTED) -> ListingPipeline:
    """Ingest every scraped day in date order, each from the state the previous day left.

    Resumes after the last finished day; already applied dates are skipped. A day's cards lie together in few
    files, so cutting them day by day would keep few tasks busy: the cards of all days are cut at once."""
    pipe = ListingPipeline(spark, store, bronze, policy=policy)
    days = pipe.pending(run_dates(cards))
    cut = policy == CORRECTED and bool(days)
    if cut:
        valid = valid_cards(cards.where(F.col("run_date") >= F.lit(days[0]).cast("date")))
        store.write(valid.select("run_date", "district", "page_no", "card_no", "card_id", "identifier", "room", "area",
                                 "price"), CARDS, days[-1])
        cards = store.read(CARDS, days[-1])
    for d in days:
        pipe.ingest(_day(cards, d), search_runs, d, cut)
    return pipe


def history_backfill(spark: SparkSession, store: LayerStore, bronze: DataFrame, gold: DataFrame,
                     history: DataFrame, cards: DataFrame, search_runs: DataFrame) -> ListingPipeline:
    """Ingest, gold refresh and history update for every scraped day in order."""
    pipe = ListingPipeline(spark, store, bronze, gold, history)
    for d in pipe.pending(run_dates(cards), HISTORY_OPEN):
        pipe.finish_day(_day(cards, d), search_runs, d)
    return pipe


def catch_up(spark: SparkSession, store: LayerStore, bronze: DataFrame, gold: DataFrame, history: DataFrame,
             cards: DataFrame, pages: DataFrame, search_runs: DataFrame, districts: DataFrame) -> DataFrame:
    """Bring every layer up to date after an outage, then store the dashboard tables. Returns the final gold.

    Every landed day is ingested in date order: from its card rows, or else from its result pages if the
    source was healthy that day. A stopped run goes on after its last finished day."""
    pipe = ListingPipeline(spark, store, bronze, gold, history)
    scraped = run_dates(cards)
    healthy = run_dates(source_health(pages).where("healthy"))
    for d in pipe.pending(sorted({*scraped, *healthy}), HISTORY_OPEN):
        pipe.finish_day(_day(cards, d) if d in scraped else page_cards(_day(pages, d)), search_runs, d)
    final, last = pipe.current(GOLD), store.latest(GOLD)
    if last:
        store.write(district_summary(final, districts), "district_summary", last)
        store.write(district_drilldown(final), "district_drilldown", last)
    return final


def daily_listings_run(spark: SparkSession, store: LayerStore, pages: DataFrame, search_runs: DataFrame,
                       bronze: DataFrame, gold: DataFrame, history: DataFrame, run_date: str) -> DataFrame:
    """One daily run: gate on source health, cut cards from the day's landed pages, ingest
    into a new bronze version, report change counts per district and type, refresh gold
    and history. Returns the bronze state.

    A failed gate stops before any write and returns the stored state unchanged; a rerun
    of a finished date recomputes from the state before it, giving the same result."""
    pipe = ListingPipeline(spark, store, bronze, gold, history)
    day_pages = pages.where(F.col("run_date") == F.lit(run_date).cast("date"))
    healthy = source_health(day_pages).select("healthy").collect()
    if not healthy or not healthy[0][0]:
        return pipe.current_bronze()
    cards = page_cards(day_pages)
    pipe.ingest(cards, search_runs, run_date)
    pipe.report_changes(run_date)
    pipe.refresh_gold(run_date)
    pipe.refresh_history(run_date)
    return store.read(BRONZE, run_date, schemas.BRONZE)


def daily_run_as_written(spark: SparkSession, store: LayerStore, pages: DataFrame, bronze: DataFrame,
                         gold: DataFrame, history: DataFrame, run_date: str) -> DataFrame:
    """One daily run from landed pages with the legacy rules throughout; returns the bronze state.

    Facts and prices are paired by position, district tables that hold rows get no new listings, and a listing
    not seen becomes inactive. Districts without any listed result page stay as they are. A failed health gate
    stops before any write. Gold and history follow by the legacy incremental model and snapshot."""
    pipe = ListingPipeline(spark, store, bronze, gold, history, AS_WRITTEN)
    day_pages = _day(pages, run_date)
    if not run_dates(source_health(day_pages).where("healthy")):
        return pipe.current_bronze()
    frontier = page_frontier(day_pages)
    searched = (day_pages.join(frontier.select("search_id").distinct(), "search_id", "left_semi")
                .select(table_of("district").alias("source_table")).distinct())
    before = pipe.bronze_before(run_date)
    scrape = written_scrape(paired_page_cards(day_pages, frontier), run_date)
    changes = ch.ingest_day(before.join(searched, "source_table", "left_semi"), scrape, run_date)
    store.write(ch.upsert(before, changes), BRONZE, run_date, ["source_table"])
    state = store.read(BRONZE, run_date, schemas.BRONZE)

    prior = pipe._layer_before(GOLD, schemas.GOLD, gold, run_date)
    store.write(gd.gold_incremental(state, prior), GOLD, run_date)
    fresh = store.read(GOLD, run_date, schemas.GOLD)
    versions = hi.scd2_history(pipe._layer_before(HISTORY, schemas.HISTORY, history, run_date), fresh)
    store.write(hi.scd2_hard_deletes(versions, fresh, run_date), HISTORY, run_date)
    return state


def load_landing(spark: SparkSession, store: LayerStore, landing: DataFrame, search_runs: DataFrame) -> ListingPipeline:
    """Rebuild bronze from raw landing data alone: every landed date, in order, into an empty store."""
    pipe = ListingPipeline(spark, store, spark.createDataFrame([], schemas.BRONZE))
    for d in pipe.pending(run_dates(landing)):
        state = ch.scrape_state(pipe.bronze_before(d), ch.latest_rows(_day(landing, d)),
                                ch.complete_districts(search_runs, d), d)
        store.write(state, BRONZE, d)
    return pipe


def district_turnover(pipe: ListingPipeline) -> DataFrame:
    """Per week and district table: listings added, removed and relisted relative to those on offer before
    the week's first stored day. The loop runs over weeks; all rows stay in Spark."""
    weeks: dict[date, list[str]] = {}
    for v in pipe.store.versions(BRONZE):
        day = date.fromisoformat(v)
        weeks.setdefault(day - timedelta(days=day.weekday()), []).append(v)
    out = []
    for monday, days in weeks.items():
        active = F.count_if(F.col("is_active") == schemas.ACTIVE)
        stock = pipe.bronze_before(days[0]).groupBy("source_table").agg(active.alias("opening_stock"))
        held = pipe.store.read(BRONZE, days[-1], schemas.BRONZE).select("source_table").distinct()
        changes = reduce(DataFrame.unionByName, [pipe.changes(d).select("source_table", "change_type") for d in days])
        counts = changes.groupBy("source_table").agg(*[
            F.count_if(F.col("change_type") == kind).alias(name)
            for kind, name in (("new", "added"), ("removed", "removed"), ("relisted", "relisted"))])
        out.append(held.join(stock, "source_table", "left").join(counts, "source_table", "left")
                   .na.fill(0, ["opening_stock", "added", "removed", "relisted"])
                   .withColumns({"week_start": F.lit(monday), "days": F.lit(len(days))}))
    if not out:
        raise ValueError("no stored days")
    rate = {f"{c}_rate": F.when(F.col("opening_stock") != 0, F.col(c) / F.col("opening_stock"))
            for c in ("added", "removed", "relisted")}
    return reduce(DataFrame.unionByName, out).withColumns(rate).select(
        "week_start", district_of_table("source_table").alias("district"), "days", "opening_stock", "added", "removed",
        "relisted", *rate)
