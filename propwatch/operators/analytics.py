"""Dashboard tables and market reports over gold and the daily scrapes.

Group sizes: per-district statistics over gold are bounded by one district's
listings; per-day scrape statistics by one day's cards. Per-listing timelines are
built from (identifier, day) rows, pre-aggregated before any window, so a window
never holds more than one row per scraped day for a listing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propwatch.functions.text import clean_area, clean_price, clean_rooms, strip_ws, token_count
from propwatch.operators.common import first_of_value, group_median, large_group_median, pick_last, spread
from propwatch.operators.history import gold_one_per_key
from propwatch.operators.scrape import CARD_ORDER, one_per_card, valid_cards
from propwatch.schemas import ACTIVE, INACTIVE


def district_summary(gold: DataFrame, districts: DataFrame) -> DataFrame:
    """Per district: active and inactive counts; price statistics over active rows."""
    act = F.col("is_active") == ACTIVE
    price, area = F.col("price_huf"), F.col("area_m2")
    both = act & price.isNotNull() & area.isNotNull()
    total_area = F.sum(F.when(both, area).cast("double"))
    stats = gold.groupBy("district").agg(
        F.count_if(act).alias("active_count"),
        F.count_if(F.col("is_active") == INACTIVE).alias("inactive_count"),
        F.min(F.when(act, price)).alias("min_price"),
        F.max(F.when(act, price)).alias("max_price"),
        F.when(total_area != 0, F.sum(F.when(both, price).cast("double")) / total_area).alias("price_per_m2"),
    )
    median = large_group_median(gold.where(act & price.isNotNull()), ["district"], price, "median_price").drop("n")
    return districts.select("district").join(stats, "district", "left").join(median, "district", "left").select(
        "district",
        F.coalesce("active_count", F.lit(0)).alias("active_count"),
        F.coalesce("inactive_count", F.lit(0)).alias("inactive_count"),
        "min_price", "median_price", "max_price", "price_per_m2",
    )


def first_load_district_summary(cards: DataFrame, districts: DataFrame, run_date: str) -> DataFrame:
    """How many homes are for sale per district on a day and at what price per m², straight
    from one scrape treated as a first load (every listing 'Active')."""
    day = valid_cards(cards.where(F.col("run_date") == F.lit(run_date).cast("date")))
    latest = pick_last(day, ["district", "identifier"], CARD_ORDER, ["room", "area", "price"])
    typed = latest.select(
        "district", clean_rooms("room").alias("room"), clean_area("area").alias("area_m2"),
        clean_price("price").alias("price_huf"), F.lit(ACTIVE).alias("is_active"),
    )
    s = district_summary(typed, districts)
    return s.select("district", "active_count", "min_price", "median_price", "max_price", "price_per_m2")


def district_drilldown(gold: DataFrame, status: str = ACTIVE, price_range=(20_000_000, 200_000_000),
                       area_range=None) -> DataFrame:
    """Counts at city, district and (district, rooms) level with shares of the parent level."""
    f = gold.where(F.col("is_active") == status)
    if price_range is not None:
        f = f.where(F.col("price_huf").between(*price_range))
    if area_range is not None:
        f = f.where(F.col("area_m2").between(*area_range))
    r = f.rollup("district", "room").agg(F.count(F.lit(1)).alias("listings"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 3, "city").when(F.col("_gid") == 1, "district").otherwise("room")
    r = r.select("district", "room", "listings", level.alias("level"))
    none = gold.sparkSession.createDataFrame([(None, None, 0, "city")], r.schema)  # the city row of an empty selection
    r = r.unionByName(none).groupBy("level", "district", "room").agg(F.sum("listings").alias("listings"))
    city_total = F.sum(F.when(F.col("level") == "city", F.col("listings"))).over(Window.partitionBy())
    dist_total = F.sum(F.when(F.col("level") == "district", F.col("listings"))).over(
        Window.partitionBy("district"))
    share = (F.when(F.col("level") == "city", F.lit(1.0))
             .when(F.col("level") == "district", F.col("listings") / city_total)
             .otherwise(F.col("listings") / dist_total))
    return r.select("level", "district", "room", "listings", share.alias("share"))


def _day_listing_rows(cards: DataFrame) -> DataFrame:
    """(identifier, run_date) with the districts of its valid cards that day: one row per
    listing and day, aggregated map-side."""
    v = valid_cards(cards)
    return v.groupBy("identifier", "run_date").agg(F.collect_set("district").alias("districts"))


def listing_timeline(cards: DataFrame) -> DataFrame:
    """Per listing: first and last day seen, days seen, districts, first and last price.

    A first aggregation per (listing, day, district) combines repeated cards, and spreads the
    promoted card shown in every search; the distinct counts then run over one row per listing,
    day and district."""
    v = spread(valid_cards(cards), "identifier", "run_date", "district")
    order = F.struct(*[F.col(c) for c in ["run_date", *CARD_ORDER]])
    per_day = v.groupBy("identifier", "run_date", "district").agg(
        F.min(F.struct(order.alias("k"), F.col("price").alias("v"))).alias("first"),
        F.max(F.struct(order.alias("k"), F.col("price").alias("v"))).alias("last"),
    )
    flagged = spread(per_day, "identifier").withColumns({
        "new_day": first_of_value(["identifier"], "run_date", "district"),
        "new_district": first_of_value(["identifier"], "district", "run_date")})
    return flagged.groupBy("identifier").agg(
        F.min("run_date").alias("first_seen"),
        F.max("run_date").alias("last_seen"),
        F.count_if("new_day").cast("int").alias("days_seen"),
        F.count_if("new_district").cast("int").alias("n_districts"),
        F.min("first")["v"].alias("first_price"),
        F.max("last")["v"].alias("last_price"),
    )


def _scrape_days(cards: DataFrame) -> DataFrame:
    """Distinct scraped dates numbered 1.. in order (one row per day, a small table)."""
    days = cards.select("run_date").distinct()
    return days.withColumn("day_no", F.row_number().over(Window.orderBy("run_date")))


def relisted_listings(cards: DataFrame) -> DataFrame:
    """Each absence of a listing between two scraped days where it was seen."""
    days = _scrape_days(cards)
    seen = valid_cards(cards).select("identifier", "run_date").distinct().join(days, "run_date")
    w = Window.partitionBy("identifier").orderBy("day_no")
    gaps = seen.withColumn("prev_no", F.lag("day_no").over(w)).where(
        F.col("day_no") - F.col("prev_no") > 1)
    start = days.select(F.col("day_no").alias("start_no"), F.col("run_date").alias("gap_start"))
    return gaps.join(start, F.col("start_no") == F.col("prev_no") + 1).select(
        "identifier", "gap_start", (F.col("day_no") - F.col("prev_no") - 1).cast("int").alias("gap_days"),
        F.col("run_date").alias("returned_on"),
    )


def district_moves(cards: DataFrame) -> DataFrame:
    """Listings whose single district on a day differs from their single district on the
    previous day they were seen."""
    rows = _day_listing_rows(cards)
    w = Window.partitionBy("identifier").orderBy("run_date")
    r = rows.withColumn("prev", F.lag("districts").over(w))
    moved = r.where((F.size("districts") == 1) & (F.size("prev") == 1)
                    & (F.col("districts")[0] != F.col("prev")[0]))
    return moved.select("identifier", F.col("run_date").alias("moved_on"),
                        F.col("prev")[0].alias("from_district"), F.col("districts")[0].alias("to_district"))


def repeated_cards(cards: DataFrame) -> DataFrame:
    """Listings on two or more cards in a day, with distinct prices and districts.

    Cards are first counted per (day, listing, price, district), so the distinct counts
    run over those combinations rather than over every card."""
    from propwatch.operators.scrape import split_card_text

    s = split_card_text(cards.select("card_id", "run_date", "district", "card_text", "price", F.col("price").alias("shown")))
    s = spread(s.where(F.col("card_text").isNotNull() & (F.col("identifier") != "")), "run_date", "identifier", "district")
    s = one_per_card(s, "run_date", "district", "card_text", "shown", "identifier", "price")
    combos = s.groupBy("run_date", "identifier", "price", "district").agg(F.count(F.lit(1)).alias("c"))
    listing = ["run_date", "identifier"]
    flagged = spread(combos, *listing).withColumns({
        "new_price": first_of_value(listing, "price", "district"), "new_district": first_of_value(listing, "district", "price")})
    return flagged.groupBy(*listing).agg(
        F.sum("c").alias("cards"),
        F.count_if("new_price").alias("distinct_prices"),
        F.count_if("new_district").alias("n_districts"),
    ).where(F.col("cards") >= 2)


def cross_district_identifiers(bronze: DataFrame) -> DataFrame:
    """Identifiers stored in two or more district tables."""
    return bronze.groupBy("identifier").agg(
        F.count_distinct("source_table").cast("int").alias("n_tables"),
        F.array_sort(F.collect_set("district")).alias("districts"),
        F.count_if(F.col("is_active") == ACTIVE).alias("active_rows"),
    ).where(F.col("n_tables") >= 2)


def district_price_trend(cards: DataFrame) -> DataFrame:
    """Daily median asking price per m² per district."""
    v = valid_cards(cards)
    latest = pick_last(v, ["run_date", "district", "identifier"], CARD_ORDER, ["area", "price"])
    typed = latest.select("run_date", "district", clean_area("area").alias("a"), clean_price("price").alias("p"))
    ok = typed.where(F.col("a").isNotNull() & F.col("p").isNotNull() & (F.col("a") > 0))
    return group_median(ok, ["run_date", "district"], F.col("p") / F.col("a"), "median_price_per_m2") \
        .withColumnRenamed("n", "listings")


def active_inventory_daily(cards: DataFrame) -> DataFrame:
    """Per (run_date, district): distinct cards and distinct identifiers of valid cards."""
    s = one_per_card(cards, "run_date", "district", "card_text", "price")
    from propwatch.operators.scrape import MAX_ID_LEN, split_card_text

    s = split_card_text(s)
    valid = (F.col("n_tokens") == 3) & (F.length("identifier") <= MAX_ID_LEN) & F.col("price").isNotNull()
    return s.groupBy("run_date", "district").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_distinct(F.when(valid, F.col("identifier"))).alias("listings"),
    )


def approx_price_quantiles(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of active asking prices per district (bounded-memory sketch)."""
    a = gold.where((F.col("is_active") == ACTIVE) & F.col("price_huf").isNotNull())
    q = F.percentile_approx("price_huf", [0.25, 0.5, 0.75], accuracy)
    return a.groupBy("district").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "district", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def approx_distinct_listings(cards: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct listings per scraped day (0 for a day without valid cards)."""
    from propwatch.operators.scrape import MAX_ID_LEN, split_card_text

    s = split_card_text(cards)
    valid = (F.col("n_tokens") == 3) & (F.length("identifier") <= MAX_ID_LEN) & F.col("price").isNotNull()
    return s.groupBy("run_date").agg(
        F.approx_count_distinct(F.when(valid, F.col("identifier")), rsd).cast("double").alias("listings_approx"))


def late_cards(cards: DataFrame) -> DataFrame:
    """Per run date: cards, cards scraped at or after the midnight ending the day, and how
    many hours after that midnight the latest late card was scraped."""
    c = one_per_card(cards, "run_date", "scraped_at")
    midnight = F.date_add("run_date", 1).cast("timestamp_ntz")
    late = F.col("scraped_at") >= midnight
    g = c.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_if(late).alias("late_cards"),
        F.max(F.when(late, F.col("scraped_at"))).alias("_last"),
    )
    hours = F.timestamp_diff("MICROSECOND", F.date_add("run_date", 1).cast("timestamp_ntz"), F.col("_last"))
    return g.select("run_date", "cards", "late_cards", (hours / F.lit(3_600_000_000.0)).alias("max_late_hours"))


def card_shape_report(cards: DataFrame) -> DataFrame:
    """Per run date: cards by number of facts tokens and presence of a price."""
    c = one_per_card(cards, "run_date", "card_text", "price")
    return c.groupBy(
        "run_date", token_count("card_text").alias("n_tokens"), F.col("price").isNotNull().alias("has_price")
    ).agg(F.count(F.lit(1)).alias("cards"))


def scrape_completeness(search_runs: DataFrame) -> DataFrame:
    """Per (run_date, district): searches and how many ended complete, partial or failed
    (a search's latest manifest row counts); complete when all searches completed."""
    runs = search_runs.distinct()  # rows with equal run_id are identical copies
    last = pick_last(runs.withColumn("st", F.lower(strip_ws("status"))),
                     ["run_date", "district", "search_id"], ["finished_at", "run_id"], ["st"])
    return last.groupBy("run_date", "district").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(F.col("st") == "complete").alias("complete_searches"),
        F.count_if(F.col("st") == "partial").alias("partial_searches"),
        F.count_if(F.col("st") == "failed").alias("failed_searches"),
    ).withColumn("complete", F.col("complete_searches") == F.col("searches"))


def price_change_events(cards: DataFrame) -> DataFrame:
    """Every repricing seen in the daily scrapes: a listing's price text on a day (its last
    card that day) differs from the one on the previous day it was seen.

    The price of a day comes from a per-(listing, day) aggregation, so the window runs
    over at most one row per scraped day of a listing."""
    v = valid_cards(cards)
    daily = pick_last(v, ["identifier", "run_date"], CARD_ORDER, ["price"])
    w = Window.partitionBy("identifier").orderBy("run_date")
    d = daily.withColumns({"previous_seen": F.lag("run_date").over(w), "old_price": F.lag("price").over(w)})
    changed = d.where(F.col("previous_seen").isNotNull() & ~F.col("old_price").eqNullSafe(F.col("price")))
    old_huf, new_huf = clean_price("old_price"), clean_price("price")
    return changed.select(
        "identifier", F.col("run_date").alias("changed_on"), "previous_seen", "old_price",
        F.col("price").alias("new_price"), old_huf.alias("old_huf"), new_huf.alias("new_huf"),
        F.when(old_huf != 0, F.lit(100.0) * (new_huf - old_huf) / old_huf).alias("change_pct"),
    )


def district_stock_flow(cards: DataFrame) -> DataFrame:
    """Per scraped day and district: listings on offer, listings that entered (not on offer
    in that district on the previous scraped day) and listings that left (on offer on the
    previous scraped day, not today). Both are null on the first scraped day.

    Presence is one row per (listing, district, day); entering and leaving are anti joins
    of presence with presence shifted by one scraped day, keyed on the whole row."""
    days = _scrape_days(cards)
    present = valid_cards(cards).select("identifier", "district", "run_date").distinct().join(days, "run_date")
    prev = present.select("identifier", "district", (F.col("day_no") + 1).alias("day_no"))
    entered = present.join(prev, ["identifier", "district", "day_no"], "left_anti") \
        .groupBy("district", "day_no").agg(F.count(F.lit(1)).alias("entered"))
    nxt = present.select("identifier", "district", "day_no")
    left = prev.join(nxt, ["identifier", "district", "day_no"], "left_anti") \
        .groupBy("district", "day_no").agg(F.count(F.lit(1)).alias("left"))
    on_offer = present.groupBy("district", "day_no").agg(F.count(F.lit(1)).alias("listings"))
    grid = cards.select("run_date", "district").distinct().join(days, "run_date")
    out = grid.join(on_offer, ["district", "day_no"], "left").join(entered, ["district", "day_no"], "left") \
        .join(left, ["district", "day_no"], "left")
    first = F.col("day_no") == 1
    return out.select(
        "run_date", "district", F.coalesce("listings", F.lit(0)).alias("listings"),
        F.when(~first, F.coalesce("entered", F.lit(0))).alias("entered"),
        F.when(~first, F.coalesce("left", F.lit(0))).alias("left"),
    )


def comparable_price_gap(gold: DataFrame) -> DataFrame:
    """How far each active listing's price per m² lies from the median of homes with as many rooms in its
    district, itself included: below 1 is a bargain."""
    per_m2 = F.col("price_huf") / F.col("area_m2")
    kept = gold_one_per_key(gold).where(
        (F.col("is_active") == ACTIVE) & F.col("room").isNotNull() & (F.col("price_huf") > 0) & (F.col("area_m2") > 0)
    ).select("identifier", "district", "room", per_m2.alias("price_per_m2"))
    homes = group_median(kept, ["district", "room"], F.col("price_per_m2"), "median_price_per_m2")
    return kept.join(homes, ["district", "room"]).select(
        "identifier", "district", "room", "price_per_m2", F.col("n").alias("comparables"), "median_price_per_m2",
        (F.col("price_per_m2") / F.col("median_price_per_m2")).alias("vs_median"))


def matched_price_index(cards: DataFrame) -> DataFrame:
    """Daily asking-price index per district, 100 on the first scraped day, from listings seen on that
    day and the one before: a changing mix of homes does not move it.

    Each day's step is the geometric mean of price by previous price, so the index is the exponential of
    a running sum of mean logarithms."""
    days = _scrape_days(cards)
    count = days.withColumn("n_days", F.count(F.lit(1)).over(Window.partitionBy()))  # one row per day
    last = pick_last(valid_cards(cards), ["run_date", "district", "identifier"], CARD_ORDER, ["price"])
    kept = last.withColumn("price", clean_price("price")).where("price > 0").join(count, "run_date")
    before = kept.select("district", "identifier", (F.col("day_no") + 1).alias("day_no"), F.col("price").alias("old"))
    steps = kept.join(before, ["district", "identifier", "day_no"]).groupBy("district", "day_no").agg(
        F.count(F.lit(1)).alias("matched"), F.avg(F.ln(F.col("price") / F.col("old"))).alias("step"))
    grid = kept.groupBy("district").agg(F.max("n_days").alias("n")).select(
        "district", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("day_no")).join(days, "day_no")
    upto = Window.partitionBy("district").orderBy("day_no").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(steps, ["district", "day_no"], "left").select(
        "run_date", "district", F.coalesce("matched", F.lit(0)).alias("matched"),
        (100 * F.exp(F.sum(F.coalesce("step", F.lit(0.0))).over(upto))).alias("price_index"))


def listing_days_on_market(history: DataFrame) -> DataFrame:
    """Per listing: when it was first on offer, when its last active version ended (null while on
    offer) and the days between; time off the market in between counts."""
    active = history.where(F.col("is_active") == ACTIVE)
    last = F.max(F.struct("valid_from", "district", "valid_to"))
    out = active.groupBy("identifier").agg(F.min("valid_from").alias("listed_on"), last.alias("last"))
    return out.select("identifier", "last.district", "listed_on", F.col("last.valid_to").alias("removed_on"),
                      F.datediff("last.valid_to", "listed_on").alias("days_on_market"))


def photo_refresh_lag(updates: DataFrame, cards: DataFrame) -> DataFrame:
    """Per price change on a listing's page, when a scrape first showed the new price and how many hours later.

    ``cards`` holds every card's ``card_text``, ``price`` and ``scraped_at``. A price counts as seen until the
    listing's next change; one that no scrape showed has nulls. Identifiers must be equal, prices equal apart from
    white space. A change meets only the cards of its own days, so a listing on every page stays spread out."""
    bare = lambda price: F.regexp_replace(price, r"[\s\u0085\p{Z}\x1c-\x1f]+", "")
    seen = cards.where(F.col("card_text").isNotNull() & F.col("price").isNotNull()).select(
        strip_ws(F.substring_index("card_text", "|", 1)).alias("identifier"), bare(F.col("price")).alias("shown"),
        F.to_date("scraped_at").alias("day"), "scraped_at")
    seen = spread(seen, "identifier", "shown", "day").distinct()
    last_day = F.lit(cards.agg(F.max(F.to_date("scraped_at"))).first()[0]).cast("date")
    one = updates.dropDuplicates(["update_id"]).withColumn("until", F.lead("changed_at").over(
        Window.partitionBy("identifier").orderBy("changed_at", "update_id")))
    first, last = F.to_date("changed_at"), F.least(F.to_date("until"), last_day)
    days = one.where(first <= last).select("update_id", "identifier", bare(F.col("price")).alias("shown"), "changed_at", "until",
                                           F.explode(F.sequence(first, last)).alias("day"))
    hits = days.join(seen, ["identifier", "shown", "day"]).where(
        (F.col("scraped_at") >= F.col("changed_at")) & (F.col("until").isNull() | (F.col("scraped_at") < F.col("until"))))
    found = hits.groupBy("update_id").agg(F.min("scraped_at").alias("seen_at"))
    seconds = F.expr("CAST(CAST(seen_at - changed_at AS INTERVAL SECOND) AS DECIMAL(18, 6))")
    return one.join(found, "update_id", "left").select(
        "update_id", "identifier", "changed_at", "seen_at", (seconds.cast("double") / 3600).alias("lag_hours"))


def asking_price_estimates(gold: DataFrame, weight: int = 6) -> DataFrame:
    """Every home on offer with a price learned from the other homes' district, rooms and area.

    Homes are compared in ever narrower groups: all, of like area, also in the district, also with as many rooms. A
    group's mean log price counts ``weight`` homes' worth towards the next. The home's own price is taken out of
    every group, exactly, as log prices are summed as whole millionths. Fewer than two priced homes give nulls."""
    homes = gold_one_per_key(gold).where(F.col("is_active") == ACTIVE)
    log_price = F.when(F.col("price_huf") > 0, F.round(F.log("price_huf") * 1_000_000).cast("long"))
    like = F.when(F.col("area_m2") > 0, F.round(F.log("area_m2") * 8).cast("int"))
    homes = homes.select("identifier", "district", "room", "area_m2", "price_huf", log_price.alias("_p"), like.alias("_like"))
    mean = None
    for keys in ([], ["_like"], ["_like", "district"], ["_like", "district", "room"]):
        sums = homes.groupBy(*[F.col(k).alias(f"_g_{k}") for k in keys]).agg(F.count("_p").alias("_n"), F.sum("_p").alias("_s"))
        same = [F.col(k).eqNullSafe(F.col(f"_g_{k}")) for k in keys]
        joined = homes.join(sums, same or F.lit(True), "left")
        others = F.col("_n") - F.col("_p").isNotNull().cast("long")
        total = F.coalesce("_s", F.lit(0)) - F.coalesce("_p", F.lit(0))
        mean = F.when(others > 0, total / others) if not keys else (total + weight * F.col("_mean")) / (others + weight)
        homes = joined.withColumn("_new", F.when(F.col("_n") >= 2, mean) if not keys else mean).drop(
            "_n", "_s", "_mean", *sums.columns).withColumnRenamed("_new", "_mean")
    return homes.select("identifier", "district", "room", "area_m2", "price_huf",
                        F.exp(F.col("_mean") / 1_000_000).alias("estimated_price_huf"))


def market_trend(history: DataFrame, last_day: date | None, parts: int = 64) -> DataFrame:
    """Per day and district, up to ``last_day``: distinct homes on offer and their median price per m².

    An active version counts from its first day to the day before its end. Days without a scrape have rows too.
    Versions are not repeated for each of their days: their first and last days are counted, and running totals
    give every day's numbers. For the median, each district's prices are cut into ``parts`` ranges; the ranges'
    totals tell where a day's middle lies, and only versions in that range meet the day."""
    ends = F.least(F.date_sub("valid_to", 1), F.lit(last_day).cast("date"))
    both = (F.col("price_huf") > 0) & (F.col("area_m2") > 0)
    on_offer = history.where((F.col("is_active") == ACTIVE) & (F.col("valid_from") <= ends)).select(
        "identifier", "district", F.when(both, F.col("price_huf") / F.col("area_m2")).alias("per_m2"),
        F.col("valid_from").alias("first"), ends.alias("last"))

    # Where a home's versions overlap, only days that no earlier one covers add to the number of homes.
    earlier = Window.partitionBy("identifier", "district").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    new_from = F.greatest("first", F.date_add(F.max("last").over(earlier), 1))
    homes = on_offer.where(F.col("identifier").isNotNull()).select("district", new_from.alias("first"), "last").where(
        F.col("first") <= F.col("last"))
    either = on_offer.select("district", "first", "last", F.lit(0).alias("n")).unionByName(homes.withColumn("n", F.lit(1)))
    listings = _daily_totals(either, ["district"], F.col("n")).withColumnRenamed("n", "listings")

    priced = on_offer.where(F.col("per_m2").isNotNull() & F.col("district").isNotNull())
    cuts = priced.groupBy("district").agg(
        F.percentile_approx("per_m2", [i / parts for i in range(1, parts)], 10 * parts).alias("cuts"))
    # One row per district; then at most two ranges per district and day.
    ranged = priced.join(F.broadcast(cuts), "district").select(
        "district", "per_m2", "first", "last", F.size(F.filter("cuts", lambda c: c < F.col("per_m2"))).alias("part"))
    group = Window.partitionBy("district", "day")
    low, high = F.floor((F.col("n_day") + 1) / 2), F.floor(F.col("n_day") / 2) + 1
    middle = _daily_totals(ranged, ["district", "part"], F.lit(1)).withColumns({
        "before": F.sum("n").over(group.orderBy("part")) - F.col("n"), "n_day": F.sum("n").over(group)}).where(
        (F.col("before") < high) & (low <= F.col("before") + F.col("n"))).drop("n")
    near = ranged.join(F.broadcast(middle), ["district", "part"]).where(F.col("day").between(F.col("first"), F.col("last")))
    counts = near.groupBy("district", "day", "part", "before", "n_day", "per_m2").agg(F.count("*").alias("n"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("district", "day", "part").orderBy("per_m2"))
    at = lambda rank: F.sum(F.when((F.col("upto") - F.col("n") < rank) & (rank <= F.col("upto")), F.col("per_m2")))
    median = counts.withColumn("upto", upto).groupBy("day", "district").agg(((at(low) + at(high)) / 2).alias("median_price_per_m2"))
    return listings.join(median, ["day", "district"], "left").select("day", "district", "listings", "median_price_per_m2")


def _daily_totals(spans: DataFrame, keys: list[str], weight: Column) -> DataFrame:
    """Per group of ``keys`` and ``day`` that lies in a span from ``first`` to ``last``: ``n``, the sum of these
    spans' weights."""
    edges = spans.select(*keys, weight.cast("long").alias("n"), F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("sign")),
        F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("sign")))).alias("edge"))
    steps = edges.groupBy(*keys, F.col("edge.day").alias("day")).agg(
        F.sum(F.col("n") * F.col("edge.sign")).alias("n"), F.sum("edge.sign").alias("spans"))
    by_day = Window.partitionBy(*keys).orderBy("day")
    totals = steps.select(*keys, "day", F.lead("day").over(by_day).alias("next"), F.sum("n").over(by_day).alias("n"),
                          F.sum("spans").over(by_day).alias("spans"))
    return totals.where("spans > 0").select(*keys, "n", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"))
