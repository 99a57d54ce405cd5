"""Change capture between a day's scrape and the stored bronze text state, and upserts.

Two families:

* **as written** (``missing_listings`` ... ``ingest_day``): the legacy diff, which
  never inserts new keys once a district has rows, re-dates removed rows every run
  and keeps a returning listing's stored status;
* **corrected** (``scrape_state`` and the functions built on it): one full outer join
  of stored state and scrape per (district table, identifier) that inserts new
  listings, records price changes, marks removals only where the district's scrape
  was complete, and reactivates returns. Every output row carries its change type.

All joins use the full key (source_table, identifier), so the 23 districts are
processed together and the shuffle spreads over all listings, not over districts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propwatch.functions.text import district_of_table, iso_date_text, table_of, strip_ws
from propwatch.operators.common import pick_last
from propwatch.operators.scrape import CARD_ORDER, valid_cards
from propwatch.schemas import ACTIVE, BRONZE_COLS, INACTIVE

KEY = ["source_table", "identifier"]
CHANGE_TYPES = ["new", "removed", "relisted", "repriced"]


# ----------------------------------------------------------------------------------
# As-written change detection
# ----------------------------------------------------------------------------------


def scrape_keys(scrape: DataFrame) -> DataFrame:
    """Distinct (source_table, identifier) of scraped rows; each row belongs to its
    district's table. Repeated cards collapse map-side before the anti join's shuffle."""
    return scrape.select(table_of("district").alias("source_table"), "identifier").distinct()


def missing_listings(bronze: DataFrame, scrape: DataFrame) -> DataFrame:
    """Stored rows absent from the scrape of their district table (anti join)."""
    return bronze.join(scrape_keys(scrape), KEY, "left_anti").select(*BRONZE_COLS)


def listings_in_keyset(bronze: DataFrame, keys: DataFrame) -> DataFrame:
    """Stored rows whose (source_table, identifier) is in ``keys`` (semi join, each row once)."""
    return bronze.join(keys.select(*KEY).distinct(), KEY, "left_semi").select(*BRONZE_COLS)


def mark_inactive(missing: DataFrame, run_date: str) -> DataFrame:
    """Missing rows re-dated to the run date and set 'Inactive'.

    The guard compares with lower-case 'inactive', which stored rows never hold, so
    rows that are already 'Inactive' are re-dated on every run."""
    return missing.where(~F.col("is_active").eqNullSafe("inactive")).withColumns(
        {"date_updated": iso_date_text(run_date), "is_active": F.lit(INACTIVE)}
    ).select(*BRONZE_COLS)


def matched_listings(bronze: DataFrame, scrape: DataFrame) -> DataFrame:
    """Inner join of scrape rows with stored rows of the same district table.

    Repeated scrape rows of a key each give a row. Keeps the card's ordering columns
    (search_id, page_no, card_no) for the keep-last step."""
    s = scrape.select(
        "card_id", "search_id", "page_no", "card_no", "identifier",
        table_of("district").alias("source_table"),
        F.col("room").alias("room_new"), F.col("area").alias("area_new"), F.col("price").alias("price_new"),
    )
    b = bronze.select(
        *KEY, F.col("room").alias("room_existing"), F.col("area").alias("area_existing"),
        F.col("price").alias("price_existing"), "district", "date_updated", "is_active",
    )
    return s.join(b, KEY, "inner")


MATCHED_COLS = [
    "card_id", "identifier", "room_new", "area_new", "price_new", "room_existing", "area_existing",
    "price_existing", "district", "date_updated", "is_active", "source_table",
]


def price_changes(matched: DataFrame, run_date: str) -> DataFrame:
    """Matched rows whose price text differs: new texts, run date, the *stored* status."""
    return matched.where(~F.col("price_new").eqNullSafe(F.col("price_existing"))).select(
        "card_id", "search_id", "page_no", "card_no", "identifier",
        F.col("room_new").alias("room"), F.col("area_new").alias("area"), F.col("price_new").alias("price"),
        "district", iso_date_text(run_date).alias("date_updated"), "is_active", "source_table",
    )


PRICE_CHANGE_COLS = ["card_id", "identifier", "room", "area", "price", "district", "date_updated",
                     "is_active", "source_table"]


def union_changes(marked: DataFrame, repriced: DataFrame) -> DataFrame:
    """Removed rows (branch 1) followed by repriced rows (branch 2), aligned by name."""
    first = marked.withColumns({"branch": F.lit(1), "card_id": F.lit(None).cast("bigint")})
    second = repriced.withColumn("branch", F.lit(2))
    return first.unionByName(second, allowMissingColumns=True)


UNION_COLS = ["branch", "card_id", *BRONZE_COLS]


def dedup_keep_last(frame: DataFrame) -> DataFrame:
    """One row per (source_table, identifier): the last in frame order.

    Frame order is branch, then (search_id, page_no, card_no, card_id) of the card,
    so among repeated cards the last one whose price differs wins."""
    order = ["branch", *CARD_ORDER]
    return pick_last(frame, KEY, order, [c for c in BRONZE_COLS if c not in KEY] + ["branch"])


def snapshot_changes(bronze: DataFrame, scrape: DataFrame, run_date: str) -> DataFrame:
    """As-written change set: removed and repriced rows, one per key, no new keys."""
    marked = mark_inactive(missing_listings(bronze, scrape), run_date)
    repriced = price_changes(matched_listings(bronze, scrape), run_date)
    kept = dedup_keep_last(union_changes(marked, repriced))
    return kept.withColumn(
        "change_type", F.when(F.col("branch") == 1, "removed").otherwise("repriced")
    ).select(*BRONZE_COLS, "change_type")


def fold_first_load(scrape: DataFrame, run_date: str) -> DataFrame:
    """A first load folded per (district, identifier) like row-by-row upserts:
    rooms and area of the first card, price of the last, stamped 'Active' at the run date."""
    order = F.struct(*[F.col(c) for c in CARD_ORDER])
    agg = scrape.groupBy("district", "identifier").agg(
        F.min(F.struct(order.alias("k"), F.struct("room", "area").alias("v"))).alias("first"),
        F.max(F.struct(order.alias("k"), F.col("price").alias("v"))).alias("last"),
    )
    return agg.select(
        "identifier", F.col("first.v.room").alias("room"), F.col("first.v.area").alias("area"),
        F.col("last.v").alias("price"), "district", iso_date_text(run_date).alias("date_updated"),
        F.lit(ACTIVE).alias("is_active"), table_of("district").alias("source_table"),
    )


def stored_tables(bronze: DataFrame) -> DataFrame:
    """District tables that hold at least one stored row (at most one row per table)."""
    return bronze.select("source_table").distinct()


def stamp_first_load(scrape: DataFrame, bronze: DataFrame, run_date: str) -> DataFrame:
    """Scrape rows of districts with no stored rows, stamped with the run date and 'Active'."""
    s = scrape.withColumn("source_table", table_of("district"))
    return s.join(stored_tables(bronze), "source_table", "left_anti").withColumns(
        {"date_updated": iso_date_text(run_date), "is_active": F.lit(ACTIVE)}
    )


def upsert(bronze: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``bronze`` by (source_table, identifier).

    New keys are inserted whole; existing keys take price, date_updated and
    is_active from the change row and keep their stored room, area and district.
    Presence flags, not ``coalesce``, decide which side a value comes from. A
    ``change_type`` column of ``changes`` is carried to the output (null elsewhere)."""
    typed = "change_type" in changes.columns
    b = bronze.select(*[F.col(c).alias(f"b_{c}") if c not in KEY else F.col(c) for c in BRONZE_COLS],
                      F.lit(True).alias("_b"))
    u = changes.select(*[F.col(c).alias(f"u_{c}") if c not in KEY else F.col(c) for c in BRONZE_COLS],
                       *([F.col("change_type")] if typed else []), F.lit(True).alias("_u"))
    j = b.join(u, KEY, "full_outer")
    has_b, has_u = F.col("_b").isNotNull(), F.col("_u").isNotNull()

    def pick(c, from_update: bool):
        if from_update:
            return F.when(has_u, F.col(f"u_{c}")).otherwise(F.col(f"b_{c}")).alias(c)
        return F.when(has_b, F.col(f"b_{c}")).otherwise(F.col(f"u_{c}")).alias(c)

    cols = {
        "identifier": F.col("identifier"),
        "room": pick("room", False), "area": pick("area", False), "price": pick("price", True),
        "district": pick("district", False), "date_updated": pick("date_updated", True),
        "is_active": pick("is_active", True), "source_table": F.col("source_table"),
    }
    return j.select(*[cols[c].alias(c) for c in BRONZE_COLS], *(["change_type"] if typed else []))


def ingest_day(bronze: DataFrame, scrape: DataFrame, run_date: str) -> DataFrame:
    """As-written daily ingest: a district table without stored rows is first-loaded,
    the others get the as-written change set; both are upserted.

    Returns the change rows (bronze columns and ``change_type``: 'new' for first-loaded
    rows, else 'removed' or 'repriced'); ``upsert(bronze, changes)`` gives the new state."""
    first = fold_first_load(scrape, run_date).join(stored_tables(bronze), "source_table", "left_anti")
    diff = snapshot_changes(bronze, scrape, run_date)
    return first.select(*BRONZE_COLS, F.lit("new").alias("change_type")).unionByName(diff)


# ----------------------------------------------------------------------------------
# Corrected change capture
# ----------------------------------------------------------------------------------


def complete_districts(search_runs: DataFrame, run_date: str) -> DataFrame:
    """Districts whose every manifest row of the run date says 'complete' (trimmed, any case).

    One row per district with manifests on that date; at most one per district."""
    runs = search_runs.where(F.col("run_date") == F.lit(run_date).cast("date"))
    ok = F.lower(strip_ws("status")) == "complete"
    return runs.groupBy("district").agg(F.bool_and(F.coalesce(ok, F.lit(False))).alias("complete"))


def latest_scrape(cards: DataFrame) -> DataFrame:
    """Valid cards of a day reduced to one per (source_table, identifier): the card with
    the greatest (page_no, card_no, card_id). Grouping directly on the join key lets the
    following state join reuse this shuffle."""
    return latest_rows(valid_cards(cards))


def latest_rows(rows: DataFrame) -> DataFrame:
    """The latest of a day's split rows per (source_table, identifier)."""
    v = rows.withColumn("source_table", table_of("district"))
    order = ["page_no", "card_no", "card_id"] if "card_id" in rows.columns else ["page_no", "card_no"]
    return pick_last(v, KEY, order, ["room", "area", "price", "district"])


def one_per_key(bronze: DataFrame) -> DataFrame:
    """Stored rows, one per (source_table, identifier) (copies are identical).

    Grouped on the join key itself, so the following state join reuses this shuffle
    and its sort order."""
    return bronze.dropDuplicates(KEY)


def scrape_state(bronze: DataFrame, latest: DataFrame, complete: DataFrame, run_date: str) -> DataFrame:
    """The next bronze state after one day's scrape, with a ``change_type`` per row.

    * new key: scraped text, run date, 'Active' (change 'new');
    * in both: stored room and area, scraped price; run date and 'Active' when the
      price text differs ('repriced') or the stored status is not 'Active'
      ('relisted'), else the stored row unchanged (change null);
    * stored only: 'Inactive' at the run date when its district's scrape was
      complete and it was 'Active' ('removed'), else unchanged.
    """
    today = iso_date_text(run_date)
    b = one_per_key(bronze).select(
        *KEY, *[F.col(c).alias(f"b_{c}") for c in BRONZE_COLS if c not in KEY], F.lit(True).alias("_b")
    )
    s = latest.select(
        *KEY, *[F.col(c).alias(f"s_{c}") for c in ["room", "area", "price", "district"]],
        F.lit(True).alias("_s"),
    )
    j = b.join(s, KEY, "full_outer").withColumn("_n", district_of_table("source_table"))
    # At most one row per district; a shuffled join here would move the whole state to the tasks of 23 keys.
    j = j.join(F.broadcast(complete.select(F.col("district").alias("_n"), "complete")), "_n", "left")
    has_b, has_s = F.col("_b").isNotNull(), F.col("_s").isNotNull()
    was_active = F.col("b_is_active").eqNullSafe(ACTIVE)
    price_differs = ~F.col("b_price").eqNullSafe(F.col("s_price"))
    change = (
        F.when(~has_b, F.lit("new"))
        .when(has_s & ~was_active, F.lit("relisted"))
        .when(has_s & price_differs, F.lit("repriced"))
        .when(~has_s & F.coalesce(F.col("complete"), F.lit(False)) & was_active, F.lit("removed"))
    )
    j = j.withColumn("change_type", change)
    ct = F.col("change_type")
    touched = ct.isNotNull()
    out = j.select(
        "identifier",
        F.when(has_b, F.col("b_room")).otherwise(F.col("s_room")).alias("room"),
        F.when(has_b, F.col("b_area")).otherwise(F.col("s_area")).alias("area"),
        F.when(has_s & touched, F.col("s_price")).otherwise(F.col("b_price")).alias("price"),
        F.when(has_b, F.col("b_district")).otherwise(F.col("s_district")).alias("district"),
        F.when(touched, today).otherwise(F.col("b_date_updated")).alias("date_updated"),
        F.when(ct == "removed", F.lit(INACTIVE)).when(touched, F.lit(ACTIVE))
        .otherwise(F.col("b_is_active")).alias("is_active"),
        "source_table",
        "change_type",
    )
    return out


def change_set(state: DataFrame) -> DataFrame:
    """Changed rows of a ``scrape_state`` result: new row and change type."""
    return state.where(F.col("change_type").isNotNull())


def change_summary(changes: DataFrame) -> DataFrame:
    """Number of changed listings per (district of the table, change type)."""
    return changes.groupBy(district_of_table("source_table").alias("district"), "change_type").agg(
        F.count(F.lit(1)).alias("n")
    )
