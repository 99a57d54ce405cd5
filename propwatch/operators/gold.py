"""Silver and gold: typed listings, the incremental gold model and its checks.

The silver layer is one lazy projection of bronze (no rows dropped); gold is the
typed current state maintained with a high-water mark and replace-by-identifier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propwatch.functions.text import clean_area, clean_date, clean_price, clean_rooms
from propwatch.operators.common import asc, date_desc, pick_first
from propwatch.schemas import ACTIVE, BRONZE, GOLD_COLS
from propwatch.sources.store import latest_partition_folders

PRICE_BAND = (20_000_000, 200_000_000)  # the searched band, in forints


def clean_listings(bronze: DataFrame) -> DataFrame:
    """Bronze text rows as seven typed columns plus source_table; drops no rows."""
    return bronze.select(
        "source_table",
        "identifier",
        clean_rooms("room").alias("room"),
        clean_area("area").alias("area_m2"),
        clean_price("price").alias("price_huf"),
        "district",
        clean_date("date_updated").alias("date_updated"),
        "is_active",
    )


def staging_views(bronze: DataFrame) -> DataFrame:
    """All district staging models in one frame; ``model`` names each district's view."""
    c = clean_listings(bronze)
    model = F.regexp_replace("source_table", r"^ker_", "stg_ker_")
    return c.select(model.alias("model"), *GOLD_COLS)


def publish_district_models(store: str, districts: DataFrame) -> list[str]:
    """Make each district's typed staging model a view that SQL can query by name; returns the names.

    ``store`` is the folder of the district-table store. A view reads its own district's files only; a
    district without stored rows gives an empty model."""
    spark, names = districts.sparkSession, []
    folders = latest_partition_folders(spark, store, "source_table")
    for (number,) in districts.select("district").distinct().orderBy("district").collect():  # the city's districts
        names.append(f"stg_ker_{number}_listings")
        own = folders.get(f"ker_{number}_listings")
        rows = spark.read.schema(BRONZE).parquet(own) if own else spark.createDataFrame([], BRONZE)
        union_districts(rows).createOrReplaceTempView(names[-1])
    return names


def union_districts(bronze: DataFrame) -> DataFrame:
    """Union of all typed district models, duplicates kept (one scan of the bronze store)."""
    return clean_listings(bronze).select(*GOLD_COLS)


def high_watermark(gold: DataFrame) -> DataFrame:
    """One row: the latest gold date_updated (null for an empty table)."""
    return gold.agg(F.max("date_updated").alias("mark"))


def _mark(gold: DataFrame) -> Column:
    """Gold's high-water mark as a scalar subquery, evaluated once by the planner."""
    return high_watermark(gold).scalar()


def newer_than_watermark(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Silver rows dated strictly after the mark; nothing when the mark is null."""
    return silver.where(F.col("date_updated") > _mark(gold))


def at_or_after_watermark(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Silver rows dated on or after the mark; all rows when the mark is null."""
    m = _mark(gold)
    return silver.where(m.isNull() | (F.col("date_updated") >= m))


def replace_by_key(gold: DataFrame, delta: DataFrame) -> DataFrame:
    """Delete every gold row whose identifier is in the delta, then insert the whole delta."""
    d = delta.select(*GOLD_COLS).repartition("identifier")  # as gold is stored: few files, and only the delta moves
    kept = gold.select(*GOLD_COLS).join(d.select("identifier"), "identifier", "left_anti")
    return kept.unionByName(d)


def gold_full_build(bronze: DataFrame) -> DataFrame:
    """Gold from scratch: the cleaned union of all district tables."""
    return union_districts(bronze)


def gold_incremental(bronze: DataFrame, gold: DataFrame | None) -> DataFrame:
    """The legacy incremental model: full build without gold, else strict mark and replace."""
    if gold is None:
        return gold_full_build(bronze)
    return replace_by_key(gold, newer_than_watermark(union_districts(bronze), gold))


def bronze_to_gold(bronze: DataFrame, gold: DataFrame | None) -> DataFrame:
    """Gold refresh that does not skip changes dated on the mark: delta is silver rows at or
    after the mark (all rows when there is no mark), replaced by identifier."""
    if gold is None:
        return gold_full_build(bronze)
    return replace_by_key(gold, at_or_after_watermark(union_districts(bronze), gold))


def price_band_scope(gold: DataFrame, lo: int = PRICE_BAND[0], hi: int = PRICE_BAND[1]) -> DataFrame:
    """Rows inside the searched price band (inclusive); null prices excluded."""
    return gold.where(F.col("price_huf").between(lo, hi))


def silver_dedup(silver: DataFrame) -> DataFrame:
    """One row per identifier across districts: 'Active' first, then latest date, then
    lowest district, price, rooms, area (nulls last); it takes the identifier's latest date."""
    active_rank = F.when(F.col("is_active") == ACTIVE, 0).otherwise(1)
    order = [asc(active_rank), date_desc("date_updated"), asc("district"), asc("price_huf"),
             asc("room"), asc("area_m2")]
    best = pick_first(silver, ["identifier"], order, [c for c in GOLD_COLS if c != "identifier"],
                      extra=[F.max("date_updated").alias("_latest")])
    return best.select(
        *[F.col("_latest").alias("date_updated") if c == "date_updated" else F.col(c) for c in GOLD_COLS]
    )


def multiset_difference(a: DataFrame, b: DataFrame, cols: list[str], labels=("a_only", "b_only")) -> DataFrame:
    """Rows present more often in one multiset than the other, with the count difference.

    One aggregation over the tagged union (null-equal grouping), not a join."""
    tagged = a.select(*cols, F.lit(1).alias("_d")).unionByName(b.select(*cols, F.lit(-1).alias("_d")))
    diff = tagged.groupBy(*cols).agg(F.sum("_d").alias("_n")).where(F.col("_n") != 0)
    return diff.select(
        *cols,
        F.when(F.col("_n") > 0, labels[0]).otherwise(labels[1]).alias("side"),
        F.abs("_n").cast("bigint").alias("n"),
    )
