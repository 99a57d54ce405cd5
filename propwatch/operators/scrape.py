"""Preparing scraped cards: one row per card, facts split into tokens, row filters.

Two readings of a day's scrape exist:

* the *as-written* scrape of the legacy list-based scraper: tokens 1 to 3 (missing
  ones null, extra ones ignored), identifiers longer than ten characters dropped,
  then rows with any null field dropped;
* *valid cards*: exactly three tokens, an identifier of at most ten characters and a
  price, used by the corrected ingest and the analytics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propwatch.functions.text import strip_ws

MAX_ID_LEN = 10
SCRAPED_FIELDS = ["identifier", "room", "area", "price"]
CARD_ORDER = ["search_id", "page_no", "card_no", "card_id"]


def one_per_card(cards: DataFrame, *columns: str) -> DataFrame:
    """Drop re-delivered copies; keeps card_id and ``columns`` (all columns by default).

    Rows with equal card_id are identical, so distinct rows are one row per card_id, and
    that plans as a hash aggregate (``dropDuplicates`` keeps string columns in sort-based
    ``first`` buffers). Only the named columns are read and shuffled."""
    return (cards.select("card_id", *columns) if columns else cards).distinct()


def split_card_text(cards: DataFrame) -> DataFrame:
    """Add identifier, room, area (tokens 1-3, stripped), stripped price and n_tokens.

    Splits once and strips only the three tokens used (no per-element lambda, which
    would leave generated code)."""
    parts = F.split(F.col("card_text"), r"\|", -1)
    return (
        cards.withColumn("_parts", parts)
        .withColumns(
            {
                "identifier": strip_ws(F.get("_parts", 0)),
                "room": strip_ws(F.get("_parts", 1)),
                "area": strip_ws(F.get("_parts", 2)),
                "price": strip_ws("price"),
                "n_tokens": F.when(F.col("card_text").isNotNull(), F.size("_parts")),
            }
        )
        .drop("_parts")
    )


def filter_identifier_length(df: DataFrame, max_len: int = MAX_ID_LEN) -> DataFrame:
    """Drop rows whose identifier is longer than ``max_len``; null identifiers stay."""
    return df.where(F.col("identifier").isNull() | (F.length("identifier") <= max_len))


def drop_incomplete(df: DataFrame, fields=SCRAPED_FIELDS) -> DataFrame:
    """Drop rows with a null in any scraped field (empty strings stay)."""
    return df.dropna(how="any", subset=list(fields))


def written_scrape(cards: DataFrame, run_date: str) -> DataFrame:
    """The as-written scrape of one run date: one row per card, split, both filters."""
    day = one_per_card(cards.where(F.col("run_date") == F.lit(run_date).cast("date")))
    return drop_incomplete(filter_identifier_length(split_card_text(day)))


def valid_cards(cards: DataFrame) -> DataFrame:
    """Cards with exactly three tokens, identifier of at most ten characters and a price.

    Copies of a card are *not* removed here; callers aggregate in ways that ignore
    them, or deduplicate when they count cards."""
    s = split_card_text(cards)
    return s.where(
        (F.col("n_tokens") == 3) & (F.length("identifier") <= MAX_ID_LEN) & F.col("price").isNotNull()
    )


QUARANTINE_REASONS = ["tokens", "identifier", "rooms", "area", "price", "district"]


def quarantine(split: DataFrame, n_districts: int = 23) -> DataFrame:
    """Reasons a split card cannot reach bronze, in a fixed order; valid when there are none.

    tokens: no facts text or not exactly three tokens; identifier: null, empty or too
    long; rooms, area, price: missing or unparseable; district: not 1..n_districts."""
    from propwatch.functions.text import clean_area, clean_price, clean_rooms

    checks = [
        F.col("card_text").isNull() | (F.col("n_tokens") != 3),
        F.col("identifier").isNull() | (F.col("identifier") == "") | (F.length("identifier") > MAX_ID_LEN),
        clean_rooms("room").isNull(),
        clean_area("area").isNull(),
        clean_price("price").isNull(),
        F.col("district").isNull() | ~F.col("district").between(1, n_districts),
    ]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(r)) for c, r in zip(checks, QUARANTINE_REASONS)]))
    return split.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


LANDING_SCHEMA = T.StructType([
    T.StructField("card_id", T.LongType()), T.StructField("run_date", T.DateType()),
    T.StructField("district", T.IntegerType()), T.StructField("page_no", T.IntegerType()),
    T.StructField("card_no", T.IntegerType()), T.StructField("identifier", T.StringType()),
    T.StructField("room", T.StringType()), T.StructField("area", T.StringType()),
    T.StructField("price", T.StringType()),
])


def write_landing(rows: DataFrame, path: str) -> None:
    """Keep scraped rows as raw landing data, one partition per run date. Writing rows of
    a date stores a new version of that date only; other dates keep theirs."""
    from propwatch.sources.store import write_partition_versions

    write_partition_versions(rows.select(*LANDING_SCHEMA.fieldNames()), path, "run_date")


def read_landing(spark, path: str) -> DataFrame:
    """The current landing data: the newest version of every run date."""
    from propwatch.sources.store import read_partition_versions

    return read_partition_versions(spark, path, "run_date", LANDING_SCHEMA)
