"""Type-2 history of gold listings: open, close and reopen validity intervals by change date.

Intervals are half-open ``[valid_from, valid_to)``; a null ``valid_to`` is open.
Closed versions never change, so every update works on the *open* versions and, per
key, the latest end of its closed ones: the bulk of the history passes through without
a shuffle, and a daily run that stores these ends never reads it.
Windows partitioned by identifier appear only in the checks, where a key holds at
most one version per change date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propwatch.operators.common import asc, date_desc, pick_first
from propwatch.schemas import ACTIVE, GOLD_COLS, HISTORY_COLS

_PAYLOAD = [c for c in GOLD_COLS if c != "identifier"]


def scd_id(identifier, valid_from):
    """Version id: lower-case md5 hex of identifier, '|', valid_from as yyyy-MM-dd."""
    return F.md5(F.concat_ws("|", identifier, F.date_format(valid_from, "yyyy-MM-dd")))


def without_ids(history: DataFrame) -> DataFrame:
    """``history`` for storage: ids that follow from the other columns are left null. They are random text that
    does not compress, so they would be the larger part of what is stored."""
    known = F.col("scd_id") == scd_id(F.col("identifier"), F.col("valid_from"))
    return history.withColumn("scd_id", F.when(known, F.lit(None)).otherwise(F.col("scd_id")))


def with_ids(history: DataFrame) -> DataFrame:
    """Stored history with every version's id."""
    return history.withColumn("scd_id", F.coalesce("scd_id", scd_id(F.col("identifier"), F.col("valid_from"))))


def gold_one_per_key(gold: DataFrame) -> DataFrame:
    """Gold reduced to one row per identifier: 'Active' first, then latest date_updated,
    then lowest district (remaining ties by rooms, area, price)."""
    active_rank = F.when(F.col("is_active") == ACTIVE, 0).otherwise(1)
    order = [asc(active_rank), date_desc("date_updated"), asc("district"), asc("room"),
             asc("area_m2"), asc("price_huf")]
    return pick_first(gold, ["identifier"], order, _PAYLOAD)


def _new_versions(rows: DataFrame, valid_from) -> DataFrame:
    vf = valid_from
    return rows.select(
        scd_id(F.col("identifier"), vf).alias("scd_id"), "identifier", *_PAYLOAD,
        vf.alias("updated_at"), vf.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
    )


def settle(history: DataFrame) -> DataFrame:
    """One row per (identifier, valid_from), the one that ends first, and at most one open version per
    key: an open version with a later one after it closes where that begins."""
    rest = [F.col(c).asc_nulls_last() for c in ("valid_to", *HISTORY_COLS) if c not in ("identifier", "valid_from")]
    by_start = Window.partitionBy("identifier").orderBy("valid_from")
    before = F.lag("valid_from").over(Window.partitionBy("identifier").orderBy("valid_from", *rest))
    one = history.select(*HISTORY_COLS, before.alias("_before")).where(
        ~F.col("_before").eqNullSafe(F.col("valid_from")))
    return one.withColumn("valid_to", F.coalesce("valid_to", F.lead("valid_from").over(by_start))).select(*HISTORY_COLS)


def _open_summary(history: DataFrame) -> DataFrame:
    """Per identifier: latest open version's valid_from and date_updated, latest valid_to."""
    is_open = F.col("valid_to").isNull()
    return history.groupBy("identifier").agg(
        F.max(F.when(is_open, F.struct(F.col("valid_from").alias("vf"), F.col("date_updated").alias("du"))))
        .alias("open"),
        F.max("valid_to").alias("last_to"),
    ).select("identifier", F.col("open.vf").alias("open_vf"), F.col("open.du").alias("open_du"), "last_to")


def last_ends(closed: DataFrame) -> DataFrame:
    """Per identifier, when its last closed version ended."""
    return closed.groupBy("identifier").agg(F.max("valid_to").alias("valid_to"))


def later_ends(ends: DataFrame, closed: DataFrame) -> DataFrame:
    """``last_ends`` brought up to date with newly ``closed`` versions; only these are shuffled if ends are
    stored by identifier."""
    new = last_ends(closed).withColumnRenamed("valid_to", "_new")
    return ends.join(new, "identifier", "full_outer").select("identifier", F.greatest("valid_to", "_new").alias("valid_to"))


def _update_open(opened: DataFrame, summary: DataFrame, gold1: DataFrame,
                 close_absent_at: str | None) -> tuple[DataFrame, DataFrame]:
    """(the formerly open versions with their new valid_to, the new versions).

    Without ``close_absent_at`` this is the snapshot as configured: a gold date later than the open
    version's date_updated closes it, and a key without an open version opens at its gold date. With it,
    nothing begins or ends before the versions already there, and keys absent from gold close then."""
    g = gold1.select("identifier", *[F.col(c).alias(f"g_{c}") for c in _PAYLOAD], F.lit(True).alias("_g"))
    a = summary.join(g, "identifier", "full_outer")
    has_g, has_open, changed_on = F.col("_g").isNotNull(), F.col("open_vf").isNotNull(), F.col("g_date_updated")
    if close_absent_at is None:
        later = has_g & has_open & (changed_on > F.col("open_du"))
        close_at, first_from = F.when(later, changed_on), changed_on
    else:
        run_date = F.lit(close_absent_at).cast("date")
        later = has_g & has_open & (changed_on > F.col("open_vf"))
        close_at = F.when(later, changed_on).when(~has_g & (F.col("open_vf") < run_date), run_date)
        first_from = F.when(changed_on.isNotNull(), F.greatest(changed_on, "last_to"))
    new_from = F.when(later, changed_on).when(has_g & ~has_open, first_from)
    a = a.select("identifier", "open_vf", close_at.alias("close_at"), new_from.alias("new_from"),
                 *[F.col(f"g_{c}").alias(c) for c in _PAYLOAD])

    o = opened.join(a.select("identifier", "open_vf", "close_at"), "identifier", "left")
    o = o.withColumn("valid_to", F.when(F.col("valid_from") == F.col("open_vf"), F.col("close_at"))).select(*HISTORY_COLS)
    fresh = _new_versions(a.where(F.col("new_from").isNotNull()), F.col("new_from")).select(*HISTORY_COLS)
    return o, fresh


def _apply(history: DataFrame, gold1: DataFrame, close_absent_at: str | None) -> DataFrame:
    opened = history.where(F.col("valid_to").isNull())
    o, fresh = _update_open(opened, _open_summary(history), gold1, close_absent_at)
    closed = history.where(F.col("valid_to").isNotNull())
    return closed.select(*HISTORY_COLS).unionByName(o).unionByName(fresh)


def scd2_history(history: DataFrame, gold: DataFrame) -> DataFrame:
    """Type-2 update by change date, as the snapshot is configured.

    A key without an open version opens one at its gold date_updated; a strictly later
    gold date closes the open version there and opens a new one; equal or earlier
    dates change nothing; keys absent from gold are untouched."""
    return _apply(history, gold_one_per_key(gold), close_absent_at=None)


def gold_to_history(history: DataFrame, gold: DataFrame, run_date: str) -> DataFrame:
    """Type-2 update that also repairs and closes: an open version followed by a later one closes where
    that begins; a gold date after the open version's start closes it there; a returning key reopens no
    earlier than its last valid_to; open versions of keys absent from gold close at the run date.

    A key has at most one open version afterwards, and no overlaps unless stored closed versions overlap."""
    return _apply(settle(history), gold_one_per_key(gold), close_absent_at=run_date)


def gold_to_history_parts(opened: DataFrame, ends: DataFrame, gold: DataFrame,
                          run_date: str) -> tuple[DataFrame, DataFrame]:
    """``gold_to_history`` of a settled history, split for append-only storage: (versions this update
    closes, versions open after it).

    It takes the open versions and the ``last_ends`` of the closed ones, so a daily update neither reads
    nor writes versions that were closed before. A settled key has one open version, so open versions meet
    gold in a single join on the identifier, and nothing is shuffled when all three are stored by it."""
    today = F.lit(run_date).cast("date")
    g = gold_one_per_key(gold).join(ends.select("identifier", F.col("valid_to").alias("last_to")), "identifier", "left")
    g = g.select(F.lit(True).alias("_g"), "last_to", *[F.col(c).alias(f"g_{c}") for c in GOLD_COLS])
    o = opened.select(F.lit(True).alias("_o"), *HISTORY_COLS)
    # An open version without a start is never closed, nor does it stand for its key.
    j = o.join(g, (F.col("identifier") == F.col("g_identifier")) & F.col("valid_from").isNotNull(), "full_outer")

    has_g, has_open, changed_on = F.col("_g").isNotNull(), F.col("_o").isNotNull(), F.col("g_date_updated")
    later = has_g & has_open & (changed_on > F.col("valid_from"))
    absent = ~has_g & F.col("identifier").isNotNull() & (F.col("valid_from") < today)
    close_at = F.when(later, changed_on).when(absent, today)
    first_from = F.when(changed_on.isNotNull(), F.greatest(changed_on, "last_to"))
    new_from = F.when(later, changed_on).when(has_g & ~has_open, first_from)
    fresh = {"scd_id": scd_id(F.col("g_identifier"), new_from), "updated_at": new_from, "valid_from": new_from,
             "valid_to": F.lit(None).cast("date")}
    kept = F.struct(*[close_at.alias(c) if c == "valid_to" else F.col(c) for c in HISTORY_COLS])
    added = F.struct(*[fresh.get(c, F.col(f"g_{c}")).alias(c) for c in HISTORY_COLS])
    versions = j.select(F.inline(F.array_compact(F.array(F.when(has_open, kept), F.when(new_from.isNotNull(), added)))))
    return versions.where(F.col("valid_to").isNotNull()), versions.where(F.col("valid_to").isNull())


def scd2_hard_deletes(history: DataFrame, gold: DataFrame, run_date: str) -> DataFrame:
    """Close at the run date every open version whose identifier is not in gold."""
    ids = gold.select("identifier").distinct().withColumn("_in_gold", F.lit(True))
    closed = history.where(F.col("valid_to").isNotNull())
    o = history.where(F.col("valid_to").isNull()).join(ids, "identifier", "left")
    o = o.withColumn(
        "valid_to", F.when(F.col("_in_gold").isNull(), F.lit(run_date).cast("date"))
    ).select(*HISTORY_COLS)
    return closed.select(*HISTORY_COLS).unionByName(o)


def history_as_of(history: DataFrame, as_of: str) -> DataFrame:
    """Versions valid on ``as_of``: valid_from <= T < valid_to (open counts as unbounded)."""
    t = F.lit(as_of).cast("date")
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))


def history_integrity(history: DataFrame) -> DataFrame:
    """Per (identifier, problem): 'multiple_open', 'overlap' and 'empty_interval' counts.

    Overlaps are found with a sweep over each key's versions sorted by start (running
    maximum of earlier ends, next start), never by pairing versions."""
    h = history.select("identifier", "valid_from", "valid_to")
    is_open = F.col("valid_to").isNull()
    empty = ~is_open & (F.col("valid_to") <= F.col("valid_from"))
    per_key = h.groupBy("identifier").agg(
        F.count_if(is_open).alias("multiple_open"), F.count_if(empty).alias("empty_interval")
    )
    # Only non-empty intervals can intersect anything.
    ne = h.where(~empty & F.col("valid_from").isNotNull())
    w = Window.partitionBy("identifier").orderBy(F.col("valid_from"), F.col("valid_to").asc_nulls_last())
    end = F.coalesce(F.col("valid_to"), F.lit("9999-12-31").cast("date"))
    prev_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.lead("valid_from").over(w)
    ov = ne.select(
        "identifier",
        ((prev_end > F.col("valid_from")) | (next_start < end)).alias("hit"),
    ).groupBy("identifier").agg(F.count_if("hit").alias("overlap"))
    stacked = per_key.join(ov, "identifier", "full_outer").select(
        "identifier",
        F.when(F.col("multiple_open") >= 2, F.col("multiple_open")).alias("multiple_open"),
        F.col("overlap"),
        F.col("empty_interval"),
    ).unpivot("identifier", ["multiple_open", "overlap", "empty_interval"], "problem", "n")
    return stacked.where(F.col("n") > 0).select("identifier", "problem", F.col("n").cast("bigint"))


def price_drop_events(history: DataFrame) -> DataFrame:
    """Adjacent versions (by valid_from, then scd_id) where the price fell."""
    w = Window.partitionBy("identifier").orderBy("valid_from", "scd_id")
    h = history.select("identifier", "valid_from", "scd_id", "price_huf").withColumn(
        "old_price", F.lag("price_huf").over(w)
    )
    drop = h.where(F.col("old_price").isNotNull() & F.col("price_huf").isNotNull()
                   & (F.col("price_huf") < F.col("old_price")))
    return drop.select(
        "identifier", F.col("valid_from").alias("changed_on"), F.col("old_price"),
        F.col("price_huf").alias("new_price"),
        (F.lit(100.0) * (F.col("old_price") - F.col("price_huf")) / F.col("old_price")).alias("drop_pct"),
    )
