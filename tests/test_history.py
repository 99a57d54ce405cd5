"""Type-2 history on a hand-worked scenario: equal, earlier and later dates, repeated open
versions, deletes and returns, and keys repeated across districts."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from propwatch import schemas
from propwatch.operators import history as hi


def d(s):
    return dt.date.fromisoformat(s) if s else None


def _hist(spark, rows):
    out = []
    for ident, vf, vt, du in rows:
        out.append(("x", ident, 1, 50, 30_000_000, 1, d(du), "Active", d(vf), d(vf), d(vt)))
    return spark.createDataFrame(out, schemas.HISTORY).withColumn("scd_id", hi.scd_id(F.col("identifier"), F.col("valid_from")))


def _gold(spark, rows):
    return spark.createDataFrame(
        [(ident, 1, 50, 30_000_000, dist, d(du), act) for ident, du, dist, act in rows], schemas.GOLD)


HISTORY_ROWS = [
    ("A", "2026-01-01", None, "2026-01-01"),
    ("B", "2026-01-03", None, "2026-01-03"),
    ("C", "2026-01-10", None, "2026-01-10"),
    ("E", "2026-01-02", None, "2026-01-02"),
    ("F", "2026-01-01", "2026-01-06", "2026-01-01"),
    ("G", "2026-01-01", None, "2026-01-01"),
    ("G", "2026-01-04", None, "2026-01-04"),
]
GOLD_ROWS = [
    ("A", "2026-01-05", 1, "Active"),
    ("B", "2026-01-03", 1, "Active"),
    ("C", "2026-01-08", 1, "Active"),
    ("D", "2026-01-04", 1, "Active"),
    ("F", "2026-01-03", 1, "Active"),
    ("G", "2026-01-04", 1, "Active"),
    ("H", "2026-01-09", 3, "Inactive"),
    ("H", "2026-01-02", 5, "Active"),
]


def _intervals(df):
    return sorted((r["identifier"], str(r["valid_from"]), str(r["valid_to"])) for r in df.collect())


def test_scd2_history_as_configured(spark):
    out = hi.scd2_history(_hist(spark, HISTORY_ROWS), _gold(spark, GOLD_ROWS))
    assert _intervals(out) == sorted([
        ("A", "2026-01-01", "2026-01-05"), ("A", "2026-01-05", "None"),
        ("B", "2026-01-03", "None"),
        ("C", "2026-01-10", "None"),
        ("D", "2026-01-04", "None"),
        ("E", "2026-01-02", "None"),
        ("F", "2026-01-01", "2026-01-06"), ("F", "2026-01-03", "None"),
        ("G", "2026-01-01", "None"), ("G", "2026-01-04", "None"),
        ("H", "2026-01-02", "None"),
    ])


def test_gold_to_history_repairs_and_closes(spark):
    out = hi.gold_to_history(_hist(spark, HISTORY_ROWS), _gold(spark, GOLD_ROWS), "2026-01-20")
    assert _intervals(out) == sorted([
        ("A", "2026-01-01", "2026-01-05"), ("A", "2026-01-05", "None"),
        ("B", "2026-01-03", "None"),
        ("C", "2026-01-10", "None"),
        ("D", "2026-01-04", "None"),
        ("E", "2026-01-02", "2026-01-20"),
        ("F", "2026-01-01", "2026-01-06"), ("F", "2026-01-06", "None"),
        ("G", "2026-01-01", "2026-01-04"), ("G", "2026-01-04", "None"),
        ("H", "2026-01-02", "None"),
    ])
    assert hi.history_integrity(out).count() == 0
    new = out.where((F.col("identifier") == "D")).first()
    assert new["scd_id"] == __import__("hashlib").md5(b"D|2026-01-04").hexdigest()
    assert new["updated_at"] == d("2026-01-04")


def test_integrity_finds_planted_faults(spark):
    h = _hist(spark, [
        ("P", "2026-01-01", None, "2026-01-01"), ("P", "2026-01-03", None, "2026-01-03"),
        ("Q", "2026-01-01", "2026-01-05", "2026-01-01"), ("Q", "2026-01-04", "2026-01-08", "2026-01-04"),
        ("Q", "2026-01-08", None, "2026-01-08"),
        ("R", "2026-01-05", "2026-01-05", "2026-01-05"), ("R", "2026-01-01", "2026-01-05", "2026-01-01"),
    ])
    got = sorted((r["identifier"], r["problem"], r["n"]) for r in hi.history_integrity(h).collect())
    assert got == [("P", "multiple_open", 2), ("P", "overlap", 2), ("Q", "overlap", 2), ("R", "empty_interval", 1)]


def test_hard_deletes_and_as_of(spark):
    h = _hist(spark, HISTORY_ROWS)
    out = hi.scd2_hard_deletes(h, _gold(spark, GOLD_ROWS), "2026-01-20")
    closed = {r["identifier"] for r in out.where(F.col("valid_to") == d("2026-01-20")).collect()}
    assert closed == {"E"} and out.count() == h.count()
    as_of = {(r["identifier"], str(r["valid_from"])) for r in hi.history_as_of(h, "2026-01-06").collect()}
    assert ("F", "2026-01-01") not in as_of and ("A", "2026-01-01") in as_of


def test_nothing_begins_before_the_open_version(spark):
    """A key closed and reopened later than its gold date: the older date changes nothing."""
    h = _hist(spark, [("K", "2026-01-01", "2026-01-06", "2026-01-01"), ("K", "2026-01-06", None, "2026-01-02"),
                      ("L", "2026-01-01", None, "2026-01-01"), ("L", "2026-01-03", "2026-01-05", "2026-01-03"),
                      ("M", "2026-01-30", None, "2026-01-30")])
    gold = _gold(spark, [("K", "2026-01-05", 1, "Active"), ("L", "2026-01-04", 1, "Active")])
    out = hi.gold_to_history(h, gold, "2026-01-20")
    assert _intervals(out) == sorted([
        ("K", "2026-01-01", "2026-01-06"), ("K", "2026-01-06", "None"),
        ("L", "2026-01-01", "2026-01-03"), ("L", "2026-01-03", "2026-01-05"), ("L", "2026-01-05", "None"),
        ("M", "2026-01-30", "None"),
    ])
    assert hi.history_integrity(out).count() == 0


def test_stored_history_leaves_out_ids_that_follow_from_other_columns(spark, scratch):
    from propwatch.plans import daily

    day, own = d("2026-03-01"), "own-id"
    gold = spark.createDataFrame([(i, 2, 50, 100, 1, day, "Active") for i in ("A", "B")], schemas.GOLD)
    start = spark.createDataFrame([(own, "A", 2, 50, 100, 1, day, "Active", day, day, None)], schemas.HISTORY)
    store = daily.layer_store(spark, scratch)
    store.write(gold, daily.GOLD, "2026-03-02")
    out = daily.ListingPipeline(spark, store, None, gold, start).refresh_history("2026-03-02")
    stored = store.read(daily.HISTORY_OPEN, "2026-03-02")
    assert {(r.identifier, r.scd_id) for r in stored.collect()} == {("A", own), ("B", None)}
    made = hashlib.md5(b"B|2026-03-01").hexdigest()
    assert {(r.identifier, r.scd_id) for r in out.collect()} == {("A", own), ("B", made)}
