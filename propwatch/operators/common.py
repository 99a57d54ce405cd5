"""Small shared building blocks: ordered pick per key without windows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propwatch.functions.text import col_of


@dataclass
class Order:
    """One sort key: ascending or descending, with nulls first or last.

    Descending keys must be numeric or dates (``is_date``), which are negated."""

    c: Column
    desc: bool = False
    nulls_last: bool = True
    is_date: bool = False


def asc(c, nulls_last: bool = True) -> Order:
    return Order(col_of(c), False, nulls_last)


def desc(c, nulls_last: bool = True) -> Order:
    return Order(col_of(c), True, nulls_last)


def date_desc(c, nulls_last: bool = True) -> Order:
    return Order(col_of(c), True, nulls_last, True)


def _key_fields(order: Sequence[Order]) -> list[Column]:
    fields = []
    for i, o in enumerate(order):
        flag = o.c.isNull() if o.nulls_last else o.c.isNotNull()
        value = o.c
        if o.desc:
            value = -F.unix_date(o.c) if o.is_date else -o.c
        fields += [flag.alias(f"n{i}"), value.alias(f"k{i}")]
    return fields


def pick_first(df: DataFrame, keys: Sequence[str], order: Sequence[Order], cols: Sequence[str],
               extra: Sequence[Column] = ()) -> DataFrame:
    """Per group of ``keys``, the values of ``cols`` from the row that sorts first by ``order``.

    Implemented as a ``min`` over a (sort key, payload) struct, so it is a plain
    aggregation with map-side partial aggregation: a hot key holding a large share
    of the rows is combined on every mapper before the shuffle, unlike a
    ``row_number`` window, which sends the whole group to one task."""
    payload = F.struct(*[F.col(c).alias(c) for c in cols])
    best = F.min(F.struct(F.struct(*_key_fields(order)).alias("k"), payload.alias("v"))).alias("_best")
    out = df.groupBy(*keys).agg(best, *extra)
    return out.select(*keys, *[F.col(f"_best.v.{c}").alias(c) for c in cols],
                      *[c for c in out.columns if c not in set(keys) | {"_best"}])


def pick_last(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per group, ``cols`` of the row with the greatest ``order_cols`` (all ascending, nulls first)."""
    payload = F.struct(*[F.col(c).alias(c) for c in cols])
    key = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(order_cols)])
    best = F.max(F.struct(key.alias("k"), payload.alias("v"))).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.v.{c}").alias(c) for c in cols])


def stored_partitions(*frames: DataFrame, stored_mb: int = 8) -> int:
    """One partition per ``stored_mb`` of the frames' input files, at least the session's number: what a task holds
    stays the same as tables grow."""
    spark = frames[0].sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)) for df in frames for f in df.inputFiles()]
    stored = sum(p.getFileSystem(conf).getFileStatus(p).getLen() for p in paths)
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-stored // (stored_mb << 20)))


def spread(df: DataFrame, *keys: str, source: DataFrame | None = None, stored_mb: int = 8) -> DataFrame:
    """``df`` shuffled by ``keys`` into ``stored_partitions``. Groupings and windows on these keys, or on more,
    follow without another shuffle. ``source`` names the frame whose files count, by default ``df``."""
    return df.repartition(stored_partitions(df if source is None else source, stored_mb=stored_mb), *keys)


def first_of_value(keys: Sequence[str], value: str, other: str) -> Column:
    """True on one row per distinct non-null ``value`` of a group; counting these rows counts the values. Several such
    counts keep the rows where ``keys`` put them and can spill; several ``count_distinct`` copy and shuffle them."""
    same = Window.partitionBy(*keys, value).orderBy(other)
    return F.col(value).isNotNull() & (F.row_number().over(same) == 1)


def group_median(df: DataFrame, keys: Sequence[str], value: Column, name: str) -> DataFrame:
    """Per group of ``keys``: ``n`` rows and the exact median of ``value``, the mean of the two middle
    ones for an even count. Equal values are combined first, and the sorted rest can spill, where an
    aggregate function would hold a whole group in memory."""
    counts = df.groupBy(*keys, value.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    group = Window.partitionBy(*keys)
    ranked = counts.withColumns({
        "_upto": F.sum("_c").over(group.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)),
        "_n": F.sum("_c").over(group)})

    def at(rank: Column) -> Column:
        return F.sum(F.when((F.col("_upto") - F.col("_c") < rank) & (rank <= F.col("_upto")), F.col("_v")))

    middle = (at(F.floor((F.col("_n") + 1) / 2)) + at(F.floor(F.col("_n") / 2) + 1)) / 2
    return ranked.groupBy(*keys).agg(F.sum("_c").alias("n"), middle.alias(name))


def large_group_median(df: DataFrame, keys: Sequence[str], value: Column, name: str, parts: int = 64) -> DataFrame:
    """``group_median`` for groups of any size: no task holds or sorts a whole group.

    Approximate quantiles cut each group's distinct values into ``parts`` ranges. The ranges' counts tell
    where the middle lies, and only that range is sorted."""
    counts = df.groupBy(*keys, value.alias("_v")).agg(F.count(F.lit(1)).alias("_c")).where(F.col("_v").isNotNull())
    cuts = counts.groupBy(*keys).agg(
        F.percentile_approx("_v", [i / parts for i in range(1, parts)], 10 * parts).alias("_cuts"), F.sum("_c").alias("_n"))

    def on_keys(left: DataFrame, right: DataFrame, more: Sequence[str] = ()) -> DataFrame:
        both = [*keys, *more]
        right = right.withColumnsRenamed({k: f"_r_{k}" for k in both})
        same = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in both]
        return left.join(right, same).drop(*[f"_r_{k}" for k in both])

    ranged = on_keys(counts, cuts).withColumn("_part", F.size(F.filter("_cuts", lambda c: c < F.col("_v")))).drop("_cuts")
    group = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    low, high = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    middle = (ranged.groupBy(*keys, "_part", "_n").agg(F.sum("_c").alias("_in"))
              .withColumn("_before", F.sum("_in").over(group) - F.col("_in"))
              .where((F.col("_before") < high) & (low <= F.col("_before") + F.col("_in"))).select(*keys, "_part", "_before"))
    inside = Window.partitionBy(*keys, "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = on_keys(ranged, middle, ["_part"]).withColumn("_upto", F.col("_before") + F.sum("_c").over(inside))
    at = lambda rank: F.sum(F.when((F.col("_upto") - F.col("_c") < rank) & (rank <= F.col("_upto")), F.col("_v")))
    return ranked.groupBy(*keys).agg(F.max("_n").alias("n"), ((at(low) + at(high)) / 2).alias(name))
