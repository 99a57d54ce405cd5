"""Mixing sources to target weights by the cube method.

A source's target is a share of all words by the sources' weights, at most a multiple of what the source
holds. Every document of a source is taken equally often on average: its whole number of copies is sure,
and the fractional rest is an inclusion probability. The cube method turns these probabilities into
choices: it moves them along directions that change neither the expected number of documents nor of words,
until all but a few are 0 or 1. Blocks of documents do this side by side, what each leaves open meets in
ever fewer blocks, and the last few probabilities land by giving up one balance after the other."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propwatch.llm.common import shuffled, text_or_empty, written

BLOCK = 20_000  # documents balanced together
WEIGHTS = (5, 2, 1)
EPSILON = 1e-9


def fly(chance: np.ndarray, size: np.ndarray, draws: np.random.Generator, land: bool = False) -> np.ndarray:
    """Move probabilities to 0 or 1, keeping their sum and the expected total size.

    At most two stay fractional; ``land`` settles those too, first at equal expected size, then by chance,
    and then turns over a few choices, largest first, while that brings the total size nearer."""
    out = chance.astype(float).copy()
    size = size / max(size.max(initial=0), 1)
    movable = (out > EPSILON) & (out < 1 - EPSILON)
    open_ = [i for i in np.flatnonzero((out > EPSILON) & (out < 1 - EPSILON)).tolist()][::-1]
    luck = draws.random(len(open_) + 4).tolist()
    held: list[int] = []
    for kept in (3, 2, 1) if land else (3,):  # with n balances, n + 1 open probabilities can still move
        while True:
            while len(held) < kept and open_:
                held.append(open_.pop())
            if len(held) < kept:
                break
            p = [out[i] for i in held]
            if kept == 3:
                a, b, c = (size[i] for i in held)
                way = [b - c, c - a, a - b] if a != b or b != c else [1.0, -1.0, 0.0]
            else:
                way = [size[held[1]], -size[held[0]]] if kept == 2 else [1.0]
                if not any(way):
                    way = [1.0, -1.0]
            up = min((1 - x) / w if w > 0 else x / -w for x, w in zip(p, way) if w)
            down = min(x / w if w > 0 else (1 - x) / -w for x, w in zip(p, way) if w)
            step = up if luck.pop() * (up + down) < down else -down
            for i, x, w in zip(held, p, way):
                x += step * w
                out[i] = 0.0 if x < EPSILON else 1.0 if x > 1 - EPSILON else x
            held = [i for i in held if 0 < out[i] < 1]
            if not luck:
                luck = draws.random(1024).tolist()
    if land:
        excess = float(((out - chance) * size).sum())
        for i in np.argsort(-size, kind="stable").tolist():
            if movable[i] and out[i] == (excess > 0) and 0 < size[i] < 2 * abs(excess):
                excess += -size[i] if excess > 0 else size[i]
                out[i] = 1 - out[i]
    return out


def targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """Add ``target`` to ``totals`` (``source``, ``source_size``): all words shared by weight.

    Sources in order of their names (by code point, null last) take the weights in turn. A target stops at
    ``most`` times the source's size and the excess is shared again by weight: with sources ordered by
    size per weight, those before some point are at their limit and the others share the rest."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    weighed = weighed.withColumn("limit", most * F.col("source_size"))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    free = F.max(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.col("level"))).over(every)
    return (weighed.withColumn("level", level).withColumn("free", free)
            .select("source", "source_size", F.least("limit", F.coalesce("free", "level") * F.col("weight")).alias("target")))


def balance(rows: DataFrame, seed: int, land: bool) -> DataFrame:
    """Run the cube method in every (source, block); rows keep their identity and get a new ``chance``."""
    def settle(table: pa.Table) -> pa.Table:
        order = np.lexsort([table.column(c).to_numpy() for c in ("size", "row_hash")])
        table = table.take(pa.array(order))
        draws = np.random.default_rng([seed, int(table.column("row_hash")[0].as_py()) & 0xFFFFFFFF])
        moved = fly(table.column("chance").to_numpy(), table.column("size").to_numpy(), draws, land)
        return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(moved))

    return rows.groupBy("source_hash", "block").applyInArrow(settle, rows.schema)


def mix(documents: DataFrame, column: str = "text", key: str = "doc_id", source: str = "source",
        weights: tuple[int, ...] = WEIGHTS, most: float = 3.0, seed: int = 7) -> DataFrame:
    """One row per document: ``key``, ``size`` (words), ``source_size``, ``target``, ``copies``, ``taken``.

    A source's taken words come near its target, and no document is taken more than ``most`` (rounded up)
    times. Reruns agree, however the rows are spread. Null and empty texts have size 0, and take nothing;
    null sources form one source, the last. Repeated rows are chosen one by one."""
    size = F.size(F.filter(F.split(text_or_empty(column), "[ \t\n\x0b\f\r]+", -1), lambda x: x != "")).cast("long")
    rows = written(documents.select(F.col(key).alias("key"), F.col(source).alias("source"), size.alias("size")),
                   "mixing-sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    plan = targets(totals.select("source", "source_size"), weights, most).select(
        F.col("source").alias("s"), "source_size", "target")
    plan = written(plan.join(totals.select(F.col("source").alias("t"), "n"), F.col("s").eqNullSafe(F.col("t"))).drop("t"),
                   "mixing-targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sure = F.floor(ratio + EPSILON)
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("s"))).select(
        "key", "size", "source_size", "target", sure.alias("sure"), F.greatest(F.lit(0.0), ratio - sure).alias("chance"),
        F.xxhash64(F.lit(seed), "key", "size", F.col("key").isNull()).alias("row_hash"),
        F.xxhash64(F.coalesce(F.concat(F.lit("s"), "source"), F.lit(""))).alias("source_hash"),
        F.ceil(F.col("n") / BLOCK).alias("blocks"))
    blocks = plan.agg(F.max(F.ceil(F.col("n") / BLOCK))).first()[0] or 1
    rows = rows.withColumn("block", F.pmod("row_hash", "blocks"))
    done, is_open = None, (F.col("chance") > 0) & (F.col("chance") < 1)
    while True:
        rows = written(balance(rows, seed, land=blocks == 1), "mixing-round")
        settled = rows if blocks == 1 else rows.where(~is_open)
        done = settled if done is None else done.unionByName(settled)
        if blocks == 1:
            break
        rows, blocks = rows.where(is_open), -(-blocks * 2 // BLOCK)
        rows = rows.withColumn("block", F.pmod("row_hash", F.least(F.lit(blocks), "blocks")))
    copies = (F.col("sure") + F.col("chance")).cast("long")
    return done.select(F.col("key").alias(key), "size", "source_size", "target", copies.alias("copies"),
                       (F.col("size") * copies).alias("taken"))


def repeat_documents(documents: DataFrame, column: str = "text", key: str = "doc_id") -> DataFrame:
    """The mix itself: every document as often as ``mix`` takes it, with all columns as before.

    Every row takes its own number of copies, also without a key or beside others of the same key."""
    # Rows alike in key, source and text are numbered, and each takes the choice of its number. A field that is
    # null leaves the hash as it was, so its place is hashed too.
    alike = F.xxhash64(key, "source", column, F.col(key).isNull(), F.col("source").isNull())
    placed = documents.withColumn("_row", alike)
    taken = mix(placed, column, "_row").where("copies > 0").groupBy(F.col("_row").alias("_of")).agg(
        F.sort_array(F.collect_list("copies"), asc=False).alias("_copies"))
    joined = placed.join(shuffled(written(taken, "mixing-copies")), F.col("_row") == F.col("_of"))
    number = F.row_number().over(Window.partitionBy("_row").orderBy("_of"))
    own = joined.withColumn("_own", F.get("_copies", number - 1)).where("_own > 0")
    return own.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_own"))).select(documents.columns)
