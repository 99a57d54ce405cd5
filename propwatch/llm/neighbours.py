"""Nearest vectors by inner product, along shifted space-filling curves.

Each curve projects the vectors to a few dimensions, shifts them and orders them by Hilbert key; Spark
range-partitions that order into blocks. A query looks through a window of blocks around its own on every
curve, and the finds of all curves are merged and ranked by their exact inner product.

How wide the windows must be depends on the data, so it is measured: on a bounded sample, against brute
force. Vectors that follow the curves need few blocks; vectors without structure need most of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propwatch.llm.common import written

AXES, BITS = 6, 10
BLOCK = 8192  # vectors in a block
FEWEST = 10  # blocks that a smaller table is cut into, if each then has enough rows
CHUNK = 20  # neighbouring blocks whose queries go together
QUERIES = 1024  # queries compared with a block at once


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of each row of whole numbers below 2**bits."""
    x = points.T.astype(np.int64).copy()
    q = 1 << (bits - 1)
    while q > 1:  # undo the curve's turns, from the largest cube to the smallest
        p = q - 1
        for axis in x:
            high = (axis & q) != 0
            swap = np.where(high, 0, (x[0] ^ axis) & p)
            x[0] ^= np.where(high, p, swap)
            axis ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.int64)
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> bit & 1
    return key


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Hilbert keys of a curve's own random projection and shift."""
    draws = np.random.default_rng([curve, vectors.shape[1]])
    way = np.linalg.qr(draws.normal(size=(vectors.shape[1], vectors.shape[1])))[0][:, :AXES]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    spread = unit @ way * np.sqrt(vectors.shape[1]) / 8 + 0.5 + draws.uniform(-0.1, 0.1, way.shape[1])
    return hilbert_keys(np.clip(spread * (1 << BITS), 0, (1 << BITS) - 1))


def window_start(block, blocks: int, width: int):
    """First of the ``width`` blocks that queries of ``block`` look through; windows stay within the order."""
    return np.clip(block - width // 2, 0, blocks - width)


def choose_window(sample: np.ndarray, blocks: int, curves: int, k: int, least_recall: float,
                  queries: int = 200) -> tuple[int, int]:
    """Number of curves (two or more) and blocks per window with the least work that reach ``least_recall`` of
    the ``k`` nearest rows within a sample. In the whole table these lie closer, so there recall is no lower."""
    asked = np.linspace(0, len(sample) - 1, min(queries, len(sample))).astype(int)
    scores = sample[asked] @ sample.T
    scores[np.arange(len(asked)), asked] = -np.inf
    true = np.argsort(-scores, axis=1)[:, :max(1, min(k, len(sample) - 1))]
    block = [np.argsort(np.argsort(curve_keys(sample, c), kind="stable")) * blocks // len(sample) for c in range(curves)]
    widths = sorted({min(blocks, max(1, round(blocks * share))) for share in (0.001, 0.002, 0.005, 0.01, 0.02, 0.05,
                                                                            *np.arange(0.1, 1.05, 0.1))})
    for used, width in sorted(((c, w) for c in range(2, curves + 1) for w in widths), key=lambda x: (x[0] * x[1], x[0])):
        found = np.zeros(true.shape, bool)
        for of in block[:used]:
            ahead = of[true] - window_start(of[asked], blocks, width)[:, None]
            found |= (ahead >= 0) & (ahead < width)
        if found.mean() >= least_recall:
            return used, width
    return 1, blocks


def best(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, other: np.ndarray, k: int) -> tuple:
    """For each query the ``k`` nearest other rows: query ids, row ids and inner products."""
    out = [], [], []
    for i, own in enumerate(ids):
        if i % QUERIES == 0:
            rough = queries[i:i + QUERIES] @ vectors.T
        row = rough[i % QUERIES]
        row[other == own] = -np.inf
        if len(row) > k:
            near = np.flatnonzero(row >= np.partition(row, -k)[-k] - 1e-9 * (1 + np.abs(row[np.isfinite(row)]).max(initial=0)))
        else:
            near = np.arange(len(row))
        near = near[np.isfinite(row[near])]
        exact = (vectors[near] * queries[i]).sum(axis=1)
        first = np.lexsort((other[near], -exact))[:k]
        out[0].append(np.full(len(first), own))
        out[1].append(other[near[first]])
        out[2].append(exact[first])
    return tuple(np.concatenate(x) if x else np.empty(0) for x in out)


def nearest(table: DataFrame, every: int = 20, k: int = 20, key: str = "vec_id", column: str = "embedding",
            curves: int = 8, least_recall: float = 0.95, sample: int = 20_000, exact: bool = False) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: the ``k`` rows nearest to every row whose key is
    divisible by ``every``, by inner product in double precision; ties go to the smaller key.

    Up to ``curves`` curves are used, with windows that find ``least_recall`` of the nearest rows on a sample.
    ``exact`` compares each query with every row instead.

    Left out are rows without key, and vectors that are null, zero, of another length than most, or hold
    null or non-finite numbers. Of rows with the same key one stays."""
    single = table.schema[column].dataType.simpleString() == "array<float>"
    good = table.select(F.col(key).cast("long").alias("id"),
                        F.col(column).cast("array<float>" if single else "array<double>").alias("v")).where(
        F.col("id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0))
    good = written(good.groupBy("id").agg(F.max("v").alias("v")), "neighbours-vectors")
    rows, width = good.agg(F.count("*"), F.mode(F.size("v"))).first()
    good = good.where(F.size("v") == (width or 0))

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(float)

    blocks = max(1, -(-rows // BLOCK), min(FEWEST, rows // (5 * k)))
    used, reach = 1, blocks
    if blocks > 1 and not exact:
        taken = good.orderBy(F.xxhash64("id")).limit(sample).select("v").toArrow().column("v").combine_chunks()
        used, reach = choose_window(matrix(taken), blocks, curves, k, least_recall)

    def keyed(batches):
        for b in batches:
            vectors = matrix(b.column("v"))
            places = np.stack([curve_keys(vectors, c) for c in range(used)], axis=1)
            places = pa.ListArray.from_arrays(np.arange(0, places.size + 1, used, dtype=np.int32), places.ravel())
            yield pa.RecordBatch.from_arrays([*b.columns, places], names=["id", "v", "places"])

    number = "float" if single else "double"
    placed = good.mapInArrow(keyed, f"id long, v array<{number}>, places array<long>")
    placed = written(placed, "neighbours-places") if used > 1 else placed

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries.num_rows or not vectors.num_rows:
            found = [np.empty(0)] * 3
        else:
            q, v = queries.combine_chunks(), vectors.combine_chunks()
            found = best(matrix(q.column("v").combine_chunks()), q.column("id").to_numpy(),
                         matrix(v.column("v").combine_chunks()), v.column("id").to_numpy(), k)
        return pa.table({"query_id": pa.array(found[0].astype(np.int64)), "vec_id": pa.array(found[1].astype(np.int64)),
                         "score": pa.array(found[2].astype(float))})

    def found_on(curve: int) -> DataFrame:
        order = placed.select("id", "v", F.col("places")[curve].alias("place")).repartitionByRange(blocks, "place", "id")
        order = written(order.select("id", "v", F.spark_partition_id().alias("block")), "neighbours-curve")
        block, half = F.col("block"), reach // 2
        start = F.greatest(F.lit(0), F.least(block - half, F.lit(blocks - reach)))
        asked = order.where(F.col("id") % every == 0).select(
            "id", "v", F.floor(block / CHUNK).cast("int").alias("chunk"),
            F.explode(F.sequence(start, start + reach - 1)).alias("block"))
        # The blocks whose queries look through this one, by chunks.
        first = F.when(block < reach, 0).otherwise(block - reach + 1 + half)
        last = F.when(block >= blocks - reach, blocks - 1).otherwise(block + half)
        held = order.select("id", "v", "block", F.explode(F.sequence(
            F.floor(first / CHUNK).cast("int"), F.floor(last / CHUNK).cast("int"))).alias("chunk"))
        return (asked.groupBy("block", "chunk").cogroup(held.groupBy("block", "chunk"))
                .applyInArrow(search, "query_id long, vec_id long, score double"))

    found = found_on(0)
    for curve in range(1, used):
        found = found.union(found_on(curve))
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")) if used > 1 else found
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
