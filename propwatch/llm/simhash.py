"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are joined with themselves as a binary trie: node pairs are walked together from the root,
their differing bits add up, and a pair is dropped once they exceed the allowed number. The first bits of
the walk are spread over Spark: with at most d differing bits, one of d + 1 equal blocks of the
fingerprint is the same on both sides, so each fingerprint enters one subtree per block, and a subtree
that holds too many fingerprints is divided into pairs of deeper nodes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propwatch.llm.common import shuffled, with_text_columns, written
from propwatch.llm.components import components

SUBTREE = 20_000  # fingerprints that one task walks at once
LEAF = 48
NODE = ["block", "node", "left", "right"]  # names a subtree, or a pair of nodes in it


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash over word shingles, as a signed number; 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) > shingle:
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = np.concatenate([[0], ends[:-1]])
        n = len(words) - shingle + 1
        parts = [line[a:b] for a, b in zip(starts[:n].tolist(), (ends[shingle - 1:] - 1).tolist())]
    else:
        parts = [line]
    hashes = np.fromiter((xxhash.xxh64_intdigest(p, seed) for p in parts), np.uint64, len(parts))
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        block = hashes[i:i + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(block, axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes)).view(">i8")[0])


def walk(values: np.ndarray, most: int) -> np.ndarray:
    """Links (pairs of positions) between unsigned ``values`` that differ in at most ``most`` bits."""
    order = np.argsort(values, kind="stable")
    v = values[order]
    found: list[np.ndarray] = []
    todo = [(0, len(v), 0, len(v), 0, 0)]  # two ranges that each share their first bits, the depth, bits that differ
    while todo:
        a, b, c, d, depth, differ = todo.pop()
        if (b - a) * (d - c) <= LEAF * LEAF or depth == 64:
            bits = np.bitwise_count(v[a:b, None] ^ v[None, c:d])
            i, j = np.nonzero(bits <= most)
            i, j = i + a, j + c
            keep = i < j
            if keep.any():
                found.append(np.stack([order[i[keep]], order[j[keep]]]))
            continue
        bit = np.uint64(1 << (63 - depth))
        parts = []
        for lo, hi in ((a, b), (c, d)):
            base = v[lo] >> np.uint64(64 - depth) << np.uint64(64 - depth) if depth else np.uint64(0)
            parts.append((lo, lo + int(np.searchsorted(v[lo:hi], base | bit)), hi))
        (a, m, b), (c, n, d) = parts
        pairs = [((a, m), (c, n), 0), ((m, b), (n, d), 0), ((a, m), (n, d), 1)]
        if (a, b) != (c, d):
            pairs.append(((m, b), (c, n), 1))
        for (p, q), (r, s), more in pairs:
            if p < q and r < s and differ + more <= most:
                todo.append((p, q, r, s, depth + 1, differ + more))
    return np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)


def forest(links: np.ndarray, n: int) -> np.ndarray:
    """The smallest position reachable from each of ``n`` positions."""
    least = np.arange(n)
    while True:
        low = np.minimum(least[links[0]], least[links[1]])
        new = least.copy()
        np.minimum.at(new, links[0], low)
        np.minimum.at(new, links[1], low)
        new = new[new]
        if (new == least).all():
            return least
        least = new


def link_fingerprints(prints: DataFrame, most: int = 2, subtree: int = SUBTREE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values of ``prints`` within ``most`` bits.

    Every task reports a spanning forest of what it finds, not all pairs, so a dense group stays small."""
    blocks = most + 1
    width = 64 // blocks
    turned = F.explode(F.array(*[F.struct(
        F.lit(k).alias("block"),
        (F.shiftleft("fingerprint", k * width).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - k * width))
         if k else F.col("fingerprint")).alias("turned")) for k in range(blocks)])).alias("x")
    rows = prints.select("fingerprint", turned).select(
        "fingerprint", "x.block", "x.turned", F.shiftrightunsigned("x.turned", 64 - width).alias("node"))
    sizes = rows.groupBy("block", "node").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    sizes = sizes.select("block", "node", F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") / subtree))).cast("int")
                         .alias("deeper"))
    rows = rows.join(written(sizes, "simhash-nodes"), ["block", "node"])

    def divide(batches):
        """Rows of a large subtree go to every pair of deeper nodes that may hold partners of theirs."""
        for batch in batches:
            deeper = batch.column("deeper").to_numpy()
            turn = batch.column("turned").to_numpy().view(np.uint64)
            rows_at, left, right = [np.flatnonzero(deeper == 0)], [np.zeros((deeper == 0).sum(), np.int64)], [
                np.zeros((deeper == 0).sum(), np.int64)]
            for depth in np.unique(deeper[deeper > 0]).tolist():
                at = np.flatnonzero(deeper == depth)
                own = (turn[at] << np.uint64(width) >> np.uint64(64 - depth)).astype(np.int64)
                flips = [0] + [1 << i for i in range(depth)] if most else [0]
                if most > 1:
                    flips += [1 << i | 1 << j for i in range(depth) for j in range(i)]
                for flip in flips:
                    rows_at.append(at)
                    left.append(np.minimum(own, own ^ flip))
                    right.append(np.maximum(own, own ^ flip))
            taken = np.concatenate(rows_at)
            part = batch.select(["fingerprint", "block", "node", "turned", "deeper"]).take(pa.array(taken))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.concatenate(left)),
                                              pa.array(np.concatenate(right))],
                                             names=["fingerprint", "block", "node", "turned", "deeper", "left", "right"])

    if most > 2:
        raise ValueError("subtrees are divided for at most two differing bits")
    schema = "fingerprint long, block int, node long, turned long, deeper int, left long, right long"
    placed = rows.select("fingerprint", "block", "node", "turned", "deeper").mapInArrow(divide, schema)

    def join_nodes(batches):
        """Walk the trie of whole subtrees, several small ones at once."""
        held: list[pa.RecordBatch] = []

        def links(table: pa.Table) -> pa.RecordBatch:
            prints = table.column("fingerprint").to_numpy()
            least = forest(walk(table.column("turned").to_numpy().view(np.uint64), most), len(prints))
            linked = prints != prints[least]
            return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[least[linked]])], ["a", "b"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < subtree:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            node = [table.column(c).to_numpy() for c in NODE]
            change = np.flatnonzero(np.any([x[1:] != x[:-1] for x in node], axis=0))
            if len(change):  # the last subtree may go on in the next batch
                yield links(table.slice(0, change[-1] + 1))
                table = table.slice(change[-1] + 1)
            held = table.to_batches()
        if held:
            yield links(pa.Table.from_batches(held))

    return placed.repartition(*NODE).sortWithinPartitions(*NODE).mapInArrow(join_nodes, "a long, b long")


def near_duplicates(documents: DataFrame, column: str = "text", key: str = "doc_id", shingle: int = 3,
                    most_bits: int = 2, seed: int = 42) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id``: the smallest key that can be reached
    over documents whose fingerprints differ in at most ``most_bits`` bits.

    Null texts count as empty; texts without words share the fingerprint zero and are linked like any
    other. Repeated rows stay, each with the same component. Null keys get the component of their text."""
    rows = with_text_columns(documents.select(F.col(key).alias("key"), F.col(column).alias("body")), "body",
                             [T.StructField("fingerprint", T.LongType())],
                             lambda: lambda texts: [[fingerprint(t, shingle, seed) for t in texts]], keep_text=False)
    rows = written(rows, "simhash-fingerprints")
    prints = written(rows.groupBy("fingerprint").agg(F.min("key").alias("first")), "simhash-distinct")
    parts = components(link_fingerprints(prints, most_bits))
    parts = prints.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = parts.groupBy("component").agg(F.min("first").alias("component_id"))
    parts = written(parts.join(smallest, "component").select("fingerprint", "component_id"), "simhash-components")
    return rows.join(parts, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(documents: DataFrame, column: str = "text", key: str = "doc_id") -> DataFrame:
    """The document with the smallest key of every group of near duplicates, with all columns as before.
    Of repeated rows one stays; documents without a key stay unless they repeat."""
    first = near_duplicates(documents, column, key).where(F.col(key).eqNullSafe(F.col("component_id")))
    kept = written(first.select(F.col(key).alias("_kept")).where("_kept is not null").distinct(), "simhash-kept")
    # Rows without a key go by their text. One shuffle on this column serves the join and the repeated rows.
    place = F.coalesce(F.col(key).cast("long"), F.xxhash64(column))
    placed = documents.withColumn("_place", place).join(shuffled(kept), F.col("_place") == F.col("_kept"), "left")
    placed = placed.where(F.col("_kept").isNotNull() | F.col(key).isNull())
    return placed.dropDuplicates(["_place", key, column]).select(documents.columns)
