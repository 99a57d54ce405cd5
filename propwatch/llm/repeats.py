"""Removing passages that an earlier document already holds, by sorting suffixes across the corpus.

A passage is any byte string of a given length (50). Sorting the suffix at every byte would move many times
the corpus, so only chosen suffixes are sorted: in every passage the stem (20 bytes) with the smallest hash
is its anchor, which depends on nothing but the passage, so equal passages have equal anchors wherever they
occur. Neighbouring passages with the same anchor form one part.

1. Suffixes at anchors are range-partitioned by their leading bytes at sampled splitters and sorted in each
   bucket. Neighbours in that order show which whole parts an earlier document holds, and which anchors
   stand in several different parts.
2. Only for the latter, the passages themselves are sorted and compared the same way.
3. Every document cuts the bytes of the passages found, in one go.

A splitter is a row of the data, with its document's key as the last part of the order. So a passage that a third
of all documents hold is spread over many buckets, and a bucket that begins inside it knows from its splitter that
an earlier document has it. Equality means equal hashes of stem and passage together, over 100 bits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propwatch.llm.common import slices, text_or_empty, written

STEM = 20
SCAN_BYTES = 1 << 20
_draws = np.random.default_rng(50)
BYTE_VALUES = _draws.integers(0, 2**64, 256, np.uint64)  # a fixed random number for every byte
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Passages:
    """All passages of some texts laid end to end: their hashes and parts."""

    def __init__(self, texts: list[bytes], length: int):
        self.length = length
        sizes = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(texts), np.uint8)
        n = len(data) - length + 1
        self.start = np.empty(0, np.int64)
        if n <= 0:
            return
        hashes, reach, factor = {1: BYTE_VALUES[data]}, 1, FACTOR
        while 2 * reach <= length:
            h = hashes[reach]
            hashes[2 * reach] = h[:-reach] * factor + h[reach:]
            factor, reach = np.uint64(int(factor) ** 2 % 2**64), 2 * reach
        span = lambda size: (big := 1 << (size.bit_length() - 1)) and mixed(
            hashes[big][:len(data) - size + 1] * np.uint64(3) + hashes[big][size - big:len(data) - big + 1])
        stems = span(STEM)
        self.hash = span(length)
        # The smallest stem of each passage; of equal ones the first. Its position fits in the low bits.
        low = np.uint64(24)
        lowest = (stems >> low << low) | np.arange(len(stems), dtype=np.uint64)
        width, wide = length - STEM + 1, 1
        while 2 * wide <= width:
            lowest, wide = np.minimum(lowest[:-wide], lowest[wide:]), 2 * wide
        if width > wide:
            lowest = np.minimum(lowest[:n], lowest[width - wide:])
        anchor = (lowest[:n] & np.uint64((1 << 24) - 1)).astype(np.int64)
        owner = np.searchsorted(self.ends, np.arange(n), side="right")
        inside = np.arange(n) + length <= self.ends[np.minimum(owner, len(texts) - 1)]
        change = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]) | ~inside[:-1]])
        first = np.flatnonzero(change & inside)
        stop = np.append(np.flatnonzero(change | ~inside), n)
        last = stop[np.searchsorted(stop, first, side="right")] - 1
        at = anchor[first]
        lead = data[at].astype(np.uint64) << np.uint64(16) | data[at + 1].astype(np.uint64) << np.uint64(8) | data[at + 2]
        self.start, self.last, self.owner = first, last, owner[first]
        self.stem = ((lead << np.uint64(40) | stems[at] >> low) ^ np.uint64(1 << 63)).view(np.int64)
        self.part = mixed(self.hash[first] * FACTOR + self.hash[last] + (last - first).astype(np.uint64)).view(np.int64)


def pieces_of(texts: list[bytes], length: int):
    """Runs of texts to scan together; a very long text is scanned in overlapping pieces of its own.
    Yields the texts, the number of the first and the offset in it."""
    held, size, first = [], 0, 0
    for i, t in enumerate(texts):
        if held and size + len(t) > SCAN_BYTES:
            yield held, first, 0
            held, size, first = [], 0, i
        if len(t) > 8 * SCAN_BYTES:
            for at in range(0, len(t) - length + 1, 8 * SCAN_BYTES):
                yield [t[at:at + 8 * SCAN_BYTES + length - 1]], i, at
            first = i + 1
        else:
            held.append(t)
            size += len(t)
    if held:
        yield held, first, 0


def at_splitter(values: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """Which values equal one of the sorted splitters."""
    if not len(splitters):
        return np.zeros(len(values), bool)
    return splitters[np.minimum(np.searchsorted(splitters, values), len(splitters) - 1)] == values


def bucket_of(rows: list[np.ndarray], splitters: list[np.ndarray]) -> np.ndarray:
    """How many of the sorted splitters come before each row; both are lists of columns."""
    out = np.searchsorted(splitters[0], rows[0])
    close = np.flatnonzero(at_splitter(rows[0], splitters[0]))  # only these need the other columns
    if len(close):
        both = [np.concatenate([r[close], s]) for r, s in zip(rows, splitters)]
        order = np.lexsort(both[::-1])
        passed = np.empty(len(order), np.int64)
        passed[order] = np.cumsum(order >= len(close))
        out[close] = passed[:len(close)]
    return out.astype(np.int32)


def choose_splitters(documents: DataFrame, length: int, buckets: int, share: float) -> tuple[list, list]:
    """Splitters for the parts and for the single passages, from a ``share`` of the documents.

    At most 30 rows per bucket reach the driver."""
    def rows_of(batches):
        for batch in batches:
            for part in slices(batch, "body"):
                for run, first, _ in pieces_of(part.column("body").to_pylist(), length):
                    p = Passages(run, length)
                    if len(p.start):
                        middle = p.hash[(p.start + p.last) // 2].view(np.int64)
                        rows = [p.stem, p.part, middle, part.column("key").to_numpy()[first + p.owner]]
                        yield pa.RecordBatch.from_arrays([pa.array(r) for r in rows], names=["stem", "part", "value", "key"])

    drawn = documents.sample(share, 50).mapInArrow(rows_of, "stem long, part long, value long, key long")
    drawn = drawn.orderBy(F.xxhash64("value", "key")).limit(30 * buckets).toArrow()
    at = np.arange(1, buckets) * drawn.num_rows // buckets
    chosen = []
    for column in ("part", "value"):
        rows = [drawn.column(c).to_numpy() for c in ("stem", column, "key")]
        order = np.lexsort(rows[::-1])[at if drawn.num_rows else at[:0]]
        chosen.append([r[order].astype(np.int64) for r in rows])
    return chosen[0], chosen[1]


def compare_neighbours(batches, columns: list[str], splitters: list[np.ndarray], opens: bool):
    """Sorted rows (``columns``, ``key``) in, marks out: ``found`` rows repeat the value of an earlier key.

    With ``opens``, the first row of every part of an anchor that stands in several parts comes too, as not
    ``found``; an anchor at a splitter may go on in the next bucket and counts as such. What must be known of
    the rows before a batch is its last row, the first key of the current value, and the first row of the
    current anchor; before the first batch, the splitter stands for them."""
    before = None  # the last row's values, the first key with them, the anchor's first row if not yet sent
    for batch in batches:
        rows = [batch.column(c).to_numpy() for c in (*columns, "key")]
        if not len(rows[0]):
            continue
        keys = rows[-1]
        if before is None and (bucket := bucket_of([r[:1] for r in rows], splitters)[0]):
            *last, key = [s[bucket - 1] for s in splitters]
            before = last, key, None
        fresh = [np.concatenate([[before is None or before[0][i] != c[0]], c[1:] != c[:-1]]) for i, c in enumerate(rows[:-1])]
        new = np.logical_or.reduce(fresh)
        at = np.maximum.accumulate(np.where(new, np.arange(len(keys)), -1))
        first_key = np.where(at >= 0, keys[at], before[1] if before else 0)
        found = keys > first_key
        out, sent = found.copy(), None
        held = before[2] if before else None
        if opens:
            lead = np.maximum.accumulate(np.where(fresh[0], np.arange(len(keys)), -1))
            several = new & (~fresh[0] | at_splitter(rows[0], splitters[0]))
            out |= several
            out[lead[several & (lead >= 0)]] = True
            if held is not None and (several & (lead < 0)).any():
                sent, held = held, None
            if lead[-1] >= 0:
                i = lead[-1]
                held = None if out[i] else tuple(c[i] for c in rows)
        pick = np.flatnonzero(out)
        values = [c[pick] for c in rows]
        marks = found[pick]
        if sent:
            values, marks = [np.append(v, s) for v, s in zip(values, sent)], np.append(marks, False)
        yield pa.RecordBatch.from_arrays([pa.array(values[-1]), pa.array(values[-2]), pa.array(marks)],
                                         names=["key", "value", "found"])
        before = [c[-1] for c in rows[:-1]], first_key[-1], held


def remove_repeats(documents: DataFrame, column: str = "text", key: str = "doc_id", length: int = 50,
                   sample: float = 0.02) -> DataFrame:
    """One row per document: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining bytes).

    Removed is every byte covered by a string of ``length`` bytes that also starts in a document with a
    smaller key; all strings are judged on the whole input. Null texts are empty; rows with equal keys don't
    count as earlier than each other, and each is cut the same way. Rows without a key are left whole and
    cut nothing. Remaining bytes may end inside a character. ``sample`` is the share of documents that the
    buckets' splitters come from; it changes how evenly the work is spread, not the result."""
    if length < 32:
        raise ValueError("passages need at least 32 bytes")
    texts = documents.select(F.col(key).cast("long").alias("key"), text_or_empty(column).cast("binary").alias("body"))

    def anchors(batches):
        for batch in batches:
            for part in slices(batch, "body"):
                keys, bodies = part.column("key").to_numpy(), part.column("body").to_pylist()
                for run, first, _ in pieces_of(bodies, length):
                    p = Passages(run, length)
                    if len(p.start):
                        order = np.argsort(p.stem)  # the buckets then merge long sorted runs
                        rows = [p.stem[order], p.part[order], keys[first + p.owner[order]]]
                        yield pa.RecordBatch.from_arrays([pa.array(r) for r in (*rows, bucket_of(rows, part_splitters))],
                                                         names=["stem", "part", "key", "bucket"])

    keyed = texts.where("key is not null")
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part_splitters, passage_splitters = choose_splitters(keyed, length, buckets, sample)
    suffixes = keyed.mapInArrow(anchors, "stem long, part long, key long, bucket int").repartitionById(buckets, "bucket").drop("bucket")
    marks = suffixes.sortWithinPartitions("stem", "part", "key").mapInArrow(
        lambda b: compare_neighbours(b, ["stem", "part"], part_splitters, True), "key long, value long, found boolean")
    marks = written(marks.groupBy("key").agg(F.collect_set(F.when(F.col("found"), F.col("value"))).alias("found"),
                                             F.collect_set(F.when(~F.col("found"), F.col("value"))).alias("open")),
                    "repeats-parts")

    def passages(batches):
        for batch in batches:
            for part in slices(batch, "body"):
                keys, bodies, open_ = (part.column(c) for c in ("key", "body", "open"))
                bodies = bodies.to_pylist()
                for run, first, _ in pieces_of(bodies, length):
                    p = Passages(run, length)
                    wanted = members(p, open_.slice(first, len(run)))
                    if wanted.any():
                        wanted = np.flatnonzero(wanted)
                        wanted = wanted[np.argsort(p.stem[wanted])]
                        at = spread(p.start[wanted], p.last[wanted])
                        times = (p.last - p.start + 1)[wanted]
                        rows = [np.repeat(p.stem[wanted], times), p.hash[at].view(np.int64),
                                keys.to_numpy()[first + np.repeat(p.owner[wanted], times)]]
                        yield pa.RecordBatch.from_arrays([pa.array(r) for r in (*rows, bucket_of(rows, passage_splitters))],
                                                         names=["stem", "value", "key", "bucket"])

    again = keyed.join(marks.where(F.size("open") > 0).select(F.col("key").alias("k"), "open"), F.col("key") == F.col("k"))
    single = again.select("key", "body", "open").mapInArrow(passages, "stem long, value long, key long, bucket int")
    single = single.repartitionById(buckets, "bucket").drop("bucket").sortWithinPartitions("stem", "value", "key").mapInArrow(
        lambda b: compare_neighbours(b, ["stem", "value"], passage_splitters, False), "key long, value long, found boolean")
    single = written(single.groupBy("key").agg(F.collect_set("value").alias("single")), "repeats-passages")

    def cut(batches):
        for batch in batches:
            for part in slices(batch, "body"):
                bodies = part.column("body").to_pylist()
                marked = [f or s for f, s in zip(part.column("found").is_valid().to_pylist(),
                                                            part.column("single").is_valid().to_pylist())]
                searched = [b if m else b"" for b, m in zip(bodies, marked)]
                gone = [np.zeros(len(b) + 1, np.int32) for b in searched]
                for run, first, offset in pieces_of(searched, length):
                    p = Passages(run, length)
                    if not len(p.start):
                        continue
                    whole = members(p, part.column("found").slice(first, len(run)))
                    begins = np.concatenate([[0], p.ends[:-1]])
                    spans = [(p.owner[whole], p.start[whole], p.last[whole])]
                    alone = part.column("single").slice(first, len(run))
                    for i in np.flatnonzero(np.array([bool(x) for x in alone.is_valid().to_pylist()])).tolist():
                        at = np.arange(begins[i], max(begins[i], p.ends[i] - length + 1))
                        at = at[np.isin(p.hash[at].view(np.int64), alone[i].values.to_numpy())]
                        spans.append((np.full(len(at), i), at, at))
                    for owner, a, b in spans:
                        for i, x, y in zip(owner.tolist(), (a - begins[owner] + offset).tolist(), (b - begins[owner] + offset).tolist()):
                            gone[first + i][x] += 1
                            gone[first + i][y + length] -= 1
                rows = []
                for body, steps, m in zip(bodies, gone, marked):
                    if not m:
                        rows.append((len(body), 0, 0, body))
                        continue
                    lost = np.cumsum(steps[:-1]) > 0
                    kept = np.frombuffer(body, np.uint8)[~lost].tobytes() if lost.any() else body
                    rows.append((len(body), int(lost.sum()), int((lost & ~np.concatenate([[False], lost[:-1]])).sum()) if len(lost) else 0, kept))
                n, removed, spans, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                                                  pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                                 names=["key", "n_bytes", "n_removed", "n_spans", "kept"])

    found = marks.where(F.size("found") > 0).select("key", "found").join(single, "key", "full").withColumnRenamed("key", "k")
    joined = texts.join(found, F.col("key") == F.col("k"), "left").select("key", "body", "found", "single")
    return joined.mapInArrow(cut, "key long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("key", key)


def members(p: Passages, wanted: pa.Array) -> np.ndarray:
    """Which parts are in the list of their own document."""
    out = np.zeros(len(p.start), bool)
    edges = np.searchsorted(p.owner, np.arange(len(wanted) + 1))
    for i in range(len(wanted)):
        if edges[i] < edges[i + 1] and wanted[i].is_valid and len(wanted[i]):
            own = slice(edges[i], edges[i + 1])
            out[own] = np.isin(p.part[own], wanted[i].values.to_numpy())
    return out


def spread(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All whole numbers from each first to its last."""
    n = last - first + 1
    return np.repeat(first - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
