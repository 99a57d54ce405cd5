"""Scores texts with a hidden Markov model over words.

Every word of a text is drawn from one of a few latent states, each with its own word frequencies, and the
states follow each other by learned odds. Baum-Welch learns both: in each round Spark tasks run the forward
and backward recursions over their documents and count how often each state wrote each word; these counts,
summed over all tasks, are the next round's model. The scaled forward recursion then gives the exact
likelihood of whole texts.

The vocabulary has no limit. No task and no driver ever holds it: documents are kept in blocks, and a block
gets the figures of its own words by a join. A state's frequencies are smoothed by adding one to every
count, the unknown word included, so that states without any preference give the unigram score. Words seen
fewer than ``INFORMATIVE`` times in training say nothing reliable about the state: they have the same
frequency in all of them."""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propwatch.llm.common import text_blocks, text_or_empty, written, written_by_block

INFORMATIVE = 20
BLOCK_BYTES = 16 << 20
STRETCH = 256  # training reads documents in stretches of so many words
LANES = 1500  # stretches that are read side by side
END = b""  # closes every text

BLOCKS = ("block long, doc_id array<long>, held_out array<boolean>, sizes array<int>, tokens array<int>, "
          "words array<binary>, counts array<long>")


def word_blocks(batches):
    """Documents as arrays of word numbers, each block with its own word list and training counts."""
    for block, rows in text_blocks(batches, BLOCK_BYTES):
        number = defaultdict(count().__next__)
        texts = [np.fromiter(map(number.__getitem__, [*(t or "").encode().lower().split(), END]), np.int32)
                 for t in rows.column("text").to_pylist()]
        held = rows.column("held_out").to_pylist()
        taught = np.concatenate([np.empty(0, np.int32), *[t for t, h in zip(texts, held) if not h]])
        arrays = [rows.column("doc_id").to_pylist(), held, [len(t) for t in texts], np.concatenate(texts), list(number),
                  np.bincount(taught, minlength=len(number))]
        kinds = [pa.int64(), pa.bool_(), pa.int32(), pa.int32(), pa.binary(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([block]), *[pa.array([a], pa.list_(k)) for a, k in zip(arrays, kinds)]],
            names=["block", "doc_id", "held_out", "sizes", "tokens", "words", "counts"])


class States:
    """Start and transition odds of the latent states, and how many informative words each wrote."""

    def __init__(self, n: int, start=None, moves=None, sums=None):
        self.start = np.full(n, 1 / n) if start is None else start
        self.moves = np.eye(n) * 0.9 + 0.1 / n if moves is None else moves
        self.sums = np.ones(n) if sums is None else sums

    def odds(self, counts: np.ndarray, written_by: np.ndarray) -> np.ndarray:
        """How much likelier each state writes a word than the unigram model does; last row: any other word."""
        likelier = (self.sums.sum() * written_by / self.sums + 1) / (counts[:, None] + 1)
        return np.vstack([likelier, np.ones(len(self.start))])


class Lanes:
    """Token sequences side by side, longest first: at step t the first ``alive[t]`` still have a token."""

    def __init__(self, tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        self.order = np.argsort(-sizes, kind="stable")
        self.tokens, self.starts = tokens, starts[self.order]
        steps = np.arange(sizes.max(initial=0))
        self.alive = np.searchsorted(-sizes[self.order], -steps, "left")

    def at(self, t: int) -> np.ndarray:
        return self.tokens[self.starts[:self.alive[t]] + t]


def forward(lanes: Lanes, odds: np.ndarray, states: States, keep: bool = False) -> tuple[np.ndarray, list, list]:
    """log10 of each sequence's likelihood over the unigram one, in the order given; with ``keep`` also the
    scaled state weights and scales of every step."""
    total = np.zeros(len(lanes.order))
    weights, scales = [], []
    now = np.tile(states.start, (len(total), 1))
    for t, m in enumerate(lanes.alive):
        now = (now[:m] @ states.moves if t else now) * odds[lanes.at(t)]
        scale = now.sum(axis=1)
        now /= scale[:, None]
        total[:m] += np.log10(scale)
        if keep:
            weights.append(now)
            scales.append(scale)
    out = np.empty_like(total)
    out[lanes.order] = total
    return out, weights, scales


def expected_counts(lanes: Lanes, odds: np.ndarray, states: States) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each state is expected to write each word, to follow each state, and to come first."""
    _, weights, scales = forward(lanes, odds, states, keep=True)
    moves = np.zeros_like(states.moves)
    later = np.ones_like(weights[0])
    tokens = [lanes.at(t) for t in range(len(weights))]
    for t in range(len(weights) - 1, -1, -1):
        m = lanes.alive[t]
        before = later[:m] * (odds[tokens[t]] / scales[t][:, None])
        weights[t] = weights[t] * later[:m]
        if t:
            moves += weights[t - 1][:m].T @ before
            later[:m] = before @ states.moves.T
    flat, shares = np.concatenate(tokens), np.concatenate(weights)
    by_word = np.stack([np.bincount(flat, shares[:, k], len(odds)) for k in range(shares.shape[1])], axis=1)
    return by_word, moves * states.moves, weights[0].sum(axis=0)


def score_documents(documents: DataFrame, held_out: Column, key: str = "doc_id", states: int = 8,
                    rounds: int = 4) -> DataFrame:
    """Learn from the documents that aren't ``held_out`` and score all of them, one result row per row.

    A text (null: empty) is its words, A-Z in lower case, and one end mark. Columns: ``doc_id``, ``held_out``
    (null: false), ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability by unigrams with one added to every count) and ``score`` (by this model). Repeated rows are
    scored, and learned from, each time; other columns are ignored. Without training documents every word is
    unknown and both scores are 0."""
    docs = documents.select(F.col(key).cast("long").alias("doc_id"), text_or_empty().alias("text"),
                            F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = written_by_block(docs.mapInArrow(word_blocks, BLOCKS), "markov-blocks")
    words = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w")).select(
        "block", "place", F.col("w.words").alias("word"), F.col("w.counts").alias("count"),
        F.monotonically_increasing_id().alias("own"))
    blocks = blocks.drop("words", "counts").groupBy("block")
    same, informs = Window.partitionBy("word"), F.col("count") >= INFORMATIVE  # a word has one row per block
    entries = written(words.withColumns({"count": F.sum("count").over(same), "id": F.min("own").over(same)}).where(
        "count > 0").select("block", "place", "count", (F.col("own") == F.col("id")).alias("first"),
                            F.when(informs, F.col("id")).alias("id"), F.when(informs, F.xxhash64("word")).alias("draw")),
        "markov-entries")
    all_tokens, distinct = entries.where("first").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    informative = written_by_block(entries.where("id IS NOT NULL").select("block", "place", "count", "id").repartition(
        buckets, "id"), "markov-informative", "id")

    names = [f"n{k}" for k in range(states)]
    draws = [F.pmod(F.xxhash64("draw", F.lit(k)), F.lit(1000)) + 100 for k in range(states)]
    model = entries.where("first AND id IS NOT NULL").select(
        "id", *[(F.col("count") * d / sum(draws)).cast("float").alias(n) for d, n in zip(draws, names)])
    latent = States(states)

    def totals() -> np.ndarray:
        return np.array([v or 1.0 for v in model.where("id >= 0").agg(*[F.sum(n) for n in names]).first()])

    def told_by(model: DataFrame) -> DataFrame:
        """Every block's informative words, with how often each state writes them."""
        return informative.join(model.select("id", F.array(*names).alias("shares")).hint("merge"), "id")

    def own_odds(blocks: pa.Table, entries: pa.Table, latent: States) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The block's tokens as rows of its odds table, that table, and the entry behind each row."""
        tokens = blocks.column("tokens").combine_chunks().flatten().to_numpy()
        shares = entries.column("shares").combine_chunks()
        told = np.flatnonzero(shares.is_valid().to_numpy(zero_copy_only=False))
        row = np.full(tokens.max() + 1, len(told))
        row[entries.column("place").to_numpy()[told]] = np.arange(len(told))
        shares = shares.flatten().to_numpy().reshape(-1, states).astype(float)
        return row[tokens], latent.odds(entries.column("count").to_numpy()[told], shares), told

    def learn(latent: States):
        def run(blocks: pa.Table, entries: pa.Table) -> pa.Table:
            tokens, odds, told = own_odds(blocks, entries, latent)
            sizes = blocks.column("sizes").combine_chunks().flatten().to_numpy()
            held = blocks.column("held_out").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            begins = np.cumsum(sizes) - sizes
            starts = np.concatenate([np.empty(0, int), *[np.arange(b, b + n, STRETCH) for b, n in
                                                         zip(begins[~held], sizes[~held])]])
            ends = np.repeat((begins + sizes)[~held], -(-sizes[~held] // STRETCH))
            by_word, moves, first = np.zeros_like(odds), np.zeros_like(latent.moves), np.zeros_like(latent.start)
            for i in range(0, len(starts), LANES):
                some = slice(i, i + LANES)
                found = expected_counts(Lanes(tokens, starts[some], np.minimum(ends[some] - starts[some], STRETCH)),
                                        odds, latent)
                by_word, moves, first = by_word + found[0], moves + found[1], first + found[2]
            ids = np.concatenate([entries.column("id").to_numpy()[told], -1 - np.arange(states + 1)])
            rows = np.vstack([by_word[:-1], moves, first])
            return pa.table([pa.array(ids), *[pa.array(c, pa.float32()) for c in rows.T]], names=["id", *names])
        return run

    def score(latent: States):
        def run(blocks: pa.Table, entries: pa.Table) -> pa.Table:
            whole = blocks.column("tokens").combine_chunks().flatten().to_numpy()
            seen = np.zeros(whole.max() + 1, np.int64)
            seen[entries.column("place").to_numpy()] = entries.column("count").to_numpy()
            sizes = blocks.column("sizes").combine_chunks().flatten().to_numpy()
            begins = np.cumsum(sizes) - sizes
            base = np.add.reduceat(np.log10((seen + 1) / (all_tokens + distinct + 1))[whole], begins)
            known = np.add.reduceat((seen > 0).astype(np.int64)[whole], begins)
            tokens, odds, _ = own_odds(blocks, entries, latent)
            gain = forward(Lanes(tokens, begins, sizes), odds, latent)[0]
            return pa.table({
                "doc_id": blocks.column("doc_id").combine_chunks().flatten(),
                "held_out": blocks.column("held_out").combine_chunks().flatten(), "n_tokens": sizes.astype(np.int64),
                "n_known": known, "train_tokens": np.full(len(sizes), all_tokens), "base_score": base, "score": base + gain})
        return run

    for _ in range(rounds):
        latent.sums = totals()
        told = told_by(model).groupBy("block")
        counts = blocks.cogroup(told).applyInArrow(
            learn(latent), ", ".join(["id long", *[f"{n} float" for n in names]]))
        model = written(counts.groupBy("id").agg(*[F.sum(n).cast("float").alias(n) for n in names]), "markov-model")
        odds = {r.id: np.array(r[1:]) for r in model.where("id < 0").collect()}
        if odds and odds[-1 - states].sum() > 0:
            moves = np.stack([odds[-1 - k] for k in range(states)]) + 1e-9
            latent = States(states, odds[-1 - states] / odds[-1 - states].sum(), moves / moves.sum(axis=1, keepdims=True))
    latent.sums = totals()
    told = told_by(model)
    rest = entries.where("id IS NULL").select("id", "block", "place", "count", F.lit(None).cast("array<float>").alias("shares"))
    return blocks.cogroup(told.unionByName(rest).groupBy("block")).applyInArrow(
        score(latent), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                       "base_score double, score double")
