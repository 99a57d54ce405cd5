"""The hidden Markov model against sums over all state paths, and on texts held out from training."""

import math
from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from propwatch.llm import hidden_markov as hm


def by_all_paths(tokens, odds, states):
    """Likelihood, and expected counts per (word, state) and (state, next state), path by path."""
    n = len(states.start)
    total, words, moves = 0.0, np.zeros_like(odds), np.zeros((n, n))
    for path in product(range(n), repeat=len(tokens)):
        p = states.start[path[0]]
        for t, k in enumerate(path):
            p *= odds[tokens[t], k] * (states.moves[path[t - 1], k] if t else 1)
        total += p
        for t, k in enumerate(path):
            words[tokens[t], k] += p
            if t:
                moves[path[t - 1], k] += p
    return total, words / total, moves / total


def test_recursions_equal_sums_over_paths():
    draws = np.random.default_rng(3)
    moves = draws.dirichlet(np.ones(3), 3)
    states = hm.States(3, draws.dirichlet(np.ones(3)), moves)
    odds = draws.uniform(0.1, 3, (5, 3))
    sequences = [draws.integers(0, 5, n) for n in (4, 1, 6, 4)]
    sizes = np.array([len(s) for s in sequences])
    lanes = hm.Lanes(np.concatenate(sequences), np.cumsum(sizes) - sizes, sizes)
    plain = [by_all_paths(s, odds, states) for s in sequences]
    assert np.allclose(hm.forward(lanes, odds, states)[0], [math.log10(p[0]) for p in plain])
    by_word, followed, first = hm.expected_counts(lanes, odds, states)
    assert np.allclose(by_word, sum(p[1] for p in plain)) and np.allclose(followed, sum(p[2] for p in plain))
    assert math.isclose(first.sum(), len(sequences))


def two_tongues(n):
    """Documents made up for the test, each in one of two invented languages."""
    draws = np.random.default_rng(1)
    return [(i, " ".join(f"{'ab'[i % 2]}{w}" for w in draws.geometric(0.1, 40)), "clash") for i in range(n)]


def test_states_help_on_held_out_texts(spark):
    rows = two_tongues(400)
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(4)
    out = hm.score_documents(documents, F.col("doc_id") % 5 == 0, states=4, rounds=6).toPandas()
    taught = Counter(w for i, text, _ in rows if i % 5 for w in [*text.split(), ""])
    size = sum(taught.values())
    for r in out.itertuples():
        words = [*rows[r.doc_id][1].split(), ""]
        base = sum(math.log10((taught[w] + 1) / (size + len(taught) + 1)) for w in words)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.train_tokens == size
        assert r.n_tokens == 41 and r.n_known == sum(w in taught for w in words) and r.held_out == (r.doc_id % 5 == 0)
    held = out[out.held_out]
    # Knowing the language is worth up to log10(2) a word.
    assert (held.score - held.base_score).sum() / held.n_tokens.sum() > 0.2


def test_probabilities_of_all_words_add_up(spark):
    """The scores of every one-word text, the unknown word's included, are those of a distribution."""
    taught = [(i, t) for i, t in enumerate(["x x x x x x y y y y y y", "x y x y x y z", "x x x x x x x"])]
    asked = [(100, ""), (101, "x"), (102, "y"), (103, "z"), (104, "never-seen")]
    documents = spark.createDataFrame(taught + asked, "doc_id long, text string")
    score = {r.doc_id: r.score for r in hm.score_documents(documents, F.col("doc_id") >= 100, states=2).collect()}
    first_is_end = 10 ** score[100]
    assert 0 < first_is_end < 1 and sum(10 ** score[i] for i in range(101, 105)) < 1 - first_is_end
    assert score[104] < score[103] < score[101]


def test_odd_rows_have_scores(spark, odd_documents, no_documents):
    out = hm.score_documents(odd_documents, F.col("doc_id") == 1).toPandas()
    assert len(out) == odd_documents.count() and out.score.notna().all()
    assert out[out.doc_id == 3].n_tokens.tolist() == [1] and not out[out.doc_id.isna()].held_out.any()
    everything_held_out = hm.score_documents(odd_documents, F.lit(True)).toPandas()
    assert (everything_held_out.score.abs() < 1e-12).all() and (everything_held_out.n_known == 0).all()
    assert hm.score_documents(no_documents, F.lit(False)).count() == 0
