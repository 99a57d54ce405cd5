"""Near duplicates and repeated passages against brute force."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from propwatch.llm import repeats, simhash
from propwatch.llm.components import components


def test_walk_finds_all_close_values():
    draws = np.random.default_rng(1)
    base = draws.integers(0, 2**64, 40, np.uint64)
    values = np.unique(np.concatenate([base] + [base ^ np.uint64(1 << int(b)) for b in draws.integers(0, 64, 60)]))
    links = {tuple(sorted(p)) for p in simhash.walk(values, 2).T.tolist()}
    close = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values) <= 2, 1))
    assert links == {tuple(p) for p in close.tolist()}


def test_divided_subtrees_keep_all_links(spark):
    draws = random.Random(2)
    start = draws.getrandbits(63)
    chain = [start]
    for _ in range(300):  # each value is one or two bits from the one before
        chain.append(chain[-1] ^ (1 << draws.randrange(63)) ^ (draws.random() < .5) * (1 << draws.randrange(63)))
    prints = spark.createDataFrame([(x,) for x in set(chain)], "fingerprint long")
    parts = components(simhash.link_fingerprints(prints, subtree=16)).collect()
    assert {r.node for r in parts} == set(chain) and {r.component for r in parts} == {min(chain)}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(200, 200), (301, 300), (300, 301)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)} | {300: 300, 301: 300}


def test_odd_documents(odd_documents, no_documents):
    got = defaultdict(set)
    for r in simhash.near_duplicates(odd_documents).collect():
        got[r.doc_id].add(r.component_id)
    assert got[1] == got[2] == {1} and got[3] == got[4] == got[5] == {3} and got[9] == {9}
    kept = sorted(r.doc_id or 0 for r in simhash.keep_one(odd_documents).collect())
    assert kept.count(1) == 1 and 2 not in kept and 4 not in kept and 0 in kept
    assert simhash.near_duplicates(no_documents).count() == simhash.keep_one(no_documents).count() == 0


def without_repeats(texts, length=50):
    """Every text's size, removed bytes, removed runs and remaining bytes, found by looking up every string."""
    first, want = {}, {}
    for i, text in sorted(texts.items()):
        body = (text or "").encode()
        for k in range(len(body) - length + 1):
            first.setdefault(body[k:k + length], i)
        gone = {k + d for k in range(len(body) - length + 1) if first[body[k:k + length]] < i for d in range(length)}
        want[i] = len(body), len(gone), sum(k - 1 not in gone for k in gone), bytes(b for k, b in enumerate(body) if k not in gone)
    return want


@pytest.mark.parametrize("sample", [0.0, 1.0])
def test_repeats_equal_brute_force(spark, sample):
    draws = random.Random(3)
    passages = ["".join(draws.choices("abcdé ", k=draws.randrange(30, 200))) for _ in range(12)]
    texts = {i: "".join(draws.choices(passages, k=3)) + str(i) for i in range(1, 40)} | {50: "", 51: None, 52: "ab" * 400, 53: "ab" * 300}
    rows = repeats.remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), sample=sample).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == without_repeats(texts)


def test_common_passage_is_spread_over_buckets(spark):
    draws = random.Random(5)
    word = lambda n: "".join(draws.choices("abcdefgh", k=n))
    common, short = word(400), word(60)
    rows = [(i, word(20) + common + word(20) if i % 2 else word(70) + short + word(70)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    texts = table.select(F.col("doc_id").alias("key"), F.col("text").cast("binary").alias("body"))
    parts, _ = repeats.choose_splitters(texts, 50, 8, 1.0)
    assert len({tuple(x) for x in zip(*parts)}) == 7
    got = repeats.remove_repeats(table, sample=1.0).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == without_repeats(dict(rows))


def test_buckets_follow_the_order_of_rows():
    draws = np.random.default_rng(8)
    rows = [draws.integers(0, 4, 500) for _ in range(3)]
    splitters = sorted(zip(*(draws.integers(0, 4, 20) for _ in range(3))))
    want = [sum(s < row for s in splitters) for row in zip(*rows)]
    assert repeats.bucket_of(rows, [np.array(c) for c in zip(*splitters)]).tolist() == want


def test_repeats_of_odd_documents(odd_documents, no_documents):
    rows = repeats.remove_repeats(odd_documents).collect()
    assert len(rows) == odd_documents.count() and all(r.n_removed == r.n_bytes for r in rows if r.doc_id == 2)
    assert repeats.remove_repeats(no_documents).count() == 0
