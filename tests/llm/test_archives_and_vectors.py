"""Archives read back as written; nearest vectors against brute force."""

import io

import numpy as np
import zstandard
from pyspark.sql import functions as F

from propwatch.llm import neighbours, warc


def test_archives_round_trip(spark, scratch):
    big = "é" * 800
    rows = [(1, "http://a/", big), (2, None, big), (3, "http://b/ c", "small"), (4, "u", "small"), (5, "u", None), (6, "u", big + "!")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_archives(pages, scratch)
    got = {r.record_id: r for r in warc.read_records(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 2), **{i: ("response", None) for i in range(2, 7)}}
    assert all(bytes(got[i].payload).decode() == (html or "") for i, _, html in rows if i != 1)
    assert got[1].payload_bytes == 1600 and got[1].payload_digest == got[2].payload_digest
    assert [r.record_id for r in warc.read_records(index.where("record_id = 4")).collect()] == [4]
    assert warc.read_records(warc.write_archives(pages.limit(0), scratch)).count() == 0
    # Any Zstandard reader can unpack a whole archive; it skips the seek table.
    path = index.first().archive.removeprefix("file:")
    with open(path, "rb") as f:
        data = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(f.read()), read_across_frames=True).read()
    assert data.startswith(b"WARC/1.1\r\n")


def test_hilbert_neighbours_are_adjacent():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = cells[np.argsort(neighbours.hilbert_keys(cells, bits=3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 128)
    draws = np.random.default_rng(8)
    centres = draws.normal(size=(60, 16))
    vectors = centres[np.arange(3000) % 60] + 0.05 * draws.normal(size=(3000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [1.0]), (None, [1.0] * 16), (5080, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    got: dict = {}
    for r in neighbours.nearest(table).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id, r.score
    assert set(got) == set(range(0, 3000, 20))
    hits = 0
    for i, found in got.items():
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        hits += len(set(np.argsort(-scores)[:20].tolist()) & {v for v, _ in found.values()})
        assert all(abs(s - scores[v]) < 1e-9 for v, s in found.values())
    assert hits / (20 * len(got)) >= 0.9
    assert neighbours.nearest(table.limit(0)).count() == 0


def test_windows_find_neighbours_without_structure(spark):
    """Vectors in random directions: the curves still produce the result, by wide windows."""
    vectors = np.random.default_rng(4).normal(size=(2000, 32))
    used, width = neighbours.choose_window(vectors, 10, 8, 20, 0.95)
    assert used >= 2 and width < 10
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    vectors = vectors.astype(np.float32).astype(float)
    scores = vectors[::20] @ vectors.T
    scores[np.arange(100), np.arange(0, 2000, 20)] = -np.inf
    true = np.argsort(-scores, axis=1)[:, :20]
    for exact, least in (False, 0.9), (True, 1.0):
        got = neighbours.nearest(table, exact=exact).toPandas().sort_values(["query_id", "rank"])
        found = got.vec_id.to_numpy().reshape(100, 20)
        assert np.mean([len(set(a) & set(b)) / 20 for a, b in zip(found, true)]) >= least
        assert (got.score.to_numpy().reshape(100, 20) == np.sort(got.score.to_numpy().reshape(100, 20))[:, ::-1]).all()
    assert (found == true).all()


def test_ties_ranks_and_repeated_keys(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (7, [1.0, 1.0]), (3, [1.0, -1.0]), (9, [1.0, 0.0]), (20, [2.0, 0.0])]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=3).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == [
        (0, 1, 20, 2.0), (0, 2, 3, 1.0), (0, 3, 7, 1.0), (20, 1, 0, 2.0), (20, 2, 3, 2.0), (20, 3, 7, 2.0)]
