"""Whitening: the exact polynomial and its roots, and whole results against a plain eigenvalue routine."""

import math

import numpy as np
from pyspark.sql import functions as F

from propwatch.llm import whitening as wh


def test_products_of_large_numbers_are_exact():
    draws = np.random.default_rng(2)
    for size in (10, 2 ** 30, 2 ** 60):
        x = draws.integers(-size, size, (5000, 3))
        assert (wh.exact_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_polynomial_and_roots(spark):
    # A matrix with the roots 7, 7, 3, 3, 3 and 0, turned so that no entry tells them.
    turn = np.array([[1, 2, 3, 4, 5, 6], [2, -1, 4, -3, 6, -5], [3, -4, -1, 2, 7, 8], [1, 1, -1, 1, 0, 2], [0, 1, 1, 5, 1, 1],
                     [2, 0, 0, 1, 1, 3]], object)
    whole = turn.T @ turn
    expected = np.poly(whole.astype(float))[::-1]
    assert np.allclose(np.array(wh.characteristic_polynomial(spark, whole), float), expected, rtol=1e-6)
    roots = np.array(wh.largest_roots(wh.characteristic_polynomial(spark, whole), 6), float) / 2 ** wh.FINE
    assert np.allclose(roots, np.linalg.eigvalsh(whole.astype(float))[::-1], rtol=1e-9)
    # (x - 7)^2 (x - 3)^3 x
    product = [0, -1323, 1701, -846, 202, -23, 1]
    assert wh.largest_roots(product, 8) == [7 << wh.FINE] * 2 + [3 << wh.FINE] * 3


def by_numpy(vectors, k):
    x = np.floor(1024 * vectors.astype(float)) + 100000
    centred = x - x.mean(axis=0)
    sizes, ways = np.linalg.eigh(centred.T @ centred / len(x))
    deviation = [int(sum(int(v) ** 2 for v in row)) for row in (len(x) * x - x.sum(axis=0)).astype(np.int64)]
    return deviation, centred @ ways[:, ::-1][:, :k] / np.sqrt(sizes[::-1][:k]), sizes[::-1][:k] / sizes.sum()


def test_whitened_equals_plain_version(spark):
    vectors = np.random.default_rng(4).normal(size=(700, 12)) * np.linspace(0.2, 1, 12)
    odd = [(900, None), (901, []), (902, [1.0]), (903, [float("nan")] * 12), (904, [None] + [0.0] * 11), (905, [1e300] * 12)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("n", F.lit("clash")).repartition(3)
    got = wh.whiten(table).toPandas().sort_values(["component", "vec_id"])
    deviation, whitened, explained = by_numpy(vectors, 8)
    assert got.vec_id.tolist() == list(range(700)) * 8 and set(got.n) == {700}
    for c, rows in got.groupby("component"):
        assert [int(d) for d in rows.deviation] == deviation
        sign = math.copysign(1, rows.whitened.iloc[0] * whitened[0, c - 1])
        assert np.allclose(rows.whitened * sign, whitened[:, c - 1], atol=1e-8)
        assert np.allclose(rows.explained, explained[c - 1])
    assert got.identity_error.nunique() == 1 and got.identity_error.iloc[0] < 1e-12


def test_repeated_and_missing_components(spark):
    corners = [(i, [float(x), float(y), float(z), 5.0]) for i, (x, y, z) in enumerate(
        (x, y, z) for x in (-1, 1) for y in (-1, 1) for z in (-1, 1))]
    cube = spark.createDataFrame(corners * 2, "vec_id long, embedding array<float>")
    got = wh.whiten(cube).toPandas()
    wide = got.pivot_table(index="vec_id", columns="component", values="whitened").to_numpy()
    assert wide.shape == (8, 3) and np.allclose(wide.T @ wide / 8, np.eye(3)) and len(got) == 48
    assert np.allclose(got.explained, 1 / 3)
    assert wh.whiten(cube.where("vec_id = 0")).count() == 0 and wh.whiten(cube.limit(0)).count() == 0


def test_large_entries(spark):
    rows = [(i, [v, -v / 3]) for i, v in enumerate([1e12, -3e12, 5e11, 7.0, 2e13])]
    got = wh.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=1).toPandas()
    steps = np.array([[math.floor(1024 * x) for x in v] for _, v in rows], object)
    assert [int(d) for d in got.sort_values("vec_id").deviation] == [
        sum(v * v for v in row) for row in 5 * steps - steps.sum(axis=0)]
    assert math.isclose((got.whitened ** 2).mean(), 1, rel_tol=1e-9)
