"""Whitens vectors along the principal components of their covariance, found exactly.

Entries are rounded down to steps of 1/1024, so that the scatter matrix of all vectors is a matrix of whole
numbers and sums are exact in any order. Its characteristic polynomial comes without rounding too: Spark tasks
reduce the matrix to Hessenberg form modulo one prime each, and the Chinese remainder theorem joins the
residues. All roots are real, so the sign changes of the shifted polynomial tell exactly how many lie above a
number; bisection isolates the largest ones to any precision. The component of a root is the null space of the
matrix less that root, by inverse iteration in long decimals.

Only sums over all vectors reach the driver: a matrix as wide as one vector, and its polynomial."""

from __future__ import annotations

from decimal import Decimal, localcontext
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STEPS = 1024
LARGEST = 2.0 ** 52  # entries from here on have no exact place in 64 bits
LIMB = 20  # bits of a number that float products of 4096 rows keep exactly
FINE = 64  # bits after the point in roots
DIGITS = 90


def steps(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of one width as whole steps."""
    return np.floor(vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width) * STEPS).astype(np.int64)


def exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` without rounding or overflow, as Python numbers."""
    total = np.zeros((x.shape[1],) * 2, object)
    for i in range(0, len(x), 4096):
        rest, limbs = x[i:i + 4096], []
        while rest.any():
            low = (rest + (1 << LIMB - 1) & (1 << LIMB) - 1) - (1 << LIMB - 1)
            limbs.append(low.astype(float))
            rest = rest - low >> LIMB
        for a, left in enumerate(limbs):
            for b, right in enumerate(limbs):
                total += (left.T @ right).astype(np.int64).astype(object) << LIMB * (a + b)
    return total


def scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors of the most usual width, the sum of their steps, and the whole-number matrix that is
    the squared number of vectors times their covariance."""

    def add_up(batches):
        sums: dict[int, list] = {}
        for batch in batches:
            widths = pc.list_value_length(batch.column("v"))
            for w in pc.unique(widths).to_pylist():
                x = steps(batch.column("v").filter(pc.equal(widths, w)), w)
                n, total, products = sums.get(w, (0, 0, 0))
                sums[w] = n + len(x), total + x.astype(object).sum(axis=0), products + exact_products(x)
        for w, (n, total, products) in sums.items():
            yield pa.RecordBatch.from_pydict({
                "width": [w] * w, "row": list(range(w)), "n": [n] * w,
                "sums": [" ".join(map(str, [t, *r])) for t, r in zip(total, products)]})

    def merge(rows: pa.Table) -> pa.Table:
        numbers = sum(np.array([*map(int, s.split(" "))], object) for s in rows.column("sums").to_pylist())
        return pa.table({"width": rows.column("width")[:1], "row": rows.column("row")[:1], "n": [pc.sum(rows.column("n")).as_py()],
                         "sums": [" ".join(map(str, numbers))]})

    shape = "width long, row long, n long, sums string"
    rows = vectors.mapInArrow(add_up, shape).groupBy("width", "row").applyInArrow(merge, shape).collect()
    if not rows:
        return 0, np.zeros(0, object), np.zeros((0, 0), object)
    n, width = max((r.n, r.width) for r in rows)
    table = np.array([[*map(int, r.sums.split(" "))] for r in sorted(rows, key=lambda r: r.row) if r.width == width], object)
    total = table[:, 0]
    return n, total, n * table[:, 1:] - np.outer(total, total)


def primes(below: int = 1 << 31):
    """Primes from ``below`` downwards; the three bases prove every number under 4,759,123,141."""
    for n in range(below - 1, 61, -2):
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        if all(pow(a, odd, n) == 1 or any(pow(a, odd << t, n) == n - 1 for t in range(twos)) for a in (2, 7, 61)):
            yield n


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """The characteristic polynomial's coefficients modulo a prime below 2**31, lowest power first."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(d - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        swap = [k + 1, k + 1 + below[0]]
        h[swap] = h[swap[::-1]]
        h[:, swap] = h[:, swap[::-1]]
        u = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - u[:, None] * h[k + 1]) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * u % p).sum(axis=1)) % p
    leading = np.zeros((d + 1, d + 1), np.int64)  # polynomials of the leading blocks
    leading[0, 0] = 1
    chain = np.ones(0, np.int64)  # products of the entries below the diagonal, up to the current column
    for k in range(d):
        if k:
            chain = np.append(chain, 1) * h[k, k - 1] % p
        weights = np.append(h[:k, k] * chain % p, h[k, k])
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - (weights[:, None] * leading[:k + 1] % p).sum(axis=0)) % p
    return leading[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients, lowest power first, of a positive semidefinite matrix of whole numbers."""
    d, mean = len(matrix), -(-int(np.trace(matrix)) // len(matrix))
    largest = max(comb(d, k) * mean ** k for k in range(d + 1))  # for a given trace, equal roots give the most
    chosen, product = [], 1
    for p in primes():
        if product > 2 * largest:
            break
        chosen.append(p)
        product *= p

    def reduce(batches):
        for batch in batches:
            ps = batch.column("p").to_pylist()
            yield pa.RecordBatch.from_pydict({"p": ps, "residues": [polynomial_modulo(matrix, p).tolist() for p in ps]})

    tasks = min(len(chosen), 4 * spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in chosen], "p long").repartition(tasks).mapInArrow(
        reduce, "p long, residues array<long>").collect()
    units = [(product // r.p) * pow(product // r.p, -1, r.p) for r in rows]
    joined = [sum(r.residues[k] * u for r, u in zip(rows, units)) % product for k in range(d + 1)]
    return [c - product if 2 * c > product else c for c in joined]


def largest_roots(coefficients: list[int], k: int) -> list[int]:
    """The ``k`` largest positive roots, repeated ones included, in units of 2**-FINE, rounded up.

    All roots must be real and none negative. There can be fewer than ``k``."""
    d = len(coefficients) - 1
    fine = [c << FINE * (d - i) for i, c in enumerate(coefficients)]

    @cache
    def above(a: int) -> int:
        """Roots above ``a``: the sign changes of the polynomial shifted by ``a``."""
        c = np.array([c * a ** i for i, c in enumerate(fine)][::-1] if a else fine, object)
        for i in range(d + 1 if a else 0):
            c[:d + 1 - i] = np.add.accumulate(c[:d + 1 - i])
        signs = [x > 0 for x in c if x]
        return sum(x != y for x, y in zip(signs, signs[1:]))

    def sign(a: int) -> int:
        value = 0
        for c in reversed(fine):
            value = value * a + c
        return (value > 0) - (value < 0)

    roots, top = [], -coefficients[d - 1] << FINE if d else 0  # no root exceeds their sum
    for j in range(1, min(k, above(0)) + 1):
        low, high = 0, top
        while high - low > 1 and above(low) - above(high) > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if above(middle) >= j else (low, middle)
        end = sign(high)
        while high - low > 1 and end:
            middle = (low + high) // 2
            side = sign(middle)
            low, high, end = (low, middle, side) if side in (0, end) else (middle, high, end)
        roots.append(high)
    return roots


def null_vectors(matrix: np.ndarray, root: int, count: int) -> list[list[float]]:
    """``count`` orthogonal unit vectors that the matrix stretches by ``root`` units of 2**-FINE."""
    with localcontext() as context:
        context.prec = DIGITS + len(str(root))
        d = len(matrix)
        a = np.array([[Decimal(int(x)) for x in row] for row in matrix], object)
        a[np.arange(d), np.arange(d)] -= Decimal(root) / (1 << FINE)
        order = np.arange(d)
        for k in range(d):
            best = k + int(np.argmax(np.abs(a[k:, k])))
            a[[k, best]], order[[k, best]] = a[[best, k]], order[[best, k]]
            a[k, k] = a[k, k] or Decimal(10) ** -DIGITS
            a[k + 1:, k] /= a[k, k]
            a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])
        found: list[np.ndarray] = []
        for i in range(count):
            v = np.array([Decimal(int(x)) for x in np.random.default_rng([i, d]).integers(1, 1000, d)], object)
            for _ in range(3):
                v = v[order]
                for k in range(1, d):
                    v[k] -= a[k, :k] @ v[:k]
                for k in range(d - 1, -1, -1):
                    v[k] = (v[k] - a[k, k + 1:] @ v[k + 1:]) / a[k, k]
                for other in found:
                    v = v - other * (v @ other)
                v = v / (v @ v).sqrt()
            found.append(v)
        return [v.astype(float).tolist() for v in found]


def components(spark: SparkSession, matrix: np.ndarray, k: int) -> tuple[list[float], np.ndarray, float]:
    """Of the ``k`` largest roots above 0: their shares of the trace, the vectors that whiten centred steps times
    the number of vectors, and how far the whitened covariance is from the identity."""
    if not len(matrix) or not np.trace(matrix):
        return [], np.zeros((len(matrix), 0)), 0.0
    roots = largest_roots(characteristic_polynomial(spark, matrix), k)
    groups: list[list[int]] = []
    for r in roots:  # repeated roots share a space, whose vectors are chosen together
        if groups and groups[-1][0] - r <= 2:
            groups[-1][1] += 1
        else:
            groups.append([r, 1])

    def solve(batches):
        for batch in batches:
            rows = batch.to_pylist()
            yield pa.RecordBatch.from_pydict({**batch.to_pydict(), "vectors": [
                null_vectors(matrix, int(r["root"]), r["count"]) for r in rows]})

    rows = spark.createDataFrame([(str(r), n) for r, n in groups], "root string, count long").repartition(len(groups)).mapInArrow(
        solve, "root string, count long, vectors array<array<double>>").collect()
    vectors = np.array([v for r in sorted(rows, key=lambda r: -int(r.root)) for v in r.vectors]).T
    with localcontext() as context:
        context.prec = DIGITS
        sizes = [Decimal(r) / (1 << FINE) for r in roots]
        weights = vectors / np.array([float(s.sqrt()) for s in sizes])
        exact = np.array([[Decimal(w) for w in row] for row in weights.tolist()], object)
        covariance = exact.T @ (np.array([[Decimal(int(x)) for x in row] for row in matrix], object) @ exact)
        error = float(np.abs(covariance - np.eye(len(roots), dtype=int)).max())
        return [float(s / int(np.trace(matrix))) for s in sizes], weights, error


def whiten(table: DataFrame, k: int = 8, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Every vector's coordinates along the ``k`` strongest components, each with variance 1 over all vectors.

    One row per vector and ``component`` (from 1): ``vec_id``; ``n``, the number of vectors; ``deviation``, the
    squared distance from the mean in steps, times ``n`` squared; ``whitened``; ``explained``, the component's share
    of the variance; and ``identity_error``. Left out are vectors that are null, empty, of another width than
    most, or hold null, non-finite or enormous numbers (2**52 or more). Repeated rows count each time; other columns are
    ignored. Directions without any spread are no components, so there can be fewer than ``k``, or no rows."""
    spark = table.sparkSession
    good = table.select(F.col(key).cast("long").alias("vec_id"), F.col(column).cast("array<double>").alias("v")).where(
        (F.size("v") > 0) & F.forall("v", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False))))
    n, total, matrix = scatter(good.select("v"))
    explained, weights, error = components(spark, matrix, k)
    found, width = len(explained), len(matrix)
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"

    def project(batches):
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch.column("v")), width))
            x = steps(batch.column("v"), width)
            farthest = n * int(np.abs(x).max(initial=0)) + max(map(abs, total))
            exact = np.int64 if farthest ** 2 * width < 1 << 62 else object
            apart = x.astype(exact) * n - total.astype(exact)
            deviation = pa.array([Decimal(int(s)) for s in (apart * apart).sum(axis=1)], pa.decimal128(38, 0))
            again = np.repeat(np.arange(len(x)), found)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(again), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(again), n)), deviation.take(again), pa.array((apart.astype(float) @ weights).ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(len(again), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return good.mapInArrow(project, schema) if found else spark.createDataFrame([], schema)
