"""Whitening of embeddings by exact linear algebra.

Entries become whole numbers, so that the scatter matrix of all vectors is a matrix of
whole numbers, summed up without rounding. Its characteristic polynomial is found exactly:
modulo many primes, each by reduction to Hessenberg form, and put together by the Chinese
remainder theorem. The largest roots are isolated to RELATIVE_BITS bits; all roots are
real, so the sign changes of the shifted polynomial count the roots above any number.
Inverse iteration at each root gives its component.

Spark sums up the vectors, and its tasks share out the primes and the components. The
driver only ever holds matrices of the vectors' length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.sources.sinks import stage

#: An entry c becomes floor(SCALE * c) + SHIFT. The shift is left out until the end.
SCALE, SHIFT = 64, 1_000_000
#: Precision of the roots, and of the fixed-point numbers that components are solved in.
RELATIVE_BITS, FRACTION_BITS = 96, 320
#: Products of numbers of LIMB_BITS bits, summed over BLOCK_ROWS rows, are exact as doubles.
LIMB_BITS, BLOCK_ROWS = 20, 4096
#: Exact sums travel as digits to this base.
DIGIT = 10**18


def _whole_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """vec_id and the numbers of each valid vector, as bytes of the least of two widths."""
    for batch in batches:
        ids, lists = batch.column(0), batch.column(1)
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        flat = lists.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
        first = np.cumsum(sizes) - sizes
        for size in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero(sizes == size)
            cells = np.floor(SCALE * flat[first[rows][:, None] + np.arange(size)])
            good = (np.abs(cells) < 2.0**62).all(axis=1)  # false for NaN too
            rows, cells = rows[good], cells[good].astype(np.int64)
            small = (np.abs(cells) < 2**15).all(axis=1)
            packed = [(c.astype("<i2") if s else c).tobytes() for c, s in zip(cells, small)]
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array([int(size)] * len(rows), pa.int32()), pa.array(packed, pa.binary())], ["vec_id", "size", "cells"])


def _matrix(cells: pa.Array, size: int) -> np.ndarray:
    """The packed vectors as rows of a matrix of 64-bit integers."""
    out = np.empty((len(cells), size), np.int64)
    for k, row in enumerate(cells.to_pylist()):
        out[k] = np.frombuffer(row, "<i2" if len(row) == 2 * size else "<i8")
    return out


def _limbs(x: np.ndarray) -> list[np.ndarray]:
    """``x`` as doubles of at most LIMB_BITS bits each, the lowest first."""
    out = []
    while not out or x.any():
        low = x & ((1 << LIMB_BITS) - 1) if np.abs(x).max(initial=0) >= 1 << LIMB_BITS else x
        out.append(low.astype(np.float64))
        x = (x - low) >> LIMB_BITS
    return out


def exact_scatter(x: np.ndarray) -> np.ndarray:
    """The sum over all rows of the products of their entries, as Python integers."""
    total = np.zeros((x.shape[1],) * 2, object)
    for at in range(0, len(x), BLOCK_ROWS):
        limbs = _limbs(x[at : at + BLOCK_ROWS])
        for i, a in enumerate(limbs):
            for j, b in enumerate(limbs):
                total += (a.T @ b).astype(np.int64).astype(object) << (LIMB_BITS * (i + j))
    return total


def _spread(spark: SparkSession, n: int, work: Callable[[int], list]) -> list[list]:
    """``work(0)`` to ``work(n - 1)``, each in a task's hands; results are lists of numbers of any size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ks = batch.column(0).to_pylist()
            results = [",".join(map(str, work(k))) for k in ks]
            yield pa.RecordBatch.from_arrays([pa.array(ks, pa.int64()), pa.array(results, pa.string())], ["k", "numbers"])

    tasks = min(n, spark.sparkContext.defaultParallelism)
    found = spark.range(0, n, 1, tasks).mapInArrow(run, "k long, numbers string").collect()
    return [[int(v) for v in r.numbers.split(",")] for r in sorted(found, key=lambda r: r.k)]


def _primes(product: int) -> list[int]:
    """Primes below 2**31 whose product exceeds ``product``."""
    sieve = np.ones(1 << 16, bool)
    sieve[:2] = False
    for k in range(2, 1 << 8):
        if sieve[k]:
            sieve[k * k :: k] = False
    small, out, at = np.flatnonzero(sieve), [], 2**31 - 1
    while product:
        if (at % small).all():
            out.append(at)
            product //= at
        at -= 2
    return out


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of the characteristic polynomial modulo a prime below 2**31, the highest first."""
    a = (matrix % p).astype(np.int64)
    d = len(a)
    for m in range(1, d - 1):
        pivots = np.flatnonzero(a[m:, m - 1])
        if not len(pivots):
            continue
        r = m + pivots[0]
        a[[m, r]] = a[[r, m]]
        a[:, [m, r]] = a[:, [r, m]]
        factor = a[m + 1 :, m - 1] * pow(int(a[m, m - 1]), -1, p) % p
        a[m + 1 :] = (a[m + 1 :] - factor[:, None] * a[m] % p) % p
        a[:, m] = (a[:, m] + (a[:, m + 1 :] * factor % p).sum(axis=1)) % p
    # Row k holds the polynomial of the leading k by k block, the lowest coefficient first.
    poly = np.zeros((d + 1, d + 1), np.int64)
    poly[0, 0] = 1
    for k in range(1, d + 1):
        poly[k, 1:] = poly[k - 1, :-1]
        factors, below = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            factors[i] = int(a[i, k - 1]) * below % p
            below = below * int(a[i, i - 1]) % p
            if not below:
                break
        poly[k] = (poly[k] - (factors[:, None] * poly[:k] % p).sum(axis=0)) % p
    return poly[d, ::-1].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, the highest first, for a matrix of integers with no negative root."""
    # They are sums of products of roots, so the product of all (1 + root) bounds each; by
    # the means of the factors it is at most (1 + trace / d) ** d.
    d = len(matrix)
    primes = _primes(2 * (2 + int(np.trace(matrix)) // d) ** d)
    rests = _spread(spark, len(primes), lambda k: polynomial_modulo(matrix, primes[k]))
    value, product = [0] * (d + 1), 1
    for p, rest in zip(primes, rests):
        inverse = pow(product, -1, p)
        value = [v + product * ((r - v) * inverse % p) for v, r in zip(value, rest)]
        product *= p
    return [v - product if 2 * v > product else v for v in value]


def _roots_above(poly: list[int], at: int, bits: int) -> int:
    """How many roots of a polynomial with only real roots exceed ``at / 2**bits``."""
    shifted = [c << (bits * k) for k, c in enumerate(poly)]
    for end in range(len(shifted), 1, -1):
        for k in range(1, end):
            shifted[k] += at * shifted[k - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(poly: list[int], most: int) -> tuple[list[int], int]:
    """The largest positive roots with their multiplicity, times ``2**bits``, and ``bits``."""
    bits = max(0, RELATIVE_BITS - (-poly[1] // len(poly)).bit_length())
    counts = {0: _roots_above(poly, 0, bits), (1 - poly[1]) << bits: 0}
    roots = []
    for k in range(1, min(most, counts[0]) + 1):
        low = max(at for at, n in counts.items() if n >= k)
        high = min(at for at, n in counts.items() if n < k)
        while high - low > max(1, high >> RELATIVE_BITS):
            middle = (low + high) // 2
            counts[middle] = _roots_above(poly, middle, bits)
            low, high = (middle, high) if counts[middle] >= k else (low, middle)
        roots.append(high)
    return roots, bits


def null_vector(matrix: np.ndarray, root: int, bits: int, seed: int) -> list[int]:
    """A vector that ``matrix - root / 2**bits`` takes nearly to zero, by inverse iteration."""
    d = len(matrix)
    scale = max(0, FRACTION_BITS - int(np.trace(matrix)).bit_length())
    a = matrix.astype(object) << scale
    a[np.arange(d), np.arange(d)] -= (root << scale) >> bits
    factors = []
    for k in range(d):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or 1  # the root is exact: one unit keeps the system solvable
        factor = (a[k + 1 :, k] << FRACTION_BITS) // a[k, k]
        a[k + 1 :, k:] -= (factor[:, None] * a[k, k:]) >> FRACTION_BITS
        factors.append((pivot, factor))
    v = np.array([int(x) for x in np.random.default_rng(seed).integers(1, 1 << 30, d)], object)
    for _ in range(3):
        v = (v << FRACTION_BITS) // int(np.abs(v).max())
        for k, (pivot, factor) in enumerate(factors):
            v[[k, pivot]] = v[[pivot, k]]
            v[k + 1 :] -= (factor * v[k]) >> FRACTION_BITS
        for k in range(d - 1, -1, -1):
            v[k] = ((v[k] << FRACTION_BITS) - (a[k, k + 1 :] * v[k + 1 :]).sum()) // a[k, k]
    return ((v << FRACTION_BITS) // int(np.abs(v).max())).tolist()


def _unit_vectors(vectors: list[list[int]]) -> np.ndarray:
    """The vectors as rows of length 1 that stand at right angles, also where roots repeat."""
    units: list[np.ndarray] = []
    for v in (np.array(v, object) for v in vectors):
        for u in units:
            v = v - (u * ((u * v).sum() >> FRACTION_BITS) >> FRACTION_BITS)
        units.append((v << FRACTION_BITS) // isqrt(int((v * v).sum())))
    return np.array([[int(x) / (1 << FRACTION_BITS) for x in u] for u in units])


class Whitener:
    """Turns vectors of whole numbers into whitened ones."""

    def __init__(self, n: int, sums: np.ndarray, roots: list[float], components: np.ndarray):
        self.n, self.sums = n, sums
        self.middle = np.array([(2 * int(s) + n) // (2 * n) for s in sums], np.int64)
        #: n times the mean's distance from ``middle``: small, so that little is lost in doubles.
        self.rest = np.array([int(s) - n * int(m) for s, m in zip(sums, self.middle)], object)
        self.turn = components.T / np.sqrt(roots)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.middle) - (self.rest / self.n).astype(float)) @ self.turn

    def deviations(self, x: np.ndarray) -> list[int]:
        """For each row the exact sum of (n * entry - sum of entries)**2."""
        z = x - self.middle
        if z.shape[1] * int(np.abs(z).max(initial=0) + 1) * max(self.n, int(np.abs(z).max(initial=0))) >= 1 << 62:
            z = z.astype(object)
        rest = self.rest.astype(z.dtype)
        squares, cross = (z * z).sum(axis=1).astype(object), (z * rest).sum(axis=1).astype(object)
        return (self.n**2 * squares - 2 * self.n * cross + int((self.rest**2).sum())).tolist()


def _scatter(fit: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Exact number, sums and scatter matrix of the fit list, summed up in Spark cell by cell."""
    side = size + 1
    upper = np.triu_indices(side)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((side, side), object)
        for batch in batches:
            x = _matrix(batch.column(0), size)
            total += exact_scatter(np.hstack([np.ones((len(x), 1), np.int64), x]))
        values = total[upper]
        digits = [pa.array((values // DIGIT**k % DIGIT if k < 2 else values // DIGIT**k).tolist(), pa.int64()) for k in range(3)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), *digits], ["cell", "d0", "d1", "d2"])

    cells = fit.select("cells").mapInArrow(partial, "cell long, d0 long, d1 long, d2 long").groupBy("cell")
    sums = cells.agg(*(F.sum(F.col(f"d{k}").cast("decimal(20,0)")).alias(f"d{k}") for k in range(3))).collect()
    whole = np.zeros((side, side), object)
    for r in sums:
        i, j = upper[0][r.cell], upper[1][r.cell]
        whole[i, j] = whole[j, i] = int(r.d0) + int(r.d1) * DIGIT + int(r.d2) * DIGIT**2
    return whole[0, 0], whole[0, 1:], whole[1:, 1:]


def _identity_error(fit: DataFrame, size: int, whitener: Whitener) -> float:
    """How far the covariance of the whitened fit list is from the identity, at most in any entry."""
    k = whitener.turn.shape[1]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            w = whitener.whitened(_matrix(batch.column(0), size))
            w = np.hstack([np.ones((len(w), 1)), w])
            total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    found = fit.select("cells").mapInArrow(partial, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect()
    total = np.zeros((k + 1) ** 2)
    for r in found:
        total[r.cell] = r.total
    total = total.reshape(k + 1, k + 1) / whitener.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(k)).max())


RESULT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, most: int = 16) -> DataFrame:
    """Each vector's place along the ``most`` strongest components, scaled to variance 1.

    ``vectors`` has vec_id and embedding; other columns don't matter. Entries c count as
    floor(64 * c) + 1000000. Means, covariance and components come from the distinct
    vectors, so copies weigh nothing. Returns a row for each vector and component, numbered
    from 1 by falling variance: the number of distinct vectors (n), the exact sum over all
    entries of (n * entry - sum of the entry over distinct vectors)**2 (deviation; null over
    38 digits), the whitened value, the component's share of all variance (explained) and the
    largest deviation of the whitened distinct vectors' covariance from the identity.

    Rows are left out whose vector is null, empty, holds nulls, NaN or infinities or entries
    beyond 2**56, or has another length than most vectors (of equally common lengths, the
    larger). Repeated rows each have results. Components without variance are left out, so
    fewer than two distinct vectors give no rows.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    packed = stage(given.mapInArrow(_whole_numbers, "vec_id long, size int, cells binary"), "whole_numbers")
    sizes = packed.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    none = spark.createDataFrame([], RESULT)
    if sizes is None:
        return none
    size = sizes["size"]
    packed = packed.where(F.col("size") == size)
    fit = stage(packed.select("cells").distinct(), "distinct_vectors")
    n, sums, products = _scatter(fit, size)
    # n**2 times the covariance.
    scatter = n * products - np.outer(sums, sums)
    if not np.trace(scatter):
        return none
    roots, bits = largest_roots(characteristic_polynomial(spark, scatter), most)
    components = _unit_vectors(_spread(spark, len(roots), lambda k: null_vector(scatter, roots[k], bits, k)))
    variances = [r / (n * n << bits) for r in roots]
    whitener = Whitener(n, sums, variances, components)
    shares = [r / (int(np.trace(scatter)) << bits) for r in roots]
    error = _identity_error(fit, size, whitener)

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), size)
            deviations = pa.array(map(str, whitener.deviations(x)), pa.string())
            whitened = pa.FixedSizeListArray.from_arrays(pa.array(whitener.whitened(x).ravel()), len(roots)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), deviations, whitened], ["vec_id", "deviation", "whitened"])

    found = packed.select("vec_id", "cells").mapInArrow(turned, "vec_id long, deviation string, whitened array<double>")
    each = found.select("vec_id", F.col("deviation").try_cast("decimal(38,0)").alias("deviation"), F.posexplode("whitened").alias("k", "whitened"))
    explained = F.array(*map(F.lit, shares))[F.col("k")]
    return each.select("vec_id", (F.col("k") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))
