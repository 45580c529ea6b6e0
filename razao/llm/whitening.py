"""Whitened embeddings by an exact principal-component analysis.

Embeddings are rounded to integers, so their scatter matrix is a sum that Spark
adds up without any rounding.  Its characteristic polynomial is computed
modulo many primes, each by reduction to Hessenberg form, and put together by
Chinese remaindering.  All its roots are real and not negative, so the number
of sign changes tells exactly how many lie above a value; halving intervals
gives them to any precision.  The components follow by inverse iteration in
integers with many more digits than a double has.

Only sums leave the tasks.  What the driver handles depends on the number of
dimensions, not on the number of rows.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.session import scratch_path

SCALE = 256            # steps per unit of an embedding's entry
LARGEST = 1 << 40      # rounded entries stay within plus and minus this
COMPONENTS = 4
ROOT_BITS = 64         # binary places of an eigenvalue of the integer scatter matrix
SOLVER_BITS = 256      # binary places while components are solved for
LIMB = 20              # bits; products of two limbs add up exactly in doubles
ROWS_AT_ONCE = 4096

PACKED = "vec_id bigint, dims int, packed binary"


# Embeddings as integers

def _pack(column: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Round embeddings and store each as bytes: 2 for an entry if all fit, else 8."""
    for batch in batches:
        vectors = batch.column(column).cast(pa.list_(pa.float64()))
        ends = vectors.offsets.to_numpy().astype(np.int64)
        lengths = np.where(vectors.is_valid().to_numpy(zero_copy_only=False), np.diff(ends), 0)
        flat = vectors.values.to_numpy(zero_copy_only=False)   # nulls become NaN
        sound = np.append(0, np.cumsum(~np.isfinite(flat)))
        usable = np.flatnonzero(vectors.is_valid().to_numpy(zero_copy_only=False)
                                & (sound[ends[1:]] == sound[ends[:-1]]))
        with np.errstate(invalid="ignore", over="ignore"):
            entries = np.clip(np.floor(np.nan_to_num(flat) * SCALE), -LARGEST, LARGEST).astype(np.int64)
        wide = np.append(0, np.cumsum(np.abs(entries) >= 1 << 15))
        small = entries.astype("<i2").tobytes()
        packed = [small[2 * low:2 * high] if wide[low] == wide[high] else entries[low:high].astype("<i8").tobytes()
                  for low, high in zip(ends[usable].tolist(), ends[usable + 1].tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id").take(pa.array(usable)), pa.array(lengths[usable].astype(np.int32)),
             pa.array(packed, pa.binary())], ["vec_id", "dims", "packed"])


def _unpack(packed: pa.Array, dims: int) -> np.ndarray:
    """Rows of integers."""
    values = packed.to_pylist()
    rows = np.empty((len(values), dims), np.int64)
    for width in (2, 8):
        same = [i for i, value in enumerate(values) if len(value) == width * dims]
        rows[same] = np.frombuffer(b"".join(values[i] for i in same), f"<i{width}").reshape(-1, dims)
    return rows


def rounded(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """(vec_id, dims, packed) of all rows whose vector has only finite entries."""
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col(column).cast("array<double>").alias(column))
    return rows.mapInArrow(partial(_pack, column), PACKED)


# Exact sums

def _limbs(rows: np.ndarray) -> list[np.ndarray]:
    """Numbers cut in signed limbs, lowest first; mostly there is only one."""
    parts, half = [], 1 << (LIMB - 1)
    while True:
        low = ((rows + half) & ((1 << LIMB) - 1)) - half
        parts.append(low.astype(np.float64))
        rows = (rows - low) >> LIMB
        if not rows.any():
            return parts


def _moments(dims: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of rows, sums of entries and sums of products, each sum as (place, value)."""
    count, sums, products = 0, np.zeros(dims, object), np.zeros((dims, dims), object)
    for batch in batches:
        for low in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = _unpack(batch.column("packed").slice(low, ROWS_AT_ONCE), dims)
            count += len(rows)
            sums += rows.sum(axis=0).astype(object)
            parts = _limbs(rows)
            for i, a in enumerate(parts):
                for j, b in enumerate(parts):
                    products += (a.T @ b).astype(np.int64).astype(object) << (LIMB * (i + j))
    values = [count, *sums, *products[np.triu_indices(dims)]] if count else []
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(len(values), dtype=np.int32)),
         pa.array([decimal.Decimal(int(value)) for value in values], pa.decimal128(38, 0))], ["place", "value"])


def moments(fit: DataFrame, dims: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows n, sums S and the scatter matrix n * sum(x x') - S S', as exact integers."""
    parts = fit.select("packed").mapInArrow(partial(_moments, dims), "place int, value decimal(38,0)")
    rows = parts.groupBy("place").agg(F.sum("value").cast("string")).collect()
    values = [int(value) for _, value in sorted(rows)]
    count, sums = values[0], np.array(values[1:dims + 1], object)
    products = np.zeros((dims, dims), object)
    products[np.triu_indices(dims)] = values[dims + 1:]
    products += np.triu(products, 1).T
    return count, sums, count * products - np.outer(sums, sums)


# Characteristic polynomial

def _is_prime(number: int) -> bool:
    """Miller-Rabin with bases that decide every number below 3 * 10**9."""
    odd, twos = number - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        power = pow(base, odd, number)
        if power not in (1, number - 1) and all(
                (power := power * power % number) != number - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_beyond(product: int) -> list[int]:
    """The largest 31-bit primes, as many as their product needs to exceed a number."""
    found, reached, number = [], 1, (1 << 31) - 1
    while reached <= product:
        if _is_prime(number):
            found.append(number)
            reached *= number
        number -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(t - matrix) modulo a prime, the constant one first."""
    size = len(matrix)
    h = (matrix % prime).astype(np.int64)
    for k in range(1, size - 1):   # clear column k - 1 below row k
        pivots = np.flatnonzero(h[k:, k - 1])
        if not len(pivots):
            continue
        pivot = k + pivots[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % prime) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % prime).sum(axis=1)) % prime
    leading = np.zeros((size + 1, size + 1), np.int64)   # polynomials of the leading blocks
    leading[0, 0] = 1
    for k in range(size):
        factors, below = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            factors[i] = h[i, k] * below % prime
            below = below * int(h[i, i - 1]) % prime if i else 0
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] -= (factors[:, None] * leading[:k + 1] % prime).sum(axis=0)
        leading[k + 1] %= prime
    return leading[size]


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Coefficients of det(t - scatter), the constant one first.

    The matrix has no negative eigenvalue, so no coefficient exceeds
    (1 + trace / size) ** size.  Each prime is worked on by itself.
    """
    size = len(scatter)
    primes = primes_beyond(2 * (1 + int(np.trace(scatter)) // size + 1) ** size)

    def reduce_modulo(batches):
        for batch in batches:
            yield batch.assign(residues=[polynomial_modulo(scatter, int(p)).tolist() for p in batch["prime"]])

    rows = (spark.createDataFrame([(p,) for p in primes], "prime bigint")
            .repartition(min(len(primes), spark.sparkContext.defaultParallelism))
            .mapInPandas(reduce_modulo, "prime bigint, residues array<bigint>").collect())
    product, total = math.prod(primes), np.zeros(size + 1, object)
    for prime, residues in rows:
        others = product // prime
        total += np.array(residues, object) * (others * pow(others, -1, prime))
    return [int(value) - product if 2 * int(value) > product else int(value) for value in total % product]


# Roots and components

def roots_above(polynomial: list[int], value: int) -> int:
    """How many roots exceed a value, repeated ones counted; all roots must be real."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += value * shifted[j + 1]
    signs = [coefficient > 0 for coefficient in shifted if coefficient]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, bits: int = ROOT_BITS) -> list[int]:
    """The largest positive roots, times 2 ** bits and rounded down; repeated ones as often as they occur.

    Intervals are halved by counting roots until a root is alone in one, and
    from then on by the sign of the polynomial.
    """
    size = len(polynomial) - 1
    scaled = [coefficient << (bits * (size - i)) for i, coefficient in enumerate(polynomial)]
    bound = -scaled[size - 1] + 1   # the sum of all roots, and a bit
    found = []
    for rank in range(1, min(count, roots_above(scaled, 0)) + 1):
        low, high, above_low, above_high = 0, bound, size + 1, 0
        while high - low > 1:
            middle = (low + high) // 2
            if above_low == rank and above_high == rank - 1:
                value = 0
                for coefficient in reversed(scaled):
                    value = value * middle + coefficient
                # Above all but rank - 1 roots the sign is that of (-1) ** (rank - 1).
                above = rank - 1 if value == 0 or (value > 0) == (rank % 2 == 1) else rank
            else:
                above = roots_above(scaled, middle)
            if above >= rank:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        found.append(low)
    return found


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a linear system of fixed-point numbers by elimination with row pivots."""
    table, size = np.column_stack([matrix, right]), len(matrix)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(table[k:, k])))
        table[[k, pivot]] = table[[pivot, k]]
        if table[k, k] == 0:
            table[k, k] = 1   # the root is exact; the smallest step away from it will do
        factors = (table[k + 1:, k] << SOLVER_BITS) // table[k, k]
        table[k + 1:, k:] -= factors[:, None] * table[k, k:] >> SOLVER_BITS
    solution = np.zeros(size, object)
    for k in range(size - 1, -1, -1):
        rest = (table[k, size] << SOLVER_BITS) - (table[k, k + 1:size] * solution[k + 1:]).sum()
        solution[k] = rest // table[k, k]
    return solution


def _unit(vector: np.ndarray) -> np.ndarray:
    return (vector << SOLVER_BITS) // max(1, math.isqrt(int((vector * vector).sum())))


def components(scatter: np.ndarray, roots: list[int]) -> np.ndarray:
    """Unit eigenvectors as columns; those of equal roots are orthogonal too."""
    size, found = len(scatter), []
    for root in roots:
        shifted = scatter << SOLVER_BITS
        shifted[np.diag_indices(size)] -= root << (SOLVER_BITS - ROOT_BITS)

        def apart(vector: np.ndarray) -> np.ndarray:
            for other in found:
                vector = vector - ((vector * other).sum() * other >> (2 * SOLVER_BITS))
            return vector

        # Start from the axis that the components found so far cover least.
        covered = sum((other * other for other in found), np.zeros(size, object))
        vector = np.zeros(size, object)
        vector[int(np.argmin(covered))] = 1 << SOLVER_BITS
        vector = _unit(apart(vector) + (1 << (SOLVER_BITS - 8)))
        for _ in range(3):
            vector = _unit(apart(_solve(shifted, vector)))
        found.append(vector)
    return np.array([[value / (1 << SOLVER_BITS) for value in vector] for vector in found]).reshape(-1, size).T


# Whitening

class Whitening:
    """A fitted whitening: row count, sums, projection and share of each component."""

    def __init__(self, spark: SparkSession, fit: DataFrame, dims: int, count: int = COMPONENTS):
        self.dims = dims
        self.rows, self.sums, scatter = moments(fit, dims)
        polynomial = characteristic_polynomial(spark, scatter)
        roots = largest_roots(polynomial, count)
        self.mean = np.array([total / self.rows for total in self.sums])
        # The scatter matrix is rows ** 2 times the covariance.
        deviations = [math.isqrt(root << ROOT_BITS) / (1 << ROOT_BITS) / self.rows for root in roots]
        self.projection = components(scatter, roots) / np.array(deviations)
        self.explained = [root / (int(np.trace(scatter)) << ROOT_BITS) for root in roots]

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.projection

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """The exact sum of (n * x - S) ** 2 over all dimensions; None beyond 64 bits."""
        squares = np.zeros(len(vectors), object)
        for column, total in zip(vectors.T, self.sums):
            far = int(np.abs(column).max(initial=0)) * self.rows + abs(total)
            difference = column.astype(np.int64 if far < 1 << 62 else object) * self.rows - total
            squares += difference.astype(object) ** 2
        return [value if value < 1 << 63 else None for value in squares]


def _whitened(model: Whitening, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count = model.projection.shape[1]
    for batch in batches:
        vectors = _unpack(batch.column("packed"), model.dims)
        each = pa.array(np.repeat(np.arange(len(vectors)), count))
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id").take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(vectors))),
             pa.array(np.full(len(each), model.rows, np.int64)),
             pa.array(model.deviations(vectors), pa.int64()).take(each),
             pa.array(model.whiten(vectors).ravel()), pa.array(np.tile(model.explained, len(vectors)))],
            ["vec_id", "component", "n", "deviation", "whitened", "explained"])


def _coordinates(model: Whitening, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = model.whiten(_unpack(batch.column("packed"), model.dims))
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in values.T],
                                         [f"c{i}" for i in range(values.shape[1])])


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened fit list is from the identity, at most in any entry."""
    names = [f"c{i}" for i in range(model.projection.shape[1])]
    values = fit.select("packed").mapInArrow(partial(_coordinates, model), ", ".join(f"{n} double" for n in names))
    entries = [F.abs(F.covar_pop(a, b) - float(a == b)) for i, a in enumerate(names) for b in names[i:]]
    return max(values.agg(*entries).first())


RESULT = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double"


def whitened_embeddings(vectors: DataFrame, column: str = "embedding", count: int = COMPONENTS) -> DataFrame:
    """The whitened coordinates of every embedding, one row for each component.

    Entries are rounded down to 1/256.  The analysis takes each distinct
    rounded vector once.  ``explained`` is a component's share of all variance
    and ``deviation`` the exact squared distance from the mean, times n ** 2;
    it is null if it does not fit in 64 bits.

    Rows whose vector is null or holds null or non-finite entries are left
    out, and so are vectors of another length than most distinct ones have (of
    equally frequent lengths the longest counts).  Entries beyond 2 ** 40
    steps count as that.  Repeated rows each give their rows; a null vec_id
    stays null.  There are no more components than directions in which the
    vectors differ, so an empty table, or one that repeats a single vector,
    gives no rows.
    """
    spark = vectors.sparkSession
    rows = rounded(vectors, column)
    path = scratch_path(spark, "distinct-vectors")
    rows.select("dims", "packed").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    lengths = distinct.where("dims > 0").groupBy("dims").count().orderBy(F.desc("count"), F.desc("dims")).first()
    empty = spark.createDataFrame([], f"{RESULT}, identity_error double")
    if lengths is None:
        return empty
    dims = lengths["dims"]
    fit = distinct.where(F.col("dims") == dims)
    model = Whitening(spark, fit, dims, count)
    if not model.explained:
        return empty
    result = rows.where(F.col("dims") == dims).select("vec_id", "packed").mapInArrow(partial(_whitened, model), RESULT)
    return result.withColumn("identity_error", F.lit(identity_error(fit, model)))
