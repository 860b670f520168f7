"""Whitening of embeddings by the exact characteristic polynomial of their scatter matrix.

Entries are rounded to integers, so the scatter matrix is one of integers and its
characteristic polynomial is known exactly: tasks reduce the matrix to Hessenberg form
modulo one prime each, and the Chinese remainder theorem joins their results. Its roots are
then enclosed to any precision, and inverse iteration gives the components. Vectors stay in
Spark; only sums over all of them, as large as the square of a vector, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb, isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.storage import saved

SCALE = 64
OFFSET = 1_000_000
LIMB_BITS = 20
ROWS_PER_PRODUCT = 4096  # sums of so many products of limbs are exact in doubles
PRODUCTS_PER_ROW = 512  # and sums of so many of those in 64-bit integers
ROOT_BITS = 100  # relative precision of the eigenvalues
SHIFT_BITS = 128  # roots are enclosed between multiples of 2**-128
VECTOR_BITS = 80  # fixed point of the components while they are refined


@dataclass(frozen=True)
class Whitening:
    """Components of the covariance of ``rows`` distinct vectors, by falling variance."""

    rows: int
    sums: tuple[int, ...]  # of each entry above OFFSET, over the distinct vectors
    variances: np.ndarray
    vectors: np.ndarray  # one column a component
    total_variance: float

    def whitened(self, above: np.ndarray) -> np.ndarray:
        """Vectors, given as entries above OFFSET, in whitened coordinates."""
        centred = above - np.array([s / self.rows for s in self.sums])
        return centred @ self.vectors / np.sqrt(self.variances)


def rounded_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id, above``: every usable vector, its entries ``c`` as ``floor(64 * c)``.

    Left out are vectors that are null, empty or hold null or non-finite entries, those with
    entries too large for 64 bits, and those whose length is not the commonest.
    """
    fits = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < 2.0**55, F.lit(False)))
    usable = embeddings.where(F.size(column) > 0).where(fits)
    lengths = usable.groupBy(F.size(column).alias("length")).count()
    commonest = lengths.select(F.max(F.struct("count", "length"))["length"]).scalar()
    above = F.transform(column, lambda c: F.floor(c.cast("double") * SCALE))
    return usable.where(F.size(column) == commonest).select("vec_id", above.alias("above"))


def matrix_of(batch: pa.RecordBatch) -> np.ndarray:
    flat = batch.column(batch.schema.get_field_index("above")).flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(batch.num_rows, -1)


def _limbs(m: np.ndarray) -> list[np.ndarray]:
    """``m`` as matrices of doubles of at most 20 bits, to be added up times powers of 2**20."""
    limbs, sign, rest = [], np.sign(m), np.abs(m)
    while not limbs or rest.any():
        limbs.append((sign * (rest & ((1 << LIMB_BITS) - 1))).astype(np.float64))
        rest = rest >> LIMB_BITS
    return limbs


def gram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact sums of products of each two entries, a leading one included, over a task's vectors."""
    sums: dict[int, np.ndarray] = {}
    added = 0

    def rows() -> pa.RecordBatch:
        values = [(shift, i, row) for shift, m in sums.items() for i, row in enumerate(m)]
        return pa.RecordBatch.from_pydict({"shift": [v[0] for v in values], "i": [v[1] for v in values], "products": [v[2] for v in values]})

    for batch in batches:
        above = matrix_of(batch)
        for start in range(0, len(above), ROWS_PER_PRODUCT):
            part = above[start : start + ROWS_PER_PRODUCT]
            limbs = _limbs(np.column_stack([np.ones(len(part), dtype=np.int64), part]))
            for a, left in enumerate(limbs):
                for b, right in enumerate(limbs):
                    product = (left.T @ right).astype(np.int64)
                    sums[a + b] = sums.get(a + b, 0) + product
            added += len(limbs)
            if added >= PRODUCTS_PER_ROW:
                yield rows()
                sums, added = {}, 0
    if sums:
        yield rows()


def gram_matrix(fit: DataFrame) -> np.ndarray:
    """Exact sums of products of each two entries of ``(1, *above)`` over all rows, as Python integers.

    Few tasks add up many vectors each, so that their matrices stay small beside the input.
    """
    parts = fit.coalesce(fit.sparkSession.sparkContext.defaultParallelism).mapInArrow(
        gram_rows, "shift long, i long, products array<long>"
    )
    entries = parts.select("shift", "i", F.posexplode("products").alias("j", "v")).groupBy("shift", "i", "j")
    found = entries.agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("v")).collect()
    size = max((r["i"] for r in found), default=-1) + 1
    gram = np.zeros((size, size), dtype=object)
    for r in found:
        gram[r["i"], r["j"]] += int(r["v"]) << LIMB_BITS * r["shift"]
    return gram


def is_prime(n: int) -> bool:
    """Exact below 3,215,031,751 (strong test to the bases 2, 3, 5 and 7)."""
    twos = ((n - 1) & -(n - 1)).bit_length() - 1
    for base in (2, 3, 5, 7):
        x = pow(base, (n - 1) >> twos, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of ``det(x - matrix)`` modulo the prime ``p`` below 2**31, highest power first."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for m in range(1, size - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        pivot = m + below[0]
        h[[m, pivot]] = h[[pivot, m]]
        h[:, [m, pivot]] = h[:, [pivot, m]]
        factor = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - factor[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factor % p).sum(axis=1)) % p
    minors = np.zeros((size + 1, size + 1), dtype=np.int64)  # row k: that of the leading k rows, lowest power first
    minors[0, 0] = 1
    for k in range(size):
        minors[k + 1, 1:] = minors[k, :-1]
        minors[k + 1] = (minors[k + 1] - h[k, k] * minors[k]) % p
        path = 1
        for i in range(k - 1, -1, -1):
            path = path * int(h[i + 1, i]) % p
            if not path:
                break
            minors[k + 1] = (minors[k + 1] - int(h[i, k]) * path % p * minors[i]) % p
    return minors[size, ::-1].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of ``det(x - matrix)``, highest power first, of a symmetric matrix without negative eigenvalues."""
    size, trace = len(matrix), int(matrix.trace())
    # The k-th coefficient sums the products of k eigenvalues each, largest where all are equal.
    bound = max(comb(size, k) * trace**k // size**k for k in range(size + 1)) + 1
    primes, p = [], (1 << 31) - 1
    while prod(primes) <= bound:
        if is_prime(p):
            primes.append(p)
        p -= 2

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_pydict({"prime": [primes[i] for i in at], "found": [polynomial_modulo(matrix, primes[i]) for i in at]})

    tasks = min(len(primes), 4 * spark.sparkContext.defaultParallelism)
    found = spark.range(0, len(primes), 1, tasks).mapInArrow(reduce, "prime long, found array<long>").collect()
    modulus = prod(primes)
    units = [(r["found"], (rest := modulus // r["prime"]) * pow(rest, -1, r["prime"])) for r in found]
    signs = [(-1) ** k for k in range(size + 1)]
    return [s * (sum(s * f[k] * unit for f, unit in units) % modulus) for k, s in enumerate(signs)]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots exceed ``at``, repeats included: the sign changes of the polynomial moved by ``at``.

    Descartes' rule is exact here, since all roots are real.
    """
    moved = list(polynomial)
    for end in range(len(moved) - 1, 0, -1):
        for k in range(1, end + 1):
            moved[k] += at * moved[k - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def scaled_polynomial(polynomial: list[int]) -> list[int]:
    """The polynomial whose roots are 2**128 times as large."""
    return [c << SHIFT_BITS * k for k, c in enumerate(polynomial)]


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The ``count`` largest roots, falling and times 2**128, of a polynomial whose roots are real and positive or zero."""
    scaled = scaled_polynomial(polynomial)
    top = 1 - scaled[1]  # the sum of the roots, and one
    known = {0: roots_above(scaled, 0), top: 0}
    roots = []
    for i in range(1, count + 1):
        low = max(x for x, above in known.items() if above >= i)
        high = min(x for x, above in known.items() if above < i)
        while high - low > max(1, low >> ROOT_BITS):
            middle = (low + high) // 2
            if known[low] - known[high] == 1:
                value = 0
                for c in scaled:
                    value = value * middle + c
                # Above the single root the sign tells how many roots are larger.
                is_below = value != 0 and (value < 0) != (known[high] % 2 == 1)
                known[middle] = known[low] if is_below else known[high]
            else:
                known[middle] = roots_above(scaled, middle)
            low, high = (middle, high) if known[middle] >= i else (low, middle)
        roots.append(high)
    return roots


def null_vectors(matrix: np.ndarray, root: int, count: int) -> np.ndarray:
    """Orthonormal columns that ``matrix`` stretches by ``root / 2**128``, a root that occurs ``count`` times.

    Inverse iteration in doubles finds them; exact remainders then correct what is lost to
    rounding where other roots are close.
    """
    size, scale = len(matrix), int(matrix.trace())
    near = np.array([[v / scale for v in row] for row in matrix])
    value = root / (scale << SHIFT_BITS)
    shifted = near - value * np.eye(size)
    vectors = np.random.default_rng(0).standard_normal((size, count))
    for _ in range(4):
        vectors = np.linalg.qr(np.linalg.solve(shifted + 1e-15 * np.eye(size), vectors))[0]
    exact = np.vectorize(lambda v: int(v * 2.0**52) << VECTOR_BITS - 52, otypes=[object])(vectors)
    for _ in range(3):
        rest = (matrix @ exact << SHIFT_BITS) - root * exact
        rest = np.vectorize(lambda v: float(v / (scale << SHIFT_BITS + VECTOR_BITS)), otypes=[float])(rest)
        bordered = np.block([[shifted, vectors], [vectors.T, np.zeros((count, count))]])
        step = np.linalg.solve(bordered, np.vstack([-rest, np.zeros((count, count))]))[:size]
        exact = exact + np.vectorize(lambda v: int(v * 2.0**VECTOR_BITS), otypes=[object])(step)
    refined = np.vectorize(lambda v: v / (1 << VECTOR_BITS), otypes=[float])(exact)
    return np.linalg.qr(refined)[0] if count > 1 else refined / np.linalg.norm(refined)


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """The leading components of the distinct rows of ``vectors (above)``; None without rows.

    Directions in which the vectors do not vary are no components, so there may be fewer.
    """
    gram = gram_matrix(vectors)
    if not len(gram):
        return None
    rows, sums = gram[0, 0], gram[0, 1:]
    scatter = rows * gram[1:, 1:] - np.outer(sums, sums)  # the covariance times the square of rows
    trace = int(scatter.trace())
    size = len(scatter)
    found, roots = [], []
    if trace:
        polynomial = characteristic_polynomial(vectors.sparkSession, scatter)
        rank = max(k for k, c in enumerate(polynomial) if c)
        roots = largest_roots(polynomial, min(components, rank))
        scaled = scaled_polynomial(polynomial)
        while len(found) < len(roots):
            root = roots[len(found)]
            near = root >> ROOT_BITS // 2
            same = roots_above(scaled, root - near - 1) - roots_above(scaled, root + near)
            found += list(null_vectors(scatter, root, same).T)
    columns = np.array(found[: len(roots)]).reshape(-1, size).T
    columns = columns * np.sign(columns[np.abs(columns).argmax(axis=0), range(columns.shape[1])]) if len(roots) else columns
    variances = np.array([r / ((rows * rows) << SHIFT_BITS) for r in roots])
    return Whitening(rows, tuple(map(int, sums)), variances, columns, trace / rows**2)


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """Largest difference between the covariance of the whitened ``vectors`` and the identity."""
    count = len(whitening.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, count))
        for batch in batches:
            white = whitening.whitened(matrix_of(batch))
            total += white.T @ white
        yield pa.RecordBatch.from_pydict({"place": list(range(count * count)), "v": total.ravel().tolist()})

    parts = vectors.coalesce(vectors.sparkSession.sparkContext.defaultParallelism).mapInArrow(products, "place long, v double")
    target = F.when(F.col("place") % (count + 1) == 0, 1.0).otherwise(0.0)
    off = parts.groupBy("place").agg(F.sum("v").alias("v")).select(F.max(F.abs(F.col("v") / whitening.rows - target)))
    return off.first()[0]


def whitened_embeddings(embeddings: DataFrame, components: int = 16, column: str = "embedding") -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every usable vector.

    The fit uses each distinct rounded vector once: ``n`` of them. ``deviation`` is the exact
    sum of ``(n * x - sum of x) ** 2`` over the entries, null beyond 64 bits; ``explained`` is
    the component's share of the variance. Unusable vectors (see :func:`rounded_vectors`)
    have no rows, and neither have vectors that are all equal. Repeated rows each count in
    the result.
    """
    schema = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    schema = schema.format(embeddings.schema["vec_id"].dataType.simpleString())
    rows = rounded_vectors(embeddings, column)
    fit = saved(rows.select("above").distinct(), "distinct_vectors")
    model = fit_whitening(fit, components)
    count = len(model.variances) if model else 0
    if not count:
        return embeddings.sparkSession.createDataFrame([], schema)
    error = identity_error(fit, model)
    explained = model.variances / model.total_variance
    sums = np.array(model.sums, dtype=object)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = matrix_of(batch)
            size = len(above)
            small = model.rows * int(np.abs(above).max(initial=0)) * 2 < isqrt((1 << 63) // above.shape[1])
            centred = model.rows * (above if small else above.astype(object)) - (sums.astype(np.int64) if small else sums)
            deviation = [int(d) if d < 1 << 63 else None for d in (centred * centred).sum(axis=1)]
            each = np.repeat(np.arange(size), count)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * count, model.rows)),
                    pa.array(deviation, pa.int64()).take(pa.array(each)),
                    pa.array(model.whitened(above).ravel()),
                    pa.array(np.tile(explained, size)),
                    pa.array(np.full(size * count, error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(transform, schema)
