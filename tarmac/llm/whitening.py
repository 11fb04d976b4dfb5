"""Whitening of vectors along their leading principal components.

The components are the leading eigenvectors of the covariance matrix.  The matrix is never
formed: a Jacobi-Davidson iteration only needs its products with a few vectors at a time,
and each product is one distributed pass over the centred vectors.

1. Rayleigh-Ritz: the best approximations within the basis found so far, and their residuals.
2. Components whose residual has reached double precision are locked, from the largest on.
3. For the others a correction equation, projected off the locked ones and off the
   approximation itself, is solved by a few steps of MINRES, for all of them in the same
   passes.  The corrections extend the basis.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored

COMPONENTS = 16
#: Entries are rounded down to steps of 1/64; the offset keeps them positive.
STEPS, OFFSET = 64, 1_000_000
#: Larger numbers of steps, up or down, count as this one, so that all sums can be exact.
MOST_STEPS_OFF_ZERO = float(2**50)
LEAST_STEPS, MOST_STEPS, MOST_ROUNDS = 4, 40, 300
#: Largest residual of a component, relative to the largest variance.
PRECISION = 1e-14
#: Vectors that are multiplied at once.
PIECE_ROWS = 4096

Product = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Whitening:
    """``count`` distinct vectors with the per-dimension sums ``sums``, and their components as columns, by falling variance."""

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and the entries as whole numbers (x) of all vectors without null and non-finite entries."""
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda entry: entry.isNotNull() & (F.abs(entry) < float("inf")))

    def whole(entry: Column) -> Column:
        return F.floor(F.greatest(F.least(entry * STEPS, F.lit(MOST_STEPS_OFF_ZERO)), F.lit(-MOST_STEPS_OFF_ZERO))) + OFFSET

    return rows.where(F.col("embedding").isNotNull() & finite).select("vec_id", F.transform("embedding", whole).alias("x"))


def fitted(embeddings: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn the whitening from each distinct vector once.

    The length that most vectors have counts, the larger one of two equally common; without
    any vector, or with a single distinct one, there are no components.
    """
    vectors = stored(whole_vectors(embeddings).select("x").distinct(), "vectors")
    sizes = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not sizes or not sizes.size:
        return Whitening(0, [], np.empty((0, 0)), np.empty(0), np.empty(0), 0.0)
    size, count = sizes
    vectors = vectors.where(F.size("x") == size)
    sums = [int(value) for value in added(vectors, lambda x: x.sum(axis=0), "bigint")]

    def over_all(function: Product) -> np.ndarray:
        return added(vectors, lambda x: function(centred(x, count, sums)), "double") / count

    trace = float(over_all(lambda rows: np.square(rows).sum()[None])[0])
    values, axes = leading(lambda block: over_all(lambda rows: rows.T @ (rows @ block)).reshape(block.shape), size, min(components, size))
    values, axes = values[values > PRECISION * size * trace], axes[:, values > PRECISION * size * trace]
    scaled = axes / np.sqrt(values)
    means = over_all(lambda rows: (rows @ scaled).sum(axis=0)) if len(values) else values
    products = over_all(lambda rows: (rows @ scaled - means).T @ (rows @ scaled - means)) if len(values) else values
    error = float(np.abs(products.reshape(len(values), -1) - np.eye(len(values))).max()) if len(values) else 0.0
    return Whitening(count, sums, axes, values, values / trace, error)


def whitened(embeddings: DataFrame, whitening: Whitening) -> DataFrame:
    """vec_id, deviation and whitened (one number per component) of every vector.

    deviation is the exact sum of (count * x - sum)^2 over all dimensions.

    Vectors that are null or hold a null, NaN or infinity are left out, and so are those of
    another length than the fitted ones.  Rows without a vec_id and repeated ones are kept.
    Other columns, labels too, are not looked at.
    """
    count, sums = whitening.count, whitening.sums
    scaled = whitening.components / np.sqrt(whitening.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            x = matrix(batch.column("x"))
            values = centred(x, count, sums) @ scaled
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * values.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), deviations(x, count, sums), pa.ListArray.from_arrays(ends, pa.array(values.ravel()))],
                ["vec_id", "deviation", "whitened"])

    rows = whole_vectors(embeddings).where((F.size("x") == len(sums)) & (F.size("x") > 0))
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(project, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")


def matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def centred(x: np.ndarray, count: int, sums: list[int]) -> np.ndarray:
    """x less the mean; whole numbers are subtracted first, so that large means cost no digits."""
    return (x - np.array([total // count for total in sums])) - np.array([total % count / count for total in sums])


def deviations(x: np.ndarray, count: int, sums: list[int]) -> pa.Array:
    """The exact sum of (count * x - sum)^2 for each row."""
    whole, rest = (np.array(part) for part in zip(*(divmod(total, count) for total in sums)))
    near = x - whole
    if (float(np.abs(near).max()) + 1) ** 2 * float(count) ** 2 * len(sums) < 2**63:
        return pa.array(np.square(near * count - rest).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array(np.square(near.astype(object) * count - rest.astype(object)).sum(axis=1).tolist(), pa.decimal128(38, 0))


def added(vectors: DataFrame, function: Product, kind: str) -> np.ndarray:
    """``function`` of all vectors, as the sum over pieces of them; its result is small and has the same shape for each piece."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in filter(len, batches):
            for start in range(0, len(batch), PIECE_ROWS):
                part = function(matrix(batch.column("x").slice(start, PIECE_ROWS))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    rows = vectors.mapInArrow(partial, f"place bigint, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return rows.orderBy("place").toPandas()["value"].to_numpy()


def leading(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and eigenvectors of the symmetric matrix that ``product`` multiplies with."""
    random, scale = np.random.default_rng(0), 0.0
    locked, basis = np.empty((size, 0)), orthonormal(random.normal(size=(size, min(size, wanted + 8))), np.empty((size, 0)))
    images = product(basis)
    for round_ in range(MOST_ROUNDS):
        values, turns = ritz(basis, images)
        basis, images, scale = basis @ turns, images @ turns, max(scale, values[0])
        left = wanted - locked.shape[1]
        residuals = off(images[:, :left] - basis[:, :left] * values[:left], locked)
        open_ones = np.flatnonzero(np.linalg.norm(residuals, axis=0) > PRECISION * scale)
        # A basis of the whole space has no direction left that could improve it.
        done = left if basis.shape[1] + locked.shape[1] == size or not len(open_ones) else int(open_ones[0])
        locked, basis, images = np.hstack([locked, basis[:, :done]]), basis[:, done:], images[:, done:]
        if done == left:
            values, turns = ritz(locked, product(locked))
            return values, locked @ turns
        # Components that are close to each other take more steps.
        found = corrections(product, locked, basis[:, :left - done], values[done:left], residuals[:, done:], min(LEAST_STEPS + round_, MOST_STEPS))
        if basis.shape[1] > 4 * wanted:
            basis, images = basis[:, :2 * wanted], images[:, :2 * wanted]
        # The random direction finds components that the basis has nothing of.
        fresh = orthonormal(np.hstack([found, random.normal(size=(size, 1))]), np.hstack([locked, basis]))
        basis, images = np.hstack([basis, fresh]), np.hstack([images, product(fresh)])
    raise ArithmeticError(f"{locked.shape[1]} of {wanted} components reached double precision in {MOST_ROUNDS} rounds")


def ritz(basis: np.ndarray, images: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues within the basis, from the largest on, and how its columns are combined for them."""
    within = basis.T @ images
    values, turns = np.linalg.eigh((within + within.T) / 2)
    return values[::-1], turns[:, ::-1]


def off(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The part of the vectors that is orthogonal to an orthonormal basis."""
    return vectors - basis @ (basis.T @ vectors)


def orthonormal(vectors: np.ndarray, against: np.ndarray) -> np.ndarray:
    """Unit vectors for the directions that ``vectors`` add to the orthonormal basis ``against``."""
    lengths = np.linalg.norm(vectors, axis=0)
    vectors = off(vectors[:, lengths > 0] / lengths[lengths > 0], against)
    directions, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
    directions = directions[:, sizes > 1e-10][:, :len(vectors) - against.shape[1]]
    return np.linalg.qr(off(off(directions, against), against))[0]


def corrections(product: Product, locked: np.ndarray, vectors: np.ndarray, values: np.ndarray, residuals: np.ndarray,
                steps: int) -> np.ndarray:
    """Some steps of MINRES for (matrix - value) step = -residual, for each approximate component.

    Each equation is restricted to what is orthogonal to the locked components and to its own vector.
    """

    def restricted(block: np.ndarray) -> np.ndarray:
        block = off(block, locked)
        return block - vectors * (vectors * block).sum(axis=0)

    tiny = np.finfo(float).tiny
    block = restricted(-residuals)
    length = np.linalg.norm(block, axis=0)
    block = block / np.maximum(length, tiny)
    result, before, way, way_before = (np.zeros_like(block) for _ in range(4))
    cosine, cosine_before, sine, sine_before = np.ones_like(length), np.ones_like(length), np.zeros_like(length), np.zeros_like(length)
    rest, beta = length, np.zeros_like(length)
    for _ in range(steps):
        image = restricted(product(block) - block * values)
        alpha = (block * image).sum(axis=0)
        image = image - block * alpha - before * beta
        beta_next = np.linalg.norm(image, axis=0)
        delta = cosine * alpha - cosine_before * sine * beta
        norm = np.maximum(np.hypot(delta, beta_next), tiny)
        way, way_before = (block - way_before * (sine_before * beta) - way * (sine * alpha + cosine_before * cosine * beta)) / norm, way
        cosine, cosine_before, sine, sine_before = delta / norm, cosine, beta_next / norm, sine
        result = result + way * (cosine * rest)
        rest = -sine * rest
        block, before, beta = image / np.maximum(beta_next, tiny), block, beta_next
    return result
