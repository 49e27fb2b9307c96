"""Whitened principal components of vectors by a Jacobi-Davidson search.

The covariance matrix is never formed.  A product of it with a few directions is one Spark
job over the centred vectors, and only the products reach the driver.  There, the search
keeps a small subspace, takes the best approximate components in it (Rayleigh-Ritz), and
widens it by solving each one's projected correction equation with a few MINRES steps.
Components whose residual is down to rounding are locked and kept out of the subspace.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.functions._shipping import ship_by_value
from leadforge.llm.tables import bound_batches, stored

ship_by_value(__name__)

LARGEST = float(1 << 50)  # whole numbers beyond it could overflow a batch's sums
INNER_STEPS = 2
SUBSPACE = 64  # directions held before a restart
ROUNDING = float(np.finfo(float).eps)
MOST_ROUNDS = 10_000


def minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``apply(x) = right``, a system per column, after ``steps`` MINRES steps.

    All columns advance together, so a step costs one call of ``apply``.
    """
    size = np.linalg.norm(right, axis=0)
    basis = [right / np.where(size > 0, size, 1)]
    bands = np.zeros((right.shape[1], steps + 1, steps))
    for j in range(steps):
        following = apply(basis[j])
        for i in range(j + 1):  # full orthogonalisation keeps the short recurrence exact
            along = (basis[i] * following).sum(0)
            bands[:, i, j] = along
            following = following - basis[i] * along
        bands[:, j + 1, j] = beta = np.linalg.norm(following, axis=0)
        basis.append(following / np.where(beta > 0, beta, 1))
    out = np.zeros_like(right)
    for c in range(right.shape[1]):
        target = np.zeros(steps + 1)
        target[0] = size[c]
        weights = np.linalg.lstsq(bands[c], target, rcond=None)[0]
        out[:, c] = sum(w * basis[j][:, c] for j, w in enumerate(weights))
    return out


def _added(space: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Orthonormal directions of ``new`` that ``space`` doesn't hold yet."""
    kept = np.zeros((len(space), 0))
    for column in (new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)).T:
        for _ in range(3):
            for held in (space, kept):
                column = column - held @ (held.T @ column)
            size = np.linalg.norm(column)
            if size < 1e-10:
                break
            column = column / size
        else:
            kept = np.column_stack([kept, column])
    return kept


def leading_components(product: Callable[[np.ndarray], np.ndarray], size: int, count: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a symmetric ``size`` x ``size`` operator.

    ``product`` multiplies it with a matrix of a few columns.
    """
    count = min(count, size)
    random = np.random.default_rng(seed)
    locked, values = np.zeros((size, 0)), []
    space = _added(locked, random.standard_normal((size, min(size, count + 2))))
    images = product(space)
    rounding = (16 + 4 * size**0.5) * ROUNDING  # what sums of so many rounded terms may be off by
    for _ in range(MOST_ROUNDS):
        theta, turn = np.linalg.eigh((space.T @ images + images.T @ space) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        missing = count - len(values)
        off = images[:, :missing] - space[:, :missing] * theta[:missing]
        off -= locked @ (locked.T @ off)
        whole = space.shape[1] + locked.shape[1] >= size
        done = np.linalg.norm(off, axis=0) <= rounding * max([*values, abs(theta[0])])
        ready = missing if whole or done.all() else int(np.argmin(done))
        if ready:
            locked = np.column_stack([locked, space[:, :ready]])
            values += theta[:ready].tolist()
            space, images, off, theta = space[:, ready:], images[:, ready:], off[:, ready:], theta[ready:]
            if len(values) == count:
                break
        near = np.column_stack([locked, space[:, : off.shape[1]]])
        away = lambda x: x - near @ (near.T @ x)
        shifts = theta[: off.shape[1]]
        corrections = minres(lambda x: away(product(x) - x * shifts), away(-off), INNER_STEPS)
        if space.shape[1] + off.shape[1] > SUBSPACE:
            space, images = space[:, : SUBSPACE // 2], images[:, : SUBSPACE // 2]
        new = _added(np.column_stack([locked, space]), corrections)
        if not new.shape[1]:  # the corrections are down to rounding; any other direction will do
            new = _added(np.column_stack([locked, space]), random.standard_normal((size, 1)))
        space, images = np.column_stack([space, new]), np.column_stack([images, product(new)])
    else:
        raise ArithmeticError("the components did not converge")
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], locked[:, order]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _packed(size: int):
    """A batch of vectors as the bytes of one matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([_matrix(batch.column(0), size).tobytes()], pa.binary())], names=["matrix"])

    return run


def _total(packs: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``of(matrix)`` over all packs, added up on the executors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for raw in batch.column(0):
                total = total + of(np.frombuffer(raw.as_buffer(), np.int64).reshape(-1, size))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], names=["place", "value"])

    value = F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value")
    rows = packs.mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum(value).alias("value")).collect()
    return np.array([r["value"] for r in sorted(rows)], dtype=object if kind == "long" else float)


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact sums of (n x - sums)^2 per row; None where the result is no 64-bit number."""
    bound = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
    if x.shape[1] * bound * bound < 1 << 63:
        return ((n * x - np.array(sums, np.int64)) ** 2).sum(1).tolist()
    exact = ((n * x.astype(object) - np.array(sums, dtype=object)) ** 2).sum(1)
    return [v if v < 1 << 63 else None for v in exact]


def whiten(vectors: DataFrame, count: int = 4) -> DataFrame:
    """One row per row of ``vectors(vec_id, embedding)`` and component:
    vec_id, component, n, deviation, whitened, explained, identity_error.

    Entries c become whole numbers x = floor(256 c).  Components are fitted to the ``n``
    distinct vectors and numbered from 1 by falling variance; ``explained`` is a component's
    share of the variance.  ``whitened`` is the centred vector along the component over its
    standard deviation.  ``deviation`` is the exact sum of (n x - sum of all x)^2, null if it
    exceeds 64 bits.  ``identity_error`` is how far the covariance of ``whitened`` is from
    the identity.

    Rows take no part whose vector is null, empty, holds a null or non-finite entry or one
    beyond 2^50, or is not as long as most are.  Directions without variance are no components.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda c: c * 256)
    usable = F.forall(scaled, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("x")).where((F.size("x") > 0) & usable)
    rows = rows.select("vec_id", F.transform("x", lambda c: F.floor(c)).cast("array<long>").alias("x"))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    size = lengths["size"]
    rows = rows.where(F.size("x") == size)
    packs = stored(rows.select("x").distinct().mapInArrow(_packed(size), "matrix binary"), "vectors")

    sums = [int(v) for v in _total(packs, size, lambda x: np.append(x.sum(0), len(x)), "long")]
    n = sums.pop()
    mean = np.array([s / n for s in sums])

    def product(z: np.ndarray) -> np.ndarray:
        of = lambda x: (x - mean).T @ ((x - mean) @ z)
        return _total(packs, size, of).reshape(z.shape) / n

    whole = _total(packs, size, lambda x: ((x - mean) ** 2).sum(0)).sum() / n
    values, axes = leading_components(product, size, count) if whole > 0 else (np.zeros(0), np.zeros((size, 0)))
    real = values > size * ROUNDING * whole
    values, scale = values[real], axes[:, real] / np.sqrt(values[real])
    k = len(values)
    if not k:
        return spark.createDataFrame([], schema)
    spread = _total(packs, size, lambda x: ((x - mean) @ scale).T @ ((x - mean) @ scale)).reshape(k, k) / n
    error, explained = float(np.abs(spread - np.eye(k)).max()), values / whole

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), size)
            deviation = pa.array(_deviations(x, n, sums), pa.int64())
            each, m = np.repeat(np.arange(len(x)), k), len(x)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                    pa.array(np.full(m * k, n)), deviation.take(pa.array(each)), pa.array(((x - mean) @ scale).ravel()),
                    pa.array(np.tile(explained, m)), pa.array(np.full(m * k, error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(run, schema)
