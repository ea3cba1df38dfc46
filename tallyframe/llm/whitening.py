"""Whitening embeddings along their main components.

The components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred rows X.
Starting from a random direction v, products u = Xv and Xᵀu alternate; each new vector is made
orthogonal to all earlier ones of its side.  In these bases X has two diagonals only, and the
singular vectors of that small matrix give the components.

Rows stay where they are: u is as long as the table, so it is kept as the combination w of
columns with u = Xw and each task makes its own part of it.  A step is one pass over the
vectors, which returns no more numbers than a vector has entries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import prepare

#: An entry c counts as the whole number floor(GRID * c) + SHIFT, so that sums are exact.
GRID, SHIFT = 1024, 100_000
#: Whole numbers up to this size are exact as doubles; larger entries are set to it.
LARGEST = float(1 << 52)
#: A component is found when what is missing from it is this small beside the largest one.
TOLERANCE = 1e-13
#: Beside X, products this small are mostly rounding: their direction is without variance.
NOTHING = 1e-8


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: the fit list's row number and exact sums, the unit components
    (a row each), their variances and the total variance."""

    rows: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.rows for s in self.sums])

    @property
    def scaled(self) -> np.ndarray:
        """A column for each component; centred rows times it are whitened."""
        return self.components.T / np.sqrt(self.variances)


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is not null or empty and has finite entries only.  Where vectors have
    different lengths, the most frequent length stays (of equally frequent ones the longest)."""
    finite = F.forall(column, lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf"))))
    sound = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)
    lengths = sound.groupBy(F.size(column).alias("length")).count()
    length = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return sound.where(F.size(column) == (length["length"] if length else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a batch as whole numbers, a row each."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    found = np.floor(entries * GRID) + SHIFT
    return np.clip(found, -LARGEST, LARGEST).reshape(len(column), -1)


def _sums(vectors: DataFrame, figures: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of rows of the numbers that ``figures`` makes of a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(figures(_matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

    parts = vectors.mapInArrow(run, "place long, value double")
    return np.array([r[1] for r in parts.groupBy("place").agg(F.sum("value")).orderBy("place").collect()])


def _exact_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of rows and the sum of each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):  # so many of the largest entries add up exactly
                block = _matrix(batch.column(0).slice(start, 1000)).astype(np.int64)
                values = np.append(block.sum(axis=0), len(block))
                yield pa.RecordBatch.from_pydict({"place": np.arange(len(values)), "value": values})

    parts = vectors.mapInArrow(run, "place long, value long")
    total = F.sum(F.col("value").cast("decimal(28,0)"))
    sums = [int(r[1]) for r in parts.groupBy("place").agg(total).orderBy("place").collect()]
    return (sums.pop(), sums) if sums else (0, [])


def _without(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """The part of a vector that is orthogonal to a basis; twice, against rounding."""
    for _ in range(2 if basis else 0):
        vector = vector - np.array(basis).T @ (np.array(basis) @ vector)
    return vector


def bidiagonalise(
    product: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], width: int, wanted: int, scale: float
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of X and their right singular vectors, a row each.

    ``product(w, earlier)`` returns, for u = Xw, the products of u with the columns of
    X @ earlier and with itself, and Xᵀu.  ``scale`` is the size of X (its Frobenius norm).
    A run that has found everything is followed by one of the same length from a new direction,
    as one run finds only one of several equal values."""
    draw = np.random.default_rng(3)
    right: list[np.ndarray] = []  # v
    left: list[np.ndarray] = []  # w, for u = Xw
    back: list[np.ndarray] = []  # Xᵀu
    matrix = np.zeros((width, width))  # products of each u with each Xv
    v, beta, stop = None, 0.0, width
    for k in range(width):
        if v is None:  # a product with XᵀX has no part in directions without variance
            _, v = product(_without(draw.standard_normal(width), right), np.zeros((width, 0)))
            v, beta = _without(v, right), 0.0
            if np.linalg.norm(v) <= TOLERANCE * scale**2:
                break
            v = _without(v / np.linalg.norm(v), right)
        right.append(v)
        w = v - beta * left[-1] if beta else v
        for _ in range(3):
            along, reached = product(w, np.array(left).reshape(-1, width).T)
            along, norm = along[:-1], along[-1]
            if k:
                w, reached = w - np.array(left).T @ along, reached - np.array(back).T @ along
                matrix[:k, k] += along
            if along @ along <= 1e-6 * norm or norm <= (NOTHING * scale) ** 2:
                break  # else, after a new start, what is left has lost digits: form it anew
        else:
            norm = 0.0  # nothing but rounding was left
        if k:
            matrix[k - 1, k] += beta
        alpha = np.sqrt(max(0.0, norm - along @ along))
        if alpha <= NOTHING * scale:
            w, reached, alpha = np.zeros(width), np.zeros(width), 0.0
        matrix[k, k] = alpha
        w = np.array(right).T @ (np.array(right) @ w)  # where it belongs; rounding would lead it astray
        left.append(w / (alpha or 1.0))
        back.append(reached / (alpha or 1.0))
        rest = _without(back[-1] - alpha * v, right)
        beta = float(np.linalg.norm(rest))
        v = rest / beta if beta > TOLERANCE * scale else None
        sides, values, mixed = np.linalg.svd(matrix[: k + 1, : k + 1])
        found = mixed[:wanted] @ np.array(right)
        missing = sides[:, :wanted].T @ np.array(back) - values[:wanted, None] * found
        if k + 1 >= wanted and np.linalg.norm(missing, axis=1).max() <= TOLERANCE * scale:
            if k + 1 >= stop:
                break
            if stop == width:
                stop, v = min(width - 1, 2 * (k + 1)), None
    return values[:wanted], found


def fit(vectors: DataFrame, components: int = 8, column: str = "embedding") -> Whitening | None:
    """Learn from all rows of ``vectors``, which :func:`usable` has checked; None without rows.

    Directions without any variance are no components, so there may be fewer than asked for."""
    prepare(vectors.sparkSession)
    vectors = vectors.select(column)
    rows, sums = _exact_sums(vectors)
    if not rows:
        return None
    mean = np.array([s / rows for s in sums])

    def product(w: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def figures(block: np.ndarray) -> np.ndarray:
            block = block - mean
            u = block @ w
            return np.concatenate([(block @ earlier).T @ u, [u @ u], block.T @ u])

        found = _sums(vectors, figures)
        return found[: earlier.shape[1] + 1], found[earlier.shape[1] + 1 :]

    squares = _sums(vectors, lambda block: ((block - mean) ** 2).sum(axis=0)).sum()
    if not squares:
        return Whitening(rows, sums, np.zeros((0, len(sums))), np.zeros(0), 0.0)
    values, found = bidiagonalise(product, len(sums), components, float(np.sqrt(squares)))
    kept = values > 1e-7 * values[0]
    return Whitening(rows, sums, found[kept], values[kept] ** 2 / rows, float(squares / rows))


def identity_error(vectors: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """How far the whitened vectors' covariance is from the identity, at its worst entry."""
    mean, scaled, k = model.mean, model.scaled, len(model.variances)

    def figures(block: np.ndarray) -> np.ndarray:
        white = (block - mean) @ scaled
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    if not k:
        return 0.0
    found = _sums(vectors.select(column), figures) / model.rows
    centre = found[:k]
    return float(np.abs(found[k:].reshape(k, k) - np.outer(centre, centre) - np.eye(k)).max())


def _deviations(block: np.ndarray, rows: int, sums: list[int]) -> pa.Array:
    """For each row the sum over dimensions of (rows * x - sum)², exactly."""
    reach = max(np.abs(block).max() * rows, max(map(abs, sums)))
    exact = np.int64 if 4 * reach**2 * len(sums) < 2.0**62 else object
    apart = block.astype(np.int64).astype(exact) * rows - np.array(sums, exact)
    found = [n if n < 10**38 else None for n in (apart * apart).sum(axis=1).tolist()]
    return pa.array(found, pa.decimal128(38, 0))


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Each row's key, its deviation from the mean and its whitened vector (an entry a component).

    ``vectors`` are rows that :func:`usable` has checked; their other columns are ignored.  The
    deviation is the sum over dimensions of (n * x - S)² for n rows with sum S, null beyond 38
    digits.  Repeated rows each give a row, and an empty table gives an empty result."""
    spark = vectors.sparkSession
    prepare(spark)
    mean, scaled = model.mean, model.scaled

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                block = _matrix(batch.column(column))
                white = pa.array(list((block - mean) @ scaled), pa.list_(pa.float64()))
                deviation = _deviations(block, model.rows, model.sums)
                yield pa.RecordBatch.from_arrays([batch.column(key), deviation, white], [key, "deviation", "whitened"])

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, column).mapInArrow(run, f"{key} {kind}, deviation decimal(38,0), whitened array<double>")
