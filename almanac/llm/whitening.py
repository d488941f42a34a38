"""Whitening of embeddings: project them on the main axes of their spread and
scale each axis to unit variance.

Spark sums up the covariance matrix, whose size depends on the number of
dimensions only.  Its eigenvectors come from spectral divide and conquer: the
polar factor of the matrix less a shift has eigenvalues +1 and -1, which tell
the directions above the shift from those below; each part is split again until
single directions are left.  The polar factor is found by QDWH, an iteration of
QR factorisations.  The few vectors that result go to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 8
#: Entries become whole numbers: scaled, rounded down and moved.
SCALE, OFFSET = 1024, 100_000
#: Whole numbers beyond this size count as this size.
MOST = 2**40
EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """``sums`` per dimension over ``n`` vectors; ``axes`` holds one column per
    component, its eigenvalue in ``spread``; ``total`` is the whole variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    spread: np.ndarray
    total: float

    @property
    def explained(self) -> list[float | None]:
        return [float(e / self.total) if self.total > 0 else None for e in self.spread]

    def apply(self, whole: np.ndarray) -> np.ndarray:
        """Whitened coordinates of whole-number vectors; NaN on an axis on
        which nothing varies."""
        flat = self.spread <= EPS * len(self.sums) * max(self.total, 0)
        scale = np.where(flat, np.nan, 1 / np.sqrt(np.where(flat, 1, self.spread)))
        return (whole - self.sums / self.n) @ self.axes * scale


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by QDWH."""
    size = len(a)
    x, low = a / max(np.linalg.norm(a), np.finfo(float).tiny), EPS
    for _ in range(12):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(size)]))
        x = q / r * x + (p - q / r) / np.sqrt(r) * basis[:size] @ basis[size:].T
        x, low = (x + x.T) / 2, min(low * (p + q * square) / (1 + r * square), 1.0)
        if 1 - low < 10 * EPS:
            break
    return x


def leading_axes(a: np.ndarray, wanted: int, scale: float | None = None) -> np.ndarray:
    """Orthonormal columns along the ``wanted`` largest eigenvalues of a
    symmetric matrix, by spectral divide and conquer, largest first.  Equal
    eigenvalues give any directions of their common space."""
    size = len(a)
    scale = np.linalg.norm(a) if scale is None else scale
    middle = np.trace(a) / size
    if size == 1 or np.linalg.norm(a - middle * np.eye(size)) <= 4 * EPS * scale:
        return np.eye(size)[:, :wanted]
    random = np.random.default_rng(size).standard_normal((size, size))
    for shift in (np.median(np.diag(a)), middle, middle + 1e-3 * np.linalg.norm(a - middle * np.eye(size)) / size):
        above = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        k = round(np.trace(above))
        if not 0 < k < size:
            continue
        basis, _ = np.linalg.qr(np.hstack([above @ random[:, :k], random[:, k:] - above @ random[:, k:]]))
        upper, lower = basis[:, :k], basis[:, k:]
        if np.linalg.norm(upper.T @ a @ lower) <= 100 * size * EPS * scale:
            break
    else:  # the eigenvalues are as good as equal
        return np.eye(size)[:, :wanted]
    found = [upper @ leading_axes(_core(upper, a), wanted, scale)]
    if k < wanted:
        found.append(lower @ leading_axes(_core(lower, a), wanted - k, scale))
    return np.hstack(found)


def _core(basis: np.ndarray, a: np.ndarray) -> np.ndarray:
    core = basis.T @ a @ basis
    return (core + core.T) / 2


def _whole(vectors: pa.Array) -> np.ndarray:
    """One row of whole numbers per vector."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    return np.clip(np.floor(SCALE * entries) + OFFSET, -MOST, MOST)


def usable(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector has entries, all of them finite numbers, and has
    the most common length (of equally common ones the longest)."""
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = embeddings.filter(F.col(column).isNotNull() & (F.size(column) > 0)).filter(finite)
    lengths = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.filter(F.size(column) == lengths["length"]) if lengths else rows


def _summed(rows: DataFrame, column: str, matrix: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``matrix`` of the vectors, a function whose values add up over blocks of
    vectors.  Each task sends one matrix; its lines are added up in parallel."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + matrix(_whole(batch.column(0)))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"line": np.arange(len(total)), "entries": list(total)})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, entries in zip(batch.column(0).to_pylist(), batch.column(1)):
                lines[line] = lines.get(line, 0) + entries.values.to_numpy()
        yield pa.RecordBatch.from_pydict({"line": pa.array(lines.keys(), pa.int64()), "entries": pa.array(lines.values(), pa.list_(pa.float64()))})

    schema = "line bigint, entries array<double>"
    lines = rows.select(column).mapInArrow(partial, schema).repartition("line").mapInArrow(added, schema)
    return np.array([r.entries for r in lines.orderBy("line").collect()])


def fit_whitening(rows: DataFrame, components: int = COMPONENTS, column: str = "embedding") -> Whitening | None:
    """Fit on all ``rows``, which must be :func:`usable`; None without rows."""
    totals = _summed(rows, column, lambda x: np.vstack([np.full(x.shape[1], len(x), float), x.sum(axis=0)]))
    if not len(totals):
        return None
    n, sums = int(totals[0, 0]), totals[1]
    mean = sums / n
    covariance = _summed(rows, column, lambda x: (x - mean).T @ (x - mean)) / n
    axes = leading_axes(covariance, min(components, len(sums)))
    spread = np.einsum("ij,ij->j", axes, covariance @ axes)
    order = np.argsort(-spread, kind="stable")
    return Whitening(n, sums, axes[:, order], np.maximum(spread[order], 0), float(np.trace(covariance)))


def whiten(rows: DataFrame, fitted: Whitening, column: str = "embedding") -> DataFrame:
    """``vec_id, deviation, whitened``: for each of the usable ``rows`` its
    squared distance from the mean times n squared, exact (NULL if a long can't hold it), and its
    coordinate on each component (NULL where nothing varies)."""
    sums = fitted.sums.astype(np.int64)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = _whole(batch.column(1))
            apart = fitted.n * whole.astype(np.int64) - sums
            too_large = (apart.astype(float) ** 2).sum(axis=1) >= 2.0**63
            at = fitted.apply(whole)
            lists = pa.ListArray.from_arrays(np.arange(0, at.size + 1, at.shape[1], dtype=np.int32), pa.array(at.ravel(), from_pandas=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((apart * apart).sum(axis=1), mask=too_large), lists], ["vec_id", "deviation", "whitened"]
            )

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.select("vec_id", column).mapInArrow(whitened, f"vec_id {kind}, deviation bigint, whitened array<double>")


def identity_error(rows: DataFrame, fitted: Whitening, column: str = "embedding") -> float | None:
    """How far the covariance of the whitened ``rows`` is from the identity:
    the largest absolute difference of an entry.  Axes without spread are left
    out."""
    n = fitted.n
    mean = _summed(rows, column, lambda x: fitted.apply(x).sum(axis=0, keepdims=True))[0] / n
    covariance = _summed(rows, column, lambda x: (fitted.apply(x) - mean).T @ (fitted.apply(x) - mean)) / n
    varied = ~np.isnan(np.diag(covariance))
    if not varied.any():
        return None
    return float(np.abs(covariance[np.ix_(varied, varied)] - np.eye(varied.sum())).max())
