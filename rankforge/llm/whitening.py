"""Whiten embedding vectors: centre them and scale them to unit variance along their main axes.

The covariance is never built. Each task keeps the mean and the eigenvalues and eigenvectors of the
vectors it has read, and every further vector changes them by one centred rank-one update: the new
eigenvalues are the roots of a secular equation. The spectra of two tasks are combined by the same
updates. A last pass over the vectors refines the leading axes by a Rayleigh-Ritz step and repeats
while they still turn.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankforge.plans.reuse import materialize

#: Axes refined beside the wanted ones, which speeds up the refinement of close variances.
SPARE_AXES = 8
#: Spectra combined in one task.
COMBINED = 8
#: Refinement ends when an axis is off by no more than this share of the total variance.
TOLERANCE = 1e-13
MAX_PASSES = 20


@dataclass
class Spectrum:
    """Count, mean and scatter (as eigenvalues and eigenvectors) of a set of vectors."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @staticmethod
    def empty(size: int) -> Spectrum:
        return Spectrum(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray) -> None:
        """Take in one vector."""
        apart = vector - self.mean
        self.count += 1
        self.mean = self.mean + apart / self.count
        self._update(apart * np.sqrt((self.count - 1) / self.count))

    def merge(self, other: Spectrum) -> None:
        """Take in the vectors behind ``other``: one update for each of its axes and one for the means."""
        if not other.count:
            return
        both = self.count + other.count
        apart = other.mean - self.mean
        self._update(apart * np.sqrt(self.count * (other.count / both)))
        for value, axis in zip(other.values, other.axes.T, strict=True):
            if value > 0:
                self._update(axis * np.sqrt(value))
        self.mean = self.mean + apart * (other.count / both)
        self.count = both

    def _update(self, vector: np.ndarray) -> None:
        """Add the outer product of ``vector`` with itself to the scatter."""
        self.values, self.axes = rank_one_update(self.values, self.axes, vector)


def rank_one_update(values: np.ndarray, axes: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors of ``axes * values * axes.T + vector * vector.T``.

    Deflation: an axis on which ``vector`` has no part stays as it is, and among equal eigenvalues
    the axes are turned so that ``vector`` has a part on one of them only.
    """
    parts = vector @ axes
    size = float(parts @ parts)
    if size == 0:
        return values, axes
    near = 8 * np.finfo(float).eps * max(values[-1], size)
    equal = np.flatnonzero(np.diff(values) <= near)
    if equal.size:
        axes = axes.copy()
        for group in np.split(equal, np.flatnonzero(np.diff(equal) > 1) + 1):
            run = slice(group[0], group[-1] + 2)
            mirror = parts[run].copy()
            length = np.sqrt(mirror @ mirror)
            mirror[-1] += length if mirror[-1] >= 0 else -length
            square = mirror @ mirror
            if square > 0:
                axes[:, run] -= np.outer(axes[:, run] @ mirror, 2 / square * mirror)
                last = -length if parts[run][-1] >= 0 else length
                parts[run] = 0
                parts[run.stop - 1] = last
    moved = np.flatnonzero(parts * parts > near * 1e-3)
    if not moved.size:
        return values, axes
    poles, weights = values[moved], parts[moved] ** 2
    roots, gaps = _secular_roots(poles, weights)
    # The parts for which these roots are exact keep the new axes at right angles.
    apart = poles[None, :] - poles[:, None]
    np.fill_diagonal(apart, 1.0)
    ratios = -gaps / np.where(np.eye(len(poles), dtype=bool), 1.0, apart.T)
    exact = np.sqrt(np.abs(np.prod(ratios, axis=0))) * np.sign(parts[moved])
    turn = exact[:, None] / gaps.T
    turn /= np.sqrt((turn * turn).sum(axis=0))
    values, axes = values.copy(), axes if equal.size else axes.copy()
    values[moved] = roots
    axes[:, moved] = axes[:, moved] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], axes[:, order]


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - root))`` and the distances ``poles - root`` (by root, pole).

    One root lies above each pole and below the next. All are found at once, as distances from the
    nearer pole so that small ones stay exact, by steps of a rational function with both poles.
    """
    n = len(poles)
    rows = np.arange(n)
    above = np.append(poles[1:], poles[-1] + 2 * weights.sum())
    width = above - poles
    middle = 1 + (weights / (poles - (poles + width / 2)[:, None])).sum(axis=1)
    upper = (middle < 0) & (rows < n - 1)
    nearest = rows + upper
    from_pole = poles - poles[nearest][:, None]
    side = width / 2
    low = np.where(upper, -side, np.where(middle < 0, side, 0.0))
    high = np.where(upper, 0.0, np.where(middle < 0, width, side))
    other = np.where(upper, poles, above) - poles[nearest]
    own, far = weights[nearest], np.append(weights, 0.0)[rows + ~upper]
    # The start takes both poles as they are and the sum of all others as it is half-way.
    half = np.where(upper, -side, side)
    rest = middle + own / half - far / (other - half)
    start = _smaller_root(rest, rest * other + own + far, own * other)
    step = np.where((start > low) & (start < high), start, (low + high) / 2)
    same_side = (rows <= rows[:, None]) ^ upper[:, None]
    for _ in range(60):
        inverse = 1 / (from_pole - step[:, None])
        value = 1 + inverse @ weights
        squares = np.square(inverse, out=inverse)
        slope = squares @ weights
        near_slope = (squares * same_side) @ weights
        low, high = np.where(value < 0, step, low), np.where(value < 0, high, step)
        # Each step puts the slopes from either side of the root into the pole on that side.
        ahead = other - step
        c = value - ahead * (slope - near_slope) + step * near_slope
        move = _smaller_root(c, (ahead - step) * value + step * ahead * slope, -step * ahead * value)
        # The error after a step is about the square of its length.
        settled = np.abs(move) <= 1e-9 * np.abs(step)
        new = step + move
        step = np.where(settled | ((new > low) & (new < high)), new, (low + high) / 2)
        if settled.all():
            break
    return poles[nearest] + step, from_pole - step[:, None]


def _smaller_root(c: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smaller root of each ``c x^2 - a x + b``, without cancellation."""
    root = np.sqrt(np.abs(a * a - 4 * b * c))
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))


_SPECTRUM = "number long, count long, mean binary, values binary, axes binary"


def _row(number: int, found: Spectrum) -> pa.RecordBatch:
    packed = [a.astype("<f8").tobytes() for a in (found.mean, found.values, found.axes)]
    columns = [[number], [found.count], *([p] for p in packed)]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=["number", "count", "mean", "values", "axes"])


def _unpacked(count: int, mean: bytes, values: bytes, axes: bytes) -> Spectrum:
    mean, values = np.frombuffer(mean, "<f8"), np.frombuffer(values, "<f8")
    return Spectrum(count, mean, values, np.frombuffer(axes, "<f8").reshape(len(mean), len(mean)))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype("float64").reshape(-1, size)


def _task_spectra(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    found = Spectrum.empty(size)
    for batch in batches:
        for vector in _matrix(batch.column(0), size):
            found.add(vector)
    if found.count:
        yield _row(TaskContext.get().partitionId(), found)


def _combined(table: pa.Table) -> pa.Table:
    rows = sorted(table.to_pylist(), key=lambda r: r["number"])
    first, *others = (_unpacked(r["count"], r["mean"], r["values"], r["axes"]) for r in rows)
    for other in others:
        first.merge(other)
    return pa.Table.from_batches([_row(rows[0]["number"] // COMBINED, first)])


def _spectrum(vectors: DataFrame, size: int) -> Spectrum | None:
    """The spectrum of all vectors, combined in groups of tasks until one is left."""
    spectra = materialize(vectors.mapInArrow(functools.partial(_task_spectra, size=size), _SPECTRUM), "spectra")
    largest = spectra.agg(F.max("number")).first()[0]
    while largest:
        group = F.expr(f"number div {COMBINED}")
        spectra = materialize(spectra.groupBy(group.alias("group")).applyInArrow(_combined, _SPECTRUM), "spectra")
        largest //= COMBINED
    only = spectra.first()
    return _unpacked(only["count"], only["mean"], only["values"], only["axes"]) if only else None


def _products(batches: Iterator[pa.RecordBatch], mean: np.ndarray, axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """This task's part of the covariance times ``axes``, with the sums of the vectors behind it."""
    total = np.zeros((len(mean), axes.shape[1] + 1))
    for batch in batches:
        apart = _matrix(batch.column(0), len(mean)) - mean
        total[:, :-1] += apart.T @ (apart @ axes)
        total[:, -1] += apart.sum(axis=0)
    cells = pa.array(np.arange(total.size)), pa.array(total.ravel())
    yield pa.RecordBatch.from_arrays(list(cells), names=["cell", "amount"])


def _refined(vectors: DataFrame, found: Spectrum, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, and the ``count`` largest variances with their axes, by Rayleigh-Ritz steps over all vectors."""
    mean, axes = found.mean, found.axes[:, ::-1][:, : count + SPARE_AXES]
    variance = found.values.sum() / found.count
    for _ in range(MAX_PASSES):
        axes = np.linalg.qr(axes)[0]
        cells = vectors.mapInArrow(functools.partial(_products, mean=mean, axes=axes), "cell long, amount double")
        # As many rows as the vectors have dimensions, times the axes.
        sums = cells.groupBy("cell").agg(F.sum("amount").alias("amount")).orderBy("cell").collect()
        total = np.array([r.amount for r in sums]).reshape(len(mean), -1) / found.count
        shift = total[:, -1]
        image = total[:, :-1] - np.outer(shift, shift @ axes)
        mean = mean + shift
        inner = axes.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        off = image @ turn - (axes @ turn) * values
        axes = image @ turn
        scale = np.sqrt((axes * axes).sum(axis=0))
        axes = np.where(scale > 0, axes / np.where(scale > 0, scale, 1), 0)
        if np.abs(off[:, :count]).max(initial=0) <= TOLERANCE * variance:
            break
    wanted = values[:count] > 1e-12 * variance
    return mean, values[:count][wanted], np.ascontiguousarray(axes[:, :count][:, wanted])


@dataclass
class Whitening:
    """A fitted whitening: subtract ``mean``, project on ``axes`` (columns), divide by the deviations."""

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float


def usable(vector: str) -> Column:
    """True for arrays without null, NaN or infinite entries; false for null ones."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False))


def _right_size(vectors: DataFrame, vector: str, size: int) -> DataFrame:
    return vectors.where(usable(vector) & (F.size(vector) == size))


def fit(vectors: DataFrame, vector: str = "embedding", components: int = 8) -> Whitening:
    """Fit on every usable row of ``vectors``; repeated rows count as often as they occur.

    Rows with a null vector or a null, NaN or infinite entry are left out, and so are vectors of
    another length than most have (the longer one on a tie). Axes without variance are dropped, so
    fewer than ``components`` may come back, and none from an empty table. A task holds a few square
    matrices as wide as the vectors are long, and each vector costs the product of two of them.
    """
    sizes = vectors.where(usable(vector) & (F.size(vector) > 0)).groupBy(F.size(vector).alias("size")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    rows = _right_size(vectors, vector, most["size"]).select(F.col(vector).cast("array<double>"))
    found = _spectrum(rows, most["size"])
    mean, variances, axes = _refined(rows, found, min(components, most["size"]))
    return Whitening(found.count, mean, axes, variances, float(found.values.sum() / found.count))


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """The rows that :func:`fit` can use, with ``whitened``: one number for each axis of ``model``.

    The other columns stay as they are; a column named ``whitened`` is replaced.
    """
    rows = _right_size(vectors, vector, len(model.mean)).drop("whitened")
    scaled = model.axes / np.sqrt(model.variances)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def project(column: pd.Series) -> pd.Series:
        apart = np.stack(column.to_numpy()).astype("float64") - model.mean
        return pd.Series(list(apart @ scaled))

    return rows.withColumn("whitened", project(vector))

