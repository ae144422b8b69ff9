"""Vectors on their principal components, each scaled to unit variance.

The eigenvectors of the covariance are found in three steps:

1. Every partition reads its vectors once. Each is a rank-one change of the
   scatter around the running mean, and the spectrum (eigenvalues and axes) is
   updated by the roots of the secular equation. Directions that a vector
   doesn't touch, and equal eigenvalues, are set aside first (deflation).
2. Spectra are combined in groups, level by level: the axes of one are applied
   to the other as further rank-one changes, and so is the distance of their
   means.
3. A Rayleigh-Ritz step removes what rounding left: the covariance is summed up
   anew, exactly centred and on the axes found, and its small remaining turn is
   solved for.

A task holds some spectra, whose size is the square of the vectors' length and
does not depend on their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.common import Scratch

#: Spectra that one task combines.
FAN_IN = 16
_EPS = np.finfo(np.float64).eps


@dataclass(frozen=True)
class Whitening:
    """What a table of vectors has in common: their number, the exact sum of
    each dimension, the variance along each axis (largest first) and the axes,
    one a column."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    def rank(self) -> int:
        """Axes along which the vectors differ by more than rounding."""
        return int((self.values > len(self.values) * _EPS * self.values.sum()).sum())


def _secular_roots(d: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The zeros of ``1 + sum(w / (d - x))``, one above each of the rising
    ``d``, and their distances ``x - d`` from all of them (a row for each)."""
    m = len(d)
    above = np.append(d[1:], d[-1] + w.sum())
    half = (above - d) / 2
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        # Measured from the nearer end, a zero close to it keeps all its digits.
        right = 1 + (w / (d - (d + half)[:, None])).sum(axis=1) < 0
        right[-1] = False
        origin = np.where(right, above, d)
        low, high = np.where(right, -half, 0.0), np.where(right, 0.0, half)
        high[-1] = 2 * half[-1]
        poles = d - origin[:, None]
        below = w * np.tri(m)
        p, q = np.diagonal(poles), np.append(np.diagonal(poles, 1), np.inf)
        x, open_ = (low + high) / 2, np.arange(m)
        for _ in range(100):
            at = x[open_]
            r = 1 / (poles[open_] - at[:, None])
            f = 1 + r @ w
            low[open_], high[open_] = np.where(f <= 0, at, low[open_]), np.where(f >= 0, at, high[open_])
            r *= r
            a = np.einsum("ij,ij->i", r, below[open_])
            b = r @ w - a
            # Both neighbours as poles, everything else as a constant: a quadratic in the step.
            u, v = p[open_] - at, q[open_] - at
            last = np.isinf(v)
            v[last], b[last] = 1, 0
            c = f - u * a - v * b
            k = f * u * v
            g = (u + v) * f - u * v * (a + b)
            root = np.sqrt(np.maximum(g * g - 4 * k * c, 0))
            step = np.where(last, f * u / c, np.where(g > 0, 2 * k / (g + root), (g - root) / (2 * c)))
            new = at + step
            new = np.where((new > low[open_]) & (new < high[open_]), new, (low[open_] + high[open_]) / 2)
            x[open_] = new
            open_ = open_[np.abs(new - at) > 1e-7 * np.abs(new)]  # each step squares what is missing
            if not len(open_):
                break
    return origin + x, x[:, None] - poles


def add_rank_one(values: np.ndarray, axes: np.ndarray, v: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """The rising eigenvalues and the eigenvectors (columns) of
    ``axes @ diag(values) @ axes.T + weight * outer(v, v)``."""
    z = np.sqrt(weight) * (axes.T @ v)
    size = values[-1] + z @ z
    if not size > 0:
        return values, axes
    tolerance = 8 * _EPS * size
    axes, ends = axes.copy(), np.flatnonzero(np.diff(values) > tolerance) + 1
    for i, j in zip([0, *ends], [*ends, len(values)]):
        # Among equal eigenvalues the axes may be turned until one holds all of v.
        if j - i > 1 and (norm := np.linalg.norm(z[i:j])) > 0:
            u = z[i:j].copy()
            sign = 1.0 if u[-1] >= 0 else -1.0
            u[-1] += sign * norm
            axes[:, i:j] -= np.outer(axes[:, i:j] @ u, 2 * u / (u @ u))
            z[i:j] = 0
            z[j - 1] = -sign * norm
    hit = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > tolerance)
    if len(hit):
        d = values[hit]
        roots, gaps = _secular_roots(d, z[hit] ** 2)
        # The change that has exactly these roots gives orthogonal eigenvectors.
        apart = np.abs(d - d[:, None])
        np.fill_diagonal(apart, 1)
        exact = np.exp((np.log(np.abs(gaps)).sum(axis=0) - np.log(apart).sum(axis=0)) / 2) * np.sign(z[hit])
        turn = (exact / gaps).T
        axes[:, hit] = axes[:, hit] @ (turn / np.linalg.norm(turn, axis=0))
        values = values.copy()
        values[hit] = roots
        order = np.argsort(values, kind="stable")
        values, axes = values[order], axes[:, order]
    return values, axes


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("vector")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _find_spectrum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, sums, mean = 0, None, None
    for batch in batches:
        if len(batch) == 0:
            continue
        x = _vectors(batch)
        if sums is None:
            size = x.shape[1]
            sums, mean, values, axes = np.zeros(size, x.dtype), np.zeros(size), np.zeros(size), np.eye(size)
        sums = sums + x.sum(axis=0)
        for row in x:
            n += 1
            off = row - mean
            mean = mean + off / n
            if n > 1:
                values, axes = add_rank_one(values, axes, off, (n - 1) / n)
    if n:
        yield _one_row(part=TaskContext.get().partitionId(), n=n, sums=sums, mean=mean, spectrum=np.concatenate([values, axes.ravel()]))


def _one_row(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array([v]) for k, v in columns.items()})


def _join_spectra(rows: pd.DataFrame) -> pd.DataFrame:
    whole = None
    for r in rows.sort_values("part").itertuples():
        size = len(r.mean)
        values, axes = r.spectrum[:size], r.spectrum[size:].reshape(size, size)
        if whole is None:
            n, sums, mean, whole = r.n, r.sums, r.mean, (values, axes)
            continue
        for value, axis in zip(values, axes.T):
            whole = add_rank_one(*whole, axis, max(value, 0.0))
        off = r.mean - mean
        whole = add_rank_one(*whole, off, n / (n + r.n) * r.n)
        n, sums = n + r.n, sums + r.sums
        mean = mean + off * (r.n / n)
    spectrum = np.concatenate([whole[0], whole[1].ravel()])
    return pd.DataFrame({"part": [r.part // FAN_IN], "n": [n], "sums": [sums], "mean": [mean], "spectrum": [spectrum]})


def _add_grams(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("part")
    return pd.DataFrame({"part": [rows.part.iloc[0] // FAN_IN], "gram": [np.sum(np.stack(rows.gram.to_numpy()), axis=0)]})


def _fold(parts: DataFrame, add: Callable[[pd.DataFrame], pd.DataFrame], scratch: Scratch):
    """The one row that is left when rows are combined ``FAN_IN`` at a time."""
    parts = scratch.keep(parts)
    left = parts.agg(F.max("part")).first()[0]
    while left:
        parts = parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(add, parts.schema)
        left //= FAN_IN
    return parts.first()


def fit_whitening(vectors: DataFrame, scratch: Scratch) -> Whitening | None:
    """The spectrum of the column ``vector``: arrays of one length, of longs or
    doubles, without nulls. None when there are no rows."""
    kind = vectors.schema["vector"].dataType.simpleString()
    found = _fold(vectors.select("vector").mapInArrow(_find_spectrum, f"part long, n long, sums {kind}, mean array<double>, spectrum array<double>"), _join_spectra, scratch)
    if found is None:
        return None
    n, sums, size = found.n, np.array(found.sums), len(found.mean)
    axes = np.linalg.qr(np.reshape(found.spectrum[size:], (size, size)))[0]

    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            on = centred(_vectors(batch), n, sums) @ axes
            total += on.T @ on
        yield _one_row(part=TaskContext.get().partitionId(), gram=total.ravel())

    total = np.reshape(_fold(vectors.select("vector").mapInArrow(gram, "part long, gram array<double>"), _add_grams, scratch).gram, (size, size))
    values, turn = np.linalg.eigh(total / n)
    return Whitening(n, sums, np.maximum(values[::-1], 0), (axes @ turn)[:, ::-1])


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x`` less the mean. Whole numbers are subtracted before they are divided,
    which loses no digits."""
    if x.dtype.kind == "i" and n * float(np.abs(x).max(initial=0)) < 2**62:
        return (n * x - sums) / n
    return x - sums / n


def on_components(model: Whitening, vector: Column, components: int) -> Column:
    """``vector`` on the first components, each with unit variance. Null on
    components along which the fitted vectors don't differ."""
    take = min(components, len(model.values))
    sound = min(take, model.rank())
    axes = model.axes[:, :sound] / np.sqrt(model.values[:sound])
    n, sums = model.n, model.sums

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        if vectors.empty:
            return pd.Series([], dtype=object)
        z = centred(np.stack(vectors.to_numpy()), n, sums) @ axes
        return pd.Series([[*row, *[None] * (take - sound)] for row in z.tolist()])

    return project(vector)


def identity_error(whitened: DataFrame, column: str, components: int) -> float | None:
    """The largest absolute entry of the column's covariance less the identity,
    over components that are not null. Null when there is none."""
    z = [F.get(column, F.lit(i)) for i in range(components)]
    entries = [F.abs(F.covar_pop(z[i], z[j]) - float(i == j)) for i in range(components) for j in range(i + 1)]
    return whitened.agg(F.array_max(F.array(*entries))).first()[0]


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """One row per row of ``rows`` with a sound vector: its key, ``vector``,
    ``whitened`` (its place on the leading principal components, each scaled to
    unit variance) and, alike for all rows of one vector length, ``n`` (rows
    fitted), ``sums`` (of each dimension), ``explained`` (the share of all
    variance on each component) and ``identity_error`` (how far the covariance of
    ``whitened`` is from the identity).

    Rows are left out whose vector is null, empty or holds null or non-finite
    numbers. Vectors of each length are whitened by themselves. Keys may repeat
    or be null. A component along which no vectors differ is null.
    """
    scratch = Scratch(rows.sparkSession, "whitening")
    v = F.col("vector")
    odd = lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf"))
    kind = "array<long>" if isinstance(rows.schema[vector].dataType.elementType, T.IntegralType) else "array<double>"
    named = rows.select(F.col(key).alias("key"), F.col(vector).cast(kind).alias("vector"))
    sound = named.where((F.size(v) > 0) & ~F.exists(v, odd))
    whole = None
    for size in sorted(r[0] for r in sound.select(F.size(v)).distinct().collect()):
        some = sound.where(F.size(v) == size)
        model = fit_whitening(some, scratch)
        done = scratch.keep(some.select("key", "vector", on_components(model, v, components).alias("whitened")))
        error = identity_error(done, "whitened", min(components, size))
        share = (model.values / (model.values.sum() or 1.0))[:components]
        done = done.select(
            F.col("key").alias(key), "vector", "whitened", F.lit(model.n).cast("long").alias("n"), F.lit(model.sums.tolist()).alias("sums"),
            F.lit(share.tolist()).alias("explained"), F.lit(error).cast("double").alias("identity_error"),
        )
        whole = done if whole is None else whole.union(done)
    if whole is None:
        shape = f"vector {kind}, whitened array<double>, n long, sums {kind}, explained array<double>, identity_error double"
        empty = rows.sparkSession.createDataFrame([], shape)
        return named.where("false").select(F.col("key").alias(key)).join(empty, how="cross")
    return whole
