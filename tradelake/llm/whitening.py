"""Whitening of embedding vectors: centred, turned to their principal components, and scaled to equal spread.

Sums and products run over the distinct vectors as Spark jobs in whole numbers,
so the covariance is exact and does not depend on how rows are dealt. Only
the covariance itself, whose size depends on the vectors' length alone, comes to
the driver. There its eigenvectors are found by spectral divide and conquer:
the polar factor of the shifted matrix tells eigenvalues above the shift from
those below, which splits the space in two, again and again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.vectors import usable
from tradelake.sources.lake import Lake, new_run_root

MOST = 2**40
EPS = np.finfo(np.float64).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by QR-based dynamically weighted Halley steps."""
    size = len(matrix)
    norm = np.linalg.norm(matrix)
    if not norm:
        return np.eye(size)
    x, least = matrix / norm, EPS
    for _ in range(12):
        gap = max(0.0, 4 * (1 - least**2) / least**4) ** (1 / 3)
        root = np.sqrt(1 + gap)
        a = root + np.sqrt(max(0.0, 8 - 4 * gap + 8 * (2 - least**2) / (least**2 * root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.concatenate([np.sqrt(c) * x, np.eye(size)]))
        stepped = b / c * x + (a - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        stepped = (stepped + stepped.T) / 2
        moved, x = np.linalg.norm(stepped - x), stepped
        least = min(1.0, least * (a + b * least**2) / (1 + c * least**2))
        if moved <= 10 * EPS * np.sqrt(size) and 1 - least < 1e-12:
            break
    return x


def split_space(matrix: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first columns belong to the larger eigenvalues, and how many these are.

    None if all eigenvalues are equal within rounding.
    """
    size = len(matrix)
    middle = np.trace(matrix) / size
    norm = np.linalg.norm(matrix)
    spread = np.linalg.norm(matrix - middle * np.eye(size))
    if spread <= 4 * EPS * size * norm:
        return None
    best = None
    # The mean parts any two different eigenvalues. Other shifts serve where one lies on an eigenvalue.
    for shift in (np.median(np.diag(matrix)), middle, middle + spread / size / 7, middle - spread / size / 7):
        above = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
        count = int(round(np.trace(above)))
        if not 0 < count < size:
            continue
        start = np.linalg.qr(above @ np.random.default_rng(size).standard_normal((size, count)))[0]
        basis = np.linalg.qr(above @ start, mode="complete")[0]
        left = np.linalg.norm(basis[:, :count].T @ matrix @ basis[:, count:])
        if best is None or left < best[0]:
            best = left, basis, count
        if left <= 20 * EPS * size * norm:
            break
    return best and best[1:]


def principal_components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and its unit eigenvectors as columns."""
    values, columns, todo = [], [], [np.eye(len(matrix))]
    while todo:
        basis = todo.pop()
        part = basis.T @ matrix @ basis
        part = (part + part.T) / 2
        found = split_space(part) if len(part) > 1 else None
        if found is None:
            values += np.diag(part).tolist()
            columns += list(basis.T)
        else:
            turned, count = found
            todo += [basis @ turned[:, :count], basis @ turned[:, count:]]
    order = np.argsort(-np.array(values), kind="stable")
    vectors = np.array(columns)[order].T
    # Either sign would do; the largest entry decides, so that runs agree.
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])
    return np.array(values)[order], vectors * signs


@dataclass
class Whitening:
    """How to whiten vectors of one length. Their entries are counted from ``centre``."""

    count: int
    centre: np.ndarray
    sums: np.ndarray
    weights: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, entries: np.ndarray) -> np.ndarray:
        return ((entries - self.centre) - self.sums.astype(np.float64) / self.count) @ self.weights

    def deviations(self, entries: np.ndarray) -> np.ndarray:
        """Sums of squares of ``count * entry - sum``, exact; beyond 64 bits they stop at the largest such number."""
        away = entries - self.centre
        most = int(np.abs(away).max(initial=0)) * self.count + int(np.abs(self.sums).max(initial=0))
        if most**2 * len(self.centre) < 2**63:
            return ((away * self.count - self.sums.astype(np.int64)) ** 2).sum(axis=1)
        exact = ((away.astype(object) * self.count - self.sums) ** 2).sum(axis=1)
        return np.array([min(x, 2**63 - 1) for x in exact], dtype=np.int64)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Rows of a batch with vectors of equal length, as a matrix of whole numbers."""
    lengths = batch.column("entries").value_lengths().to_numpy()
    for length in np.unique(lengths).tolist():
        rows = batch.filter(pa.array(lengths == length))
        yield length, rows, rows.column("entries").flatten().to_numpy().reshape(-1, length)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact ``left.T @ right`` of whole numbers."""
    most = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * len(left)
    if most < 2**53:
        return (left.T.astype(np.float64) @ right.astype(np.float64)).astype(np.int64).astype(object)
    return left.T.astype(object).dot(right.astype(object))


def _summed(fitted: DataFrame, centres: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Sums of products of all vectors' entries (and a one before them), counted from their length's centre."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = defaultdict(int)
        for batch in batches:
            for length, _, entries in _by_length(batch):
                ones = np.ones((len(entries), 1), np.int64)
                if length in centres:
                    away = np.concatenate([ones, entries - centres[length]], axis=1)
                    sums[length] += _products(away, away)
                else:
                    sums[length] += _products(ones, np.concatenate([ones, entries], axis=1))
        for length, total in sums.items():
            i, j = np.indices(total.shape)
            yield pa.record_batch({
                "length": pa.array([length] * total.size, pa.int32()),
                "i": pa.array(i.ravel(), pa.int32()), "j": pa.array(j.ravel(), pa.int32()),
                "total": pa.array([Decimal(int(x)) for x in total.ravel()], pa.decimal128(38, 0)),
            })

    parts = fitted.mapInArrow(work, "length int, i int, j int, total decimal(38,0)")
    totals: dict = defaultdict(dict)
    for row in parts.groupBy("length", "i", "j").agg(F.sum("total").alias("total")).collect():
        totals[row.length][row.i, row.j] = int(row.total)
    out = {}
    for length, entries in totals.items():
        out[length] = np.zeros((max(i for i, _ in entries) + 1, length + 1), dtype=object)
        for at, total in entries.items():
            out[length][at] = total
    return out


def _identity_errors(fitted: DataFrame, models: dict[int, Whitening]) -> dict[int, float]:
    """Largest difference between the covariance of whitened vectors and the identity, for each length."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = defaultdict(int)
        for batch in batches:
            for length, _, entries in _by_length(batch):
                white = models[length].apply(entries)
                sums[length] += white.T @ white
        for length, total in sums.items():
            i, j = np.indices(total.shape)
            yield pa.record_batch({
                "length": pa.array([length] * total.size, pa.int32()),
                "i": pa.array(i.ravel(), pa.int32()), "j": pa.array(j.ravel(), pa.int32()), "total": pa.array(total.ravel()),
            })

    totals = fitted.mapInArrow(work, "length int, i int, j int, total double").groupBy("length", "i", "j").agg(F.sum("total").alias("total"))
    errors: dict = defaultdict(float)
    for row in totals.collect():
        errors[row.length] = max(errors[row.length], abs(row.total / models[row.length].count - (row.i == row.j)))
    return errors


def fit_whitening(fitted: DataFrame, components: int) -> dict[int, Whitening]:
    """Whitening of the distinct vectors ``entries`` (arrays of whole numbers) for each length they have."""
    first = _summed(fitted, {})
    centres = {n: np.array([round(x / s[0, 0]) for x in s[0, 1:]], dtype=np.int64) for n, s in first.items()}
    models = {}
    for length, total in _summed(fitted, centres).items():
        count, sums = total[0, 0], total[0, 1:]
        # n * sum(xy) - sum(x) * sum(y) is whole: nothing is rounded before the division.
        exact = count * total[1:, 1:] - np.outer(sums, sums)
        covariance = (exact / count**2).astype(np.float64)
        values, vectors = principal_components(covariance)
        kept = values[:components] > max(0.0, values[0]) * EPS * length
        values, vectors = values[:components][kept], vectors[:, :components][:, kept]
        models[length] = Whitening(count, centres[length], sums, vectors / np.sqrt(values), values / np.trace(covariance))
    for length, error in _identity_errors(fitted, models).items():
        models[length].identity_error = error
    return models


def whiten(
    vectors: DataFrame, components: int = 16, scale: float = 64.0, shift: int = 1_000_000,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Whitened principal components of vectors whose entries are taken as ``floor(scale * x) + shift``.

    Means and covariance are those of the distinct vectors, each counted once.
    Returns a row for each vector and component, from 1 on by falling variance:
    ``vec_id, component, n`` (distinct vectors), ``deviation`` (squared distance from the
    mean, times n squared; exact), ``whitened``, ``explained`` (the component's share of all variance)
    and ``identity_error`` (how far the whitened vectors' covariance is from the identity).

    Vectors that are null, empty or hold null or non-finite entries have no rows. There are at most
    ``components`` components, and none whose variance is nil within rounding: equal vectors only, or a single one, give no rows.
    Vectors of different lengths are whitened apart. Scaled entries beyond 2**40 count as
    2**40. Repeated rows are all returned; other columns are ignored.
    """
    spark = vectors.sparkSession
    entries = F.transform(
        vector_col, lambda x: F.floor(F.least(F.greatest(x.cast("double") * scale, F.lit(-float(MOST))), F.lit(float(MOST)))) + shift
    )
    rows = vectors.where(usable(F.col(vector_col))).select(F.col(id_col).alias("vec_id"), entries.alias("entries"))
    lake = Lake(spark, new_run_root(spark, "whitening"))
    lake.replace(rows.select("entries").distinct(), "fitted")
    try:
        models = fit_whitening(lake.read("fitted"), components)
    finally:
        lake.remove("fitted")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, own, numbers in _by_length(batch):
                model = models[length]
                white, count = model.apply(numbers), model.weights.shape[1]
                each = np.repeat(np.arange(len(numbers)), count)
                yield pa.record_batch({
                    "vec_id": own.column("vec_id").take(pa.array(each)),
                    "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(numbers))),
                    "n": pa.array(np.full(len(each), model.count, np.int64)),
                    "deviation": pa.array(model.deviations(numbers)[each]),
                    "whitened": pa.array(white.ravel()),
                    "explained": pa.array(np.tile(model.explained, len(numbers))),
                    "identity_error": pa.array(np.full(len(each), model.identity_error)),
                })

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(
        work,
        f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double",
    )
