"""Whitening embeddings: decorrelated components of equal variance, from a distributed covariance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hindcast.llm.vectors import all_finite, fixed_point, matrix
from hindcast.session import new_work_dir


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, off-diagonal, q) with ``a = q @ t @ q.T`` for a symmetric ``a``, by Householder reflections."""
    t, q = a.astype(float).copy(), np.eye(len(a))
    for k in range(len(t) - 2):
        v = t[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if not v.any():
            continue
        v /= np.linalg.norm(v)
        t[k + 1 :] -= 2 * np.outer(v, v @ t[k + 1 :])
        t[:, k + 1 :] -= 2 * np.outer(t[:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(t).copy(), np.diag(t, -1).copy(), q


def values_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Number of eigenvalues of the tridiagonal matrix below each point, from the signs of its Sturm sequence."""
    tiny = np.finfo(float).tiny ** 0.5
    ratio = diagonal[0] - at
    below = (ratio < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        ratio = d - at - e * e / np.where(np.abs(ratio) < tiny, -tiny, ratio)
        below += ratio < 0
    return below


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each bisected until no double lies between its bounds."""
    reach = np.abs(np.concatenate([[0], off])) + np.abs(np.concatenate([off, [0]]))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    high += np.finfo(float).eps * np.abs(high)
    place = len(diagonal) - 1 - np.arange(count)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return low
        above = values_below(diagonal, off, middle) <= place
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def leading_vectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors as columns, by inverse iteration; those of close values are made orthogonal to each other."""
    t = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    scale = max(np.abs(t).sum(axis=0).max(), np.finfo(float).tiny)
    start = np.random.default_rng(0).standard_normal((len(values), len(diagonal)))
    vectors = np.zeros((len(diagonal), len(values)))
    for k, value in enumerate(values):
        # Shifts of one cluster stay apart, and off the exact value, where the matrix has no inverse.
        shifted = t - (value + scale * np.finfo(float).eps * (k + 1)) * np.eye(len(t))
        cluster = vectors[:, :k][:, values[:k] - value <= 1e-3 * scale]
        v = start[k]
        for _ in range(4):
            v = np.linalg.solve(shifted, v)
            for _ in range(2):
                v = v / np.linalg.norm(v)
                v -= cluster @ (cluster.T @ v)
            v /= np.linalg.norm(v)
        vectors[:, k] = v
    return vectors


@dataclass
class Whitening:
    """What projects a vector: ``(n * x - sums) / n @ projection`` for whole-number vectors ``x``."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float


def _partial_covariance(n: int, sums: np.ndarray):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), len(sums)))
        for batch in batches:
            if batch.num_rows:
                centred = (matrix(batch.column(0)) * n - sums) / n
                total += centred.T @ centred
        i, j = np.triu_indices(len(sums))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "part"])

    return add


def _fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on the distinct vectors of ``vectors`` (x); None if there is none with any spread."""
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "distinct-vectors")
    vectors.select("x").distinct().write.parquet(folder)
    fit = spark.read.parquet(folder)
    usual = fit.where(F.size("x") > 0).groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        return None
    fit = fit.where(F.size("x") == usual["width"])
    totals = fit.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("total")).collect()
    n, sums = usual["count"], np.array([total for _, total in sorted(totals)], dtype=np.int64)
    parts = fit.mapInArrow(_partial_covariance(n, sums), "i long, j long, part double")
    covariance = np.zeros((len(sums), len(sums)))
    for i, j, total in parts.groupBy("i", "j").agg(F.sum("part")).collect():
        covariance[i, j] = covariance[j, i] = total / n
    diagonal, off, q = tridiagonal(covariance)
    values = leading_values(diagonal, off, min(components, len(sums)))
    values = values[values > len(sums) * np.finfo(float).eps * max(values[0], 0)]
    if not len(values):
        return None
    projection = q @ leading_vectors(diagonal, off, values) / np.sqrt(values)
    error = np.abs(projection.T @ covariance @ projection - np.eye(len(values))).max()
    return Whitening(n, sums, projection, values / np.trace(covariance), float(error))


def whiten(embeddings: DataFrame, components: int = 16, steps: int = 64) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for each row and leading component.

    ``embeddings`` needs vec_id and embedding; other columns are ignored.
    Components of a vector are taken as whole numbers of ``1 / steps``, so
    equal vectors are equal exactly and sums are exact.  The covariance is that
    of the ``n`` distinct vectors, centred before multiplying; ``component``
    numbers its unit eigenvectors from 1 by falling eigenvalue, and
    ``explained`` is the eigenvalue's share of the whole variance.
    ``deviation`` is the exact squared distance from the mean, times ``n``
    squared.  ``identity_error`` is the largest entry by which the covariance
    of the whitened distinct vectors misses the identity; it follows from the
    covariance, as whitening is linear.

    Rows are left out if their vector is null, is not finite throughout, or
    differs in length from most distinct vectors (the longest of equally
    frequent lengths).  Repeated rows are returned each.  Directions without
    any spread give no component; if all vectors are equal, or the table is
    empty, nothing is returned.  Only one matrix with the width of a vector
    reaches the driver.
    """
    spark = embeddings.sparkSession
    rows = embeddings.where(all_finite(F.col("embedding"))).select("vec_id", fixed_point(F.col("embedding"), steps).alias("x"))
    schema = (
        f"vec_id {dict(embeddings.dtypes)['vec_id']}, component int, n long, deviation decimal(38,0), "
        "whitened double, explained double, identity_error double"
    )
    fitted = _fit(rows, components)
    if fitted is None:
        return spark.createDataFrame([], schema)
    shared = spark.sparkContext.broadcast(fitted)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        k = model.projection.shape[1]
        for batch in batches:
            if not batch.num_rows:
                continue
            centred = matrix(batch.column(1)) * model.n - model.sums
            if float(np.abs(centred).max()) ** 2 * centred.shape[1] < 2**62:
                deviation = pa.array((centred * centred).sum(axis=1)).cast(pa.decimal128(38, 0))
            else:
                wide = centred.astype(object)
                deviation = pa.array((wide * wide).sum(axis=1).tolist(), pa.decimal128(38, 0))
            back = np.repeat(np.arange(batch.num_rows), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(back)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows)),
                    pa.array(np.full(len(back), model.n)),
                    deviation.take(pa.array(back)),
                    pa.array((centred / model.n @ model.projection).reshape(-1)),
                    pa.array(np.tile(model.explained, batch.num_rows)),
                    pa.array(np.full(len(back), model.identity_error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.where(F.size("x") == len(fitted.sums)).mapInArrow(project, schema)
