"""Whitening of embeddings: principal components from a distributed covariance, in mixed precision.

Vectors are read in fixed point, so that sums over them are exact whatever the
order in which tasks finish. Spark adds up the covariance of all distinct vectors;
only one number for each pair of dimensions reaches the driver. Its eigenvectors
are first found in single precision, which is fast for many dimensions, and then
corrected by the matrix products of Ogita and Aishima's iteration in double
precision. Eigenvalues too close for it to tell apart are solved again among
themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.storage import saved

COMPONENTS = 4
UNITS = 256
#: Fixed-point entries beyond this size count as this.
LARGEST = (1 << 31) - 1
MAX_ITERATIONS = 20


def refine_eigenvectors(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of the symmetric matrix ``a``, from approximate eigenvectors ``x``, largest value first.

    Each iteration measures how far ``x`` is from orthonormal and from making ``a``
    diagonal, and corrects both by one matrix product; the error squares each time.
    Columns whose eigenvalues lie closer together than the remaining error, or than half
    of the digits can tell, are a cluster: they are made orthonormal only, then turned by
    the eigenvectors of ``a`` within the space that they span.
    """
    size, unit = len(a), np.eye(len(a))
    norm = np.linalg.norm(a, 2) or 1.0
    rounding, half = size * np.finfo(np.float64).eps, np.sqrt(np.finfo(np.float64).eps)
    for _ in range(MAX_ITERATIONS):
        x = x[:, np.argsort(-np.einsum("ij,ij->j", x, a @ x), kind="stable")]
        skew = unit - x.T @ x
        image = x.T @ a @ x
        values = np.diag(image) / (1 - np.diag(skew))
        close = 2 * (np.linalg.norm(image - np.diag(values), 2) + norm * np.linalg.norm(skew, 2)) + half * norm
        cluster = np.concatenate([[0], np.cumsum(np.abs(np.diff(values)) > close)])
        apart = cluster[:, None] != cluster
        gaps = np.where(apart, values[None, :] - values[:, None], 1)
        change = np.where(apart, (image + values[None, :] * skew) / gaps, skew / 2)
        x = x + x @ change
        for start, end in zip(*np.searchsorted(cluster, [range(cluster[-1] + 1), range(1, cluster[-1] + 2)]), strict=True):
            if end - start > 1:
                part, middle = x[:, start:end], values[start:end].mean()
                inner = part.T @ (a @ part - middle * part)
                x[:, start:end] = part @ np.linalg.eigh((inner + inner.T) / 2)[1][:, ::-1]
        if np.abs(change).max() <= rounding:
            break
    x = x + x @ (unit - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order] / np.linalg.norm(x[:, order], axis=0)


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of a symmetric matrix, found in single and corrected in double precision."""
    scale = np.abs(a).max() or 1.0
    return refine_eigenvectors(a, np.linalg.eigh((a / scale).astype(np.float32))[1].astype(np.float64))


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _totals(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(size, np.int64)
        for batch in batches:
            n, sums = n + batch.num_rows, sums + _rows(batch.column(0)).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(sums), pa.array([n] * size)], ["at", "total", "n"])

    return totals


def _products(size: int, centred: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each row of the matrix, what a task's vectors add to it."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((size, size))
        for batch in batches:
            rows = centred(_rows(batch.column(0)))
            found += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array([r.tobytes() for r in found])], ["at", "part"])

    return products


def _added(parts: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(part.as_buffer(), np.float64) for part in parts.column("part"))
    return pa.table({"at": parts.column("at")[:1], "part": pa.array([total.tobytes()])})


def _covariance(fit: DataFrame, n: int, size: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Mean product of every two columns of ``centred`` over all rows; tasks add up a matrix row each."""
    parts = fit.mapInArrow(_products(size, centred), "at int, part binary")
    rows = parts.groupBy("at").applyInArrow(_added, "at int, part binary").collect()
    return np.array([np.frombuffer(r["part"], np.float64) for r in sorted(rows, key=lambda r: r["at"])]) / n


def _offsets(n: int, sums: list[int]) -> Callable[[np.ndarray], np.ndarray]:
    """How far vectors are from the mean; the difference is taken in whole numbers wherever they fit."""
    fits = n * LARGEST < 1 << 62
    means, whole = np.array([s / n for s in sums]), np.array(sums if fits else [0])
    return lambda x: (n * x - whole) / n if fits else x - means


def _describe(n: int, sums: list[int], axes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    offsets = _offsets(n, sums)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, square = np.array(sums, object), sum(s * s for s in sums)
        for batch in batches:
            x = _rows(batch.column("x"))
            # Whole numbers of any size, so that no digit is lost.
            exact = x if np.abs(x).max(initial=0) < 1 << 20 and len(sums) < 1 << 20 else x.astype(object)
            deviations = n * n * (exact * exact).sum(axis=1).astype(object) - 2 * n * (x.astype(object) @ totals) + square
            columns = [
                batch.column("vec_id"),
                pa.array([str(d) for d in deviations.tolist()], pa.string()),
                pa.array(list(offsets(x) @ axes), pa.list_(pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened"])

    return describe


def whiten(vectors: DataFrame, components: int = COMPONENTS, units: int = UNITS) -> DataFrame:
    """Every vector on the leading principal components, each scaled to variance 1.

    ``vectors`` needs ``vec_id`` and ``embedding`` (an array of numbers); other columns
    are ignored. Entries count in whole steps of ``1 / units``, rounded down. Mean and
    covariance are those of the distinct vectors, each counted once. There is one row
    for each vector and each of the first ``components`` components:

    * ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (distinct vectors)
    * ``deviation``: squared distance from the mean times ``n`` squared, in steps, as an
      exact decimal; null beyond 38 digits
    * ``whitened``: the vector's coordinate, and ``explained``: the component's share of all variance
    * ``identity_error``: how far the covariance of all coordinates, measured again over
      the distinct vectors, is from the identity at most

    Vectors that are null or empty, or hold null or non-finite entries, have no rows,
    nor have those of another length than most vectors (the longer one if two are as
    common). Fixed-point entries beyond ``LARGEST`` count as that. A component without
    variance (few or equal vectors) has null for ``whitened``. Null and repeated ids keep their
    rows. Vectors shorter than ``components`` have fewer components. Without usable vectors the result is empty.
    """
    whole = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.greatest(F.least(F.floor(c.cast("double") * units), F.lit(LARGEST)), F.lit(-LARGEST)))
    rows = vectors.filter(whole & (F.size("embedding") > 0)).select(F.col("vec_id"), steps.alias("x"))
    schema = f"vec_id {dict(vectors.dtypes)['vec_id']}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size = common["size"]
    rows = rows.filter(F.size("x") == size)
    fit = saved(rows.select("x").distinct(), "distinct-vectors")
    totals = fit.mapInArrow(_totals(size), "at int, total bigint, n bigint").groupBy("at")
    totals = totals.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).orderBy("at").collect()
    n, sums = totals[0]["n"], [int(r["total"]) for r in totals]
    offsets = _offsets(n, sums)
    values, axes = eigenvectors(covariance := _covariance(fit, n, size, offsets))
    kept = min(components, size)
    varied = int((values[:kept] > size * np.finfo(np.float64).eps * max(values[0], 0)).sum())
    scaled = axes[:, :varied] / np.sqrt(values[:varied])
    error = np.abs(_covariance(fit, n, varied, lambda x: offsets(x) @ scaled) - np.eye(varied)).max() if varied else None
    found = rows.mapInArrow(_describe(n, sums, scaled), f"vec_id {dict(vectors.dtypes)['vec_id']}, deviation string, whitened array<double>")
    total = float(np.trace(covariance))
    shares = F.array(*[F.lit(float(v) / total if i < varied else None).cast("double") for i, v in enumerate(values[:kept])])
    return found.select("*", F.posexplode(shares).alias("at", "explained")).select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        F.col("deviation").try_cast("decimal(38,0)").alias("deviation"),
        F.get("whitened", F.col("at")).alias("whitened"),
        "explained",
        F.lit(error).cast("double").alias("identity_error"),
    )
