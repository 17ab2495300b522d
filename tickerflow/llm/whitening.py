"""Whitening of embeddings, with the covariance taken from variances of sums."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.tables import read, saved
from tickerflow.llm.topk import scaled_integers

ROWS_AT_ONCE = 2048

_ROW = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
_LIMIT = 2**62


@dataclass
class Whitening:
    """What maps a vector to uncorrelated components of variance one."""

    n: int  # different vectors it was fitted on
    sums: list[int]  # of each dimension
    axes: np.ndarray  # a column per component
    variances: np.ndarray  # along the axes, falling
    total: float  # variance of all dimensions together

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Distances from the mean; the whole part is subtracted exactly."""
        whole = [s // self.n for s in self.sums]
        return _less(x, whole).astype(float) - np.array([(s - w * self.n) / self.n for s, w in zip(self.sums, whole)])

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.axes * np.array([v**-0.5 if v else 0.0 for v in self.variances])

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Per vector the sum of (n x - sum)^2 over its dimensions, None where a long can't hold it."""
        whole = [s // self.n for s in self.sums]
        rest = np.array([s - w * self.n for s, w in zip(self.sums, whole)])
        d = _less(x, whole)
        far = (int(abs(d).max(initial=0)) + 1) * self.n
        if far * far * x.shape[1] >= _LIMIT:
            d = d.astype(object)
        return [int(v) if v < 2**63 else None for v in ((d * self.n - rest) ** 2).sum(1)]


def fitted(vectors: DataFrame, most: int) -> Whitening | None:
    """Fits up to ``most`` components on each different vector ``x`` (array<long>, all of one length) once.

    Every dimension and every sum of two dimensions gets its variance, in whole numbers
    throughout; cov(a, b) is half of var(a + b) - var(a) - var(b).  Tasks return one number
    per pair of dimensions, so what reaches the driver depends on the vectors' length only.
    None when there are no vectors.
    """
    different = vectors.select("x").distinct()
    n, width = different.agg(F.count("*"), F.max(F.size("x"))).first()
    if not n:
        return None
    sums = _summed(different, width, lambda x: np.diag(x.sum(0)))
    sums = [sums[i, i] for i in range(width)]
    whole = [s // n for s in sums]
    rest = [s - w * n for s, w in zip(sums, whole)]
    squares = _summed(different, width, lambda x: _pair_squares(_less(x, whole)))
    spread = lambda i, j: n * squares[i, j] - ((rest[i] + rest[j]) if i != j else rest[i]) ** 2
    covariance = np.empty((width, width))
    for i in range(width):
        for j in range(i, width):
            exact = spread(i, i) if i == j else (spread(i, j) - spread(i, i) - spread(j, j)) // 2
            covariance[i, j] = covariance[j, i] = exact / n**2
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:most], axes[:, ::-1][:, :most]
    # What rounding leaves of a variance of zero is none.
    none = variances <= variances[0] * width * np.finfo(float).eps
    return Whitening(n, sums, axes, np.where(none, 0.0, variances), float(np.trace(covariance)))


def _less(x: np.ndarray, whole: list[int]) -> np.ndarray:
    """``x`` minus whole numbers, exactly; as Python integers where 64 bits might not do."""
    if max(int(x.max(initial=0)), -int(x.min(initial=0))) >= 2**61:
        x = x.astype(object)
    return x - np.array(whole, dtype=x.dtype)


def _pair_squares(d: np.ndarray) -> np.ndarray:
    """Sums of squares: of each dimension on the diagonal, of each sum of two dimensions above it."""
    most = 2 * int(abs(d).max(initial=0))
    if most * most * len(d) >= _LIMIT:
        d = d.astype(object)
    out = np.zeros((d.shape[1], d.shape[1]), d.dtype)
    for i in range(d.shape[1]):
        out[i, i] = (d[:, i] ** 2).sum()
        out[i, i + 1 :] = ((d[:, i + 1 :] + d[:, [i]]) ** 2).sum(0)
    return out


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            yield part, part["x"].flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _summed(vectors: DataFrame, width: int, matrix: Callable[[np.ndarray], np.ndarray]) -> dict[tuple[int, int], int]:
    """Sum over all rows of the upper triangle of ``matrix`` (of a block of rows)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width), object)
        for _, x in _matrices(batches):
            total += matrix(x)
        i, j = np.triu_indices(width)
        yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([str(v) for v in total[i, j]])], ["i", "j", "v"])

    parts = vectors.mapInArrow(run, "i int, j int, v string")
    return {(r.i, r.j): int(r.v) for r in parts.groupBy("i", "j").agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("v")).collect()}


def _identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the fitted vectors, whitened, is from the identity."""
    k = len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for _, x in _matrices(batches):
            w = model.whitened(x)
            total += np.vstack([w.sum(0), w.T @ w])
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())], ["i", "j", "v"])

    total = np.zeros((k + 1, k))
    for r in vectors.select("x").distinct().mapInArrow(run, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
        total[r.i, r.j] = r.v
    mean = total[0] / model.n
    return float(abs(total[1:] / model.n - np.outer(mean, mean) - np.eye(k)).max())


def whitened(vectors: DataFrame, most: int = 16) -> DataFrame:
    """The first ``most`` whitened components of each vector, one row per vector and component.

    ``vectors`` has ``vec_id`` and ``x``, an array of longs.  Components are numbered from 1 by
    falling variance.  ``n`` is the number of different vectors, ``deviation`` the vector's exact
    sum of (n x - sum)^2 (null beyond the range of a long), ``explained`` the component's share of
    the variance and ``identity_error`` the largest entry by which the fitted vectors' whitened
    covariance misses the identity.

    Repeated vectors count once in the fit and each get their rows.  A null id is kept.  Vectors
    without elements, or of another length than most are, take no part.  A component without
    variance is 0 for every vector.  No vectors give no rows.
    """
    lengths = vectors.where("size(x) > 0").groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], _ROW)
    vectors = saved(vectors.where(F.size("x") == lengths.width).select("vec_id", "x"), "whitening-vectors")
    model = fitted(vectors, most)
    error = _identity_error(vectors, model)
    k = len(model.variances)
    explained = model.variances / model.total if model.total else np.zeros(k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches):
            each = pa.array(np.repeat(np.arange(len(x)), k))
            rows = len(x) * k
            columns = [
                part["vec_id"].take(each),
                pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                pa.array(np.full(rows, model.n)),
                pa.array(model.deviations(x), pa.int64()).take(each),
                pa.array(model.whitened(x).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(rows, error)),
            ]
            yield pa.record_batch(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(run, _ROW)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Sixteen whitened components of all ``embeddings``, in steps of 1/64; null and non-finite vectors are left out."""
    vectors = scaled_integers(read(spark, tables, "embeddings"))
    # Whole numbers of 64 bits hold any offset values up to 2^61.
    within = lambda v: F.greatest(F.least(v, F.lit(2**61)), F.lit(-(2**61)))
    return whitened(vectors.select("vec_id", F.transform("v", lambda v: within(v) + 1_000_000).alias("x")))
