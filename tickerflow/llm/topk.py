"""Exact top-k search by inner product: distributed histogram selection."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.llm.tables import read, saved

QUERY_BLOCK = 512
ROW_BLOCK = 4096
BINS = 256


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors.

    Both inputs have ``vec_id`` long and ``v`` array<long>, all of one length.
    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id, and a
    query's own id is no candidate.  Rows without a vector, or with a null id,
    take no part; fewer than ``k`` candidates are all returned.

    Every query is scored against every row, in cells of bounded size.  A first
    pass counts scores in coarse bins over the possible range; each further pass
    splits only the bin that holds the query's k-th score, until that score is
    known.  The last pass keeps what reaches it.  A cell reports no more than its
    own k best per query, since nothing below them can be among the k best of
    all, so neither hot vectors nor ties make the results large.
    """
    vectors = saved(vectors.where("vec_id IS NOT NULL AND v IS NOT NULL").select("vec_id", "v"), "topk-vectors")
    queries = saved(queries.where("vec_id IS NOT NULL AND v IS NOT NULL").select("vec_id", "v").distinct(), "topk-queries")
    size = F.max(F.array_max(F.transform("v", lambda x: F.abs(x)))), F.count("*"), F.max(F.size("v"))
    (most, rows, width), (most_q, asked, _) = vectors.agg(*size).first(), queries.agg(*size).first()
    if not rows or not asked:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    bound = int(most) * int(most_q) * width + 1
    cells = math.ceil(asked / QUERY_BLOCK), math.ceil(rows / ROW_BLOCK)
    # Row numbers, unlike ids, also spread repeated rows evenly.
    block = lambda n: F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n)).cast("int")
    vectors = vectors.withColumn("b", block(cells[1])).withColumn("a", F.explode(F.sequence(F.lit(0), F.lit(cells[0] - 1))))
    queries = queries.withColumn("a", block(cells[0]))
    # The k-th score lies in [low, low + span); "above" scores lie higher.
    span = 2 * bound + 1
    ranges = queries.select("*", F.lit(-bound).alias("low"), F.lit(0).cast("long").alias("above"))
    while span > 1:
        step = math.ceil(span / BINS)
        counted = _per_cell(ranges, vectors, cells[1], _count(k, step, span), "query_id long, low long, above long, bin int, n long")
        sums = counted.groupBy("query_id", "low", "above", "bin").agg(F.sum("n").alias("n"))
        higher = F.sum("n").over(Window.partitionBy("query_id").orderBy(F.desc("bin"))) + F.col("above")
        found = sums.withColumn("upto", higher).withColumn("last", F.min("bin").over(Window.partitionBy("query_id")))
        found = found.where((F.col("upto") >= k) & (F.col("upto") - F.col("n") < k) | (F.col("upto") < k) & (F.col("bin") == F.col("last")))
        found = found.select(F.col("query_id").alias("vec_id"), (F.col("low") + F.col("bin") * F.lit(step)).alias("low"), (F.col("upto") - F.col("n")).alias("above"))
        ranges = saved(queries.join(found, "vec_id"), "topk-ranges")
        span = step
    best = _per_cell(ranges, vectors, cells[1], _keep(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _per_cell(queries: DataFrame, vectors: DataFrame, blocks: int, run, schema: str) -> DataFrame:
    queries = queries.withColumn("b", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return queries.groupBy("a", "b").cogroup(vectors.groupBy("a", "b")).applyInArrow(run, schema)


def _scores(queries: pa.Table, vectors: pa.Table):
    """Query ids, row ids and the exact score matrix, own ids marked."""
    q, x = (np.stack([np.asarray(c) for c in t["v"].to_numpy()]) for t in (queries, vectors))
    exact = float(np.abs(q).max()) * float(np.abs(x).max()) * q.shape[1] < 2**53
    s = (q.astype(float) @ x.T.astype(float)).astype(np.int64) if exact else q @ x.T
    ids, rows = queries["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
    return ids, rows, s, ids[:, None] != rows[None, :]


def _count(k: int, step: int, span: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [[] for _ in range(5)]
        if queries.num_rows and vectors.num_rows:
            ids, _, s, other = _scores(queries, vectors)
            lows, above = queries["low"].to_numpy(), queries["above"].to_numpy()
            over = s - lows[:, None]
            bins, inside = over // step, other & (over >= 0) & (over < span)
            for i in range(len(ids)):
                n = np.bincount(bins[i][inside[i]], minlength=1)
                b = np.flatnonzero(n)[::-1]
                b = b[: np.searchsorted(np.cumsum(n[b]), k) + 1]
                for column, values in zip(out, (np.full(len(b), ids[i]), np.full(len(b), lows[i]), np.full(len(b), above[i]), b, n[b])):
                    column.append(values)
        join = lambda x, t: pa.array(np.concatenate(x) if x else [], t)
        return pa.table([join(out[0], pa.int64()), join(out[1], pa.int64()), join(out[2], pa.int64()), join(out[3], pa.int32()), join(out[4], pa.int64())], ["query_id", "low", "above", "bin", "n"])

    return run


def _keep(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [np.empty((3, 0), np.int64)]
        if queries.num_rows and vectors.num_rows:
            ids, rows, s, other = _scores(queries, vectors)
            reached = other & (s >= queries["low"].to_numpy()[:, None])
            for i in range(len(ids)):
                j = np.flatnonzero(reached[i])
                j = j[np.lexsort((rows[j], -s[i, j]))[:k]]
                out.append(np.stack([np.full(len(j), ids[i]), rows[j], s[i, j]]))
        return pa.table(list(np.concatenate(out, axis=1)), ["query_id", "vec_id", "score"])

    return run


def scaled_integers(embeddings: DataFrame) -> DataFrame:
    """``vec_id, v``: each component times 64, rounded down; unusable vectors left out."""
    usable = F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.coalesce(usable, F.lit(False))).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("v"))


def nearest_by_inner_product(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best matches of every twentieth vector of ``embeddings``."""
    vectors = scaled_integers(read(spark, tables, "embeddings"))
    return exact_top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)
