"""Near-duplicate embeddings: sorted projection passes, then exact link counts."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.components import components
from tickerflow.llm.tables import read, saved

CELL = 1024
#: Passes that crowded vectors go through at a time.
MORE_PASSES = 24


def near_vectors(embeddings: DataFrame, least: float = 0.9, window: int = 512, recall: float = 0.995) -> DataFrame:
    """Links vectors whose cosine is ``least`` or more, and groups what links reach.

    ``embeddings`` has ``vec_id`` long and ``embedding`` array of numbers, all of
    one length.  Returns one row per input row: ``vec_id, n_links, component_id,
    kept``; an empty table gives none.  Null, zero and non-finite vectors, and those
    with null components, link with nothing; equal vectors always link.  Rows
    that repeat a ``vec_id`` share its group.

    Each pass orders the distinct vectors by the signs of 64 random projections,
    read as one number, and compares every vector with the next ``window`` ones.
    Two vectors at the threshold share their leading signs, and so land within a
    window, with a known chance.  It is lower where vectors crowd together, so each
    pass measures how many signs its windows span.  Vectors whose links may still be
    missed with more than the chance that ``recall`` leaves go through further passes,
    among themselves and seen from their own mean, until these hardly join anything.
    Links of all passes are united into components.  As all links of a vector lie
    inside its component, comparing the members of each component with one another
    then counts them exactly.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False))
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    valid = rows.where(usable)
    distinct = saved(valid.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    linkable = distinct.where("id IS NOT NULL")
    groups = _groups(linkable, least, window, recall)
    counts = _exact_counts(linkable, groups, least)
    result = valid.join(distinct, "embedding").select("vec_id", "id", "copies")
    result = result.join(groups.withColumnRenamed("node", "id"), "id", "left").join(counts, "id", "left")
    result = result.select("vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return result.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _groups(vectors: DataFrame, least: float, window: int, recall: float) -> DataFrame:
    """``node, component`` of all linked vectors: passes over all of them, then over the crowded ones."""
    rows = max(vectors.count(), 2)
    same_sign = 1 - math.acos(least) / math.pi
    within = same_sign ** (1 + math.log2(rows / window)) if rows > window else 1
    passes = math.ceil(math.log(1 - recall) / math.log(1 - min(within, 0.9))) if within < 1 else 1
    found = saved(_passes(vectors, rows, range(passes), least, window), "vector-links")
    links, misses = found.where("miss IS NULL"), found.where("miss IS NOT NULL")
    groups, joined = saved(components(links), "vector-groups"), 0
    while True:
        before, joined = joined, groups.count()  # a component of n vectors has n - 1 rows
        chances = misses.groupBy("a").agg(F.sum("miss").alias("miss"))
        misses = saved(chances.where(F.col("miss") > math.log(1 - recall)).selectExpr("a", "a b", "miss"), "crowded-vectors")
        rows = misses.count()
        if rows < 2 or joined - before <= (1 - recall) * joined:
            return groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
        crowded = saved(vectors.join(misses.select(F.col("a").alias("id")), "id", "left_semi"), "crowded")
        found = saved(_passes(crowded, rows, range(passes, passes + MORE_PASSES), least, window), "vector-links")
        passes += MORE_PASSES
        links, misses = links.unionByName(found.where("miss IS NULL")), misses.unionByName(found.where("miss IS NOT NULL"))
        groups = saved(components(links), "vector-groups")


def _mean(vectors: DataFrame) -> np.ndarray:
    """The mean of the unit vectors; tasks return one sum each."""

    def add(batches):
        total = n = 0
        for batch in batches:
            if batch.num_rows:
                total, n = total + _matrix(batch["embedding"]).sum(axis=0), n + batch.num_rows
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.tolist()])], names=["n", "total"])

    sums = vectors.select("embedding").mapInArrow(add, "n long, total array<double>").collect()
    return np.sum([r.total for r in sums], axis=0) / max(1, sum(r.n for r in sums))


def _passes(vectors: DataFrame, rows: int, numbers: range, least: float, window: int) -> DataFrame:
    """Verified links ``a, b`` of some passes, a spanning set of those each block of rows has.

    Rows with a ``miss`` tell for one vector and pass the logarithm of the chance
    that a link of it was not found.
    """
    mean, apart = _mean(vectors), math.sqrt(2 - 2 * least)

    def keys(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            v = _matrix(batch["embedding"]) - mean
            # The widest angle, seen from the mean, at which a linked vector can be.
            angle = np.arcsin(np.minimum(1, apart / np.maximum(np.linalg.norm(v, axis=1), apart)))
            same_sign = pa.array(np.log(1 - angle / math.pi).astype(np.float32))
            for p in numbers:
                planes = np.random.default_rng(p).standard_normal((v.shape[1], 64))
                key = np.packbits(v @ planes > 0, axis=1).view(">u8").ravel().astype(np.uint64)
                order = pa.array((key ^ np.uint64(1 << 63)).view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(v), p, np.int32)), order, batch["id"], same_sign, batch["embedding"]], names=["pass", "key", "id", "same_sign", "embedding"])

    def compare(batches):
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch[name].to_numpy() for name in ("pass", "key", "id", "same_sign")] + [_matrix(batch["embedding"])]
            held = columns if held is None else [np.concatenate(pair) for pair in zip(held, columns)]
            at = 0
            while len(held[0]) - at > 2 * window:
                yield _block([c[at : at + 2 * window] for c in held], window, least)
                at += window
            held = [c[at:] for c in held]
        while held is not None and len(held[0]):
            yield _block([c[: 2 * window] for c in held], window, least)
            held = [c[window:] for c in held]

    spread = vectors.select("id", "embedding").mapInArrow(keys, "pass int, key long, id long, same_sign float, embedding array<double>")
    # Windows end where a partition does, so partitions are far longer than windows.
    parts = math.ceil(rows * len(numbers) / (100 * window))
    ordered = spread.repartitionByRange(parts, "pass", "key", "id").sortWithinPartitions("pass", "key", "id")
    return ordered.mapInArrow(compare, "a long, b long, miss float")


def _block(columns: list[np.ndarray], window: int, least: float) -> pa.RecordBatch:
    """Links of the first ``window`` rows with the ``window`` rows behind each, and their chances of a miss."""
    number, key, ids, same_sign, v = columns
    n = min(window, len(ids))
    a, b = np.nonzero(linked(v[:n], v, least))
    near = (b > a) & (b - a <= window)
    a, b, label = a[near], b[near], np.arange(len(ids))
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        for end in (label[a], label[b], a, b):
            np.minimum.at(label, end, low)
        label = label[label]
    moved = np.flatnonzero(label != np.arange(len(ids)))

    # All vectors that share one sign more than the window's last row does are inside the window.
    last = np.arange(n) + window
    inside = last < len(ids)
    last = np.minimum(last, len(ids) - 1)
    signs = 64 - np.ceil(np.log2((key[:n] ^ key[last]).view(np.uint64).astype(float) + 1)) + 1
    signs[~inside | (number[:n] != number[last])] = 0
    miss = np.log(1 - np.minimum(np.exp(signs * same_sign[:n]), 0.999)).astype(np.float32)
    none = np.full(len(moved), np.nan, np.float32)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([ids[label[moved]], ids[:n]])), pa.array(np.concatenate([ids[moved], ids[:n]])), pa.array(np.concatenate([none, miss]), from_pandas=True)], names=["a", "b", "miss"])


def linked(v: np.ndarray, w: np.ndarray, least: float) -> np.ndarray:
    """Which rows of ``v`` and ``w`` have a cosine of ``least`` or more; borderline pairs by one fixed order of summing."""
    cosines = v @ w.T
    a, b = np.nonzero(np.abs(cosines - least) < 1e-12)
    cosines[a, b] = (v[a] * w[b]).sum(axis=1)
    return cosines >= least


def _matrix(column) -> np.ndarray:
    """Unit vectors, scaled first so that no square overflows or vanishes."""
    v = np.asarray(column.flatten(), float).reshape(len(column), -1)
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


def _exact_counts(vectors: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """``id, n``: the vectors linked with each distinct one, counting copies.

    Members are compared in cells of about ``CELL`` rows: many small components
    share a cell, a large one is cut into blocks and has a cell for each pair.
    """
    members = groups
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / CELL).cast("int")
    cells = max(1, members.count() // CELL)
    members = members.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
    members = members.withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
    shared = F.when(F.col("size") <= CELL, F.pmod(F.xxhash64("component"), F.lit(cells))).otherwise(-1)
    members = members.select("component", F.col("node").alias("id"), "own", shared.alias("bin"), F.when(F.col("size") > CELL, F.col("component")).alias("large"), F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j"))

    def count(cell: pa.Table) -> pa.Table:
        v, group, own, copies = _matrix(cell["embedding"].combine_chunks()), cell["component"].to_numpy(), cell["own"].to_numpy(), cell["copies"].to_numpy()
        across = cell["i"][0].as_py() != cell["j"][0].as_py()
        links = linked(v, v, least) & (group[:, None] == group) & ((own[:, None] != own) if across else ~np.eye(len(v), dtype=bool))
        return pa.table([cell["id"], pa.array(links @ copies)], ["id", "n"])

    cells_of = members.join(vectors, "id").groupBy("bin", "large", "i", "j")
    return cells_of.applyInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def near_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all vectors of ``embeddings``, at cosine 0.9."""
    return near_vectors(read(spark, tables, "embeddings"))
