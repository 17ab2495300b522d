"""Near-duplicate documents: a multi-index Hamming join of MinHash signatures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.components import components
from tickerflow.llm.shingles import mixed, sets, signatures
from tickerflow.llm.tables import read, saved, with_ids
from tickerflow.llm.wordids import slices

CHUNKS, CHUNK = 8, 5
VALUES = CHUNKS * CHUNK
#: Pairs at the similarity threshold differ in 4 of 40 bits on average; one in 100,000 in more than this.
BITS_APART = 12
BLOCK_SETS, BLOCK_SHINGLES = 2000, 1_000_000


def near_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Links documents whose word shingles overlap by ``percent`` or more, and groups them.

    Takes ``doc_id, text``.  Returns one row per input row: ``doc_id, n_shingles,
    component_id, kept``.  The overlap is the size of the intersection of two
    shingle sets over that of their union, and every link is confirmed on the full
    sets.  Documents without words link with nothing.  Rows that repeat a ``doc_id``
    share its group.

    A signature has 40 MinHash values, cut into 8 chunks of 5.  If two signatures
    differ in at most 15 values, some chunk differs in at most one; so each document
    is filed under every chunk with each one of its values left out, and all such
    pairs meet.  At 80 percent, 1 pair in 40,000 fails to meet.  Equal sets are one
    document here.  The others of a file are compared with its first one.  Those that
    this leaves in another group than the first are compared with all that share a
    file with it, block by block inside tasks, which return only links that join groups.
    """
    signed = saved(_signed(documents, words), "signatures")
    same = ["n_shingles", "print_a", "print_b"]
    distinct = saved(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("id"), F.first("files").alias("files"), F.first("bits").alias("bits")), "distinct-texts")
    files = distinct.select(F.explode("files").alias("file"), "id", F.col("n_shingles").alias("n"), "bits")
    shared = files.groupBy("file").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("file", "first")
    filed = saved(files.join(shared, "file"), "filed")
    facts = distinct.select("id", F.col("n_shingles").alias("n"), "bits")
    full = saved(_full_sets(documents, filed.select(F.col("id").alias("doc_id")), words), "full-sets")

    stars = filed.where("id != first").select("id", "n", "bits", "first").distinct()
    stars = stars.alias("a").join(facts.alias("b"), F.col("a.first") == F.col("b.id")).where(_alike(percent))
    links = saved(confirmed(stars.select(F.col("a.first").alias("a"), F.col("a.id").alias("b")), full, percent), "links")
    groups = saved(components(links), "text-groups")

    more = saved(links_between_groups(filed, groups, full, percent), "more-links")
    if more.take(1):
        groups = saved(components(links.unionByName(more)), "text-groups")

    result = signed.select("doc_id", *same).join(distinct.select(*same, "id"), same, "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def links_between_groups(filed: DataFrame, groups: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join groups, among the documents that share a file's first one.

    Each side is dealt into blocks of at most about ``BLOCK_SETS`` sets and
    ``BLOCK_SHINGLES`` shingles, and each pair of blocks is one group of rows.
    """
    groups = groups.withColumnRenamed("node", "id")
    members = filed.select("first", "id", "n").distinct().join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
    firsts = groups.select(F.col("id").alias("first"), F.col("component").alias("first_group"))
    members = members.join(firsts, "first", "left").withColumn("apart", F.col("group") != F.coalesce("first_group", "first")).drop("first_group")
    members = saved(members, "file-members")

    def blocks(condition):
        return F.ceil(F.greatest(F.count_if(condition) / BLOCK_SETS, F.sum(F.when(condition, F.col("n"))) / BLOCK_SHINGLES)).cast("int")

    sizes = saved(members.groupBy("first").agg(blocks(F.col("apart")).alias("rows"), blocks(F.lit(True)).alias("columns")).where("rows > 0"), "block-counts")
    members = members.join(sizes, "first").join(full.where("size(shingles) > 0"), "id")
    own, other = F.pmod(F.xxhash64("id"), "rows"), F.pmod(F.xxhash64("id"), "columns")
    left = members.where("apart").select("first", own.alias("row"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"), "group", "shingles")
    right = members.select("first", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), other.alias("column"), "group", "shingles")
    # New names for the columns keep Spark from taking one side's for the other's.
    left, right = (side.selectExpr("first", "int(row)", "int(column)", "group", "shingles").toDF("first", "row", "column", "group", "shingles").groupBy("first", "row", "column") for side in (left, right))
    return left.cogroup(right).applyInArrow(lambda a, b: _compared(a, b, percent), "a long, b long").distinct()


def _compared(left: pa.Table, right: pa.Table, percent: int) -> pa.Table:
    """Pairs of groups that links between two blocks of sets join, each with the smallest it reaches here."""
    pairs = np.empty((0, 2), np.int64)
    if left.num_rows and right.num_rows:
        (sets_a, ends_a), (sets_b, ends_b) = (_flat(side["shingles"]) for side in (left, right))
        group_a, group_b = left["group"].to_numpy(), right["group"].to_numpy()
        known, codes = np.unique(sets_b, return_inverse=True)
        place = np.minimum(np.searchsorted(known, sets_a), len(known) - 1)
        found, sizes_b = known[place] == sets_a, np.diff(ends_b)
        own, links = np.zeros(len(known), np.uint8), []
        for i, (start, end) in enumerate(zip(ends_a[:-1], ends_a[1:])):
            mine = place[start:end][found[start:end]]
            own[mine] = 1
            common = np.add.reduceat(own[codes], ends_b[:-1], dtype=np.int64)
            own[mine] = 0
            links.append(np.flatnonzero((common * 100 >= (end - start + sizes_b - common) * percent) & (group_b != group_a[i])))
        a, b = np.repeat(group_a, [len(x) for x in links]), group_b[np.concatenate(links)]
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
        pairs = _as_stars(pairs)
    return pa.table([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _as_stars(pairs: np.ndarray) -> np.ndarray:
    """Joins the same nodes as ``pairs`` do, with one pair per node at most."""
    nodes, ends = np.unique(pairs, return_inverse=True)
    ends, least = ends.reshape(pairs.shape), np.arange(len(nodes))
    while True:
        low, before = least[ends].min(axis=1), least.copy()
        np.minimum.at(least, ends[:, 0], low)
        np.minimum.at(least, ends[:, 1], low)
        if (least == before).all():
            return np.stack([nodes[least], nodes], axis=1)[least != np.arange(len(nodes))]


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and where each list starts and the last one ends."""
    sizes = pc.list_value_length(lists).to_numpy()
    return pc.list_flatten(lists).to_numpy(), np.concatenate([[0], np.cumsum(sizes)])


def _alike(percent: int):
    """What two linked sets must fulfil: sizes close enough, few of 40 bits apart."""
    close = (F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent)
    return close & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= BITS_APART)


def _signed(documents: DataFrame, words: int) -> DataFrame:
    """Set size, two prints of the whole set, 40 bits, and the files of each document."""

    def run(batches):
        for batch in slices(batches, "text", 1_000_000):
            hashes, text = sets([t or "" for t in batch["text"].to_pylist()], words)
            n = np.bincount(text, minlength=batch.num_rows)
            some = np.flatnonzero(n)
            starts = (np.cumsum(n) - n)[some]
            prints = np.zeros((3, batch.num_rows), np.uint64)
            files = np.zeros((batch.num_rows, CHUNKS * CHUNK), np.uint64)
            if len(some):
                values = mixed(signatures(hashes, starts, VALUES))
                prints[:, some] = np.add.reduceat(hashes, starts), np.add.reduceat(mixed(hashes), starts), ((values & np.uint64(1)) << np.arange(VALUES, dtype=np.uint64)).sum(axis=1)
                places = mixed(values + np.arange(VALUES, dtype=np.uint64))
                chunks = places.reshape(-1, CHUNKS, CHUNK)
                # A chunk without one value, told from the same values without another one by its place.
                files[some] = mixed(chunks.sum(axis=2, keepdims=True) - chunks + np.arange(CHUNK, dtype=np.uint64)).reshape(len(some), -1)
            lists = pa.ListArray.from_arrays(np.arange(0, files.size + 1, VALUES, dtype=np.int32), files.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n), *(pa.array(p.view(np.int64)) for p in prints), lists], names=["doc_id", "n_shingles", "print_a", "print_b", "bits", "files"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, print_a long, print_b long, bits long, files array<long>")


def _full_sets(documents: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``id, shingles`` of the documents in ``ids``."""

    def run(batches):
        for batch in slices(batches, "text", 1_000_000):
            hashes, text = sets([t or "" for t in batch["text"].to_pylist()], words)
            ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=batch.num_rows))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(ends, hashes.view(np.int64))], names=["id", "shingles"])

    return with_ids(documents.selectExpr("cast(doc_id as long) doc_id", "text"), ids).mapInArrow(run, "id long, shingles array<long>")


def confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets overlap enough."""
    pairs = pairs.join(full.toDF("a", "set_a"), "a").join(full.toDF("b", "set_b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.where(common * 100 >= (F.size("set_a") + F.size("set_b") - common) * percent).select("a", "b")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of all ``documents`` that share 80 percent of their four-word shingles."""
    return near_documents(read(spark, tables, "documents"), words=4)
