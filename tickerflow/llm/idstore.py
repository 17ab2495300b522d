"""Shards of raw token ids with a minimal perfect hash index over document keys."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.llm.tables import read, saved
from tickerflow.llm.wordids import encoder, slices
from tickerflow.storage import new_run_dir

#: Text of a shard. Tasks sort this much and hand most of it to Python at once.
SHARD_BYTES = 32_000_000
KEYS_PER_BUCKET = 50_000
NO_KEY = -(1 << 63)  # stands for a null key
RECORDS = "doc_id long, shard int, position long, first long, n_tokens long, ids_crc32 long"
ENTRY = "doc_id long, shard int, position long"


class TokenStore:
    """A folder of shards, the table of their records, and the index.

    A shard holds the ids of its documents and nothing between them, as
    little-endian unsigned integers of ``width`` bytes, in ascending order of
    ``doc_id`` (nulls first) within and across shards.  Behind the last document
    come the keys (8 bytes each), the id counts (8 bytes each), how many documents
    there are (8 bytes), and one more end id.
    """

    def __init__(self, spark: SparkSession, path: str, width: int):
        self.spark, self.path, self.width = spark, path, width

    def shards(self) -> DataFrame:
        files = self.spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{self.path}/ids")
        return files.select(F.regexp_extract("path", r"part-(\d+)", 1).cast("int").alias("shard"), "content")

    def records(self) -> DataFrame:
        """One row per document, read from the shards; ``first`` is where its key's first one starts."""
        width = self.width

        def run(batches):
            for batch in batches:
                for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                    data = content.as_buffer()
                    end = data.size - width
                    if end < 8:
                        continue
                    n = int(np.frombuffer(data, "<i8", 1, end - 8)[0])
                    keys, counts = np.frombuffer(data, "<i8", 2 * n, end - 8 - 16 * n).reshape(2, n)
                    starts = np.cumsum(counts) - counts
                    ids = np.frombuffer(data, f"<u{width}", int(counts.sum()))
                    sums = [zlib.crc32(ids[a : a + k].astype("<u4")) for a, k in zip(starts.tolist(), counts.tolist())]
                    first = starts[np.searchsorted(keys, keys)]
                    columns = [pa.array(keys, mask=keys == NO_KEY), pa.array(np.full(n, shard, np.int32)), starts, first, counts, pa.array(sums, pa.int64())]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in RECORDS.split(", ")])

        return self.shards().mapInArrow(run, RECORDS)

    def build_index(self, records: DataFrame) -> DataFrame:
        """The index of all keys: one row, and one perfect hash, per bucket of about 50,000 keys."""
        keys = records.where("position = first").select(F.coalesce("doc_id", F.lit(NO_KEY)).alias("key"), "shard", "position").distinct()
        buckets = max(1, keys.count() // KEYS_PER_BUCKET)
        keys = keys.withColumn("bucket", _bucket("key", buckets)).withColumn("buckets", F.lit(buckets))
        index = keys.groupBy("bucket", "buckets").applyInArrow(_build, "bucket int, buckets int, levels array<binary>, fingerprints binary, shards binary, positions binary")
        index.write.parquet(f"{self.path}/index")
        return self.index()

    def index(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/index")

    def locate(self, keys: DataFrame) -> DataFrame:
        """``doc_id, shard, position`` of each different key of ``keys`` that the store holds."""
        index = self.index()
        buckets = (index.select("buckets").first() or [1])[0]
        keys = keys.select(F.coalesce("doc_id", F.lit(NO_KEY)).alias("key")).distinct().withColumn("bucket", _bucket("key", buckets))
        return keys.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(_look_up, ENTRY)

    def ids_of(self, doc_id: int) -> np.ndarray | None:
        """One document's ids: reads one index row and one shard."""
        found = self.locate(self.spark.createDataFrame([(doc_id,)], "doc_id long")).first()
        if found is None:
            return None
        end = -self.width
        name = f"{self.path}/ids/part-{found.shard:05d}*"
        data = self.spark.read.format("binaryFile").load(name).first().content
        n = int(np.frombuffer(data[end - 8 : end], "<i8")[0])
        counts = np.frombuffer(data[end - 8 - 8 * n : end - 8], "<i8")
        k = int(np.searchsorted(np.cumsum(counts), found.position, "right"))
        return np.frombuffer(data, f"<u{self.width}", int(counts[k]), found.position * self.width)


def write_tokens(documents: DataFrame, vocabulary: str, end_id: int = 1) -> TokenStore:
    """Encodes ``doc_id, text`` and writes the ids, each document's with ``end_id`` behind.

    A null text is an empty one.  Spark's text writer puts a fixed line end behind
    every row; here that line end is ``end_id`` itself, so the files need no bytes
    between documents and are committed like those of any other Spark write.
    """
    spark = documents.sparkSession
    width = encoder(vocabulary).dtype.itemsize
    if not 0 <= end_id < 128:
        raise ValueError("the end id must be below 128 to serve as a line end")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = rows.repartitionByRange(max(1, size // SHARD_BYTES, min(size // 1_000_000, spark.sparkContext.defaultParallelism * 2)), "doc_id").sortWithinPartitions("doc_id", "text")

    def run(batches):
        keys, counts = [], []
        for batch in slices(batches, "text"):
            ids = encoder(vocabulary).encode(batch["text"])
            keys.append(batch["doc_id"].fill_null(NO_KEY).to_numpy(zero_copy_only=False))
            counts.append(np.array([len(x) // width + 1 for x in ids]))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], names=["value"])
        if keys:
            footer = np.concatenate([*keys, *counts, [sum(map(len, keys))]]).astype("<i8").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([footer], pa.binary())], names=["value"])

    store = TokenStore(spark, new_run_dir(spark, "token-ids"), width)
    values = ordered.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
    values.write.option("lineSep", end_id.to_bytes(width, "little").decode()).text(f"{store.path}/ids")
    return store


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 well-mixed bits per key, others for each seed; different keys never agree."""
    x = keys.view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _bucket(column: str, buckets: int):
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int")


def _build(table: pa.Table) -> pa.Table:
    """Hashes keys into a bit field; those that meet another go on to the next level.

    A key's slot is the number of set bits before its own, over all levels: as
    many slots as keys, none shared.
    """
    keys = table["key"].to_numpy()
    levels, slots, left, taken = [], np.empty(len(keys), np.int64), np.arange(len(keys)), 0
    while left.size:
        bits = -(-left.size * 2 // 64) * 64
        at = (_mixed(keys[left], len(levels)) % np.uint64(bits)).astype(np.int64)
        once = np.bincount(at, minlength=bits) == 1
        own = once[at]
        slots[left[own]] = taken + (np.cumsum(once) - 1)[at[own]]
        levels.append(np.packbits(once).tobytes())
        taken, left = taken + int(own.sum()), left[~own]
    order = np.argsort(slots)
    payload = [_mixed(keys, -1).astype("<u4"), table["shard"].to_numpy().astype("<i4"), table["position"].to_numpy().astype("<i8")]
    row = {"bucket": table["bucket"][0].as_py(), "buckets": table["buckets"][0].as_py(), "levels": levels} | {n: p[order].tobytes() for n, p in zip(("fingerprints", "shards", "positions"), payload)}
    return pa.Table.from_pylist([row], pa.schema([("bucket", pa.int32()), ("buckets", pa.int32()), ("levels", pa.list_(pa.binary())), ("fingerprints", pa.binary()), ("shards", pa.binary()), ("positions", pa.binary())]))


def _look_up(asked: pa.Table, index: pa.Table) -> pa.Table:
    keys, shard, position = np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int64)
    if asked.num_rows and index.num_rows:
        row, keys = index.to_pylist()[0], asked["key"].to_numpy()
        slot, before = np.full(len(keys), -1), 0
        for level, packed in enumerate(row["levels"]):
            bits = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(np.int64)
            at = (_mixed(keys, level) % np.uint64(bits.size)).astype(np.int64)
            hit = (slot < 0) & (bits[at] == 1)
            slot[hit] = before + (np.cumsum(bits) - 1)[at[hit]]
            before += int(bits.sum())
        known = (slot >= 0) & (np.frombuffer(row["fingerprints"], "<u4")[slot] == _mixed(keys, -1).astype("<u4"))
        keys, slot = keys[known], slot[known]
        shard, position = np.frombuffer(row["shards"], "<i4")[slot], np.frombuffer(row["positions"], "<i8")[slot]
    return pa.table([pa.array(keys, mask=keys == NO_KEY), pa.array(shard), pa.array(position)], ["doc_id", "shard", "position"])


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the ids of all ``documents``, indexes them, and finds each document by its key.

    Returns ``doc_id, start, n_tokens, ids_crc32`` as read back from the files;
    ``start`` counts the ids of all documents before it.
    """
    documents = read(spark, tables, "documents")
    store = write_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    records = saved(store.records(), "token-records")
    store.build_index(records)
    totals = records.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    totals = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    found = store.locate(documents.select("doc_id")).select("shard", F.col("position").alias("first"))
    rows = records.join(found, ["shard", "first"]).join(totals, "shard")
    return rows.select("doc_id", (F.col("before") + F.col("position")).alias("start"), "n_tokens", "ids_crc32")
