"""Passages that repeat across documents: MinHash banding of short paragraphs."""

from __future__ import annotations

import itertools
import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.llm.components import components
from tickerflow.llm.near_texts import confirmed, links_between_groups
from tickerflow.llm.shingles import mixed, sets, signatures
from tickerflow.llm.tables import BROADCAST_IDS, free_name, read, saved, with_facts, with_ids
from tickerflow.llm.wordids import slices

SHINGLE = 5
LEAST_WORDS = 8
#: MinHash values that name a file: one alone would gather all paragraphs with a common phrase.
VALUES = 2
CELL_SETS = 1000
#: Pairs of file and set that a task sorts at once, 16 bytes each.
LISTED = 1_000_000
#: Places in code points and in words; ``rest`` counts the words left out just before, ``rest_print`` stands for them.
UNITS = "doc_id long, start int, end int, first_word int, last_word int, rest int, rest_print long, id long, files array<long>"
PARAGRAPH_END = re.compile(r"[.!?\n]+\s*")
WORD = re.compile(r"\S+")
#: Words up to which a sentence, and a run of short lines or sentences, stays whole.
LONGEST_SENTENCE, LONGEST_RUN = 40, 16
#: A cut's hash is the least among so many word pairs on either side.
REACH = 4


def repeated_passages(documents: DataFrame, similarity: float = 0.8, recall: float = 0.99, least_words: int = 20) -> DataFrame:
    """Finds passages that an earlier document (by ``doc_id``) has as well.

    Takes ``doc_id, text``.  Returns one row per passage to remove: ``doc_id, start,
    end`` (code points, end exclusive), ``n_words``, ``first_doc_id`` (the earliest
    document that keeps one of its paragraphs) and ``component_id``.  Null and empty
    texts, and rows without ``doc_id``, have none.

    A passage copied into other text keeps its sentences but not its line, so the
    paragraphs compared here end at a line or sentence end and have 8 words or more.
    Short lines and sentences are joined, and long stretches without such an end are
    cut at places that depend on the words there alone, so that copies are cut alike.
    They are filed under as many pairs of MinHash values of their five-word shingles as
    the wanted ``recall`` takes; equal shingle sets count as one.  The sets of a file are
    compared with its first one, by their exact Jaccard similarity, and those that this
    leaves in different groups with one another, in blocks.  Linked paragraphs form
    components, and all but those of a component's first document are repeats.
    Repeats that follow one another are one passage, also across a rest too short to
    compare if the same words stand before such a paragraph in an earlier document.
    Nothing else between repeats is part of a passage.  Passages below ``least_words`` words are left alone.
    """
    texts = documents.selectExpr("cast(doc_id as long) doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    percent = round(similarity * 100, 9)
    bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**VALUES))
    units = saved(texts.mapInArrow(_units(bands), UNITS), "paragraphs")
    sets_of = saved(_filed_together(units.select("id", "files")), "filed-sets")

    compared = saved(sets_of.select("id").distinct(), "compared-sets")
    equal = units.groupBy("id").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    wanted = equal.select("id").union(compared).distinct()
    units = saved(units.drop("files").join(wanted, "id"), "shared-paragraphs")
    holders = saved(units.join(compared, "id", "left_semi").groupBy("id").agg(F.min("doc_id").alias("doc_id")), "set-holders")
    full = _joined(with_ids(texts, holders).mapInArrow(_sets, "id long, shingles array<long>"), compared, "id")
    full = saved(full.dropDuplicates(["id"]), "paragraph-sets")
    stars = sets_of.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = saved(confirmed(stars, full, percent), "links")
    groups = saved(components(links), "paragraph-groups")
    more = saved(links_between_groups(_in_cells(sets_of.join(full.select("id", F.size("shingles").alias("n")), "id")), groups, full, percent), "more-links")
    if more.take(1):
        groups = saved(components(links.unionByName(more)), "paragraph-groups")

    members = units.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    rests = members.groupBy("component", "rest_print").agg(F.min("doc_id").alias("rest_doc_id"))
    rests = rests.join(rests.groupBy("component").agg(F.min("rest_doc_id").alias("first_doc_id")), "component")
    repeats = members.join(rests, ["component", "rest_print"]).where("doc_id > first_doc_id")
    order = Window.partitionBy("doc_id").orderBy("first_word", "last_word")
    begin = F.col("first_word") - F.when(F.col("rest_doc_id") < F.col("doc_id"), F.col("rest")).otherwise(0)
    new = F.coalesce(F.lag("last_word").over(order) < begin, F.lit(True))
    runs = repeats.withColumn("run", F.sum(new.cast("int")).over(order)).groupBy("doc_id", "run")
    n_words = (F.max("last_word") - F.min("first_word")).cast("long")
    found = runs.agg(F.min("start").alias("start"), F.max("end").alias("end"), n_words.alias("n_words"), F.min("first_doc_id").alias("first_doc_id"), F.min("component").alias("component_id"))
    return found.where(F.col("n_words") >= least_words).drop("run")


def _joined(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """An inner join with a saved table of different keys; up to a million of them go to every task."""
    return rows.join(F.broadcast(keys) if keys.count() <= BROADCAST_IDS else keys, key)


def _filed_together(units: DataFrame) -> DataFrame:
    """``first, id`` for the sets of each file that holds different ones; ``first`` is the smallest.

    Nearly all files hold one set.  To find the others all must be shuffled, so they
    travel in long lists, which take much less room than a row for each.
    """
    bins = 16 * int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches):
        held, size = [], 0
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                files = pc.list_flatten(batch["files"]).to_numpy().view(np.uint64)
                held.append((files, batch["id"].to_numpy().repeat(pc.list_value_length(batch["files"]).to_numpy())))
                size += len(files)
            if size > LISTED or batch is None and size:
                yield _lists(*map(np.concatenate, zip(*held)), bins)
                held, size = [], 0

    lists = units.mapInArrow(run, "bin int, files array<long>, ids array<long>").repartition("bin")
    files = lists.select("bin", F.inline(F.arrays_zip("files", "ids")).alias("file", "id"))
    file = Window.partitionBy("file", "bin")
    files = files.select("id", F.min("id").over(file).alias("first"), F.max("id").over(file).alias("last"))
    return files.where("first < last").select("first", "id").distinct()


def _lists(files: np.ndarray, ids: np.ndarray, bins: int) -> pa.RecordBatch:
    """Different pairs of file and set, in one row per bin; a file is always in the same bin."""
    order = np.lexsort((ids, files))
    files, ids = files[order], ids[order]
    new = np.append(True, (files[1:] != files[:-1]) | (ids[1:] != ids[:-1]))
    files, ids = files[new], ids[new]
    place = (files >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
    starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    ends = np.append(starts, len(files)).astype(np.int32)
    lists = [pa.ListArray.from_arrays(ends, x) for x in (files.view(np.int64), ids)]
    return pa.RecordBatch.from_arrays([pa.array(place[starts].astype(np.int32)), *lists], names=["bin", "files", "ids"])


def _in_cells(filed: DataFrame) -> DataFrame:
    """``filed`` without files of two sets, which are compared already, and with many small files in one cell."""
    sizes = filed.groupBy("first").agg(F.count("*").alias("size")).where("size > 2")
    cell = F.pmod(F.xxhash64("first"), F.lit(max(1, filed.count() // CELL_SETS)))
    return filed.join(sizes, "first").select(F.when(F.col("size") <= CELL_SETS // 4, cell).otherwise(F.col("first")).alias("first"), "id", "n")


def _paragraphs(texts: list[str]) -> list[tuple]:
    """Text number, start, end, first and last word, rest and its print (as in ``UNITS``), and text of each paragraph.

    Sentences and lines of 8 words or more stand alone, whatever is before them.
    Shorter ones between them are joined, and left out where all have less than 8 words.
    """
    out = []
    for i, text in enumerate(texts):
        at = done = word = 0
        for mark in [*PARAGRAPH_END.finditer(text), None]:
            end = mark.end() if mark else len(text)
            # Fewer characters leave no room for 8 words.
            words = len((part := text[at:end]).split()) if end - at > 2 * LEAST_WORDS - 2 else 0
            if words >= LEAST_WORDS or not mark:
                short = text[done : at if words >= LEAST_WORDS else end]
                rest = short.split()
                if len(rest) >= LEAST_WORDS:
                    out += [(i, done + a, done + b, word + v, word + w, 0, 0, short[a:b]) for a, b, v, w in _pieces(short, len(rest), LONGEST_RUN)]
                    word, rest = word + len(rest), []
                word += len(rest)
                if words >= LEAST_WORDS:
                    for a, b, v, w in _pieces(part, words, LONGEST_SENTENCE):
                        out.append((i, at + a, at + b, word + v, word + w, 0 if v else len(rest), 0 if v else _print(rest), part[a:b]))
                    word += words
                done = end
            at = end
    return out


def _pieces(text: str, n_words: int, most: int) -> list[tuple[int, int, int, int]]:
    """Start, end, first and last word of ``text``, or of overlapping pieces of it if it has more than ``most`` words.

    A piece runs from one cut to the next but one, so each has at least 10 words.
    """
    if n_words <= most:
        return [(0, len(text), 0, n_words)]
    found = list(WORD.finditer(text))
    words = [w[0].lower() for w in found]
    pairs = np.array([zlib.crc32(f"{a} {b}".encode()) for a, b in zip(words, words[1:])])
    near = np.lib.stride_tricks.sliding_window_view(pairs, 2 * REACH + 1)
    # Words that repeat over and over have no such place and stay together.
    least = (near[:, REACH] < near[:, :REACH].min(axis=1)) & (near[:, REACH] <= near[:, REACH + 1 :].min(axis=1))
    cuts = [0, *(np.flatnonzero(least) + REACH).tolist(), len(words)]
    if cuts[1] < REACH + 1:
        del cuts[1]
    starts = [0, *(w.start() for w in found[1:]), len(text)]
    return [(starts[a], starts[b], a, b) for a, b in zip(cuts, cuts[2:] or cuts[1:])]


def _print(words: list[str]) -> int:
    return zlib.crc32(" ".join(words).lower().encode())


def _long_sets(texts: list[str]):
    """Paragraphs of at least 8 words with their shingle sets: hashes, and where each set starts."""
    found = _paragraphs(texts)
    hashes, text = sets([p[-1] for p in found], SHINGLE)
    sizes = np.bincount(text, minlength=len(found))
    # White space beyond ASCII may leave a paragraph without a word of its own.
    return [p[:-1] for p, n in zip(found, sizes.tolist()) if n], hashes, (np.cumsum(sizes) - sizes)[sizes > 0]


def _prints(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One number for each shingle set."""
    return mixed(np.add.reduceat(mixed(hashes), starts)).view(np.int64) if len(starts) else np.empty(0, np.int64)


def _units(bands: int):
    """Places, print and files of each paragraph: columns as in ``UNITS``."""

    def run(batches):
        for batch in slices(batches, "text", 1_000_000):
            found, hashes, starts = _long_sets(batch["text"].to_pylist())
            table = np.array(found, np.int64).reshape(-1, 7)
            places = [pa.array(table[:, i].astype(np.int32)) for i in range(1, 6)]
            values = mixed(signatures(hashes, starts, bands * VALUES) + np.arange(bands * VALUES, dtype=np.uint64))
            files = mixed(values.reshape(-1, bands, VALUES).sum(axis=2)).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(0, files.size + 1, bands, dtype=np.int32), files.ravel())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(table[:, 0])), *places, pa.array(table[:, 6]), pa.array(_prints(hashes, starts)), lists], names=[c.split()[0] for c in UNITS.split(", ")])

    return run


def _sets(batches):
    """Print and shingles of each paragraph."""
    for batch in slices(batches, "text", 1_000_000):
        _, hashes, starts = _long_sets(batch["text"].to_pylist())
        lists = pa.ListArray.from_arrays(np.append(starts, len(hashes)).astype(np.int32), hashes.view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(_prints(hashes, starts)), lists], names=["id", "shingles"])


def without_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """``documents`` with the stretches of text listed in ``spans`` (``doc_id, start, end``) cut out."""

    name, columns = free_name(documents, "cut_spans"), documents.columns
    facts = saved(spans.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias(name)), "spans")

    def cut(batches):
        # A whole batch of texts, old and new, would take several times its size.
        for batch in slices(batches, "text"):
            out = []
            for text, places in zip(batch["text"].to_pylist(), batch[name].to_pylist()):
                kept, at = [], 0
                for place in places if text else []:
                    kept.append(text[at : place["start"]])
                    at = max(at, place["end"])
                out.append(text and "".join([*kept, text[at:]]))
            arrays = [pa.array(out, pa.string()) if c == "text" else batch[c] for c in columns]
            yield pa.RecordBatch.from_arrays(arrays, names=columns)

    touched = with_ids(documents, facts).join(facts, "doc_id").select(*columns, name).mapInArrow(cut, documents.schema)
    return touched.unionByName(with_ids(documents, facts, keep=False))


def repeated_document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of all ``documents`` that an earlier document has as well."""
    return repeated_passages(read(spark, tables, "documents"))
