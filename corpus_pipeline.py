"""Prepares a text corpus for model training.

Five steps, each working on what the one before it kept: toxic documents go, one
document of each group of near copies stays, passages that an earlier document has
are cut out, personal data is masked, and the rest is packed into training
sequences.  Each step's result is written to the shared folder and read again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm import near_texts, packing, passages, personal, toxicity
from tickerflow.llm.tables import free_name, read, saved, with_ids

TOXIC = 0.7


def each_row(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step`` applied to ``docs``, with its decisions made for single rows.

    Steps tell documents apart by ``doc_id``.  Where some are null or repeated, all rows
    get stored numbers of their own for the step, and their given ids back afterwards.
    "First" then means the row read first.
    """
    if not docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").take(1):
        return step(docs)
    given = free_name(docs, "given_id")
    rows = saved(docs.withColumn(given, F.col("doc_id")).withColumn("doc_id", F.monotonically_increasing_id()), "numbered-rows")
    return step(rows).withColumn("doc_id", F.col(given)).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that score 0.7 or more; learns from the ``labels`` table."""
    tagger = toxicity.learned_from_labels(spark, tables, docs)

    def drop(rows: DataFrame) -> DataFrame:
        scored = toxicity.with_toxicity(rows, tagger)
        return with_ids(rows, saved(scored.where(F.col("score") >= TOXIC).select("doc_id"), "toxic"), keep=False)

    return each_row(docs, drop)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the first document of each group that shares 80 percent of its five-word shingles."""

    def drop(rows: DataFrame) -> DataFrame:
        groups = near_texts.near_documents(rows)
        return with_ids(rows, saved(groups.where("NOT kept").select("doc_id"), "near-copies"), keep=False)

    return each_row(docs, drop)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cuts out passages that an earlier document has as well."""
    return _measured(each_row(docs, lambda rows: passages.without_spans(rows, passages.repeated_passages(rows))))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replaces personal data by its kind, as in ``[email]``."""
    return _measured(each_row(docs, lambda rows: personal.masked(rows, personal.personal_data(rows))))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Packs the documents' token ids into sequences of 2048."""
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all steps to the table ``documents``."""
    docs = read(spark, tables, "documents")
    for name, step in STAGES:
        docs = saved(step(spark, docs, tables), f"corpus-{name}")
    return docs
