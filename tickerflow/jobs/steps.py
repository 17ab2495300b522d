"""The flattening job's steps as jobs of their own, over accepted stored documents.

Each step returns scalar columns (sizes, first and last elements) where its
natural output is an array, so results compare row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.jobs.common import table
from tickerflow.operators.flatten import explode_quotes as explode_quote_blocks
from tickerflow.operators.flatten import expand_quote, project_bars as keep_bar_fields, zip_price_arrays
from tickerflow.operators.parse import parse_documents
from tickerflow.schemas import MEASURES


def _accepted(spark: SparkSession, tables: str) -> DataFrame:
    parsed = parse_documents(table(spark, tables, "landed_payloads", spread=True).select("payload_id", "payload"))
    return parsed.filter(F.col("reason").isNull()).select("payload_id", "symbol", "doc")


def _size(c):
    return F.when(c.isNotNull(), F.size(c))


def _quotes(spark: SparkSession, tables: str) -> DataFrame:
    return explode_quote_blocks(_accepted(spark, tables), keep=("payload_id", "symbol"))


def explode_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """One row per quote block of each accepted document, with the document's timestamp array."""
    q = _quotes(spark, tables)
    ts = F.col("timestamp")
    return q.select(
        "payload_id",
        "quote_index",
        "symbol",
        _size(ts).alias("n_timestamp"),
        F.get(ts, 0).alias("first_timestamp"),
        F.get(ts, F.size(ts) - 1).alias("last_timestamp"),
    )


def expand_quote_struct(spark: SparkSession, tables: str) -> DataFrame:
    """The quote block's measure arrays as columns: sizes and first and last elements."""
    expanded = expand_quote(_quotes(spark, tables), keep=("payload_id", "quote_index"))
    cols = []
    for m in MEASURES:
        c = F.col(m)
        cols += [_size(c).alias(f"n_{m}"), F.get(c, 0).alias(f"first_{m}"), F.get(c, F.size(c) - 1).alias(f"last_{m}")]
    return expanded.select("payload_id", "quote_index", *cols)


def _zipped(spark: SparkSession, tables: str) -> DataFrame:
    q = F.col("quote")
    return _quotes(spark, tables).select(
        "payload_id",
        "quote_index",
        "symbol",
        zip_price_arrays(F.col("timestamp"), q["close"], q["high"], q["low"], q["open"], q["volume"]).alias("zipped"),
    )


def zip_price_arrays_job(spark: SparkSession, tables: str) -> DataFrame:
    """Positional alignment of the six arrays: length (the longest array) and the last aligned element."""
    z = F.col("zipped")
    last = F.get(z, F.size(z) - 1)
    return _zipped(spark, tables).select(
        "payload_id",
        "quote_index",
        F.size(z).alias("n_bars"),
        last["timestamp"].alias("last_timestamp"),
        last["close"].alias("last_close"),
        last["volume"].alias("last_volume"),
    )


def explode_bars(spark: SparkSession, tables: str) -> DataFrame:
    """One row per aligned position, fields as columns, with the position in its block."""
    out = _zipped(spark, tables).select(
        "payload_id", "quote_index", F.posexplode(F.col("zipped")).alias("position", "bar")
    )
    return out.select(
        "payload_id", "quote_index", "position", *[F.col("bar")[c].alias(c) for c in ("timestamp",) + MEASURES]
    )


def project_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Bars reduced to their six fields in fixed order, with the document id and symbol."""
    bars = _zipped(spark, tables).select("payload_id", "symbol", F.inline(F.col("zipped")))
    return keep_bar_fields(bars, keep=("payload_id", "symbol"))
