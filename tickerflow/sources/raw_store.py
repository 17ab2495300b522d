"""The raw document store: one chart document per symbol, as one JSON line.

Documents live under ``<root>/symbol=E/`` (E escaped as a partition value);
the logical object key of a symbol's document is ``raw/symbol=E/prices.json``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.paths import unescape_path_segment


def read_raw(spark: SparkSession, uri: str) -> DataFrame:
    """Stored documents as ``(symbol, document)``; the symbol comes from the folder.

    The partition column is declared as a string so that numeric tickers such
    as ``0700`` keep their leading zero.  Landed documents always have a symbol, so the
    folder that Spark names for missing values holds the empty one's.
    """
    docs = spark.read.schema("value string, symbol string").text(uri)
    return docs.select(F.coalesce("symbol", F.lit("")).alias("symbol"), F.col("value").alias("document"))


def read_documents(spark: SparkSession, pattern: str) -> DataFrame:
    """Chart documents stored one per file, as ``(path, symbol, document)``.

    ``pattern`` is a path or glob, e.g. ``s3a://bucket/*/prices.json`` for the
    older ``SYMBOL/prices.json`` layout or ``.../raw/symbol=*/*`` for the
    partitioned one.  Each file is one document, even when pretty-printed over
    several lines.  The symbol comes from a ``symbol=E`` folder (decoded)
    when there is one, else from the folder holding the file.
    """
    files = spark.read.text(pattern, wholetext=True)
    # The metadata path is a URI: undo its percent-encoding once first.
    path = unescape_path_segment(F.col("_metadata.file_path"))
    folder = F.regexp_extract(path, r"([^/]+)/[^/]+$", 1)
    symbol = F.when(
        folder.startswith("symbol="), unescape_path_segment(F.regexp_replace(folder, "^symbol=", ""))
    ).otherwise(folder)
    return files.select(path.alias("path"), symbol.alias("symbol"), F.col("value").alias("document"))
