"""The formatted CSV area: listing symbol folders and parsing their part files.

Folders come in two layouts: ``formatted/symbol=E/`` (E escaped as a
partition value) and the older ``SYMBOL/formatted_prices/``.  A listing is a
DataFrame with one row per file (``path`` and, for parsing, ``content``); it
comes from a real store through ``list_store`` or from a recorded listing
table.  Parsing is row-local: a part file is one row, so every line of it is
checked without a shuffle, and a file with one bad line gives no rows at all.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.functions.paths import unescape_path_segment
from tickerflow.operators.parse import computed_once
from tickerflow.schemas import BAR_COLUMNS, WAREHOUSE_SCHEMA
from tickerflow.storage import stored

PARTITIONED = "partitioned"
LEGACY = "legacy"

_PARTITIONED_FOLDER = r"^formatted/symbol=([^/]*)/$"
_LEGACY_FOLDER = r"^([^/]+)/formatted_prices/$"

# One CSV line: timestamp, four decimal prices, volume and date; any may be empty.
_INT = r"[+-]?[0-9]+"
_DEC = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LINE = f"^(?:{_INT})?,(?:{_DEC})?,(?:{_DEC})?,(?:{_DEC})?,(?:{_DEC})?,(?:{_INT})?,(?:{_DATE})?$"

_TYPES = ("bigint", "double", "double", "double", "double", "bigint", "date")


def folder_of(path: Column) -> Column:
    """A file's folder: its path up to and including the last ``/``."""
    return F.regexp_extract(path, r"^(.*/)[^/]*$", 1)


def name_of(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def layout_of(folder: Column) -> Column:
    return F.when(folder.rlike(_PARTITIONED_FOLDER), F.lit(PARTITIONED)).when(
        folder.rlike(_LEGACY_FOLDER), F.lit(LEGACY)
    )


def symbol_of(folder: Column) -> Column:
    """Symbol of a formatted folder in either layout, NULL for other folders."""
    return F.when(
        folder.rlike(_PARTITIONED_FOLDER),
        unescape_path_segment(F.regexp_extract(folder, _PARTITIONED_FOLDER, 1)),
    ).when(folder.rlike(_LEGACY_FOLDER), F.regexp_extract(folder, _LEGACY_FOLDER, 1))


def with_folders(listing: DataFrame) -> DataFrame:
    """Adds ``folder``, ``name``, ``layout`` and ``symbol``; drops files outside symbol folders."""
    f = listing.withColumn("folder", folder_of(F.col("path")))
    f = f.withColumn("name", name_of(F.col("path"))).withColumn("layout", layout_of(F.col("folder")))
    return f.filter(F.col("layout").isNotNull()).withColumn("symbol", symbol_of(F.col("folder")))


def summarize_folders(listing: DataFrame) -> DataFrame:
    """One row per symbol folder: CSV part count, first part, and whether ``_SUCCESS`` is there."""
    files = with_folders(listing.select("path"))
    is_csv = F.col("name").endswith(".csv")
    return files.groupBy("symbol", "layout").agg(
        F.count(F.when(is_csv, F.lit(1))).alias("csv_files"),
        F.min(F.when(is_csv, F.col("path"))).alias("first_csv"),
        F.max(F.col("name") == "_SUCCESS").alias("has_success"),
    )


def chosen_folders(listing: DataFrame) -> DataFrame:
    """The folder to load per symbol: the partitioned one, else the legacy one."""
    folders = with_folders(listing.select("path")).select("symbol", "layout", "folder").distinct()
    ranked = folders.groupBy("symbol").agg(
        F.min(F.struct(F.when(F.col("layout") == PARTITIONED, 0).otherwise(1).alias("r"), "folder", "layout")).alias(
            "_pick"
        )
    )
    return ranked.select("symbol", F.col("_pick.folder").alias("folder"), F.col("_pick.layout").alias("layout"))


def _line_is_valid(text: Column) -> Column:
    fields = F.split(text, ",", -1)
    checks = text.rlike(_LINE)
    checks = checks & ((F.get(fields, 0) == "") | F.get(fields, 0).try_cast("bigint").isNotNull())
    checks = checks & ((F.get(fields, 5) == "") | F.get(fields, 5).try_cast("bigint").isNotNull())
    checks = checks & ((F.get(fields, 6) == "") | F.try_to_date(F.get(fields, 6), "yyyy-MM-dd").isNotNull())
    return checks


def _numbered_lines(content: Column) -> Column:
    """Array of (line, text) for every data line: the first line and empty lines are skipped."""
    lines = F.split(content, "\n", -1)
    numbered = F.transform(
        lines, lambda text, i: F.struct((i + 1).alias("line"), F.regexp_replace(text, r"\r\z", "").alias("text"))
    )
    return F.filter(numbered, lambda x: (x["line"] > 1) & (x["text"] != ""))


def parse_parts(files: DataFrame, keep: tuple[str, ...] = ("file_id",)) -> tuple[DataFrame, DataFrame]:
    """Typed bars of CSV part files, and the files refused with their first bad line.

    ``files`` holds ``path`` and ``content`` (file text) plus the ``keep``
    columns.  Returns ``(rows, refused)``: rows carry ``keep``, ``line``,
    ``symbol`` and the seven bar fields by position; refused carries ``keep``,
    ``path``, ``symbol`` and ``first_bad_line``.  Every line is checked once, in a
    pass whose stored result both tables are read from.
    """
    parts = with_folders(files).filter(F.col("name").endswith(".csv"))
    lines = computed_once(parts, _lines=_numbered_lines(F.coalesce(F.col("content"), F.lit(""))))
    bad = F.get(F.filter("_lines", lambda x: ~_line_is_valid(x["text"])), F.lit(0))["line"]
    checked = computed_once(lines, first_bad_line=bad)
    # A refused file keeps one row, as does one without data lines.
    checked = checked.select(*keep, "path", "symbol", "first_bad_line", F.explode_outer(F.when(F.col("first_bad_line").isNull(), F.col("_lines"))).alias("_l"))
    fields = F.split(F.col("_l.text"), ",", -1)
    typed = [
        F.when(F.get(fields, i) != "", F.get(fields, i)).cast(t).alias(name)
        for i, (name, t) in enumerate(zip(BAR_COLUMNS, _TYPES))
    ]
    checked = stored(checked.select(*keep, "path", "symbol", "first_bad_line", F.col("_l.line").cast("int").alias("line"), *typed), "csv-lines")
    rows = checked.where("line IS NOT NULL").select(*keep, "line", "symbol", *BAR_COLUMNS)
    return rows, checked.where("first_bad_line IS NOT NULL").select(*keep, "path", "symbol", "first_bad_line")


def list_store(spark: SparkSession, uri: str) -> DataFrame:
    """Listing of a formatted area on any Hadoop file system: one row per file.

    Only file metadata is read (the content column is pruned); ``path`` is made
    relative to the area's root folder, as in a recorded listing.  Spark's file
    sources skip hidden files, so markers such as ``_SUCCESS`` and ``.crc``
    files do not appear: ``has_success`` is only meaningful for listings that
    record them.
    """
    root_name = uri.rstrip("/").rsplit("/", 1)[-1]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(uri)
    return files.select(
        F.regexp_replace(F.col("path"), r"^.*?/" + re.escape(root_name) + "/", "").alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size"),
    )


def read_store(spark: SparkSession, uri: str) -> DataFrame:
    """Bars of a partitioned formatted area, read with Spark's CSV reader.

    The schema is declared (symbol as a string, so ``0700`` stays text) and a
    malformed value fails the read instead of turning into NULL.  Bars always have a
    symbol, so the folder that Spark names for missing values holds the empty one's.
    """
    schema = WAREHOUSE_SCHEMA
    bars = (
        spark.read.schema(_csv_schema(schema))
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(uri)
    )
    return bars.withColumn("symbol", F.coalesce("symbol", F.lit(""))).select(*schema.fieldNames())


def _csv_schema(schema: T.StructType) -> T.StructType:
    fields = [f for f in schema.fields if f.name != "symbol"] + [T.StructField("symbol", T.StringType())]
    return T.StructType(fields)
