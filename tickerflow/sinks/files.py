"""Per-symbol file stores written with dynamic partition overwrite.

Writing replaces exactly the symbol folders present in the output and leaves
every other folder untouched.  Bars are rebalanced on the symbol before the
write: adaptive execution splits a hot symbol over several tasks and packs
small ones together, so no task holds a third of the data and folders do not
fill up with one file per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.schemas import BAR_COLUMNS


def land_raw(documents: DataFrame, uri: str) -> None:
    """Writes each symbol's document as one UTF-8 JSON line under ``<uri>/symbol=E/``.

    ``documents`` holds one row per symbol: ``symbol`` and ``document`` (JSON
    text on one line).  Only the written symbols' documents are replaced; the
    target is created when absent.  With one row per symbol every folder gets
    one file however rows are spread, so no rebalancing shuffle is needed.
    """
    (
        documents.select(F.col("document").alias("value"), "symbol")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("symbol")
        .text(uri)
    )


def write_formatted(bars: DataFrame, uri: str, emptied: DataFrame | None = None) -> None:
    """Writes bars as headed CSV, one folder per symbol, replacing only those folders.

    ``emptied`` lists symbols (column ``symbol``) that were accepted but have
    no bars; their folders are replaced by a header-only file, so old bars do
    not survive a newer, empty snapshot.  A partitioned write cannot produce a
    folder without rows, so the header is written as those folders' one row.
    """
    (
        bars.select(*BAR_COLUMNS, "symbol")
        .hint("rebalance", "symbol")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .partitionBy("symbol")
        .csv(uri)
    )
    if emptied is None:
        return
    (
        emptied.select("symbol").distinct().select(F.lit(",".join(BAR_COLUMNS)).alias("header"), "symbol")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("sep", "\u0001")  # the commas belong to the one value
        .partitionBy("symbol")
        .csv(uri)
    )
