"""Reconciliation of the formatted CSV area with the warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.plans.pipeline import csv_parts_to_load
from tickerflow.schemas import BAR_COLUMNS
from tickerflow.sources import formatted_csv


def reconcile(listing: DataFrame, table_rows: DataFrame) -> DataFrame:
    """Per symbol: bar counts on both sides, refused CSV files, and whether the bars agree.

    Both sides are reduced to counts of identical bars per symbol before they
    meet (a symbol repeated many times in the table collapses on the map
    side), and the bars are matched with NULL-safe equality, so NULLs equal
    NULLs.  ``same`` compares the two multisets exactly.
    """
    parts = csv_parts_to_load(listing.select("file_id", "path", "content"))
    rows, refused = formatted_csv.parse_parts(parts.select("file_id", "path", "content"))
    keys = ["symbol", *BAR_COLUMNS]
    csv_counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_csv"))
    tab_counts = table_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_tab"))
    a, b = csv_counts.alias("a"), tab_counts.alias("b")
    cond = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    matched = a.join(b, on=cond, how="full_outer").select(
        F.coalesce(F.col("a.symbol"), F.col("b.symbol")).alias("symbol"),
        F.coalesce(F.col("n_csv"), F.lit(0)).alias("n_csv"),
        F.coalesce(F.col("n_tab"), F.lit(0)).alias("n_tab"),
    )
    per_symbol = matched.groupBy("symbol").agg(
        F.sum("n_csv").alias("csv_rows"),
        F.sum("n_tab").alias("table_rows"),
        F.max(F.col("n_csv") != F.col("n_tab")).alias("_differs"),
    )
    refused_counts = refused.groupBy("symbol").agg(F.count(F.lit(1)).alias("refused_files"))
    out = per_symbol.join(refused_counts, on="symbol", how="left")
    return out.select(
        "symbol",
        F.col("csv_rows").cast("bigint").alias("csv_rows"),
        F.col("table_rows").cast("bigint").alias("table_rows"),
        F.coalesce(F.col("refused_files"), F.lit(0)).cast("bigint").alias("refused_files"),
        (~F.col("_differs")).alias("same"),
    )
