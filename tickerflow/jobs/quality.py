"""Data-quality jobs: repeated bars and weekday gaps in the warehouse, restated bars, differences between stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.jobs.common import table
from tickerflow.jobs.history import history_of
from tickerflow.plans import digests, quality
from tickerflow.plans.documents import format_landed
from tickerflow.storage import new_run_dir


def duplicate_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Bars loaded more than once per symbol in the warehouse, with their copy count."""
    return quality.duplicate_bars(table(spark, tables, "warehouse_rows"))


def bar_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Weekdays inside each symbol's loaded date range with no bar."""
    return quality.bar_gaps(table(spark, tables, "warehouse_rows"))


def snapshot_restatements(spark: SparkSession, tables: str) -> DataFrame:
    """Bars whose values changed between accepted stored snapshots of a symbol."""
    bars, _ = format_landed(table(spark, tables, "landed_payloads", spread=True))
    return quality.restated_bars(bars)


def price_sanity(spark: SparkSession, tables: str) -> DataFrame:
    """Warehouse bars whose prices contradict each other or whose volume is negative."""
    return quality.price_breaks(table(spark, tables, "warehouse_rows"))


def store_differences(spark: SparkSession, tables: str, standing: str | None = None) -> DataFrame:
    """Months in which a symbol's bars in the warehouse differ from the long price history, with the rows of each."""
    warehouse, history = new_run_dir(spark, "warehouse-digest"), new_run_dir(spark, "history-digest")
    digests.write_digests(table(spark, tables, "warehouse_rows"), warehouse)
    digests.write_digests(history_of(spark, tables, standing), history)
    found = digests.differing_months(spark, warehouse, history)
    return found.withColumnsRenamed({"left_rows": "warehouse_rows", "right_rows": "history_rows"})
