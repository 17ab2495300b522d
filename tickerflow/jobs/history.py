"""Jobs on the long price history: the history itself, period bars, indicators, symbols and exchanges.

Reports take ``standing``, the name of a history table that loads keep up to date; without it they
build one from all stored documents first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.jobs.common import table
from tickerflow.plans import history, pipeline
from tickerflow.plans.pipeline import Stores
from tickerflow.storage import new_name, new_run_dir


def history_of(spark: SparkSession, tables: str, standing: str | None = None) -> DataFrame:
    """The history table ``standing``, or one built from all stored documents where none is named."""
    if standing:
        return spark.table(standing).drop("month")
    name = f"tickerflow.{new_name('price_history')}"
    stores = Stores.under(new_run_dir(spark, "history"))
    return history.extend_history(spark, table(spark, tables, "landed_payloads", spread=True), name, stores)


def price_history(spark: SparkSession, tables: str) -> DataFrame:
    """One bar per symbol and day from all stored snapshots, kept as a warehouse table."""
    return history_of(spark, tables).select(*history.HISTORY_COLUMNS)


def price_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of each day's bar with the time it was the known one, kept as a warehouse table."""
    name = f"tickerflow.{new_name('price_versions')}"
    stores = Stores.under(new_run_dir(spark, "versions"))
    return history.store_versions(spark, table(spark, tables, "landed_payloads", spread=True), name, stores)


def period_bars(spark: SparkSession, tables: str, standing: str | None = None) -> DataFrame:
    """Weekly and monthly bars per symbol."""
    return history.period_bars(history_of(spark, tables, standing))


def price_indicators(spark: SparkSession, tables: str, n: int = 20, standing: str | None = None) -> DataFrame:
    """Daily return, moving average and volatility per symbol over ``n`` bars."""
    return history.indicators(history_of(spark, tables, standing), n).drop("previous_close")


def symbol_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Name, exchange, currency and time zone of every symbol, from documents and the ticker list."""
    newest = pipeline.newest_documents(table(spark, tables, "landed_payloads", spread=True))
    return history.symbol_dimension(newest.docs, table(spark, tables, "tickers"))


def exchange_index(spark: SparkSession, tables: str, standing: str | None = None) -> DataFrame:
    """Equal-weighted index per exchange and day, with its risers and fallers."""
    return history.exchange_index(history.indicators(history_of(spark, tables, standing)), symbol_dimension(spark, tables))
