"""Research on the price history: returns, risk and symbols that move alike.

All take ``standing``, the name of a history table that loads keep up to date; without it they
build one from all stored documents first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.jobs.common import table
from tickerflow.jobs.history import history_of
from tickerflow.plans import history, returns, similarity
from tickerflow.storage import stored


def _priced(spark: SparkSession, tables: str, standing: str | None) -> DataFrame:
    return history.indicators(history_of(spark, tables, standing))


def total_return_history(spark: SparkSession, tables: str, standing: str | None = None) -> DataFrame:
    """Daily return and growth of each symbol with dividends reinvested."""
    paid = returns.dividends(table(spark, tables, "landed_payloads", spread=True))
    return returns.total_returns(_priced(spark, tables, standing), paid)


def momentum_backtest(spark: SparkSession, tables: str, months: int = 3, standing: str | None = None) -> DataFrame:
    """Monthly return of holding the tenth of symbols that rose most, and of holding all."""
    return returns.momentum(history.period_bars(history_of(spark, tables, standing)), months)


def price_quantiles(spark: SparkSession, tables: str, standing: str | None = None) -> DataFrame:
    """The usual range of each symbol's daily returns, from stored monthly sketches."""
    return returns.return_quantiles(stored(returns.return_sketches(_priced(spark, tables, standing)), "return-sketches"))


def price_regimes(spark: SparkSession, tables: str, least: int = 20, standing: str | None = None) -> DataFrame:
    """Calm and turbulent periods of each symbol."""
    return returns.regimes(_priced(spark, tables, standing), least)


def correlated_symbols(spark: SparkSession, tables: str, partners: int = 10, least_days: int = 60, standing: str | None = None) -> DataFrame:
    """For each symbol the ones whose daily returns correlate most with its own."""
    return similarity.correlated_symbols(_priced(spark, tables, standing), partners, least_days)


def similar_price_runs(spark: SparkSession, tables: str, symbol: str = "XQV", length: int = 20, standing: str | None = None) -> DataFrame:
    """In every symbol's past, the stretch shaped most like the latest prices of ``symbol``."""
    return similarity.similar_runs(history_of(spark, tables, standing), symbol, length)
