"""Flattening of chart documents into daily price bars.

A document holds parallel arrays: one ``timestamp`` array and, per quote
block, one array per measure.  Flattening expands every quote block, aligns
the six arrays by position (padding the shorter ones with NULL) and emits one
row per position.  Both expansions are generators over one row, so the whole
job is narrow: no exchange, one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.dates import epoch_to_local_date, epoch_to_utc_date
from tickerflow.schemas import BAR_COLUMNS, MEASURES


def explode_quotes(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``indicators.quote``, each with the whole ``timestamp`` array.

    Adds ``quote_index`` (0-based) and ``quote``.  Documents without a quote
    array give no rows.
    """
    return docs.select(
        *keep,
        F.col("doc.timestamp").alias("timestamp"),
        F.posexplode(F.col("doc.indicators.quote")).alias("quote_index", "quote"),
    )


def expand_quote(quotes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Promotes the quote block's measure arrays to top-level columns."""
    return quotes.select(*keep, "timestamp", *[F.col("quote")[m].alias(m) for m in MEASURES])


def zip_price_arrays(timestamp: Column, close: Column, high: Column, low: Column, open_: Column, volume: Column) -> Column:
    """Aligns the six arrays by position into one array of structs.

    Shorter arrays are padded with NULL up to the longest.  A missing array
    counts as empty, so a quote block without (say) volume still yields its
    prices instead of vanishing.
    """
    arrays = {"timestamp": timestamp, "close": close, "high": high, "low": low, "open": open_, "volume": volume}
    filled = []
    for name, col in arrays.items():
        element = "bigint" if name in ("timestamp", "volume") else "double"
        filled.append(F.coalesce(col, F.array().cast(f"array<{element}>")).alias(name))
    return F.arrays_zip(*filled)


def explode_bars(zipped: DataFrame, zipped_col: str = "zipped", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of the zipped array, fields as columns."""
    return zipped.select(*keep, F.inline(F.col(zipped_col)))


def project_bars(bars: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keeps the six bar fields in their fixed order, dropping everything else."""
    return bars.select(*keep, *BAR_COLUMNS[:-1])


def format_documents(
    docs: DataFrame,
    keep: tuple[str, ...] = ("symbol",),
    tz: str | None = None,
) -> DataFrame:
    """Daily bars of accepted, parsed documents, with their calendar date.

    ``docs`` holds a typed ``doc`` column (see ``operators.parse``) and the
    columns named in ``keep``.  Every quote block is expanded, so two blocks
    repeat each timestamp; nothing is filtered, deduplicated or rounded.  The
    date is the UTC date, or the date in zone ``tz`` when one is given; the
    session time zone is never used.
    """
    quotes = explode_quotes(docs, keep=keep)
    q = F.col("quote")
    zipped = quotes.select(
        *keep,
        zip_price_arrays(F.col("timestamp"), q["close"], q["high"], q["low"], q["open"], q["volume"]).alias("zipped"),
    )
    bars = project_bars(explode_bars(zipped, keep=keep), keep=keep)
    date = epoch_to_utc_date(F.col("timestamp")) if tz is None else epoch_to_local_date(F.col("timestamp"), tz)
    return bars.withColumn("date", date)
