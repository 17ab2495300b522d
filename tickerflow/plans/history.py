"""The long price history and what is derived from it.

A stored snapshot covers about a year, so a table that always holds the newest
snapshot forgets older days.  The history keeps one bar per symbol and day from
all snapshots ever stored.  A symbol therefore has at most one row per calendar
day, which bounds every window over a symbol's rows, however often the symbol
was loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.functions.symbols import clean_symbol
from tickerflow.operators.parse import computed_once, document_meta
from tickerflow.plans import pipeline
from tickerflow.plans.documents import format_outcomes, split_outcomes
from tickerflow.schemas import MEASURES
from tickerflow.sinks import warehouse
from tickerflow.storage import stored

HISTORY_COLUMNS = ("symbol", "date", "timestamp", *MEASURES, "payload_id")

# What makes one bar of a day win over another, after having a close at all.
_RECENCY = ("run_date", "landed_at", "payload_id", "block", "bar")

HISTORY_DDL = (
    "symbol string, date date, timestamp bigint, close double, high double, low double, open double, "
    "volume bigint, run_date date, landed_at timestamp, payload_id bigint, block int, bar int"
)

VERSIONS_DDL = (
    "symbol string, date date, known_from timestamp, known_until timestamp, timestamp bigint, "
    "close double, high double, low double, open double, volume bigint"
)


def best_bars(bars: DataFrame) -> DataFrame:
    """One whole bar per symbol and date.

    A bar with a close beats one without; then the newest document by run date,
    landing time and id wins, and within a document its last bar.  Picking among
    picked bars gives the same result, so a history can be extended piece by piece.
    """
    rest = [F.col(c) for c in ("timestamp", *MEASURES)]
    rank = F.struct(F.col("close").isNotNull().alias("_priced"), *_RECENCY, *rest)
    best = bars.groupBy("symbol", "date").agg(F.max(rank).alias("_b"))
    return best.select("symbol", "date", *[F.col("_b")[c].alias(c) for c in ("timestamp", *MEASURES, *_RECENCY)])


def dated_bars(landed: DataFrame, quarantine: str) -> DataFrame:
    """The bars of accepted documents that have a date; rejected documents are set aside with their reason."""
    outcomes = stored(format_outcomes(landed, extra=("landed_at",)), "history-outcomes")
    _, rejects, _ = split_outcomes(outcomes)
    pipeline.quarantine(rejects, quarantine)
    return outcomes.where("reason IS NULL AND date IS NOT NULL")


def extend_history(spark: SparkSession, landed: DataFrame, table: str, stores: pipeline.Stores) -> DataFrame:
    """Adds the bars of stored documents to the history table and returns the table.

    Documents added before change nothing, and an older run's document that lands late
    never displaces a newer run's bar that has a close.  Bars without a date are left out.

    The table has one folder per calendar month.  Only months that the documents have bars
    in are read and replaced, one after another; a load that fails in between can be repeated.
    """
    month = F.date_format("date", "yyyy-MM").alias("month")
    added = dated_bars(landed, stores.quarantine)
    warehouse.ensure_month_table(spark, table, f"{stores.versions}/months", HISTORY_DDL)
    known = spark.table(table)
    touched = known.join(F.broadcast(added.select(month).distinct()), "month", "left_semi").drop("month")
    merged = stored(best_bars(touched.unionByName(added.select(*touched.columns))).select(*touched.columns, month), "history-months")
    merged.hint("rebalance", "month").write.insertInto(table, overwrite=True)
    return spark.table(table).drop("month")


def price_versions(bars: DataFrame) -> DataFrame:
    """Every bar that ``best_bars`` would have picked at some moment, and from when until when.

    ``bars`` are those of all documents.  A bar's life starts when its document landed and ends when
    a better bar of that day with other values did, so the rows with ``known_from <= T`` and T before
    ``known_until`` are the history as it was known at T.  A day's windows hold one row per landing.
    """
    fields = ("timestamp", *MEASURES)
    rank = F.struct(F.col("close").isNotNull().alias("_priced"), *_RECENCY, *fields)
    landings = bars.groupBy("symbol", "date", "landed_at").agg(F.max(rank).alias("_b"))
    by_landing = Window.partitionBy("symbol", "date").orderBy("landed_at")
    best = landings.withColumn("_b", F.max("_b").over(by_landing.rowsBetween(Window.unboundedPreceding, 0)))
    values = best.withColumn("_v", F.struct(*[F.col("_b")[c].alias(c) for c in fields]))
    changes = values.withColumn("_was", F.lag("_v").over(by_landing)).where("_was IS NULL OR NOT (_was <=> _v)")
    until = F.lead("landed_at").over(by_landing)
    return changes.select("symbol", "date", F.col("landed_at").alias("known_from"), until.alias("known_until"), "_v.*")


def store_versions(spark: SparkSession, landed: DataFrame, table: str, stores: pipeline.Stores) -> DataFrame:
    """Replaces the table of price versions with those of all ``landed`` documents and returns it."""
    warehouse.ensure_table(spark, table, f"{stores.versions}/v-0", columns=VERSIONS_DDL)
    warehouse.replace_all(spark, table, price_versions(dated_bars(landed, stores.quarantine)), stores.versions)
    return spark.table(table)


def period_bars(history: DataFrame) -> DataFrame:
    """Weekly (from Monday) and monthly bars per symbol, NULL measures skipped."""
    periods = F.array(
        *[F.struct(F.lit(p).alias("period"), F.trunc("date", p).alias("period_start")) for p in ("week", "month")]
    )
    rows = history.select("symbol", "date", *MEASURES, F.inline(periods))

    def dated(measure: str):
        return F.when(F.col(measure).isNotNull(), F.col("date"))

    return rows.groupBy("symbol", "period", "period_start").agg(
        F.count(F.lit(1)).alias("bars"),
        F.max_by("close", dated("close")).alias("close"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.min_by("open", dated("open")).alias("open"),
        F.sum(F.col("volume").cast("decimal(20,0)")).cast("decimal(38,0)").alias("volume"),
    )


def indicators(history: DataFrame, n: int = 20) -> DataFrame:
    """Daily return, ``n``-row mean close and ``n``-row volatility of every bar with a close.

    ``previous_close`` is that of the symbol's next earlier row.  The mean needs
    ``n`` rows, the volatility (sample standard deviation of the returns) ``n`` returns.
    """
    by_day = Window.partitionBy("symbol").orderBy("date")
    recent = by_day.rowsBetween(1 - n, 0)
    priced = history.where("close IS NOT NULL").select("symbol", "date", "close")
    previous = priced.withColumn("previous_close", F.lag("close").over(by_day))
    returns = previous.withColumn(
        "daily_return", F.when(F.col("previous_close") != 0, F.col("close") / F.col("previous_close") - 1)
    )
    return returns.select(
        "*",
        F.when(F.count("close").over(recent) == n, F.avg("close").over(recent)).alias("average_close"),
        F.when(F.count("daily_return").over(recent) == n, F.stddev_samp("daily_return").over(recent)).alias("volatility"),
    )


def symbol_dimension(documents: DataFrame, tickers: DataFrame) -> DataFrame:
    """Name, exchange, currency and time zone per symbol, and whether it is active.

    ``documents`` holds each symbol's newest accepted document (``symbol``,
    ``payload``).  What the document lacks comes from the ticker list: the
    newest row of the cleaned symbol that has the value.
    """
    fields = {"name": "longName", "exchange": "exchangeName", "currency": "currency", "time_zone": "exchangeTimezoneName"}
    parsed = computed_once(documents.select("symbol", "payload"), meta=document_meta(F.col("payload"), tuple(fields.values())))
    told = parsed.select("symbol", *[F.col("meta")[f].alias(f"_{c}") for c, f in fields.items()])

    newest = F.struct("updated_at", "ticker_id")
    listed = (
        tickers.withColumn("symbol", clean_symbol(F.col("symbol")))
        .where("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(
            *[F.max_by(c, F.when(F.col(c).isNotNull(), newest)).alias(c) for c in ("name", "exchange", "currency")],
            F.max(F.coalesce("active", F.lit(False))).alias("active"),
        )
    )
    return told.join(listed, "symbol", "full").select(
        "symbol",
        *[F.coalesce(f"_{c}", c).alias(c) for c in ("name", "exchange", "currency")],
        F.col("_time_zone").alias("time_zone"),
        F.coalesce("active", F.lit(False)).alias("active"),
    )


def exchange_index(priced: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per exchange and day: risers, fallers and an equal-weighted index starting from 100.

    ``priced`` is the result of ``indicators``.  Symbols without an exchange form
    one group.  Only one row per exchange and day reaches the running product.
    """
    change = F.col("close") - F.col("previous_close")
    days = (
        priced.join(dimension.select("symbol", "exchange"), "symbol", "left")
        .groupBy("exchange", "date")
        .agg(
            F.count(F.lit(1)).alias("symbols"),
            F.count_if(change > 0).alias("risers"),
            F.count_if(change < 0).alias("fallers"),
            F.count_if(change == 0).alias("unchanged"),
            F.avg("daily_return").alias("average_return"),
        )
    )
    so_far = Window.partitionBy("exchange").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    growth = F.product(1 + F.coalesce("average_return", F.lit(0.0))).over(so_far)
    return days.withColumn("index_level", 100 * growth)
