"""The last known price at any moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.operators.running import last_known

KNOWN_AFTER = 86_400  # seconds from a bar's start until its close is known


def last_closes(trades: DataFrame, history: DataFrame) -> DataFrame:
    """Adds to each trade the last daily close known when it was made, without looking ahead.

    ``trades`` have a ``symbol`` and a moment ``at``; they get ``bar_timestamp``, ``bar_date`` and
    ``close``, null where no bar was known yet.  Trades and bars are merged in order of time, so
    neither many trades of one symbol nor a long history meets in one task, and no trade is
    compared with more than one bar.
    """
    group = lambda symbol: F.coalesce(F.concat(F.lit("="), symbol), F.lit("")).alias("group")
    known = F.col("timestamp") + KNOWN_AFTER
    bar = F.struct(known.alias("known"), F.col("timestamp").alias("bar_timestamp"), F.col("date").alias("bar_date"), "close")
    bars = history.where("close IS NOT NULL AND timestamp IS NOT NULL AND symbol IS NOT NULL")
    bars = bars.select(group(F.col("symbol")), (known * 1_000_000).alias("moment"), F.lit(0).alias("kind"), bar.alias("bar"))
    made = trades.select(group(F.col("symbol")), F.unix_micros("at").alias("moment"), F.lit(1).alias("kind"), F.struct("*").alias("trade"))
    merged = last_known(bars.unionByName(made, allowMissingColumns=True), "group", ["moment", "kind"], F.col("bar"))
    return merged.where("kind = 1").select("trade.*", "upto.bar_timestamp", "upto.bar_date", "upto.close")
