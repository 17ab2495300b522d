"""Data-quality reports over loaded bars and stored snapshots.

All three aggregate with map-side partial aggregation on their grouping
keys, so a symbol repeated many times collapses before any shuffle, and none
collects a symbol's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.schemas import BAR_COLUMNS, MEASURES

# dayofweek(): 1 = Sunday ... 7 = Saturday.
WEEKDAYS = (2, 3, 4, 5, 6)


def duplicate_bars(rows: DataFrame) -> DataFrame:
    """Bars present more than once for a symbol, with how many copies there are.

    Bars compare on all seven fields, NULLs equal to NULLs.
    """
    keys = ["symbol", *BAR_COLUMNS]
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    return counted.filter(F.col("copies") > 1)


def bar_gaps(rows: DataFrame) -> DataFrame:
    """Weekdays between a symbol's first and last bar date on which it has no bar.

    Each symbol's date range is expanded into its days (a year of history is
    a few hundred rows per symbol) and matched against the distinct bar dates.
    """
    dated = rows.select("symbol", "date").filter(F.col("date").isNotNull()).distinct()
    spans = dated.groupBy("symbol").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = spans.select("symbol", F.explode(F.sequence("first", "last")).alias("date"))
    weekdays = days.filter(F.dayofweek("date").isin(*WEEKDAYS))
    missing = weekdays.join(dated, on=["symbol", "date"], how="left_anti")
    return missing.select("symbol", F.col("date").alias("missing_date"))


def restated_bars(bars: DataFrame) -> DataFrame:
    """Bars whose values differ between stored snapshots of the same symbol.

    ``bars`` are formatted bars with ``payload_id``.  One row per symbol and
    timestamp seen with more than one version of its five measures (NULLs
    count as values): how many snapshots hold it, how many versions there are,
    and the range of its close.
    """
    version = F.struct(*[F.col(m) for m in MEASURES])
    per_bar = bars.filter(F.col("timestamp").isNotNull()).groupBy("symbol", "timestamp").agg(
        F.count_distinct("payload_id").alias("snapshots"),
        F.count_distinct(version).alias("versions"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )
    return per_bar.filter(F.col("versions") > 1)


def price_breaks(rows: DataFrame) -> DataFrame:
    """Bars whose prices contradict each other or whose volume is negative.

    A bar breaks when its high is below its low, open or close, when its low
    is above its open or close, or when its volume is below zero.  Missing
    values never break a rule; the failed rules are listed per bar.
    """
    rules = {
        "high_below_low": F.col("high") < F.col("low"),
        "high_below_open": F.col("high") < F.col("open"),
        "high_below_close": F.col("high") < F.col("close"),
        "low_above_open": F.col("low") > F.col("open"),
        "low_above_close": F.col("low") > F.col("close"),
        "negative_volume": F.col("volume") < 0,
    }
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))
    flagged = rows.select("symbol", *BAR_COLUMNS, broken.alias("rules"))
    return flagged.filter(F.size("rules") > 0).withColumn("rules", F.array_join("rules", ","))
