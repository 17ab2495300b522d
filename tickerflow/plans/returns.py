"""What symbols earned: dividends, momentum, usual ranges and changes of volatility.

Every window here is over one symbol's days, one calendar month's symbols or one row per
month, all of which stay small however much is loaded.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.dates import epoch_to_utc_date
from tickerflow.operators.parse import computed_once, parse_documents

PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)

# Size of a quantile sketch: ranks are off by about 0.2 %, and not at all below this many values.
SKETCH_SIZE = 2048

LEAST_VARIANCE = 1e-12


def dividends(landed: DataFrame) -> DataFrame:
    """``symbol, date, dividend``: what accepted documents say was paid per symbol and UTC day.

    Of several documents that name a dividend on a day, the newest counts, by run date, landing
    time and id.  Entries without a whole-number date and a numeric amount are ignored.
    """
    accepted = parse_documents(landed.select("payload_id", "run_date", "landed_at", "payload")).where("reason IS NULL")
    told = F.from_json("payload", "events struct<dividends: map<string, variant>>", {"mode": "PERMISSIVE"})
    paid = computed_once(accepted.select("symbol", "run_date", "landed_at", "payload_id", "payload"), told=told)
    paid = paid.select("symbol", "run_date", "landed_at", "payload_id", F.explode(F.map_values("told.events.dividends")).alias("entry"))
    value = lambda field, kind: F.try_variant_get("entry", f"$.{field}", kind)
    number = F.schema_of_variant(value("amount", "variant")).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$")
    whole = F.schema_of_variant(value("date", "variant")) == "BIGINT"
    paid = paid.where(whole & number).withColumn("date", epoch_to_utc_date(value("date", "long"))).where("date IS NOT NULL")
    snapshot = ("run_date", "landed_at", "payload_id")
    per_document = paid.groupBy("symbol", "date", *snapshot).agg(F.sum(value("amount", "double")).alias("dividend"))
    return per_document.groupBy("symbol", "date").agg(F.max_by("dividend", F.struct(*snapshot)).alias("dividend"))


def total_returns(priced: DataFrame, paid: DataFrame) -> DataFrame:
    """Daily return and growth with dividends reinvested; ``priced`` comes from ``indicators``.

    A row takes the dividends of the days after the symbol's previous row up to its own; the first
    row takes those of its own day only.
    """
    rows = priced.select("symbol", "date", F.struct("date", "close", "previous_close", "daily_return").alias("bar"))
    both = rows.unionByName(paid, allowMissingColumns=True)
    # Dividends come before the bar of their day and so belong to the next bar.
    in_order = Window.partitionBy("symbol").orderBy("date", F.col("bar").isNotNull())
    before = F.count("bar").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.min("bar.date").over(Window.partitionBy("symbol"))
    both = both.select("*", before.alias("nth"), first.alias("first")).where("nth > 0 OR date = first")
    joined = both.groupBy("symbol", "nth").agg(F.max("bar").alias("bar"), F.coalesce(F.sum("dividend"), F.lit(0.0)).alias("dividend"))
    bars = joined.where("bar IS NOT NULL").select("symbol", "bar.*", "dividend")
    earned = F.when(F.col("daily_return").isNotNull(), (F.col("close") + F.col("dividend")) / F.col("previous_close") - 1)
    so_far = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    growth = F.product(1 + F.coalesce("total_return", F.lit(0.0))).over(so_far)
    return bars.withColumn("total_return", earned).select("symbol", "date", "close", "dividend", "total_return", (100 * growth).alias("total_level"))


def momentum(months: DataFrame, back: int = 3) -> DataFrame:
    """Each month's return of the tenth of symbols that rose most over ``back`` months, and of all.

    ``months`` are monthly bars.  A bar speaks for three months: its own, the next, whose
    candidates it may join, and the one ``back`` months further on, where it is what they are
    compared with; so one grouping replaces two joins.
    """
    priced = months.where("period = 'month' AND close > 0").select("symbol", "period_start", "close")
    roles = [F.struct(F.add_months("period_start", later).alias("month"), F.lit(role).alias("role")) for role, later in (("now", 0), ("last", 1), ("then", 1 + back))]
    spoken = priced.select("symbol", "close", F.inline(F.array(*roles)))
    closes = spoken.groupBy("month", "symbol").agg(*[F.max(F.when(F.col("role") == r, F.col("close"))).alias(r) for r in ("now", "last", "then")])
    in_month = Window.partitionBy("month")
    traded = closes.withColumn("traded", F.max(F.col("now").isNotNull()).over(in_month))
    candidates = traded.where("traded AND last IS NOT NULL AND then IS NOT NULL")
    ranked = candidates.select(
        "month",
        F.coalesce(F.col("now") / F.col("last") - 1, F.lit(0.0)).alias("earned"),
        F.row_number().over(in_month.orderBy(F.desc(F.col("last") / F.col("then") - 1), "symbol")).alias("nth"),
        F.count("*").over(in_month).alias("of"),
    ).withColumn("held", F.col("nth") <= F.ceil(F.col("of") / 10))
    by_month = ranked.groupBy("month").agg(
        F.count("*").alias("candidates"),
        F.count_if("held").alias("held"),
        F.avg(F.when(F.col("held"), F.col("earned"))).alias("portfolio_return"),
        F.avg("earned").alias("market_return"),
    )
    # One row per calendar month.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return by_month.withColumn("portfolio_level", 100 * F.product(1 + F.col("portfolio_return")).over(so_far))


def return_sketches(priced: DataFrame) -> DataFrame:
    """A quantile sketch of the daily returns per symbol and month.

    Sketches of different months add up, so a load needs new ones only for the months it touched.
    """
    returns = priced.where("daily_return IS NOT NULL").groupBy("symbol", F.trunc("date", "month").alias("month"))
    return returns.agg(F.kll_sketch_agg_double("daily_return", F.lit(SKETCH_SIZE)).alias("sketch"))


def return_quantiles(sketches: DataFrame) -> DataFrame:
    """The usual range of daily returns per symbol, from sketches of any stretches of time."""
    merged = sketches.groupBy("symbol").agg(F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    probabilities = F.array(*map(F.lit, PROBABILITIES))
    both = F.arrays_zip(probabilities.alias("probability"), F.kll_sketch_get_quantile_double("sketch", probabilities).alias("value"))
    rows = merged.select("symbol", F.kll_sketch_get_n_double("sketch").alias("returns"), F.inline(both).alias("probability", "value"))
    return rows.select("symbol", "probability", "returns", "value")


def best_division(returns: np.ndarray, least: int) -> list[int]:
    """Where to cut returns into regimes of at least ``least`` each, with the least total cost.

    A regime of d returns costs d ln(v) + ln(n), v being its mean square, so a cut must pay for
    itself.  Returns the regimes' ends.  A start that a later one can replace at no loss is
    dropped, once that one's own regime may be long enough; this keeps few starts to compare
    and never loses the best division.
    """
    n = len(returns)
    squares = np.concatenate([[0.0], np.cumsum(returns**2)])
    best, previous = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0.0
    starts, leaves_at = np.array([0]), np.array([n + 1])
    for end in range(least, n + 1):
        if np.isfinite(best[end - least]) and end > least:
            starts, leaves_at = np.append(starts, end - least), np.append(leaves_at, n + 1)
        stay = leaves_at > end
        starts, leaves_at = starts[stay], leaves_at[stay]
        days, total = end - starts, squares[end] - squares[starts]
        costs = best[starts] + days * np.log(np.maximum(total / days, LEAST_VARIANCE))
        i = costs.argmin()
        best[end], previous[end] = costs[i] + math.log(n), starts[i]
        # The floor on v can make one regime cheaper than its two halves, by less than this.
        slack = n * n * LEAST_VARIANCE / np.maximum(total, 1e-300) + 1e-9
        leaves_at = np.where(costs > best[end] + slack, np.minimum(leaves_at, end + least), leaves_at)
    ends = [n]
    while previous[ends[-1]]:
        ends.append(int(previous[ends[-1]]))
    return ends[::-1]


def regimes(priced: DataFrame, least: int = 20) -> DataFrame:
    """Calm and turbulent periods of each symbol, each of at least ``least`` daily returns.

    A symbol's returns, at most one a day, are divided in one task.  Symbols with fewer have no rows.
    """
    schema = "symbol string, regime int, start_date date, end_date date, days long, volatility double"

    def divide(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("date")
        returns = rows["daily_return"].to_numpy()
        ends = np.array(best_division(returns, least) if len(returns) >= least else [], int)
        starts = np.concatenate([[0], ends[:-1]]).astype(int)[: len(ends)]
        variance = [max(float(np.mean(returns[a:b] ** 2)), LEAST_VARIANCE) for a, b in zip(starts, ends)]
        return pa.table(
            [
                rows["symbol"].take(pa.array(starts)),
                pa.array(np.arange(1, len(ends) + 1), pa.int32()),
                rows["date"].take(pa.array(starts)),
                rows["date"].take(pa.array(ends - 1)),
                pa.array(ends - starts),
                pa.array(np.sqrt(variance), pa.float64()),
            ],
            ["symbol", "regime", "start_date", "end_date", "days", "volatility"],
        )

    returns = priced.where("daily_return IS NOT NULL").select("symbol", "date", "daily_return")
    return returns.groupBy("symbol").applyInArrow(divide, schema)
