"""Running totals and last known values in groups of any size.

A plain window puts each group into one task, which a group that holds a third of
all rows does not survive.  Here rows are dealt by ranges of the order, so such a
group spans many tasks; each task's part starts from what the parts before it add up to.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.storage import stored


def running_total(rows: DataFrame, group: str, order: list[Column | str], amount: Column) -> DataFrame:
    """Adds ``upto`` and ``total``: the sum of ``amount`` over the group's rows up to this one, and over all.

    ``group`` must not be null.  ``order`` should tell the rows of a group apart; rows equal
    in it are taken in any order.
    """
    return _running(rows, group, order, amount, F.sum, lambda earlier, here: F.coalesce(earlier + here, here))


def last_known(rows: DataFrame, group: str, order: list[Column | str], value: Column) -> DataFrame:
    """Adds ``upto``: the greatest ``value`` of the group's rows up to this one, null where none has any.

    With values that begin with the moment they are ordered by, that is the latest one.
    """
    return _running(rows, group, order, value, F.max, lambda earlier, here: F.coalesce(here, earlier)).drop("total")


def _running(rows: DataFrame, group: str, order: list, amount: Column, how: Callable, both: Callable) -> DataFrame:
    dealt = rows.withColumn("_amount", amount).repartitionByRange(group, *order)
    dealt = stored(dealt.withColumn("_part", F.spark_partition_id()), "running")
    to_here = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    parts = dealt.groupBy(group, "_part").agg(how("_amount").alias("_sum"))
    in_group = Window.partitionBy(group)
    starts = parts.select(
        group,
        "_part",
        how("_sum").over(in_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        how("_sum").over(in_group).alias("total"),
    )
    here = dealt.withColumn("_here", how("_amount").over(to_here)).join(starts, [group, "_part"])
    return here.withColumn("upto", both(F.col("_earlier"), F.col("_here"))).drop("_amount", "_part", "_earlier", "_here")
