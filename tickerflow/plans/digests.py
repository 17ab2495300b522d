"""Digests of bar stores, to find where two copies differ without comparing their rows.

A store's digest is a tree: one sum of row hashes per symbol and month, and one
per bucket of symbols above them.  Digests are written when a store is loaded.
Comparing two stores then reads a few hundred buckets, and below them only the
folders of buckets that differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.schemas import BAR_COLUMNS

BUCKETS = 256
_SUMS = ("rows", "first", "second")
_MONTHS = "symbol string, month date, rows bigint, first decimal(30,0), second decimal(30,0), bucket int"
_TOPS = "bucket int, rows bigint, first decimal(38,0), second decimal(38,0)"


def write_digests(bars: DataFrame, path: str) -> None:
    """Writes the digest of ``bars`` (symbol and the bar columns) below the new folder ``path``.

    Rows count with their copies, in any order.  Each is hashed twice, together with
    which of its values are null, since Spark's hash passes over nulls.
    """
    columns = ["symbol", *BAR_COLUMNS]
    values = [*columns, *[F.isnull(c) for c in columns]]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")).alias(name) for seed, name in enumerate(_SUMS[1:])]
    months = bars.groupBy("symbol", F.trunc("date", "month").alias("month")).agg(F.count("*").alias("rows"), *sums)
    bucket = F.pmod(F.xxhash64("symbol"), F.lit(BUCKETS)).cast("int")
    months.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{path}/months")
    tops = _months(bars.sparkSession, path).groupBy("bucket").agg(*[F.sum(c).alias(c) for c in _SUMS])
    tops.coalesce(1).write.parquet(f"{path}/buckets")


def differing_months(spark: SparkSession, left: str, right: str) -> DataFrame:
    """``symbol, month, left_rows, right_rows`` of every month whose bars differ between two digests.

    Bars without a date are compared under a null month.
    """
    tops = [spark.read.schema(_TOPS).parquet(f"{path}/buckets") for path in (left, right)]
    buckets = [row.bucket for row in _differing(*tops, "bucket").collect()]  # at most BUCKETS
    months = [_months(spark, path).where(F.col("bucket").isin(buckets)) for path in (left, right)]
    return _differing(*months, "symbol", "month")


def _months(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_MONTHS).parquet(f"{path}/months")


def _differing(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Keys whose sums differ; what one side lacks counts as zero there."""
    none = F.lit(0).cast("bigint")
    plus = left.select(*keys, F.col("rows").alias("left_rows"), none.alias("right_rows"), "first", "second")
    minus = right.select(*keys, none.alias("left_rows"), F.col("rows").alias("right_rows"), (-F.col("first")).alias("first"), (-F.col("second")).alias("second"))
    sums = plus.unionByName(minus).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("left_rows", "right_rows", "first", "second")])
    return sums.where("left_rows != right_rows OR first != 0 OR second != 0").drop("first", "second")
