"""Loading the input tables of a jobs folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Scans with at most this many splits count as small enough to spread; larger
# ones keep their own partitioning, whatever the cluster size.
SMALL_SCAN_SPLITS = 64


def table(spark: SparkSession, tables: str, name: str, spread: bool = False) -> DataFrame:
    """The table ``name`` stored as ``<tables>/<name>.parquet``.

    With ``spread``, a small scan (at most ``SMALL_SCAN_SPLITS`` splits, and
    fewer than the session's default parallelism: one large file that cannot
    be split, say) is spread round-robin over the default parallelism, so that
    CPU-heavy parsing uses every core.  Larger scans keep their partitioning,
    so big inputs never pay for a shuffle here.
    """
    df = spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")
    if spread:
        cores = spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
        if splits < cores and splits <= SMALL_SCAN_SPLITS:
            df = df.repartition(cores)
    return df
