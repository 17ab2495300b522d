"""Which snapshot each symbol's warehouse rows come from.

A small catalog table, one row per symbol, holding the ordering key of the
applied snapshot (run date, time, id).  It is refreshed by whole versions,
like the warehouse, and consulted before every replacement so that only
newer snapshots replace a symbol's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.sinks.warehouse import BROADCAST_SYMBOLS, point_table_at, write_version

STATE_DDL = "symbol string, key struct<d: date, t: timestamp, i: bigint>"


def snapshot_key(run_date: str, at: str, id_col: str) -> Column:
    """The ordering key of a snapshot: run date, then time, then id."""
    return F.struct(
        F.col(run_date).alias("d"), F.col(at).cast("timestamp").alias("t"), F.col(id_col).cast("bigint").alias("i")
    ).alias("key")


class AppliedSnapshots:
    """The applied-snapshot table ``name``, with versions written under ``versions``."""

    def __init__(self, spark: SparkSession, name: str, versions: str):
        self.spark, self.name, self.versions = spark, name, versions
        if "." in name:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.', 1)[0]}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({STATE_DDL}) USING parquet LOCATION '{versions.rstrip('/')}/v-0'"
        )

    def newer(self, keys: DataFrame) -> DataFrame:
        """Rows of ``keys`` (``symbol``, ``key``) newer than the applied snapshot."""
        applied = self.spark.table(self.name).withColumnRenamed("key", "_applied")
        if keys.count() <= BROADCAST_SYMBOLS:
            keys = F.broadcast(keys)
        joined = keys.join(applied, on="symbol", how="left")
        return joined.filter(F.col("_applied").isNull() | (F.col("key") > F.col("_applied"))).select("symbol", "key")

    def record(self, applied: DataFrame) -> None:
        """Stores the keys of newly applied snapshots in one catalog step."""
        symbols = applied.select("symbol")
        if symbols.count() <= BROADCAST_SYMBOLS:
            symbols = F.broadcast(symbols)
        current = self.spark.table(self.name).join(symbols, on="symbol", how="left_anti")
        path = write_version(current.unionByName(applied.select("symbol", "key")), self.versions)
        point_table_at(self.spark, self.name, path)
