"""The shuffle paths taken when a side is too large to broadcast give the same rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickerflow.operators.select import keep_ids, newest_keys
from tickerflow.plans.responses import dedupe_copies


def test_keep_ids_without_broadcast(spark):
    rows = spark.range(0, 200).withColumn("payload", F.concat(F.lit("doc-"), F.col("id").cast("string")))
    ids = spark.range(0, 200, 7)
    small = sorted(r.id for r in keep_ids(rows, ids, "id").collect())
    large = sorted(r.id for r in keep_ids(rows, ids, "id", limit=0).collect())
    assert small == large == list(range(0, 200, 7))


def test_dedupe_copies_without_broadcast(spark):
    # Made-up rows: ids 0..49 once, ids 0..9 a second time as exact copies.
    once = spark.range(0, 50).withColumn("body", F.col("id").cast("string"))
    copies = spark.range(0, 10).withColumn("body", F.col("id").cast("string"))
    rows = once.unionByName(copies)
    for limit in (0, 1_000):
        got = sorted((r.id, r.body) for r in dedupe_copies(rows, "id", limit=limit).collect())
        assert got == [(i, str(i)) for i in range(50)]


def test_newest_keys_breaks_ties_by_id_and_collapses_a_hot_key(spark):
    # Made-up rows: one hot symbol with many rows on few dates, one rare symbol.
    hot = spark.range(0, 5000).select(
        F.lit("HOT").alias("symbol"), (F.col("id") % 3).alias("d"), F.col("id").alias("rid")
    )
    rare = spark.createDataFrame([("RARE", 1, 7), ("RARE", 1, 9), ("RARE", 0, 99)], "symbol string, d long, rid long")
    got = {r.symbol: (r.d, r.rid) for r in newest_keys(hot.unionByName(rare), "symbol", ["d"], "rid").collect()}
    assert got == {"HOT": (2, 4997), "RARE": (1, 9)}
