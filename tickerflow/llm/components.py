"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """Maps each linked node to the smallest node that links reach from it.

    ``links`` has two long columns, ``a`` and ``b``; nulls and self-links are
    ignored.  Returns ``node, component`` for every node that is not itself the
    smallest of its component.  Each turn hangs a node's larger neighbours, then
    its smaller ones, under the smallest neighbour; all steps are minima
    (combined before the shuffle) and joins, so no node's neighbours are ever
    gathered in one place, and a chain of n links takes about log(n) turns.
    """
    edges = links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    edges = edges.where("low < high").distinct()
    state = None
    while True:
        edges = saved(_small_stars(_large_stars(edges)), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = now


def _large_stars(edges: DataFrame) -> DataFrame:
    ends = edges.select(F.explode(F.array(F.struct(F.col("low").alias("u"), F.col("high").alias("v")), F.struct(F.col("high").alias("u"), F.col("low").alias("v"))))).select("col.*")
    least = ends.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("low"))
    return ends.where("v > u").join(least, "u").select("low", F.col("v").alias("high"))


def _small_stars(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("m"))
    moved = edges.join(least, "high").where("low > m").select(F.col("m").alias("low"), F.col("low").alias("high"))
    return moved.unionByName(least.select(F.col("m").alias("low"), "high")).distinct()
