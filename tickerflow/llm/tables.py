"""Reading input tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.storage import new_run_dir


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The table stored as ``<tables>/<name>.parquet``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    This cuts the lineage: whatever reads the result neither computes it again
    nor depends on the executors that computed it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


BROADCAST_IDS = 1_000_000


def with_ids(df: DataFrame, ids: DataFrame, keep: bool = True) -> DataFrame:
    """The rows of ``df`` whose ``doc_id`` is (or, without ``keep``, isn't) in the saved table ``ids``.

    Up to a million ids go to every task, so that wide rows stay where they are;
    beyond that both sides are shuffled.
    """
    ids = ids.select("doc_id").distinct()
    few = ids.count() <= BROADCAST_IDS
    return df.join(F.broadcast(ids) if few else ids.hint("merge"), "doc_id", "left_semi" if keep else "left_anti")


def with_facts(df: DataFrame, facts: DataFrame) -> DataFrame:
    """``df`` with the columns of the saved table ``facts`` (one row per ``doc_id``), null where it has none.

    Only rows that have facts are shuffled, however wide the others are.
    """
    added = [f for f in facts.schema if f.name != "doc_id"]
    known = with_ids(df, facts).join(facts, "doc_id").select(*df.columns, *(f.name for f in added))
    rest = with_ids(df, facts, keep=False).select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in added))
    return known.unionByName(rest)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name
