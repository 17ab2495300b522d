"""Refreshing a table in an external relational database over JDBC.

The new rows are written in parallel by Spark's JDBC writer into a staging
table; then one transaction on the database replaces the target's rows with
the staged ones (``DELETE`` then ``INSERT ... SELECT``).  The target's
definition is never dropped or recreated, readers see all old rows or all new
rows, and no row passes through the Spark driver: the swap runs inside the
database.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerflow.schemas import WAREHOUSE_COLUMNS


def replace_statements(table: str, staging: str, columns: Sequence[str]) -> list[str]:
    """The statements that replace ``table``'s rows with ``staging``'s, run as one transaction."""
    cols = ", ".join(f'"{c}"' for c in columns)
    return [f"DELETE FROM {table}", f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}"]


def stage_rows(
    bars: DataFrame,
    url: str,
    staging: str,
    properties: dict,
    partitions: int = 8,
    batchsize: int = 10_000,
    columns: Sequence[str] = WAREHOUSE_COLUMNS,
    column_types: str | None = None,
) -> None:
    """Overwrites the staging table with ``bars`` over ``partitions`` connections.

    An existing staging table is truncated, not recreated; a new one gets the
    database's own types, or ``column_types`` (``name TYPE, ...``) where given.
    """
    types = {"createTableColumnTypes": column_types} if column_types else {}
    (
        bars.select(*columns)
        .repartition(partitions)
        .write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", batchsize)
        .options(**types)
        .jdbc(url, staging, properties=properties)
    )


def run_transaction(spark: SparkSession, url: str, properties: dict, statements: Sequence[str]) -> None:
    """Runs ``statements`` in one transaction over a JDBC connection opened on the driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.executeUpdate(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def load_jdbc(
    bars: DataFrame,
    url: str,
    table: str,
    properties: dict,
    staging: str | None = None,
    partitions: int = 8,
    batchsize: int = 10_000,
    columns: Sequence[str] = WAREHOUSE_COLUMNS,
    stage: Callable[..., None] = stage_rows,
    transact: Callable[[SparkSession, str, dict, Sequence[str]], None] = run_transaction,
) -> None:
    """Replaces every row of ``table`` with ``bars``, atomically.

    ``staging`` defaults to ``<table>_staging``.  ``stage`` and ``transact``
    can be swapped for another loader or another way to run the transaction
    (a DB-API connection, say).
    """
    staging = staging or f"{table}_staging"
    stage(bars, url, staging, properties, partitions=partitions, batchsize=batchsize, columns=columns)
    transact(bars.sparkSession, url, properties, replace_statements(table, staging, columns))
