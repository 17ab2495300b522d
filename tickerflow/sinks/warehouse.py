"""The warehouse table of daily bars, replaced as a whole or symbol by symbol.

A table that full loads replace is plain Parquet, ``symbol`` first.  A load never
rewrites files in place: it writes the complete new contents as a fresh version
folder, then points the table at it with one ``ALTER TABLE ... SET LOCATION``.
Readers therefore see either the old rows or the new rows, never a mix or an
empty table; the new rows are computed in full before the table is touched; and
a load may read the current version while writing the next.  Old version folders
are left for the operator's retention policy.

A table that refreshes change has one folder per symbol (or calendar month), and a
refresh writes only the folders of the symbols (or months) it brings.  Where symbols are
many, they share a fixed number of folders instead.  Writers of one table must not run at
the same time.
"""

from __future__ import annotations

import itertools
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.schemas import BAR_COLUMNS, WAREHOUSE_COLUMNS, WAREHOUSE_DDL

# The seven-column layout of the single-symbol table, without ``symbol``.
BAR_TABLE_DDL = "timestamp bigint, close double, high double, low double, open double, volume bigint, date date"

# Symbols are broadcast for joins when at most this many.
BROADCAST_SYMBOLS = 1_000_000

# Folders that many symbols share: opening and replacing one costs more than the few hundred bars of a symbol.
SHARED_FOLDERS = 64

# The table property that tells how many folders there are.
_FOLDERS = "tickerflow.folders"

# Folders of emptied symbols dropped by one statement.
DROPPED_AT_ONCE = 500


def ensure_table(
    spark: SparkSession, table: str, location: str, with_symbol: bool = True, columns: str | None = None
) -> None:
    """Creates the database and the table when absent; an existing table is never touched.

    ``columns`` declares a table other than the bar table.
    """
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.', 1)[0]}")
    ddl = columns or (WAREHOUSE_DDL if with_symbol else BAR_TABLE_DDL)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet LOCATION '{location}'")


def _columns(spark: SparkSession, table: str) -> list[str]:
    return spark.table(table).columns


def write_version(rows: DataFrame, versions: str) -> str:
    """Writes ``rows`` as a new, never reused version folder under ``versions``."""
    path = f"{versions.rstrip('/')}/v-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    rows.write.mode("errorifexists").parquet(path)
    return path


def point_table_at(spark: SparkSession, table: str, path: str) -> None:
    """Makes ``path`` the table's data in one catalog step."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def replace_all(spark: SparkSession, table: str, rows: DataFrame, versions: str) -> str:
    """Replaces every row of ``table`` with ``rows`` in one catalog step.

    Columns are matched by name, so prices are never swapped.  Returns the
    new version's location.
    """
    cols = _columns(spark, table)
    path = write_version(rows.select(*cols), versions)
    point_table_at(spark, table, path)
    return path


def ensure_symbol_table(spark: SparkSession, table: str, location: str, folders: int | None = None) -> None:
    """Creates the database and a bar table with one folder per symbol when absent.

    The folder column repeats the symbol behind an underscore, so that an empty
    symbol has a folder too; ``symbol`` itself stays a column of the files.
    With ``folders``, for thousands of symbols, they are dealt over that many folders by hash.
    """
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.', 1)[0]}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({WAREHOUSE_DDL}, folder string) USING parquet "
        f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (folder) LOCATION '{location}' "
        f"TBLPROPERTIES ('{_FOLDERS}' = '{folders or 0}')"
    )


def _shared_folders(spark: SparkSession, table: str) -> int:
    """Among how many folders the symbols of ``table`` are dealt; 0 if each has its own."""
    found = spark.sql(f"SHOW TBLPROPERTIES {table}").where(F.col("key") == _FOLDERS).first()
    return int(found.value) if found else 0


def ensure_month_table(spark: SparkSession, table: str, location: str, columns: str) -> None:
    """Creates the database and a table with one folder per calendar ``month`` when absent."""
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.', 1)[0]}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}, month string) USING parquet "
        f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (month) LOCATION '{location}'"
    )


def replace_symbols(spark: SparkSession, table: str, rows: DataFrame, symbols: DataFrame | None = None) -> None:
    """Replaces whole symbols of a per-symbol table, leaving every other symbol's rows as they are.

    ``symbols`` lists the refreshed symbols; one without ``rows`` ends with none.
    Files of folders without a refreshed symbol stay untouched, and a folder without
    any row left is dropped from the table.  A hot symbol is written by several tasks.
    Each folder is replaced as a whole, one after another; a run that fails in
    between can be repeated.
    """
    shared = _shared_folders(spark, table)
    if shared:
        _replace_in_shared_folders(spark, table, rows, symbols, shared)
        return
    _write_folders(table, rows.select(*WAREHOUSE_COLUMNS, F.concat(F.lit("_"), "symbol").alias("folder")))
    if symbols is None:
        return
    emptied = symbols.select("symbol").distinct().join(rows.select("symbol").distinct(), "symbol", "left_anti")
    _drop_folders(spark, table, ("_" + row.symbol for row in emptied.toLocalIterator()))


def _replace_in_shared_folders(spark: SparkSession, table: str, rows: DataFrame, symbols: DataFrame | None, shared: int) -> None:
    """Writes the touched folders anew: the given ``rows``, and the standing ones of symbols that aren't replaced."""
    folder = F.pmod(F.xxhash64("symbol"), F.lit(shared)).cast("string").alias("folder")
    replaced = rows.select("symbol") if symbols is None else symbols.select("symbol").unionByName(rows.select("symbol"))
    replaced = replaced.distinct()
    touched = {row.folder for row in replaced.select(folder).distinct().collect()}
    standing = spark.table(table).where(F.col("folder").isin(*touched)).join(replaced, "symbol", "left_anti")
    new = rows.select(*WAREHOUSE_COLUMNS, folder).unionByName(standing)
    filled = {row.folder for row in new.select("folder").distinct().collect()}
    _write_folders(table, new)
    _drop_folders(spark, table, sorted(touched - filled))
    # ``rows`` of a stream batch belong to a session of their own; this one still knows the old files.
    spark.catalog.refreshTable(table)


def _write_folders(table: str, foldered: DataFrame) -> None:
    foldered.hint("rebalance", "folder").write.insertInto(table, overwrite=True)


def _drop_folders(spark: SparkSession, table: str, folders: Iterable[str]) -> None:
    for some in itertools.batched(folders, DROPPED_AT_ONCE):
        parts = ", ".join(f"PARTITION (folder = {_literal(folder)})" for folder in some)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {parts}")


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def read_table(spark: SparkSession, table: str, with_symbol: bool = True) -> DataFrame:
    cols = WAREHOUSE_COLUMNS if with_symbol else BAR_COLUMNS
    return spark.table(table).select(*cols)
