"""Picking the newest row per key, shuffling wide rows only for very many winners.

Chart bodies are the bulk of the data.  The newest row per symbol is found on
narrow columns first (key, ordering fields and the row id), with a partial
aggregate on each map task so a hot symbol collapses to one row per task
before the shuffle.  The wide rows of the winners are then fetched back with a
semi-join on the row id, which Catalyst pushes below the parsing projection,
so only the winners are parsed a second time.  The semi-join broadcasts the
winners' ids when their count is under a limit, checked at run time; past it,
the join shuffles both sides on the id, bodies included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of winning ids to broadcast; 8 bytes each plus overhead.
BROADCAST_ROW_LIMIT = 2_000_000


def newest_keys(rows: DataFrame, key: str, order: list[str], id_col: str) -> DataFrame:
    """One row per ``key``: the values of ``order`` and ``id_col`` of its newest row.

    Newest means greatest by ``order`` then ``id_col``, compared as a struct,
    so NULLs sort first and ties are broken by the id.
    """
    ordering = F.struct(*[F.col(c) for c in order], F.col(id_col))
    best = rows.groupBy(key).agg(F.max(ordering).alias("_best"))
    return best.select(key, *[F.col("_best")[c].alias(c) for c in order], F.col("_best")[id_col].alias(id_col))


def keep_ids(rows: DataFrame, ids: DataFrame, id_col: str, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Rows of ``rows`` whose ``id_col`` occurs in ``ids``.

    ``ids`` (best already materialised, e.g. checkpointed) is counted first;
    it is broadcast only when the count is at most ``limit``, otherwise both
    sides shuffle on the id.  A semi-join keeps each row once however often
    its id occurs in ``ids``.
    """
    slim = ids.select(id_col)
    if slim.count() <= limit:
        slim = F.broadcast(slim)
    return rows.join(slim, on=id_col, how="left_semi")


def take_newest(rows: DataFrame, winners: DataFrame, id_col: str, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Rows of ``rows`` that won, with the ``symbol`` they won for.

    ``winners`` is a materialised result of ``newest_keys``, so no id occurs twice
    in it; it is broadcast up to ``limit`` rows.
    """
    slim = winners.select(id_col, "symbol")
    if slim.count() <= limit:
        slim = F.broadcast(slim)
    return rows.join(slim, on=id_col)
