"""The results of the flattening steps as DuckDB SQL, built on the document rules of ``reports_sql``."""

from __future__ import annotations

from tickerflow.jobs.reports_sql import _LANDED, _judge

_BLOCKS = (
    "WITH "
    + _LANDED
    + _judge("landed")
    + """,
blocks AS (
  SELECT payload_id, doc_symbol AS symbol, json_extract(j, '$.timestamp') AS ts,
         unnest(quotes) AS q, CAST(unnest(range(0, len(quotes))) AS INTEGER) AS quote_index
  FROM judged WHERE reason IS NULL
)"""
)

EXPLODE_QUOTES_SQL = (
    _BLOCKS
    + """
SELECT payload_id, quote_index, symbol, CAST(json_array_length(ts) AS INTEGER) AS n_timestamp,
       CAST(ts ->> 0 AS BIGINT) AS first_timestamp,
       CAST(ts ->> (CAST(json_array_length(ts) AS BIGINT) - 1) AS BIGINT) AS last_timestamp
FROM blocks"""
)


def _measure(m: str, kind: str) -> str:
    arr = f"json_extract(q, '$.{m}')"
    n = f"CASE WHEN json_type(q, '$.{m}') = 'ARRAY' THEN CAST(json_array_length(q, '$.{m}') AS BIGINT) END"
    return (
        f"CAST({n} AS INTEGER) AS n_{m}, CAST({arr} ->> 0 AS {kind}) AS first_{m}, "
        f"CAST({arr} ->> (({n}) - 1) AS {kind}) AS last_{m}"
    )


EXPAND_QUOTE_STRUCT_SQL = (
    _BLOCKS
    + "\nSELECT payload_id, quote_index, "
    + ", ".join(_measure(m, "BIGINT" if m == "volume" else "DOUBLE") for m in ("close", "high", "low", "open", "volume"))
    + "\nFROM blocks"
)

_LEN = "CAST(greatest(coalesce(json_array_length(ts), 0), " + ", ".join(
    f"coalesce(json_array_length(q, '$.{m}'), 0)" for m in ("close", "high", "low", "open", "volume")
) + ") AS BIGINT)"

ZIP_PRICE_ARRAYS_SQL = (
    _BLOCKS
    + f""",
sized AS (SELECT *, {_LEN} AS n FROM blocks)
SELECT payload_id, quote_index, CAST(n AS INTEGER) AS n_bars,
       CAST(ts ->> (n - 1) AS BIGINT) AS last_timestamp,
       CAST(json_extract(q, '$.close') ->> (n - 1) AS DOUBLE) AS last_close,
       CAST(json_extract(q, '$.volume') ->> (n - 1) AS BIGINT) AS last_volume
FROM sized"""
)

_POSITIONS = (
    _BLOCKS
    + f""",
positions AS (SELECT *, unnest(range(0, {_LEN})) AS k FROM blocks),
bars AS (
  SELECT payload_id, quote_index, symbol, CAST(k AS INTEGER) AS position,
    CAST(ts ->> k AS BIGINT) AS "timestamp",
    CAST(json_extract(q, '$.close') ->> k AS DOUBLE) AS "close",
    CAST(json_extract(q, '$.high') ->> k AS DOUBLE) AS high,
    CAST(json_extract(q, '$.low') ->> k AS DOUBLE) AS low,
    CAST(json_extract(q, '$.open') ->> k AS DOUBLE) AS "open",
    CAST(json_extract(q, '$.volume') ->> k AS BIGINT) AS volume
  FROM positions
)"""
)

EXPLODE_BARS_SQL = (
    _POSITIONS
    + """
SELECT payload_id, quote_index, position, "timestamp", "close", high, low, "open", volume FROM bars"""
)

PROJECT_BARS_SQL = (
    _POSITIONS
    + """
SELECT payload_id, symbol, "timestamp", "close", high, low, "open", volume FROM bars"""
)
