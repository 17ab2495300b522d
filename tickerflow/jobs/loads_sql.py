"""The final tables of the load jobs, stated as DuckDB SQL over the input tables.

Built from the same independent document rules as ``reports_sql``.
"""

from __future__ import annotations

from tickerflow.jobs.reports_sql import _DATE, _LANDED, _RESPONSES, _bars, _judge

_WAREHOUSE = 'symbol, "timestamp", "close", high, low, "open", volume, "date"'

_ACCEPTED_DOCS = (
    "WITH "
    + _LANDED
    + _judge("landed")
    + ",\naccepted AS (SELECT * FROM judged WHERE reason IS NULL)"
)

_ACCEPTED_RESPONSES = (
    "WITH "
    + _RESPONSES
    + _judge("unwrapped")
    + ",\naccepted AS (SELECT * FROM judged WHERE env_reason IS NULL AND reason IS NULL)"
)


def _newest(order: str, where: str = "TRUE") -> str:
    return f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc_symbol ORDER BY {order}) AS rn FROM accepted WHERE {where}
),
chosen AS (SELECT * FROM ranked WHERE rn = 1),"""


def _final(refresh: str) -> str:
    """Final table: chosen symbols' bars, plus untouched symbols' old rows when ``refresh`` is 'symbols'."""
    new_rows = f'SELECT {_WAREHOUSE} FROM (SELECT *, {_DATE} AS "date" FROM bars)'
    if refresh == "all":
        return "\n" + new_rows
    return (
        "\n"
        + new_rows
        + f"\nUNION ALL\nSELECT {_WAREHOUSE} FROM warehouse_rows w WHERE NOT EXISTS (SELECT 1 FROM chosen c WHERE c.doc_symbol = w.symbol)"
    )


_LATEST_RUN = "run_date = (SELECT max(run_date) FROM landed_payloads)"

SNAPSHOT_REFRESH_SQL = (
    _ACCEPTED_DOCS
    + _newest("run_date DESC, landed_at DESC, payload_id DESC")
    + _bars("chosen", "payload_id")
    + _final("symbols")
)

WAREHOUSE_FULL_REFRESH_SQL = (
    _ACCEPTED_DOCS
    + _newest("landed_at DESC, payload_id DESC", _LATEST_RUN)
    + _bars("chosen", "payload_id")
    + _final("all")
)

WAREHOUSE_SYMBOL_REFRESH_SQL = (
    _ACCEPTED_DOCS
    + _newest("landed_at DESC, payload_id DESC", _LATEST_RUN)
    + _bars("chosen", "payload_id")
    + _final("symbols")
)

DAILY_RUNS_REPLAY_SQL = (
    _ACCEPTED_RESPONSES
    + _newest("run_date DESC, fetched_at DESC, response_id DESC")
    + _bars("chosen", "response_id")
    + _final("symbols")
)

DAILY_PRICE_LOAD_SQL = (
    _ACCEPTED_RESPONSES
    + _newest("fetched_at DESC, response_id DESC", "run_date = (SELECT max(run_date) FROM chart_responses)")
    + _bars("chosen", "response_id")
    + _final("all")
)

SINGLE_SYMBOL_LOAD_SQL = (
    _ACCEPTED_RESPONSES
    + _newest("run_date DESC, fetched_at DESC, response_id DESC", "doc_symbol = 'XQV'")
    + _bars("chosen", "response_id")
    + f"""
SELECT "timestamp", "close", high, low, "open", volume, {_DATE} AS "date" FROM bars"""
)

WRITE_FORMATTED_CSV_SQL = (
    _ACCEPTED_DOCS
    + ","
    + _bars("accepted", "payload_id")
    + f"""
SELECT {_WAREHOUSE} FROM (SELECT *, {_DATE} AS "date" FROM bars)"""
)

ENSURE_WAREHOUSE_TABLE_SQL = f"SELECT {_WAREHOUSE} FROM warehouse_rows"

_FOLDERS = r"""
files AS (
  SELECT *, regexp_extract(path, '^(.*/)[^/]*$', 1) AS folder, regexp_extract(path, '([^/]*)$', 1) AS name
  FROM formatted_files
),
located AS (
  SELECT *,
    CASE WHEN regexp_matches(folder, '^formatted/symbol=[^/]*/$') THEN 'partitioned'
         WHEN regexp_matches(folder, '^[^/]+/formatted_prices/$') THEN 'legacy' END AS layout,
    CASE WHEN regexp_matches(folder, '^formatted/symbol=[^/]*/$')
           THEN url_decode(replace(regexp_extract(folder, '^formatted/symbol=([^/]*)/$', 1), '+', '%2B'))
         WHEN regexp_matches(folder, '^[^/]+/formatted_prices/$')
           THEN regexp_extract(folder, '^([^/]+)/formatted_prices/$', 1) END AS symbol
  FROM files
),
in_folders AS (SELECT * FROM located WHERE layout IS NOT NULL)"""

LIST_FORMATTED_FILES_SQL = (
    "WITH "
    + _FOLDERS
    + """
SELECT symbol, layout,
       count(*) FILTER (WHERE name LIKE '%.csv') AS csv_files,
       min(path) FILTER (WHERE name LIKE '%.csv') AS first_csv,
       bool_or(name = '_SUCCESS') AS has_success
FROM in_folders GROUP BY symbol, layout"""
)

_INT = "[+-]?[0-9]+"
_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LINE = f"^({_INT})?,({_DEC})?,({_DEC})?,({_DEC})?,({_DEC})?,({_INT})?,({_DAY})?$"

_PARSED = (
    _FOLDERS
    + f""",
parts AS (SELECT * FROM in_folders WHERE name LIKE '%.csv'),
lines AS (
  SELECT file_id, path, folder, layout, symbol,
         CAST(generate_subscripts(string_split(coalesce(content, ''), chr(10)), 1) AS INTEGER) AS line,
         unnest(string_split(coalesce(content, ''), chr(10))) AS raw
  FROM parts
),
body AS (
  SELECT *, regexp_replace(raw, chr(13) || '$', '') AS text FROM lines
),
data AS (
  SELECT *, string_split(text, ',') AS f FROM body WHERE line > 1 AND text <> ''
),
checked AS (
  SELECT *,
    regexp_matches(text, '{_LINE}')
    AND (f[1] = '' OR try_cast(f[1] AS BIGINT) IS NOT NULL)
    AND (f[6] = '' OR try_cast(f[6] AS BIGINT) IS NOT NULL)
    AND (f[7] = '' OR try_strptime(f[7], '%Y-%m-%d') IS NOT NULL) AS ok
  FROM data
),
refused AS (SELECT file_id, min(line) AS first_bad_line FROM checked WHERE NOT ok GROUP BY file_id),
rows AS (
  SELECT file_id, line, symbol, folder, layout,
    CAST(nullif(f[1], '') AS BIGINT) AS "timestamp",
    CAST(nullif(f[2], '') AS DOUBLE) AS "close",
    CAST(nullif(f[3], '') AS DOUBLE) AS high,
    CAST(nullif(f[4], '') AS DOUBLE) AS low,
    CAST(nullif(f[5], '') AS DOUBLE) AS "open",
    CAST(nullif(f[6], '') AS BIGINT) AS volume,
    CAST(nullif(f[7], '') AS DATE) AS "date"
  FROM checked c WHERE NOT EXISTS (SELECT 1 FROM refused r WHERE r.file_id = c.file_id)
)"""
)

READ_FORMATTED_CSV_SQL = (
    "WITH "
    + _PARSED
    + """
SELECT file_id, line, symbol, "timestamp", "close", high, low, "open", volume, "date" FROM rows"""
)

_CHOSEN = """,
chosen AS (
  SELECT symbol, CASE WHEN bool_or(layout = 'partitioned') THEN 'partitioned' ELSE 'legacy' END AS layout
  FROM in_folders GROUP BY symbol
),
chosen_rows AS (SELECT r.* FROM rows r JOIN chosen c ON r.symbol = c.symbol AND r.layout = c.layout),
chosen_refused AS (
  SELECT p.symbol, count(*) AS n FROM refused x JOIN parts p USING (file_id)
  JOIN chosen c ON p.symbol = c.symbol AND p.layout = c.layout GROUP BY p.symbol
)"""

CSV_WAREHOUSE_LOAD_SQL = (
    "WITH "
    + _PARSED
    + _CHOSEN
    + f"""
SELECT {_WAREHOUSE} FROM chosen_rows WHERE symbol NOT IN (SELECT symbol FROM chosen_refused)"""
)

LOAD_RECONCILIATION_SQL = (
    "WITH "
    + _PARSED
    + _CHOSEN
    + f""",
a AS (SELECT {_WAREHOUSE}, count(*) AS n FROM chosen_rows GROUP BY ALL),
b AS (SELECT {_WAREHOUSE}, count(*) AS n FROM warehouse_rows GROUP BY ALL),
m AS (
  SELECT coalesce(a.symbol, b.symbol) AS symbol, coalesce(a.n, 0) AS na, coalesce(b.n, 0) AS nb
  FROM a FULL OUTER JOIN b ON a.symbol IS NOT DISTINCT FROM b.symbol
    AND a."timestamp" IS NOT DISTINCT FROM b."timestamp" AND a."close" IS NOT DISTINCT FROM b."close"
    AND a.high IS NOT DISTINCT FROM b.high AND a.low IS NOT DISTINCT FROM b.low
    AND a."open" IS NOT DISTINCT FROM b."open" AND a.volume IS NOT DISTINCT FROM b.volume
    AND a."date" IS NOT DISTINCT FROM b."date"
)
SELECT m.symbol, CAST(sum(na) AS BIGINT) AS csv_rows, CAST(sum(nb) AS BIGINT) AS table_rows,
       CAST(coalesce(any_value(r.n), 0) AS BIGINT) AS refused_files, NOT bool_or(na <> nb) AS same
FROM m LEFT JOIN chosen_refused r ON r.symbol = m.symbol
GROUP BY m.symbol"""
)
