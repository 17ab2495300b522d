"""The results of the report jobs, stated as DuckDB SQL over the same tables.

Each constant is a self-contained query over tables registered as views
under their own names.  They restate the rules independently of Spark's JSON
reader (DuckDB's JSON functions judge every element's type), so tests can
compare both engines row for row.
"""

from __future__ import annotations

_PRICE_TYPES = "('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"


def _integer_elements(path_expr: str) -> str:
    return (
        f"coalesce(list_bool_and(list_transform(json_extract({path_expr}, '$[*]'), lambda e: "
        "json_type(e) = 'NULL' OR (json_type(e) IN ('BIGINT', 'UBIGINT') "
        "AND try_cast(e::VARCHAR AS BIGINT) IS NOT NULL))), true)"
    )


def _measure_ok(q: str, m: str) -> str:
    arr = f"json_extract({q}, '$.{m}')"
    if m == "volume":
        elements = _integer_elements(arr)
    else:
        elements = (
            f"coalesce(list_bool_and(list_transform(json_extract({arr}, '$[*]'), lambda e: "
            f"json_type(e) IN {_PRICE_TYPES})), true)"
        )
    return f"(coalesce(json_type({q}, '$.{m}'), 'NULL') = 'NULL' OR (json_type({q}, '$.{m}') = 'ARRAY' AND {elements}))"


_MEASURES = ("close", "high", "low", "open", "volume")

_QUOTE_OK = (
    "coalesce(list_bool_and(list_transform(quotes, lambda q: json_type(q) = 'NULL' OR (json_type(q) = 'OBJECT' AND "
    + " AND ".join(_measure_ok("q", m) for m in _MEASURES)
    + "))), true)"
)

_MISSING_MEASURE = " OR ".join(
    f"list_bool_and(list_transform(quotes, lambda q: coalesce(json_type(q, '$.{m}'), 'NULL') = 'NULL'))"
    for m in _MEASURES
)


def _judge(source: str) -> str:
    """CTEs ``typed`` and ``judged`` over ``source``, which has a JSON (or NULL) column ``j``."""
    return f"""
typed AS (
  SELECT *,
    json_type(j) AS t_top,
    json_type(j, '$.meta') AS t_meta,
    json_type(j, '$.meta.symbol') AS t_sym,
    json_type(j, '$.timestamp') AS t_ts,
    json_type(j, '$.indicators') AS t_ind,
    json_type(j, '$.indicators.quote') AS t_quote,
    json_extract(j, '$.indicators.quote[*]') AS quotes
  FROM {source}
),
judged AS (
  SELECT *,
    CASE
      WHEN j IS NULL OR t_top <> 'OBJECT' THEN 'malformed'
      WHEN coalesce(t_meta, 'NULL') NOT IN ('OBJECT', 'NULL') THEN 'malformed'
      WHEN coalesce(t_sym, 'NULL') NOT IN ('VARCHAR', 'NULL') THEN 'malformed'
      WHEN coalesce(t_ts, 'NULL') NOT IN ('ARRAY', 'NULL') THEN 'malformed'
      WHEN t_ts = 'ARRAY' AND NOT {_integer_elements("json_extract(j, '$.timestamp')")} THEN 'malformed'
      WHEN coalesce(t_ind, 'NULL') NOT IN ('OBJECT', 'NULL') THEN 'malformed'
      WHEN coalesce(t_quote, 'NULL') NOT IN ('ARRAY', 'NULL') THEN 'malformed'
      WHEN t_quote = 'ARRAY' AND NOT {_QUOTE_OK} THEN 'malformed'
      WHEN coalesce(t_sym, 'NULL') = 'NULL' THEN 'no_symbol'
      WHEN coalesce(t_ts, 'NULL') = 'NULL' THEN 'no_timestamp'
      WHEN coalesce(t_quote, 'NULL') = 'NULL' OR len(quotes) = 0 THEN 'no_quote'
      WHEN {_MISSING_MEASURE} THEN 'missing_measure'
    END AS reason,
    CASE WHEN t_sym = 'VARCHAR' THEN json_extract_string(j, '$.meta.symbol') END AS doc_symbol
  FROM typed
)"""


_LANDED = """
landed AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM landed_payloads
),"""

_RESPONSES = """
responses AS (
  SELECT DISTINCT response_id, run_date, requested_symbol, fetched_at, body FROM chart_responses
),
envelopes AS (
  SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS e FROM responses
),
unwrapped AS (
  SELECT *,
    CASE
      WHEN e IS NULL THEN 'malformed'
      WHEN coalesce(json_type(e, '$.chart.result'), 'NULL') <> 'ARRAY'
        OR json_array_length(e, '$.chart.result') = 0 THEN 'no_result'
    END AS env_reason,
    CASE WHEN json_type(e, '$.chart.result') = 'ARRAY' THEN json_extract(e, '$.chart.result[0]') END AS j
  FROM envelopes
),"""

_RESPONSE_FACTS = (
    "WITH "
    + _RESPONSES
    + _judge("unwrapped")
    + """,
facts AS (
  SELECT response_id, run_date, requested_symbol, fetched_at,
         coalesce(env_reason, reason) AS reason,
         CASE WHEN env_reason IS NULL THEN doc_symbol END AS symbol
  FROM judged
)"""
)


def _bars(source: str, keep: str) -> str:
    """CTE ``bars`` flattening accepted documents of ``source`` (columns j, quotes, doc_symbol)."""
    lengths = ", ".join(f"coalesce(json_array_length(qj, '$.{m}'), 0)" for m in _MEASURES)
    return f"""
blocks AS (
  SELECT {keep}, doc_symbol AS symbol, json_extract(j, '$.timestamp') AS ts, unnest(quotes) AS qj,
         unnest(range(0, len(quotes))) AS b
  FROM {source}
),
positions AS (
  SELECT *, unnest(range(0, CAST(greatest(coalesce(json_array_length(ts), 0), {lengths}) AS BIGINT))) AS k FROM blocks
),
bars AS (
  SELECT {keep}, symbol, b, k,
    CAST(ts ->> k AS BIGINT) AS "timestamp",
    CAST(json_extract(qj, '$.close') ->> k AS DOUBLE) AS "close",
    CAST(json_extract(qj, '$.high') ->> k AS DOUBLE) AS high,
    CAST(json_extract(qj, '$.low') ->> k AS DOUBLE) AS low,
    CAST(json_extract(qj, '$.open') ->> k AS DOUBLE) AS "open",
    CAST(json_extract(qj, '$.volume') ->> k AS BIGINT) AS volume
  FROM positions
)"""


_DATE = """CASE WHEN "timestamp" IS NOT NULL THEN DATE '1970-01-01' + CAST(floor("timestamp" / 86400.0) AS INTEGER) END"""

REJECTED_DOCUMENTS_SQL = (
    "WITH "
    + _LANDED
    + _judge("landed")
    + """
SELECT payload_id, run_date, object_key, reason FROM judged WHERE reason IS NOT NULL"""
)

DOCUMENT_BARS_SQL = (
    "WITH "
    + _LANDED
    + _judge("landed")
    + ",\naccepted AS (SELECT * FROM judged WHERE reason IS NULL),"
    + _bars("accepted", "payload_id")
    + f"""
SELECT payload_id, symbol, "timestamp", "close", high, low, "open", volume, {_DATE} AS "date" FROM bars"""
)

REJECTED_RESPONSES_SQL = (
    _RESPONSE_FACTS
    + """
SELECT response_id, run_date, requested_symbol, reason FROM facts WHERE reason IS NOT NULL"""
)

_CLEAN = r"upper(regexp_replace({c}, '^[\s\p{{Z}}\x{{85}}]+|[\s\p{{Z}}\x{{85}}]+$', '', 'g'))"

REJECTS_BY_REASON_SQL = (
    _RESPONSE_FACTS
    + f"""
SELECT run_date, reason, count(DISTINCT response_id) AS rejected,
       count(DISTINCT {_CLEAN.format(c='requested_symbol')}) AS symbols
FROM facts WHERE reason IS NOT NULL GROUP BY run_date, reason"""
)

RUN_OUTCOMES_SQL = (
    _RESPONSE_FACTS
    + f""",
grouped AS (
  SELECT run_date, {_CLEAN.format(c='requested_symbol')} AS symbol, count(*) AS responses,
         bool_or(reason IS NULL) AS any_accepted,
         arg_max(reason, (fetched_at, response_id)) AS newest_reason
  FROM facts GROUP BY 1, 2
)
SELECT run_date, symbol, responses,
       CASE WHEN any_accepted THEN 'accepted' ELSE newest_reason END AS outcome
FROM grouped"""
)

ACTIVE_SYMBOLS_SQL = f"""
SELECT {_CLEAN.format(c='symbol')} AS symbol, count(*) AS tickers, min(ticker_id) AS first_ticker_id
FROM tickers WHERE active GROUP BY 1"""

UNFETCHED_SYMBOLS_SQL = (
    _RESPONSE_FACTS
    + f""",
active AS (SELECT DISTINCT {_CLEAN.format(c='symbol')} AS symbol FROM tickers WHERE active),
good AS (SELECT symbol, run_date FROM facts WHERE reason IS NULL),
latest AS (SELECT max(run_date) AS d FROM chart_responses)
SELECT a.symbol, (SELECT max(run_date) FROM good g WHERE g.symbol = a.symbol) AS last_accepted_run
FROM active a
WHERE NOT EXISTS (SELECT 1 FROM good g, latest l WHERE g.symbol = a.symbol AND g.run_date = l.d)"""
)

EXTRACT_SYMBOL_SQL = (
    "WITH "
    + _RESPONSES.rstrip(",")
    + """
SELECT response_id, requested_symbol,
       CASE WHEN json_type(j, '$.meta.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.meta.symbol') END AS symbol
FROM unwrapped WHERE env_reason IS NULL"""
)

REQUEST_URL_SQL = f"""
SELECT t.ticker_id, e.endpoint_id,
       e.host || e.chart_path || {_CLEAN.format(c='t.symbol')} || '?interval=' || e.chart_interval || '&range=' || e.chart_range AS url
FROM tickers t, api_endpoints e WHERE e.enabled"""

_ESCAPE_CHARS = ["%"] + [c for c in "\"#'*/:=?\\[]^{}"] + [chr(i) for i in range(0x20)] + ["\x7f"]


def _escape(col: str) -> str:
    out = col
    for ch in _ESCAPE_CHARS:
        lit = "''" if ch == "'" else ch
        out = f"replace({out}, chr({ord(ch)}), '%{ord(ch):02X}')" if ord(ch) < 0x20 or ch == "\x7f" else f"replace({out}, '{lit}', '%{ord(ch):02X}')"
    return out


OBJECT_PATHS_SQL = f"""
WITH s AS (SELECT DISTINCT {_CLEAN.format(c='symbol')} AS symbol FROM tickers)
SELECT symbol,
       'raw/symbol=' || {_escape('symbol')} || '/prices.json' AS raw_key,
       'formatted/symbol=' || {_escape('symbol')} || '/' AS formatted_folder,
       symbol || '/formatted_prices/' AS legacy_folder,
       symbol AS recovered
FROM s"""

EPOCH_DATES_SQL = """
SELECT DISTINCT "timestamp",
       DATE '1970-01-01' + CAST(floor("timestamp" / 86400.0) AS INTEGER) AS date_utc,
       CAST(timezone('America/New_York', to_timestamp("timestamp")) AS DATE) AS date_local
FROM warehouse_rows WHERE "timestamp" IS NOT NULL"""

_AVAILABLE = """coalesce(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
  AND json_type(CASE WHEN json_valid(body) THEN body END, '$.finance') = 'OBJECT'
  AND json_type(CASE WHEN json_valid(body) THEN body END, '$.finance.result') = 'NULL', false)"""

API_AVAILABLE_SQL = f"""
SELECT check_id, endpoint_id, checked_at, {_AVAILABLE} AS available FROM health_responses"""

GATE_BY_DAY_SQL = f"""
WITH p AS (
  SELECT endpoint_id, checked_at, CAST(timezone('UTC', checked_at) AS DATE) AS day, {_AVAILABLE} AS available
  FROM health_responses
)
SELECT p.endpoint_id, p.day, any_value(e.host) AS host, count(*) AS probes,
       count(*) FILTER (WHERE available) AS available_probes,
       count(*) FILTER (WHERE available) > 0 AS opened,
       min(checked_at) FILTER (WHERE available) AS first_available_at
FROM p LEFT JOIN api_endpoints e USING (endpoint_id)
GROUP BY p.endpoint_id, p.day"""

QUOTE_SHAPES_SQL = (
    "WITH "
    + _LANDED
    + _judge("landed")
    + """,
blocks AS (
  SELECT payload_id, doc_symbol AS symbol,
         CASE WHEN t_ts = 'ARRAY' THEN json_array_length(j, '$.timestamp') END AS n_timestamp,
         unnest(quotes) AS q, unnest(range(0, len(quotes))) AS quote_index
  FROM judged WHERE coalesce(reason, '') <> 'malformed' AND t_quote = 'ARRAY'
),
sized AS (
  SELECT payload_id, CAST(quote_index AS INTEGER) AS quote_index, symbol,
    CAST(CASE WHEN t_ts_ok THEN n_timestamp END AS INTEGER) AS n_timestamp,
    CAST(CASE WHEN json_type(q, '$.close') = 'ARRAY' THEN json_array_length(q, '$.close') END AS INTEGER) AS n_close,
    CAST(CASE WHEN json_type(q, '$.high') = 'ARRAY' THEN json_array_length(q, '$.high') END AS INTEGER) AS n_high,
    CAST(CASE WHEN json_type(q, '$.low') = 'ARRAY' THEN json_array_length(q, '$.low') END AS INTEGER) AS n_low,
    CAST(CASE WHEN json_type(q, '$.open') = 'ARRAY' THEN json_array_length(q, '$.open') END AS INTEGER) AS n_open,
    CAST(CASE WHEN json_type(q, '$.volume') = 'ARRAY' THEN json_array_length(q, '$.volume') END AS INTEGER) AS n_volume
  FROM (SELECT *, n_timestamp IS NOT NULL AS t_ts_ok FROM blocks)
)
SELECT *, coalesce(n_timestamp IS NOT NULL AND n_close IS NOT NULL AND n_high IS NOT NULL AND n_low IS NOT NULL
       AND n_open IS NOT NULL AND n_volume IS NOT NULL AND n_close = n_timestamp AND n_high = n_timestamp
       AND n_low = n_timestamp AND n_open = n_timestamp AND n_volume = n_timestamp, false) AS aligned
FROM sized"""
)
