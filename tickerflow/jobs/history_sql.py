"""The results of the price-history jobs as DuckDB SQL over the same tables."""

from __future__ import annotations

from tickerflow.jobs.reports_sql import _CLEAN, _DATE, _LANDED, _bars, _judge

PRICE_HISTORY_SQL = (
    "WITH "
    + _LANDED
    + _judge("landed")
    + ",\naccepted AS (SELECT * FROM judged WHERE reason IS NULL),"
    + _bars("accepted", "payload_id, run_date, landed_at")
    + f""",
dated AS (SELECT *, {_DATE} AS "date" FROM bars)
SELECT symbol, "date", "timestamp", "close", high, low, "open", volume, payload_id
FROM dated WHERE "date" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, "date"
  ORDER BY "close" IS NOT NULL DESC, run_date DESC, landed_at DESC, payload_id DESC, b DESC, k DESC) = 1"""
)

PERIOD_BARS_SQL = f"""
WITH h AS ({PRICE_HISTORY_SQL}),
p AS (
  SELECT *, 'week' AS period, CAST(date_trunc('week', "date") AS DATE) AS period_start FROM h
  UNION ALL
  SELECT *, 'month', CAST(date_trunc('month', "date") AS DATE) FROM h
)
SELECT symbol, period, period_start, count(*) AS bars,
       arg_max("close", "date") FILTER ("close" IS NOT NULL) AS "close", max(high) AS high, min(low) AS low,
       arg_min("open", "date") FILTER ("open" IS NOT NULL) AS "open", CAST(sum(volume) AS DECIMAL(38, 0)) AS volume
FROM p GROUP BY symbol, period, period_start"""

_INDICATORS = f"""
h AS ({PRICE_HISTORY_SQL}),
r AS (
  SELECT symbol, "date", "close", lag("close") OVER (PARTITION BY symbol ORDER BY "date") AS previous
  FROM h WHERE "close" IS NOT NULL
),
returns AS (SELECT *, CASE WHEN previous <> 0 THEN "close" / previous - 1 END AS daily_return FROM r)"""

PRICE_INDICATORS_SQL = f"""
WITH {_INDICATORS}
SELECT symbol, "date", "close", daily_return,
       CASE WHEN count(*) OVER w = 20 THEN avg("close") OVER w END AS average_close,
       CASE WHEN count(daily_return) OVER w = 20 THEN stddev_samp(daily_return) OVER w END AS volatility
FROM returns WINDOW w AS (PARTITION BY symbol ORDER BY "date" ROWS 19 PRECEDING)"""


def _text(field: str) -> str:
    return f"CASE WHEN json_type(j, '$.meta.{field}') = 'VARCHAR' THEN json_extract_string(j, '$.meta.{field}') END"


SYMBOL_DIMENSION_SQL = (
    "WITH "
    + _LANDED
    + _judge("landed")
    + f""",
told AS (
  SELECT doc_symbol AS symbol, {_text('longName')} AS name, {_text('exchangeName')} AS exchange,
         {_text('currency')} AS currency, {_text('exchangeTimezoneName')} AS time_zone
  FROM judged WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY doc_symbol ORDER BY run_date DESC, landed_at DESC, payload_id DESC) = 1
),
cleaned AS (SELECT * REPLACE ({_CLEAN.format(c='symbol')} AS symbol) FROM tickers),
latest AS (SELECT *, row_number() OVER (ORDER BY updated_at, ticker_id) AS age FROM cleaned),
listed AS (
  SELECT symbol, arg_max(name, age) FILTER (name IS NOT NULL) AS name,
         arg_max(exchange, age) FILTER (exchange IS NOT NULL) AS exchange,
         arg_max(currency, age) FILTER (currency IS NOT NULL) AS currency, bool_or(coalesce(active, false)) AS active
  FROM latest GROUP BY symbol
)
SELECT symbol, coalesce(t.name, l.name) AS name, coalesce(t.exchange, l.exchange) AS exchange,
       coalesce(t.currency, l.currency) AS currency, t.time_zone, coalesce(l.active, false) AS active
FROM told t FULL JOIN listed l USING (symbol)"""
)

EXCHANGE_INDEX_SQL = f"""
WITH {_INDICATORS},
days AS (
  SELECT exchange, "date", count(*) AS symbols, count(*) FILTER ("close" > previous) AS risers,
         count(*) FILTER ("close" < previous) AS fallers, count(*) FILTER ("close" = previous) AS unchanged,
         avg(daily_return) AS average_return
  FROM returns LEFT JOIN ({SYMBOL_DIMENSION_SQL}) USING (symbol) GROUP BY exchange, "date"
)
SELECT *, 100 * product(1 + coalesce(average_return, 0)) OVER (PARTITION BY exchange ORDER BY "date") AS index_level
FROM days"""
