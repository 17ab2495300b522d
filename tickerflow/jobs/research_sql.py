"""The results of the research jobs as DuckDB SQL over the same tables, where SQL can state them."""

from __future__ import annotations

from tickerflow.jobs.history_sql import _INDICATORS, PERIOD_BARS_SQL, PRICE_HISTORY_SQL
from tickerflow.jobs.reports_sql import _DATE, _LANDED, _bars, _judge

_ACCEPTED = "WITH " + _LANDED + _judge("landed") + ",\naccepted AS (SELECT * FROM judged WHERE reason IS NULL)"

PRICE_VERSIONS_SQL = (
    _ACCEPTED
    + ","
    + _bars("accepted", "payload_id, run_date, landed_at")
    + f""",
dated AS (SELECT *, {_DATE} AS "date" FROM bars),
moments AS (SELECT DISTINCT symbol, "date", landed_at AS known_from FROM dated WHERE "date" IS NOT NULL),
known AS (
  SELECT m.*, "timestamp", "close", high, low, "open", volume
  FROM moments m JOIN dated d ON m.symbol = d.symbol AND m."date" = d."date" AND d.landed_at <= m.known_from
  QUALIFY row_number() OVER (PARTITION BY m.symbol, m."date", known_from
    ORDER BY "close" IS NOT NULL DESC, run_date DESC, landed_at DESC, payload_id DESC, b DESC, k DESC) = 1
),
compared AS (
  SELECT *, row("timestamp", "close", high, low, "open", volume) AS bar,
         lag(row("timestamp", "close", high, low, "open", volume)) OVER w AS previous, row_number() OVER w AS n
  FROM known WINDOW w AS (PARTITION BY symbol, "date" ORDER BY known_from)
)
SELECT symbol, "date", known_from, lead(known_from) OVER (PARTITION BY symbol, "date" ORDER BY known_from) AS known_until,
       "timestamp", "close", high, low, "open", volume
FROM (SELECT * FROM compared WHERE n = 1 OR bar IS DISTINCT FROM previous)"""
)

TOTAL_RETURN_HISTORY_SQL = f"""
WITH {_INDICATORS},
paid AS (
  SELECT doc_symbol AS symbol, payload_id, run_date, landed_at, unnest(json_extract(j, '$.events.dividends.*')) AS d
  FROM ({_ACCEPTED} SELECT * FROM accepted) WHERE json_type(j, '$.events.dividends') = 'OBJECT'
),
amounts AS (
  SELECT symbol, payload_id, run_date, landed_at, CAST(make_timestamp(CAST(d->>'$.date' AS BIGINT) * 1000000) AS DATE) AS "day",
         sum(CAST(d->>'$.amount' AS DOUBLE)) AS amount
  FROM paid WHERE json_type(d, '$.date') IN ('BIGINT', 'UBIGINT') AND json_type(d, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  GROUP BY ALL
),
newest AS (SELECT * FROM amounts QUALIFY row_number() OVER (PARTITION BY symbol, "day" ORDER BY run_date DESC, landed_at DESC, payload_id DESC) = 1),
bars AS (SELECT *, lag("date") OVER (PARTITION BY symbol ORDER BY "date") AS previous_date FROM returns),
taken AS (
  SELECT b.symbol, b."date", b."close", b.previous, b.daily_return, coalesce(sum(amount), 0) AS dividend
  FROM bars b LEFT JOIN newest n
    ON b.symbol = n.symbol AND n."day" <= b."date" AND n."day" > coalesce(b.previous_date, b."date" - 1)
  GROUP BY ALL
),
earned AS (SELECT *, CASE WHEN daily_return IS NOT NULL THEN ("close" + dividend) / previous - 1 END AS total_return FROM taken)
SELECT symbol, "date", "close", dividend, total_return,
       100 * product(1 + coalesce(total_return, 0)) OVER (PARTITION BY symbol ORDER BY "date") AS total_level
FROM earned"""

MOMENTUM_BACKTEST_SQL = f"""
WITH m AS (SELECT symbol, period_start AS "month", "close" FROM ({PERIOD_BARS_SQL}) WHERE period = 'month' AND "close" > 0),
candidates AS (
  SELECT d."month", c.symbol, c."close" / b."close" - 1 AS past, coalesce(n."close" / c."close" - 1, 0) AS earned
  FROM (SELECT DISTINCT "month" FROM m) d
  JOIN m c ON c."month" = d."month" - INTERVAL 1 MONTH
  JOIN m b ON b.symbol = c.symbol AND b."month" = d."month" - INTERVAL 4 MONTH
  LEFT JOIN m n ON n.symbol = c.symbol AND n."month" = d."month"
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "month" ORDER BY past DESC, symbol)
            <= ceil(count(*) OVER (PARTITION BY "month") / 10) AS held
  FROM candidates
),
months AS (
  SELECT "month", count(*) AS candidates, count(*) FILTER (held) AS held,
         avg(earned) FILTER (held) AS portfolio_return, avg(earned) AS market_return
  FROM ranked GROUP BY "month"
)
SELECT *, 100 * product(1 + portfolio_return) OVER (ORDER BY "month") AS portfolio_level FROM months"""

CORRELATED_SYMBOLS_SQL = f"""
WITH {_INDICATORS},
pairs AS (
  SELECT a.symbol, b.symbol AS other_symbol, round(corr(a.daily_return, b.daily_return), 6) AS correlation, count(*) AS days
  FROM returns a JOIN returns b ON a."date" = b."date" AND a.symbol <> b.symbol
  WHERE a.daily_return IS NOT NULL AND b.daily_return IS NOT NULL
  GROUP BY a.symbol, b.symbol
  HAVING count(*) >= 60 AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, other_symbol) AS INTEGER) AS "rank",
       other_symbol, correlation, days
FROM pairs QUALIFY "rank" <= 10"""
