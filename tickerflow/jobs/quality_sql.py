"""The results of the quality jobs as DuckDB SQL over the same tables."""

from __future__ import annotations

from tickerflow.jobs.history_sql import PRICE_HISTORY_SQL
from tickerflow.jobs.reports_sql import DOCUMENT_BARS_SQL

DUPLICATE_BARS_SQL = """
SELECT symbol, "timestamp", "close", high, low, "open", volume, "date", count(*) AS copies
FROM warehouse_rows GROUP BY ALL HAVING count(*) > 1"""

BAR_GAPS_SQL = """
WITH dated AS (SELECT DISTINCT symbol, "date" FROM warehouse_rows WHERE "date" IS NOT NULL),
spans AS (SELECT symbol, min("date") AS first, max("date") AS last FROM dated GROUP BY symbol),
days AS (
  SELECT symbol, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS d FROM spans
)
SELECT symbol, d AS missing_date FROM days
WHERE isodow(d) <= 5 AND NOT EXISTS (SELECT 1 FROM dated x WHERE x.symbol = days.symbol AND x."date" = days.d)"""

SNAPSHOT_RESTATEMENTS_SQL = f"""
WITH bars AS ({DOCUMENT_BARS_SQL})
SELECT symbol, "timestamp", count(DISTINCT payload_id) AS snapshots,
       count(DISTINCT {{'close': "close", 'high': high, 'low': low, 'open': "open", 'volume': volume}}) AS versions,
       min("close") AS min_close, max("close") AS max_close
FROM bars WHERE "timestamp" IS NOT NULL
GROUP BY symbol, "timestamp"
HAVING count(DISTINCT {{'close': "close", 'high': high, 'low': low, 'open': "open", 'volume': volume}}) > 1"""

PRICE_SANITY_SQL = """
WITH flagged AS (
  SELECT *, list_filter([
      CASE WHEN high < low THEN 'high_below_low' END,
      CASE WHEN high < "open" THEN 'high_below_open' END,
      CASE WHEN high < "close" THEN 'high_below_close' END,
      CASE WHEN low > "open" THEN 'low_above_open' END,
      CASE WHEN low > "close" THEN 'low_above_close' END,
      CASE WHEN volume < 0 THEN 'negative_volume' END], lambda x: x IS NOT NULL) AS r
  FROM warehouse_rows
)
SELECT symbol, "timestamp", "close", high, low, "open", volume, "date", array_to_string(r, ',') AS rules
FROM flagged WHERE len(r) > 0"""

_BAR = 'symbol, "timestamp", "close", high, low, "open", volume, "date"'

STORE_DIFFERENCES_SQL = f"""
WITH h AS ({PRICE_HISTORY_SQL}),
both_stores AS (SELECT {_BAR}, 1 AS w, 0 AS p FROM warehouse_rows UNION ALL SELECT {_BAR}, 0, 1 FROM h),
counted AS (SELECT {_BAR}, sum(w) AS w, sum(p) AS p FROM both_stores GROUP BY {_BAR})
SELECT symbol, CAST(date_trunc('month', "date") AS DATE) AS "month",
       CAST(sum(w) AS BIGINT) AS warehouse_rows, CAST(sum(p) AS BIGINT) AS history_rows
FROM counted GROUP BY 1, 2 HAVING bool_or(w <> p)"""
