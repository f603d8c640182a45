"""DuckDB reference queries for `candlemill.plans.revisions`."""

from candlemill.plans.common_sql import (
    ALL_MEASURES,
    FETCHES_CTE,
    change_percent_sql,
    latest_quotes_sql,
)

PRICE_CHANGES = f"""
WITH {FETCHES_CTE}, changes AS (
    SELECT stock_code, date, {ALL_MEASURES} FROM loaded
    EXCEPT SELECT stock_code, date, {ALL_MEASURES} FROM stock_prices)
SELECT c.*, if(p.id IS NULL, 'insert', 'update') AS change_type,
       p.close AS old_close, p.volume AS old_volume
FROM changes c LEFT JOIN stock_prices p USING (stock_code, date)
"""

BAR_VERSIONS = f"""
WITH {FETCHES_CTE}, versions AS (
    SELECT * FROM states
    QUALIFY ({ALL_MEASURES}) IS DISTINCT FROM
            lag(({ALL_MEASURES})) OVER (PARTITION BY stock_code, date ORDER BY run_at NULLS FIRST))
SELECT stock_code, date, (row_number() OVER bar)::INT AS version, {ALL_MEASURES},
       run_at AS valid_from, lead(run_at) OVER bar AS valid_to
FROM versions WINDOW bar AS (PARTITION BY stock_code, date ORDER BY run_at NULLS FIRST)
"""

QUOTES_AFTER_EACH_RUN = f"""
WITH {FETCHES_CTE}, tables AS (
    SELECT r.run_at, stock_code, date, close, volume
    FROM runs r JOIN states s ON s.run_at IS NULL OR s.run_at <= r.run_at
    QUALIFY row_number() OVER (PARTITION BY r.run_at, stock_code, date
                               ORDER BY s.run_at DESC NULLS LAST) = 1)
SELECT * EXCLUDE (latest_volume), {change_percent_sql("latest_close", "prev_close")} AS change_percent
FROM {latest_quotes_sql("tables", "run_at, stock_code")}
"""

WITHDRAWN_BARS = f"""
WITH {FETCHES_CTE}, spans AS (
    SELECT run_at, stock_code, min(date) AS first_day, max(date) AS last_day FROM accepted GROUP BY ALL)
SELECT stock_code, date, close, count(*) AS covering_fetches
FROM stock_prices ANTI JOIN accepted USING (stock_code, date) JOIN spans USING (stock_code)
WHERE date BETWEEN first_day AND last_day GROUP BY ALL
"""

RESTATED_HISTORIES = f"""
WITH {FETCHES_CTE}, compared AS (
    SELECT stock_code, l.close AS fresh, p.close AS kept,
           abs(l.close - p.close) > 0.01 * p.close AS restated
    FROM loaded l JOIN stock_prices p USING (stock_code, date)
    WHERE run_at IS NOT NULL AND l.close > 0 AND p.close > 0)
SELECT stock_code, count(*) AS compared_bars, count(*) FILTER (restated) AS restated_bars,
       sum(fresh) FILTER (restated) / sum(kept) FILTER (restated) AS factor,
       (SELECT count(*) FROM stock_prices p WHERE p.stock_code = c.stock_code AND date <
           (SELECT min(date) FROM accepted a WHERE a.stock_code = p.stock_code)) AS older_bars
FROM compared c GROUP BY stock_code HAVING restated_bars >= 20
"""
