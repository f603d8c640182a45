"""DuckDB SQL queries for the expected final results of the streams in `candlemill.plans.streams`."""

from candlemill.plans.common_sql import (
    ALL_MEASURES,
    FETCHES_CTE,
    REQUESTS_CTE,
    moving_averages_sql,
    clean_price_sql,
    change_percent_sql,
    latest_quotes_sql,
)

REFRESHED_PRICES = (
    f"WITH {FETCHES_CTE} SELECT stock_code, date, {ALL_MEASURES} FROM loaded"
)

LIVE_QUOTES = f"""
WITH {FETCHES_CTE}
SELECT *, {change_percent_sql("latest_close", "prev_close")} AS change_percent FROM {latest_quotes_sql("loaded")}
"""

PRICE_ALERTS = f"""
WITH incoming AS (
    SELECT code, date::DATE AS date, seq, {clean_price_sql("close")} AS close
    FROM raw_bars WHERE error IS NULL AND date::DATE = run_at::DATE)
SELECT i.*, p.close AS base_close
FROM incoming i ASOF JOIN (FROM stock_prices WHERE close > 0) p
     ON code = stock_code AND i.date > p.date
WHERE i.close > 0 AND abs(i.close - p.close) > 0.05 * p.close
QUALIFY row_number() OVER (PARTITION BY code, i.date ORDER BY seq) = 1
"""

LIVE_AVERAGES = f"""
SELECT stock_code, date, close, count(*) OVER (PARTITION BY stock_code) AS bar_count, {moving_averages_sql()}
FROM stock_prices QUALIFY date = max(date) OVER (PARTITION BY stock_code)
"""

EDITED_INSTRUMENTS = """
WITH edits AS (
    SELECT code, name, coalesce(type, 'stock') AS type,
           min(updated_at) OVER (PARTITION BY code) AS first_seen
    FROM listing_updates
    WHERE length(code) <= 20 AND length(name) <= 100 AND coalesce(length(type), 0) <= 20
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY updated_at DESC, update_id DESC) = 1)
SELECT code, coalesce(e.name, s.name) AS name, coalesce(e.type, s.type) AS type,
       if(s.code IS NULL, first_seen, created_at) AS created_at
FROM stocks s FULL JOIN edits e USING (code)
"""

INGEST_COUNTS = """
SELECT run_at, count(*) AS row_count, count(error) AS error_rows,
       count(*) FILTER (error IS NULL AND date IS NULL) AS undated_rows,
       count(*) FILTER (error IS NULL AND coalesce(isnan(close), true)) AS missing_closes,
       count(*) FILTER (error IS NULL AND date::DATE NOT BETWEEN run_at::DATE - 730 AND run_at::DATE)
           AS outside_lookback,
       max(date::DATE) FILTER (error IS NULL) AS newest_day
FROM (SELECT DISTINCT * FROM raw_bars) GROUP BY run_at
"""

REQUEST_TRAFFIC = f"""
WITH {REQUESTS_CTE}
SELECT date_trunc('hour', requested_at) AS hour_start, status, count(*) AS request_count
FROM requests GROUP BY ALL
"""
