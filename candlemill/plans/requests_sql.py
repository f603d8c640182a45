"""DuckDB reference queries for `candlemill.plans.requests`."""

from candlemill.plans.common_sql import (
    REQUESTS_CTE,
    moving_averages_sql,
    mean_close_sql,
)

REQUEST_RESPONSES = f"""
WITH {REQUESTS_CTE}, bars AS (
    SELECT request_id, days_used, name, date, close,
           row_number() OVER (PARTITION BY request_id ORDER BY date DESC) AS age
    FROM requests JOIN stocks USING (code)
    LEFT JOIN stock_prices ON stock_code = code AND date >= requested_at::DATE - days_used
    WHERE status = 200
), answers AS (
    SELECT request_id, days_used, name, count(date) AS bar_count, min(date) AS first_date,
           max(date) AS last_date, max(close) FILTER (age = 1) AS close,
           {mean_close_sql("FILTER (age <= 5)")} AS sma_5, {mean_close_sql("FILTER (age <= 20)")} AS sma_20,
           {mean_close_sql("FILTER (age <= 60)")} AS sma_60
    FROM bars GROUP BY request_id, days_used, name)
SELECT * FROM (SELECT request_id, status FROM requests) LEFT JOIN answers USING (request_id)
"""

REQUESTED_INSTRUMENTS = """
SELECT DISTINCT code, request_id, s.code IS NOT NULL AS found, name, type
FROM history_requests LEFT JOIN stocks s USING (code)
"""

QUOTES_AT_REQUEST = """
SELECT request_id, code, date AS quote_date, close, (requested_at::DATE - date)::INT AS age_days
FROM history_requests LEFT JOIN stock_prices ON stock_code = code AND created_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY date DESC) = 1
"""

RESOLVED_NAMES = """
SELECT code, s.code IS NOT NULL AS found, coalesce(s.name, code) AS name,
       coalesce(s.name, code) || ' (' || regexp_replace(code, '[.]KS', '') || ')' AS title,
       count(DISTINCT request_id) AS request_count
FROM history_requests LEFT JOIN stocks s USING (code) GROUP BY ALL
"""

HISTORY_DOCUMENTS = f"""
WITH {REQUESTS_CTE}, bars AS (
    SELECT code, days, name, type, date, open, high, low, close, volume,
           {moving_averages_sql("PARTITION BY code, days ORDER BY date")}
    FROM (SELECT DISTINCT code, days_used AS days FROM requests WHERE status = 200) JOIN stocks USING (code)
    LEFT JOIN stock_prices ON stock_code = code AND date >= DATE '2025-06-30' - days
), sent AS (
    SELECT code, days, name, type, date::VARCHAR AS date, nullif(volume, 0) AS volume,
           nullif(COLUMNS('open|high|low|close|sma_.*'), 0)::DOUBLE
    FROM bars)
SELECT code, days, name, type, count(date) AS bar_count,
       coalesce(list(struct_pack(date, open, high, low, close, volume, sma_5, sma_20, sma_60) ORDER BY date)
                FILTER (date IS NOT NULL), []) AS data
FROM sent GROUP BY ALL
"""
