"""DuckDB reference queries for `candlemill.plans.quality`."""

from candlemill.plans.common_sql import RETURNS_CTE

RULE_VIOLATIONS = """
SELECT 'null_code' AS rule, count(*) AS violations FROM stocks WHERE code IS NULL
UNION ALL SELECT 'long_code', count(*) FROM stocks WHERE length(code) > 20
UNION ALL SELECT 'null_name', count(*) FROM stocks WHERE name IS NULL
UNION ALL SELECT 'long_name', count(*) FROM stocks WHERE length(name) > 100
UNION ALL SELECT 'null_type', count(*) FROM stocks WHERE type IS NULL
UNION ALL SELECT 'long_type', count(*) FROM stocks WHERE length(type) > 20
UNION ALL SELECT 'repeated_code', count(code) - count(DISTINCT code) FROM stocks
UNION ALL SELECT 'orphan_bar', count(*) FROM stock_prices ANTI JOIN stocks ON code = stock_code
UNION ALL SELECT 'null_date', count(*) FROM stock_prices WHERE date IS NULL
UNION ALL SELECT 'repeated_bar', count(*) - count(DISTINCT (stock_code, date)) FROM stock_prices
UNION ALL SELECT 'null_id', count(*) FROM stock_prices WHERE id IS NULL
UNION ALL SELECT 'repeated_id', count(id) - count(DISTINCT id) FROM stock_prices
"""

IMPLAUSIBLE_BARS = f"""
WITH {RETURNS_CTE}, findings AS (
    SELECT stock_code, date, unnest([
        CASE WHEN open + high + low + close IS NULL OR volume IS NULL THEN 'missing_value' END,
        CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'nonpositive_price' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END,
        CASE WHEN high < low THEN 'high_below_low' END,
        CASE WHEN open > high OR close > high OR open < low OR close < low THEN 'outside_range' END,
        CASE WHEN close > 0 AND prev_close > 0 AND abs(close - prev_close) > 0.3 * prev_close
             THEN 'jump' END]) AS finding
    FROM steps)
SELECT * FROM findings WHERE finding IS NOT NULL
"""

STALE_INSTRUMENTS = """
WITH newest AS (
    SELECT code, max(date) AS latest_date
    FROM stocks LEFT JOIN stock_prices ON code = stock_code GROUP BY code)
SELECT code, latest_date, (DATE '2025-06-30' - latest_date)::INT AS days_behind,
       CASE WHEN latest_date IS NOT NULL THEN (
           SELECT count(DISTINCT date) FROM stock_prices
           WHERE date > latest_date AND date <= DATE '2025-06-30') END AS market_days_behind,
       code IN (SELECT code FROM listings) AS listed
FROM newest WHERE latest_date IS NULL OR latest_date < DATE '2025-06-30'
"""

MISSING_BAR_GAPS = f"""
WITH {RETURNS_CTE}, days AS (SELECT DISTINCT date AS day FROM stock_prices)
SELECT stock_code, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days
FROM steps JOIN days ON day > prev_date AND day < date GROUP BY stock_code, date
"""
