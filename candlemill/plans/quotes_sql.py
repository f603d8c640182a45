"""DuckDB reference queries for `candlemill.plans.quotes`."""

from candlemill.plans.common_sql import (
    ALL_MEASURES,
    CHANGE_COLUMNS,
    HISTORY_WINDOW,
    SNAPSHOT_CTE,
    STANDARD_ORDER,
    RETURNS_CTE,
    change_amount_sql,
    moving_averages_sql,
    latest_quotes_sql,
)

MARKET_SNAPSHOT = f"""
WITH {SNAPSHOT_CTE} SELECT *, row_number() OVER (ORDER BY {STANDARD_ORDER}) AS position FROM snapshot
"""

MONTH_END_SNAPSHOTS = f"""
WITH months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(date)), max(date),
                                           INTERVAL 1 MONTH))) AS month_end
    FROM stock_prices
), known AS (SELECT * FROM months JOIN stock_prices ON date <= month_end
), expected AS (
    SELECT code AS stock_code, unnest((SELECT list(month_end) FROM months)) AS month_end FROM stocks)
SELECT * RENAME (stock_code AS code), {CHANGE_COLUMNS}
FROM expected LEFT JOIN {latest_quotes_sql("known", "month_end, stock_code")} USING (month_end, stock_code)
"""

DAILY_CHANGES = f"""
WITH {RETURNS_CTE}
SELECT stock_code, date, close, prev_close, {change_amount_sql("close", "prev_close")} AS change_amount,
       change_percent, CASE sign(change_percent) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative'
                            ELSE 'neutral' END AS direction
FROM moves
"""

PRICE_HISTORY = f"""
SELECT stock_code, date, {ALL_MEASURES}, {moving_averages_sql()}, row_number() OVER ({HISTORY_WINDOW}) AS position
FROM stock_prices WHERE date >= DATE '2025-06-30' - 180 AND stock_code IN (SELECT code FROM stocks)
"""

MOVING_AVERAGES = f"""
SELECT stock_code, date, close, {moving_averages_sql()}, row_number() OVER ({HISTORY_WINDOW}) AS position
FROM stock_prices
"""

RANGE_HISTORIES = f"""
SELECT days, stock_code, date, close, {moving_averages_sql("PARTITION BY days, stock_code ORDER BY date")}
FROM (SELECT *, unnest([30, 90, 180, 365, 730]) AS days FROM stock_prices)
WHERE date >= DATE '2025-06-30' - days
"""

PERIOD_CANDLES = """
SELECT stock_code, period, date_trunc(period, date)::DATE AS period_start,
       first(open ORDER BY date) FILTER (open <> 0) AS open,
       max(high) FILTER (high <> 0) AS high, min(low) FILTER (low <> 0) AS low,
       last(close ORDER BY date) FILTER (close <> 0) AS close,
       sum(volume)::DECIMAL(38, 0) AS volume, count(*) AS bar_count
FROM (SELECT *, unnest(['week', 'month']) AS period FROM stock_prices) GROUP BY ALL
"""

SPLIT_ADJUSTED_BARS = """
WITH levels AS (
    SELECT stock_code, date, ((high + low) * 100)::BIGINT AS level,
           lag(level) OVER (PARTITION BY stock_code ORDER BY date) AS before
    FROM stock_prices WHERE high > 0 AND low > 0
), splits AS (
    SELECT stock_code, date, if(level < before, 1 / round(before / level), round(level / before)) AS multiplier
    FROM levels WHERE level >= 1.8 * before OR before >= 1.8 * level
), factors AS (
    SELECT p.*, count(*) FILTER (s.date = p.date) > 0 AS is_split,
           coalesce(product(multiplier) FILTER (s.date > p.date), 1) AS factor
    FROM stock_prices p LEFT JOIN splits s USING (stock_code) GROUP BY ALL)
SELECT stock_code, date, is_split, factor, COLUMNS('open|high|low|close') * factor, volume / factor AS volume
FROM factors
"""
