"""DuckDB reference queries for `candlemill.plans.market`."""

from candlemill.plans.common_sql import RETURNS_CTE, change_percent_sql

TOP_MOVERS = f"""
WITH {RETURNS_CTE}
SELECT date, if(change_percent > 0, 'gainer', 'loser') AS side, code, name, close, change_percent,
       (row_number() OVER (PARTITION BY date, side
                           ORDER BY if(side = 'gainer', -1, 1) * change_percent, code))::INT AS position
FROM moves JOIN stocks ON code = stock_code
WHERE type = 'stock' AND change_percent <> 0 QUALIFY position <= 10
"""

MARKET_BREADTH = f"""
WITH {RETURNS_CTE}, counts AS (
    SELECT type, date, count(*) FILTER (change_percent > 0) AS advancers,
           count(*) FILTER (change_percent < 0) AS decliners,
           count(*) - advancers - decliners AS neutral
    FROM moves JOIN stocks ON code = stock_code GROUP BY type, date)
SELECT *, (sum(advancers - decliners) OVER (PARTITION BY type ORDER BY date))::BIGINT
          AS advance_decline_line
FROM counts
"""

# The exact distributions underlying the approximate quantiles.
SORTED_CHANGES = f"""
WITH {RETURNS_CTE}
SELECT date_trunc('month', date)::DATE AS month, type,
       list(change_percent ORDER BY change_percent) AS changes
FROM moves JOIN stocks ON code = stock_code WHERE change_percent IS NOT NULL GROUP BY ALL
"""

RANGE_PERFORMANCE = f"""
WITH ends AS (
    SELECT days, code, type, first(close ORDER BY date) AS first_close,
           last(close ORDER BY date) AS last_close
    FROM (SELECT *, unnest([30, 90, 180, 365]) AS days FROM stock_prices)
    JOIN stocks ON code = stock_code
    WHERE close > 0 AND date >= DATE '2025-06-30' - days GROUP BY ALL HAVING count(*) >= 2
), changes AS (SELECT *, {change_percent_sql("last_close", "first_close")} AS change_percent FROM ends)
SELECT *, rank() OVER (PARTITION BY days, type ORDER BY change_percent DESC) AS type_rank
FROM changes
"""

TURNOVER_RANKING = """
WITH traded AS (
    SELECT date_trunc('month', date)::DATE AS month, code,
           sum(close::DECIMAL(19, 2) * volume) AS turnover, turnover / sum(volume) AS average_price
    FROM stock_prices JOIN stocks ON code = stock_code
    WHERE type = 'stock' AND close > 0 AND volume > 0 GROUP BY month, code)
SELECT *, turnover / sum(turnover) OVER (PARTITION BY month) AS market_share,
       rank() OVER (PARTITION BY month ORDER BY turnover DESC) AS turnover_rank
FROM traded
"""

EQUAL_WEIGHT_INDEX = f"""
WITH {RETURNS_CTE}
SELECT date, count(*) AS member_count,
       1000 * product(1 + avg(simple_return)) OVER (ORDER BY date) AS index_level
FROM moves JOIN stocks ON code = stock_code
WHERE type = 'stock' AND simple_return IS NOT NULL AND abs(close - prev_close) <= 0.3 * prev_close
GROUP BY date
"""

INDEX_BETA = f"""
WITH {RETURNS_CTE}, pairs AS (
    SELECT code, own.simple_return AS y, market.simple_return AS x
    FROM moves own JOIN stocks ON code = own.stock_code JOIN moves market USING (date, prev_date)
    WHERE type = 'stock' AND market.stock_code = 'IXMAIN' AND x IS NOT NULL AND y IS NOT NULL)
SELECT code, count(*) AS pair_count,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS beta,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
FROM pairs GROUP BY code HAVING pair_count >= 60
"""

ALIGNED_CLOSES = """
WITH lives AS (
    SELECT stock_code, min(date) AS born, max(date) AS ended FROM stock_prices GROUP BY ALL
), panel AS (
    SELECT stock_code, date
    FROM lives JOIN (SELECT DISTINCT date FROM stock_prices) ON date BETWEEN born AND ended)
SELECT g.stock_code, g.date, p.close, p.date AS close_date,
       EXISTS (FROM stock_prices b WHERE b.stock_code = g.stock_code AND b.date = g.date) AS has_bar
FROM panel g ASOF LEFT JOIN (FROM stock_prices WHERE close > 0) p
     ON p.stock_code = g.stock_code AND g.date >= p.date
"""
