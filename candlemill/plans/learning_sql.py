"""DuckDB reference queries for the parts of `candlemill.plans.learning` that can be expressed in SQL."""

from candlemill.plans.common_sql import RETURNS_CTE

RETURN_SERIES = f"""
WITH {RETURNS_CTE}, days AS (
    SELECT list(DISTINCT date) FROM stock_prices WHERE date >= DATE '2025-01-01'
), panel AS (
    SELECT stock_code, unnest((FROM days)) AS date FROM (SELECT DISTINCT stock_code FROM moves))
SELECT stock_code, list(coalesce(simple_return, 0) ORDER BY date) AS series
FROM panel LEFT JOIN moves USING (stock_code, date) GROUP BY stock_code
HAVING count(simple_return) >= 60 AND count(DISTINCT coalesce(simple_return, 0)) > 1
"""

CORRELATED_PAIRS = f"""
WITH centred AS (
    SELECT stock_code, [value - list_avg(series) FOR value IN series] AS series
    FROM ({RETURN_SERIES}))
SELECT a.stock_code AS code_a, b.stock_code AS code_b,
       list_cosine_similarity(a.series, b.series) AS correlation
FROM centred a JOIN centred b ON a.stock_code < b.stock_code WHERE correlation >= 0.9
"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE pairs AS ({CORRELATED_PAIRS}), links AS (
    SELECT code_a, code_b FROM pairs UNION ALL SELECT code_b, code_a FROM pairs
), reach AS (
    SELECT stock_code, stock_code AS other FROM ({RETURN_SERIES})
    UNION SELECT stock_code, code_b FROM reach JOIN links ON code_a = other)
SELECT stock_code, min(other) AS group_code, count(*) AS group_size FROM reach GROUP BY ALL
"""

INSTRUMENT_FEATURES = f"""
WITH {RETURNS_CTE}
SELECT stock_code, median(abs(simple_return)) AS typical_move, avg(ln(volume)) AS log_volume,
       avg((simple_return > 0)::INT) AS up_share
FROM moves WHERE simple_return IS NOT NULL AND volume > 0 GROUP BY ALL HAVING count(*) >= 60
"""
