"""DuckDB reference queries for the output of the jobs in `candlemill.plans.loading`."""

from candlemill.plans.common_sql import (
    ALL_MEASURES,
    CHANGE_COLUMNS,
    CLEAN_MEASURES,
    FETCHES_CTE,
    FILES_CTE,
    LISTED_CTE,
    moving_averages_sql,
    latest_quotes_sql,
    unstorable,
)

# Inserted bars can be assigned any unused id, so their id is left null here.
COLLECTED_PRICES = f"""
WITH {FETCHES_CTE}, firsts AS (SELECT stock_code, date, min(run_at) AS first_run FROM run_bars GROUP BY ALL)
SELECT p.id, l.* EXCLUDE (run_at), if(p.id IS NULL, first_run, p.created_at) AS created_at
FROM loaded l LEFT JOIN stock_prices p USING (stock_code, date) LEFT JOIN firsts USING (stock_code, date)
"""

BOOTSTRAP_TOTALS = f"""
WITH {FETCHES_CTE}, {LISTED_CTE}
SELECT code, count(date) AS bar_count, min(date) AS first_date, max(date) AS last_date,
       sum(close) AS close_sum, sum(volume)::DECIMAL(38, 0) AS volume_sum
FROM listed LEFT JOIN loaded ON code = stock_code AND run_at IS NOT NULL GROUP BY code
"""

RUN_LEDGER = f"""
WITH {FETCHES_CTE}, effects AS (
    SELECT run_at, row_number() OVER bar = 1 AS is_first,
           ({ALL_MEASURES}) IS NOT DISTINCT FROM lag(({ALL_MEASURES})) OVER bar AS same
    FROM states WINDOW bar AS (PARTITION BY stock_code, date ORDER BY run_at NULLS FIRST))
SELECT run_at,
       (SELECT count(*) FROM effects e WHERE e.run_at = r.run_at AND is_first) AS inserted,
       (SELECT count(*) FROM effects e WHERE e.run_at = r.run_at AND NOT (is_first OR same)) AS changed,
       (SELECT count(*) FROM effects e WHERE e.run_at = r.run_at AND same) AS unchanged,
       (SELECT count(*) FROM effects e WHERE is_first AND coalesce(e.run_at <= r.run_at, true)) AS table_rows
FROM runs r
"""

REGISTERED_INSTRUMENTS = f"""
WITH {LISTED_CTE}
SELECT code, coalesce(l.name, s.name) AS name, coalesce(l.type, s.type) AS type,
       if(s.code IS NULL, TIMESTAMP '2025-07-01 07:00:00', created_at) AS created_at
FROM stocks s FULL JOIN listed l USING (code)
"""

# The error message text is unspecified, so that column is excluded.
PROVIDER_RESPONSES = """
WITH newest AS (
    SELECT DISTINCT * FROM raw_bars WHERE code IN (SELECT code FROM listings)
    QUALIFY run_at = max(run_at) OVER (PARTITION BY code)
), failing AS (SELECT DISTINCT code FROM newest WHERE error IS NOT NULL)
SELECT code, row_number() OVER (PARTITION BY code ORDER BY seq) AS position, date,
       if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high, if(isnan(low), NULL, low) AS low,
       if(isnan(close), NULL, close) AS close, if(isnan(volume), NULL, volume) AS volume, false AS failed
FROM newest ANTI JOIN failing USING (code)
WHERE date IS NULL OR date::DATE BETWEEN DATE '2025-07-08' - 730 AND DATE '2025-07-08'
UNION ALL BY NAME SELECT code, 0 AS position, true AS failed FROM failing
"""

PRICES_WITH_FILES = f"""
WITH {FILES_CTE}, versions AS (
    SELECT code AS stock_code, date, {CLEAN_MEASURES}, received_at, file_id, line_no
    FROM parsed JOIN files USING (file_id) WHERE status = 'ok'
    UNION ALL BY NAME SELECT stock_code, date, {ALL_MEASURES} FROM stock_prices)
SELECT stock_code, date, {ALL_MEASURES} FROM versions
QUALIFY row_number() OVER (PARTITION BY stock_code, date
                           ORDER BY received_at DESC NULLS LAST, file_id DESC, line_no DESC) = 1
"""

PUBLISHED_SNAPSHOT = f"""
WITH {FETCHES_CTE}
SELECT code, name, type, latest_date, latest_close, latest_volume, prev_close, {CHANGE_COLUMNS}
FROM ({REGISTERED_INSTRUMENTS}) LEFT JOIN {latest_quotes_sql("loaded")} ON code = stock_code
"""

CHANGED_AVERAGES = f"""
WITH {FETCHES_CTE}
SELECT stock_code, date, {moving_averages_sql()} FROM loaded
EXCEPT SELECT stock_code, date, {moving_averages_sql()} FROM stock_prices
"""

MONTHLY_TOTALS = """
SELECT date_trunc('month', date)::DATE AS month, count(*) AS bar_count,
       count(DISTINCT stock_code) AS instrument_count, count(*) - count(close) AS null_closes,
       sum(close) AS close_sum, sum(volume)::DECIMAL(38, 0) AS volume_sum, max(id) AS max_id
FROM stock_prices GROUP BY ALL
"""

DELETION_EFFECTS = """
WITH before AS (
    SELECT code, EXISTS (FROM delistings d WHERE d.code = s.code) AS removed,
           (SELECT count(*) FROM stock_prices WHERE stock_code = s.code) AS bars_before
    FROM stocks s)
SELECT *, if(removed, 0, bars_before) AS bars_after FROM before
"""

CONSTRAINT_VIOLATIONS = f"""
SELECT DISTINCT seq, rule, run_at, code FROM (
    SELECT *, unnest([
        CASE WHEN error IS NOT NULL THEN 'provider_error' END,
        CASE WHEN error IS NULL AND date IS NULL THEN 'missing_date' END,
        CASE WHEN {unstorable("open")} THEN 'bad_open' END,
        CASE WHEN {unstorable("high")} THEN 'bad_high' END,
        CASE WHEN {unstorable("low")} THEN 'bad_low' END,
        CASE WHEN {unstorable("close")} THEN 'bad_close' END,
        CASE WHEN {unstorable("volume")} THEN 'bad_volume' END]) AS rule
    FROM raw_bars)
WHERE rule IS NOT NULL
"""

SYNCED_INSTRUMENTS = f"""
WITH {FETCHES_CTE}, {LISTED_CTE}, changes AS (
    SELECT stock_code, date, {ALL_MEASURES} FROM loaded
    EXCEPT SELECT stock_code, date, {ALL_MEASURES} FROM stock_prices)
SELECT code, 'stored' AS status, count(date) AS bar_count, NULL::VARCHAR AS reason
FROM listed LEFT JOIN changes ON code = stock_code GROUP BY code
"""
