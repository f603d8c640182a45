"""The results of `candlemill.plans.ingest`, in DuckDB SQL."""

from candlemill.plans.common_sql import (
    CLEAN_MEASURES,
    FETCHES_CTE,
    FILES_CTE,
    LISTED_CTE,
)

# The wording of a failure's reason is free, so that column is left out.
FETCH_STATUSES = f"""
WITH {FETCHES_CTE}, {LISTED_CTE}, expected AS (
    SELECT code, unnest((SELECT list(run_at) FROM runs)) AS run_at FROM listed)
SELECT run_at, code,
       CASE WHEN delivered IS NULL THEN 'empty' WHEN rejected THEN 'failed' ELSE 'stored' END AS status,
       if(status = 'stored', delivered, 0) AS row_count
FROM expected LEFT JOIN fetches USING (run_at, code)
"""

REFETCH_WORKLIST = f"""
WITH report AS (
    SELECT *, max(run_at) FILTER (status = 'stored') OVER (PARTITION BY code) AS last_success_at,
           coalesce(run_at > last_success_at, true) AS since
    FROM ({FETCH_STATUSES}))
SELECT code, last_success_at, count(*) FILTER (since AND status = 'failed') AS failed_runs,
       count(*) FILTER (since AND status = 'empty') AS empty_runs
FROM (SELECT DISTINCT code FROM listings) LEFT JOIN report USING (code)
WHERE last_success_at IS NULL OR last_success_at < (SELECT max(run_at) FROM raw_bars) GROUP BY ALL
"""

# The true counts that the sketches estimate.
LOAD_CARDINALITY = """
WITH bars AS (SELECT DISTINCT run_at, code, date::DATE AS day FROM raw_bars WHERE date IS NOT NULL)
SELECT run_at, count(*) AS row_count, count(DISTINCT code) AS distinct_codes,
       (SELECT count(*) FROM bars b WHERE b.run_at = r.run_at) AS distinct_bars,
       (SELECT count(DISTINCT (b.code, day)) FROM bars b WHERE b.run_at <= r.run_at) AS cumulative_bars
FROM raw_bars r GROUP BY run_at
"""

NORMALIZED_BARS = f"""
SELECT seq, run_at, code AS stock_code, date::DATE AS date, {CLEAN_MEASURES}
FROM raw_bars WHERE date IS NULL OR date::DATE BETWEEN run_at::DATE - 730 AND run_at::DATE
"""

ACCEPTED_BARS = f"WITH {FETCHES_CTE} SELECT * FROM run_bars"

ORPHAN_BARS = """
SELECT DISTINCT seq, run_at, code, date FROM raw_bars
WHERE code NOT IN (SELECT code FROM stocks UNION SELECT code FROM listings)
"""

FILE_STATUSES = f"WITH {FILES_CTE} SELECT file_id, code, line_count, status FROM files"

UPDATE_VALIDATION_ERRORS = """
SELECT DISTINCT update_id,
       nullif(concat_ws(',', if(code IS NULL, 'null_code', NULL), if(length(code) > 20, 'long_code', NULL),
                        if(name IS NULL, 'null_name', NULL), if(length(name) > 100, 'long_name', NULL),
                        if(length(type) > 20, 'long_type', NULL)), '') AS problems,
       problems IS NULL AS accepted
FROM listing_updates
"""

LISTED_INSTRUMENTS = f"WITH {LISTED_CTE} SELECT * FROM listed"

UNIVERSE_DRIFT = f"""
WITH {LISTED_CTE}
SELECT code, CASE WHEN s.code IS NULL THEN 'new' WHEN l.code IS NULL THEN 'untracked'
                  WHEN s.type <> l.type THEN 'retyped' WHEN s.name <> l.name THEN 'renamed' END AS drift,
       s.name AS stored_name, s.type AS stored_type, l.name AS listed_name, l.type AS listed_type
FROM stocks s FULL JOIN listed l USING (code) WHERE drift IS NOT NULL
"""
