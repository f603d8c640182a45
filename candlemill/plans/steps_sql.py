"""DuckDB reference queries for `candlemill.plans.steps`."""

from candlemill.plans.common_sql import (
    ALL_MEASURES,
    SNAPSHOT_CTE,
    STANDARD_ORDER,
    clean_price_sql,
    clean_volume_sql,
)
from candlemill.plans.dashboard_sql import (
    CHART_SERIES,
    EXPORTED_SNAPSHOT,
    HEADER,
    QUOTE_TABLE,
)
from candlemill.plans.ingest_sql import FETCH_STATUSES
from candlemill.plans.quotes_sql import PRICE_HISTORY

ROWS_IN_LOOKBACK = """
SELECT * FROM raw_bars WHERE date IS NULL OR date::DATE BETWEEN run_at::DATE - 730 AND run_at::DATE
"""

QUANTIZED_PRICES = f"""
SELECT seq, open, high, low, close, {clean_price_sql("open")} AS stored_open, {clean_price_sql("high")} AS stored_high,
       {clean_price_sql("low")} AS stored_low, {clean_price_sql("close")} AS stored_close
FROM raw_bars
"""

TRUNCATED_VOLUMES = (
    f"SELECT seq, volume, {clean_volume_sql('volume')} AS stored_volume FROM raw_bars"
)

EMPTY_FETCHES = f"SELECT run_at, code FROM ({FETCH_STATUSES}) WHERE status = 'empty'"

LATEST_BARS = f"""
SELECT stock_code, date, {ALL_MEASURES} FROM stock_prices QUALIFY date = max(date) OVER (PARTITION BY stock_code)
"""

PREVIOUS_CLOSES = """
SELECT stock_code, max(date) AS prev_date, last(close ORDER BY date) AS prev_close
FROM (FROM stock_prices QUALIFY date < max(date) OVER (PARTITION BY stock_code)) GROUP BY stock_code
"""

QUOTES = f"WITH {SNAPSHOT_CTE} SELECT * FROM snapshot"

CHANGE_AMOUNTS = f"SELECT code, latest_close, prev_close, change_amount FROM ({QUOTES})"

CHANGE_PERCENTS = (
    f"SELECT code, latest_close, prev_close, change_percent FROM ({QUOTES})"
)

CHANGE_DIRECTIONS = f"SELECT code, change_percent, direction FROM ({QUOTES}) JOIN ({QUOTE_TABLE}) USING (code)"

SERIALIZED_QUOTES = (
    f"SELECT * EXCLUDE (position, instrument_count) FROM ({EXPORTED_SNAPSHOT})"
)

QUOTE_CELLS = f"SELECT * EXCLUDE (position) FROM ({QUOTE_TABLE})"

ORDERED_INSTRUMENTS = (
    f"SELECT *, row_number() OVER (ORDER BY {STANDARD_ORDER}) AS position FROM stocks"
)

GROUPED_INSTRUMENTS = """
SELECT *, if(type = 'stock', 'Stocks', 'Indices') AS group_name FROM stocks WHERE type IN ('stock', 'index')
"""

LABELLED_INSTRUMENTS = """
SELECT *, if(type = 'index', name, name || ' (' || regexp_replace(code, '[.]KS', '') || ')') AS label,
       regexp_replace(regexp_replace(code, '[.]KS', ''), '[.]KQ', '') AS code_text,
       if(type = 'index', 'index', 'stock') AS badge
FROM stocks
"""

DEFAULT_INSTRUMENT = f"SELECT default_code, fallback_code FROM ({HEADER})"

FRESHNESS = f"SELECT last_updated, instrument_count FROM ({HEADER})"

TRAILING_BARS = "SELECT * FROM stock_prices WHERE date >= DATE '2025-06-30' - 180"

HISTORY_POSITIONS = f"SELECT stock_code, date, position FROM ({PRICE_HISTORY})"

HISTORY_LENGTHS = f"""
SELECT code, count(date) AS bar_count FROM stocks LEFT JOIN ({TRAILING_BARS}) ON code = stock_code GROUP BY code
"""

HISTORY_ARRAYS = (
    f"SELECT * EXCLUDE (has_sma_5, has_sma_20, has_sma_60) FROM ({CHART_SERIES})"
)

DRAWABLE_AVERAGES = (
    f"SELECT code, has_sma_5, has_sma_20, has_sma_60 FROM ({CHART_SERIES})"
)
