"""DuckDB reference queries for `candlemill.plans.dashboard`."""

from candlemill.plans.common_sql import SNAPSHOT_CTE, STANDARD_ORDER
from candlemill.plans.quotes_sql import MARKET_SNAPSHOT, PRICE_HISTORY

_SORT_KEYS = {
    "name": "name COLLATE en",
    "code": "code COLLATE en",
    "type": "type COLLATE en",
    "price": "coalesce(latest_close, 0)",
    "change": "coalesce(change_amount, 0)",
    "change_percent": "coalesce(change_percent, 0)",
    "volume": "coalesce(latest_volume, 0)",
    "date": "coalesce(latest_date, DATE '-infinity')",
}


def _double_columns_sql(*columns: str) -> str:
    return ", ".join(f"nullif({column}, 0)::DOUBLE AS {column}" for column in columns)


def _series_sql(column: str) -> str:
    return f"list(nullif({column}, 0)::DOUBLE ORDER BY date)"


def _format_number_sql(number: str) -> str:
    return f"rtrim(rtrim(nullif({number}, 0)::DECIMAL(30, 2)::VARCHAR, '0'), '.')"


def _format_thousands_sql(number: str) -> str:
    integer_part = f"regexp_extract({_format_number_sql(number)}, '[0-9]+')"
    grouped_digits = f"ltrim(reverse(regexp_replace(reverse({integer_part}), '(...)', '\\1,', 'g')), ',')"
    return f"if({number} < 0, '-', '') || {grouped_digits} || regexp_extract({_format_number_sql(number)}, '[.].*')"


HEADER = f"""
WITH fallback AS (SELECT code FROM stocks ORDER BY type = 'stock' DESC, {STANDARD_ORDER} LIMIT 1)
SELECT (SELECT coalesce(max(date)::VARCHAR, 'No data')
        FROM stock_prices JOIN stocks ON code = stock_code) AS last_updated,
       (SELECT count(*) FROM stocks) AS instrument_count,
       coalesce((SELECT code FROM stocks WHERE code = '0004200.KS' AND type IN ('stock', 'index')),
                (FROM fallback)) AS default_code,
       (FROM fallback) AS fallback_code
"""

PICKER = """
SELECT code, if(type = 'stock', 'Stocks', 'Indices') AS group_name,
       if(type = 'stock', name || ' (' || regexp_replace(code, '[.]KS', '') || ')', name) AS label,
       row_number() OVER (PARTITION BY type ORDER BY name COLLATE en, code) AS position
FROM stocks WHERE type IN ('stock', 'index')
"""

QUOTE_TABLE = f"""
WITH {SNAPSHOT_CTE}, signed AS (SELECT *, if(change_percent > 0, '+', '') AS plus FROM snapshot)
SELECT code,
       row_number() OVER (ORDER BY coalesce(latest_close, 0) DESC, {STANDARD_ORDER}) AS position,
       if(name = '', '-', name) AS name_text, if(type = '', '-', type) AS type_text,
       regexp_replace(regexp_replace(code, '[.]KS', ''), '[.]KQ', '') AS code_text,
       if(type = 'index', 'index', 'stock') AS badge,
       coalesce({_format_thousands_sql("latest_close")}, '-') AS price_text,
       coalesce(plus || {_format_thousands_sql("change_amount")}, '-') AS change_text,
       coalesce(plus || {_format_number_sql("change_percent")} || '%', '-') AS percent_text,
       coalesce({_format_thousands_sql("latest_volume")}, '-') AS volume_text,
       coalesce(latest_date::VARCHAR, '-') AS date_text,
       CASE sign(change_percent) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative'
            ELSE 'neutral' END AS direction
FROM signed
"""

SORT_POSITIONS = f"WITH {SNAPSHOT_CTE} " + " UNION ALL ".join(
    f"""SELECT '{column}' AS sort_column, '{direction}' AS direction, code,
               row_number() OVER (ORDER BY {key} {direction}, {STANDARD_ORDER}) AS position
        FROM snapshot"""
    for column, key in _SORT_KEYS.items()
    for direction in ("asc", "desc")
)

CHART_SERIES = f"""
SELECT stock_code AS code, list(date::VARCHAR ORDER BY date) AS dates,
       {_series_sql("open")} AS opens, {_series_sql("high")} AS highs,
       {_series_sql("low")} AS lows, {_series_sql("close")} AS closes,
       {_series_sql("sma_5")} AS sma_5, count(nullif(sma_5, 0)) > 0 AS has_sma_5,
       {_series_sql("sma_20")} AS sma_20, count(nullif(sma_20, 0)) > 0 AS has_sma_20,
       {_series_sql("sma_60")} AS sma_60, count(nullif(sma_60, 0)) > 0 AS has_sma_60
FROM ({PRICE_HISTORY}) GROUP BY stock_code
"""

CANDLE_DIRECTIONS = """
SELECT stock_code, date, CASE WHEN open <> 0 AND close <> 0 THEN close - open END AS body,
       ['decreasing', 'flat', 'increasing'][sign(body) + 2] AS direction
FROM stock_prices
"""

EXPORTED_SNAPSHOT = f"""
SELECT code, name, type, latest_date::VARCHAR AS latest_date,
       {_double_columns_sql("latest_close", "prev_close", "change_amount", "change_percent")},
       nullif(latest_volume, 0) AS latest_volume, position, count(*) OVER () AS instrument_count
FROM ({MARKET_SNAPSHOT})
"""

EXPORTED_HISTORIES = f"""
SELECT code, name, type, count(date) OVER (PARTITION BY code) AS bar_count,
       coalesce(position, 0) AS position, date::VARCHAR AS date, nullif(volume, 0) AS volume,
       {_double_columns_sql("open", "high", "low", "close", "sma_5", "sma_20", "sma_60")}
FROM stocks LEFT JOIN ({PRICE_HISTORY}) ON code = stock_code
"""
