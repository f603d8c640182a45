"""DuckDB SQL fragments shared by the reference queries.

The reference queries implement each rule as directly as possible and share no code with the Spark jobs.
"""

ALL_MEASURES = "open, high, low, close, volume"
STANDARD_ORDER = "type COLLATE en, name COLLATE en, code"
HISTORY_WINDOW = "PARTITION BY stock_code ORDER BY date"


def hundredths_sql(dividend: str, divisor: str, sql_type: str) -> str:
    """Return SQL that divides two integers, rounds half away from zero and scales the result by 0.01."""
    abs_quotient = (
        f"(2 * abs({dividend}) + abs({divisor})) // (2 * abs(nullif({divisor}, 0)))"
    )
    return f"((sign({dividend}) * sign({divisor}) * ({abs_quotient}))::DECIMAL(30, 0) * 0.01)::{sql_type}"


def cents_sql(price: str) -> str:
    """Return SQL that converts a price to integer cents."""
    return f"(({price})::DECIMAL(30, 2) * 100)::HUGEINT"


def change_amount_sql(close: str, prev_close: str) -> str:
    """Return SQL for the difference between two closes."""
    return f"CASE WHEN {prev_close} <> 0 THEN {close} - {prev_close} END"


def change_percent_sql(close: str, prev_close: str) -> str:
    """Return SQL for the percent change between two closes."""
    return hundredths_sql(
        f"10000 * {cents_sql(f'{close} - {prev_close}')}",
        cents_sql(prev_close),
        "DECIMAL(20, 2)",
    )


def mean_close_sql(clause: str) -> str:
    """Return SQL for the rounded mean close, given an ``OVER`` or ``FILTER`` clause."""
    return hundredths_sql(
        f"sum({cents_sql('close')}) {clause}",
        f"count(close) {clause}",
        "DECIMAL(12, 2)",
    )


def moving_averages_sql(window_spec: str = HISTORY_WINDOW) -> str:
    """Return the select expressions for the 5-, 20- and 60-bar SMAs."""
    frames = {n: f"OVER ({window_spec} ROWS {n - 1} PRECEDING)" for n in (5, 20, 60)}
    return ", ".join(
        f"{mean_close_sql(frame)} AS sma_{n}" for n, frame in frames.items()
    )


def clean_price_sql(price: str) -> str:
    """Return SQL that rounds a double's exact value to cents, or yields null if it is non-finite or out of range."""
    return f"CASE WHEN isfinite({price}) THEN try_cast(printf('%.2f', {price}) AS DECIMAL(12, 2)) END"


def clean_volume_sql(volume: str) -> str:
    """Return SQL that truncates a double to an integer, or yields null if it is non-finite or out of range."""
    return f"try_cast(trunc({volume}) AS BIGINT)"


def unstorable(measure: str) -> str:
    """Return a SQL predicate for a raw measure that is neither null nor NaN but overflows its storage type."""
    cleaned = (
        clean_volume_sql(measure) if measure == "volume" else clean_price_sql(measure)
    )
    return f"({measure} IS NOT NULL AND NOT isnan({measure}) AND {cleaned} IS NULL)"


def latest_quotes_sql(relation: str, partition_by: str = "stock_code") -> str:
    """Return a subquery for the latest bar and previous close in each partition of ``relation``."""
    return f"""(
        SELECT {partition_by}, date AS latest_date, close AS latest_close, volume AS latest_volume,
               lead(close) OVER newest AS prev_close
        FROM {relation} WINDOW newest AS (PARTITION BY {partition_by} ORDER BY date DESC)
        QUALIFY row_number() OVER newest = 1)"""


CHANGE_COLUMNS = f"""{change_amount_sql("latest_close", "prev_close")} AS change_amount,
    {change_percent_sql("latest_close", "prev_close")} AS change_percent"""

CLEAN_MEASURES = f"""{clean_price_sql("open")} AS open, {clean_price_sql("high")} AS high,
    {clean_price_sql("low")} AS low, {clean_price_sql("close")} AS close, {clean_volume_sql("volume")} AS volume"""

ANY_INVALID_MEASURE = " OR ".join(map(unstorable, ALL_MEASURES.split(", ")))

SNAPSHOT_CTE = f"""snapshot AS (
    SELECT code, name, type, latest_date, latest_close, latest_volume, prev_close, {CHANGE_COLUMNS}
    FROM stocks LEFT JOIN {latest_quotes_sql("stock_prices")} ON code = stock_code)"""

RETURNS_CTE = f"""steps AS (
    SELECT *, lag(date) OVER ({HISTORY_WINDOW}) AS prev_date, lag(close) OVER ({HISTORY_WINDOW}) AS prev_close
    FROM stock_prices
), moves AS (
    SELECT *, {change_percent_sql("close", "prev_close")} AS change_percent,
           CASE WHEN close > 0 AND prev_close > 0
                THEN {cents_sql("close")} / {cents_sql("prev_close")} - 1 END AS simple_return
    FROM steps)"""

LISTED_CTE = """listed AS (
    SELECT code, name, type FROM listings
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY type = 'index' DESC, entry_id DESC) = 1)"""

FETCHES_CTE = f"""fetch_rows AS (
    SELECT *, error IS NOT NULL OR date IS NULL OR {ANY_INVALID_MEASURE} AS bad
    FROM raw_bars
    WHERE code IN (SELECT code FROM listings)
      AND (date IS NULL OR date::DATE BETWEEN run_at::DATE - 730 AND run_at::DATE)
), fetches AS (
    SELECT run_at, code, count(*) AS delivered, bool_or(bad) AS rejected
    FROM fetch_rows GROUP BY ALL
), accepted AS (
    SELECT run_at, seq, code AS stock_code, date::DATE AS date, {CLEAN_MEASURES}
    FROM fetch_rows JOIN fetches USING (run_at, code) WHERE NOT rejected
), run_bars AS (
    SELECT run_at, stock_code, date, {ALL_MEASURES} FROM accepted
    QUALIFY row_number() OVER (PARTITION BY run_at, stock_code, date ORDER BY seq DESC) = 1
), states AS (
    SELECT * FROM run_bars
    UNION ALL SELECT NULL, stock_code, date, {ALL_MEASURES} FROM stock_prices
), loaded AS (
    SELECT * FROM states
    QUALIFY row_number() OVER (PARTITION BY stock_code, date ORDER BY run_at DESC NULLS LAST) = 1
), runs AS (SELECT DISTINCT run_at FROM raw_bars)"""

REQUESTS_CTE = """ranged AS (
    SELECT DISTINCT *, CASE WHEN days IS NULL THEN 180
                            WHEN regexp_full_match(days, '[0-9]+')
                             AND try_cast(days AS DOUBLE) BETWEEN 30 AND 730
                            THEN try_cast(days AS DOUBLE)::INT END AS days_used
    FROM history_requests
), requests AS (
    SELECT *, CASE WHEN days_used IS NULL THEN 422
                   WHEN code IN (SELECT code FROM stocks) THEN 200 ELSE 404 END AS status
    FROM ranged)"""

FILES_CTE = f"""texts AS (
    SELECT file_id, received_at, code,
           list_filter(regexp_split_to_array(coalesce(body, ''), '\\r?\\n'), lambda l: l <> '') AS lines,
           string_split(lines[1], ',') AS header, greatest(len(lines) - 1, 0) AS line_count
    FROM bar_files
), split_lines AS (
    SELECT file_id, header, generate_subscripts(lines[2:], 1) AS line_no,
           string_split(unnest(lines[2:]), ',') AS fields
    FROM texts
), cells AS (
    SELECT *, fields[list_position(header, 'Date')] AS stamp,
           [fields[list_position(header, h)] FOR h IN ['Open', 'High', 'Low', 'Close', 'Volume']] AS numbers
    FROM split_lines
), parsed AS (
    SELECT file_id, line_no, len(fields) <> len(header) AS bad_line,
           CASE WHEN regexp_full_match(stamp, '\\d{{4}}-\\d\\d-\\d\\d( \\d\\d:\\d\\d:\\d\\d)?') AND stamp >= '0001'
                THEN try_strptime(stamp, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])::DATE END AS date,
           list_bool_or([NOT regexp_full_match(n, '|NaN|[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
                         FOR n IN numbers]) AS bad_number,
           try_cast(numbers[1] AS DOUBLE) AS open, try_cast(numbers[2] AS DOUBLE) AS high,
           try_cast(numbers[3] AS DOUBLE) AS low, try_cast(numbers[4] AS DOUBLE) AS close,
           try_cast(numbers[5] AS DOUBLE) AS volume
    FROM cells
), faults AS (
    SELECT file_id, CASE WHEN bool_or(bad_line) THEN 'bad_line'
                         WHEN bool_or(date IS NULL) THEN 'bad_date'
                         WHEN bool_or(bad_number) THEN 'bad_number'
                         WHEN bool_or({ANY_INVALID_MEASURE}) THEN 'overflow' ELSE 'ok' END AS fault
    FROM parsed GROUP BY file_id
), files AS (
    SELECT file_id, received_at, code, line_count,
           CASE WHEN line_count = 0 THEN 'empty'
                WHEN code NOT IN (SELECT code FROM stocks) THEN 'unknown_code'
                WHEN NOT list_has_all(header, ['Date', 'Open', 'High', 'Low', 'Close', 'Volume'])
                THEN 'missing_column' ELSE fault END AS status
    FROM texts LEFT JOIN faults USING (file_id))"""
