"""DuckDB reference queries for `candlemill.plans.indicators`."""

from candlemill.plans.common_sql import (
    HISTORY_WINDOW,
    RETURNS_CTE,
    moving_averages_sql,
    cents_sql,
    change_percent_sql,
)
from candlemill.plans.quotes_sql import PRICE_HISTORY

_MOVING_AVERAGES_CTE = f"""averaged AS (
    SELECT stock_code, date, close, {moving_averages_sql()}, row_number() OVER ({HISTORY_WINDOW}) AS n
    FROM stock_prices)"""

_POSITIVE_CLOSES_CTE = f"""priced AS (
    SELECT stock_code, date, close, row_number() OVER ({HISTORY_WINDOW}) AS n
    FROM stock_prices WHERE close > 0)"""


def _crossovers_sql(fast: int, slow: int) -> str:
    return f"""
    SELECT stock_code, date, '{fast}_{slow}' AS pair, sma_{fast} AS fast_sma, sma_{slow} AS slow_sma,
           if(fast_sma > slow_sma, 'golden', 'dead') AS signal
    FROM averaged WHERE n >= {slow} AND fast_sma <> slow_sma
    QUALIFY signal <> lag(signal) OVER ({HISTORY_WINDOW})"""


CROSSOVERS = f"WITH {_MOVING_AVERAGES_CTE} {_crossovers_sql(5, 20)} UNION ALL {_crossovers_sql(20, 60)}"

CROSSOVER_OUTCOMES = f"""
WITH {_MOVING_AVERAGES_CTE}, outcomes AS (
    SELECT signal, (later.n - own.n)::INT AS horizon, later.close / own.close AS ratio
    FROM ({_crossovers_sql(5, 20)}) JOIN averaged own USING (stock_code, date)
    JOIN averaged later USING (stock_code)
    WHERE later.n - own.n IN (5, 20, 60) AND own.close > 0 AND later.close > 0)
SELECT signal, horizon, count(*) AS event_count, count(*) FILTER (ratio > 1) AS up_count,
       avg(ratio) AS mean_ratio, median(ratio) AS median_ratio
FROM outcomes GROUP BY ALL
"""

TRENDS = f"""
WITH newest AS (
    FROM ({PRICE_HISTORY}) QUALIFY position = max(position) OVER (PARTITION BY stock_code))
SELECT code, name, coalesce(position, 0) AS bar_count, date, close, sma_5, sma_20, sma_60,
       CASE WHEN bar_count < 60 OR close IS NULL THEN 'unknown'
            WHEN close > sma_5 AND sma_5 > sma_20 AND sma_20 > sma_60 THEN 'up'
            WHEN close < sma_5 AND sma_5 < sma_20 AND sma_20 < sma_60 THEN 'down'
            ELSE 'mixed' END AS trend
FROM stocks LEFT JOIN newest ON code = stock_code
"""

EXPONENTIAL_AVERAGES = f"""
WITH RECURSIVE {_POSITIVE_CLOSES_CTE}, smoothed AS (
    SELECT stock_code, date, n, close::DOUBLE AS ema_12, close::DOUBLE AS ema_26,
           0::DOUBLE AS macd_signal
    FROM priced WHERE n = 1
    UNION ALL
    SELECT p.stock_code, p.date, p.n, ema_12 + (close - ema_12) * 2 / 13 AS fast,
           ema_26 + (close - ema_26) * 2 / 27 AS slow,
           macd_signal + (fast - slow - macd_signal) * 2 / 10
    FROM smoothed s JOIN priced p ON p.stock_code = s.stock_code AND p.n = s.n + 1)
SELECT * EXCLUDE (n), ema_12 - ema_26 AS macd FROM smoothed
"""

RELATIVE_STRENGTH = f"""
WITH RECURSIVE {_POSITIVE_CLOSES_CTE}, moves AS (
    SELECT *, (close - lag(close) OVER ({HISTORY_WINDOW}))::DOUBLE AS move FROM priced
), smoothed AS (
    SELECT stock_code, max(date) AS date, max(n) AS n,
           avg(greatest(move, 0)) AS gain, avg(greatest(-move, 0)) AS loss
    FROM moves WHERE n BETWEEN 2 AND 15 GROUP BY stock_code HAVING count(*) = 14
    UNION ALL
    SELECT m.stock_code, m.date, m.n,
           (13 * gain + greatest(move, 0)) / 14, (13 * loss + greatest(-move, 0)) / 14
    FROM smoothed s JOIN moves m ON m.stock_code = s.stock_code AND m.n = s.n + 1)
SELECT stock_code, date, if(gain + loss = 0, 50, 100 * gain / (gain + loss)) AS rsi FROM smoothed
"""

VOLATILITY_BANDS = f"""
SELECT stock_code, date, close, avg(close) OVER recent AS middle_band,
       middle_band - 2 * stddev_pop(close) OVER recent AS lower_band,
       middle_band + 2 * stddev_pop(close) OVER recent AS upper_band
FROM stock_prices WINDOW recent AS ({HISTORY_WINDOW} ROWS 19 PRECEDING)
QUALIFY count(*) FILTER (close > 0) OVER recent = 20
"""

VOLUME_SPIKES = f"""
SELECT stock_code, date, volume, avg(volume) OVER earlier AS baseline, volume / baseline AS ratio
FROM stock_prices WINDOW earlier AS ({HISTORY_WINDOW} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 20 AND sum(volume) OVER earlier > 0
    AND volume::HUGEINT * count(volume) OVER earlier >= 3 * sum(volume) OVER earlier
"""

YEARLY_HIGHS_LOWS = f"""
WITH {_POSITIVE_CLOSES_CTE}, records AS (
    SELECT stock_code, own.date, own.close, max(past.close) AS high, min(past.close) AS low,
           first(past.date ORDER BY past.close DESC, past.date DESC) AS high_date,
           first(past.date ORDER BY past.close, past.date DESC) AS low_date
    FROM priced own JOIN priced past USING (stock_code)
    WHERE own.date - past.date BETWEEN 1 AND 365 GROUP BY ALL)
SELECT stock_code, date, if(close > high, 'high', 'low') AS side, close,
       if(close > high, high, low) AS prior_extreme, if(close > high, high_date, low_date) AS prior_date
FROM records r
WHERE (close > high OR close < low)
  AND date - 365 >= (SELECT min(date) FROM priced p WHERE p.stock_code = r.stock_code)
"""

MAX_DRAWDOWNS = f"""
WITH {_POSITIVE_CLOSES_CTE}, peaked AS (SELECT *, max(close) OVER ({HISTORY_WINDOW}) AS peak FROM priced), troughs AS (
    FROM peaked QUALIFY row_number() OVER (
        PARTITION BY stock_code ORDER BY {cents_sql("close")} * {10**25} // {cents_sql("peak")}, date) = 1)
SELECT stock_code, (-{change_percent_sql("close", "peak")})::DECIMAL(5, 2) AS drawdown_percent,
       (SELECT max(p.date) FROM priced p WHERE t.close < peak AND p.stock_code = t.stock_code
           AND p.date < t.date AND p.close = peak) AS peak_date,
       CASE WHEN close < peak THEN date END AS trough_date,
       (SELECT min(p.date) FROM priced p WHERE t.close < peak AND p.stock_code = t.stock_code
           AND p.date > t.date AND p.close >= peak) AS recovery_date
FROM troughs t
"""

PRICE_STREAKS = f"""
WITH {RETURNS_CTE}, directed AS (
    SELECT *, CASE WHEN simple_return IS NULL THEN NULL WHEN close > prev_close THEN 'up'
                   WHEN close < prev_close THEN 'down' END AS direction
    FROM moves
), islands AS (
    SELECT *, row_number() OVER ({HISTORY_WINDOW})
              - row_number() OVER (PARTITION BY stock_code, direction ORDER BY date) AS island
    FROM directed)
SELECT stock_code, min(date) AS start_date, max(date) AS end_date, direction, count(*) AS bar_count,
       first(prev_close ORDER BY date) AS from_close, last(close ORDER BY date) AS to_close
FROM islands WHERE direction IS NOT NULL GROUP BY stock_code, direction, island HAVING bar_count >= 5
"""

BACKTESTS = f"""
WITH {_POSITIVE_CLOSES_CTE}, signals AS (
    SELECT stock_code, n, close::DOUBLE AS close, unnest(['5_20', '5_60', '20_60']) AS pair,
           n >= 60 AND unnest([sma_5 > sma_20, sma_5 > sma_60, sma_20 > sma_60]) AS signal
    FROM (SELECT *, {moving_averages_sql()} FROM priced)
), trading AS (
    SELECT *, lag(signal) OVER own AS holds, lag(signal, 2) OVER own AS held, close / lag(close) OVER own AS growth
    FROM signals WINDOW own AS (PARTITION BY stock_code, pair ORDER BY n) QUALIFY n > 60)
SELECT stock_code, pair, count(*) FILTER (holds <> held) AS trade_count, count(*) FILTER (held) AS bars_held,
       product(if(held, growth, 1) * if(holds <> held, 0.999, 1)) AS final_equity,
       arg_max(close, n) / arg_min(close, n) AS hold_equity
FROM trading GROUP BY ALL
"""

VALUES_AT_RISK = f"""
WITH {RETURNS_CTE}, losses AS (
    SELECT stock_code, date, {cents_sql("prev_close - close")} / {cents_sql("prev_close")} AS loss,
           {cents_sql("prev_close - close")} * {10**25} // {cents_sql("prev_close")} AS exact
    FROM steps WHERE close > 0 AND prev_close > 0
), windows AS (
    SELECT *, max(loss, 3) OVER year AS worst, max(exact, 3) OVER year AS worst_exact
    FROM losses WINDOW year AS ({HISTORY_WINDOW} ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING) QUALIFY count(*) OVER year = 250)
SELECT stock_code, date, loss, worst[3] AS value_at_risk, list_avg(worst) AS expected_shortfall,
       exact > worst_exact[3] AS breached
FROM windows
"""
