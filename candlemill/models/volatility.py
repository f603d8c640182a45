"""A GARCH(1, 1) model of each instrument's time-varying volatility (Bollerslev, 1986).

The next day's variance is a weighted sum of the current squared return (``alpha``), the current variance (``beta``) and
the instrument's long-run variance (``1 - alpha - beta``). All histories, regardless of length, are fitted by maximum a
posteriori (MAP) estimation under a weak prior.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.money import change_exceeds_percent, price_ratio
from candlemill.operators.quality import DAILY_LIMIT_PERCENT
from candlemill.operators.snapshot import with_previous_bar

# Grid search values for alpha and for persistence (alpha + beta).
ALPHA_GRID = (0.01, 0.02, 0.04, 0.06, 0.08, 0.1, 0.13, 0.16, 0.2, 0.3)
PERSISTENCE_GRID = (0.5, 0.7, 0.8, 0.85, 0.9, 0.93, 0.95, 0.97, 0.98, 0.99)

# Log-normal priors for alpha and 1 - alpha - beta, as (median, log-scale standard deviation).
ALPHA_PRIOR = (0.08, 0.7)
DECAY_PRIOR = (0.05, 1.0)

_INSTRUMENTS_PER_BATCH = 256
_FITTED_COLUMNS = ("alpha", "beta", "long_run_volatility", "next_volatility")


def forecast_volatility(prices: DataFrame) -> DataFrame:
    """Fit a model for each instrument with at least one return and forecast volatility after its last positive close.

    Volatilities are standard deviations of daily log returns. ``expected_move`` is the expected absolute next change,
    in price units. Moves beyond the daily limit are treated as splits or data errors and excluded from the fit.
    """
    within_limit = ~change_exceeds_percent(DAILY_LIMIT_PERCENT, "close", "prev_close")
    collect_returns_sql = (
        "collect_list(struct(date, log_return)) FILTER (WHERE log_return IS NOT NULL)"
    )
    histories = (
        with_previous_bar(prices.filter("close > 0"))
        .withColumn(
            "log_return", F.when(within_limit, F.ln(price_ratio("close", "prev_close")))
        )
        .groupBy("stock_code")
        .agg(
            F.expr("max(date) AS date"),
            F.expr("max_by(close, date) AS close"),
            F.expr("count(log_return) AS return_count"),
            F.expr(f"sort_array({collect_returns_sql}).log_return AS returns"),
        )
        .filter("return_count > 0")
    )
    schema = ", ".join(
        [
            histories.drop("returns").schema.toDDL(),
            *[f"{name} double" for name in _FITTED_COLUMNS],
        ]
    )
    return histories.mapInArrow(_fit_batches, schema).withColumn(
        "expected_move", F.expr("double(close) * next_volatility * sqrt(2 / pi())")
    )


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit histories of similar length together, in chunks small enough for the CPU cache."""
    for batch in batches:
        length_order = np.argsort(batch["return_count"].to_numpy())
        for start in range(0, len(batch), _INSTRUMENTS_PER_BATCH):
            chunk = batch.take(length_order[start : start + _INSTRUMENTS_PER_BATCH])
            counts = chunk["return_count"].to_numpy()
            squared_returns = np.full((len(chunk), counts.max()), np.nan)
            squared_returns[np.arange(counts.max()) < counts[:, None]] = (
                chunk["returns"].flatten().to_numpy() ** 2
            )
            passthrough = chunk.drop_columns("returns")
            yield pa.record_batch(
                [*passthrough.columns, *_fit_garch(squared_returns)],
                [*passthrough.column_names, *_FITTED_COLUMNS],
            )


def _fit_garch(squared_returns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Grid-search the MAP estimate for each row of NaN-padded squared returns and return its `_FITTED_COLUMNS`."""
    grid = [
        (alpha, persistence - alpha)
        for alpha in ALPHA_GRID
        for persistence in PERSISTENCE_GRID
    ]
    alpha, beta = np.round(grid, 2).T
    long_run_variance = np.nanmean(squared_returns, axis=1)
    shocks = (
        squared_returns / np.where(long_run_variance > 0, long_run_variance, 1)[:, None]
    )
    variance = np.ones((len(squared_returns), len(alpha)))
    deviance = np.zeros_like(variance)
    for shock in shocks.T[:, :, None]:
        is_observed = ~np.isnan(shock)
        deviance += np.where(is_observed, np.log(variance) + shock / variance, 0)
        variance = np.where(
            is_observed, 1 - alpha - beta + alpha * shock + beta * variance, variance
        )
    for values, (median, sigma) in (alpha, ALPHA_PRIOR), (
        1 - alpha - beta,
        DECAY_PRIOR,
    ):
        deviance += (np.log(values / median) / sigma) ** 2
    best_idx = deviance.argmin(axis=1)
    next_variance = (
        variance[np.arange(len(squared_returns)), best_idx] * long_run_variance
    )
    return (
        alpha[best_idx],
        beta[best_idx],
        np.sqrt(long_run_variance),
        np.sqrt(next_variance),
    )
