"""Next-bar forecasts from models pooled across all instruments.

Each model is trained only on examples whose next bar is dated before ``cutoff``, and scores bars on or after
``cutoff``. This avoids look-ahead bias: no forecast uses data later than its own bar.
"""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.money import to_cents
from candlemill.functions.time import trailing_window, date_asc_window
from candlemill.models.regression import (
    fit_least_squares,
    linear_predictor_sql,
    sigmoid_sql,
    fit_logistic_regression,
)
from candlemill.operators.history import SMA_LENGTHS, with_trailing_sums
from candlemill.schemas import BAR_KEY
from candlemill.scratch import freeze

MAX_DEVIATION_PERCENT = 10
VOLUME_WINDOWS = (1, 5, 20)


def _train_test_split(examples: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split into training and test sets at ``cutoff``, materializing first so window functions run only once."""
    examples = freeze(examples)
    return examples.filter(f"next_date < DATE '{cutoff}'"), examples.filter(
        f"date >= DATE '{cutoff}'"
    )


def predict_next_direction(
    prices: DataFrame, cutoff: date, penalty: float = 0.001
) -> DataFrame:
    """Return the predicted probability that each bar's next positive close is higher, with the actual outcome.

    Uses logistic regression on the close's percentage deviation from each moving average.
    """
    date_window = date_asc_window()
    sma_deviations = {
        f"stretch_{n}": F.expr(
            f"greatest(least(100 * (cents * {n} - cents_{n}) / cents_{n}, {MAX_DEVIATION_PERCENT}),"
            f" -{MAX_DEVIATION_PERCENT})"
        )
        for n in SMA_LENGTHS
    }
    examples = (
        with_trailing_sums(
            prices.filter("close > 0"), {"cents": to_cents("close")}, SMA_LENGTHS
        )
        .withColumns(
            {
                "cents": to_cents("close"),
                "next_date": F.lead("date").over(date_window),
                "went_up": F.lead("close").over(date_window) > F.col("close"),
            }
        )
        .filter(f"position >= {max(SMA_LENGTHS)}")
        .withColumns(sma_deviations)
        .select(*BAR_KEY, "next_date", "went_up", *sma_deviations)
    )
    train_df, test_df = _train_test_split(examples, cutoff)
    weights = fit_logistic_regression(
        train_df, list(sma_deviations), "went_up", penalty
    )
    if weights is None:
        return test_df.filter("false").selectExpr(
            *BAR_KEY, "went_up", "0D AS up_probability"
        )
    probability_sql = sigmoid_sql(linear_predictor_sql(weights, list(sma_deviations)))
    return test_df.selectExpr(
        *BAR_KEY, "went_up", f"{probability_sql} AS up_probability"
    )


def forecast_volume(prices: DataFrame, cutoff: date) -> DataFrame:
    """Return the forecast of the next positive volume after each bar, with the actual value.

    Uses a heterogeneous autoregressive (HAR) model (Corsi, 2009): log volume is regressed on its own means over the
    last day, week and month.
    """
    date_window = date_asc_window()
    rolling_means = {
        f"mean_{n}": F.avg("log_volume").over(trailing_window(n))
        for n in VOLUME_WINDOWS
    }
    examples = (
        prices.filter("volume > 0")
        .withColumn("log_volume", F.ln("volume"))
        .withColumns(
            {
                **rolling_means,
                "position": F.row_number().over(date_window),
                "next_date": F.lead("date").over(date_window),
                "next_volume": F.lead("volume").over(date_window),
            }
        )
        .filter(f"position >= {max(VOLUME_WINDOWS)}")
        .select(*BAR_KEY, "next_date", "next_volume", *rolling_means)
    )
    train_df, test_df = _train_test_split(examples, cutoff)
    weights = fit_least_squares(train_df, list(rolling_means), "ln(next_volume)")
    if weights is None:
        return test_df.filter("false").selectExpr(
            *BAR_KEY, "next_volume", "0D AS predicted_volume"
        )
    clipped_log_volume = f"least(greatest({linear_predictor_sql(weights, list(rolling_means))}, 0), {math.log(2**63)!r}D)"
    return test_df.selectExpr(
        *BAR_KEY, "next_volume", f"exp({clipped_log_volume}) AS predicted_volume"
    )
