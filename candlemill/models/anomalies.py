"""Unsupervised anomaly scoring for price bars.

Each feature is first standardized by its instrument's median and interquartile range, which are robust to outliers.
The score is the Mahalanobis distance of these z-scores under their market-wide covariance. A large move with a wide
range on heavy volume therefore scores lower than the same move without them. A missing feature adds a penalty that
is larger the more rarely that feature is null.
"""

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.time import date_asc_window
from candlemill.models.regression import linear_predictor_sql, compute_second_moments
from candlemill.schemas import BAR_KEY, MEASURE_COLUMNS
from candlemill.scratch import freeze

# Feature expressions over a bar's log-transformed measures and its log reference close (base).
FEATURES = {
    "move": "close - base",
    "gap": "open - base",
    "range": "high - low",
    "offset": "(open + close - high - low) / 2",
    "volume": "volume",
}

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_MIN_SPREAD = 1e-4

# Weight of the prior, in bars, when shrinking an instrument's scale toward the market-wide scale.
_PRIOR_BARS = 20

# Z-scores are clipped to this many standard deviations when estimating the covariance.
_TRAINING_OUTLIER_LIMIT = 4
_RIDGE = 0.05


def score_bars(prices: DataFrame) -> DataFrame:
    """Compute each bar's ``anomaly_score`` (about 2 for a normal bar) and its top contributing feature, ``cause``."""
    scaled = _standardize(freeze(_compute_deviations(prices)))
    z_columns = [f"z_{feature}" for feature in FEATURES]
    terms = [
        f"pow({linear_predictor_sql(np.append(0, row), z_columns)}, 2)"
        for row in _fit_whitening_matrix(scaled, z_columns)
    ]
    terms += [f"absent_{feature}" for feature in FEATURES]
    contributions = {
        feature: f"z_{feature} * z_{feature} + absent_{feature}" for feature in FEATURES
    }
    when_clauses = " ".join(
        f"WHEN {contributions[feature]} THEN IF({feature} IS NULL, 'no_{feature}', '{feature}')"
        for feature in FEATURES
    )
    return scaled.withColumn(
        "largest", F.greatest(*map(F.expr, contributions.values()))
    ).selectExpr(
        *BAR_KEY,
        f"sqrt({' + '.join(terms)}) AS anomaly_score",
        f"CASE largest {when_clauses} END AS cause",
    )


def _fit_whitening_matrix(scaled: DataFrame, z_columns: list[str]) -> np.ndarray:
    """Fit a matrix that decorrelates the features of normal bars and scales them to unit variance."""
    clipped = [
        f"greatest(least({column}, {_TRAINING_OUTLIER_LIMIT}), -{_TRAINING_OUTLIER_LIMIT})"
        for column in z_columns
    ]
    covariance = compute_second_moments(scaled, clipped)
    if covariance is None:
        return np.eye(len(z_columns))
    return np.linalg.inv(
        np.linalg.cholesky(covariance + _RIDGE * np.eye(len(z_columns)))
    )


def _compute_deviations(prices: DataFrame) -> DataFrame:
    """Center each feature on its instrument's median and add the instrument's IQR-based scale.

    The reference close is whichever of the previous two is nearer to the current close, so that a bad price does not
    also flag the valid bar after it.
    """
    date_window = date_asc_window()
    instrument_window = Window.partitionBy("stock_code")
    base_sql = (
        "IF(last IS NULL OR abs(close - earlier) < abs(close - last), earlier, last)"
    )
    return (
        prices.selectExpr(
            *BAR_KEY, *[f"ln({name}) AS {name}" for name in MEASURE_COLUMNS]
        )
        .withColumns(
            {
                "last": F.lag("close").over(date_window),
                "earlier": F.lag("close", 2).over(date_window),
            }
        )
        .withColumn("base", F.expr(base_sql))
        .selectExpr(
            *BAR_KEY, *[f"{expr} AS {feature}" for feature, expr in FEATURES.items()]
        )
        .withColumns(
            {
                f"{feature}_q": F.expr(
                    f"percentile({feature}, array(0.25, 0.5, 0.75))"
                ).over(instrument_window)
                for feature in FEATURES
            }
            | {"bars": F.count("*").over(instrument_window)}
        )
        .selectExpr(
            *BAR_KEY,
            "bars",
            *[f"{feature} - {feature}_q[1] AS {feature}" for feature in FEATURES],
            *[
                f"({feature}_q[2] - {feature}_q[0]) / {_NORMAL_IQR} AS spread_{feature}"
                for feature in FEATURES
            ],
        )
    )


def _standardize(deviations: DataFrame) -> DataFrame:
    """Add each feature's robust z-score, ``z_<feature>``, and missing-value penalty, ``absent_<feature>``."""
    market_stats = deviations.selectExpr(
        *[
            f"array(exp(avg(ln(spread_{feature}))), avg(double({feature} IS NULL)))"
            for feature in FEATURES
        ]
    ).first()
    columns = {}
    for feature, (market_scale, null_rate) in zip(FEATURES, market_stats):
        prior = _PRIOR_BARS * max(market_scale or 0.0, _MIN_SPREAD)
        scale_sql = f"(bars * spread_{feature} + {prior!r}D) / (bars + {_PRIOR_BARS})"
        null_penalty = -2 * math.log(null_rate or 1)
        columns[f"z_{feature}"] = F.expr(f"coalesce({feature} / ({scale_sql}), 0)")
        columns[f"absent_{feature}"] = F.expr(
            f"IF({feature} IS NULL, {null_penalty!r}D, 0)"
        )
    return deviations.withColumns(columns)
