"""Queries that fit models on the stored bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.models import (
    anomalies,
    clusters,
    comovement,
    factor,
    forecasts,
    volatility,
)
from candlemill.models.series import build_return_series
from candlemill.plans.defaults import SERIES_START, TRAINING_CUTOFF
from candlemill.sources.inputs import read_table


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_prices")


def approx_correlated_pairs(
    spark: SparkSession, data_dir: str, since: date = SERIES_START
) -> DataFrame:
    """Find instrument pairs with a daily return correlation of at least 0.9. The approximate search may miss a few."""
    return comovement.correlated_pairs(
        build_return_series(_read_prices(spark, data_dir), since)
    )


def comovement_groups(
    spark: SparkSession, data_dir: str, since: date = SERIES_START
) -> DataFrame:
    """Group highly correlated instruments into connected components."""
    return comovement.comovement_groups(
        build_return_series(_read_prices(spark, data_dir), since)
    )


def leading_market_factor(
    spark: SparkSession, data_dir: str, since: date = SERIES_START
) -> DataFrame:
    """Compute each instrument's loading on the factor that explains the most variance in returns."""
    return factor.compute_leading_factor(
        build_return_series(_read_prices(spark, data_dir), since)
    )


def predict_next_direction(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that the next close is higher, for each bar on or after the cutoff."""
    return forecasts.predict_next_direction(_read_prices(spark, data_dir), cutoff)


def forecast_volume(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast the next bar's volume for each bar on or after the cutoff."""
    return forecasts.forecast_volume(_read_prices(spark, data_dir), cutoff)


def forecast_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each instrument's next-bar volatility."""
    return volatility.forecast_volatility(_read_prices(spark, data_dir))


def cluster_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group instruments into four clusters by volatility, trading activity and returns."""
    return clusters.cluster_instruments(
        clusters.compute_instrument_features(_read_prices(spark, data_dir))
    )


def score_bar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's anomaly score and identify the feature that drives it."""
    return anomalies.score_bars(_read_prices(spark, data_dir))
