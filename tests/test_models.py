"""Validate fitted models against single-node reference fits, known parameters and held-out bars."""

from datetime import date, timedelta
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from candlemill import schemas
from candlemill.models import anomalies, clusters, forecasts, volatility
from candlemill.models.regression import fit_logistic_regression
from candlemill.operators import indicators, risk, signals
from candlemill.plans import learning, learning_sql
from candlemill.plans.defaults import TRAINING_CUTOFF
from tests import builders
from tests.builders import JAN
from tests.compare import assert_same_rows

KEY = list(schemas.BAR_KEY)


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(KEY, ignore_index=True)


def split_examples(
    data, target_col: str, features_sql: str, min_bars: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the training and test sets, built from bars where ``target_col`` is positive."""
    examples = data.sql(
        f"""SELECT stock_code, date, {features_sql}, {target_col}::DOUBLE AS now, lead({target_col}::DOUBLE) OVER w AS next,
                   coalesce(lead(date) OVER w < DATE '{TRAINING_CUTOFF}', false) AS trains,
                   date >= DATE '{TRAINING_CUTOFF}' AS scored
            FROM stock_prices WHERE {target_col} > 0 WINDOW w AS (PARTITION BY stock_code ORDER BY date)
            QUALIFY row_number() OVER w >= {min_bars} ORDER BY stock_code, date"""
    ).to_pandas()
    return examples[examples.trains], examples[examples.scored].reset_index(drop=True)


def design_matrix(examples: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(examples)), examples.filter(like="x_")])


def descend_log_loss(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Minimize regularized log loss by gradient descent with a fixed Hessian bound: slow, but cannot overshoot."""
    ridge = np.diag([0] + [2 * l2_penalty] * (features.shape[1] - 1))
    preconditioner = np.linalg.inv(features.T @ features / (4 * len(features)) + ridge)
    weights = np.zeros(features.shape[1])
    while True:
        gradient = (
            features.T
            @ (1 / (1 + np.exp(-features @ weights)) - labels)
            / len(features)
            + ridge @ weights
        )
        if np.abs(gradient).max() < 1e-12:
            return weights
        weights -= preconditioner @ gradient


def test_direction_probabilities_match_reference_fit(spark, data):
    sma_deviations_sql = ", ".join(
        f"least(10, greatest(-10, 100 * close / avg(close) OVER (w ROWS {n - 1} PRECEDING) - 100)) AS x_{n}"
        for n in (5, 20, 60)
    )
    train, test = split_examples(data, "close", sma_deviations_sql, 60)

    actual = to_sorted_pandas(learning.predict_next_direction(spark, data.folder))

    assert actual[KEY].values.tolist() == test[KEY].values.tolist()
    if len(test):
        weights = descend_log_loss(
            design_matrix(train), (train.next > train.now).to_numpy(), 0.001
        )
        assert actual.up_probability.to_numpy() == pytest.approx(
            1 / (1 + np.exp(-design_matrix(test) @ weights)), abs=1e-9
        )
        assert actual.went_up.tolist() == [
            None if np.isnan(b) else b > a for a, b in zip(test.now, test.next)
        ]


def test_logistic_regression_converges_on_separable_classes(spark):
    points = [(-10.0, False)] * 30 + [(9.0, True), (10.0, True)]

    weights = fit_logistic_regression(
        spark.createDataFrame(points, "x double, up boolean"), ["x"], "up", 0.001
    )

    features = np.array([(1, x) for x, _ in points])
    labels = np.array([up for _, up in points])
    assert weights == pytest.approx(descend_log_loss(features, labels, 0.001))


def test_direction_is_not_predicted_from_single_class_training_data(spark):
    rising_prices = builders.prices(spark, {"A": range(1, 120)})

    assert forecasts.predict_next_direction(
        rising_prices, JAN + timedelta(100)
    ).isEmpty()


def test_volume_forecasts_are_as_accurate_as_least_squares_on_held_out_bars(
    spark, data
):
    log_volume_means_sql = ", ".join(
        f"avg(ln(volume)) OVER (w ROWS {n - 1} PRECEDING) AS x_{n}" for n in (1, 5, 20)
    )
    train, test = split_examples(data, "volume", log_volume_means_sql, 20)

    actual = to_sorted_pandas(learning.forecast_volume(spark, data.folder))

    assert actual[KEY].values.tolist() == test[KEY].values.tolist()
    if len(test):
        baseline = (
            design_matrix(test)
            @ np.linalg.lstsq(design_matrix(train), np.log(train.next))[0]
        )
        errors = np.log(actual.predicted_volume) - np.log(
            actual.next_volume
        ), baseline - np.log(test.next)
        assert np.nanmean(errors[0] ** 2) <= 1.0001 * np.nanmean(errors[1] ** 2)


def test_volume_forecast_handles_constant_volume_and_empty_training_set(spark):
    prices = builders.prices(spark, {"A": [1] * 40})

    forecast = forecasts.forecast_volume(prices, JAN + timedelta(30)).collect()

    assert [row.predicted_volume for row in forecast] == pytest.approx([100] * 10)
    assert forecasts.forecast_volume(prices, JAN).isEmpty()


def min_clustering_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(200):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(20):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_clustering_converges_with_cost_near_best_random_restart(spark, data):
    actual = learning.cluster_instruments(spark, data.folder)

    assert_same_rows(actual.drop("cluster"), data.sql(learning_sql.INSTRUMENT_FEATURES))
    pdf = actual.toArrow().to_pandas()
    if len(pdf):
        features = pdf[list(clusters.FEATURES)]
        points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
        assert set(pdf.cluster) == {0, 1, 2, 3}
        centroids = np.array(
            [points[pdf.cluster == cluster].mean(axis=0) for cluster in range(4)]
        )
        assert (
            np.mean(
                ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
                == pdf.cluster
            )
            >= 0.98
        )
        assert (
            (points - centroids[pdf.cluster]) ** 2
        ).sum() <= 1.1 * min_clustering_cost(points)


@pytest.mark.parametrize(
    ("moves", "expected"), [([0, 0.001, 0.002, 50], 4), ([1, 1, 1, 2, 2], 2), ([3], 1)]
)
def test_cluster_count_is_capped_by_distinct_points(spark, moves, expected):
    features = spark.createDataFrame(
        [(float(move), 0.1, 0.5) for move in moves], list(clusters.FEATURES)
    )

    assert (
        len({row.cluster for row in clusters.cluster_instruments(features).collect()})
        == expected
    )


def test_clustering_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(clusters, "_MAX_PASSES", 1)
    features = spark.createDataFrame(
        [(float(move), 0.1, 0.5) for move in range(9)], list(clusters.FEATURES)
    )

    with pytest.raises(ArithmeticError, match="did not settle"):
        clusters.cluster_instruments(features)


def test_volatility_model_recovers_parameters_and_beats_constant_baseline_out_of_sample(
    spark,
):
    rng = np.random.default_rng(2)
    variance = np.full(60, 0.02**2)
    returns = []
    for _ in range(800):
        returns.append(np.sqrt(variance) * rng.normal(size=len(variance)))
        variance = 0.03 * 0.02**2 + 0.13 * returns[-1] ** 2 + 0.84 * variance
    price_paths = 50_000 * np.exp(np.cumsum(returns, axis=0)).T
    prices = builders.prices(
        spark, {f"{n:02}": path[n * 3 :].tolist() for n, path in enumerate(price_paths)}
    )

    fits = (
        volatility.forecast_volatility(prices)
        .toArrow()
        .sort_by("stock_code")
        .to_pandas()
    )

    assert (fits.alpha.median(), fits.beta.median()) == pytest.approx(
        (0.13, 0.84), abs=0.03
    )
    true_vol = np.sqrt(variance)
    assert (
        np.abs(fits.next_volatility - true_vol).mean()
        < np.abs(fits.long_run_volatility - true_vol).mean() / 3
    )


def test_short_histories_are_fitted_from_their_own_returns(spark):
    abs_returns = {
        "CLUSTERED": [0.002] * 20 + [0.08] * 12 + [0.002] * 27,
        "ALTERNATING": [0.002, 0.08] * 29 + [0.002],
    }
    price_paths = {
        code: 50_000 * np.exp(np.cumsum([0, *values] * np.resize([1, 1, -1, -1], 60)))
        for code, values in abs_returns.items()
    }

    fits = volatility.forecast_volatility(
        builders.prices(spark, {code: list(path) for code, path in price_paths.items()})
    )

    alternating, clustered = fits.orderBy("stock_code").collect()
    assert alternating.return_count == clustered.return_count == 59
    assert alternating.alpha < volatility.ALPHA_PRIOR[0] < clustered.alpha


def test_volatility_of_flat_short_and_split_histories(spark):
    closes = {
        "FLAT": [5] * 80,
        "SHORT": [100, None, 0, 101],
        "SPLIT": [100, 100, 20, 20],
        "ONE": [1],
    }

    fits = volatility.forecast_volatility(builders.prices(spark, closes)).collect()

    assert {row.stock_code: row.return_count for row in fits} == {
        "FLAT": 79,
        "SHORT": 1,
        "SPLIT": 2,
    }
    volatilities = {row.stock_code: row.next_volatility for row in fits}
    assert volatilities == pytest.approx({"FLAT": 0, "SHORT": np.log(1.01), "SPLIT": 0})


def test_injected_anomalies_get_highest_scores(spark):
    # Synthetic anomalies: each passes every rule-based check but is an outlier for its instrument.
    injected = {
        ("0", 50): ([1.15, 1.15, 1.15, 1.15, 1], "gap"),
        ("1", 60): ([1, 1.25, 1, 1, 1], "range"),
        ("5", 70): ([1, 1, 1, 1, 1000], "volume"),
    }
    rng, bars = np.random.default_rng(4), []
    for instrument in range(12):
        code = str(instrument)
        noise = 0.003 * (1 + instrument)
        close = 10_000.0
        for day in range(150):
            open_ = close * np.exp(noise * rng.normal() / 2)
            close = open_ * np.exp(noise * rng.normal())
            high_factor, low_factor = np.exp(noise * np.abs(rng.normal(size=2)))
            ohlcv = [
                open_,
                max(open_, close) * high_factor,
                min(open_, close) / low_factor,
                close,
                rng.lognormal(9, 0.4),
            ]
            *prices, volume = np.multiply(ohlcv, injected.get((code, day), [1])[0])
            bars.append(
                (
                    len(bars),
                    code,
                    JAN + timedelta(day),
                    *map(builders.price, prices),
                    int(volume),
                    None,
                )
            )

    scores = (
        anomalies.score_bars(builders.make_df(spark, schemas.STOCK_PRICES_SCHEMA, bars))
        .toArrow()
        .to_pandas()
    )

    top_anomalies = scores.nlargest(len(injected), "anomaly_score")
    assert {
        (row.stock_code, (row.date - JAN).days) for row in top_anomalies.itertuples()
    } == set(injected)
    assert set(top_anomalies.cause) >= {"gap", "volume"}
    assert 1 < scores.anomaly_score.median() < 3


def test_all_anomaly_scores_and_volatility_forecasts_are_finite(spark, data):
    scores = learning.score_bar_anomalies(spark, data.folder)
    fits = learning.forecast_volatility(spark, data.folder)

    finite_scores = scores.where(
        "anomaly_score BETWEEN 0 AND 1e300 AND cause IS NOT NULL"
    )
    assert_same_rows(
        finite_scores.select(*KEY),
        data.sql("SELECT stock_code, date FROM stock_prices"),
    )
    assert fits.where(
        "(expected_move BETWEEN 0 AND close AND alpha + beta < 1) IS NOT TRUE"
    ).isEmpty()


def test_exponential_smoothing_preserves_state_across_blocks_of_long_history(spark):
    closes = pd.Series(np.round(np.random.default_rng(6).uniform(1, 9e9, 20_000), 2))
    prices = builders.prices(spark, {"A": closes.tolist()}, first_day=date(1960, 1, 1))

    actual_macd = to_sorted_pandas(indicators.compute_macd(prices))
    actual_rsi = to_sorted_pandas(indicators.compute_rsi(prices))

    macd = (
        closes.ewm(span=12, adjust=False).mean()
        - closes.ewm(span=26, adjust=False).mean()
    )
    assert actual_macd.ema_26.to_numpy() == pytest.approx(
        closes.ewm(span=26, adjust=False).mean(), rel=1e-12
    )
    assert actual_macd.macd_signal.to_numpy() == pytest.approx(
        macd.ewm(span=9, adjust=False).mean(), abs=1e-3
    )
    changes = pd.DataFrame(
        {"gain": closes.diff().clip(lower=0), "loss": -closes.diff().clip(upper=0)}
    )
    changes.loc[14] = changes[1:15].mean()
    smoothed = changes[14:].ewm(alpha=1 / 14, adjust=False).mean()
    assert actual_rsi.rsi.to_numpy() == pytest.approx(
        (100 * smoothed.gain / smoothed.sum(axis=1)).to_numpy(), rel=1e-12
    )


def test_backtest_executes_signal_at_next_close(spark):
    prices = builders.prices(
        spark, {"A": [10, 11, 20, 30, 15, 12, 50], "SHORT": [1, 2]}
    )

    (result,) = signals.backtest_trend_strategy(
        prices, lengths=(1, 2), cost=0.1
    ).collect()

    assert result == ("A", "1_2", 2, 3, pytest.approx(12 / 20 * 0.9**2), 2.5)


def test_value_at_risk_ranks_tied_losses_separately_and_compares_exactly(spark):
    ties = np.random.default_rng(7).integers(1, 5, 80).tolist()
    # Each loss exceeds the previous one by an amount too small to resolve in double precision.
    near_ties = [
        close
        for n in range(12)
        for close in ((2 * (4 * 10**11 - n) + 1) / 100, (4 * 10**11 - n) / 100)
    ]

    actual = (
        risk.compute_value_at_risk(
            builders.prices(spark, {"A": ties, "B": near_ties}), window=7
        )
        .orderBy(*KEY)
        .collect()
    )

    expected = []
    for closes in ties, near_ties:
        losses = [
            1 - Fraction(round(100 * close), round(100 * prev_close))
            for prev_close, close in pairwise(closes)
        ]
        for day in range(7, len(losses)):
            tail_losses = sorted(losses[day - 7 : day])[-3:]
            expected.append(
                (
                    *map(float, (losses[day], tail_losses[0], sum(tail_losses) / 3)),
                    losses[day] > tail_losses[0],
                )
            )
    assert [row[2:] for row in actual] == [pytest.approx(row) for row in expected]
