"""Represent each instrument's daily returns as a vector aligned to the market calendar."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.operators.calendar import list_market_days
from candlemill.operators.history import get_closes_since
from candlemill.operators.snapshot import with_returns
from candlemill.scratch import freeze


@dataclass(frozen=True)
class ReturnSeries:
    """Rows of ``stock_code`` and ``series``, an array of length ``days`` with one value per market day.

    Each series has zero mean and unit norm, so the dot product of two series is their Pearson correlation.
    """

    rows: DataFrame
    days: int


def build_return_series(
    prices: DataFrame, since: date, min_returns: int = 60
) -> ReturnSeries:
    """Build series from ``since`` onward, excluding constant ones and those with fewer than ``min_returns`` returns.

    Missing returns on market days are filled with 0.
    """
    calendar = np.array(
        list_market_days(prices.filter(f"date >= DATE '{since}'")), "datetime64[D]"
    )
    series_df = (
        with_returns(get_closes_since(prices, since))
        .filter("simple_return IS NOT NULL")
        .groupBy("stock_code")
        .agg(F.expr("collect_list(struct(date, simple_return)) AS returns"))
        .filter(f"size(returns) >= {min_returns}")
        .mapInArrow(
            partial(_standardize, calendar), "stock_code string, series array<double>"
        )
    )
    return ReturnSeries(freeze(series_df), len(calendar))


def dot(left: str, right: str) -> Column:
    """Compute the dot product of two arrays. For two normalized series, this is their correlation."""
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (a, b) -> a + b)"
    )


def to_matrix(series: pa.Array | pa.ChunkedArray, days: int) -> np.ndarray:
    """Convert an Arrow column of series to a matrix with one row per instrument."""
    if isinstance(series, pa.ChunkedArray):
        series = series.combine_chunks()
    return series.flatten().to_numpy().reshape(len(series), days)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _standardize(
    calendar: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dates, returns = batch["returns"].flatten().flatten()
        instrument_idx = batch["returns"].value_parent_indices().to_numpy()
        day_idx = np.searchsorted(calendar, dates.to_numpy(zero_copy_only=False))
        series = np.zeros((len(batch), len(calendar)))
        series[instrument_idx, day_idx] = returns.to_numpy()
        has_variance = np.ptp(series, axis=1) > 0
        centered = series[has_variance] - series[has_variance].mean(
            axis=1, keepdims=True
        )
        normalized = centered / np.linalg.norm(centered, axis=1, keepdims=True)
        yield pa.record_batch(
            {
                "stock_code": batch["stock_code"].filter(has_variance),
                "series": to_list_array(normalized),
            }
        )
