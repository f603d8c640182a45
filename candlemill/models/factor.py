"""Extract the leading market factor: the first principal component of all instruments' daily returns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.models.series import ReturnSeries, to_matrix, dot


def compute_leading_factor(series: ReturnSeries) -> DataFrame:
    """Compute each instrument's ``loading`` (its correlation with the factor) and the ``explained_share`` of variance.

    The factor is the top eigenvector of the day-by-day Gram matrix, whose size depends only on the calendar.
    Its sign is chosen so that the sum of the loadings is non-negative.
    """
    if series.rows.isEmpty():
        return series.rows.selectExpr(
            "stock_code", "0D AS loading", "0D AS explained_share"
        )
    gram_matrix, daily_sums = _sum_outer_products(series)
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    factor = (
        eigenvectors[:, -1]
        if daily_sums @ eigenvectors[:, -1] >= 0
        else -eigenvectors[:, -1]
    )
    factor_sql = f"array({', '.join(f'{weight!r}D' for weight in factor.tolist())})"
    return series.rows.select(
        "stock_code",
        dot("series", factor_sql).alias("loading"),
        F.lit(float(eigenvalues[-1] / np.trace(gram_matrix))).alias("explained_share"),
    )


def _sum_outer_products(series: ReturnSeries) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix (the sum of each series' outer product with itself) and the sum of all series."""
    days = series.days

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((days + 1, days))
        for batch in batches:
            matrix = to_matrix(batch["series"], days)
            sums += np.vstack([matrix.T @ matrix, matrix.sum(axis=0)])
        yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    partial_sums = series.rows.select("series").mapInArrow(
        sum_partition, "cell bigint, part double"
    )
    cell_totals = (
        partial_sums.groupBy("cell")
        .agg(F.expr("sum(part) AS total"))
        .toArrow()
        .sort_by("cell")
    )
    sums = cell_totals["total"].to_numpy().reshape(days + 1, days)
    return sums[:-1], sums[-1]
