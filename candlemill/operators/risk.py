"""Historical value at risk (VaR), computed from the largest losses in each instrument's trailing year."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions.money import to_cents
from candlemill.functions.time import date_asc_window
from candlemill.operators.partitions import repartition_by_key, estimate_partition_count
from candlemill.operators.snapshot import with_previous_bar
from candlemill.schemas import BAR_KEY


def compute_value_at_risk(
    prices: DataFrame, window: int = 250, tail_size: int = 3
) -> DataFrame:
    """Compute rolling VaR and a ``breached`` flag for each bar that has a ``loss`` and ``window`` prior losses.

    A loss is the fractional decline from the previous close, where both closes are positive. ``value_at_risk`` is the
    smallest of the window's ``tail_size`` largest losses, and ``expected_shortfall`` is their mean. The defaults give
    a 99% VaR.

    Sliding windows are never materialized. Each history is split into blocks of ``window`` rows, so every window is a
    suffix of one block plus a prefix of the next, and running maxima give the largest losses of both. This takes four
    sorts, so the bars are first counted and repartitioned based on that count.
    """
    closes = repartition_by_key(
        prices.select(*BAR_KEY, "close"),
        "stock_code",
        estimate_partition_count(prices.sparkSession, prices.count()),
    )
    # With 26 decimal places, distinct price ratios never round to the same value.
    loss = to_cents("prev_close - close").cast("decimal(12, 0)") / to_cents(
        "prev_close"
    ).cast("decimal(25, 0)")
    losses = (
        with_previous_bar(closes)
        .filter("close > 0 AND prev_close > 0")
        .select(
            *BAR_KEY,
            loss.alias("loss"),
            F.ceil(F.row_number().over(date_asc_window()) / window).alias("block"),
        )
    )
    block_window = Window.partitionBy("stock_code", "block")
    ranks = range(tail_size)
    losses = _with_top_prior_losses(
        losses, "later", block_window.orderBy(F.desc("date")), tail_size
    )
    losses = _with_top_prior_losses(
        losses, "earlier", block_window.orderBy("date"), tail_size
    )
    top_suffix_losses = _merge_top_k(
        [F.col("loss")], [F.col(f"later_{rank}") for rank in ranks]
    )
    prev_block_losses = {
        f"opening_{rank}": F.lag(top_suffix_losses[rank], window).over(
            date_asc_window()
        )
        for rank in ranks
    }
    tail_losses = _merge_top_k(
        [F.col(name) for name in prev_block_losses],
        [F.col(f"earlier_{rank}") for rank in ranks],
    )
    value_at_risk = tail_losses[-1].cast("double")
    return (
        losses.withColumns(prev_block_losses)
        .filter("block > 1")
        .select(
            *BAR_KEY,
            F.col("loss").cast("double"),
            value_at_risk.alias("value_at_risk"),
            (
                value_at_risk
                + sum(
                    tail_loss.cast("double") - value_at_risk
                    for tail_loss in tail_losses
                )
                / tail_size
            ).alias("expected_shortfall"),
            (F.col("loss") > tail_losses[-1]).alias("breached"),
        )
    )


def _with_top_prior_losses(
    losses: DataFrame, column_prefix: str, window_spec: WindowSpec, k: int
) -> DataFrame:
    """Add the ``k`` largest losses preceding each row. The smaller value at each rank is a candidate for the next."""
    candidate = F.col("loss")
    for rank in range(k):
        running_max = F.max(candidate).over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        losses = losses.withColumn(f"{column_prefix}_{rank}", running_max)
        candidate = _least_or_null(F.col("loss"), F.col(f"{column_prefix}_{rank}"))
    return losses


def _merge_top_k(left: list[Column], right: list[Column]) -> list[Column]:
    """Return the ``len(right)`` largest values from two descending lists, which may have trailing nulls."""
    return [
        F.greatest(
            right_value,
            *left[rank : rank + 1],
            *map(_least_or_null, left, reversed(right[:rank])),
        )
        for rank, right_value in enumerate(right)
    ]


def _least_or_null(one: Column, other: Column) -> Column:
    """Return the smaller of two values. Unlike ``least``, return null if either is null."""
    return F.when(one < other, one).when(other <= one, other)
