"""Dry-run reconciliation: compute the effects of a load without modifying the store.

Each function takes the stored prices and the result of `candlemill.operators.fetches.get_accepted_bars`.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.money import change_percent, change_exceeds_percent
from candlemill.functions.time import (
    date_asc_window,
    cumulative_window,
    timestamp_ntz_array,
)
from candlemill.operators.partitions import repartition_by_key
from candlemill.operators.snapshot import get_latest_bars
from candlemill.schemas import BAR_KEY, MEASURE_COLUMNS


def union_bar_states(
    prices: DataFrame, accepted: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Union each bar's stored state (null ``run_at``) with its incoming state from each run.

    The accepted bars are already partitioned by instrument into ``num_partitions``. The stored bars are co-partitioned
    with them, so grouping the union by instrument or by bar needs no further shuffle.
    """
    stored = prices.selectExpr(
        *BAR_KEY, *MEASURE_COLUMNS, "CAST(NULL AS TIMESTAMP_NTZ) AS run_at"
    )
    return accepted.selectExpr(*stored.columns).union(
        repartition_by_key(stored, "stock_code", num_partitions)
    )


def compare_before_and_after_load(prices: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return every bar with its post-load measures and its pre-load measures (``old_*``).

    The ``stored`` and ``delivered`` flags indicate which inputs contain the bar.
    """
    version_order = "coalesce(run_at, TIMESTAMP_NTZ '0001-01-01')"
    return (
        union_bar_states(prices, accepted)
        .groupBy(*BAR_KEY)
        .agg(
            F.expr("bool_or(run_at IS NULL) AS stored"),
            F.expr("bool_or(run_at IS NOT NULL) AS delivered"),
            *[
                F.expr(f"max_by({name}, {version_order}) AS {name}")
                for name in MEASURE_COLUMNS
            ],
            *[
                F.expr(f"max(IF(run_at IS NULL, {name}, NULL)) AS old_{name}")
                for name in MEASURE_COLUMNS
            ],
        )
    )


def find_price_changes(prices: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the bars that the load would insert or update, ignoring changes reverted within the same load."""
    measures_match = " AND ".join(f"{name} <=> old_{name}" for name in MEASURE_COLUMNS)
    return (
        compare_before_and_after_load(prices, accepted)
        .filter(f"NOT (stored AND {measures_match})")
        .selectExpr(
            *BAR_KEY,
            "IF(stored, 'update', 'insert') AS change_type",
            *MEASURE_COLUMNS,
            "old_close",
            "old_volume",
        )
    )


def get_changed_histories(prices: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the full post-load close history of each instrument with a new bar or an updated close."""
    has_changes = F.bool_or(F.expr("NOT (stored AND close <=> old_close)"))
    return (
        compare_before_and_after_load(prices, accepted)
        .withColumn("altered", has_changes.over(Window.partitionBy("stock_code")))
        .filter("altered")
        .select(*BAR_KEY, "close")
    )


def build_revision_history(
    prices: DataFrame, accepted: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each bar, using run timestamps for ``valid_from`` and ``valid_to``."""
    revision_window = Window.partitionBy(*BAR_KEY).orderBy(F.asc_nulls_first("run_at"))
    measures = F.struct(*MEASURE_COLUMNS)
    return (
        union_bar_states(prices, accepted, num_partitions)
        .withColumn(
            "repeated", measures.eqNullSafe(F.lag(measures).over(revision_window))
        )
        .filter("NOT repeated")
        .select(
            *BAR_KEY,
            F.row_number().over(revision_window).alias("version"),
            *MEASURE_COLUMNS,
            F.expr("run_at AS valid_from"),
            F.lead("run_at").over(revision_window).alias("valid_to"),
        )
    )


def get_quotes_as_of_runs(
    prices: DataFrame, accepted: DataFrame, run_times: Collection[datetime]
) -> DataFrame:
    """Return each instrument's point-in-time quote after each run in ``run_times``.

    A bar can be among an instrument's latest two only if it is among the latest two in its source (the store or a
    fetch). Only those versions are exploded across the runs for which they are valid.
    """
    revision_window = Window.partitionBy(*BAR_KEY).orderBy(F.asc_nulls_first("run_at"))
    is_valid_at_run = "(run_at IS NULL OR run >= run_at) AND (replaced_at IS NULL OR run < replaced_at)"
    bars_by_run = (
        get_latest_bars(
            union_bar_states(get_latest_bars(prices, 2), accepted), 2, "run_at"
        )
        .withColumns(
            {
                "replaced_at": F.lead("run_at").over(revision_window),
                "runs": timestamp_ntz_array(run_times),
            }
        )
        .selectExpr(
            *BAR_KEY,
            "close",
            f"explode(filter(runs, run -> {is_valid_at_run})) AS run_at",
        )
    )
    return (
        get_latest_bars(bars_by_run, 2, "run_at")
        .groupBy("run_at", "stock_code")
        .agg(
            F.expr("max(date) AS latest_date"),
            F.expr("max(close) FILTER (WHERE recency = 1) AS latest_close"),
            F.expr("max(close) FILTER (WHERE recency = 2) AS prev_close"),
        )
        .withColumn("change_percent", change_percent("latest_close", "prev_close"))
    )


def find_withdrawn_bars(prices: DataFrame, accepted: DataFrame) -> DataFrame:
    """Find stored bars that fall within an accepted fetch's date range but are missing from all accepted fetches.

    Each fetch contributes +1 on its first date and -1 on its last. A running sum over an instrument's dates then gives
    the number of fetches covering each bar, avoiding a range join.
    """
    fetch_window = Window.partitionBy("stock_code", "run_at")
    return (
        union_bar_states(prices, accepted)
        .withColumns(
            {
                "first_day": F.min("date").over(fetch_window),
                "last_day": F.max("date").over(fetch_window),
            }
        )
        .withColumn("opened", F.expr("int(date = first_day) - int(date = last_day)"))
        .groupBy(*BAR_KEY)
        .agg(
            F.expr("count(run_at) AS deliveries"),
            F.expr("sum(opened) FILTER (WHERE run_at IS NOT NULL) AS opened"),
            F.expr("max(close) AS close"),
        )
        .withColumn(
            "covering_fetches",
            F.sum("opened").over(cumulative_window(date_asc_window())),
        )
        .filter("deliveries = 0 AND covering_fetches > 0")
        .select(*BAR_KEY, "close", "covering_fetches")
    )


def find_restated_histories(
    prices: DataFrame,
    accepted: DataFrame,
    tolerance_percent: int = 1,
    min_bars: int = 20,
) -> DataFrame:
    """Find instruments whose closes the provider has adjusted, for example after a stock split.

    ``factor`` is the ratio of new closes to old closes. ``older_bars`` counts the stored bars that predate the first
    incoming bar and therefore remain unadjusted.
    """
    first_delivered = F.min(F.expr("IF(delivered, date, NULL)"))
    return (
        compare_before_and_after_load(prices, accepted)
        .withColumns(
            {
                "first_delivered": first_delivered.over(
                    Window.partitionBy("stock_code")
                ),
                "restated": change_exceeds_percent(
                    tolerance_percent, "close", "old_close"
                ),
            }
        )
        .groupBy("stock_code")
        .agg(
            F.expr(
                "count_if(delivered AND close > 0 AND old_close > 0) AS compared_bars"
            ),
            F.expr("count_if(restated) AS restated_bars"),
            F.expr(
                "double(sum(close) FILTER (WHERE restated))"
                " / double(sum(old_close) FILTER (WHERE restated)) AS factor"
            ),
            F.expr("count_if(date < first_delivered) AS older_bars"),
        )
        .filter(f"restated_bars >= {min_bars}")
    )
