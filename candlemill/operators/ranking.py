"""Distributed row numbering and ranking for groups of any size.

``row_number()`` over a window sorts each group in a single task. These operators range partition the rows instead, so
that partitions are sorted and counted in parallel and only the per-partition counts need to be combined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.time import cumulative_window
from candlemill.operators.joins import skew_join
from candlemill.scratch import freeze


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    group_by: Sequence[str] = (),
    output_column: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each ``group_by`` group, ordered by ``order_by``.

    ``order_by`` must leave no ties, and the ``group_by`` columns must not be null. The sorted rows are materialized
    because range partition boundaries are sampled and could change on recomputation.
    """
    sorted_df = freeze(
        df.orderBy(*group_by, *order_by).selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        )
    )
    partition_stats = sorted_df.groupBy(*group_by, "_slice").agg(
        F.expr("count(*) AS _size"), F.expr("max(_row) AS _last_row")
    )
    last_position = F.sum("_size").over(
        cumulative_window(Window.partitionBy(*group_by).orderBy("_slice"))
    )
    offsets = partition_stats.select(
        *group_by, "_slice", (last_position - F.col("_last_row")).alias("_shift")
    )
    # Ungrouped data has one offset per partition, so broadcast it. With groups, let Spark decide from the actual size.
    numbered = sorted_df.join(
        freeze(offsets) if group_by else F.broadcast(offsets), [*group_by, "_slice"]
    )
    return numbered.select(*df.columns, F.expr("_row + _shift").alias(output_column))


def rank_descending(
    df: DataFrame,
    value_column: str,
    group_by: Sequence[str],
    row_key: str,
    output_column: str,
) -> DataFrame:
    """Rank rows within each group by descending ``value_column``. Ties share a rank, as with SQL ``rank()``.

    ``row_key`` must uniquely identify each row within its group.
    """
    numbered = number_rows(df, [F.desc(value_column), row_key], group_by, "_position")
    join_keys = [*group_by, value_column]
    ranks = numbered.groupBy(*join_keys).agg(F.min("_position").alias(output_column))
    return skew_join(numbered, ranks, join_keys).select(*df.columns, output_column)
