"""Helpers for sizing shuffle partitions by row count.

Adaptive query execution sizes partitions by compressed bytes and never exceeds the session's shuffle partition count.
Bars compress so well that such partitions outgrow task memory once the rows are sorted, widened or replicated.
"""

import math

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000
MIN_ROWS_PER_TASK = 10_000


def estimate_partition_count(spark: SparkSession, rows: int) -> int:
    """Return a partition count targeting at most `ROWS_PER_TASK` rows each, using all cores given enough rows."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        1, math.ceil(rows / ROWS_PER_TASK), min(cores, rows // MIN_ROWS_PER_TASK)
    )


def repartition_by_key(
    rows: DataFrame, key: str, tasks: int | None = None
) -> DataFrame:
    """Hash partition by ``key`` into ``tasks`` partitions or the session default, unless already partitioned that way."""
    # Spark only eliminates a redundant shuffle when there is more than one partition.
    return rows.repartition(max(2, tasks), key) if tasks else rows.repartition(key)
