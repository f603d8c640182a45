"""Document DataFrame helpers shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.operators.joins import broadcast_if_small, shuffle_partitions
from candlemill.scratch import freeze


def select_valid_docs(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols`` from rows with a non-null id. Null text becomes empty."""
    doc_id = F.col("doc_id").cast("long")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.filter(doc_id.isNotNull()).select(
        doc_id.alias("doc_id"), text.alias("text"), *extra_cols
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``num_folds``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def with_struct_fields(df: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add fields of a struct as columns, computing the struct once."""
    temp_col = "_" * (1 + max(map(len, df.columns)))
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: F.col(temp_col)[name] for name in names})
        .drop(temp_col)
    )


def with_group_representative(
    df: DataFrame, key: Sequence[str], rank: Column
) -> DataFrame:
    """Add the row count per ``key`` as ``group_size``, and the minimum ``rank`` per ``key`` as ``leader``.

    To avoid skew, each group is salted across all tasks by ``doc_id``. Only one partial aggregate per salt is merged.
    """
    salted = df.withColumn(
        "_salt",
        F.pmod(F.xxhash64("doc_id"), F.lit(shuffle_partitions(df.sparkSession))),
    )
    partials = salted.groupBy(*key, "_salt").agg(
        F.min(rank).alias("leader"), F.count("*").alias("group_size")
    )
    window = Window.partitionBy(*key)
    totals = partials.withColumns(
        {
            "leader": F.min("leader").over(window),
            "group_size": F.sum("group_size").over(window),
        }
    )
    return salted.join(totals, [*key, "_salt"]).drop("_salt")


def exclude_docs(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``doc_id``. No text is shuffled if the ids fit in a broadcast."""
    ids = broadcast_if_small(freeze(excluded.select("doc_id")))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")
