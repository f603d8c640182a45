"""Skew-aware join helpers that check a DataFrame's size before broadcasting it."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_ROWS = 1_000
BROADCAST_BYTES = 32 << 20

# Bloom filter sizing: keys per 64-bit word (until the size cap is reached) and bytes per word in a broadcast table.
_KEYS_PER_WORD = 4
_BYTES_PER_WORD = 64


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the rows fit in `BROADCAST_BYTES`, using JSON size as a conservative estimate. Triggers a scan."""
    size_bytes = rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the rows are small enough. Otherwise, joining them shuffles both sides."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def build_bloom_filter(keys: DataFrame, count: int) -> Callable[..., DataFrame]:
    """Return a function that takes a DataFrame and its key columns and flags possible matches as ``candidate``.

    ``count`` is the approximate number of distinct rows in ``keys``. They are broadcast as a Bloom filter of at most
    `BROADCAST_BYTES`, so the probed DataFrame is not shuffled. There are no false negatives. The false positive rate
    is about 1% and rises gradually beyond two million keys.
    """
    num_words = max(1, min(count // _KEYS_PER_WORD, BROADCAST_BYTES // _BYTES_PER_WORD))
    word_index = F.expr(f"pmod(shiftrightunsigned(_hash, 18), {num_words})")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
    )

    def with_hash_columns(rows: DataFrame, *key_columns: str | Column) -> DataFrame:
        return rows.withColumn("_hash", F.xxhash64(*key_columns)).withColumn(
            "_word", word_index
        )

    bloom_filter = F.broadcast(
        with_hash_columns(keys, *keys.columns)
        .groupBy("_word")
        .agg(F.expr(f"bit_or({bitmask}) AS _present"))
    )

    def flag_candidates(rows: DataFrame, *key_columns: str | Column) -> DataFrame:
        is_candidate = F.expr(
            f"(({bitmask}) & ~coalesce(_present, 0L)) = 0 AS candidate"
        )
        return (
            with_hash_columns(rows, *key_columns)
            .join(bloom_filter, "_word", "left")
            .select(*rows.columns, is_candidate)
        )

    return flag_candidates


def detect_hot_keys(
    rows: DataFrame, on: Sequence[str], weight: str = "1"
) -> Column | None:
    """Return a predicate matching keys with more rows than the average shuffle partition, or None if there are none.

    There are always fewer hot keys than partitions, so the list is bounded without truncation. Keys with at most
    `HOT_KEY_ROWS` rows are too small to cause skew and are ignored. Each row counts as ``weight`` rows.
    """
    key_hash = f"xxhash64({', '.join(on)})"
    num_partitions = shuffle_partitions(rows.sparkSession)
    key_counts = (
        rows.selectExpr(f"{key_hash} AS key", f"{weight} AS size")
        .rollup("key")
        .agg(F.sum("size").alias("size"))
    )
    top_counts = (
        key_counts.filter(F.col("size") > HOT_KEY_ROWS)
        .orderBy(F.desc("size"))
        .take(num_partitions + 1)
    )
    # The first (largest) count is the rollup's grand total.
    hot_hashes = sorted(
        row.key
        for row in top_counts
        if row.key is not None and row.size * num_partitions > top_counts[0].size
    )
    return (
        F.expr(f"{key_hash} IN ({', '.join(f'{key}L' for key in hot_hashes)})")
        if hot_hashes
        else None
    )


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run ``facts.join(lookup, on, how)`` without shuffling all rows of a hot key into one partition.

    ``how`` may be inner, left, semi or anti. ``facts`` is scanned first to detect hot keys. Pass ``like`` to scan a
    cheaper DataFrame with the same hot keys instead.
    """
    return join_with_hot_keys(
        detect_hot_keys(facts if like is None else like, on), facts, lookup, on, how
    )


def join_with_hot_keys(
    is_hot_key: Column | None,
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
) -> DataFrame:
    """Run a `skew_join` using a precomputed predicate from `detect_hot_keys`.

    Fact rows with a hot key use a broadcast join to avoid a shuffle. Unlike salting, this also keeps exact duplicates
    distributed. If the matching lookup rows are too large to broadcast, adaptive query execution splits the join.
    """
    if is_hot_key is None:
        return facts.join(lookup, list(on), how)
    hot_joined = facts.filter(is_hot_key).join(
        broadcast_if_small(lookup.filter(is_hot_key)), list(on), how
    )
    return facts.filter(~is_hot_key).join(lookup, list(on), how).unionByName(hot_joined)


def salted_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Inner join without a broadcast, salting each key across all partitions by the hash of ``spread_by``.

    Lookup rows are replicated only for the salt values that occur for their key in ``facts``.
    """
    salted_facts = facts.withColumn(
        "_salt",
        F.pmod(F.xxhash64(*spread_by), F.lit(shuffle_partitions(facts.sparkSession))),
    )
    salted_lookup = salted_facts.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted_facts.join(salted_lookup, [*on, "_salt"]).drop("_salt")
