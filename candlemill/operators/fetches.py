"""Validate, deduplicate and normalize raw provider responses into storable bars.

A *fetch* is the provider's response for one listed instrument in one run, excluding rows outside that run's lookback
window. It is accepted or rejected as a whole: one invalid row rejects it, even if a later row supersedes that row.
Other instruments and runs are not affected.

Intraday updates can skew the data so that one instrument accounts for a large share of all rows. These large fetches
are pre-aggregated map-side before repartitioning by instrument. The rest have about one row a day and are shuffled once.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.cleaning import (
    RAW_BAR_RULES,
    all_violated_rules,
    violates_any_rule,
    first_violated_rule,
    in_lookback,
    quantize_price,
    truncate_volume,
)
from candlemill.functions.time import cumulative_window, timestamp_ntz_array
from candlemill.operators.partitions import repartition_by_key
from candlemill.schemas import BAR_KEY, MEASURE_COLUMNS, PRICE_COLUMNS

STORED = "stored"
EMPTY = "empty"
FAILED = "failed"

# Fetches above this row count are treated as skewed: they have many rows per day of the lookback window.
BUSY_FETCH_ROWS = 10_000
_FETCH_BUCKETS = 4096


def filter_to_lookback(raw: DataFrame) -> DataFrame:
    """Filter rows to their run's lookback window. Rows with a null date are kept so that their fetch fails."""
    return raw.filter(F.isnull("date") | in_lookback())


def normalize_bars(raw: DataFrame) -> DataFrame:
    """Conform raw rows to the price table schema: ``stock_code``, dates, prices to the cent and integer volumes."""
    cleaned = {price: quantize_price(price) for price in PRICE_COLUMNS}
    cleaned |= {
        "volume": truncate_volume("volume"),
        "date": F.expr("CAST(date AS DATE)"),
    }
    return raw.withColumns(cleaned).withColumnRenamed("code", "stock_code")


def find_constraint_violations(raw: DataFrame) -> DataFrame:
    """Return the distinct invalid raw rows, each with an array of the ``rules`` it violates."""
    invalid_rows = raw.filter(violates_any_rule(RAW_BAR_RULES)).distinct()
    return invalid_rows.withColumn("rules", all_violated_rules(RAW_BAR_RULES))


def validate_raw_bars(raw: DataFrame) -> DataFrame:
    """Truncate ``date`` to the day, and add a ``row_count`` of 1 and any validation error as ``problem``.

    Rows outside the lookback window have ``wanted`` false and a null date and problem. They only record that a run occurred.
    """
    in_scope = F.isnull("date") | in_lookback()
    error_message = F.concat(
        first_violated_rule(RAW_BAR_RULES), F.expr("coalesce(': ' || error, '')")
    )
    validation_cols = {
        "date": F.when(in_scope, F.col("date").cast("date")),
        "problem": F.when(in_scope, error_message),
    }
    return raw.withColumns(
        {"wanted": in_scope, "row_count": F.lit(1), **validation_cols}
    )


def extract_daily_rows(raw: DataFrame) -> DataFrame:
    """Select the `validate_raw_bars` columns a load needs, in one scan with no shuffle. A day may have several rows."""
    return validate_raw_bars(raw).select(
        "code",
        "run_at",
        "date",
        "wanted",
        "problem",
        "row_count",
        "seq",
        *MEASURE_COLUMNS,
    )


def get_accepted_bars(
    raw: DataFrame, listings: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Return the normalized bars of accepted fetches, keeping the latest row per instrument, run and day.

    The result has ``tasks`` partitions, keyed by instrument. ``raw`` is read more than once, so stage it first if costly.
    """
    return get_accepted_daily_bars(extract_daily_rows(raw), listings, tasks)


def get_accepted_daily_bars(
    days: DataFrame, listings: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Compute `get_accepted_bars` from `extract_daily_rows` output. Later steps reuse its partitioning by instrument."""
    rows = days.filter("wanted").selectExpr(
        "code",
        "run_at",
        "date",
        "seq",
        *MEASURE_COLUMNS,
        "problem IS NOT NULL AS broken",
    )
    fetch_window = Window.partitionBy("code", "run_at").orderBy("date", "seq")
    flags = {
        "broken": F.bool_or("broken").over(
            fetch_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
        "replaced": F.lead("date").over(fetch_window).eqNullSafe(F.col("date")),
    }
    return normalize_bars(
        repartition_by_key(_deduplicate_large_fetches(rows), "code", tasks)
        .withColumns(flags)
        .filter("NOT broken AND NOT replaced")
        .drop(*flags)
        # Use an inner join: Spark would push a semi join below the repartition, adding a shuffle.
        .join(
            repartition_by_key(listings.select("code"), "code", tasks).distinct(),
            "code",
        )
    )


def _deduplicate_large_fetches(rows: DataFrame) -> DataFrame:
    """Reduce large fetches to the latest valid and latest invalid row per day. Eagerly counts every fetch's rows.

    Fetches are identified by hash bucket to bound the collected list. Deduplicating a colliding fetch is harmless.
    """
    bucket = F.expr(f"pmod(hash(code, run_at), {_FETCH_BUCKETS})")
    large_fetches = (
        rows.groupBy("code", "run_at").count().filter(F.col("count") > BUSY_FETCH_ROWS)
    )
    skewed_buckets = sorted(
        row[0] for row in large_fetches.select(bucket).distinct().collect()
    )
    if not skewed_buckets:
        return rows
    latest_aggs = [
        F.expr("max(seq) AS seq"),
        *[
            F.expr(f"max_by({measure}, seq) AS {measure}")
            for measure in MEASURE_COLUMNS
        ],
    ]
    deduplicated = (
        rows.filter(bucket.isin(skewed_buckets))
        .groupBy("code", "run_at", "date", "broken")
        .agg(*latest_aggs)
    )
    return rows.filter(~bucket.isin(skewed_buckets)).unionByName(deduplicated)


def get_latest_incoming_bars(accepted: DataFrame) -> DataFrame:
    """Return one row per bar to upsert, with its latest values, their source fetch and the run that first delivered it."""
    fetch_max_seq = F.max("seq").over(Window.partitionBy("stock_code", "run_at"))
    return (
        accepted.withColumn("seq", fetch_max_seq)
        .groupBy(*BAR_KEY)
        .agg(
            *[
                F.expr(f"max_by({measure}, run_at) AS {measure}")
                for measure in MEASURE_COLUMNS
            ],
            F.expr("min(run_at) AS created_at"),
            F.expr("max(run_at) AS source_at"),
            F.expr("max_by(seq, run_at) AS source_seq"),
        )
    )


def summarize_fetches(validated: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each fetch's ``status``, ``row_count`` and failure ``reason``.

    ``validated`` is the output of `validate_raw_bars` or `extract_daily_rows`.
    """
    return (
        validated.filter("wanted")
        .groupBy("run_at", "code", "problem")
        .agg(F.expr("sum(row_count) AS delivered"))
        .groupBy("run_at", "code")
        .agg(F.expr("sum(delivered) AS delivered"), F.expr("max(problem) AS reason"))
        .join(listings.select("code").distinct(), "code", "left_semi")
        .selectExpr(
            "run_at",
            "code",
            f"IF(reason IS NULL, '{STORED}', '{FAILED}') AS status",
            "IF(reason IS NULL, delivered, 0) AS row_count",
            "reason",
        )
    )


def list_runs(rows: DataFrame) -> set[datetime]:
    """Collect the distinct ``run_at`` values. There is one per scheduled run, regardless of row count."""
    return {row.run_at for row in rows.select("run_at").distinct().collect()}


def ingest_report(raw: DataFrame, listings: DataFrame) -> DataFrame:
    """Report the fetch status (stored, empty or failed) of every listed instrument for every run in ``raw``."""
    return build_ingest_report(validate_raw_bars(raw), listings, list_runs(raw))


def build_ingest_report(
    validated: DataFrame, listings: DataFrame, runs: Collection[datetime]
) -> DataFrame:
    """Build the `ingest_report` for the given ``runs`` from `validate_raw_bars` or `extract_daily_rows` output."""
    expected = (
        listings.select("code")
        .distinct()
        .select(F.explode(timestamp_ntz_array(runs)).alias("run_at"), "code")
    )
    report = expected.join(
        summarize_fetches(validated, listings), ["run_at", "code"], "left"
    )
    return report.fillna({"status": EMPTY, "row_count": 0})


def find_instruments_to_refetch(raw: DataFrame, listings: DataFrame) -> DataFrame:
    """Find listed instruments the latest run did not refresh, with failed and empty run counts since their last success."""
    fetch_history = (
        summarize_fetches(validate_raw_bars(raw), listings)
        .groupBy("code")
        .agg(
            F.expr(
                f"max(run_at) FILTER (WHERE status = '{STORED}') AS last_success_at"
            ),
            F.expr(
                f"collect_list(run_at) FILTER (WHERE status = '{FAILED}') AS failures"
            ),
        )
    )

    def count_since_success(runs_col: str) -> str:
        later_runs = f"filter({runs_col}, run -> last_success_at IS NULL OR run > last_success_at)"
        return f"coalesce(array_size({later_runs}), 0L)"

    return (
        listings.select("code")
        .distinct()
        .join(fetch_history, "code", "left")
        .withColumn("runs", timestamp_ntz_array(list_runs(raw)))
        .filter("last_success_at IS NULL OR last_success_at < array_max(runs)")
        .selectExpr(
            "code",
            "last_success_at",
            f"{count_since_success('failures')} AS failed_runs",
            f"{count_since_success('runs')} - {count_since_success('failures')} AS empty_runs",
        )
    )


def estimate_load_cardinality(raw: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the distinct codes and bars per run, and the cumulative distinct bars across runs.

    Tasks shuffle only HyperLogLog sketches of ``2**precision`` registers; the default has a standard error under 1%.
    Sketches are mergeable, so the cumulative count needs no second pass.
    """
    bar_hash = "IF(date IS NULL, NULL, xxhash64(code, CAST(date AS DATE)))"
    sketches = raw.groupBy("run_at").agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"hll_sketch_agg(xxhash64(code), {precision}) AS codes"),
        F.expr(f"hll_sketch_agg({bar_hash}, {precision}) AS bars"),
    )
    # An unpartitioned window is safe here because there is only one row per run.
    cumulative_sketch = F.hll_union_agg("bars").over(
        cumulative_window(Window.orderBy("run_at"))
    )
    return sketches.select(
        "run_at",
        "row_count",
        F.hll_sketch_estimate("codes").alias("distinct_codes"),
        F.hll_sketch_estimate("bars").alias("distinct_bars"),
        F.hll_sketch_estimate(cumulative_sketch).alias("cumulative_bars"),
    )
