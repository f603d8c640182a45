"""Tests for query plan shape and result correctness under simulated large-cluster conditions."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill import scratch
from candlemill.jobs import collector
from candlemill.operators import fetches, joins, partitions, risk
from candlemill.operators.joins import detect_hot_keys, salted_join, skew_join
from candlemill.operators.ranking import number_rows, rank_descending
from candlemill.plans import (
    dashboard,
    indicators,
    ingest,
    learning,
    market,
    quality,
    quotes,
    requests,
    revisions,
    steps,
    streams,
)
from candlemill.sources import table as tables
from candlemill.sources.table import Table
from candlemill.streaming.averages import LIVE_AVERAGES, revised_averages
from tests import awkward, builders
from tests.builders import FEB, JAN, RUN_1
from tests.compare import DataSet, assert_same_rows
from tests.test_queries_match_sql import SQL_BY_QUERY

# Maximum number of shuffles allowed per query when no table is small enough to broadcast.
EXPECTED_SHUFFLES = {
    dashboard.candle_direction: 0,
    quotes.daily_changes: 1,
    quotes.history_range_presets: 1,
    quotes.period_candles: 1,
    quotes.price_history: 2,
    quotes.split_adjusted_history: 1,
    steps.attach_quotes: 2,
    dashboard.dashboard_chart_series: 2,
    quality.implausible_bars: 1,
    quality.missing_bar_gaps: 1,
    market.aligned_close_panel: 1,
    market.top_movers: 3,
    indicators.sma_crossovers: 1,
    indicators.trend_screener: 2,
    indicators.exponential_averages: 1,
    indicators.relative_strength_index: 1,
    indicators.volatility_bands: 1,
    indicators.volume_spikes: 1,
    indicators.yearly_highs_lows: 1,
    indicators.max_drawdown: 1,
    indicators.price_streaks: 1,
    indicators.backtest_trend_strategy: 1,
    indicators.value_at_risk: 1,
    requests.approx_hot_codes: 1,
    ingest.isolate_failed_symbols: 3,
    revisions.price_change_feed: 4,
    revisions.bar_revision_history: 4,
    revisions.withdrawn_bars: 4,
    revisions.restated_histories: 4,
}

SKEW_JOIN_QUERIES = (
    ingest.orphan_bars,
    ingest.check_bar_files,
    requests.answer_history_requests,
    requests.quote_at_request,
    market.range_performance,
    learning.comovement_groups,
    streams.stream_price_alerts,
)


@pytest.fixture(autouse=True)
def large_tables(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("tables")
    awkward.write_tables(awkward.tables(), data_dir)
    return str(data_dir)


@pytest.fixture
def plan(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_operators(plan_text: str) -> Counter:
    return Counter(re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE))


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES, ids=lambda query: query.__name__)
def test_plan_is_jvm_only_and_within_shuffle_limit(spark, folder, plan, query):
    operator_counts = count_operators(plan(query(spark, folder)))

    assert (
        operator_counts["Scan"]
        and operator_counts["Exchange"] <= EXPECTED_SHUFFLES[query]
    )
    assert not [
        name
        for name in operator_counts
        if re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", name)
    ]


def test_price_history_pushes_down_date_and_code_filters(spark, folder, plan):
    plan_text = plan(quotes.price_history(spark, folder, codes=["007"]))

    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date,2025-01-01\).*EqualTo\(stock_code,007\)",
        plan_text,
    )
    assert "created_at" not in plan_text


@pytest.fixture
def written(monkeypatch, plan) -> list[str]:
    """Capture the plan of every subsequent write to scratch storage or a table."""
    plans = []
    original_scratch_write = scratch._write_and_read
    original_table_write = Table._overwrite

    def write_to_scratch(df: DataFrame, *args: str) -> DataFrame:
        plans.append(plan(df))
        return original_scratch_write(df, *args)

    def write_to_table(table: Table, df: DataFrame) -> None:
        plans.append(plan(df))
        original_table_write(table, df)

    monkeypatch.setattr(scratch, "_write_and_read", write_to_scratch)
    monkeypatch.setattr(Table, "_overwrite", write_to_table)
    return plans


def test_snapshot_scans_prices_once_and_limits_to_two_bars_before_shuffle(
    spark, folder, plan, written
):
    final_plan = plan(quotes.market_snapshot(spark, folder))

    plans = "".join([*written, final_plan])
    assert (
        plans.count("stock_prices.parquet") == 1 and "row_number(), 2, Partial" in plans
    )
    assert not re.search("Python|Pandas|Arrow", plans)


def test_upsert_prunes_partitions_and_copies_existing_bars_without_shuffle(
    spark, store, written
):
    builders.insert_prices(store, {"A": {JAN: 1, FEB: 2}})
    written.clear()

    collector.load_bars(
        store,
        builders.listings(spark, "A"),
        builders.raw_bars(spark, RUN_1, {"A": [(FEB, 3)]}),
    )

    scans = re.findall(r"/stock_prices\]\n(.*)", "".join(written))
    assert len(scans) == 2 and all(
        re.match("PartitionFilters: .*2024-02-01", scan) for scan in scans
    )
    assert (
        count_operators(written[-1])["Exchange"]
        == count_operators(written[-1])["BroadcastHashJoin"]
        == 1
    )


def test_upsert_prefilters_existing_bars_when_changes_exceed_broadcast_limit(
    spark, store, written, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 128)
    monkeypatch.setattr(tables, "BYTES_PER_COPY", 1)
    existing = {str(n): {JAN: 1, FEB: 2} for n in range(200)}
    updates = {str(n): [(JAN, 3), (FEB, 4)] for n in range(0, 220, 10)}
    builders.insert_prices(store, existing)
    written.clear()

    collector.load_bars(
        store,
        builders.listings(spark, updates),
        builders.raw_bars(spark, RUN_1, updates),
    )

    merge_ops, rewrite_ops = [
        count_operators(plan_text)
        for plan_text in written
        if "/stock_prices]" in plan_text
    ]
    assert (
        merge_ops["BroadcastHashJoin"]
        and rewrite_ops["BroadcastHashJoin"]
        and not rewrite_ops["SortAggregate"]
    )
    assert builders.read_closes(store) == existing | {
        code: dict(bars) for code, bars in updates.items()
    }


@pytest.mark.parametrize(
    ("broadcast_bytes", "most_others"),
    [(joins.BROADCAST_BYTES, 1000), (16_000, 15_000)],
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, broadcast_bytes, most_others
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)

    candidates_df = joins.build_bloom_filter(spark.range(4000), 4000)(
        spark.range(54_000), "id"
    ).where("candidate")

    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id < 4000)", "count_if(id >= 4000)"
    ).first()
    assert true_positives == 4000 and false_positives < most_others


def test_live_averages_are_computed_without_python_udfs(spark, store, plan):
    revised_df = revised_averages(
        scratch.freeze(store.table(LIVE_AVERAGES).read()),
        builders.prices(spark, {"A": [1]}),
    )

    assert not re.search("Python|Pandas|Arrow", plan(revised_df))


def test_top_movers_applies_window_group_limit_before_shuffle(spark, folder, plan):
    assert re.search(
        r"row_number\(\), 10, Partial", plan(market.top_movers(spark, folder))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN -1 WHEN 2 THEN id END AS key"
    fact_df = spark.range(60_000).selectExpr("id", key_expr)
    lookup_df = spark.range(2000).selectExpr("id AS key", "-id AS value")

    assert_same_rows(
        skew_join(fact_df, lookup_df, ["key"], how), fact_df.join(lookup_df, "key", how)
    )


def test_skew_join_distributes_duplicate_hot_key_rows_across_partitions(spark):
    fact_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )

    joined_df = skew_join(
        fact_df, spark.range(60_000).selectExpr("id AS key", "1 AS value"), ["key"]
    )

    partition_sizes = [
        row[1]
        for row in joined_df.groupBy(F.spark_partition_id()).sum("value").collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 60_000 / 8


def test_detect_hot_keys_flags_exactly_the_keys_above_average_partition_size(spark):
    df = spark.range(160_000).selectExpr("IF(id < 147000, id % 7, 7 + id % 2) AS key")

    assert sorted(df.where(detect_hot_keys(df, ["key"])).distinct().collect()) == [
        (key,) for key in range(7)
    ]


def test_oversized_lookup_rows_are_not_broadcast(spark, plan, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    fact_df = spark.range(6000).selectExpr("id", "id % 2 AS key")
    lookup_df = spark.range(3).selectExpr("id % 2 AS key", "sequence(id, 100) AS wide")

    for joined_df in skew_join(fact_df, lookup_df, ["key"]), salted_join(
        fact_df, lookup_df, ["key"], spread_by=["id"]
    ):
        assert "Broadcast" not in plan(joined_df) and joined_df.count() == 9000


def test_distributed_row_number_and_rank_match_window_functions(spark):
    df = spark.range(5000).selectExpr(
        "id", "sign(id % 3) * (id % 40) AS list", "id % 2 * (id % 97) AS value"
    )
    list_window = Window.partitionBy("list")

    def apply_window(window_func, window) -> DataFrame:
        return df.withColumn("position", window_func.over(window).cast("long"))

    sort_cols = ["value", "id"]
    assert_same_rows(
        number_rows(df, sort_cols),
        apply_window(F.row_number(), Window.orderBy(sort_cols)),
    )
    assert_same_rows(
        number_rows(df, sort_cols, ["list"]),
        apply_window(F.row_number(), list_window.orderBy(sort_cols)),
    )
    ranked_df = rank_descending(df, "value", ["list"], "id", "position")
    assert_same_rows(
        ranked_df, apply_window(F.rank(), list_window.orderBy(F.desc("value")))
    )


@pytest.mark.parametrize("query", SKEW_JOIN_QUERIES, ids=lambda query: query.__name__)
def test_results_match_sql_with_many_hot_keys(spark, folder, monkeypatch, query):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    monkeypatch.setattr(joins, "shuffle_partitions", lambda spark: 200)

    assert_same_rows(query(spark, folder), DataSet(folder).sql(SQL_BY_QUERY[query]))


@pytest.fixture
def small_tasks(configure, monkeypatch) -> None:
    """Target 100 rows per task and configure too few shuffle partitions to meet that target."""
    configure({"spark.sql.shuffle.partitions": 2})
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)


def rows_per_task(df: DataFrame) -> list[int]:
    return list(
        Counter(
            row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
        ).values()
    )


def test_value_at_risk_scales_partitions_with_input_size(spark, small_tasks):
    prices_df = builders.prices(spark, {str(n): range(1, 7) for n in range(200)})

    partition_sizes = rows_per_task(risk.compute_value_at_risk(prices_df, window=3))

    assert sum(partition_sizes) == 400 and max(partition_sizes) < 100


def count_shuffles_with_column(column: str, plan_text: str) -> int:
    return len(
        re.findall(rf"^\(\d+\) Exchange\nInput .*\b{column}#", plan_text, re.MULTILINE)
    )


def test_load_bars_shuffles_incoming_and_existing_bars_once_each(spark, store, written):
    builders.insert_prices(store, {"A": {JAN: 1, FEB: 2}})
    written.clear()

    collector.load_bars(
        store,
        builders.listings(spark, "A"),
        builders.raw_bars(spark, RUN_1, {"A": [(FEB, 3)]}),
    )

    pre_write_plans = "".join(written[:-1])
    assert (
        count_shuffles_with_column("close", pre_write_plans) == 2
        and count_shuffles_with_column("old", pre_write_plans) == 0
    )


def test_accepted_bars_match_sql_with_many_skewed_fetches(spark, folder, monkeypatch):
    monkeypatch.setattr(fetches, "BUSY_FETCH_ROWS", 1)
    query = ingest.isolate_failed_symbols

    assert_same_rows(query(spark, folder), DataSet(folder).sql(SQL_BY_QUERY[query]))


def test_serve_history_shuffles_bars_once_and_does_not_shuffle_documents(
    spark, folder, plan, small_tasks
):
    documents_df = requests.serve_history_documents(spark, folder)

    plan_text = plan(documents_df)
    assert (
        count_shuffles_with_column("close", plan_text) == 1
        and count_shuffles_with_column("data", plan_text) == 0
    )
    assert_same_rows(
        documents_df,
        DataSet(folder).sql(SQL_BY_QUERY[requests.serve_history_documents]),
    )


@pytest.fixture
def many_instruments(spark, tmp_path) -> str:
    """Create a data directory where one run updates one bar and inserts another for each of 400 instruments."""
    codes = [str(n) for n in range(400)]
    inputs = {
        "listings": builders.listings(spark, codes),
        "stock_prices": builders.prices(spark, dict.fromkeys(codes, {JAN: 1})),
        "raw_bars": builders.raw_bars(
            spark, RUN_1, dict.fromkeys(codes, [(JAN, 2), (FEB, 3)])
        ),
    }
    for name, df in inputs.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_revision_history_scales_partitions_with_input_size(
    spark, many_instruments, plan, small_tasks
):
    versions_df = revisions.bar_revision_history(spark, many_instruments)

    partition_sizes = rows_per_task(versions_df)
    assert sum(partition_sizes) == 1200 and max(partition_sizes) < 200
    assert count_shuffles_with_column("close", plan(versions_df)) == 2


def test_isolate_failed_symbols_scales_partitions_with_input_size(
    spark, many_instruments, plan, small_tasks
):
    accepted_df = ingest.isolate_failed_symbols(spark, many_instruments)

    partition_sizes = rows_per_task(accepted_df)
    assert sum(partition_sizes) == 800 and max(partition_sizes) < 200
    assert "max_by" not in plan(accepted_df)
