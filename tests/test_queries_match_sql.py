"""Check that every built-in deterministic query matches its reference SQL on each dataset."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from candlemill.plans import (
    dashboard,
    dashboard_sql,
    indicators,
    indicators_sql,
    ingest,
    ingest_sql,
    learning,
    learning_sql,
    loading,
    loading_sql,
    market,
    market_sql,
    quality,
    quality_sql,
    quotes,
    quotes_sql,
    requests,
    requests_sql,
    revisions,
    revisions_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_same_rows

SQL_BY_QUERY = {
    loading.bootstrap_store: loading_sql.BOOTSTRAP_TOTALS,
    loading.scheduled_refresh: loading_sql.RUN_LEDGER,
    loading.register_instruments: loading_sql.REGISTERED_INSTRUMENTS,
    loading.load_bar_files: loading_sql.PRICES_WITH_FILES,
    loading.refresh_and_publish_snapshot: loading_sql.PUBLISHED_SNAPSHOT,
    loading.refresh_moving_averages: loading_sql.CHANGED_AVERAGES,
    loading.migrate_store: loading_sql.MONTHLY_TOTALS,
    loading.cascade_delete: loading_sql.DELETION_EFFECTS,
    loading.quarantine_raw_bars: loading_sql.CONSTRAINT_VIOLATIONS,
    loading.sync_serving_database: loading_sql.SYNCED_INSTRUMENTS,
    ingest.refetch_worklist: ingest_sql.REFETCH_WORKLIST,
    ingest.normalize_bars: ingest_sql.NORMALIZED_BARS,
    ingest.isolate_failed_symbols: ingest_sql.ACCEPTED_BARS,
    ingest.orphan_bars: ingest_sql.ORPHAN_BARS,
    ingest.check_bar_files: ingest_sql.FILE_STATUSES,
    ingest.check_listing_updates: ingest_sql.UPDATE_VALIDATION_ERRORS,
    ingest.union_universes: ingest_sql.LISTED_INSTRUMENTS,
    ingest.universe_drift: ingest_sql.UNIVERSE_DRIFT,
    revisions.price_change_feed: revisions_sql.PRICE_CHANGES,
    revisions.bar_revision_history: revisions_sql.BAR_VERSIONS,
    revisions.snapshot_after_each_run: revisions_sql.QUOTES_AFTER_EACH_RUN,
    revisions.withdrawn_bars: revisions_sql.WITHDRAWN_BARS,
    revisions.restated_histories: revisions_sql.RESTATED_HISTORIES,
    quotes.market_snapshot: quotes_sql.MARKET_SNAPSHOT,
    quotes.month_end_snapshots: quotes_sql.MONTH_END_SNAPSHOTS,
    quotes.daily_changes: quotes_sql.DAILY_CHANGES,
    quotes.price_history: quotes_sql.PRICE_HISTORY,
    quotes.moving_averages: quotes_sql.MOVING_AVERAGES,
    quotes.history_range_presets: quotes_sql.RANGE_HISTORIES,
    quotes.period_candles: quotes_sql.PERIOD_CANDLES,
    quotes.split_adjusted_history: quotes_sql.SPLIT_ADJUSTED_BARS,
    dashboard.dashboard_header: dashboard_sql.HEADER,
    dashboard.dashboard_picker: dashboard_sql.PICKER,
    dashboard.dashboard_quote_table: dashboard_sql.QUOTE_TABLE,
    dashboard.sort_snapshot: dashboard_sql.SORT_POSITIONS,
    dashboard.dashboard_chart_series: dashboard_sql.CHART_SERIES,
    dashboard.candle_direction: dashboard_sql.CANDLE_DIRECTIONS,
    dashboard.export_snapshot_json: dashboard_sql.EXPORTED_SNAPSHOT,
    dashboard.export_history_json: dashboard_sql.EXPORTED_HISTORIES,
    requests.answer_history_requests: requests_sql.REQUEST_RESPONSES,
    requests.serve_history_documents: requests_sql.HISTORY_DOCUMENTS,
    requests.lookup_instrument: requests_sql.REQUESTED_INSTRUMENTS,
    requests.quote_at_request: requests_sql.QUOTES_AT_REQUEST,
    requests.resolve_names: requests_sql.RESOLVED_NAMES,
    quality.check_constraints: quality_sql.RULE_VIOLATIONS,
    quality.implausible_bars: quality_sql.IMPLAUSIBLE_BARS,
    quality.stale_instruments: quality_sql.STALE_INSTRUMENTS,
    quality.missing_bar_gaps: quality_sql.MISSING_BAR_GAPS,
    market.top_movers: market_sql.TOP_MOVERS,
    market.market_breadth: market_sql.MARKET_BREADTH,
    market.range_performance: market_sql.RANGE_PERFORMANCE,
    market.turnover_ranking: market_sql.TURNOVER_RANKING,
    market.equal_weight_index: market_sql.EQUAL_WEIGHT_INDEX,
    market.index_beta: market_sql.INDEX_BETA,
    market.aligned_close_panel: market_sql.ALIGNED_CLOSES,
    indicators.sma_crossovers: indicators_sql.CROSSOVERS,
    indicators.crossover_outcomes: indicators_sql.CROSSOVER_OUTCOMES,
    indicators.trend_screener: indicators_sql.TRENDS,
    indicators.relative_strength_index: indicators_sql.RELATIVE_STRENGTH,
    indicators.volatility_bands: indicators_sql.VOLATILITY_BANDS,
    indicators.volume_spikes: indicators_sql.VOLUME_SPIKES,
    indicators.yearly_highs_lows: indicators_sql.YEARLY_HIGHS_LOWS,
    indicators.max_drawdown: indicators_sql.MAX_DRAWDOWNS,
    indicators.price_streaks: indicators_sql.PRICE_STREAKS,
    indicators.backtest_trend_strategy: indicators_sql.BACKTESTS,
    indicators.value_at_risk: indicators_sql.VALUES_AT_RISK,
    learning.comovement_groups: learning_sql.COMOVEMENT_GROUPS,
    streams.stream_price_refresh: streams_sql.REFRESHED_PRICES,
    streams.stream_market_snapshot: streams_sql.LIVE_QUOTES,
    streams.stream_price_alerts: streams_sql.PRICE_ALERTS,
    streams.stream_moving_averages: streams_sql.LIVE_AVERAGES,
    streams.stream_instrument_updates: streams_sql.EDITED_INSTRUMENTS,
    streams.stream_ingest_monitor: streams_sql.INGEST_COUNTS,
    streams.stream_request_traffic: streams_sql.REQUEST_TRAFFIC,
    steps.ingest_lookback: steps_sql.ROWS_IN_LOOKBACK,
    steps.quantize_prices: steps_sql.QUANTIZED_PRICES,
    steps.truncate_volume: steps_sql.TRUNCATED_VOLUMES,
    steps.empty_symbols: steps_sql.EMPTY_FETCHES,
    steps.latest_bar: steps_sql.LATEST_BARS,
    steps.previous_close: steps_sql.PREVIOUS_CLOSES,
    steps.attach_quotes: steps_sql.QUOTES,
    steps.change_amount: steps_sql.CHANGE_AMOUNTS,
    steps.change_percent: steps_sql.CHANGE_PERCENTS,
    steps.change_direction: steps_sql.CHANGE_DIRECTIONS,
    steps.wire_projection: steps_sql.SERIALIZED_QUOTES,
    steps.format_quotes: steps_sql.QUOTE_CELLS,
    steps.order_instruments: steps_sql.ORDERED_INSTRUMENTS,
    steps.split_by_type: steps_sql.GROUPED_INSTRUMENTS,
    steps.display_labels: steps_sql.LABELLED_INSTRUMENTS,
    steps.default_instrument: steps_sql.DEFAULT_INSTRUMENT,
    steps.data_freshness: steps_sql.FRESHNESS,
    steps.trailing_history: steps_sql.TRAILING_BARS,
    steps.order_history: steps_sql.HISTORY_POSITIONS,
    steps.result_counts: steps_sql.HISTORY_LENGTHS,
    steps.series_arrays: steps_sql.HISTORY_ARRAYS,
    steps.indicator_presence: steps_sql.DRAWABLE_AVERAGES,
}


@pytest.fixture(scope="session")
def results(request, spark, data) -> dict[Callable, Future]:
    """Return a result future per selected query. Queries on small tables are latency-bound, so run them concurrently."""
    tests = [test for test in request.session.items if "results" in test.fixturenames]
    queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data.folder).toArrow(), query
            )
            for query in queries
        }


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, data, query):
    assert_same_rows(results[query].result(), data.sql(SQL_BY_QUERY[query]))


def test_exponential_averages_match_recursive_definition(spark, data):
    # The MACD lines are differences of nearly equal EMAs, so their rounding error scales with the EMAs.
    columns = [
        "stock_code",
        "date",
        "ema_12",
        "ema_26",
        "macd / ema_26 AS macd",
        "macd_signal / ema_26 AS signal",
    ]
    expected = data.sql(
        f"SELECT {', '.join(columns)} FROM ({indicators_sql.EXPONENTIAL_AVERAGES})"
    )

    assert_same_rows(
        indicators.exponential_averages(spark, data.folder).selectExpr(*columns),
        expected,
    )


def test_collector_preserves_existing_ids_and_assigns_unique_ids_to_new_bars(
    spark, data
):
    prices = loading.collect_market_data(spark, data.folder)
    max_id = data.sql("SELECT coalesce(max(id), 0) AS id FROM stock_prices")["id"][
        0
    ].as_py()

    assert prices.select("id").dropna().distinct().count() == prices.count()
    masked_prices = prices.withColumn("id", F.expr(f"IF(id <= {max_id}, id, NULL)"))
    assert_same_rows(masked_prices, data.sql(loading_sql.COLLECTED_PRICES))


def test_ingest_report_sets_reason_only_for_failures(spark, data):
    report = ingest.ingest_report(spark, data.folder)

    assert_same_rows(report.drop("reason"), data.sql(ingest_sql.FETCH_STATUSES))
    assert report.filter("(status = 'failed') != (reason IS NOT NULL)").isEmpty()


def test_recorded_responses_are_fetched_in_order_with_failure_messages(spark, data):
    responses = loading.fetch_from_provider(spark, data.folder)

    assert_same_rows(
        responses.drop("message"), data.sql(loading_sql.PROVIDER_RESPONSES)
    )
    assert responses.filter("failed != (message IS NOT NULL)").isEmpty()
