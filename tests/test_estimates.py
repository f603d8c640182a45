"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from candlemill.operators.market import QUANTILES
from candlemill.operators.requests import find_frequent_codes
from candlemill.plans import ingest, ingest_sql, market, market_sql, requests


def assert_hot_codes(
    estimated_counts: dict[str, int], exact_counts: dict[str, int]
) -> None:
    total = sum(exact_counts.values())
    assert {
        code for code, count in exact_counts.items() if count >= 0.01 * total
    } <= set(estimated_counts)
    for code, estimate in estimated_counts.items():
        assert exact_counts[code] >= 0.008 * total
        assert abs(estimate - exact_counts[code]) <= 0.002 * total


def test_finds_heavy_hitters_in_request_log(spark, data):
    exact = (
        data.sql("SELECT code, count(*) FROM history_requests GROUP BY code")
        .to_pydict()
        .values()
    )

    assert_hot_codes(
        dict(requests.approx_hot_codes(spark, data.folder).collect()), dict(zip(*exact))
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    code_expr = """CASE WHEN id % 1000 < 330 THEN 'hot' WHEN id % 1000 < 340 THEN 'just in'
                   WHEN id % 1000 < 347 THEN 'just out' ELSE string(id) END AS code"""
    requests_df = spark.range(200_000, numPartitions=8).selectExpr(code_expr)
    exact = requests_df.groupBy("code").count().toArrow().to_pydict().values()

    assert_hot_codes(
        dict(find_frequent_codes(requests_df).collect()), dict(zip(*exact))
    )


def test_load_cardinality_is_within_five_percent(spark, data):
    estimates = (
        ingest.approx_load_cardinality(spark, data.folder)
        .toArrow()
        .sort_by("run_at")
        .to_pylist()
    )
    exact_rows = data.sql(ingest_sql.LOAD_CARDINALITY).sort_by("run_at").to_pylist()

    for estimate, exact in zip(estimates, exact_rows, strict=True):
        approx_columns = ("distinct_codes", "distinct_bars", "cumulative_bars")
        assert estimate == exact | {
            name: pytest.approx(exact[name], rel=0.05, abs=2) for name in approx_columns
        }


def test_change_quantiles_are_observed_values_within_rank_error(spark, data):
    changes_by_group = {
        (row["month"], row["type"]): row["changes"]
        for row in data.sql(market_sql.SORTED_CHANGES).to_pylist()
    }

    estimates = market.approx_change_quantiles(spark, data.folder).collect()

    assert sorted((row.month, row.type) for row in estimates) == sorted(
        changes_by_group
    )
    for row in estimates:
        changes = changes_by_group[row.month, row.type]
        assert row.change_count == len(changes)
        for name, quantile in QUANTILES.items():
            ranks = range(
                bisect_left(changes, row[name]) + 1,
                bisect_right(changes, row[name]) + 1,
            )
            assert (
                min(abs(rank - quantile * len(changes)) for rank in ranks)
                <= 0.005 * len(changes) + 1
            )
