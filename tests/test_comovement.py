"""Tests for the correlated instrument search against a brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candlemill.models import comovement
from candlemill.models.comovement import HyperplaneLSH, CorrelationSearch
from candlemill.models.series import ReturnSeries, to_list_array
from candlemill.operators import components
from candlemill.operators.components import connected_components
from candlemill.plans import learning, learning_sql
from candlemill.scratch import freeze

DAYS = 120


def code(number: int) -> str:
    return f"{number:05}"


def market(
    spark, cluster_sizes: list[int], noise: float
) -> tuple[ReturnSeries, np.ndarray]:
    """Return clusters of series whose members differ by ``noise``, along with the full correlation matrix."""
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(len(cluster_sizes), DAYS)) + 0.5 * rng.normal(
        size=DAYS
    )
    series = np.repeat(centroids, cluster_sizes, axis=0)
    series = rng.permutation(series + noise * rng.normal(size=series.shape))
    series -= series.mean(axis=1, keepdims=True)
    series /= np.linalg.norm(series, axis=1, keepdims=True)
    table = pa.table(
        {
            "stock_code": [code(n) for n in range(len(series))],
            "series": to_list_array(series),
        }
    )
    return ReturnSeries(freeze(spark.createDataFrame(table)), DAYS), series @ series.T


def connected_component_labels(adjacency: np.ndarray) -> dict[str, str]:
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, len(labels)).min(axis=1)
    ):
        labels = next_labels
    return {code(node): code(label) for node, label in enumerate(labels)}


def assert_pair_recall(
    actual: list, expected: dict[tuple[str, str], float], min_recall: float
) -> None:
    pairs = {(row.code_a, row.code_b): row.correlation for row in actual}
    assert len(actual) == len(pairs) >= int(min_recall * len(expected))
    assert pairs == pytest.approx({pair: expected[pair] for pair in pairs})


def test_approx_correlated_pairs_meets_recall_on_stored_prices(spark, data):
    expected = data.sql(learning_sql.CORRELATED_PAIRS).to_pylist()

    actual = learning.approx_correlated_pairs(spark, data.folder).collect()

    assert_pair_recall(
        actual,
        {(row["code_a"], row["code_b"]): row["correlation"] for row in expected},
        0.9,
    )


def test_lsh_finds_pairs_near_correlation_threshold(spark):
    series, correlations = market(spark, [3] * 400, noise=0.37)
    expected = {
        (code(a), code(b)): correlations[a, b]
        for a, b in np.argwhere(np.triu(correlations, 1) >= 0.9)
    }
    assert len(expected) > 300

    pairs_df = comovement.correlated_pairs(
        series,
        CorrelationSearch(block_size=48),
        HyperplaneLSH(planes=6, miss_rate=1e-3),
    )

    assert_pair_recall(pairs_df.collect(), expected, 0.99)


@pytest.mark.parametrize(
    ("search", "hashing"),
    [
        (CorrelationSearch(), None),
        (CorrelationSearch(block_size=40), None),
        (CorrelationSearch(block_size=40), HyperplaneLSH(planes=4, miss_rate=1e-6)),
    ],
    ids=["few blocks", "many blocks", "hashed"],
)
def test_groups_are_complete_with_skewed_cluster_sizes(spark, search, hashing):
    series, correlations = market(spark, [400] + [4] * 200, noise=0.37)
    expected = connected_component_labels(correlations >= 0.9)

    groups = comovement.comovement_groups(series, search, hashing).collect()

    assert {row.stock_code: row.group_code for row in groups} == expected
    assert all(
        row.group_size == list(expected.values()).count(row.group_code)
        for row in groups
    )


@pytest.mark.parametrize("families", [2, 300])
def test_lsh_is_default_for_pairs_but_not_groups_at_any_size(
    spark, monkeypatch, families
):
    series, _ = market(spark, [2] * families, noise=0.1)

    for search_fn, unused_helper in (comovement.correlated_pairs, "_nearby_tiles"), (
        comovement.comovement_groups,
        "_hashed_tiles",
    ):
        with monkeypatch.context() as patch:
            patch.delattr(comovement, unused_helper)
            assert search_fn(series, CorrelationSearch(block_size=50)).count() in (
                families,
                2 * families,
            )


def test_distant_block_pairs_are_pruned(spark):
    series, _ = market(spark, [300, 100], noise=0.1)

    tiles = comovement._nearby_tiles(series, CorrelationSearch(block_size=20), freeze)

    assert tiles.agg(F.max("slab") - F.min("slab")).toPandas().iloc[:, -1].max() <= 3


def test_connected_components_merges_long_chains_across_tasks(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    monkeypatch.setattr(components, "EDGES_PER_TASK", 2)
    chains = np.random.default_rng(5).permutation(120).reshape(2, -1)
    edges = [
        (code(min(pair)), code(max(pair)))
        for chain in chains
        for pair in zip(chain, chain[1:])
    ]

    roots = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    ).collect()

    assert sorted(roots) == sorted(
        (code(n), code(min(chain)))
        for chain in chains
        for n in chain
        if n != min(chain)
    )


def test_leading_factor_matches_first_singular_vector(spark, data):
    returns_table = data.sql(learning_sql.RETURN_SERIES).sort_by("stock_code")

    actual = (
        learning.leading_market_factor(spark, data.folder)
        .toArrow()
        .sort_by("stock_code")
    )

    assert actual["stock_code"].to_pylist() == returns_table["stock_code"].to_pylist()
    if len(returns_table):
        series = np.array(returns_table["series"].to_pylist())
        standardized = (series - series.mean(axis=1, keepdims=True)) / series.std(
            axis=1, keepdims=True
        )
        loadings = np.corrcoef(np.linalg.svd(standardized)[2][0], series)[0, 1:]
        assert actual["loading"].to_numpy() == pytest.approx(
            loadings * np.sign(loadings.sum()), abs=1e-9
        )
        assert actual["explained_share"].to_numpy() == pytest.approx(
            np.mean(loadings**2)
        )
