"""Tests that the substring deduplication prefilter misses no duplicate window."""

import random

import pytest

from candlemill.llm.substring_dedup import remove_repeated_passages
from tests.llm.texts import (
    distinct_documents,
    documents,
    edge_case_rows,
    generate_text,
    split_words,
    with_conflicting_columns,
)


def brute_force_substring_dedup(rows, window_size: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(distinct_documents(rows).items()):
        words = split_words(text)
        windows = [
            " ".join(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        removed_positions = {
            start + n
            for start, window in enumerate(windows)
            if window in seen
            for n in range(window_size)
        }
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduped_text))
        seen.update(windows)
    return results


@pytest.mark.parametrize(
    "bundle_bytes", [1 << 30, 50_000], ids=["one bundle", "many bundles"]
)
def test_matches_brute_force_on_edge_cases_and_at_window_size_boundary(
    spark, bundle_bytes
):
    rows = [
        *edge_case_rows(),
        (100, generate_text(7, 80)),
        (101, f"a {generate_text(7, 49)} b"),
        (102, f"a {generate_text(7, 50)} b"),
    ]

    result_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), bundle_bytes=bundle_bytes
    )

    assert sorted(result_df.collect()) == brute_force_substring_dedup(rows, 50)


@pytest.mark.parametrize(("depth", "cells_per_byte"), [(2, 1), (1, 1e-9), (3, 0.05)])
def test_result_is_independent_of_sketch_size(spark, depth, cells_per_byte):
    rng = random.Random(0)
    rows = [
        (n, " ".join(rng.choices("abcde", k=rng.randint(0, 60))) + " hot" * (n % 3 * 5))
        for n in range(300)
    ]

    result_df = remove_repeated_passages(
        documents(spark, rows), 6, depth, cells_per_byte, bundle_bytes=2000
    )

    assert sorted(result_df.collect()) == brute_force_substring_dedup(rows, 6)


def test_texts_with_same_id_are_not_deduplicated_against_each_other(spark):
    result_df = remove_repeated_passages(
        documents(spark, [(1, "a b c"), (1, "a b d"), (2, "b d e")]), window=2
    )

    assert sorted(row.text for row in result_df.collect()) == ["a b c", "a b d", "e"]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
