"""Tests for MinHash near-duplicate detection against brute-force pairwise Jaccard similarity."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from candlemill.llm import near_dedup
from candlemill.llm.minhash import MinHash
from candlemill.llm.near_dedup import find_near_duplicates
from candlemill.operators import components, joins
from tests.llm.texts import (
    distinct_documents,
    documents,
    replace_words,
    ascii_lower,
    edge_case_rows,
    generate_text,
    split_words,
    with_conflicting_columns,
)


def shingles(text: str) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_dedup(rows) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in distinct_documents(rows).items()
    }
    group_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if (
            group_ids[a] != group_ids[b]
            and shingle_sets[a]
            and 5 * len(shingle_sets[a] & shingle_sets[b])
            >= 4 * len(shingle_sets[a] | shingle_sets[b])
        ):
            min_id, max_id = sorted([group_ids[a], group_ids[b]])
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in group_ids.items()
    )


def test_edge_cases_and_threshold_boundary_match_brute_force(spark):
    at_threshold = (generate_text(8, 104), generate_text(8, 84))
    below_threshold = (generate_text(9, 104), generate_text(9, 83))
    rows = [
        *edge_case_rows(),
        *enumerate([*at_threshold, *below_threshold, "a b a", "a b b a"], start=100),
    ]

    actual = sorted(
        find_near_duplicates(with_conflicting_columns(documents(spark, rows))).collect()
    )

    assert actual == brute_force_near_dedup(rows)
    assert [row.kept for row in actual if 100 <= row.doc_id < 104] == [
        True,
        False,
        True,
        True,
    ]


def test_splitting_skewed_buckets_into_blocks_preserves_groups(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", 20 * near_dedup.DOCUMENT_WEIGHT)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(joins, "shuffle_partitions", lambda spark: 200)
    monkeypatch.setattr(components, "EDGES_PER_TASK", 100)
    near_duplicates = [replace_words(generate_text(1, 150), n) for n in range(120)]
    words = generate_text(2, 900).split()
    sliding_windows = [
        " ".join(words[start : start + 100]) for start in range(0, 800, 10)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 100)} {generate_text(100 + n // 2, 10 + n % 30)}"
        for n in range(160)
    ]
    rows = list(
        enumerate(
            np.random.default_rng(0)
            .permutation([*near_duplicates, *sliding_windows, *shared_prefix_texts])
            .tolist()
        )
    )

    assert sorted(
        find_near_duplicates(documents(spark, rows)).collect()
    ) == brute_force_near_dedup(rows)


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared_words", [0, 54, 84])
def test_jaccard_estimate_corrects_for_random_collisions(bits, shared_words):
    minhash = MinHash(bits=bits)
    texts = [
        text
        for seed in range(100)
        for text in (
            generate_text(seed, 104),
            generate_text(seed, shared_words) or f"own{seed}",
        )
    ]

    signatures = np.array(
        minhash.sketch(pa.array(texts)).field("signature").to_pylist()
    )

    estimates = minhash.estimate(signatures[0::2], signatures[1::2])
    assert signatures.shape[1] * 64 == bits * minhash.permutations
    assert estimates.mean() == pytest.approx(max(shared_words - 4, 0) / 100, abs=0.025)
    assert shared_words < 84 or estimates.min() > minhash.least_estimate() > 0.5


def test_lsh_band_matches_at_threshold_are_consistent_with_miss_rate():
    minhash = MinHash()
    texts = [
        text
        for seed in range(500)
        for text in (generate_text(seed, 24), generate_text(seed, 20))
    ]

    bands = np.array(minhash.sketch(pa.array(texts)).field("bands").to_pylist())

    match_counts = (bands[0::2] == bands[1::2]).sum(axis=1)
    match_probability = 0.8**minhash.band_rows
    assert minhash.miss_rate() < 1e-6
    assert match_counts.mean() == pytest.approx(
        minhash.bands * match_probability, rel=0.05
    )
    assert match_counts.var() == pytest.approx(
        minhash.bands * match_probability * (1 - match_probability), rel=0.25
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
