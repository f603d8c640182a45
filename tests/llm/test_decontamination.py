"""Tests for shift-table contamination detection against a brute-force scan."""

import random
import re

import numpy as np
import pytest

from candlemill.llm.decontamination import PatternSet, find_contamination
from tests.llm.texts import (
    documents,
    ascii_lower,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(text: str | None, items, window: int) -> tuple:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
        )

    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ):
        width = min(window, len(item_words))
        patterns = {
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if words[start : start + width] in patterns
        ):
            hit_positions.update(range(start, start + width))
            item_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in item_ids - {None}),
        bool(hit_positions),
    )


def assert_contamination_matches(result_df, rows, items, window: int) -> None:
    columns = "doc_id", "text", "n_words", "hit_words", "item_ids", "contaminated"
    expected = [
        (*row, *brute_force_contamination(row[1], items, window)) for row in rows
    ]
    assert sorted(map(tuple, result_df.select(*columns).collect()), key=str) == sorted(
        expected, key=str
    )


def test_edge_case_documents_and_items_match_brute_force(spark):
    suffix = " ".join(generate_text(2, 30_000).split()[-10:])
    items = [
        (10, generate_text(1, 12).replace(" ", "; ")),
        (9, generate_text(1, 10)),
        (9, suffix),
        (None, "One!"),
        (3, None),
        (4, "-"),
    ]
    rows = [
        *edge_case_rows(),
        (70, generate_text(1, 9)),
        (71, " ".join(generate_text(1, 12).split()[9:])),
    ]

    result_df = find_contamination(
        with_conflicting_columns(documents(spark, rows)).coalesce(1),
        documents(spark, items * 2, ITEMS_SCHEMA),
    )

    assert_contamination_matches(result_df, rows, items, window=10)
    assert result_df.select("found", "doc", "`a.b`").distinct().collect() == [
        ("extra",) * 3
    ]


@pytest.mark.parametrize(
    "part_bytes", [1 << 20, 250], ids=["one part", "several parts"]
)
def test_finds_overlapping_matches_with_small_vocabulary(spark, part_bytes):
    rng = random.Random(0)
    items = [
        (n, " ".join(rng.choices("abcd", k=rng.randint(3, 12)))) for n in range(40)
    ]
    rows = [
        (n, " ".join(rng.choices("abcdE", k=rng.randint(0, 400)))) for n in range(60)
    ]

    result_df = find_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA), 6, part_bytes
    )

    assert_contamination_matches(result_df, rows, items, window=6)


def test_shift_table_skips_most_positions():
    words = np.random.default_rng(0).integers(5000, size=100_000)
    patterns = PatternSet(words[500:1500].reshape(-1, 10), np.arange(100))

    assert sorted(patterns.find(words)[0]) == list(range(500, 1500, 10))
    assert len(patterns.stops(words)) < len(words) / 100


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "a b")])
    items_df = documents(spark, [(1, "a")], ITEMS_SCHEMA)

    assert find_contamination(docs_df.limit(0), items_df).collect() == []
    assert find_contamination(docs_df, items_df.limit(0)).collect() == [
        (1, "a b", 2, [], [], False)
    ]
