"""Tests for chunk-based exact deduplication against full-text comparison."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from candlemill.llm.exact_dedup import ChunkingConfig, find_exact_duplicates
from tests.llm.texts import (
    distinct_documents,
    documents,
    edge_case_rows,
    generate_text,
    split_words,
    with_conflicting_columns,
)


def brute_force_exact_dedup(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in distinct_documents(rows).items():
        groups["".join(split_words(text))].append((-len(text), doc_id))
    return sorted(
        (n, min(group)[1], len(group), n == min(group)[1])
        for group in groups.values()
        for _, n in group
    )


def test_edge_case_rows_match_brute_force(spark):
    result_df = find_exact_duplicates(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    )

    assert sorted(result_df.collect()) == brute_force_exact_dedup(edge_case_rows())


def test_handles_hash_collisions_and_respects_chunk_order(spark):
    rows = list(
        enumerate(
            [
                "aabb",
                "bbaa",
                "a abb",
                "aa",
                "aaaa",
                "aaaaaa",
                *[generate_text(n % 20, 3) for n in range(50)],
            ]
        )
    )
    collision_config = ChunkingConfig(
        shortest=1, longest=2, anchor_bytes=1, digest=F.length
    )

    assert sorted(
        find_exact_duplicates(
            documents(spark, rows), chunking=collision_config
        ).collect()
    ) == brute_force_exact_dedup(rows)


@pytest.mark.parametrize("language", ["south", "east"])
def test_chunking_is_lossless_and_insertion_changes_few_chunks(spark, language):
    texts = [
        generate_text(1, 8000, language),
        "inserted " + generate_text(1, 8000, language),
    ]

    (original_chunks,), (shifted_chunks,) = (
        documents(spark, enumerate(texts))
        .select(ChunkingConfig().chunks(F.col("text")))
        .collect()
    )

    assert "".join(original_chunks).encode("latin-1").decode() == texts[0]
    assert all(512 <= len(chunk) <= 8192 for chunk in original_chunks[:-1])
    assert (
        len(original_chunks) > 20
        and len(set(shifted_chunks) - set(original_chunks)) <= 3
    )


def test_different_texts_with_same_id_return_separate_rows(spark):
    result_df = find_exact_duplicates(
        documents(spark, [(1, "a"), (2, "a"), (2, "b")]), carry={"first": F.col("text")}
    )

    assert sorted(result_df.collect()) == [
        (1, 1, 2, True, "a"),
        (2, 1, 2, False, "a"),
        (2, 2, 1, True, "b"),
    ]


def test_large_duplicate_group_does_not_skew_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'same', string(id)) AS text"
    )

    result_df = find_exact_duplicates(docs_df)

    partition_counts = (
        result_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_if("kept"))
        .collect()
    )
    assert (
        sum(row[2] for row in partition_counts) == 6001
        and max(row[1] for row in partition_counts) < 9000 / 4
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
