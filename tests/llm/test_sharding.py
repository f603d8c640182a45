"""Tests for sharding: balanced shards, contiguous slots and a small edge cut."""

import random
from collections import Counter

from pyspark.sql import functions as F

from candlemill.llm.sharding import assign_shards, build_duplicate_edges
from tests.llm.texts import (
    distinct_documents,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)

LINKS_SCHEMA = "doc_id long, neighbour long"


def collect_shard_assignments(assignments_df) -> dict[int, int]:
    rows = assignments_df.collect()
    counts = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == sorted(
        (s, n) for s in counts for n in range(counts[s])
    )
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row.shard for row in rows}


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(spark):
    rows = [
        (
            n,
            (
                "hot" * 9
                if n % 3 == 0
                else f"pair {n // 3}" if n < 300 else f"{n}" * (n % 17)
            ),
        )
        for n in range(1800)
    ]
    docs_df = documents(spark, [(n, text or f"single {n}") for n, text in rows])

    shard_by_id = collect_shard_assignments(
        assign_shards(docs_df, build_duplicate_edges(docs_df), 6, F.length("text"))
    )

    shard_sizes = Counter()
    for doc_id, text in docs_df.collect():
        shard_sizes[shard_by_id[doc_id]] += len(text)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 6) <= 64 for shard in range(6)
    )
    assert sum(shard_by_id[n] == shard_by_id[n + 1] for n in range(1, 300, 3)) >= 90


def test_refinement_reduces_edge_cut_when_all_shards_are_full(spark):
    randrange = random.Random(0).randrange
    pairs = [(n, n // 50 * 50 + randrange(50)) for n in range(200) for _ in range(6)]
    docs_df = spark.range(200).toDF("doc_id")
    edges_df = documents(spark, pairs, LINKS_SCHEMA)

    before = collect_shard_assignments(
        assign_shards(docs_df, edges_df, 4, F.lit(1), passes=0)
    )
    after = collect_shard_assignments(assign_shards(docs_df, edges_df, 4, F.lit(1)))

    assert list(Counter(after.values()).values()) == [50] * 4
    assert sum(after[a] != after[b] for a, b in pairs) < 0.4 * sum(
        before[a] != before[b] for a, b in pairs
    )


def test_edge_case_documents_are_assigned_once_regardless_of_partitioning(spark):
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows()))
    edges_df = with_conflicting_columns(
        documents(
            spark,
            [(1, 2), (2, 1), (1, 2), (3, 3), (4, None), (None, 5), (6, 777)],
            LINKS_SCHEMA,
        )
    )
    null_weight = F.lit(None)

    shard_by_id = collect_shard_assignments(
        assign_shards(docs_df, edges_df, 4, null_weight)
    )

    assert shard_by_id.keys() == distinct_documents(edge_case_rows()).keys()
    assert (
        sorted(Counter(shard_by_id.values()).values()) == [5, 5, 5, 6]
        and shard_by_id[1] == shard_by_id[2]
    )
    assert (
        collect_shard_assignments(
            assign_shards(docs_df.repartition(3), edges_df, 4, null_weight)
        )
        == shard_by_id
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])

    assert (
        assign_shards(docs_df, build_duplicate_edges(docs_df), 16, F.lit(1)).collect()
        == []
    )
