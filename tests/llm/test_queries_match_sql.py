"""Tests that corpus queries with deterministic results match their reference SQL."""

import pytest

from candlemill.llm import queries, queries_sql
from tests.compare import DataSet, assert_same_rows
from tests.llm.texts import data_folder

SQL_BY_QUERY = {
    queries.exact_copies: queries_sql.EXACT_DUPLICATES,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.near_copies: queries_sql.NEAR_DUPLICATES,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
}


@pytest.fixture(scope="module")
def stored() -> DataSet:
    return DataSet(data_folder("sf0.001"))


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, stored, query):
    assert_same_rows(query(spark, stored.folder), stored.sql(SQL_BY_QUERY[query]))


def test_stored_documents_are_balanced_across_shards(spark, stored):
    assignments = queries.shard_documents(spark, stored.folder).toArrow()

    doc_sizes = stored.sql("SELECT doc_id, strlen(text) + 1 AS size FROM documents")
    assert_same_rows(assignments.select(["doc_id", "size"]), doc_sizes)
    shard_sizes = (
        assignments.group_by("shard")
        .aggregate([("size", "sum")])["size_sum"]
        .to_numpy()
    )
    assert (
        len(shard_sizes) == queries.NUM_SHARDS
        and abs(shard_sizes - shard_sizes.mean()).max()
        <= doc_sizes["size"].to_numpy().max()
    )
