"""Tests that each corpus pipeline stage drops exactly the documents it targets."""

import pytest

import corpus_pipeline
from tests.llm.texts import (
    SYLLABLES,
    documents,
    replace_words,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id long, text string, lang string"
CLEAN_DOCS = [
    (n, generate_text(100 + n, 120, language), language)
    for n, language in enumerate(list(SYLLABLES) * 20)
]
QUESTION = generate_text(999, 15, "north")

BAD_DOCS_BY_STAGE = {
    "language_id": [
        (100, None, "north"),
        (101, "12 + 34", None),
        (102, "語言 文字 試験", None),
    ],
    "exact_dedup": [
        (110, CLEAN_DOCS[0][1], None),
        (111, CLEAN_DOCS[1][1].replace(" ", "", 3), "south"),
    ],
    "near_dedup": [(120, replace_words(CLEAN_DOCS[2][1], 60), "east")],
    "decontamination": [
        (130, f"{generate_text(998, 50, 'north')} {QUESTION}.", "north")
    ],
}


@pytest.fixture
def folder(spark, tmp_path) -> str:
    documents(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_filter_drops_only_targeted_documents_and_preserves_schema(spark, folder):
    rows = CLEAN_DOCS + [
        row for bad_docs in BAD_DOCS_BY_STAGE.values() for row in bad_docs
    ]

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = with_conflicting_columns(documents(spark, rows, DOCS_SCHEMA))
        rows = [row for row in rows if row not in BAD_DOCS_BY_STAGE[name]]

        filtered_df = stage(spark, docs_df, folder)

        assert filtered_df.dtypes == docs_df.dtypes
        assert (
            sorted(filtered_df.collect())
            == with_conflicting_columns(documents(spark, rows, DOCS_SCHEMA)).collect()
        ), name


def test_edge_case_rows_are_packed_once_or_dropped(spark, folder):
    rows = [
        *CLEAN_DOCS[::3],
        *(
            (None if n is None else n % 1000 + 1000, text, "south")
            for n, text in edge_case_rows()
        ),
    ]
    documents(spark, rows, DOCS_SCHEMA).write.parquet(f"{folder}/documents.parquet")

    pieces = corpus_pipeline.run(spark, folder).select("doc_id", "piece").collect()

    packed_ids = {doc_id for doc_id, _ in pieces}
    assert len(set(pieces)) == len(pieces) > len(packed_ids)
    assert packed_ids >= {
        1012,
        1014,
        *(n for n, _, _ in CLEAN_DOCS[::3]),
    } and packed_ids.isdisjoint({None, 1000, 1009, 1015})


def test_empty_input_returns_no_rows(spark, folder):
    documents(spark, [], DOCS_SCHEMA).write.parquet(f"{folder}/documents.parquet")

    assert corpus_pipeline.run(spark, folder).collect() == []
