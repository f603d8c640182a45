"""Tests for language identification: held-out accuracy, calibration and rejection."""

import numpy as np
import pytest

from candlemill.llm import queries
from candlemill.llm.language import (
    UNDETERMINED,
    TrainingConfig,
    identify_language,
    train_language_model,
)
from tests.llm.texts import (
    SYLLABLES,
    data_folder,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(seed, 1 + seed % 30, language), language)
        for language in SYLLABLES
        for seed in range(80)
    ]
    return with_conflicting_columns(
        documents(
            spark,
            [*rows, *rows[:9], (None, "void"), ("123", "void"), ("text", None)],
            LABELLED_SCHEMA,
        )
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    folder = data_folder("sf0.01")

    predictions_df = queries.document_languages(spark, folder).join(
        queries.read_corpus(spark, folder), "doc_id"
    )

    rows = (
        predictions_df.filter("held_out")
        .selectExpr("int(lang = lang_pred)", "score", "int(rejected)")
        .collect()
    )
    accuracy, confidence, rejection_rate = np.mean(rows, axis=0)
    assert (
        len(rows) > 150
        and accuracy >= 0.98
        and abs(accuracy - confidence) < 0.05
        and rejection_rate <= 0.01
    )


def test_rejects_unknown_languages(spark, model):
    texts = [generate_text(500, 9, language) for language in SYLLABLES] + [
        "語言 文字 試験",
        "λόγος καί",
    ]

    rows = identify_language(documents(spark, enumerate(texts)), model).collect()

    assert model.languages == ("east", "north", "south")
    assert [row.lang_pred for row in rows[:3]] == list(SYLLABLES)
    assert [row.rejected for row in rows] == [False] * 3 + [True] * 2


def test_classifies_long_text_without_truncation(spark, model):
    text = (
        f"{generate_text(1, 100, 'north')} " * 1000
        + f"{generate_text(2, 100, 'south')} " * 3000
    )

    assert (
        identify_language(documents(spark, [(1, text)]), model).first().lang_pred
        == "south"
    )


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = identify_language(
        with_conflicting_columns(documents(spark, edge_case_rows())), model
    ).collect()

    assert [(row.doc_id, row.text) for row in rows] == edge_case_rows()
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in model.languages
            if has_letter
            else (row.lang_pred, row.score) == (UNDETERMINED, 0)
        )
        assert (
            0 <= row.score <= 1
            and row.rejected == (row.score < 0.5)
            and row["a.b"] == "extra"
        )


def test_training_sample_is_independent_of_duplicates_and_partitioning(labelled):
    config = TrainingConfig(sample_rows=30, steps=20)

    expected, actual = (
        train_language_model(df, config)
        for df in (labelled, labelled.union(labelled).repartition(5))
    )

    assert (
        np.array_equal(expected.embeddings, actual.embeddings)
        and expected.temperature == actual.temperature
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = train_language_model(documents(spark, [], LABELLED_SCHEMA))

    assert identify_language(documents(spark, [(1, "text")]), model).collect() == [
        (1, "text", UNDETERMINED, 0, True)
    ]
    assert identify_language(documents(spark, []), model).collect() == []
