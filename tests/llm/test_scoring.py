"""Tests for HMM forward-backward against path enumeration, and for document scores against unigram counts."""

import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlemill.llm import hmm, queries
from candlemill.llm.hmm import SYMBOL, HiddenMarkovModel, baum_welch
from candlemill.llm.scoring import score_documents
from candlemill.llm.text import counts_to_offsets
from tests.llm.texts import (
    data_folder,
    distinct_documents,
    documents,
    ascii_lower,
    edge_case_rows,
    split_words,
    with_conflicting_columns,
)

SEQUENCES = [[0, 3], [2], [1, 1, 0, 3, 2], [3, 0], [2, 2, 1]]


def pack_sequences(sequences) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sequences), counts_to_offsets(
        [len(sequence) for sequence in sequences]
    )


@pytest.fixture
def model() -> HiddenMarkovModel:
    sample_dirichlet = np.random.default_rng(1).dirichlet
    return HiddenMarkovModel(
        sample_dirichlet([1] * 3),
        sample_dirichlet([1] * 3, 3),
        sample_dirichlet([1] * 4, 3).T,
    )


def test_forward_backward_matches_path_enumeration(model):
    log_likelihoods = []
    counts = np.zeros((1 + 3 + 4, 3))
    parameters = np.vstack([model.start, model.transitions, model.emissions])
    for symbols in SEQUENCES:
        indices_by_path = [
            [
                (0, path[0]),
                *((1 + a, b) for a, b in pairwise(path)),
                *((4 + s, b) for s, b in zip(symbols, path)),
            ]
            for path in product(range(3), repeat=len(symbols))
        ]
        path_probabilities = [
            math.prod(parameters[index] for index in indices)
            for indices in indices_by_path
        ]
        log_likelihoods.append(math.log10(sum(path_probabilities)))
        for indices, probability in zip(indices_by_path, path_probabilities):
            np.add.at(
                counts, tuple(zip(*indices)), probability / sum(path_probabilities)
            )

    assert model.log_likelihoods(*pack_sequences(SEQUENCES)) == pytest.approx(
        log_likelihoods, rel=1e-12
    )
    assert model.expected_counts(*pack_sequences(SEQUENCES)) == pytest.approx(
        counts, rel=1e-4
    )


def test_training_increases_likelihood_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(hmm, "_FAN_IN", 2)
    sequences = [
        np.array([n % 2 * 2, n % 2 * 2 + 1] * (3 + n % 7), SYMBOL) for n in range(60)
    ]
    sequences_df = documents(
        spark, [(sequence.tobytes(),) for sequence in sequences], "sequence binary"
    )

    trials = [
        (sequences_df, 1),
        (sequences_df.coalesce(1), 3),
        (sequences_df.repartition(5), 3),
    ]
    (baseline, _), (trained, counts), (repartitioned, _) = (
        baum_welch(df, 4, 2, iterations) for df, iterations in trials
    )

    assert (
        trained.log_likelihoods(*pack_sequences(sequences)).sum()
        > baseline.log_likelihoods(*pack_sequences(sequences)).sum()
    )
    assert repartitioned.emissions == pytest.approx(trained.emissions, abs=1e-5)
    assert counts == pytest.approx(np.bincount(np.concatenate(sequences)), rel=1e-5)


@pytest.mark.parametrize(
    "held_out", ["IF(doc_id = 5, NULL, doc_id IN (1, 8, 13, 16))", "true"]
)
def test_token_counts_and_base_scores_for_edge_case_rows(spark, held_out):
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows()))

    scores_by_id = {
        row.doc_id: row
        for row in score_documents(
            docs_df, F.expr(held_out), bundle_bytes=60_000
        ).collect()
    }

    tokens_by_id = {
        doc_id: [*split_words(ascii_lower(text)), None]
        for doc_id, text in distinct_documents(edge_case_rows()).items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_id.items()
        if not scores_by_id[doc_id].held_out
        for token in tokens
    )
    assert scores_by_id.keys() == tokens_by_id.keys() and scores_by_id[5].held_out is (
        held_out == "true"
    )
    denominator = counts.total() + len(counts) + 1
    for doc_id, tokens in tokens_by_id.items():
        base_score = sum(
            math.log10((counts[token] + 1) / denominator) for token in tokens
        )
        in_vocab_count = sum(token in counts for token in tokens)
        assert scores_by_id[doc_id][2:6] == (
            len(tokens),
            in_vocab_count,
            counts.total(),
            pytest.approx(base_score, abs=1e-9),
        )
        assert -math.inf < scores_by_id[doc_id].score < 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    scored_df = queries.document_likelihoods(spark, data_folder("sf0.01")).filter(
        "held_out"
    )

    improved_count, total_count = scored_df.selectExpr(
        "count_if(score > base_score)", "count(*)"
    ).first()

    assert total_count > 100 and improved_count >= 0.95 * total_count


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, []), F.lit(False)).collect() == []
