"""Tests for sequence packing: token round trips, bin count lower bounds and cross-partition exchanges."""

from collections import defaultdict
from itertools import accumulate, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.llm import queries, tokens
from candlemill.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    bin_count_lower_bound,
    pack_pieces,
)
from candlemill.llm.tokens import supports_per_word_encoding, tokenize_into_pieces
from tests.llm.texts import (
    data_folder,
    distinct_documents,
    documents,
    edge_case_rows,
    tokenizer_file,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


def count_sequences(rows, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and total <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_round_trip_through_packed_sequences(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "BLOCK_BYTES", 500)
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    rows = [
        *edge_case_rows(),
        (50, "it's 'tis a\u0301 \u0301 ΟΔΟΣ, İ. \u0958! b'' <|endoftext|>x\x1c\x85y"),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    assert supports_per_word_encoding(tokenizer) == name.startswith("word")

    packed_df = pack_pieces(
        tokenize_into_pieces(
            with_conflicting_columns(documents(spark, rows)),
            tokenizer_file(name),
            1,
            512,
        ),
        512,
    )

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    pieces = sorted(packed_df.collect())
    unpacked_tokens = defaultdict(list)
    for row in pieces:
        assert row.start == 512 * row.piece == len(unpacked_tokens[row.doc_id])
        unpacked_tokens[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert count_sequences(pieces, 512) == len(sequences)
    assert unpacked_tokens == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in distinct_documents(rows).items()
    }


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.integers(1, 24), min_size=1, max_size=6))
def test_lower_bound_never_exceeds_optimal_bin_count(lengths):
    # Best-fit packing is optimal for at least one permutation of the lengths.
    optimal_bins = min(
        pack_best_fit(np.array(order), 24)[0].max() + 1
        for order in set(permutations(lengths))
    )

    assert (
        -(-sum(lengths) // 24)
        <= bin_count_lower_bound(np.array(lengths), 24)
        <= optimal_bins
    )


@pytest.mark.parametrize(
    ("lengths", "bins"), [([51] * 10, 10), ([34] * 10, 5), ([70] * 4 + [35] * 4, 6)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert sum(lengths) <= 100 * (bins - 1)
    assert (
        bin_count_lower_bound(np.array(lengths), 100)
        == pack_best_fit(np.array(lengths), 100)[0].max() + 1
        == bins
    )


def test_cross_partition_exchanges_reduce_sequence_count(spark):
    lengths = np.random.default_rng(0).integers(20, 45, 3000).tolist()
    pieces_df = documents(
        spark, [(n, 0, length) for n, length in enumerate(lengths)], PIECES_SCHEMA
    )

    baseline, exchanged, repartitioned = (
        sorted(
            pack_pieces(
                df, 100, partition_pieces=100, exchanges=num_exchanges
            ).collect()
        )
        for df, num_exchanges in [
            (pieces_df, 0),
            (pieces_df, 3),
            (pieces_df.repartition(5), 3),
        ]
    )

    assert [row.length for row in exchanged] == lengths and exchanged == repartitioned
    assert count_sequences(exchanged, 100) < count_sequences(baseline, 100)


def test_handles_duplicate_null_empty_and_oversized_pieces(spark):
    rows = [
        (1, 0, 4),
        (1, 0, 4),
        (1, 0, 2),
        (2, 0, 4),
        (None, 0, 1),
        (3, None, 1),
        (4, 0, None),
        (5, 0, 0),
    ]
    pieces_df = with_conflicting_columns(documents(spark, rows, PIECES_SCHEMA))

    packed_df = pack_pieces(pieces_df, 8).select(
        "doc_id", "length", "offset", "row", "`a.b`"
    )

    assert sorted(packed_df.collect()) == [
        (1, 4, 0, "extra", "extra"),
        (2, 4, 4, "extra", "extra"),
    ]
    assert queries.packing_plan(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(pieces_df, 3)


def test_stored_documents_are_packed_near_optimally(spark):
    rows = queries.packed_sequences(spark, data_folder("sf0.001")).collect()

    assert count_sequences(rows, 4096) <= sum(row.length for row in rows) // 4096 + 2
