"""A hidden Markov model over symbol sequences, trained with distributed Baum-Welch (Rabiner 1989).

Each task runs the scaled forward-backward algorithm on its partition, vectorized across sequences. Spark sums the
expected counts, and the parameters are re-estimated from the totals. Model size depends only on the hyperparameters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.text import (
    counts_to_offsets,
    slice_batch,
    sum_segments,
    expand_run_lengths,
)

# The dtype of stored sequences, and the number of sequence bytes a task processes per batch.
SYMBOL = np.dtype("<u2")
_BATCH_BYTES = 2 << 20

# Additive smoothing for the expected counts, so no event has zero probability.
_PSEUDOCOUNT = 0.01

# The number of expected counts per shuffled row, and the number of tasks merged per partial aggregate.
_ROW_NUMBERS = 1 << 14
_FAN_IN = 256


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities: initial state (``start``), ``transitions[from, to]`` and ``emissions[symbol, state]``."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        positions, step_offsets = _time_major_layout(np.diff(offsets))
        _, scales = self._forward(
            self.emissions.take(_reorder_symbols(symbols, positions), axis=0),
            step_offsets,
        )
        return sum_segments(np.log10(scales[positions, 0]), offsets)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the expected counts (E-step), stacked as one initial-state row, then transitions, then emissions."""
        positions, step_offsets = _time_major_layout(np.diff(offsets))
        symbols = _reorder_symbols(symbols, positions)
        evidence = self.emissions.astype(np.float32).take(symbols, axis=0)
        state_probs, scales = self._forward(evidence.copy(), step_offsets)
        evidence /= scales
        transitions_t = self.transitions.T.astype(np.float32)
        transition_weights = np.zeros_like(self.transitions)
        for prev_start, start, end in zip(
            step_offsets[-3::-1], step_offsets[-2::-1], step_offsets[::-1]
        ):
            prev_rows = slice(prev_start, prev_start + end - start)
            step_evidence = evidence[start:end]
            transition_weights += state_probs[prev_rows].T.dot(step_evidence)
            beta = step_evidence.dot(transitions_t)
            state_probs[prev_rows] *= beta
            evidence[prev_rows] *= beta
        emission_counts = np.column_stack(
            [
                np.bincount(symbols, weights, len(self.emissions))
                for weights in state_probs.T
            ]
        )
        return np.vstack(
            [
                state_probs[: step_offsets[1]].sum(axis=0, dtype=float),
                transition_weights * self.transitions,
                emission_counts,
            ]
        )

    def _forward(
        self, probs: np.ndarray, steps: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert emission probabilities to scaled forward probabilities in place, and return them with the scales."""
        transitions = self.transitions.astype(probs.dtype)
        ones = np.ones((len(self.start), 1), probs.dtype)
        scales = np.empty((len(probs), 1), probs.dtype)
        prior = np.tile(self.start.astype(probs.dtype), (steps[1], 1))
        for start, end in pairwise(steps):
            alpha = probs[start:end]
            alpha *= prior[: end - start]
            alpha /= alpha.dot(ones, out=scales[start:end])
            prior = alpha.dot(transitions)
        return probs, scales


def baum_welch(
    sequences: DataFrame,
    num_symbols: int,
    num_states: int,
    iterations: int,
    seed: int = 0,
) -> tuple[HiddenMarkovModel, np.ndarray]:
    """Fit an HMM to non-empty ``sequence`` values (arrays of `SYMBOL`) and return it with the count of each symbol.

    Each iteration scans all sequences in full. With no sequences, all symbols are equally likely.
    """
    if (
        min(num_symbols, num_states, iterations) < 1
        or num_symbols > 256**SYMBOL.itemsize
    ):
        raise ValueError(
            "a model has states, at most 65,536 symbols, and at least one iteration"
        )
    # Strong self-transitions and distinct initial emissions let states converge quickly on languages and topics.
    initial_emissions = np.random.default_rng(seed).gamma(
        0.5, size=(num_symbols, num_states)
    )
    counts = np.vstack(
        [
            np.ones(num_states),
            1 + 4 * num_states * np.eye(num_states),
            initial_emissions,
        ]
    )
    for _ in range(iterations):
        counts = _aggregate_expected_counts(sequences, _estimate_parameters(counts))
    return _estimate_parameters(counts), counts[1 + num_states :].sum(axis=1)


def _estimate_parameters(counts: np.ndarray) -> HiddenMarkovModel:
    start, transitions, emissions = np.split(
        counts + _PSEUDOCOUNT, [1, 1 + counts.shape[1]]
    )
    return HiddenMarkovModel(
        start[0] / start.sum(),
        transitions / transitions.sum(1, keepdims=True),
        emissions / emissions.sum(0),
    )


def _aggregate_expected_counts(
    sequences: DataFrame, model: HiddenMarkovModel
) -> np.ndarray:
    shape = 1 + len(model.start) + len(model.emissions), len(model.start)

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            for part in slice_batch(batch["sequence"], _BATCH_BYTES):
                encoded_sequences = part.to_pylist()
                offsets = counts_to_offsets(
                    [len(sequence) // SYMBOL.itemsize for sequence in encoded_sequences]
                )
                counts += model.expected_counts(
                    np.frombuffer(b"".join(encoded_sequences), SYMBOL), offsets
                )
        if counts.any():
            starts = np.arange(0, counts.size, _ROW_NUMBERS)
            rows = [
                row.tobytes()
                for row in np.split(counts.astype(np.float32).ravel(), starts[1:])
            ]
            yield pa.record_batch({"start": starts, "counts": rows})

    def sum_counts(rows: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(row.as_py(), np.float32).astype(float)
            for row in rows["counts"]
        )
        return pa.table(
            {"start": rows["start"][:1], "counts": [total.astype(np.float32).tobytes()]}
        )

    schema = "start long, counts binary"
    # Batch sequences of similar length together, since the longest one determines a batch's number of time steps.
    partials = sequences.sortWithinPartitions(F.length("sequence").desc()).mapInArrow(
        compute_partition_counts, schema
    )
    partials = partials.withColumn("team", F.floor(F.spark_partition_id() / _FAN_IN))
    totals = (
        partials.groupBy("start", "team")
        .applyInArrow(sum_counts, schema)
        .groupBy("start")
        .applyInArrow(sum_counts, schema)
    )
    counts = np.zeros(shape)
    for start, row in totals.collect():
        counts.ravel()[start : start + _ROW_NUMBERS] = np.frombuffer(row, np.float32)
    return counts


def _time_major_layout(lengths: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return each symbol's position in time-major order, and the offsets of the time steps.

    Longer sequences come first within a step, so the active sequences are always a prefix of the previous step's rows.
    """
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    step_offsets = counts_to_offsets(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    )
    sequence, step = expand_run_lengths(lengths)
    return step_offsets[step] + ranks[sequence], step_offsets.tolist()


def _reorder_symbols(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    reordered = np.empty(len(symbols), np.intp)
    reordered[positions] = symbols
    return reordered
