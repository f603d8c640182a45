"""Vectorized word splitting and hashing for Arrow batches of text, without creating a Python object per word."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\v\f\r"
BATCH_BYTES = 8 << 20
SLICE_BYTES = 1 << 20

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_word_rule(separators: bytes = WHITE_SPACE, lower_case: bool = False) -> bytes:
    """Build a `bytes.translate` table that maps separators to spaces and optionally lowercases ASCII letters."""
    table = bytes(_SPACE if value in separators else value for value in range(256))
    return table.lower() if lower_case else table


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has the words ``bounds[t]:bounds[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, rule: bytes) -> "Words":
        """Split texts into words using a table from `build_word_rule`. Null text has no words."""
        data, offsets = encode_space_delimited(texts, rule)
        boundaries = (
            np.flatnonzero(np.diff(np.frombuffer(data, np.uint8) != _SPACE)) + 1
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = pa.py_buffer(counts_to_offsets(self.ends - self.starts))
        values = pa.py_buffer(self.data.translate(None, b" "))
        return pa.LargeStringArray.from_buffers(len(self.starts), offsets, values)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds give independent hashes."""
        key = mix64(np.array([seed + 1], np.uint64))
        lengths = self.ends - self.starts
        hashes = mix64(
            mix64(self.load(self.starts, lengths) ^ key) + lengths.view(np.uint64)
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) // 8
        word_idx, block_idx = expand_run_lengths(extra_block_counts)
        word_idx = long_words[word_idx]
        byte_offsets = 8 * block_idx + 8
        blocks = self.load(
            self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
        )
        hashes[long_words] += sum_segments(
            mix64(mix64(blocks ^ key) - byte_offsets.view(np.uint64)),
            counts_to_offsets(extra_block_counts),
        )
        return hashes

    def load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        unaligned_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each sliding window of ``width`` words within a single text."""
        text_idx, positions = expand_run_lengths(np.maximum(self.counts - width + 1, 0))
        return self.bounds[text_idx] + positions


def encode_space_delimited(
    texts: pa.Array | pa.ChunkedArray, rule: bytes
) -> tuple[bytes, np.ndarray]:
    """Concatenate texts as space-prefixed UTF-8 translated by ``rule``. Return the bytes and each prefix's offset.

    The data is padded with eight trailing spaces so that a uint64 can be read at any byte of a text.
    """
    binary = texts.cast(pa.large_binary())
    binary = binary.combine_chunks() if isinstance(binary, pa.ChunkedArray) else binary
    empty = pa.scalar(b"", binary.type)
    space = pa.scalar(b" ", binary.type)
    prefixed = pc.binary_join_element_wise(
        empty, binary, space, null_handling="replace"
    )
    offsets = counts_to_offsets(pc.binary_length(prefixed).to_numpy())
    return (
        b"".join([(prefixed.buffers()[2] or b"")[: offsets[-1]], b" " * 8]).translate(
            rule
        ),
        offsets,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values with the bijective SplitMix64 finalizer (Steele et al. 2014)."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` hashes. Each pass doubles the covered width."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        covered += step
        hashes = mix64(hashes[:-step] * 0x9E3779B97F4A7C15 + hashes[step:] + covered)
    return hashes


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by at least one range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - counts_to_offsets(counts)[run_idx]


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` along the first axis. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def slice_batch(
    texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split a batch into consecutive slices of whole texts, each under ``size`` bytes excluding its last text."""
    byte_offsets = counts_to_offsets(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    )[:-1]
    split_points = np.flatnonzero(np.diff(byte_offsets // size)) + 1
    return (texts[start:end] for start, end in pairwise([0, *split_points, len(texts)]))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at `BATCH_BYTES`, unless the session already sets a limit.

    Spark's default of 10,000 rows is tens of megabytes of documents, which both the JVM and Python hold off-heap.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers outlive their tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to a text column, using `slice_batch` to keep its arrays small."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays([func(chunk) for chunk in slice_batch(texts)])
        release_memory()
        return results

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()
