"""Shingle sets and their b-bit MinHash sketches (Li and König 2010)."""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from candlemill.llm.text import (
    Words,
    counts_to_offsets,
    mix64,
    slice_batch,
    sum_segments,
    hash_windows,
    build_word_rule,
)

SKETCH_SCHEMA = (
    "n_shingles long, digest binary, bands array<long>, signature array<long>"
)

_LOWER_CASE_RULE = build_word_rule(lower_case=True)


@dataclass(frozen=True)
class MinHash:
    """Texts are similar if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``threshold``.

    The first MinHash values form ``bands`` LSH bands of ``band_rows`` each. The signature stores the low ``bits`` bits
    of all ``permutations`` values (a multiple of 64). See `miss_rate` for the false negative rate.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 36
    band_rows: int = 5
    permutations: int = 256
    bits: int = 2
    estimate_risk: float = 1e-7

    def __post_init__(self):
        if (
            self.permutations % 64
            or not 0 < self.bands * self.band_rows <= self.permutations
        ):
            raise ValueError(
                "the permutations must be a multiple of 64, and enough for the bands"
            )
        if not (0 < self.threshold <= 1 and self.shingle_words > 0 and self.bits > 0):
            raise ValueError(
                "the threshold must be in (0, 1], with at least one word per shingle and one bit"
            )

    def miss_rate(self) -> float:
        """Return an upper bound on the false negative rate at the threshold. The rate drops sharply above it."""
        return (1 - self.threshold**self.band_rows) ** self.bands + self.estimate_risk

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A text shorter than a shingle counts as one."""
        shingle_sets = []
        for chunk in slice_batch(texts):
            words = Words.of(chunk, _LOWER_CASE_RULE)
            word_hashes = words.hashes()
            shingles = hash_windows(word_hashes, self.shingle_words)
            for start, end in pairwise(words.bounds.tolist()):
                if end - start < self.shingle_words:
                    shingle_sets.append(
                        hash_windows(word_hashes[start:end], end - start)
                    )
                else:
                    sorted_shingles = np.sort(
                        shingles[start : end - self.shingle_words + 1]
                    )
                    shingle_sets.append(
                        sorted_shingles[
                            np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                        ]
                    )
        return shingle_sets

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return a `SKETCH_SCHEMA` struct per text: shingle set size, 128-bit digest, band keys, packed signature."""
        shingle_sets = self.sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        shingles = np.concatenate([np.empty(0, np.uint64), *shingle_sets])
        offsets = counts_to_offsets(sizes)
        min_hashes = np.zeros((len(shingle_sets), self.permutations), np.uint64)
        min_hashes[sizes > 0] = self._minima(shingles, offsets[:-1][sizes > 0])
        band_hashes = min_hashes[:, : self.bands * self.band_rows].reshape(
            -1, self.bands, self.band_rows
        )
        bit_planes = [
            np.packbits((min_hashes >> bit & 1).astype(np.uint8), axis=1)
            for bit in range(self.bits)
        ]
        digests = np.column_stack(
            [sum_segments(shingles, offsets), sum_segments(mix64(shingles), offsets)]
        )
        columns = {
            "n_shingles": sizes,
            "digest": pa.array([digest.tobytes() for digest in digests], pa.binary()),
            "bands": _to_list_array(band_hashes.sum(axis=2)),
            "signature": _to_list_array(np.hstack(bit_planes)),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate row-wise Jaccard similarity from signatures, correcting for random collisions in the low bits."""
        bit_planes = (
            (left ^ right)
            .view(np.uint64)
            .reshape(-1, self.bits, self.permutations // 64)
        )
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(bit_planes, axis=1)).sum(
            axis=1
        )
        return self._corrected(self.permutations - n_mismatches)

    def least_estimate(self) -> float:
        """Return the estimate that a pair at the threshold falls below with probability at most ``estimate_risk``."""
        trials = self.permutations
        p_match = self.threshold + (1 - self.threshold) / 2**self.bits
        pmf = (
            math.comb(trials, k) * p_match**k * (1 - p_match) ** (trials - k)
            for k in range(trials)
        )
        return self._corrected(
            sum(cdf <= self.estimate_risk for cdf in accumulate(pmf))
        )

    def similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two sets meets the threshold. Empty sets never match."""
        merged = np.sort(np.concatenate([left, right]))
        n_shared = np.count_nonzero(merged[1:] == merged[:-1])
        return n_shared > 0 and n_shared / (len(merged) - n_shared) >= self.threshold

    def _corrected(self, n_matches: int | np.ndarray) -> float | np.ndarray:
        p_collision = 0.5**self.bits
        return (n_matches / self.permutations - p_collision) / (1 - p_collision)

    def _minima(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute a row of MinHash values per set. Each permutation multiplies the low 32 bits by an odd number."""
        seeds = mix64(np.arange(1, self.permutations + 1, dtype=np.uint64))
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        min_hashes = np.empty((self.permutations, len(starts)), np.uint32)
        for multiplier, row in zip(seeds.astype(np.uint32) | 1, min_hashes):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        # A product's low bits depend only on its inputs' low bits. Rehash to make them independent across permutations.
        return mix64(min_hashes.T + seeds)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    values = np.ascontiguousarray(matrix).view(np.int64)
    return pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1]).cast(
        pa.list_(pa.int64())
    )
