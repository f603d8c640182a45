"""Benchmark contamination detection using Wu-Manber multi-pattern search (Wu and Manber 1994).

The search operates on words, and the patterns are the word n-grams of the benchmark items. A shift table maps each
two-word block to the distance the search can skip. Where the shift is zero, the patterns ending in that block are
looked up and verified word by word.

The documents are never shuffled. The lookup tables are sent to the executors, one bounded benchmark part at a time.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.text import (
    Words,
    counts_to_offsets,
    range_coverage_mask,
    mix64,
    text_udf,
    expand_run_lengths,
    build_word_rule,
)
from candlemill.scratch import freeze

# Every non-alphanumeric ASCII character is a word delimiter.
WORD_RULE = build_word_rule(
    bytes(value for value in range(128) if not chr(value).isalnum()), lower_case=True
)

# The vectorized search uses one cursor per this many words, all advancing in lockstep.
_LANE_WORDS = 128


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = 4 << 20
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (zero-based match positions), the matched ``item_ids``, and ``contaminated``.

    A word is a hit if it is part of a match of ``window`` consecutive words of an item, or of an entire shorter item.
    Matching is ASCII case-insensitive. ``benchmark`` has the columns ``item_id`` and ``text``; the ids are returned as
    sorted strings. The documents are scanned once per ``part_bytes`` of benchmark, which bounds lookup table memory.

    Null text has no words, and an item with no words never matches. Items that share an id are listed once, and an item
    with a null id produces hits but is not listed. All rows are returned, including duplicates, and existing columns
    with the output names are replaced.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    empty_result = "struct(0L AS n_words, CAST(array() AS array<int>) AS hit, CAST(array() AS array<string>) AS ids)"
    df = docs.selectExpr("struct(*) AS doc", f"{empty_result} AS found")
    for part_index, items in enumerate(_partition_benchmark(benchmark, part_bytes)):
        # Materialize between parts so a task never holds the lookup tables of two parts at once.
        searched = (freeze(df) if part_index else df).withColumn(
            "new", _match_benchmark_items(F.col("doc.text"), items, window)
        )
        merged = "array_union(found.hit, new.hit) AS hit, array_union(found.ids, new.ids) AS ids"
        df = searched.selectExpr(
            "doc", f"struct(new.n_words AS n_words, {merged}) AS found"
        )
    result_cols = {
        "n_words": F.col("found.n_words"),
        "hit_words": F.sort_array("found.hit"),
        "item_ids": F.sort_array(F.array_compact("found.ids")),
        "contaminated": F.size("found.hit") > 0,
    }
    passthrough_cols = {
        name: F.col("doc")[name]
        for name in docs.columns
        if name.lower() not in result_cols
    }
    return df.select(
        *[value.alias(name) for name, value in (passthrough_cols | result_cols).items()]
    )


class PatternSet:
    """Wu-Manber tables for patterns of one length. ``windows`` has one row of word ids per occurrence in an item."""

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        self.length = windows.shape[1]
        self.block = min(2, self.length)
        self.slot_bits = (16 * len(windows) + 1024).bit_length()
        keys = self._keys(windows[:, -self.block], windows[:, -1], windows[:, 0])
        order = np.lexsort([*windows.T, keys])
        windows, self.items = windows[order], items[order]
        distinct = np.flatnonzero(
            np.r_[True, (windows[1:] != windows[:-1]).any(axis=1)]
        )
        self.patterns = windows[distinct]
        self.keys = keys[order][distinct]
        self.item_bounds = np.append(distinct, len(windows))
        self.shifts = np.full(
            1 << self.slot_bits, min(self.length - self.block + 1, 255), np.uint8
        )
        for end in range(self.block - 1, self.length):
            slots = self._slots(
                self.patterns[:, end - self.block + 1], self.patterns[:, end]
            )
            self.shifts[slots] = min(self.length - 1 - end, 255)

    def stops(self, words: np.ndarray) -> np.ndarray:
        """Return the end positions of candidate matches, where the shift is zero."""
        cursors = np.arange(self.length - 1, len(words), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(words))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._slots(words[cursors - self.block + 1], words[cursors])
            ]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match."""
        ends = self.stops(words)
        keys = self._keys(
            words[ends - self.block + 1], words[ends], words[ends - self.length + 1]
        )
        starts = ends - self.length + 1
        matches = [(ends[:0], ends[:0])]
        patterns = np.searchsorted(self.keys, keys)
        limits = np.searchsorted(self.keys, keys, "right")
        while (pending := patterns < limits).any():
            starts = starts[pending]
            patterns = patterns[pending]
            limits = limits[pending]
            is_match = (
                words[starts[:, None] + np.arange(self.length)]
                == self.patterns[patterns]
            ).all(axis=1)
            matches.append((starts[is_match], patterns[is_match]))
            patterns = np.where(is_match, limits, patterns + 1)
        return tuple(map(np.concatenate, zip(*matches)))

    def items_of(self, texts: np.ndarray, patterns: np.ndarray) -> np.ndarray:
        """Expand (text, pattern) matches into rows of (text index, benchmark item index)."""
        texts, patterns = np.divmod(
            np.unique(texts * len(self.patterns) + patterns), len(self.patterns)
        )
        pair, offset = expand_run_lengths(
            self.item_bounds[patterns + 1] - self.item_bounds[patterns]
        )
        return np.column_stack(
            [texts[pair], self.items[self.item_bounds[patterns[pair]] + offset]]
        )

    def _slots(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix64(first.astype(np.uint64) << 32 | last.astype(np.uint64)) >> (
            64 - self.slot_bits
        )

    def _keys(
        self, first: np.ndarray, last: np.ndarray, prefix: np.ndarray
    ) -> np.ndarray:
        """Build lookup keys that bucket patterns by the hash of their last block, then by their first word."""
        return self._slots(first, last) << 32 | prefix.astype(np.uint64)


def _partition_benchmark(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the distinct items into parts of about ``part_bytes``. Always yields at least one part."""
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0]
    num_parts = max(1, math.ceil((total_bytes or 0) / part_bytes))
    for part in range(num_parts):
        yield items.filter(
            f"text != '' AND pmod(xxhash64(item_id, text), {num_parts}) = {part}"
        ).toArrow()


def _match_benchmark_items(text: Column, items: pa.Table, window: int) -> Column:
    """Return a struct of the text's ``n_words``, matched word positions (``hit``) and matched item ``ids``."""
    item_words = Words.of(items["text"], WORD_RULE)
    encoded = item_words.strings().dictionary_encode()
    vocabulary = encoded.dictionary
    item_ids = items["item_id"].combine_chunks().cast(pa.string())
    # Build separate tables per pattern length, since the shortest pattern in a table limits all its shifts.
    lengths = np.minimum(item_words.counts, window)
    pattern_sets = []
    for length in np.unique(lengths[lengths > 0]):
        item, offset = expand_run_lengths(
            np.where(lengths == length, item_words.counts - length + 1, 0)
        )
        starts = item_words.bounds[item] + offset
        pattern_sets.append(
            PatternSet(
                encoded.indices.to_numpy()[starts[:, None] + np.arange(length)], item
            )
        )

    def search_batch(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, WORD_RULE)
        word_ids = pc.fill_null(
            pc.index_in(words.strings(), vocabulary), len(vocabulary)
        ).to_numpy()
        text_indices = words.owners
        hit_mask = np.zeros(len(word_ids), bool)
        matches = [np.empty((0, 2), int)]
        for pattern_set in pattern_sets:
            starts, patterns = pattern_set.find(word_ids)
            in_same_text = (
                text_indices[starts] == text_indices[starts + pattern_set.length - 1]
            )
            starts = starts[in_same_text]
            patterns = patterns[in_same_text]
            hit_mask |= range_coverage_mask(
                starts, starts + pattern_set.length, len(word_ids)
            )
            matches.append(pattern_set.items_of(text_indices[starts], patterns))
        positions, (matched_texts, matched_items) = (
            np.flatnonzero(hit_mask),
            np.unique(np.concatenate(matches), axis=0).T,
        )
        hit_words = _group_into_lists(
            text_indices[positions],
            pa.array(positions - words.bounds[text_indices[positions]], pa.int32()),
            len(texts),
        )
        ids = _group_into_lists(matched_texts, item_ids.take(matched_items), len(texts))
        return pa.StructArray.from_arrays(
            [words.counts, hit_words, ids], ["n_words", "hit", "ids"]
        )

    return text_udf(search_batch, "n_words long, hit array<int>, ids array<string>")(
        text
    )


def _group_into_lists(
    row_indices: np.ndarray, values: pa.Array, num_rows: int
) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(
            counts_to_offsets(np.bincount(row_indices, minlength=num_rows)), pa.int32()
        ),
        values,
    )
