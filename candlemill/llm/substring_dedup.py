"""Deduplicate passages across documents, using a count-min sketch as a prefilter (Cormode and Muthukrishnan 2005).

Most word windows occur only once, and grouping them all would shuffle several times the corpus size. Instead:

1. Each bundle of documents counts its windows in a count-min sketch and sends the nonzero counters to the shards that
   own them, where the sketches are merged. The sketch's width scales with the corpus and it is never materialized in
   one place, so it filters equally well at any scale.
2. A window whose minimum counter is at least 2 is a duplicate candidate. The sketch never underestimates, so there are
   no false negatives. Only candidates are grouped, by 128-bit fingerprint, to find the first document containing each.
3. Each bundle removes the words covered by windows that occur in an earlier document.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from candlemill.llm.bundles import (
    BUNDLE_BYTES,
    Bundles,
    route_to_shards,
    group_by_shard,
    deduplicate_and_sort,
)
from candlemill.llm.corpus import select_valid_docs
from candlemill.llm.text import (
    Words,
    counts_to_offsets,
    range_coverage_mask,
    mix64,
    hash_windows,
    build_word_rule,
)

_COUNTERS_SCHEMA = "bundle int, shard int, cells binary, again binary"
_WINDOWS_SCHEMA = "bundle int, shard int, fingerprints binary, doc_ids binary"
_RESPONSES_SCHEMA = "bundle int, shard int, entries long, bits binary"


@dataclass(frozen=True)
class CountMinSketch:
    """A sketch of ``depth`` rows of ``width`` counters, indexed in row-major order with ``shard_cells`` per shard."""

    depth: int
    width: int
    shard_cells: int

    def cells(self, hashes: np.ndarray) -> np.ndarray:
        """Return the counter index of each hash in each row."""
        rows = [
            (mix64(hashes + row) % self.width).view(np.int64) + row * self.width
            for row in range(self.depth)
        ]
        return np.concatenate(rows)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    depth: int = 2,
    cells_per_byte: float = 1.0,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Return each ``doc_id`` with its deduplicated ``text`` and the word counts ``n_words`` and ``n_removed``.

    A word is removed if it is part of ``window`` consecutive words that also occur in a document with a smaller id.
    Windows are matched against the original input, and repeats within one document are kept. Words are split on
    whitespace, compared exactly, and rejoined with single spaces. Each of the sketch's ``depth`` rows has
    ``cells_per_byte`` counters per byte of text. A smaller sketch yields more candidates but the same result.

    Null text has no words, and a text shorter than a window keeps all its words. Duplicate rows are returned once.
    Different texts with the same id each get a row and are not deduplicated against each other. Rows with a null id are
    dropped, other columns are ignored, and empty input returns no rows.
    """
    if window < 1 or depth < 1:
        raise ValueError(
            "a window has at least one word, and a sketch at least one row"
        )
    bundles = Bundles.of(select_valid_docs(docs), bundle_bytes)
    width = math.ceil(bundles.size * cells_per_byte)
    sketch = CountMinSketch(
        depth, width, min(math.ceil(2 * depth * width / bundles.count), 1 << 26)
    )
    num_window_shards = math.ceil(bundles.count / 2)

    def count_windows(bundle: pa.Table) -> pa.Table:
        return _Bundle(bundle, window).counters(sketch)

    def merge_sketches(counters: pa.Table) -> pa.Table:
        return _merge_counters(counters, sketch)

    def find_candidates(bundle: pa.Table, responses: pa.Table) -> pa.Table:
        return _Bundle(bundle, window).suspects(
            sketch, _unpack_response_bits(responses), num_window_shards
        )

    def remove_duplicates(bundle: pa.Table, responses: pa.Table) -> pa.Table:
        return _Bundle(bundle, window).cut(
            _unpack_response_bits(responses), num_window_shards
        )

    repeated_cells = group_by_shard(
        bundles.grouped().applyInArrow(count_windows, _COUNTERS_SCHEMA)
    ).applyInArrow(merge_sketches, _RESPONSES_SCHEMA)
    candidates = (
        bundles.grouped()
        .cogroup(repeated_cells.groupBy("bundle"))
        .applyInArrow(find_candidates, _WINDOWS_SCHEMA)
    )
    duplicate_flags = group_by_shard(candidates).applyInArrow(
        _find_repeated_windows, _RESPONSES_SCHEMA
    )
    output_schema = "doc_id long, n_words long, n_removed long, text string"
    return (
        bundles.grouped()
        .cogroup(duplicate_flags.groupBy("bundle"))
        .applyInArrow(remove_duplicates, output_schema)
    )


class _Bundle:
    """One bundle's word windows, with the per-bundle step of each of the three passes."""

    def __init__(self, docs: pa.Table, window: int):
        self.docs = deduplicate_and_sort(docs)
        self.window = window
        self.words = Words.of(self.docs["text"], build_word_rule())
        self.starts = self.words.window_starts(window)
        self.hashes = self._hashes(seed=0)

    def counters(self, sketch: CountMinSketch) -> pa.Table:
        """Return the bundle's local sketch: its nonzero counters, with a flag for those that are at least 2."""
        cells = np.sort(sketch.cells(self.hashes))
        run_starts = np.flatnonzero(np.diff(cells, prepend=-1))
        is_repeated = np.diff(run_starts, append=len(cells)) > 1
        shard_ids, cells = np.divmod(cells[run_starts], sketch.shard_cells)
        columns, offsets = route_to_shards(self.docs, shard_ids)
        columns["cells"] = _to_binary_array(
            [_delta_encode(cells[start:end]) for start, end in pairwise(offsets)]
        )
        columns["again"] = _to_binary_array(
            [np.packbits(is_repeated[start:end]) for start, end in pairwise(offsets)]
        )
        return pa.table(columns)

    def suspects(
        self, sketch: CountMinSketch, repeated_cells: np.ndarray, shards: int
    ) -> pa.Table:
        """Return the distinct candidate windows, each with the first document in the bundle that contains it.

        An extra row with a negative shard id carries the prefilter mask, which is echoed back to the bundle unchanged.
        """
        cell_indices = np.unique(sketch.cells(self.hashes), return_inverse=True)[1]
        is_candidate = (
            repeated_cells[cell_indices].reshape(sketch.depth, -1).all(axis=0)
        )
        windows = self._windows(is_candidate, shards)
        columns, offsets = route_to_shards(
            self.docs, np.append(windows.shards[windows.asked], shards)
        )
        groups = [windows.asked[start:end] for start, end in pairwise(offsets[:-1])]
        columns["shard"][-1] = -1 - columns["bundle"][-1]
        columns["fingerprints"] = _to_binary_array(
            [
                *(windows.fingerprints[group] for group in groups),
                np.packbits(is_candidate),
            ]
        )
        columns["doc_ids"] = _to_binary_array(
            [
                *(_delta_encode(windows.doc_ids[group]) for group in groups),
                is_candidate[:0],
            ]
        )
        return pa.table(columns)

    def cut(self, response_bits: np.ndarray, shards: int) -> pa.Table:
        """Remove windows that occur in an earlier document, whether in this bundle or another."""
        is_candidate = response_bits[: len(self.starts)]
        windows = self._windows(is_candidate, shards)
        seen_earlier = np.zeros(len(windows.doc_ids), bool)
        seen_earlier[windows.asked] = response_bits[
            len(response_bits) - len(windows.asked) :
        ]
        duplicate_starts = self.starts[is_candidate][
            seen_earlier[windows.firsts]
            | (windows.doc_ids[windows.firsts] < windows.doc_ids)
        ]
        keep_mask = ~range_coverage_mask(
            duplicate_starts, duplicate_starts + self.window, len(self.words.starts)
        )
        offsets = counts_to_offsets(keep_mask)[self.words.bounds]
        kept_words = pa.LargeListArray.from_arrays(
            offsets, self.words.strings().filter(keep_mask).cast(pa.string())
        )
        columns = {
            "doc_id": self.docs["doc_id"],
            "n_words": self.words.counts,
            "n_removed": self.words.counts - np.diff(offsets),
            "text": pc.binary_join(kept_words, " "),
        }
        return pa.table(columns)

    def _hashes(self, seed: int) -> np.ndarray:
        return hash_windows(self.words.hashes(seed), self.window)[self.starts]

    def _windows(self, mask: np.ndarray, shards: int) -> "_Windows":
        fingerprints = np.column_stack([self.hashes[mask], self._hashes(seed=1)[mask]])
        return _Windows(
            fingerprints,
            self.docs["doc_id"].to_numpy()[self.words.owners[self.starts[mask]]],
            shards,
        )


class _Windows:
    """Windows in document order. ``firsts`` maps each to its first occurrence; ``asked`` lists those in shard order."""

    def __init__(self, fingerprints: np.ndarray, doc_ids: np.ndarray, shards: int):
        self.fingerprints = fingerprints
        self.doc_ids = doc_ids
        self.shards = (fingerprints[:, 1] % shards).view(np.int64)
        self.firsts = _first_occurrence_indices(fingerprints)
        distinct = np.flatnonzero(self.firsts == np.arange(len(self.firsts)))
        self.asked = distinct[np.argsort(self.shards[distinct], kind="stable")]


def _merge_counters(counters: pa.Table, sketch: CountMinSketch) -> pa.Table:
    """Merge one shard of every bundle's sketch, and return which of each bundle's counters reached 2."""
    merged = np.zeros(sketch.shard_cells, np.uint8)
    bundle_cells = [_delta_decode(cells) for cells in counters["cells"].to_pylist()]
    for cells, repeated_bits in zip(bundle_cells, counters["again"].to_pylist()):
        counts = 1 + np.unpackbits(
            np.frombuffer(repeated_bits, np.uint8), count=len(cells)
        )
        merged[cells] = np.minimum(merged[cells] + counts, 2)
    return _build_responses(counters, [merged[cells] == 2 for cells in bundle_cells])


def _find_repeated_windows(windows: pa.Table) -> pa.Table:
    """Group one shard's windows by fingerprint, and flag those that occur in an earlier document of another bundle."""
    packed = b"".join(windows["fingerprints"].to_pylist())
    if windows["shard"][0].as_py() < 0:
        return _build_responses(
            windows, [np.unpackbits(np.frombuffer(packed, np.uint8))]
        )
    bundle_doc_ids = [
        _delta_decode(doc_ids) for doc_ids in windows["doc_ids"].to_pylist()
    ]
    doc_ids = np.concatenate(bundle_doc_ids)
    group_ids = _first_occurrence_indices(
        np.frombuffer(packed, np.uint64).reshape(-1, 2)
    )
    min_doc_ids = doc_ids.copy()
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return _build_responses(
        windows,
        np.split(
            min_doc_ids[group_ids] < doc_ids,
            counts_to_offsets([len(ids) for ids in bundle_doc_ids])[1:-1],
        ),
    )


def _first_occurrence_indices(fingerprints: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each fingerprint (a row of two 64-bit hashes)."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(fingerprints).ravel())]
    codes = (
        pa.Array.from_buffers(pa.binary(16), len(fingerprints), buffers)
        .dictionary_encode()
        .indices.to_numpy()
    )
    # Dictionary codes are assigned in order of first occurrence.
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[codes]


def _build_responses(requests: pa.Table, masks: list[np.ndarray]) -> pa.Table:
    columns = {
        "entries": [len(mask) for mask in masks],
        "bits": _to_binary_array([np.packbits(mask) for mask in masks]),
    }
    return pa.table(
        {"bundle": requests["bundle"], "shard": requests["shard"]} | columns
    )


def _unpack_response_bits(responses: pa.Table) -> np.ndarray:
    """Unpack a bundle's response bits in shard order, which matches the request order."""
    rows = responses.sort_by("shard").to_pylist()
    masks = [
        np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=row["entries"])
        for row in rows
    ]
    return np.concatenate([np.empty(0, np.uint8), *masks]).view(bool)


def _delta_encode(sorted_values: np.ndarray) -> np.ndarray:
    """Delta-encode sorted integers as byte planes, omitting all-zero high planes. The first byte is the plane count."""
    deltas = np.diff(sorted_values, prepend=0).astype("<u8")
    num_planes = max(1, math.ceil(int(deltas.max()).bit_length() / 8))
    return np.append(
        np.uint8(num_planes), deltas.view(np.uint8).reshape(-1, 8).T[:num_planes]
    )


def _delta_decode(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1)
    deltas = np.zeros((planes.shape[1], 8), np.uint8)
    deltas[:, : len(planes)] = planes.T
    return deltas.view("<i8").cumsum()


def _to_binary_array(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([array.tobytes() for array in arrays], pa.binary())
