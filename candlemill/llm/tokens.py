"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from candlemill.llm.corpus import select_valid_docs
from candlemill.llm.text import (
    WHITE_SPACE,
    Words,
    counts_to_offsets,
    limit_arrow_batch_size,
    release_memory,
    slice_batch,
    expand_run_lengths,
    build_word_rule,
)

# Each task caches the token ids of this many words. There is no eviction, as common words tend to appear first.
REMEMBERED_WORDS = 500_000
# Bytes of text whose distinct words are looked up together. Larger blocks are faster but use more memory.
BLOCK_BYTES = 2 << 20

_WORDS_PER_CALL = 256


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, longest: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into pieces of ``longest`` ids. The last may be shorter.

    Each row has the ``doc_id``, the zero-based ``piece`` index, the piece's ``start`` token offset in the document, its
    ``length``, and its ``ids`` as little-endian uint32 values. ``tokenizer_file`` uses the ``tokenizers`` library's
    format. It is read on the driver and shipped with the tasks, so executors do not need a copy.

    Null or empty text yields only ``eos_id``. Duplicate rows yield duplicate pieces, rows with a null id are dropped,
    other columns are ignored, and empty input returns no rows.
    """
    if longest < 1:
        raise ValueError("a piece has at least one token")
    tokenizer_bytes = Path(tokenizer_file).read_bytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _load_tokenizer(tokenizer_bytes)
        encode = (
            _PerWordEncoder(tokenizer).encode
            if supports_per_word_encoding(tokenizer)
            else partial(_encode_texts, tokenizer)
        )
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for ids, offsets in encode(batch["text"]):
                chunk_doc_ids, doc_ids = np.split(doc_ids, [len(offsets) - 1])
                yield _split_into_pieces(
                    chunk_doc_ids,
                    np.insert(ids, offsets[1:], eos_id),
                    np.diff(offsets) + 1,
                    longest,
                )
            release_memory()

    limit_arrow_batch_size(docs.sparkSession)
    return select_valid_docs(docs).mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer drops whitespace and splits off punctuation, so words can be encoded separately."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    probes = {
        f"{sep}a{sep}b{punct}{sep}{sep}!{sep}": punct
        for sep in WHITE_SPACE.decode()
        for punct in punctuation
    }
    return tokenizer.pre_tokenizer is not None and all(
        pre_tokenize(text) == [*f"ab{punct}!"] for text, punct in probes.items()
    )


def _load_tokenizer(tokenizer_bytes: bytes) -> Tokenizer:
    """Load a tokenizer for a single-core task, with caching disabled so that no cache lingers in worker threads."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if hasattr(tokenizer.model, "_resize_cache"):
        tokenizer.model._resize_cache(0)
    return tokenizer


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened token ids and per-text offsets for each slice of ``texts``."""
    for chunk in slice_batch(texts):
        ids, counts = _encode_each(tokenizer, chunk.to_pylist())
        yield ids, counts_to_offsets(counts)


class _PerWordEncoder:
    """Encodes texts from the cached token ids of their distinct words. Requires `supports_per_word_encoding`."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocab = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self.known = pa.array([], pa.large_string())
        self.spellings = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token ids and offsets like `_encode_texts`, but several times faster."""
        for block in slice_batch(texts, BLOCK_BYTES):
            words = Words.of(block, build_word_rule())
            encoded = words.strings().dictionary_encode()
            word_parts = _split_trailing_punctuation(
                encoded.dictionary
            ).dictionary_encode()
            part_tokens = self._recall(word_parts.dictionary).take(word_parts.indices)
            word_tokens = pa.LargeListArray.from_arrays(
                part_tokens.offsets.to_numpy()[::2], part_tokens.values
            ).take(encoded.indices)
            yield word_tokens.values.to_numpy(), word_tokens.offsets.to_numpy()[
                words.bounds
            ]

    def _recall(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each of the distinct ``words``, tokenizing only cache misses."""
        # Look up cached words in the requested words, so the hash table is built on the smaller side.
        positions = pc.index_in(self.known, words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_encodings = self._spell(words.take(misses))
        encodings = pa.concat_arrays(
            [self.spellings.filter(positions.is_valid()), new_encodings]
        )
        if free_slots := REMEMBERED_WORDS - len(self.known):
            self.known = pa.concat_arrays([self.known, words.take(misses[:free_slots])])
            self.spellings = pa.concat_arrays(
                [self.spellings, new_encodings[:free_slots]]
            )
        return encodings.take(np.argsort(np.concatenate([hits, misses])))

    def _spell(self, words: pa.Array) -> pa.LargeListArray:
        """Tokenize each word. If token ids mark word ends, alphabetic words are joined to reduce per-text overhead."""
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        order = np.argsort(~is_alpha, kind="stable")
        results = [_encode_each(self.tokenizer, [])]
        words = words.take(order)
        num_joinable = is_alpha.sum() if self.ends_word.any() else 0
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids, _ = _encode_each(
                self.tokenizer,
                [" ".join(batch)] if start + len(batch) <= num_joinable else [],
            )
            counts = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
            results.append(
                (ids, counts)
                if len(counts) == len(batch)
                else _encode_each(self.tokenizer, batch)
            )
        ids, counts = map(np.concatenate, zip(*results))
        return pa.LargeListArray.from_arrays(counts_to_offsets(counts), ids).take(
            np.argsort(order)
        )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into (letters, trailing punctuation), or else (word, ""), to improve the cache hit rate."""
    stems = pc.ascii_rtrim(words, punctuation)
    # A non-ASCII letter may normalize to end in a combining mark, which would be grouped with the punctuation.
    separable = pc.and_(
        pc.utf8_is_alpha(stems), pc.ascii_is_alpha(pc.utf8_slice_codeunits(stems, -1))
    )
    offsets = np.repeat(counts_to_offsets(pc.binary_length(words)), 2)[:-1]
    offsets[1::2] += pc.binary_length(pc.if_else(separable, stems, words)).to_numpy()
    return pa.LargeStringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), words.buffers()[2]
    )


def _encode_each(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids_per_text = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    counts = np.array([len(ids) for ids in ids_per_text], np.int64)
    return (
        np.concatenate([np.array(ids, np.uint32) for ids in [[], *ids_per_text]]),
        counts,
    )


def _split_into_pieces(
    doc_ids: np.ndarray, ids: np.ndarray, counts: np.ndarray, longest: int
) -> pa.RecordBatch:
    doc_idx, piece_idx = expand_run_lengths(-(-counts // longest))
    lengths = np.minimum(counts[doc_idx] - piece_idx * longest, longest)
    buffers = [
        None,
        pa.py_buffer(4 * counts_to_offsets(lengths)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    columns = {
        "doc_id": doc_ids[doc_idx],
        "piece": piece_idx.astype(np.int32),
        "start": piece_idx * longest,
        "length": lengths,
        "ids": pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
            pa.binary()
        ),
    }
    return pa.record_batch(columns)
