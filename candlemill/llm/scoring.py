"""Score documents by their likelihood under a hidden Markov model (HMM) trained on the corpus.

A text is tokenized into ASCII-lowercased words followed by an end-of-sequence (EOS) token. A hidden state emits a token
in two steps: first its *class*, a hash bucket of its last four bytes, then the token within that class, in proportion
to its count. Short words therefore get their own classes, longer words share classes by suffix, and the model has a
fixed size. Word counts are exact, cover the full vocabulary, and remain sharded.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.bundles import (
    BUNDLE_BYTES,
    Bundles,
    route_to_shards,
    group_by_shard,
    deduplicate_and_sort,
)
from candlemill.llm.corpus import select_valid_docs
from candlemill.llm.hmm import SYMBOL, HiddenMarkovModel, baum_welch
from candlemill.llm.text import Words, mix64, sum_segments, text_udf, build_word_rule
from candlemill.scratch import freeze, staged

_LOWER_CASE_RULE = build_word_rule(lower_case=True)
_END_CLASS = 0

_WORD_COUNTS_SCHEMA = "bundle int, shard int, words string, counts array<int>"
_TOTAL_COUNTS_SCHEMA = "bundle int, shard int, counts array<long>, distinct_words long"
_DOC_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, known_words long, log_counts double, score double, "
    "distinct_words long"
)


@dataclass(frozen=True)
class WordModel:
    """An HMM over token classes, with the number of training tokens in each class."""

    chain: HiddenMarkovModel
    class_counts: np.ndarray


def train_word_model(
    docs: DataFrame, states: int = 8, classes: int = 1 << 15, iterations: int = 5
) -> WordModel:
    """Train on the full ``text`` of every row. Null text is a single EOS token; empty input gives a uniform model."""

    def encode(texts: pa.Array) -> pa.Array:
        symbols, offsets = assign_token_classes(
            Words.of(texts, _LOWER_CASE_RULE), classes
        )
        return pa.array(
            [symbols[start:end].tobytes() for start, end in pairwise(offsets)],
            pa.binary(),
        )

    with staged(
        docs.select(text_udf(encode, "binary")("text").alias("sequence"))
    ) as sequences:
        return WordModel(*baum_welch(sequences, classes, states, iterations))


def score_documents(
    docs: DataFrame,
    held_out: Column,
    model: WordModel | None = None,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Return each ``doc_id`` with the log10 probability of its full text, training on documents not ``held_out``.

    ``score`` is the log probability under the HMM ``model``, which is trained here if not provided. Within a class of C
    training tokens, a word that occurs c times has probability c / (C + 1), and an unknown word 1 / (C + 1).
    ``base_score`` uses a unigram model with add-one smoothing: (c + 1) / (N + V + 1) for N training tokens and
    vocabulary size V. The result also has ``train_tokens`` (N), ``n_tokens`` and ``n_known`` (in-vocabulary tokens).

    Null text is a single EOS token, and a null ``held_out`` is treated as false. Duplicate rows are returned and
    counted once, although HMM training sees every copy. Different texts with the same id each get a row. Rows with a
    null id are dropped, other columns are ignored, and empty input returns no rows. Without training documents, every
    token is out of vocabulary.
    """
    docs = select_valid_docs(docs, F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = model or train_word_model(docs.filter("NOT held_out"))
    bundles = Bundles.of(docs, bundle_bytes)
    num_shards = math.ceil(bundles.count / 2)

    def count_words(bundle: pa.Table) -> pa.Table:
        return _Bundle(bundle, num_shards).word_counts()

    def score_bundle(bundle: pa.Table, totals: pa.Table) -> pa.Table:
        return _Bundle(bundle, num_shards).sums(totals, model)

    totals = group_by_shard(
        bundles.grouped().applyInArrow(count_words, _WORD_COUNTS_SCHEMA)
    ).applyInArrow(_aggregate_word_counts, _TOTAL_COUNTS_SCHEMA)
    scores = freeze(
        bundles.grouped()
        .cogroup(totals.groupBy("bundle"))
        .applyInArrow(score_bundle, _DOC_SCORES_SCHEMA)
    )
    num_train_docs, num_train_tokens, vocab_size = scores.selectExpr(
        "count_if(NOT held_out)",
        "coalesce(sum(IF(held_out, 0, n_tokens)), 0)",
        "coalesce(sum(distinct_words), 0)",
    ).first()
    log_denom = math.log10(num_train_tokens + vocab_size + (num_train_docs > 0) + 1)
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known_words") + int(num_train_docs > 0)).alias("n_known"),
        F.lit(num_train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_counts")
            + math.log10(num_train_docs + 1)
            - F.col("n_tokens") * log_denom
        ).alias("base_score"),
        "score",
    )


def assign_token_classes(
    words: Words, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token classes and each text's offsets into it. EOS has a reserved class."""
    lengths = np.minimum(words.ends - words.starts, 4)
    word_classes = (
        1 + mix64(words.load(words.ends - lengths, lengths)) % (num_classes - 1)
    ).astype(SYMBOL)
    return np.insert(
        word_classes, words.bounds[1:], _END_CLASS
    ), words.bounds + np.arange(len(words.bounds))


class _Bundle:
    """One bundle's words and vocabulary, with the shard ordering used for count lookups."""

    def __init__(self, docs: pa.Table, shards: int):
        self.docs = deduplicate_and_sort(docs)
        self.words = Words.of(self.docs["text"], _LOWER_CASE_RULE)
        encoded = self.words.strings().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.numbers = encoded.indices.to_numpy()
        self.shards = (
            Words.of(self.vocabulary, _LOWER_CASE_RULE).hashes() % shards
        ).view(np.int64)
        self.order = np.argsort(self.shards, kind="stable")

    def word_counts(self) -> pa.Table:
        """Return each distinct word and its count in the bundle's training documents, grouped by shard."""
        train_mask = np.repeat(~self.docs["held_out"].to_numpy(), self.words.counts)
        counts = np.bincount(
            self.numbers[train_mask], minlength=len(self.vocabulary)
        ).astype(np.int32)
        columns, offsets = route_to_shards(self.docs, self.shards[self.order])
        offsets = pa.array(offsets, pa.int32())
        words = self.vocabulary.take(self.order).cast(pa.string())
        columns["words"] = pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")
        columns["counts"] = pa.ListArray.from_arrays(offsets, counts[self.order])
        return pa.table(columns)

    def sums(self, totals: pa.Table, model: WordModel) -> pa.Table:
        """Sum token statistics per document. The first row also carries the bundle's share of the vocabulary size."""
        counts = np.empty(len(self.vocabulary), np.int64)
        counts[self.order] = pc.list_flatten(
            totals.sort_by("shard")["counts"]
        ).to_numpy()
        counts = counts[self.numbers]
        offsets = self.words.bounds
        symbols, token_offsets = assign_token_classes(
            self.words, len(model.class_counts)
        )
        # A model trained on other documents may have class counts smaller than these word counts.
        word_probs = np.maximum(counts, 1) / (
            np.maximum(model.class_counts[symbols[symbols != _END_CLASS]], counts) + 1
        )
        columns = {
            "doc_id": self.docs["doc_id"],
            "held_out": self.docs["held_out"],
            "n_tokens": self.words.counts + 1,
            "known_words": sum_segments(np.sign(counts), offsets),
            "log_counts": sum_segments(np.log10(counts + 1), offsets),
            "score": model.chain.log_likelihoods(symbols, token_offsets)
            + sum_segments(np.log10(word_probs), offsets),
            "distinct_words": np.pad(
                [totals["distinct_words"].to_numpy().sum()], (0, len(self.docs) - 1)
            ),
        }
        return pa.table(columns)


def _aggregate_word_counts(asked: pa.Table) -> pa.Table:
    """Return corpus counts for each bundle's words in one shard. The first row carries the shard's vocabulary size."""
    words = Words.of(asked["words"], _LOWER_CASE_RULE)
    word_ids = words.strings().dictionary_encode().indices.to_numpy()
    totals = np.bincount(word_ids, pc.list_flatten(asked["counts"]).to_numpy()).astype(
        np.int64
    )
    columns = {
        "bundle": asked["bundle"],
        "shard": asked["shard"],
        "counts": pa.ListArray.from_arrays(
            pa.array(words.bounds, pa.int32()), totals[word_ids]
        ),
        "distinct_words": np.pad([np.count_nonzero(totals)], (0, len(asked) - 1)),
    }
    return pa.table(columns)
