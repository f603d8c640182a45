"""Language identification using averaged, hashed subword embeddings and a linear softmax (Joulin et al. 2016).

A subword is an n-gram of two to four bytes within a word, including its surrounding spaces. The model is trained with
stochastic gradient descent (SGD) on a bounded sample. Part of that sample is held out to calibrate the probabilities,
so that low-confidence predictions can be rejected. Inference uses the full text and requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.corpus import with_struct_fields
from candlemill.llm.text import (
    SLICE_BYTES,
    mix64,
    encode_space_delimited,
    sum_segments,
    text_udf,
    build_word_rule,
)

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_LETTERS_ONLY = build_word_rule(
    bytes(value for value in range(128) if not chr(value).isalpha()), lower_case=True
)
_BUCKET_BITS = 18


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and SGD hyperparameters.

    The sample has at most ``sample_rows`` distinct texts, with an equal quota per language. Each text is represented by
    ``draws`` subwords sampled from its full length. Every ``calibration_step``-th text is held out for calibration.
    """

    sample_rows: int = 8_000
    draws: int = 256
    calibration_step: int = 5
    dimensions: int = 16
    steps: int = 1_500
    batch_rows: int = 16
    learning_rate: float = 4.0
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """The probability of each language is ``softmax(mean(embeddings[subwords]) @ weights / temperature)``."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float


def train_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Duplicate rows count once. Sampling is based on text hashes, so the model does not depend on row order or
    partitioning. If no rows qualify, the model has no languages.
    """
    sample = _sample_training_data(labelled_docs, config)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    subwords = np.frombuffer(
        b"".join(sample["subwords"].to_pylist()), np.uint32
    ).reshape(-1, config.draws)
    held_out = sample["rank"].to_numpy() % config.calibration_step == 0
    embeddings, weights = _fit_sgd(
        subwords[~held_out], labels[~held_out], len(languages), config
    )
    logits = np.array(
        [embeddings[buckets].mean(axis=0) @ weights for buckets in subwords[held_out]],
        float,
    )
    return LanguageModel(
        tuple(languages),
        embeddings,
        weights,
        _calibrate_temperature(logits, labels[held_out]),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.5
) -> DataFrame:
    """Add each text's most likely language ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

    A text is rejected if its score is below ``min_confidence``. The default rejects predictions that are more likely
    wrong than right. A text that is null or has no letters is rejected as `UNDETERMINED` with a score of 0, as is every
    text if the model has no languages. Ties are broken by language name. All rows are returned, including duplicates,
    and existing columns with these names are overwritten.
    """
    # The model is linear, so the weights can be applied to each embedding before averaging instead of after.
    subword_logits = model.embeddings @ model.weights / model.temperature
    languages = np.array([*model.languages, UNDETERMINED], object)

    def predict(texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        has_letter = pc.fill_null(
            pc.match_substring_regex(texts, _LETTER), False
        ).to_numpy(zero_copy_only=False)
        if len(languages) > 1:
            probabilities = _softmax(
                _mean_subword_logits(texts, subword_logits)[has_letter]
            )
            labels[has_letter], scores[has_letter] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        columns = [
            pa.array(languages[labels], pa.string()),
            scores,
            (labels < 0) | (scores < min_confidence),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])

    prediction = text_udf(predict, "lang_pred string, score double, rejected boolean")(
        "text"
    )
    return with_struct_fields(docs, prediction, "lang_pred", "score", "rejected")


def _hash_subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets of all subwords in bounded chunks, each with its per-text offsets."""
    data, offsets = encode_space_delimited(texts, _LETTERS_ONLY)
    for start in range(0, offsets[-1], SLICE_BYTES):
        size = min(SLICE_BYTES, offsets[-1] - start)
        byte_windows = np.ndarray(size, "<u4", data, start, strides=(1,)).copy()
        is_letter = np.frombuffer(data, np.uint8, size + 2, start) != ord(" ")
        first = is_letter[:-2]
        second = is_letter[1:-1]
        third = is_letter[2:]
        for length, within_word in (
            (2, first | second),
            (3, second),
            (4, second & third),
        ):
            positions = np.flatnonzero(within_word)
            buckets = (byte_windows[positions] & (256**length - 1)) * 0x9E3779B1 >> (
                32 - _BUCKET_BITS
            )
            yield buckets, np.searchsorted(positions, offsets - start)


def _mean_subword_logits(texts: pa.Array, subword_logits: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(texts), subword_logits.shape[1]))
    counts = np.zeros(len(texts))
    for buckets, offsets in _hash_subwords(texts):
        sums += sum_segments(subword_logits.take(buckets, axis=0), offsets)
        counts += np.diff(offsets)
    return sums / np.maximum(counts, 1)[:, None]


def _sample_training_data(labelled_docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Return the ``lang``, per-language ``rank`` and sampled ``subwords`` of the texts with the smallest hashes."""
    docs = labelled_docs.select("text", "lang").filter(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER)
    )
    docs = docs.withColumn("lot", F.xxhash64("text") / 2.0**64 + 0.5)
    counts = (
        docs.groupBy("lang")
        .agg(F.approx_count_distinct("lot"))
        .limit(config.sample_rows + 1)
        .collect()
    )
    quota = config.sample_rows // max(len(counts), 1)
    if not quota:
        raise ValueError("there are more languages than rows in the sample")
    # Downsample during the scan so the window sorts only about twice the quota, however many rows a language has.
    fractions = F.create_map(
        *[
            F.lit(value)
            for lang, count in counts
            for value in (lang, (2 * quota + 20) / count)
        ]
    )

    def sample_subwords(texts: pa.Array) -> pa.Array:
        hashes = mix64(np.arange(1, config.draws + 1, dtype=np.uint64))
        subwords = (
            np.concatenate([chunk for chunk, _ in _hash_subwords(texts[i : i + 1])])
            for i in range(len(texts))
        )
        return pa.array(
            [buckets[hashes % len(buckets)].tobytes() for buckets in subwords],
            pa.binary(),
        )

    return (
        docs.filter(F.col("lot") < fractions[F.col("lang")] if counts else F.lit(False))
        .select(
            "lang", "lot", text_udf(sample_subwords, "binary")("text").alias("subwords")
        )
        .distinct()
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
        .filter(F.col("rank") <= quota)
        .toArrow()
        .sort_by([("lang", "ascending"), ("rank", "ascending")])
    )


def _fit_sgd(
    subwords: np.ndarray, labels: np.ndarray, n_classes: int, config: TrainingConfig
) -> tuple[np.ndarray, ...]:
    """Minimise cross-entropy with mini-batch SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << _BUCKET_BITS, config.dimensions), np.float32)
    weights = rng.normal(size=(config.dimensions, n_classes)).astype(np.float32)
    for step in range(config.steps if len(labels) else 0):
        learning_rate = config.learning_rate * (1 - step / config.steps)
        batch = rng.integers(len(labels), size=config.batch_rows)
        # Subsample each text's subwords to make the model robust to short texts.
        features = subwords[batch][:, rng.integers(config.draws, size=32)]
        hidden = embeddings[features].mean(axis=1)
        error = _softmax(hidden @ weights)
        error[np.arange(len(batch)), labels[batch]] -= 1
        error *= learning_rate / len(batch)
        np.subtract.at(
            embeddings, features, (error @ weights.T / features.shape[1])[:, None]
        )
        weights -= hidden.T @ error
    return embeddings, weights


def _calibrate_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that maximises the likelihood of the held-out labels (Guo et al. 2017).

    Labels are smoothed as in Platt (1999) to avoid overconfidence when the sample has no misclassifications.
    """
    if not len(labels):
        return 1.0
    n_rows, n_classes = logits.shape
    targets = (np.eye(n_classes)[labels] * n_rows + 1) / (n_rows + n_classes)
    candidates = np.geomspace(0.05, 20, 121)
    losses = [
        -(targets * np.log(_softmax(logits / candidate) + 1e-300)).sum()
        for candidate in candidates
    ]
    return float(candidates[np.argmin(losses)])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
