"""A quality classifier based on learned subword embeddings.

A document is represented by the mean embedding of its hashed words, word bigrams and character n-grams, which a softmax
layer maps to class probabilities (Joulin et al., *Bag of Tricks for Efficient Text Classification*). Both layers are
trained with stochastic gradient descent (SGD) on a bounded sample. Scoring is a single pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from deedworth.llm.arrays import GOLDEN_GAMMA, Ragged, lengths_to_offsets, hash_to_slots
from deedworth.llm.columns import map_text, slice_by_bytes
from deedworth.llm.tables import sample_labelled_docs
from deedworth.llm.text import (
    WORD_SEPARATOR,
    character_ngrams,
    code_points,
    pad_with_spaces,
    hash_words,
)
from deedworth.sources.files import read_json, write_json

_BUCKET_BITS = 18
_CHAR_NGRAM_ORDERS = (3, 4)
# All bigrams of a repeated word share this feature, so keyword stuffing is detected even for unseen words.
_REPEATED_WORD = 1
# Small samples are trained for extra epochs to reach about this many SGD steps.
_MIN_TRAINING_STEPS = 8_000


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted classifier. The softmax weights are folded into the embeddings, giving one log-odds value per bucket."""

    log_odds: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        *,
        max_rows: int = 10_000,
        max_bytes: int = 12 * 2**20,
        dimensions: int = 8,
        epochs: int = 5,
        rate: float = 0.2,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Fit the 0/1 ``label_col`` of ``labels`` on up to ``max_rows`` full texts totalling at most ``max_bytes``.

        If the training sample is empty, every text scores 0.5.
        """
        sample = (
            sample_labelled_docs(docs, labels, label_col, max_rows, max_bytes)
            .toArrow()
            .sort_by("draw")
        )
        if not sample.num_rows:
            return cls(np.zeros(2**_BUCKET_BITS, np.float32), 0.0)
        texts = sample["text"].combine_chunks()
        bags = [
            bag
            for chunk in slice_by_bytes(texts)
            for bag in _build_feature_bags(texts[chunk])
        ]
        embeddings, weights, bias = _fit_sgd(
            bags, sample["label"].to_numpy(), dimensions, epochs, rate, seed
        )
        return cls(embeddings @ (weights[1] - weights[0]), float(bias[1] - bias[0]))

    def probability(self, text: Column | str) -> Column:
        """Return the probability of label 1. Null or blank text has no features and is scored by the bias alone."""
        return map_text(self._probabilities, "double", text)

    def transform(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add or replace ``score`` and ``predicted`` (1 if ``score >= threshold``). No rows are dropped."""
        scored = docs.withColumn("score", self.probability("text"))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        total = np.zeros(len(texts))
        count = np.zeros(len(texts))
        for buckets in _extract_features(texts):
            total += buckets.with_values(self.log_odds[buckets.values]).sums()
            count += buckets.lengths
        log_odds = self.bias + total / np.maximum(count, 1)
        return pa.array(0.5 + 0.5 * np.tanh(log_odds / 2))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier to a new JSON file."""
        write_json(spark, path, {"log_odds": self.log_odds.tolist(), "bias": self.bias})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load a saved classifier."""
        saved = read_json(spark, path)
        return cls(np.array(saved["log_odds"], np.float32), saved["bias"])


def _extract_features(texts: pa.Array) -> Iterator[Ragged]:
    """Yield each text's hash buckets, one feature type at a time. Character n-grams preserve case and punctuation."""
    words = hash_words(texts)
    prev = np.roll(words.values, 1)
    prev[words.firsts] = 0
    bigrams = words.with_values(
        np.where(
            prev == words.values,
            _REPEATED_WORD,
            (prev + 1) * GOLDEN_GAMMA + words.values,
        )
    )
    chars = code_points(pad_with_spaces(texts))
    symbols = chars.with_values(
        np.where(chars.values <= ord(" "), WORD_SEPARATOR, chars.values)
    )
    yield from (_hash_to_buckets(features) for features in (words, bigrams))
    yield from (
        _hash_to_buckets(ngrams)
        for ngrams in character_ngrams(symbols, _CHAR_NGRAM_ORDERS)
    )


def _hash_to_buckets(codes: Ragged) -> Ragged:
    return codes.with_values(hash_to_slots(codes.values, _BUCKET_BITS))


def _build_feature_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct feature buckets and their relative frequencies."""
    all_keys = np.concatenate(
        [
            buckets.owners << _BUCKET_BITS | buckets.values
            for buckets in _extract_features(texts)
        ]
    )
    keys, counts = np.unique(all_keys, return_counts=True)
    counts = Ragged(
        counts,
        lengths_to_offsets(np.bincount(keys >> _BUCKET_BITS, minlength=len(texts))),
    )
    freqs = (counts.values / counts.sums()[counts.owners]).astype(np.float32)
    return zip(
        counts.with_values((keys % 2**_BUCKET_BITS).astype(np.int32)),
        counts.with_values(freqs),
    )


def _fit_sgd(
    bags: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    dimensions: int,
    epochs: int,
    rate: float,
    seed: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimise cross-entropy with SGD, one document per step, decaying the learning rate linearly to 0."""
    rng = np.random.default_rng(seed)
    # Embeddings are zero-initialised, so features absent from the sample carry no signal.
    embeddings = np.zeros((2**_BUCKET_BITS, dimensions), np.float32)
    weights = rng.normal(0, dimensions**-0.5, (2, dimensions)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    order = np.concatenate(
        [
            rng.permutation(len(bags))
            for _ in range(max(epochs, _MIN_TRAINING_STEPS // len(bags)))
        ]
    )
    for step, row in enumerate(order.tolist()):
        buckets, freqs = bags[row]
        bag_embeddings = embeddings.take(buckets, axis=0)
        mean = freqs @ bag_embeddings
        logits = weights @ mean + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[row]] -= 1
        error *= rate * (1 - step / len(order))
        # Divide by the squared norm so that the mean embedding moves equally far for long and short documents.
        embeddings[buckets] = bag_embeddings - np.outer(
            freqs / max(freqs @ freqs, 1e-9), error @ weights
        )
        weights -= np.outer(error, mean)
        bias -= error
    return embeddings, weights, bias
