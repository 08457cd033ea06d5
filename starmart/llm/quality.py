"""A fastText-style quality classifier on supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A document is
represented by the average of its embeddings, and a softmax layer on that average gives the
probability of good quality.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.support.arrays import (
    GOLDEN_RATIO_64,
    compute_group_offsets,
    enumerate_runs,
    mix,
)
from starmart.llm.support.batches import apply_text_udf, iter_text_slices
from starmart.llm.support.calibration import sigmoid, softmax
from starmart.llm.support.sampling import SampleLimit, sample_labelled
from starmart.llm.support.words import CodePointBatch


@dataclass(frozen=True)
class QualitySettings:
    """Model and training hyperparameters. ``sample`` limits the size of the training set."""

    sample: SampleLimit = SampleLimit(rows=4_000, text_bytes=16 << 20)
    hash_bits: int = 19
    dimensions: int = 8
    gram_sizes: tuple[int, ...] = (2, 3, 4)
    epochs: int = 4
    min_steps: int = 6_000
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier. The output layer is folded into the embeddings, as both are linear."""

    settings: QualitySettings
    log_odds: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        column: str = "quality",
        settings: QualitySettings | None = None,
    ) -> Self:
        """Train on a bounded sample of the ``docs`` labelled 1 (good) or 0 in ``labels``.

        Training is deterministic. With no labelled rows, every text scores 0.5.
        """
        settings = settings or QualitySettings()
        sample = (
            sample_labelled(docs, labels, column, settings.sample)
            .toArrow()
            .sort_by("doc_id")
        )
        return cls.train(
            sample["text"].combine_chunks(), sample["label"].to_numpy(), settings
        )

    @classmethod
    def train(
        cls, texts: pa.Array, labels: np.ndarray, settings: QualitySettings
    ) -> Self:
        """Minimise cross-entropy loss by stochastic gradient descent, one document per step.

        The embedding update is normalised so that the change in a document's average embedding
        does not depend on its length.
        """
        bags = [
            bag
            for chunk in iter_text_slices(texts)
            for bag in _build_embedding_bags(texts[chunk], settings)
        ]
        rng = np.random.default_rng(settings.seed)
        embeddings = np.zeros(
            (1 << settings.hash_bits, settings.dimensions), np.float32
        )
        output_layer = rng.normal(size=(2, settings.dimensions)).astype(np.float32)
        output_layer /= np.linalg.norm(output_layer[1] - output_layer[0])
        bias = np.log(np.bincount(labels, minlength=2) + 1, dtype=np.float32)

        epochs = max(settings.epochs, settings.min_steps // max(len(bags), 1))
        order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
        for step, example_idx in enumerate(order):
            feature_ids, weights = bags[example_idx]
            learning_rate = settings.learning_rate * (1 - step / len(order))
            vectors = embeddings.take(feature_ids, axis=0)
            doc_vector = weights @ vectors
            error = softmax(output_layer @ doc_vector + bias)
            error[labels[example_idx]] -= 1
            if len(feature_ids):
                update_per_weight = (
                    learning_rate * (error @ output_layer) / (weights @ weights)
                )
                embeddings[feature_ids] = vectors - np.outer(weights, update_per_weight)
            output_layer -= (
                learning_rate
                * np.outer(error, doc_vector)
                / (1 + doc_vector @ doc_vector)
            )
        return cls(
            settings,
            embeddings @ (output_layer[1] - output_layer[0]),
            float(bias[1] - bias[0]),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text in a slice."""
        logits = np.full(len(texts), self.bias)
        for text_ids, feature_ids, weights in _extract_features(texts, self.settings):
            logits += weights * np.bincount(
                text_ids, self.log_odds.take(feature_ids), len(texts)
            )
        return sigmoid(logits)

    def score(self, text: Column | str) -> Column:
        """Return the probability that ``text`` is good. Texts with no words get the class prior."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return apply_text_udf(
            lambda texts: pa.array(broadcast_model.value.probabilities(texts)),
            "double",
            text,
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and full-text ``score`` from 0 to 1, without a shuffle."""
    return docs.select("doc_id", model.score("text").alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``."""
    return docs.where(model.score(F.col("text")) >= threshold)


def _extract_features(
    texts: pa.Array, settings: QualitySettings
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield text indices, embedding indices and per-text feature weights for each feature type.

    Every type has the same total weight in the average, regardless of how many features of that
    type a text has.
    """
    for text_ids, hashes in _hash_features(texts, settings.gram_sizes):
        counts = np.maximum(np.diff(compute_group_offsets(text_ids, len(texts))), 1)
        feature_ids = (hashes >> (64 - settings.hash_bits)).view(np.int64)
        yield text_ids, feature_ids, 1 / (counts * (2 + len(settings.gram_sizes)))


def _hash_features(
    texts: pa.Array, gram_sizes: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and hashes of raw words, bigrams and space-padded character n-grams.

    All bigrams that repeat a word hash to one feature, so repetition generalises across words.
    """
    words = CodePointBatch.of(texts).tokens()
    yield words.owners, words.hashes

    second_idx = np.flatnonzero(words.owners[1:] == words.owners[:-1]) + 1
    first = words.hashes[second_idx - 1]
    second = words.hashes[second_idx]
    yield words.owners[second_idx], mix(
        np.where(first == second, 0, first * GOLDEN_RATIO_64 + second)
    )

    for size in gram_sizes:
        word_idx, offset = enumerate_runs(
            np.maximum(words.ends - words.starts + 3 - size, 0)
        )
        starts = words.starts[word_idx] - 1 + offset
        yield words.owners[word_idx], words.hasher(starts, starts + size)


def _build_embedding_bags(
    texts: pa.Array, settings: QualitySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct embedding indices and their weights in its average embedding."""
    features = list(_extract_features(texts, settings))
    packed_keys = np.concatenate(
        [
            (text_ids << settings.hash_bits) + feature_ids
            for text_ids, feature_ids, _ in features
        ]
    )
    packed_keys, inverse = np.unique(packed_keys, return_inverse=True)
    bag_weights = np.bincount(
        inverse,
        np.concatenate([weights[text_ids] for text_ids, _, weights in features]),
    )
    feature_ids = (packed_keys % (1 << settings.hash_bits)).astype(np.int32)
    for start, end in pairwise(
        compute_group_offsets(packed_keys >> settings.hash_bits, len(texts))
    ):
        yield feature_ids[start:end], bag_weights[start:end].astype(np.float32)
