"""License notice detection using a trained paragraph classifier.

A logistic regression over binary word n-gram features assigns each paragraph a license family or
the unknown class. It is trained on augmented variants of known notices, with corpus paragraphs as
negatives, and the unknown class is calibrated on held-out examples. A prediction is confirmed if
the paragraph contains most of a reference notice from the predicted family.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.license_notices import HARD_NEGATIVES, build_standard_notices
from starmart.llm.support.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    to_struct_array,
    compute_group_offsets,
    find_sorted,
    mix,
)
from starmart.llm.support.batches import apply_text_udf, iter_text_slices
from starmart.llm.support.calibration import PlattCalibration, softmax
from starmart.llm.support.sampling import SampleLimit, sample_documents
from starmart.llm.support.words import SPACE, CodePointBatch

_FINDINGS_SCHEMA = (
    "array<struct<start: long, end: long, family: string, probability: double,"
    " notice: string, similarity: double, confirmed: boolean>>"
)
_MAX_NGRAM_SIZE = 3
_SENTENCE_TERMINATORS = [ord(mark) for mark in ".!?"]


@dataclass(frozen=True)
class LicenseSettings:
    """Scanner thresholds and training hyperparameters. ``sample`` limits the corpus sample."""

    sample: SampleLimit = SampleLimit(rows=300, text_bytes=1 << 20)
    min_probability: float = 0.5
    min_similarity: float = 0.8
    variants_per_family: int = 300
    epochs: int = 6
    learning_rate: float = 0.2
    seed: int = 0


class NoticeIndex:
    """Known notices indexed by word n-gram. These n-grams are the classifier's only features."""

    def __init__(self, notices: Sequence[tuple[str, str]]) -> None:
        families, self.texts = map(np.array, zip(*notices, strict=True))
        self.family_names, self.families = np.unique(families, return_inverse=True)
        words = CodePointBatch.of(pa.array(self.texts)).words()
        self._words = np.unique(words.hashes)
        notice_ids, ngrams = _hash_ngrams(
            words.owners, np.arange(len(words.hashes)), words.hashes
        )
        self.grams, features = np.unique(ngrams, return_inverse=True)
        presence = np.zeros((len(notices), len(self.grams)))
        presence[notice_ids, features] = 1
        # Down-weight n-grams shared by many families, since they are less discriminative.
        family_counts = sum(
            presence[self.families == family].any(axis=0)
            for family in set(self.families)
        )
        self._weights = (
            presence
            / family_counts
            / (presence / family_counts).sum(axis=1, keepdims=True)
        )

    def features(self, paragraphs: CodePointBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (paragraph, feature) index pairs for the notice n-grams present."""
        words = paragraphs.words()
        in_vocab, _ = find_sorted(self._words, words.hashes)
        paragraph_ids, ngrams = _hash_ngrams(
            words.owners[in_vocab], in_vocab, words.hashes[in_vocab]
        )
        matched, features = find_sorted(self.grams, ngrams)
        return np.divmod(
            np.unique(paragraph_ids[matched] * len(self.grams) + features),
            len(self.grams),
        )

    def feature_lists(self, paragraphs: Sequence[str]) -> list[np.ndarray]:
        """Return one array of feature indices per paragraph. Intended for small inputs."""
        texts = pa.array(paragraphs, pa.string())
        feature_arrays = []
        for chunk in iter_text_slices(texts):
            paragraph_ids, features = self.features(CodePointBatch.of(texts[chunk]))
            feature_arrays += np.split(
                features,
                compute_group_offsets(paragraph_ids, chunk.stop - chunk.start)[1:-1],
            )
        return feature_arrays

    def similarities(self, features: np.ndarray) -> np.ndarray:
        """Return the weighted fraction of each notice's n-grams present in a paragraph."""
        return self._weights[:, features].sum(axis=1).round(9)


@dataclass(frozen=True)
class LicenseModel:
    """A linear classifier with one weight per n-gram and class. The last class is "unknown"."""

    settings: LicenseSettings
    notices: NoticeIndex
    weights: np.ndarray
    bias: np.ndarray
    calibration: PlattCalibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        notices: Sequence[tuple[str, str]] | None = None,
        settings: LicenseSettings | None = None,
    ) -> Self:
        """Train on ``notices`` (family, text), with negatives from a bounded sample of ``docs``."""
        settings = settings or LicenseSettings()
        sample = sample_documents(
            docs, docs.select("doc_id").distinct(), settings.sample
        )
        texts = sample.toArrow().sort_by("doc_id")["text"].combine_chunks()
        return cls.train(
            NoticeIndex(notices or build_standard_notices()), texts, settings
        )

    @classmethod
    def train(
        cls, notices: NoticeIndex, corpus: pa.Array, settings: LicenseSettings
    ) -> Self:
        """Run stochastic gradient descent on 80% of the examples and calibrate on the rest."""
        rng = np.random.default_rng(settings.seed)
        texts, labels = zip(*_examples(notices, corpus, settings, rng), strict=True)
        features = notices.feature_lists(texts)
        unknown_label = len(notices.family_names)
        holdout_ids, train_ids = np.split(
            rng.permutation(len(texts)), [len(texts) // 5]
        )

        weights, bias = np.zeros((len(notices.grams), unknown_label + 1)), np.zeros(
            unknown_label + 1
        )
        order = np.concatenate(
            [rng.permutation(train_ids) for _ in range(settings.epochs)]
        )
        for step, example in enumerate(order):
            gradient = softmax(weights[features[example]].sum(axis=0) + bias)
            gradient[labels[example]] -= 1
            gradient *= settings.learning_rate * (1 - step / len(order))
            weights[features[example]] -= gradient
            bias -= gradient

        logits = np.array(
            [weights[features[example]].sum(axis=0) + bias for example in holdout_ids]
        )
        calibration = PlattCalibration.fit(
            _known_license_log_odds(logits),
            np.array(labels)[holdout_ids] < unknown_label,
        )
        return cls(settings, notices, weights.astype(np.float32), bias, calibration)

    def findings(self, text: Column | str) -> Column:
        """Return a column listing the paragraphs of ``text`` classified as license notices."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return apply_text_udf(
            lambda texts: broadcast_model.value.scan_slice(texts),
            _FINDINGS_SCHEMA,
            text,
        )

    def scan_slice(self, texts: pa.Array) -> pa.Array:
        """Compute ``findings`` for an in-memory array of texts."""
        documents = CodePointBatch.of(texts)
        paragraphs = _split_paragraphs(documents)
        paragraph_ids, features = self.notices.features(paragraphs)
        scored_ids, feature_starts = np.unique(paragraph_ids, return_index=True)
        logits = np.add.reduceat(self.weights[features], feature_starts) + self.bias
        known_probabilities = self.calibration(_known_license_log_odds(logits))
        probabilities = known_probabilities * softmax(logits[:, :-1]).max(axis=1)
        detected = np.flatnonzero(probabilities >= self.settings.min_probability)
        families = logits[detected, :-1].argmax(axis=1)

        offsets = np.append(feature_starts, len(features))
        similarities = np.zeros((len(detected), len(self.notices.texts)))
        for row, index in enumerate(detected):
            similarities[row] = self.notices.similarities(
                features[offsets[index] : offsets[index + 1]]
            )
        similarities[self.notices.families != families[:, None]] = -1

        starts = paragraphs.starts[scored_ids[detected]]
        lengths = paragraphs.lengths[scored_ids[detected]]
        doc_indices = np.searchsorted(documents.starts, starts, "right") - 1
        findings = to_struct_array(
            start=starts - documents.starts[doc_indices],
            end=starts - documents.starts[doc_indices] + lengths,
            family=pa.array(self.notices.family_names[families], pa.string()),
            probability=probabilities[detected],
            notice=pa.array(
                self.notices.texts[similarities.argmax(axis=1)], pa.string()
            ),
            similarity=similarities.max(axis=1),
            confirmed=similarities.max(axis=1) >= self.settings.min_similarity,
        )
        return to_list_array(findings, doc_indices, len(texts))


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return each row's doc_id, sorted confirmed families (``licenses``) and all ``findings``.

    A finding describes one paragraph: its code point range [``start``, ``end``), the predicted
    family and its probability, the nearest notice and its similarity, and whether that similarity
    confirms the prediction. A paragraph ends at a blank line or at a line break following the end
    of a sentence, and is assigned a single family. Both arrays are empty if the text is null or
    contains no known notice.
    """
    scanned = docs.select("doc_id", model.findings("text").alias("findings"))
    confirmed_families = F.filter("findings", lambda finding: finding["confirmed"])[
        "family"
    ]
    licenses = F.array_sort(F.array_distinct(confirmed_families)).alias("licenses")
    return scanned.select("doc_id", licenses, "findings")


def _split_paragraphs(texts: CodePointBatch) -> CodePointBatch:
    """Split texts into whitespace-trimmed paragraphs that share the same code point buffer."""
    in_token = texts.spaced() != SPACE
    boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    next_token = np.searchsorted(starts, np.flatnonzero(texts.points == ord("\n")))
    newline_counts = np.bincount(next_token, minlength=len(starts) + 1)
    is_paragraph_start = newline_counts > 1
    is_paragraph_start[1:] |= (newline_counts[1:] > 0) & np.isin(
        texts.points[ends - 1], _SENTENCE_TERMINATORS
    )
    is_paragraph_start[np.searchsorted(starts, [*texts.starts, len(texts.points)])] = (
        True
    )
    splits = np.flatnonzero(is_paragraph_start)
    return CodePointBatch(
        texts.points, starts[splits[:-1]], ends[splits[1:] - 1] - starts[splits[:-1]]
    )


def _hash_ngrams(
    text_ids: np.ndarray, positions: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each n-gram of words that are adjacent in their text."""
    ends = np.arange(len(hashes))
    ngrams = hashes
    results = [(text_ids, hashes)]
    has_next = np.append((np.diff(positions) == 1) & (np.diff(text_ids) == 0), False)
    for _ in range(1, _MAX_NGRAM_SIZE):
        can_extend = has_next[ends]
        ends = ends[can_extend] + 1
        ngrams = mix(ngrams[can_extend] * GOLDEN_RATIO_64 + hashes[ends])
        results.append((text_ids[ends], ngrams))
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def _known_license_log_odds(logits: np.ndarray) -> np.ndarray:
    """Return the log odds of any known license family versus the unknown class."""
    max_logits = logits[:, :-1].max(axis=1)
    return (
        max_logits
        + np.log(np.exp(logits[:, :-1] - max_logits[:, None]).sum(axis=1))
        - logits[:, -1]
    )


def _examples(
    notices: NoticeIndex,
    corpus: pa.Array,
    settings: LicenseSettings,
    rng: np.random.Generator,
) -> Iterator[tuple[str, int]]:
    """Yield labelled paragraphs: augmented notices and hard negatives, plus corpus negatives."""
    paragraph_batch = _split_paragraphs(CodePointBatch.of(corpus))
    corpus_text = paragraph_batch.points.tobytes().decode("utf-32-le")
    paragraphs = [
        corpus_text[start:end]
        for start, end in pairwise([*paragraph_batch.starts, len(corpus_text)])
    ]
    corpus_negatives = [
        text
        for text, features in zip(
            paragraphs, notices.feature_lists(paragraphs), strict=True
        )
        if notices.similarities(features).max() < settings.min_similarity
    ]
    contexts = corpus_negatives or ["See the file for details."]

    def generate_variants(texts: Sequence[str], count: int) -> Iterator[str]:
        for text in rng.choice(texts, count):
            words = text.split()
            if len(words) > 6 and rng.random() < 0.5:
                del words[rng.integers(len(words))]
            if rng.random() < 0.5:
                context = contexts[rng.integers(len(contexts))]
                words.insert(rng.choice([0, len(words)]), context)
            yield " ".join(words)

    for family in range(len(notices.family_names)):
        family_notices = notices.texts[notices.families == family]
        for text in generate_variants(family_notices, settings.variants_per_family):
            # "All rights reserved." often precedes a license grant, which must take precedence.
            yield (
                "All rights reserved. " if rng.random() < 0.15 else ""
            ) + text, family
    for text in [
        *generate_variants(HARD_NEGATIVES, 3 * settings.variants_per_family),
        *corpus_negatives,
    ]:
        yield text, len(notices.family_names)
