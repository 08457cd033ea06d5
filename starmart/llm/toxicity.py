"""Toxicity scoring with k-nearest neighbours over labelled examples.

Texts are TF-IDF vectors over only the words and stems associated with toxic examples. With the full
vocabulary, incidental overlap would outweigh the few insults in a text. Repeats of a word or stem
count as a separate term, since they are stronger evidence than a single occurrence. The examples
with the highest cosine similarity cast a weighted vote, which is calibrated by cross-validation.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.block_max import BlockMaxIndex
from starmart.llm.support.arrays import (
    to_list_array,
    to_struct_array,
    enumerate_runs,
    find_sorted,
)
from starmart.llm.support.batches import (
    map_batches,
    apply_batch_udf,
    apply_text_udf,
    iter_text_slices,
)
from starmart.llm.support.calibration import PlattCalibration
from starmart.llm.support.sampling import SampleLimit, sample_labelled
from starmart.llm.support.words import CodePointBatch

_EVIDENCE_SCHEMA = "array<struct<example_id: long, label: int, cosine: double>>"

# Flag bit in a term hash that distinguishes the repeat term of a word or stem from its base term.
_REPEAT = 1


@dataclass(frozen=True)
class ToxicitySettings:
    """Model hyperparameters. ``sample`` and ``max_terms`` bound the size of the broadcast index.

    A term is selected if the G-test of its presence against the label reaches ``min_association``.
    """

    sample: SampleLimit = SampleLimit(rows=20_000, text_bytes=64 << 20)
    max_terms: int = 4096
    min_association: float = 15.0
    stem_lengths: tuple[int, ...] = (4, 6)
    neighbours: int = 10
    folds: int = 5


class TermCounts(NamedTuple):
    """A sparse document-term matrix in coordinate format, sorted by text index (``owners``)."""

    owners: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def where(self, selector: np.ndarray) -> "TermCounts":
        """Select entries by boolean mask or index array."""
        return TermCounts(
            self.owners[selector], self.terms[selector], self.counts[selector]
        )


class Neighbours(NamedTuple):
    """The nearest examples for each text in a batch, in descending order of similarity."""

    owners: np.ndarray
    examples: np.ndarray
    cosines: np.ndarray


class ExampleIndex:
    """A nearest-neighbour index of a training subset, over its terms associated with toxicity."""

    def __init__(
        self,
        examples: TermCounts,
        labels: np.ndarray,
        train_mask: np.ndarray,
        idf: np.ndarray,
        settings: ToxicitySettings,
    ) -> None:
        examples = examples.where(train_mask[examples.owners])
        doc_freq = np.bincount(examples.terms, minlength=len(idf))
        toxic_freq = np.bincount(examples.terms, labels[examples.owners], len(idf))
        g_scores = compute_g_statistic(
            toxic_freq, doc_freq, labels[train_mask].sum(), train_mask.sum()
        )
        g_scores[g_scores < settings.min_association] = 0
        self.idf = idf * _prune_spurious_terms(examples, labels, g_scores)
        self._labels = labels
        self._k = settings.neighbours
        self._index = BlockMaxIndex(*self.vectors(examples), len(idf))

    def vectors(self, term_counts: TermCounts) -> TermCounts:
        """Return L2-normalized TF-IDF vectors with sublinear (logarithmic) term frequency."""
        text_idx, terms, counts = term_counts.where(self.idf[term_counts.terms] > 0)
        weights = (1 + np.log(counts)) * self.idf[terms]
        return TermCounts(
            text_idx,
            terms,
            weights / np.sqrt(np.bincount(text_idx, weights**2))[text_idx],
        )

    def neighbours(self, term_counts: TermCounts) -> Neighbours:
        """Find the nearest examples for each text, among those that share a term with it."""
        text_idx, terms, weights = self.vectors(term_counts)
        results = [
            Neighbours(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        ]
        for start, end in pairwise(
            np.flatnonzero(np.diff(text_idx, prepend=-1, append=-1))
        ):
            examples, cosines = self._index.nearest(
                terms[start:end], weights[start:end], self._k
            )
            results.append(
                Neighbours(np.full(len(examples), text_idx[start]), examples, cosines)
            )
        return Neighbours(*map(np.concatenate, zip(*results, strict=True)))

    def votes(self, neighbours: Neighbours, num_texts: int) -> np.ndarray:
        """Return the toxic share of squared cosines, smoothed by 1 to discount weak matches."""
        weights = neighbours.cosines**2
        toxic_weight = np.bincount(
            neighbours.owners, weights * self._labels[neighbours.examples], num_texts
        )
        return toxic_weight / (1 + np.bincount(neighbours.owners, weights, num_texts))


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples and the calibration that maps their votes to a probability."""

    settings: ToxicitySettings
    vocabulary: np.ndarray
    example_ids: np.ndarray
    labels: np.ndarray
    search: ExampleIndex
    calibration: PlattCalibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "toxic",
        settings: ToxicitySettings | None = None,
    ) -> Self:
        """Fit on a bounded sample of the ``docs`` labelled 1 (toxic) or 0 in ``labels``.

        Document frequencies are computed over all ``docs``. Fitting is deterministic. If there
        are no labelled rows, every text scores 0.5.
        """
        settings = settings or ToxicitySettings()
        sample = sample_labelled(docs, labels, label_column, settings.sample)
        vocabulary = _select_candidate_terms(sample, settings)
        ids, targets, examples = _collect_examples(sample, vocabulary, settings)
        idf = _compute_idf(docs, vocabulary, settings)

        fold_ids = np.arange(len(ids)) % settings.folds
        votes = np.zeros(len(ids))
        for fold in range(settings.folds):
            train_index = ExampleIndex(
                examples, targets, fold_ids != fold, idf, settings
            )
            held_out = examples.where(fold_ids[examples.owners] == fold)
            votes += train_index.votes(train_index.neighbours(held_out), len(ids))
        full_index = ExampleIndex(
            examples, targets, np.ones(len(ids), bool), idf, settings
        )
        return cls(
            settings,
            vocabulary,
            ids,
            targets,
            full_index,
            PlattCalibration.fit(votes, targets),
        )

    def judge(self, text: Column | str) -> Column:
        """Return a struct of the text's ``score`` and its nearest neighbours as ``evidence``."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        result_schema = f"score double, evidence {_EVIDENCE_SCHEMA}"
        return apply_text_udf(
            lambda texts: broadcast_model.value.judge_slice(texts), result_schema, text
        )

    def judge_slice(self, texts: pa.Array) -> pa.Array:
        """Score an in-memory array of texts, returning the same struct as ``judge``."""
        neighbours = self.search.neighbours(
            count_terms(texts, self.vocabulary, self.settings)
        )
        evidence = to_struct_array(
            example_id=self.example_ids[neighbours.examples],
            label=self.labels[neighbours.examples],
            cosine=neighbours.cosines,
        )
        return to_struct_array(
            score=self.calibration(self.search.votes(neighbours, len(texts))),
            evidence=to_list_array(evidence, neighbours.owners, len(texts)),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's doc_id, the ``score`` of its full text from 0 to 1, and its ``evidence``.

    The evidence lists the nearest examples, with ties broken by lowest id. A text that shares no
    term with any example, such as an empty one, has no evidence and gets the score for a toxic
    vote of zero. Identical texts get identical scores. No shuffle is required.
    """
    return docs.select("doc_id", model.judge("text").alias("found")).select(
        "doc_id", "found.*"
    )


def compute_g_statistic(
    toxic_freq: np.ndarray, doc_freq: np.ndarray, num_toxic: int, total: int
) -> np.ndarray:
    """Compute G statistics for terms in ``doc_freq`` of ``total`` examples, ``toxic_freq`` toxic.

    Terms associated with clean examples score 0, so that harmless words cannot offset an insult.
    """

    def entropy(*counts: np.ndarray | int) -> np.ndarray:
        total_count = np.maximum(sum(counts), 1)
        return sum(
            count * np.log(total_count / np.maximum(count, 1)) for count in counts
        )

    clean_freq = doc_freq - toxic_freq
    num_clean = total - num_toxic
    split_entropy = entropy(toxic_freq, clean_freq) + entropy(
        num_toxic - toxic_freq, num_clean - clean_freq
    )
    return (
        2
        * (entropy(num_toxic, num_clean) - split_entropy)
        * (toxic_freq * total > doc_freq * num_toxic)
    )


def _prune_spurious_terms(
    examples: TermCounts, labels: np.ndarray, g_scores: np.ndarray
) -> np.ndarray:
    """Return a mask of positive-scoring terms, excluding those that only co-occur with toxic ones.

    A term is spurious if it is the top-scoring term of some examples, none of which is toxic.
    Keeping it would make a long text less similar to the examples that share its only insult.
    """
    keep_mask = g_scores > 0
    examples = examples.where(np.argsort(-g_scores[examples.terms], kind="stable"))
    while True:
        examples = examples.where(keep_mask[examples.terms])
        example_idx, top_entries = np.unique(examples.owners, return_index=True)
        top_terms = examples.terms[top_entries]
        spurious_terms = np.setdiff1d(top_terms, top_terms[labels[example_idx] == 1])
        if not len(spurious_terms):
            return keep_mask
        keep_mask[spurious_terms] = False


def count_terms(
    texts: pa.Array, vocabulary: np.ndarray, settings: ToxicitySettings
) -> TermCounts:
    """Count the occurrences of each term of the sorted ``vocabulary`` in each text."""
    text_idx, hashes = _hash_words_and_stems(texts, settings)
    candidates, _ = find_sorted(vocabulary & ~_REPEAT, hashes)
    text_idx, hashes, counts = _count_term_hashes(
        text_idx[candidates], hashes[candidates]
    )
    in_vocabulary, terms = find_sorted(vocabulary, hashes)
    return TermCounts(text_idx[in_vocabulary], terms, counts[in_vocabulary])


def _hash_words_and_stems(
    texts: pa.Array, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and hashes of all words and their prefixes, which act as stems."""
    words = CodePointBatch.of(texts).words()
    text_idx, hashes = [words.owners], [words.hashes]
    for length in settings.stem_lengths:
        long_words = np.flatnonzero(words.ends - words.starts > length)
        text_idx.append(words.owners[long_words])
        hashes.append(
            words.hasher(words.starts[long_words], words.starts[long_words] + length)
        )
    return np.concatenate(text_idx), np.concatenate(hashes).view(np.int64) & ~_REPEAT


def _count_term_hashes(text_idx: np.ndarray, hashes: np.ndarray) -> TermCounts:
    """Count each text's distinct hashes, adding a repeat term for those that occur again."""
    unique_hashes, hash_idx = np.unique(hashes, return_inverse=True)
    pair_keys, counts = np.unique(
        text_idx * len(unique_hashes) + hash_idx, return_counts=True
    )
    text_idx, hash_idx = np.divmod(pair_keys, max(len(unique_hashes), 1))
    pair_idx, is_repeat = enumerate_runs(np.minimum(counts, 2))
    return TermCounts(
        text_idx[pair_idx],
        unique_hashes[hash_idx[pair_idx]] + is_repeat,
        counts[pair_idx] - is_repeat,
    )


def _select_candidate_terms(
    sample: DataFrame, settings: ToxicitySettings
) -> np.ndarray:
    """Return sorted candidate terms, including those that may only qualify with a fold held out."""
    total, num_toxic = sample.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()

    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        text_idx, hashes, _ = _count_term_hashes(
            *_hash_words_and_stems(texts, settings)
        )
        return to_list_array(hashes, text_idx, len(texts))

    def score_terms(toxic_freq: pa.Array, doc_freq: pa.Array) -> pa.Array:
        return pa.array(
            compute_g_statistic(
                toxic_freq.to_numpy(), doc_freq.to_numpy(), num_toxic, total
            )
        )

    top_terms = (
        sample.select(
            "label",
            apply_text_udf(extract_distinct_terms, "array<long>", "text").alias(
                "terms"
            ),
        )
        .select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("having"))
        .select(
            "term",
            apply_batch_udf(score_terms, "double", "toxic", "having").alias("strength"),
        )
        .where(F.col("strength") >= settings.min_association / 2)
        .orderBy(F.desc("strength"), "term")
        .limit(settings.max_terms)
    )
    return np.sort(np.array([row.term for row in top_terms.collect()], np.int64))


def _collect_examples(
    sample: DataFrame, vocabulary: np.ndarray, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray, TermCounts]:
    """Collect the sample's ids, labels and term counts to the driver, sorted by id."""

    def list_term_counts(texts: pa.Array) -> pa.Array:
        text_idx, terms, counts = count_terms(texts, vocabulary, settings)
        entries = to_struct_array(
            term=terms.astype(np.int32), count=counts.astype(np.int32)
        )
        return to_list_array(entries, text_idx, len(texts))

    terms = apply_text_udf(
        list_term_counts, "array<struct<term: int, count: int>>", "text"
    ).alias("terms")
    table = (
        sample.select(F.col("doc_id").cast("long"), "label", terms)
        .toArrow()
        .sort_by("doc_id")
    )
    ids, labels, term_lists = (column.combine_chunks() for column in table.columns)
    entries = term_lists.value_parent_indices(), *term_lists.flatten().flatten()
    return (
        ids.to_numpy(),
        labels.to_numpy(),
        TermCounts(*(array.to_numpy() for array in entries)),
    )


def _compute_idf(
    docs: DataFrame, vocabulary: np.ndarray, settings: ToxicitySettings
) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term over all documents."""

    def count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot after the last term holds the total document count.
        doc_freq = np.zeros(len(vocabulary) + 1, np.int64)
        for texts in (batch["text"] for batch in batches):
            doc_freq[-1] += len(texts)
            for chunk in iter_text_slices(texts):
                np.add.at(
                    doc_freq, count_terms(texts[chunk], vocabulary, settings).terms, 1
                )
        yield pa.record_batch({"term": np.arange(len(doc_freq)), "documents": doc_freq})

    partial_counts = map_batches(
        docs.select("text"), count_documents, "term long, documents long"
    )
    doc_freq = np.zeros(len(vocabulary) + 1)
    for term, num_docs in partial_counts.groupBy("term").sum("documents").collect():
        doc_freq[term] = num_docs
    return np.log((doc_freq[-1] + 2) / (doc_freq[:-1] + 1))
