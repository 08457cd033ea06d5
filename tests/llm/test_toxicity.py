import numpy as np
import pytest

from starmart.llm import jobs
from starmart.llm.block_max import BlockMaxIndex
from starmart.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.corpus import DOCS_SCHEMA, generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Made-up insults.
INSULTS = ["grobnik", "snarvel", "wuzzock", "plimsod"]


def generate_toxic_text(seed):
    return f"{generate_text(seed)} {INSULTS[seed % 4]} {generate_text(seed + 10_000)} {INSULTS[seed // 4 % 4]}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_toxic_text(n) if n < 48 else generate_text(n, 120))
        for n in range(240)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n < 48)) for n in range(200)], LABELS_SCHEMA
    )
    return ToxicityModel.fit(spark.createDataFrame(rows, DOCS_SCHEMA), labels_df)


@pytest.mark.parametrize("k", [1, 3, 10])
def test_index_matches_brute_force_nearest_neighbours(k):
    rng = np.random.default_rng(k)
    # Integer weights produce many exact ties.
    vectors = rng.integers(1, 6, (3_000, 40)) * (rng.random((3_000, 40)) < 0.04)
    index = BlockMaxIndex(*np.nonzero(vectors), vectors[vectors > 0].astype(float), 40)
    for query in vectors[:300]:
        dot_products = vectors @ query
        expected = [
            i for i in np.argsort(-dot_products, kind="stable")[:k] if dot_products[i]
        ]
        neighbours, scores = index.nearest(
            np.flatnonzero(query), query[query > 0].astype(float), k
        )
        assert (neighbours.tolist(), scores.tolist()) == (
            expected,
            dot_products[expected].tolist(),
        )


def test_classifies_unseen_texts_with_toxic_examples_as_evidence(frame, model):
    rows = [
        (n, generate_toxic_text(n) if n < 520 else generate_text(n))
        for n in range(500, 540)
    ]
    rows += [(1, f"{generate_text(1, 100_000)} WUZZOCKS!")]
    for row in score_toxicity(
        with_conflicting_columns(frame(DOCS_SCHEMA, *rows)), model
    ).collect():
        assert (row.score > 0.7) if row.doc_id < 520 else (row.score < 0.1), row
        if row.doc_id < 520:
            cosines = [neighbour.cosine for neighbour in row.evidence]
            assert (
                cosines == sorted(cosines, reverse=True) and 0 < cosines[0] < 1 + 1e-9
            )
            assert all(
                neighbour.example_id < 48 and neighbour.label == 1
                for neighbour in row.evidence
            )


def test_score_depends_on_term_frequency(frame):
    def make_text(seed, repeats):
        return f"{generate_text(seed)}{' grobnik' * repeats}"

    docs_df = frame(
        DOCS_SCHEMA, *[(n, make_text(n, 3 if n < 20 else 1)) for n in range(120)]
    )
    model = ToxicityModel.fit(
        docs_df, frame(LABELS_SCHEMA, *[(n, int(n < 20)) for n in range(120)])
    )
    unseen_df = frame(DOCS_SCHEMA, (1, make_text(500, 1)), (2, make_text(500, 2)))
    once, twice = score_toxicity(unseen_df, model).collect()
    assert once.score < 0.1 and twice.score > 0.7


def test_empty_texts_are_non_toxic_and_identical_texts_score_equally(frame, model):
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (3, generate_toxic_text(3)),
        (900, generate_toxic_text(3)),
    ]
    *empty_rows, original, duplicate = score_toxicity(
        frame(DOCS_SCHEMA, *rows), model
    ).collect()
    assert (
        all(row.score < 0.1 and row.evidence == [] for row in empty_rows)
        and len(empty_rows) == 3
    )
    assert original[1:] == duplicate[1:]


def test_model_without_labels_returns_neutral_score(frame):
    untrained = ToxicityModel.fit(frame(DOCS_SCHEMA), frame(LABELS_SCHEMA))
    assert score_toxicity(frame(DOCS_SCHEMA, (1, "text")), untrained).collect() == [
        (1, 0.5, [])
    ]
    assert score_toxicity(frame(DOCS_SCHEMA), untrained).collect() == []


def test_held_out_accuracy_on_sample_data(spark, larger_archive):
    labels = dict(
        collect_sorted_rows(
            jobs.read_table(spark, larger_archive, "labels"), "doc_id", "toxic"
        )
    )
    scores = jobs.toxicity_scores(spark, larger_archive).collect()
    held_out = {row.doc_id: row.predicted for row in scores if row.held_out}
    assert (
        np.mean(
            [
                held_out[doc_id] == labels[doc_id]
                for doc_id in held_out
                if doc_id in labels
            ]
        )
        > 0.93
    )
    assert not any(
        neighbour.example_id in held_out for row in scores for neighbour in row.evidence
    )
