import zlib

import numpy as np
import pytest

from starmart.llm import jobs
from starmart.llm.quality import (
    QualityModel,
    QualitySettings,
    drop_low_quality,
    score_quality,
)
from tests.llm.corpus import DOCS_SCHEMA, generate_text, with_conflicting_columns
from tests.support import get_final_plan, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"
FAST_SETTINGS = QualitySettings(min_steps=1_500)


def junk(seed):
    """Generate deliberately corrupted text: uppercase, symbol-heavy, or a single repeated word."""
    words = generate_text(seed).split()
    return ["!! ".join(words).upper(), "## ".join(words), f"{words[0]} " * 60][seed % 3]


@pytest.fixture(scope="module")
def training(spark):
    docs_df = spark.createDataFrame(
        [(n, junk(n) if n < 45 else generate_text(n)) for n in range(150)], DOCS_SCHEMA
    )
    return docs_df, spark.createDataFrame(
        [(n, int(n >= 45)) for n in range(150)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return QualityModel.fit(*training, settings=FAST_SETTINGS)


def test_drops_unseen_low_quality_docs_and_preserves_schema(frame, model):
    rows = [(n, junk(n) if n < 530 else generate_text(n)) for n in range(500, 560)]
    docs_df = with_conflicting_columns(frame(DOCS_SCHEMA, *rows))
    filtered_df = drop_low_quality(docs_df, model, 0.3)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == rows[30:]


def test_scores_long_text_without_truncation(frame, model):
    text = generate_text(7, 2_000) + " ".join(junk(3 * n) for n in range(1_500))
    assert score_quality(frame(DOCS_SCHEMA, (1, text)), model).first().score < 0.3


def test_texts_without_words_get_class_prior(frame, model):
    scored_df = score_quality(
        frame(DOCS_SCHEMA, (None, None), (1, ""), (1, ""), (2, " \n\u2003")), model
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([106 / 152] * 4)
    assert "Exchange" not in get_final_plan(scored_df)


def test_model_is_independent_of_partitioning_and_duplicate_rows(training, model):
    docs_df, labels_df = training
    retrained = QualityModel.fit(
        docs_df.union(docs_df).repartition(3),
        labels_df.repartition(5),
        settings=FAST_SETTINGS,
    )
    assert np.array_equal(retrained.log_odds, model.log_odds)


def test_model_without_labels_returns_neutral_score(frame):
    untrained = QualityModel.fit(frame(DOCS_SCHEMA), frame(LABELS_SCHEMA))
    assert collect_sorted_rows(
        score_quality(frame(DOCS_SCHEMA, (1, "some text")), untrained)
    ) == [(1, 0.5)]
    assert score_quality(frame(DOCS_SCHEMA), untrained).collect() == []


def test_held_out_accuracy_on_sample_data(spark, larger_archive):
    labels = dict(
        collect_sorted_rows(
            jobs.read_table(spark, larger_archive, "labels"), "doc_id", "quality"
        )
    )
    scores = jobs.quality_scores(spark, larger_archive).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    held_out = [row for row in scores if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) >= 0.97
