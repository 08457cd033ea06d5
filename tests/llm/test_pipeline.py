import corpus_pipeline
from tests.llm.corpus import generate_text, with_conflicting_columns, replace_words
from tests.support import collect_sorted_rows
from tests.test_retries import fail_first_task_attempt

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def write_corpus(frame, corpus_dir, docs_df, labels=(), benchmark_items=()):
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    frame("doc_id bigint, quality int", *labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    frame("item_id bigint, text string", *benchmark_items).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_expected_rows_from_previous_stage_output(
    spark, frame, tmp_path
):
    # Deliberately corrupted texts; the last one is unlabelled.
    low_quality = {
        n: "## ".join(generate_text(n).upper().split()) for n in range(100, 111)
    }
    high_quality = {n: generate_text(n, 100) for n in range(40)}
    injected = {
        -1: high_quality[1],
        -2: replace_words(high_quality[2], [50]),
        -3: f"{generate_text(200)} {replace_words(generate_text(300, 20), [9])}",
        -4: None,
    }
    rows = [
        (n, text, "ab"[n % 2])
        for n, text in (low_quality | high_quality | injected).items()
    ]
    rows += [(5, high_quality[5], "b"), (None, generate_text(400), None), (50, "", "a")]
    docs_df = with_conflicting_columns(frame(DOCS_SCHEMA, *rows))
    labels = [(n, int(n in high_quality)) for n in [*range(30), *range(100, 110)]]
    corpus_dir = write_corpus(
        frame, tmp_path, docs_df, labels, [(1, generate_text(300, 20))]
    )

    mix_df = corpus_pipeline.run(spark, corpus_dir, f"{tmp_path}/stages")
    remaining_ids = [doc_id for doc_id, *_ in rows]
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [low_quality, [-1, -4, 5], [-2], [-3]]
    ):
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        stage_df = spark.read.parquet(f"{tmp_path}/stages/{name}")
        assert stage_df.dtypes == docs_df.dtypes
        assert sorted((row.doc_id for row in stage_df.collect()), key=str) == sorted(
            remaining_ids, key=str
        )
    assert {row.doc_id for row in mix_df.collect()} <= set(remaining_ids)
    assert collect_sorted_rows(mix_df.groupBy("source").sum("words")) == [
        (None, 180),
        ("a", 1293),
        ("b", 2587),
    ]


def test_empty_corpus_produces_empty_mix(spark, frame, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(frame, tmp_path, frame(DOCS_SCHEMA))
        ).collect()
        == []
    )


def test_task_retries_do_not_change_near_dedup_result(spark, frame):
    texts = [
        generate_text(1, 100),
        generate_text(1, 100),
        replace_words(generate_text(1, 100), [7]),
        generate_text(2),
    ]
    docs_df = fail_first_task_attempt(
        frame(DOCS_SCHEMA, *[(n, text, "a") for n, text in enumerate(texts)]).coalesce(
            2
        )
    )
    deduplicated_df = corpus_pipeline.remove_near_copies(spark, docs_df, "unused")
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(2,), (3,)]
