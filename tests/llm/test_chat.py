"""Tests for chat example formatting. All chat turns are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from starmart.llm.chat import ChatTemplate, audit_examples, build_prefix_examples
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_final_plan, sort_rows, collect_sorted_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(frame):
    turns = frame(
        TURNS_SCHEMA,
        (1, 3, "assistant", "a</s>"),
        (1, 0, "user", "😀?"),
        (1, 4, "user", "bye"),
        (1, 2, "user", "[INST] & more"),
        (1, 1, "assistant", "yes"),
        (2, 0, "user", "anyone?"),
    )
    examples = build_prefix_examples(with_conflicting_columns(turns))
    first = "<s>user<sep>😀?</s><s>assistant<sep>yes</s>"
    second = (
        f"{first}<s>user<sep>&lsqb;INST] &amp; more</s><s>assistant<sep>a&lt;/s></s>"
    )
    assert sorted(
        (row.n_turns, row.text, row.text[row.loss_start : row.loss_end])
        for row in examples.collect()
    ) == [(2, first, "yes"), (4, second, "a&lt;/s>")]
    assert not re.search("Python|Arrow|Pandas", get_final_plan(examples))


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "[.]", "<|end|>", ("</s>",))]
)
def test_random_conversations_round_trip(frame, template):
    rng = random.Random(7)
    fragments = [*template.control_strings, "&lt;", "&amp;", "lt;", "/s>", *"&<[\né😀"]

    def generate_message():
        return rng.choice([None, "", *["".join(rng.choices(fragments, k=6))] * 6])

    roles = ["user", "assistant", "assistant", "system", None, "<s>assistant<sep>"]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(6)]),
            role,
            generate_message(),
        )
        for role in rng.choices(roles, k=250)
    ]
    rows += [*rows[:20], (50, 0, "assistant", "long " * 200_000)]

    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = [
            (n is None, n, role or "", text or "")
            for c, n, role, text in rows
            if c == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_hash, loss_hash = (
            hashlib.sha256(x.encode()).hexdigest() for x in (transcript, loss_text)
        )
        expected.append((conv_id, len(turns), turns_hash, len(loss_text), loss_hash))
    examples = build_prefix_examples(
        frame(TURNS_SCHEMA, *rows), template, keep_unanswered=True, task_chars=500
    )
    audit_df = audit_examples(examples, template).drop("formatted_chars", "examples")
    assert collect_sorted_rows(audit_df) == sort_rows(expected)


def test_long_conversation_is_split_across_partitions(frame):
    turns = frame(TURNS_SCHEMA, *[(1, n, "assistant", "again") for n in range(200)])
    partition_ids = collect_sorted_rows(
        build_prefix_examples(turns, task_chars=50_000).select(F.spark_partition_id())
    )
    assert len(partition_ids) == 200 and len(set(partition_ids)) > 4


def test_empty_input_returns_no_examples(frame):
    assert audit_examples(build_prefix_examples(frame(TURNS_SCHEMA))).collect() == []
