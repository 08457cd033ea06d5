"""Convert conversations into one training example per assistant turn, without UDFs."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSISTANT_ROLE = "assistant"

# A conversation whose examples exceed this many characters in total is split across tasks.
CHARS_PER_TASK = 16 << 20

_CONTROL_STRING_PATTERN = re.compile(r"<[^<>\[\]&]+>|\[[^<>\[\]&]+\]")

# HTML entities for the escape character and the opening brackets of control strings.
_ESCAPE_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&lsqb;"}


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start`` role ``role_end`` text ``turn_end``.

    The control strings are these markers plus the tokenizer's ``reserved`` special tokens.
    Within roles and texts, their opening bracket and every ``&`` are escaped as HTML entities.
    This prevents a text from injecting a turn, and the escaping is lossless.
    """

    turn_start: str = "<s>"
    role_end: str = "<sep>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if len({self.turn_start, self.role_end, self.turn_end}) < 3:
            raise ValueError("The three markers must differ")
        if not all(map(_CONTROL_STRING_PATTERN.fullmatch, self.control_strings)):
            raise ValueError("A control string must have the form <name> or [name]")

    @property
    def control_strings(self) -> tuple[str, ...]:
        """The strings that must not appear inside a formatted role or text."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape every control string and ``&`` in ``text``."""
        for raw, escaped in self._escapes():
            text = F.replace(text, F.lit(raw), F.lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        for raw, escaped in reversed(self._escapes()):
            text = F.replace(text, F.lit(escaped), F.lit(raw))
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted example into an array of unescaped (role, text) turns."""

        def parse_turn(formatted_turn: Column) -> Column:
            body = F.substr(formatted_turn, F.lit(len(self.turn_start) + 1))
            role, text = (
                F.substring_index(body, self.role_end, side) for side in (1, -1)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def _escapes(self) -> list[tuple[str, str]]:
        return [
            (raw, _ESCAPE_ENTITIES[raw[0]] + raw[1:])
            for raw in ("&", *self.control_strings)
        ]


def build_prefix_examples(
    turns_df: DataFrame,
    template: ChatTemplate | None = None,
    keep_unanswered: bool = False,
    task_chars: int = CHARS_PER_TASK,
) -> DataFrame:
    """Expand ``turns_df`` (conv_id, turn, role, text) into one example per assistant turn.

    Each example has conv_id, the turn count ``n_turns``, and the formatted ``text`` of the reply
    and all preceding turns. Only the reply is trainable: the zero-based code point range
    [``loss_start``, ``loss_end``). ``is_whole`` flags the example that contains every turn. With
    ``keep_unanswered``, a conversation that does not end in a reply also gets such an example,
    with an empty loss span.

    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows count as
    separate turns. A null role or text is treated as empty, rows with a null ``conv_id`` form one
    conversation, and extra columns are ignored. A conversation must fit in a single column value,
    since its last example contains all of it. The examples of a long conversation are distributed
    across tasks of ``task_chars`` characters each.
    """
    template = template or ChatTemplate()
    transcripts_df = _format_transcripts(turns_df, template, keep_unanswered)
    num_targets = F.size("targets")
    num_parts = F.least(
        num_targets,
        F.ceil(num_targets.cast("bigint") * F.length("transcript") / task_chars),
    )
    part_targets = F.filter(
        "targets", lambda _, index: index % F.col("parts") == F.col("part")
    )
    with_parts_df = transcripts_df.withColumn("parts", num_parts)
    repartitioned_df = (
        with_parts_df.where(F.col("parts") > 1)
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("targets", part_targets)
        .repartition(
            int(turns_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        .drop("part")
    )
    examples_df = with_parts_df.where(F.col("parts") <= 1).unionByName(repartitioned_df)
    loss_end = F.col("end") - len(template.turn_end)
    return examples_df.select(
        "conv_id", "transcript", "turns", F.inline("targets")
    ).select(
        "conv_id",
        F.col("number").cast("bigint").alias("n_turns"),
        (F.col("number") == F.col("turns")).alias("is_whole"),
        F.left("transcript", F.col("end").cast("int")).alias("text"),
        (loss_end - F.coalesce("reply_chars", F.lit(0))).alias("loss_start"),
        loss_end.alias("loss_end"),
    )


def audit_examples(
    examples_df: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Compute round-trip checksums per conversation from examples built with ``keep_unanswered``.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped trainable text of all examples in order,
    which must contain each reply exactly once. ``formatted_chars`` is the total example length.
    """
    template = template or ChatTemplate()
    loss_start = F.col("loss_start").cast("int")
    trainable_text = F.substr(
        "text", loss_start + 1, F.col("loss_end").cast("int") - loss_start
    )
    parsed_df = examples_df.select(
        "conv_id",
        F.struct("n_turns", template.unescape(trainable_text).alias("text")).alias(
            "reply"
        ),
        F.when(F.col("is_whole"), template.parse(F.col("text"))).alias("turns"),
        F.length("text").alias("chars"),
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    loss_text = F.array_join(F.sort_array(F.collect_list("reply"))["text"], "")
    return parsed_df.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("bigint").alias("n_turns"),
        F.max(F.sha2(F.array_join(serialized_turns, ""), 256)).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("examples"),
    )


def _format_transcripts(
    turns_df: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Format each conversation once, and collect the turns that end an example as ``targets``."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    escaped_text = template.escape(text)
    turn_start, role_end, turn_end = map(
        F.lit, (template.turn_start, template.role_end, template.turn_end)
    )
    formatted_turn = F.concat(
        turn_start, template.escape(role), role_end, escaped_text, turn_end
    )
    cumulative_window = (
        Window.partitionBy("conv_id")
        .orderBy(F.col("turn").asc_nulls_last(), role, text)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbered_df = turns_df.select(
        "conv_id",
        F.row_number().over(cumulative_window).alias("number"),
        F.sum(F.length(formatted_turn)).over(cumulative_window).alias("end"),
        F.when(role == ASSISTANT_ROLE, F.length(escaped_text)).alias("reply_chars"),
        formatted_turn.alias("formatted"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("number", "formatted")))[
        "formatted"
    ]
    transcripts_df = numbered_df.groupBy("conv_id").agg(
        F.array_join(sorted_turns, "").alias("transcript"),
        F.collect_list(F.struct("number", "end", "reply_chars")).alias("targets"),
        F.max("number").alias("turns"),
    )

    def is_target_turn(turn: Column) -> Column:
        keep_as_last_turn = F.lit(keep_unanswered) & (turn["number"] == F.col("turns"))
        return turn["reply_chars"].isNotNull() | keep_as_last_turn

    return transcripts_df.withColumn("targets", F.filter("targets", is_target_turn))
