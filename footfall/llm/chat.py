"""Chat formatting by prefix-target expansion: one training example per assistant reply.

A turn is formatted as ``<s>[INST]role[/INST]text</s>``. Control strings that occur in a role or text are
escaped by inserting a backslash after their first character. Sequences that already look escaped get one more
backslash, so escaping is always reversible. All other text is left unchanged.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.corpus import text_or_empty
from footfall.session import get_shuffle_partitions

TURN_START, ROLE_START, ROLE_END, TURN_END = CONTROL_STRINGS = (
    "<s>",
    "[INST]",
    "[/INST]",
    "</s>",
)

# Matches the position after the first character of a control string, whether escaped or not.
_ESCAPE_POSITION_PATTERN = "|".join(
    rf"(?<={re.escape(token[0])})(?=\\*+{re.escape(token[1:])})"
    for token in CONTROL_STRINGS
)

# A conversation's examples are distributed across tasks in groups of this size.
_EXAMPLES_PER_GROUP = 32


def escape(text: Column) -> Column:
    """Escape all control strings in ``text``."""
    return F.regexp_replace(text, _ESCAPE_POSITION_PATTERN, r"\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return F.regexp_replace(text, rf"(?=\\)(?:{_ESCAPE_POSITION_PATTERN})\\", "")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of structs with ``role`` and ``text``, one per turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(
            F.substr(turn, F.lit(len(TURN_START + ROLE_START) + 1)),
            re.escape(ROLE_END),
            2,
        )
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        F.substr(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def _format_conversations(
    turns: DataFrame, assistant_role: str, keep_unanswered: bool
) -> DataFrame:
    """Format each conversation as a single transcript, with the end offsets of its examples in ``cuts``."""
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    turns = turns.select(
        "conv_id", "turn", role.alias("role"), text_or_empty().alias("text")
    )
    turns = turns.withColumn("body", escape(F.col("text"))).withColumn(
        "formatted",
        F.concat(
            F.lit(TURN_START + ROLE_START),
            escape(F.col("role")),
            F.lit(ROLE_END),
            "body",
            F.lit(TURN_END),
        ),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_reply = F.col("role") == assistant_role
    turns_with_offsets = turns.select(
        "conv_id",
        "formatted",
        F.row_number().over(turn_window).alias("n_turns"),
        F.sum(F.length("formatted")).over(cumulative_window).alias("end"),
        F.when(is_reply, F.length("body")).otherwise(0).alias("loss_length"),
        (
            is_reply
            | (F.lit(keep_unanswered) & F.lead("role").over(turn_window).isNull())
        ).alias("ends_example"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("n_turns", "formatted")))
    example_boundary = F.when(
        F.col("ends_example"), F.struct("n_turns", "end", "loss_length")
    )
    return turns_with_offsets.groupBy("conv_id").agg(
        F.array_join(sorted_turns["formatted"], "").alias("transcript"),
        F.sort_array(F.collect_list(example_boundary)).alias("cuts"),
    )


def expand_replies(
    turns: DataFrame, assistant_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one training example per reply.

    Each example has ``conv_id``, a zero-based ``example_no``, the conversation's ``n_examples``, and the ``text`` of
    its ``n_turns`` turns, ending with the reply. Only the reply text is trainable: the code points in
    ``[loss_start, loss_end)``. With ``keep_unanswered``, a conversation that does not end with a reply gets
    a final example with all its turns and an empty loss mask, so that no turn is lost.

    A null role or text is treated as empty, a null ``turn`` sorts last, and rows with a null ``conv_id`` form one
    conversation. Duplicate rows are kept, and ties on ``turn`` are broken by role, then text. The last example
    contains the whole conversation, so each conversation must fit in a single row. Its other examples, which are
    far larger in total, are distributed across tasks.
    """
    n_examples = F.size("cuts")
    example_groups = (
        _format_conversations(turns, assistant_role, keep_unanswered)
        .filter(n_examples > 0)
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), n_examples - 1, F.lit(_EXAMPLES_PER_GROUP))),
        )
        .withColumns(
            {
                "n_examples": n_examples,
                "cuts": F.slice("cuts", F.col("first") + 1, _EXAMPLES_PER_GROUP),
            }
        )
        .withColumn("transcript", F.left("transcript", F.element_at("cuts", -1)["end"]))
        .repartition(get_shuffle_partitions(turns.sparkSession), "conv_id", "first")
    )
    loss_end = F.col("cut.end") - len(TURN_END)
    return example_groups.select(
        "*", F.posexplode("cuts").alias("within", "cut")
    ).select(
        "conv_id",
        (F.col("first") + F.col("within")).alias("example_no"),
        "n_examples",
        "cut.n_turns",
        F.left("transcript", "cut.end").alias("text"),
        (loss_end - F.col("cut.loss_length")).alias("loss_start"),
        loss_end.alias("loss_end"),
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums to verify that no turn was lost and each reply is trained on once.

    ``n_turns`` and ``turns_sha256`` cover the last example: each turn's role and text, both newline-terminated.
    ``loss_chars`` and ``loss_sha256`` cover all trainable text in order, and ``formatted_chars`` covers all examples.
    """
    is_last = F.col("example_no") == F.col("n_examples") - 1
    replies = F.sort_array(
        F.collect_list(F.struct("example_no", trainable_text().alias("reply")))
    )
    conversations = examples.groupBy("conv_id").agg(
        F.max(F.when(is_last, F.col("text"))).alias("transcript"),
        F.array_join(replies["reply"], "").alias("trained"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return conversations.withColumn("turns", parse_turns(F.col("transcript"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
