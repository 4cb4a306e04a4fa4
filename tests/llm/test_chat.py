"""Tests that chat examples round-trip to their source turns and train on each reply exactly once."""

from hashlib import sha256
from itertools import groupby, product

from pyspark.sql import functions as F

from footfall.llm.chat import (
    CONTROL_STRINGS,
    audit_examples,
    escape,
    expand_replies,
    parse_turns,
    unescape,
)
from tests.llm.support import add_conflicting_columns, make_corpus, stored
from tests.support import make_df, collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

# Synthetic test data.
EDGE_CASE_TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"),
    (1, 1, "assistant", "<\\/s> 🦉 <"),
    (1, 1, "assistant", "<\\/s> 🦉 <"),
    (1, 1, "assistant", "a tie"),
    (1, None, "user", "no number, no answer"),
    (2, 0, "assistant", None),
    (3, 0, None, ""),
    (3, 1, "tool[/INST]", "x" * 200_000),
    (None, 0, "assistant", "[1, 2]\n\\"),
]


def compute_expected_digests(turns):
    """Yield the expected audit row for each conversation, computed directly from its turns."""
    sorted_turns = sorted(
        turns,
        key=lambda row: (
            str(row[0]),
            row[1] is None,
            row[1] or 0,
            row[2] or "",
            row[3] or "",
        ),
    )
    for conv_id, rows in groupby(sorted_turns, lambda row: row[0]):
        messages = [(role or "", text or "") for _, _, role, text in rows]
        reply_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        turns_digest, replies_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, reply_text)
        )
        yield conv_id, len(messages), turns_digest, len(reply_text), replies_digest


def collect_audit_rows(turns):
    return collect_sorted_rows(
        audit_examples(expand_replies(turns, keep_unanswered=True)).drop(
            "formatted_chars", "n_examples"
        )
    )


def test_each_reply_becomes_an_example_with_all_prior_turns(spark):
    # Synthetic conversation.
    messages = [
        ("user", "Hi"),
        ("assistant", "Yes?"),
        ("user", "Tea"),
        ("assistant", "Né"),
        ("user", "Bye"),
    ]
    turns = make_df(
        spark,
        [(7, turn_no, *message) for turn_no, message in enumerate(messages)],
        TURNS_SCHEMA,
    )
    first = "<s>[INST]user[/INST]Hi</s><s>[INST]assistant[/INST]Yes?</s>"
    second = first + "<s>[INST]user[/INST]Tea</s><s>[INST]assistant[/INST]Né</s>"
    assert collect_sorted_rows(expand_replies(turns)) == [
        (7, 0, 2, 2, first, 51, 55),
        (7, 1, 2, 4, second, 111, 113),
    ]
    assert (first[51:55], second[111:113]) == ("Yes?", "Né")


def test_escape_removes_control_strings_and_is_reversible(spark):
    fragments = ["", "<", "[", "\\", "/", "s>", "INST]", "</s>"]
    docs = make_corpus(
        spark, {"".join(combination) for combination in product(fragments, repeat=4)}
    )
    docs = docs.withColumn("safe", escape(F.col("text")))
    for text, escaped, unescaped in docs.select(
        "text", "safe", unescape(F.col("safe"))
    ).collect():
        assert unescaped == text
        assert not any(control in escaped for control in CONTROL_STRINGS)


def test_edge_case_turns_round_trip(spark):
    assert collect_audit_rows(
        add_conflicting_columns(make_df(spark, EDGE_CASE_TURNS, TURNS_SCHEMA))
    ) == collect_sorted_rows(compute_expected_digests(EDGE_CASE_TURNS))


def test_sample_conversations_round_trip(spark, sample_data):
    turns = [tuple(row.values()) for row in stored(sample_data, "conversations")]
    assert collect_audit_rows(
        make_df(spark, turns, TURNS_SCHEMA)
    ) == collect_sorted_rows(compute_expected_digests(turns))


def test_long_conversation_examples_are_complete_and_span_partitions(spark):
    turns = make_df(
        spark,
        [(1, n, ("user", "assistant")[n % 2], str(n)) for n in range(600)],
        TURNS_SCHEMA,
    )
    examples = expand_replies(turns).select(
        "example_no", parse_turns(F.col("text"))["text"], F.spark_partition_id()
    )
    rows = collect_sorted_rows(examples)
    assert [row[:2] for row in rows] == [
        (n, [str(turn) for turn in range(2 * n + 2)]) for n in range(300)
    ]
    assert len({row[2] for row in rows}) > 1


def test_no_replies_produce_no_examples(spark):
    assert (
        expand_replies(
            make_df(spark, [(1, 0, "user", "Anyone?")], TURNS_SCHEMA)
        ).collect()
        == []
    )
    assert collect_audit_rows(make_df(spark, [], TURNS_SCHEMA)) == []
