"""Tests that token counts match the lengths of SentencePiece encodings."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from footfall.llm.queries import TOKENIZER_FILE, token_counts
from footfall.llm.token_counts import TokenCounter, count_tokens, merge_symbols
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_corpus,
    generate_text,
    stored,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "\n",
    "\t",
    "a",
    "aa",
    "th",
    "e",
    "ing",
    ".",
    "--",
    "<s>",
    "</s>",
    "<0x41>",
    "1",
    "é",
    "🦉",
]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def counter(model_path):
    return TokenCounter(model_path)


@pytest.fixture(scope="module")
def encode(model_path):
    return SentencePieceProcessor(model_file=model_path).encode


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert merge_symbols("abc", {"ab": 2, "bc": 1}) == (1, ["a"])
    assert merge_symbols("aaab", {"aa": 1, "ab": 2}) == (2, [])
    assert merge_symbols("abcd", {"bc": 1, "bcd": 2, "ab": 3, "abcd": 4}) == (3, [])


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        max_size=4,
    )
)
def test_counts_match_sentencepiece_on_arbitrary_texts(counter, encode, texts):
    assert counter.count(texts).tolist() == [len(encode(text)) for text in texts]


def test_counts_match_sentencepiece_on_space_runs_with_tied_ranks(counter, encode):
    texts = [f"{affix}{' ' * n}{affix}" for n in range(70) for affix in ("", "the")]
    assert counter.count(texts).tolist() == [len(encode(text)) for text in texts]


def test_handles_edge_case_rows(spark, model_path, encode):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 40_000)]
    docs_df = add_conflicting_columns(make_corpus(spark, texts)).withColumn(
        "n_tokens", F.lit("replaced")
    )
    result_df = count_tokens(docs_df.union(docs_df), model_path)
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "n_tokens"]
    expected = [(doc_id, len(encode(text or ""))) for doc_id, text in enumerate(texts)]
    assert collect_sorted_rows(result_df.select("doc_id", "n_tokens")) == sorted(
        expected * 2
    )
    assert count_tokens(make_corpus(spark, []), model_path).collect() == []


def test_report_matches_sentencepiece_on_sample_data(spark, sample_data, encode):
    counts = [
        (row["doc_id"], row["text"], len(encode(row["text"])))
        for row in stored(sample_data, "documents")
    ]
    expected = sorted(
        (doc_id, len(text.encode()), n_tokens, n_tokens > 4096)
        for doc_id, text, n_tokens in counts
    )
    assert collect_sorted_rows(token_counts(spark, sample_data)) == expected
