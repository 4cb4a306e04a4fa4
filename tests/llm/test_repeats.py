"""Tests for substring deduplication and its index, checked against brute-force implementations."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import packets, repeats
from footfall.llm.arrays import lengths_to_offsets
from footfall.llm.bwt import bounded_common_prefixes, suffix_array
from footfall.llm.phrases import split_into_phrases
from footfall.llm.queries import repeated_passages
from footfall.llm.repeats import remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_corpus,
    generate_text,
    stored,
)
from tests.support import make_df, collect_sorted_rows


def brute_force_deduplicate(texts, length=50):
    """Yield each text's byte size, removed ranges and kept bytes, removing windows seen in earlier texts."""
    seen_windows = set()
    for text in texts:
        data = (text or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removed_mask = np.zeros(len(data), bool)
        for start, window in enumerate(windows):
            if window in seen_windows:
                removed_mask[start : start + length] = True
        seen_windows.update(windows)
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        yield len(data), list(zip(boundaries[::2], boundaries[1::2])), np.frombuffer(
            data, np.uint8
        )[~removed_mask].tobytes()


def assert_matches_brute_force(docs_df, texts, length=50):
    actual = remove_repeats(docs_df, length).orderBy("doc_id").collect()
    assert [(row.n_bytes, row.removed, row.kept) for row in actual] == list(
        brute_force_deduplicate(texts, length)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=80), st.integers(1, 12))
def test_suffix_array_and_bounded_lcp_match_brute_force(symbols, limit):
    text = [*symbols, 3]
    suffix_order = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.array(text)).tolist() == suffix_order
    lcp_lengths = [
        len(os.path.commonprefix([text[prev:], text[curr:]]))
        for prev, curr in zip(suffix_order, suffix_order[1:])
    ]
    bwt = np.array([text[start - 1] for start in suffix_order])
    assert bounded_common_prefixes(bwt, limit).tolist() == [
        0,
        *(min(length, limit) for length in lcp_lengths),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=40), max_size=5), st.integers(2, 12))
def test_phrases_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, length
):
    data = "".join(texts).encode()
    offsets = lengths_to_offsets([len(text) for text in texts])
    covered_starts, anchor_by_window = [], {}
    for phrases in split_into_phrases(np.frombuffer(data, np.uint8), offsets, length):
        for phrase_start, phrase_length, anchor in zip(
            phrases.starts, phrases.lengths, phrases.anchors
        ):
            for start in range(phrase_start, phrase_start + phrase_length - length + 1):
                covered_starts.append(start)
                assert (
                    anchor_by_window.setdefault(data[start : start + length], anchor)
                    == anchor
                )
    assert covered_starts == [
        start
        for low, high in zip(offsets, offsets[1:])
        for start in range(low, high - length + 1)
    ]


def test_deduplication_boundary_cases(spark):
    texts = ["abcde abcde", "xabcdx", "xabcdey", "dey", "1bcdey2", "abcdeabcde"]
    kept_bytes = [
        row.kept
        for row in remove_repeats(make_corpus(spark, texts), 5)
        .orderBy("doc_id")
        .collect()
    ]
    assert kept_bytes == [b"abcde abcde", b"xabcdx", b"y", b"dey", b"12", b""]


def test_edge_case_texts_match_brute_force(spark):
    long_text = generate_text(1, 25_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "é" * 25,
        "éé" * 30 + "è",
        "\x00" * 49,
        "\x00" * 50,
        "\x00" * 51,
        "ab" * 90,
    ]
    texts += [
        long_text,
        long_text[60_000:70_000] + "!" + long_text[:100] * 3,
        "x" + "ab" * 30 + "y" + "ba" * 40,
        long_text[::-1] + long_text,
    ]
    assert_matches_brute_force(
        add_conflicting_columns(make_corpus(spark, texts)).repartition(3), texts
    )


@pytest.mark.parametrize("length", [2, 9, 16])
def test_binary_alphabet_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(150))) for _ in range(200)]
    assert_matches_brute_force(make_corpus(spark, texts).repartition(5), texts, length)


def test_deduplicates_frequent_passage_across_multiple_shuffles(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED_ANCHOR", 20)
    monkeypatch.setattr(packets, "BITS_PER_SHUFFLE", 2)
    passage = generate_text(0, 30)
    texts = [
        generate_text(n, 12) + passage[n % 7 :] * (n % 3) + generate_text(-n - 1000, 9)
        for n in range(1, 600)
    ]
    assert_matches_brute_force(make_corpus(spark, texts).repartition(6), texts)


def test_handles_duplicate_and_null_doc_ids(spark):
    text = generate_text(3, 30)
    docs_df = make_df(
        spark,
        [(None, text), (-4, text), (-4, text), (-4, ""), (2**62, text)],
        "doc_id long, text string",
    )
    assert collect_sorted_rows(remove_repeats(docs_df).select("doc_id", "kept")) == [
        (-4, text.encode()),
        (2**62, b""),
    ]
    assert remove_repeats(make_corpus(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_data(spark, sample_data):
    docs = sorted(stored(sample_data, "documents"), key=lambda row: row["doc_id"])
    expected = [
        (
            row["doc_id"],
            n_bytes,
            n_bytes - len(kept_bytes),
            len(removed_ranges),
            sha256(kept_bytes).hexdigest(),
        )
        for row, (n_bytes, removed_ranges, kept_bytes) in zip(
            docs, brute_force_deduplicate(row["text"] for row in docs)
        )
    ]
    assert collect_sorted_rows(repeated_passages(spark, sample_data)) == expected
