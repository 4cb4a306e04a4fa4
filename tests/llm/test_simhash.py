"""Tests for SimHash fingerprints and near-duplicate clusters, checked against brute-force implementations."""

import random
from unittest import mock

import numpy as np
import pytest
import xxhash

from footfall.llm import simhash
from footfall.llm.queries import simhash_groups
from footfall.llm.simhash import drop_near_duplicates, fingerprints, link_fingerprints
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    add_conflicting_columns,
    make_corpus,
    generate_text,
    stored,
)
from tests.support import get_executed_plan, make_df, collect_sorted_rows


def fingerprint(text, shingle_words=3):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(b" ".join(words[n : n + shingle_words]), 42)
            for n in starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(simhashes, max_distance):
    """Return the smallest index in each fingerprint's connected component, using all-pairs Hamming distances."""
    simhashes = np.array(simhashes, np.uint64)
    adjacency = np.bitwise_count(simhashes[:, None] ^ simhashes) <= max_distance
    labels = np.arange(len(simhashes))
    while (
        (new_labels := np.where(adjacency, labels, len(simhashes)).min(axis=1))
        != labels
    ).any():
        labels = new_labels
    return labels.tolist()


@pytest.mark.parametrize("shingle_words", [1, 3])
def test_fingerprints_match_reference_on_edge_case_texts(spark, shingle_words):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b\x0bC d",
        "É é É é",
        " one two three\r\n",
        "a b c " * 9,
        generate_text(1, 30_000),
    ]
    fingerprints_df = fingerprints(
        add_conflicting_columns(make_corpus(spark, texts)), shingle_words
    )
    assert [value % 2**64 for _, value in collect_sorted_rows(fingerprints_df)] == [
        fingerprint(text, shingle_words) for text in texts
    ]
    assert "Python" not in get_executed_plan(fingerprints_df)


@pytest.mark.parametrize(
    ("max_distance", "crowd"), [(0, 64), (1, 64), (2, 64), (2, 3), (3, 4), (4, 64)]
)
def test_components_match_brute_force(spark, monkeypatch, max_distance, crowd):
    monkeypatch.setattr(simhash, "CROWDED_SIGNATURE", crowd)
    rng = random.Random(max_distance)
    simhashes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(400):
        simhashes.append(
            rng.choice(simhashes)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        )
    # These fingerprints skew the signature buckets without being near-duplicates.
    simhashes += [rng.getrandbits(20) for _ in range(100)]
    rng.shuffle(simhashes)
    fingerprints_df = make_df(
        spark,
        enumerate(np.array(simhashes, np.uint64).view(np.int64)),
        "doc_id long, fingerprint long",
    )
    actual = collect_by_doc_id(
        link_fingerprints(fingerprints_df, max_distance), "component_id"
    )
    assert actual == dict(enumerate(brute_force_components(simhashes, max_distance)))


def test_near_duplicates_are_paired_without_broadcast(spark):
    fingerprints_df = make_df(
        spark, [(bit, 1 << bit) for bit in range(20)], "doc_id long, fingerprint long"
    )
    with mock.patch.object(
        simhash, "connected_components", wraps=simhash.connected_components
    ) as components_spy:
        assert collect_by_doc_id(
            link_fingerprints(fingerprints_df), "component_id"
        ) == dict.fromkeys(range(20), 0)
    assert "Broadcast" not in get_executed_plan(components_spy.call_args.args[0])


def test_keeps_one_document_per_cluster(spark):
    text = generate_text(2, 3000)
    rows = [
        (5, text),
        (5, text),
        (3, text + " end"),
        (9, text.replace(" ", "\n")),
        (1, None),
        (2, " "),
    ]
    rows += [(None, "no id"), (7, "x"), (7, "y")]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (1, None),
        (3, text + " end"),
        (7, "y"),
    ]
    assert drop_near_duplicates(make_corpus(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_data(spark, sample_data):
    docs = sorted(stored(sample_data, "documents"), key=lambda row: row["doc_id"])
    simhashes = [fingerprint(row["text"]) for row in docs]
    assignments = zip(docs, simhashes, brute_force_components(simhashes, 2))
    expected = [
        (row["doc_id"], f"{value:016x}", docs[root_index]["doc_id"])
        for row, value, root_index in assignments
    ]
    assert collect_sorted_rows(simhash_groups(spark, sample_data)) == expected
