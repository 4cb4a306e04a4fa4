"""Tests that a mix meets its word targets exactly, repeats data only after a full epoch, and shards like a global shuffle."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from footfall.llm.mixing import ShardLayout, list_sources, materialise_mix, plan_mix
from footfall.llm.queries import source_mix
from footfall.llm.quotas import (
    capped_targets,
    multivariate_hypergeometric,
    permute_indices,
    split_quotas,
)
from footfall.session import session_settings
from tests.llm.support import add_conflicting_columns, stored
from tests.support import make_df, collect_sorted_rows

DOCS_SCHEMA = "doc_id long, text string, source string"
SMALL_BLOCK_LAYOUT = ShardLayout(block_words=7, shard_blocks=5)


def make_numbered_words(doc_id, n_words):
    return " ".join(f"{doc_id}/{word_index}" for word_index in range(n_words))


def test_capped_targets_redistributes_excess():
    caps = [Fraction(cap) for cap in (3, 40, 0, 500, 9)]
    weights = [Fraction(weight) for weight in (3, 2, 1, 1, 0)]
    assert capped_targets(caps, weights, 100) == [3, 40, 0, 57, 0]
    assert capped_targets(caps, weights, 1000) == [3, 40, 0, 500, 0]


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    counts = np.array([3, 0, 2, 5])
    frequencies = Counter(
        tuple(multivariate_hypergeometric(counts, 4, rng)) for _ in range(10_000)
    )
    for sample, frequency in frequencies.items():
        assert frequency / 10_000 == pytest.approx(
            math.prod(map(math.comb, counts, sample)) / math.comb(10, 4), abs=0.015
        )


def test_split_quotas_is_exact_at_any_size_and_computable_per_shard():
    quotas = np.array([7 * 10**10, 0, 3, 12_345])
    leaves = list(split_quotas(quotas, 13, range(13), seed=5))
    shard_quotas = np.array([leaf[2] for leaf in leaves])
    assert (shard_quotas.sum(axis=0) == quotas).all() and np.ptp(
        shard_quotas.sum(axis=1)
    ) <= 1
    assert (
        np.array([leaf[1] for leaf in leaves])
        == shard_quotas.cumsum(axis=0) - shard_quotas
    ).all()
    assert [
        leaf[2].tolist() for leaf in split_quotas(quotas, 13, range(6, 8), seed=5)
    ] == shard_quotas[6:8].tolist()


@pytest.mark.parametrize("size", [1, 2, 3, 4, 17, 1000])
def test_permute_indices_returns_a_permutation(size):
    permuted = permute_indices(
        np.arange(size), np.full(size, size), np.full(size, 99, np.uint64)
    )
    assert sorted(permuted) == list(range(size))


def test_words_are_sampled_evenly_within_each_source(spark):
    rows = [
        (
            n,
            make_numbered_words(n, n % 23),
            "big" if n % 4 else ("mid", None)[n % 40 == 0],
        )
        for n in range(120)
    ]
    docs = make_df(spark, rows, DOCS_SCHEMA)
    mix = plan_mix(docs, {"big": 1, "mid": 2, None: 3}, layout=SMALL_BLOCK_LAYOUT)
    chunks = materialise_mix(docs, mix).collect()
    word_counts = defaultdict(Counter)
    for chunk in chunks:
        assert chunk.text.split() == [
            f"{chunk.doc_id}/{chunk.first_word + offset}"
            for offset in range(chunk.n_words)
        ]
        word_counts[chunk.source].update(chunk.text.split())
    for source, size, target in (
        mix.documents.select("source", "source_size", "target").distinct().collect()
    ):
        assert word_counts[source].total() == round(target)
        assert set(word_counts[source].values()) <= {
            math.floor(target / size),
            math.ceil(target / size),
        }
    assert set(word_counts[None].values()) == {3} and set(
        word_counts["big"].values()
    ) == {1}

    block_sizes = Counter()
    for chunk in chunks:
        assert chunk.block_offset == block_sizes[chunk.shard, chunk.position]
        block_sizes[chunk.shard, chunk.position] += chunk.n_words
    assert max(block_sizes.values()) == 7
    assert set(Counter(shard for shard, _ in block_sizes).values()) <= {4, 5}


def test_plan_depends_on_seed_but_not_partitioning(spark):
    docs = make_df(
        spark,
        [(n, make_numbered_words(n, 9), "ab"[n % 2]) for n in range(60)],
        DOCS_SCHEMA,
    )
    weights = {"a": 1, "b": 4}
    chunks = collect_sorted_rows(
        plan_mix(docs, weights, layout=SMALL_BLOCK_LAYOUT).pieces
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "19"}):
        assert (
            collect_sorted_rows(
                plan_mix(docs.repartition(3), weights, layout=SMALL_BLOCK_LAYOUT).pieces
            )
            == chunks
        )
    assert (
        collect_sorted_rows(
            plan_mix(docs, weights, layout=ShardLayout(7, 5, seed=1)).pieces
        )
        != chunks
    )


def test_handles_edge_case_rows(spark):
    long_text = make_numbered_words(5, 30_000)
    rows = [
        (1, None, "é"),
        (2, " \n", "Z"),
        (3, " a b\x0bc ", None),
        (None, "no id", "x"),
        (5, long_text, "a"),
    ]
    docs = add_conflicting_columns(
        make_df(spark, [*rows, rows[2], (5, "0", "a")], DOCS_SCHEMA)
    )
    assert list_sources(docs) == ["Z", "a", "é", None]
    mix = plan_mix(docs, dict.fromkeys(list_sources(docs), 1), max_epochs=1)
    assert collect_sorted_rows(mix.documents.select("doc_id", "size", "target")) == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 2, 2),
        (5, 3e4, 3e4),
    ]
    chunks = collect_sorted_rows(
        materialise_mix(docs, mix).select("doc_id", "first_word", "text")
    )
    assert "".join(text for _, _, text in chunks) == rows[2][1] + long_text


def test_empty_table_produces_empty_mix(spark):
    docs = make_df(spark, [], DOCS_SCHEMA)
    assert materialise_mix(docs, plan_mix(docs, {})).collect() == []


def test_default_mix_on_sample_data(spark, sample_data):
    docs = {row["doc_id"]: row for row in stored(sample_data, "documents")}
    sampled_words, targets = Counter(), {}
    report = source_mix(spark, sample_data).collect()
    for row in report:
        assert (
            row.size == len(docs[row.doc_id]["text"].encode().split())
            and row.taken <= 3 * row.size
        )
        sampled_words[docs[row.doc_id]["source"]] += row.taken
        targets[docs[row.doc_id]["source"]] = row.target
    assert len(report) == len(docs) and sampled_words == {
        source: round(target) for source, target in targets.items()
    }
    weights = np.resize([1, 2, 3], len(targets))
    expected = sum(row.size for row in report) * weights / weights.sum()
    assert [targets[source] for source in sorted(targets)] == pytest.approx(expected)
