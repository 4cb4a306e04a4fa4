"""Tests that each corpus pipeline stage processes the output of the previous stage."""

from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from footfall.llm import simhash
from footfall.llm.identifiers import find_identifiers
from footfall.llm.queries import read_input
from footfall.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    add_conflicting_columns,
    make_corpus,
    stored,
)
from tests.support import get_executed_plan


def run_stages(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        yield (docs := materialize(stage(spark, docs, data_dir), name))


def test_every_stage_takes_effect(spark, sample_data):
    docs = read_input(spark, sample_data, "documents")
    *stage_outputs, mix = run_stages(spark, docs, sample_data)
    assert all(result.dtypes == docs.dtypes for result in stage_outputs)
    high_quality, deduplicated, decontaminated, masked = (
        collect_by_doc_id(result, "text") for result in stage_outputs
    )
    assert (
        high_quality.keys()
        > deduplicated.keys()
        > decontaminated.keys()
        == masked.keys()
    )

    labels = stored(sample_data, "labels")
    assert sum(
        (row["doc_id"] in high_quality) == row["quality"] for row in labels
    ) > 0.98 * len(labels)
    assert max(Counter(deduplicated.values()).values()) == 1
    assert not any(
        item["text"] in text
        for item in stored(sample_data, "benchmark")
        for text in decontaminated.values()
    )
    for doc_id, text in decontaminated.items():
        assert (masked[doc_id] != text) == bool(
            find_identifiers(text)
        ) and not find_identifiers(masked[doc_id])

    chunks = mix.collect()
    assert all(chunk.text in masked[chunk.doc_id] for chunk in chunks)
    n_words = sum(len(text.encode().split()) for text in masked.values())
    assert sum(chunk.n_words for chunk in chunks) == pytest.approx(n_words, abs=10)
    assert sorted(corpus_pipeline.run(spark, sample_data).collect()) == sorted(chunks)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_table(
    spark, small_data, name, stage
):
    edge_cases = make_corpus(spark, EDGE_CASE_TEXTS).withColumn(
        "doc_id", F.nullif(F.col("doc_id"), F.lit(3))
    )
    docs = add_conflicting_columns(
        read_input(spark, small_data, "documents").unionByName(
            edge_cases.union(edge_cases), allowMissingColumns=True
        )
    )
    result = stage(spark, docs, small_data)
    assert len(result.collect()) > 150
    assert name == "mixing" or result.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), small_data).collect() == []


def test_deduplication_does_not_broadcast_signatures(spark):
    docs = make_corpus(spark, ["one two three", "one two three", "four five six"])
    with mock.patch.object(simhash, "settle", wraps=simhash.settle) as settle_spy:
        assert sorted(
            collect_by_doc_id(corpus_pipeline.deduplicate(spark, docs, ""), "text")
        ) == [0, 2]
    (signatures,) = [
        call.args[0]
        for call in settle_spy.call_args_list
        if call.args[1] == "shared-signatures"
    ]
    assert "Broadcast" not in get_executed_plan(signatures)
