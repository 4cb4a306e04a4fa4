"""Tests for every report and the full pipeline on edge-case and empty tables. All rows are synthetic."""

from itertools import cycle

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from footfall.llm import queries
from tests.llm.support import EDGE_CASE_TEXTS, add_conflicting_columns, generate_text
from tests.support import assert_same_rows, make_df, collect_sorted_rows

BENCHMARK_ITEM = generate_text(1000, 30)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(n // 2, 80) for n in range(20)),
    f"{generate_text(50, 40)} {BENCHMARK_ITEM}",
    "write to a@b.example today",
]
DOCUMENTS = [
    (n, text, None, source, None)
    for (n, text), source in zip(enumerate(TEXTS), cycle(["é", None, ""]))
]

TABLES = {
    "documents": (
        "doc_id long, text string, lang string, source string, n_chars long",
        [
            *DOCUMENTS,
            DOCUMENTS[12],
            (13, "A second text under one id", "en", "", 26),
            (None, TEXTS[9], "en", "", 1),
        ],
    ),
    "labels": (
        "doc_id long, quality int, toxic int",
        [
            *((n, int(n > 8), int(n == 10)) for n in range(40)),
            (None, 1, 1),
            (9, None, None),
            (9, 1, 0),
        ],
    ),
    "benchmark": (
        "item_id long, text string",
        [(1, BENCHMARK_ITEM), (1, BENCHMARK_ITEM), (None, None), (2, "")],
    ),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [
            (0, [3.0, 0.0]),
            (0, [3.0, 0.0]),
            (1, [0.0, 4.0]),
            (100, None),
            (200, [None, 1.0]),
            (None, [3.0, 0.0]),
        ],
    ),
}

# Columns created by the reports and pipeline stages, added to the inputs to test name collisions.
OUTPUT_COLUMNS = [
    "score",
    "held_out",
    "spans",
    "n_tokens",
    "taken",
    "target",
    "pieces",
    "shard",
    "rank",
    "block",
]

PER_DOCUMENT_QUERIES = [
    queries.source_mix,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.simhash_groups,
    queries.toxicity_scores,
    queries.personal_data,
    queries.token_counts,
    queries.quality_scores,
]


def write_tables(spark, data_dir, is_empty):
    for name, (schema, rows) in TABLES.items():
        df = add_conflicting_columns(make_df(spark, [] if is_empty else rows, schema))
        pq.write_table(
            df.withColumns(dict.fromkeys(OUTPUT_COLUMNS, F.lit("x"))).toArrow(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("odd-corpus"), is_empty=False)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty-corpus"), is_empty=True)


@pytest.mark.parametrize("report", PER_DOCUMENT_QUERIES)
def test_report_covers_every_document_without_null_values(spark, odd_corpus, report):
    rows = report(spark, odd_corpus).collect()
    assert {row.doc_id for row in rows} - {None} == set(range(len(TEXTS)))
    assert not any(None in row[1:] for row in rows)


def test_nearest_neighbours_exclude_invalid_embeddings(spark, odd_corpus):
    assert collect_sorted_rows(queries.nearest_embeddings(spark, odd_corpus)) == [
        (0, 1, 1, 5.0)
    ]


def test_pipeline_drops_blank_duplicate_and_contaminated_documents(spark, odd_corpus):
    blank_ids = {0, 1, 2}
    duplicate_ids = {*range(10, 29, 2)}
    contaminated_ids = {29}
    chunks = corpus_pipeline.run(spark, odd_corpus).collect()
    assert chunks and {chunk.doc_id for chunk in chunks}.isdisjoint(
        blank_ids | duplicate_ids | contaminated_ids | {None}
    )
    assert not any("@" in chunk.text for chunk in chunks)


@pytest.mark.parametrize(
    "report", [*PER_DOCUMENT_QUERIES, queries.nearest_embeddings, corpus_pipeline.run]
)
def test_empty_tables_produce_empty_results(spark, empty_corpus, report):
    assert report(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("tables", ["sample_data", "odd_corpus"])
def test_repeated_passages_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.REPEATED_PASSAGES_SQL).fetchall()
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)
