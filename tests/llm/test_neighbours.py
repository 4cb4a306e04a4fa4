"""Tests for nearest-neighbour search against a brute-force baseline."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm.kdtree import KdTree
from footfall.llm.neighbours import (
    SearchConfig,
    _ShardIndex,
    chi_square_quantile,
    nearest_neighbours,
)
from footfall.llm.queries import nearest_embeddings
from tests.llm.support import add_conflicting_columns, stored
from tests.support import make_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results, vectors, query_ids):
    """Return recall@10 against brute force, asserting that scores and ordering are exact."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        neighbours = [row for row in results if row[0] == query_id]
        assert [row[1] for row in neighbours] == list(range(1, 11))
        assert [(row[3], row[2]) for row in neighbours] == sorted(
            (distances[row[2]], row[2]) for row in neighbours
        )
        hits += len(
            {row[2] for row in neighbours}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / (10 * len(query_ids))


def compute_sampled_recall(spark, vectors, config=SearchConfig()):
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    results = collect_sorted_rows(
        nearest_neighbours(
            vectors_df, vectors_df.filter(F.col("vec_id") % 20 == 0), config
        )
    )
    return compute_recall(results, vectors, range(0, len(vectors), 20))


@pytest.mark.parametrize(
    ("share", "degrees", "value"),
    [(0.95, 1, 3.8415), (0.5, 2, 1.3863), (0.99, 10, 23.2093)],
)
def test_chi_square_quantiles(share, degrees, value):
    assert chi_square_quantile(share, degrees) == pytest.approx(value, abs=1e-4)


def test_kd_tree_prunes_distant_leaves_and_keeps_all_points_within_radius():
    points = np.random.default_rng(0).random((1000, 3))
    tree = KdTree(points, depth=6)
    assert (tree.leaf_of(points[tree.members[:, 0]]) == np.arange(64)).all()
    _, leaves, leaf_distances = tree.leaves_within(points[:1], np.array([0.04]))
    assert set(
        np.flatnonzero(np.square(points - points[0]).sum(axis=1) <= 0.04)
    ) <= set(tree.members[leaves].ravel())
    assert len(leaves) < 20 and (np.diff(leaf_distances) >= 0).all()


def test_recall_on_sample_data(spark, large_data):
    rows = sorted(stored(large_data, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    results = nearest_embeddings(spark, large_data)
    assert results.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(collect_sorted_rows(results), vectors, range(0, len(rows), 100))
        >= 0.97
    )


def test_confidence_controls_recall_on_clustered_data(spark):
    rng = np.random.default_rng(2)
    vectors = 5 * rng.standard_normal((12, 32))[
        rng.integers(12, size=4000)
    ] + rng.standard_normal((4000, 32))
    assert compute_sampled_recall(spark, vectors) >= 0.98
    assert (
        0.2
        <= compute_sampled_recall(spark, vectors, SearchConfig(confidence=0.2))
        < 0.9
    )


def test_full_recall_when_a_third_of_vectors_are_duplicates(spark):
    vectors = np.random.default_rng(3).standard_normal((1500, 16))
    vectors[::3] = vectors[0]
    assert (
        compute_sampled_recall(spark, vectors, SearchConfig(confidence=0.999999)) == 1
    )


def test_query_cost_stays_bounded_with_many_duplicates():
    vectors = np.random.default_rng(4).standard_normal((20_000, 4))
    vectors[500:] = vectors[500]
    batch = pa.record_batch(
        {"vec_id": np.arange(20_000), "vector": list(vectors), "point": list(vectors)}
    )
    shard_index = _ShardIndex(batch, k=3)
    assert len(shard_index.tree.leaves_within(vectors[-1:], np.zeros(1))[1]) <= 2
    results = shard_index.search(
        batch.take([501, 19_999]).append_column("bound", pa.array([math.inf] * 2)),
        quantile=1.0,
    )
    assert results["vec_id"].to_pylist() == [500, 502, 503, 500, 501, 502]


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [1.0, 2.0]),
        (8, [1.0, -2.0]),
        (8, [1.0, -2.0]),
        (7, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = add_conflicting_columns(
        make_df(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 100), (None, [1.0, 0.0])],
            VECTORS_SCHEMA,
        )
    )
    results = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 or vec_id >= 100")
    )
    assert collect_sorted_rows(results) == [
        (0, 1, 7, 0.0),
        (0, 2, 8, 2.0),
        (0, 3, 9, 2.0),
    ]


def test_returns_no_results_without_candidates_or_queries(spark):
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    single_row_df = make_df(spark, [(0, [1.0])], VECTORS_SCHEMA)
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert nearest_neighbours(vectors_df, queries_df).collect() == []
