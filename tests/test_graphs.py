"""Tests for graph algorithms, checked against dense, single-machine reference implementations."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from footfall.operators import baskets
from footfall.operators.graph import communities
from footfall.operators.graph.components import connected_components
from footfall.queries import catalog
from footfall.queries.inputs import EVENTS_CTE
from tests.support import START, connect_duckdb, make_df, collect_sorted_rows

parametrize_datasets = pytest.mark.parametrize("tables", ["sample_data", "odd_data"])


def build_transition_matrix(
    data_dir: str, events_cte: str, column: str
) -> tuple[list[int], np.ndarray]:
    """Return the viewed values of ``column`` and their transition count matrix, excluding self-transitions."""
    transitions = connect_duckdb(data_dir).sql(
        f"""
        WITH {events_cte}
        SELECT {column}, CASE WHEN lead(ts) OVER timeline - ts <= 1800 THEN lead({column}) OVER timeline END
        FROM events WHERE behavior = 'pv' WINDOW timeline AS (PARTITION BY user_id ORDER BY ts, item_id)"""
    )
    transitions = transitions.fetchall()
    node_index = {
        node: position
        for position, node in enumerate(sorted({node for node, _ in transitions}))
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for source, target in transitions:
        if target not in (None, source):
            weights[node_index[source], node_index[target]] += 1
    return list(node_index), weights


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compute_greedy_modularity(modularity_matrix: np.ndarray) -> float:
    """Return the modularity reached by repeatedly merging the two communities with the largest gain."""
    modularity_matrix = modularity_matrix.copy()
    while len(modularity_matrix) > 1:
        i, j = np.unravel_index(
            np.triu(modularity_matrix, 1).argmax(), modularity_matrix.shape
        )
        if i == j or modularity_matrix[i, j] <= 0:
            break
        modularity_matrix[i] += modularity_matrix[j]
        modularity_matrix[:, i] += modularity_matrix[:, j]
        modularity_matrix[j], modularity_matrix[:, j] = 0, 0
    return modularity_matrix.trace()


@parametrize_datasets
def test_co_purchase_groups_match_connected_components(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"WITH {EVENTS_CTE} SELECT list(item_id) FROM events WHERE behavior = 'buy' GROUP BY user_id, ts"
    checkouts = [items for (items,) in connect_duckdb(data_dir).sql(sql).fetchall()]
    edges = [pair for items in checkouts for pair in itertools.combinations(items, 2)]
    roots = find_connected_components(itertools.chain(*checkouts), edges)
    component_sizes = Counter(roots.values())
    expected = sorted(
        (item, root, component_sizes[root]) for item, root in roots.items()
    )
    assert collect_sorted_rows(catalog.co_purchase_groups(spark, data_dir)) == expected


def test_large_checkout_forms_single_component(spark):
    events_df = spark.range(50_000).selectExpr(
        "1L AS user_id", "id AS item_id", "'buy' AS behavior", f"{START}L AS ts"
    )
    assert collect_sorted_rows(
        baskets.find_checkout_components(events_df)
        .groupBy("group_id", "group_size")
        .count()
    ) == [(0, 50_000, 50_000)]


def test_connected_components_handle_long_chains(spark):
    shuffled_nodes = random.Random(5).sample(range(1000, 1300), 300)
    edges = [
        *itertools.pairwise(range(300)),
        *itertools.pairwise(shuffled_nodes),
        (5000, 5000),
        (-2, -1),
        (-1, -2),
    ]
    expected = [
        (-1, -2),
        *((node, 0) for node in range(1, 300)),
        *((node, 1000) for node in range(1001, 1300)),
    ]
    assert (
        collect_sorted_rows(
            connected_components(make_df(spark, edges, "one bigint, other bigint"))
        )
        == expected
    )
