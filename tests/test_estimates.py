"""Tests that approximate results stay within their stated error bounds."""

import itertools
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from footfall.operators import lookalikes, rfm, sketches
from footfall.queries import estimates
from footfall.queries.inputs import CATEGORIZED_EVENTS_CTE, EVENTS_CTE, LOG_ROWS_CTE
from footfall.window import DEFAULT_WINDOW
from tests.support import START, connect_duckdb, make_df, collect_sorted_rows

parametrize_datasets = pytest.mark.parametrize("tables", ["large_data", "odd_data"])


def close(estimate: int, exact: int, rel_tol: float, abs_tol: int) -> bool:
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


@parametrize_datasets
def test_date_range_funnels_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"WITH {EVENTS_CTE} SELECT day::VARCHAR, behavior, list(user_id) FROM events GROUP BY ALL"
    daily_users = connect_duckdb(data_dir).sql(sql).fetchall()
    date_ranges = itertools.combinations_with_replacement(
        map(str, DEFAULT_WINDOW.dates), 2
    )
    expected = {}
    for (start_date, end_date), behavior in itertools.product(
        date_ranges, ["pv", "cart", "fav", "buy", "all"]
    ):
        user_lists = [
            users
            for day, event_type, users in daily_users
            if start_date <= day <= end_date and behavior in (event_type, "all")
        ]
        if user_lists:
            expected[start_date, end_date, behavior] = sum(map(len, user_lists)), len(
                set().union(*user_lists)
            )
    actual = estimates.approx_funnel_any_range(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert all(
        row.events == expected[row[:3]][0]
        and close(row.users, expected[row[:3]][1], 0.05, 2)
        for row in actual
    )


@parametrize_datasets
def test_category_reach_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = connect_duckdb(data_dir).sql(f"""
        WITH {LOG_ROWS_CTE}
        SELECT category_id, count(*), count(DISTINCT user_id), count(DISTINCT user_id) FILTER (behavior = 'buy'),
            count(DISTINCT item_id)
        FROM log_rows WHERE category_id IS NOT NULL GROUP BY ALL ORDER BY ALL""")
    row_pairs = list(
        zip(
            collect_sorted_rows(estimates.approx_category_reach(spark, data_dir)),
            expected.fetchall(),
            strict=True,
        )
    )
    assert all(estimate[:2] == exact[:2] for estimate, exact in row_pairs)
    for column in (2, 3, 4):
        value_pairs = [
            (estimate[column], exact[column]) for estimate, exact in row_pairs
        ]
        assert all(
            close(estimate, exact, 0.15, 5) and (exact or not estimate)
            for estimate, exact in value_pairs
        )
        assert sum(
            close(estimate, exact, 0.05, 2) for estimate, exact in value_pairs
        ) >= 0.95 * len(value_pairs)


@parametrize_datasets
def test_activity_quantiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts = connect_duckdb(data_dir).sql(
        f"""
        WITH {EVENTS_CTE}
        SELECT coalesce(behavior, 'all'), list(size)
        FROM (SELECT behavior, count(*) AS size FROM events GROUP BY user_id, ROLLUP (behavior)) GROUP BY ALL"""
    )
    counts = dict(counts.fetchall())
    actual = collect_sorted_rows(estimates.approx_activity_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == list(
        itertools.product(sorted(counts), [20, 40, 50, 60, 80, 95, 99])
    )
    for behavior, percentile, n_users, value in actual:
        assert n_users == len(counts[behavior]) and value in counts[behavior]
        assert (
            sum(count < value for count in counts[behavior])
            <= (percentile / 100 + 0.005) * n_users + 1
        )
        assert (
            sum(count <= value for count in counts[behavior])
            >= (percentile / 100 - 0.005) * n_users - 1
        )


def assert_approx_quintiles(users: list) -> None:
    n_users = len(users)
    for metric_col, score_col in (("last_dt", "r_score"), ("frequency", "f_score")):
        scores = [
            user[score_col]
            for user in sorted(
                sorted(users), key=lambda user: user[metric_col], reverse=True
            )
        ]
        assert scores == sorted(scores) and set(scores) <= {1, 2, 3, 4, 5}
        assert all(
            abs(rank - (quintile - 0.5) * n_users / 5) <= 0.11 * n_users + 1
            for rank, quintile in enumerate(scores)
        )


@parametrize_datasets
def test_rfm_scores_approximate_quintiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    users = estimates.approx_rfm_scores(spark, data_dir).collect()
    expected = connect_duckdb(data_dir).sql(
        f"""
        WITH {LOG_ROWS_CTE}
        SELECT user_id, max(day)::VARCHAR, count(*) FROM log_rows WHERE user_id IS NOT NULL GROUP BY ALL"""
    )
    assert sorted(user[:3] for user in users) == sorted(expected.fetchall())
    assert_approx_quintiles(users)


@pytest.mark.parametrize("users", [1, 3, 60_000])
def test_rfm_scores_approximate_quintiles_when_all_users_tie(spark, users):
    events_df = spark.range(2**62, 2**62 + users).selectExpr(
        "id AS user_id", "'pv' AS behavior", f"{START}L AS ts"
    )
    assert_approx_quintiles(rfm.approximate_scores(events_df).collect())


@pytest.mark.parametrize("heavy_first", [True, False])
def test_finds_borderline_heavy_hitter_regardless_of_row_order(spark, heavy_first):
    is_heavy = F.col("id") < 500 if heavy_first else F.col("id") >= 99_500
    df = spark.range(100_000, numPartitions=7).select(
        F.when(is_heavy, -1).otherwise(F.col("id")).alias("user_id")
    )
    assert collect_sorted_rows(sketches.find_heavy_hitters(df, ["user_id"])) == [
        ("user_id", -1, 500)
    ]


@parametrize_datasets
def test_audience_overlap_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    large_categories = connect_duckdb(data_dir).sql(f"""
        WITH {CATEGORIZED_EVENTS_CTE}
        SELECT category_id, list(DISTINCT user_id) FROM events
        GROUP BY category_id HAVING count(*) * 1000 >= (SELECT count(*) FROM events)""")
    audiences = {
        category: set(users) for category, users in large_categories.fetchall()
    }
    actual = collect_sorted_rows(estimates.approx_audience_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == list(
        itertools.combinations(sorted(audiences), 2)
    )
    for category_a, category_b, intersection, union in actual:
        exact_intersection = len(audiences[category_a] & audiences[category_b])
        exact_union = (
            len(audiences[category_a]) + len(audiences[category_b]) - exact_intersection
        )
        assert 0 <= intersection <= union
        assert (
            max(abs(intersection - exact_intersection), abs(union - exact_union))
            <= 0.05 * exact_union + 2
        )


def test_audience_overlap_is_within_tolerance_above_sketch_capacity(spark):
    audiences = {1: (0, 300_000), 2: (200_000, 400_000), 3: (900_000, 1_000_000)}
    audience_dfs = [
        spark.range(*id_range).selectExpr(
            "id AS user_id", f"{category}L AS category_id"
        )
        for category, id_range in audiences.items()
    ]
    actual = collect_sorted_rows(
        sketches.estimate_audience_overlap(
            audience_dfs[0].union(audience_dfs[1]).union(audience_dfs[2])
        )
    )
    for row, (intersection, union) in zip(
        actual, [(100_000, 400_000), (0, 400_000), (0, 300_000)], strict=True
    ):
        assert (
            abs(row[2] - intersection) <= 0.05 * union
            and abs(row[3] - union) <= 0.05 * union
        )


def compute_exact_similar_pairs(item_sets: dict[int, set[int]]) -> set[tuple]:
    users = sorted(user for user, items in item_sets.items() if len(items) >= 5)
    pairs = set()
    for user_a, user_b in itertools.combinations(users, 2):
        intersection = len(item_sets[user_a] & item_sets[user_b])
        union = len(item_sets[user_a] | item_sets[user_b])
        if intersection * 5 >= union * 3:
            pairs.add((user_a, user_b, intersection, intersection / union))
    return pairs


@pytest.mark.parametrize("tables", ["sample_data", "odd_data"])
def test_lookalikes_match_exact_jaccard_pairs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    user_items = (
        connect_duckdb(data_dir)
        .sql(
            f"WITH {EVENTS_CTE} SELECT user_id, list(item_id) FROM events GROUP BY ALL"
        )
        .fetchall()
    )
    expected = compute_exact_similar_pairs(
        {user: set(items) for user, items in user_items}
    )
    assert expected and collect_sorted_rows(
        estimates.lookalike_accounts(spark, data_dir)
    ) == sorted(expected)


def test_lookalikes_handle_identical_large_and_borderline_item_sets(spark):
    rng = random.Random(3)
    identical_sets = {user: set(range(8)) for user in range(300)}
    large_sets = {1001: set(range(20_000)), 1002: set(range(2_000, 22_000))}
    first_items = [100 * (n // 2) + 2 * (n % 2) for n in range(200)]
    borderline_sets = {
        2000 + n: set(range(first, first + 8)) for n, first in enumerate(first_items)
    }
    sparse_sets = {
        3000 + n: set(rng.sample(range(500), rng.randint(1, 9))) for n in range(100)
    }
    dense_sets = {
        4000 + n: set(rng.sample(range(14), rng.randint(4, 12))) for n in range(150)
    }
    item_sets = identical_sets | large_sets | borderline_sets | sparse_sets | dense_sets
    events_df = make_df(
        spark,
        [
            (user, item, 1, "pv", START)
            for user, items in item_sets.items()
            for item in items
        ],
    )
    assert collect_sorted_rows(lookalikes.similar_accounts(events_df)) == sorted(
        compute_exact_similar_pairs(item_sets)
    )


def test_candidate_pairs_exclude_accounts_sharing_only_popular_items(spark):
    accounts_df = spark.range(20_000).selectExpr("id AS user_id", "5L AS size")
    # Each account has three items common to all, one unique item and one shared with exactly one other account.
    item_sets_df = accounts_df.selectExpr(
        "user_id",
        "explode(array(-1, -2, -3, user_id, 50000 + user_id div 2)) AS item_id",
    )
    assert (
        lookalikes.candidate_pairs(item_sets_df, accounts_df, Fraction(3, 5)).count()
        == 10_000
    )


@pytest.mark.parametrize("size", [20, 400])
def test_candidate_pairs_exclude_dissimilar_accounts_sharing_a_rare_item(spark, size):
    rng = random.Random(size)
    items_by_user = {
        user: [-1 - user // 2, *rng.sample(range(10 * size), size - 1)]
        for user in range(200)
    }
    items_by_user[200] = items_by_user[0][: size * 3 // 4] + list(
        range(-1000 - size // 4, -1000)
    )
    item_sets_df = make_df(
        spark,
        [(user, item) for user in items_by_user for item in items_by_user[user]],
        "user_id long, item_id long",
    )
    accounts_df = make_df(
        spark, [(user, size) for user in items_by_user], "user_id long, size long"
    )
    assert collect_sorted_rows(
        lookalikes.candidate_pairs(item_sets_df, accounts_df, Fraction(3, 5))
    ) == [(0, 200, 2 * size)]
