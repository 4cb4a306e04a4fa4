"""Tests that skew-resistant operators return the same results as their single-task equivalents."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from footfall.operators import baskets, cleansing, marts, quality, rfm
from footfall.operators.activity import ActivitySummary
from footfall.operators.pairing import tiled_pairs
from footfall.operators.ranking import TotalOrder
from footfall.operators.reconcile import has_parity, reconcile
from footfall.operators.tiles import ntile_columns
from footfall.queries.catalog import CO_PURCHASE_PAIRS_SQL, co_purchase_pairs
from footfall.session import session_settings
from footfall.sources.tables import load_table
from footfall.window import DEFAULT_WINDOW, BusinessWindow
from tests.support import (
    END,
    START,
    assert_matches_sql,
    make_df,
    collect_sorted_rows,
    write_data_folder,
)


@pytest.mark.parametrize(
    ("size", "partitions"), [(0, 4), (3, 4), (10, 1), (5003, 4), (5004, 23)]
)
def test_total_order_matches_global_window(spark, size, partitions):
    df = spark.range(size).selectExpr(
        "hash(id) * 10000L + id AS id", "if(id % 50 = 0, id % 7, 3) AS tied"
    )
    sort_keys = [F.desc("tied"), "id"]
    global_window = Window.orderBy(*sort_keys)
    expected_df = df.select(
        "*",
        *(
            expr.over(global_window)
            for expr in (F.row_number(), F.ntile(5), F.sum("tied"))
        ),
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        total_order = TotalOrder(df, sort_keys)
        (ntile_col,) = ntile_columns(df, ["tied"], "id", 5)
        actual_df = total_order.with_columns(
            place=total_order.place(),
            tile=ntile_col,
            total=total_order.running_sum("tied"),
        )
        assert total_order.size == size and collect_sorted_rows(
            actual_df
        ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("tiles", [1, 5, 7])
def test_ntile_columns_match_builtin_ntile_for_clustered_and_extreme_ids(spark, tiles):
    id_expr = f"CASE id WHEN 0 THEN {2**63 - 1} WHEN 1 THEN {-(2**63) + 1} - 1 ELSE id - shiftleft(id % 3, 40) END AS id"
    df = spark.range(60_003).selectExpr(
        id_expr, "if(id % 1000 = 7, id, 0) AS tied", "nullif(id % 4, 0) AS sparse"
    )
    tied_ntile, sparse_ntile = (
        F.ntile(tiles).over(
            Window.partitionBy(F.isnull(name)).orderBy(F.desc(name), "id")
        )
        for name in ("tied", "sparse")
    )
    expected_df = df.select(
        "id", tied_ntile, F.when(F.col("sparse").isNotNull(), sparse_ntile)
    )
    actual_df = df.select("id", *ntile_columns(df, ["tied", "sparse"], "id", tiles))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_tiled_pairs_yield_every_pair_once(spark):
    groups = {1: [5], 2: [1, 2], 3: list(range(-20, 25))}
    members_df = make_df(
        spark,
        [(key, member) for key in groups for member in groups[key]],
        "key bigint, member bigint",
    )
    expected = [
        (key, *pair)
        for key in groups
        for pair in itertools.combinations(groups[key], 2)
    ]
    assert (
        collect_sorted_rows(tiled_pairs(members_df, ["key"], "member", tile_size=4))
        == expected
    )


def test_build_detail_includes_window_bounds_and_deduplicates_to_min_category(spark):
    boundary_rows = [
        (1, 1, 1, "pv", ts) for ts in (START - 1, START, END, END + 1, None)
    ]
    duplicate_rows = [(None, 2, category, None, START) for category in (9, None, 4, 9)]
    assert collect_sorted_rows(
        cleansing.build_detail(
            make_df(spark, boundary_rows + duplicate_rows), DEFAULT_WINDOW
        )
    ) == [
        (None, 2, 4, None, START, "2017-11-25"),
        (1, 1, 1, "pv", START, "2017-11-25"),
        (1, 1, 1, "pv", END, "2017-12-03"),
    ]


def test_build_detail_is_idempotent_and_ignores_duplicates_and_row_order(
    spark, odd_data
):
    raw_df = load_table(spark, odd_data, "behavior_log")
    detail_df = cleansing.build_detail(raw_df, DEFAULT_WINDOW)
    for equivalent_df in (raw_df.union(raw_df).repartition(7), detail_df):
        assert collect_sorted_rows(
            cleansing.build_detail(equivalent_df, DEFAULT_WINDOW)
        ) == collect_sorted_rows(detail_df)


@pytest.mark.parametrize("first_date", ["2017-11-25", "2017-09-26", "1969-12-31"])
def test_activity_summary_matches_row_level_aggregates(spark, odd_data, first_date):
    # The longer windows make the log's dates span a block boundary and also include invalid timestamps.
    raw_df = load_table(spark, odd_data, "behavior_log")
    window = BusinessWindow.between(first_date, "2017-12-03")
    activity = ActivitySummary(raw_df, window)
    filtered_df = cleansing.filter_to_window(raw_df, window)
    assert collect_sorted_rows(activity.funnel()) == collect_sorted_rows(
        marts.funnel(filtered_df)
    )
    assert collect_sorted_rows(
        activity.days().select("dt", "dau", "events", "buy")
    ) == collect_sorted_rows(marts.daily_overview(filtered_df))
    assert collect_sorted_rows(
        quality.profile_raw(activity.per_user, "events")
    ) == collect_sorted_rows(quality.profile_raw(raw_df))


def test_conversion_rate_rounds_half_up(spark):
    mart_df = make_df(
        spark,
        [(128, 1), (2_000_000, 1), (2_000_000, 3), (3, 1)],
        "pv bigint, buy bigint",
    )
    assert [row.cvr for row in marts.with_conversion_rate(mart_df).collect()] == [
        0.007813,
        1e-6,
        2e-6,
        0.333333,
    ]


def test_rfm_segment_uses_first_matching_rule(spark):
    def make_user_rows(
        user_id: int, event_count: int, last_ts: int, behavior: str
    ) -> list[tuple]:
        return [(user_id, 1, 1, behavior, last_ts)] * event_count

    rows = (
        make_user_rows(1, 9, END, "buy")
        + make_user_rows(2, 1, END, "buy")
        + make_user_rows(3, 8, END, "buy")
    )
    rows += make_user_rows(4, 5, END - 86_400, "pv") + make_user_rows(5, 2, START, "pv")
    assert collect_sorted_rows(rfm.score_users(make_df(spark, rows))) == [
        (1, 0, 9, 9, 1, 1, rfm.HIGH_VALUE),
        (2, 0, 1, 1, 2, 5, rfm.CHURN_WARNING),
        (3, 0, 8, 8, 3, 2, rfm.HAS_BOUGHT),
        (4, 1, 5, 0, 4, 3, rfm.SILENT_BROWSER),
        (5, 8, 2, 0, 5, 4, rfm.SILENT_BROWSER),
    ]


def test_co_purchase_pairs_are_exact_for_large_overlapping_baskets(spark, tmp_path):
    rng = random.Random(11)
    basket_sizes = [700, 600, 600, 300, *range(1, 30)]
    rows = [
        (user, item, 1, "buy", START)
        for user, size in enumerate(basket_sizes)
        for item in rng.sample(range(1500), size)
    ]
    data_dir = write_data_folder(tmp_path, behavior_log=rows)
    assert_matches_sql(
        co_purchase_pairs(spark, data_dir), CO_PURCHASE_PAIRS_SQL, data_dir
    )


def test_largest_basket_is_not_exploded_into_pairs(spark):
    # Exploding the bot's basket would produce 45 billion pairs and hang this test.
    bot_df = spark.range(300_000).selectExpr("-1L AS user_id", "id AS item_id")
    shoppers_df = spark.range(300_000).selectExpr(
        "id div 2 AS user_id", "id AS item_id"
    )
    pairs_df = baskets.find_copurchase_pairs(
        bot_df.union(shoppers_df).withColumn("behavior", F.lit("buy"))
    )
    assert collect_sorted_rows(
        pairs_df.groupBy(F.col("item_b") - F.col("item_a"), "both_buyers").count()
    ) == [(1, 2, 150_000)]


def test_reconcile_matches_null_keys_and_distinguishes_zero_from_missing(spark):
    source_df = make_df(
        spark, [(None, 1), ("a", 2), ("b", 0)], "key string, cnt bigint"
    )
    stored_df = make_df(
        spark, [(None, 1), ("a", 3), ("c", 4)], "key string, cnt bigint"
    )
    comparison_df = reconcile(source_df, stored_df, ["key"], ["cnt"])
    assert collect_sorted_rows(comparison_df) == [
        (None, 1, 1, "match"),
        ("a", 2, 3, "differs"),
        ("b", 0, 0, "only_source"),
        ("c", 0, 4, "only_stored"),
    ]
    assert not has_parity(comparison_df) and has_parity(
        reconcile(source_df, source_df, ["key"], ["cnt"])
    )
