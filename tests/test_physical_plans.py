"""Physical plan tests for scalability: pruned scans, few shuffles, and no single-task processing of hot keys."""

import re
from unittest import mock

import pytest

from footfall.operators import catalog, counts
from footfall.operators.cleansing import build_detail
from footfall.queries.index import all_queries
from footfall.session import session_settings
from footfall.sources import detail
from footfall.sources.raw import read_lines, read_raw
from footfall.window import DEFAULT_WINDOW
from tests.support import END, START, get_executed_plan

QUERIES = all_queries()


@pytest.fixture(autouse=True)
def full_plan_texts(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("daily_metrics", "user_id,behavior,ts", 2),
        ("step_conversion", "user_id,behavior,ts", 3),
        ("approx_category_reach", "user_id,item_id,category_id,behavior,ts", 1),
        ("item_category_conflicts", "item_id,category_id,ts", 2),
        ("purchase_last_touch", "user_id,item_id,behavior,ts", 2),
        ("ordered_item_funnel", "user_id,item_id,category_id,behavior,ts", 3),
        ("behavior_transitions", "user_id,item_id,behavior,ts", 5),
    ],
)
def test_log_is_scanned_once_with_predicate_pushdown_and_column_pruning(
    spark, small_data, name, columns, shuffles
):
    plan = get_executed_plan(QUERIES[name](spark, small_data))
    (scan,) = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "behavior_log" in line
    ]
    assert f"GreaterThanOrEqual(ts,{START}), LessThanOrEqual(ts,{END})" in scan
    assert ",".join(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])) == columns
    assert len(re.findall(r"- Exchange ", plan)) <= shuffles


@pytest.mark.parametrize(
    "name",
    [
        "rfm_user_scores",
        "item_abc_classes",
        "crawler_suspects",
        "dirty_date_profile",
        "co_purchase_pairs",
    ],
)
def test_global_aggregates_avoid_unpartitioned_windows_and_cross_joins(
    spark, small_data, name
):
    plan = get_executed_plan(QUERIES[name](spark, small_data))
    assert not re.search(r"CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search(
        r"Window \[.*\], \[\]|windowspecdefinition\((specifiedwindowframe|\w+#\w+ (ASC|DESC))",
        plan,
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, small_data):
    with mock.patch.object(
        catalog, "materialize", wraps=catalog.materialize
    ) as materialize_spy:
        QUERIES["top_items_per_category"](spark, small_data)
    top_items_df, _ = materialize_spy.call_args.args
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial", get_executed_plan(top_items_df)
    )


def test_lines_are_split_once_and_required_fields_are_cast_once(spark, tmp_path):
    (tmp_path / "log.csv").write_text(f"1,2,3,pv,{START}\n")
    lines_df = read_lines(spark, str(tmp_path))
    raw_df = read_raw(spark, str(tmp_path))
    cases = [
        (counts.count_by_day(lines_df), 1),
        (counts.count_by_user(lines_df), 1),
        (build_detail(raw_df, DEFAULT_WINDOW), 4),
    ]
    for df, expected_casts in cases:
        plan = get_executed_plan(df)
        assert plan.count("split(") == 1
        assert (
            plan.count("try_cast(") == expected_casts
            and plan.count("- Exchange ") == 1
            and "file_path" not in plan
        )


def test_rfm_scoring_avoids_sorting_and_shuffling_users(spark, small_data):
    plan = get_executed_plan(QUERIES["rfm_user_scores"](spark, small_data))
    assert not re.search(
        r"Sort |Window |Join |hashpartitioning|rangepartitioning", plan
    )


@pytest.mark.parametrize("partitions", ["8", "200"])
def test_detail_rebuild_uses_one_shuffle_for_any_partition_count(
    spark, small_data, partitions
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        with mock.patch.object(detail, "write_table") as mock_write_table:
            QUERIES["detail_rebuild"](spark, small_data)
        plan = get_executed_plan(mock_write_table.call_args.args[0])
    assert (
        plan.count("- Exchange ") == 1
        and "partial_min" in plan.partition("- Exchange ")[2]
    )
