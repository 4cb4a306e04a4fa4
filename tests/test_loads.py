"""Tests that loads and files are applied exactly once, regardless of batching or where an earlier run crashed.

All rows and lines, including malformed ones, are synthetic.
"""

import pytest
from pyspark.sql import functions as F

from footfall.operators import marts
from footfall.operators.cleansing import build_detail
from footfall.plans import counts
from footfall.plans.loads import (
    GatedDetail,
    split_into_increments,
    update_category_mart,
)
from footfall.schema import FEED_SCHEMA
from footfall.sources.releases import Release
from footfall.sources.tables import read_table
from footfall.window import DEFAULT_WINDOW
from tests.support import (
    START,
    make_df,
    collect_sorted_rows,
    stopping_at,
    read_part_lines,
)

ROWS_BY_LOAD_DATE = {
    "2017-11-26": [
        (1, 1, 7, "pv", START),
        (1, 1, 6, "pv", START),
        (2, 1, None, "buy", START),
    ],
    "2017-11-27": [(None, 1, 7, "pv", START), (3, 1, 9, "pv", START + 86_400)],
    "2017-11-28": [
        (1, 1, 5, "pv", START),
        (3, 1, 8, "pv", START + 86_400),
        (2, 1, 5, "buy", START),
    ],
}


@pytest.fixture
def feed(spark):
    return make_df(
        spark,
        [
            (*event, 0, load_dt)
            for load_dt, events in ROWS_BY_LOAD_DATE.items()
            for event in events
        ],
        FEED_SCHEMA,
    )


@pytest.mark.parametrize("increments", [1, 3])
def test_only_passing_loads_are_published(spark, feed, tmp_path, increments):
    table = GatedDetail(spark, str(tmp_path), DEFAULT_WINDOW)
    for batch_df in split_into_increments(feed, "load_dt", increments):
        table.take(batch_df)
    assert collect_sorted_rows(table.reports()) == [
        ("2017-11-26", 3, 0, 0, 2, 1 / 3, True, "PASS", 2),
        ("2017-11-27", 2, 1, 0, 2, 0.0, False, "FAIL", 0),
        ("2017-11-28", 3, 0, 0, 3, 0.0, False, "PASS", 1),
    ]
    assert collect_sorted_rows(
        table.read().select("user_id", "category_id", "dt", "load_dt")
    ) == [
        (1, 6, "2017-11-25", "2017-11-26"),
        (2, None, "2017-11-25", "2017-11-26"),
        (3, 8, "2017-11-26", "2017-11-28"),
    ]
    quarantined_df = read_table(spark, table.quarantine_path, FEED_SCHEMA)
    assert collect_sorted_rows(quarantined_df) == collect_sorted_rows(
        feed.filter("load_dt = '2017-11-27'")
    )


def test_interrupted_load_is_not_visible_and_retry_publishes_it_once(
    spark, feed, tmp_path
):
    table = GatedDetail(spark, str(tmp_path), DEFAULT_WINDOW)
    table.take(feed.filter("load_dt = '2017-11-26'"))
    with stopping_at(Release, "publish"):
        table.take(feed)
    assert (table.read().count(), table.reports().count()) == (2, 1)
    for _ in range(2):
        table.take(feed)
        assert (table.read().count(), table.reports().count()) == (3, 3)


def test_interrupted_load_leaves_no_duplicates_when_earlier_load_arrives_late(
    spark, tmp_path
):
    table = GatedDetail(spark, str(tmp_path), DEFAULT_WINDOW)
    feed_df = make_df(
        spark,
        [
            (1, 1, 7, "pv", START, 0, load_dt)
            for load_dt in ("2017-11-26", "2017-11-27")
        ],
        FEED_SCHEMA,
    )
    with stopping_at(Release, "publish"):
        table.take(feed_df.filter("load_dt = '2017-11-27'"))
    table.take(feed_df)
    assert collect_sorted_rows(table.read().select("load_dt")) == [("2017-11-26",)]
    assert collect_sorted_rows(table.reports().select("load_dt", "published_rows")) == [
        ("2017-11-26", 1),
        ("2017-11-27", 0),
    ]


def test_incremental_category_mart_matches_full_rebuild_after_each_load(
    spark, feed, tmp_path
):
    with stopping_at(Release, "publish"):
        update_category_mart(feed, str(tmp_path), DEFAULT_WINDOW)
    for load_dt in [*ROWS_BY_LOAD_DATE, "2017-11-28"]:
        mart_df = update_category_mart(
            feed.filter(F.col("load_dt") == load_dt), str(tmp_path), DEFAULT_WINDOW
        )
        cumulative_detail_df = build_detail(
            feed.filter(F.col("load_dt") <= load_dt), DEFAULT_WINDOW
        )
        assert collect_sorted_rows(mart_df) == collect_sorted_rows(
            marts.category_mart(cumulative_detail_df)
        )
    assert collect_sorted_rows(mart_df) == [
        (5, 2, 1, 0.5),
        (7, 1, 0, 0.0),
        (8, 1, 0, 0.0),
    ]


def test_each_subtotal_file_is_applied_exactly_once(spark, tmp_path):
    rows = [
        ("a", "7\tpv\t2"),
        ("a", "7\tpv"),
        ("b", "07\tpv\t3"),
        ("b", "8\tbuy\t1"),
        ("b", ""),
    ]
    lines_df = make_df(spark, rows, "file_name string, line string")
    counts.fold_user_subtotals(lines_df.filter("file_name = 'a'"), str(tmp_path))
    with stopping_at(Release, "publish"):
        counts.fold_user_subtotals(lines_df, str(tmp_path))
    for _ in range(2):
        totals_df, skipped_count = counts.fold_user_subtotals(lines_df, str(tmp_path))
        assert (collect_sorted_rows(totals_df), skipped_count) == (
            [(7, 5, 0, 0, 0), (8, 0, 0, 0, 1)],
            2,
        )


def test_daily_subtotal_merge_sums_sorts_and_counts_malformed_lines(spark, tmp_path):
    lines = [
        "2017-11-27_buy\t2",
        "2017-11-26_pv\t1",
        "2017-11-26_pv\t2",
        "no tab",
        "2017-11-26_pv\tx",
        "key\t1",
    ]
    result = counts.merge_daily_subtotals(
        make_df(spark, [(line,) for line in lines], "line string"), str(tmp_path)
    )
    assert (
        read_part_lines(tmp_path) == ["2017-11-26\tpv\t3", "2017-11-27\tbuy\t2"]
        and result.skipped_lines == 3
    )
