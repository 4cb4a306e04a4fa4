"""Tests that maintenance jobs touch only the affected partitions and recover from crashes at critical steps."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from footfall.plans import maintenance
from footfall.schema import DETAIL_SCHEMA
from footfall.sources import detail
from footfall.sources.detail import DetailTable
from footfall.sources.releases import Release
from footfall.sources.tables import load_table, read_table
from footfall.window import DEFAULT_WINDOW, BusinessWindow
from tests.support import (
    START,
    get_parquet_mtimes,
    make_df,
    collect_sorted_rows,
    stopping_at,
    read_part_lines,
)

DAY_2, DAY_3 = START + 86_400, START + 2 * 86_400

VALID_ROW = (1, 1, 5, "pv", DAY_2, "2017-11-26")
WRONG_PARTITION_ROW = (2, 1, 5, "pv", START, "2017-11-24")
DUPLICATE_ROW = (3, None, 5, "buy", DAY_3, "2017-11-27")
NULL_DATE_ROW = (4, 1, 5, "pv", None, None)

CRASH_POINTS = [
    (Release, "publish"),
    (detail, "write_partitions"),
    (DetailTable, "drop_days"),
]


@pytest.fixture
def table(spark, tmp_path) -> DetailTable:
    detail_table = DetailTable(spark, f"{tmp_path}/detail")
    detail_table.rebuild(
        make_df(
            spark,
            [
                VALID_ROW,
                WRONG_PARTITION_ROW,
                DUPLICATE_ROW,
                DUPLICATE_ROW,
                NULL_DATE_ROW,
            ],
            DETAIL_SCHEMA,
        )
    )
    return detail_table


def get_partition_mtimes(table: DetailTable, *days: str) -> list[dict]:
    return [get_parquet_mtimes(Path(table.path, f"dt={day}")) for day in days]


def test_merge_does_not_rewrite_unchanged_partitions(spark, table):
    mtimes_before = get_partition_mtimes(table, "2017-11-26")
    loads_df = make_df(
        spark,
        [(1, 1, 9, "pv", DAY_2), (2, 1, 4, "pv", START), (3, None, 1, "buy", DAY_3)],
    )
    maintenance.merge_loads(
        table,
        loads_df.union(make_df(spark, [(9, 9, None, "fav", START)] * 2)),
        DEFAULT_WINDOW,
    )
    assert get_partition_mtimes(table, "2017-11-26") == mtimes_before
    assert collect_sorted_rows(table.read()) == [
        VALID_ROW,
        (2, 1, 4, "pv", START, "2017-11-24"),
        *[(3, None, 1, "buy", DAY_3, "2017-11-27")] * 2,
        NULL_DATE_ROW,
        (9, 9, None, "fav", START, "2017-11-25"),
    ]


def test_merge_is_idempotent_and_independent_of_batching(spark, odd_data, tmp_path):
    feed_df = load_table(spark, odd_data, "behavior_feed")
    bulk_table, incremental_table = (
        DetailTable(spark, f"{tmp_path}/{name}") for name in ("together", "singly")
    )
    for target in (bulk_table, incremental_table):
        target.rebuild(load_table(spark, odd_data, "stored_detail"))
    maintenance.merge_loads(bulk_table, feed_df, DEFAULT_WINDOW)
    for predicate in ("load_dt >= '2017-12-01'", "load_dt < '2017-12-01'"):
        maintenance.merge_loads(
            incremental_table, feed_df.filter(predicate), DEFAULT_WINDOW
        )
    mtimes_before = get_parquet_mtimes(tmp_path / "singly")
    maintenance.merge_loads(incremental_table, feed_df, DEFAULT_WINDOW)
    assert get_parquet_mtimes(
        tmp_path / "singly"
    ) == mtimes_before and collect_sorted_rows(
        incremental_table.read()
    ) == collect_sorted_rows(
        bulk_table.read()
    )


def test_merge_retry_restores_partition_lost_in_crash(spark, table):
    loads_df = make_df(spark, [(9, 9, 9, "pv", DAY_2)])
    with stopping_at(detail, "write_partitions"):
        maintenance.merge_loads(table, loads_df, DEFAULT_WINDOW)
    # Simulate a crash between deleting the old partition directory and moving the new one into place.
    table.drop_days({"2017-11-26"})
    maintenance.merge_loads(table, loads_df, DEFAULT_WINDOW)
    assert collect_sorted_rows(table.read()) == [
        VALID_ROW,
        WRONG_PARTITION_ROW,
        DUPLICATE_ROW,
        DUPLICATE_ROW,
        NULL_DATE_ROW,
        (9, 9, 9, "pv", DAY_2, "2017-11-26"),
    ]


def test_backfill_overwrites_or_drops_only_requested_partitions(spark, table):
    mtimes_before = get_partition_mtimes(table, "2017-11-24", "2017-11-27")
    source_df = make_df(
        spark, [(7, 7, 7, "pv", START), (7, 7, 6, "pv", START), (8, 8, 8, "pv", DAY_3)]
    )
    for _ in range(2):
        maintenance.backfill_days(
            table, source_df, ["2017-11-25", "2017-11-26"], DEFAULT_WINDOW
        )
        assert collect_sorted_rows(table.read()) == [
            WRONG_PARTITION_ROW,
            DUPLICATE_ROW,
            DUPLICATE_ROW,
            NULL_DATE_ROW,
            (7, 7, 6, "pv", START, "2017-11-25"),
        ]
    assert (
        get_partition_mtimes(table, "2017-11-24", "2017-11-27") == mtimes_before
        and "2017-11-26" not in table.days()
    )


def test_backfill_rejects_date_outside_window(spark, table):
    with pytest.raises(ValueError, match="2017-11-24"):
        maintenance.backfill_days(
            table, make_df(spark, []), ["2017-11-24", "2017-11-26"], DEFAULT_WINDOW
        )
    assert table.read().count() == 5


@pytest.mark.parametrize("stop", CRASH_POINTS, ids=[name for _, name in CRASH_POINTS])
def test_interrupted_compaction_completes_on_retry_without_changing_rows(
    spark, table, stop
):
    for _ in range(3):
        table.append(
            make_df(spark, [VALID_ROW, VALID_ROW, DUPLICATE_ROW], DETAIL_SCHEMA)
        )
    rows_before = collect_sorted_rows(table.read())
    mtimes_before = get_partition_mtimes(table, "2017-11-24", "2017-11-27")
    with stopping_at(*stop):
        maintenance.compact_before(table, "2017-11-27", file_rows=6)
    maintenance.compact_before(table, "2017-11-27", file_rows=6)
    assert (
        collect_sorted_rows(table.read()) == rows_before
        and get_partition_mtimes(table, "2017-11-24", "2017-11-27") == mtimes_before
    )
    assert len(*get_partition_mtimes(table, "2017-11-26")) == 2
    table.append(make_df(spark, [WRONG_PARTITION_ROW], DETAIL_SCHEMA))
    assert maintenance.compact_before(table, "2017-11-27", file_rows=6) == [
        "2017-11-24"
    ]


def test_stale_partitions_are_archived_and_others_unchanged(spark, table, tmp_path):
    mtimes_before = get_partition_mtimes(table, "2017-11-26", "2017-11-27")
    report_df = maintenance.drop_stale_days(
        table, BusinessWindow.between("2017-11-25", "2017-11-27")
    )
    assert collect_sorted_rows(report_df) == [
        (None, "dropped", 1, 0),
        ("2017-11-24", "dropped", 1, 0),
        ("2017-11-25", "missing", 0, 0),
        ("2017-11-26", "kept", 1, 1),
        ("2017-11-27", "kept", 2, 2),
    ]
    assert (
        table.days() == {"2017-11-26", "2017-11-27"}
        and get_partition_mtimes(table, *sorted(table.days())) == mtimes_before
    )
    assert (
        spark.read.parquet(
            f"{tmp_path}/detail_retired", recursiveFileLookup=True
        ).count()
        == 2
    )


@pytest.mark.parametrize("stop", CRASH_POINTS, ids=[name for _, name in CRASH_POINTS])
def test_interrupted_repair_completes_on_retry(spark, table, tmp_path, stop):
    quarantine_path = f"{tmp_path}/quarantine"
    with stopping_at(*stop):
        maintenance.repair(table, quarantine_path, DEFAULT_WINDOW)
    maintenance.repair(table, quarantine_path, DEFAULT_WINDOW)
    assert collect_sorted_rows(table.read()) == [
        VALID_ROW,
        (*WRONG_PARTITION_ROW[:5], "2017-11-25"),
        DUPLICATE_ROW,
    ]
    assert table.days() == {"2017-11-25", "2017-11-26", "2017-11-27"}
    assert collect_sorted_rows(read_table(spark, quarantine_path, DETAIL_SCHEMA)) == [
        NULL_DATE_ROW
    ]


def test_repair_is_idempotent(table, tmp_path):
    first_run_rows = collect_sorted_rows(
        maintenance.repair(table, f"{tmp_path}/quarantine", DEFAULT_WINDOW)
    )
    second_run_rows = collect_sorted_rows(
        maintenance.repair(table, f"{tmp_path}/quarantine", DEFAULT_WINDOW)
    )
    assert [row[6:] for row in first_run_rows] == [(1, False), (1, True), (2, False)]
    assert second_run_rows == [(*row[:6], 1, False) for row in first_run_rows]


def test_rebuild_discards_pending_rewrite_from_interrupted_run(spark, table, tmp_path):
    with stopping_at(detail, "write_partitions"):
        maintenance.repair(table, f"{tmp_path}/quarantine", DEFAULT_WINDOW)
    table.rebuild(make_df(spark, [VALID_ROW], DETAIL_SCHEMA))
    table.finish_rewrite()
    assert collect_sorted_rows(table.read()) == [VALID_ROW] and table.days() == {
        "2017-11-26"
    }


def test_export_prunes_partitions_outside_window(table, tmp_path):
    for part_file in Path(table.path, "dt=2017-11-24").glob("*.parquet"):
        part_file.write_text("made unreadable for the test")
    statement = "SELECT dt, item_id, typeof(dt), count(*) AS dt FROM dwd_user_behavior GROUP BY 1, 2 ORDER BY 1"
    maintenance.export_sql(
        table,
        statement,
        BusinessWindow.between("2017-11-26", "2017-11-27"),
        f"{tmp_path}/out",
    )
    assert read_part_lines(tmp_path / "out") == [
        "2017-11-26\t1\tstring\t1",
        "2017-11-27\tNULL\tstring\t2",
    ]
    assert table.read().filter(F.col("dt").isNull()).count() == 1
