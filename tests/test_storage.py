"""Tests for the raw zone, sinks, releases and the shared scratch directory."""

from collections import Counter
from types import SimpleNamespace

import pytest

from footfall.operators.counts import sum_counts
from footfall.session import run_concurrently, session_settings
from footfall.sources import files
from footfall.sources.raw import land_lines, get_zone_stats, read_lines, register_raw
from footfall.sources.releases import (
    get_current_release,
    create_draft_release,
    read_published,
)
from footfall.sources.scratch import (
    IterationCheckpoint,
    materialize,
    get_scratch_root,
    temporary_folders,
)
from footfall.sources.sinks import by_day, write_json_report, write_table, write_tsv
from footfall.sources.totals import RunningTotals
from tests.odd_rows import EDGE_CASE_LINES, EDGE_CASE_FILE_NAMES
from tests.support import (
    get_parquet_mtimes,
    make_df,
    collect_sorted_rows,
    read_part_lines,
)

LINES_SCHEMA = "file_name string, line string"


def test_reingesting_file_overwrites_only_that_file(spark, tmp_path):
    raw_zone = str(tmp_path)
    land_lines(
        make_df(
            spark,
            [("a.csv", "old"), ("a.csv", "old"), ("b.csv", ""), ("b.csv", " é ")],
            LINES_SCHEMA,
        ),
        raw_zone,
    )
    land_lines(make_df(spark, [("a.csv", "new")], LINES_SCHEMA), raw_zone)
    assert collect_sorted_rows(read_lines(spark, raw_zone)) == [
        ("a.csv", "new"),
        ("b.csv", ""),
        ("b.csv", " é "),
    ]
    assert collect_sorted_rows(get_zone_stats(spark, raw_zone)) == [
        ("a.csv", 1, 4),
        ("b.csv", 2, 6),
    ]


def test_edge_case_file_names_and_lines_round_trip(spark, tmp_path):
    input_rows = [
        (name, line) for name in EDGE_CASE_FILE_NAMES for line in EDGE_CASE_LINES
    ]
    land_lines(make_df(spark, input_rows, LINES_SCHEMA).coalesce(1), str(tmp_path))
    assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == sorted(input_rows)
    size_bytes = sum(len(line.encode()) + 1 for line in EDGE_CASE_LINES)
    assert collect_sorted_rows(get_zone_stats(spark, str(tmp_path))) == [
        (name, len(EDGE_CASE_LINES), size_bytes)
        for name in sorted(EDGE_CASE_FILE_NAMES)
    ]
    replacement_rows = [("x" * 200, "new"), ("x" * 300, "new")]
    land_lines(make_df(spark, replacement_rows, LINES_SCHEMA), str(tmp_path))
    unchanged_rows = [row for row in input_rows if row[0] not in dict(replacement_rows)]
    assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == sorted(
        unchanged_rows + replacement_rows
    )


def test_plain_files_keep_their_names_and_can_be_queried(spark, tmp_path):
    (tmp_path / "day 1+2.csv").write_text("1,2,3,pv,4\r\n5,,x\n")
    assert {row.file_name for row in read_lines(spark, str(tmp_path)).collect()} == {
        "day 1+2.csv"
    }
    register_raw(spark, str(tmp_path), "delivered")
    assert collect_sorted_rows(spark.sql("SELECT * FROM delivered")) == [
        (1, 2, 3, "pv", 4),
        (5, None, None, None, None),
    ]


def test_write_table_overwrites_all_partitions_in_dynamic_overwrite_mode(
    spark, tmp_path
):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for day in ("2017-11-24", "2017-11-25"):
            written_df = write_table(
                make_df(spark, [(day, 1)], "dt string, cnt bigint"),
                str(tmp_path),
                ["dt"],
            )
    assert collect_sorted_rows(written_df) == [("2017-11-25", 1)]


def test_tsv_part_files_are_globally_sorted_and_unquoted(spark, tmp_path):
    df = spark.range(200).selectExpr(
        "199 - id AS n", "if(id = 199, NULL, ' \"x\"') AS text"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_tsv(df, str(tmp_path), ["n"])
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert read_part_lines(tmp_path) == [
        "0\tNULL",
        *(f'{n}\t "x"' for n in range(1, 200)),
    ]


def test_json_report_is_single_sorted_file(spark, tmp_path):
    write_json_report(spark.range(3, 0, -1, numPartitions=3), str(tmp_path), ["id"])
    assert len(list(tmp_path.glob("part-*"))) == 1
    assert read_part_lines(tmp_path) == ['{"id":1}', '{"id":2}', '{"id":3}']


def test_readers_see_only_published_releases_and_storage_stays_bounded(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_published(spark, root, "numbers")
    for row_count in range(1, 6):
        draft = create_draft_release(spark, root)
        draft.write("numbers", spark.range(row_count))
        assert (
            row_count == 1
            or read_published(spark, root, "numbers").count() == row_count - 1
        )
        draft.publish(size=row_count)
    assert (
        read_published(spark, root, "numbers").count() == 5
        and len(list(tmp_path.iterdir())) == 3
    )


def test_release_with_truncated_marker_is_ignored(spark, tmp_path):
    create_draft_release(spark, str(tmp_path)).publish(state="whole")
    files.write_text(
        spark,
        f"{create_draft_release(spark, str(tmp_path)).path}/_RELEASE",
        '{"number": 1, "sch',
    )
    assert get_current_release(spark, str(tmp_path)).notes == {"state": "whole"}


def test_move_does_not_overwrite_existing_file(spark, tmp_path):
    for name in ("one", "other"):
        files.write_text(spark, f"{tmp_path}/{name}", name)
    with pytest.raises(FileExistsError):
        files.move(spark, f"{tmp_path}/one", f"{tmp_path}/other")
    assert files.read_text(spark, f"{tmp_path}/other") == "other"


def test_materialize_writes_under_scratch_root(spark):
    paths = materialize(spark.range(3), "numbers").inputFiles()
    assert paths and all(
        get_scratch_root(spark).removeprefix("file:") in path for path in paths
    )


def test_temporary_folders_deletes_only_tables_created_in_its_scope(spark):
    existing_df = materialize(spark.range(3), "earlier")
    with pytest.raises(ZeroDivisionError), temporary_folders(spark):
        outer_df = materialize(spark.range(3), "outer")
        with temporary_folders(spark):
            (inner_df,) = run_concurrently(
                spark, lambda: materialize(spark.range(3), "inner")
            )
        assert (
            not files.exists(spark, inner_df.inputFiles()[0]) and outer_df.count() == 3
        )
        raise ZeroDivisionError
    assert (
        not files.exists(spark, outer_df.inputFiles()[0]) and existing_df.count() == 3
    )


def test_iteration_checkpoint_retains_only_latest_table(spark):
    checkpoint = IterationCheckpoint("numbers")
    first_df = checkpoint.store(spark.range(3))
    second_df = checkpoint.store(first_df.selectExpr("id + 1 AS id"))
    assert not files.exists(spark, first_df.inputFiles()[0]) and collect_sorted_rows(
        second_df
    ) == [(1,), (2,), (3,)]


def test_by_day_avoids_small_files_with_many_shuffle_partitions(spark, tmp_path):
    df = spark.range(1000, numPartitions=20).selectExpr(
        "id", "concat('2017-11-2', id % 3) AS dt"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert write_table(by_day(df), str(tmp_path), ["dt"]).count() == 1000
    assert len(get_parquet_mtimes(tmp_path)) == 3


def test_running_totals_limit_rewrites_and_expose_only_published_increments(
    spark, tmp_path
):
    counts_df = spark.range(100).selectExpr("id", "1L AS cnt")
    totals = RunningTotals(
        spark, str(tmp_path), counts_df.schema, lambda df: sum_counts(df, ["id"])
    )
    expected = Counter()
    for batch_index, batch_size in enumerate([100, 1, 2, 0, 3, 1, 2]):
        draft = create_draft_release(spark, str(tmp_path))
        mtimes_before = get_parquet_mtimes(tmp_path / "layer-2")
        totals.upsert(counts_df.filter(f"id < {batch_size}"), draft)
        assert dict(collect_sorted_rows(totals.read())) == expected
        draft.publish()
        expected.update(range(batch_size))
        assert (
            batch_index == 3
            or get_parquet_mtimes(tmp_path / "layer-2") == mtimes_before
        )
    assert collect_sorted_rows(totals.read()) == sorted(expected.items())


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert get_scratch_root(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, lambda: "second") == [
        5,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
