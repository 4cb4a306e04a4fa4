"""End-to-end tests for the scheduled jobs, mostly run through the CLI."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

from footfall import cli
from footfall.operators import marts
from footfall.plans.analysis import run_analysis
from footfall.plans.dashboard import PANELS, refresh_dashboard
from footfall.plans.scripts import split_statements
from footfall.plans.warehouse import Warehouse
from footfall.queries.inputs import create_raw_zone
from footfall.schema import DETAIL_SCHEMA
from footfall.sources.detail import DetailTable
from footfall.sources.metastore import register_raw_view
from footfall.sources.raw import read_raw
from footfall.sources.releases import read_published
from footfall.sources.tables import load_table
from footfall.window import DEFAULT_WINDOW, BusinessWindow
from tests.support import (
    START,
    make_df,
    collect_sorted_rows,
    stopping_at,
    read_part_lines,
)

INPUT_LINES = [
    f"1,10,5,pv,{START}",
    f"1,10,5,pv,{START}",
    f"1,10,5,buy,{START + 60}",
    f"2,11,6,pv,{START + 86_400}",
    "3,11,6,pv,86400",
]


@pytest.fixture
def source(tmp_path) -> Path:
    path = tmp_path / "delivery.csv"
    path.write_text("\n".join(INPUT_LINES))
    return path


def run(*args: object) -> int:
    return cli.main([str(arg) for arg in args])


def test_nightly_job_is_idempotent(spark, source, tmp_path):
    lake = tmp_path / "lake"
    for _ in range(2):
        assert (
            run(
                "nightly",
                "--source",
                source,
                "--output",
                lake,
                "--raw-rows",
                5,
                "--detail-rows",
                3,
            )
            == 0
        )
        assert read_part_lines(lake / "raw/file_name=delivery.csv") == INPUT_LINES
        assert read_part_lines(lake / "daily_behavior_counts") == [
            *("1970-01-02\tpv\t1", "2017-11-25\tbuy\t1"),
            *("2017-11-25\tpv\t2", "2017-11-26\tpv\t1"),
        ]
        expected_user_counts = ["1\t2\t0\t0\t1", "2\t1\t0\t0\t0", "3\t1\t0\t0\t0"]
        assert (
            sorted(read_part_lines(lake / "user_behavior_counts"))
            == expected_user_counts
        )
        assert [
            json.loads(line) for line in read_part_lines(lake / "analysis/daily")
        ] == [
            {"dt": "2017-11-25", "dau": 1, "events": 3, "buys": 1},
            {"dt": "2017-11-26", "dau": 1, "events": 1, "buys": 0},
        ]
        assert collect_sorted_rows(Warehouse(spark, str(lake)).mart("ads_funnel")) == [
            ("buy", 1, 1),
            ("pv", 2, 2),
        ]


def test_quality_gate_failure_or_crash_leaves_detail_and_marts_unchanged(
    spark, source, tmp_path
):
    lake = tmp_path / "lake"
    assert run("warehouse", "--source", source, "--output", lake) == 0
    source.write_text(f",10,5,fav,{START}")
    assert run("nightly", "--source", source, "--output", lake) == 1
    assert json.loads((lake / "dq_report.json").read_text())["verdict"] == "FAIL"
    with stopping_at(marts, "category_mart"):
        run("nightly", "--source", source, "--output", lake)
    assert collect_sorted_rows(
        Warehouse(spark, str(lake)).detail.read().select("user_id")
    ) == [(1,), (1,), (2,)]
    assert collect_sorted_rows(
        Warehouse(spark, str(lake)).mart("ads_category_top")
    ) == [(5, 2, 1, 0.5), (6, 1, 0, 0.0)]


def test_warehouse_rebuild_drops_old_partitions_and_refreshes_marts(
    spark, source, tmp_path
):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    warehouse.build(str(source), DEFAULT_WINDOW)
    warehouse.build(str(source), BusinessWindow.between("2017-11-26", "2017-11-26"))
    assert warehouse.detail.days() == {"2017-11-26"}
    assert collect_sorted_rows(spark.sql("SELECT * FROM ads_daily")) == [
        ("2017-11-26", 1, 1, 0, 0, 0)
    ]
    assert [
        spark.table(name).count() for name in ("ods_user_behavior", "dwd_user_behavior")
    ] == [5, 1]


def test_catalog_is_updated_after_each_publish(spark, source, tmp_path):
    command = [
        "nightly",
        "--source",
        source,
        "--output",
        os.path.relpath(tmp_path / "lake"),
        "--database",
        "shop",
    ]
    for first_date, days in {
        "2017-11-25": ["2017-11-25", "2017-11-26"],
        "2017-11-26": ["2017-11-26"],
    }.items():
        assert run(*command, "--first-date", first_date) == 0
        for table in ("ads_daily", "dwd_user_behavior"):
            assert collect_sorted_rows(
                spark.sql(f"SELECT DISTINCT dt FROM shop.{table}")
            ) == [(day,) for day in days]
        assert spark.sql("SHOW PARTITIONS shop.dwd_user_behavior").count() == len(days)


def test_analysis_counts_duplicates_and_reports_summary_metrics(
    spark, source, tmp_path
):
    analysis = run_analysis(spark, str(source), f"{tmp_path}/analysis", DEFAULT_WINDOW)
    expected_metrics = {
        "pv_users": 2,
        "cart_users": 0,
        "buy_users": 1,
        "pv_to_buy": 0.5,
        "kept_rows": 4,
    }
    assert analysis.headline.asDict() == expected_metrics
    assert [
        json.loads(line) for line in read_part_lines(tmp_path / "analysis/funnel")
    ] == [
        {"behavior": "buy", "cnt": 1, "users": 1},
        {"behavior": "pv", "cnt": 3, "users": 2},
    ]


def test_failed_dashboard_refresh_preserves_all_published_panels(spark, tmp_path):
    views_df, buys_df = (
        make_df(spark, [(1, 1, 5, behavior, START, "2017-11-25")], DETAIL_SCHEMA)
        for behavior in ("pv", "buy")
    )
    refresh_dashboard(views_df, str(tmp_path), DEFAULT_WINDOW)
    with stopping_at(marts, "best_categories"):
        refresh_dashboard(buys_df, str(tmp_path), DEFAULT_WINDOW)
    assert [
        collect_sorted_rows(read_published(spark, str(tmp_path), panel))
        for panel in PANELS
    ] == [
        [(1, "2017-11-25", 1.0)],
        [(1, "pv", 1.0), (2, "cart", 0.0), (3, "fav", 0.0), (4, "buy", 0.0)],
        [(1, "5", 0.0)],
    ]


def test_maintenance_commands_restore_parity_with_feed(spark, small_data, tmp_path):
    DetailTable(spark, f"{tmp_path}/detail").rebuild(
        load_table(spark, small_data, "stored_detail")
    )
    detail_args = ("--detail", tmp_path / "detail")
    feed_args = ("--feed", f"{small_data}/behavior_feed.parquet")
    assert run("parity", *detail_args, *feed_args, "--output", tmp_path / "parity") == 1
    date_args = (
        "--first-date",
        DEFAULT_WINDOW.first_date,
        "--last-date",
        DEFAULT_WINDOW.last_date,
    )
    assert (
        run("repair", *detail_args, *date_args, "--output", tmp_path / "quarantine")
        == 0
    )
    assert run("drop-stale", *detail_args, *date_args) == 0
    assert run("merge", *detail_args, *feed_args) == 0
    assert (
        run(
            "backfill",
            *detail_args,
            *feed_args,
            *date_args,
            "--days",
            *DEFAULT_WINDOW.dates,
        )
        == 0
    )
    assert run("compact", *detail_args, "--before", "2017-12-03") == 0
    assert run("parity", *detail_args, *feed_args, "--output", tmp_path / "parity") == 0
    assert run("dashboard", *detail_args, "--output", tmp_path / "dashboard") == 0
    statement = "SELECT count(DISTINCT dt) FROM dwd_user_behavior"
    assert (
        run(
            "export",
            *detail_args,
            "--sql",
            statement,
            "--output",
            tmp_path / "days",
            "--last-date",
            "2017-11-27",
        )
        == 0
    )
    assert read_part_lines(tmp_path / "days") == ["3"]


@pytest.mark.parametrize(
    "command",
    [
        "land",
        "validate",
        "count day",
        "count user",
        "subtotals day",
        "subtotals user",
        "analyse",
    ],
)
def test_text_commands_write_output(spark, source, tmp_path, command):
    assert run(*command.split(), "--source", source, "--output", tmp_path / "out") == 0
    assert any((tmp_path / "out").rglob("part-*"))


@pytest.mark.parametrize(
    "command", ["loads --feed", "category-mart --feed", "stream quality --landing"]
)
def test_feed_commands_write_output(spark, small_data, tmp_path, command):
    load_table(spark, small_data, "behavior_feed").write.parquet(f"{tmp_path}/feed")
    assert run(*command.split(), tmp_path / "feed", "--output", tmp_path / "out") == 0
    assert any((tmp_path / "out").rglob("_RELEASE"))


def test_query_runs_by_name(spark, small_data, tmp_path, capsys):
    assert (
        run("query", "daily_metrics", "--data", small_data, "--save-to", tmp_path) == 0
    )
    assert (
        "2017-11-25" in capsys.readouterr().out
        and spark.read.parquet(str(tmp_path)).count() == 9
    )


def test_query_accepts_custom_date_range(spark, small_data, tmp_path):
    date_args = ["--first-date", "2017-12-01", "--last-date", "2017-12-02"]
    assert (
        run(
            "query",
            "active_user_trend",
            "--data",
            small_data,
            "--save-to",
            tmp_path,
            *date_args,
        )
        == 0
    )
    first, second = spark.read.parquet(str(tmp_path)).orderBy("dt").collect()
    assert (first.dt, second.dt) == (
        "2017-12-01",
        "2017-12-02",
    ) and first.new_users == first.dau > 0


def test_forecast_predicts_dates_beyond_end_of_log(spark, small_data, tmp_path):
    log_path = f"{small_data}/behavior_log.parquet"
    assert (
        run(
            "learn",
            "forecast",
            "--log",
            log_path,
            "--output",
            tmp_path,
            "--last-date",
            "2017-12-04",
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/forecasts").filter("forecast > 0").count() > 0
    )


def test_help_lists_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    assert "  step_conversion: How many users viewed" in capsys.readouterr().out


def test_local_run_needs_no_spark_config(source, tmp_path):
    command = [
        sys.executable,
        "-m",
        "footfall",
        "analyse",
        "--source",
        str(source),
        "--output",
        f"{tmp_path}/out",
    ]
    unconfigured_env = os.environ | {
        "SPARK_CONF_DIR": str(tmp_path),
        "TMPDIR": str(tmp_path),
    }
    subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        env=unconfigured_env,
        check=True,
        timeout=300,
    )
    (scratch_dir,) = tmp_path.glob("footfall-*")
    assert len(read_part_lines(tmp_path / "out/daily")) == 2 and not any(
        scratch_dir.rglob("*.parquet")
    )


def test_process_exits_nonzero_when_quality_gate_fails(small_data, tmp_path):
    table_args = [
        "--raw",
        f"{small_data}/behavior_feed.parquet",
        "--detail",
        f"{small_data}/stored_detail.parquet",
    ]
    command = [
        sys.executable,
        "-m",
        "footfall",
        "gate",
        *table_args,
        "--raw-format",
        "parquet",
        "--output",
        str(tmp_path),
    ]
    process = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert process.returncode == 1 and "failed checks: raw null users" in process.stderr
    assert json.loads((tmp_path / "dq_report.json").read_text())["verdict"] == "FAIL"


@pytest.mark.parametrize(
    "command",
    ["drop-stale", "repair --output out", "backfill --feed feed --days 2017-11-25"],
)
def test_destructive_commands_require_explicit_date_range(command, capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([*command.split(), "--detail", "detail"])
    assert "required: --first-date, --last-date" in capsys.readouterr().err


def test_new_session_resolves_raw_table_and_panels_from_catalog(
    spark, source, tmp_path
):
    lake = tmp_path / "lake"
    database_args = ("--database", "panels")
    for raw_rows, text in {5: source.read_text(), 1: INPUT_LINES[0]}.items():
        source.write_text(text)
        assert run("nightly", "--source", source, "--output", lake) == 0
        assert (
            run(
                "dashboard",
                "--detail",
                lake,
                "--output",
                lake / "dashboard",
                *database_args,
            )
            == 0
        )
        assert run("catalog", "--warehouse", lake, *database_args) == 0
        new_session, table_names = spark.newSession(), (
            "ods_user_behavior",
            "panel_dau",
            "panel_funnel",
        )
        counts = [new_session.table(f"panels.{name}").count() for name in table_names]
        assert counts == [raw_rows, min(raw_rows, 2), 4]


def test_raw_view_matches_read_raw_and_drop_preserves_files(spark, odd_data):
    raw_zone = create_raw_zone(spark, odd_data)
    register_raw_view(spark, "odd", raw_zone)
    view_rows = collect_sorted_rows(spark.table("odd.ods_user_behavior"))
    spark.sql("DROP DATABASE odd CASCADE")
    assert view_rows == collect_sorted_rows(read_raw(spark, raw_zone))


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    script = "-- one;\nSELECT ';\\';', `a;b` /* two; /* three; */ ; */;; SELECT r'\\' ; /* the end; */"
    assert list(split_statements(script)) == [
        "SELECT ';\\';', `a;b` /* two; /* three; */ ; */",
        "SELECT r'\\' ",
    ]


def test_sql_can_query_all_layers_and_script_stops_at_first_error(
    spark, source, tmp_path, caplog
):
    lake = tmp_path / "lake"
    script = tmp_path / "report.sql"
    output_dir = tmp_path / "out"
    assert run("warehouse", "--source", source, "--output", lake) == 0
    spark.catalog.dropTempView("ads_funnel")
    assert (
        run(
            "export",
            "--detail",
            lake,
            "--sql",
            "SELECT max(cnt) FROM ads_funnel",
            "--output",
            output_dir / "one",
        )
        == 0
    )
    command = [
        "script",
        "--warehouse",
        lake,
        "--file",
        script,
        "--parameters",
        '{"floor": 2}',
        "--output",
        output_dir,
    ]
    script.write_text(
        "SELECT count(*) FROM ods_user_behavior; SELECT cvr FROM ads_category_top WHERE pv >= :floor"
    )
    assert run(*command) == 0
    assert [
        read_part_lines(output_dir / name) for name in ("one", "query-1", "query-2")
    ] == [["2"], ["5"], ["0.5"]]
    script.write_text("SELECT 7; SELECT nothing FROM ads_daily; SELECT 8")
    assert run(*command) == 1 and "statement 2 failed: SELECT nothing" in caplog.text
    assert read_part_lines(output_dir / "query-1") == ["7"]


def test_recovered_input_passes_quality_gate_with_regenerated_baselines(
    spark, source, tmp_path
):
    lake = tmp_path / "lake"
    invalid_lines = {
        f",1,1,pv,{START}": "no_user",
        "1,x": "no_item",
        "1,1,1,PV,5": "behavior",
    }
    source.write_text("\n".join([*invalid_lines, *INPUT_LINES]))
    assert run("recover", "--source", source, "--output", lake) == 0
    assert (
        dict(spark.read.parquet(f"{lake}/quarantine").drop("file_name").collect())
        == invalid_lines
    )
    verdicts = [
        json.loads((lake / f"dq_report_{phase}.json").read_text())["verdict"]
        for phase in ("before", "after")
    ]
    assert (
        verdicts == ["FAIL", "PASS"]
        and read_part_lines(lake / "corrected/file_name=delivery.csv") == INPUT_LINES
    )
    gate_command = [
        "gate",
        "--raw",
        lake / "corrected",
        "--detail",
        lake,
        "--output",
        tmp_path,
    ]
    assert run(*gate_command, "--anchors", lake / "anchors.json") == 0
    assert '"=5"' in (tmp_path / "dq_report.json").read_text()
    source.write_text("\n".join(invalid_lines))
    assert run("recover", "--source", source, "--output", lake) == 1
    assert Warehouse(spark, str(lake)).detail.read().count() == 3
