"""Each quality check detects its own failure case, and only HARD checks fail the quality gate."""

import json
from dataclasses import replace

import pytest

from footfall.operators.quality import Anchors
from footfall.plans.gate import GateClosed, read_report, run_gate
from footfall.schema import DETAIL_SCHEMA
from footfall.window import DEFAULT_WINDOW
from tests.support import START, make_df

RAW_ROWS = [(n % 10, n, 1, "pv" if n else "buy", START + n) for n in range(10_000)]
DETAIL_ROWS = [(*row, "2017-11-25") for row in RAW_ROWS]
FUNNEL_ROWS = [("pv", 9_999, 10), ("buy", 1, 1)]
ANCHORS = Anchors(
    raw_rows=10_000, raw_users=10, detail_rows=10_000, buy_events=1, buy_users=1
)

FAILURE_CASES = [
    (1, {"anchors": replace(ANCHORS, raw_rows=10_001)}),
    (2, {"anchors": replace(ANCHORS, raw_users=0)}),
    (3, {"raw": [*RAW_ROWS, (None, 1, 1, "pv", START)]}),
    (4, {"raw": RAW_ROWS + [(1, 1, 1, "pv", 0), (1, 1, 1, "pv", None)] * 250}),
    (5, {"raw": [*RAW_ROWS, (1, 1, 1, "PV", START)]}),
    (6, {"detail": [*DETAIL_ROWS, (1, 1, 1, "pv", 0, "2017-11-25")]}),
    (7, {"anchors": replace(ANCHORS, detail_rows=9_999)}),
    (8, {"detail": [*DETAIL_ROWS, (1, -1, 1, "pv", START, "2017-12-04")]}),
    (9, {"detail": [*DETAIL_ROWS, DETAIL_ROWS[0]]}),
    (9, {"detail": [*DETAIL_ROWS, (1, None, 1, "pv", START, "2017-11-25")]}),
    (10, {"detail": DETAIL_ROWS[:9_500]}),
    (11, {"anchors": replace(ANCHORS, buy_users=2)}),
    (12, {"funnel": [*FUNNEL_ROWS, ("cart", 10_000, 1)]}),
    (12, {"funnel": FUNNEL_ROWS[1:]}),
]


def gate(
    spark, path, raw=RAW_ROWS, detail=DETAIL_ROWS, funnel=FUNNEL_ROWS, anchors=Anchors()
):
    funnel_df = make_df(spark, funnel, "behavior string, cnt bigint, users bigint")
    input_dfs = make_df(spark, raw), make_df(spark, detail, DETAIL_SCHEMA), funnel_df
    return run_gate(*input_dfs, DEFAULT_WINDOW, anchors, str(path))


def test_valid_tables_pass_all_twelve_checks(spark, tmp_path):
    gate(spark, tmp_path / "report.json", anchors=ANCHORS).enforce()
    report = json.loads((tmp_path / "report.json").read_text())
    assert (
        report["verdict"] == "PASS"
        and report["ts"]
        and all(check["pass"] for check in report["checks"])
    )
    assert [check["actual"] for check in report["checks"]] == [
        *("10000", "10", "0", "0", "0", "0", "10000"),
        *("2017-11-25~2017-11-25", "0", "0.0000%", "(1, 1)", "True"),
    ]


@pytest.mark.parametrize(("number", "fault"), FAILURE_CASES)
def test_invalid_input_fails_only_the_corresponding_check(
    spark, tmp_path, number, fault
):
    report = gate(spark, tmp_path / "report.json", **fault)
    assert [
        check_no for check_no, check in enumerate(report.checks, 1) if not check.passed
    ] == [number]
    assert report.verdict == ("PASS" if number in (2, 4, 10, 12) else "FAIL")


def test_empty_tables_produce_full_report_and_fail_gate(spark, tmp_path):
    report = gate(spark, tmp_path / "report.json", raw=[], detail=[], funnel=[])
    rows = read_report(spark, str(tmp_path / "report.json")).collect()
    assert len(rows) == 12 and {row.verdict for row in rows} == {"FAIL"}
    assert {row.check_no: row.actual for row in rows if not row["pass"]} == {
        8: None,
        10: None,
        12: None,
    }
    with pytest.raises(GateClosed, match="detail date range"):
        report.enforce()
