"""Recovery avoids full rescans and produces the same report as running the quality gate on row-level data."""

from unittest import mock

import pytest

from footfall.operators import marts
from footfall.operators.cleansing import build_detail
from footfall.operators.parsing import parse_csv
from footfall.operators.quality import Anchors
from footfall.plans import recovery
from footfall.plans.gate import run_gate
from footfall.sources.sinks import write_table
from footfall.window import DEFAULT_WINDOW
from tests.support import END, START, get_executed_plan, make_df, collect_sorted_rows

# Synthetic test lines, most of them intentionally malformed.
VALID_LINES = [
    f"1,1,5,pv,{START}",
    f"1,1,4,pv,{START}",
    f"2,1,,buy,{END}",
    "3,1,1,pv,0",
    "3,1,1,pv,-4",
    "4,1,1,pv,",
]
INVALID_LINES = [
    f",1,1,buy,{START}",
    f"5,,1,buy,{START}",
    f"6,1,1,,{START}",
    f"6,1,1,PV,{END}",
    "7,x",
    ",,,,",
]


def delivery(spark, lines: list[str]):
    return make_df(
        spark,
        [("delivery.csv", line) for line in lines],
        "file_name string, line string",
    )


@pytest.mark.parametrize(
    ("lines", "days"),
    [
        (
            2 * [*VALID_LINES, *INVALID_LINES, "", " ", None],
            [
                (None, 10, 4, 0, 0, 0, "PASS"),
                ("2017-11-25", 10, 6, 1, 1, 0, "PASS"),
                ("2017-12-03", 4, 2, 1, 1, 1, "PASS"),
            ],
        ),
        (INVALID_LINES[:3], [("2017-11-25", 3, 3, 0, 0, 0, "FAIL")]),
        ([], []),
    ],
    ids=["odd and repeated", "all offending", "empty"],
)
def test_initial_report_matches_row_level_quality_gate(spark, tmp_path, lines, days):
    result = recovery.recover_delivery(
        delivery(spark, lines), f"{tmp_path}/lake", DEFAULT_WINDOW
    )
    raw_df = parse_csv(delivery(spark, lines))
    detail_df = build_detail(raw_df, DEFAULT_WINDOW)
    expected = run_gate(
        raw_df,
        detail_df,
        marts.funnel(detail_df),
        DEFAULT_WINDOW,
        Anchors(),
        f"{tmp_path}/report.json",
    )
    assert result.before == expected and collect_sorted_rows(result.days) == days


def test_initial_report_and_quarantine_avoid_full_rescan(spark, tmp_path):
    gate_row_counts, plans_by_path = [], {}

    def run_gate_spy(raw, detail, *args, **kwargs):
        gate_row_counts.append((raw.count(), detail.count()))
        return run_gate(raw, detail, *args, **kwargs)

    def write_table_spy(df, path, *args):
        plans_by_path[path] = get_executed_plan(df)
        return write_table(df, path, *args)

    lines_df = delivery(
        spark,
        [
            INVALID_LINES[0],
            *(f"1,{item_id},1,pv,{START + item_id}" for item_id in range(500)),
        ],
    )
    with mock.patch.multiple(
        recovery, run_gate=run_gate_spy, write_table=write_table_spy
    ):
        recovery.recover_delivery(lines_df, str(tmp_path), DEFAULT_WINDOW)
    assert gate_row_counts == [(2, 2), (500, 500)]
    assert (
        "PartitionFilters: [isnotnull(reason" in plans_by_path[f"{tmp_path}/quarantine"]
    )
