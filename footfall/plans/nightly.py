"""Nightly pipeline: ingest, export counts, build the warehouse, analyse, and publish if the quality gate passes."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.activity import ActivitySummary
from footfall.operators.quality import PASS, Anchors
from footfall.plans.analysis import analyse_activity
from footfall.plans.counts import export_daily_and_user_counts
from footfall.plans.gate import GateReport, run_gate
from footfall.plans.warehouse import FUNNEL_MART, MARTS, Warehouse, get_detail_table
from footfall.session import run_concurrently
from footfall.sources import files
from footfall.sources.raw import land_lines, register_raw
from footfall.sources.scratch import temporary_folders
from footfall.window import BusinessWindow

_DAILY_COUNTS = "daily_behavior_counts"
_USER_COUNTS = "user_behavior_counts"


@dataclass(frozen=True)
class NightlyResult:
    """The quality gate ``report`` and a ``summary`` with the staged ``row_count`` of each ``output``."""

    report: GateReport
    summary: DataFrame


def _write_summary(
    spark: SparkSession, row_counts: dict[str, int], verdict: str, path: str
) -> DataFrame:
    records = (
        {"output": name, "row_count": row_count, "verdict": verdict}
        for name, row_count in row_counts.items()
    )
    files.write_text(spark, path, "\n".join(map(json.dumps, records)))
    return spark.read.json(path, "output string, row_count bigint, verdict string")


def run_nightly(
    lines_df: DataFrame,
    root: str,
    window: BusinessWindow,
    expected_counts: Anchors = Anchors(),
) -> NightlyResult:
    """Process the delivered ``file_name`` and ``line`` rows through every warehouse layer under ``root``.

    The detail table and marts are published only if the quality gate passes; otherwise readers stay on the previous
    release. All other outputs are always written, to help diagnose failures. Each step overwrites its previous
    output, so an interrupted job can safely be rerun.

    The raw text is scanned three times: for the detail table, for both count exports, and for the
    per-user activity summary shared by the analysis and the raw layer checks.
    """
    spark = lines_df.sparkSession
    raw_path = f"{root}/raw"
    land_lines(lines_df, raw_path)
    raw_df = register_raw(spark, raw_path)
    warehouse = Warehouse(spark, root)
    with temporary_folders(spark):
        draft, activity, counts = run_concurrently(
            spark,
            lambda: warehouse.stage(raw_path, window),
            lambda: ActivitySummary(raw_df, window),
            lambda: export_daily_and_user_counts(
                spark, raw_path, f"{root}/{_DAILY_COUNTS}", f"{root}/{_USER_COUNTS}"
            ),
        )
        layer_dfs = (
            activity.per_user,
            get_detail_table(draft).read(),
            draft.read(FUNNEL_MART),
        )
        report, _, *mart_row_counts = run_concurrently(
            spark,
            lambda: run_gate(
                *layer_dfs,
                window,
                expected_counts,
                f"{root}/dq_report.json",
                raw_weight="events",
            ),
            lambda: analyse_activity(spark, activity, f"{root}/analysis"),
            *(draft.read(name).count for name in MARTS),
        )
    if report.verdict == PASS:
        draft.publish()
    row_counts = {
        "raw": counts.lines,
        _DAILY_COUNTS: counts.daily.row_count,
        _USER_COUNTS: counts.users.row_count,
        "ods": report.counts.raw_rows,
        "dwd": report.counts.detail_rows,
        **dict(zip(MARTS, mart_row_counts)),
        "dq_report": len(report.checks),
    }
    return NightlyResult(
        report,
        _write_summary(spark, row_counts, report.verdict, f"{root}/summary.json"),
    )
