"""Pre-delivery checks: the data quality gate, and parity between a source and its stored detail table."""

import json
import logging
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import quality, reconcile
from footfall.operators.quality import Anchors, CheckResult
from footfall.session import run_concurrently
from footfall.sources import files
from footfall.sources.sinks import write_table
from footfall.window import BusinessWindow

log = logging.getLogger(__name__)

_REPORT_SCHEMA = """
    ts string,
    checks array<struct<check_no: int, check: string, level: string, actual: string, expect: string, pass: boolean>>,
    verdict string
"""


class GateClosed(Exception):
    """Raised to block delivery when a HARD check fails."""


@dataclass(frozen=True)
class GateReport:
    """All check results, plus the observed ``counts``, which can serve as the baseline for a later run."""

    checks: list[CheckResult]
    counts: Anchors

    @property
    def verdict(self) -> str:
        """The overall result, ``PASS`` or ``FAIL``."""
        return quality.get_verdict(self.checks)

    def enforce(self) -> None:
        """Raise ``GateClosed`` if the verdict is ``FAIL``."""
        failed = [
            check.name
            for check in self.checks
            if check.level == quality.HARD and not check.passed
        ]
        if failed:
            raise GateClosed(f"failed checks: {', '.join(failed)}")


def _report_to_json(report: GateReport) -> str:
    checks = [
        {
            "check_no": number,
            "check": check.name,
            "level": check.level,
            "actual": None if check.actual is None else str(check.actual),
            "expect": check.expect,
            "pass": check.passed,
        }
        for number, check in enumerate(report.checks, start=1)
    ]
    now = datetime.now(timezone.utc).isoformat(timespec="seconds")
    return json.dumps(
        {"ts": now, "checks": checks, "verdict": report.verdict}, indent=2
    )


def run_gate(
    raw: DataFrame,
    detail: DataFrame,
    funnel_mart: DataFrame,
    window: BusinessWindow,
    anchors: Anchors,
    report_path: str,
    raw_weight: str | None = None,
    detail_weight: str | None = None,
) -> GateReport:
    """Validate the three tables and write the JSON report, even if checks fail. See ``GateReport.enforce``.

    If ``raw`` is pre-aggregated, ``raw_weight`` names the column holding each group's row count.
    ``detail_weight`` does the same for the subtotals accepted by ``quality.profile_detail``.
    """
    spark = raw.sparkSession
    profiles = (
        quality.profile_raw(raw, raw_weight),
        quality.profile_detail(detail, detail_weight),
        quality.profile_funnel(funnel_mart),
    )
    raw_stats, detail_stats, funnel_stats = run_concurrently(
        spark, *(profile.first for profile in profiles)
    )
    checks = quality.evaluate_checks(
        raw_stats, detail_stats, funnel_stats, window, anchors
    )
    counts = Anchors(
        raw_stats.row_count,
        raw_stats.users,
        detail_stats.row_count,
        funnel_stats.buy,
        funnel_stats.buyers,
    )
    report = GateReport(checks, counts)
    files.write_text(spark, report_path, _report_to_json(report))
    for check in checks:
        log_level = logging.INFO if check.passed else logging.WARNING
        log.log(
            log_level,
            "%s check '%s': found %s, expected %s",
            check.level,
            check.name,
            check.actual,
            check.expect,
        )
    log.info("quality gate: %s", report.verdict)
    return report


def write_expected_counts(spark: SparkSession, anchors: Anchors, path: str) -> None:
    """Write the expected counts to a JSON file."""
    files.write_text(spark, path, json.dumps(asdict(anchors), indent=2))


def read_expected_counts(spark: SparkSession, path: str) -> Anchors:
    """Read the counts saved by ``write_expected_counts``."""
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    return Anchors(**json.loads(files.read_text(spark, path)))


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    """Read a saved report as one row per check, each with the overall ``verdict``."""
    return spark.read.json(report_path, _REPORT_SCHEMA, multiLine=True).select(
        F.inline("checks"), "verdict"
    )


@dataclass(frozen=True)
class ParityResult:
    """Reconciliation results per day and behaviour, and whether all of them match."""

    days: DataFrame
    holds: bool


def check_parity(
    source: DataFrame, detail: DataFrame, window: BusinessWindow, root: str
) -> ParityResult:
    """Reconcile daily counts between ``source`` and ``detail``, writing ``days`` and ``verdict.json`` under ``root``."""
    comparison = write_table(
        reconcile.compare_days(source, detail, window), f"{root}/days"
    )
    parity = ParityResult(comparison, reconcile.has_parity(comparison))
    files.write_text(
        source.sparkSession,
        f"{root}/verdict.json",
        json.dumps({"parity": parity.holds}),
    )
    log.log(
        logging.INFO if parity.holds else logging.WARNING,
        "daily parity: %s",
        parity.holds,
    )
    return parity
