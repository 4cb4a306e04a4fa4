"""Recover a delivery that failed the quality gate by quarantining invalid lines instead of relaxing the checks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import has_illegal_behavior, count_events
from footfall.operators import marts
from footfall.operators.cleansing import build_detail
from footfall.operators.parsing import parse_csv
from footfall.operators.quality import PASS, Anchors, subtotals
from footfall.plans.gate import GateReport, run_gate, write_expected_counts
from footfall.plans.warehouse import (
    DAILY_MART,
    FUNNEL_MART,
    Warehouse,
    get_detail_table,
)
from footfall.session import run_concurrently, session_settings
from footfall.sources.raw import land_lines, read_raw
from footfall.sources.scratch import new_scratch_path, temporary_folders
from footfall.sources.sinks import write_table
from footfall.window import BusinessWindow

# Concurrent writers let each task keep one file open per rejection reason, avoiding a sort before the write.
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


@dataclass(frozen=True)
class RecoveryResult:
    """The quality gate reports ``before`` and ``after`` recovery, and a per-day row reconciliation in ``days``."""

    before: GateReport
    after: GateReport
    days: DataFrame


def _rejection_reason() -> Column:
    """Return the first reason a raw row would fail a hard check, or null if the row is valid."""
    return (
        F.when(F.col("user_id").isNull(), "no_user")
        .when(F.col("item_id").isNull(), "no_item")
        .when(has_illegal_behavior(), "behavior")
    )


def _classify_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the lines and write them partitioned by ``reason``, so invalid rows can be read without a full scan."""
    spark = lines_df.sparkSession
    parsed_df = parse_csv(lines_df.select("file_name", "line")).withColumn(
        "reason", _rejection_reason()
    )
    with session_settings(spark, _UNSORTED_WRITE):
        return write_table(parsed_df, new_scratch_path(spark, "delivery"), ["reason"])


def _check_original_delivery(
    raw: DataFrame, window: BusinessWindow, report_path: str
) -> tuple[GateReport, DataFrame]:
    """Run the quality gate on the original delivery and return its report and the raw ``rows`` per day and reason.

    This delivery's detail table is never published, so only its aggregates are computed.
    """
    raw_by_user_df, raw_by_day_df = subtotals(
        raw.withColumn("dt", window.dt_of()), "reason"
    )
    detail_by_user_df, detail_by_day_df = subtotals(build_detail(raw, window))
    layer_dfs = (
        raw_by_user_df,
        detail_by_day_df,
        marts.funnel(detail_by_user_df, "rows"),
    )
    return (
        run_gate(
            *layer_dfs,
            window,
            Anchors(),
            report_path,
            raw_weight="rows",
            detail_weight="rows",
        ),
        raw_by_day_df,
    )


def _summarize_days(
    raw_by_day_df: DataFrame, published_warehouse: Warehouse | None
) -> DataFrame:
    metrics_df = raw_by_day_df.select(
        "dt",
        F.col("rows").alias("raw_rows"),
        F.when(F.col("reason").isNotNull(), F.col("rows")).alias("quarantined_rows"),
    )
    metrics_df = metrics_df.withColumns(
        dict.fromkeys(("published_rows", "dau", "buy"), F.lit(0))
    )
    if published_warehouse:
        published_counts_df = (
            published_warehouse.detail.read()
            .groupBy("dt")
            .agg(F.count("*").alias("published_rows"))
        )
        for df in (
            published_counts_df,
            published_warehouse.mart(DAILY_MART).select("dt", "dau", "buy"),
        ):
            metrics_df = metrics_df.unionByName(df, allowMissingColumns=True)
    return metrics_df.groupBy("dt").agg(
        *(count_events(weight=name).alias(name) for name in metrics_df.columns[1:])
    )


def recover_delivery(
    lines_df: DataFrame, root: str, window: BusinessWindow
) -> RecoveryResult:
    """Quarantine invalid ``file_name`` and ``line`` rows, rebuild from the valid ones, revalidate and publish.

    Writes ``quarantine``, the ``corrected`` delivery and both reports under ``root``, leaving the original files
    unchanged. The detail table and marts are published, and their counts saved to ``anchors.json``, only if the
    quality gate passes.
    """
    spark = lines_df.sparkSession
    corrected_path = f"{root}/corrected"
    warehouse = Warehouse(spark, root)
    with temporary_folders(spark):
        raw_df = _classify_lines(lines_df)
        invalid_df = raw_df.filter(F.col("reason").isNotNull())
        (before_report, raw_by_day_df), *_ = run_concurrently(
            spark,
            lambda: _check_original_delivery(
                raw_df, window, f"{root}/dq_report_before.json"
            ),
            lambda: write_table(
                invalid_df.select("file_name", "line", "reason").dropna(),
                f"{root}/quarantine",
            ),
            lambda: land_lines(
                raw_df.filter(F.col("reason").isNull()),
                corrected_path,
                replace_all=True,
            ),
        )
        draft = warehouse.stage(corrected_path, window)
        layer_dfs = (
            read_raw(spark, corrected_path),
            get_detail_table(draft).read(),
            draft.read(FUNNEL_MART),
        )
        after_report = run_gate(
            *layer_dfs, window, Anchors(), f"{root}/dq_report_after.json"
        )
        if after_report.verdict == PASS:
            draft.publish()
            write_expected_counts(spark, after_report.counts, f"{root}/anchors.json")
        daily_summary_df = _summarize_days(
            raw_by_day_df, warehouse if after_report.verdict == PASS else None
        )
        daily_summary_df = write_table(
            daily_summary_df.withColumn("verdict", F.lit(after_report.verdict)),
            f"{root}/recovery",
        )
    return RecoveryResult(before_report, after_report, daily_summary_df)
