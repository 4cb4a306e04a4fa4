"""Analysis job that computes the funnel, step conversion, RFM segments and daily metrics from raw CSV."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from footfall.functions.events import count_events
from footfall.operators import marts, rfm
from footfall.operators.activity import ActivitySummary
from footfall.operators.ranking import global_aggregate
from footfall.session import run_concurrently
from footfall.sources.raw import read_raw
from footfall.sources.scratch import temporary_folders
from footfall.sources.sinks import log_preview, write_json_report
from footfall.window import BusinessWindow

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AnalysisResult:
    """The three reports read back from storage, plus ``headline`` metrics.

    The metrics are the retained row count, users per funnel step and viewer-to-buyer conversion rate.
    """

    funnel: DataFrame
    segments: DataFrame
    daily: DataFrame
    headline: Row


def _write_funnel_report(activity: ActivitySummary, path: str) -> tuple[DataFrame, Row]:
    funnel = write_json_report(activity.funnel(), path, ["behavior"])
    headline = marts.overall_conversion(funnel).withColumn(
        "kept_rows", global_aggregate(funnel, count_events(weight="cnt"))
    )
    return funnel, headline.first()


def _write_segment_report(activity: ActivitySummary, path: str) -> DataFrame:
    return write_json_report(
        rfm.summarize_segments(rfm.score_totals(activity.user_totals())),
        path,
        ["segment"],
    )


def _write_daily_report(activity: ActivitySummary, path: str) -> DataFrame:
    return write_json_report(
        activity.days().select("dt", "dau", "events", F.col("buy").alias("buys")),
        path,
        ["dt"],
    )


def analyse_activity(
    spark: SparkSession, activity: ActivitySummary, output_dir: str
) -> AnalysisResult:
    """Write the ``funnel``, ``rfm_segments`` and ``daily`` reports under ``output_dir``, as one JSON file each."""
    (funnel, headline), segments, daily = run_concurrently(
        spark,
        lambda: _write_funnel_report(activity, f"{output_dir}/funnel"),
        lambda: _write_segment_report(activity, f"{output_dir}/rfm_segments"),
        lambda: _write_daily_report(activity, f"{output_dir}/daily"),
    )
    log.info("analysis: %s", headline.asDict())
    for title, report in {
        "funnel": funnel,
        "segments": segments,
        "daily metrics": daily,
    }.items():
        log_preview(title, report)
    return AnalysisResult(funnel, segments, daily, headline)


def run_analysis(
    spark: SparkSession, csv_dir: str, output_dir: str, window: BusinessWindow
) -> AnalysisResult:
    """Run ``analyse_activity`` on raw CSV, parsing it once. All rows in the window count, including duplicates."""
    with temporary_folders(spark):
        return analyse_activity(
            spark, ActivitySummary(read_raw(spark, csv_dir), window), output_dir
        )
