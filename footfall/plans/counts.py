"""Jobs that export counts from the raw zone and merge subtotals from other collectors."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from footfall.functions.events import count_events
from footfall.operators import counts
from footfall.schema import BEHAVIORS, extend_schema
from footfall.session import run_concurrently
from footfall.sources.raw import read_lines
from footfall.sources.releases import get_current_release, create_draft_release
from footfall.sources.scratch import materialize
from footfall.sources.sinks import write_tsv
from footfall.sources.tables import read_tsv
from footfall.sources.totals import RunningTotals

log = logging.getLogger(__name__)

_DAILY_ORDER = ("dt", "behavior")
_USER_COUNT_SCHEMA = extend_schema(
    StructType(), user_id=LongType(), **dict.fromkeys(BEHAVIORS, LongType())
)


class ExportResult(NamedTuple):
    """Exported counts read back from storage, and their row count."""

    rows: DataFrame
    row_count: int


class CountExports(NamedTuple):
    """The daily and per-user exports, and the number of input ``lines``, including malformed ones."""

    daily: ExportResult
    users: ExportResult
    lines: int


class MergeResult(NamedTuple):
    """Merged totals and the number of malformed lines skipped."""

    totals: DataFrame
    skipped_lines: int


def _export_counts(
    df: DataFrame, path: str, row_label: str, order_by: tuple[str, ...] = ()
) -> ExportResult:
    write_tsv(df, path, order_by)
    written = read_tsv(df.sparkSession, path, df.schema)
    export = ExportResult(written, written.count())
    log.info("wrote %d %s to %s", export.row_count, row_label, path)
    return export


def export_daily_counts(spark: SparkSession, raw_zone: str, path: str) -> ExportResult:
    """Count raw lines per day and behaviour across all dates and write the result as sorted TSV."""
    return _export_counts(
        counts.count_by_day(read_lines(spark, raw_zone)),
        path,
        "daily counts",
        _DAILY_ORDER,
    )


def export_user_counts(spark: SparkSession, raw_zone: str, path: str) -> ExportResult:
    """Count raw lines per user and behaviour and write the result as TSV."""
    return _export_counts(
        counts.count_by_user(read_lines(spark, raw_zone)), path, "users"
    )


def export_daily_and_user_counts(
    spark: SparkSession, raw_zone: str, daily_path: str, user_path: str
) -> CountExports:
    """Export both daily and per-user counts in a single pass over the raw lines."""
    subtotals = materialize(
        counts.line_subtotals(read_lines(spark, raw_zone)), "line-subtotals"
    )
    daily, users, line_count = run_concurrently(
        spark,
        lambda: _export_counts(
            counts.sum_by_day(subtotals), daily_path, "daily counts", _DAILY_ORDER
        ),
        lambda: _export_counts(counts.sum_by_user(subtotals), user_path, "users"),
        lambda: subtotals.agg(count_events(F.col("per_user"), "lines")).first()[0],
    )
    return CountExports(daily, users, line_count)


def merge_daily_subtotals(lines: DataFrame, path: str) -> MergeResult:
    """Sum subtotals by day and behaviour and write the result as sorted TSV."""
    sums = materialize(counts.sum_daily_subtotals(lines), "daily-subtotals")
    is_malformed = F.col("dt").isNull()
    totals = sums.filter(~is_malformed).drop("lines")
    _, skipped_lines = run_concurrently(
        lines.sparkSession,
        lambda: write_tsv(totals, path, _DAILY_ORDER),
        lambda: sums.agg(count_events(is_malformed, "lines")).first()[0],
    )
    log.info("skipped %d damaged subtotal lines", skipped_lines)
    return MergeResult(totals, skipped_lines)


def fold_user_subtotals(lines: DataFrame, root: str) -> MergeResult:
    """Upsert complete files of per-user subtotals into the totals stored under ``root``.

    The totals are published atomically with the list of processed files, so each file
    is counted exactly once, even if it is redelivered or an earlier run was interrupted.
    """
    spark = lines.sparkSession
    totals = RunningTotals(
        spark, root, _USER_COUNT_SCHEMA, lambda df: counts.sum_counts(df, ["user_id"])
    )
    current = get_current_release(spark, root)
    draft = create_draft_release(spark, root)
    processed_files = current.read("files") if current else None
    subtotals = counts.parse_user_subtotals(
        lines.join(processed_files, "file_name", "anti") if current else lines
    )
    new_files = subtotals.select(
        "file_name", F.col("user_id").isNull().cast("bigint").alias("skipped_lines")
    )
    _, all_files = run_concurrently(
        spark,
        lambda: totals.upsert(counts.sum_user_subtotals(subtotals), draft),
        lambda: draft.write(
            "files", counts.merge_counts(processed_files, new_files, ["file_name"])
        ),
    )
    draft.publish()
    skipped_lines = all_files.agg(count_events(weight="skipped_lines")).first()[0]
    log.info("skipped %d damaged subtotal lines in all files so far", skipped_lines)
    return MergeResult(totals.read(), skipped_lines)
