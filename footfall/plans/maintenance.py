"""Maintenance jobs for the detail table: incremental merge, backfill, stale partition cleanup, repair, compaction."""

import json
import math
from collections.abc import Collection
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import is_not_true
from footfall.operators.cleansing import (
    build_detail,
    filter_to_window,
    event_join_condition,
)
from footfall.schema import DETAIL_SCHEMA, EVENT_KEY
from footfall.sources.detail import (
    DETAIL_TABLE,
    DetailTable,
    get_distinct_days,
    day_partition_filter,
)
from footfall.sources.scratch import materialize
from footfall.sources.sinks import by_day, write_partitions, write_table, write_tsv
from footfall.window import BusinessWindow


def merge_loads(
    table: DetailTable, loads_df: DataFrame, window: BusinessWindow
) -> None:
    """Upsert events, including late and redelivered ones, rewriting only the partitions that change.

    New events are inserted into the partition of their event date. Existing rows stay in their partition, even if
    it is the wrong one or they are duplicates, and take the smaller ``category_id``. The merge is idempotent.
    """
    table.finish_rewrite()
    target_df = table.read()
    source_df = materialize(build_detail(loads_df, window), "incoming")
    # A matching row may be in the wrong partition, so filter by timestamp range instead of pruning partitions.
    min_ts, max_ts = source_df.agg(F.min("ts"), F.max("ts")).first()
    merged_category = F.least(target_df.category_id, source_df.category_id)
    matched_df = (
        target_df.filter(F.col("ts").between(min_ts, max_ts))
        .join(source_df, event_join_condition(target_df, source_df))
        .groupBy(
            *(target_df[name] for name in EVENT_KEY),
            target_df.dt,
            source_df.category_id,
        )
        .agg(
            F.bool_or(~merged_category.eqNullSafe(target_df.category_id)).alias(
                "changes"
            )
        )
    )
    matched_df = materialize(matched_df, "matches")
    inserts_df = source_df.join(
        matched_df, event_join_condition(source_df, matched_df), "anti"
    )
    updates_df = matched_df.filter("changes").drop("changes")
    affected_days = get_distinct_days(inserts_df.unionByName(updates_df))
    if affected_days:
        joined_df = target_df.join(
            updates_df,
            [
                *event_join_condition(target_df, updates_df),
                target_df.dt.eqNullSafe(updates_df.dt),
            ],
            "left",
        )
        updated_category = F.least(target_df.category_id, updates_df.category_id).alias(
            "category_id"
        )
        updated_df = joined_df.select(
            *(target_df[name] for name in EVENT_KEY), target_df.dt, updated_category
        )
        table.replace_days(updated_df.unionByName(inserts_df), affected_days)


def backfill_days(
    table: DetailTable,
    source_df: DataFrame,
    days: Collection[str],
    window: BusinessWindow,
) -> None:
    """Recompute the partitions for ``days`` (yyyy-MM-dd) from ``source_df``, dropping those with no events."""
    if out_of_window_days := set(days) - {date.isoformat() for date in window.dates}:
        raise ValueError(
            f"these days lie outside the window and would be emptied: {', '.join(sorted(out_of_window_days))}"
        )
    table.finish_rewrite()
    day_predicates = (BusinessWindow.between(day, day).holds_ts() for day in days)
    backfill_df = filter_to_window(source_df, window).filter(
        reduce(or_, day_predicates, F.lit(False))
    )
    write_partitions(by_day(build_detail(backfill_df, window)), table.path, ["dt"])
    table.drop_days(
        set(days) - get_distinct_days(backfill_df.withColumn("dt", window.dt_of()))
    )


def drop_stale_days(table: DetailTable, window: BusinessWindow) -> DataFrame:
    """Drop partitions outside the window and return each day's ``outcome`` with its row counts before and after."""
    table.finish_rewrite()
    business_days = [date.isoformat() for date in window.dates]
    before_df = materialize(
        table.read().groupBy("dt").agg(F.count("*").alias("rows_before")), "day-sizes"
    )
    table.drop_days(table.days() - set(business_days))
    after_df = table.read().groupBy("dt").agg(F.count("*").alias("rows_after"))
    row_counts_df = (
        table.spark.tvf.explode(F.lit(business_days))
        .toDF("dt")
        .unionByName(before_df, allowMissingColumns=True)
        .unionByName(after_df, allowMissingColumns=True)
        .groupBy("dt")
        .agg(*(F.sum(name).alias(name) for name in ("rows_before", "rows_after")))
        .fillna(0)
    )
    outcome = (
        F.when(F.col("rows_before") == 0, "missing")
        .when(day_partition_filter(business_days), "kept")
        .otherwise("dropped")
    )
    return row_counts_df.select(
        "dt", outcome.alias("outcome"), "rows_before", "rows_after"
    )


def repair(
    table: DetailTable, quarantine_path: str, window: BusinessWindow
) -> DataFrame:
    """Deduplicate the table and move every event to its business day's partition, without reading the source.

    Rows with a null or out-of-window timestamp are first written to ``quarantine_path``. Returns the repaired events
    with the number of stored rows per event (``copies``) and whether any was in the wrong partition (``moved``).
    """
    rewrite_count = table.finish_rewrite()
    stored_df = table.read()
    # The same directory is reused until the rewrite is staged, so a retry neither duplicates nor loses these rows.
    write_table(
        stored_df.filter(is_not_true(window.holds_ts())),
        f"{quarantine_path}/rewrite={rewrite_count}",
    )
    grouped_events = filter_to_window(stored_df, window).groupBy(*EVENT_KEY)
    repaired_df = grouped_events.agg(
        F.min("category_id").alias("category_id"),
        F.count("*").alias("copies"),
        F.bool_or(~F.col("dt").eqNullSafe(window.dt_of())).alias("moved"),
    ).withColumn("dt", window.dt_of())
    days = table.days() | {date.isoformat() for date in window.dates}
    return table.replace_days(
        repaired_df.select(*DETAIL_SCHEMA.names, "copies", "moved"), days
    )


def get_file_stats(df: DataFrame) -> DataFrame:
    """Return the number of ``files``, the number of ``rows`` and the maximum rows per file (``fullest``) per ``dt``.

    ``df`` must be read directly from a table so that its file metadata is available.
    """
    file_counts_df = df.groupBy("dt", "_metadata.file_path").count()
    return file_counts_df.groupBy("dt").agg(
        F.count("*").alias("files"),
        F.sum("count").alias("rows"),
        F.max("count").alias("fullest"),
    )


def compact_days(
    table: DetailTable, days: Collection[str], file_rows: int = 1_000_000
) -> list[str]:
    """Compact the partitions for ``days`` into files of at most ``file_rows`` rows and return the rewritten days.

    Row contents are unchanged. A partition is skipped if its files are at least half full on average and none is
    oversized. New files target 75% of ``file_rows``, so a partition is not compacted again until it gains more files.
    """
    table.finish_rewrite()
    needs_compaction = (F.col("files") > F.ceil(2 * F.col("rows") / file_rows)) | (
        F.col("fullest") > file_rows
    )
    partitions_to_compact = (
        get_file_stats(table.read().filter(day_partition_filter(days)))
        .filter(needs_compaction)
        .collect()
    )
    target_file_counts = {
        stats.dt: min(math.ceil(stats.rows / (0.75 * file_rows)), stats.rows)
        for stats in partitions_to_compact
    }
    if target_file_counts:
        file_ranges = dict(
            zip(
                target_file_counts,
                zip(
                    accumulate(target_file_counts.values(), initial=0),
                    target_file_counts.values(),
                ),
            )
        )
        file_range = F.from_json(
            F.lit(json.dumps(file_ranges)), "map<string, array<int>>"
        )[F.col("dt")]
        # Round-robin assignment also spreads duplicate rows. The IDs are nondeterministic until they are staged.
        file_id = file_range[0] + F.pmod(
            F.monotonically_increasing_id() + F.spark_partition_id(), file_range[1]
        ).cast("int")
        table.replace_days(
            table.read()
            .filter(day_partition_filter(target_file_counts))
            .withColumn("file", file_id),
            target_file_counts,
            file_rows,
        )
    return sorted(target_file_counts)


def compact_before(
    table: DetailTable, cutoff_date: str, file_rows: int = 1_000_000
) -> list[str]:
    """Run ``compact_days`` on all partitions before ``cutoff_date`` (yyyy-MM-dd)."""
    table.finish_rewrite()
    return compact_days(
        table, [day for day in table.days() if day and day < cutoff_date], file_rows
    )


def export_sql(
    table: DetailTable,
    statement: str,
    date_range: BusinessWindow,
    path: str,
    view_name: str = DETAIL_TABLE,
) -> None:
    """Register the partitions in ``date_range`` as ``view_name``, run ``statement`` and write the result as TSV."""
    table.read().filter(date_range.holds_dt()).createOrReplaceTempView(view_name)
    write_tsv(table.spark.sql(statement), path)
