"""Queries that build and maintain the detail table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.calendar import HOUR_S, period_start
from footfall.operators.cleansing import filter_to_window
from footfall.operators.ranking import TotalOrder
from footfall.plans import maintenance
from footfall.queries.inputs import (
    BUSINESS_DAYS_CTE,
    IN_WINDOW_PREDICATE,
    load_log_detail,
    sql_day,
    sql_detail_cte,
    sql_same_event,
    copy_stored_detail,
)
from footfall.sources.detail import DETAIL_TABLE, DetailTable
from footfall.sources.scratch import materialize, new_scratch_path
from footfall.sources.tables import load_table
from footfall.window import BusinessWindow, get_business_window

FIRST_UNMERGED_LOAD = "2017-12-03"
BACKFILL_DAYS = ("2017-11-29", "2017-11-30", "2017-12-03")
COMPACTION_CUT_OFF = "2017-12-03"
EXPORT_DAYS = BusinessWindow.between("2017-11-27", "2017-11-30")
EXPORT_STATEMENT = f"""
    SELECT dt, category_id, count(*), count(DISTINCT user_id), max(ts) FILTER (WHERE behavior = 'buy')
    FROM {DETAIL_TABLE} GROUP BY dt, category_id"""


def detail_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the detail table from the log: filter to the business window, deduplicate and partition by day.

    The whole table is overwritten, so no stale partitions remain. Rows with null IDs or unknown behaviours are kept.
    """
    return DetailTable(spark, new_scratch_path(spark, "detail")).rebuild(
        load_log_detail(spark, data_dir)
    )


DETAIL_REBUILD_SQL = f"WITH {sql_detail_cte('behavior_log')} SELECT * FROM detail"


def detail_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest feed loads into the stored detail table and return the table.

    New events go to the partition of their event date, however late they arrive. Existing events are updated only
    if the incoming ``category_id`` is smaller or the stored one is null.
    """
    table = copy_stored_detail(spark, data_dir)
    loads_df = load_table(spark, data_dir, "behavior_feed").filter(
        F.col("load_dt") >= FIRST_UNMERGED_LOAD
    )
    maintenance.merge_loads(table, loads_df, get_business_window(spark))
    return table.read()


DETAIL_INCREMENTAL_MERGE_SQL = f"""
WITH loads AS (SELECT * FROM behavior_feed WHERE load_dt >= '{FIRST_UNMERGED_LOAD}'), {sql_detail_cte("loads")}
SELECT kept.* REPLACE (least(kept.category_id, detail.category_id) AS category_id)
FROM stored_detail AS kept LEFT JOIN detail ON {sql_same_event("kept", "detail")}
UNION ALL
SELECT * FROM detail ANTI JOIN stored_detail ON {sql_same_event("stored_detail", "detail")}"""


def detail_day_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill three days of the stored detail table from the feed and return the table.

    Only the partitions known to be incorrect are recomputed; all others are unchanged.
    """
    table = copy_stored_detail(spark, data_dir)
    feed_df = load_table(spark, data_dir, "behavior_feed")
    maintenance.backfill_days(table, feed_df, BACKFILL_DAYS, get_business_window(spark))
    return table.read()


DETAIL_DAY_BACKFILL_SQL = f"""
WITH {sql_detail_cte("behavior_feed")}
SELECT * FROM detail WHERE dt IN {BACKFILL_DAYS}
UNION ALL
SELECT * FROM stored_detail WHERE (dt IN {BACKFILL_DAYS}) IS NOT TRUE"""


def stale_partition_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the stored detail table's partitions outside the window and report each day as kept, dropped or missing.

    Dynamic partition overwrites leave these stale partitions behind, and they would leak into every mart.
    """
    return maintenance.drop_stale_days(
        copy_stored_detail(spark, data_dir), get_business_window(spark)
    )


STALE_PARTITION_DROP_SQL = f"""
WITH {BUSINESS_DAYS_CTE}, sizes AS (SELECT dt, count(*) AS size FROM stored_detail GROUP BY dt)
SELECT coalesce(dt, day::VARCHAR) AS dt,
    CASE WHEN day IS NULL THEN 'dropped' WHEN size IS NULL THEN 'missing' ELSE 'kept' END AS outcome,
    coalesce(size, 0) AS rows_before, if(outcome = 'kept', size, 0) AS rows_after
FROM sizes FULL JOIN business_days ON dt = day::VARCHAR"""


def detail_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored detail table in place, without source data, and return its events with audit columns.

    ``copies`` is the number of rows merged into each event, and ``moved`` is true if any was in the wrong partition.
    """
    table = copy_stored_detail(spark, data_dir)
    return maintenance.repair(
        table, new_scratch_path(spark, "quarantine"), get_business_window(spark)
    )


DETAIL_REPAIR_SQL = f"""
SELECT user_id, item_id, min(category_id) AS category_id, behavior, ts, right_dt AS dt,
    count(*) AS copies, bool_or(old_dt IS DISTINCT FROM right_dt) AS moved
FROM (SELECT *, dt AS old_dt, {sql_day()}::VARCHAR AS right_dt FROM stored_detail WHERE {IN_WINDOW_PREDICATE})
GROUP BY user_id, item_id, behavior, ts, right_dt"""


def detail_sql_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a SQL aggregation over four days of the stored detail table and return the written lines.

    Only those days' partitions are scanned. The output is tab-separated, with nulls written as ``NULL``.
    """
    path = new_scratch_path(spark, "export")
    maintenance.export_sql(
        copy_stored_detail(spark, data_dir), EXPORT_STATEMENT, EXPORT_DAYS, path
    )
    return spark.read.text(path).toDF("line")


DETAIL_SQL_EXPORT_SQL = """
SELECT concat_ws(chr(9), dt, coalesce(category_id::VARCHAR, 'NULL'), count(*), count(DISTINCT user_id),
    coalesce((max(ts) FILTER (behavior = 'buy'))::VARCHAR, 'NULL')) AS line
FROM stored_detail WHERE dt BETWEEN '2017-11-27' AND '2017-11-30' GROUP BY dt, category_id"""


def _simulate_hourly_appends(spark: SparkSession, data_dir: str) -> DetailTable:
    """Write the feed to a detail table with one file per day and arrival hour, as hourly appends would."""
    window = get_business_window(spark)
    table = DetailTable(spark, f"{new_scratch_path(spark, 'warehouse')}/detail")
    key_columns = {
        "dt": window.dt_of(),
        "hour": period_start(F.col("arrival_ts").cast("decimal(20, 0)"), HOUR_S),
    }
    feed_df = filter_to_window(
        load_table(spark, data_dir, "behavior_feed"), window
    ).withColumns(key_columns)
    hour_order = TotalOrder(feed_df.select("hour").distinct(), ["hour"])
    indexed_df = feed_df.join(
        hour_order.with_columns(append=hour_order.place().cast("int")), "hour"
    )
    table.rebuild(indexed_df.repartitionById(max(hour_order.size, 1), "append"))
    return table


def detail_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files left by hourly appends in past partitions and return file counts before and after.

    Each file adds read overhead. Row and user counts are taken after compaction to show that the data is unchanged.
    """
    table = _simulate_hourly_appends(spark, data_dir)
    files_before_df = materialize(
        maintenance.get_file_stats(table.read()).selectExpr(
            "dt", "files AS files_before"
        ),
        "files",
    )
    maintenance.compact_before(table, COMPACTION_CUT_OFF)
    user_counts_df = (
        table.read().groupBy("dt").agg(F.count_distinct("user_id").alias("users"))
    )
    daily_stats_df = files_before_df.join(
        maintenance.get_file_stats(table.read()), "dt"
    ).join(user_counts_df, "dt")
    return daily_stats_df.select(
        "dt",
        (F.col("dt") < COMPACTION_CUT_OFF).alias("eligible"),
        "files_before",
        F.col("files").alias("files_after"),
        F.col("rows").alias("row_count"),
        "users",
    )


DETAIL_COMPACTION_SQL = f"""
WITH days AS (
    SELECT {sql_day()}::VARCHAR AS dt, count(DISTINCT floor(arrival_ts / 3600)) AS files_before,
        count(*) AS row_count, count(DISTINCT user_id) AS users
    FROM behavior_feed WHERE {IN_WINDOW_PREDICATE} GROUP BY dt)
SELECT dt, dt < '{COMPACTION_CUT_OFF}' AS eligible, files_before,
    if(eligible, ceil(row_count / 750000)::BIGINT, files_before) AS files_after, row_count, users
FROM days"""
