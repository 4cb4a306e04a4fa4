"""Data quality, profiling and reconciliation queries for the warehouse layers."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import marts, profiling, quality, reconcile
from footfall.plans.gate import check_parity, read_report, run_gate
from footfall.plans.warehouse import FUNNEL_MART
from footfall.queries.inputs import (
    BEHAVIOR_COUNTS,
    CSV_ROWS_CTE,
    VALID_DATE_PREDICATE,
    IN_WINDOW_PREDICATE,
    KNOWN_BEHAVIOR_PREDICATE,
    LOG_ROWS_CTE,
    STRICT_LINES_CTE,
    log_rows,
    sql_day,
    sql_detail_cte,
    sql_same_event,
)
from footfall.sources.scratch import new_scratch_path
from footfall.sources.sinks import write_table
from footfall.sources.tables import load_table
from footfall.window import get_business_window


def _load_feed_and_detail(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "behavior_feed"), load_table(
        spark, data_dir, "stored_detail"
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twelve quality checks on the feed and detail table, and return the report even if checks fail.

    The expected counts assume a complete delivery. Any failed ``HARD`` check sets the verdict to ``FAIL``.
    """
    feed_df, detail_df = _load_feed_and_detail(spark, data_dir)
    root = new_scratch_path(spark, "gate")
    funnel_df = write_table(marts.funnel(detail_df), f"{root}/{FUNNEL_MART}")
    run_gate(
        feed_df,
        detail_df,
        funnel_df,
        get_business_window(spark),
        quality.FULL_DELIVERY_COUNTS,
        f"{root}/dq_report.json",
    )
    return read_report(spark, f"{root}/dq_report.json")


QUALITY_GATE_SQL = f"""
WITH raw AS (
    SELECT count(*) AS raw_rows, count(DISTINCT user_id) AS users, count(*) FILTER (user_id IS NULL) AS no_user,
        count(*) FILTER ((ts > 0) IS NOT TRUE) AS raw_bad_ts, count(*) FILTER (({KNOWN_BEHAVIOR_PREDICATE}) IS NOT TRUE) AS unknown
    FROM behavior_feed),
detail AS (
    SELECT count(*) AS kept, count(*) FILTER ((ts > 0) IS NOT TRUE) AS bad_ts, min(dt) AS low, max(dt) AS high,
        kept - count(DISTINCT user_id || ' ' || item_id || ' ' || ts || ' ' || behavior) AS bad_keys,
        count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers, {BEHAVIOR_COUNTS}
    FROM stored_detail),
figures AS (
    SELECT *, 100 * (raw_rows - kept) / nullif(raw_rows, 0) AS loss, nullif(pv, 0) >= greatest(cart, buy) AS narrows
    FROM raw POSITIONAL JOIN detail),
checks(check_no, "check", level, actual, expect, holds) AS (
    SELECT 1, 'raw rows', 'HARD', raw_rows::VARCHAR, '=100150807', raw_rows = 100150807 FROM figures
    UNION ALL SELECT 2, 'raw users', 'SOFT', users, '=987994', users = 987994 FROM figures
    UNION ALL SELECT 3, 'raw null users', 'HARD', no_user, '=0', no_user = 0 FROM figures
    UNION ALL SELECT 4, 'raw illegal times', 'SOFT', raw_bad_ts, '<500', raw_bad_ts < 500 FROM figures
    UNION ALL SELECT 5, 'raw illegal behaviours', 'HARD', unknown, '=0', unknown = 0 FROM figures
    UNION ALL SELECT 6, 'detail illegal times', 'HARD', bad_ts, '=0', bad_ts = 0 FROM figures
    UNION ALL SELECT 7, 'detail rows', 'HARD', kept, '=100095182', kept = 100095182 FROM figures
    UNION ALL SELECT 8, 'detail date range', 'HARD', low || '~' || high, 'within 2017-11-25~2017-12-03',
        low >= '2017-11-25' AND high <= '2017-12-03' FROM figures
    UNION ALL SELECT 9, 'detail key violations', 'HARD', bad_keys, '=0', bad_keys = 0 FROM figures
    UNION ALL SELECT 10, 'cleaning loss', 'SOFT', printf('%.4f%%', loss), '<5%', loss < 5 FROM figures
    UNION ALL SELECT 11, 'funnel buys and buyers', 'HARD', printf('(%d, %d)', buy, buyers), '(=2015839, =672404)',
        buy = 2015839 AND buyers = 672404 FROM figures
    UNION ALL SELECT 12, 'funnel narrows', 'SOFT', CASE narrows WHEN true THEN 'True' WHEN false THEN 'False' END,
        'pv>=cart and pv>=buy', narrows FROM figures)
SELECT * EXCLUDE (holds), holds IS TRUE AS pass,
    if(bool_and(holds IS TRUE OR level = 'SOFT') OVER (), 'PASS', 'FAIL') AS verdict
FROM checks"""


def detail_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the detail table: row count, invalid timestamps, date range and key violations.

    The quality gate uses these metrics to validate the detail table.
    """
    return quality.profile_detail(load_table(spark, data_dir, "stored_detail"))


DETAIL_PROFILE_SQL = """
SELECT count(*) AS row_count, count(*) FILTER ((ts > 0) IS NOT TRUE) AS illegal_ts,
    min(dt) AS first_dt, max(dt) AS last_dt,
    row_count - count(DISTINCT user_id || ' ' || item_id || ' ' || ts || ' ' || behavior) AS key_violations
FROM stored_detail"""


def ods_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw log column: null, exact distinct and invalid counts, and the most frequent value.

    No rows are filtered out. The most frequent value helps detect bot traffic or an unintended default early.
    """
    return profiling.profile_columns(load_table(spark, data_dir, "behavior_log"))


_VALIDITY_PREDICATES = {
    "user_id": "true",
    "item_id": "true",
    "category_id": "true",
    "behavior": KNOWN_BEHAVIOR_PREDICATE,
    "ts": "ts > 0",
}
ODS_PROFILE_SQL = " UNION ALL ".join(f"""(
    WITH heaviest AS (
        SELECT {column} AS value, count(*) AS size FROM behavior_log WHERE {column} IS NOT NULL
        GROUP BY value ORDER BY size DESC, value LIMIT 1)
    SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
        count(DISTINCT {column}) AS distinct_count, count(*) - count({column}) FILTER ({predicate}) AS illegal_count,
        (SELECT value::VARCHAR FROM heaviest) AS top_value, coalesce((SELECT size FROM heaviest), 0) AS top_count
    FROM behavior_log)""" for column, predicate in _VALIDITY_PREDICATES.items())


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate event keys and whether their rows have conflicting categories.

    Shows what deduplication removes and where the tie-break affects the result.
    """
    return profiling.find_duplicate_keys(log_rows(spark, data_dir))


DUPLICATE_KEY_REPORT_SQL = f"""
SELECT user_id, item_id, ts, behavior, count(*) AS copies, count(DISTINCT category_id) AS categories,
    min(category_id) AS kept_category_id
FROM behavior_log WHERE {IN_WINDOW_PREDICATE} GROUP BY ALL HAVING copies > 1"""


def dirty_date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile out-of-window rows by date, and count the users that cleaning would drop entirely.

    Dates adjacent to the window suggest a wrong time zone or window; scattered dates suggest bad client clocks.
    """
    return profiling.dirty_dates(
        load_table(spark, data_dir, "behavior_log"), get_business_window(spark)
    )


DIRTY_DATE_PROFILE_SQL = f"""
WITH dirty AS (
    SELECT user_id, CASE WHEN {VALID_DATE_PREDICATE} THEN {sql_day()}::VARCHAR END AS date,
        CASE WHEN date IS NULL THEN 'undated' WHEN ts < 1511539200 THEN 'before' ELSE 'after' END AS place,
        user_id NOT IN (SELECT user_id FROM behavior_log WHERE {IN_WINDOW_PREDICATE} AND user_id IS NOT NULL) AS lost
    FROM behavior_log WHERE ({IN_WINDOW_PREDICATE}) IS NOT TRUE)
SELECT coalesce(place, 'total') AS side, date AS dt, count(*) AS cnt, count(DISTINCT date) AS dates,
    count(DISTINCT user_id) AS users, count(DISTINCT user_id) FILTER (lost) AS lost_users,
    cnt / (SELECT nullif(count(*), 0) FROM behavior_log) AS share
FROM dirty GROUP BY GROUPING SETS ((place, date), ())"""


def cleaning_loss_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input file's lines by outcome: kept, or the cleaning rule that dropped them.

    Traces a high loss rate to its files and causes. Deduplication keeps the first occurrence in delivery order.
    """
    return profiling.summarize_cleaning_losses(
        load_table(spark, data_dir, "behavior_lines"), get_business_window(spark)
    )


CLEANING_LOSS_BREAKDOWN_SQL = f"""
WITH {STRICT_LINES_CTE},
checked AS (
    SELECT *, coalesce(fault, CASE WHEN ts IS NULL THEN 'ts_not_integer' WHEN ts < 1511539200 THEN 'before_window'
        WHEN ts > 1512316799 THEN 'after_window' END) AS loss
    FROM strict_lines),
judged AS (
    SELECT file_name, coalesce(loss, if(row_number() OVER copies = 1, 'kept', 'duplicate')) AS outcome
    FROM checked WINDOW copies AS (PARTITION BY loss, user_id, item_id, ts, behavior ORDER BY line_id))
SELECT file_name, outcome, count(*) AS line_count, count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share
FROM judged GROUP BY file_name, outcome"""


def day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each business day after each nightly load.

    Late-arriving events change past days. This shows when a day's metrics stabilise, and so how far to backfill.
    """
    return profiling.completeness_by_load(
        load_table(spark, data_dir, "behavior_feed"), get_business_window(spark)
    )


DAY_COMPLETENESS_SQL = f"""
WITH events AS (
    SELECT {sql_day()}::VARCHAR AS dt, min(load_dt) AS load_dt
    FROM behavior_feed WHERE {IN_WINDOW_PREDICATE} GROUP BY user_id, item_id, ts, behavior)
SELECT dt, load_dt, count(*) AS new_events,
    sum(count(*)) OVER (PARTITION BY dt ORDER BY load_dt)::BIGINT AS known_events,
    known_events / sum(count(*)) OVER (PARTITION BY dt) AS completeness
FROM events GROUP BY dt, load_dt"""


def timezone_shift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily metrics using day boundaries in UTC and in the business time zone.

    If two systems disagree by exactly these amounts, the time zone explains the difference.
    """
    return profiling.compare_day_boundaries(log_rows(spark, data_dir))


TIMEZONE_SHIFT_AUDIT_SQL = f"""
WITH {LOG_ROWS_CTE}, dated AS (SELECT *, {sql_day(offset_s=0)} AS utc_day FROM log_rows)
SELECT date::VARCHAR AS dt,
    count(*) FILTER (day = date) AS events_local, count(*) FILTER (utc_day = date) AS events_utc,
    count(DISTINCT user_id) FILTER (day = date) AS dau_local,
    count(DISTINCT user_id) FILTER (utc_day = date) AS dau_utc,
    count(*) FILTER (day = date AND behavior = 'buy') AS buys_local,
    count(*) FILTER (utc_day = date AND behavior = 'buy') AS buys_utc
FROM (SELECT *, unnest(list_distinct([day, utc_day])) AS date FROM dated) GROUP BY date"""


def reconcile_daily_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily counts from the feed against the detail table, with a parity status.

    Event and user counts are compared per day and behaviour to identify the days that need a backfill.
    """
    feed_df, detail_df = _load_feed_and_detail(spark, data_dir)
    return check_parity(
        feed_df,
        detail_df,
        get_business_window(spark),
        new_scratch_path(spark, "parity"),
    ).days


RECONCILE_DAILY_PATHS_SQL = f"""
WITH {sql_detail_cte("behavior_feed")},
a AS (SELECT dt, behavior, count(*) AS cnt, count(DISTINCT user_id) AS users FROM detail GROUP BY ALL),
b AS (SELECT dt, behavior, count(*) AS cnt, count(DISTINCT user_id) AS users FROM stored_detail GROUP BY ALL)
SELECT coalesce(a.dt, b.dt) AS dt, coalesce(a.behavior, b.behavior) AS behavior,
    coalesce(a.cnt, 0) AS source_cnt, coalesce(b.cnt, 0) AS stored_cnt,
    coalesce(a.users, 0) AS source_users, coalesce(b.users, 0) AS stored_users,
    CASE WHEN b.cnt IS NULL THEN 'only_source' WHEN a.cnt IS NULL THEN 'only_stored'
        WHEN a.cnt = b.cnt AND a.users = b.users THEN 'match' ELSE 'differs' END AS status
FROM a FULL JOIN b ON a.dt IS NOT DISTINCT FROM b.dt AND a.behavior IS NOT DISTINCT FROM b.behavior"""


def reconcile_raw_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare event and user totals from the CSV parser and the two count jobs over the same files.

    They handle malformed lines differently, so they agree on clean input and any gap indicates bad records.
    """
    return reconcile.compare_parsers(load_table(spark, data_dir, "behavior_lines"))


RECONCILE_RAW_TOTALS_SQL = f"""
WITH {CSV_ROWS_CTE}, {STRICT_LINES_CTE},
paths AS (
    SELECT 'ods' AS path, count(*) AS events, count(DISTINCT user_id) AS users FROM csv_rows
    UNION ALL SELECT 'user_counts', count(user_id), count(DISTINCT user_id) FROM strict_lines WHERE fault IS NULL
    UNION ALL SELECT 'daily_counts', count(*), count(DISTINCT user_id)
        FROM strict_lines WHERE fault IS NULL AND {VALID_DATE_PREDICATE})
SELECT *, max(events) FILTER (path = 'ods') OVER () - events AS event_gap,
    max(users) FILTER (path = 'ods') OVER () - users AS user_gap, event_gap = 0 AND user_gap = 0 AS agrees
FROM paths"""


def detail_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level diff between the detail table and a full rebuild from the feed.

    Flags events that are missing, unexpected, duplicated, or have the wrong day or category. Empty if they match.
    """
    return reconcile.compare_events(
        *_load_feed_and_detail(spark, data_dir), get_business_window(spark)
    )


DETAIL_ROW_DIFF_SQL = f"""
WITH {sql_detail_cte("behavior_feed")},
kept AS (
    SELECT user_id, item_id, ts, behavior, count(*) AS copies, min(dt) AS dt, min(category_id) AS category_id
    FROM stored_detail GROUP BY ALL)
SELECT coalesce(detail.user_id, kept.user_id) AS user_id, coalesce(detail.item_id, kept.item_id) AS item_id,
    coalesce(detail.ts, kept.ts) AS ts, coalesce(detail.behavior, kept.behavior) AS behavior,
    CASE WHEN copies IS NULL THEN 'missing' WHEN detail.dt IS NULL THEN 'unexpected'
        WHEN copies > 1 THEN 'repeated' WHEN kept.dt IS DISTINCT FROM detail.dt THEN 'wrong_day'
        WHEN kept.category_id IS DISTINCT FROM detail.category_id THEN 'wrong_category' END AS issue,
    coalesce(copies, 0) AS stored_copies
FROM detail FULL JOIN kept ON {sql_same_event("detail", "kept")} WHERE issue IS NOT NULL"""
