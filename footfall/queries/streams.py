"""Queries that replay archived input through the streaming jobs and return their final results."""

from pyspark.sql import DataFrame, SparkSession

from footfall.queries.inputs import (
    IN_WINDOW_PREDICATE,
    KNOWN_BEHAVIOR_PREDICATE,
    STRICT_LINES_CTE,
    sql_day,
    sql_detail_cte,
)
from footfall.queries.journeys import SESSIONS_CTE
from footfall.queries.marts import DAILY_CTE
from footfall.sources.scratch import new_scratch_path
from footfall.sources.tables import load_table
from footfall.streaming.ingest import LiveDetail, RawIngest
from footfall.streaming.job import StreamJob
from footfall.streaming.marts import (
    HotItems,
    LiveDailyMart,
    LiveUserTotals,
    QualityMonitor,
)
from footfall.streaming.replay import replay_feed, replay_lines
from footfall.streaming.visits import CartFollowUp, LiveVisits
from footfall.window import get_business_window

ON_TIME_EVENTS_CTE = f"""events AS (
    SELECT DISTINCT user_id, item_id, ts, behavior FROM behavior_feed
    WHERE {IN_WINDOW_PREDICATE} AND {KNOWN_BEHAVIOR_PREDICATE} AND user_id IS NOT NULL AND item_id IS NOT NULL
        AND arrival_ts::HUGEINT - ts BETWEEN 0 AND 7200)"""


def _create_job(spark: SparkSession, job_class: type[StreamJob]) -> StreamJob:
    root = new_scratch_path(spark, "stream")
    return job_class(spark, f"{root}/landing", root, get_business_window(spark))


def _run_job_on_feed(
    spark: SparkSession, data_dir: str, job_class: type[StreamJob]
) -> DataFrame:
    return replay_feed(
        load_table(spark, data_dir, "behavior_feed"), _create_job(spark, job_class)
    )


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files as they land, and return accepted and quarantined line counts per file.

    Valid lines are written as typed rows partitioned by day; the rest are quarantined with a rejection reason.
    """
    return replay_lines(
        load_table(spark, data_dir, "behavior_lines"), _create_job(spark, RawIngest)
    )


STREAM_RAW_INGEST_SQL = f"""
WITH {STRICT_LINES_CTE}
SELECT file_name,
    coalesce(fault, CASE WHEN ts IS NULL THEN 'ts_not_integer' WHEN {IN_WINDOW_PREDICATE} THEN 'accepted' END,
        'outside_window') AS outcome,
    count(*) AS line_count
FROM strict_lines GROUP BY ALL"""


def stream_detail_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each event to a detail table exactly once, regardless of late or duplicate delivery.

    Deduplication keeps the first record to arrive, so written rows are never updated.
    """
    return _run_job_on_feed(spark, data_dir, LiveDetail)


STREAM_DETAIL_DEDUP_SQL = f"""
SELECT user_id, item_id, category_id, behavior, ts, {sql_day()}::VARCHAR AS dt, arrival_ts AS first_arrival_ts
FROM behavior_feed WHERE {IN_WINDOW_PREDICATE}
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, item_id, ts, behavior ORDER BY arrival_ts, category_id NULLS LAST)"""


def stream_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the daily mart with exact active user counts, updating past days for late events.

    Late rows are never dropped, so the mart always matches a batch build of the data received so far.
    """
    return _run_job_on_feed(spark, data_dir, LiveDailyMart)


STREAM_DAILY_MART_SQL = (
    f"WITH {sql_detail_cte('behavior_feed')}, {DAILY_CTE} SELECT * FROM daily"
)


def stream_user_rfm_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain each user's recency, frequency and purchase count.

    Scoring can then read one row per user instead of scanning the log. Events are deduplicated.
    """
    return _run_job_on_feed(spark, data_dir, LiveUserTotals)


STREAM_USER_RFM_STATE_SQL = f"""
WITH {sql_detail_cte("behavior_feed")}
SELECT user_id, max(ts) AS last_ts, (max(max(dt::DATE)) OVER () - max(dt::DATE))::INT AS recency_d,
    count(*) AS frequency, count(*) FILTER (behavior = 'buy') AS buy_cnt
FROM detail WHERE user_id IS NOT NULL GROUP BY user_id"""


def stream_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed items per one-hour window, sliding every fifteen minutes.

    Views are windowed by event time, with an allowed lateness of two hours.
    """
    return _run_job_on_feed(spark, data_dir, HotItems)


STREAM_HOT_ITEMS_SQL = f"""
WITH {ON_TIME_EVENTS_CTE},
viewed AS (SELECT item_id, (ts // 900 - unnest([0, 1, 2, 3])) * 900 AS window_start FROM events WHERE behavior = 'pv')
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, item_id)::INT AS place,
    item_id, count(*) AS views
FROM viewed GROUP BY window_start, item_id QUALIFY place <= 5"""


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize user events as the stream advances, and return both closed and open sessions.

    An event up to two hours late is still added to its session and may merge two sessions. Later ones are excluded.
    """
    return _run_job_on_feed(spark, data_dir, LiveVisits)


STREAM_SESSIONS_SQL = f"""
WITH {ON_TIME_EVENTS_CTE}, {SESSIONS_CTE}
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
    count(*) FILTER (behavior = 'buy') AS buys
FROM visits GROUP BY user_id, session_no"""


def stream_cart_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each add-to-cart event as purchased within an hour or due for a reminder.

    The outcome is emitted only once no on-time purchase can still arrive, to avoid reminders for purchased items.
    """
    return _run_job_on_feed(spark, data_dir, CartFollowUp)


STREAM_CART_FOLLOWUP_SQL = f"""
WITH {ON_TIME_EVENTS_CTE}
SELECT cart.user_id, cart.item_id, cart.ts AS cart_ts, min(buy.ts) AS buy_ts,
    if(buy_ts IS NULL, 'remind', 'bought') AS outcome
FROM events AS cart LEFT JOIN events AS buy
    ON buy.user_id = cart.user_id AND buy.item_id = cart.item_id
    AND buy.behavior = 'buy' AND buy.ts - cart.ts BETWEEN 0 AND 3600
WHERE cart.behavior = 'cart' GROUP BY cart.user_id, cart.item_id, cart.ts"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw-layer rule violations and late rows per arrival hour, and assign an alert level.

    This detects a faulty collector within the hour instead of at the nightly quality gate.
    """
    return _run_job_on_feed(spark, data_dir, QualityMonitor)


STREAM_QUALITY_MONITOR_SQL = f"""
SELECT floor(arrival_ts / 3600)::BIGINT * 3600 AS hour_start, count(*) AS row_count,
    count(*) FILTER (user_id IS NULL) AS null_users, count(*) FILTER (({KNOWN_BEHAVIOR_PREDICATE}) IS NOT TRUE) AS bad_behaviors,
    count(*) FILTER ((ts > 0) IS NOT TRUE) AS illegal_ts,
    count(*) FILTER (({IN_WINDOW_PREDICATE}) IS NOT TRUE) AS outside_window,
    count(*) FILTER ({IN_WINDOW_PREDICATE} AND arrival_ts::HUGEINT - ts > 7200) AS late_rows,
    CASE WHEN null_users + bad_behaviors > 0 THEN 'HARD' WHEN outside_window * 20 >= row_count THEN 'SOFT'
        ELSE 'OK' END AS alert
FROM behavior_feed GROUP BY hour_start"""
