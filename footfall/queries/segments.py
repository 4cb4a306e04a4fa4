"""RFM scoring and segmentation queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import rfm
from footfall.queries.inputs import LOG_ROWS_CTE, log_rows, sql_rounded_ratio
from footfall.window import get_business_window

SNAPSHOT_AGE_DAYS = 4


def sql_scores_cte(source_table: str, cte_name: str = "scores") -> str:
    """Build a CTE that computes RFM scores from ``source_table``, which must have a ``day`` column."""
    return f"""{cte_name} AS (
    SELECT *,
        CASE WHEN r_score <= 2 AND f_score <= 2 THEN '高价值活跃'
            WHEN r_score <= 2 AND f_score >= 4 THEN '流失预警'
            WHEN buy_cnt > 0 THEN '有购买' ELSE '沉默浏览' END AS segment
    FROM (
        SELECT *, ntile(5) OVER (ORDER BY recency_d, user_id)::INT AS r_score,
            ntile(5) OVER (ORDER BY frequency DESC, user_id)::INT AS f_score
        FROM (
            SELECT user_id, ((SELECT max(day) FROM {source_table}) - max(day))::INT AS recency_d,
                count(*) AS frequency, count(*) FILTER (behavior = 'buy') AS buy_cnt
            FROM {source_table} WHERE user_id IS NOT NULL GROUP BY user_id)))"""


SEGMENT_SUMMARY_SELECT = f"""
SELECT segment, count(*) AS users, {sql_rounded_ratio("sum(frequency)", "count(*)", 1)} AS avg_acts,
    {sql_rounded_ratio("sum(buy_cnt)", "count(*)", 2)} AS avg_buys
FROM scores GROUP BY segment"""


def rfm_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's recency, frequency, purchase count, exact quintile scores and segment.

    Score 1 is best. Recency is measured in days before the log's latest date, and frequency includes duplicates.
    """
    return rfm.score_users(log_rows(spark, data_dir))


RFM_USER_SCORES_SQL = (
    f"WITH {LOG_ROWS_CTE}, {sql_scores_cte('log_rows')} SELECT * FROM scores"
)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's user count and average events and purchases per user.

    The four segments are high-value active users, churn-risk users, other buyers and browse-only users.
    """
    return rfm.summarize_segments(rfm_user_scores(spark, data_dir))


RFM_SEGMENTS_SQL = (
    f"WITH {LOG_ROWS_CTE}, {sql_scores_cte('log_rows')} {SEGMENT_SUMMARY_SELECT}"
)


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segment transitions between snapshots of the window's first five days and all nine days.

    Each snapshot is scored independently. Users absent from the earlier snapshot have the source segment ``new``.
    """
    return rfm.segment_migration(
        log_rows(spark, data_dir),
        get_business_window(spark).last_day - SNAPSHOT_AGE_DAYS,
    )


RFM_SEGMENT_MIGRATION_SQL = f"""
WITH {LOG_ROWS_CTE}, early_rows AS (SELECT * FROM log_rows WHERE ts < 1511971200),
{sql_scores_cte("early_rows", "early")}, {sql_scores_cte("log_rows", "late")}
SELECT coalesce(early.segment, 'new') AS from_segment, late.segment AS to_segment, count(*) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY early.segment) AS share
FROM late LEFT JOIN early USING (user_id) GROUP BY early.segment, late.segment"""


def segment_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's top ten categories by user reach, with their lift over all users.

    A lift above 1 means the category is over-represented in the segment, making it a candidate for promotion.
    """
    return rfm.segment_affinity(log_rows(spark, data_dir))


SEGMENT_CATEGORY_AFFINITY_SQL = f"""
WITH {LOG_ROWS_CTE}, {sql_scores_cte("log_rows")},
visits AS (
    SELECT DISTINCT user_id, category_id FROM log_rows SEMI JOIN scores USING (user_id) WHERE category_id IS NOT NULL),
shop AS (SELECT category_id, count(*) / (SELECT count(*) FROM scores) AS shop_reach FROM visits GROUP BY ALL),
sizes AS (SELECT segment, count(*) AS size FROM scores GROUP BY segment),
reached AS (SELECT segment, category_id, count(*) AS users FROM visits JOIN scores USING (user_id) GROUP BY ALL)
SELECT segment, row_number() OVER (PARTITION BY segment ORDER BY users DESC, category_id)::INT AS place,
    category_id, users, users / size AS reach, reach / shop_reach AS lift
FROM reached JOIN sizes USING (segment) JOIN shop USING (category_id) QUALIFY place <= 10"""
