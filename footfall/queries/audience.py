"""Queries on user activity, retention and bot traffic."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import audience
from footfall.queries.inputs import (
    BUSINESS_DAYS_CTE,
    EVENTS_CTE,
    load_events,
    load_valid_rows,
)
from footfall.window import get_business_window


def active_user_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return DAU, trailing 7-day WAU, new, lost and cumulative users, and stickiness for each day.

    Lost users were active on the previous day but not on the current one. Stickiness is DAU / WAU.
    """
    return audience.activity_trend(
        load_valid_rows(spark, data_dir), get_business_window(spark)
    )


ACTIVE_USER_TREND_SQL = f"""
WITH {EVENTS_CTE}, {BUSINESS_DAYS_CTE},
known AS (
    SELECT today.day, user_id, today.day - min(events.day) AS age, today.day - max(events.day) AS idle
    FROM business_days AS today LEFT JOIN events ON events.day <= today.day GROUP BY today.day, user_id)
SELECT day::VARCHAR AS dt, count(*) FILTER (idle = 0) AS dau, count(*) FILTER (age = 0) AS new_users,
    count(*) FILTER (idle = 1) AS lost_users, count(*) FILTER (idle < 7) AS wau, count(user_id) AS total_users,
    dau / nullif(wau, 0) AS stickiness
FROM known GROUP BY day"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retained users and buyers for each first-seen cohort and day offset.

    Comparing cohorts at the same offset shows whether newer users are retained as well as earlier ones.
    """
    return audience.cohort_retention(
        load_valid_rows(spark, data_dir), get_business_window(spark)
    )


RETENTION_COHORTS_SQL = f"""
WITH {EVENTS_CTE}, {BUSINESS_DAYS_CTE}, users AS (SELECT user_id, min(day) AS cohort FROM events GROUP BY user_id)
SELECT cohort::VARCHAR AS cohort_dt, (today.day - cohort)::INT AS day_offset,
    count(DISTINCT users.user_id) AS cohort_users, count(DISTINCT events.user_id) AS active_users,
    count(DISTINCT events.user_id) FILTER (behavior = 'buy') AS buyers, active_users / cohort_users AS retention
FROM users JOIN business_days AS today ON today.day >= cohort
    LEFT JOIN events ON events.user_id = users.user_id AND events.day = today.day
GROUP BY cohort, today.day"""


def behavior_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users by their combination of behaviours, which the funnel's independent counts do not show.

    For example, this shows how many users buy without ever adding to the cart.
    """
    return audience.count_behavior_combinations(load_events(spark, data_dir))


BEHAVIOR_OVERLAP_SQL = f"""
WITH {EVENTS_CTE},
shown AS (
    SELECT bool_or(behavior = 'pv') AS has_pv, bool_or(behavior = 'cart') AS has_cart,
        bool_or(behavior = 'fav') AS has_fav, bool_or(behavior = 'buy') AS has_buy, count(*) AS size
    FROM events GROUP BY user_id)
SELECT has_pv, has_cart, has_fav, has_buy, count(*) AS users, sum(size)::BIGINT AS events,
    count(*) / (SELECT count(*) FROM shown) AS user_share
FROM shown GROUP BY ALL"""


def hourly_weekend_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday traffic for each local hour and behaviour.

    Both are daily averages, so unequal numbers of weekend days and weekdays in the window do not bias the ratio.
    """
    return audience.weekend_uplift(
        load_events(spark, data_dir), get_business_window(spark)
    )


HOURLY_WEEKEND_UPLIFT_SQL = f"""
WITH {EVENTS_CTE},
grid AS (SELECT n::INT AS hour_of_day, unnest(['pv', 'cart', 'fav', 'buy']) AS behavior FROM range(24) AS t(n)),
timed AS (SELECT behavior, day, (ts + 28800) % 86400 // 3600 AS hour_of_day FROM events)
SELECT grid.hour_of_day, behavior, count(*) FILTER (isodow(day) < 6) / 5 AS weekday_avg,
    count(*) FILTER (isodow(day) >= 6) / 4 AS weekend_avg, weekend_avg / nullif(weekday_avg, 0) AS uplift_ratio
FROM grid LEFT JOIN timed USING (hour_of_day, behavior) GROUP BY grid.hour_of_day, behavior"""


def crawler_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected bots, which distort the metrics, by event rate and daily volume.

    A user is flagged for at least 30 events in any 60-second window, or at least 1,000 events in a single day.
    """
    return audience.find_suspected_bots(load_valid_rows(spark, data_dir))


CRAWLER_SUSPECTS_SQL = f"""
WITH {EVENTS_CTE},
paced AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, day) AS in_day,
        count(*) OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS in_minute
    FROM events)
SELECT user_id, count(*) AS events, count(*) FILTER (behavior = 'buy') AS buys, max(in_minute) AS peak_minute,
    max(in_day) AS peak_day, count(*) / (SELECT count(*) FROM paced) AS traffic_share
FROM paced GROUP BY user_id HAVING peak_minute >= 30 OR peak_day >= 1000"""


def crawler_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic from suspected bots, and the purchase rate with and without them.

    Bots generate many views and few purchases, so a new bot looks like a drop in conversion.
    """
    return audience.summarise_bot_traffic(load_valid_rows(spark, data_dir))


CRAWLER_IMPACT_SQL = f"""
WITH {EVENTS_CTE}, marked AS (SELECT *, user_id IN (SELECT user_id FROM ({CRAWLER_SUSPECTS_SQL})) AS suspect FROM events)
SELECT day::VARCHAR AS dt, count(*) AS events, count(*) FILTER (behavior = 'buy') AS buys,
    count(DISTINCT user_id) FILTER (suspect) AS suspects, count(*) FILTER (suspect) AS suspect_events,
    buys / count(*) AS buy_rate, avg((behavior = 'buy')::INT) FILTER (NOT suspect) AS clean_buy_rate
FROM marked GROUP BY day"""
