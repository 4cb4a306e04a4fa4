"""Queries for user sessions and view-to-purchase journeys."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.calendar import local_date
from footfall.operators import journeys, visits
from footfall.queries.inputs import (
    CATEGORIZED_EVENTS_CTE,
    EVENT_ORDER,
    EVENTS_CTE,
    load_categorized_events,
    load_events,
    load_valid_rows,
)
from footfall.sources.scratch import new_scratch_path
from footfall.sources.sinks import by_day, write_table
from footfall.window import get_business_window

SESSIONS_CTE = f"""visits AS (
    SELECT *, (1 + count(*) FILTER (pause > 1800) OVER timeline)::INT AS session_no,
        row_number() OVER timeline AS step
    FROM (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY {EVENT_ORDER}) AS pause FROM events)
    WINDOW timeline AS (PARTITION BY user_id ORDER BY {EVENT_ORDER}))"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events and write one summary row per session, partitioned by start date.

    A session ends after more than 30 minutes of inactivity and can span midnight.
    """
    sessions = visits.summarize_visits(load_valid_rows(spark, data_dir)).withColumn(
        "dt", local_date("start_ts")
    )
    return write_table(
        by_day(sessions), new_scratch_path(spark, "sessions"), ["dt"]
    ).drop("dt")


USER_SESSIONS_SQL = f"""
WITH {EVENTS_CTE}, {SESSIONS_CTE}
SELECT user_id, session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
    count(DISTINCT item_id) AS items, count(*) FILTER (behavior = 'buy') AS buys,
    arg_min(item_id, step) AS entry_item_id, arg_max(item_id, step) AS exit_item_id
FROM visits GROUP BY user_id, session_no"""


def behavior_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitions between behaviours within a session, including session start and end.

    Each transition has a count, a probability conditional on the source step, and the mean time between the steps.
    """
    return visits.behavior_flow(load_valid_rows(spark, data_dir))


BEHAVIOR_TRANSITIONS_SQL = f"""
WITH {EVENTS_CTE}, {SESSIONS_CTE},
steps AS (
    SELECT behavior AS from_step, lead(behavior, 1, 'end') OVER visit AS to_step, lead(ts) OVER visit - ts AS gap
    FROM visits WINDOW visit AS (PARTITION BY user_id, session_no ORDER BY step)
    UNION ALL SELECT 'start', arg_min(behavior, step), NULL FROM visits GROUP BY user_id, session_no)
SELECT from_step, to_step, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_step) AS probability, avg(gap) AS avg_gap_s
FROM steps GROUP BY from_step, to_step"""


def ordered_item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an ordered funnel per category: view, then cart or favourite, then purchase of the same item.

    A journey starts at a user's first view of an item. ``direct`` counts those that convert without the middle step.
    """
    return journeys.ordered_funnel(load_categorized_events(spark, data_dir))


ORDERED_ITEM_FUNNEL_SQL = f"""
WITH {CATEGORIZED_EVENTS_CTE},
starts AS (
    SELECT user_id, item_id, min(ts) AS start_ts, arg_min(category_id, ts) AS category
    FROM events WHERE behavior = 'pv' GROUP BY ALL),
intents AS (
    SELECT starts.*, min(ts) FILTER (behavior IN ('cart', 'fav') AND ts >= start_ts) AS intent_ts
    FROM starts JOIN events USING (user_id, item_id) GROUP BY ALL),
journeys AS (
    SELECT intents.*, count(*) FILTER (behavior = 'buy' AND ts >= intent_ts) > 0 AS done,
        count(*) FILTER (behavior = 'buy' AND ts >= start_ts) > 0 AS bought
    FROM intents JOIN events USING (user_id, item_id) GROUP BY ALL)
SELECT category AS category_id, count(*) AS viewed, count(intent_ts) AS intended,
    count(*) FILTER (done) AS completed, count(*) FILTER (bought AND NOT done) AS direct
FROM journeys GROUP BY category"""


def purchase_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the user's last view, cart or favourite of that item.

    The lags from the first and last touch measure the time to purchase.
    """
    return journeys.attribute_purchases(load_events(spark, data_dir))


PURCHASE_LAST_TOUCH_SQL = f"""
WITH {EVENTS_CTE}
SELECT buy.user_id, buy.item_id, buy.ts AS buy_ts, count(touch.ts) AS touches,
    last(touch.behavior ORDER BY touch.ts, list_position(['pv', 'fav', 'cart'], touch.behavior)) AS last_touch,
    min(buy.ts - touch.ts) AS last_lag_s, max(buy.ts - touch.ts) AS first_lag_s
FROM events AS buy LEFT JOIN events AS touch
    ON touch.user_id = buy.user_id AND touch.item_id = buy.item_id
    AND touch.ts <= buy.ts AND touch.behavior <> 'buy'
WHERE buy.behavior = 'buy' GROUP BY ALL"""


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 24-hour cart abandonment rate and the median time to purchase for converted carts, per category.

    Only a user's first cart event for an item counts, and only if at least 24 hours of the business window remain.
    """
    return journeys.abandonment(
        load_categorized_events(spark, data_dir), get_business_window(spark)
    )


FIRST_CARTS_CTE = """first_carts AS (
    SELECT carts.*, min(ts - cart_ts) FILTER (behavior = 'buy' AND ts - cart_ts BETWEEN 0 AND 86400) AS delay
    FROM (
        SELECT user_id, item_id, min(ts) AS cart_ts, arg_min(category_id, ts) AS category
        FROM events WHERE behavior = 'cart' GROUP BY ALL) AS carts
    JOIN events USING (user_id, item_id) GROUP BY ALL)"""

CART_ABANDONMENT_SQL = f"""
WITH {CATEGORIZED_EVENTS_CTE}, {FIRST_CARTS_CTE}
SELECT category AS category_id, count(*) AS carts, carts - count(delay) AS abandoned,
    abandoned / carts AS abandon_rate, median(delay) AS median_delay_s
FROM first_carts WHERE cart_ts <= 1512230399 GROUP BY category"""


def repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repeat purchase rate and mean days between purchases, per category and overall.

    A repeat buyer has purchases on at least two distinct days. The row with a null category holds the overall metrics.
    """
    return journeys.repurchases(load_categorized_events(spark, data_dir))


REPEAT_PURCHASE_SQL = f"""
WITH {CATEGORIZED_EVENTS_CTE},
purchase_days AS (
    SELECT category_id, user_id, day FROM events WHERE behavior = 'buy'
    UNION SELECT NULL, user_id, day FROM events WHERE behavior = 'buy'),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY category_id, user_id ORDER BY day) AS gap FROM purchase_days)
SELECT category_id, count(DISTINCT user_id) AS buyers, count(DISTINCT user_id) FILTER (gap > 0) AS repeat_buyers,
    repeat_buyers / buyers AS repeat_rate, avg(gap) AS avg_gap_days
FROM gaps GROUP BY category_id"""
