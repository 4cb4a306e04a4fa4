"""Queries for the funnel, the daily overview and category conversion."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import marts
from footfall.plans.loads import split_into_increments, update_category_mart
from footfall.queries.inputs import (
    BEHAVIOR_COUNTS,
    CATEGORIZED_EVENTS_CTE,
    LOG_ROWS_CTE,
    load_categorized_rows,
    load_log_detail,
    log_rows,
    sql_detail_cte,
    sql_rounded_ratio,
)
from footfall.sources.scratch import new_scratch_path
from footfall.sources.sinks import write_table
from footfall.sources.tables import load_table
from footfall.window import get_business_window

FUNNEL_CTE = """funnel AS (
    SELECT behavior, count(*) AS cnt, count(DISTINCT user_id) AS users FROM detail GROUP BY behavior)"""
DAILY_CTE = f"daily AS (SELECT dt, count(DISTINCT user_id) AS dau, {BEHAVIOR_COUNTS} FROM detail GROUP BY dt)"
CATEGORIES_CTE = f"""categories AS (
    SELECT category_id, count(*) AS pv, count(*) FILTER (behavior = 'buy') AS buy,
        {sql_rounded_ratio("buy", "pv", 6)} AS cvr
    FROM detail WHERE behavior IS NOT NULL GROUP BY category_id)"""
BEST_CATEGORIES_CTE = """best_categories AS (
    SELECT row_number() OVER (ORDER BY cvr DESC, category_id)::INT AS place, *
    FROM (SELECT * FROM categories WHERE category_id IS NOT NULL QUALIFY pv * 1000 >= sum(pv) OVER ())
    QUALIFY place <= 20)"""


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the funnel with each behaviour's users as a share of viewing users.

    Events are deduplicated. Unknown behaviours get their own rows so that the counts reconcile with the detail layer.
    """
    funnel = marts.with_user_rate(marts.funnel(load_log_detail(spark, data_dir)))
    return write_table(funnel, new_scratch_path(spark, "funnel"))


FUNNEL_CONVERSION_SQL = f"""
WITH {sql_detail_cte("behavior_log")}, {FUNNEL_CTE}
SELECT *, users / (SELECT nullif(users, 0) FROM funnel WHERE behavior = 'pv') AS user_rate FROM funnel"""


def step_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users viewed, carted and bought, and buyers per viewer.

    The three sets of users are independent; ``ordered_item_funnel`` follows the steps in order.
    """
    return marts.overall_conversion(marts.funnel(log_rows(spark, data_dir)))


STEP_CONVERSION_SQL = f"""
WITH {LOG_ROWS_CTE}
SELECT count(DISTINCT user_id) FILTER (behavior = 'pv') AS pv_users,
    count(DISTINCT user_id) FILTER (behavior = 'cart') AS cart_users,
    count(DISTINCT user_id) FILTER (behavior = 'buy') AS buy_users,
    buy_users / nullif(pv_users, 0) AS pv_to_buy
FROM log_rows"""


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users, events and purchases per business day directly from the raw layer.

    Rows are not deduplicated, which makes this a cheap preview before the detail layer is built.
    """
    return marts.daily_overview(log_rows(spark, data_dir))


DAILY_METRICS_SQL = f"""
WITH {LOG_ROWS_CTE}
SELECT day::VARCHAR AS dt, count(DISTINCT user_id) AS dau, count(*) AS events,
    count(*) FILTER (behavior = 'buy') AS buys
FROM log_rows GROUP BY day"""


def daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users and cleansed events of each behaviour per business day.

    The warehouse publishes these metrics as ``ads_daily``.
    """
    return marts.daily_mart(load_log_detail(spark, data_dir))


DAILY_MART_SQL = (
    f"WITH {sql_detail_cte('behavior_log')}, {DAILY_CTE} SELECT * FROM daily"
)


def category_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, purchases and conversion rate per category.

    The warehouse publishes these metrics as ``ads_category_top``. ``pv`` counts all events, not just page views.
    """
    return marts.category_mart(load_log_detail(spark, data_dir))


CATEGORY_MART_SQL = (
    f"WITH {sql_detail_cte('behavior_log')}, {CATEGORIES_CTE} SELECT * FROM categories"
)


def category_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 categories by conversion rate among those with at least 0.1% of the traffic.

    Conversion rate is purchases per event. The threshold keeps small categories from ranking highly by chance.
    """
    return marts.best_categories(category_mart(spark, data_dir))


CATEGORY_TOP_SQL = f"""
WITH {sql_detail_cte("behavior_log")}, {CATEGORIES_CTE}, {BEST_CATEGORIES_CTE} SELECT * FROM best_categories"""


def category_mart_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a stored category mart from the feed's loads in three increments.

    The result matches a full rebuild, even with late-arriving and redelivered events, without rereading earlier loads.
    """
    mart_root = new_scratch_path(spark, "category-mart")
    for increment in split_into_increments(
        load_table(spark, data_dir, "behavior_feed"), "load_dt", 3
    ):
        mart = update_category_mart(increment, mart_root, get_business_window(spark))
    return mart


CATEGORY_MART_INCREMENTAL_SQL = (
    f"WITH {sql_detail_cte('behavior_feed')}, {CATEGORIES_CTE} SELECT * FROM categories"
)


def category_day_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a cube of event counts and exact distinct user counts by day, category and behaviour.

    A null dimension marks a rollup over all its values. Distinct user counts are not additive,
    so every grouping level must be stored for dashboards.
    """
    cube = marts.day_category_cube(load_categorized_rows(spark, data_dir))
    return write_table(cube, new_scratch_path(spark, "cube"))


CATEGORY_DAY_CUBE_SQL = f"""
WITH {CATEGORIZED_EVENTS_CTE}
SELECT day::VARCHAR AS dt, category_id, behavior, count(*) AS events, count(DISTINCT user_id) AS users
FROM events GROUP BY CUBE (day, category_id, behavior) HAVING count(*) > 0"""
