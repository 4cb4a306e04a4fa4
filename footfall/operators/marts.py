"""Data marts for the funnel, daily overview and category conversion.

Distinct user counts are exact. Spark first groups by the mart key and user, so low-cardinality keys
(four behaviours, nine days) do not limit the aggregation to four or nine tasks.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.calendar import day_label, day_number
from footfall.functions.events import is_behavior, count_events, count_behaviors
from footfall.operators.cleansing import deduplicate
from footfall.operators.ranking import global_aggregate, top_n
from footfall.schema import BEHAVIORS
from footfall.sources.scratch import materialize


def funnel(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """Count events (``cnt``) and distinct ``users`` per behaviour, including unknown and null behaviours."""
    return rows.groupBy("behavior").agg(
        count_events(weight=weight).alias("cnt"),
        F.count_distinct("user_id").alias("users"),
    )


def _count_users_with(behavior: str) -> Column:
    return count_events(is_behavior(behavior), weight="users")


def with_user_rate(funnel_mart: DataFrame) -> DataFrame:
    """Add ``user_rate``, the ratio of each behaviour's users to users with a page view.

    Funnel steps are counted independently. A buyer may have no page views, so the rate can exceed 1.
    """
    steps = materialize(funnel_mart, "funnel")
    return steps.withColumn(
        "user_rate",
        F.try_divide(F.col("users"), global_aggregate(steps, _count_users_with("pv"))),
    )


def overall_conversion(funnel_mart: DataFrame) -> DataFrame:
    """Return one row with the view, cart and purchase user counts and the view-to-purchase conversion rate."""
    user_counts = funnel_mart.agg(
        *(
            _count_users_with(step).alias(f"{step}_users")
            for step in ("pv", "cart", "buy")
        )
    )
    return user_counts.withColumn("pv_to_buy", F.try_divide("buy_users", "pv_users"))


def daily_mart(detail: DataFrame) -> DataFrame:
    """Count active users (``dau``) and events of each behaviour per stored ``dt``."""
    return detail.groupBy("dt").agg(
        F.count_distinct("user_id").alias("dau"), *count_behaviors()
    )


def daily_overview(rows: DataFrame) -> DataFrame:
    """Count active users (``dau``), ``events`` and ``buys`` per business day."""
    by_day = rows.groupBy(day_number().alias("day")).agg(
        F.count_distinct("user_id").alias("dau"),
        F.count("*").alias("events"),
        F.count_if(is_behavior("buy")).alias("buys"),
    )
    return by_day.select(day_label().alias("dt"), "dau", "events", "buys")


def with_conversion_rate(categories: DataFrame) -> DataFrame:
    """Add ``cvr``, the ratio of ``buy`` to ``pv``, rounded to six decimal places."""
    return categories.withColumn("cvr", F.round(F.try_divide("buy", "pv"), 6))


def category_mart(detail: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute traffic (``pv``), purchases (``buy``) and conversion rate (``cvr``) per category, including null.

    Despite its name, ``pv`` counts every event with a non-null behaviour, not only page views.
    """
    events = detail.filter(F.col("behavior").isNotNull())
    return with_conversion_rate(
        events.groupBy("category_id").agg(
            count_events(weight=weight).alias("pv"),
            count_events(is_behavior("buy"), weight).alias("buy"),
        )
    )


def meets_min_share(part: Column, total: Column, min_share: Fraction) -> Column:
    """Check that ``part`` is at least ``min_share`` of ``total``, using integers to stay exact at the boundary."""
    return part * min_share.denominator >= total * min_share.numerator


def best_categories(
    mart: DataFrame,
    limit: int = 20,
    min_share: Fraction = Fraction(1, 1000),
    min_events: int = 0,
) -> DataFrame:
    """Return the top non-null categories by conversion rate, with their rank in ``place``.

    A category needs ``min_share`` of the traffic and ``min_events``, so that tiny samples cannot top the ranking.
    """
    categories = materialize(
        mart.filter(F.col("category_id").isNotNull()), "categories"
    )
    high_traffic = categories.filter(
        meets_min_share(
            F.col("pv"), global_aggregate(categories, F.sum("pv")), min_share
        )
    )
    return top_n(
        high_traffic.filter(F.col("pv") >= min_events),
        limit,
        [F.desc("cvr"), "category_id"],
    )


def _build_user_cube(events: DataFrame) -> DataFrame:
    """Count each user's events of each behaviour, cubed by ``day`` and category. Null marks a rolled-up dimension."""
    user_counts = events.groupBy(
        "user_id", day_number().alias("day"), "category_id"
    ).agg(*count_behaviors())
    for dimension in ("day", "category_id"):
        user_counts = user_counts.withColumn(
            dimension, F.explode(F.array(dimension, F.lit(None)))
        )
    return user_counts.groupBy("user_id", "day", "category_id").agg(
        *(F.sum(name).alias(name) for name in BEHAVIORS)
    )


def day_category_cube(rows: DataFrame) -> DataFrame:
    """Build a cube of exact distinct ``events`` and ``users`` by day, category and behaviour.

    Null marks a rolled-up dimension. The cube is built per user first, which makes distinct user counts additive.
    """
    user_cube = _build_user_cube(deduplicate(rows))
    counts = {name: F.col(name) for name in BEHAVIORS} | {
        None: sum(F.col(name) for name in BEHAVIORS)
    }
    metrics = (
        F.struct(
            F.lit(name).alias("behavior"),
            F.sum(count).alias("events"),
            F.count_if(count > 0).alias("users"),
        )
        for name, count in counts.items()
    )
    cube = user_cube.groupBy("day", "category_id").agg(
        F.array(*metrics).alias("figures")
    )
    return cube.select(
        day_label().alias("dt"), "category_id", F.inline("figures")
    ).filter(F.col("events") > 0)
