"""Forecast next-day views per category and hour.

Hourly views per category are too sparse to model directly. The forecast is therefore the product of three
more stable estimates: total views for the day type (weekday or weekend), the category's share and the hour's share.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.calendar import day_number, local_hour
from footfall.functions.events import is_behavior, count_events
from footfall.operators.audience import is_weekend
from footfall.operators.ranking import global_aggregate
from footfall.sources.scratch import materialize

# Exponential decay half-lives, in days. Shares drift slowly, while the overall level changes quickly.
_SHARE_HALF_LIFE = 7
_LEVEL_HALF_LIFE = 1.5

# Weight of a weekday when estimating the level of a weekend day, and vice versa.
_OTHER_DAY_TYPE_WEIGHT = 0.01


def _recency_weight(target_day: int, half_life: float) -> Column:
    return F.pow(F.lit(0.5), (target_day - F.col("day")) / half_life)


def _estimate_shares(history: DataFrame, group_col: str, target_day: int) -> DataFrame:
    weighted_views = F.sum(
        F.col("views") * _recency_weight(target_day, _SHARE_HALF_LIFE)
    )
    group_totals = history.groupBy(group_col).agg(weighted_views.alias("part"))
    return group_totals.select(
        group_col,
        (F.col("part") / global_aggregate(history, weighted_views)).alias("share"),
    )


def _estimate_level(history: DataFrame, target_day: int) -> Column:
    same_type = is_weekend(F.col("day")) == is_weekend(F.lit(target_day))
    weight = _recency_weight(target_day, _LEVEL_HALF_LIFE) * F.when(
        same_type, 1.0
    ).otherwise(_OTHER_DAY_TYPE_WEIGHT)
    daily_views = history.groupBy("day").agg(F.sum("views").alias("views"))
    return global_aggregate(daily_views, F.sum(weight * F.col("views")) / F.sum(weight))


def forecast_views(history: DataFrame, target_day: int) -> DataFrame:
    """Forecast each category's hourly views on ``target_day`` from past ``views`` per category, day and hour."""
    share_map = F.map_from_entries(F.collect_list(F.struct("hour_of_day", "share")))
    hour_shares = global_aggregate(
        _estimate_shares(history, "hour_of_day", target_day), share_map
    )
    hour_share = F.coalesce(
        F.try_element_at(hour_shares, F.col("hour_of_day")), F.lit(0.0)
    )
    forecast = F.round(
        _estimate_level(history, target_day) * F.col("share") * hour_share, 6
    )
    return (
        _estimate_shares(history, "category_id", target_day)
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select("category_id", "hour_of_day", forecast.alias("forecast"))
    )


def backtest(events: DataFrame, target_day: int) -> DataFrame:
    """Return the forecast for ``target_day`` alongside the ``actual`` and ``previous_day`` view counts."""
    keys = ["category_id", "hour_of_day"]
    hourly = events.filter(is_behavior("pv")).withColumns(
        {"day": day_number(), "hour_of_day": local_hour()}
    )
    hourly = materialize(
        hourly.groupBy(*keys, "day").agg(F.count("*").alias("views")), "hourly-views"
    )
    actuals = hourly.groupBy(*keys).agg(
        count_events(F.col("day") == target_day, "views").alias("actual"),
        count_events(F.col("day") == target_day - 1, "views").alias("previous_day"),
    )
    forecasts = forecast_views(hourly.filter(F.col("day") < target_day), target_day)
    return (
        forecasts.join(actuals, keys, "left")
        .fillna(0)
        .select(*actuals.columns, "forecast")
    )
