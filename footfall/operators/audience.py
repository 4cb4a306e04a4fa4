"""Audience metrics: activity trends, cohort retention, weekly seasonality and bot detection.

Each user's events are pre-aggregated per day, hour or second before any window function runs. Window partition
size is therefore bounded by the time range, even under heavy skew such as a bot producing a third of the log.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.calendar import (
    HOUR_S,
    day_label,
    day_number,
    local_hour,
    period_start,
)
from footfall.functions.events import is_behavior, count_events
from footfall.operators.ranking import global_aggregate
from footfall.schema import BEHAVIORS, EVENT_KEY
from footfall.sources.scratch import materialize
from footfall.window import BusinessWindow

WEEK_DAYS = 7
_SATURDAY = 5
_MINUTE_S = 60

# Event rates that are implausible for a human shopper: per 60-second window and per day.
BOT_EVENTS_PER_MINUTE = 30
BOT_EVENTS_PER_DAY = 1000


def is_weekend(day: Column) -> Column:
    """Return whether a day number is a Saturday or a Sunday."""
    return F.weekday(F.date_from_unix_date(day)) >= _SATURDAY


def activity_trend(rows: DataFrame, window: BusinessWindow) -> DataFrame:
    """Compute DAU, new and lost users, trailing WAU, cumulative users and stickiness for each day in the window."""
    user_days = rows.select("user_id", day_number().alias("active_day")).distinct()
    user_window = Window.partitionBy("user_id").orderBy("active_day")
    # An interval runs from one active day until the user's next, so once seen, a user is in exactly one on any day.
    intervals = user_days.select(
        "active_day",
        F.lag("active_day").over(user_window).isNull().alias("is_first"),
        (F.lead("active_day", default=window.last_day + 1).over(user_window) - 1).alias(
            "until"
        ),
    )
    interval_days = (
        intervals.groupBy(*intervals.columns)
        .count()
        .withColumn("day", F.explode(F.sequence("active_day", "until")))
    )
    idle_days = F.col("day") - F.col("active_day")
    counts = interval_days.groupBy("day").agg(
        count_events(idle_days == 0, "count").alias("dau"),
        count_events((idle_days == 0) & F.col("is_first"), "count").alias("new_users"),
        count_events(idle_days == 1, "count").alias("lost_users"),
        count_events(idle_days < WEEK_DAYS, "count").alias("wau"),
        F.sum("count").alias("total_users"),
    )
    date_spine = rows.sparkSession.tvf.explode(
        F.sequence(F.lit(window.first_day), F.lit(window.last_day))
    )
    trend = date_spine.toDF("day").join(counts, "day", "left").fillna(0)
    stickiness = F.try_divide("dau", "wau").alias("stickiness")
    return trend.select(day_label().alias("dt"), *counts.columns[1:], stickiness)


def cohort_retention(rows: DataFrame, window: BusinessWindow) -> DataFrame:
    """Compute active users, buyers and retention per day offset, with cohorts defined by first active day."""
    user_days = rows.groupBy("user_id", day_number().alias("day")).agg(
        F.bool_or(is_behavior("buy")).alias("bought")
    )
    cohort_activity = (
        user_days.withColumn("cohort", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy("cohort", (F.col("day") - F.col("cohort")).alias("day_offset"))
        .agg(
            F.struct(
                F.count("*").alias("users"), F.count_if("bought").alias("buyers")
            ).alias("seen")
        )
    )
    cohorts = cohort_activity.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("day_offset", "seen"))).alias(
            "by_offset"
        )
    )
    offsets = F.explode(F.sequence(F.lit(0), window.last_day - F.col("cohort")))
    offset_counts = F.try_element_at("by_offset", F.col("day_offset"))
    cohort_counts = cohorts.withColumn("day_offset", offsets).select(
        day_label("cohort").alias("cohort_dt"),
        "day_offset",
        F.col("by_offset")[0]["users"].alias("cohort_users"),
        offset_counts["users"].alias("active_users"),
        offset_counts["buyers"].alias("buyers"),
    )
    return cohort_counts.fillna(0).withColumn(
        "retention", F.col("active_users") / F.col("cohort_users")
    )


def count_behavior_combinations(events: DataFrame) -> DataFrame:
    """Count ``users`` and their ``events`` for each observed combination of behaviours."""
    flags = {f"has_{name}": F.bool_or(is_behavior(name)) for name in BEHAVIORS}
    user_flags = events.groupBy("user_id").agg(
        *(flag.alias(name) for name, flag in flags.items()),
        F.count("*").alias("events"),
    )
    combinations = user_flags.groupBy(*flags).agg(
        F.count("*").alias("users"), F.sum("events").alias("events")
    )
    # There are at most 15 combinations, so it is safe to collect them into one row alongside their total.
    collected = combinations.agg(
        F.collect_list(F.struct("*")).alias("rows"), F.sum("users").alias("total")
    )
    return collected.select(F.inline("rows"), "total").select(
        *combinations.columns, (F.col("users") / F.col("total")).alias("user_share")
    )


def weekend_uplift(events: DataFrame, window: BusinessWindow) -> DataFrame:
    """Compute mean events per weekday and per weekend day, and their ratio, by local hour and behaviour."""
    on_weekend = is_weekend(day_number())
    num_weekend_days = sum(date.weekday() >= _SATURDAY for date in window.dates)
    num_weekdays = len(window.dates) - num_weekend_days
    means = events.groupBy(local_hour().alias("hour_of_day"), "behavior").agg(
        F.try_divide(F.count_if(~on_weekend), F.lit(num_weekdays)).alias("weekday_avg"),
        F.try_divide(F.count_if(on_weekend), F.lit(num_weekend_days)).alias(
            "weekend_avg"
        ),
    )
    grid = (
        events.sparkSession.tvf.explode(F.sequence(F.lit(0), F.lit(23)))
        .toDF("hour_of_day")
        .withColumn("behavior", F.explode(F.lit(list(BEHAVIORS))))
    )
    filled_means = grid.join(means, ["hour_of_day", "behavior"], "left").fillna(0)
    return filled_means.withColumn(
        "uplift_ratio", F.try_divide("weekend_avg", "weekday_avg")
    )


def _rolling_minute_counts(events: DataFrame) -> DataFrame:
    """Count ``events`` and ``buys`` per user and second, plus ``in_minute``: events in the 60 seconds starting then."""
    per_second = events.groupBy("user_id", "ts").agg(
        F.count("*").alias("events"), F.count_if(is_behavior("buy")).alias("buys")
    )
    # Replicate each hour's first minute into the previous hour's partition, for frames that cross the boundary.
    hour_buckets = F.array_distinct(
        F.array(
            *(
                period_start(F.col("ts") - offset, HOUR_S)
                for offset in (0, _MINUTE_S - 1)
            )
        )
    )
    minute_window = (
        Window.partitionBy("user_id", "hour")
        .orderBy("ts")
        .rangeBetween(0, _MINUTE_S - 1)
    )
    rolling_counts = per_second.withColumn("hour", F.explode(hour_buckets)).withColumn(
        "in_minute", F.sum("events").over(minute_window)
    )
    return rolling_counts.filter(F.col("ts") < F.col("hour") + HOUR_S).drop("hour")


def _daily_event_rates(rows: DataFrame) -> DataFrame:
    """Compute distinct ``events`` and ``buys``, and the peak 60-second event count, per user and ``day``."""
    rolling_counts = _rolling_minute_counts(rows.select(*EVENT_KEY).distinct())
    return rolling_counts.groupBy("user_id", day_number().alias("day")).agg(
        F.sum("events").alias("events"),
        F.sum("buys").alias("buys"),
        F.max("in_minute").alias("in_minute"),
    )


def user_pace(rows: DataFrame) -> DataFrame:
    """Compute each user's distinct ``events`` and ``buys``, and peak event counts per 60 seconds and per day."""
    by_user = _daily_event_rates(rows).groupBy("user_id")
    return by_user.agg(
        F.sum("events").alias("events"),
        F.sum("buys").alias("buys"),
        F.max("in_minute").alias("peak_minute"),
        F.max("events").alias("peak_day"),
    )


def find_suspected_bots(
    rows: DataFrame,
    minute_threshold: int = BOT_EVENTS_PER_MINUTE,
    day_threshold: int = BOT_EVENTS_PER_DAY,
) -> DataFrame:
    """Return users whose event rate reaches either threshold, with their ``traffic_share`` of all events."""
    user_rates = materialize(user_pace(rows), "user-pace")
    suspected_bots = user_rates.filter(
        (F.col("peak_minute") >= minute_threshold)
        | (F.col("peak_day") >= day_threshold)
    )
    return suspected_bots.withColumn(
        "traffic_share", F.col("events") / global_aggregate(user_rates, F.sum("events"))
    )


def summarise_bot_traffic(
    rows: DataFrame,
    minute_threshold: int = BOT_EVENTS_PER_MINUTE,
    day_threshold: int = BOT_EVENTS_PER_DAY,
) -> DataFrame:
    """Compute daily ``events`` and ``buys``, suspected bot traffic, and the buy rate with and without that traffic.

    Users are flagged by the same criteria as in ``find_suspected_bots``.
    """
    reaches_threshold = (F.col("in_minute") >= minute_threshold) | (
        F.col("events") >= day_threshold
    )
    is_suspect = F.col("suspect")
    user_days = _daily_event_rates(rows).withColumn(
        "suspect", F.bool_or(reaches_threshold).over(Window.partitionBy("user_id"))
    )
    daily_metrics = user_days.groupBy("day").agg(
        F.sum("events").alias("events"),
        F.sum("buys").alias("buys"),
        F.count_if(is_suspect).alias("suspects"),
        count_events(is_suspect, "events").alias("suspect_events"),
        (F.sum("buys") / F.sum("events")).alias("buy_rate"),
        F.try_divide(
            count_events(~is_suspect, "buys"), count_events(~is_suspect, "events")
        ).alias("clean_buy_rate"),
    )
    return daily_metrics.select(day_label().alias("dt"), *daily_metrics.columns[1:])
