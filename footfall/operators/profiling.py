"""Profile data quality issues in the raw layer and measure the impact of cleaning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.calendar import day_label, day_number, is_in_date_range
from footfall.functions.events import (
    has_illegal_behavior,
    has_illegal_ts,
    is_behavior,
    count_events,
)
from footfall.operators.cleansing import filter_to_window
from footfall.operators.parsing import first_validation_error, split_strictly
from footfall.operators.ranking import global_aggregate
from footfall.schema import EVENT_COLUMNS, EVENT_KEY
from footfall.sources.scratch import materialize
from footfall.window import BusinessWindow


def _cell(position: int, name: str) -> Column:
    """Wrap a column's value in a common struct for unpivoting. Numbers stay numeric so that ties sort numerically."""
    rules = {"behavior": has_illegal_behavior(), "ts": has_illegal_ts()}
    number, text = (
        (F.lit(None), F.col(name)) if name == "behavior" else (F.col(name), F.lit(None))
    )
    return F.struct(
        F.lit(position).alias("position"),
        number.cast("bigint").alias("number"),
        text.cast("string").alias("text"),
        rules.get(name, F.col(name).isNull()).alias("illegal"),
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Compute each event column's null, exact distinct and invalid counts and most frequent value in one scan."""
    unpivoted = raw_df.select(
        F.inline(F.array(*(_cell(*column) for column in enumerate(EVENT_COLUMNS))))
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()
    is_not_null = F.col("number").isNotNull() | F.col("text").isNotNull()
    most_frequent = F.min(
        F.when(is_not_null, F.struct(-F.col("count"), "number", "text"))
    )
    profile = value_counts.groupBy("position").agg(
        F.sum("count").alias("row_count"),
        count_events(~is_not_null, "count").alias("null_count"),
        F.count_if(is_not_null).alias("distinct_count"),
        count_events(F.col("illegal"), "count").alias("illegal_count"),
        F.coalesce(most_frequent["number"].cast("string"), most_frequent["text"]).alias(
            "top_value"
        ),
        F.max(F.when(is_not_null, F.col("count"))).alias("top_count"),
    )
    column_names = raw_df.sparkSession.tvf.posexplode(F.lit(list(EVENT_COLUMNS))).toDF(
        "position", "column_name"
    )
    return column_names.join(profile, "position", "left").drop("position").fillna(0)


def find_duplicate_keys(df: DataFrame) -> DataFrame:
    """Return duplicate event keys with their ``copies``, distinct ``categories`` and the category deduplication keeps."""
    by_category = df.groupBy(*EVENT_KEY, "category_id").count()
    return (
        by_category.groupBy(*EVENT_KEY)
        .agg(
            F.sum("count").alias("copies"),
            F.count("category_id").alias("categories"),
            F.min("category_id").alias("kept_category_id"),
        )
        .filter(F.col("copies") > 1)
    )


def dirty_dates(raw_df: DataFrame, window: BusinessWindow) -> DataFrame:
    """Count rows outside the business window by ``side`` and date, and append a ``total`` row.

    ``lost_users`` counts users that cleaning drops entirely because they have no rows inside the window.
    """
    side = (
        F.when(window.holds_ts(), "inside")
        .when(is_in_date_range() & (F.col("ts") < window.start_ts), "before")
        .when(is_in_date_range(), "after")
        .otherwise("undated")
    )
    is_in_window = F.col("side") == "inside"
    # Pre-aggregate each user to one row per out-of-window date and one for the window, regardless of event volume.
    user_dates = raw_df.groupBy(
        "user_id",
        side.alias("side"),
        F.when(~window.holds_ts(), day_number()).alias("day"),
    ).count()
    has_rows_in_window = F.bool_or(is_in_window).over(Window.partitionBy("user_id"))
    out_of_window = materialize(
        user_dates.withColumn("lost", ~has_rows_in_window).filter(~is_in_window),
        "dirty-dates",
    )
    metrics = [
        count_events(weight="count").alias("cnt"),
        F.count_distinct("day").alias("dates"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(F.col("lost"), F.col("user_id"))).alias("lost_users"),
    ]
    by_date = out_of_window.groupBy("side", day_label().alias("dt")).agg(*metrics)
    total = out_of_window.agg(*metrics).withColumn("side", F.lit("total"))
    share = F.try_divide(F.col("cnt"), global_aggregate(raw_df, F.count("*")))
    return by_date.unionByName(total, allowMissingColumns=True).withColumn(
        "share", share
    )


def summarize_cleaning_losses(lines: DataFrame, window: BusinessWindow) -> DataFrame:
    """Count each file's lines by ``outcome``: either kept or the cleaning rule that drops them.

    Deduplication applies across files and keeps the line with the smallest ``line_id`` for each event.
    """
    window_errors = {
        "before_window": F.col("ts") < window.start_ts,
        "after_window": F.col("ts") > window.end_ts,
    }
    validated_df = split_strictly(lines).withColumn(
        "outcome", first_validation_error(window_errors, otherwise="duplicate")
    )
    # Count every valid line as a duplicate, then reclassify one line per event as "kept".
    # This uses two aggregations to avoid ranking all duplicates of an event in a single task.
    kept_counts = (
        validated_df.filter(F.col("outcome") == "duplicate")
        .groupBy(*EVENT_KEY)
        .agg(F.min_by("file_name", "line_id").alias("file_name"))
        .groupBy("file_name")
        .count()
    )
    adjustments = F.create_map(
        F.lit("kept"), F.col("count"), F.lit("duplicate"), -F.col("count")
    )
    outcomes = (
        validated_df.groupBy("file_name", "outcome")
        .count()
        .unionByName(
            kept_counts.select(
                "file_name", F.explode(adjustments).alias("outcome", "count")
            )
        )
        .groupBy("file_name", "outcome")
        .agg(F.sum("count").alias("line_count"))
        .filter(F.col("line_count") > 0)
    )
    file_line_count = F.sum("line_count").over(Window.partitionBy("file_name"))
    return outcomes.withColumn("share", F.col("line_count") / file_line_count)


def completeness_by_load(feed: DataFrame, window: BusinessWindow) -> DataFrame:
    """Compute first-seen events (``new_events``) and cumulative completeness per business day and load."""
    events = (
        filter_to_window(feed, window)
        .groupBy(*EVENT_KEY)
        .agg(F.min(F.col("load_dt").cast("date")).alias("load"))
    )
    loads = events.groupBy(window.dt_of().alias("dt"), "load").agg(
        F.count("*").alias("new_events")
    )
    day_window = Window.partitionBy("dt")
    cumulative_events = F.sum("new_events").over(day_window.orderBy("load"))
    return loads.select(
        "dt",
        F.col("load").cast("string").alias("load_dt"),
        "new_events",
        cumulative_events.alias("known_events"),
        (cumulative_events / F.sum("new_events").over(day_window)).alias(
            "completeness"
        ),
    )


def compare_day_boundaries(df: DataFrame) -> DataFrame:
    """Compare daily events, active users and purchases between the business time zone and UTC."""
    day_by_timezone = F.create_map(
        F.lit("local"), day_number(), F.lit("utc"), day_number(offset_s=0)
    )
    daily_metrics = (
        df.select("user_id", "behavior", F.explode(day_by_timezone).alias("cut", "day"))
        .groupBy("cut", "day")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_id").alias("dau"),
            F.count_if(is_behavior("buy")).alias("buys"),
        )
    )
    return daily_metrics.groupBy(day_label().alias("dt")).agg(
        *(
            count_events(F.col("cut") == timezone, metric).alias(f"{metric}_{timezone}")
            for metric in ("events", "dau", "buys")
            for timezone in ("local", "utc")
        )
    )
