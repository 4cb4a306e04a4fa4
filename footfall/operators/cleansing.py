"""Clean raw rows into events: business window filtering, deduplication and the subsets used by analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import has_known_behavior
from footfall.schema import EVENT_COLUMNS, EVENT_KEY
from footfall.window import BusinessWindow


def filter_to_window(raw: DataFrame, window: BusinessWindow) -> DataFrame:
    """Return rows with a timestamp in the business window. Duplicates, null ids and unknown behaviours are kept."""
    return raw.filter(window.holds_ts())


def deduplicate(rows: DataFrame) -> DataFrame:
    """Return one row per event, with the smallest ``category_id`` among its duplicates.

    Uses an aggregation rather than a ranking window: the result does not depend on row order,
    and partial aggregation collapses heavily duplicated events before the shuffle.
    """
    return (
        rows.groupBy(*EVENT_KEY)
        .agg(F.min("category_id").alias("category_id"))
        .select(*EVENT_COLUMNS)
    )


def event_join_condition(left: DataFrame, right: DataFrame) -> list[Column]:
    """Build a null-safe join condition on the event key."""
    return [left[name].eqNullSafe(right[name]) for name in EVENT_KEY]


def first_arrival_aggregates(arrival_col: str) -> list[Column]:
    """Build aggregates for an event's earliest ``arrival_col`` and the smallest ``category_id`` at that arrival."""
    first_arrival = F.min(
        F.struct(arrival_col, F.col("category_id").isNull(), "category_id")
    )
    return [first_arrival[name].alias(name) for name in (arrival_col, "category_id")]


def build_detail(raw: DataFrame, window: BusinessWindow) -> DataFrame:
    """Build the detail layer: deduplicated events in the window, with their business date ``dt``."""
    return deduplicate(filter_to_window(raw, window)).withColumn("dt", window.dt_of())


def valid_rows(raw: DataFrame, window: BusinessWindow) -> DataFrame:
    """Return rows in the window with non-null user and item ids and a known behaviour.

    Duplicates are kept, which saves a shuffle for analyses that are unaffected by them or deduplicate later.
    """
    has_ids = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    return filter_to_window(raw, window).filter(has_ids & has_known_behavior())


def valid_events(raw: DataFrame, window: BusinessWindow) -> DataFrame:
    """Return ``valid_rows`` deduplicated by event key, without the category."""
    return valid_rows(raw, window).select(*EVENT_KEY).distinct()


def categorized_rows(raw: DataFrame, window: BusinessWindow) -> DataFrame:
    """Return ``valid_rows`` with a non-null ``category_id``."""
    return valid_rows(raw, window).filter(F.col("category_id").isNotNull())


def categorized_events(raw: DataFrame, window: BusinessWindow) -> DataFrame:
    """Return ``categorized_rows`` deduplicated by event key."""
    return deduplicate(categorized_rows(raw, window))
