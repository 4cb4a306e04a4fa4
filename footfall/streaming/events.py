"""Helpers for deduplicating event streams, either with unbounded lateness or within a watermark."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.cleansing import valid_rows
from footfall.schema import EVENT_KEY
from footfall.window import BusinessWindow

# A row is late if it arrives more than this many seconds after its event time.
ALLOWED_LATENESS_S = 7200


def deduplicate_stream(
    df: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key only in the first batch containing it, with ``aggregates`` over its duplicates (update mode).

    Unlike ``dropDuplicates``, this combines duplicates before the shuffle and can choose which values to keep. A
    duplicate may arrive at any time, so keys are never evicted: filter ``df`` to a business window to bound the state.
    """
    # The timestamp is constant within a batch and is preserved when the batch is replayed.
    grouped = df.withColumn("batch_time", F.current_timestamp()).groupBy(*key_cols)
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        grouped.agg(is_new.alias("is_new"), *aggregates).filter("is_new").drop("is_new")
    )


def is_on_time() -> Column:
    """Return whether a row arrived at or after its event time and within the allowed lateness."""
    return F.try_subtract("arrival_ts", "ts").between(0, ALLOWED_LATENESS_S)


def filter_on_time_rows(feed_df: DataFrame, window: BusinessWindow) -> DataFrame:
    """Return valid, on-time rows with a watermark on ``event_time``. Duplicates are retained.

    Bad timestamps are filtered out first, because a single far-future row would otherwise expire all state.
    As long as files are processed in arrival order, no remaining row can fall behind the watermark.
    """
    on_time_df = valid_rows(feed_df, window).filter(is_on_time())
    events_df = on_time_df.select(
        *EVENT_KEY, F.timestamp_seconds("ts").alias("event_time")
    )
    return events_df.withWatermark("event_time", f"{ALLOWED_LATENESS_S + 1} seconds")
