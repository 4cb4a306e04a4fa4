"""Helpers for joining on skewed keys."""

from pyspark.sql import DataFrame

_MAX_PARTITIONS = 2**31 - 1


def skew_join_summary(
    df: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``summary`` just aggregated by the join keys, allowing AQE to split skewed partitions.

    A plain join would reuse the summary's partitioning, and AQE splits a skewed partition only if both sides
    come directly from a shuffle. The no-op ``coalesce`` discards that partitioning and forces a new shuffle.
    A small summary is still broadcast based on runtime statistics.
    """
    return df.join(summary.coalesce(_MAX_PARTITIONS), on, how)
