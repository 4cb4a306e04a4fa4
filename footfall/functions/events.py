"""Predicates and count aggregations over event columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.schema import BEHAVIORS


def is_behavior(*behaviors: str) -> Column:
    """Check whether ``behavior`` is one of the given values. Matching is case- and whitespace-sensitive."""
    return F.col("behavior").isin(*behaviors)


def has_known_behavior() -> Column:
    """Check whether ``behavior`` is one of the four logged event types."""
    return is_behavior(*BEHAVIORS)


def has_illegal_behavior() -> Column:
    """Check whether ``behavior`` is null or unknown. Never returns null."""
    return is_not_true(has_known_behavior())


def has_illegal_ts() -> Column:
    """Check whether ``ts`` is null, zero or negative. Never returns null."""
    return is_not_true(F.col("ts") > 0)


def is_not_true(condition: Column) -> Column:
    """Check whether ``condition`` is false or null."""
    return ~F.coalesce(condition, F.lit(False))


def behavior_rank() -> Column:
    """Return the zero-based funnel position of ``behavior``, used to break ties between events in the same second."""
    return F.coalesce(
        *(F.when(is_behavior(name), rank) for rank, name in enumerate(BEHAVIORS))
    )


def count_events(condition: Column | None = None, weight: str | None = None) -> Column:
    """Build an aggregate that counts the events matching ``condition``, or 0 if there are none.

    Each row counts as one event, unless ``weight`` names a column of pre-aggregated counts.
    """
    if weight is None:
        return F.count("*") if condition is None else F.count_if(condition)
    row_weight = (
        F.col(weight) if condition is None else F.when(condition, F.col(weight))
    )
    return F.coalesce(F.sum(row_weight), F.lit(0))


def count_behaviors(weight: str | None = None) -> list[Column]:
    """Build one event count aggregate per behaviour: ``pv``, ``cart``, ``fav`` and ``buy``."""
    return [count_events(is_behavior(name), weight).alias(name) for name in BEHAVIORS]
