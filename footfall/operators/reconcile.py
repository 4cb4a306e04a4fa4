"""Reconciliation checks that compare independently computed results for the same data.

The two sides are unioned and grouped rather than joined, so null keys match and
skewed keys are partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import count_events
from footfall.operators.cleansing import build_detail, filter_to_window
from footfall.operators.counts import (
    is_valid_for_daily_counts,
    is_valid_for_user_counts,
)
from footfall.operators.parsing import parse_csv, split_strictly
from footfall.schema import EVENT_COLUMNS, EVENT_KEY
from footfall.window import BusinessWindow

MATCH = "match"


def reconcile(
    source: DataFrame, stored: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compare two summaries by key, returning ``source_<measure>`` and ``stored_<measure>`` columns.

    ``status`` is ``match``, ``differs``, ``only_source`` or ``only_stored``. A missing side counts as 0.
    """
    is_stored = F.col("is_stored")
    sides = {"source": ~is_stored, "stored": is_stored}
    combined = source.select(
        *keys, *measures, F.lit(False).alias("is_stored")
    ).unionByName(stored.select(*keys, *measures, F.lit(True).alias("is_stored")))
    source_totals, stored_totals = (
        F.array(*(count_events(side, measure) for measure in measures))
        for side in sides.values()
    )
    status = (
        F.when(F.bool_and(~is_stored), "only_source")
        .when(F.bool_and(is_stored), "only_stored")
        .when(source_totals == stored_totals, MATCH)
        .otherwise("differs")
    )
    totals = (
        count_events(sides[name], measure).alias(f"{name}_{measure}")
        for measure in measures
        for name in sides
    )
    return combined.groupBy(*keys).agg(*totals, status.alias("status"))


def has_parity(comparison: DataFrame) -> bool:
    """Return whether every row of a ``reconcile`` result is a match."""
    return comparison.filter(F.col("status") != MATCH).isEmpty()


def compare_days(
    source: DataFrame, stored: DataFrame, window: BusinessWindow
) -> DataFrame:
    """Compare event and user counts per day and behaviour between a rebuild from ``source`` and the stored detail."""
    keys = ("dt", "behavior")
    summaries = (
        detail.groupBy(*keys).agg(
            F.count("*").alias("cnt"), F.count_distinct("user_id").alias("users")
        )
        for detail in (build_detail(source, window), stored)
    )
    return reconcile(*summaries, keys, ("cnt", "users"))


def compare_events(
    source: DataFrame, stored: DataFrame, window: BusinessWindow
) -> DataFrame:
    """Return events that differ between the stored detail and a rebuild from ``source``, labelled by ``issue``."""
    is_stored = F.col("is_stored")
    is_wrong_day = ~F.col("dt").eqNullSafe(window.dt_of())
    combined = stored.select(
        *EVENT_COLUMNS, F.lit(True).alias("is_stored"), is_wrong_day.alias("misfiled")
    ).unionByName(
        filter_to_window(source, window).select(
            *EVENT_COLUMNS, F.lit(False).alias("is_stored")
        ),
        allowMissingColumns=True,
    )
    stored_count = F.count_if(is_stored)
    stored_category, expected_category = (
        F.min(F.when(side, F.col("category_id"))) for side in (is_stored, ~is_stored)
    )
    issue = (
        F.when(stored_count == 0, "missing")
        .when(F.bool_and(is_stored), "unexpected")
        .when(stored_count > 1, "repeated")
        .when(F.bool_or("misfiled"), "wrong_day")
        .when(~stored_category.eqNullSafe(expected_category), "wrong_category")
    )
    events = combined.groupBy(*EVENT_KEY).agg(
        issue.alias("issue"), stored_count.alias("stored_copies")
    )
    return events.filter(F.col("issue").isNotNull())


def compare_parsers(lines: DataFrame) -> DataFrame:
    """Return each parser's event and user counts for the same lines, and their differences from the raw layer's."""
    parsers = ("ods", "user_counts", "daily_counts")
    lenient = parse_csv(lines).select("user_id", F.lit(True).alias("ods"))
    strict = split_strictly(lines).select(
        "user_id",
        is_valid_for_user_counts().alias("user_counts"),
        is_valid_for_daily_counts().alias("daily_counts"),
    )
    per_user = (
        lenient.unionByName(strict, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(*(F.count_if(parser).alias(parser) for parser in parsers))
    )
    totals = (
        F.struct(
            F.lit(parser).alias("path"),
            count_events(weight=parser).alias("events"),
            F.count_if(F.col("user_id").isNotNull() & (F.col(parser) > 0)).alias(
                "users"
            ),
        ).alias(parser)
        for parser in parsers
    )
    event_gap, user_gap = (
        F.col(f"ods.{measure}") - F.col(measure) for measure in ("events", "users")
    )
    return (
        per_user.agg(*totals)
        .select("ods", F.inline(F.array(*parsers)))
        .withColumns(
            {
                "event_gap": event_gap,
                "user_gap": user_gap,
                "agrees": (event_gap == 0) & (user_gap == 0),
            }
        )
        .drop("ods")
    )
