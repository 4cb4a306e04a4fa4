"""Approximate aggregations using mergeable, bounded-size sketches to avoid shuffling every key."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.calendar import day_label, day_number
from footfall.functions.events import is_behavior, count_behaviors
from footfall.operators.marts import meets_min_share
from footfall.operators.ranking import global_aggregate, top_n
from footfall.schema import BEHAVIORS
from footfall.session import get_shuffle_partitions
from footfall.sources.scratch import materialize
from footfall.window import BusinessWindow

ALL_BEHAVIORS = "all"

# Sketch precision settings, with the resulting size and standard error.
_DAILY_HLL_BITS = 15  # 16 KB, 0.6%
_CATEGORY_HLL_BITS = 13  # 4 KB, 1.2%
_AUDIENCE_THETA_BITS = 12  # 32 KB, 1.6%
_PERCENTILE_ACCURACY = 10_000  # rank error of at most 0.01%


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Return the exact ``events`` count and a HyperLogLog sketch of ``users`` per ``day`` and behaviour."""
    return events.groupBy(day_number().alias("day"), "behavior").agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("user_id", _DAILY_HLL_BITS).alias("users"),
    )


def estimate_range_funnels(
    daily_sketches: DataFrame, window: BusinessWindow
) -> DataFrame:
    """Return event counts and estimated users for every date range in the window, per behaviour and for ``all``."""
    range_sketches = (
        daily_sketches.withColumn(
            "first", F.explode(F.sequence(F.lit(window.first_day), "day"))
        )
        .withColumn("last", F.explode(F.sequence("day", F.lit(window.last_day))))
        .withColumn("behavior", F.explode(F.array("behavior", F.lit(ALL_BEHAVIORS))))
        .filter(F.col("day").between(window.first_day, window.last_day))
    )
    return range_sketches.groupBy(
        day_label("first").alias("from_dt"),
        day_label("last").alias("to_dt"),
        "behavior",
    ).agg(
        F.sum("events").alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"),
    )


def estimate_category_reach(df: DataFrame) -> DataFrame:
    """Return the exact row count and estimated users, buyers and items per category. Only sketches are shuffled."""
    id_columns = {
        "users": F.col("user_id"),
        "buyers": F.when(is_behavior("buy"), F.col("user_id")),
        "items": F.col("item_id"),
    }
    estimates = (
        F.hll_sketch_estimate(F.hll_sketch_agg(ids, _CATEGORY_HLL_BITS)).alias(name)
        for name, ids in id_columns.items()
    )
    categorized = df.filter(F.col("category_id").isNotNull())
    return categorized.groupBy("category_id").agg(
        F.count("*").alias("row_count"), *estimates
    )


def estimate_activity_quantiles(
    events: DataFrame, percents: Sequence[int] = (20, 40, 50, 60, 80, 95, 99)
) -> DataFrame:
    """Estimate percentiles of events per user for each behaviour and for ``all``, excluding zero counts."""
    per_user = events.groupBy("user_id").agg(
        *count_behaviors(), F.count("*").alias(ALL_BEHAVIORS)
    )
    counts = per_user.unpivot(
        [], [*BEHAVIORS, ALL_BEHAVIORS], "behavior", "events"
    ).filter(F.col("events") > 0)
    quantiles = F.percentile_approx(
        "events", [percent / 100 for percent in percents], _PERCENTILE_ACCURACY
    )
    summary = counts.groupBy("behavior").agg(
        F.count("*").alias("users"), quantiles.alias("quantiles")
    )
    by_percent = F.explode(F.map_from_arrays(F.lit(list(percents)), "quantiles"))
    return summary.select(
        "behavior", "users", by_percent.alias("pct", "events_per_user")
    ).select("behavior", "pct", "users", "events_per_user")


def find_heavy_hitters(
    raw: DataFrame,
    columns: Sequence[str] = ("user_id", "item_id", "category_id"),
    min_share: Fraction = Fraction(5, 1000),
) -> DataFrame:
    """Return the values that account for at least ``min_share`` of all rows in any of the ID ``columns``.

    The first pass finds candidates with a few hundred counters per column and has no false negatives.
    The second pass counts only those candidates, so ``est_rows`` is exact despite its name.
    """
    candidates = raw.stat.freqItems(list(columns), float(min_share) / 2).first()
    candidate_values = raw.select(
        *(
            F.when(F.col(name).isin(values), F.col(name)).alias(name)
            for name, values in zip(columns, candidates)
        )
    )
    counts = (
        candidate_values.unpivot([], list(columns), "column_name", "key_value")
        .dropna()
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("est_rows"))
    )
    return counts.filter(
        meets_min_share(
            F.col("est_rows"), global_aggregate(raw, F.count("*")), min_share
        )
    )


def estimate_audience_overlap(
    events: DataFrame, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Estimate user intersection and union sizes for pairs of categories that each have at least ``min_share`` of events.

    Pairs are built from one theta sketch per category rather than from user rows. At most 1 / ``min_share``
    categories qualify, so the self-join is bounded regardless of input size.
    """
    audiences = events.groupBy("category_id").agg(
        F.count("*").alias("events"),
        F.theta_sketch_agg("user_id", _AUDIENCE_THETA_BITS).alias("users"),
    )
    audiences = materialize(audiences, "audiences")
    eligible = audiences.filter(
        meets_min_share(
            F.col("events"), global_aggregate(audiences, F.sum("events")), min_share
        )
    )
    ranked = top_n(eligible, int(1 / min_share), ["category_id"]).select(
        "place", "category_id", "users"
    )
    pairs = (
        ranked.toDF("place_b", "category_b", "users_b")
        .filter(F.col("place_b") > 1)
        .repartition(get_shuffle_partitions(events.sparkSession), "place_b")
        .withColumn("place_a", F.explode(F.sequence(F.lit(1), F.col("place_b") - 1)))
        .join(F.broadcast(ranked.toDF("place_a", "category_a", "users_a")), "place_a")
    )
    union = F.theta_sketch_estimate(
        F.theta_union("users_a", "users_b", _AUDIENCE_THETA_BITS)
    )
    intersection = F.theta_sketch_estimate(F.theta_intersection("users_a", "users_b"))
    return pairs.select(
        "category_a",
        "category_b",
        F.least(intersection, union).alias("shared_users"),
        union.alias("union_users"),
    )
