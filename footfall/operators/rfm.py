"""RFM scoring and user segmentation.

Scores are quintiles, with 1 the best. Frequency counts all events. The log has no prices,
so purchase count is a proxy for monetary value. Most users tie on their last active day,
so ties are broken by ``user_id`` to keep scores independent of physical row order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.calendar import day_label, day_number
from footfall.functions.events import is_behavior
from footfall.operators.ranking import global_aggregate, top_n_per_group
from footfall.operators.tiles import ntile_columns
from footfall.sources.scratch import materialize

QUINTILES = 5

# Segment labels used in business reports.
HIGH_VALUE = "高价值活跃"
CHURN_WARNING = "流失预警"
HAS_BOUGHT = "有购买"
SILENT_BROWSER = "沉默浏览"

NEW_USER = "new"


def user_totals(events: DataFrame) -> DataFrame:
    """Aggregate ``last_day``, ``frequency`` and ``buy_cnt`` per user.

    Events with a null ``user_id`` are kept as one row because they also count towards the log's latest day.
    """
    return events.groupBy("user_id").agg(
        F.max(day_number()).alias("last_day"),
        F.count("*").alias("frequency"),
        F.count_if(is_behavior("buy")).alias("buy_cnt"),
    )


def _drop_null_users(df: DataFrame) -> DataFrame:
    return df.filter(F.col("user_id").isNotNull())


def _add_quintile_scores(
    users: DataFrame, tolerance: float = 0.0, **measures: str
) -> DataFrame:
    """Add a quintile score column for each keyword argument, ranked by its measure in descending order."""
    scores = ntile_columns(
        users, list(measures.values()), "user_id", QUINTILES, tolerance
    )
    return users.withColumns(dict(zip(measures, scores)))


def _assign_segment(
    r_score_col: str = "r_score", f_score_col: str = "f_score", buy_col: str = "buy_cnt"
) -> Column:
    """Return the first matching segment. The churn warning applies to recent users with low frequency."""
    is_recent = F.col(r_score_col) <= 2
    return (
        F.when(is_recent & (F.col(f_score_col) <= 2), HIGH_VALUE)
        .when(is_recent & (F.col(f_score_col) >= 4), CHURN_WARNING)
        .when(F.col(buy_col) > 0, HAS_BOUGHT)
        .otherwise(SILENT_BROWSER)
    )


def score_totals(totals: DataFrame) -> DataFrame:
    """Compute each user's recency in days, exact quintile scores and segment from ``user_totals`` output."""
    totals = materialize(totals, "user-totals")
    users = _add_quintile_scores(
        _drop_null_users(totals), r_score="last_day", f_score="frequency"
    )
    recency = (global_aggregate(totals, F.max("last_day")) - F.col("last_day")).alias(
        "recency_d"
    )
    return users.select(
        "user_id",
        recency,
        "frequency",
        "buy_cnt",
        "r_score",
        "f_score",
        _assign_segment().alias("segment"),
    )


def score_users(events: DataFrame) -> DataFrame:
    """Compute each user's recency, frequency, purchase count, scores and segment from event-level rows."""
    return score_totals(user_totals(events))


def approximate_scores(events: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return each user's last active date, frequency and approximate quintile scores.

    Quintile boundaries may be off by up to ``tolerance``, as a fraction of all users. Ties are still
    split even when they cover most users, and scores never decrease in rank order.
    """
    totals = materialize(user_totals(_drop_null_users(events)), "user-totals")
    users = _add_quintile_scores(
        totals, tolerance, r_score="last_day", f_score="frequency"
    )
    return users.select(
        "user_id",
        day_label("last_day").alias("last_dt"),
        "frequency",
        "r_score",
        "f_score",
    )


def summarize_segments(scored_users: DataFrame) -> DataFrame:
    """Return the user count, mean events (``avg_acts``) and mean purchases (``avg_buys``) per segment."""
    averages = {"avg_acts": ("frequency", 1), "avg_buys": ("buy_cnt", 2)}
    return scored_users.groupBy("segment").agg(
        F.count("*").alias("users"),
        *(
            F.round(F.avg(column), decimals).alias(name)
            for name, (column, decimals) in averages.items()
        ),
    )


def segment_migration(events: DataFrame, snapshot_day: int) -> DataFrame:
    """Count ``users`` per segment transition since ``snapshot_day``, with their ``share`` of the original segment.

    A single aggregation computes the totals for both snapshots, which avoids a join on user.
    """
    day, is_buy = day_number(), is_behavior("buy")
    in_snapshot = day <= snapshot_day
    totals = _drop_null_users(events).groupBy("user_id")
    totals = totals.agg(
        F.max(day).alias("last_day"),
        F.count("*").alias("frequency"),
        F.count_if(is_buy).alias("buy_cnt"),
        F.max(F.when(in_snapshot, day)).alias("early_last_day"),
        F.sum(F.when(in_snapshot, 1)).alias("early_frequency"),
        F.count_if(in_snapshot & is_buy).alias("early_buy_cnt"),
    )
    users = _add_quintile_scores(
        materialize(totals, "user-snapshots"),
        r_score="last_day",
        f_score="frequency",
        early_r_score="early_last_day",
        early_f_score="early_frequency",
    )
    snapshot_segment = _assign_segment(
        "early_r_score", "early_f_score", "early_buy_cnt"
    )
    transitions = users.groupBy(
        F.when(F.col("early_frequency").isNull(), NEW_USER)
        .otherwise(snapshot_segment)
        .alias("from_segment"),
        _assign_segment().alias("to_segment"),
    ).agg(F.count("*").alias("users"))
    return transitions.withColumn(
        "share",
        F.col("users") / F.sum("users").over(Window.partitionBy("from_segment")),
    )


def segment_affinity(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return each segment's top categories by distinct users, with their ``lift`` over site-wide reach."""
    segments = score_users(events).select("user_id", "segment")
    user_categories = events.select("user_id", "category_id").dropna().distinct()
    category_counts = (
        user_categories.join(segments, "user_id")
        .groupBy("segment", "category_id")
        .agg(F.count("*").alias("users"))
        .withColumn(
            "shop_users", F.sum("users").over(Window.partitionBy("category_id"))
        )
    )
    segment_sizes = global_aggregate(
        segments.groupBy("segment").count(),
        F.struct(
            F.map_from_entries(F.collect_list(F.struct("segment", "count"))).alias(
                "by_segment"
            ),
            F.sum("count").alias("shop"),
        ),
    )
    top_categories = top_n_per_group(
        category_counts, ["segment"], limit, [F.desc("users"), "category_id"]
    )
    reach = F.col("users") / F.col("sizes.by_segment")[F.col("segment")]
    lift = reach / (F.col("shop_users") / F.col("sizes.shop"))
    return top_categories.withColumn("sizes", segment_sizes).select(
        "segment",
        "place",
        "category_id",
        "users",
        reach.alias("reach"),
        lift.alias("lift"),
    )
