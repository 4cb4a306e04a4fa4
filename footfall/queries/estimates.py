"""Approximate queries that trade a small, known error for much less shuffling."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import lookalikes, rfm, sketches
from footfall.queries.inputs import (
    load_categorized_events,
    load_events,
    log_rows,
    load_valid_rows,
)
from footfall.sources.scratch import new_scratch_path
from footfall.sources.sinks import write_table
from footfall.sources.tables import load_table
from footfall.window import get_business_window


def approx_funnel_any_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per day and behaviour, then estimate the funnel for every date range from the sketches.

    Exact user counts would need a new scan per range. Event counts are exact; user counts have about 0.6% error.
    """
    daily_sketches = write_table(
        sketches.build_daily_sketches(load_events(spark, data_dir)),
        new_scratch_path(spark, "sketches"),
    )
    return sketches.estimate_range_funnels(daily_sketches, get_business_window(spark))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors, buyers and items per category directly from the raw layer.

    Only sketches are shuffled. The estimates have about 1.2% error.
    """
    return sketches.estimate_category_reach(log_rows(spark, data_dir))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of events per user, since a few very active accounts skew the mean.

    Each value is an actual user's event count, with a rank error of at most 0.01%.
    """
    return sketches.estimate_activity_quantiles(load_events(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate RFM quintile scores for a user base too large to rank exactly.

    Each quintile boundary has a rank error of at most 0.5%.
    """
    return rfm.approximate_scores(log_rows(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter users, items and categories in the raw log without counting every key.

    A heavy hitter accounts for at least 0.5% of all rows. These keys would skew a naive join.
    """
    return sketches.find_heavy_hitters(load_table(spark, data_dir, "behavior_log"))


APPROX_HEAVY_KEYS_SQL = """
SELECT column_name, key_value, count(*) AS est_rows
FROM behavior_log UNPIVOT (key_value FOR column_name IN (user_id, item_id, category_id))
GROUP BY column_name, key_value HAVING est_rows * 200 >= (SELECT count(*) FROM behavior_log)"""


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of large categories.

    A category is large if it has at least 0.1% of all events. The error is about 1.6% of the combined audience.
    """
    return sketches.estimate_audience_overlap(load_categorized_events(spark, data_dir))


def lookalike_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that interact with nearly the same items, a sign of coordinated traffic inflation.

    Both accounts must have at least five items, and their item sets a Jaccard similarity of at least 0.6.
    """
    return lookalikes.similar_accounts(load_valid_rows(spark, data_dir))
