"""User-item journey analysis, from first view through cart or favourite to purchase.

All operators expect deduplicated events, so a user-item pair has at most four rows per second.
This bounds each window partition by the date range and spreads high-volume users across their items.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.calendar import DAY_S, day_number
from footfall.functions.events import is_behavior, is_not_true
from footfall.window import BusinessWindow

JOURNEY_KEY = ("user_id", "item_id")


def _ts_if_behavior(*behaviors: str) -> Column:
    return F.when(is_behavior(*behaviors), F.col("ts"))


def _aggregate_journeys_from(
    events: DataFrame, behavior: str, *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` for each journey containing ``behavior``, from its first occurrence onwards.

    ``start_ts`` and ``category_id`` come from that first occurrence.
    """
    with_start_ts = events.withColumn(
        "start_ts",
        F.min(_ts_if_behavior(behavior)).over(Window.partitionBy(*JOURNEY_KEY)),
    )
    start_category = F.min(
        F.when(_ts_if_behavior(behavior) == F.col("start_ts"), F.col("category_id"))
    )
    return (
        with_start_ts.filter(F.col("ts") >= F.col("start_ts"))
        .groupBy(*JOURNEY_KEY, "start_ts")
        .agg(start_category.alias("category_id"), *aggregates)
    )


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count the journeys per category that reach each step in order: view, cart or favourite, purchase.

    ``direct`` counts journeys with a purchase but no preceding cart or favourite.
    """
    journeys = _aggregate_journeys_from(
        events,
        "pv",
        F.min(_ts_if_behavior("cart", "fav")).alias("intent_ts"),
        F.max(_ts_if_behavior("buy")).alias("buy_ts"),
    )
    is_completed = F.col("buy_ts") >= F.col("intent_ts")
    return journeys.groupBy("category_id").agg(
        F.count("*").alias("viewed"),
        F.count("intent_ts").alias("intended"),
        F.count_if(is_completed).alias("completed"),
        F.count_if(F.col("buy_ts").isNotNull() & is_not_true(is_completed)).alias(
            "direct"
        ),
    )


def first_carts(events: DataFrame, timeout_s: int = DAY_S) -> DataFrame:
    """Return each journey's first ``cart_ts`` and the ``delay_s`` to purchase (null if none within ``timeout_s``)."""
    carts = _aggregate_journeys_from(
        events.filter(is_behavior("cart", "buy")),
        "cart",
        F.min(_ts_if_behavior("buy")).alias("buy_ts"),
    )
    delay = F.col("buy_ts") - F.col("start_ts")
    return carts.select(
        *JOURNEY_KEY,
        "category_id",
        F.col("start_ts").alias("cart_ts"),
        F.when(delay <= timeout_s, delay).alias("delay_s"),
    )


def abandonment(
    events: DataFrame, window: BusinessWindow, timeout_s: int = DAY_S
) -> DataFrame:
    """Compute the cart abandonment rate and the median purchase delay of converted carts per category.

    A first cart is abandoned if no purchase follows within ``timeout_s``. Carts whose timeout
    extends past the end of the window are excluded. The median is exact: Spark keeps one
    counter per distinct delay, of which there are at most ``timeout_s`` + 1.
    """
    carts = first_carts(events, timeout_s).filter(
        F.col("cart_ts") <= window.end_ts - timeout_s
    )
    abandoned_count = F.count_if(F.col("delay_s").isNull())
    return carts.groupBy("category_id").agg(
        F.count("*").alias("carts"),
        abandoned_count.alias("abandoned"),
        (abandoned_count / F.count("*")).alias("abandon_rate"),
        F.median("delay_s").alias("median_delay_s"),
    )


def attribute_purchases(events: DataFrame) -> DataFrame:
    """Attribute each purchase to the user's preceding views, carts and favourites of the same item."""
    cumulative_window = Window.partitionBy(*JOURNEY_KEY).orderBy("ts")
    touch_ts = _ts_if_behavior("pv", "cart", "fav")
    # Break timestamp ties by priority: cart > favourite > view.
    priority = F.when(is_behavior("cart"), 2).when(is_behavior("fav"), 1).otherwise(0)
    attributed = events.select(
        *JOURNEY_KEY,
        F.col("ts").alias("buy_ts"),
        "behavior",
        F.count(touch_ts).over(cumulative_window).alias("touches"),
        F.max_by("behavior", touch_ts * 3 + priority)
        .over(cumulative_window)
        .alias("last_touch"),
        (F.col("ts") - F.max(touch_ts).over(cumulative_window)).alias("last_lag_s"),
        (F.col("ts") - F.min(touch_ts).over(cumulative_window)).alias("first_lag_s"),
    )
    return attributed.filter(is_behavior("buy")).drop("behavior")


def repurchases(events: DataFrame) -> DataFrame:
    """Compute the repeat purchase rate and mean gap between purchase days, per category and overall (null).

    A repeat buyer has purchases on at least two distinct days.
    """
    rollup_category = F.explode(F.array("category_id", F.lit(None)))
    purchase_days = (
        events.filter(is_behavior("buy"))
        .select(
            rollup_category.alias("category_id"), "user_id", day_number().alias("day")
        )
        .distinct()
    )
    # The gaps between a buyer's consecutive purchase days sum to the last day minus the first.
    buyers = purchase_days.groupBy("category_id", "user_id").agg(
        (F.count("*") - 1).alias("gaps"), (F.max("day") - F.min("day")).alias("span")
    )
    repeat_buyer_count = F.count_if(F.col("gaps") > 0)
    return buyers.groupBy("category_id").agg(
        F.count("*").alias("buyers"),
        repeat_buyer_count.alias("repeat_buyers"),
        (repeat_buyer_count / F.count("*")).alias("repeat_rate"),
        F.try_divide(F.sum("span"), F.sum("gaps")).alias("avg_gap_days"),
    )
