"""Market basket analysis: co-purchased item pairs, connected item groups and frequent category itemsets."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import is_behavior
from footfall.operators.graph.components import connected_components
from footfall.operators.pairing import tiled_pairs
from footfall.operators.ranking import global_aggregate
from footfall.operators.skew import skew_join_summary
from footfall.session import get_shuffle_partitions
from footfall.sources.scratch import materialize


def _rename_for_side(items: DataFrame, side: str) -> DataFrame:
    return items.withColumnsRenamed(
        {
            "item_id": f"item_{side}",
            "buyers": f"{side}_buyers",
            "top_buyer": f"{side}_top_buyer",
        }
    )


def find_copurchase_pairs(rows: DataFrame) -> DataFrame:
    """Return item pairs with at least two common buyers, with their lift and confidence in both directions.

    Pairing full baskets would be quadratic in the largest basket size, so each item is first pruned from the
    basket of its top buyer (its buyer with the largest basket). A pair with two common buyers remains in the
    smaller basket, while the largest basket is eliminated and other large ones keep only shared items.
    Pruning undercounts a pair by at most one buyer, which a later lookup adds back, so all counts are exact.
    """
    purchases = materialize(
        rows.filter(is_behavior("buy")).select("user_id", "item_id").distinct(),
        "purchases",
    )
    basket_sizes = purchases.groupBy("user_id").count()
    item_stats = (
        skew_join_summary(purchases, basket_sizes, "user_id")
        .groupBy("item_id")
        .agg(
            F.count("*").alias("buyers"),
            F.max(F.struct("count", "user_id")).alias("top_buyer"),
        )
    )
    item_stats = materialize(item_stats.filter(F.col("buyers") > 1), "shared-items")
    pruned_purchases = purchases.join(item_stats, "item_id").filter(
        F.col("user_id") != F.col("top_buyer.user_id")
    )
    candidates = (
        tiled_pairs(
            pruned_purchases.select("user_id", "item_id"), ["user_id"], "item_id"
        )
        .groupBy(F.col("low").alias("item_a"), F.col("high").alias("item_b"))
        .count()
        .join(_rename_for_side(item_stats, "a"), "item_a")
        .join(_rename_for_side(item_stats, "b"), "item_b")
    )
    # If the top buyers differ, only the lower-ranked one can have bought both items;
    # otherwise the higher-ranked one would be the top buyer of both.
    other_item = F.when(
        F.col("a_top_buyer") < F.col("b_top_buyer"), F.col("item_b")
    ).otherwise(F.col("item_a"))
    pairs = (
        candidates.withColumns(
            {
                "user_id": F.least("a_top_buyer", "b_top_buyer")["user_id"],
                "item_id": other_item,
            }
        )
        .join(purchases.withColumn("hidden", F.lit(1)), ["user_id", "item_id"], "left")
        .withColumn("both_buyers", F.col("count") + F.coalesce("hidden", F.lit(0)))
        .filter(F.col("both_buyers") > 1)
    )
    confidence = F.col("both_buyers") / F.col("a_buyers")
    return pairs.select(
        "item_a",
        "item_b",
        "both_buyers",
        "a_buyers",
        "b_buyers",
        confidence.alias("confidence_ab"),
        (F.col("both_buyers") / F.col("b_buyers")).alias("confidence_ba"),
        (
            confidence
            * global_aggregate(basket_sizes, F.count("*"))
            / F.col("b_buyers")
        ).alias("lift"),
    )


def find_checkout_components(rows: DataFrame) -> DataFrame:
    """Assign each purchased item to its connected component in the graph of items that share a checkout.

    A checkout is one user's purchases within the same second. Linking each of its items to the smallest
    item id yields the same components as linking all pairs.
    """
    checkout_key = ["user_id", "ts"]
    purchases = materialize(
        rows.filter(is_behavior("buy")).select(*checkout_key, "item_id").distinct(),
        "buys",
    )
    checkouts = purchases.groupBy(*checkout_key).agg(
        F.min("item_id").alias("anchor"), F.count("*").alias("items")
    )
    edges = skew_join_summary(
        purchases, checkouts.filter(F.col("items") > 1), checkout_key
    ).select("item_id", "anchor")
    item_components = (
        purchases.select("item_id")
        .distinct()
        .join(connected_components(edges).toDF("item_id", "root"), "item_id", "left")
        .select("item_id", F.coalesce("root", "item_id").alias("group_id"))
    )
    component_sizes = item_components.groupBy("group_id").agg(
        F.count("*").alias("group_size")
    )
    return skew_join_summary(item_components, component_sizes, "group_id").select(
        "item_id", "group_id", "group_size"
    )


def find_frequent_itemsets(
    events: DataFrame, min_buyers: int = 3, min_support: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Return itemsets of purchased categories, of any size, that meet both ``min_buyers`` and ``min_support``.

    Infrequent categories are filtered out before baskets are collected. The number of frequent categories is at
    most the mean basket size divided by ``min_support``, which bounds even the largest basket.
    """
    user_categories = (
        events.filter(is_behavior("buy")).select("user_id", "category_id").distinct()
    )
    user_categories = materialize(user_categories, "bought-categories")
    num_buyers = user_categories.select("user_id").distinct().count()
    min_count = max(min_buyers, math.ceil(min_support * num_buyers))
    frequent_categories = (
        user_categories.groupBy("category_id")
        .count()
        .filter(F.col("count") >= min_count)
    )
    baskets = user_categories.join(frequent_categories, "category_id", "semi").groupBy(
        "user_id"
    )
    baskets = materialize(
        baskets.agg(F.collect_list("category_id").alias("items")), "baskets"
    )
    # FP-growth takes a fraction and rounds it up to a count; subtracting 0.5 makes that count exactly min_count.
    adjusted_support = (min_count - 0.5) / max(baskets.count(), min_count)
    model = FPGrowth(
        minSupport=adjusted_support,
        numPartitions=get_shuffle_partitions(events.sparkSession),
    ).fit(baskets)
    return model.freqItemsets.select(
        F.array_join(F.sort_array("items").cast("array<string>"), ",").alias(
            "categories"
        ),
        F.size("items").alias("set_size"),
        F.col("freq").alias("buyers"),
        F.try_divide("freq", F.lit(num_buyers)).alias("support"),
    )
