"""Recommend items that a user has not yet interacted with.

This is a mixture model: an item's probability is the user's affinity for its category times the item's share of
that category. Candidates are the top items in the user's own categories, so cost scales with the history and
no user-item cross join is needed. Users with too few unseen items in their categories fall back to best sellers.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.events import is_behavior
from footfall.operators.ranking import TotalOrder, top_n_per_group
from footfall.operators.skew import skew_join_summary
from footfall.session import run_concurrently, get_shuffle_partitions
from footfall.sources.scratch import materialize
from footfall.sources.sinks import write_table

# Implicit feedback weight per behaviour. Only the maximum per user and item counts, which limits the effect of bots.
INTEREST_WEIGHTS = {"pv": 1, "cart": 2, "fav": 2, "buy": 3}

# Maximum number of rank positions exploded from a single row.
_PAGE_SIZE = 1000


@dataclass(frozen=True)
class AffinityModel:
    """The saved tables: user-category affinity (``taste``), and each item's category ``share`` and global ``rank``.

    ``shelf_place`` is a global row number over all items, ordered by category and then by descending popularity.
    """

    tastes: DataFrame
    items: DataFrame


def user_interests(history: DataFrame) -> DataFrame:
    """Return one row per observed user-item pair, with its maximum ``interest`` weight."""
    interest = F.coalesce(
        *(
            F.when(is_behavior(name), weight)
            for name, weight in INTEREST_WEIGHTS.items()
        )
    )
    return history.groupBy("user_id", "item_id").agg(
        F.max(interest).alias("interest"), F.min("category_id").alias("category_id")
    )


def _fit_category_affinities(interests: DataFrame) -> DataFrame:
    by_category = (
        interests.dropna()
        .groupBy("user_id", "category_id")
        .agg(F.sum("interest").alias("interest"))
    )
    affinity = F.col("interest") / F.sum("interest").over(Window.partitionBy("user_id"))
    return by_category.select("user_id", "category_id", affinity.alias("taste"))


def _fit_item_popularity(interests: DataFrame) -> DataFrame:
    item_categories = interests.groupBy("item_id", "category_id").agg(
        F.sum("interest").alias("interest")
    )
    primary_category = F.max(
        F.struct(F.col("category_id").isNotNull(), "interest", "category_id")
    )
    popularity_order = TotalOrder(
        item_categories.groupBy("item_id").agg(
            F.sum("interest").alias("interest"),
            primary_category["category_id"].alias("category_id"),
        ),
        [F.desc("interest"), "item_id"],
    )
    category_order = TotalOrder(
        popularity_order.with_columns(rank=popularity_order.place()),
        ["category_id", "rank"],
    )
    items = category_order.with_columns(shelf_place=category_order.place())
    category_totals = items.groupBy("category_id").agg(F.sum("interest").alias("total"))
    share = (F.col("interest") / F.col("total")).alias("share")
    items = skew_join_summary(items, category_totals, "category_id", "left")
    return items.select("item_id", "category_id", share, "rank", "shelf_place")


def fit_affinity_model(interests: DataFrame, path: str) -> AffinityModel:
    """Fit the model on the output of ``user_interests``, save it under ``path`` and return the reloaded model."""
    return AffinityModel(
        *run_concurrently(
            interests.sparkSession,
            lambda: write_table(_fit_category_affinities(interests), f"{path}/tastes"),
            lambda: write_table(_fit_item_popularity(interests), f"{path}/items"),
        )
    )


def _top_unseen_items(candidates: DataFrame, interests: DataFrame, k: int) -> DataFrame:
    unseen = candidates.join(interests, ["user_id", "item_id"], "anti")
    return top_n_per_group(unseen, ["user_id"], k, [F.desc("score"), "item_id"]).drop(
        "place"
    )


def _explode_ranges(ranges: DataFrame, output_col: str) -> DataFrame:
    """Explode each inclusive ``first`` to ``last`` range into rows, repartitioning by page to avoid skew."""
    pages = ranges.withColumn(
        "first", F.explode(F.sequence("first", "last", F.lit(_PAGE_SIZE)))
    )
    pages = pages.repartition(
        get_shuffle_partitions(ranges.sparkSession), "user_id", "first"
    )
    return pages.withColumn(
        output_col,
        F.explode(
            F.sequence("first", F.least(F.col("first") + _PAGE_SIZE - 1, "last"))
        ),
    )


def _best_seller_candidates(users: DataFrame, items: DataFrame) -> DataFrame:
    """Return the top ``depth`` best sellers per user, with negative scores to rank below personalised candidates."""
    ranks = _explode_ranges(
        users.withColumns({"first": F.lit(1), "last": F.col("depth")}), "rank"
    )
    return ranks.join(items, "rank").select(
        "user_id", "item_id", (-F.col("rank")).cast("double").alias("score")
    )


def _personalised_candidates(
    model: AffinityModel, interests: DataFrame, k: int
) -> DataFrame:
    """Return enough top items from each of a user's categories to include ``k`` unseen ones, where available."""
    categories = model.items.groupBy("category_id").agg(
        F.min("shelf_place").alias("first"), F.count("*").alias("stock")
    )
    seen = (
        interests.drop("category_id")
        .join(model.items, "item_id")
        .groupBy("user_id", "category_id")
        .count()
    )
    depth = F.least(F.coalesce("count", F.lit(0)) + k, "stock")
    ranges = skew_join_summary(
        model.tastes.join(seen, ["user_id", "category_id"], "left"),
        categories,
        "category_id",
    )
    ranges = ranges.select(
        "user_id", "taste", "first", (F.col("first") + depth - 1).alias("last")
    )
    candidates = _explode_ranges(ranges, "shelf_place").join(model.items, "shelf_place")
    return candidates.select(
        "user_id", "item_id", (F.col("taste") * F.col("share")).alias("score")
    )


def recommend(model: AffinityModel, interests: DataFrame, k: int = 10) -> DataFrame:
    """Return up to ``k`` unseen items for each user in ``interests``, with their rank (``place``) and ``score``."""
    personalised = materialize(
        _top_unseen_items(_personalised_candidates(model, interests, k), interests, k),
        "picks",
    )
    covered = personalised.groupBy("user_id").count().filter(F.col("count") == k)
    # Taking the top (seen count + ``k``) best sellers leaves at least ``k`` after seen items are removed.
    depths = interests.groupBy("user_id").agg((F.count("*") + k).alias("depth"))
    fallback = _top_unseen_items(
        _best_seller_candidates(depths.join(covered, "user_id", "anti"), model.items),
        interests,
        k,
    )
    candidates = (
        personalised.unionByName(fallback)
        .repartition("user_id")
        .groupBy("user_id", "item_id")
    )
    ranked = top_n_per_group(
        candidates.agg(F.max("score").alias("score")),
        ["user_id"],
        k,
        [F.desc("score"), "item_id"],
    )
    return ranked.select("user_id", "place", "item_id", "score")


def publish_recommendations(
    history: DataFrame, output_dir: str, k: int = 10
) -> DataFrame:
    """Fit and save the ``model`` under ``output_dir``, then write and return the ``recommendations``."""
    interests = materialize(user_interests(history), "interests")
    model = fit_affinity_model(interests, f"{output_dir}/model")
    return write_table(recommend(model, interests, k), f"{output_dir}/recommendations")
