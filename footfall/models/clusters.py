"""User segmentation with k-means on activity frequency and recency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.calendar import day_number
from footfall.functions.events import is_behavior, count_events
from footfall.operators.ranking import top_n
from footfall.schema import BEHAVIORS
from footfall.sources.scratch import materialize
from footfall.sources.sinks import write_table
from footfall.window import BusinessWindow

FEATURES = (*(f"log_{name}" for name in BEHAVIORS), "idle_days")


def _build_user_features(events: DataFrame, window: BusinessWindow) -> DataFrame:
    return events.groupBy("user_id").agg(
        F.count("*").alias("events"),
        *(
            F.log1p(count_events(is_behavior(name))).alias(f"log_{name}")
            for name in BEHAVIORS
        ),
        (window.last_day - F.max(day_number())).cast("double").alias("idle_days"),
    )


def _has_variance(std: float | None) -> bool:
    return std is not None and std > 1e-12


def _with_prediction(users: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Standardise the features to zero mean and unit variance, and add each user's k-means ``prediction``."""
    means, stds = users.agg(
        F.array(*map(F.avg, FEATURES)), F.array(*map(F.stddev_pop, FEATURES))
    ).first()
    scaled = [
        (F.col(name) - mean) / std
        for name, mean, std in zip(FEATURES, means, stds)
        if _has_variance(std)
    ]
    if not scaled:
        return users.withColumn("prediction", F.lit(0))
    features_df = users.withColumn("features", array_to_vector(F.array(*scaled)))
    return (
        KMeans(k=n_clusters, seed=seed, maxIter=100, tol=0.01)
        .fit(features_df)
        .transform(features_df)
    )


def cluster_users(
    events: DataFrame,
    window: BusinessWindow,
    profile_path: str,
    n_clusters: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Assign each user a ``cluster_id``, numbered from 1 in descending order of cluster size.

    Each cluster's size and mean features are written to ``profile_path``.
    """
    users = _with_prediction(
        materialize(_build_user_features(events, window), "user-features"),
        n_clusters,
        seed,
    )
    profiles = users.groupBy("prediction").agg(
        F.count("*").alias("users"),
        F.min("user_id").alias("first_user_id"),
        *(F.avg(name).alias(f"mean_{name}") for name in FEATURES),
    )
    ranked_profiles = top_n(profiles, n_clusters, [F.desc("users"), "first_user_id"])
    saved_profiles = write_table(
        ranked_profiles.withColumnRenamed("place", "cluster_id"), profile_path
    )
    return users.join(saved_profiles, "prediction").select(
        "user_id", "events", "cluster_id"
    )
