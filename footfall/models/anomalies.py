"""Anomaly detection on account activity.

Rule-based filters catch high-rate bots. This model fits the joint distribution of several activity features and
scores accounts by Mahalanobis distance, so it also catches slow bots that run all day or click at fixed intervals.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.calendar import HOUR_S, local_hour, period_start
from footfall.functions.events import is_behavior
from footfall.operators.visits import with_next_step
from footfall.sources import files
from footfall.sources.scratch import materialize

ACTIVITY_FEATURES = (
    "volume",
    "active_hours",
    "busiest_hour",
    "night_activity",
    "viewing_share",
    "buying_share",
    "revisits",
    "pause_length",
    "pause_variety",
)

_NIGHT_HOURS = (1, 6)

# Pseudo-count that shrinks the rates of low-activity accounts towards the global mean.
_PRIOR_EVENTS = 10

# Number of refits. Each excludes the most distant accounts, which would inflate the covariance.
_N_REFITS = 2
_INLIER_FRACTION = 0.975


def _aggregate_activity(events: DataFrame) -> DataFrame:
    """Compute the per-account aggregates behind the activity features, in one ordered pass over the events."""
    log_gap = F.log1p("gap_s")
    aggregates = {
        "events": F.count("*"),
        "views": F.count_if(is_behavior("pv")),
        "buys": F.count_if(is_behavior("buy")),
        "repeats": F.count_if(F.col("next") == F.col("item_id")),
        "pauses": F.count(log_gap),
        "pause_total": F.sum(log_gap),
        "pause_squares": F.sum(log_gap * log_gap),
    }
    hourly = (
        with_next_step(events, "item_id")
        .groupBy("user_id", period_start(F.col("ts"), HOUR_S).alias("hour"))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    accounts = hourly.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in aggregates),
        F.count("*").alias("hours"),
        F.count_if(local_hour("hour").between(*_NIGHT_HOURS)).alias("night_hours"),
        F.max("events").alias("peak"),
    )
    # Standard deviation of the log gaps between events, multiplied by the number of gaps.
    scaled_std = F.sqrt(
        F.greatest(
            F.col("pauses") * F.col("pause_squares") - F.col("pause_total") ** 2,
            F.lit(0.0),
        )
    )
    return accounts.fillna(0).withColumn("pause_spread", scaled_std)


def build_account_features(events: DataFrame) -> DataFrame:
    """Return each account's event count and ``ACTIVITY_FEATURES``."""
    activity = materialize(_aggregate_activity(events), "account-activity")
    rates = {
        "night_activity": ("night_hours", "hours"),
        "viewing_share": ("views", "events"),
        "buying_share": ("buys", "events"),
        "revisits": ("repeats", "events"),
        "pause_length": ("pause_total", "pauses"),
        "pause_variety": ("pause_spread", "pauses"),
    }
    means = activity.agg(
        *(F.avg(F.try_divide(*rate)).alias(name) for name, rate in rates.items())
    ).first()
    features = {
        "volume": F.log("events"),
        "active_hours": F.log("hours"),
        "busiest_hour": F.log("peak"),
    }
    for name, (numerator, denom) in rates.items():
        features[name] = (F.col(numerator) + _PRIOR_EVENTS * (means[name] or 0.0)) / (
            F.col(denom) + _PRIOR_EVENTS
        )
    return activity.withColumns(features).select(
        "user_id", "events", *ACTIVITY_FEATURES
    )


@dataclass(frozen=True)
class BaselineProfile:
    """The mean and covariance of ``ACTIVITY_FEATURES`` across normal accounts."""

    mean: list[float]
    covariance: list[list[float]]

    @classmethod
    def fit(cls, features: DataFrame) -> BaselineProfile:
        """Fit on all accounts, then refit without outliers so that bots do not distort the baseline."""
        model = cls._estimate(features)
        for _ in range(_N_REFITS):
            distances = features.withColumn("distance", model.distance())
            cutoff = distances.agg(
                F.percentile_approx("distance", _INLIER_FRACTION)
            ).scalar()
            model = cls._estimate(distances.filter(F.col("distance") <= cutoff))
        return model

    @classmethod
    def _estimate(cls, features: DataFrame) -> BaselineProfile:
        upper_indices = np.triu_indices(len(ACTIVITY_FEATURES))
        products = (
            f"avg({ACTIVITY_FEATURES[i]} * {ACTIVITY_FEATURES[j]})"
            for i, j in zip(*upper_indices)
        )
        moments = features.selectExpr(
            *(f"avg({name})" for name in ACTIVITY_FEATURES), *products
        ).first()
        mean, second_moments = np.split(
            np.array([moment or 0.0 for moment in moments]), [len(ACTIVITY_FEATURES)]
        )
        covariance = np.zeros((len(ACTIVITY_FEATURES), len(ACTIVITY_FEATURES)))
        covariance[upper_indices] = covariance.T[upper_indices] = second_moments
        # Regularise the diagonal so that a constant feature does not cause division by zero.
        covariance += 1e-6 * np.eye(len(ACTIVITY_FEATURES)) - np.outer(mean, mean)
        return cls(mean.tolist(), covariance.tolist())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BaselineProfile:
        """Load the model saved at ``path``."""
        return cls(**json.loads(files.read_text(spark, path)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON file."""
        files.write_text(spark, path, json.dumps(asdict(self)))

    def distance(self) -> Column:
        """Return an account's Mahalanobis distance from the mean."""
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance))
        components = (
            " + ".join(
                f"{coef}D * ({name} - {mean}D)"
                for coef, name, mean in zip(row, ACTIVITY_FEATURES, self.mean)
            )
            for row in whitening.tolist()
        )
        return F.sqrt(
            F.expr(" + ".join(f"pow({component}, 2)" for component in components))
        )

    def main_reason(self) -> Column:
        """Return the feature with the largest absolute z-score and its direction, such as ``high volume``."""
        deviations = []
        for name, mean, variance in zip(
            ACTIVITY_FEATURES, self.mean, np.diag(self.covariance).tolist()
        ):
            z_score = (F.col(name) - mean) / variance**0.5
            reason = F.when(z_score > 0, f"high {name}").otherwise(f"low {name}")
            deviations.append(
                F.struct(F.abs(z_score).alias("size"), reason.alias("reason"))
            )
        return F.greatest(*deviations)["reason"]


def score_accounts(
    events: DataFrame, model_path: str, threshold: float = 8.0
) -> DataFrame:
    """Return each account's anomaly ``score``, its ``main_reason`` and whether it is ``flagged``.

    The model is saved at ``model_path``. A typical account scores about 3.
    """
    spark = events.sparkSession
    features = build_account_features(events)
    BaselineProfile.fit(features).save(spark, model_path)
    model = BaselineProfile.load(spark, model_path)
    scores = features.select(
        "user_id",
        "events",
        F.round(model.distance(), 6).alias("score"),
        model.main_reason().alias("main_reason"),
    )
    return scores.withColumn("flagged", F.col("score") >= threshold)
