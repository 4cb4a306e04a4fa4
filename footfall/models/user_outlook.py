"""Predict short-term purchase propensity and churn risk from a user's activity history.

The last ``horizon`` days of the window are held out. To avoid leakage, the training cutoff is another ``horizon``
days earlier: features come from before that cutoff, and labels from the days between it and the holdout period.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.calendar import day_number
from footfall.functions.events import count_events, count_behaviors
from footfall.models.classifier import area_under_roc, fit_classifier, with_score
from footfall.operators.audience import WEEK_DAYS
from footfall.schema import BEHAVIORS
from footfall.sources import files
from footfall.sources.scratch import materialize
from footfall.sources.sinks import write_table
from footfall.window import BusinessWindow

log = logging.getLogger(__name__)

# Per-day exponential decay factor for the weight of an active day.
_DAILY_DECAY = 0.7

# Pseudo-count that smooths behaviour rates, so that one cart in two events is not treated as a strong signal.
_SMOOTHING_EVENTS = 10


@dataclass(frozen=True)
class PredictionTarget:
    """Label and score column names, and a function deriving the label from the horizon's event and buy counts."""

    label: str
    score: str
    occurred: Callable[[Column, Column], Column]


PURCHASE = PredictionTarget("bought", "score", lambda events, buys: buys > 0)
LAPSE = PredictionTarget("lapsed", "risk", lambda events, buys: events == 0)


def _feature_aggregates(first_day: int, cutoff_day: int) -> list[Column]:
    """Return feature aggregates over a user's days before ``cutoff_day``, normalised for history length."""
    in_history = F.col("day") < cutoff_day
    age_days = F.when(in_history, cutoff_day - F.col("day"))
    event_count = count_events(in_history, "events")
    active_days = F.count(age_days)
    weeks = max(cutoff_day - first_day, 1) / WEEK_DAYS
    return [
        *(F.log1p(count_events(in_history, name) / weeks) for name in BEHAVIORS),
        *(
            count_events(in_history, name) / (event_count + _SMOOTHING_EVENTS)
            for name in BEHAVIORS
            if name != "pv"
        ),
        F.log(F.min(age_days)),
        active_days / (F.max(age_days) + 1),
        F.sum(F.pow(F.lit(_DAILY_DECAY), age_days)),
        F.log(F.try_divide(event_count, active_days)),
    ]


def _build_examples(
    user_days: DataFrame,
    target: PredictionTarget,
    first_day: int,
    cutoff_day: int,
    horizon: int,
) -> DataFrame:
    """Return one example per user seen before ``cutoff_day``, labelled from the ``horizon`` days starting on it."""
    in_horizon = F.col("day") >= cutoff_day
    by_user = user_days.filter(F.col("day") < cutoff_day + horizon).groupBy("user_id")
    return by_user.agg(
        count_events(~in_horizon, "events").alias("history_events"),
        target.occurred(
            count_events(in_horizon, "events"), count_events(in_horizon, "buy")
        ).alias(target.label),
        F.array(*_feature_aggregates(first_day, cutoff_day)).alias("features"),
    ).filter(F.col("history_events") > 0)


def predict_users(
    events: DataFrame,
    target: PredictionTarget,
    window: BusinessWindow,
    output_dir: str,
    horizon: int = 2,
) -> DataFrame:
    """Score every user with prior activity, alongside their actual label from the holdout period.

    Writes ``model``, ``scores`` and ``quality.json`` under ``output_dir`` and returns the scores.
    """
    user_days = events.groupBy("user_id", day_number().alias("day"))
    user_days = materialize(
        user_days.agg(F.count("*").alias("events"), *count_behaviors()), "user-days"
    )
    cutoff_day = window.last_day + 1 - horizon
    train_df = _build_examples(
        user_days, target, window.first_day, cutoff_day - horizon, horizon
    )
    fit_classifier(
        train_df,
        target.label,
        len(_feature_aggregates(window.first_day, cutoff_day)),
        f"{output_dir}/model",
    )
    holdout_df = _build_examples(
        user_days, target, window.first_day, cutoff_day, horizon
    )
    scores = write_table(
        with_score(holdout_df, target.score, f"{output_dir}/model"),
        f"{output_dir}/scores",
    )
    metrics = {
        "label": target.label,
        "area_under_roc": area_under_roc(scores, target.score, target.label),
    }
    files.write_text(
        events.sparkSession, f"{output_dir}/quality.json", json.dumps(metrics)
    )
    log.info("quality on the held-out days: %s", metrics)
    return scores
