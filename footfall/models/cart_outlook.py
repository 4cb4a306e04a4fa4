"""Predict whether an item added to a cart will be purchased within a day.

Features come from the history of the user, item and category before the day of the cart event. This avoids
data leakage: training and scoring use only what a nightly table would have contained at that point in time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.calendar import DAY_S, day_number
from footfall.functions.events import is_behavior
from footfall.models.classifier import fit_classifier, with_score
from footfall.operators.journeys import JOURNEY_KEY, first_carts
from footfall.sources.scratch import materialize
from footfall.window import BusinessWindow

# Smoothing prior: the number of pseudo-events per key, and the fraction of them that are purchases.
_PRIOR_EVENTS = {"user_id": 4, "item_id": 20, "category_id": 20}
_PRIOR_BUY_SHARE = 1 / 3


def _cumulative_history(intent_events: DataFrame, subject: str) -> DataFrame:
    """Return cumulative event and purchase counts per ``subject`` and active day, excluding that day."""
    preceding_days = (
        Window.partitionBy(subject)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily = intent_events.groupBy(subject, day_number().alias("day")).agg(
        F.count("*").alias("events"), F.count_if(is_behavior("buy")).alias("buys")
    )
    totals = (
        F.coalesce(F.sum(name).over(preceding_days), F.lit(0)).alias(name)
        for name in ("events", "buys")
    )
    return daily.select(subject, "day", F.struct(*totals).alias(f"{subject}_record"))


def _smoothed_buy_share(subject: str) -> Column:
    history = F.col(f"{subject}_record")
    prior_events = _PRIOR_EVENTS[subject]
    return (history["buys"] + prior_events * _PRIOR_BUY_SHARE) / (
        history["events"] + prior_events
    )


def build_cart_examples(events: DataFrame) -> DataFrame:
    """Return the first cart event per user and item, with its ``features`` and ``converted`` label."""
    intent_events = materialize(events.filter(is_behavior("cart", "buy")), "intents")
    carts = first_carts(intent_events).withColumn("day", day_number("cart_ts"))
    for subject in _PRIOR_EVENTS:
        carts = carts.join(
            _cumulative_history(intent_events, subject), [subject, "day"]
        )
    features = F.array(*map(_smoothed_buy_share, _PRIOR_EVENTS))
    converted = F.col("delay_s").isNotNull()
    return carts.select(
        *JOURNEY_KEY,
        "cart_ts",
        converted.alias("converted"),
        features.alias("features"),
    )


def predict_carts(
    events: DataFrame, window: BusinessWindow, model_path: str
) -> DataFrame:
    """Score the carts from the window's second-to-last day, the latest day with complete labels.

    The model is trained on carts whose one-day conversion window closed before that day began.
    """
    examples = materialize(build_cart_examples(events), "carts")
    holdout_start_ts = window.end_ts + 1 - 2 * DAY_S
    train_df = examples.filter(F.col("cart_ts") + DAY_S < holdout_start_ts)
    fit_classifier(train_df, "converted", len(_PRIOR_EVENTS), model_path)
    holdout_df = examples.filter(
        F.col("cart_ts").between(holdout_start_ts, holdout_start_ts + DAY_S - 1)
    )
    return with_score(holdout_df, "score", model_path)
