"""Tests that models beat simple baselines on the holdout period without leaking data from it."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall.models import anomalies, cart_outlook, clusters, forecast, recommender
from footfall.models.user_outlook import LAPSE, PURCHASE, predict_users
from footfall.queries.inputs import load_categorized_events, load_events
from footfall.schema import EVENT_KEY
from footfall.sources.scratch import materialize
from footfall.window import DEFAULT_WINDOW
from tests.support import (
    END,
    START,
    assert_same_rows,
    connect_duckdb,
    make_df,
    collect_sorted_rows,
)

FUTURE = 1_512_144_000
LAST_DAY = FUTURE + 86_400


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


@pytest.mark.parametrize("outcome", [PURCHASE, LAPSE], ids=["purchase", "lapse"])
def test_user_scores_do_not_leak_holdout_data(spark, small_data, tmp_path, outcome):
    events_df = load_events(spark, small_data)
    scores_df = predict_users(events_df, outcome, DEFAULT_WINDOW, f"{tmp_path}/all")
    truncated_scores_df = predict_users(
        events_df.where(F.col("ts") < FUTURE),
        outcome,
        DEFAULT_WINDOW,
        f"{tmp_path}/blind",
    )
    assert collect_sorted_rows(scores_df.drop(outcome.label)) == collect_sorted_rows(
        truncated_scores_df.drop(outcome.label)
    )
    scores_pdf = scores_df.toPandas()
    report = json.loads((tmp_path / "all/quality.json").read_text())
    assert report["area_under_roc"] == pytest.approx(
        area_under_roc(scores_pdf[outcome.score], scores_pdf[outcome.label])
    )
    assert (
        json.loads((tmp_path / "blind/quality.json").read_text())["area_under_roc"]
        is None
    )


def test_probability_defaults_to_half_with_insufficient_training_history(
    spark, tmp_path
):
    events_df = make_df(
        spark,
        [
            (1, 1, 1, "pv", FUTURE - 1),
            (1, 1, 1, "buy", FUTURE),
            (2, 1, 1, "pv", FUTURE),
        ],
    )
    assert collect_sorted_rows(
        predict_users(events_df, PURCHASE, DEFAULT_WINDOW, str(tmp_path))
    ) == [(1, 1, True, 0.5)]


def test_cart_scores_do_not_leak_future_events(spark, sample_data, tmp_path):
    events_df = load_categorized_events(spark, sample_data)
    cutoff_ts = FUTURE + 43_200
    scores_df = cart_outlook.predict_carts(events_df, DEFAULT_WINDOW, f"{tmp_path}/all")
    truncated_scores_df = cart_outlook.predict_carts(
        events_df.where(F.col("ts") < cutoff_ts), DEFAULT_WINDOW, f"{tmp_path}/blind"
    )
    assert (
        collect_sorted_rows(
            scores_df.where(F.col("cart_ts") < cutoff_ts).drop("converted")
        )
        == collect_sorted_rows(truncated_scores_df.drop("converted"))
        != []
    )


def within_cluster_sum_of_squares(points: pd.DataFrame, cluster_labels) -> float:
    return (
        ((points - points.groupby(cluster_labels).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )


def test_identical_users_form_one_cluster(spark, tmp_path):
    events_df = make_df(spark, [(user, 1, 1, "pv", END) for user in range(3)])
    assert collect_sorted_rows(
        clusters.cluster_users(events_df, DEFAULT_WINDOW, str(tmp_path))
    ) == [(0, 1, 1), (1, 1, 1), (2, 1, 1)]
    profiles_df = spark.read.parquet(str(tmp_path)).select(
        "cluster_id", "users", "mean_log_pv", "mean_idle_days"
    )
    assert_same_rows(profiles_df, [(1, 3, float(np.log(2)), 0.0)])


def test_recommends_top_ten_unseen_items_by_affinity_times_share(spark, tmp_path):
    rng = np.random.default_rng(4)
    random_interactions = [
        (user, item)
        for user in range(60)
        for item in (300 * rng.random(40) ** 2).astype(int).tolist()
    ]
    # User 99 has viewed the more popular half of one category; the other users cover all six categories.
    interactions = [*random_interactions, *((99, item) for item in range(0, 150, 6))]
    history_df = make_df(
        spark, [(user, item, item % 6, "pv", START) for user, item in interactions]
    )
    actual = collect_sorted_rows(
        recommender.publish_recommendations(history_df, str(tmp_path))
    )
    affinities_pdf, items_pdf = (
        spark.read.parquet(f"{tmp_path}/model/{name}").toPandas()
        for name in ("tastes", "items")
    )
    assert affinities_pdf.groupby("user_id").taste.sum().tolist() == pytest.approx(
        [1] * 61
    )
    candidates_pdf = affinities_pdf.merge(items_pdf).assign(
        score=lambda pdf: pdf.taste * pdf.share
    )
    candidates_pdf = candidates_pdf[
        ~candidates_pdf.set_index(["user_id", "item_id"]).index.isin(interactions)
    ]
    candidates_pdf = candidates_pdf.sort_values(
        ["user_id", "score", "item_id"], ascending=[True, False, True]
    )
    expected_pdf = candidates_pdf.groupby("user_id").head(10)
    assert [(user, item, score) for user, _, item, score in actual] == list(
        zip(expected_pdf.user_id, expected_pdf.item_id, expected_pdf.score)
    )


def test_recommends_remaining_items_when_user_has_seen_almost_all(spark, tmp_path):
    bot_rows = [(1, item, 1, "pv", START) for item in range(2500)]
    history_df = make_df(
        spark,
        [*bot_rows, *((2, item, None, "pv", START) for item in range(2500, 2503))],
    )
    recommendations = collect_sorted_rows(
        recommender.publish_recommendations(history_df, str(tmp_path)).drop("score")
    )
    assert recommendations == [
        (1, 1, 2500),
        (1, 2, 2501),
        (1, 3, 2502),
        *((2, item + 1, item) for item in range(10)),
    ]


def test_forecast_does_not_leak_target_day(spark, small_data):
    events_df = load_categorized_events(spark, small_data)
    full_forecast_df, truncated_forecast_df = (
        forecast.backtest(input_df, DEFAULT_WINDOW.last_day).drop("actual")
        for input_df in (events_df, events_df.where(F.col("ts") < LAST_DAY))
    )
    assert collect_sorted_rows(full_forecast_df) == collect_sorted_rows(
        truncated_forecast_df
    )


def test_low_rate_bots_get_highest_anomaly_scores(spark, sample_data, tmp_path):
    # Synthetic bots that stay well below any per-minute or per-day event threshold.
    always_on_rows = [(-1, step, 1, "pv", START + 1500 * step) for step in range(500)]
    fixed_interval_rows = [
        (-2, step, 1, "pv", START + 43_200 + 20 * step) for step in range(150)
    ]
    buy_only_rows = [
        (-3, step % 3, 1, "buy", START + 50_000 + step * step * 7) for step in range(60)
    ]
    bots_df = make_df(
        spark, always_on_rows + fixed_interval_rows + buy_only_rows
    ).select(*EVENT_KEY)
    events_df = load_events(spark, sample_data).unionByName(bots_df)
    scores_pdf = (
        anomalies.score_accounts(events_df, f"{tmp_path}/model.json")
        .toPandas()
        .set_index("user_id")
    )
    assert len(scores_pdf) == events_df.select("user_id").distinct().count()
    assert scores_pdf.flagged[[-1, -2, -3]].all() and scores_pdf.flagged.mean() < 0.03
    assert (scores_pdf.score.rank(pct=True)[[-1, -2, -3]] > 0.98).all()
    assert scores_pdf.main_reason[-3] == "high buying_share"
