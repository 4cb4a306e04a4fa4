"""Skew handling distributes hot keys across tasks without changing results."""

import pytest

from footfall.operators import audience
from footfall.operators.skew import skew_join_summary
from footfall.queries.index import all_queries, get_reference_sql
from footfall.session import session_settings
from footfall.sources.scratch import materialize
from tests.support import (
    START,
    assert_matches_sql,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
)

NO_COALESCE_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(params=[1, 40], ids=["few cuts", "many cuts"])
def any_cuts(spark, request):
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(request.param)}):
        yield


@pytest.mark.usefixtures("any_cuts")
def test_peak_minute_can_span_hour_and_day_boundaries(spark):
    midnight = START + 86_400
    events_df = make_df(
        spark,
        [(1, 1, 1, "pv", midnight + offset) for offset in (-61, -1, 0, 57, 58, 59)],
    )
    assert collect_sorted_rows(audience.user_pace(events_df)) == [(1, 6, 0, 4, 4)]


@pytest.mark.usefixtures("any_cuts")
@pytest.mark.parametrize(
    "name",
    ["user_sessions", "behavior_transitions", "crawler_suspects", "category_day_cube"],
)
def test_queries_match_reference_sql_when_users_span_partitions(spark, odd_data, name):
    query = all_queries()[name]
    assert_matches_sql(query(spark, odd_data), get_reference_sql(query), odd_data)


def test_skew_join_splits_hot_key_when_joining_own_aggregate(spark):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "xxhash64(id) AS value"
    )
    key_counts_df = skewed_df.groupBy("key").count()
    low_threshold_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, NO_COALESCE_SETTINGS | low_threshold_settings):
        plain_join_df = skewed_df.join(key_counts_df, "key")
        skew_join_df = skew_join_summary(skewed_df, key_counts_df, "key")
        assert "skew=true" in get_executed_plan(
            skew_join_df
        ) and "skew=true" not in get_executed_plan(plain_join_df)
        assert collect_sorted_rows(skew_join_df) == collect_sorted_rows(plain_join_df)
