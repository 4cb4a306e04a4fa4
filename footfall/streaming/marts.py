"""Incrementally updated marts: daily metrics, user totals, hot items and data quality alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructType

from footfall.functions.calendar import HOUR_S, day_label, day_number, period_start
from footfall.functions.events import is_behavior, is_not_true, count_behaviors
from footfall.operators import quality
from footfall.operators.cleansing import filter_to_window
from footfall.operators.counts import merge_counts
from footfall.operators.ranking import global_aggregate, top_n_per_group
from footfall.schema import EVENT_KEY, extend_schema
from footfall.sources.releases import Release, read_published
from footfall.sources.totals import RunningTotals
from footfall.streaming.events import (
    ALLOWED_LATENESS_S,
    deduplicate_stream,
    filter_on_time_rows,
)
from footfall.streaming.job import StreamJob

_USER_SCHEMA = extend_schema(
    StructType(),
    user_id=LongType(),
    last_ts=LongType(),
    frequency=LongType(),
    buy_cnt=LongType(),
)


class LiveDailyMart(StreamJob):
    """Keeps the daily mart consistent with a batch build, updating past days when late events arrive.

    Each row is exploded into two facts: the event itself, and its user's activity on that day.
    After deduplication, even the exact daily active user count is additive across batches.
    """

    def writers(self) -> dict[str, DataStreamWriter]:
        exploded_df = filter_to_window(self.feed(), self.window).withColumn(
            "is_event", F.explode(F.lit([True, False]))
        )
        event_cols = (
            F.when(F.col("is_event"), F.col(name)).alias(name)
            for name in ("item_id", "ts", "behavior")
        )
        facts_df = exploded_df.select(
            "is_event", day_number().alias("day"), "user_id", *event_cols
        )
        return {
            "mart": self.upserting(
                deduplicate_stream(facts_df, facts_df.columns), "mart", self._merge
            )
        }

    @staticmethod
    def _merge(existing_df: DataFrame | None, facts_df: DataFrame) -> DataFrame:
        newly_active_count = F.count_if(
            ~F.col("is_event") & F.col("user_id").isNotNull()
        )
        daily_df = facts_df.groupBy("day").agg(
            newly_active_count.alias("dau"), *count_behaviors()
        )
        return merge_counts(
            existing_df, daily_df.withColumn("dt", day_label()).drop("day"), ["dt"]
        )

    def result(self) -> DataFrame:
        """Return the current daily mart."""
        return self.upserted("mart")


class LiveUserTotals(StreamJob):
    """Maintains each user's last event time, frequency and purchase count for RFM scoring.

    Each batch upserts only the users it contains, so its cost does not grow with the total number of users.
    """

    def writers(self) -> dict[str, DataStreamWriter]:
        events_df = filter_to_window(self.feed(), self.window).filter(
            F.col("user_id").isNotNull()
        )
        return {
            "users": self.publishing(
                deduplicate_stream(events_df, EVENT_KEY), "users", self._stage
            )
        }

    def _totals(self, spark: SparkSession) -> RunningTotals:
        return RunningTotals(spark, f"{self.root}/users", _USER_SCHEMA, self._combine)

    @staticmethod
    def _combine(users_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("frequency", "buy_cnt"))
        return users_df.groupBy("user_id").agg(F.max("last_ts").alias("last_ts"), *sums)

    def _stage(
        self, events_df: DataFrame, current: Release | None, draft: Release
    ) -> None:
        increment_df = events_df.select(
            "user_id",
            F.col("ts").alias("last_ts"),
            F.lit(1).alias("frequency"),
            F.when(is_behavior("buy"), 1).otherwise(0).alias("buy_cnt"),
        )
        self._totals(events_df.sparkSession).upsert(increment_df, draft)

    def result(self) -> DataFrame:
        """Return the per-user totals. Recency is computed on read, since it changes for all users at midnight."""
        users_df = self._totals(self.spark).read()
        recency = global_aggregate(users_df, F.max(day_number("last_ts"))) - day_number(
            "last_ts"
        )
        return users_df.select(
            "user_id", "last_ts", recency.alias("recency_d"), "frequency", "buy_cnt"
        )


class HotItems(StreamJob):
    """Ranks the most viewed items over a one-hour window that slides every 15 minutes.

    Each view is counted once in its 15-minute bucket (``quarter``), rather than in each of the four overlapping
    windows. After every batch, the open windows are re-ranked from their buckets. Once no on-time view can fall
    into a window, its ranking is final and the underlying counts and deduplication keys are evicted.
    """

    places = 5
    length_s = HOUR_S
    slide_s = HOUR_S // 4

    def writers(self) -> dict[str, DataStreamWriter]:
        views_df = filter_on_time_rows(self.feed(), self.window).filter(
            is_behavior("pv")
        )
        distinct_views_df = deduplicate_stream(
            views_df, ["user_id", "item_id", "event_time"]
        )
        return {"ranking": self.publishing(distinct_views_df, "ranking", self._stage)}

    def _first_open_window(self, current: Release | None) -> int:
        """Return the start of the earliest window that can still receive on-time views."""
        latest_bucket = (
            current.read("quarters").agg(F.max("quarter")).first()[0]
            if current
            else None
        )
        earliest_view_ts = (
            self.window.start_ts
            if latest_bucket is None
            else latest_bucket - ALLOWED_LATENESS_S
        )
        return earliest_view_ts - self.length_s + self.slide_s

    def _stage(
        self, views_df: DataFrame, current: Release | None, draft: Release
    ) -> None:
        first_open_start = self._first_open_window(current)
        bucket = period_start(F.unix_seconds("event_time"), self.slide_s).alias(
            "quarter"
        )
        existing_df = (
            current.read("quarters").filter(F.col("quarter") >= first_open_start)
            if current
            else None
        )
        bucket_counts_df = merge_counts(
            existing_df,
            views_df.select(bucket, "item_id", F.lit(1).alias("views")),
            ["quarter", "item_id"],
        )
        is_open = F.col("window_start") >= first_open_start
        ranking_df = self._ranked(draft.write("quarters", bucket_counts_df)).filter(
            is_open
        )
        draft.write(
            "windows",
            (
                ranking_df.unionByName(current.read("windows").filter(~is_open))
                if current
                else ranking_df
            ),
        )

    def _ranked(self, bucket_counts_df: DataFrame) -> DataFrame:
        window_starts = F.array(
            *(
                F.col("quarter") - offset_s
                for offset_s in range(0, self.length_s, self.slide_s)
            )
        )
        grouped = bucket_counts_df.withColumn(
            "window_start", F.explode(window_starts)
        ).groupBy("window_start", "item_id")
        window_counts_df = grouped.agg(F.sum("views").alias("views"))
        return top_n_per_group(
            window_counts_df,
            ["window_start"],
            self.places,
            [F.desc("views"), "item_id"],
        )

    def open_quarters(self) -> DataFrame:
        """Return the ``views`` per ``quarter`` and item that have not been evicted yet."""
        return read_published(self.spark, f"{self.root}/ranking", "quarters")

    def result(self) -> DataFrame:
        """Return the ranking for every window, including open ones."""
        ranking_df = read_published(self.spark, f"{self.root}/ranking", "windows")
        return ranking_df.select("window_start", "place", "item_id", "views")


class QualityMonitor(StreamJob):
    """Applies the raw layer's quality rules per arrival hour, to alert well before the nightly quality gate.

    Alerts are recorded in the output table and never stop the stream.
    """

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"hours": self.upserting(self.feed(), "hours", self._merge)}

    def _merge(self, existing_df: DataFrame | None, batch_df: DataFrame) -> DataFrame:
        in_window = self.window.holds_ts()
        metrics_df = batch_df.groupBy(
            period_start(F.col("arrival_ts"), HOUR_S).alias("hour_start")
        ).agg(
            F.count("*").alias("row_count"),
            *quality.raw_violation_counts(),
            F.count_if(is_not_true(in_window)).alias("outside_window"),
            F.count_if(
                in_window & (F.try_subtract("arrival_ts", "ts") > ALLOWED_LATENESS_S)
            ).alias("late_rows"),
        )
        alert = (
            F.when(quality.has_hard_violation(), quality.HARD)
            .when(
                quality.reaches_loss_limit(F.col("outside_window"), F.col("row_count")),
                quality.SOFT,
            )
            .otherwise("OK")
        )
        return merge_counts(existing_df, metrics_df, ["hour_start"]).withColumn(
            "alert", alert
        )

    def result(self) -> DataFrame:
        """Return the quality metrics and alert level for each hour."""
        return self.upserted("hours")
