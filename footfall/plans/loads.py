"""Incremental jobs that process the feed's nightly loads.

Each job takes complete loads, skips those already processed, and handles the rest in one pass with the
same result as sequential processing. Nightly runs and backfills after an outage therefore use the same call.
"""

import math
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from footfall.operators import marts, quality
from footfall.operators.cleansing import (
    first_arrival_aggregates,
    filter_to_window,
    event_join_condition,
)
from footfall.operators.counts import merge_counts
from footfall.schema import DETAIL_SCHEMA, EVENT_COLUMNS, EVENT_KEY, extend_schema
from footfall.session import run_concurrently
from footfall.sources.detail import get_distinct_days, day_partition_filter
from footfall.sources.releases import (
    get_current_release,
    create_draft_release,
    read_published,
)
from footfall.sources.scratch import materialize
from footfall.sources.sinks import by_day, write_partitions, write_table
from footfall.sources.tables import read_table
from footfall.window import BusinessWindow

_PUBLISHED_SCHEMA = extend_schema(
    DETAIL_SCHEMA, load_dt=StringType(), attempt=StringType()
)
_CHANGE_SCHEMA = extend_schema(DETAIL_SCHEMA, increment=IntegerType())


def _distinct_names(df: DataFrame, column: str) -> list[str]:
    """Collect the sorted, distinct load or file names in ``column``. The result is as small as a directory listing."""
    return sorted(name for (name,) in df.select(column).distinct().collect())


def split_into_increments(
    df: DataFrame, column: str, num_increments: int
) -> Iterator[DataFrame]:
    """Split a backlog into consecutive batches of complete loads or files, identified by ``column``."""
    names = _distinct_names(df, column)
    if not names:
        yield df
    batch_size = math.ceil(len(names) / num_increments)
    while names:
        batch = names[:batch_size]
        names = names[batch_size:]
        yield df.filter(F.col(column).between(batch[0], batch[-1]))


def _is_passing_load(verdicts: dict[str, str]) -> Column:
    return F.col("load_dt").isin(
        [load for load, verdict in verdicts.items() if verdict == quality.PASS]
    )


class GatedDetail:
    """A detail table that accepts only loads that pass quality checks. A failing load is quarantined in full.

    Each load writes its own subpartitions under the day partitions, with rows tagged by attempt ID. Readers
    see only attempts whose reports were published, so each load becomes visible atomically
    and partial output from an interrupted attempt stays hidden.
    """

    def __init__(self, spark: SparkSession, root: str, window: BusinessWindow) -> None:
        self.spark = spark
        self.window = window
        self.quarantine_path = f"{root}/quarantine"
        self._detail_path = f"{root}/detail"
        self._reports_root = f"{root}/reports"

    def read(self) -> DataFrame:
        """Return the published events, each with the ``load_dt`` of its source load."""
        return self._events_of(*self._history())

    def reports(self) -> DataFrame:
        """Return one row per processed load with its quality metrics, ``verdict`` and ``published_rows``."""
        return read_published(self.spark, self._reports_root, "loads")

    def take(self, feed: DataFrame) -> None:
        """Validate the new loads in ``feed``, publish or quarantine each one, and update the load reports."""
        prior_verdicts, attempt_ids = self._history()
        pending = feed.filter(~F.col("load_dt").isin(list(prior_verdicts)))
        checks = materialize(quality.check_loads(pending, self.window), "load-checks")
        verdicts = dict(checks.select("load_dt", "verdict").collect())
        attempt_id = self._stage(pending, verdicts)
        row_counts = (
            self._events_of(verdicts, [attempt_id])
            .groupBy("load_dt")
            .agg(F.count("*").alias("published_rows"))
        )
        reports = checks.join(row_counts, "load_dt", "left").fillna(
            {"published_rows": 0}
        )
        draft = create_draft_release(self.spark, self._reports_root)
        draft.write(
            "loads", reports.unionByName(self.reports()) if prior_verdicts else reports
        )
        draft.publish(
            verdicts=prior_verdicts | verdicts, attempts=[*attempt_ids, attempt_id]
        )

    def _history(self) -> tuple[dict[str, str], list[str]]:
        """Return the verdict for each processed load and the IDs of committed attempts."""
        current = get_current_release(self.spark, self._reports_root)
        return (
            (current.notes["verdicts"], current.notes["attempts"])
            if current
            else ({}, [])
        )

    def _events_of(self, verdicts: dict[str, str], attempt_ids: list[str]) -> DataFrame:
        events = read_table(self.spark, self._detail_path, _PUBLISHED_SCHEMA)
        return events.filter(
            _is_passing_load(verdicts) & F.col("attempt").isin(attempt_ids)
        ).drop("attempt")

    def _stage(self, loads: DataFrame, verdicts: dict[str, str]) -> str:
        """Write passing loads to the table without publishing them, quarantine the rest, and return the attempt ID."""
        attempt_id = uuid.uuid4().hex
        is_passing = _is_passing_load(verdicts)
        events = self._unseen(loads.filter(is_passing)).withColumn(
            "attempt", F.lit(attempt_id)
        )
        run_concurrently(
            self.spark,
            lambda: write_partitions(events, self._detail_path, ["dt", "load_dt"]),
            lambda: write_partitions(
                loads.filter(~is_passing), self.quarantine_path, ["load_dt"]
            ),
        )
        return attempt_id

    def _unseen(self, loads: DataFrame) -> DataFrame:
        """Return deduplicated events that are not yet published, each attributed to the earliest load containing it."""
        incoming = filter_to_window(loads, self.window).withColumn(
            "dt", self.window.dt_of()
        )
        events = (
            incoming.groupBy(*EVENT_KEY)
            .agg(*first_arrival_aggregates("load_dt"))
            .withColumn("dt", self.window.dt_of())
        )
        published = self.read().filter(
            day_partition_filter(get_distinct_days(incoming))
        )
        return by_day(
            events.join(published, event_join_condition(events, published), "anti")
        )


def _category_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the events that ``incoming`` inserts or reassigns from their ``old_category_id``."""
    combined = existing.select(*EVENT_COLUMNS, F.lit(True).alias("known")).unionByName(
        incoming.select(*EVENT_COLUMNS, F.lit(False).alias("known"))
    )
    events = combined.groupBy(*EVENT_KEY).agg(
        F.min("category_id").alias("category_id"),
        F.min(F.when(F.col("known"), F.col("category_id"))).alias("old_category_id"),
        F.bool_or("known").alias("known"),
    )
    is_unchanged = F.col("known") & F.col("category_id").eqNullSafe(
        F.col("old_category_id")
    )
    return events.filter(~is_unchanged)


def update_category_mart(
    feed: DataFrame, root: str, window: BusinessWindow
) -> DataFrame:
    """Apply the new loads in ``feed`` to the category mart stored under ``root`` and return the updated mart.

    A changelog partitioned by day tracks each event's category, so raw loads are never reread.
    Redelivered events count once, and a duplicate with a lower ``category_id`` reassigns the event to that category.
    """
    spark = feed.sparkSession
    current = get_current_release(spark, f"{root}/mart")
    draft = create_draft_release(spark, f"{root}/mart")
    applied_loads = current.notes["loads"] if current else []
    pending = feed.filter(~F.col("load_dt").isin(applied_loads))
    incoming = (
        filter_to_window(pending, window)
        .filter(F.col("behavior").isNotNull())
        .withColumn("dt", window.dt_of())
    )
    new_loads, days = run_concurrently(
        spark,
        lambda: _distinct_names(pending, "load_dt"),
        lambda: get_distinct_days(incoming),
    )
    changelog = read_table(spark, f"{root}/changes", _CHANGE_SCHEMA)
    changelog = changelog.filter(
        day_partition_filter(days) & (F.col("increment") < draft.number)
    )
    changes = by_day(
        _category_changes(changelog, incoming).withColumn("dt", window.dt_of())
    )
    changes = write_table(changes, f"{root}/changes/increment={draft.number}", ["dt"])
    additions = changes.select("category_id", "behavior", F.lit(1).alias("sign"))
    retractions = changes.filter("known").select(
        "old_category_id", "behavior", F.lit(-1)
    )
    delta = marts.category_mart(additions.union(retractions), "sign").drop("cvr")
    totals = merge_counts(
        current and current.read("categories"), delta, ["category_id"]
    )
    mart = draft.write(
        "categories", marts.with_conversion_rate(totals.filter(F.col("pv") > 0))
    )
    draft.publish(loads=applied_loads + new_loads)
    return mart
