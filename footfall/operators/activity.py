"""A shared pre-aggregation of the event log from which all distinct-user metrics are derived.

Counting distinct users requires a shuffle by user. The funnel, daily metrics, RFM totals and raw-layer checks
would each need their own; here they share one shuffle and then operate on roughly one row per user.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.calendar import day_label, day_number
from footfall.functions.events import (
    has_illegal_behavior,
    has_illegal_ts,
    has_known_behavior,
    count_events,
    count_behaviors,
)
from footfall.operators import marts
from footfall.operators.cleansing import filter_to_window
from footfall.operators.counts import sum_counts
from footfall.schema import BEHAVIORS
from footfall.sources.scratch import materialize
from footfall.window import BusinessWindow

# A user's active days are stored as one bitmap per block of this many days.
_BLOCK_DAYS = 64


def _summarise_activity(rows: DataFrame, window: BusinessWindow) -> DataFrame:
    """Count events per day and, in rows flagged ``per_user``, per user and block of days."""
    day_offset = F.when(window.holds_ts(), day_number() - window.first_day)
    group_keys = {
        "block": F.floor(F.col("day_offset") / _BLOCK_DAYS),
        "illegal_ts": has_illegal_ts(),
        "kind": F.when(has_known_behavior(), BEHAVIORS[0]).otherwise(F.col("behavior")),
    }
    keyed = rows.withColumn("day_offset", day_offset).withColumns(group_keys)
    summary = keyed.groupingSets(
        [["user_id", *group_keys], ["day_offset"]], "user_id", *group_keys, "day_offset"
    ).agg(
        (F.grouping("user_id") == 0).alias("per_user"),
        F.count("*").alias("events"),
        *count_behaviors(),
        F.max("ts").alias("ts"),
        F.expr(f"bit_or(shiftleft(1L, day_offset % {_BLOCK_DAYS}))").alias("day_bits"),
    )
    return summary.withColumnRenamed("kind", "behavior")


class ActivitySummary:
    """A materialized summary of ``rows``, where each input row counts as one event.

    Each ``per_user`` row aggregates ``events`` for one user, with a count per known behaviour and the latest ``ts``.
    The first known ``behavior`` is a placeholder for all four. Unknown behaviours, invalid timestamps and timestamps
    outside the window are grouped separately, so the raw layer's row-level rules also apply to the summary.
    """

    def __init__(self, rows: DataFrame, window: BusinessWindow) -> None:
        summary = materialize(_summarise_activity(rows, window), "activity")
        self.window = window
        self.per_user = summary.filter("per_user")
        self._kept = filter_to_window(self.per_user, window)
        self._per_day = filter_to_window(summary.filter(~F.col("per_user")), window)

    def funnel(self) -> DataFrame:
        """Return the event count ``cnt`` and distinct ``users`` per behaviour within the window."""
        user_counts = sum_counts(self._kept.select("user_id", *BEHAVIORS), ["user_id"])
        unpivoted = user_counts.unpivot(
            "user_id", list(BEHAVIORS), "behavior", "events"
        ).filter(F.col("events") > 0)
        known_counts = unpivoted.groupBy("behavior").agg(
            F.sum("events").alias("cnt"), F.count("user_id").alias("users")
        )
        return known_counts.unionByName(
            marts.funnel(self._kept.filter(has_illegal_behavior()), "events")
        )

    def user_totals(self) -> DataFrame:
        """Return each user's ``last_day``, ``frequency`` and ``buy_cnt`` within the window."""
        return self._kept.groupBy("user_id").agg(
            F.max(day_number()).alias("last_day"),
            F.sum("events").alias("frequency"),
            F.sum("buy").alias("buy_cnt"),
        )

    def days(self) -> DataFrame:
        """Return exact ``dau``, total ``events`` and per-behaviour counts for each ``dt`` in the window."""
        subtotals = self._per_day.unionByName(
            self._active_users(), allowMissingColumns=True
        )
        dt = day_label((F.col("day_offset") + self.window.first_day).cast("int")).alias(
            "dt"
        )
        return subtotals.groupBy(dt).agg(
            *(
                count_events(weight=name).alias(name)
                for name in ("dau", "events", *BEHAVIORS)
            )
        )

    def _active_users(self) -> DataFrame:
        """Return ``dau`` subtotals per ``day_offset``. Users with the same bitmap are counted before it is exploded."""
        with_user_id = self._kept.filter(F.col("user_id").isNotNull())
        user_bitmaps = with_user_id.groupBy("user_id", "block").agg(
            F.bit_or("day_bits").alias("day_bits")
        )
        return (
            user_bitmaps.groupBy("block", "day_bits")
            .agg(F.count("*").alias("dau"))
            .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_BLOCK_DAYS - 1))))
            .filter(F.bit_get("day_bits", "bit") == 1)
            .select(
                (F.col("block") * _BLOCK_DAYS + F.col("bit")).alias("day_offset"), "dau"
            )
        )
