"""Event-time streaming jobs that sessionize user events and track cart conversion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType, StructType

from footfall.functions.calendar import HOUR_S, period_start
from footfall.functions.events import is_behavior, is_not_true
from footfall.operators.cleansing import filter_to_window, valid_rows
from footfall.operators.journeys import JOURNEY_KEY
from footfall.operators.visits import VISIT_GAP_S
from footfall.schema import EVENT_KEY, FEED_SCHEMA, extend_schema
from footfall.sources.tables import read_table
from footfall.streaming.events import is_on_time, filter_on_time_rows
from footfall.streaming.job import TRANSIENT_STATE_SETTINGS, StreamJob

_VISIT_SCHEMA = extend_schema(
    StructType(),
    user_id=LongType(),
    start_ts=LongType(),
    end_ts=LongType(),
    events=LongType(),
    buys=LongType(),
)
_REJECTED_EVENT_SCHEMA = extend_schema(FEED_SCHEMA, reason=StringType())
_OUTCOME_SCHEMA = extend_schema(
    StructType(),
    user_id=LongType(),
    item_id=LongType(),
    cart_ts=LongType(),
    buy_ts=LongType(),
    outcome=StringType(),
)


def _to_visit_schema(sessions: DataFrame) -> DataFrame:
    return sessions.drop("session_window").toDF(*_VISIT_SCHEMA.names)


def _sessionize_events(events: DataFrame) -> DataFrame:
    # State fields are named after their aggregate function, and the state reader confuses duplicate names.
    sessions = events.groupBy(
        F.session_window("event_time", f"{VISIT_GAP_S} seconds"), "user_id"
    )
    return _to_visit_schema(
        sessions.agg(
            F.min("ts"),
            F.max("ts"),
            F.count("*"),
            F.sum(is_behavior("buy").cast("bigint")),
        )
    )


def _merge_visits(visits: DataFrame) -> DataFrame:
    """Merge each user's visits that overlap or fall within the session gap of each other."""
    gap_duration = F.make_interval(
        secs=F.col("end_ts") - F.col("start_ts") + VISIT_GAP_S
    )
    sessions = visits.groupBy(
        F.session_window(F.timestamp_seconds("start_ts"), gap_duration), "user_id"
    )
    return _to_visit_schema(
        sessions.agg(F.min("start_ts"), F.max("end_ts"), F.sum("events"), F.sum("buys"))
    )


class LiveVisits(StreamJob):
    """Writes each visit once no on-time event can extend it, then evicts its state.

    An out-of-order event that bridges two visits merges them.
    """

    short_run_settings = TRANSIENT_STATE_SETTINGS

    def writers(self) -> dict[str, DataStreamWriter]:
        # Unlike dropDuplicates, an aggregation combines duplicate events before the shuffle.
        events = (
            filter_on_time_rows(self.feed(), self.window)
            .groupBy(*EVENT_KEY, "event_time")
            .count()
        )
        visits = _sessionize_events(events).withColumn(
            "dt", self.window.dt_of("start_ts")
        )
        reason = F.when(F.col("arrival_ts") < F.col("ts"), "early").otherwise("late")
        rejected = (
            filter_to_window(self.feed(), self.window)
            .filter(is_not_true(is_on_time()))
            .withColumn("reason", reason)
        )
        return {
            "visits": self.appending(visits, "visits").partitionBy("dt"),
            "untimely": self.appending(rejected, "untimely"),
        }

    def finished(self) -> DataFrame:
        """Return the closed visits, which can no longer change."""
        return read_table(self.spark, f"{self.root}/visits", _VISIT_SCHEMA)

    def unfinished(self) -> DataFrame:
        """Return the visits still open after the last batch, read from the checkpoint without affecting the job.

        Combines the open sessions in the state store with the events still waiting for the watermark.
        """
        session_state, event_state = (
            self.spark.read.load(
                self.checkpoint("visits"), "statestore", operatorId=operator_id
            )
            for operator_id in (0, 1)
        )
        return _merge_visits(
            _to_visit_schema(session_state.select("value.*")).union(
                _sessionize_events(event_state.select("key.*"))
            )
        )

    def untimely(self) -> DataFrame:
        """Return the rows rejected for arriving late or before their event time, with a ``reason`` column."""
        return read_table(self.spark, f"{self.root}/untimely", _REJECTED_EVENT_SCHEMA)

    def result(self) -> DataFrame:
        """Return all visits, both closed and open."""
        return self.finished().unionByName(self.unfinished())


class CartFollowUp(StreamJob):
    """Labels each cart event ``bought`` if a purchase follows within an hour, and ``remind`` otherwise.

    Cart events are grouped into 15-minute slots, together with purchases up to an hour after the slot ends.
    State is two sets of timestamps per user, item and slot, so it is bounded and unaffected by duplicate rows,
    and it avoids the pairwise matching of a stream-stream join. The cart and purchase events of
    open slots are also stored in a small table, so input files can be archived once they are read.
    """

    patience_s = HOUR_S
    slot_s = HOUR_S // 4

    def writers(self) -> dict[str, DataStreamWriter]:
        cart_and_buy_events = valid_rows(self.feed(), self.window).filter(
            is_on_time() & is_behavior("cart", "buy")
        )
        return {
            "outcomes": self.appending(self._outcomes(self.feed()), "outcomes"),
            "pending": self.upserting(
                cart_and_buy_events.select(*EVENT_KEY, "arrival_ts"),
                "pending",
                self._still_pending,
            ),
        }

    def _unsettled(self, events: DataFrame) -> DataFrame:
        """Filter to events in open slots. Slots close in time order, so these all follow the last written slot."""
        open_start_ts = (
            self.settled()
            .agg(F.max(period_start(F.col("cart_ts"), self.slot_s)) + self.slot_s)
            .first()[0]
        )
        return events.filter(F.col("ts") >= (open_start_ts or self.window.start_ts))

    def _still_pending(self, existing: DataFrame | None, batch: DataFrame) -> DataFrame:
        events = batch.unionByName(self._unsettled(existing)) if existing else batch
        return events.groupBy(*EVENT_KEY).agg(F.min("arrival_ts").alias("arrival_ts"))

    def _outcomes(self, feed: DataFrame) -> DataFrame:
        sliding_window = F.window(
            "event_time",
            f"{self.slot_s + self.patience_s} seconds",
            f"{self.slot_s} seconds",
        )
        in_first_slot = F.col("ts") < F.unix_seconds("span.start") + self.slot_s
        carts, buys = (
            F.collect_set(F.when(is_behavior(behavior), F.col("ts")))
            for behavior in ("cart", "buy")
        )
        cart_ts = F.col("cart_ts")
        buy_ts = F.array_min(
            F.filter("buys", lambda ts: ts.between(cart_ts, cart_ts + self.patience_s))
        )
        return (
            filter_on_time_rows(feed, self.window)
            .withColumn("span", sliding_window)
            .filter(is_behavior("buy") | (is_behavior("cart") & in_first_slot))
            .groupBy("span", *JOURNEY_KEY)
            .agg(carts.alias("carts"), buys.alias("buys"))
            .withColumn("cart_ts", F.explode("carts"))
            .select(*JOURNEY_KEY, "cart_ts", buy_ts.alias("buy_ts"))
            .withColumn(
                "outcome",
                F.when(F.col("buy_ts").isNull(), "remind").otherwise("bought"),
            )
        )

    def settled(self) -> DataFrame:
        """Return the written outcomes, which are final."""
        return read_table(self.spark, f"{self.root}/outcomes", _OUTCOME_SCHEMA)

    def result(self) -> DataFrame:
        """Return the final outcomes plus provisional ones for pending carts, assuming no more events arrive."""
        return self.settled().unionByName(
            self._outcomes(self._unsettled(self.upserted("pending")))
        )
