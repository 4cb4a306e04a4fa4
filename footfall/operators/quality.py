"""Twelve data quality checks for the raw layer, detail layer and funnel mart.

Each layer is aggregated into a single-row profile in Spark, and the checks are evaluated on those metrics.
A failed HARD check blocks delivery; a failed SOFT check only warns.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from footfall.functions.events import (
    has_illegal_behavior,
    has_illegal_ts,
    is_behavior,
    count_events,
    count_behaviors,
)
from footfall.operators.ranking import global_aggregate
from footfall.schema import EVENT_KEY
from footfall.sources.scratch import materialize
from footfall.window import BusinessWindow

HARD, SOFT = "HARD", "SOFT"
PASS, FAIL = "PASS", "FAIL"

# Client clocks are unreliable, so tolerate some invalid raw timestamps and some row loss during cleaning.
RAW_ILLEGAL_TS_LIMIT = 500
LOSS_LIMIT_PERCENT = 5


@dataclass(frozen=True)
class Anchors:
    """Expected counts for a delivery. A check passes if its expected count is ``None``."""

    raw_rows: int | None = None
    raw_users: int | None = None
    detail_rows: int | None = None
    buy_events: int | None = None
    buy_users: int | None = None


# Expected counts for the full delivery with the default business window.
FULL_DELIVERY_COUNTS = Anchors(
    raw_rows=100_150_807,
    raw_users=987_994,
    detail_rows=100_095_182,
    buy_events=2_015_839,
    buy_users=672_404,
)


@dataclass(frozen=True)
class CheckResult:
    """The result of one check. If the metric cannot be computed, ``actual`` is ``None`` and the check fails."""

    name: str
    level: str
    actual: Any
    expect: str
    passed: bool


def raw_violation_counts(weight: str | None = None) -> list[Column]:
    """Return aggregate expressions that count violations of the raw layer's validation rules."""
    return [
        count_events(F.col("user_id").isNull(), weight).alias("null_users"),
        count_events(has_illegal_behavior(), weight).alias("bad_behaviors"),
        count_events(has_illegal_ts(), weight).alias("illegal_ts"),
    ]


def has_hard_violation() -> Column:
    """Check whether the counts from ``raw_violation_counts`` should block delivery."""
    return (F.col("null_users") > 0) | (F.col("bad_behaviors") > 0)


def reaches_loss_limit(
    dropped_rows: Column | int, total_rows: Column | int
) -> Column | bool:
    """Check whether the ratio of ``dropped_rows`` to ``total_rows`` reaches the warning threshold."""
    return dropped_rows * 100 >= total_rows * LOSS_LIMIT_PERCENT


def subtotals(df: DataFrame, *day_keys: str) -> tuple[DataFrame, DataFrame]:
    """Materialize two sets of row counts in one pass: by user and behaviour, and by ``dt`` and ``day_keys``.

    For the checks, both are also grouped by the sign of ``ts``, and the second by ``broken_key`` (any null key column).
    """
    has_null_key = reduce(or_, (F.col(name).isNull() for name in EVENT_KEY))
    flagged_df = df.withColumns({"ts": F.signum("ts"), "broken_key": has_null_key})
    user_cols = ["user_id", "behavior"]
    day_cols = ["dt", "broken_key", *day_keys]
    counts = flagged_df.groupingSets(
        [["ts", *user_cols], ["ts", *day_cols]], "ts", *user_cols, *day_cols
    ).agg((F.grouping("user_id") == 0).alias("per_user"), F.count("*").alias("rows"))
    materialized = materialize(counts, "subtotals")
    return materialized.filter("per_user"), materialized.filter(~F.col("per_user"))


def profile_raw(raw_df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return one row with the raw layer's ``row_count``, distinct ``users`` and ``raw_violation_counts``."""
    return raw_df.agg(
        count_events(weight=weight).alias("row_count"),
        F.count_distinct("user_id").alias("users"),
        *raw_violation_counts(weight),
    )


def profile_detail(detail_df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return one row with ``row_count``, ``illegal_ts``, ``first_dt``, ``last_dt`` and ``key_violations``.

    A key violation is a duplicate event or a row with a null key column.
    If ``weight`` is set, ``detail_df`` must hold the daily ``subtotals`` of already deduplicated events.
    """
    if weight:
        return detail_df.agg(
            count_events(weight=weight).alias("row_count"),
            count_events(has_illegal_ts(), weight).alias("illegal_ts"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            count_events(F.col("broken_key"), weight).alias("key_violations"),
        )
    daily_counts = detail_df.groupBy("dt").agg(
        F.count("*").alias("rows"), F.count_if(has_illegal_ts()).alias("illegal")
    )
    profile = daily_counts.agg(
        count_events(weight="rows").alias("row_count"),
        count_events(weight="illegal").alias("illegal_ts"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )
    distinct_key_count = global_aggregate(detail_df, F.count_distinct(*EVENT_KEY))
    return profile.withColumn("key_violations", F.col("row_count") - distinct_key_count)


def profile_funnel(funnel_mart: DataFrame) -> DataFrame:
    """Return one row with the funnel mart's event count per behaviour and its number of ``buyers``."""
    return funnel_mart.agg(
        *count_behaviors("cnt"),
        count_events(is_behavior("buy"), "users").alias("buyers"),
    )


def check_loads(feed: DataFrame, window: BusinessWindow) -> DataFrame:
    """Apply the raw layer's validation rules to each ``load_dt``. A high ``loss_rate`` warns but never blocks."""
    in_window_key = F.when(window.holds_ts(), F.struct(*EVENT_KEY))
    loads = feed.groupBy("load_dt").agg(
        F.count("*").alias("raw_rows"),
        *raw_violation_counts(),
        F.count_distinct(in_window_key).alias("clean_rows"),
    )
    dropped_rows = F.col("raw_rows") - F.col("clean_rows")
    return loads.drop("illegal_ts").withColumns(
        {
            "loss_rate": dropped_rows / F.col("raw_rows"),
            "warned": reaches_loss_limit(dropped_rows, F.col("raw_rows")),
            "verdict": F.when(has_hard_violation(), FAIL).otherwise(PASS),
        }
    )


def _check_equals(
    name: str, level: str, actual: int, expected: int | None
) -> CheckResult:
    return CheckResult(
        name,
        level,
        actual,
        "any" if expected is None else f"={expected}",
        expected in (None, actual),
    )


def _check_raw_timestamps(raw: Row) -> CheckResult:
    passed = raw.illegal_ts < RAW_ILLEGAL_TS_LIMIT
    return CheckResult(
        "raw illegal times", SOFT, raw.illegal_ts, f"<{RAW_ILLEGAL_TS_LIMIT}", passed
    )


def _check_date_range(detail: Row, window: BusinessWindow) -> CheckResult:
    first_date = window.first_date.isoformat()
    last_date = window.last_date.isoformat()
    actual_range = (
        None if detail.first_dt is None else f"{detail.first_dt}~{detail.last_dt}"
    )
    passed = (
        actual_range is not None
        and first_date <= detail.first_dt
        and detail.last_dt <= last_date
    )
    return CheckResult(
        "detail date range",
        HARD,
        actual_range,
        f"within {first_date}~{last_date}",
        passed,
    )


def _check_cleaning_loss(raw: Row, detail: Row) -> CheckResult:
    dropped_rows = raw.row_count - detail.row_count
    loss_rate = f"{dropped_rows / raw.row_count:.4%}" if raw.row_count else None
    passed = loss_rate is not None and not reaches_loss_limit(
        dropped_rows, raw.row_count
    )
    return CheckResult(
        "cleaning loss", SOFT, loss_rate, f"<{LOSS_LIMIT_PERCENT}%", passed
    )


def _check_purchase_counts(funnel: Row, expected: Anchors) -> CheckResult:
    events_check = _check_equals("events", HARD, funnel.buy, expected.buy_events)
    users_check = _check_equals("users", HARD, funnel.buyers, expected.buy_users)
    expectation = f"({events_check.expect}, {users_check.expect})"
    return CheckResult(
        "funnel buys and buyers",
        HARD,
        (funnel.buy, funnel.buyers),
        expectation,
        events_check.passed and users_check.passed,
    )


def _check_funnel_narrows(funnel: Row) -> CheckResult:
    narrows = funnel.pv >= max(funnel.cart, funnel.buy) if funnel.pv else None
    return CheckResult(
        "funnel narrows", SOFT, narrows, "pv>=cart and pv>=buy", bool(narrows)
    )


def evaluate_checks(
    raw: Row, detail: Row, funnel: Row, window: BusinessWindow, expected: Anchors
) -> list[CheckResult]:
    """Evaluate all twelve checks on the rows from ``profile_raw``, ``profile_detail`` and ``profile_funnel``."""
    return [
        _check_equals("raw rows", HARD, raw.row_count, expected.raw_rows),
        _check_equals("raw users", SOFT, raw.users, expected.raw_users),
        _check_equals("raw null users", HARD, raw.null_users, 0),
        _check_raw_timestamps(raw),
        _check_equals("raw illegal behaviours", HARD, raw.bad_behaviors, 0),
        _check_equals("detail illegal times", HARD, detail.illegal_ts, 0),
        _check_equals("detail rows", HARD, detail.row_count, expected.detail_rows),
        _check_date_range(detail, window),
        _check_equals("detail key violations", HARD, detail.key_violations, 0),
        _check_cleaning_loss(raw, detail),
        _check_purchase_counts(funnel, expected),
        _check_funnel_narrows(funnel),
    ]


def get_verdict(checks: list[CheckResult]) -> str:
    """Return ``FAIL`` if any HARD check failed, otherwise ``PASS``."""
    return (
        PASS if all(check.passed for check in checks if check.level == HARD) else FAIL
    )
