"""Behaviour counts computed directly from text: raw event lines and subtotals from other collectors.

No business window or deduplication is applied, so the counts reflect the data as delivered, before cleansing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.calendar import day_label, day_number, is_in_date_range
from footfall.functions.events import has_known_behavior, count_behaviors
from footfall.functions.text import parse_integer, split_at_last
from footfall.operators.parsing import split_strictly


def _is_event() -> Column:
    return F.col("has_five_fields") & has_known_behavior()


def is_valid_for_daily_counts() -> Column:
    """Return whether a line parsed by ``split_strictly`` is included in daily counts. Ids are not validated."""
    return _is_event() & is_in_date_range()


def is_valid_for_user_counts() -> Column:
    """Return whether a line parsed by ``split_strictly`` is included in per-user counts. ``ts`` is not validated."""
    return _is_event() & F.col("user_id").isNotNull()


def _select_keys_and_behavior(lines: DataFrame, *keys: str) -> DataFrame:
    """Select each line's ``keys`` and ``behavior``, which is null unless the line is a well-formed event."""
    behavior = F.when(_is_event(), F.col("behavior")).alias("behavior")
    return split_strictly(lines, ["behavior", *keys]).select(
        *keys, behavior, F.lit(1).alias("lines")
    )


def line_subtotals(lines: DataFrame) -> DataFrame:
    """Count ``lines`` in one pass per day and behaviour and, in rows flagged ``per_user``, per user and behaviour.

    ``sum_by_day`` and ``sum_by_user`` each filter to their own grouping set. Both sets cover every line.
    """
    grouping_sets = [["day", "behavior"], ["user_id", "behavior"]]
    with_day = _select_keys_and_behavior(lines, "user_id", "ts").withColumn(
        "day", day_number()
    )
    grouped = with_day.groupingSets(grouping_sets, "user_id", "day", "behavior")
    return grouped.agg(
        F.count("*").alias("lines"), (F.grouping("user_id") == 0).alias("per_user")
    )


def sum_by_day(subtotals: DataFrame) -> DataFrame:
    """Sum ``lines`` into ``cnt`` per ``dt`` and ``behavior``, skipping rows with a null day or behaviour."""
    daily_counts = (
        subtotals.dropna(subset=["day", "behavior"])
        .groupBy("day", "behavior")
        .agg(F.sum("lines").alias("cnt"))
    )
    return daily_counts.select(day_label().alias("dt"), "behavior", "cnt")


def sum_by_user(subtotals: DataFrame) -> DataFrame:
    """Sum ``lines`` into ``pv``, ``cart``, ``fav`` and ``buy`` per user, skipping rows with a null user or behaviour."""
    return (
        subtotals.dropna(subset=["user_id", "behavior"])
        .groupBy("user_id")
        .agg(*count_behaviors("lines"))
    )


def count_by_day(lines: DataFrame) -> DataFrame:
    """Count raw lines per ``dt`` and ``behavior`` as ``cnt``, across all dates."""
    return sum_by_day(
        _select_keys_and_behavior(lines, "ts").withColumn("day", day_number())
    )


def count_by_user(lines: DataFrame) -> DataFrame:
    """Count each user's raw ``pv``, ``cart``, ``fav`` and ``buy`` lines."""
    return sum_by_user(_select_keys_and_behavior(lines, "user_id"))


def sum_daily_subtotals(lines: DataFrame) -> DataFrame:
    """Sum lines of the form ``<dt>_<behavior><TAB><count>`` into ``cnt`` per ``dt`` and ``behavior``.

    Keys are not validated or normalised. ``lines`` is the number of input lines aggregated into a row;
    malformed lines are grouped into one row with a null ``dt``, so they are counted in the same pass.
    """
    key, count = split_at_last(F.col("line"), "\t")
    subtotals = lines.select(key.alias("key"), parse_integer(count).alias("amount"))
    dt, behavior = split_at_last(F.when(F.col("amount").isNotNull(), F.col("key")), "_")
    return subtotals.groupBy(dt.alias("dt"), behavior.alias("behavior")).agg(
        F.sum(F.when(dt.isNotNull(), F.col("amount"))).alias("cnt"),
        F.count("*").alias("lines"),
    )


def parse_user_subtotals(lines: DataFrame) -> DataFrame:
    """Parse lines of the form ``<user_id><TAB><behavior><TAB><amount>``; malformed lines get a null ``user_id``."""
    split_lines = lines.select("file_name", F.split("line", "\t", 4).alias("fields"))
    amount = F.when(F.size("fields") == 3, parse_integer(F.get("fields", 2)))
    return split_lines.select(
        "file_name",
        F.when(amount.isNotNull(), parse_integer(F.get("fields", 0))).alias("user_id"),
        F.get("fields", 1).alias("behavior"),
        amount.alias("amount"),
    )


def sum_user_subtotals(subtotals: DataFrame) -> DataFrame:
    """Sum the four behaviour counts per user. Unknown behaviours are not counted, but their user still gets a row."""
    return (
        subtotals.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(*count_behaviors("amount"))
    )


def sum_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    return counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in counts.drop(*keys).columns)
    )


def merge_counts(
    totals: DataFrame | None, increment: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge ``increment`` into the existing ``totals``, if any, by summing its non-key columns per ``keys``."""
    return sum_counts(
        (
            increment
            if totals is None
            else increment.unionByName(totals.select(*increment.columns))
        ),
        keys,
    )
