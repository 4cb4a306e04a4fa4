"""Item and category analytics: best sellers, ABC analysis, category conflicts and history, and traffic anomalies."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.calendar import day_label, day_number
from footfall.functions.events import is_behavior
from footfall.operators.ranking import TotalOrder, global_aggregate, top_n_per_group
from footfall.sources.scratch import materialize

# An item is in class A, or else B, if higher-ranked items account for less than this percentage of purchases.
ABC_LIMITS = {"A": 80, "B": 95}


def best_sellers(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return each category's most purchased items, with their buyers, views and share of category purchases.

    The ranking depends only on purchases, a small part of the log, so views are counted only for the top items.
    """
    item_key = ["category_id", "item_id"]
    purchases = events.filter(is_behavior("buy")).groupBy(*item_key)
    item_sales = materialize(
        purchases.agg(
            F.count("*").alias("buys"), F.count_distinct("user_id").alias("buyers")
        ),
        "sold",
    )
    ranked = top_n_per_group(
        item_sales,
        ["category_id"],
        limit,
        [F.desc("buys"), F.desc("buyers"), "item_id"],
    )
    category_totals = item_sales.groupBy("category_id").agg(
        F.sum("buys").alias("total")
    )
    top_items = materialize(ranked.join(category_totals, "category_id"), "best-sellers")
    views = (
        events.filter(is_behavior("pv"))
        .join(top_items, "item_id", "semi")
        .groupBy(*item_key)
        .count()
    )
    return top_items.join(views, item_key, "left").select(
        "category_id",
        "place",
        "item_id",
        "buys",
        "buyers",
        F.coalesce("count", F.lit(0)).alias("views"),
        (F.col("buys") / F.col("total")).alias("buy_share"),
    )


def abc_classes(rows: DataFrame) -> DataFrame:
    """Rank items by distinct purchases and classify them as head (A), middle (B) or long tail (C)."""
    # Null the key columns of non-purchase rows so that they deduplicate to one row per item before the shuffle.
    purchase_key = (
        F.when(is_behavior("buy"), F.col(name)).alias(name)
        for name in ("user_id", "ts")
    )
    item_buys = (
        rows.select("item_id", *purchase_key)
        .distinct()
        .groupBy("item_id")
        .agg(F.count("ts").alias("buys"))
    )
    order = TotalOrder(item_buys, [F.desc("buys"), "item_id"])
    ranked = order.with_columns(place=order.place(), cum_buys=order.running_sum("buys"))
    total_buys = global_aggregate(ranked, F.sum("buys"))
    preceding_buys = F.col("cum_buys") - F.col("buys")
    class_cases = (
        F.when(preceding_buys * 100 < total_buys * percent, name)
        for name, percent in ABC_LIMITS.items()
    )
    return ranked.withColumns(
        {
            "cum_share": F.try_divide(F.col("cum_buys"), total_buys),
            "abc_class": F.coalesce(*class_cases, F.lit("C")),
        }
    )


def category_conflicts(rows: DataFrame) -> DataFrame:
    """Return items logged under multiple categories, with their most frequent and most recent category."""
    item_categories = (
        rows.dropna(subset=["item_id", "category_id"])
        .groupBy("item_id", "category_id")
        .agg(F.count("*").alias("rows"), F.max("ts").alias("last_ts"))
    )
    main_category, latest_category = (
        F.min(F.struct(-F.col(metric), "category_id"))["category_id"]
        for metric in ("rows", "last_ts")
    )
    item_stats = item_categories.groupBy("item_id").agg(
        F.count("*").alias("categories"),
        F.sum("rows").alias("row_count"),
        main_category.alias("main_category_id"),
        (F.max("rows") / F.sum("rows")).alias("main_share"),
        latest_category.alias("latest_category_id"),
    )
    return item_stats.filter(F.col("categories") > 1)


def category_history(rows: DataFrame, min_rows: int = 3) -> DataFrame:
    """Build each item's SCD Type 2 category history, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    A day's category is the one with the most rows. It is used only if confirmed, either by ``min_rows`` rows or by
    the item's previous or next logged day. An outlier row therefore creates no ``version``, and a change appears once
    it is confirmed. An item with no confirmed day falls back to its most frequent category throughout.
    """
    grouped = rows.dropna(subset=["item_id", "category_id"]).groupBy(
        "item_id", day_number().alias("day"), "category_id"
    )
    category = F.col("category_id")

    def top_category_by(count_col: str) -> Column:
        return F.min_by(category, F.struct(-F.col(count_col), category))

    item_days = grouped.count().groupBy("item_id", "day")
    item_days = item_days.agg(
        top_category_by("count").alias("category_id"), F.max("count").alias("rows")
    )
    item_window = Window.partitionBy("item_id")
    history_window = item_window.orderBy("day")
    matches_prev, matches_next = (
        offset_fn(category).over(history_window).eqNullSafe(category)
        for offset_fn in (F.lag, F.lead)
    )
    is_fallback = ~F.bool_or("is_confirmed").over(item_window) & (
        category == top_category_by("all_rows").over(item_window)
    )
    changes = (
        item_days.withColumn(
            "is_confirmed", (F.col("rows") >= min_rows) | matches_prev | matches_next
        )
        .withColumn(
            "all_rows", F.sum("rows").over(Window.partitionBy("item_id", category))
        )
        .withColumns(
            {
                "counts": F.col("is_confirmed") | is_fallback,
                "first_day": F.min("day").over(item_window),
            }
        )
        .filter("counts")
        .withColumn("is_change", ~matches_prev)
        .filter("is_change")
        .withColumn("version", F.row_number().over(history_window))
    )
    return changes.select(
        "item_id",
        "version",
        "category_id",
        day_label(
            F.when(F.col("version") == 1, F.col("first_day")).otherwise(F.col("day"))
        ).alias("valid_from"),
        day_label(F.lead("day").over(history_window)).alias("valid_to"),
    )


def traffic_anomalies(
    events: DataFrame, factor: Fraction = Fraction(2), min_events: int = 15
) -> DataFrame:
    """Return days on which a category's event count is above or below the expected count by more than ``factor`` times.

    The expected count is the category's median share of daily traffic times the day's total, so a site-wide peak
    such as a busy weekend is not flagged. It is compared as a ratio of integers, which is exact at the thresholds.
    """
    counts = materialize(
        events.groupBy("category_id", day_number().alias("day")).count(),
        "category-days",
    )
    day_totals = counts.groupBy("day").agg(F.sum("count").alias("day_total"))
    # Both arrays hold at most one entry per day of the window.
    all_days = global_aggregate(
        day_totals, F.collect_list(F.struct("day", "day_total"))
    )
    counts_by_day = F.map_from_entries(F.collect_list(F.struct("day", "count")))
    grid = (
        counts.groupBy("category_id")
        .agg(counts_by_day.alias("by_day"))
        .withColumn("all_days", all_days)
        .select("category_id", "by_day", F.inline("all_days"))
        .withColumn(
            "events", F.coalesce(F.try_element_at("by_day", F.col("day")), F.lit(0))
        )
    )
    observed, total = (
        F.col(name).cast("decimal(15, 0)") for name in ("events", "day_total")
    )
    share = F.struct(observed / total, observed.alias("seen"), total.alias("total"))
    sorted_shares = F.sort_array(
        F.collect_list(share).over(Window.partitionBy("category_id"))
    )
    lower, upper = (
        F.get("shares", F.shiftright(F.size("shares") - offset, 1)) for offset in (1, 0)
    )
    # The expected count (mean of the two middle shares times the day's total) is ``expected_num / expected_denom``.
    expected_num = total * (
        lower["seen"] * upper["total"] + upper["seen"] * lower["total"]
    )
    expected_denom = 2 * lower["total"] * upper["total"]
    is_spike = (observed >= min_events) & (
        observed * expected_denom * factor.denominator > expected_num * factor.numerator
    )
    is_drop = (expected_num >= min_events * expected_denom) & (
        expected_num * factor.denominator > observed * expected_denom * factor.numerator
    )
    anomalies = grid.withColumn("shares", sorted_shares).filter(is_spike | is_drop)
    return anomalies.select(
        "category_id",
        day_label().alias("dt"),
        "events",
        (expected_num.cast("double") / expected_denom.cast("double")).alias("expected"),
        F.when(is_spike, "spike").otherwise("drop").alias("kind"),
    )
