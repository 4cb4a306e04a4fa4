"""Shared query inputs and their equivalent CTEs for the reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import cleansing
from footfall.sources.detail import DetailTable
from footfall.sources.raw import land_lines
from footfall.sources.scratch import new_scratch_path
from footfall.sources.tables import load_table
from footfall.window import get_business_window

IN_WINDOW_PREDICATE = "ts BETWEEN 1511539200 AND 1512316799"
VALID_DATE_PREDICATE = "ts BETWEEN -62135596800 AND 253402271999"
KNOWN_BEHAVIOR_PREDICATE = "behavior IN ('pv', 'cart', 'fav', 'buy')"
EVENT_ORDER = "ts, list_position(['pv', 'cart', 'fav', 'buy'], behavior), item_id"
BEHAVIOR_COUNTS = """
    count(*) FILTER (behavior = 'pv') AS pv, count(*) FILTER (behavior = 'cart') AS cart,
    count(*) FILTER (behavior = 'fav') AS fav, count(*) FILTER (behavior = 'buy') AS buy"""
BUSINESS_DAYS_CTE = "business_days AS (SELECT DATE '2017-11-25' + n::INT AS day FROM range(9) AS numbers(n))"


def sql_day(ts: str = "ts", offset_s: int = 28800) -> str:
    """Return a SQL expression that converts epoch seconds to a date at the given UTC offset."""
    return f"(DATE '1970-01-01' + floor(({ts} + {offset_s}) / 86400)::INT)"


def sql_integer(expr: str) -> str:
    """Return a SQL expression that parses a string as an integer, or yields NULL if it is invalid."""
    digits = rf"regexp_extract({expr}, '^[ \t]*([+-]?[0-9]+)[ \t]*$', 1)"
    return f"TRY_CAST({digits} AS BIGINT)"


def sql_rounded_ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Return a SQL expression for a ratio of counts, rounded half up to ``decimals`` places."""
    return f"(({numerator}) * {2 * 10**decimals} + {denominator}) // (2 * {denominator}) / {10**decimals}"


def sql_same_event(left: str, right: str) -> str:
    """Return a null-safe SQL condition that matches rows of two tables on the event key."""
    key_columns = ("user_id", "item_id", "ts", "behavior")
    return " AND ".join(
        f"{left}.{column} IS NOT DISTINCT FROM {right}.{column}"
        for column in key_columns
    )


def log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log rows in the business window, including duplicates and invalid rows."""
    return cleansing.filter_to_window(
        load_table(spark, data_dir, "behavior_log"), get_business_window(spark)
    )


LOG_ROWS_CTE = f"log_rows AS (SELECT *, {sql_day()} AS day FROM behavior_log WHERE {IN_WINDOW_PREDICATE})"


def load_log_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log and build its detail layer."""
    return cleansing.build_detail(
        load_table(spark, data_dir, "behavior_log"), get_business_window(spark)
    )


def sql_detail_cte(source_table: str) -> str:
    """Return the ``detail`` CTE, which builds the detail layer from ``source_table``."""
    return f"""detail AS (
    SELECT user_id, item_id, min(category_id) AS category_id, behavior, ts, {sql_day()}::VARCHAR AS dt
    FROM {source_table} WHERE {IN_WINDOW_PREDICATE} GROUP BY user_id, item_id, ts, behavior)"""


def load_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log rows in the business window that have a user, an item and a known behaviour."""
    return cleansing.valid_rows(
        load_table(spark, data_dir, "behavior_log"), get_business_window(spark)
    )


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same rows as ``load_valid_rows``, deduplicated to one row per event."""
    return cleansing.valid_events(
        load_table(spark, data_dir, "behavior_log"), get_business_window(spark)
    )


EVENTS_CTE = f"""events AS (
    SELECT DISTINCT user_id, item_id, ts, behavior, {sql_day()} AS day FROM behavior_log
    WHERE {IN_WINDOW_PREDICATE} AND {KNOWN_BEHAVIOR_PREDICATE} AND user_id IS NOT NULL AND item_id IS NOT NULL)"""


def load_categorized_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows from ``load_valid_rows`` that have a non-null category."""
    return cleansing.categorized_rows(
        load_table(spark, data_dir, "behavior_log"), get_business_window(spark)
    )


def load_categorized_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same rows as ``load_categorized_rows``, deduplicated to one row per event."""
    return cleansing.categorized_events(
        load_table(spark, data_dir, "behavior_log"), get_business_window(spark)
    )


CATEGORIZED_EVENTS_CTE = f"""events AS (
    SELECT user_id, item_id, ts, behavior, min(category_id) AS category_id, {sql_day()} AS day
    FROM behavior_log WHERE {IN_WINDOW_PREDICATE} AND {KNOWN_BEHAVIOR_PREDICATE} AND COLUMNS(*) IS NOT NULL
    GROUP BY user_id, item_id, ts, behavior)"""


def create_raw_zone(spark: SparkSession, data_dir: str) -> str:
    """Land the delivered files in a new raw zone and return its path."""
    raw_zone_path = new_scratch_path(spark, "raw-zone")
    land_lines(load_table(spark, data_dir, "behavior_lines"), raw_zone_path)
    return raw_zone_path


_TYPED_FIELDS = f"""
    {sql_integer("fields[1]")} AS user_id, {sql_integer("fields[2]")} AS item_id,
    {sql_integer("fields[3]")} AS category_id, nullif(fields[4], '') AS behavior,
    {sql_integer("fields[5]")} AS ts"""

CSV_ROWS_CTE = rf"""csv_rows AS (
    SELECT line_id, {_TYPED_FIELDS}
    FROM (
        SELECT line_id, [
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
        ] AS fields
        FROM behavior_lines WHERE regexp_matches(line, '[^ \t]')))"""

STRICT_LINES_CTE = f"""strict_lines AS (
    SELECT line_id, file_name, {_TYPED_FIELDS},
        CASE WHEN len(fields) <> 5 THEN 'field_count' WHEN ({KNOWN_BEHAVIOR_PREDICATE}) IS NOT TRUE THEN 'behavior' END AS fault
    FROM (SELECT *, string_split(trim(line, ' ' || chr(9)), ',') AS fields FROM behavior_lines))"""


def copy_stored_detail(spark: SparkSession, data_dir: str) -> DetailTable:
    """Copy the stored detail to a day-partitioned table so maintenance can run without modifying the input."""
    table = DetailTable(spark, f"{new_scratch_path(spark, 'warehouse')}/detail")
    table.rebuild(load_table(spark, data_dir, "stored_detail"))
    return table
