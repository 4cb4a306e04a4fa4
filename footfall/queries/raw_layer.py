"""Queries that land, parse, validate and count raw text files."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.parsing import parse_csv
from footfall.plans import counts
from footfall.plans.ingest import ingest_lines
from footfall.plans.loads import split_into_increments
from footfall.queries.inputs import (
    BEHAVIOR_COUNTS,
    CSV_ROWS_CTE,
    VALID_DATE_PREDICATE,
    STRICT_LINES_CTE,
    create_raw_zone,
    sql_day,
    sql_integer,
)
from footfall.schema import EVENT_COLUMNS
from footfall.sources.raw import RAW_TABLE, get_zone_stats
from footfall.sources.scratch import new_scratch_path
from footfall.sources.tables import load_table


def land_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the input files unchanged into a raw zone, and return line and byte counts per file.

    Nothing is parsed or dropped, so downstream steps can be rerun and sizes can be reconciled with the source.
    """
    return get_zone_stats(spark, create_raw_zone(spark, data_dir))


LAND_RAW_ZONE_SQL = """
SELECT file_name, count(*) AS line_count, sum(strlen(line) + 1)::BIGINT AS byte_count
FROM behavior_lines GROUP BY file_name"""


def ods_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw lines into a typed raw-layer temp view, retaining invalid rows.

    Unparseable values become null and only blank lines are skipped, since the quality checks must count bad records.
    """
    parsed_df = parse_csv(load_table(spark, data_dir, "behavior_lines")).select(
        "line_id", *EVENT_COLUMNS
    )
    parsed_df.createOrReplaceTempView(RAW_TABLE)
    return spark.table(RAW_TABLE)


ODS_TYPED_ROWS_SQL = f"WITH {CSV_ROWS_CTE} SELECT * FROM csv_rows"


def parse_lines_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid lines as typed rows, quarantine the rest, and return each line's status from both tables.

    The status is ``ok`` or the first error: field count, behaviour, or an unparseable or out-of-range timestamp.
    """
    accepted_df, rejected_df = ingest_lines(
        load_table(spark, data_dir, "behavior_lines"), new_scratch_path(spark, "lines")
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True).drop(
        "file_name", "line"
    )


PARSE_LINES_STRICT_SQL = f"""
WITH {STRICT_LINES_CTE},
accepted AS (
    SELECT line_id, user_id, item_id, category_id, behavior, ts, {sql_day()}::VARCHAR AS dt
    FROM strict_lines WHERE fault IS NULL AND {VALID_DATE_PREDICATE}),
judged AS (
    SELECT line_id,
        coalesce(fault, CASE WHEN ts IS NULL THEN 'ts_not_integer' WHEN {VALID_DATE_PREDICATE} THEN 'ok' END, 'ts_range')
            AS status
    FROM strict_lines)
SELECT * FROM judged LEFT JOIN accepted USING (line_id)"""


def daily_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export raw line counts per day and behaviour, including out-of-window dates.

    No window filter is applied, so bad client clocks show up as outlier dates. Malformed lines are skipped.
    """
    return counts.export_daily_counts(
        spark, create_raw_zone(spark, data_dir), new_scratch_path(spark, "counts")
    ).rows


DAILY_BEHAVIOR_COUNTS_SQL = f"""
WITH {STRICT_LINES_CTE}
SELECT {sql_day()}::VARCHAR AS dt, behavior, count(*) AS cnt
FROM strict_lines WHERE fault IS NULL AND {VALID_DATE_PREDICATE} GROUP BY ALL"""


def user_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export per-user view, cart, favourite and purchase counts from the raw lines.

    Timestamps are not validated and duplicates are counted, so the totals can be reconciled with the source files.
    """
    return counts.export_user_counts(
        spark, create_raw_zone(spark, data_dir), new_scratch_path(spark, "counts")
    ).rows


USER_BEHAVIOR_COUNTS_SQL = f"""
WITH {STRICT_LINES_CTE}
SELECT user_id, {BEHAVIOR_COUNTS}
FROM strict_lines WHERE fault IS NULL AND user_id IS NOT NULL GROUP BY user_id"""


def merge_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge other collectors' day and behaviour subtotals into one count table.

    Keys are used verbatim, and malformed lines are skipped and counted. The result is independent of file order.
    """
    lines_df = load_table(spark, data_dir, "daily_count_lines")
    return counts.merge_daily_subtotals(
        lines_df, new_scratch_path(spark, "counts")
    ).totals


MERGE_DAILY_COUNTS_SQL = rf"""
WITH records AS (
    SELECT unnest(regexp_extract(line, '^(.*)_([^_]*)\t([^\t]*)$', ['dt', 'behavior', 'amount']))
    FROM daily_count_lines)
SELECT dt, behavior, sum({sql_integer("amount")})::BIGINT AS cnt
FROM records GROUP BY dt, behavior HAVING cnt IS NOT NULL"""


def merge_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge other collectors' per-user subtotals into the stored totals, in two increments of whole files.

    The merge is idempotent: each file is applied only once. Malformed lines are skipped and counted.
    """
    root = new_scratch_path(spark, "user-counts")
    for increment_df in split_into_increments(
        load_table(spark, data_dir, "user_count_lines"), "file_name", 2
    ):
        merge_result = counts.fold_user_subtotals(increment_df, root)
    return merge_result.totals


MERGE_USER_COUNTS_SQL = f"""
WITH records AS (
    SELECT {sql_integer("fields[1]")} AS user_id, fields[2] AS behavior, {sql_integer("fields[3]")} AS amount
    FROM (SELECT string_split(line, chr(9)) AS fields FROM user_count_lines) WHERE len(fields) = 3)
SELECT user_id,
    sum(if(behavior = 'pv', amount, 0))::BIGINT AS pv, sum(if(behavior = 'cart', amount, 0))::BIGINT AS cart,
    sum(if(behavior = 'fav', amount, 0))::BIGINT AS fav, sum(if(behavior = 'buy', amount, 0))::BIGINT AS buy
FROM records WHERE user_id IS NOT NULL AND amount IS NOT NULL GROUP BY user_id"""
