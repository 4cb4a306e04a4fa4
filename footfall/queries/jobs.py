"""Queries that run the scheduled jobs end to end and return their stored output."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import marts
from footfall.operators.ranking import TotalOrder
from footfall.plans.analysis import run_analysis
from footfall.plans.dashboard import PANEL_PREFIX, PANELS, refresh_dashboard
from footfall.plans.loads import GatedDetail, split_into_increments
from footfall.plans.nightly import run_nightly
from footfall.plans.recovery import recover_delivery
from footfall.plans.scripts import run_script
from footfall.plans.warehouse import (
    CATEGORY_MART,
    DAILY_MART,
    FUNNEL_MART,
    MARTS,
    Warehouse,
)
from footfall.queries.inputs import (
    CSV_ROWS_CTE,
    IN_WINDOW_PREDICATE,
    KNOWN_BEHAVIOR_PREDICATE,
    create_raw_zone,
    sql_day,
    sql_detail_cte,
    copy_stored_detail,
)
from footfall.queries.marts import (
    BEST_CATEGORIES_CTE,
    CATEGORIES_CTE,
    DAILY_CTE,
    FUNNEL_CTE,
)
from footfall.queries.raw_layer import (
    DAILY_BEHAVIOR_COUNTS_SQL,
    USER_BEHAVIOR_COUNTS_SQL,
)
from footfall.queries.segments import SEGMENT_SUMMARY_SELECT, sql_scores_cte
from footfall.sources.detail import DETAIL_TABLE
from footfall.sources.raw import RAW_TABLE
from footfall.sources.scratch import materialize, new_scratch_path
from footfall.sources.sinks import to_tsv_lines
from footfall.sources.tables import load_table
from footfall.window import get_business_window

CATALOG_DATABASE = "footfall_sample"

REPORT_PARAMETERS = {"min_events": 100, "categories": 5}
REPORT_SCRIPT = f"""
    SELECT count(*), count(DISTINCT user_id) FROM {RAW_TABLE};

    -- Each behaviour through the three layers; stacking them lets a missing behaviour match itself.
    CREATE OR REPLACE TEMPORARY VIEW layers AS
    SELECT behavior, count(*) AS raw_rows, NULL AS cnt, NULL AS users, NULL AS last_dt
    FROM {RAW_TABLE} GROUP BY behavior
    UNION ALL SELECT behavior, NULL, cnt, users, NULL FROM {FUNNEL_MART}
    UNION ALL SELECT behavior, NULL, NULL, NULL, max(dt) FROM {DETAIL_TABLE} GROUP BY behavior;

    SELECT behavior, max(raw_rows), max(cnt), max(users), max(last_dt) FROM layers GROUP BY behavior ORDER BY behavior;

    SELECT category_id, pv, buy, CAST(cvr AS DECIMAL(7, 6)) FROM {CATEGORY_MART}
    WHERE category_id IS NOT NULL AND pv >= :min_events ORDER BY cvr DESC, category_id LIMIT :categories;"""


def daily_lakehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job on the delivered files and return each output's row count and the quality gate verdict.

    The job lands the files, computes raw counts, builds the warehouse, and runs the analysis and quality checks.
    The detail table and marts are published only if the verdict is ``PASS``.
    """
    lines = load_table(spark, data_dir, "behavior_lines")
    return run_nightly(
        lines, new_scratch_path(spark, "lakehouse"), get_business_window(spark)
    ).summary


DAILY_LAKEHOUSE_RUN_SQL = f"""
WITH {CSV_ROWS_CTE}, {sql_detail_cte("csv_rows")}, {FUNNEL_CTE}, {DAILY_CTE}, {CATEGORIES_CTE},
outputs AS (
    SELECT 'raw' AS output, count(*) AS row_count FROM behavior_lines
    UNION ALL SELECT 'daily_behavior_counts', count(*) FROM ({DAILY_BEHAVIOR_COUNTS_SQL})
    UNION ALL SELECT 'user_behavior_counts', count(*) FROM ({USER_BEHAVIOR_COUNTS_SQL})
    UNION ALL SELECT 'ods', count(*) FROM csv_rows
    UNION ALL SELECT 'dwd', count(*) FROM detail
    UNION ALL SELECT 'ads_funnel', count(*) FROM funnel
    UNION ALL SELECT 'ads_daily', count(*) FROM daily
    UNION ALL SELECT 'ads_category_top', count(*) FROM categories
    UNION ALL SELECT 'dq_report', 12)
SELECT *, if(
    NOT EXISTS (FROM detail) OR EXISTS (FROM detail WHERE item_id IS NULL)
        OR EXISTS (FROM csv_rows WHERE user_id IS NULL OR ({KNOWN_BEHAVIOR_PREDICATE}) IS NOT TRUE),
    'FAIL', 'PASS') AS verdict
FROM outputs"""


def _unpivot_mart(mart_name: str, mart_df: DataFrame) -> DataFrame:
    key_column, *measures = mart_df.columns
    wide_df = mart_df.select(
        F.lit(mart_name).alias("mart"),
        F.col(key_column).cast("string").alias("group_key"),
        *(F.col(measure).cast("double") for measure in measures),
    )
    return wide_df.unpivot(["mart", "group_key"], measures, "measure", "amount")


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw table, detail table and marts from the delivered files and return all stored mart metrics.

    The marts have different schemas, so they are unpivoted to ``mart``, ``group_key``, ``measure`` and ``amount``.
    """
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.build(create_raw_zone(spark, data_dir), get_business_window(spark))
    return reduce(
        DataFrame.union, (_unpivot_mart(name, warehouse.mart(name)) for name in MARTS)
    )


WAREHOUSE_BUILD_SQL = f"""
WITH {CSV_ROWS_CTE}, {sql_detail_cte("csv_rows")}, {FUNNEL_CTE}, {DAILY_CTE}, {CATEGORIES_CTE}
SELECT 'ads_funnel' AS mart, behavior AS group_key, measure, amount::DOUBLE AS amount
FROM funnel UNPIVOT (amount FOR measure IN (cnt, users))
UNION ALL
SELECT 'ads_daily', dt, measure, amount FROM daily UNPIVOT (amount FOR measure IN (dau, pv, cart, fav, buy))
UNION ALL
SELECT 'ads_category_top', category_id::VARCHAR, measure, amount
FROM categories UNPIVOT (amount FOR measure IN (pv, buy, cvr))"""


def behavior_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis job on the delivered files and return the saved RFM segments.

    The job also saves the funnel and daily metrics. It does not need the warehouse and does not deduplicate rows.
    """
    raw_zone_path = create_raw_zone(spark, data_dir)
    return run_analysis(
        spark,
        raw_zone_path,
        new_scratch_path(spark, "analysis"),
        get_business_window(spark),
    ).segments


BEHAVIOR_ANALYSIS_RUN_SQL = f"""
WITH {CSV_ROWS_CTE}, kept AS (SELECT *, {sql_day()} AS day FROM csv_rows WHERE {IN_WINDOW_PREDICATE}), {sql_scores_cte("kept")}
{SEGMENT_SUMMARY_SELECT}"""


def gated_load_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed's loads in order, publish only those that pass, and return the quality reports.

    A single row with a null user or an unknown behaviour fails its entire load.
    A high loss rate during cleansing only produces a warning.
    """
    table = GatedDetail(
        spark, new_scratch_path(spark, "gated-detail"), get_business_window(spark)
    )
    for increment in split_into_increments(
        load_table(spark, data_dir, "behavior_feed"), "load_dt", 2
    ):
        table.take(increment)
    return table.reports()


GATED_LOAD_PUBLISH_SQL = f"""
WITH clean AS (SELECT DISTINCT load_dt, user_id, item_id, ts, behavior FROM behavior_feed WHERE {IN_WINDOW_PREDICATE}),
loads AS (
    SELECT load_dt, count(*) AS raw_rows, count(*) FILTER (user_id IS NULL) AS null_users,
        count(*) FILTER (({KNOWN_BEHAVIOR_PREDICATE}) IS NOT TRUE) AS bad_behaviors,
        (SELECT count(*) FROM clean WHERE clean.load_dt = behavior_feed.load_dt) AS clean_rows
    FROM behavior_feed GROUP BY load_dt),
published AS (
    SELECT min(load_dt) AS load_dt FROM clean JOIN loads USING (load_dt)
    WHERE null_users + bad_behaviors = 0 GROUP BY user_id, item_id, ts, behavior)
SELECT *, (raw_rows - clean_rows) / raw_rows AS loss_rate, loss_rate >= 0.05 AS warned,
    if(null_users + bad_behaviors = 0, 'PASS', 'FAIL') AS verdict,
    (SELECT count(*) FROM published WHERE published.load_dt = loads.load_dt) AS published_rows
FROM loads"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the three dashboard panels from the stored detail and return the union of their rows.

    The panels show daily active users, each behaviour's users as a share of viewers, and the top-converting categories.
    """
    detail = copy_stored_detail(spark, data_dir).read()
    release = refresh_dashboard(
        detail, new_scratch_path(spark, "dashboard"), get_business_window(spark)
    )
    return reduce(
        DataFrame.union,
        (release.read(name).select(F.lit(name).alias("panel"), "*") for name in PANELS),
    )


DASHBOARD_REFRESH_SQL = f"""
WITH detail AS (SELECT * FROM stored_detail WHERE dt BETWEEN '2017-11-25' AND '2017-12-03'),
{FUNNEL_CTE}, {DAILY_CTE}, {CATEGORIES_CTE}, {BEST_CATEGORIES_CTE}
SELECT 'dau' AS panel, row_number() OVER (ORDER BY dt)::INT AS place, dt AS label, dau::DOUBLE AS amount
FROM daily
UNION ALL
SELECT 'funnel', place, behavior,
    coalesce(users, 0) / (SELECT nullif(users, 0) FROM funnel WHERE behavior = 'pv')
FROM (VALUES (1, 'pv'), (2, 'cart'), (3, 'fav'), (4, 'buy')) AS steps(place, behavior)
    LEFT JOIN funnel USING (behavior)
UNION ALL
SELECT 'category', place, category_id::VARCHAR, cvr FROM best_categories"""


def failed_delivery_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover a delivery that fails the quality gate and return daily raw, quarantined and published row counts.

    Lines missing a user, an item or a known behaviour are quarantined; the rest are reprocessed and revalidated.
    """
    lines = load_table(spark, data_dir, "behavior_lines")
    return recover_delivery(
        lines, new_scratch_path(spark, "lakehouse"), get_business_window(spark)
    ).days


FAILED_DELIVERY_RECOVERY_SQL = f"""
WITH {CSV_ROWS_CTE},
judged AS (SELECT *, (user_id IS NOT NULL AND item_id IS NOT NULL AND {KNOWN_BEHAVIOR_PREDICATE}) IS TRUE AS is_sound FROM csv_rows),
corrected AS (SELECT * FROM judged WHERE is_sound), {sql_detail_cte("corrected")},
delivered AS (
    SELECT CASE WHEN {IN_WINDOW_PREDICATE} THEN {sql_day()}::VARCHAR END AS dt, count(*) AS raw_rows,
        count(*) FILTER (NOT is_sound) AS quarantined_rows
    FROM judged GROUP BY dt),
published AS (
    SELECT dt, count(*) AS events, count(DISTINCT user_id) AS users, count(*) FILTER (behavior = 'buy') AS buys
    FROM detail GROUP BY dt)
SELECT delivered.*, coalesce(events, 0) AS published_rows, coalesce(users, 0) AS dau, coalesce(buys, 0) AS buy,
    if(EXISTS (FROM detail), 'PASS', 'FAIL') AS verdict
FROM delivered LEFT JOIN published USING (dt)"""


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the warehouse tables and panels in the catalog and return their row counts from a new session.

    The detail table is counted per partition. Analysts and dashboards need only the table names to read the data.
    """
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    window = get_business_window(spark)
    warehouse.stage(create_raw_zone(spark, data_dir), window).publish()
    warehouse.refresh_dashboard(window)
    warehouse.declare(CATALOG_DATABASE)
    reader_session = spark.newSession()
    output_path = new_scratch_path(spark, "listing")

    def count_rows(table_name: str) -> DataFrame:
        group_keys, dt = (
            (["dt"], F.col("dt"))
            if table_name == DETAIL_TABLE
            else ([], F.lit(None).cast("string"))
        )
        counts = (
            reader_session.table(f"{CATALOG_DATABASE}.{table_name}")
            .groupBy(*group_keys)
            .count()
        )
        return counts.select(
            F.lit(table_name).alias("table_name"),
            dt.alias("dt"),
            F.col("count").alias("row_count"),
        )

    table_names = [
        RAW_TABLE,
        DETAIL_TABLE,
        *MARTS,
        *(PANEL_PREFIX + panel for panel in PANELS),
    ]
    reduce(DataFrame.union, map(count_rows, table_names)).write.parquet(output_path)
    return spark.read.parquet(output_path)


WAREHOUSE_CATALOG_SQL = f"""
WITH {CSV_ROWS_CTE}, {sql_detail_cte("csv_rows")}, {FUNNEL_CTE}, {DAILY_CTE}, {CATEGORIES_CTE}, {BEST_CATEGORIES_CTE}
SELECT 'dwd_user_behavior' AS table_name, dt, count(*) AS row_count FROM detail GROUP BY dt
UNION ALL SELECT 'ods_user_behavior', NULL, count(*) FROM csv_rows
UNION ALL SELECT 'ads_funnel', NULL, count(*) FROM funnel
UNION ALL SELECT 'ads_daily', NULL, count(*) FROM daily
UNION ALL SELECT 'ads_category_top', NULL, count(*) FROM categories
UNION ALL SELECT 'panel_dau', NULL, count(*) FROM daily
UNION ALL SELECT 'panel_funnel', NULL, 4
UNION ALL SELECT 'panel_category', NULL, count(*) FROM best_categories"""


def warehouse_sql_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL report over the feed, the stored detail and its marts and return each query's result as TSV lines.

    The report covers raw totals, per-behaviour metrics in each layer, and the top categories above a traffic threshold.
    """
    detail = load_table(spark, data_dir, "stored_detail")
    builders = {
        FUNNEL_MART: marts.funnel,
        DAILY_MART: marts.daily_mart,
        CATEGORY_MART: marts.category_mart,
    }
    tables = {
        name: materialize(build(detail), name) for name, build in builders.items()
    }
    tables |= {
        RAW_TABLE: load_table(spark, data_dir, "behavior_feed"),
        DETAIL_TABLE: detail,
    }

    def to_numbered_lines(query_no: int, result: DataFrame) -> DataFrame:
        order = TotalOrder(
            to_tsv_lines(result).withColumn(
                "position", F.monotonically_increasing_id()
            ),
            ["position"],
        )
        return order.with_columns(
            query_no=F.lit(query_no), line_no=order.place()
        ).select("query_no", "line_no", "line")

    results = run_script(
        spark,
        tables,
        REPORT_SCRIPT,
        REPORT_PARAMETERS,
        new_scratch_path(spark, "report"),
    )
    return reduce(
        DataFrame.union,
        (
            to_numbered_lines(*indexed_result)
            for indexed_result in enumerate(results, start=1)
        ),
    )


WAREHOUSE_SQL_SCRIPT_SQL = f"""
WITH detail AS (SELECT * FROM stored_detail), {CATEGORIES_CTE},
raw AS (SELECT behavior, count(*) AS raw_rows FROM behavior_feed GROUP BY behavior),
kept AS (
    SELECT behavior, count(*) AS cnt, count(DISTINCT user_id) AS users, max(dt) AS dt FROM detail GROUP BY behavior),
layers AS (
    SELECT coalesce(raw.behavior, kept.behavior) AS name, raw_rows, cnt, users, dt
    FROM raw FULL JOIN kept ON raw.behavior IS NOT DISTINCT FROM kept.behavior)
SELECT 1 AS query_no, 1::BIGINT AS line_no, concat_ws(chr(9), count(*), count(DISTINCT user_id)) AS line
FROM behavior_feed
UNION ALL
SELECT 2, row_number() OVER (ORDER BY name NULLS FIRST), concat_ws(chr(9), coalesce(name, 'NULL'),
    coalesce(raw_rows::VARCHAR, 'NULL'), coalesce(cnt::VARCHAR, 'NULL'), coalesce(users::VARCHAR, 'NULL'),
    coalesce(dt, 'NULL'))
FROM layers
UNION ALL
SELECT 3, row_number() OVER (ORDER BY cvr DESC, category_id) AS place,
    concat_ws(chr(9), category_id, pv, buy, printf('%.6f', cvr))
FROM categories WHERE category_id IS NOT NULL AND pv >= 100 QUALIFY place <= 5"""
