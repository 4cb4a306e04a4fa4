"""Queries on items, categories and baskets."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import baskets, catalog
from footfall.queries.inputs import (
    CATEGORIZED_EVENTS_CTE,
    EVENTS_CTE,
    IN_WINDOW_PREDICATE,
    LOG_ROWS_CTE,
    load_categorized_events,
    log_rows,
    load_valid_rows,
)


def top_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling items in each category, with their view counts.

    Ties are broken by number of buyers. ``buy_share`` is the item's share of its category's purchases.
    """
    return catalog.best_sellers(load_categorized_events(spark, data_dir))


TOP_ITEMS_PER_CATEGORY_SQL = f"""
WITH {CATEGORIZED_EVENTS_CTE},
items AS (
    SELECT category_id, item_id, count(*) FILTER (behavior = 'buy') AS buys,
        count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers, count(*) FILTER (behavior = 'pv') AS views
    FROM events GROUP BY ALL)
SELECT category_id,
    row_number() OVER (PARTITION BY category_id ORDER BY buys DESC, buyers DESC, item_id)::INT AS place,
    item_id, buys, buyers, views, buys / sum(buys) OVER (PARTITION BY category_id) AS buy_share
FROM items WHERE buys > 0 QUALIFY place <= 10"""


def item_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items by purchases and assign ABC classes to guide stocking and curation.

    Class A covers the first 80% of purchases, class B the next 15%, and class C the long tail.
    """
    return catalog.abc_classes(load_valid_rows(spark, data_dir))


ITEM_ABC_CLASSES_SQL = f"""
WITH {EVENTS_CTE}, items AS (SELECT item_id, count(*) FILTER (behavior = 'buy') AS buys FROM events GROUP BY item_id),
ranked AS (
    SELECT *, row_number() OVER ranking AS place, sum(buys) OVER ranking::BIGINT AS cum_buys,
        nullif(sum(buys) OVER (), 0) AS total
    FROM items WINDOW ranking AS (ORDER BY buys DESC, item_id))
SELECT * EXCLUDE (total), cum_buys / total AS cum_share,
    CASE WHEN buys = 0 THEN 'C' WHEN (cum_buys - buys) * 100 < 80 * total THEN 'A'
        WHEN (cum_buys - buys) * 100 < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""


def item_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items logged under multiple categories, with the most frequent and the latest category of each.

    These items distort the category mart. If the two categories differ, the item was probably recategorized recently.
    """
    return catalog.category_conflicts(log_rows(spark, data_dir))


ITEM_CATEGORY_CONFLICTS_SQL = f"""
WITH labelled AS (
    SELECT *, count(*) OVER (PARTITION BY item_id, category_id) AS size FROM behavior_log
    WHERE {IN_WINDOW_PREDICATE} AND item_id IS NOT NULL AND category_id IS NOT NULL)
SELECT item_id, count(DISTINCT category_id) AS categories, count(*) AS row_count,
    first(category_id ORDER BY size DESC, category_id) AS main_category_id, max(size) / count(*) AS main_share,
    first(category_id ORDER BY ts DESC, category_id) AS latest_category_id
FROM labelled GROUP BY item_id HAVING categories > 1"""


def item_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an SCD Type 2 item dimension from the log, with a validity range for each category assignment.

    The current version has a null ``valid_to``. Use it to report past events by current or point-in-time category.
    """
    return catalog.category_history(log_rows(spark, data_dir))


ITEM_CATEGORY_HISTORY_SQL = f"""
WITH {LOG_ROWS_CTE},
days AS (
    SELECT item_id, day, category_id, count(*) AS n FROM log_rows WHERE item_id IS NOT NULL AND category_id IS NOT NULL
    GROUP BY item_id, day, category_id
    QUALIFY 1 = row_number() OVER (PARTITION BY item_id, day ORDER BY count(*) DESC, category_id)),
confirmed AS (
    SELECT item_id, day, category_id FROM days WINDOW history AS (PARTITION BY item_id ORDER BY day)
    QUALIFY n >= 3 OR category_id = lag(category_id) OVER history OR category_id = lead(category_id) OVER history),
unconfirmed AS (
    SELECT item_id, min(day) AS day, category_id FROM days ANTI JOIN confirmed USING (item_id)
    GROUP BY item_id, category_id
    QUALIFY 1 = row_number() OVER (PARTITION BY item_id ORDER BY sum(n) DESC, category_id)),
changes AS (
    SELECT * FROM (SELECT * FROM confirmed UNION ALL SELECT * FROM unconfirmed)
    QUALIFY category_id IS DISTINCT FROM lag(category_id) OVER (PARTITION BY item_id ORDER BY day))
SELECT item_id, (row_number() OVER history)::INT AS version, category_id,
    if(row_number() OVER history = 1, first_day, day)::VARCHAR AS valid_from,
    (lead(day) OVER history)::VARCHAR AS valid_to
FROM changes JOIN (SELECT item_id, min(day) AS first_day FROM days GROUP BY item_id) USING (item_id)
WINDOW history AS (PARTITION BY item_id ORDER BY day)"""


def category_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a category's traffic share spikes or drops relative to its median share.

    A spike is more than twice the expected event count and a drop is less than half. Typical causes are
    campaigns and broken tracking.
    """
    return catalog.traffic_anomalies(load_categorized_events(spark, data_dir))


CATEGORY_TRAFFIC_ANOMALIES_SQL = f"""
WITH {CATEGORIZED_EVENTS_CTE}, totals AS (SELECT day, count(*) AS total FROM events GROUP BY day),
grid AS (SELECT category_id, unnest((SELECT list(day) FROM totals)) AS day FROM events GROUP BY category_id),
cells AS (
    SELECT category_id, day::VARCHAR AS dt, count(ts) AS events, total::HUGEINT AS total
    FROM grid JOIN totals USING (day) LEFT JOIN events USING (category_id, day) GROUP BY category_id, day, total),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY events / total, dt) AS place,
        count(*) OVER (PARTITION BY category_id) AS days
    FROM cells),
medians AS (
    SELECT a.category_id, a.events * b.total + b.events * a.total AS part, 2 * a.total * b.total AS whole
    FROM ranked AS a JOIN ranked AS b ON a.category_id = b.category_id
    WHERE a.place = (a.days + 1) // 2 AND b.place = b.days // 2 + 1)
SELECT category_id, dt, events, total * part / whole AS expected,
    CASE WHEN events >= 15 AND events * whole > 2 * total * part THEN 'spike'
        WHEN total * part >= 15 * whole AND total * part > 2 * events * whole THEN 'drop' END AS kind
FROM cells JOIN medians USING (category_id) WHERE kind IS NOT NULL"""


def co_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs bought by the same users, with confidence and lift, for bundling and cross-selling.

    A pair needs at least two common buyers. A lift above 1 means the items co-occur more often than by chance.
    """
    return baskets.find_copurchase_pairs(load_valid_rows(spark, data_dir))


CO_PURCHASE_PAIRS_SQL = f"""
WITH {EVENTS_CTE},
bought AS (
    SELECT user_id, item_id, count(*) OVER (PARTITION BY item_id) AS buyers
    FROM events WHERE behavior = 'buy' GROUP BY user_id, item_id)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS both_buyers, a.buyers AS a_buyers,
    b.buyers AS b_buyers, count(*) / a.buyers AS confidence_ab, count(*) / b.buyers AS confidence_ba,
    count(*) * (SELECT count(DISTINCT user_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought AS a JOIN bought AS b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.buyers, b.buyers HAVING count(*) > 1"""


def co_purchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into connected components, linking items that were bought in the same checkout.

    Each component is labelled with its smallest item ID. An item that is always bought alone is its own component.
    """
    return baskets.find_checkout_components(load_valid_rows(spark, data_dir))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of purchased categories, of any size, to inform cross-category campaigns.

    The minimum support is three buyers or 0.2% of all buyers, whichever is greater.
    """
    return baskets.find_frequent_itemsets(load_categorized_events(spark, data_dir))


FREQUENT_CATEGORY_SETS_SQL = f"""
WITH RECURSIVE {CATEGORIZED_EVENTS_CTE},
singles AS (
    SELECT category_id, list(DISTINCT user_id) AS users,
        (SELECT count(DISTINCT user_id) FROM events WHERE behavior = 'buy') AS everyone
    FROM events WHERE behavior = 'buy' GROUP BY category_id),
frequent(members, holders, everyone) AS (
    SELECT [category_id], users, everyone FROM singles WHERE len(users) >= greatest(3, everyone / 500)
    UNION ALL
    SELECT list_append(members, category_id), list_intersect(holders, users) AS common, singles.everyone
    FROM frequent JOIN singles ON category_id > members[-1]
    WHERE len(common) >= greatest(3, singles.everyone / 500))
SELECT array_to_string(members, ',') AS categories, len(members)::INT AS set_size, len(holders) AS buyers,
    len(holders) / everyone AS support
FROM frequent"""
