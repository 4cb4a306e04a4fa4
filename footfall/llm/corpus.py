"""Shared operator helpers for normalising input tables, materialising results and broadcasting models."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import session_settings
from footfall.sources.scratch import materialize


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def deduplicate_by_id(
    rows: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``content_column`` value for each id.

    Ids are checked for duplicates first, to avoid shuffling full rows when they are already unique.
    """
    rows = rows.filter(F.col(id_column).isNotNull())
    duplicate_ids = rows.groupBy(id_column).count().filter(F.col("count") > 1)
    if not duplicate_ids.count():
        return rows
    sort_key = F.struct(content_column, F.to_json(F.struct("*")))
    return (
        rows.groupBy(id_column)
        .agg(F.max_by(F.struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def settle(rows: DataFrame, label: str) -> DataFrame:
    """Materialise ``rows`` in the shared scratch directory and immediately clean up the upstream shuffle files."""
    with session_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(rows, label)


class _CloudpickleWrapper:
    """Unpickles to the wrapped value, using cloudpickle to ship its class definitions as a task closure would."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))
