"""Replay archived data through a streaming job, for backfills or for testing on known data.

The data is landed unchanged in several deliveries, and the job resumes from its checkpoint after each one.
"""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.plans.loads import split_into_increments
from footfall.session import session_settings
from footfall.sources.raw import land_lines
from footfall.streaming.job import StreamJob

_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1

_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"


def replay_feed(feed_df: DataFrame, job: StreamJob, deliveries: int = 3) -> DataFrame:
    """Replay feed rows in arrival order, keeping equal ``arrival_ts`` values together, and return the job's result."""
    probabilities = [i / deliveries for i in range(1, deliveries + 1)]
    quantiles = (
        feed_df.agg(F.percentile_approx("arrival_ts", probabilities)).first()[0] or []
    )
    for index, (lower_ts, upper_ts) in enumerate(
        pairwise([_LONG_MIN - 1, *sorted(set(quantiles[:-1])), _LONG_MAX])
    ):
        feed_df.filter(
            F.col("arrival_ts").between(lower_ts + 1, upper_ts)
        ).write.parquet(f"{job.landing}/{index}")
        # The next delivery's batch evicts expired state, so only the last delivery needs a no-data batch for that.
        with session_settings(
            job.spark, {_NO_DATA_BATCHES_KEY: str(upper_ts == _LONG_MAX).lower()}
        ):
            job.run()
    return job.result()


def replay_lines(lines_df: DataFrame, job: StreamJob, deliveries: int = 3) -> DataFrame:
    """Replay whole text files in file name order and return the job's result."""
    for delivery_df in split_into_increments(lines_df, "file_name", deliveries):
        land_lines(delivery_df, job.landing)
        job.run()
    return job.result()
