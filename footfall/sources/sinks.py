"""Output writers. Each overwrites previous output, so that reruns never leave stale rows."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import tab_separated

log = logging.getLogger(__name__)

# The directory name that Spark uses for a null or empty partition value.
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def by_day(df: DataFrame) -> DataFrame:
    """Rebalance an increment by ``dt`` before writing, to avoid one small file per task in every partition.

    Spark splits a large partition across multiple tasks according to its size.
    """
    return df.hint("rebalance", "dt")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an entire Parquet table, including partitions absent from ``df``, and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], max_records_per_file: int = 0
) -> None:
    """Overwrite the partitions present in ``df`` and leave all other partitions untouched.

    ``max_records_per_file`` caps the row count of each file; 0 means no limit.
    """
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="dynamic", maxRecordsPerFile=max_records_per_file
    )
    writer.partitionBy(*partition_by).parquet(path)


def write_json_report(df: DataFrame, path: str, order_by: Sequence[str]) -> DataFrame:
    """Write a small summary as a single sorted JSON file and read it back.

    Uses ``repartition`` rather than ``coalesce`` to keep the upstream aggregation parallel.
    """
    sorted_df = df.repartition(1).sortWithinPartitions(*order_by)
    sorted_df.write.mode("overwrite").json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path)


def to_tsv_lines(df: DataFrame) -> DataFrame:
    """Format each row as a TSV ``line``. Columns are selected by position, as SQL results may have duplicate names."""
    positional_cols = [f"value_{i}" for i in range(len(df.columns))]
    return df.toDF(*positional_cols).select(
        tab_separated(map(F.col, positional_cols)).alias("line")
    )


def write_tsv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write headerless, unquoted tab-separated text with ``NULL`` for missing values.

    With ``order_by``, the output is globally sorted when the part files are read in name order.
    """
    to_tsv_lines(df.orderBy(*order_by) if order_by else df).write.mode(
        "overwrite"
    ).text(path)


def log_preview(title: str, df: DataFrame, limit: int = 20) -> None:
    """Log the first rows of a stored result. Triggers no Spark job unless INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        preview_rows = [df.columns, *df.take(limit)]
        log.info(
            "%s\n%s", title, "\n".join("\t".join(map(str, row)) for row in preview_rows)
        )
