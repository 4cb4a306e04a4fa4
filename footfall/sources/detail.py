"""Storage for the detail layer: plain Parquet with one ``dt=`` partition per business day."""

import uuid
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.schema import DETAIL_SCHEMA
from footfall.sources import files
from footfall.sources.releases import get_current_release, create_draft_release
from footfall.sources.sinks import (
    DEFAULT_PARTITION_NAME,
    by_day,
    write_partitions,
    write_table,
)
from footfall.sources.tables import read_table

DETAIL_TABLE = "dwd_user_behavior"

Day = str | None


def day_partition_filter(days: Collection[Day]) -> Column:
    """Build a partition filter for the given ``dt`` values, which may include null."""
    non_null_filter = F.col("dt").isin([day for day in days if day is not None])
    return non_null_filter | F.col("dt").isNull() if None in days else non_null_filter


def get_distinct_days(df: DataFrame) -> set[Day]:
    """Return the distinct ``dt`` partition values in ``df``."""
    return {row.dt for row in df.select("dt").distinct().collect()}


def _repartition_by_file(df: DataFrame) -> DataFrame:
    return df.repartitionById((df.agg(F.max("file")).first()[0] or 0) + 1, "file")


class DetailTable:
    """A day-partitioned table at ``path``, readable by any Parquet reader.

    It uses two sibling directories: ``<path>_staged`` holds staged partition rewrites,
    and ``<path>_retired`` retains dropped partitions until an operator deletes them.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = DETAIL_SCHEMA
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.path = path.rstrip("/")
        self._staging = f"{self.path}_staged"
        self._applied_marker = f"{self._staging}/_APPLIED"

    def read(self) -> DataFrame:
        """Read the table with ``dt`` as a string. Returns an empty DataFrame if it has not been written yet."""
        return read_table(self.spark, self.path, self.schema)

    def days(self) -> set[Day]:
        """Return the partition values from the directory listing, without scanning any data."""
        return set(self._day_folders())

    def rebuild(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table, removing all existing partitions, and return it as read back from storage.

        The data is not reshuffled: each input partition writes one file per day. The overwrite is not atomic,
        so a warehouse rebuilds into an unpublished release.
        """
        self.finish_rewrite()
        return write_table(df.select(*self.schema.names), self.path, ["dt"])

    def append(self, df: DataFrame) -> None:
        """Append rows, writing as few files per day partition as the data size allows."""
        self.finish_rewrite()
        by_day(df.select(*self.schema.names)).write.mode("append").partitionBy(
            "dt"
        ).parquet(self.path)

    def replace_days(
        self, df: DataFrame, days: Collection[Day], file_rows: int = 0
    ) -> DataFrame:
        """Overwrite the partitions in ``days`` with ``df``, dropping any for which it has no rows.

        ``df`` may be derived from this table: it is fully staged before any partition is modified,
        and ``finish_rewrite`` completes an interrupted overwrite. Returns the staged rows, including
        any columns outside the table schema. If ``file_rows`` is set, rows with the same ``file``
        value are written to one file, capped at that many rows.
        """
        staged_release = create_draft_release(self.spark, self._staging)
        staged_df = staged_release.write("rows", df.filter(day_partition_filter(days)))
        staged_release.publish(days=list(days), file_rows=file_rows)
        self.finish_rewrite()
        return staged_df

    def finish_rewrite(self) -> int:
        """Complete an interrupted ``replace_days``. Call this before deriving changes from ``read``.

        Returns the total number of rewrites applied to the table.
        """
        staged_release = get_current_release(self.spark, self._staging)
        if staged_release is None:
            return 0
        if files.read_text(self.spark, self._applied_marker) != str(
            staged_release.number
        ):
            staged_df = staged_release.read("rows")
            file_rows = staged_release.notes.get("file_rows", 0)
            repartitioned_df = (
                _repartition_by_file(staged_df) if file_rows else by_day(staged_df)
            )
            write_partitions(
                repartitioned_df.select(*self.schema.names),
                self.path,
                ["dt"],
                file_rows,
            )
            self.drop_days(
                set(staged_release.notes["days"]) - get_distinct_days(staged_df)
            )
            files.write_text(
                self.spark, self._applied_marker, str(staged_release.number)
            )
        return staged_release.number + 1

    def drop_days(self, days: Collection[Day]) -> None:
        """Soft-delete day partitions by moving them to ``<path>_retired``, so that they can be restored."""
        retired_path = f"{self.path}_retired/{uuid.uuid4().hex}"
        for day, partition_dir in self._day_folders().items():
            if day in days:
                files.move(
                    self.spark,
                    f"{self.path}/{partition_dir}",
                    f"{retired_path}/{partition_dir}",
                )

    def _day_folders(self) -> dict[Day, str]:
        partition_dirs = [
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith("dt=")
        ]
        days = (unquote(name.removeprefix("dt=")) for name in partition_dirs)
        return {
            None if day == DEFAULT_PARTITION_NAME else day: name
            for day, name in zip(days, partition_dirs)
        }
