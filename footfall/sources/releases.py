"""Atomic publishing of multiple tables, so that readers see all of them or none.

Releases rotate through a fixed number of slot directories. A new release overwrites the oldest slot and
becomes current when its numbered commit marker is written as the final step. A run that fails before then is
invisible to readers, and storage stays bounded without a cleanup job. Assumes a single writer.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.sources import files
from footfall.sources.sinks import write_table

# With three slots, a reader that started on the previous release can still finish during the next write.
_NUM_SLOTS = 3
_MARKER_FILE = "_RELEASE"


@dataclass
class Release:
    """A versioned set of tables, with metadata (``notes``) about the input it covers."""

    spark: SparkSession
    path: str
    number: int
    schemas: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def path_of(self, table_name: str) -> str:
        """Return the path of a table in this release."""
        return f"{self.path}/{table_name}"

    def write(self, table_name: str, df: DataFrame) -> DataFrame:
        """Stage a table and read it back. It is not visible to readers until ``publish`` is called."""
        self.schemas[table_name] = df.schema.jsonValue()
        return write_table(df, self.path_of(table_name))

    def read(self, table_name: str) -> DataFrame:
        """Read a table from this release."""
        return self.spark.read.schema(
            StructType.fromJson(self.schemas[table_name])
        ).parquet(self.path_of(table_name))

    def publish(self, **notes: Any) -> None:
        """Make this the current release. ``notes`` are committed atomically with the tables."""
        self.notes |= notes
        marker = {"number": self.number, "schemas": self.schemas, "notes": self.notes}
        files.write_text(self.spark, f"{self.path}/{_MARKER_FILE}", json.dumps(marker))


def _read_slot_release(spark: SparkSession, slot_path: str) -> Release | None:
    try:
        return Release(
            spark,
            slot_path,
            **json.loads(files.read_text(spark, f"{slot_path}/{_MARKER_FILE}")),
        )
    except json.JSONDecodeError:
        return None


def get_current_release(spark: SparkSession, root: str) -> Release | None:
    """Return the latest release with a complete commit marker, or ``None`` if there is none."""
    releases = (
        _read_slot_release(spark, f"{root}/slot-{slot}") for slot in range(_NUM_SLOTS)
    )
    return max(filter(None, releases), key=lambda release: release.number, default=None)


def create_draft_release(spark: SparkSession, root: str) -> Release:
    """Create the next release as an empty, unpublished draft."""
    current = get_current_release(spark, root)
    number = current.number + 1 if current else 0
    return Release(spark, f"{root}/slot-{number % _NUM_SLOTS}", number)


def require_current_release(spark: SparkSession, root: str) -> Release:
    """Return the current release, or raise ``FileNotFoundError`` if nothing has been published."""
    current = get_current_release(spark, root)
    if current is None:
        raise FileNotFoundError(f"nothing has been published under {root}")
    return current


def read_published(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    """Read a table from the current release."""
    return require_current_release(spark, root).read(table_name)
