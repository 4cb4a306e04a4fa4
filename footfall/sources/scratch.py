"""Intermediate tables materialized to shared cluster storage, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from footfall.session import is_local_session
from footfall.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Paths allocated by ``new_scratch_path`` within the innermost ``temporary_folders`` block.
_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_block")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local_session(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    # The config itself cannot be changed after the session has started.
    spark.sparkContext.setCheckpointDir(
        Path(tempfile.mkdtemp(prefix="footfall-")).as_uri()
    )
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    folder = f"{get_scratch_root(spark)}/footfall-{app_id}/{label}-{uuid.uuid4().hex}"
    _scoped_folders.get([]).append(folder)
    return folder


def _remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete ``folder``. Only pass paths returned by ``new_scratch_path`` in this run."""
    fs, hadoop_path = files.resolve_path(spark, folder)
    fs.delete(hadoop_path, True)


@contextmanager
def temporary_folders(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that ``new_scratch_path`` allocated within the block.

    Write all results to their final paths inside the block: DataFrames built there may depend on those directories.
    """
    allocated_folders: list[str] = []
    token = _scoped_folders.set(allocated_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in allocated_folders:
            _remove_scratch_folder(spark, folder)


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so that they are computed only once.

    Use this to reuse an expensive result, or to truncate the lineage of a plan that grows in a loop.
    Unlike a cache, the table survives executor loss and gives the optimizer accurate size statistics.
    """
    return _stored(rows, new_scratch_path(rows.sparkSession, label))


class IterationCheckpoint:
    """Checkpoints a DataFrame between loop iterations, retaining only the latest checkpoint."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._folder: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Write and read back ``rows`` like ``materialize``, then delete the previous checkpoint."""
        previous_folder, self._folder = self._folder, new_scratch_path(
            rows.sparkSession, self._label
        )
        checkpointed_df = _stored(rows, self._folder)
        if previous_folder:
            _remove_scratch_folder(rows.sparkSession, previous_folder)
        return checkpointed_df
