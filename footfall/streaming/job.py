"""Base class for streaming jobs, providing the file source, checkpointing and idempotent sinks."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.schema import FEED_SCHEMA
from footfall.session import is_local_session, session_settings, get_shuffle_partitions
from footfall.sources import files
from footfall.sources.releases import (
    Release,
    get_current_release,
    create_draft_release,
    read_published,
)
from footfall.window import BusinessWindow

# A query captures these settings when it starts.
_STREAM_SETTINGS = {
    # Keep state on disk instead of the heap, and upload only the changelog with each batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge sessions before the shuffle, so that a highly active user is reduced to a few rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On a local file system, Spark's default checkpoint file manager spawns several processes for each rename.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# For short runs of jobs that put every event in the state store and evict it soon after.
TRANSIENT_STATE_SETTINGS = {
    # A short run ends before Spark uploads a snapshot in the background. Without a snapshot, every later
    # run and every state reader would have to replay the full changelog from the first batch.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    # Tracking the row count for progress reports costs an extra lookup for every key written or evicted.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Every run reopens its state stores, and each would preallocate 4 MB of disk that it does not fill.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_UPSERT_TABLE = "rows"


class StreamJob(ABC):
    """A job that processes files arriving in ``landing`` and stores its tables and checkpoints under ``root``.

    ``max_files`` limits the number of files per batch; by default, a batch takes all available files.
    """

    # Spark settings for a ``run`` that stops once all available files are processed.
    short_run_settings: Mapping[str, str] | None = None

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        root: str,
        window: BusinessWindow,
        max_files: int | None = None,
    ) -> None:
        self.spark = spark
        self.landing = landing
        self.root = root
        self.window = window
        self.source_options = (
            {"maxFilesPerTrigger": str(max_files)} if max_files else {}
        )

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by query name and ready to start."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def start(
        self, interval: str | None = None, settings: Mapping[str, str] | None = None
    ) -> list[StreamingQuery]:
        """Start the queries, triggering every ``interval``. If it is omitted, process all available files and stop.

        ``settings`` override the default Spark settings.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        files.make_folder(self.spark, self.landing)
        with session_settings(self.spark, {**self._settings(), **(settings or {})}):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=self.checkpoint(query_name)
                )
                for query_name, writer in self.writers().items()
            ]

    def _settings(self) -> dict[str, str]:
        settings = dict(_STREAM_SETTINGS)
        if files.is_local(self.spark, self.root):
            settings |= _LOCAL_DISK_SETTINGS
        if is_local_session(self.spark):
            # Each shuffle partition has a state store that every batch opens and commits; Spark never coalesces them.
            num_cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(
                min(get_shuffle_partitions(self.spark), num_cores)
            )
        return settings

    def run(self, interval: str | None = None) -> None:
        """Start the queries and await termination. If one fails, stop the others and raise its error."""
        active_queries = self.start(
            interval, None if interval else self.short_run_settings
        )
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()

    def checkpoint(self, query_name: str) -> str:
        """Return the checkpoint location for one of the ``writers``."""
        return f"{self.root}/checkpoints/{query_name}"

    def feed(self) -> DataFrame:
        """Read the incoming Parquet files as a stream of feed rows."""
        reader = self.spark.readStream.schema(FEED_SCHEMA).options(
            **self.source_options
        )
        return reader.parquet(self.landing, recursiveFileLookup=True)

    def appending(self, df: DataFrame, table_name: str) -> DataStreamWriter:
        """Return a writer that appends to a Parquet table. The sink's metadata log ensures exactly-once output."""
        return df.writeStream.format("parquet").option(
            "path", f"{self.root}/{table_name}"
        )

    def publishing(
        self,
        updates_df: DataFrame,
        table_name: str,
        stage_fn: Callable[[DataFrame, Release | None, Release], None],
    ) -> DataStreamWriter:
        """Return a writer that calls ``stage_fn(batch_df, current, draft)`` per batch and then publishes the draft.

        The batch ID is published with the release, so that replayed batches can be detected and skipped.
        """
        table_root = f"{self.root}/{table_name}"

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            current = get_current_release(batch_df.sparkSession, table_root)
            if current and current.notes["batch_id"] >= batch_id:
                # State is only committed if the batch is fully consumed.
                batch_df.write.format("noop").mode("overwrite").save()
                return
            draft = create_draft_release(batch_df.sparkSession, table_root)
            stage_fn(batch_df, current, draft)
            draft.publish(batch_id=batch_id)

        return updates_df.writeStream.outputMode("update").foreachBatch(publish_batch)

    def upserting(
        self,
        updates_df: DataFrame,
        table_name: str,
        merge_fn: Callable[[DataFrame | None, DataFrame], DataFrame],
    ) -> DataStreamWriter:
        """Return a writer that overwrites a small table with ``merge_fn(existing_df, batch_df)``.

        ``existing_df`` is ``None`` for the first batch.
        """

        def stage_batch(
            batch_df: DataFrame, current: Release | None, draft: Release
        ) -> None:
            draft.write(
                _UPSERT_TABLE,
                merge_fn(current.read(_UPSERT_TABLE) if current else None, batch_df),
            )

        return self.publishing(updates_df, table_name, stage_batch)

    def upserted(self, table_name: str) -> DataFrame:
        """Read the current contents of a table maintained by ``upserting``."""
        return read_published(self.spark, f"{self.root}/{table_name}", _UPSERT_TABLE)
