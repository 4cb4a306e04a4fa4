"""Streaming ingestion of raw lines into typed rows, and of feed rows into the detail layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType, StructType

from footfall.operators.cleansing import first_arrival_aggregates, filter_to_window
from footfall.operators.parsing import first_validation_error, split_strictly
from footfall.plans.maintenance import compact_days
from footfall.schema import DETAIL_SCHEMA, EVENT_KEY, extend_schema
from footfall.sources import files
from footfall.sources.detail import DetailTable, get_distinct_days
from footfall.sources.raw import stream_lines
from footfall.sources.tables import read_table
from footfall.streaming.events import deduplicate_stream
from footfall.streaming.job import StreamJob

_ACCEPTED = "accepted"
_ACCEPTED_SCHEMA = extend_schema(DETAIL_SCHEMA, file_name=StringType())
_QUARANTINE_SCHEMA = extend_schema(
    StructType(), file_name=StringType(), line=StringType(), outcome=StringType()
)
_LIVE_DETAIL_SCHEMA = extend_schema(
    DETAIL_SCHEMA, first_arrival_ts=LongType(), batch=LongType()
)

# A daily partition is compacted once its file count exceeds one per _BYTES_PER_FILE plus MAX_EXTRA_FILES.
_BYTES_PER_FILE = 4 << 20
MAX_EXTRA_FILES = 16


class RawIngest(StreamJob):
    """Validates incoming text files: valid lines become typed rows partitioned by day, the rest are quarantined."""

    def writers(self) -> dict[str, DataStreamWriter]:
        outcome = first_validation_error(
            {"outside_window": ~self.window.holds_ts()}, otherwise=_ACCEPTED
        )
        parsed_df = split_strictly(
            stream_lines(self.spark, self.landing, **self.source_options)
        )
        validated_df = parsed_df.withColumns(
            {"outcome": outcome, "dt": self.window.dt_of()}
        )
        accepted_df = validated_df.filter(F.col("outcome") == _ACCEPTED).select(
            *_ACCEPTED_SCHEMA.names
        )
        rejected_df = validated_df.filter(F.col("outcome") != _ACCEPTED).select(
            *_QUARANTINE_SCHEMA.names
        )
        return {
            "accepted": self.appending(accepted_df, "accepted").partitionBy("dt"),
            "quarantine": self.appending(rejected_df, "quarantine"),
        }

    def accepted(self) -> DataFrame:
        """Return the accepted rows with their partition date and source file name."""
        return read_table(self.spark, f"{self.root}/accepted", _ACCEPTED_SCHEMA)

    def quarantined(self) -> DataFrame:
        """Return the rejected lines with their source file name and the rejection reason in ``outcome``."""
        return read_table(self.spark, f"{self.root}/quarantine", _QUARANTINE_SCHEMA)

    def result(self) -> DataFrame:
        """Return the ``line_count`` per file and outcome across the accepted and quarantine tables."""
        outcomes_df = (
            self.quarantined()
            .drop("line")
            .union(self.accepted().select("file_name", F.lit(_ACCEPTED)))
        )
        return outcomes_df.groupBy("file_name", "outcome").agg(
            F.count("*").alias("line_count")
        )


class LiveDetail(StreamJob):
    """Appends each event in the business window to a detail table exactly once, keeping its first arrival.

    Daily partitions with too many small files are compacted between batches. The threshold scales with partition
    size, so a few late rows do not trigger a rewrite of a large partition.
    """

    @property
    def _table(self) -> DetailTable:
        return DetailTable(self.spark, f"{self.root}/detail", _LIVE_DETAIL_SCHEMA)

    def writers(self) -> dict[str, DataStreamWriter]:
        events_df = deduplicate_stream(
            filter_to_window(self.feed(), self.window),
            EVENT_KEY,
            *first_arrival_aggregates("arrival_ts"),
        )
        detail_df = events_df.withColumn("dt", self.window.dt_of()).withColumnRenamed(
            "arrival_ts", "first_arrival_ts"
        )
        return {
            "detail": detail_df.writeStream.outputMode("update").foreachBatch(
                self._append
            )
        }

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently: rows carry their batch ID, so a replay can first delete the previous attempt."""
        table = self._table
        marker_path = f"{self.root}/_BEGUN"
        table.finish_rewrite()
        if files.read_text(self.spark, marker_path) != str(batch_id - 1):
            existing_df = table.read()
            if affected_days := get_distinct_days(
                existing_df.filter(F.col("batch") == batch_id)
            ):
                table.replace_days(
                    existing_df.filter(F.col("batch") != batch_id), affected_days
                )
        files.write_text(self.spark, marker_path, str(batch_id))
        table.append(batch_df.withColumn("batch", F.lit(batch_id).cast("bigint")))
        if fragmented_days := [day for day in table.days() if self._is_fragmented(day)]:
            compact_days(table, fragmented_days)

    def _is_fragmented(self, day: str) -> bool:
        file_count, total_bytes = files.measure(
            self.spark, f"{self._table.path}/dt={day}"
        )
        return file_count > MAX_EXTRA_FILES + total_bytes // _BYTES_PER_FILE

    def result(self) -> DataFrame:
        """Return the detail table."""
        return self._table.read().drop("batch")
