"""Per-key running totals that support incremental upserts without rewriting the whole table."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.sources.releases import Release, get_current_release
from footfall.sources.sinks import write_table


class RunningTotals:
    """A merge-on-read table of Parquet layers, which ``combine`` aggregates into one row per key.

    Each increment becomes a layer containing only its own keys, and layers are compacted like carries in a binary
    counter. After n increments there are at most log2(n) + 1 layers, which also bounds the writes per row.
    The release number under ``root`` determines which layers are active, so upserts are atomic.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema
        self.combine = combine

    def read(self) -> DataFrame:
        """Return the published totals, or an empty DataFrame before the first increment."""
        current = get_current_release(self.spark, self.root)
        return self.combine(
            self._rows_of(self._layers(current.number + 1 if current else 0))
        )

    def upsert(self, increment_df: DataFrame, draft: Release) -> None:
        """Stage ``increment_df`` in an inactive layer. It becomes visible once ``draft`` is published."""
        target_layer, *unchanged_layers = self._layers(draft.number + 1)
        to_compact_df = self._rows_of(
            set(self._layers(draft.number)) - set(unchanged_layers)
        )
        write_table(self.combine(to_compact_df.unionByName(increment_df)), target_layer)

    def _layers(self, num_increments: int) -> list[str]:
        """Return the paths of the active layers after ``num_increments`` increments, smallest first."""
        return [
            f"{self.root}/layer-{bit}"
            for bit in range(num_increments.bit_length())
            if num_increments >> bit & 1
        ]

    def _rows_of(self, layer_paths: Collection[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*layer_paths)
