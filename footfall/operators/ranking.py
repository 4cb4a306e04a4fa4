"""Rankings and global aggregates that avoid shuffling the whole table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row's position in the lower 33 bits and the partition id in the upper bits.
_POSITION_BITS = 33


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery for use in another plan.

    This adds a second pass over ``df``, so materialize it first if it is expensive to compute.
    """
    return df.agg(aggregate).scalar()


def top_n(df: DataFrame, limit: int, order_by: SortOrder) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based rank in ``place``. Only these rows move to a single partition."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], limit: int, order_by: SortOrder
) -> DataFrame:
    """Return the top ``limit`` rows per group with a 1-based rank in ``place``.

    Spark applies the limit within each input partition before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


class TotalOrder:
    """A globally sorted DataFrame with distributed row number and running sum expressions.

    A window without ``partitionBy`` would give the same results but run in a single task. Instead, rows are
    range-partitioned on the full sort key, which also spreads heavily skewed ties across partitions, and only
    one subtotal per partition is collected to the driver. ``order_by`` must end in a unique key.
    """

    def __init__(self, df: DataFrame, order_by: SortOrder) -> None:
        self._columns = df.columns
        sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        self._rows = materialize(
            sorted_df.withColumn("_row", F.monotonically_increasing_id()), "total-order"
        )
        self._partition = F.shiftright("_row", _POSITION_BITS).cast("int")
        self._rows_before, self.size = self._carried_over(F.count("*"))

    def with_columns(self, **columns: Column) -> DataFrame:
        """Return the rows with additional columns built from ``place`` and ``running_sum``."""
        return self._rows.select(
            *self._columns, *(column.alias(name) for name, column in columns.items())
        )

    def place(self) -> Column:
        """Return the 1-based global row number."""
        return self._rows_before + F.col("_row").bitwiseAND(2**_POSITION_BITS - 1) + 1

    def running_sum(self, column: str) -> Column:
        """Return the global cumulative sum of an integer column, including the current row."""
        cumulative_window = (
            Window.partitionBy(self._partition)
            .orderBy("_row")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return self._carried_over(F.sum(column))[0] + F.sum(column).over(
            cumulative_window
        )

    def _carried_over(self, aggregate: Column) -> tuple[Column, int]:
        """Return the row's partition offset (``aggregate`` summed over preceding partitions) and the grand total."""
        subtotals = dict(self._rows.groupBy(self._partition).agg(aggregate).collect())
        partitions = range(max(subtotals, default=0) + 1)
        *offsets, total = accumulate(
            (subtotals.get(partition) or 0 for partition in partitions), initial=0
        )
        # Passing thousands of offsets to Spark as one JSON string is much faster than creating a literal for each.
        return F.from_json(F.lit(str(offsets)), "array<bigint>")[self._partition], total
