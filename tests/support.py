"""Shared test helpers for building small tables, querying them with DuckDB and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.schema import EVENT_SCHEMA
from footfall.sources import scratch
from footfall.sources.tables import TABLE_SCHEMAS
from footfall.window import DEFAULT_WINDOW

START = DEFAULT_WINDOW.start_ts
END = DEFAULT_WINDOW.end_ts

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
}


def _to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: StructType | str = EVENT_SCHEMA,
) -> DataFrame:
    """A DataFrame of literal rows, by default (user_id, item_id, category_id, behavior, ts)."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_data_folder(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str, **dataframes: DataFrame) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables and any given DataFrames registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    for name, df in dataframes.items():
        connection.register(name, df.toArrow())
    return connection


def _sort_key(row: Sequence) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def collect_sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(map(_values_match, *pair))
    ]
    assert not mismatches, f"first differences (found, wanted): {mismatches[:3]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"
    assert {len(row) for row in actual_rows} == {len(row) for row in expected_rows}


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the SQL run in DuckDB on the input tables."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_dtypes = [
            (name, _SPARK_TYPES.get(str(dtype)))
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert (
            result_df.dtypes == expected_dtypes
        ), f"found {result_df.dtypes}, wanted {expected_dtypes}"
        assert_same_rows(result_df, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, without the initial AQE plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan")[0]
    )


def _count_exchanged_rows(plan) -> int:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _count_exchanged_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return _count_exchanged_rows(plan.plan())
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        _count_exchanged_rows(plan.children().apply(n))
        for n in range(plan.children().size())
    )


@contextmanager
def shuffled_rows() -> Iterator[list[int]]:
    """Record the number of rows shuffled to build each intermediate table materialized within the block."""
    counts, original_store = [], scratch._stored

    def count_and_store(df: DataFrame, directory: str) -> DataFrame:
        df.collect()
        counts.append(_count_exchanged_rows(df._jdf.queryExecution().executedPlan()))
        return original_store(df, directory)

    with mock.patch.object(scratch, "_stored", count_and_store):
        yield counts


def get_parquet_mtimes(directory: Path) -> dict[str, int]:
    """Return the modification time of each Parquet file under a directory, for detecting rewrites."""
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns
        for path in directory.rglob("*.parquet")
    }


def read_part_lines(directory: Path) -> list[str]:
    """Read the lines of a directory's part files in file name order."""
    return [
        line
        for part_file in sorted(directory.glob("part-*"))
        for line in part_file.read_text("utf-8").splitlines()
    ]


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


@contextmanager
def stopping_at(
    owner: object, name: str, raises: type[Exception] = SimulatedCrash
) -> Iterator[None]:
    """Patch the function ``name`` on a module or class to crash, and expect the block to raise ``raises``."""
    with mock.patch.object(owner, name, side_effect=SimulatedCrash), pytest.raises(
        raises
    ):
        yield
