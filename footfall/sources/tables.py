"""Readers that load stored tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.schema import DETAIL_SCHEMA, EVENT_SCHEMA, FEED_SCHEMA, LINE_SCHEMA
from footfall.sources import files

# Schemas of the input tables in a data directory, each stored as <name>.parquet.
TABLE_SCHEMAS = {
    "behavior_log": EVENT_SCHEMA,
    "behavior_lines": LINE_SCHEMA,
    "behavior_feed": FEED_SCHEMA,
    "stored_detail": DETAIL_SCHEMA,
    "daily_count_lines": LINE_SCHEMA,
    "user_count_lines": LINE_SCHEMA,
}


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of ``schema`` from a Parquet table. Returns an empty DataFrame if ``path`` does not exist."""
    paths = [path] if files.exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_tsv`` with the given schema."""
    return spark.read.csv(
        path, schema, sep="\t", quote="", nullValue="NULL", mode="FAILFAST"
    )
