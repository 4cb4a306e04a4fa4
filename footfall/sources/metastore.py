"""Register stored tables in the metastore so that SQL clients and dashboards can query them by name."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from footfall.operators.parsing import parse_csv_sql
from footfall.sources import files
from footfall.sources.raw import LINE_SQL, RAW_TABLE
from footfall.sources.releases import Release


def _sync_partitions(spark: SparkSession, table: str, path: str) -> None:
    """Sync catalog partitions with ``path``. Changing a table's location does not update its partition locations."""
    for (partition_dir,) in spark.sql(
        "SHOW PARTITIONS IDENTIFIER(:table)", {"table": table}
    ).collect():
        partition_values = {
            name: unquote(value)
            for name, value in (part.split("=") for part in partition_dir.split("/"))
        }
        partition_spec = ", ".join(f"{name} = :{name}" for name in partition_values)
        sql_args = partition_values | {
            "table": table,
            "path": f"{path}/{partition_dir}",
        }
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:table) PARTITION ({partition_spec}) SET LOCATION :path",
            sql_args,
        )
    spark.sql("REPAIR TABLE IDENTIFIER(:table) SYNC PARTITIONS", {"table": table})


def register_table(
    spark: SparkSession,
    database: str,
    name: str,
    schema: StructType,
    path: str,
    partition_by: Sequence[str] = (),
    using: str = "parquet",
) -> None:
    """Register the external table ``database.name`` at ``path``, creating the database and table if needed.

    Only catalog metadata changes. Partitions are synced with the directories in storage.
    """
    table = f"{database}.{name}"
    # Qualify the path, since the catalog would resolve a relative one against the database location.
    sql_args = {
        "database": database,
        "table": table,
        "path": files.qualify_path(spark, path),
    }
    columns_ddl = ", ".join(
        f"{column.name} {column.dataType.simpleString()}" for column in schema
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    statements = [
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)",
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({columns_ddl}) USING {using} {partition_clause} LOCATION :path",
        "ALTER TABLE IDENTIFIER(:table) SET LOCATION :path",
    ]
    for statement in statements:
        spark.sql(statement, sql_args)
    if partition_by:
        _sync_partitions(spark, table, sql_args["path"])
    spark.catalog.refreshTable(table)


def register_release(database: str, release: Release, prefix: str = "") -> None:
    """Register each table in a release under a stable catalog name."""
    for name in release.schemas:
        register_table(
            release.spark,
            database,
            prefix + name,
            release.read(name).schema,
            release.path_of(name),
        )


def register_raw_view(spark: SparkSession, database: str, csv_dir: str) -> None:
    """Register the typed raw layer as a view over an external text table. Dropping either leaves the files intact."""
    lines_table = f"{RAW_TABLE}_lines"
    text_format = "text OPTIONS (recursiveFileLookup = true)"
    register_table(
        spark,
        database,
        lines_table,
        StructType.fromDDL("value string"),
        csv_dir,
        using=text_format,
    )
    view_sql = parse_csv_sql(f"SELECT {LINE_SQL} AS line FROM {database}.{lines_table}")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{RAW_TABLE} AS {view_sql}")
