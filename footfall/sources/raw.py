"""The raw zone: unmodified source text, partitioned by source file name.

One directory per file lets many tasks copy a large file in parallel, and lets a redelivery overwrite only that file.
The file name is encoded in the path, split across several partition levels if it is too long for one. The zone
therefore needs no file name index, and a running stream can resolve the names of files that land later.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.operators.parsing import parse_csv
from footfall.schema import EVENT_COLUMNS
from footfall.sources.sinks import DEFAULT_PARTITION_NAME

RAW_TABLE = "ods_user_behavior"

_FILE_PARTITION_PREFIX = "/file_name"
# File systems limit a directory name to 255 bytes.
_MAX_PATH_SEGMENT_CHARS = 200

# Readers strip a byte order mark (BOM) at the start of a part file. Lines that start with a BOM are therefore escaped
# with a Unicode noncharacter prefix on write, as are lines that already look escaped. The prefix is removed on read.
_BYTE_ORDER_MARK, _GUARD = "\ufeff", "\uffff"
LINE_SQL = f"if(startswith(value, '{_GUARD}') AND value RLIKE '^{_GUARD}+{_BYTE_ORDER_MARK}', substring(value, 2), value)"


def _escape_bom(line: Column) -> Column:
    return F.when(
        line.rlike(f"^{_GUARD}*{_BYTE_ORDER_MARK}"), F.concat(F.lit(_GUARD), line)
    ).otherwise(line)


def _escape_file_name(file_name: Column) -> Column:
    """Encode a file name as ASCII that Spark won't re-escape or treat as a null partition or an in-progress copy."""
    file_name = F.url_encode(file_name)
    for token, replacement in {
        "%": "~",
        "*": "~2A",
        "._": ".~5F",
        "__": "_~5F",
    }.items():
        file_name = F.replace(file_name, F.lit(token), F.lit(replacement))
    return file_name


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _original_file_name(uri: Column) -> Column:
    """Decode the source file name from a raw zone partition path, falling back to the URI's base name."""
    segments = F.regexp_extract_all(
        uri, F.lit(rf"{_FILE_PARTITION_PREFIX}(?:_\d+_of_\d+)?=([^/]*)(?=/)")
    )
    escaped_name = _percent_decode(F.nullif(F.array_join(segments, ""), F.lit("")))
    decoded_name = F.url_decode(
        F.replace(
            F.replace(escaped_name, F.lit(DEFAULT_PARTITION_NAME)),
            F.lit("~"),
            F.lit("%"),
        )
    )
    return F.coalesce(decoded_name, _percent_decode(F.substring_index(uri, "/", -1)))


def _to_lines_with_file_name(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        _original_file_name(F.input_file_name()).alias("file_name"),
        F.expr(LINE_SQL).alias("line"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, a directory of text files or a raw zone into ``file_name`` and ``line`` columns."""
    return _to_lines_with_file_name(spark.read.text(path, recursiveFileLookup=True))


def stream_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream the files that arrive under ``path``, with the same columns as ``read_lines``."""
    return _to_lines_with_file_name(
        spark.readStream.options(**options).text(path, recursiveFileLookup=True)
    )


def land_lines(lines_df: DataFrame, zone_path: str, replace_all: bool = False) -> None:
    """Write ``line`` to the raw zone, overwriting each matching ``file_name``, or the whole zone if ``replace_all``.

    Names that fit in one path segment are written in a single pass. That pass also observes the maximum partition
    depth, and longer names are written in additional passes.
    """
    escaped_df = lines_df.select(
        _escape_bom(F.col("line")).alias("line"),
        _escape_file_name(F.col("file_name")).alias("name"),
    )
    depth = F.greatest(
        F.ceil(F.octet_length("name") / _MAX_PATH_SEGMENT_CHARS), F.lit(1)
    )

    def write_at_depth(
        df: DataFrame, partition_cols: list[str], overwrite_mode: str
    ) -> None:
        segments = {
            col_name: F.substring(
                "name", 1 + i * _MAX_PATH_SEGMENT_CHARS, _MAX_PATH_SEGMENT_CHARS
            )
            for i, col_name in enumerate(partition_cols)
        }
        writer = (
            df.filter(depth == len(partition_cols))
            .withColumns(segments)
            .drop("name")
            .write.partitionBy(*partition_cols)
        )
        writer.mode("overwrite").option("partitionOverwriteMode", overwrite_mode).text(
            zone_path
        )

    observation = Observation()
    write_at_depth(
        escaped_df.observe(observation, F.max(depth).alias("deepest")),
        ["file_name"],
        "static" if replace_all else "dynamic",
    )
    for num_levels in range(2, (observation.get.get("deepest") or 1) + 1):
        write_at_depth(
            escaped_df,
            [
                f"file_name_{level}_of_{num_levels}"
                for level in range(1, num_levels + 1)
            ],
            "dynamic",
        )


def get_zone_stats(spark: SparkSession, zone_path: str) -> DataFrame:
    """Return the ``line_count`` and ``byte_count`` of each source file in the raw zone."""
    by_part_file = spark.read.text(zone_path, recursiveFileLookup=True).groupBy(
        F.col("_metadata.file_path").alias("uri")
    )
    part_stats_df = by_part_file.agg(
        F.count("*").alias("lines"),
        F.sum(F.octet_length(F.expr(LINE_SQL)) + 1).alias("bytes"),
    )
    return part_stats_df.groupBy(
        _original_file_name(F.col("uri")).alias("file_name")
    ).agg(F.sum("lines").alias("line_count"), F.sum("bytes").alias("byte_count"))


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless CSV files as the typed raw layer. Invalid rows are retained for data quality checks."""
    return parse_csv(read_lines(spark, path)).select(*EVENT_COLUMNS)


def register_raw(
    spark: SparkSession, path: str, view_name: str = RAW_TABLE
) -> DataFrame:
    """Register the raw layer as the temporary view ``view_name`` and return it."""
    raw_df = read_raw(spark, path)
    raw_df.createOrReplaceTempView(view_name)
    return raw_df
