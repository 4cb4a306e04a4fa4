"""Parse text lines into typed events.

There are two parsing modes by design. Permissive parsing keeps malformed rows so that quality checks can
count them. Strict parsing does not support quoting, requires exactly five fields and reports rejection reasons.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from footfall.functions.calendar import is_in_date_range, local_date
from footfall.functions.events import has_illegal_behavior
from footfall.functions.text import parse_integer, parse_integer_sql
from footfall.schema import EVENT_COLUMNS, EVENT_SCHEMA

ACCEPTED = "ok"

_TEXT_SCHEMA = StructType([StructField(name, StringType()) for name in EVENT_COLUMNS])

# Match only the fields declared in the schema. Spark's CSV parser fails on lines with thousands of extra fields.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+")?[^,]*+'
_DECLARED_FIELDS = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{0,{len(EVENT_COLUMNS) - 1}}}"


def _with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-element explode so that predicate pushdown cannot inline it into every filter."""
    return F.explode(F.array(value))


def _with_fields(
    lines: DataFrame, fields: Column, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Add the ``fields`` string array and the typed event ``columns`` parsed from it."""
    typed_df = lines.withColumn("fields", _with_pushdown_barrier(fields))
    for name in columns:
        text = F.get("fields", EVENT_COLUMNS.index(name))
        value = (
            text if EVENT_SCHEMA[name].dataType == StringType() else parse_integer(text)
        )
        # Jobs filter on these two columns. The others have no barrier, so Spark can prune them when unused.
        typed_df = typed_df.withColumn(
            name, _with_pushdown_barrier(value) if name in ("user_id", "ts") else value
        )
    return typed_df


def parse_csv(lines: DataFrame) -> DataFrame:
    """Parse ``line`` as headerless CSV and add the event columns.

    Supports double quotes, skips blank lines and ignores fields after the fifth. Missing, empty and
    unparseable values become null. The slower full CSV parser runs only on lines containing a quote.
    """
    line = F.col("line")
    quoted_record = F.col("quoted")
    non_blank_lines = lines.filter(line.contains(",") | line.rlike(r"[^ \t]"))
    record = F.from_csv(
        F.regexp_extract(line, _DECLARED_FIELDS, 0),
        _TEXT_SCHEMA.toDDL(),
        {"escape": '"'},
    )
    parsed_df = non_blank_lines.withColumn("quoted", F.when(line.contains('"'), record))
    fields = F.when(
        quoted_record.isNull(), F.split(line, ",", len(EVENT_COLUMNS) + 1)
    ).otherwise(F.array(*(quoted_record[name] for name in EVENT_COLUMNS)))
    typed_df = _with_fields(parsed_df, fields).drop("quoted", "fields")
    return typed_df.withColumn(
        "behavior", F.when(F.col("behavior") != "", F.col("behavior"))
    )


def parse_csv_sql(lines_query: str) -> str:
    """Return the SQL equivalent of ``parse_csv`` over ``lines_query``, for use in persistent views."""
    expressions = {name: parse_integer_sql(f"record.{name}") for name in EVENT_COLUMNS}
    expressions["behavior"] = "nullif(record.behavior, '')"
    return rf"""
        SELECT {", ".join(f"{value} AS {name}" for name, value in expressions.items())}
        FROM (
            SELECT from_csv(
                regexp_extract(line, r'{_DECLARED_FIELDS}', 0), '{_TEXT_SCHEMA.toDDL()}', map('escape', '"')) AS record
            FROM ({lines_query}) WHERE line RLIKE r'[^ \t]')"""


def split_strictly(
    lines: DataFrame, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Split ``line`` on every comma and add the event ``columns`` and ``has_five_fields``.

    Leading and trailing spaces and tabs are harmless because the first and last fields are numeric.
    """
    fields = F.split("line", ",", len(EVENT_COLUMNS) + 1)
    typed_df = _with_fields(lines, fields, columns)
    return typed_df.withColumn(
        "has_five_fields", F.size("fields") == len(EVENT_COLUMNS)
    ).drop("fields")


def first_validation_error(
    extra_conditions: Mapping[str, Column], otherwise: str
) -> Column:
    """Return the name of the first validation error for a strictly split line, or ``otherwise`` if it is valid.

    Field count, behaviour and timestamp parsing errors take precedence over those in ``extra_conditions``.
    """
    error_conditions = {
        "field_count": ~F.col("has_five_fields"),
        "behavior": has_illegal_behavior(),
        "ts_not_integer": F.col("ts").isNull(),
        **extra_conditions,
    }
    return F.coalesce(
        *(F.when(condition, name) for name, condition in error_conditions.items()),
        F.lit(otherwise),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a validation ``status`` to every line, and populate the event columns and ``dt`` for accepted lines.

    A non-integer id becomes null and does not cause the line to be rejected.
    """
    status = first_validation_error(
        {"ts_range": ~is_in_date_range()}, otherwise=ACCEPTED
    )
    validated_df = split_strictly(lines).withColumns(
        {"status": status, "dt": local_date()}
    )
    typed_cols = (
        F.when(F.col("status") == ACCEPTED, F.col(name)).alias(name)
        for name in (*EVENT_COLUMNS, "dt")
    )
    return validated_df.select(*lines.columns, "status", *typed_cols)
