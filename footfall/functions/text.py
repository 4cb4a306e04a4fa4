"""Parse values from raw text and format rows as text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PADDED_INTEGER = r"\A[ \t]*[+-]?[0-9]+[ \t]*\z"


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, allowing space or tab padding; null if invalid.

    The regex filters out most invalid values before the cast, which catches an exception for each one
    and would also accept control characters.
    """
    return F.when(text.rlike(_PADDED_INTEGER), text.try_cast("bigint"))


def parse_integer_sql(text: str) -> str:
    """Return the SQL equivalent of ``parse_integer``, for use in persistent views."""
    return f"if({text} RLIKE r'{_PADDED_INTEGER}', try_cast({text} AS BIGINT), NULL)"


def split_at_last(text: Column, separator: str) -> tuple[Column, Column]:
    """Return the parts before and after the last ``separator``; both are null if it is not found."""
    suffix = F.when(text.contains(separator), F.substring_index(text, separator, -1))
    return F.left(text, F.length(text) - F.length(suffix) - len(separator)), suffix


def tab_separated(values: Iterable[Column]) -> Column:
    """Join values with tabs, without quoting, and write nulls as ``NULL``."""
    return F.concat_ws(
        "\t", *(F.coalesce(value.cast("string"), F.lit("NULL")) for value in values)
    )
