"""Run a user-supplied SQL script against named tables and export the query results."""

import re
from collections.abc import Iterator, Mapping

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from footfall.sources import files
from footfall.sources.sinks import write_tsv

# Matches a string literal, quoted identifier, line comment, block comment opener or other non-whitespace character.
_TOKEN = re.compile(
    r"""\b[rR]'[^']*'|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*|\S""",
    re.DOTALL,
)
_COMMENT_DELIMITER = re.compile(r"/\*|\*/")


class StatementFailed(Exception):
    """Raised when a statement in a script fails. Subsequent statements are not executed."""


def _find_comment_end(script: str, start: int) -> int:
    depth = 0
    for delimiter in _COMMENT_DELIMITER.finditer(script, start):
        depth += 1 if delimiter[0] == "/*" else -1
        if not depth:
            return delimiter.end()
    raise StatementFailed("a comment is never closed")


def split_statements(script: str) -> Iterator[str]:
    """Split a script on semicolons outside quotes and comments, skipping empty and comment-only statements."""
    start, position = None, 0
    while token := _TOKEN.search(script, position):
        position = (
            _find_comment_end(script, token.start())
            if token[0] == "/*"
            else token.end()
        )
        if token[0] == ";":
            if start is not None:
                yield script[start : token.start()]
            start = None
        elif start is None and not token[0].startswith(("--", "/*")):
            start = token.start()
    if start is not None:
        yield script[start:]


def run_script(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    script: str,
    parameters: Mapping[str, object],
    output_dir: str,
) -> list[DataFrame]:
    """Run the statements in order, binding ``parameters`` to their ``:name`` markers, and return the query results.

    The n-th result is also written as TSV to ``<output_dir>/query-<n>``, preserving row order. Stale outputs from a
    previous run with more queries are emptied.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    results = []
    for statement_number, statement in enumerate(split_statements(script), start=1):
        try:
            result_df = spark.sql(statement, dict(parameters))
            if result_df.columns:
                results.append(result_df)
                write_tsv(result_df, f"{output_dir}/query-{len(results)}")
        except PySparkException as error:
            raise StatementFailed(
                f"statement {statement_number} failed: {statement.strip()}\n{error}"
            ) from error
    stale_index = len(results) + 1
    while files.exists(spark, path := f"{output_dir}/query-{stale_index}"):
        write_tsv(spark.range(0), path)
        stale_index += 1
    return results
