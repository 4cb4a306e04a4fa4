"""Ingestion job that routes valid lines to a typed table and invalid lines to a quarantine table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.parsing import ACCEPTED, validate_lines
from footfall.session import run_concurrently
from footfall.sources.sinks import write_table


def ingest_lines(lines: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the ``accepted`` and ``quarantine`` tables under ``root`` and return them read back from storage.

    Each line goes to exactly one table. Rejected lines keep their source file and raw text,
    with the rejection reason in ``status``.
    """
    validated = validate_lines(lines)
    is_accepted = F.col("status") == ACCEPTED
    accepted, rejected = run_concurrently(
        lines.sparkSession,
        lambda: write_table(
            validated.filter(is_accepted).drop("line"), f"{root}/accepted"
        ),
        lambda: write_table(
            validated.filter(~is_accepted).select(*lines.columns, "status"),
            f"{root}/quarantine",
        ),
    )
    return accepted, rejected
