"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Two words",
    "\x00\x00",
    "ß İ ǅ é 🦉 日本語 текст",
    "?!... ###",
    "a" * 70_000,
]

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = [
    "start",
    "count",
    "size",
    "row",
    "label",
    "words",
    "result",
    "digest",
    "fingerprint",
    "a.b",
    "has space",
]


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names could collide with internal ones."""
    return df.select(
        "*", *(F.lit("clutter").alias(name) for name in CONFLICTING_COLUMNS)
    )


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ner",
        "ti",
        "os",
        "ré",
        "un",
        "ba",
        "sch",
        "ve",
        "dor",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def stored(data_dir: str, table_name: str) -> list[dict]:
    """Read the rows of a sample table without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    """Collect one column into a dict keyed by ``doc_id``."""
    return dict(df.select("doc_id", column).collect())
