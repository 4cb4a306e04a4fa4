"""Predefined queries that run the corpus operators on a data directory, each returning a report with one row per item.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``embeddings``, each as ``<name>.parquet``.
"""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.corpus import text_or_empty
from footfall.llm.decontamination import find_leaks
from footfall.llm.identifiers import PII_TYPES
from footfall.llm.mixing import MixPlan, list_sources, plan_mix
from footfall.llm.neighbours import nearest_neighbours
from footfall.llm.quality import QualityModel, fit_quality, score_quality
from footfall.llm.repeats import remove_repeats
from footfall.llm.sanitisation import sanitise
from footfall.llm.simhash import near_duplicate_groups
from footfall.llm.token_counts import count_tokens
from footfall.llm.toxicity import fit_toxicity, score_toxicity

# Minimum score for a document to be classified as high quality or as toxic.
SCORE_THRESHOLD = 0.3
CONTEXT_TOKENS = 4096
TOKENIZER_FILE = "piece_bpe_32k.model"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, is_held_out: Column
) -> DataFrame:
    return (
        read_input(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _select_predictions(
    scored_df: DataFrame, score_col: str, is_held_out: Column
) -> DataFrame:
    predicted = (F.col(score_col) >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col(score_col).alias("score"),
        predicted,
    )


def _is_held_out_for_quality() -> Column:
    return _in_fold(0, 5)


def build_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Fit a quality model on ``docs``, holding out the labels in one of five folds."""
    return fit_quality(
        docs,
        _read_training_labels(spark, data_dir, "quality", _is_held_out_for_quality()),
    )


def plan_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a corpus-sized mix with source weights cycling through 1, 2, 3 and at most 3 epochs per source."""
    return plan_mix(docs, dict(zip(list_sources(docs), cycle((1, 2, 3)))), max_epochs=3)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the default mix samples from each document, with its source's size and target."""
    plan = plan_default_mix(read_input(spark, data_dir, "documents"))
    sampled_words_df = plan.pieces.groupBy("doc_id").agg(
        F.sum("n_words").alias("taken")
    )
    report_df = plan.documents.join(sampled_words_df, "doc_id", "left").fillna(
        {"taken": 0}
    )
    return report_df.select("doc_id", "size", "source_size", "target", "taken")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours among all embeddings for each row whose ``vec_id`` is divisible by 100."""
    embeddings_df = read_input(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df, embeddings_df.filter(F.col("vec_id") % 100 == 0)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates spans of 50+ bytes from an earlier one, with a digest of the rest."""
    deduplicated_df = remove_repeats(
        read_input(spark, data_dir, "documents"), min_length=50
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = """
WITH texts AS (
    SELECT doc_id, encode(coalesce(max(text), '')) AS bytes FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id
), places AS (
    SELECT doc_id, place, bytes[place:place] AS byte, bytes[place:place + 49] AS string
    FROM (SELECT *, unnest(generate_series(1, octet_length(bytes))) AS place FROM texts)
), judged AS (
    SELECT doc_id, place, byte, octet_length(string) = 50 AND min(doc_id) OVER (PARTITION BY string) < doc_id AS repeats
    FROM places
), covered AS (
    SELECT doc_id, place, byte, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
), totals AS (
    SELECT doc_id, count(*) FILTER (removed) AS n_removed, count(*) FILTER (removed AND NOT continues) AS n_spans,
        string_agg(hex(byte), '' ORDER BY place) FILTER (NOT removed) AS kept
    FROM (SELECT *, lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS continues FROM covered)
    GROUP BY doc_id
)
SELECT doc_id, octet_length(bytes) AS n_bytes, coalesce(n_removed, 0) AS n_removed, coalesce(n_spans, 0) AS n_spans,
    sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM texts LEFT JOIN totals USING (doc_id)
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination for each document, with the number of matched items and passages."""
    docs = read_input(spark, data_dir, "documents")
    leaks_df = find_leaks(docs, read_input(spark, data_dir, "benchmark"))
    items_df = leaks_df.groupBy("doc_id", "item_id").agg(
        F.max("n_passages").alias("n_passages")
    )
    totals_df = items_df.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.sum("n_passages").alias("n_passages")
    )
    report_df = (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(totals_df, "doc_id", "left")
        .fillna(0)
    )
    return report_df.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "n_passages"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint (3-word shingles) and near-duplicate group (Hamming distance <= 2)."""
    groups_df = near_duplicate_groups(
        read_input(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels in one of four folds for evaluation."""
    docs = read_input(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    model = fit_toxicity(
        docs, _read_training_labels(spark, data_dir, "toxic", is_held_out)
    )
    return _select_predictions(score_toxicity(docs, model), "toxicity", is_held_out)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII counts by type, a digest of its PII spans, and all spans changed by sanitisation."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return sanitise(
        read_input(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_TYPES
        ),
        F.sha2(format_spans(filter_spans(*PII_TYPES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context window.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(read_input(spark, data_dir, "documents"), model_path).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out the labels in one of five folds for evaluation."""
    docs = read_input(spark, data_dir, "documents")
    scored_df = score_quality(docs, build_quality_model(spark, docs, data_dir))
    return _select_predictions(scored_df, "quality", _is_held_out_for_quality())
