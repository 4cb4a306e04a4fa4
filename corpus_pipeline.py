"""Pipeline from raw documents to a shuffled training mix: filter, deduplicate, decontaminate, sanitise and mix.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
Every stage except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.corpus import settle
from footfall.llm.decontamination import drop_leaking
from footfall.llm.mixing import materialise_mix
from footfall.llm.quality import filter_by_quality
from footfall.llm.queries import (
    SCORE_THRESHOLD,
    build_quality_model,
    read_input,
    plan_default_mix,
)
from footfall.llm.sanitisation import sanitise
from footfall.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null, empty or blank text."""
    return filter_by_quality(
        docs, build_quality_model(spark, docs, sf_dir), SCORE_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per SimHash cluster, the one with the smallest id. Rows with a null id are dropped."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_leaking(docs, read_input(spark, sf_dir, "benchmark"))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask identifiers and the terms that reveal them, then recompute ``n_chars``. No rows are dropped."""
    return sanitise(docs, spans_column=None).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Distribute texts across shuffled shards by source weight, with one row per document segment in a block."""
    return materialise_mix(docs, plan_default_mix(docs))


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", remove_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result in the shared scratch directory."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs
