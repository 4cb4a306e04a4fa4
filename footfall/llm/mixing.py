"""Weighted source mixing with a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in random order and split into blocks with a fixed word count. The source's
target is converted to an exact block quota, and the tree splits all quotas across the output shards. Each shard
samples its own range of each source's permuted blocks and shuffles them locally. The result is a globally shuffled
mix that needs no coordination between shards and is planned without moving any text.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.arrays import concat_ranges, mix64
from footfall.llm.corpus import deduplicate_by_id, text_or_empty
from footfall.llm.quotas import capped_targets, permute_indices, split_quotas
from footfall.session import get_shuffle_partitions
from footfall.sources.scratch import materialize

# Capped because every tree node holds one quota per source, and the sources table is broadcast.
MAX_SOURCES = 1_000_000

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_WITH_SPACE = rf"[\x20\x09-\x0D]*+{_WORD}[\x20\x09-\x0D]*+"

_SOURCES_SCHEMA = "source string, source_no int, source_size long, target double"
_SAMPLED_BLOCKS_SCHEMA = "shard long, position long, source_no long, epoch long, block long, drawn_words long"


@dataclass(frozen=True)
class ShardLayout:
    """Output layout settings: words per block, maximum blocks per shard and the random seed."""

    block_words: int = 2048
    shard_blocks: int = 512
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    ``documents`` has ``doc_id``, ``source``, ``size`` in words, and the source's ``source_size`` and ``target``.
    ``pieces`` lists the sampled spans: ``n_words`` of ``doc_id`` starting at ``first_word``, in the source's ``epoch``.
    A piece's output location is its ``shard``, its block's ``position`` and its ``block_offset`` in words.
    """

    documents: DataFrame
    pieces: DataFrame


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _collect_sorted_by_source(df: DataFrame) -> list:
    """Collect a DataFrame with one row per source, sorted by source in code point order with nulls last."""
    rows = df.orderBy(F.asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"a mix can have {MAX_SOURCES} sources at most; group them first"
        )
    return rows


def list_sources(docs: DataFrame) -> list[str | None]:
    """Return the distinct sources in code point order. Null counts as its own source and sorts last."""
    return [
        row.source
        for row in _collect_sorted_by_source(
            docs.filter(F.col("doc_id").isNotNull()).select(_source_column()).distinct()
        )
    ]


def _sample_blocks(
    spark: SparkSession,
    sizes: np.ndarray,
    target_words: np.ndarray,
    layout: ShardLayout,
) -> DataFrame:
    """Return one row per sampled block, with its output shard and position.

    Each source is sampled epoch by epoch, with a separate permutation per epoch. Its partial block always comes last,
    so the word count before any sample is known, and the final sample is truncated to meet the target exactly.
    """
    block_words = layout.block_words
    seed = layout.seed
    full_blocks = sizes // block_words
    blocks_per_epoch = -(-sizes // block_words)
    full_epochs, remaining_words = np.divmod(target_words, np.maximum(sizes, 1))
    quotas = full_epochs * blocks_per_epoch - (-remaining_words // block_words)
    n_shards = math.ceil(quotas.sum() / layout.shard_blocks)
    source_keys = np.random.default_rng(seed).integers(
        2**64, size=len(sizes), dtype=np.uint64
    )

    def sample_shard(
        shard: int, source_offsets: np.ndarray, shard_quotas: np.ndarray
    ) -> pa.RecordBatch:
        source = np.repeat(np.arange(len(shard_quotas)), shard_quotas)
        epoch, slot = np.divmod(
            concat_ranges(source_offsets, shard_quotas), blocks_per_epoch[source]
        )
        block = slot.copy()
        is_full = slot < full_blocks[source]
        keys = mix64(source_keys[source] + epoch.astype(np.uint64))
        block[is_full] = permute_indices(
            slot[is_full], full_blocks[source[is_full]], keys[is_full]
        )
        epoch_words = np.minimum(
            target_words[source] - epoch * sizes[source], sizes[source]
        )
        return pa.record_batch(
            {
                "shard": np.full(len(block), shard),
                "position": np.random.default_rng([seed, shard, shard + 1]).permutation(
                    len(block)
                ),
                "source_no": source,
                "epoch": epoch,
                "block": block,
                "drawn_words": np.minimum(
                    epoch_words - slot * block_words, block_words
                ),
            }
        )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
            yield from (
                sample_shard(*leaf)
                for leaf in split_quotas(quotas, n_shards, shards, seed)
            )

    return spark.range(n_shards).mapInArrow(sample_partition, _SAMPLED_BLOCKS_SCHEMA)


def _with_word_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Add ``start``, each document's word offset within its source when ordered by hashed id.

    The running sum is computed within hash-range buckets and then across them, so no task holds a whole source.
    """
    bucket_bits = get_shuffle_partitions(documents.sparkSession).bit_length() + 2
    ranked = documents.withColumn("rank", F.xxhash64("doc_id", F.lit(seed)))
    ranked = ranked.withColumn("lane", F.shiftright("rank", 64 - bucket_bits))

    def sum_preceding_words(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - F.col("size")

    bucket_sizes = ranked.groupBy("source_no", "lane").agg(F.sum("size").alias("size"))
    bucket_start = sum_preceding_words(
        Window.partitionBy("source_no").orderBy("lane")
    ).alias("lane_start")
    offset_in_bucket = sum_preceding_words(
        Window.partitionBy("source_no", "lane").orderBy("rank", "doc_id")
    )
    joined = ranked.join(
        bucket_sizes.select("source_no", "lane", bucket_start), ["source_no", "lane"]
    )
    return joined.select(
        "doc_id",
        "source_no",
        "size",
        (F.col("lane_start") + offset_in_bucket).alias("start"),
    )


def _intersect_blocks(
    documents: DataFrame, sampled_blocks: DataFrame, layout: ShardLayout
) -> DataFrame:
    """Return the word ranges where documents overlap the sampled blocks."""
    start = F.col("start")
    end = F.col("start") + F.col("size")
    first_block, last_block = (
        F.call_function("div", offset, F.lit(layout.block_words))
        for offset in (start, end - 1)
    )
    doc_blocks = _with_word_offsets(
        documents.filter(F.col("size") > 0), layout.seed
    ).withColumn("block", F.explode(F.sequence(first_block, last_block)))
    block_start = F.col("block") * layout.block_words
    overlap_start = F.greatest(start, block_start)
    overlap_end = F.least(end, block_start + F.col("drawn_words"))
    return (
        doc_blocks.join(sampled_blocks, ["source_no", "block"])
        .filter(overlap_start < overlap_end)
        .select(
            "shard",
            "position",
            (overlap_start - block_start).alias("block_offset"),
            "doc_id",
            "epoch",
            (overlap_start - start).alias("first_word"),
            (overlap_end - overlap_start).alias("n_words"),
        )
    )


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    total_words: int | None = None,
    max_epochs: float = 3,
    layout: ShardLayout = ShardLayout(),
) -> MixPlan:
    """Plan a mix of ``total_words`` words (the corpus size by default), sampling each ``source`` by its weight.

    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to the others where
    possible. A source contributes its target rounded to a whole word, sampled without replacement within each epoch.
    Sources without a weight and documents without words are not sampled. Words are separated by ASCII whitespace.
    The plan depends only on the rows and arguments, not on partitioning.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    spark = docs.sparkSession
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("long").alias("size")
    )
    doc_sizes = materialize(
        deduplicate_by_id(docs).select("doc_id", _source_column(), word_count), "sizes"
    )
    source_totals = dict(
        _collect_sorted_by_source(doc_sizes.groupBy("source").sum("size"))
    )
    targets = capped_targets(
        [n_words * Fraction(max_epochs) for n_words in source_totals.values()],
        [Fraction(weights.get(source, 0)) for source in source_totals],
        sum(source_totals.values()) if total_words is None else total_words,
    )
    sizes = np.array(list(source_totals.values()), np.int64)
    columns = [
        pa.array(source_totals, pa.string()),
        np.arange(len(sizes), dtype=np.int32),
        sizes,
        np.array(targets, float),
    ]
    sources = spark.createDataFrame(
        pa.table(columns, ["source", "source_no", "source_size", "target"]),
        _SOURCES_SCHEMA,
    )
    documents = doc_sizes.join(
        F.broadcast(sources), doc_sizes.source.eqNullSafe(sources.source)
    ).drop(sources.source)
    sampled_blocks = _sample_blocks(
        spark, sizes, np.array([round(target) for target in targets], np.int64), layout
    )
    return MixPlan(
        documents.drop("source_no"),
        _intersect_blocks(documents, sampled_blocks, layout),
    )


def materialise_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the planned pieces with their ``source`` and ``text``. Each shard is in one partition, in final order.

    Whitespace is preserved, so concatenating a document's pieces from a full epoch reconstructs its text.
    """
    doc_pieces = plan.pieces.groupBy("doc_id").agg(
        F.collect_list(F.struct("*")).alias("pieces")
    )
    joined = (
        deduplicate_by_id(docs)
        .select("doc_id", _source_column(), text_or_empty().alias("text"))
        .join(doc_pieces, "doc_id")
    )
    # Explode a one-element array to tokenise once per document; Spark would otherwise inline the regex for every piece.
    tokenised = joined.withColumn(
        "words",
        F.explode(F.array(F.regexp_extract_all("text", F.lit(_WORD_WITH_SPACE), 0))),
    )

    def with_text(piece: Column) -> Column:
        words = F.slice(
            "words", (piece["first_word"] + 1).cast("int"), piece["n_words"].cast("int")
        )
        return piece.withField("source", F.col("source")).withField(
            "text", F.array_join(words, "")
        )

    pieces = tokenised.select(F.inline(F.transform("pieces", with_text)))
    return pieces.repartition("shard").sortWithinPartitions(
        "shard", "position", "block_offset"
    )
