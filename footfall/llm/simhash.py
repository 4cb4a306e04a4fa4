"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment differs in at most one
bit. They therefore share a variant of that segment in which one bit is a wildcard. The variants are long enough to
be selective join keys, so joining on them and checking the Hamming distance finds every match with few comparisons.
Everything runs as native Spark expressions.
"""

from itertools import combinations, pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.corpus import deduplicate_by_id, settle, text_or_empty
from footfall.operators.graph.components import connected_components
from footfall.operators.skew import skew_join_summary
from footfall.session import get_shuffle_partitions

# Fingerprints are compared pairwise only if at most this many share a signature.
CROWDED_SIGNATURE = 64

_WHITE_SPACE = "\t\n\x0b\x0c\r"


def _bitmask(bits: range | tuple[int, ...]) -> int:
    """Return the signed 64-bit integer with only the given bits set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def _long_array(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute the SimHash ``fingerprint`` per ``doc_id``: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle counts. A text
    with fewer than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint zero.
    """
    normalised = F.translate(
        text_or_empty(),
        ascii_uppercase + _WHITE_SPACE,
        ascii_lowercase + " " * len(_WHITE_SPACE),
    )
    words = deduplicate_by_id(docs).select(
        "doc_id", F.array_remove(F.split(normalised, " "), "").alias("words")
    )
    n_shingles = F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    word_columns = [f"word_{offset}" for offset in range(shingle_words)]
    shifted = (
        F.slice("words", offset + 1, n_shingles) for offset in range(shingle_words)
    )
    shingles = words.select(
        "doc_id", F.inline_outer(F.arrays_zip(*shifted)).alias(*word_columns)
    )
    digest = F.when(
        F.col(word_columns[0]).isNotNull(), F.xxhash64(F.concat_ws(" ", *word_columns))
    ).otherwise(0)

    # Each sum counts two bit positions at once, packed into the low and high halves of a long.
    bit_sums = (
        F.sum(F.shiftrightunsigned("digest", bit).bitwiseAND(_bitmask((0, 32))))
        for bit in range(32)
    )
    hashed = shingles.select("doc_id", digest.alias("digest"))
    bit_counts = hashed.groupBy("doc_id").agg(
        F.count("*").alias("voters"), F.array(*bit_sums).alias("votes")
    )

    def get_majority_bits(packed_counts: Column, bit: Column) -> Column:
        low = packed_counts.bitwiseAND(_bitmask(range(32)))
        high = F.shiftright(packed_counts, 32)
        majority_bits = (2 * low > F.col("voters")).cast("long") + F.shiftleft(
            (2 * high > F.col("voters")).cast("long"), 32
        )
        return F.call_function("shiftleft", majority_bits, bit)

    fingerprint = F.reduce(
        F.transform("votes", get_majority_bits),
        F.lit(0).cast("long"),
        lambda acc, bits: acc.bitwiseOR(bits),
    )
    return bit_counts.select("doc_id", fingerprint.alias("fingerprint"))


def _explode_signatures(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint into 64 rows, one per bit, holding the enclosing segment with that bit masked out."""
    n_segments = max_distance // 2 + 1
    boundaries = [64 * segment // n_segments for segment in range(n_segments + 1)]
    masks = [
        _bitmask(range(low, high)) ^ _bitmask((bit,))
        for low, high in pairwise(boundaries)
        for bit in range(low, high)
    ]
    variants = fingerprints_df.select(
        "*", F.posexplode(_long_array(masks)).alias("wildcard", "mask")
    )
    return variants.select(
        *fingerprints_df.columns,
        "wildcard",
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("variant"),
    )


def _verified_pairs(signatures: DataFrame, max_distance: int) -> DataFrame:
    """Return the id pairs that share a signature and are within Hamming distance ``max_distance``."""
    # Force a sort-merge join. Near duplicates repeat their signatures, so a table that looks small enough on disk to
    # broadcast may hold millions of rows.
    pairs = signatures.alias("one").join(
        signatures.alias("other").hint("merge"), ["wildcard", "variant"]
    )
    distance = F.bit_count(
        F.col("one.fingerprint").bitwiseXOR(F.col("other.fingerprint"))
    )
    matches = pairs.filter(
        (F.col("one.first_id") > F.col("other.first_id")) & (distance <= max_distance)
    )
    return matches.select("one.first_id", F.col("other.first_id").alias("linked_id"))


def _midpoint_links(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Build edges that give the same connected components as pairwise comparison, at a fixed cost per fingerprint.

    Two fingerprints are within ``max_distance`` if and only if some midpoint is within half that distance of both.
    Each fingerprint is exploded to all its possible midpoints and linked to one representative per midpoint. The
    number of distinct fingerprints that close to any midpoint is bounded.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = [
        _bitmask(bits)
        for count in range(outer_radius + 1)
        for bits in combinations(range(64), count)
    ]
    exploded = fingerprints_df.withColumn("flip", F.explode(_long_array(flip_masks)))
    midpoint_window = Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("flip")))
    representative_id = F.min(
        F.when(F.bit_count("flip") <= inner_radius, F.col("first_id"))
    ).over(midpoint_window)
    return exploded.select("first_id", representative_id.alias("linked_id")).filter(
        F.col("first_id") != F.col("linked_id")
    )


def link_fingerprints(fingerprints_df: DataFrame, max_distance: int = 2) -> DataFrame:
    """Add ``component_id``: the smallest ``doc_id`` reachable via edges of Hamming distance at most ``max_distance``.

    Fingerprints are deduplicated first. Those with a hot signature, such as a large cluster of near duplicates, are
    linked through midpoints instead of pairwise, which keeps the cost linear without losing connectivity.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must lie between 0 and 4")
    distinct = settle(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct-fingerprints",
    )
    signatures = _explode_signatures(
        distinct.repartition(
            get_shuffle_partitions(fingerprints_df.sparkSession), "fingerprint"
        ),
        max_distance,
    )
    signature_counts = (
        signatures.groupBy("wildcard", "variant").count().filter(F.col("count") > 1)
    )
    # Spark's size estimate ignores the 64x explode, so without the hint it would broadcast the signatures.
    shared_signatures = settle(
        skew_join_summary(
            signatures.hint("merge"), signature_counts, ["wildcard", "variant"]
        ),
        "shared-signatures",
    )

    is_hot = F.col("count") > CROWDED_SIGNATURE
    hot_fingerprints = (
        shared_signatures.filter(is_hot).select(*distinct.columns).distinct()
    )
    edges = _verified_pairs(shared_signatures.filter(~is_hot), max_distance).union(
        _midpoint_links(hot_fingerprints, max_distance)
    )
    parents = connected_components(edges).withColumnRenamed("node", "first_id")
    components = distinct.join(parents, "first_id", "left")
    component_id = F.coalesce("parent", "first_id").alias("component_id")
    return fingerprints_df.join(components, "fingerprint").select(
        "doc_id", "fingerprint", component_id
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` per document. All texts without words form one group."""
    return link_fingerprints(
        settle(fingerprints(docs, shingle_words), "fingerprints"), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates, preserving all columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_ids = settle(
        groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id"),
        "near-duplicates",
    )
    docs = deduplicate_by_id(docs)
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
