"""Find accounts with near-identical item sets using an exact set-similarity join (Xiao et al., 2008).

Prefix filtering: with each account's items sorted by ascending frequency, similar accounts must share a prefix item.
Popular items sort last, so they do not generate candidate pairs of otherwise unrelated accounts. A bitmap filter
(Sandes et al., 2020) then prunes most false positives before any sets are intersected.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.marts import meets_min_share
from footfall.operators.pairing import tiled_pairs
from footfall.operators.ranking import TotalOrder
from footfall.operators.skew import skew_join_summary
from footfall.session import get_shuffle_partitions
from footfall.sources.scratch import materialize

# Bitmap lengths in 64-bit words. A bitmap is selective for sets with up to nearly as many items as it has bits.
# The short bitmap is shuffled with every prefix row; the long one is joined only to the remaining candidate pairs.
_SHORT_BITMAP_WORDS = 2
_LONG_BITMAP_WORDS = 16


def _bitmap(num_words: int) -> Column:
    """Aggregate items into an XOR bitmap. Hamming distance is a lower bound on two sets' symmetric difference."""
    bit_index = f"pmod(xxhash64(item_id), {64 * num_words})"
    bit_mask = f"shiftleft(1L, int({bit_index} % 64))"
    return F.array(
        *(
            F.expr(f"bit_xor(IF({bit_index} div 64 = {word}, {bit_mask}, 0L))")
            for word in range(num_words)
        )
    )


def _passes_bitmap_filter(
    left_col: str,
    right_col: str,
    num_words: int,
    size_sum: Column,
    min_overlap: Fraction,
) -> Column:
    """Check whether two bitmaps allow a set intersection of at least ``min_overlap`` times ``size_sum``."""
    hamming_distance = sum(
        F.bit_count(F.col(left_col)[word].bitwiseXOR(F.col(right_col)[word]))
        for word in range(num_words)
    )
    return meets_min_share(size_sum - hamming_distance, size_sum, 2 * min_overlap)


def _rank_items_by_rarity(item_sets: DataFrame) -> DataFrame:
    """Add each item's account count (``holders``) and a global row number (``place``), rarest first per account."""
    item_frequencies = item_sets.groupBy("item_id").agg(F.count("*").alias("holders"))
    order = TotalOrder(
        skew_join_summary(item_sets, item_frequencies, "item_id"),
        ["user_id", "holders", "item_id"],
    )
    return order.with_columns(place=order.place())


def candidate_pairs(
    item_sets: DataFrame, accounts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Generate candidate pairs of ``accounts`` using prefix, positional and bitmap filters.

    A pair is kept if it would reach ``threshold`` assuming all items after a shared item also match,
    unless its bitmaps prove that the sets differ in too many items.
    """
    ranked_items = _rank_items_by_rarity(item_sets)
    bitmaps = _bitmap(_SHORT_BITMAP_WORDS).alias("short"), _bitmap(
        _LONG_BITMAP_WORDS
    ).alias("long")
    profiles = ranked_items.groupBy("user_id").agg(
        F.max("place").alias("end"), *bitmaps
    )
    profiles = materialize(profiles.join(accounts, "user_id"), "profiles")
    # Number of items from the current one through the account's most frequent one, inclusive.
    suffix_length = (F.col("end") - F.col("place") + 1).alias("left")
    prefixes = ranked_items.filter(F.col("holders") > 1).join(profiles, "user_id")
    prefixes = prefixes.select("item_id", "user_id", "size", "short", suffix_length)
    prefixes = materialize(
        prefixes.filter(meets_min_share(F.col("left"), F.col("size"), threshold)),
        "prefixes",
    )
    # Similar sets overlap by at least this fraction of their summed sizes, hence twice this fraction of the smaller set.
    min_overlap = threshold / (1 + threshold)
    index_prefixes = prefixes.filter(
        meets_min_share(F.col("left"), F.col("size"), 2 * min_overlap)
    )

    def sort_key(side: str) -> Column:
        return F.struct(f"{side}.size", f"{side}.user_id")

    size_sum = F.col("smaller.size") + F.col("larger.size")
    pairs = (
        index_prefixes.alias("smaller")
        .join(prefixes.alias("larger"), "item_id")
        .filter(
            (sort_key("smaller") < sort_key("larger"))
            & meets_min_share(
                F.least("smaller.left", "larger.left"), size_sum, min_overlap
            )
        )
        .filter(
            _passes_bitmap_filter(
                "smaller.short",
                "larger.short",
                _SHORT_BITMAP_WORDS,
                size_sum,
                min_overlap,
            )
        )
        .select("smaller.user_id", "larger.user_id", size_sum)
        .toDF("smaller", "larger", "sizes")
        .distinct()
    )
    for side in ("smaller", "larger"):
        pairs = pairs.join(
            profiles.select("user_id", "long").toDF(side, f"{side}_bits"), side
        )
    is_candidate = _passes_bitmap_filter(
        "smaller_bits", "larger_bits", _LONG_BITMAP_WORDS, F.col("sizes"), min_overlap
    )
    return pairs.filter(is_candidate).select("smaller", "larger", "sizes")


def _verify_candidates(
    candidates: DataFrame, item_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidates that reach ``threshold``. Sets are intersected by a join, never collected into one row."""
    intersection_size = F.col("shared_items")
    union_size = F.col("sizes") - intersection_size
    candidates = materialize(candidates, "candidates")
    candidate_users = candidates.select(
        F.explode(F.array("smaller", "larger")).alias("user_id")
    ).distinct()
    item_sets = materialize(
        item_sets.join(candidate_users, "user_id", "left_semi"), "candidate-sets"
    )
    return (
        candidates.repartition(
            get_shuffle_partitions(candidates.sparkSession), "smaller", "larger"
        )
        .join(item_sets.toDF("smaller", "item_id"), "smaller")
        .join(item_sets.toDF("larger", "item_id"), ["larger", "item_id"])
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_items"))
        .filter(meets_min_share(intersection_size, union_size, threshold))
        .select(
            "smaller",
            "larger",
            intersection_size,
            (intersection_size / union_size).alias("jaccard"),
        )
    )


def similar_accounts(
    df: DataFrame, threshold: Fraction = Fraction(3, 5), min_items: int = 5
) -> DataFrame:
    """Return pairs ``user_a`` < ``user_b`` whose item sets have a Jaccard similarity of at least ``threshold``.

    There are no false negatives, and all metrics are exact. Accounts with identical sets are deduplicated to
    the smallest id before the search, so a cluster of duplicates only adds the cost of its output rows.
    """
    item_sets = materialize(df.select("user_id", "item_id").distinct(), "item-sets")
    fingerprint = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "item_id")) for seed in range(2))
    )
    accounts = (
        item_sets.groupBy("user_id")
        .agg(F.count("*").alias("size"), fingerprint.alias("fingerprint"))
        .filter(F.col("size") >= min_items)
    )
    canonical_ids = accounts.groupBy("size", "fingerprint").agg(
        F.min("user_id").alias("original")
    )
    accounts = materialize(
        skew_join_summary(accounts, canonical_ids, ["size", "fingerprint"]).drop(
            "fingerprint"
        ),
        "accounts",
    )
    canonical_accounts = accounts.filter(F.col("user_id") == F.col("original")).drop(
        "original"
    )
    id_mapping = accounts.select("original", "user_id")
    similar_pairs = (
        _verify_candidates(
            candidate_pairs(item_sets, canonical_accounts, threshold),
            item_sets,
            threshold,
        )
        .join(id_mapping.toDF("smaller", "one"), "smaller")
        .join(id_mapping.toDF("larger", "other"), "larger")
        .select(
            F.least("one", "other"),
            F.greatest("one", "other"),
            "shared_items",
            "jaccard",
        )
    )
    identical_pairs = tiled_pairs(accounts, ["original", "size"], "user_id").select(
        "low", "high", "size", F.lit(1.0)
    )
    return similar_pairs.union(identical_pairs).toDF(
        "user_a", "user_b", "shared_items", "jaccard"
    )
