"""Generate pairs within candidate groups, using tiles to bound the work per task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.skew import skew_join_summary
from footfall.session import get_shuffle_partitions


def tiled_pairs(
    members: DataFrame, group_cols: Sequence[str], member_col: str, tile_size: int = 256
) -> DataFrame:
    """Return each pair ``low`` < ``high`` of distinct ``member_col`` values once per group they share.

    Callers should first filter groups down to likely matches. Groups that are still large are hashed into
    tiles of about ``tile_size`` members, and each pair of tiles gets its own shuffle key. This produces
    every pair without collecting a large group in a single task. ``members`` is scanned twice.
    """
    group_sizes = members.groupBy(*group_cols).count().filter(F.col("count") > 1)
    num_tiles = F.ceil(F.col("count") / tile_size)
    tiled_members = skew_join_summary(members, group_sizes, list(group_cols)).select(
        *group_cols,
        member_col,
        F.pmod(F.xxhash64(member_col), num_tiles).alias("tile"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("partner_tile"),
    )
    tile_pair_key = [*group_cols, "first_tile", "second_tile"]
    tile_pairs = (
        tiled_members.withColumn("first_tile", F.least("tile", "partner_tile"))
        .withColumn("second_tile", F.greatest("tile", "partner_tile"))
        .repartition(get_shuffle_partitions(members.sparkSession), *tile_pair_key)
        .groupBy(*tile_pair_key)
        .agg(
            F.collect_list(
                F.when(F.col("tile") == F.col("first_tile"), F.col(member_col))
            ).alias("firsts"),
            F.collect_list(
                F.when(F.col("tile") == F.col("second_tile"), F.col(member_col))
            ).alias("seconds"),
        )
    )
    return (
        tile_pairs.withColumn("first", F.explode("firsts"))
        .withColumn("second", F.explode("seconds"))
        .filter(
            (F.col("first_tile") != F.col("second_tile"))
            | (F.col("first") < F.col("second"))
        )
        .select(
            *group_cols,
            F.least("first", "second").alias("low"),
            F.greatest("first", "second").alias("high"),
        )
    )
