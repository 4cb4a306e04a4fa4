"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.skew import skew_join_summary
from footfall.sources.scratch import IterationCheckpoint


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each link to its parent's smallest parent, if there is one."""
    joined = skew_join_summary(
        links, _min_parents(links).withColumnRenamed("node", "parent"), "parent", "left"
    )
    return joined.select(
        "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Attach each node, and all its other parents, to its smallest parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = skew_join_summary(links, _min_parents(links), "node")
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = links.select(
        F.posexplode(F.array("node", "parent")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.bool_or(F.col("end") == 0).alias("has_parent"), F.count("*").alias("links")
    )
    return degrees.filter(F.col("has_parent") & (F.col("links") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the smallest id in its component, returned as ``parent``.

    These root ids have no row of their own. The number of iterations is logarithmic in the component size,
    even for long chains, and no adjacency list is ever collected.
    """
    src_col, dst_col = edges.columns
    links = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col), F.least(src_col, dst_col)
    )
    checkpoint = IterationCheckpoint("links")
    links = checkpoint.store(links.toDF("node", "parent").distinct())
    while not _is_star_forest(links):
        links = checkpoint.store(_small_star(_large_star(links)))
    return links
