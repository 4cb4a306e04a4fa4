"""Community detection on a weighted graph by greedy modularity maximisation, with many merges per iteration."""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.session import run_concurrently
from footfall.sources.scratch import IterationCheckpoint


def _propose_merges(edges: DataFrame, total_strength: int) -> DataFrame:
    """Propose each community's ``target`` with the best modularity gain, if that target has the higher strength."""
    strengths = edges.groupBy("source").agg(F.sum("weight").cast("double"))
    gain = (
        F.col("weight") - F.col("strength") * F.col("target_strength") / total_strength
    )
    return (
        edges.filter(F.col("source") != F.col("target"))
        .join(strengths.toDF("source", "strength"), "source")
        .join(strengths.toDF("target", "target_strength"), "target")
        .filter(gain > 0)
        .groupBy("source", "strength")
        .agg(
            F.max(F.struct(gain.alias("gain"), "target_strength", "target")).alias(
                "best"
            )
        )
        .select("source", "strength", "best.*")
        .filter(F.expr("(target_strength, target) > (strength, source)"))
    )


def _break_proposal_chains(proposals: DataFrame, iteration: int) -> DataFrame:
    """Drop about half of the chained proposals so their sources can accept merges; otherwise each blocks on the next."""
    sampled = proposals.filter(F.xxhash64("source", F.lit(iteration)) < 0)
    dropped = sampled.join(
        proposals.select(F.col("source").alias("target")), "target", "semi"
    )
    return proposals.join(dropped.select("source"), "source", "anti")


def _accept_merges(proposals: DataFrame, total_strength: int) -> DataFrame:
    """Accept proposals whose target proposes no merge itself and whose gain is positive after all higher-ranked ones."""
    proposers = proposals.select(F.col("source").alias("target"))
    priority_window = Window.partitionBy("target").orderBy(
        F.desc(F.col("gain") / F.col("strength")), "source"
    )
    preceding_strength = F.sum("strength").over(priority_window) - F.col("strength")
    return (
        proposals.join(proposers, "target", "anti")
        .withColumn(
            "gain",
            F.col("gain") - F.col("strength") * preceding_strength / total_strength,
        )
        .filter(F.col("gain") > 0)
        .select("source", "target")
    )


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.toDF(column, "merged_into"), column, "left")
    return joined.withColumn(column, F.coalesce("merged_into", column)).select(
        *df.columns
    )


def modularity_communities(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``community``, labelled by the community's smallest node id.

    ``edges`` holds ``source``, ``target`` and ``weight`` once in each direction. Communities only merge along
    edges, so each is connected. Every merge increases modularity, and iteration stops when no merge would.
    """
    total_strength = edges.agg(F.coalesce(F.sum("weight"), F.lit(1))).first()[0]
    members = edges.select(
        F.col("source").alias("node"), F.col("source").alias("community")
    ).distinct()
    checkpoints = {
        name: IterationCheckpoint(name) for name in ("applications", "edges", "members")
    }
    for iteration in count():
        proposals = checkpoints["applications"].store(
            _propose_merges(edges, total_strength)
        )
        if proposals.isEmpty():
            break
        merges = _accept_merges(
            _break_proposal_chains(proposals, iteration), total_strength
        )
        merged_edges = _apply_merges(
            _apply_merges(edges, "source", merges), "target", merges
        )
        edges, members = run_concurrently(
            edges.sparkSession,
            partial(
                checkpoints["edges"].store,
                merged_edges.groupBy("source", "target").agg(
                    F.sum("weight").alias("weight")
                ),
            ),
            partial(
                checkpoints["members"].store,
                _apply_merges(members, "community", merges),
            ),
        )
    labels = members.groupBy("community").agg(F.min("node").alias("name"))
    return members.join(labels, "community").select(
        "node", F.col("name").alias("community")
    )
