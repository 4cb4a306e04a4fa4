"""Approximate nearest neighbour search with stable projections and a chi-square stopping test (Sun et al., 2014).

Under a Gaussian projection to m dimensions, a pair's squared distance is its true squared distance times
a chi-square variable with m degrees of freedom. Each query therefore visits the leaves of a kd-tree over the
projections in order of distance and checks candidates against the original vectors. It stops once any vector closer
than its current k-th neighbour would already have been found with the requested confidence.

The top levels of the tree are fitted on a sample and partition the rows into shards, each of which builds a subtree.
A query searches its primary shard first, and then only the shards that the stopping test cannot prune.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.arrays import lengths_to_offsets, concat_ranges, runs
from footfall.llm.corpus import deduplicate_by_id
from footfall.llm.kdtree import KdTree
from footfall.session import get_shuffle_partitions
from footfall.sources.scratch import materialize

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"

_LEAF_SIZE = 32
_QUERY_BATCH_SIZE = 256
_VISIT_BATCH_SIZE = 1 << 15
_SAMPLE_ROWS_PER_CELL = 16
# Approximate limit on vector components per shard (64 MB).
_SHARD_COMPONENTS = 1 << 23


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. Each of the ``k`` true neighbours is found with probability at least ``confidence``.

    ``sample_rows`` limits the sample used to fit the top of the tree. It affects shard balance, not the recall guarantee.
    """

    k: int = 10
    projections: int = 10
    confidence: float = 0.98
    sample_rows: int = 1 << 16
    seed: int = 0


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the inverse CDF of the chi-square distribution by bisection."""
    if not 0 < probability < 1:
        raise ValueError("the probability must lie between 0 and 1")

    def cdf(value: float) -> float:
        powers = (degrees / 2 + term for term in range(int(value) + 50))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * degrees + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return (
        list_array.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(list_array), -1)
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, batch_size)
        for batch in batches
        for offset in range(0, len(batch), batch_size)
    )


def _squared_radii(
    points: np.ndarray, distances: np.ndarray, quantile: float
) -> np.ndarray:
    """Return squared search radii in projected space, with a tolerance so rounding cannot exclude exact duplicates."""
    return quantile * np.square(distances) + 1e-24 * np.square(points).sum(axis=1)


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Count the identical vectors that precede each vector."""
    as_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    order = np.argsort(as_bytes, kind="stable")
    run_starts, run_lengths = runs(as_bytes[order])
    prior_counts = np.empty_like(order)
    prior_counts[order] = concat_ranges(np.zeros_like(run_starts), run_lengths)
    return prior_counts


class _ShardIndex:
    """A kd-tree index over the projected vectors of one shard. Input rows must be sorted by id.

    Duplicate vectors always tie, and ties go to the smaller id. Indexing only the first ``k + 1`` copies, one of which
    may be the query itself, therefore does not change the results.
    """

    def __init__(self, rows: pa.RecordBatch, k: int):
        self.k = k
        rows = rows.filter(_count_prior_duplicates(_to_matrix(rows["vector"])) <= k)
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = _to_matrix(rows["vector"])
        self.points = _to_matrix(rows["point"])
        self.tree = KdTree(
            self.points, max((len(rows) // _LEAF_SIZE).bit_length() - 1, 0)
        )

    def search(self, queries: pa.RecordBatch, quantile: float) -> pa.RecordBatch:
        """Return up to ``k`` nearest neighbours in this shard for each query, within its distance ``bound``."""
        ids = queries["vec_id"].to_numpy()
        bounds = queries["bound"].to_numpy()
        vectors = _to_matrix(queries["vector"])
        points = _to_matrix(queries["point"])
        squared_radii = _squared_radii(points, bounds, quantile)
        query_idx, leaves, squared_leaf_distances = self.tree.leaves_within(
            points, squared_radii
        )
        has_next = np.append(query_idx[1:] == query_idx[:-1], False)
        best_scores = np.full((len(ids), self.k), np.inf)
        best_ids = np.zeros((len(ids), self.k), np.int64)

        cursors, _ = runs(query_idx)
        while len(cursors):
            active = query_idx[cursors]
            members = self.tree.members[leaves[cursors]]
            in_radius = (
                np.square(self.points[members] - points[active, None]).sum(axis=2)
                <= squared_radii[active, None]
            )
            row, slot = np.nonzero(
                in_radius & (members >= 0) & (self.ids[members] != ids[active, None])
            )
            distances = np.full(members.shape, np.inf)
            distances[row, slot] = np.linalg.norm(
                self.vectors[members[row, slot]] - vectors[active[row]], axis=1
            )

            scores = np.hstack([best_scores[active], distances])
            candidate_ids = np.hstack([best_ids[active], self.ids[members]])
            top_k = np.lexsort((candidate_ids, scores))[:, : self.k]
            best_scores[active] = np.take_along_axis(scores, top_k, axis=1)
            best_ids[active] = np.take_along_axis(candidate_ids, top_k, axis=1)

            squared_radii = _squared_radii(
                points, np.minimum(bounds, best_scores[:, -1]), quantile
            )
            cursors = cursors[has_next[cursors]] + 1
            cursors = cursors[
                squared_leaf_distances[cursors] <= squared_radii[query_idx[cursors]]
            ]

        is_match = np.isfinite(best_scores) & (best_scores <= bounds[:, None])
        return pa.record_batch(
            {
                "query_id": ids[np.nonzero(is_match)[0]],
                "vec_id": best_ids[is_match],
                "score": best_scores[is_match],
            }
        )


def _search_shards(
    vectors: DataFrame, queries: DataFrame, k: int, quantile: float
) -> DataFrame:
    """Co-partition vectors and queries by shard and search each shard.

    A task indexes one shard at a time and streams that shard's queries through the index.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, length)
            for batch in batches
            for offset, length in zip(
                *runs(batch["shard"].to_numpy(), batch["is_query"].to_numpy(False))
            )
        )
        indexes = {}
        for (shard, is_query), group in groupby(
            chunks, lambda chunk: (chunk["shard"][0], chunk["is_query"][0].as_py())
        ):
            if not is_query:
                indexes = {shard: _ShardIndex(pa.concat_batches(list(group)), k)}
            elif shard in indexes:
                yield from (
                    indexes[shard].search(chunk, quantile)
                    for chunk in _split_batches(group, _QUERY_BATCH_SIZE)
                )

    columns = ["shard", "vec_id", "vector", "point"]
    combined = vectors.select(
        *columns, F.lit(0.0).alias("bound"), F.lit(False).alias("is_query")
    ).unionByName(queries.select(*columns, "bound", F.lit(True).alias("is_query")))
    partitioned = combined.repartitionById(
        get_shuffle_partitions(vectors.sparkSession), "shard"
    )
    return partitioned.sortWithinPartitions("shard", "is_query", "vec_id").mapInArrow(
        search_partition, _MATCHES_SCHEMA
    )


class _ShardRouter:
    """Routes vectors and queries to shards using the top levels of the kd-tree.

    Each leaf is a cell. Oversized cells, such as those skewed by duplicate vectors, are salted across several shards.
    """

    def __init__(
        self, df: DataFrame, n_rows: int, dimensions: int, config: SearchConfig
    ):
        sample = (
            df.orderBy(F.xxhash64("vec_id"), "vec_id")
            .limit(config.sample_rows)
            .select("point")
            .toArrow()
        )
        max_cells = min(math.isqrt(n_rows) // 4, len(sample) // _SAMPLE_ROWS_PER_CELL)
        self.tree = KdTree(
            _to_matrix(sample["point"].combine_chunks()),
            max(max_cells.bit_length() - 1, 0),
        )

        low, high = (
            F.array(*(agg_fn(F.col("point")[i]) for i in range(config.projections)))
            for agg_fn in (F.min, F.max)
        )
        cell_stats = df.groupBy(self._cell()).agg(F.count("*"), low, high).collect()
        cells, counts, lows, highs = map(np.array, zip(*cell_stats))
        self.tree.enclose(cells, lows, highs)
        self.n_shards = np.zeros(self.tree.n_leaves, np.int64)
        self.n_shards[cells] = np.ceil(
            counts
            / min(2 * n_rows / self.tree.n_leaves, _SHARD_COMPONENTS / dimensions)
        )
        self.first_shard = lengths_to_offsets(self.n_shards)

    def _cell(self) -> Column:
        tree = self.tree

        def assign_cell(points: pa.Array) -> pa.Array:
            return pa.array(tree.leaf_of(_to_matrix(points)))

        return F.arrow_udf(assign_cell, "long")("point")

    def at_home(self, df: DataFrame) -> DataFrame:
        """Add each row's primary ``shard``. It is null for a query whose cell is empty."""

        def assign_shard(points: pa.Array, salts: pa.Array) -> pa.Array:
            cells = self.tree.leaf_of(_to_matrix(points))
            shards = self.first_shard[cells] + salts.to_numpy() % np.maximum(
                self.n_shards[cells], 1
            )
            return pa.array(shards.astype(np.int32), mask=self.n_shards[cells] == 0)

        return df.withColumn(
            "shard", F.arrow_udf(assign_shard, "int")("point", F.xxhash64("vec_id"))
        )

    def abroad(self, queries: DataFrame, quantile: float) -> DataFrame:
        """Replicate each query to every non-primary shard that may contain a vector within its ``bound``."""

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _split_batches(
                batches, math.ceil(_VISIT_BATCH_SIZE / self.first_shard[-1])
            ):
                points = _to_matrix(chunk["point"])
                primary_shards = chunk["shard"].fill_null(-1).to_numpy()
                query_idx, cells, _ = self.tree.leaves_within(
                    points, _squared_radii(points, chunk["bound"].to_numpy(), quantile)
                )
                shards = concat_ranges(
                    self.first_shard[cells], self.n_shards[cells]
                ).astype(np.int32)
                query_idx = np.repeat(query_idx, self.n_shards[cells])
                is_secondary = shards != primary_shards[query_idx]
                replicas = chunk.take(query_idx[is_secondary])
                yield replicas.set_column(
                    chunk.schema.get_field_index("shard"),
                    "shard",
                    pa.array(shards[is_secondary]),
                )

        return queries.mapInArrow(route_queries, queries.schema)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Deduplicate by id and return ``vec_id`` and ``vector`` for rows with a finite, non-zero embedding."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    df = deduplicate_by_id(
        df.select("vec_id", "embedding"), "vec_id", "embedding"
    ).filter(is_finite & is_nonzero)
    return df.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))


def _project_vectors(df: DataFrame, projection: np.ndarray) -> DataFrame:
    """Add the projected vector as ``point``, dropping rows whose dimension does not match the projection matrix."""

    def project(vectors: pa.Array) -> pa.Array:
        points = _to_matrix(vectors) @ projection
        return pa.ListArray.from_arrays(
            np.arange(len(points) + 1, dtype=np.int32) * points.shape[1], points.ravel()
        )

    valid_df = df.filter(F.size("vector") == len(projection))
    return materialize(
        valid_df.withColumn("point", F.arrow_udf(project, "array<double>")("vector")),
        "projections",
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and Euclidean distance ``score``.

    Both inputs must have ``vec_id`` and ``embedding``. A query never matches the row with its own id, and ties go to
    the smaller id. A vector is ignored if it is null or zero, has a null or non-finite component, or does not have
    the most common dimension in ``vectors``. Rows are deduplicated by id, keeping the greatest vector.
    """
    quantile = chi_square_quantile(config.confidence, config.projections)
    corpus = _filter_valid_vectors(vectors)
    modal_dimension = (
        corpus.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if modal_dimension is None:
        matches = vectors.sparkSession.createDataFrame([], _MATCHES_SCHEMA)
    else:
        dimensions, n_rows = modal_dimension
        projection = np.random.default_rng(config.seed).standard_normal(
            (dimensions, config.projections)
        )
        corpus = _project_vectors(corpus, projection)
        router = _ShardRouter(corpus, n_rows, dimensions, config)
        corpus = router.at_home(corpus)
        queries = router.at_home(
            _project_vectors(_filter_valid_vectors(queries), projection)
        )

        unbounded = queries.filter(F.col("shard").isNotNull()).withColumn(
            "bound", F.lit(math.inf)
        )
        primary_matches = materialize(
            _search_shards(corpus, unbounded, config.k, quantile), "nearby"
        )
        bounds = primary_matches.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.when(F.count("*") == config.k, F.max("score")).alias("bound")
        )
        bounded = queries.join(bounds, "vec_id", "left").fillna({"bound": math.inf})
        matches = primary_matches.unionByName(
            _search_shards(corpus, router.abroad(bounded, quantile), config.k, quantile)
        )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= config.k
    )
