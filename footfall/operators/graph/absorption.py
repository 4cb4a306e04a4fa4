"""Absorption probabilities of a Markov chain, computed by repeatedly squaring its transition matrix.

After n squarings the matrix covers 2 ** n steps, so the number of iterations is logarithmic in the walk length.
The matrix becomes dense, so this suits thousands of states, such as categories. It is stored as a DataFrame of tiles.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.ranking import TotalOrder
from footfall.sources.scratch import IterationCheckpoint

TILE_STATES = 256

_TILE_SCHEMA = "row_tile bigint, column_tile bigint, cells binary, walking double"


def _to_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Convert (``row``, ``column``, ``weight``) entries to dense square tiles. Empty tiles are omitted."""

    def build_tile(key: tuple, entries: pa.Table) -> pa.Table:
        cells = np.zeros((tile_size, tile_size))
        cells[
            entries["row"].to_numpy() % tile_size,
            entries["column"].to_numpy() % tile_size,
        ] = entries["weight"].to_numpy()
        return pa.table(
            {
                "row_tile": key[:1],
                "column_tile": key[1:],
                "cells": [cells.tobytes()],
                "walking": [1.0],
            }
        )

    keyed_entries = entries.withColumns(
        {f"{axis}_tile": F.floor(F.col(axis) / tile_size) for axis in ("row", "column")}
    )
    return keyed_entries.groupBy("row_tile", "column_tile").applyInArrow(
        build_tile, _TILE_SCHEMA
    )


def _square_matrix(tiles: DataFrame, tile_size: int) -> DataFrame:
    """Square the tiled matrix. ``walking`` is a tile's transient probability mass, which excludes state 0."""

    def multiply_tiles(key: tuple, tile_pairs: pa.Table) -> pa.Table:
        cells = np.zeros((tile_size, tile_size))
        for pair in zip(tile_pairs["left"], tile_pairs["right"]):
            left, right = (
                np.frombuffer(tile.as_py()).reshape(tile_size, tile_size)
                for tile in pair
            )
            cells += left @ right
        transient_mass = [(cells if key[1].as_py() else cells[:, 1:]).sum()]
        return pa.table(
            {
                "row_tile": key[:1],
                "column_tile": key[1:],
                "cells": [cells.tobytes()],
                "walking": transient_mass,
            }
        )

    tiles = tiles.drop("walking")
    tile_pairs = tiles.toDF("row_tile", "middle", "left").join(
        tiles.toDF("middle", "column_tile", "right"), "middle"
    )
    return tile_pairs.groupBy("row_tile", "column_tile").applyInArrow(
        multiply_tiles, _TILE_SCHEMA
    )


def absorption_probabilities(
    states: DataFrame, transitions: DataFrame, tolerance: float = 1e-12
) -> DataFrame:
    """Return each ``node`` in ``states`` with the probability ``chance`` that a walk from it ends in success.

    Each step succeeds with the node's ``success`` probability, follows one of its ``transitions`` to ``target`` with
    probability ``weight``, or otherwise fails. Every walk must be able to terminate. Accurate to within ``tolerance``.
    """
    order = TotalOrder(states, ["node"])
    indexed_states = order.with_columns(row=order.place())
    node_index = indexed_states.select("node", "row")
    # State 0 is the absorbing success state.
    entries = (
        transitions.join(node_index, "node")
        .join(node_index.toDF("target", "column"), "target")
        .select("row", "column", "weight")
        .union(indexed_states.select("row", F.lit(0), "success"))
        .union(states.sparkSession.sql("SELECT 0, 0, 1D"))
    )
    tile_size = min(order.size + 1, TILE_STATES)
    checkpoint = IterationCheckpoint("transitions")
    tiles = checkpoint.store(_to_tiles(entries, tile_size))
    while tiles.agg(F.sum("walking")).first()[0] > tolerance:
        tiles = checkpoint.store(_square_matrix(tiles, tile_size))

    def extract_first_column(cells: pa.Array) -> pa.Array:
        return pa.array(
            [np.frombuffer(tile.as_py())[::tile_size].clip(0, 1) for tile in cells]
        )

    success_column = F.posexplode(
        F.arrow_udf(extract_first_column, "array<double>")("cells")
    ).alias("within", "chance")
    probabilities = tiles.filter(F.col("column_tile") == 0).select(
        "row_tile", success_column
    )
    probabilities = probabilities.withColumn(
        "row", F.col("row_tile") * tile_size + F.col("within")
    )
    return node_index.join(probabilities, "row").select("node", "chance")
