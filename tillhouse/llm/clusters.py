"""Shared near-duplicate detection helpers: bounded-size tiling and connected components."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import Batches, map_batches, prepare_session
from tillhouse.operators.graph import connected_components
from tillhouse.operators.grouping import hash_bucket
from tillhouse.session import materialize, get_shuffle_partitions

EDGES_PER_TASK = 1_000_000


def search_pairs_in_cells(
    members: DataFrame,
    id_col: str,
    rows_per_block: int,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    settled: Column | bool = False,
) -> DataFrame:
    """Call ``search(left, right)`` so that exactly one call covers each pair within a ``cell``.

    A cell with more than ``rows_per_block`` members is hashed on ``id_col`` into blocks of about
    that size. Each pair of blocks forms a tile, which spreads a skewed cell across tasks. For pairs
    within one block, ``right`` is ``left``.

    ``settled`` members are already resolved against each other, so they are placed in separate
    blocks and compared only with unsettled members.
    """
    spark = prepare_session(members.sparkSession)
    settled = F.lit(settled)
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    block_counts = members.groupBy("cell").agg(
        F.ceil(F.count_if(~settled) / rows_per_block).cast("INT").alias("n_open"),
        F.ceil(F.count_if(settled) / rows_per_block).cast("INT").alias("n_settled"),
    )
    # Materialize the lookup table so it can be broadcast when small, avoiding a shuffle of members.
    split_cells = materialize(
        block_counts.filter((n_open > 1) | (n_settled > 0)), "crowded-cells"
    )
    settled_block = F.when(settled, n_open + hash_bucket([id_col], n_settled))
    n_paired_blocks = F.when(settled, n_open).otherwise(n_open + n_settled)
    replicated = (
        members.join(split_cells, "cell", "left")
        .fillna({"n_open": 1, "n_settled": 0})
        .filter(n_paired_blocks > 0)
        .withColumn("block", settled_block.otherwise(hash_bucket([id_col], n_open)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
    )
    tiled = replicated.select(
        *members.columns,
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        (F.col("block") <= F.col("other")).alias("is_left"),
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        if tile["low"][0] == tile["high"][0]:
            return search(tile, tile)
        return search(
            tile.filter(tile["is_left"]), tile.filter(pc.invert(tile["is_left"]))
        )

    tile_key = ["cell", "low", "high"]
    repartitioned = tiled.repartition(get_shuffle_partitions(spark), *tile_key)
    return repartitioned.groupBy(*tile_key).applyInArrow(search_tile, schema)


def label_local_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each 0-based node with its component's smallest node, given edges ``left``-``right``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def spanning_edges(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Return a minimal set of ``node > root`` edges with the same connectivity as the input."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = ids[label_local_components(len(ids), *np.split(endpoints, 2))]
    return {"node": ids[ids != roots], "root": roots[ids != roots]}


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's smallest node, given stored ``node > root`` edges.

    Each task first contracts about ``EDGES_PER_TASK`` edges at a time locally, which avoids most of
    the shuffles in the distributed connected components step.
    """

    def contract_edges(batches: Batches) -> Batches:
        for first_batch in batches:
            buffered = [first_batch]
            while sum(map(len, buffered)) < EDGES_PER_TASK and (
                next_batch := next(batches, None)
            ):
                buffered.append(next_batch)
            endpoints = (
                column.to_numpy() for column in pa.Table.from_batches(buffered).columns
            )
            yield pa.record_batch(spanning_edges(*endpoints))

    coalesced = edges.select("node", "root").coalesce(
        edges.count() // EDGES_PER_TASK + 1
    )
    return connected_components(
        map_batches(coalesced, contract_edges, "node BIGINT, root BIGINT")
    )
