"""Distributed connected components for graphs too large for one machine.

The graph is a table of edges from a node to a smaller node, its ``root``. Each iteration applies pointer
jumping, redirecting every edge to its root's smallest root, then repartitions by node and rewrites each
partition's edges as star graphs. The iteration count is logarithmic in the longest path. The root of a giant
component is a hot key that is only ever aggregated or salted, so no task receives the entire component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.operators.joins import join_dimension
from playmetrics.session import IterationCheckpoint, materialize, shipped

# Approximate number of edges a task buffers before flushing.
LINKS_IN_MEMORY = 2**20
STAR_EDGES_SCHEMA = "node long, root long"


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rewrite edges so each non-root node points to the smallest node in its component, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(src))
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def _partition_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def to_star_batch(edges: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(list(to_star_edges(*edges)), names=["node", "root"])

    edge_buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        edge_buffer = np.hstack(
            [edge_buffer, [column.to_numpy() for column in batch.columns]]
        )
        if edge_buffer.shape[1] >= LINKS_IN_MEMORY:
            # Keep the last node's edges buffered: they may continue in the next batch and must be merged together.
            is_last_node = edge_buffer[0] == edge_buffer[0, -1]
            yield to_star_batch(edge_buffer[:, ~is_last_node])
            edge_buffer = edge_buffer[:, is_last_node]
    if edge_buffer.size:
        yield to_star_batch(edge_buffer)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``root``, its component's smallest node. Expects two non-null long columns."""
    star_edges_fn = shipped(_partition_star_edges)
    checkpoint = IterationCheckpoint()
    forest_df = checkpoint.store(edges_df.mapInArrow(star_edges_fn, STAR_EDGES_SCHEMA))
    previous_stats = None
    while True:
        # Any change either removes edges or lowers roots, so an unchanged count and sum mean convergence.
        stats = forest_df.agg(
            F.count("*"), F.sum(F.col("root").cast("decimal(20)"))
        ).first()
        if stats == previous_stats or not stats[0]:
            return forest_df
        parents_df = forest_df.groupBy("node").agg(F.min("root")).toDF("root", "above")
        compressed_df = join_dimension(forest_df, parents_df, "root").select(
            "node", F.coalesce("above", "root").alias("root")
        )
        partitioned_df = compressed_df.repartition("node").sortWithinPartitions(
            "node", "root"
        )
        forest_df = checkpoint.store(
            partitioned_df.mapInArrow(star_edges_fn, STAR_EDGES_SCHEMA)
        )
        previous_stats = stats


def with_component_minimum(
    nodes_df: DataFrame, edges_df: DataFrame, value_col: str
) -> DataFrame:
    """Add ``minimum``, the smallest ``value_col`` in each node's connected component. Expects one row per ``node``."""
    joined_df = nodes_df.join(connected_components(edges_df), "node", "left")
    components_df = materialize(
        joined_df.withColumn("root", F.coalesce("root", "node"))
    )
    return join_dimension(
        components_df,
        components_df.groupBy("root").agg(F.min(value_col).alias("minimum")),
        "root",
        "inner",
    ).drop("root")
