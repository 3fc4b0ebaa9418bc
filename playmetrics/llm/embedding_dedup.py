"""Exact near-duplicate detection for embeddings, using a tiled cosine similarity join.

Vectors are normalized and rotated onto their principal axes, which concentrates most of their norm in the
leading dimensions. Cosine similarity is accumulated in stages, with the remaining dimensions bounded by the
product of the two suffix norms. A pair is pruned as soon as its upper bound falls below the threshold.

Identical vectors are deduplicated first. The distinct vectors are sorted by their leading coordinates and split
into tiles, and two tiles are compared only if their bounding boxes are close enough. Each comparison emits link
counts and a spanning forest instead of the pairs, so output stays linear even for large duplicate clusters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.components import to_star_edges, with_component_minimum
from playmetrics.operators.joins import join_dimension
from playmetrics.session import materialize, shipped

# Maximum dimensionality for fitting principal axes; keeps the broadcast within 128 MiB.
MAX_ROTATED_DIMENSIONS = 4096
# Default limit on vector elements per tile; keeps task memory below about 200 MB.
TILE_COMPONENTS = 2**21
BOX_DIMENSIONS = 8
# The dimensions are split into this many equal stages, and the upper bound is checked after each.
PRUNING_STAGES = 4
# Vectors per side of a block comparison, sized so that the bounds matrix fits in the CPU cache.
BLOCK_ROWS = 512
# Bounding box tolerance, so that rounding errors in the rotated coordinates never drop a matching pair.
TOLERANCE = 1e-9
# Upper bounds use single precision, so they also need a rounding tolerance for each summed term.
TOLERANCE_PER_TERM = 2.0**-21


class _Tile(NamedTuple):
    """Vectors of the same dimensionality, with precomputed norms and pruning stages."""

    vectors: np.ndarray
    norms: np.ndarray
    stages: list[np.ndarray]
    """One matrix per stage: the normalized, rotated coordinates, with the suffix norm as the last column."""

    @classmethod
    def of(cls, vectors: np.ndarray, axes: np.ndarray) -> _Tile:
        rotated = _normalize_and_rotate(vectors, axes)
        offsets = np.linspace(0, vectors.shape[1], PRUNING_STAGES + 1).astype(int)
        stages = [
            np.column_stack([rotated[:, a:b], np.linalg.norm(rotated[:, b:], axis=1)])
            for a, b in pairwise(offsets)
        ]
        return cls(
            vectors,
            np.linalg.norm(vectors, axis=1),
            [stage.astype(np.float32) for stage in stages],
        )


def _matrices_by_length(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group embeddings by length, yielding each group's row indices and rescaled float64 matrix."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        vectors = (
            pc.list_flatten(embeddings.take(rows))
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
        yield rows, np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _normalize_and_rotate(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Normalize and rotate onto ``axes``. A dimension mismatch skips the rotation, which only weakens pruning."""
    return (
        _normalize(vectors) @ axes
        if vectors.shape[1] == len(axes)
        else _normalize(vectors)
    )


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the eigenvectors of the second-moment matrix of the normalized ``embedding`` column.

    Eigenvectors are returned as columns, in descending eigenvalue order. The data is not centred, because only a
    pure rotation preserves cosine similarity. Only vectors of the most common length are used for the fit.
    """
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count()
    most_common = (
        lengths.filter(F.col("length") <= MAX_ROTATED_DIMENSIONS)
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if most_common is None:
        return np.empty((0, 0))
    length = most_common["length"]

    def sum_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normalized = (
            _normalize(matrix)
            for batch in batches
            for _, matrix in _matrices_by_length(batch["embedding"])
        )
        total = sum(
            (block.T @ block for block in normalized), np.zeros((length, length))
        )
        yield pa.record_batch({"cell": np.arange(total.size), "moment": total.ravel()})

    fit_df = vectors.select("embedding").filter(F.size("embedding") == length)
    cells = (
        fit_df.mapInArrow(shipped(sum_second_moments), "cell long, moment double")
        .groupBy("cell")
        .sum("moment")
    )
    moments = cells.toArrow().sort_by("cell")[1].to_numpy().reshape(length, length)
    return np.ascontiguousarray(np.linalg.eigh(moments)[1][:, ::-1])


def _index_in_grid_order(
    vectors: DataFrame, axes: Broadcast, radius: float
) -> DataFrame:
    """Add the ``leading`` coordinates and a zero-based ``node`` index, in grid order to preserve locality."""

    def project_leading(embeddings: pa.Array) -> pa.Array:
        coordinates = np.zeros((len(embeddings), BOX_DIMENSIONS))
        for rows, matrix in _matrices_by_length(embeddings):
            coordinates[rows, : matrix.shape[1]] = _normalize_and_rotate(
                matrix, axes.value
            )[:, :BOX_DIMENSIONS]
        return pa.FixedSizeListArray.from_arrays(
            coordinates.ravel(), BOX_DIMENSIONS
        ).cast(pa.list_(pa.float64()))

    grid_cells = F.transform(
        "leading", lambda coordinate: F.floor(coordinate / (radius / 2))
    )
    sorted_df = materialize(
        vectors.withColumn(
            "leading",
            F.arrow_udf(shipped(project_leading), "array<double>")("embedding"),
        )
        .withColumns({"length": F.size("embedding"), "cells": grid_cells})
        .repartitionByRange("length", "cells", "digest")
        .sortWithinPartitions("length", "cells", "digest")
        .withColumns(
            {"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
        .drop("cells")
    )
    # IDs are consecutive only within a partition. Making them contiguous collects just one row per partition.
    stats = sorted(
        sorted_df.groupBy("part").agg(F.min("place"), F.count("*")).collect()
    )
    offsets = np.zeros(stats[-1].part + 1 if stats else 1, np.int64)
    for (partition, min_id, _), start in zip(
        stats, accumulate((row[2] for row in stats), initial=0), strict=False
    ):
        offsets[partition] = min_id - start
    return sorted_df.withColumn(
        "node", F.col("place") - F.get(F.lit(offsets), "part")
    ).drop("part", "place")


def _default_tile_rows(num_vectors: int, dimensions: int, num_cores: int) -> int:
    """Maximize tile size, subject to memory and four tile pairs per core, as each vector is shuffled once per tile."""
    return max(
        min(
            TILE_COMPONENTS // dimensions,
            math.ceil(num_vectors / math.sqrt(8 * num_cores)),
        ),
        1,
    )


def _candidate_tile_pairs(tiled: DataFrame, last_tile: int, radius: float) -> DataFrame:
    """Return tile pairs (``left <= right``) with overlapping length ranges and bounding boxes within ``radius``."""
    axes = [F.col("length"), *(F.col("leading")[n] for n in range(BOX_DIMENSIONS))]
    boxes = materialize(
        tiled.groupBy("tile").agg(
            F.array(*map(F.min, axes)).alias("low"),
            F.array(*map(F.max, axes)).alias("high"),
        )
    )

    def axis_distance(n: int) -> Column:
        return F.expr(
            f"greatest(right_low[{n}] - high[{n}], low[{n}] - right_high[{n}], 0)"
        )

    return (
        boxes.toDF("left", "low", "high")
        .withColumn("right", F.explode(F.sequence("left", F.lit(last_tile))))
        .join(boxes.toDF("right", "right_low", "right_high"), "right")
        .filter(
            (axis_distance(0) == 0)
            & (sum(axis_distance(n) ** 2 for n in range(1, len(axes))) <= radius**2)
        )
        .select("left", "right")
    )


def _split_into_blocks(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + BLOCK_ROWS] for start in range(0, len(rows), BLOCK_ROWS)
    ]


def _prune_candidates(
    tile: _Tile, rows: np.ndarray, columns: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``rows`` and ``columns`` that still have a candidate pair after every pruning stage."""
    cutoff = threshold - TOLERANCE_PER_TERM * (
        tile.vectors.shape[1] + 4 * PRUNING_STAGES
    )
    partial_dot = None
    for stage in tile.stages:
        # With the suffix norm as an extra coordinate, one matrix product also bounds the remaining dimensions.
        upper_bound = stage.take(rows, axis=0) @ stage.take(columns, axis=0).T
        if partial_dot is not None:
            upper_bound += partial_dot
        row_mask = upper_bound.max(axis=1) >= cutoff
        if not row_mask.any():
            return rows[:0], columns[:0]
        upper_bound = upper_bound[row_mask]
        column_mask = upper_bound.max(axis=0) >= cutoff
        rows = rows[row_mask]
        columns = columns[column_mask]
        partial_dot = upper_bound.compress(column_mask, axis=1) - np.outer(
            stage[rows, -1], stage[columns, -1]
        )
    return rows, columns


def _linked_blocks(
    tile: _Tile, left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of ``left`` rows and ``right`` columns with their adjacency matrix, limited to row < column."""
    for rows, columns in product(_split_into_blocks(left), _split_into_blocks(right)):
        if rows[0] >= columns[-1]:
            continue
        rows, columns = _prune_candidates(tile, rows, columns, threshold)
        if len(rows):
            # Verify candidates on the unrotated vectors in double precision, so the result is independent of the axes.
            cosines = (
                tile.vectors[rows]
                @ tile.vectors[columns].T
                / np.outer(tile.norms[rows], tile.norms[columns])
            )
            yield rows, columns, (cosines >= threshold) & (rows[:, None] < columns)


def _merge_components(
    roots: np.ndarray, rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Merge the components connected by ``adjacency`` and return each vector's updated root.

    Each iteration follows one edge per row and per column, which at least halves the components left to merge.
    """
    while (unmerged := adjacency & (roots[rows, None] != roots[columns])).any():
        row_mask = unmerged.any(axis=1)
        column_mask = unmerged.any(axis=0)
        src = np.concatenate([rows[row_mask], columns[column_mask]])
        dst = np.concatenate(
            [
                columns[unmerged.argmax(axis=1)][row_mask],
                rows[unmerged.argmax(axis=0)][column_mask],
            ]
        )
        old_roots, new_roots = to_star_edges(roots[src], roots[dst])
        roots[old_roots] = new_roots
        roots = roots[roots]
    return roots


def _compare_tiles(
    table: pa.Table, left: int, right: int, axes: np.ndarray, threshold: float
) -> pa.Table:
    """Compare two tiles and return each linked ``node``, its ``n_links`` and the smallest node in its component."""
    table = table.sort_by("node")
    nodes, copies, tiles = (
        table[name].to_numpy() for name in ("node", "copies", "tile")
    )
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for indices, vectors in _matrices_by_length(table["embedding"]):
        sides = np.flatnonzero(tiles[indices] == left), np.flatnonzero(
            tiles[indices] == right
        )
        for rows, columns, adjacency in _linked_blocks(
            _Tile.of(vectors, axes), *sides, threshold
        ):
            rows, columns = indices[rows], indices[columns]
            n_links[rows] += np.einsum("rc,c->r", adjacency, copies[columns])
            n_links[columns] += np.einsum("rc,r->c", adjacency, copies[rows])
            roots = _merge_components(roots, rows, columns, adjacency)
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[roots]}).filter(
        n_links > 0
    )


def _embedding_hash() -> Column:
    """Return a 128-bit hash of ``embedding``, or null if it is not a finite, non-zero vector."""
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    return F.when(
        is_valid,
        F.concat_ws(
            " ", *(F.hex(F.xxhash64(F.lit(seed), "embedding")) for seed in (1, 2))
        ),
    )


def find_embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.95, tile_rows: int | None = None
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each input row of ``vec_id`` and ``embedding``.

    Two rows are linked if and only if their double-precision cosine similarity is at least ``threshold``. Each
    connected component is identified by its smallest ID, and the rows with that ID are kept.

    Null, empty and zero vectors, and those with a null or non-finite element, have no links. Vectors of different
    lengths are never linked. Duplicate rows count as separate vectors linked to each other. A component's ID is
    null only if it has no non-null ID. Each task holds two tiles of ``tile_rows`` vectors; the tile size does not
    affect the result. For isotropic data few tile pairs are pruned, so the first stage takes quadratic time in
    the number of distinct vectors.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    radius = math.sqrt(2 - 2 * (threshold - TOLERANCE))
    hashed = embeddings.select("vec_id", "embedding", _embedding_hash().alias("digest"))
    distinct = materialize(
        hashed.dropna(subset=["digest"])
        .groupBy("digest", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    )
    axes = embeddings.sparkSession.sparkContext.broadcast(principal_axes(distinct))
    num_vectors = distinct.count()
    num_cores = embeddings.sparkSession.sparkContext.defaultParallelism
    tile_rows = tile_rows or _default_tile_rows(
        num_vectors, len(axes.value) or MAX_ROTATED_DIMENSIONS, num_cores
    )
    tiled = _index_in_grid_order(distinct, axes, radius).withColumn(
        "tile", F.floor(F.col("node") / tile_rows)
    )

    def compare_tile_pair(
        tile_pair: tuple[pa.Scalar, ...], table: pa.Table
    ) -> pa.Table:
        return _compare_tiles(
            table, tile_pair[0].as_py(), tile_pair[1].as_py(), axes.value, threshold
        )

    matches = materialize(
        _candidate_tile_pairs(tiled, (num_vectors - 1) // tile_rows, radius)
        .withColumn("tile", F.explode(F.array_distinct(F.array("left", "right"))))
        .join(tiled.select("tile", "node", "copies", "embedding"), "tile")
        .groupBy("left", "right")
        .applyInArrow(shipped(compare_tile_pair), "node long, n_links long, root long")
    )
    link_counts = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = tiled.select("node", "digest", "copies", "first_id").join(
        link_counts, "node", "left"
    )
    nodes = nodes.withColumn(
        "n_links", F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    )
    linked = with_component_minimum(
        nodes.filter(F.col("n_links") > 0), matches.select("node", "root"), "first_id"
    )

    component_id = F.coalesce("minimum", "vec_id")
    return join_dimension(
        hashed.drop("embedding"),
        linked.select("digest", "n_links", "minimum"),
        "digest",
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
