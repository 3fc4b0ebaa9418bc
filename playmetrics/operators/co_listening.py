"""Item-item co-listening similarity for playlist generation.

A *basket* is the set of tracks one user played on one day. Co-occurrence counts are the product of the
track-by-basket matrix and its transpose, computed here as a tiled multiplication. Tracks are hashed into
blocks, and a *piece* is the subset of a basket in one block. The tile for a pair of blocks receives the pieces
of every basket spanning both, so it has complete counts and only needs to emit each track's top-k neighbors.

Basket size is not capped. Each entry is replicated at most once per block, and both pair generation and
scoring are distributed across many tasks. With many blocks, the pieces of a small basket are single tracks.
These are paired in the task that collects them, and skip pre-aggregation unless both tracks are popular.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.operators.grouping import aggregation_task_count, top_per_group
from playmetrics.operators.joins import join_dimension
from playmetrics.session import (
    materialize,
    observe_metrics,
    shipped,
    shuffle_partitions,
)

# Per-task memory limits: basket entries per tile, and additions per batch.
TILE_ENTRIES = 2_000_000
ADDITIONS_PER_STEP = 200_000
# Pair generation for a basket uses one salt bucket, or *lane*, per this many tracks.
TRACKS_PER_LANE = 64
# Identical piece pairs are pre-aggregated if they can exceed this many duplicates or entries.
MOST_UNCOUNTED_COPIES = 1000
MOST_UNCOUNTED_ENTRIES = 16

_BASKET = ["user_id", "listen_date"]
_PARTNERS_SCHEMA = (
    "track_id bigint, other_track_id bigint, shared_baskets bigint, similarity double"
)


class _Pieces(NamedTuple):
    """One side of a tile as flat arrays. Within a piece, tracks are sorted by basket count, then ID."""

    track_id: np.ndarray
    baskets: np.ndarray
    piece: np.ndarray
    piece_size: np.ndarray


def _flatten(pieces: pa.ChunkedArray) -> _Pieces:
    list_array = pieces.combine_chunks()
    entries = list_array.flatten()
    sizes = list_array.value_lengths().to_numpy().astype(np.int64)
    piece_idx = np.repeat(np.arange(len(sizes)), sizes)
    return _Pieces(
        entries.field("track_id").to_numpy(),
        entries.field("baskets").to_numpy(),
        piece_idx,
        sizes,
    )


def _start_offsets(lengths: np.ndarray) -> np.ndarray:
    return lengths.cumsum() - lengths


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - _start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def _sum_by_key(
    keys: np.ndarray, codes: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of ``values[codes]`` for each, using a single sort."""
    keys, codes = np.divmod(np.sort(keys * len(values) + codes), len(values))
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(values[codes], starts)


def _top_per_run(run_ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores, each in (0, 1], per sorted run ID. Ties go to the lowest index."""
    # Prefilter with a fast sort on a slightly lossy composite key, then sort only the candidates exactly.
    approx_key = run_ids - score / 2
    candidates = np.flatnonzero(
        approx_key
        <= np.sort(approx_key).take(
            _start_offsets(np.bincount(run_ids)) + k - 1, mode="clip"
        )[run_ids]
    )
    ranked = candidates[np.lexsort((-score[candidates], run_ids[candidates]))]
    return ranked[
        np.arange(len(ranked)) - np.searchsorted(run_ids[ranked], run_ids[ranked]) < k
    ]


def _top_similar_tracks(
    source: _Pieces, target: _Pieces, copies: np.ndarray, k: int, min_shared: int
) -> Iterator[pa.Table]:
    """Yield the ``k`` most similar ``target`` tracks for each ``source`` track in a tile.

    A track's largest target piece is probed instead of fully expanded. Neighbors found only in that piece have
    equal co-occurrence counts, so none can outrank the first few, which have the lowest basket counts.
    """
    neighbor_ids, first_idx, neighbor_idx = np.unique(
        target.track_id, return_index=True, return_inverse=True
    )
    neighbor_baskets = target.baskets[first_idx]
    num_neighbors = len(neighbor_ids)
    member_keys = np.sort(target.piece * num_neighbors + neighbor_idx)

    # Sort entries by track, with each track's largest target piece last.
    order = np.lexsort((target.piece_size[source.piece], source.track_id))
    piece_idx = source.piece[order]
    sorted_ids = source.track_id[order]
    largest_idx = np.flatnonzero(np.append(sorted_ids[1:] != sorted_ids[:-1], True))
    track_idx = np.repeat(np.arange(len(largest_idx)), np.diff(largest_idx, prepend=-1))
    track_ids = sorted_ids[largest_idx]
    track_baskets = source.baskets[order[largest_idx]]
    probe_pieces = piece_idx[largest_idx]

    starts = _start_offsets(target.piece_size)[piece_idx]
    lengths = target.piece_size[piece_idx]
    weights = copies[piece_idx]
    lengths[largest_idx], weights[largest_idx] = (
        np.minimum(lengths[largest_idx], k + 1),
        0,
    )
    unique_weights, weight_codes = np.unique(weights, return_inverse=True)

    split_points = (
        largest_idx[
            np.flatnonzero(np.diff(lengths.cumsum()[largest_idx] // ADDITIONS_PER_STEP))
        ]
        + 1
    )
    for batch in np.split(np.arange(len(piece_idx)), split_points):
        pair_keys = (
            np.repeat(track_idx[batch] * num_neighbors, lengths[batch])
            + neighbor_idx[_concat_ranges(starts[batch], lengths[batch])]
        )
        unique_keys, shared_counts = _sum_by_key(
            pair_keys, np.repeat(weight_codes[batch], lengths[batch]), unique_weights
        )
        row_idx, col_idx = np.divmod(unique_keys, num_neighbors)
        probe_keys = probe_pieces[row_idx] * num_neighbors + col_idx
        shared_counts += copies[probe_pieces[row_idx]] * (
            member_keys.take(np.searchsorted(member_keys, probe_keys), mode="clip")
            == probe_keys
        )

        is_eligible = (shared_counts >= min_shared) & (
            track_ids[row_idx] != neighbor_ids[col_idx]
        )
        row_idx = row_idx[is_eligible]
        col_idx = col_idx[is_eligible]
        shared_counts = shared_counts[is_eligible]
        similarity = shared_counts / (
            track_baskets[row_idx] + neighbor_baskets[col_idx] - shared_counts
        )
        top_idx = _top_per_run(row_idx, similarity, k)
        yield pa.table(
            {
                "track_id": track_ids[row_idx[top_idx]],
                "other_track_id": neighbor_ids[col_idx[top_idx]],
                "shared_baskets": shared_counts[top_idx],
                "similarity": similarity[top_idx],
            }
        )


def _basket_sizes(members: DataFrame) -> tuple[DataFrame, float, float]:
    """Compute each large basket's track ``count``, and the sum and sum of squares of all basket sizes, in one pass."""
    size = F.col("count").cast("double")
    sizes, get_metrics = observe_metrics(
        members.groupBy(*_BASKET).count(), F.sum(size), F.sum(size * size)
    )
    # Rebalance, since one nearly empty file per task would inflate the size estimate and prevent a broadcast.
    large_baskets = materialize(sizes.filter(size > TRACKS_PER_LANE).hint("rebalance"))
    num_entries, sum_of_squares = get_metrics()
    return large_baskets, num_entries or 0, sum_of_squares or 0


def _block_count(num_entries: float, sum_of_squares: float, num_cores: int) -> int:
    """Return the number of blocks needed to keep tiles near ``TILE_ENTRIES``, with at least one tile per core."""
    blocks_for_memory = min(
        2 * num_entries / TILE_ENTRIES, math.sqrt(2 * sum_of_squares / TILE_ENTRIES)
    )
    return math.ceil(max(blocks_for_memory, math.sqrt(2 * num_cores)))


def paired_pieces(
    members: DataFrame, basket_sizes: DataFrame, blocks: int
) -> DataFrame:
    """Pair each basket's pieces per tile: ``left`` from ``low_block`` and ``right`` from ``high_block``.

    A small basket is collected into one row and paired without a shuffle. A large basket has a pair for almost
    every tile, so it uses a salted self-join: each lane gets a subset of the left pieces and all right pieces.
    ``basket_sizes`` holds each basket's track ``count`` and may omit small baskets.
    """
    basket_hash = F.xxhash64(*_BASKET).alias("basket")
    num_lanes = F.col("lanes")
    large_baskets = basket_sizes.filter(F.col("count") > TRACKS_PER_LANE).groupBy(
        basket_hash
    )
    large_baskets = large_baskets.agg(
        F.least(F.ceil(F.max("count") / TRACKS_PER_LANE), F.lit(blocks)).alias("lanes")
    )

    def get_block_id(track_id: Column) -> Column:
        return F.pmod(F.hash(track_id), F.lit(blocks))

    def build_piece(block_id: Column) -> Column:
        piece = F.filter(
            "entries", lambda entry: get_block_id(entry["track_id"]) == block_id
        )
        return F.struct(block_id.alias("block"), piece.alias("piece"))

    block_ids = F.array_distinct(F.transform("entries.track_id", get_block_id))
    basket_pieces = materialize(
        join_dimension(
            members.select("*", basket_hash), large_baskets, "basket", hashed=True
        )
        .groupBy(
            *_BASKET,
            "lanes",
            F.when(num_lanes.isNotNull(), get_block_id(F.col("track_id"))).alias(
                "block"
            ),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("baskets", "track_id"))).alias(
                "entries"
            )
        )
        .filter(num_lanes.isNotNull() | (F.size("entries") > 1))
        .select(*_BASKET, "lanes", F.transform(block_ids, build_piece).alias("pieces"))
    )
    small_pairs = (
        basket_pieces.filter(num_lanes.isNull())
        .select("pieces", F.inline("pieces").alias("low_block", "left"))
        .select("low_block", "left", F.inline("pieces").alias("high_block", "right"))
    )
    large_pieces = basket_pieces.filter(num_lanes.isNotNull()).select(
        *_BASKET, "lanes", F.inline("pieces")
    )
    left = large_pieces.select(*_BASKET, F.col("block") % num_lanes, "block", "piece")
    right = large_pieces.select(
        *_BASKET, F.explode(F.sequence(F.lit(0), num_lanes - 1)), "block", "piece"
    )
    low = F.col("low_block")
    high = F.col("high_block")
    join_keys = [*_BASKET, "lane"]
    large_pairs = left.toDF(*join_keys, "low_block", "left").join(
        right.toDF(*join_keys, "high_block", "right"), join_keys
    )
    return (
        large_pairs.drop(*join_keys)
        .unionByName(small_pairs)
        .filter((low < high) | ((low == high) & (F.size("left") > 1)))
    )


def _with_copy_counts(pairs: DataFrame) -> DataFrame:
    """Pre-aggregate pairs that would skew their tile (popular tracks or large pieces) into a ``copies`` count.

    Other pairs rarely repeat and skip this shuffle. A pair's count is bounded by its rarest track's basket count.
    """
    min_baskets = F.least(*[F.get(side, 0)["baskets"] for side in ("left", "right")])
    needs_aggregation = (min_baskets > MOST_UNCOUNTED_COPIES) | (
        F.size("left") + F.size("right") > MOST_UNCOUNTED_ENTRIES
    )
    aggregated = (
        pairs.filter(needs_aggregation)
        .groupBy(*pairs.columns)
        .agg(F.count("*").alias("copies"))
    )
    return aggregated.unionByName(
        pairs.filter(~needs_aggregation).withColumn("copies", F.lit(1))
    )


def co_listened_tracks(plays: DataFrame, k: int = 10, min_shared: int = 2) -> DataFrame:
    """Return each track's exact ``k`` nearest neighbors by Jaccard similarity over baskets of unskipped plays."""

    @shipped
    def compute_tile_neighbors(tile: pa.Table) -> pa.Table:
        left = _flatten(tile["left"])
        right = _flatten(tile["right"])
        copies = tile["copies"].to_numpy()
        results = list(_top_similar_tracks(left, right, copies, k, min_shared))
        if tile["low_block"][0] != tile["high_block"][0]:
            results += _top_similar_tracks(right, left, copies, k, min_shared)
        return pa.concat_tables(results)

    members = materialize(
        plays.filter(~F.col("is_skipped"))
        .select(*_BASKET, "track_id")
        .dropna()
        .distinct()
    )
    frequent_tracks = (
        members.groupBy("track_id")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_shared)
    )
    basket_sizes, *size_totals = _basket_sizes(members)
    spark = plays.sparkSession
    low = F.col("low_block")
    high = F.col("high_block")
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max(
        shuffle_partitions(spark),
        2 * num_cores,
        aggregation_task_count(members.select(*_BASKET)),
    )
    entries = join_dimension(
        members,
        materialize(frequent_tracks),
        "track_id",
        "inner",
        hashed=True,
        of_counts=True,
    )
    candidates = (
        _with_copy_counts(
            paired_pieces(entries, basket_sizes, _block_count(*size_totals, num_cores))
        )
        # A tile's compute cost is not proportional to its bytes, so assign tiles round-robin instead of by size.
        .withColumn("task", ((high / 2 * (high + 1) + low) % num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", low, high)
        .applyInArrow(compute_tile_neighbors, _PARTNERS_SCHEMA)
    )
    neighbors = top_per_group(
        candidates,
        ["track_id"],
        [F.desc("similarity"), "other_track_id"],
        k,
        "neighbor_rank",
    )
    return neighbors.select(
        "track_id", "neighbor_rank", "other_track_id", "shared_baskets", "similarity"
    )
