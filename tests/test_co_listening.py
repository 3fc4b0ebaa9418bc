import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from playmetrics.operators import co_listening
from playmetrics.sources.parquet_files import read_table
from tests.support import (
    add_files,
    assert_close,
    day,
    make_play,
    rows,
    count_rows_read,
    settings,
    table,
)


def brute_force_top_k_neighbors(baskets, k):
    baskets_by_track = defaultdict(set)
    for basket_id, basket in enumerate(baskets):
        for track_id in basket:
            baskets_by_track[track_id].add(basket_id)
    for track_id, track_baskets in baskets_by_track.items():
        candidates = [
            (
                -len(track_baskets & other_baskets)
                / len(track_baskets | other_baskets),
                other_id,
                len(track_baskets & other_baskets),
            )
            for other_id, other_baskets in baskets_by_track.items()
            if other_id != track_id and len(track_baskets & other_baskets) >= 2
        ]
        for rank, (neg_similarity, other_id, shared_count) in enumerate(
            sorted(candidates)[:k], start=1
        ):
            yield track_id, rank, other_id, shared_count, -neg_similarity


def generate_small_baskets(rng):
    return [rng.sample(range(150), rng.randint(1, 6)) for _ in range(300)]


@pytest.mark.parametrize(
    "make_baskets",
    [
        lambda rng: [],
        lambda rng: [[0, 1, *basket] for basket in generate_small_baskets(rng)],
        lambda rng: [range(150), *generate_small_baskets(rng)],
        lambda rng: [range(150)] * 3 + generate_small_baskets(rng),
        lambda rng: [rng.sample(range(150), 70) for _ in range(12)],
    ],
    ids=[
        "nothing",
        "two hits everywhere",
        "one giant",
        "equal giants",
        "overlapping giants",
    ],
)
def test_neighbors_match_brute_force(spark, monkeypatch, make_baskets):
    monkeypatch.setattr(co_listening, "ADDITIONS_PER_STEP", 200)
    monkeypatch.setattr(co_listening, "TILE_ENTRIES", 600)
    baskets = make_baskets(random.Random(5))
    plays = [
        make_play(user_id=user, track_id=track_id)
        for user, basket in enumerate(baskets)
        for track_id in basket
    ]
    result = co_listening.co_listened_tracks(table(spark, "plays", plays), k=3)
    assert_close(result.collect(), brute_force_top_k_neighbors(baskets, 3))


def test_large_baskets_avoid_pair_explosion(spark):
    """Two baskets of the same 60,000 tracks would produce 3.6 billion pairs if fully expanded."""
    plays = spark.range(120_000).select(
        (F.col("id") % 2).alias("user_id"),
        F.floor(F.col("id") / 2).alias("track_id"),
        F.lit(day("2025-01-01")).alias("listen_date"),
        F.lit(False).alias("is_skipped"),
    )
    result = co_listening.co_listened_tracks(plays)
    assert result.agg(
        F.count("*"), F.max("other_track_id"), F.min("similarity")
    ).first() == (600_000, 10, 1.0)


def test_large_basket_chunk_pairs_are_spread_across_partitions(
    spark, without_broadcasts
):
    basket_items = spark.range(12_000).select(
        F.when(F.col("id") < 6000, -1)
        .otherwise(F.floor(F.col("id") / 4))
        .alias("user_id"),
        F.lit(day("2025-01-01")).alias("listen_date"),
        (F.col("id") % 6000).alias("track_id"),
        F.lit(2).alias("baskets"),
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        chunk_pairs = co_listening.paired_pieces(
            basket_items,
            basket_items.groupBy("user_id", "listen_date").count(),
            blocks=300,
        )
        partition_stats = (
            chunk_pairs.groupBy(F.spark_partition_id())
            .agg(F.sum(F.size("left") + F.size("right")))
            .collect()
        )
    partition_sizes = [row[1] for row in partition_stats]
    assert sum(partition_sizes) > 6000 * 299
    assert max(partition_sizes) < 0.12 * sum(partition_sizes)


def test_basket_sizes_and_hot_tracks_need_no_extra_scans(spark, tmp_path):
    records = [
        make_play(user_id=user, track_id=(user + n) % 20)
        for user in range(1000)
        for n in range(2)
    ]
    plays = read_table(spark, add_files(tmp_path, plays=records), "plays")
    # The list of large baskets fits under this broadcast threshold, but the basket items do not.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        rows_read = count_rows_read(
            spark, lambda: co_listening.co_listened_tracks(plays).collect()
        )
    # Allowed scans: plays once, basket items and aggregated baskets three times each, per-track counts twice.
    assert rows_read <= 2000 + 3 * 2000 + 3 * 1000 + 2 * 20


@pytest.mark.parametrize(
    ("counts", "stored"), [([1, 3, 64], []), ([1, 3, 65], [(65,)])]
)
def test_size_stats_cover_all_baskets_but_only_large_baskets_are_stored(
    spark, counts, stored
):
    basket_items = [
        make_play(user_id=user, track_id=n)
        for user, count in enumerate(counts)
        for n in range(count)
    ]
    large_baskets, total_items, sum_of_squares = co_listening._basket_sizes(
        table(spark, "plays", basket_items)
    )
    assert (rows(large_baskets, "count"), total_items, sum_of_squares) == (
        stored,
        sum(counts),
        sum(count**2 for count in counts),
    )


def test_ignores_duplicates_skipped_plays_and_null_keys(spark, without_broadcasts):
    valid_plays = [
        make_play(user_id=user, track_id=track_id)
        for user in (1, 1, 2)
        for track_id in (1, 2)
    ] + [make_play(user_id=3)]
    overrides = [
        {"user_id": None},
        {"track_id": None},
        {"listen_date": None},
        {"is_skipped": None},
        {"is_skipped": True},
    ]
    ignored_plays = [
        make_play(user_id=user, track_id=n) | override
        for override in overrides
        for user in (4, 5)
        for n in (1, 2)
    ]
    result = co_listening.co_listened_tracks(
        table(spark, "plays", valid_plays + ignored_plays)
    )
    assert rows(result) == [(1, 1, 2, 2, 2 / 3), (2, 1, 1, 2, 2 / 3)]
    assert (
        rows(co_listening.co_listened_tracks(table(spark, "plays", ignored_plays)))
        == []
    )
