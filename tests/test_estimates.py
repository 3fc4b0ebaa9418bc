"""Test that sketches and sampling stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playmetrics.operators import sampling, sketches
from playmetrics.queries import audience, files, marts, tracks
from playmetrics.schemas import PLAY_FIELDS
from playmetrics.sources.parquet_files import read_table
from tests.support import (
    calendar_days,
    data_folder,
    day,
    make_play,
    rows,
    settings,
    sql_rows,
    table,
)


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, awkward_folder):
    return awkward_folder if request.param == "awkward" else data_folder(request.param)


def test_active_users_are_within_five_percent(spark, folder):
    exact = sql_rows(
        """SELECT grain, date_trunc(nullif(grain, 'total'), listen_date)::DATE, count(*), count(DISTINCT user_id)
           FROM (SELECT *, unnest(['day', 'week', 'month', 'total']) AS grain FROM plays)
           WHERE user_id IS NOT NULL AND listen_date IS NOT NULL GROUP BY ALL""",
        folder,
    )
    for estimated, expected in zip(
        rows(audience.approx_active_users(spark, folder)), exact, strict=True
    ):
        assert estimated[:3] == expected[:3]
        assert abs(estimated[3] - expected[3]) <= max(2, 0.05 * expected[3])


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark):
    plays = spark.range(2_000_000).select(
        F.col("id").alias("user_id"), F.lit(day("2025-01-01")).alias("listen_date")
    )
    assert len(sketches.daily_user_sketches(plays).first().users) < 17 * 1024


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    sql = """SELECT stream_source, list_sort(list(listen_duration_sec))
             FROM plays WHERE listen_duration_sec >= 0 GROUP BY 1"""
    durations = dict(sql_rows(sql, folder))
    estimates = rows(marts.approx_listen_quantiles(spark, folder))
    assert len(estimates) == 6 * len(durations)
    for source, pct, streams, seconds in estimates:
        lower_rank = bisect_left(durations[source], seconds)
        upper_rank = bisect_right(durations[source], seconds)
        assert streams == len(durations[source])
        assert lower_rank < upper_rank
        assert lower_rank <= (pct / 100 + 0.005) * streams + 1
        assert upper_rank >= (pct / 100 - 0.005) * streams - 1


def assert_heavy_tracks(actual, exact_counts):
    totals = Counter()
    for (month, _), streams in exact_counts.items():
        totals[month] += streams
    assert {
        key for key, streams in exact_counts.items() if streams >= 0.01 * totals[key[0]]
    } <= {row[:2] for row in actual}
    for month, track_id, total, estimate in actual:
        assert total == totals[month]
        assert exact_counts[month, track_id] >= 0.008 * total
        assert abs(estimate - exact_counts[month, track_id]) <= 0.001 * total


def test_finds_all_heavy_hitter_tracks(spark, folder):
    exact = sql_rows(
        """SELECT make_date(year, month, 1), track_id, count(*) FROM plays JOIN calendar_days ON listen_date = time_key
           WHERE track_id IS NOT NULL GROUP BY ALL""",
        folder,
    )
    assert_heavy_tracks(
        rows(tracks.approx_heavy_tracks(spark, folder)),
        {row[:2]: row[2] for row in exact},
    )


def test_finds_heavy_hitters_at_exactly_one_percent_in_long_tail_data(spark):
    month = day("2025-01-01")
    bucket = F.col("id") % 100
    track_id = F.when(bucket < 30, -bucket - 1).otherwise(F.col("id")).alias("track_id")
    plays = spark.range(1_000_000, numPartitions=40).select(
        track_id, F.lit(month).alias("listen_date")
    )
    calendar = table(spark, "calendar_days", calendar_days("2025-01-01", "2025-01-01"))
    actual = rows(sketches.approx_heavy_tracks(plays, calendar))
    assert [row[1] for row in actual] == list(range(-30, 0))
    assert all(abs(row[3] - 10_000) <= 1000 for row in actual)


def test_sample_is_one_twelfth_of_plays_and_preserves_distributions(spark):
    folder = data_folder("sf0.01")
    plays = rows(read_table(spark, folder, "plays"), *PLAY_FIELDS)
    sample = rows(files.sample_plays(spark, folder))
    assert len(sample) == math.ceil(len(plays) / 12)
    assert not Counter(sample) - Counter(plays)
    for key_fn in (
        lambda row: row[1],
        lambda row: row[5],
        lambda row: row[3] and row[3].month,
    ):
        sample_counts = Counter(map(key_fn, sample))
        for value, count in Counter(map(key_fn, plays)).most_common(5):
            share = count / len(plays)
            assert abs(sample_counts[value] / len(sample) - share) <= 4 * math.sqrt(
                share * (1 - share) / len(sample)
            )


def test_sample_depends_on_seed_but_not_input_partitioning(spark):
    folder = data_folder("sf0.1")

    def compute_checksum(seed):
        return (
            files.sample_plays(spark, folder, seed=seed)
            .agg(F.sum(F.hash(*PLAY_FIELDS)))
            .first()
        )

    with settings(spark, {"spark.sql.files.openCostInBytes": "1g"}):
        single_partition_checksum = compute_checksum(1)
    assert compute_checksum(1) == single_partition_checksum != compute_checksum(2)


def test_duplicate_plays_are_sampled_independently(spark):
    plays = table(
        spark,
        "plays",
        [make_play(user_id=None)] * 2000 + [make_play(user_id=n) for n in range(4000)],
    )
    assert (
        120
        < sampling.sample_plays(plays, seed=3).filter("user_id IS NULL").count()
        < 215
    )


@pytest.mark.parametrize(("total", "size"), [(0, 0), (1, 1), (13, 2), (200, 5)])
def test_sample_size_is_exact(spark, total, size):
    assert (
        sampling.sample_plays(
            table(spark, "plays", [make_play()] * total), seed=0, at_most=5
        ).count()
        == size
    )
