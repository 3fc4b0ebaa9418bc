"""Listener predictions, segments and recommendations, evaluated on held-out plays."""

from collections import defaultdict

import numpy as np
import pytest

from playmetrics.models import recommendations, segments
from tests.support import make_play, rows, sql_rows, table, make_track

ELIGIBLE_PLAYS_SQL = (
    "FROM plays JOIN calendar_days ON listen_date = time_key WHERE user_id IS NOT NULL"
)
CHURN_SQL = f"""SELECT user_id, count(*) FILTER (time_key <= '2025-10-31') AS past, max(time_key) <= '2025-10-31'
            {ELIGIBLE_PLAYS_SQL} GROUP BY user_id HAVING past > 0"""
CONVERSION_SQL = f"""SELECT user_id, count(*) FILTER (time_key <= '2025-08-31'), count(*) FILTER (is_subscriber) > 0
                 {ELIGIBLE_PLAYS_SQL} GROUP BY user_id HAVING NOT max(is_subscriber) FILTER (time_key <= '2025-08-31')"""


def area_under_curve(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_identical_listeners_share_segment_with_few_distinct_profiles(spark):
    plays = table(
        spark, "plays", [make_play(user_id=n, is_skipped=n < 4) for n in range(9)]
    )
    assert (
        len(set(rows(segments.listener_segments(plays), "skip_share", "segment"))) == 2
    )


def split_user_histories(folder):
    """Split each user's tracks into training (before November 2025) and holdout (November onward) sets."""
    train_tracks = defaultdict(set)
    holdout_tracks = defaultdict(set)
    sql = f"SELECT DISTINCT user_id, track_id, time_key < '2025-11-01' {ELIGIBLE_PLAYS_SQL} AND track_id IS NOT NULL"
    for user_id, track_id, is_train in sql_rows(sql, folder):
        (train_tracks if is_train else holdout_tracks)[user_id].add(track_id)
    return train_tracks, holdout_tracks


def validate_recommendations(recs_df, train_tracks):
    """Assert that each user gets ten unseen tracks (or all available) ranked from 1, and return them by user."""
    all_tracks = set().union(*train_tracks.values())
    recs_by_user = defaultdict(list)
    for user_id, rank, track_id in rows(recs_df):
        recs_by_user[user_id].append(track_id)
        assert rank == len(recs_by_user[user_id])
    assert set(recs_by_user) <= set(train_tracks)
    for user_id, seen in train_tracks.items():
        assert (
            len(recs_by_user[user_id])
            == len(set(recs_by_user[user_id]) & (all_tracks - seen))
            == min(10, len(all_tracks - seen))
        )
    return recs_by_user


def test_recommends_same_genre_for_large_single_genre_history(spark):
    tracks_by_user = {
        1: range(1000),
        2: range(1200),
        **dict.fromkeys(range(3, 9), range(2000, 2400)),
    }
    plays = [
        make_play(user_id=user_id, track_id=n)
        for user_id, track_ids in tracks_by_user.items()
        for n in track_ids
    ]
    tracks = [
        make_track(n, main_genre="Jazz" if n < 2000 else "Dance") for n in range(2400)
    ]
    recs_df = recommendations.track_recommendations(
        table(spark, "plays", plays), table(spark, "tracks", tracks)
    )
    assert [
        1000 <= track_id < 1200
        for (track_id,) in rows(recs_df.filter("user_id = 1"), "track_id")
    ] == [True] * 10
