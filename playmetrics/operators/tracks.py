"""Track and artist performance: trends, scorecards, charts and catalog concentration.

The catalog grows with play volume, so nothing here sorts all tracks in a single task. Global ranks come
from a histogram of play counts, which has fewer than sqrt(2 * plays) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.functions.dates import month_start, week_start
from playmetrics.functions.measures import (
    like_rate_pct,
    or_zero,
    percent,
    ratio,
    skip_rate_pct,
)
from playmetrics.functions.plays import is_engaged_stream
from playmetrics.operators.calendar import calendar_months, join_calendar
from playmetrics.operators.charts import HIGH_SKIP_PCT
from playmetrics.operators.grouping import (
    cross_join_values,
    count_streams_by,
    top_per_group,
)
from playmetrics.operators.joins import join_dimension, with_attributes
from playmetrics.session import materialize


def _play_count_histogram(per_track: DataFrame, *by: str) -> DataFrame:
    """For each play count, count the ``tracks`` with that value, the ``tracks_above`` it and ``all_tracks``."""
    group_window = Window.partitionBy(*by)
    return (
        per_track.groupBy(*by, "streams")
        .agg(F.count("*").alias("tracks"))
        .withColumn(
            "tracks_above",
            F.sum("tracks").over(group_window.orderBy(F.desc("streams")))
            - F.col("tracks"),
        )
        .withColumn("all_tracks", F.sum("tracks").over(group_window))
    )


def _monthly_track_plays(plays: DataFrame, calendar: DataFrame) -> DataFrame:
    return count_streams_by(
        join_calendar(plays.dropna(subset="track_id"), calendar),
        "track_id",
        month_start(),
    )


def track_monthly_trend(plays: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return monthly and cumulative plays per track from its first played month, including months with no plays."""
    trends = (
        _monthly_track_plays(plays, calendar)
        .groupBy("track_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("month_start", "streams"))
            ).alias("curve")
        )
    )
    cumulative_window = Window.partitionBy("track_id").orderBy("month_start")
    return (
        cross_join_values(trends, calendar_months(calendar))
        .select(
            "track_id",
            "month_start",
            or_zero(F.col("curve")[F.col("month_start")]).alias("streams"),
        )
        .withColumn("cumulative_streams", F.sum("streams").over(cumulative_window))
        .filter(F.col("cumulative_streams") > 0)
    )


def track_scorecard(
    plays: DataFrame, top_pct: int = 10, high_skip_pct: float = HIGH_SKIP_PCT
) -> DataFrame:
    """Compute each played track's volume, reach, rates and rank, flagging top tracks with a high skip rate."""
    distinct_users = F.count_distinct("user_id").alias("users")
    per_track = materialize(
        plays.dropna(subset="track_id")
        .groupBy("track_id")
        .agg(
            F.count("*").alias("streams"),
            distinct_users,
            skip_rate_pct(),
            like_rate_pct(),
        )
    )
    rank = F.col("tracks_above") + 1
    is_flagged = (rank * 100 <= F.col("all_tracks") * top_pct) & (
        F.col("skip_rate_pct") >= high_skip_pct
    )
    return join_dimension(
        per_track, _play_count_histogram(per_track), "streams", "inner"
    ).select(
        *per_track.columns,
        rank.alias("volume_rank"),
        is_flagged.eqNullSafe(True).alias("high_volume_high_skip"),
    )


def catalog_concentration(plays: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute the monthly share of the top 1% of tracks, the tracks needed for 80% of plays, and the Gini index."""
    play_count, track_count, tracks_above, total_tracks = map(
        F.col, ("streams", "tracks", "tracks_above", "all_tracks")
    )
    month_window = Window.partitionBy("month_start")
    histogram = _play_count_histogram(
        _monthly_track_plays(plays, calendar), "month_start"
    ).withColumns(
        {
            "streams_above": F.sum(play_count * track_count).over(
                month_window.orderBy(F.desc("streams"))
            )
            - play_count * track_count,
            "all_streams": F.sum(play_count * track_count).over(month_window),
        }
    )

    def clamp_to_bucket_size(tracks_needed):
        """Clamp ``tracks_needed`` between zero and the number of tracks in the histogram bucket."""
        return F.least(track_count, F.greatest(tracks_needed, F.lit(0)))

    tracks_in_top = clamp_to_bucket_size(F.ceil(total_tracks / 100) - tracks_above)
    tracks_for_80 = clamp_to_bucket_size(
        F.ceil(
            (4 * F.col("all_streams") - 5 * F.col("streams_above")) / (5 * play_count)
        )
    )
    # Over all pairs, a track's plays are added once per track below it and subtracted once per track above.
    pairwise_diffs = (play_count * track_count).cast("decimal(19,0)") * (
        total_tracks - 2 * tracks_above - track_count
    )
    total_streams = F.sum(play_count * track_count)
    return histogram.groupBy("month_start").agg(
        F.sum(track_count).alias("played_tracks"),
        total_streams.alias("streams"),
        percent(F.sum(tracks_in_top * play_count), total_streams).alias(
            "top_share_pct"
        ),
        F.sum(tracks_for_80).alias("tracks_for_80"),
        ratio(
            F.sum(pairwise_diffs), F.sum(track_count).cast("double") * total_streams
        ).alias("gini"),
    )


def artist_leaderboard(plays: DataFrame, tracks: DataFrame, k: int = 10) -> DataFrame:
    """Return each genre's top artists by engaged plays, for prioritizing editorial support."""
    track_artists = tracks.dropna(subset="artist_id").select(
        "track_id", "main_genre", "artist_id", "total_duration_sec"
    )
    play_facts = plays.select(
        "track_id", "user_id", "is_skipped", "listen_duration_sec"
    )
    per_artist = (
        join_dimension(play_facts, track_artists, "track_id", "inner")
        .groupBy("main_genre", "artist_id")
        .agg(
            F.count("*").alias("streams"),
            F.count_if(is_engaged_stream() & (F.col("total_duration_sec") > 0)).alias(
                "engaged_streams"
            ),
            F.count_distinct("user_id").alias("users"),
        )
    )
    top_artists = top_per_group(
        per_artist,
        ["main_genre"],
        [F.desc("engaged_streams"), "artist_id"],
        k,
        "artist_rank",
    )
    return top_artists.select(
        "main_genre", "artist_rank", "artist_id", "streams", "engaged_streams", "users"
    )


def weekly_country_charts(
    plays: DataFrame, listeners: DataFrame, k: int = 10
) -> DataFrame:
    """Return each country's weekly top tracks by unskipped plays, with their previous week's rank."""
    unskipped = plays.filter(~F.col("is_skipped")).dropna(
        subset=["track_id", "listen_date"]
    )
    weekly_counts = count_streams_by(
        with_attributes(unskipped, ["country"], listeners),
        "country",
        week_start(),
        "track_id",
    )
    track_window = Window.partitionBy("country", "track_id").orderBy("week_start")
    charted_last_week = F.lag("week_start").over(track_window) == F.date_sub(
        "week_start", 7
    )
    return top_per_group(
        weekly_counts,
        ["country", "week_start"],
        [F.desc("streams"), "track_id"],
        k,
        "chart_rank",
    ).select(
        "country",
        "week_start",
        "chart_rank",
        "track_id",
        "streams",
        F.when(charted_last_week, F.lag("chart_rank").over(track_window)).alias(
            "previous_rank"
        ),
    )
