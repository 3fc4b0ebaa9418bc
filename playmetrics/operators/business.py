"""Standard business metrics by source, genre, release type, hour and tier.

These operators use only the ten base play columns, so they accept raw or enriched plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.functions.measures import (
    like_rate_pct,
    ratio,
    round_half_up,
    share_pct,
    skip_rate_pct,
)
from playmetrics.functions.plays import release_type
from playmetrics.operators.joins import select_with_unit_count, join_preaggregated


def discovery_efficiency(plays: DataFrame) -> DataFrame:
    """Compute skip and like rates per discovery source, highest skip rate first, to evaluate the recommender."""
    return (
        plays.groupBy("stream_source")
        .agg(F.count("*").alias("streams"), skip_rate_pct(1), like_rate_pct(2))
        .orderBy(F.desc("skip_rate_pct"), "stream_source")
    )


def genre_quality(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute play count, skip rate and mean completion per genre. Completion is not capped at 100%."""
    duration = F.col("listen_duration_sec")
    duration_cols = duration.isNotNull().cast("int").alias("timed"), duration.cast(
        "double"
    ).alias("seconds")
    joined = join_preaggregated(
        select_with_unit_count(plays, "track_id", "is_skipped", *duration_cols),
        tracks.select("track_id", "main_genre", "total_duration_sec"),
        totals=["streams", "timed", "seconds"],
    )
    completion = ratio(
        F.sum(F.try_divide("seconds", "total_duration_sec")),
        F.sum(F.when(F.col("total_duration_sec") != 0, F.col("timed"))),
    )
    return (
        joined.groupBy("main_genre")
        .agg(
            F.sum("streams").alias("streams"),
            skip_rate_pct(1, weight="streams"),
            round_half_up(completion * 100, 1).alias("avg_completion_pct"),
        )
        .orderBy(F.desc("streams"), "main_genre")
    )


def genre_rank_shift(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute how many positions each genre gains when ranked by completion instead of play count."""
    ranked = genre_quality(plays, tracks).select(
        "main_genre",
        "streams",
        "avg_completion_pct",
        F.rank()
        .over(Window.orderBy(F.desc("streams")))
        .cast("bigint")
        .alias("volume_rank"),
        F.rank()
        .over(Window.orderBy(F.desc("avg_completion_pct")))
        .cast("bigint")
        .alias("completion_rank"),
    )
    return ranked.withColumn(
        "rank_shift", F.col("volume_rank") - F.col("completion_rank")
    )


def frontline_vs_catalog(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compare play count, share and skip rate for new releases and the back catalog, excluding unmatched tracks."""
    return (
        join_preaggregated(
            select_with_unit_count(plays, "track_id", "is_skipped"),
            tracks.select("track_id", "is_frontline"),
        )
        .groupBy(release_type().alias("release_type"))
        .agg(F.sum("streams").alias("streams"), skip_rate_pct(1, weight="streams"))
        .select(
            "release_type",
            "streams",
            share_pct("streams", places=1).alias("share_pct"),
            "skip_rate_pct",
        )
        .orderBy(F.desc("streams"), "release_type")
    )


def circadian(plays: DataFrame) -> DataFrame:
    """Compute play count and skip rate by hour of day, omitting hours with no plays."""
    return (
        plays.groupBy("listen_hour")
        .agg(F.count("*").alias("streams"), skip_rate_pct(1))
        .orderBy("listen_hour")
    )


def subscriber_vs_free(plays: DataFrame) -> DataFrame:
    """Compare play counts and skip rates for subscribers and free users. Users seen in both tiers count in both."""
    user_count = F.count_distinct("user_id")
    stream_count = F.count("*")
    return plays.groupBy("is_subscriber").agg(
        user_count.alias("users"),
        stream_count.alias("streams"),
        ratio(stream_count, user_count, 1).alias("streams_per_user"),
        skip_rate_pct(1),
    )
