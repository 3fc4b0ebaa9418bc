"""Recommend unheard tracks that are popular among listeners with the same preferred genre.

A ``chart`` ranks all tracks played by a group of listeners and is split into bounded-size array chunks, keyed
by ``shelf``. Each listener is joined only to as many chunks as their history could require, so the work scales
with the number of plays rather than listeners times tracks. The chunk size does not affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.operators.joins import SkewSafeJoiner, join_dimension
from playmetrics.session import materialize

SHELF_SIZE = 1000
# Tracks tied on listener count are hashed into this many buckets, which are ranked separately.
TIE_BREAK_BUCKETS = 256


def _preferred_genres(user_tracks: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return each user's ``taste``: the genre most overrepresented in their tracks relative to its overall share."""
    genres = tracks.groupBy("track_id").agg(F.min("main_genre").alias("taste"))
    user_genre_counts = materialize(
        join_dimension(user_tracks, genres, "track_id")
        .fillna("", "taste")
        .groupBy("user_id", "taste")
        .count()
    )
    totals = user_genre_counts.groupBy("taste").agg(F.sum("count").alias("total"))
    shares = totals.select(
        "taste",
        (F.col("total") / F.sum("total").over(Window.partitionBy())).alias("share"),
    )
    share = F.col("share")
    # The smoothing constant keeps a single track of a rare genre from outweighing a real preference.
    affinity = (F.col("count") - F.col("tracks_heard") * share) / F.sqrt(share + 0.05)
    return (
        join_dimension(user_genre_counts, shares, "taste", "inner")
        .withColumn("tracks_heard", F.sum("count").over(Window.partitionBy("user_id")))
        .groupBy("user_id", "tracks_heard")
        .agg(F.max(F.struct(affinity, "taste"))["taste"].alias("taste"))
    )


def _chart_join_key(value: Column | str) -> Column:
    """Build a composite join key from a numeric value and ``chart``."""
    return F.concat_ws(":", value, "chart")


def _rank_by_popularity(user_tracks: DataFrame) -> DataFrame:
    """Rank tracks per ``chart`` from 0 by descending listener count, without sorting a whole chart in one task."""
    bucket = F.col("count") * TIE_BREAK_BUCKETS + F.pmod(
        F.xxhash64("track_id"), F.lit(TIE_BREAK_BUCKETS)
    )
    tracks = materialize(
        user_tracks.groupBy("chart", "track_id")
        .count()
        .select("chart", "track_id", bucket.alias("lot"))
    )
    offset = F.sum("count").over(
        Window.partitionBy("chart").orderBy(F.desc("lot"))
    ) - F.col("count")
    offsets = (
        tracks.groupBy("chart", "lot")
        .count()
        .select(_chart_join_key("lot").alias("tie"), offset.alias("offset"))
    )
    position = (
        F.col("offset")
        + F.row_number().over(Window.partitionBy("tie").orderBy("track_id"))
        - 1
    )
    with_offsets = join_dimension(
        tracks.withColumn("tie", _chart_join_key("lot")), offsets, "tie", "inner"
    )
    return with_offsets.select("chart", "track_id", position.alias("position"))


def _top_unheard_tracks(user_tracks: DataFrame, users: DataFrame, k: int) -> DataFrame:
    """Add ``picks`` to ``users``: the top ``k`` tracks in their ``chart`` that they have not heard.

    ``user_tracks`` assigns each listener's tracks to a chart. The picks are always in its top ``tracks_heard + k``.
    """
    ranked = materialize(
        _rank_by_popularity(user_tracks).withColumn(
            "shelf_no", F.floor(F.col("position") / SHELF_SIZE)
        )
    )
    chunks = ranked.groupBy(_chart_join_key("shelf_no").alias("shelf")).agg(
        F.sort_array(F.collect_list(F.struct("position", "track_id")))[
            "track_id"
        ].alias("stock")
    )
    join_key = _chart_join_key("track_id").alias("entry")
    heard_by_chunk = (
        join_dimension(
            user_tracks.select("user_id", "track_id", join_key),
            ranked.select(join_key, "shelf_no"),
            "entry",
            "inner",
        )
        .groupBy("user_id", "shelf_no")
        .agg(F.collect_list("track_id").alias("known"))
    )
    heard_ids = F.coalesce("known", F.array())
    last_chunk = F.floor((F.col("tracks_heard") + k - 1) / SHELF_SIZE)
    user_chunks = users.withColumn(
        "shelf_no", F.explode(F.sequence(F.lit(0), last_chunk))
    )
    user_chunks = user_chunks.withColumn("shelf", _chart_join_key("shelf_no"))
    candidates = F.slice(
        F.array_except(F.slice("stock", 1, F.size(heard_ids) + k), heard_ids), 1, k
    ).alias("picks")
    sorted_candidates = F.flatten(
        F.sort_array(F.collect_list(F.struct("shelf_no", "picks")))["picks"]
    )
    return (
        SkewSafeJoiner(user_chunks)
        .join(
            user_chunks.join(heard_by_chunk, ["user_id", "shelf_no"], "left"),
            chunks,
            "shelf",
            "inner",
        )
        .select(*users.columns, "shelf_no", candidates)
        .groupBy(users.columns)
        .agg(F.slice(sorted_candidates, 1, k).alias("picks"))
    )


def track_recommendations(
    plays: DataFrame, tracks: DataFrame, k: int = 10
) -> DataFrame:
    """Recommend each user in ``plays`` up to ``k`` played tracks that they have not heard, ranked best first.

    Tracks come from the chart for the user's preferred genre, falling back to the overall chart if it has too few.
    """
    user_tracks = materialize(plays.select("user_id", "track_id").dropna().distinct())
    users = materialize(
        _preferred_genres(user_tracks, tracks).withColumnRenamed("taste", "chart")
    )
    with_charts = materialize(
        join_dimension(
            user_tracks, users.select("user_id", "chart"), "user_id", "inner"
        )
    )
    top_tracks = materialize(_top_unheard_tracks(with_charts, users, k))

    fallback_users = top_tracks.filter(F.size("picks") < k).drop("picks")
    if not fallback_users.isEmpty():
        fallback_tracks = _top_unheard_tracks(
            user_tracks.withColumn("chart", F.lit("")),
            fallback_users.withColumn("chart", F.lit("")),
            k,
        )
        merged_ids = F.array_distinct(F.concat("picks", F.coalesce("more", F.array())))
        top_tracks = top_tracks.join(
            fallback_tracks.select("user_id", F.col("picks").alias("more")),
            "user_id",
            "left",
        )
        top_tracks = top_tracks.withColumn("picks", F.slice(merged_ids, 1, k))
    exploded = top_tracks.select(
        "user_id", F.posexplode("picks").alias("place", "track_id")
    )
    return exploded.select(
        "user_id", (F.col("place") + 1).cast("bigint").alias("pick_rank"), "track_id"
    )
