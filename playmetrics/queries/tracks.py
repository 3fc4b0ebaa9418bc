"""Queries for track metrics, artist rankings and catalog changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators import co_listening, sketches, track_changes, tracks
from playmetrics.plans import incremental
from playmetrics.schemas import DIM_TRACK
from playmetrics.sources.parquet_files import read_table, read_tables
from playmetrics.sources.warehouse import open_warehouse


def track_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly play counts and a running total for each track."""
    return tracks.track_monthly_trend(
        *read_tables(spark, data_dir, "plays", "calendar_days")
    )


def track_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for each played track, flagging high skip rates in the top decile by volume."""
    return tracks.track_scorecard(read_table(spark, data_dir, "plays"))


def artist_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists in each genre by engaged plays."""
    return tracks.artist_leaderboard(*read_tables(spark, data_dir, "plays", "tracks"))


def weekly_country_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top ten tracks per country with their previous week's rank."""
    return tracks.weekly_country_charts(
        *read_tables(spark, data_dir, "plays", "listeners")
    )


def catalog_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each month's plays are among the top tracks."""
    return tracks.catalog_concentration(
        *read_tables(spark, data_dir, "plays", "calendar_days")
    )


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracks with at least 1% of a month's plays (heavy hitters), with approximate counts."""
    return sketches.approx_heavy_tracks(
        *read_tables(spark, data_dir, "plays", "calendar_days")
    )


def co_listened_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each track, return the ten tracks most often played by the same user on the same day."""
    return co_listening.co_listened_tracks(read_table(spark, data_dir, "plays"))


def frontline_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly growth in plays, split between new releases and the back catalog."""
    return track_changes.frontline_growth(
        *read_tables(spark, data_dir, "plays", "tracks", "calendar_days")
    )


def frontline_as_of_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly plays by each track's release type as of the play date."""
    tables = read_tables(
        spark, data_dir, "plays", "tracks", "track_updates", "calendar_days"
    )
    return track_changes.frontline_as_of_play(*tables)


def track_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each track with its effective date range (SCD Type 2)."""
    return track_changes.track_history(
        *read_tables(spark, data_dir, "tracks", "track_updates")
    )


def upsert_tracks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Initialize the track dimension and merge inserts, updates and deletes into it."""
    warehouse = open_warehouse(spark, target)
    incremental.initialize_track_dimension(
        warehouse, read_table(spark, data_dir, "tracks")
    )
    incremental.upsert_tracks(warehouse, read_table(spark, data_dir, "track_updates"))
    return warehouse.table(DIM_TRACK.name)
