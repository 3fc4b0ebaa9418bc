"""The dashboard's breakdowns, slices and drill-downs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from playmetrics.models import skip_segments
from playmetrics.operators import engagement, insights
from playmetrics.operators.joins import with_attributes
from playmetrics.plans.dashboard import refresh_dashboard
from playmetrics.schemas import PLAY_FIELDS
from playmetrics.sources.parquet_files import read_tables
from playmetrics.sources.warehouse import open_warehouse

# Saved slicer settings: summer plays of two genres in the three largest markets.
SUMMER_DATE_RANGE = (dt.date(2025, 6, 1), dt.date(2025, 8, 31))
SUMMER_SLICERS = {"country": ("US", "BR", "DE"), "main_genre": ("Dance", "Jazz")}


def _read_plays_with_attributes(
    spark: SparkSession, data_dir: str, attributes: tuple[str, ...]
) -> DataFrame:
    plays, *dimensions = read_tables(spark, data_dir, "plays", "tracks", "listeners")
    return with_attributes(plays, attributes, *dimensions)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish all dashboard datasets together, for every combination of the country and genre slicers."""
    tables = read_tables(
        spark, data_dir, "plays", "tracks", "listeners", "platforms", "calendar_days"
    )
    return refresh_dashboard(*tables, open_warehouse(spark, target))


def slice_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter plays by the saved date, country and genre slicers."""
    plays, *dimensions = read_tables(spark, data_dir, "plays", "tracks", "listeners")
    return engagement.slice_streams(
        plays.select(*PLAY_FIELDS), dimensions, SUMMER_SLICERS, SUMMER_DATE_RANGE
    )


def engagement_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate play volume, skips and likes by genre, service and source."""
    plays, *dimensions = read_tables(spark, data_dir, "plays", "tracks", "platforms")
    return engagement.engagement_breakdown(
        plays, dimensions, ["main_genre", "service_name", "stream_source"]
    )


def country_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and active users by country."""
    return engagement.country_breakdown(
        *read_tables(spark, data_dir, "plays", "listeners")
    )


def engagement_cube(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the engagement measures for every combination of month, country and genre."""
    cube = engagement.engagement_cube(
        *read_tables(spark, data_dir, "plays", "tracks", "listeners", "calendar_days")
    )
    return open_warehouse(spark, target).materialize_table("engagement_cube", cube)


def key_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribute values with the highest lift in skip or like rate."""
    return insights.key_influencers(
        _read_plays_with_attributes(spark, data_dir, insights.INFLUENCE_FACTORS)
    )


def decomposition_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down plays by source, genre and country, with each node's share of its parent."""
    return insights.decomposition_tree(
        _read_plays_with_attributes(spark, data_dir, insights.DRILL_PATH)
    )


def decomposition_best_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatically drill down into the segment with the highest skip rate."""
    return insights.decomposition_best_path(
        _read_plays_with_attributes(spark, data_dir, insights.SEGMENT_FACTORS)
    )


def skip_top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a few interpretable, disjoint segments with unusually high skip rates, validated on held-out listeners."""
    return skip_segments.skip_top_segments(
        _read_plays_with_attributes(spark, data_dir, insights.SEGMENT_FACTORS)
    )
