"""Standard business reports, chart datasets and follow-up analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators import breakouts, business, charts, play_lines, seasons
from playmetrics.plans import reports
from playmetrics.session import create_scratch_dir
from playmetrics.sources.parquet_files import read_table, read_tables, register_star
from playmetrics.sources.warehouse import open_warehouse


def discovery_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skip and like rates by discovery source, for evaluating the recommender."""
    return business.discovery_efficiency(read_table(spark, data_dir, "plays"))


def genre_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play volume, skip rate and completion rate by genre."""
    return business.genre_quality(*read_tables(spark, data_dir, "plays", "tracks"))


def frontline_vs_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split of listening between new releases and the back catalog."""
    return business.frontline_vs_catalog(
        *read_tables(spark, data_dir, "plays", "tracks")
    )


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekday and weekend plays by month of year."""
    return seasons.seasonality(*read_tables(spark, data_dir, "plays", "calendar_days"))


def viral_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 track-months by lift over the track's monthly mean."""
    return breakouts.viral_breakouts(
        *read_tables(spark, data_dir, "plays", "tracks", "calendar_days")
    )


def circadian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play volume and skip rate by hour of day."""
    return business.circadian(read_table(spark, data_dir, "plays"))


def subscriber_vs_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare play volume and skip rate between subscribers and free users."""
    return business.subscriber_vs_free(read_table(spark, data_dir, "plays"))


def business_questions_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the seven business reports as tables and return their row and play counts."""
    return reports.publish_business_answers(
        register_star(spark, data_dir), open_warehouse(spark, target, "reports")
    )


def chart_datasets(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the report's four chart datasets."""
    return reports.publish_charts(
        *read_tables(spark, data_dir, "plays", "tracks"),
        target or create_scratch_dir(spark),
    )


def charts_from_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the report's four chart datasets directly from raw input files, regardless of column order."""
    lines, tracks = read_tables(spark, data_dir, "play_lines", "tracks")
    charts_df = reports.publish_charts_from_text(
        play_lines.parse_plays_by_header(lines),
        tracks,
        target or create_scratch_dir(spark),
    )
    return charts_df.drop("highlighted")


def skip_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded skip rate by source, flagging high rates."""
    return charts.skip_rate_by_source(read_table(spark, data_dir, "plays"))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by month of year, including dates missing from the calendar dimension."""
    return charts.monthly_volume(read_table(spark, data_dir, "plays"))


def frontline_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded new release and back catalog shares, excluding tracks with an unknown frontline flag."""
    return charts.frontline_share(*read_tables(spark, data_dir, "plays", "tracks"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the dataset's size and its overall and algorithmic skip rates."""
    return charts.dataset_summary(read_table(spark, data_dir, "plays"))


def genre_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genre's rank by completion rate with its rank by play volume."""
    return business.genre_rank_shift(*read_tables(spark, data_dir, "plays", "tracks"))


def breakouts_vs_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 track-months by lift over the track's monthly median."""
    return breakouts.breakouts_vs_median(
        *read_tables(spark, data_dir, "plays", "tracks", "calendar_days")
    )
