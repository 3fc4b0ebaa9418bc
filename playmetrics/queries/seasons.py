"""Seasonality and peak usage queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators import seasons
from playmetrics.sources.parquet_files import read_table, read_tables


def seasonal_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's lift in daily play volume over the median month."""
    return seasons.seasonal_lift(
        *read_tables(spark, data_dir, "plays", "calendar_days")
    )


def weekend_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average daily plays on weekends and weekdays, by month."""
    return seasons.weekend_lift(*read_tables(spark, data_dir, "plays", "calendar_days"))


def streams_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by day, week and month."""
    return seasons.streams_over_time(read_table(spark, data_dir, "plays"))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest hours overall and in each country."""
    return seasons.peak_hours(*read_tables(spark, data_dir, "plays", "listeners"))


def capacity_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, 95th-percentile and peak hourly load by platform and month."""
    return seasons.capacity_peaks(
        *read_tables(spark, data_dir, "plays", "platforms", "calendar_days")
    )
