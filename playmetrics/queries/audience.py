"""Audience size, growth, retention and revenue queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators import audience, revenue, sketches
from playmetrics.sources.parquet_files import read_table, read_tables
from playmetrics.sources.warehouse import open_warehouse


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs: active users, revenue per thousand active users, and retention."""
    return revenue.kpi_summary(*read_tables(spark, data_dir, "plays", "listeners"))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact active user counts by month and platform, with distinct-count subtotals."""
    return audience.active_users_with_subtotals(
        *read_tables(spark, data_dir, "plays", "calendar_days")
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write daily user sketches and use them to estimate daily, weekly, monthly and total active users."""
    daily_sketches = sketches.daily_user_sketches(read_table(spark, data_dir, "plays"))
    return sketches.approx_active_users(
        open_warehouse(spark, target).materialize_table(
            "daily_user_sketches", daily_sketches
        )
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact rolling 1-, 7- and 28-day active user counts and stickiness for each date."""
    return audience.rolling_active_users(
        *read_tables(spark, data_dir, "plays", "calendar_days")
    )


def mau_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly active users and month-over-month growth."""
    return audience.mau_growth(*read_tables(spark, data_dir, "plays", "calendar_days"))


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned users by month."""
    return audience.growth_accounting(
        *read_tables(spark, data_dir, "plays", "calendar_days")
    )


def premium_free_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mix of premium and free users by month."""
    return audience.premium_free_mix(
        *read_tables(spark, data_dir, "plays", "calendar_days")
    )


def retention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of registered users with at least one play, by country."""
    return audience.retention_rate(
        *read_tables(spark, data_dir, "plays", "listeners"), by=["country"]
    )


def retention_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly active users with cumulative sign-ups at month end."""
    return audience.retention_trend(
        *read_tables(spark, data_dir, "plays", "listeners", "calendar_days")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for each sign-up month cohort."""
    return audience.cohort_retention(
        *read_tables(spark, data_dir, "plays", "listeners", "calendar_days")
    )


def platform_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listener overlap for each pair of services."""
    return audience.platform_overlap(
        *read_tables(spark, data_dir, "plays", "platforms")
    )


def rpm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per thousand active users by month and subscription tier."""
    return revenue.monthly_rpm(*read_tables(spark, data_dir, "plays", "calendar_days"))


def monthly_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly gross and net revenue, clawbacks, subscriber revenue and year-to-date totals."""
    return revenue.monthly_financials(
        *read_tables(spark, data_dir, "plays", "calendar_days")
    )
