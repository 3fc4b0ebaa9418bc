"""Listener-level behavior and lifecycle queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators import listeners
from playmetrics.sources.parquet_files import read_table, read_tables


def listener_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's play volume, listening habits, top genre and best notification hour."""
    return listeners.listener_profiles(*read_tables(spark, data_dir, "plays", "tracks"))


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's plays by consecutive listening hours."""
    return listeners.listening_sessions(read_table(spark, data_dir, "plays"))


def subscription_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each user's history of free and paid periods from their plays."""
    return listeners.subscription_spells(read_table(spark, data_dir, "plays"))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion funnel from sign-up to free listening to subscription, by country."""
    return listeners.conversion_funnel(
        *read_tables(spark, data_dir, "plays", "listeners", "calendar_days")
    )


def listener_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listener survival, segmented by skip rate in their first four weeks."""
    return listeners.listener_survival(
        *read_tables(spark, data_dir, "plays", "calendar_days")
    )
