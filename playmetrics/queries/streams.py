"""Streaming jobs that process all available input, then stop. Reusing a ``target`` resumes from its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.plans.marts import DISCOVERY_MART
from playmetrics.sources.parquet_files import read_table, read_tables, stream_table
from playmetrics.sources.warehouse import open_warehouse
from playmetrics.streaming import active_users, alerts, ingest, monitors


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest new CSV lines into the fact and quarantine tables, and return per-file row counts for both."""
    warehouse = open_warehouse(spark, target)
    ingest.start_line_ingest(
        stream_table(spark, data_dir, "play_lines"), warehouse
    ).awaitTermination()
    return ingest.summarize_ingest(warehouse)


def stream_discovery_mart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update the discovery mart with new plays."""
    warehouse = open_warehouse(spark, target)
    plays = stream_table(spark, data_dir, "plays")
    monitors.start_discovery_mart(
        plays, read_table(spark, data_dir, "tracks"), warehouse
    ).awaitTermination()
    return warehouse.table(DISCOVERY_MART)


def stream_hourly_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update play counts and listening time by hour and platform."""
    warehouse = open_warehouse(spark, target)
    plays = stream_table(spark, data_dir, "plays")
    monitors.start_hourly_load(plays, warehouse).awaitTermination()
    return warehouse.table(monitors.HOURLY_LOAD)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update the data quality status for each arrival date."""
    warehouse = open_warehouse(spark, target)
    plays = stream_table(spark, data_dir, "plays")
    dimensions = read_tables(spark, data_dir, "tracks", "platforms")
    monitors.start_quality_monitor(plays, *dimensions, warehouse).awaitTermination()
    return warehouse.table(monitors.ARRIVAL_QUALITY)


def stream_daily_active_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update exact daily counts of active and first-time users."""
    warehouse = open_warehouse(spark, target)
    plays = stream_table(spark, data_dir, "plays")
    active_users.start_daily_active_users(plays, warehouse).awaitTermination()
    return warehouse.table(active_users.DAILY_ACTIVE_USERS)


def stream_breakout_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Create, update and retract alerts for tracks that spike above their trailing four-week baseline."""
    warehouse = open_warehouse(spark, target)
    plays = stream_table(spark, data_dir, "plays")
    alerts.start_breakout_alerts(
        plays, read_table(spark, data_dir, "calendar_days"), warehouse
    ).awaitTermination()
    return warehouse.table(alerts.BREAKOUT_ALERTS).drop("month_start")
