"""Data quality checks and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators import quality
from playmetrics.plans import ingest
from playmetrics.sources.parquet_files import read_with_inferred_schema, read_tables
from playmetrics.sources.warehouse import open_warehouse

_STAR_INPUT_TABLES = ("plays", "tracks", "listeners", "platforms", "calendar_days")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 13 data quality checks that gate a load.

    The ``validate`` command runs the same checks on a CSV batch and exits non-zero if any fails.
    """
    plays = read_with_inferred_schema(spark, data_dir, "plays")
    return quality.quality_gate(
        plays, *read_tables(spark, data_dir, "tracks", "platforms")
    )


def dimension_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run checks the quality gate omits: unique dimension keys, user and date foreign keys, valid track durations."""
    return quality.dimension_checks(*read_tables(spark, data_dir, *_STAR_INPUT_TABLES))


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every orphaned foreign key and duplicate track ID, with the plays it affects."""
    return quality.star_integrity_audit(
        *read_tables(spark, data_dir, *_STAR_INPUT_TABLES)
    )


def quarantine_plays(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write accepted and quarantined plays to separate tables, and return the latter with their rule violations."""
    tables = read_tables(spark, data_dir, "plays", "tracks", "platforms")
    return ingest.quarantine_plays(*tables, open_warehouse(spark, target))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report play arrival lag in days, which shows how long late data keeps changing daily metrics."""
    return quality.arrival_delays(
        *read_tables(spark, data_dir, "plays", "calendar_days")
    )
