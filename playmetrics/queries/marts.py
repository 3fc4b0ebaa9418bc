"""Queries for staging, the enriched fact table and discovery source metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators import calendar, discovery, quality, sketches, staging
from playmetrics.operators.grouping import union_with_label
from playmetrics.plans import conformed, marts, restatement
from playmetrics.schemas import DIM_TIME
from playmetrics.session import requires_shuffle, materialize, create_small_dataframe
from playmetrics.sources.parquet_files import read_table, read_tables, register_star
from playmetrics.sources.warehouse import open_warehouse


def _build_enriched_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.enrich_streams(
        stage_streams(spark, data_dir), stage_tracks(spark, data_dir)
    )


def stage_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays with a valid duration, cast to the staging types."""
    return staging.stage_streams(read_table(spark, data_dir, "plays"))


def stage_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track catalog, cast to the staging types."""
    return staging.stage_tracks(read_table(spark, data_dir, "tracks"))


def enrich_streams(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the staging views and write all staged plays with completion and engagement columns."""
    warehouse = open_warehouse(spark, target, "marts")
    return marts.rebuild_enriched_fact(
        *marts.publish_staging(register_star(spark, data_dir), warehouse), warehouse
    )


def discovery_mart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write skip, engagement, completion and like rates by discovery source."""
    return marts.rebuild_discovery_mart(
        _build_enriched_streams(spark, data_dir), open_warehouse(spark, target)
    )


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight data tests on the enriched fact table and discovery mart, and report their failures."""
    enriched = _build_enriched_streams(spark, data_dir).drop(
        "platform_id", "listen_date", "listen_hour", "is_subscriber"
    )
    if requires_shuffle(enriched):
        enriched = materialize(enriched)
    return quality.model_tests(
        enriched,
        stage_tracks(spark, data_dir),
        materialize(discovery.discovery_mart(enriched)),
    )


def build_marts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and test all four models in order, skipping the mart if the fact table fails.

    The ``build`` command does the same with named source and target namespaces, and exits non-zero if a test fails.
    """
    results = marts.build_marts(
        register_star(spark, data_dir), open_warehouse(spark, target, "marts")
    )
    return create_small_dataframe(spark, results, marts.BUILD_REPORT)


def restate_marts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the enriched fact table and mart, apply catalog updates, and return before and after metrics."""
    warehouse = open_warehouse(spark, target)
    staged = stage_streams(spark, data_dir)
    restatement.initialize_marts(staged, stage_tracks(spark, data_dir), warehouse)
    before = warehouse.table(marts.ENRICHED_FACT)
    restatement.restate_marts(
        staged, read_table(spark, data_dir, "track_updates"), warehouse
    )
    snapshots = {"before": before, "after": warehouse.table(marts.ENRICHED_FACT)}
    return union_with_label(
        "phase",
        {
            phase: restatement.completion_by_source(fact)
            for phase, fact in snapshots.items()
        },
    )


def conform_star_schema(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a star schema whose joins never drop or duplicate plays; count dimension members and plays by origin."""
    warehouse = open_warehouse(spark, target)
    sources = {
        dim.input_name: read_table(spark, data_dir, dim.input_name)
        for dim in conformed.DIMENSIONS
    }
    conformed.publish_conformed_star(
        read_table(spark, data_dir, "plays"), sources, warehouse
    )
    return conformed.summarize_origins(warehouse)


def build_calendar(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the calendar dimension for every year with at least one play."""
    calendar_df = calendar.build_calendar(read_table(spark, data_dir, "plays"))
    return open_warehouse(spark, target).materialize_table(DIM_TIME.name, calendar_df)


def weekly_discovery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discovery mart's measures by week."""
    return discovery.weekly_discovery_kpis(_build_enriched_streams(spark, data_dir))


def discovery_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-day replay rate of newly discovered tracks, by discovery source."""
    return discovery.discovery_replay(
        *read_tables(spark, data_dir, "plays", "calendar_days")
    )


def algorithmic_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the increase in each track's skip rate when it is served by the recommender."""
    return discovery.algorithmic_mismatch(read_table(spark, data_dir, "plays"))


def approx_listen_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of listen duration in seconds, by discovery source."""
    return sketches.approx_listen_quantiles(read_table(spark, data_dir, "plays"))
