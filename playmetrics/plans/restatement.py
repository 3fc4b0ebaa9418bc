"""Propagate catalog changes to the stored enriched fact table and the discovery mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.operators.joins import broadcast_if_small, join_dimension
from playmetrics.operators.staging import enrich_streams
from playmetrics.plans.incremental import initialize_track_dimension, upsert_tracks
from playmetrics.plans.marts import (
    ENRICHED_FACT,
    rebuild_discovery_mart,
    rebuild_enriched_fact,
)
from playmetrics.schemas import DIM_TRACK
from playmetrics.session import materialized
from playmetrics.sources.warehouse import Warehouse


def initialize_marts(
    staged_plays: DataFrame, tracks: DataFrame, warehouse: Warehouse
) -> None:
    """Write the track dimension, enriched fact table and discovery mart as the baseline for a restatement."""
    initialize_track_dimension(warehouse, tracks)
    rebuild_discovery_mart(
        rebuild_enriched_fact(staged_plays, tracks, warehouse), warehouse
    )


def restate_marts(
    staged_plays: DataFrame, updates: DataFrame, warehouse: Warehouse
) -> None:
    """Merge ``updates`` into the track dimension, and restate the fact table and mart to match a full rebuild.

    Only date partitions with plays of an updated track are rewritten; their other rows are copied unchanged.
    Plays of updated tracks are re-enriched from ``staged_plays``, because the join fans out each play to one row per
    matching catalog row and an update changes that count. Every step is idempotent and safe to retry after a failure.
    """
    upsert_tracks(warehouse, updates)
    updated_ids = updates.select("track_id").distinct()
    affected_plays = join_dimension(staged_plays, updated_ids, "track_id", "left_semi")
    with materialized(
        affected_plays.select(F.col("listen_date").alias("day")).distinct()
    ) as affected_dates:
        join_condition = F.col("listen_date").eqNullSafe(F.col("day"))
        existing = warehouse.table(ENRICHED_FACT).join(
            broadcast_if_small(affected_dates), join_condition, "left_semi"
        )
        restated = enrich_streams(affected_plays, warehouse.table(DIM_TRACK.name))
        unchanged = join_dimension(existing, updated_ids, "track_id", "left_anti")
        warehouse.replace_partitions(ENRICHED_FACT, restated.unionByName(unchanged))
    rebuild_discovery_mart(warehouse.table(ENRICHED_FACT), warehouse)


def completion_by_source(enriched: DataFrame) -> DataFrame:
    """Aggregate catalog-dependent metrics by discovery source, for comparison before and after a restatement."""
    return enriched.groupBy("stream_source").agg(
        F.count("*").alias("streams"),
        F.count_if(F.isnull("completion_ratio")).alias("unrated_streams"),
        F.count_if("is_engaged_stream").alias("engaged_streams"),
        (100 * F.avg("completion_ratio")).alias("avg_completion_pct"),
    )
