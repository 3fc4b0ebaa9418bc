"""Streaming aggregations of plays: the discovery mart, hourly load and data quality.

The two jobs that join the catalog do so inside the micro-batch, where the join can detect hot track
keys and mitigate the skew. A stream-static join cannot do this.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmetrics.functions.measures import total_valid_duration
from playmetrics.functions.plays import has_valid_duration, has_valid_hour
from playmetrics.operators.discovery import discovery_rates, discovery_totals
from playmetrics.operators.quality import arrival_report, arrival_totals
from playmetrics.operators.staging import enrich_streams
from playmetrics.plans.incremental import Batch, merge_delivery
from playmetrics.plans.marts import DISCOVERY_MART
from playmetrics.session import create_small_dataframe
from playmetrics.sources.warehouse import Warehouse
from playmetrics.streaming.micro_batches import start_job

HOURLY_LOAD = "hourly_load"
ARRIVAL_QUALITY = "arrival_quality"

Transform = Callable[[DataFrame], DataFrame]


def _start_incremental_report(
    table: str,
    plays: DataFrame,
    key: str,
    aggregate: Transform,
    build_report: Transform,
    warehouse: Warehouse,
    every: str | None,
) -> StreamingQuery:
    """Merge each batch's ``aggregate`` into running totals per ``key``, then overwrite ``table`` with their report."""
    totals_table = f"{table}_totals"
    warehouse.create(
        table,
        build_report(
            aggregate(create_small_dataframe(warehouse.spark, [], plays.schema))
        ).schema,
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        merge_delivery(warehouse, totals_table, aggregate(batch_df), [key], batch)
        warehouse.replace(table, build_report(warehouse.table(totals_table)))

    return start_job(table, plays, warehouse, process_batch, every)


def start_discovery_mart(
    plays: DataFrame, tracks: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the discovery mart, enriching each play from the static ``tracks`` table."""
    staged = plays.filter(has_valid_duration()).select(
        "track_id", "stream_source", "listen_duration_sec", "is_skipped", "is_liked"
    )

    def aggregate(batch_df: DataFrame) -> DataFrame:
        return discovery_totals(enrich_streams(batch_df, tracks))

    return _start_incremental_report(
        DISCOVERY_MART,
        staged,
        "stream_source",
        aggregate,
        discovery_rates,
        warehouse,
        every,
    )


def start_quality_monitor(
    plays: DataFrame,
    tracks: DataFrame,
    platforms: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a quality status per arrival date, using the quality gate's row-level rules and skip-rate bounds."""
    staged = plays.drop("is_liked", "is_subscriber", "revenue")

    def aggregate(batch_df: DataFrame) -> DataFrame:
        return arrival_totals(batch_df, tracks, platforms)

    return _start_incremental_report(
        ARRIVAL_QUALITY,
        staged,
        "arrival_date",
        aggregate,
        arrival_report,
        warehouse,
        every,
    )


def start_hourly_load(
    plays: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain play counts and listening time per hour and platform.

    Spark's state store holds one row of totals per hour and platform. Each batch emits the cumulative
    totals of the hours it updated, so the upsert is idempotent.
    """
    group_keys = ["listen_date", "listen_hour", "platform_id"]
    hourly_totals = (
        plays.filter(F.col("listen_date").isNotNull() & has_valid_hour())
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("streams"), total_valid_duration().alias("listened_sec")
        )
    )
    warehouse.create(HOURLY_LOAD, hourly_totals.schema)

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Neither total ever decreases, so the maximum is the latest value.
        max_aggs = [F.max(name).alias(name) for name in ("streams", "listened_sec")]
        applied_batches = batch.recorded_after(warehouse.deliveries(HOURLY_LOAD))
        warehouse.revise(
            HOURLY_LOAD,
            lambda existing: batch_df.unionByName(existing)
            .groupBy(*group_keys)
            .agg(*max_aggs),
            applied_batches,
        )

    return start_job(HOURLY_LOAD, hourly_totals, warehouse, upsert_batch, every)
