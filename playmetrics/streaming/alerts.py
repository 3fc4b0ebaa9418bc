"""Streaming alerts for daily spikes in a track's plays, updated as late data arrives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmetrics.functions.dates import month_start
from playmetrics.operators.breakouts import (
    ALERT_BASELINE_DAYS,
    daily_breakouts,
    track_days,
)
from playmetrics.operators.grouping import aggregation_task_count
from playmetrics.plans.incremental import Batch, append_batch, create_append_table
from playmetrics.schemas import DATE, INTEGER, NUMBER, build_schema
from playmetrics.sources.warehouse import Warehouse
from playmetrics.streaming.micro_batches import MONTHLY_LAYOUT, start_job

BREAKOUT_ALERTS = "breakout_alerts"
TRACK_DAYS = "track_days"
_TRACK_DAY_SCHEMA = build_schema(track_id=INTEGER, listen_date=DATE, streams=INTEGER)


def _recompute_alerts(
    alerts: DataFrame, counts: DataFrame, new_counts: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return ``alerts`` with every track and day that ``new_counts`` can affect recomputed.

    A play affects its own day and the baseline of the following four weeks. Only those days are
    recomputed, and only for tracks with new plays, reading just the required months of ``counts``.
    """
    date_range_aggs = F.min("listen_date").alias("first_played"), F.max(
        "listen_date"
    ).alias("last_played")
    min_date, max_date = map(F.lit, new_counts.agg(*date_range_aggs).first())
    scan_start = F.date_sub(min_date, ALERT_BASELINE_DAYS)
    scan_end = F.date_add(max_date, ALERT_BASELINE_DAYS)
    track_ranges = new_counts.groupBy(F.col("track_id").alias("played_id")).agg(
        *date_range_aggs
    )

    def range_condition(lookback_days: int) -> Column:
        bounds = F.date_sub("first_played", lookback_days), F.date_add(
            "last_played", ALERT_BASELINE_DAYS
        )
        return (F.col("track_id") == F.col("played_id")) & F.col("listen_date").between(
            *bounds
        )

    pruned_counts = counts.filter(
        F.col("month_start").between(F.trunc(scan_start, "month"), scan_end)
    )
    daily_counts = (
        pruned_counts.repartition(aggregation_task_count(pruned_counts), "track_id")
        # ``track_ranges`` is unique per track. A semi join would be pushed below the repartition, into larger tasks.
        .join(track_ranges, range_condition(ALERT_BASELINE_DAYS))
        .groupBy("track_id", "listen_date")
        .agg(F.sum("streams").alias("streams"))
    )
    recomputed = daily_breakouts(daily_counts, calendar).join(
        track_ranges, range_condition(0), "left_semi"
    )
    return alerts.join(track_ranges, range_condition(0), "left_anti").unionByName(
        recomputed
    )


def _affected_months(new_counts: DataFrame) -> list[str]:
    """Return the start date of each month in which ``new_counts`` can change an alert."""
    months = F.array(
        month_start(), month_start(F.date_add("listen_date", ALERT_BASELINE_DAYS))
    )
    return [
        month
        for (month,) in new_counts.select(F.explode(months.cast("array<string>")))
        .distinct()
        .collect()
    ]


def start_breakout_alerts(
    plays: DataFrame,
    calendar: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Insert, update and delete ``breakouts.daily_breakouts`` alerts in a table partitioned by month.

    Each micro-batch overwrites only the partitions it can affect.
    """
    create_append_table(
        warehouse,
        TRACK_DAYS,
        build_schema(_TRACK_DAY_SCHEMA, month_start=DATE),
        MONTHLY_LAYOUT,
    )
    alert_schema = build_schema(
        _TRACK_DAY_SCHEMA, prior_streams=INTEGER, spike_ratio=NUMBER, month_start=DATE
    )
    warehouse.create(BREAKOUT_ALERTS, alert_schema, MONTHLY_LAYOUT)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_counts = track_days(batch_df, calendar).select("*", month_start())
        append_batch(warehouse, TRACK_DAYS, batch_counts, batch, rebalance=False)
        counts = warehouse.table(TRACK_DAYS)
        new_counts = counts.filter(F.col("delivery") == batch.name)
        months = _affected_months(new_counts)
        is_affected = F.col("month_start").isin(
            [F.lit(month).cast("date") for month in months]
        )
        existing = (
            warehouse.table(BREAKOUT_ALERTS).filter(is_affected).drop("month_start")
        )
        updated = (
            _recompute_alerts(existing, counts, new_counts, calendar)
            .select("*", month_start())
            .filter(is_affected)
        )
        warehouse.replace_partitions(
            BREAKOUT_ALERTS,
            updated,
            emptied=[f"month_start={month}" for month in months],
        )

    stream = plays.select("track_id", "listen_date")
    return start_job(
        BREAKOUT_ALERTS, stream, warehouse, process_batch, every, appended=[TRACK_DAYS]
    )
