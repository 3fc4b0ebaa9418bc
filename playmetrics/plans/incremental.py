"""Incremental table updates from input batches, avoiding a full rebuild from all plays.

Plays have no unique ID, so duplicates can be detected per *batch* but not per *row*. Each table
records the names of the batches already applied and skips them if they are redelivered.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmetrics.functions.measures import total_raw_duration
from playmetrics.functions.plays import has_valid_duration
from playmetrics.operators.listeners import listener_totals
from playmetrics.operators.track_changes import apply_updates, get_latest_updates
from playmetrics.schemas import DIM_TRACK, INPUT_SCHEMAS, TEXT, build_schema
from playmetrics.session import create_small_dataframe
from playmetrics.sources.warehouse import (
    FACT_LAYOUT,
    UNPARTITIONED_LAYOUT,
    TableLayout,
    Warehouse,
)

STAGED_FACT = "staged_streams"
LISTENER_TOTALS = "listener_totals"
TRACK_CHANGES = "track_changes"


@dataclass(frozen=True)
class Batch:
    """A named batch of input.

    A stream only replays its latest micro-batch, so its batches are ``sequential``: they are named
    ``<stream ID>-<increasing number>``, and a table records only the last name instead of an unbounded
    list. A stream restarted without its checkpoint gets a new ID and is rejected.
    """

    name: str
    sequential: bool = False

    def recorded_after(self, applied: Sequence[str]) -> list[str]:
        if not self.sequential:
            return [*applied, self.name]
        if applied and (
            self.name < applied[-1]
            or self.name.rpartition("-")[0] != applied[-1].rpartition("-")[0]
        ):
            raise ValueError(
                f"{self.name} cannot follow {applied[-1]}; has the stream lost its checkpoint?"
            )
        return [self.name]


def create_append_table(
    warehouse: Warehouse,
    table: str,
    schema: StructType,
    layout: TableLayout = UNPARTITIONED_LAYOUT,
) -> None:
    """Create a table for ``append_batch`` if it does not exist, with ``delivery`` as the last partition column."""
    batch_layout = TableLayout((*layout.partition_by, "delivery"), layout.cluster_by)
    warehouse.create(table, build_schema(schema, delivery=TEXT), batch_layout)


def append_batch(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    delivery: Batch,
    rebalance: bool = True,
) -> bool:
    """Append a batch to a table exactly once. Return False if the batch was already applied.

    Each batch is written to its own partitions, so data from other batches is never rewritten. The rows
    and the batch name are committed atomically, so a failure cannot leave one without the other.
    """
    if "delivery" not in warehouse.layout(table).partition_by:
        raise ValueError(f"{table} is not partitioned by delivery")
    applied = warehouse.deliveries(table)
    if delivery.name in applied:
        return False
    batch_df = df.withColumn("delivery", F.lit(delivery.name))
    warehouse.add_partitions(
        table, batch_df, delivery.recorded_after(applied), rebalance
    )
    return True


def merge_delivery(
    warehouse: Warehouse,
    table: str,
    totals: DataFrame,
    keys: Sequence[str],
    delivery: Batch,
    combine: Mapping[str, Callable[[str], Column]] | None = None,
) -> bool:
    """Merge a batch's totals into the stored totals exactly once. Return False if it was already applied.

    Non-key columns are summed unless ``combine`` specifies another aggregate function. The new totals and
    the batch name are committed atomically, so a failure cannot leave one without the other.
    """
    warehouse.create(table, totals.schema)
    applied = warehouse.deliveries(table)
    if delivery.name in applied:
        return False
    agg_exprs = [
        (combine or {})
        .get(field.name, F.sum)(field.name)
        .cast(field.dataType)
        .alias(field.name)
        for field in totals.schema
        if field.name not in keys
    ]
    warehouse.revise(
        table,
        lambda existing: existing.unionByName(totals).groupBy(*keys).agg(*agg_exprs),
        delivery.recorded_after(applied),
    )
    return True


def split_into_monthly_batches(
    plays: DataFrame, cutoff_date: dt.date
) -> dict[Batch, DataFrame]:
    """Split plays into ordered batches by arrival date: history before ``cutoff_date``, then one per month."""
    arrival = F.col("arrival_date")
    recent = plays.filter(arrival >= cutoff_date)
    months = (
        recent.select(F.trunc(arrival, "month"), F.last_day(arrival))
        .distinct()
        .collect()
    )
    monthly_batches = {
        Batch(f"{start:%Y-%m}"): recent.filter(arrival.between(start, end))
        for start, end in sorted(months)
    }
    return {Batch("history"): plays.filter(arrival < cutoff_date), **monthly_batches}


def refresh_fact(warehouse: Warehouse, plays: DataFrame, delivery: Batch) -> bool:
    """Append a batch to the staged fact table. Late-arriving plays go to their listen date's partition."""
    create_append_table(warehouse, STAGED_FACT, plays.schema, FACT_LAYOUT)
    return append_batch(
        warehouse, STAGED_FACT, plays.filter(has_valid_duration()), delivery
    )


def summarize_fact_days(warehouse: Warehouse) -> DataFrame:
    """Summarize the staged fact table by date: play count, seconds listened, late-arriving plays and batch count."""
    return (
        warehouse.table(STAGED_FACT)
        .groupBy("listen_date")
        .agg(
            F.count("*").alias("streams"),
            total_raw_duration().alias("listened_sec"),
            F.count_if(F.datediff("arrival_date", "listen_date") > 1).alias(
                "late_streams"
            ),
            F.count_distinct("delivery").alias("deliveries"),
        )
    )


def merge_listener_totals(
    warehouse: Warehouse, plays: DataFrame, delivery: Batch
) -> bool:
    """Upsert a batch into the lifetime totals, inserting new listeners and updating existing ones."""
    agg_overrides = {"first_date": F.min, "last_date": F.max}
    return merge_delivery(
        warehouse,
        LISTENER_TOTALS,
        listener_totals(plays),
        ["user_id"],
        delivery,
        agg_overrides,
    )


def initialize_track_dimension(warehouse: Warehouse, tracks: DataFrame) -> None:
    """Overwrite the track dimension with ``tracks`` and clear the table of previously merged changes."""
    warehouse.replace(DIM_TRACK.name, tracks)
    if warehouse.exists(TRACK_CHANGES):
        warehouse.replace(
            TRACK_CHANGES,
            create_small_dataframe(warehouse.spark, [], INPUT_SCHEMAS["track_updates"]),
        )


def upsert_tracks(warehouse: Warehouse, updates: DataFrame) -> None:
    """Merge catalog changes into the stored track dimension.

    The latest update per track, including deletes, is kept in a separate change table. A backdated update
    in a later batch therefore cannot overwrite a newer one, and batches can be replayed or arrive out of order.
    The change table survives a CSV reload of the dimension, so the next merge reapplies all recorded changes;
    ``initialize_track_dimension`` truncates it.
    """
    warehouse.create(TRACK_CHANGES, updates.schema)
    warehouse.revise(
        TRACK_CHANGES,
        lambda existing: get_latest_updates(existing.unionByName(updates), "track_id"),
    )
    warehouse.revise(
        DIM_TRACK.name,
        lambda tracks: apply_updates(tracks, warehouse.table(TRACK_CHANGES)),
    )
