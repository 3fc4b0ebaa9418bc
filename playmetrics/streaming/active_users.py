"""Exact daily active and new user counts from a stream of out-of-order plays.

Activity history is kept in Spark's state store, so each micro-batch reads and writes state only for its own
users. State grows with users times days, so ``start_session`` configures RocksDB to keep it on disk.
Each micro-batch computes deltas and merges them into the daily totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmetrics.functions.measures import sum_columns
from playmetrics.plans.incremental import Batch, merge_delivery
from playmetrics.schemas import DATE, INTEGER, build_schema
from playmetrics.session import materialized
from playmetrics.sources.warehouse import Warehouse
from playmetrics.streaming.micro_batches import start_job

DAILY_ACTIVE_USERS = "daily_active_users"


def _build_user_activity_state(plays: DataFrame) -> DataFrame:
    """Aggregate plays into one state row per user and ``day``, with an ``is_new`` flag.

    Each user also gets a row with a null ``day`` that collects all their active ``days``.
    """
    # In a streaming query, current_timestamp() is the batch timestamp and is stable across retries.
    timestamped_df = plays.select(
        "user_id", "listen_date", F.current_timestamp().alias("batch")
    ).dropna()
    return (
        timestamped_df.withColumn("day", F.explode(F.array("listen_date", F.lit(None))))
        .groupBy("user_id", "day")
        .agg(
            (F.min("batch") == F.max("batch")).alias("is_new"),
            F.collect_set("listen_date").alias("days"),
        )
    )


def _compute_daily_deltas(state_updates_df: DataFrame) -> DataFrame:
    """Compute daily active and new user deltas from the state rows updated by a micro-batch."""

    def build_delta(day: Column, active: int = 0, new: int = 0) -> Column:
        return F.struct(
            day.alias("listen_date"),
            F.lit(active).alias("active_users"),
            F.lit(new).alias("new_users"),
        )

    users_df = state_updates_df.groupBy("user_id").agg(
        F.collect_list(F.when(F.col("is_new"), F.col("day"))).alias("new_days"),
        F.flatten(F.collect_list(F.when(F.isnull("day"), F.col("days")))).alias("days"),
    )
    # Retract each user's previous first day, if any, and add the current one. The deltas cancel if it is unchanged.
    first_day = F.array_min("days")
    previous_first_day = F.array_min(F.array_except("days", "new_days"))
    new_user_deltas = F.array(
        build_delta(first_day, new=1), build_delta(previous_first_day, new=-1)
    )
    deltas_df = users_df.select(
        F.inline(
            F.concat(
                new_user_deltas,
                F.transform("new_days", lambda day: build_delta(day, active=1)),
            )
        )
    )
    return (
        deltas_df.dropna()
        .groupBy("listen_date")
        .agg(*sum_columns("active_users", "new_users"))
    )


def start_daily_active_users(
    plays: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains daily ``active_users`` and ``new_users``.

    A late-arriving play can move a user's first active day to an earlier date.
    """
    warehouse.create(
        DAILY_ACTIVE_USERS,
        build_schema(listen_date=DATE, active_users=INTEGER, new_users=INTEGER),
    )

    def process_batch(state_updates_df: DataFrame, batch: Batch) -> None:
        # Spark only commits state when the batch is evaluated, so materialize it even if it was already merged.
        with materialized(_compute_daily_deltas(state_updates_df)) as deltas_df:
            merge_delivery(
                warehouse, DAILY_ACTIVE_USERS, deltas_df, ["listen_date"], batch
            )

    return start_job(
        DAILY_ACTIVE_USERS,
        _build_user_activity_state(plays),
        warehouse,
        process_batch,
        every,
    )
