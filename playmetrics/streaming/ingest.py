"""Streaming ingestion of CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmetrics.functions.measures import total_raw_duration
from playmetrics.operators.play_lines import (
    bad_lines,
    filter_valid_lines,
    parse_play_lines,
)
from playmetrics.plans.incremental import Batch, append_batch, create_append_table
from playmetrics.plans.ingest import QUARANTINED_LINES
from playmetrics.schemas import FACT
from playmetrics.session import materialized
from playmetrics.sources.warehouse import FACT_LAYOUT, Warehouse
from playmetrics.streaming.micro_batches import start_job


def start_line_ingest(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append valid lines to the date-partitioned fact table and quarantine invalid ones, each exactly once."""
    parsed = parse_play_lines(lines)
    create_append_table(
        warehouse, FACT.name, filter_valid_lines(parsed).schema, FACT_LAYOUT
    )
    create_append_table(warehouse, QUARANTINED_LINES, bad_lines(parsed).schema)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with materialized(parse_play_lines(batch_df)) as parsed_batch:
            append_batch(warehouse, FACT.name, filter_valid_lines(parsed_batch), batch)
            append_batch(warehouse, QUARANTINED_LINES, bad_lines(parsed_batch), batch)

    return start_job(
        "line_ingest",
        lines,
        warehouse,
        process_batch,
        every,
        appended=[FACT.name, QUARANTINED_LINES],
    )


def summarize_ingest(warehouse: Warehouse) -> DataFrame:
    """Return each file's stored and quarantined line counts and the total listening seconds of its stored rows."""
    return (
        warehouse.table(FACT.name)
        .unionByName(warehouse.table(QUARANTINED_LINES), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("stored_rows"),
            F.count("reason").alias("quarantined_lines"),
            total_raw_duration().alias("listened_sec"),
        )
    )
