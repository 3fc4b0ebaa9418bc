"""Ingest raw lines and plays into tables and quarantine invalid records.

Lines are parsed once and materialized to scratch storage; all of a job's tables are written from that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.measures import or_zero, total_raw_duration
from playmetrics.operators.joins import fits_broadcast, join_dimension
from playmetrics.operators.play_lines import (
    OK,
    bad_lines,
    filter_valid_lines,
    is_header,
    parse_play_lines,
)
from playmetrics.operators.quality import with_broken_rules
from playmetrics.plans.load import LOADED, REJECTED
from playmetrics.schemas import FACT, PLAY_FIELDS
from playmetrics.session import materialize
from playmetrics.sources.warehouse import FACT_LAYOUT, Warehouse

PARSED_PLAYS = "parsed_plays"
QUARANTINED_LINES = "quarantined_lines"
ACCEPTED_PLAYS = "accepted_plays"
QUARANTINED_PLAYS = "quarantined_plays"


def parse_and_store_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write valid lines as typed rows and quarantine the rest. Return each line's status and parsed fields."""
    parsed = materialize(parse_play_lines(lines))
    warehouse.replace(PARSED_PLAYS, filter_valid_lines(parsed))
    warehouse.replace(QUARANTINED_LINES, bad_lines(parsed))
    return parsed.drop("line_text")


def load_play_files(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the fact table from files with no invalid lines, and return a per-file load report.

    Each stored play retains its source file name and line number for lineage.
    """
    parsed = materialize(parse_play_lines(lines))
    is_invalid = F.col("status") != OK
    file_stats = materialize(
        parsed.unionByName(
            lines.filter(is_header()).select("file_name"), allowMissingColumns=True
        )
        .groupBy("file_name")
        .agg(
            F.when(F.bool_or(is_invalid), REJECTED).otherwise(LOADED).alias("status"),
            F.count("line_no").alias("data_lines"),
            F.count_if(is_invalid).alias("bad_lines"),
            F.min(F.when(is_invalid, F.col("line_no"))).alias("first_bad_line"),
        )
    )
    valid_files = file_stats.filter(F.col("status") == LOADED).select("file_name")
    warehouse.write_fact(
        FACT.name,
        join_dimension(
            filter_valid_lines(parsed), valid_files, "file_name", "left_semi"
        ),
    )
    fact_stats = (
        warehouse.table(FACT.name)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("stored_rows"),
            total_raw_duration().alias("listened_sec"),
        )
    )
    return file_stats.join(fact_stats, "file_name", "left").withColumns(
        {name: or_zero(name) for name in fact_stats.columns[1:]}
    )


def backfill_days(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the fact partition for each date that has valid lines with those lines. Return the dates.

    The overwrite is atomic across partitions and idempotent. Other partitions are not read or written.
    """
    if warehouse.layout(FACT.name).partition_by != FACT_LAYOUT.partition_by:
        raise ValueError(
            f"whole days can be replaced only if {FACT.name} is partitioned by day alone"
        )
    parsed = materialize(parse_play_lines(lines))
    valid_plays = filter_valid_lines(parsed)
    warehouse.replace(QUARANTINED_LINES, bad_lines(parsed))
    warehouse.replace_partitions(FACT.name, valid_plays)
    return valid_plays.select("listen_date").distinct()


def summarize_backfill(fact: DataFrame, replaced_days: DataFrame) -> DataFrame:
    """Return daily control totals for the fact table, flagging the dates that were backfilled."""
    return (
        fact.groupBy("listen_date")
        .agg(F.count("*").alias("streams"), total_raw_duration().alias("listened_sec"))
        .join(replaced_days.withColumn("replaced", F.lit(True)), "listen_date", "left")
        .select(
            "listen_date",
            F.col("replaced").isNotNull().alias("was_replaced"),
            "streams",
            "listened_sec",
        )
    )


def quarantine_plays(
    plays: DataFrame, tracks: DataFrame, platforms: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Apply the quality gate's row-level rules so invalid plays don't block a load. Return the quarantined plays."""
    validated = with_broken_rules(plays.select(*PLAY_FIELDS), tracks, platforms)
    # Validating twice is cheaper than materializing all plays, unless the catalog join requires a shuffle.
    if not fits_broadcast(tracks.select("track_id")):
        validated = materialize(validated)
    is_valid = F.col("reasons") == ""
    warehouse.write_fact(ACCEPTED_PLAYS, validated.filter(is_valid).drop("reasons"))
    return warehouse.materialize_table(QUARANTINED_PLAYS, validated.filter(~is_valid))
