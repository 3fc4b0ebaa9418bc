"""Conformed star schema for dashboards, in which joins never drop or duplicate a play.

Each dimension has one member per key, and every play matches a member in each. A member's ``origin`` is ``listed``
if the key is in the source table, ``placeholder`` if it appears only in plays, and ``unknown`` for the member that
null keys map to. Any number could be a real id, so the tables use string join keys, such as ``track_key``.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.measures import count_plays, sum_columns, total_revenue
from playmetrics.operators.checks import (
    check_relationship,
    check_unique,
    require,
    run_checks,
)
from playmetrics.operators.grouping import union_with_label, union_all
from playmetrics.schemas import FACT, TEXT, build_schema
from playmetrics.session import run_concurrently, create_small_dataframe
from playmetrics.sources.warehouse import Warehouse

# In order of precedence, which is also their alphabetical order.
LISTED, PLACEHOLDER, UNKNOWN = ORIGINS = ("listed", "placeholder", "unknown")


class Dimension(NamedTuple):
    """A dimension table, its source (whose first column is the id), its foreign key in plays and its join key."""

    name: str
    input_name: str
    play_column: str
    key: str


DIMENSIONS = (
    Dimension("dim_track", "tracks", "track_id", "track_key"),
    Dimension("dim_user", "listeners", "user_id", "user_key"),
    Dimension("dim_platform", "platforms", "platform_id", "platform_key"),
    Dimension("dim_time", "calendar_days", "listen_date", "date_key"),
)


def _member_key(id_column: str) -> Column:
    return F.coalesce(F.col(id_column).cast("string"), F.lit(UNKNOWN))


def build_conformed_dimension(
    dimension: Dimension, source: DataFrame, plays: DataFrame
) -> DataFrame:
    """Build one row per id in the source or plays, plus an unknown member. Deduplicate to the row that sorts first."""
    id_column, *attributes = source.columns
    referenced_ids = plays.select(
        F.col(dimension.play_column).alias(id_column)
    ).distinct()
    return (
        source.withColumn("origin", F.lit(LISTED))
        .unionByName(
            referenced_ids.withColumn("origin", F.lit(PLACEHOLDER)),
            allowMissingColumns=True,
        )
        .dropna(subset=id_column)
        .groupBy(id_column)
        .agg(F.min(F.struct("origin", *attributes)).alias("member"))
        .select(id_column, "member.*")
        .unionByName(
            create_small_dataframe(
                plays.sparkSession, [(UNKNOWN,)], build_schema(origin=TEXT)
            ),
            allowMissingColumns=True,
        )
        .select(_member_key(id_column).alias(dimension.key), *source.columns, "origin")
    )


def run_star_integrity_checks(warehouse: Warehouse) -> DataFrame:
    """Return a report on dimension key uniqueness and referential integrity in the stored star schema."""
    dimensions = {
        dimension.key: warehouse.table(dimension.name) for dimension in DIMENSIONS
    }
    foreign_key_checks = [
        check_relationship(f"known_{key}", key, members, key)
        for key, members in dimensions.items()
    ]
    uniqueness_reports = [
        run_checks(members, [check_unique(f"unique_{key}", key)])
        for key, members in dimensions.items()
    ]
    return union_all(
        [
            run_checks(warehouse.table(FACT.name), foreign_key_checks),
            *uniqueness_reports,
        ]
    )


def publish_conformed_star(
    plays: DataFrame, sources: Mapping[str, DataFrame], warehouse: Warehouse
) -> None:
    """Replace the four dimensions from ``sources`` (keyed by input name), then the fact. Raise if a check fails."""

    def publish_dimension(dimension: Dimension) -> None:
        warehouse.replace(
            dimension.name,
            build_conformed_dimension(dimension, sources[dimension.input_name], plays),
        )

    run_concurrently(warehouse.spark, publish_dimension, DIMENSIONS)
    foreign_keys = {
        dimension.key: _member_key(dimension.play_column) for dimension in DIMENSIONS
    }
    warehouse.write_fact(FACT.name, plays, **foreign_keys)
    require(run_star_integrity_checks(warehouse))


def summarize_origins(warehouse: Warehouse) -> DataFrame:
    """Return total members, members with plays, play count and revenue per stored dimension and origin."""
    all_origins = create_small_dataframe(
        warehouse.spark, zip(ORIGINS), build_schema(origin=TEXT)
    )
    fact = warehouse.table(FACT.name)

    def aggregate_by_origin(dimension: Dimension) -> DataFrame:
        per_member = fact.groupBy(dimension.key).agg(
            F.count("*").alias("streams"), *sum_columns("revenue")
        )
        return (
            warehouse.table(dimension.name)
            .join(per_member, dimension.key, "left")
            .unionByName(all_origins, allowMissingColumns=True)
            .groupBy("origin")
            .agg(
                F.count(dimension.key).alias("members"),
                F.count("streams").alias("played_members"),
                count_plays("streams").alias("streams"),
                total_revenue().alias("revenue"),
            )
        )

    return union_with_label(
        "dimension",
        {dimension.name: aggregate_by_origin(dimension) for dimension in DIMENSIONS},
    )
