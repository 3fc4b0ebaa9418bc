"""Track catalog updates, version history and the contribution of new releases to plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.functions.dates import month_start
from playmetrics.functions.measures import count_where, percent, share_pct
from playmetrics.functions.plays import CATALOG, FRONTLINE, release_type
from playmetrics.operators.calendar import (
    fill_missing_months,
    join_calendar,
    with_previous_month,
)
from playmetrics.operators.grouping import count_streams_by, top_per_group
from playmetrics.operators.joins import (
    select_with_unit_count,
    join_preaggregated,
    join_dimension,
)
from playmetrics.schemas import TRACK_SCHEMA

UNLISTED = "Unlisted"


def get_latest_updates(updates: DataFrame, *keys: str) -> DataFrame:
    """Return the latest update per group by ``effective_date``, breaking ties by the highest ``update_id``."""
    order = [F.desc("effective_date"), F.desc("update_id")]
    return top_per_group(updates, keys, order, 1, "precedence").drop("precedence")


def apply_updates(tracks: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert or delete tracks according to their latest update, recording its id in ``last_update_id``."""
    unchanged = join_dimension(
        tracks, latest_updates.select("track_id"), "track_id", "left_anti"
    )
    upserts = latest_updates.filter(~F.col("is_deleted")).select(
        *TRACK_SCHEMA.names, F.col("update_id").alias("last_update_id")
    )
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def track_history(tracks: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of every track, with inclusive ``valid_from`` and ``valid_to`` dates.

    A null bound is open-ended: original rows have no start date and current rows have no end date.
    A deletion closes a version without opening another.
    """
    changes = get_latest_updates(updates, "track_id", "effective_date")
    next_change = F.lead("effective_date").over(
        Window.partitionBy("track_id").orderBy("effective_date")
    )
    new_versions = changes.withColumn("next_change", next_change).filter(
        ~F.col("is_deleted")
    )
    first_changes = updates.groupBy("track_id").agg(
        F.min("effective_date").alias("next_change")
    )
    versions = join_dimension(tracks, first_changes, "track_id").unionByName(
        new_versions, allowMissingColumns=True
    )
    return versions.select(
        *TRACK_SCHEMA.names,
        "update_id",
        F.col("effective_date").alias("valid_from"),
        F.date_sub("next_change", 1).alias("valid_to"),
    )


def frontline_as_of_play(
    plays: DataFrame, tracks: DataFrame, updates: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count monthly plays by each track's release type as of the play date.

    To avoid a range join, initial states, changes and daily play counts are unioned into one timeline
    per track and the state is forward-filled. The timeline has at most two rows per track per day.
    """
    initial_states = tracks.groupBy("track_id").agg(
        release_type(F.bool_or("is_frontline")).alias("state")
    )
    changes = get_latest_updates(updates, "track_id", "effective_date").select(
        "track_id",
        F.col("effective_date").alias("listen_date"),
        F.when(F.col("is_deleted"), UNLISTED).otherwise(release_type()).alias("state"),
    )
    timeline = (
        count_streams_by(join_calendar(plays, calendar), "track_id", "listen_date")
        .unionByName(changes, allowMissingColumns=True)
        .unionByName(initial_states, allowMissingColumns=True)
    )
    # Nulls sort first: the initial state precedes all days, and a day's change precedes its plays.
    fill_window = (
        Window.partitionBy("track_id")
        .orderBy("listen_date", "streams")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            "release_type",
            F.coalesce(
                F.last("state", ignorenulls=True).over(fill_window), F.lit(UNLISTED)
            ),
        )
        .dropna(subset="streams")
        .groupBy(month_start(), "release_type")
        .agg(F.sum("streams").alias("streams"))
        .withColumn("share_pct", share_pct("streams", "month_start"))
    )


def frontline_growth(
    plays: DataFrame, tracks: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute the percentage-point contribution of new releases and catalog tracks to monthly growth in plays."""
    plays_with_month = select_with_unit_count(
        join_calendar(plays, calendar), "track_id", month_start()
    )
    monthly = (
        join_preaggregated(plays_with_month, tracks.select("track_id", "is_frontline"))
        .groupBy("month_start")
        .agg(
            F.sum("streams").alias("both"),
            count_where("is_frontline", "streams").alias("frontline"),
        )
    )
    unpivot_expr = F.stack(
        F.lit(2),
        F.lit(FRONTLINE),
        "frontline",
        F.lit(CATALOG),
        F.col("both") - F.col("frontline"),
    )
    per_type = fill_missing_months(monthly, calendar).select(
        "month_start", "both", unpivot_expr.alias("release_type", "streams")
    )
    change = F.col("streams") - F.col("streams_before")
    return with_previous_month(
        per_type, {"streams_before": "streams", "both_before": "both"}, ["release_type"]
    ).select(
        "month_start",
        "release_type",
        "streams",
        change.alias("stream_change"),
        percent(change, "both_before").alias("contribution_pct"),
    )
