"""Play volume, skip and like metrics, filtered and grouped by any attribute of the star schema."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.dates import month_start
from playmetrics.functions.measures import (
    count_plays,
    flag_counts,
    like_rate_pct,
    percent,
    share_pct,
    skip_rate_pct,
    sum_columns,
)
from playmetrics.operators.audience import (
    month_bitmask_columns,
    active_users_by_grouping_sets,
)
from playmetrics.operators.calendar import join_calendar
from playmetrics.operators.grouping import count_streams_by, aggregation_task_count
from playmetrics.operators.joins import (
    SkewSafeJoiner,
    select_with_unit_count,
    join_preaggregated,
    select_required_dimensions,
    with_attributes,
)
from playmetrics.session import materialize

Filters = Mapping[str, Sequence]


def _apply_filters(rows: DataFrame, filters: Filters) -> DataFrame:
    for name, values in filters.items():
        if name in rows.columns:
            rows = rows.filter(F.col(name).isin(list(values)))
    return rows


def slice_streams(
    plays: DataFrame,
    dimensions: Sequence[DataFrame],
    filters: Filters,
    date_range: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """Filter plays by ``date_range`` and by the allowed values of fact or dimension attributes.

    A dimension's first column is its join key. Dimensions are semi-joined, so duplicate keys never duplicate plays.
    """
    unknown_columns = set(filters).difference(
        plays.columns, *(dimension.columns for dimension in dimensions)
    )
    if unknown_columns:
        raise ValueError(f"no table has the columns {sorted(unknown_columns)}")
    filtered_plays = _apply_filters(
        (
            plays.filter(F.col("listen_date").between(*date_range))
            if date_range
            else plays
        ),
        filters,
    )
    joiner = SkewSafeJoiner(filtered_plays)
    for dimension in select_required_dimensions(plays, filters, dimensions):
        join_key = dimension.columns[0]
        filtered_plays = joiner.join(
            filtered_plays,
            _apply_filters(dimension, filters).select(join_key),
            join_key,
            "left_semi",
        )
    return filtered_plays.select(*plays.columns)


def engagement_measures(
    rows: DataFrame,
    by: Sequence[str],
    within: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute each ``by`` group's play count, skip rate, like rate and share of plays in its ``within`` group."""
    return (
        rows.groupBy(*within, *by)
        .agg(
            count_plays(weight).alias("streams"),
            skip_rate_pct(weight=weight),
            like_rate_pct(weight=weight),
        )
        .withColumn("share_pct", share_pct("streams", *within))
        .select(*within, *by, "streams", "share_pct", "skip_rate_pct", "like_rate_pct")
    )


def engagement_breakdown(
    plays: DataFrame,
    dimensions: Sequence[DataFrame],
    by: Sequence[str],
    filters: Filters | None = None,
) -> DataFrame:
    """Compute ``engagement_measures`` grouped by any fact or dimension columns, with optional filters."""
    filtered_plays = slice_streams(plays, dimensions, filters) if filters else plays
    required_dimensions = select_required_dimensions(plays, by, dimensions)
    required_columns = {
        *by,
        "is_skipped",
        "is_liked",
        *(dimension.columns[0] for dimension in required_dimensions),
    }
    rows = select_with_unit_count(
        filtered_plays, *[name for name in plays.columns if name in required_columns]
    )
    for dimension in required_dimensions:
        join_key = dimension.columns[0]
        rows = join_preaggregated(rows, dimension, "left")
        rows = rows if join_key in by else rows.drop(join_key)
    return engagement_measures(rows, by, weight="streams")


def country_breakdown(plays: DataFrame, listeners: DataFrame) -> DataFrame:
    """Count plays and active users per country. Plays with no matching listener are grouped under a null country."""
    return (
        count_streams_by(plays, "user_id")
        .join(listeners, "user_id", "left")
        .groupBy("country")
        .agg(
            F.sum("streams").alias("streams"), F.count("user_id").alias("active_users")
        )
        .withColumn("share_pct", share_pct("streams"))
    )


def engagement_cube(
    plays: DataFrame, tracks: DataFrame, listeners: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build a cube of plays, exact active users, skip rate and like rate over month, country and genre.

    ``slicer_mask`` is a bitmask of the row's grouping columns: 4 for month, 2 for country and 1 for genre.
    Each user has one country, so user counts are additive across countries. Distinct users are counted only for
    the four grouping sets of month and genre, and the other four are rolled up from those.
    """
    count_exprs = flag_counts()
    attributes = ["country", "main_genre"]
    grains = [[*attributes, "user_id", "era"], [*attributes, "month_start"]]
    dated_plays = join_calendar(plays, calendar)
    num_tasks = aggregation_task_count(plays.select("user_id", "listen_date"))
    enriched_plays = with_attributes(dated_plays, attributes, tracks)
    for user_countries in select_required_dimensions(plays, attributes, [listeners]):
        enriched_plays = SkewSafeJoiner(dated_plays).join(
            enriched_plays, user_countries, "user_id", hashed=True, tasks=num_tasks
        )
    summary = materialize(
        enriched_plays.withColumns(
            {"month_start": month_start(), **month_bitmask_columns()}
        )
        .groupingSets(grains, *attributes, "user_id", "era", "month_start")
        .agg(*count_exprs.values(), F.bit_or("months").alias("months"))
    )
    user_totals = summary.filter(F.isnotnull("era"))
    monthly_totals = summary.filter(F.isnull("era"))
    grouping_sets = [["month_start", "main_genre"], ["month_start"], ["main_genre"], []]
    group_keys = ["month_start", "by_month_start", "main_genre", "by_main_genre"]
    mask = (
        4 * F.col("by_month_start").cast("bigint")
        + 2 * F.col("by_country")
        + F.col("by_main_genre").cast("bigint")
    )
    return (
        active_users_by_grouping_sets(
            user_totals,
            monthly_totals,
            grouping_sets,
            list(count_exprs),
            by=["country"],
        )
        .groupingSets([[*group_keys, "country"], group_keys], *group_keys, "country")
        .agg(
            (1 - F.grouping("country")).alias("by_country"),
            *sum_columns("active_users", *count_exprs),
        )
        .select(
            mask.alias("slicer_mask"),
            "month_start",
            "country",
            "main_genre",
            "streams",
            "active_users",
            percent("skips", "skip_known").alias("skip_rate_pct"),
            percent("likes", "like_known").alias("like_rate_pct"),
        )
    )
