"""Refresh the datasets for the dashboard's growth, engagement and insight pages.

Distinct counts and rates cannot be re-aggregated by a front end, so every dataset is precomputed for
every combination of the two slicers: each country or all, and each genre or all. ``slicer_mask`` adds 2
when a country is selected and 1 when a genre is, which distinguishes "all" from a selected null.

All datasets derive from a single pass that counts each play once, and they are published
atomically. The pages are therefore consistent with each other for any slicer combination.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from playmetrics.functions.dates import month_start
from playmetrics.functions.measures import (
    count_where,
    or_zero,
    percent,
    revenue_per_thousand,
    share_pct,
    sum_columns,
    total_revenue,
)
from playmetrics.functions.plays import tier
from playmetrics.operators import audience, insights
from playmetrics.operators.calendar import fill_missing_months, join_calendar
from playmetrics.operators.engagement import engagement_measures
from playmetrics.operators.grouping import union_with_label
from playmetrics.operators.joins import join_dimension, with_attributes
from playmetrics.session import materialize, run_concurrently
from playmetrics.sources.warehouse import Warehouse

DASHBOARD = "dashboard"
SLICER_COLUMNS = ("slicer_mask", "slicer_country", "slicer_genre")
PAGES = {
    "growth": ("kpi_cards", "mau_growth", "premium_free_mix", "retention_trend"),
    "engagement": ("engagement_breakdown", "streams_per_day", "country_breakdown"),
    "insights": ("key_influencers", "decomposition_tree"),
}
_COUNTRY, _GENRE = 2, 1


def _is_slicer_active(slicer_bit: int) -> Column:
    return F.col("slicer_mask").bitwiseAND(slicer_bit) > 0


def _expand_slicer_combinations(rows: DataFrame) -> DataFrame:
    """Explode each row into the four slicer combinations that include it."""
    return rows.withColumn(
        "slicer_mask", F.explode(F.lit([0, _GENRE, _COUNTRY, _COUNTRY + _GENRE]))
    ).withColumns(
        {
            "slicer_country": F.when(_is_slicer_active(_COUNTRY), F.col("country")),
            "slicer_genre": F.when(_is_slicer_active(_GENRE), F.col("main_genre")),
        }
    )


def filter_by_slicers(dataset: DataFrame, **selections: str | None) -> DataFrame:
    """Filter a dataset to one combination, such as ``country="BR", genre="Jazz"``. An omitted slicer means all."""
    predicate = F.col("slicer_mask") == sum(
        {"country": _COUNTRY, "genre": _GENRE}[slicer] for slicer in selections
    )
    for slicer, value in selections.items():
        predicate &= F.col(f"slicer_{slicer}").eqNullSafe(value)
    return dataset.filter(predicate).drop(*SLICER_COLUMNS)


def _with_retention(active: DataFrame, signups: DataFrame, *keys: str) -> DataFrame:
    """Add sign-ups and the retention rate. Only the country slicer applies to sign-ups, as accounts have no genre."""
    totals = signups.groupingSets([[*keys, "country"], keys], *keys, "country").agg(
        (_COUNTRY * (1 - F.grouping("country"))).alias("mask"),
        F.sum("signed_up_users").alias("signed_up_users"),
    )
    # Wrap the join keys in a struct to make the join null-safe.
    keyed_totals = totals.select(
        F.struct("mask", "country", *keys).alias("scope"), "signed_up_users"
    )
    join_key = F.struct(
        F.col("slicer_mask").bitwiseAND(_COUNTRY).alias("mask"),
        F.col("slicer_country").alias("country"),
        *keys,
    )
    return (
        active.join(keyed_totals, join_key == F.col("scope"), "left")
        .select(*active.columns, or_zero("signed_up_users").alias("signed_up_users"))
        .withColumn("retention_rate_pct", percent("active_users", "signed_up_users"))
    )


def _aggregate_audience(per_user: DataFrame, months: DataFrame) -> DataFrame:
    """Aggregate users, plays and revenue per slicer combination: overall, by month, and by month and tier.

    Each user has one country, so users are counted per country and "all countries" is the sum of those counts.
    """
    rollup_keys = ["month_start", "is_subscriber"]
    grouping_sets = [
        [*genre, *rollup_keys[:depth]]
        for genre in (["main_genre"], [])
        for depth in (2, 1, 0)
    ]
    grain = (
        F.when(F.col("by_is_subscriber"), "tier")
        .when(F.col("by_month_start"), "month")
        .otherwise("all")
    )
    aggregated = audience.active_users_by_grouping_sets(
        per_user, months, grouping_sets, ["streams", "revenue"], by=["country"]
    )
    return (
        _expand_slicer_combinations(aggregated)
        .filter(F.col("by_main_genre") == _is_slicer_active(_GENRE))
        .withColumn("grain", grain)
    )


def _build_base_aggregates(
    plays: DataFrame, tracks: DataFrame, listeners: DataFrame, calendar: DataFrame
) -> Sequence[DataFrame]:
    """Build the four small aggregates that all datasets derive from, so that the plays are scanned only once."""
    deduplicated_tracks = tracks.groupBy("track_id").agg(
        F.min("main_genre").alias("main_genre"),
        F.bool_or("is_frontline").alias("is_frontline"),
    )
    factors = insights.SEGMENT_FACTORS
    targets = insights.INFLUENCE_TARGETS
    slicers = ["country", "main_genre"]
    joined = with_attributes(
        join_calendar(plays, calendar), factors, deduplicated_tracks, listeners
    )
    grains = {
        "user_id": ["user_id", *slicers, "era", "is_subscriber"],
        "month_start": [*slicers, "month_start", "is_subscriber"],
        "listen_date": [*slicers, "listen_date"],
        # Group by hour separately to avoid multiplying the cardinality of the other factors.
        "listen_hour": [*slicers, "listen_hour", *targets],
        "platform_id": [*factors, *targets],
    }
    keys = list(dict.fromkeys(key for grain in grains.values() for key in grain))
    # Each grain is identified by a key unique to its grouping set.
    grain = F.coalesce(*(F.when(F.grouping(key) == 0, key) for key in grains)).alias(
        "per"
    )
    plays_with_month = joined.select("*", month_start()).withColumns(
        audience.month_bitmask_columns()
    )
    measures = (
        F.count("*").alias("streams"),
        *sum_columns("revenue"),
        F.bit_or("months").alias("months"),
    )
    aggregated = materialize(
        plays_with_month.groupingSets(list(grains.values()), *keys).agg(
            grain, *measures
        )
    )
    per_user, per_month, per_day, per_hour, per_segment = (
        aggregated.filter(F.col("per") == key) for key in grains
    )
    hourly_influences = insights.influence_counts(
        per_hour, targets, ["listen_hour"], slicers
    )
    additive_aggregates = [
        per_segment.groupBy(*slicers, "platform_id", "stream_source", *targets).agg(
            *sum_columns("streams")
        ),
        per_day.select(*slicers, "listen_date", "streams"),
        insights.influence_counts(per_segment, targets, factors, slicers).unionByName(
            hourly_influences
        ),
    ]
    users, *other_aggregates = run_concurrently(
        plays.sparkSession,
        materialize,
        [_aggregate_audience(per_user, per_month), *additive_aggregates],
    )
    return users, *map(_expand_slicer_combinations, other_aggregates)


def build_dashboard_datasets(
    plays: DataFrame,
    tracks: DataFrame,
    listeners: DataFrame,
    platforms: DataFrame,
    calendar: DataFrame,
) -> dict[str, DataFrame]:
    """Build every dataset in ``PAGES`` from the plays whose date is in the calendar."""
    users, per_segment, per_day, influences = _build_base_aggregates(
        plays, tracks, listeners, calendar
    )

    def group_users(grain: str, *keys: Column | str) -> GroupedData:
        return users.filter(F.col("grain") == grain).groupBy(*SLICER_COLUMNS, *keys)

    signups = listeners.groupBy("country").agg(F.count("*").alias("signed_up_users"))
    cumulative_signups = audience.cumulative_signups_by_month(
        listeners, calendar, ["country"]
    )
    kpis = group_users("all").agg(
        *sum_columns("active_users"), total_revenue().alias("revenue")
    )
    kpis = kpis.withColumn("rpm", revenue_per_thousand("revenue", "active_users"))
    monthly_users = fill_missing_months(
        group_users("month", "month_start").agg(*sum_columns("active_users")),
        calendar,
        SLICER_COLUMNS,
    )
    users_by_tier = group_users("tier", "month_start", tier().alias("tier")).agg(
        F.sum("active_users").alias("users")
    )
    influences = influences.groupBy(
        *SLICER_COLUMNS, "target", "factor", "factor_value"
    ).agg(*sum_columns("support", "hits"))
    return {
        "kpi_cards": _with_retention(kpis, signups),
        "mau_growth": audience.with_growth(monthly_users, SLICER_COLUMNS),
        "premium_free_mix": users_by_tier.withColumn(
            "share_pct", share_pct("users", *SLICER_COLUMNS, "month_start")
        ),
        "retention_trend": _with_retention(
            monthly_users, cumulative_signups, "month_start"
        ),
        "engagement_breakdown": engagement_measures(
            join_dimension(per_segment, platforms, "platform_id"),
            ["main_genre", "service_name", "stream_source"],
            SLICER_COLUMNS,
            "streams",
        ),
        "streams_per_day": per_day.groupBy(*SLICER_COLUMNS, "listen_date").agg(
            *sum_columns("streams")
        ),
        "country_breakdown": group_users("all", "country").agg(
            *sum_columns("streams", "active_users")
        ),
        "key_influencers": insights.rank_influencers(influences, by=SLICER_COLUMNS),
        "decomposition_tree": insights.decomposition_tree(
            per_segment, measure=F.sum("streams"), by=SLICER_COLUMNS
        ),
    }


def _build_manifest(datasets: Mapping[str, DataFrame]) -> DataFrame:
    def summarize_dataset(rows: DataFrame) -> DataFrame:
        is_unsliced = F.col("slicer_mask") == 0
        if "depth" in rows.columns:
            is_unsliced &= F.col("depth") == 0
        streams = (
            count_where(is_unsliced, "streams")
            if "streams" in rows.columns
            else F.lit(None).cast("bigint")
        )
        return rows.agg(
            F.count("*").alias("row_count"), streams.alias("unsliced_streams")
        )

    def summarize_page(names: Sequence[str]) -> DataFrame:
        return union_with_label(
            "dataset", {name: summarize_dataset(datasets[name]) for name in names}
        )

    return union_with_label(
        "page", {page: summarize_page(names) for page, names in PAGES.items()}
    )


def refresh_dashboard(
    plays: DataFrame,
    tracks: DataFrame,
    listeners: DataFrame,
    platforms: DataFrame,
    calendar: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Publish all datasets as the ``DASHBOARD`` bundle and return a manifest with their row counts.

    ``unsliced_streams`` is a control total: it is the same in every dataset that counts plays.
    """
    warehouse.replace_bundle(
        DASHBOARD,
        build_dashboard_datasets(plays, tracks, listeners, platforms, calendar),
    )
    return _build_manifest(warehouse.bundle(DASHBOARD))
