"""Approximate aggregations using fixed-size sketches, for when exact results would shuffle every user or track."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.dates import month_start, explode_periods
from playmetrics.functions.plays import has_valid_duration
from playmetrics.operators.calendar import join_calendar

# 2**14 HyperLogLog registers: at most 16 KiB per day and a standard error below 1%.
USER_SKETCH_BITS = 14
# The quantile rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# This many counters keeps a track's estimation error below 0.1% of the month's plays.
TRACK_COUNTERS = 3000


def daily_user_sketches(plays: DataFrame) -> DataFrame:
    """Return each day's play count and a HyperLogLog sketch of its users."""
    return (
        plays.dropna(subset=["user_id", "listen_date"])
        .groupBy("listen_date")
        .agg(
            F.count("*").alias("streams"),
            F.hll_sketch_agg("user_id", USER_SKETCH_BITS).alias("users"),
        )
    )


def approx_active_users(
    sketches: DataFrame, grains: Sequence[str] = ("day", "week", "month", "total")
) -> DataFrame:
    """Estimate active users per period from ``daily_user_sketches``. Filter them first for a custom date range."""
    return (
        sketches.select(explode_periods(grains), "streams", "users")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("streams").alias("streams"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def approx_listen_quantiles(
    plays: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate listen duration quantiles, in seconds, per discovery source."""
    estimates = F.percentile_approx(
        "listen_duration_sec", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    quantile_map = F.map_from_arrays(
        F.lit(list(percentiles)).cast("array<bigint>"), estimates
    )
    return (
        plays.filter(has_valid_duration())
        .groupBy("stream_source")
        .agg(F.count("*").alias("streams"), quantile_map.alias("quantiles"))
        .select("*", F.explode("quantiles").alias("quantile_pct", "approx_sec"))
        .select("stream_source", "quantile_pct", "streams", "approx_sec")
    )


def approx_heavy_tracks(plays: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find heavy hitters (tracks with at least 1% of a month's plays) using one frequent-items sketch per month.

    The threshold is an estimated 0.9%, so no heavy hitter is missed and no track under 0.8% is returned.
    """
    min_share = 0.009
    top_tracks = F.call_function(
        "approx_top_k",
        F.col("track_id"),
        F.lit(math.ceil(1 / 0.008)),
        F.lit(TRACK_COUNTERS),
    )
    return (
        join_calendar(plays.dropna(subset="track_id"), calendar)
        .groupBy(month_start())
        .agg(F.count("*").alias("month_streams"), top_tracks.alias("leaders"))
        .select("*", F.inline("leaders").alias("track_id", "approx_streams"))
        .filter(F.col("approx_streams") >= F.col("month_streams") * min_share)
        .select("month_start", "track_id", "month_streams", "approx_streams")
    )
