"""Listening seasonality by month, week, day and hour, for capacity and content planning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.functions.dates import month_start, explode_periods
from playmetrics.functions.measures import count_where, or_zero, ratio, share_pct
from playmetrics.functions.plays import has_valid_hour
from playmetrics.operators.calendar import join_calendar
from playmetrics.operators.grouping import (
    cross_join_values,
    count_streams_by,
    top_per_group,
)
from playmetrics.operators.joins import select_with_unit_count, join_preaggregated


def seasonality(
    plays: DataFrame, calendar: DataFrame, by_year: bool = False
) -> DataFrame:
    """Count weekday and weekend plays per month of the year. Years are combined unless ``by_year`` is set."""
    month_keys = ["year", "month"] if by_year else ["month"]
    return (
        join_calendar(plays, calendar, *month_keys, "is_weekend")
        .groupBy(*month_keys)
        .agg(
            count_where(~F.col("is_weekend")).alias("weekday_streams"),
            count_where("is_weekend").alias("weekend_streams"),
            F.count("*").alias("total_streams"),
        )
        .orderBy(*month_keys)
    )


def daily_streams(plays: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the calendar with each day's ``streams``, using 0 for days with no plays."""
    per_day = count_streams_by(plays, F.col("listen_date").alias("time_key"))
    return calendar.join(per_day, "time_key", "left").withColumn(
        "streams", or_zero("streams")
    )


def seasonal_lift(plays: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute each month's percentage lift in plays per day over the median month."""
    median_streams_per_day = F.median("streams_per_day").over(Window.partitionBy())
    return (
        daily_streams(plays, calendar)
        .groupBy("month")
        .agg(F.count("*").alias("day_count"), F.sum("streams").alias("streams"))
        .withColumn("streams_per_day", ratio("streams", "day_count"))
        .withColumn(
            "lift_pct", (ratio("streams_per_day", median_streams_per_day) - 1) * 100
        )
    )


def weekend_lift(plays: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare average plays per weekend day and per weekday, which raw monthly counts cannot show."""
    is_weekend = F.col("is_weekend")
    streams = F.col("streams")
    return (
        daily_streams(plays, calendar)
        .groupBy("month")
        .agg(
            F.avg(F.when(~is_weekend, streams)).alias("per_weekday"),
            F.avg(F.when(is_weekend, streams)).alias("per_weekend_day"),
        )
        .withColumn("weekend_ratio", ratio("per_weekend_day", "per_weekday"))
    )


def streams_over_time(
    plays: DataFrame, grains: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Count plays per period at each grain. Plays are scanned once; coarser grains roll up the daily counts."""
    return (
        count_streams_by(plays.dropna(subset="listen_date"), "listen_date")
        .select(explode_periods(grains), "streams")
        .groupBy("grain", "period_start")
        .agg(F.sum("streams").alias("streams"))
    )


def peak_hours(plays: DataFrame, listeners: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` busiest hours overall and per country, for scheduling notifications and releases."""
    valid_plays = select_with_unit_count(
        plays.filter(has_valid_hour()), "user_id", "listen_hour"
    )
    hourly_streams = (
        join_preaggregated(valid_plays, listeners.select("user_id", "country"), "left")
        .groupingSets(
            [["country", "listen_hour"], ["listen_hour"]], "country", "listen_hour"
        )
        .agg(
            F.when(F.grouping("country") == 1, "total")
            .otherwise("country")
            .alias("grain"),
            F.sum("streams").alias("streams"),
        )
        .withColumn("share_pct", share_pct("streams", "grain", "country"))
    )
    top_hours = top_per_group(
        hourly_streams,
        ["grain", "country"],
        [F.desc("streams"), "listen_hour"],
        k,
        "peak_rank",
    )
    return top_hours.select(
        "grain", "country", "peak_rank", "listen_hour", "streams", "share_pct"
    )


def capacity_peaks(
    plays: DataFrame, platforms: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute mean, 95th-percentile and peak hourly plays per platform and month, including hours with no plays."""
    join_keys = ["platform_id", "listen_date", "listen_hour"]
    hour_spine = calendar.select(
        F.col("time_key").alias("listen_date"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(23))).alias("listen_hour"),
    )
    hourly_streams = (
        cross_join_values(hour_spine, platforms.select("platform_id"))
        .join(count_streams_by(plays, *join_keys), join_keys, "left")
        .withColumn("streams", or_zero("streams"))
    )
    # A month has at most 744 hours, so its hourly counts fit in one array.
    monthly_stats = hourly_streams.groupBy("platform_id", month_start()).agg(
        F.avg("streams").alias("mean_streams"),
        F.sort_array(F.collect_list("streams")).alias("loads"),
        F.min(F.struct(-F.col("streams"), "listen_date", "listen_hour")).alias("peak"),
    )
    return monthly_stats.select(
        "platform_id",
        "month_start",
        "mean_streams",
        F.element_at("loads", F.ceil(F.size("loads") * 95 / 100).cast("int")).alias(
            "p95_streams"
        ),
        F.array_max("loads").alias("peak_streams"),
        F.col("peak.listen_date").alias("peak_date"),
        F.col("peak.listen_hour").alias("peak_hour"),
    )
