"""Breakout detection for tracks whose play counts spike above their baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.functions.measures import or_zero, ratio
from playmetrics.operators.calendar import first_day, join_calendar
from playmetrics.operators.grouping import (
    repartition_and_group,
    count_streams_by,
    aggregation_task_count,
)

# Minimum ratio of plays to the track's own baseline to count as a breakout.
BREAKOUT_RATIO = 3
# Lookback window and minimum play count for daily alerts.
ALERT_BASELINE_DAYS = 28
ALERT_MIN_STREAMS = 5


def _track_months(
    plays: DataFrame, calendar: DataFrame, month_cols: Sequence[str]
) -> DataFrame:
    return count_streams_by(
        join_calendar(plays.dropna(subset="track_id"), calendar, *month_cols),
        "track_id",
        *month_cols,
    )


def _biggest_spikes(
    monthly: DataFrame,
    numerator: Column,
    denominator: Column,
    tracks: DataFrame,
    min_ratio: float,
    limit: int,
) -> DataFrame:
    """Return the top track-months by spike ratio. Integer operands keep the threshold check and rounding exact."""
    month_cols = [name for name in ("year", "month") if name in monthly.columns]
    return (
        monthly.withColumns({"rise": numerator, "base": denominator})
        .filter(F.col("rise") >= F.col("base") * min_ratio)
        .join(tracks, "track_id")
        .select(
            "track_id",
            "track_title",
            *monthly.columns[1:],
            ratio("rise", "base", 1).alias("spike_ratio"),
        )
        .orderBy(F.desc("spike_ratio"), "track_id", *month_cols, "track_title")
        .limit(limit)
    )


def viral_breakouts(
    plays: DataFrame,
    tracks: DataFrame,
    calendar: DataFrame,
    min_ratio: float = BREAKOUT_RATIO,
    limit: int = 20,
    by_year: bool = False,
) -> DataFrame:
    """Return the track-months with the highest ratio of plays to the track's monthly mean.

    The mean covers only months with plays and includes the spike, so a track needs at least four active months
    to reach three times its mean. The same month is aggregated across years unless ``by_year`` is set.
    """
    track_window = Window.partitionBy("track_id")
    monthly = _track_months(
        plays, calendar, ["year", "month"] if by_year else ["month"]
    )
    numerator = F.col("streams") * F.count("*").over(track_window)
    denominator = F.sum("streams").over(track_window)
    return _biggest_spikes(monthly, numerator, denominator, tracks, min_ratio, limit)


def breakouts_vs_median(
    plays: DataFrame,
    tracks: DataFrame,
    calendar: DataFrame,
    min_ratio: float = BREAKOUT_RATIO,
    limit: int = 20,
) -> DataFrame:
    """Return the top track-months by ratio of plays to the track's monthly median, which is robust to spikes."""
    monthly = _track_months(plays, calendar, ["month"]).withColumn(
        "median_streams", F.median("streams").over(Window.partitionBy("track_id"))
    )
    numerator = F.col("streams") * 2
    denominator = (F.col("median_streams") * 2).cast("bigint")
    return _biggest_spikes(monthly, numerator, denominator, tracks, min_ratio, limit)


def track_days(plays: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count plays per track and calendar day, repartitioning to a fixed target size per task."""
    keys = ("track_id", "listen_date")
    calendar_plays = join_calendar(plays.dropna(subset="track_id"), calendar)
    return repartition_and_group(
        calendar_plays, aggregation_task_count(plays.select(*keys)), *keys
    ).agg(F.count("*").alias("streams"))


def daily_breakouts(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Filter ``track_days`` to breakouts against the previous four weeks, counting days with no plays as zero.

    The first four weeks of the calendar are excluded because their baseline is incomplete.
    """
    baseline_window = (
        Window.partitionBy("track_id")
        .orderBy(F.unix_date("listen_date"))
        .rangeBetween(-ALERT_BASELINE_DAYS, -1)
    )
    scaled_streams = F.col("streams") * ALERT_BASELINE_DAYS
    return (
        daily.withColumn(
            "prior_streams", or_zero(F.sum("streams").over(baseline_window))
        )
        .filter(
            (F.col("streams") >= ALERT_MIN_STREAMS)
            & (scaled_streams >= F.col("prior_streams") * BREAKOUT_RATIO)
        )
        .filter(F.datediff("listen_date", first_day(calendar)) >= ALERT_BASELINE_DAYS)
        .withColumn("spike_ratio", ratio(scaled_streams, "prior_streams"))
    )
