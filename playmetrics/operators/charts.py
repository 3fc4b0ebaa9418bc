"""Datasets for the report's four charts and one-line summary. Rendering is left to downstream tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.measures import or_zero, rate_pct, skip_rate_pct
from playmetrics.operators.grouping import count_streams_by
from playmetrics.operators.joins import select_with_unit_count, join_preaggregated
from playmetrics.schemas import ALGORITHMIC

# Skip rates at or above this percentage are flagged as alerts.
HIGH_SKIP_PCT = 25
# Default breakout featured in the report: track 50 in October.
FEATURED_TRACK, FEATURED_MONTH = 50, 10


def dataset_summary(plays: DataFrame) -> DataFrame:
    """Return one row with the total play count, overall skip rate and algorithmic skip rate."""
    algorithmic_skip = F.when(
        F.col("stream_source") == ALGORITHMIC, F.col("is_skipped")
    )
    return plays.agg(
        F.count("*").alias("streams"),
        skip_rate_pct(1),
        rate_pct(algorithmic_skip, 1).alias("algorithmic_skip_rate_pct"),
    )


def skip_rate_by_source(
    plays: DataFrame, alert_pct: float = HIGH_SKIP_PCT
) -> DataFrame:
    """Compute the unrounded skip rate per non-null source, lowest first, flagging rates at or above ``alert_pct``."""
    return (
        plays.dropna(subset="stream_source")
        .groupBy("stream_source")
        .agg(skip_rate_pct())
        .withColumn("is_alert", or_zero("skip_rate_pct") >= alert_pct)
        .orderBy("skip_rate_pct", "stream_source")
    )


def monthly_volume(plays: DataFrame) -> DataFrame:
    """Count plays by month of year, derived from ``listen_date`` without a calendar join."""
    month = F.month("listen_date").cast("bigint").alias("month")
    return count_streams_by(plays.dropna(subset="listen_date"), month).orderBy("month")


def track_trend(plays: DataFrame, track_id: int = FEATURED_TRACK) -> DataFrame:
    """Count a single track's plays by month of year."""
    return monthly_volume(plays.filter(F.col("track_id") == track_id))


def frontline_share(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute the percentage of frontline and catalog plays, excluding tracks with a null ``is_frontline``."""
    is_frontline = F.col("is_frontline")
    return (
        join_preaggregated(
            select_with_unit_count(plays, "track_id"),
            tracks.select("track_id", "is_frontline"),
        )
        .agg(
            or_zero(rate_pct(is_frontline, weight="streams")).alias("Frontline"),
            or_zero(rate_pct(~is_frontline, weight="streams")).alias("Catalog"),
        )
        .unpivot([], ["Frontline", "Catalog"], "release", "share_pct")
    )


def _as_chart(
    df: DataFrame, label_col: str, amount_col: str, highlighted: Column | None = None
) -> DataFrame:
    return df.select(
        F.col(label_col).cast("string").alias("label"),
        F.col(amount_col).cast("double").alias("amount"),
        (F.lit(False) if highlighted is None else highlighted).alias("highlighted"),
    )


def chart_datasets(
    plays: DataFrame,
    tracks: DataFrame,
    track_id: int = FEATURED_TRACK,
    month: int = FEATURED_MONTH,
) -> dict[str, DataFrame]:
    """Return the four chart datasets keyed by name, each with ``label``, ``amount`` and ``highlighted`` columns."""
    return {
        "skip_rate_by_source": _as_chart(
            skip_rate_by_source(plays),
            "stream_source",
            "skip_rate_pct",
            F.col("is_alert"),
        ),
        "monthly_volume": _as_chart(monthly_volume(plays), "month", "streams"),
        "track_trend": _as_chart(
            track_trend(plays, track_id), "month", "streams", F.col("month") == month
        ),
        "frontline_share": _as_chart(
            frontline_share(plays, tracks), "release", "share_pct"
        ),
    }
