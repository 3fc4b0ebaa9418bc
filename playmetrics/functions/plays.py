"""Row-level derived columns and validity checks for plays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmetrics.functions.measures import to_column
from playmetrics.schemas import SOURCES

# Release type labels.
FRONTLINE, CATALOG = "Frontline (new)", "Catalog"
# A play's completion ratio must exceed this threshold to count as engaged.
ENGAGED_ABOVE = 0.5


def completion_ratio(
    listen_duration: Column | str = "listen_duration_sec",
    track_duration: Column | str = "total_duration_sec",
) -> Column:
    """Return the fraction of the track played, capped at 1, or null if the track duration is null or zero."""
    raw_ratio = F.try_divide(listen_duration, track_duration)
    # ``least`` skips nulls, which would make an unknown track look fully played.
    return F.when(raw_ratio > 1, 1.0).otherwise(raw_ratio)


def is_engaged_stream(
    is_skipped: Column | str = "is_skipped",
    listen_duration: Column | str = "listen_duration_sec",
    track_duration: Column | str = "total_duration_sec",
) -> Column:
    """Flag plays that were not skipped and are over 50% complete. Nulls follow SQL three-valued logic."""
    return ~to_column(is_skipped) & (
        F.try_divide(listen_duration, track_duration) > ENGAGED_ABOVE
    )


def release_type(is_frontline: Column | str = "is_frontline") -> Column:
    """Label a track as a new release or back catalog. A false or null flag maps to catalog."""
    return F.when(to_column(is_frontline), FRONTLINE).otherwise(CATALOG)


def tier(is_subscriber: Column | str = "is_subscriber") -> Column:
    is_premium = to_column(is_subscriber)
    return F.when(is_premium, "Premium").when(~is_premium, "Free").otherwise("Unknown")


def has_valid_hour() -> Column:
    return F.col("listen_hour").between(0, 23)


def has_valid_duration() -> Column:
    return F.col("listen_duration_sec") >= 0


def has_known_source() -> Column:
    return F.col("stream_source").isin(*SOURCES)


def part_of_day() -> Column:
    """Bucket ``listen_hour`` into six-hour dayparts starting at midnight. Invalid hours map to null."""
    bucket_index = F.when(
        has_valid_hour(), F.floor(F.col("listen_hour") / 6).cast("int")
    )
    return F.get(
        F.lit(["night", "morning", "afternoon", "evening"]), bucket_index
    ).alias("part_of_day")
