"""The reporting calendar: a date dimension with one row per day, regardless of play volume."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmetrics.functions.dates import day_name, is_weekend, month_start
from playmetrics.operators.grouping import cross_join_values
from playmetrics.operators.joins import broadcast_if_small


def _build_calendar_days(
    date_ranges: DataFrame, start: Column, end: Column
) -> DataFrame:
    offsets = date_ranges.select(
        start.alias("first"), F.explode(F.sequence(F.lit(0), F.datediff(end, start)))
    )
    return offsets.select(F.date_add("first", "col").alias("time_key")).withColumns(
        {
            "year": F.year("time_key").cast("bigint"),
            "month": F.month("time_key").cast("bigint"),
            "day_of_week": day_name("time_key"),
            "is_weekend": is_weekend("time_key"),
        }
    )


def calendar_between(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Build a calendar from ``start`` to ``end``, inclusive."""
    if end < start:
        raise ValueError(f"the calendar cannot end on {end}, before {start}")
    return _build_calendar_days(spark.range(1), F.lit(start), F.lit(end))


def build_calendar(plays: DataFrame) -> DataFrame:
    """Build a calendar covering every day of each year that has at least one play."""
    years = plays.select(F.year("listen_date").alias("year")).dropna().distinct()
    return _build_calendar_days(
        years,
        F.make_date("year", F.lit(1), F.lit(1)),
        F.make_date("year", F.lit(12), F.lit(31)),
    )


def join_calendar(plays: DataFrame, calendar: DataFrame, *attributes: str) -> DataFrame:
    """Inner join plays to the calendar on ``listen_date``, adding the given date attributes."""
    days = calendar.select(F.col("time_key").alias("listen_date"), *attributes)
    return plays.join(broadcast_if_small(days), "listen_date")


def calendar_months(calendar: DataFrame) -> DataFrame:
    """Return the ``month_start`` of each month in the calendar."""
    return calendar.select(month_start("time_key")).distinct()


def first_day(calendar: DataFrame) -> Column:
    return calendar.agg(F.min("time_key")).scalar()


def last_day(calendar: DataFrame) -> Column:
    return calendar.agg(F.max("time_key")).scalar()


def fill_missing_months(
    monthly: DataFrame, calendar: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-filled row for each calendar month missing from a ``by`` group's monthly totals."""
    months = calendar_months(calendar)
    month_spine = (
        cross_join_values(monthly.select(*by).distinct(), months) if by else months
    )
    measures = [
        field for field in monthly.schema if field.name not in month_spine.columns
    ]
    return (
        monthly.unionByName(month_spine, allowMissingColumns=True)
        .groupBy(*month_spine.columns)
        .agg(
            *[
                F.coalesce(F.max(field.name), F.lit(0).cast(field.dataType)).alias(
                    field.name
                )
                for field in measures
            ]
        )
    )


def with_previous_month(
    monthly: DataFrame, columns: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a one-month lag for each ``{new: existing}`` column pair, or null if the previous month is missing."""
    window = Window.partitionBy(*by).orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return monthly.withColumns(
        {
            new: F.when(is_consecutive, F.lag(old).over(window))
            for new, old in columns.items()
        }
    )
