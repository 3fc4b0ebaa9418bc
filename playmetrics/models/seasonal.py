"""Month and weekday seasonality factors, and a revenue forecast based on them.

Spark aggregates the plays into one short series per country or platform, with at most one row per calendar day.
Each series is then fitted independently within a single task.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.measures import to_money, or_zero, total_revenue
from playmetrics.operators.calendar import calendar_between, join_calendar
from playmetrics.operators.grouping import cross_join_values, count_streams_by
from playmetrics.operators.joins import with_attributes
from playmetrics.session import shipped

MAX_ITERATIONS = 10_000


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray | float) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros(len(numerator)), where=denominator > 0
    )


def _fit_factors(
    month: np.ndarray, weekday: np.ndarray, days: np.ndarray, amount: np.ndarray
) -> tuple[dict[int, float], dict[str, float]]:
    """Fit multiplicative month and weekday factors that reproduce the totals for every month and weekday.

    Uses iterative proportional fitting. Each row represents ``days`` days with a total of ``amount``.
    Weekday factors are normalized to a mean of 1, so a month's factor is its daily level.
    """
    months, month_index = np.unique(month, return_inverse=True)
    weekdays, weekday_index = np.unique(weekday, return_inverse=True)
    exposure = np.zeros((len(months), len(weekdays)))
    np.add.at(exposure, (month_index, weekday_index), days)
    month_totals = np.bincount(month_index, amount)
    weekday_totals = np.bincount(weekday_index, amount)

    weekday_factors = np.ones(len(weekdays))
    for _ in range(MAX_ITERATIONS):
        fitted = _safe_divide(
            weekday_totals,
            _safe_divide(month_totals, exposure @ weekday_factors) @ exposure,
        )
        previous_factors = weekday_factors
        weekday_factors = _safe_divide(fitted, fitted.mean())
        if np.abs(weekday_factors - previous_factors).max() < 1e-14:
            break
    else:
        raise RuntimeError(
            f"the seasonal factors did not converge in {MAX_ITERATIONS} sweeps"
        )
    levels = _safe_divide(month_totals, exposure @ weekday_factors)
    return dict(zip(months.tolist(), levels, strict=True)), dict(
        zip(weekdays.tolist(), weekday_factors, strict=True)
    )


@shipped
def _country_factors(cells: pa.Table) -> pa.Table:
    levels, weekday_factors = _fit_factors(
        *(
            cells[name].to_numpy()
            for name in ("month", "day_of_week", "days", "streams")
        )
    )
    return pa.table(
        {
            "country": pa.repeat(
                cells["country"][0], len(levels) + len(weekday_factors)
            ),
            "factor_kind": ["month"] * len(levels) + ["weekday"] * len(weekday_factors),
            "label": [*map(str, levels), *weekday_factors],
            "factor": [*levels.values(), *weekday_factors.values()],
        }
    )


def seasonal_factors(
    plays: DataFrame, listeners: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Decompose each country's daily plays into multiplicative month and weekday factors.

    Fitting both jointly keeps a month with five weekends from getting an inflated factor.
    """
    cell_cols = ["month", "day_of_week"]
    with_country = with_attributes(plays, ["country"], listeners)
    counts = count_streams_by(
        join_calendar(with_country, calendar, *cell_cols),
        "country",
        F.struct(*cell_cols).alias("cell"),
    )
    countries = counts.groupBy("country").agg(
        F.map_from_entries(F.collect_list(F.struct("cell", "streams"))).alias("played")
    )
    exposure = calendar.groupBy(F.struct(*cell_cols).alias("cell")).agg(
        F.count("*").alias("days")
    )
    return (
        cross_join_values(
            countries, exposure.select(F.struct("cell", "days").alias("slot"))
        )
        .select(
            "country",
            "slot.cell.*",
            "slot.days",
            or_zero(F.col("played")[F.col("slot.cell")]).alias("streams"),
        )
        .groupBy("country")
        .applyInArrow(
            _country_factors,
            "country string, factor_kind string, label string, factor double",
        )
    )


def _forecast_level(levels: dict[int, float], month: int) -> float:
    """Forecast a month's level as the trend times the level-to-trend ratio of the same month a year earlier.

    The trend is a Theil-Sen fit to the monthly levels, which is robust to a few peak months.
    With only one month of history, the slope is zero.
    """
    months = np.array(list(levels))
    values = np.array(list(levels.values()))
    i, j = np.triu_indices(len(months), 1)
    slope = (
        np.median((values[j] - values[i]) / (months[j] - months[i])) if len(j) else 0.0
    )
    trend = np.median(values + slope * (month - months))
    prior_year_trend = trend - 12 * slope
    if levels.get(month - 12, 0) <= 0 or prior_year_trend <= 0:
        return max(trend, 0.0)
    # Clip the seasonal adjustment, since a launch month is a poor estimate of seasonality.
    return max(trend, 0.0) * np.clip(levels[month - 12] / prior_year_trend, 0.5, 2.0)


def _clip_outliers(amount: np.ndarray, month: np.ndarray) -> np.ndarray:
    """Clip daily amounts between zero and twice their month's 90th percentile so outliers do not skew seasonality."""
    upper_bounds = {
        month_no: 2 * np.quantile(amount[month == month_no], 0.9)
        for month_no in np.unique(month)
    }
    return np.minimum(amount, [upper_bounds[month_no] for month_no in month]).clip(
        min=0
    )


@shipped
def _platform_forecast(days: pa.Table) -> pa.Table:
    days = days.sort_by("listen_date")
    is_future = days["is_ahead"].to_numpy()
    month = days["month_no"].to_numpy()
    weekday = days["day_of_week"].to_numpy()
    history = _clip_outliers(
        days["actual_revenue"].cast(pa.float64()).to_numpy()[~is_future],
        month[~is_future],
    )
    forecast = np.zeros(is_future.sum())
    if history.any():
        levels, weekday_factors = _fit_factors(
            month[~is_future], weekday[~is_future], np.ones(len(history)), history
        )
        future_days = zip(month[is_future], weekday[is_future], strict=True)
        forecast = [
            _forecast_level(levels, month_no) * weekday_factors.get(day_name, 1.0)
            for month_no, day_name in future_days
        ]
    actuals = days.filter(is_future).select(
        ["platform_id", "listen_date", "actual_revenue"]
    )
    return actuals.append_column("forecast_revenue", pa.array(forecast, pa.float64()))


def revenue_forecast(
    plays: DataFrame,
    platforms: DataFrame,
    calendar: DataFrame,
    start_date: dt.date,
    end_date: dt.date,
) -> DataFrame:
    """Forecast daily revenue per platform for ``start_date`` to ``end_date`` from earlier days, alongside actuals."""
    day = F.col("listen_date")
    actuals = (
        join_calendar(plays, calendar)
        .groupBy("platform_id", day)
        .agg(total_revenue().alias("actual_revenue"))
    )
    days = calendar.filter(F.col("time_key") < start_date).unionByName(
        calendar_between(plays.sparkSession, start_date, end_date)
    )
    return (
        cross_join_values(
            days.withColumnRenamed("time_key", "listen_date"),
            platforms.select("platform_id"),
        )
        .join(actuals, ["platform_id", "listen_date"], "left")
        .select(
            "platform_id",
            day,
            "day_of_week",
            (F.year(day) * 12 + F.month(day)).alias("month_no"),
            (day >= start_date).alias("is_ahead"),
            to_money("actual_revenue").alias("actual_revenue"),
        )
        .groupBy("platform_id")
        .applyInArrow(
            _platform_forecast,
            "platform_id bigint, listen_date date, actual_revenue decimal(28,6), forecast_revenue double",
        )
    )
