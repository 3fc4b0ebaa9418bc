"""Date period and weekday expressions. Dates are never cast to timestamps; time zone and locale have no effect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmetrics.functions.measures import to_column
from playmetrics.schemas import DAY_NAMES


def month_start(date_col: Column | str = "listen_date") -> Column:
    return F.trunc(date_col, "month").alias("month_start")


def week_start(date_col: Column | str = "listen_date") -> Column:
    """Return the Monday on or before ``date_col``."""
    return F.trunc(date_col, "week").alias("week_start")


def explode_periods(
    grains: Sequence[str], date_col: Column | str = "listen_date"
) -> Column:
    """Explode a date into one ``(grain, period_start)`` row per requested grain: day, week, month or total."""
    period_starts = {
        "day": to_column(date_col),
        "week": week_start(date_col),
        "month": month_start(date_col),
        "total": F.lit(None).cast("date"),
    }
    period_structs = [
        F.struct(
            F.lit(grain).alias("grain"), period_starts[grain].alias("period_start")
        )
        for grain in grains
    ]
    return F.inline(F.array(*period_structs))


def day_name(date_col: Column | str) -> Column:
    return F.get(F.lit(list(DAY_NAMES)), F.weekday(date_col))


def is_weekend(date_col: Column | str) -> Column:
    return F.weekday(date_col) >= DAY_NAMES.index("Saturday")
