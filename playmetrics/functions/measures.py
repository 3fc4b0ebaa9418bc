"""Column expressions for counts, rates, shares and sums.

Jobs often pre-aggregate plays before a join, so aggregates here take an optional
``weight``: the column holding the number of plays each row represents.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from playmetrics.schemas import MONEY_TOTAL


def to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def ratio(
    numerator: Column | str, denominator: Column | str, places: int | None = None
) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is zero.

    If ``places`` is set, both inputs must be counts. The result is rounded using integer
    arithmetic so that ties always round up.
    """
    numerator = to_column(numerator)
    denominator = to_column(denominator)
    if places is None:
        return F.try_divide(numerator.cast("double"), denominator)
    scaled_numerator = numerator.cast("decimal(25,0)") * (2 * 10**places) + denominator
    return F.when(
        denominator != 0,
        F.call_function("div", scaled_numerator, denominator * 2) / 10**places,
    )


def percent(
    numerator: Column | str, denominator: Column | str, places: int | None = None
) -> Column:
    return ratio(to_column(numerator) * 100, denominator, places)


def round_half_up(value: Column, places: int) -> Column:
    """Round a mean half up, first removing floating-point summation error that could mask an exact tie."""
    return F.round(F.round(value, 9), places)


def share_pct(
    count_col: str, *partition_cols: str, places: int | None = None
) -> Column:
    """Return each row's percentage of its group total. Uses a window, so it is intended for pre-aggregated rows."""
    return percent(
        count_col, F.sum(count_col).over(Window.partitionBy(*partition_cols)), places
    )


def count_plays(weight: str | None = None) -> Column:
    return F.count("*") if weight is None else or_zero(F.sum(weight))


def count_where(condition: Column | str, weight: str | None = None) -> Column:
    """Count plays where ``condition`` is true; nulls are not counted."""
    if weight is None:
        return F.count_if(condition)
    return or_zero(F.sum(F.when(to_column(condition), F.col(weight))))


def true_share(flag: Column | str) -> Column:
    """Return the fraction of non-null ``flag`` values that are true, or null if there are no non-null values."""
    return ratio(F.count_if(flag), F.count(flag))


def rate_pct(
    flag: Column | str, places: int | None = None, weight: str | None = None
) -> Column:
    """Return the percentage of non-null ``flag`` values that are true, or null if there are no non-null values."""
    return percent(
        count_where(flag, weight),
        count_where(to_column(flag).isNotNull(), weight),
        places,
    )


def skip_rate_pct(places: int | None = None, weight: str | None = None) -> Column:
    return rate_pct("is_skipped", places, weight).alias("skip_rate_pct")


def like_rate_pct(places: int | None = None, weight: str | None = None) -> Column:
    return rate_pct("is_liked", places, weight).alias("like_rate_pct")


def flag_counts() -> dict[str, Column]:
    """Return the counts used for skip and like rates, keyed by name. Unlike the rates, they are additive."""
    counts = {
        "streams": F.count("*"),
        "skips": F.count_if("is_skipped"),
        "skip_known": F.count("is_skipped"),
        "likes": F.count_if("is_liked"),
        "like_known": F.count("is_liked"),
    }
    return {name: count.alias(name) for name, count in counts.items()}


def sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def to_money(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used for all revenue totals, treating null as 0."""
    return or_zero(amount).cast(MONEY_TOTAL)


def total_revenue(condition: Column | None = None) -> Column:
    """Return the exact revenue sum, optionally filtered by ``condition``, or 0 if there is no revenue."""
    return to_money(
        F.sum("revenue" if condition is None else F.when(condition, F.col("revenue")))
    )


def revenue_per_thousand(revenue: Column | str, active_users: Column | str) -> Column:
    """Return RPM: revenue per thousand active *users*, not plays."""
    return ratio(revenue, active_users) * 1000


def total_raw_duration() -> Column:
    """Sum raw durations, including negative values, as a control total for load reconciliation."""
    return or_zero(F.sum("listen_duration_sec"))


def total_valid_duration() -> Column:
    """Sum durations, treating negative and null values as 0."""
    return F.sum(F.greatest("listen_duration_sec", F.lit(0)))
