"""Revenue metrics. Sums use decimals; only ratios are floating point."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.functions.dates import month_start
from playmetrics.functions.measures import (
    to_money,
    percent,
    revenue_per_thousand,
    total_revenue,
)
from playmetrics.operators.calendar import fill_missing_months, join_calendar


def rpm(plays: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Compute revenue, active users and revenue per thousand active users, overall or per group."""
    return (
        plays.groupBy(*by)
        .agg(
            total_revenue().alias("revenue"),
            F.count_distinct("user_id").alias("active_users"),
        )
        .withColumn("rpm", revenue_per_thousand("revenue", "active_users"))
    )


def monthly_rpm(plays: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute ``rpm`` per calendar month and subscription tier."""
    return rpm(join_calendar(plays, calendar), [month_start(), "is_subscriber"])


def kpi_summary(plays: DataFrame, listeners: DataFrame) -> DataFrame:
    """Return the headline KPIs in one row: active users, revenue per thousand active users, and retention."""
    return (
        rpm(plays)
        .select(
            "active_users",
            listeners.agg(F.count("*")).scalar().alias("signed_up_users"),
            "revenue",
            "rpm",
        )
        .withColumn("retention_rate_pct", percent("active_users", "signed_up_users"))
    )


def monthly_financials(plays: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute clawbacks and gross, net, subscriber and year-to-date revenue for every calendar month."""
    monthly = (
        join_calendar(plays, calendar)
        .groupBy(month_start())
        .agg(
            total_revenue(F.col("revenue") > 0).alias("gross_revenue"),
            total_revenue(F.col("revenue") < 0).alias("clawbacks"),
            total_revenue().alias("net_revenue"),
            total_revenue(F.col("is_subscriber")).alias("subscriber_revenue"),
            F.count_if(F.col("revenue").isNull()).alias("unpriced_streams"),
        )
    )
    ytd_window = Window.partitionBy(F.year("month_start")).orderBy("month_start")
    return fill_missing_months(monthly, calendar).withColumn(
        "ytd_revenue", to_money(F.sum("net_revenue").over(ytd_window))
    )
