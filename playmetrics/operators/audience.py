"""Active user, growth and retention metrics.

All user counts are exact. Distinct counts are not additive across groups, so each grain is computed from
deduplicated user rows. Those rows are shuffled by user, never by month or country alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.functions.dates import month_start
from playmetrics.functions.measures import (
    count_where,
    or_zero,
    percent,
    share_pct,
    sum_columns,
)
from playmetrics.functions.plays import tier
from playmetrics.operators.calendar import (
    calendar_months,
    fill_missing_months,
    join_calendar,
    with_previous_month,
)
from playmetrics.operators.grouping import cross_join_values, aggregation_task_count

# An *era* is a block of this many months. A user's active months within an era are stored as one bitmask.
MONTHS_PER_ERA = 48


def _user_plays(plays: DataFrame, calendar: DataFrame) -> DataFrame:
    return join_calendar(plays.dropna(subset="user_id"), calendar)


def _user_months(plays: DataFrame, calendar: DataFrame) -> DataFrame:
    return _user_plays(plays, calendar).select("user_id", month_start()).distinct()


def active_users(plays: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Count distinct users with at least one play, overall or per group."""
    return plays.groupBy(*by).agg(F.count_distinct("user_id").alias("active_users"))


def month_bitmask_columns() -> dict[str, Column]:
    """Encode a play's month as an ``era`` and a ``months`` bitmask. Aggregate the bitmasks with ``bit_or``."""
    month_index = F.year("listen_date") * 12 + F.month("listen_date") - 1
    month_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(month_index, F.lit(MONTHS_PER_ERA))
    )
    return {
        "era": F.floor(month_index / MONTHS_PER_ERA).cast("int"),
        "months": month_mask,
    }


def active_users_by_grouping_sets(
    users: DataFrame,
    aggregates: DataFrame,
    grouping_sets: Sequence[Sequence[str]],
    measures: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact ``active_users`` and sum the ``measures`` for each grouping set, within each ``by`` group.

    The first grouping set must list all keys, including ``month_start``. Each ``by_<key>`` flag indicates whether
    a row is grouped by that key. ``aggregates`` contains the keys and measures. ``users`` contains ``user_id`` and
    the keys, with the month encoded by ``month_bitmask_columns`` to avoid shuffling one row per user per month.
    """
    keys = grouping_sets[0]
    flags = [f"by_{key}" for key in grouping_sets[0]]

    def build_group_key(grouping_set: Sequence[str]) -> Column:
        key_cols = [
            F.when(F.lit(key in grouping_set), F.col(key)).alias(key) for key in keys
        ]
        return F.struct(
            *key_cols, *[F.lit(key in grouping_set).alias(f"by_{key}") for key in keys]
        )

    # month_start temporarily holds the era and is converted to a date after users are counted.
    user_eras = users.dropna(subset="user_id").withColumn("month_start", F.col("era"))
    month_mask = F.when(F.col("by_month_start"), F.col("months")).otherwise(1)
    bit_range = F.sequence(
        F.bit_count(month_mask.bitwiseAND(-month_mask) - 1),
        F.ceil(F.log2(month_mask)).cast("int"),
    )
    month_index = F.col("month_start") * MONTHS_PER_ERA + F.col("bit")
    # Repartition by user before exploding. Native grouping sets would shuffle each user once per set.
    active_counts = (
        user_eras.repartition(aggregation_task_count(users), "user_id")
        .select(
            "user_id",
            *by,
            "months",
            F.inline(F.array(*map(build_group_key, grouping_sets))),
        )
        .groupBy("user_id", *by, *keys, *flags)
        .agg(F.bit_or("months").alias("months"))
        .withColumn("bit", F.explode(bit_range))
        .filter(F.bit_get(month_mask, F.col("bit")) == 1)
        .groupBy(*by, *keys, *flags, "bit")
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "month_start",
            F.add_months(F.make_date(F.lit(1), F.lit(1), F.lit(1)), month_index - 12),
        )
    )
    totals = aggregates.groupingSets(
        [[*by, *grouping_set] for grouping_set in grouping_sets], *by, *keys
    ).agg(
        *[(F.grouping(key) == 0).alias(f"by_{key}") for key in keys],
        *sum_columns(*measures),
    )
    return (
        active_counts.unionByName(totals, allowMissingColumns=True)
        .groupBy(*by, *keys, *flags)
        .agg(
            or_zero(F.sum("active_users")).alias("active_users"),
            *sum_columns(*measures),
        )
    )


def active_users_with_subtotals(plays: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count active users by month and platform, with subtotals for each dimension and a grand total."""
    grain = F.get(
        F.lit(["month_platform", "month", "platform", "total"]),
        F.grouping_id().cast("int"),
    )
    return (
        _user_plays(plays, calendar)
        .select("user_id", month_start(), "platform_id")
        .distinct()
        .cube("month_start", "platform_id")
        .agg(grain.alias("grain"), F.count_distinct("user_id").alias("active_users"))
        .select("grain", "month_start", "platform_id", "active_users")
    )


def monthly_active_users(plays: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count active users per calendar month, returning 0 for months with no plays."""
    return fill_missing_months(
        active_users(join_calendar(plays, calendar), [month_start()]), calendar
    )


def with_growth(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the previous month's ``active_users`` and the month-over-month growth percentage."""
    lagged = with_previous_month(monthly, {"previous_users": "active_users"}, by)
    return lagged.withColumn(
        "growth_pct",
        percent(F.col("active_users") - F.col("previous_users"), "previous_users"),
    )


def mau_growth(plays: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute monthly active users and month-over-month growth."""
    return with_growth(monthly_active_users(plays, calendar))


def premium_free_mix(plays: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute monthly user counts and shares by tier. Users who change tier within a month count in both."""
    return (
        active_users(_user_plays(plays, calendar), [month_start(), "is_subscriber"])
        .select(
            "month_start", tier().alias("tier"), F.col("active_users").alias("users")
        )
        .withColumn("share_pct", share_pct("users", "month_start"))
    )


def retention_rate(
    plays: DataFrame, listeners: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the percentage of signed-up users with at least one play, overall or by listener attributes."""
    active_flags = plays.select("user_id", F.lit(True).alias("is_active")).distinct()
    return (
        listeners.join(active_flags, "user_id", "left")
        .groupBy(*by)
        .agg(
            F.count("*").alias("signed_up_users"),
            F.count("is_active").alias("active_users"),
        )
        .withColumn("retention_rate_pct", percent("active_users", "signed_up_users"))
    )


def _cohorts(listeners: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return (
        listeners.dropna(subset="signup_date")
        .groupBy(*by, month_start("signup_date").alias("cohort_month"))
        .agg(F.count("*").alias("cohort_size"))
    )


def cumulative_signups_by_month(
    listeners: DataFrame, calendar: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count cumulative sign-ups as of the end of each calendar month."""
    return (
        cross_join_values(_cohorts(listeners, by), calendar_months(calendar))
        .groupBy(*by, "month_start")
        .agg(
            count_where(
                F.col("cohort_month") <= F.col("month_start"), "cohort_size"
            ).alias("signed_up_users")
        )
    )


def retention_trend(
    plays: DataFrame, listeners: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute monthly active users as a percentage of cumulative sign-ups at month end."""
    return (
        monthly_active_users(plays, calendar)
        .join(cumulative_signups_by_month(listeners, calendar), "month_start", "left")
        .fillna(0, "signed_up_users")
        .withColumn("retention_rate_pct", percent("active_users", "signed_up_users"))
    )


def cohort_retention(
    plays: DataFrame, listeners: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute the percentage of each monthly sign-up cohort active in each calendar month from sign-up onward."""
    active_counts = (
        _user_months(plays, calendar)
        .join(listeners, "user_id")
        .groupBy(month_start("signup_date").alias("cohort_month"), "month_start")
        .agg(F.count("*").alias("active_users"))
    )
    return (
        cross_join_values(_cohorts(listeners), calendar_months(calendar))
        .filter(F.col("month_start") >= F.col("cohort_month"))
        .join(active_counts, ["cohort_month", "month_start"], "left")
        .select(
            "cohort_month",
            "month_start",
            F.months_between("month_start", "cohort_month")
            .cast("bigint")
            .alias("months_since"),
            "cohort_size",
            or_zero("active_users").alias("active_users"),
            percent(or_zero("active_users"), "cohort_size").alias("retention_pct"),
        )
    )


def growth_accounting(plays: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count new, retained, returning and churned users per month."""
    last_active = F.lag("month_start").over(
        Window.partitionBy("user_id").orderBy("month_start")
    )
    previous_month = F.add_months("month_start", -1)
    monthly = (
        _user_months(plays, calendar)
        .withColumn("last_active", last_active)
        .groupBy("month_start")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.col("last_active").isNull()).alias("new_users"),
            F.count_if(F.col("last_active") == previous_month).alias("retained_users"),
            F.count_if(F.col("last_active") < previous_month).alias("returning_users"),
        )
    )
    churned = or_zero("previous_users") - F.col("retained_users")
    return with_previous_month(
        fill_missing_months(monthly, calendar), {"previous_users": "active_users"}
    ).select(
        "month_start",
        "new_users",
        "retained_users",
        "returning_users",
        churned.alias("churned_users"),
        percent(churned, "previous_users").alias("churn_pct"),
    )


def rolling_active_users(
    plays: DataFrame, calendar: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute active users over each trailing window, plus stickiness, for every calendar day.

    Each user is counted once per day, based on their most recent active date. Active dates are
    pre-aggregated by the gap to the user's next active date, and only those counts are exploded over
    the days they cover. This avoids duplicating user rows for each window.
    """
    min_days = min(window_days)
    max_days = max(window_days)
    next_active_date = F.lead("listen_date").over(
        Window.partitionBy("user_id").orderBy("listen_date")
    )
    daily = (
        _user_plays(plays, calendar)
        .select("user_id", "listen_date")
        .distinct()
        .withColumn(
            "gap", F.least(F.datediff(next_active_date, "listen_date"), F.lit(max_days))
        )
        .groupBy("listen_date", "gap")
        .agg(F.count("*").alias("users"))
        .withColumn("idle_days", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
        .groupBy(F.date_add("listen_date", "idle_days").alias("time_key"))
        .agg(
            *[
                count_where(F.col("idle_days") < days, "users").alias(f"users_{days}d")
                for days in window_days
            ]
        )
    )
    return (
        calendar.select("time_key")
        .join(daily, "time_key", "left")
        .fillna(0)
        .withColumn(
            "stickiness_pct", percent(f"users_{min_days}d", f"users_{max_days}d")
        )
    )


def platform_overlap(plays: DataFrame, platforms: DataFrame) -> DataFrame:
    """Compute the audience overlap for each pair of platforms.

    Users are pre-aggregated by the set of platforms they use, so pairs are generated per set, not per user.
    """
    ids = platforms.select("platform_id")
    platform_sets = (
        plays.select("user_id", "platform_id")
        .dropna()
        .distinct()
        .filter(
            F.array_contains(
                ids.agg(F.collect_list("platform_id")).scalar(), F.col("platform_id")
            )
        )
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("platform_id")).alias("mix"))
        .groupBy("mix")
        .agg(F.count("*").alias("users"))
    )
    # Add an empty platform set so that every pair appears in the output even when there are no plays.
    empty_set = plays.sparkSession.range(1).select(
        F.array().cast("array<bigint>").alias("mix"), F.lit(0).alias("users")
    )
    pairs = cross_join_values(
        cross_join_values(platform_sets.unionByName(empty_set), ids.toDF("platform_a")),
        ids.toDF("platform_b"),
    )
    uses_a = F.array_contains("mix", F.col("platform_a"))
    uses_b = F.array_contains("mix", F.col("platform_b"))
    return (
        pairs.filter(F.col("platform_a") < F.col("platform_b"))
        .groupBy("platform_a", "platform_b")
        .agg(
            count_where(uses_a, "users").alias("users_a"),
            count_where(uses_b, "users").alias("users_b"),
            count_where(uses_a & uses_b, "users").alias("shared_users"),
            percent(
                count_where(uses_a & uses_b, "users"),
                count_where(uses_a | uses_b, "users"),
            ).alias("overlap_pct"),
        )
    )
