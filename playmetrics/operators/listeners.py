"""Listener-level metrics: profiles, sessions and subscription history.

Window functions run over a user's daily or hourly aggregates instead of individual plays, so partition size
is bounded by the length of the history, even for the busiest shared account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.functions.measures import (
    flag_counts,
    or_zero,
    percent,
    ratio,
    total_valid_duration,
    sum_columns,
    total_revenue,
)
from playmetrics.functions.plays import has_valid_hour
from playmetrics.operators.calendar import join_calendar, last_day
from playmetrics.operators.grouping import (
    repartition_and_group,
    count_streams_by,
    aggregation_task_count,
)
from playmetrics.operators.joins import SkewSafeJoiner


def _most_played(value_col: str, condition: Column) -> Column:
    """Return the value with the most ``streams`` among rows matching ``condition``. Ties go to the smallest value."""
    return F.min(F.when(condition, F.struct(-F.col("streams"), value_col)))[value_col]


def listener_profiles(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute each listener's play volume, skip and like rates, top genre and best hour for notifications."""
    user_plays = plays.dropna(subset="user_id")
    count_exprs = flag_counts()
    is_first_of_day = (
        F.row_number().over(
            Window.partitionBy("user_id", "listen_date").orderBy("listen_hour")
        )
        == 1
    )
    activity_stats = (
        user_plays.groupBy("user_id", "listen_date", "listen_hour")
        .agg(*count_exprs.values())
        .repartition("user_id")
        .withColumn("opens_day", is_first_of_day & F.isnotnull("listen_date"))
        .groupBy("user_id", "listen_hour")
        .agg(*sum_columns(*count_exprs), F.count_if("opens_day").alias("active_days"))
        .groupBy("user_id")
        .agg(
            *sum_columns("streams", "active_days"),
            percent(F.sum("skips"), F.sum("skip_known")).alias("skip_rate_pct"),
            percent(F.sum("likes"), F.sum("like_known")).alias("like_rate_pct"),
            _most_played("listen_hour", has_valid_hour()).alias("best_hour"),
        )
    )
    # A track with multiple catalog rows counts as one distinct track, but its plays count toward each row's genre.
    track_genres = tracks.groupBy("track_id").agg(
        F.collect_list("main_genre").alias("genres")
    )
    genre_stats = (
        SkewSafeJoiner(user_plays)
        .join(
            count_streams_by(user_plays, "user_id", "track_id"),
            track_genres,
            "track_id",
        )
        .select("*", F.posexplode_outer("genres").alias("listing", "main_genre"))
        .groupBy("user_id", "main_genre")
        .agg(
            *sum_columns("streams"),
            F.count_if(F.isnotnull("track_id") & (or_zero("listing") == 0)).alias(
                "distinct_tracks"
            ),
        )
        .groupBy("user_id")
        .agg(
            *sum_columns("distinct_tracks"),
            _most_played("main_genre", F.isnotnull("main_genre")).alias("top_genre"),
        )
    )
    return activity_stats.join(genre_stats, "user_id").select(
        "user_id",
        "streams",
        "distinct_tracks",
        "active_days",
        "skip_rate_pct",
        "like_rate_pct",
        "best_hour",
        "top_genre",
    )


def listener_totals(plays: DataFrame) -> DataFrame:
    """Aggregate plays, skips, likes, revenue and first and last play dates per user."""
    return (
        plays.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("streams"),
            F.count_if("is_skipped").alias("skips"),
            F.count_if("is_liked").alias("likes"),
            total_revenue().alias("revenue"),
            F.min("listen_date").alias("first_date"),
            F.max("listen_date").alias("last_date"),
        )
    )


def listening_sessions(plays: DataFrame) -> DataFrame:
    """Sessionize each user's plays into runs of consecutive active clock hours. Sessions can span midnight."""
    clock_hour = F.unix_date("listen_date").cast("bigint") * 24 + F.col("listen_hour")
    valid_plays = (
        plays.dropna(subset=["user_id", "listen_date"])
        .filter(has_valid_hour())
        .withColumn("clock_hour", clock_hour)
    )
    num_tasks = aggregation_task_count(plays.select("user_id", "listen_date"))
    hourly_totals = (
        repartition_and_group(valid_plays, num_tasks, "user_id", "clock_hour")
        .agg(
            F.count("*").alias("streams"),
            F.count_if("is_skipped").alias("skips"),
            total_valid_duration().alias("seconds"),
        )
        .repartition(num_tasks, "user_id")
    )
    # Gaps and islands: the hour minus its row number is constant across consecutive hours.
    session_id = F.col("clock_hour") - F.row_number().over(
        Window.partitionBy("user_id").orderBy("clock_hour")
    )
    session_start = F.min("clock_hour")
    return (
        hourly_totals.withColumn("session", session_id)
        .groupBy("user_id", "session")
        .agg(
            F.date_from_unix_date(F.floor(session_start / 24).cast("int")).alias(
                "start_date"
            ),
            F.pmod(session_start, F.lit(24)).alias("start_hour"),
            F.count("*").alias("hour_count"),
            F.sum("streams").alias("streams"),
            F.sum("skips").alias("skips"),
            F.sum("seconds").alias("listened_sec"),
        )
        .drop("session")
    )


def subscription_spells(plays: DataFrame) -> DataFrame:
    """Return each user's alternating free and paid periods. A day counts as paid if it has any subscriber play."""
    user_window = Window.partitionBy("user_id").orderBy("listen_date")
    return (
        plays.dropna(subset=["user_id", "listen_date", "is_subscriber"])
        .groupBy("user_id", "listen_date")
        .agg(
            F.bool_or("is_subscriber").alias("is_subscriber"),
            F.count("*").alias("streams"),
        )
        .withColumn(
            "switched",
            ~F.lag("is_subscriber")
            .over(user_window)
            .eqNullSafe(F.col("is_subscriber")),
        )
        .withColumn("spell_no", F.count_if("switched").over(user_window))
        .groupBy("user_id", "spell_no", "is_subscriber")
        .agg(
            F.min("listen_date").alias("first_date"),
            F.max("listen_date").alias("last_date"),
            F.sum("streams").alias("streams"),
        )
    )


def conversion_funnel(
    plays: DataFrame, listeners: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute the funnel (signed up, played, started free, converted) and median days to convert per country."""
    is_subscriber = F.col("is_subscriber")
    listen_date = F.col("listen_date")
    first_dates = (
        join_calendar(plays, calendar)
        .groupBy("user_id")
        .agg(
            F.min(listen_date).alias("first_day"),
            F.min(F.when(~is_subscriber, listen_date)).alias("first_free"),
            F.min(F.when(is_subscriber, listen_date)).alias("first_paid"),
        )
    )
    is_converted = F.col("first_paid") > F.col("first_free")
    is_free_only = F.col("first_free").isNotNull() & F.col("first_paid").isNull()
    return (
        listeners.join(first_dates, "user_id", "left")
        .groupBy("country")
        .agg(
            F.count("*").alias("signed_up"),
            F.count("first_day").alias("played"),
            F.count_if(is_converted | is_free_only).alias("started_free"),
            F.count_if(is_converted).alias("converted"),
            percent(
                F.count_if(is_converted), F.count_if(is_converted | is_free_only)
            ).alias("conversion_pct"),
            # The exact median keeps one counter per distinct value, so its state is bounded by the calendar's length.
            F.median(
                F.when(is_converted, F.datediff("first_paid", "first_free"))
            ).alias("median_days"),
        )
    )


def listener_survival(
    plays: DataFrame,
    calendar: DataFrame,
    trial_days: int = 28,
    high_skip_threshold: float = 0.25,
    inactivity_days: int = 60,
) -> DataFrame:
    """Compute Kaplan-Meier listener survival curves, split by high or low skip rate in the first ``trial_days``.

    Lifetimes start when the trial ends, so cohorts are assigned before any time at risk accrues. They end at the
    last play, or are right-censored at a cutoff ``inactivity_days`` before the calendar ends: only listeners with
    no plays after the cutoff count as churned. Listeners whose trial ends after their last play or the cutoff are
    excluded. ``high_skip`` is null for listeners with no non-null skip flag during the trial.
    """
    listen_date = F.col("listen_date")
    trial_end = F.col("start")
    last_play_date = F.col("last")
    trial_skip_rate = ratio(
        *(
            F.sum(F.when(listen_date < trial_end, F.col(name)))
            for name in ("skips", "skip_known")
        )
    )
    user_lifetimes = (
        join_calendar(plays.dropna(subset="user_id"), calendar)
        .groupBy("user_id", listen_date)
        .agg(*flag_counts().values())
        .withColumn(
            "start",
            F.date_add(
                F.min(listen_date).over(Window.partitionBy("user_id")), trial_days
            ),
        )
        .groupBy("user_id", trial_end)
        .agg(
            F.max(listen_date).alias("last"),
            (trial_skip_rate >= high_skip_threshold).alias("high_skip"),
        )
        .withColumn("cutoff", F.date_sub(last_day(calendar), inactivity_days))
        .withColumn(
            "lifetime_days",
            F.datediff(F.least(last_play_date, "cutoff"), trial_end).cast("bigint"),
        )
    )
    cohort_window = Window.partitionBy("high_skip")
    return (
        user_lifetimes.filter(F.col("lifetime_days") >= 0)
        .groupBy("high_skip", "lifetime_days")
        .agg(
            F.count("*").alias("at_risk"),
            F.count_if(last_play_date <= F.col("cutoff")).alias("left_users"),
        )
        .withColumn(
            "at_risk",
            F.sum("at_risk").over(cohort_window.orderBy(F.desc("lifetime_days"))),
        )
        .withColumn(
            "survival",
            F.product(1 - ratio("left_users", "at_risk")).over(
                cohort_window.orderBy("lifetime_days")
            ),
        )
    )
