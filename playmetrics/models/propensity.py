"""Churn and paid conversion propensity models.

To avoid data leakage, both models train only on data up to the scoring date. Training features are computed
one horizon earlier and labelled with outcomes through the scoring date. The fitted model is then applied to
features as of the scoring date. The actual outcome is reported alongside each score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.measures import count_where
from playmetrics.operators.calendar import join_calendar
from playmetrics.operators.grouping import repartition_and_group, aggregation_task_count
from playmetrics.schemas import ALGORITHMIC
from playmetrics.session import materialize

L2_PENALTY = 0.005


def _snapshots(
    plays: DataFrame, calendar: DataFrame, as_of: dt.date, until: dt.date
) -> DataFrame:
    """Aggregate each user's history and outcomes as of the training date (``is_training``) and the scoring date."""
    if until <= as_of:
        raise ValueError(f"the horizon must end after {as_of}, not on {until}")
    horizon = until - as_of
    count_conditions = {
        "streams": F.lit(True),
        "skips": F.col("is_skipped"),
        "likes": F.col("is_liked"),
        "paid": F.col("is_subscriber"),
        "free": ~F.col("is_subscriber"),
        "algorithmic": F.col("stream_source") == ALGORITHMIC,
    }
    calendar_plays = join_calendar(
        plays.dropna(subset="user_id").filter(F.col("listen_date") <= until), calendar
    )
    num_partitions = aggregation_task_count(plays.select("user_id", "listen_date"))
    daily_counts = (
        repartition_and_group(calendar_plays, num_partitions, "user_id", "listen_date")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .repartition(num_partitions, "user_id")
    )
    age_days = F.col("age")
    is_past = age_days >= 0
    return materialize(
        daily_counts.withColumn(
            "snapshot_day", F.explode(F.lit([as_of - horizon, as_of]))
        )
        .withColumn("age", F.datediff("snapshot_day", "listen_date"))
        .filter(age_days >= -horizon.days)
        .groupBy("user_id", (F.col("snapshot_day") < as_of).alias("is_training"))
        .agg(
            *[
                count_where(is_past, name).alias(f"past_{name}")
                for name in count_conditions
            ],
            F.min(F.when(is_past, age_days)).alias("idle_days"),
            F.max(age_days).alias("tenure_days"),
            F.count_if(is_past).alias("active_days"),
            F.count_if(age_days.between(0, 29)).alias("active_days_30"),
            F.count_if(age_days.between(0, 89)).alias("active_days_90"),
            F.bool_and(is_past).alias("churned"),
            (count_where(~is_past, "paid") > 0).alias("converted"),
        )
        .filter(F.col("past_streams") > 0)
    )


def _feature_vector() -> Column:
    """Build features from rates and recent activity, since lifetime totals would grow between the two snapshots."""
    idle_days = F.col("idle_days")
    active_rate = F.col("active_days") / (F.col("tenure_days") - idle_days + 30)

    def smooth_rate(name: str, prior: float) -> Column:
        """Return a share of the user's plays, smoothed toward ``prior`` with a pseudocount of ten plays."""
        return (F.col(f"past_{name}") + 10 * prior) / (F.col("past_streams") + 10)

    activity = [
        F.log(active_rate),
        *map(
            F.log1p,
            (idle_days, active_rate * idle_days, "active_days_30", "active_days_90"),
        ),
    ]
    rates = [
        smooth_rate("skips", 0.25),
        smooth_rate("likes", 0.02),
        smooth_rate("algorithmic", 0.4),
        smooth_rate("paid", 0),
    ]
    return F.array(*activity, *rates)


def _score(snapshots: DataFrame, label_col: str, score_col: str) -> DataFrame:
    features = snapshots.withColumns(
        {"features": _feature_vector(), "label": F.col(label_col).cast("double")}
    )
    training_set = features.filter("is_training")
    scoring_set = features.filter(~F.col("is_training"))
    num_users, num_positives = training_set.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if 0 < num_positives < num_users:
        training_vectors = training_set.withColumn(
            "features", array_to_vector(F.col("features"))
        )
        model = LogisticRegression(regParam=L2_PENALTY, tol=1e-5).fit(training_vectors)
        # Score with column expressions: the model references its session, which cannot be serialized to tasks
        # once it has observed a DataFrame.
        terms = (
            weight * F.col("features")[i]
            for i, weight in enumerate(model.coefficients.toArray().tolist())
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    else:
        # A classifier needs both classes in the training set, so fall back to the Laplace-smoothed base rate.
        probability = F.lit((num_positives + 1) / (num_users + 2))
    return scoring_set.select(
        "user_id", "past_streams", label_col, probability.alias(score_col)
    )


def churn_prediction(
    plays: DataFrame, calendar: DataFrame, as_of: dt.date, until: dt.date
) -> DataFrame:
    """For each user seen by ``as_of``, predict the probability of no plays from the next day through ``until``."""
    return _score(
        _snapshots(plays, calendar, as_of, until), "churned", "churn_probability"
    )


def conversion_propensity(
    plays: DataFrame, calendar: DataFrame, as_of: dt.date, until: dt.date
) -> DataFrame:
    """For each user with only free plays by ``as_of``, predict the probability of a paid play by ``until``."""
    free_users = _snapshots(plays, calendar, as_of, until).filter(
        (F.col("past_free") > 0) & (F.col("past_paid") == 0)
    )
    return _score(free_users, "converted", "conversion_probability")
