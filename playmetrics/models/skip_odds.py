"""Explanatory and predictive logistic regression models for skips."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.measures import or_zero
from playmetrics.functions.plays import has_known_source, has_valid_hour, part_of_day
from playmetrics.operators.calendar import join_calendar
from playmetrics.operators.joins import with_attributes
from playmetrics.schemas import (
    ALGORITHMIC,
    INTEGER,
    NUMBER,
    RADIO,
    SEARCH,
    TEXT,
    build_schema,
)
from playmetrics.session import materialize, create_small_dataframe

# Precision of the normal prior on track and user log-odds effects. Tracks vary less than users.
PRIOR_PRECISION = {"track_id": 5.0, "user_id": 3.0}
# Clip effects to this magnitude in log-odds, since a single Newton step can overshoot when skips are rare.
MAX_EFFECT = 3.0


def _skip_counts() -> list[Column]:
    return [F.count("*").alias("streams"), F.count_if("is_skipped").alias("skips")]


def _fit_logistic(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray | None:
    """Fit maximum-likelihood coefficients with Newton's method. Return None if there is no unique finite solution."""
    if len(design) == 0 or np.linalg.matrix_rank(design) < design.shape[1]:
        return None
    coefficients = np.zeros(design.shape[1])
    for _ in range(100):
        probability = 1 / (1 + np.exp(-design @ coefficients))
        fisher_information = design.T @ (
            design * (trials * probability * (1 - probability))[:, None]
        )
        if np.linalg.cond(fisher_information) > 1e13 or np.abs(coefficients).max() > 30:
            return None
        step = np.linalg.solve(
            fisher_information, design.T @ (successes - trials * probability)
        )
        coefficients += step / max(1, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-9:
            return coefficients
    return None


def skip_odds_ratios(plays: DataFrame, calendar: DataFrame) -> DataFrame:
    """Estimate skip odds ratios for source, tier and time, each adjusted for the others.

    The reference category is a free user's editorial play on a weekday night. All terms are binary, so Spark
    aggregates the plays into at most 64 groups, and fitting on their counts is equivalent to fitting on
    all plays. Odds ratios are null if they cannot be estimated from the data.
    """
    source = F.col("stream_source")
    day_part = F.col("part_of_day")
    terms = {
        "intercept": F.lit(True),
        **{name.lower(): source == name for name in (ALGORITHMIC, RADIO, SEARCH)},
        "subscriber": F.col("is_subscriber"),
        "weekend": F.col("is_weekend"),
        **{name: day_part == name for name in ("morning", "afternoon", "evening")},
    }
    group_counts = (
        join_calendar(
            plays.dropna(subset=["is_skipped", "is_subscriber"]), calendar, "is_weekend"
        )
        .filter(has_valid_hour() & has_known_source())
        .groupBy(source, "is_subscriber", "is_weekend", part_of_day())
        .agg(*_skip_counts())
        .select("streams", "skips", *[term.alias(name) for name, term in terms.items()])
    )
    matrix = np.array(sorted(group_counts.collect()), dtype=np.int64).reshape(
        -1, 2 + len(terms)
    )
    streams = matrix[:, 0]
    skips = matrix[:, 1]
    design = matrix[:, 2:]
    coefficients = _fit_logistic(design, streams, skips)
    odds_ratios = (
        [None] * len(terms) if coefficients is None else np.exp(coefficients).tolist()
    )
    rows = zip(terms, (streams @ design).tolist(), odds_ratios, strict=True)
    return create_small_dataframe(
        plays.sparkSession,
        rows,
        build_schema(term=TEXT, streams=INTEGER, odds_ratio=NUMBER),
    )


def predict_skips(df: DataFrame, model: Sequence[DataFrame]) -> DataFrame:
    """Add ``skip_probability`` based on each row's source, track and user. Unseen values contribute zero log-odds."""
    effect_cols = [table.columns[1] for table in model]
    probability = 1 / (1 + F.exp(-sum(map(or_zero, effect_cols))))
    return with_attributes(df, effect_cols, *model).select(
        *df.columns, probability.alias("skip_probability")
    )


def fit_skip_model(training_plays: DataFrame) -> list[DataFrame]:
    """Fit log-odds tables for source, track and user in order, each on the residuals of the previous ones."""
    skipped = F.col("is_skipped").cast("double")
    probability = F.col("skip_probability")
    base_log_odds = F.log((F.sum(skipped) + 1) / (F.sum(1 - skipped) + 1))
    model = [
        materialize(
            training_plays.groupBy("stream_source").agg(
                base_log_odds.alias("source_effect")
            )
        )
    ]
    for key, precision in PRIOR_PRECISION.items():
        step = F.sum(skipped - probability) / (
            F.sum(probability * (1 - probability)) + precision
        )
        effect = F.greatest(F.least(step, F.lit(MAX_EFFECT)), F.lit(-MAX_EFFECT)).alias(
            f"{key}_effect"
        )
        model.append(
            materialize(predict_skips(training_plays, model).groupBy(key).agg(effect))
        )
    return model


def skip_prediction(
    plays: DataFrame, calendar: DataFrame, test_from: dt.date
) -> DataFrame:
    """Train on plays before ``test_from`` and return predictions with actual play and skip counts for the rest."""
    valid_plays = join_calendar(
        plays.dropna(subset=["user_id", "track_id", "is_skipped"]).filter(
            has_known_source()
        ),
        calendar,
    )
    is_training = F.col("listen_date") < test_from
    return (
        predict_skips(
            valid_plays.filter(~is_training),
            fit_skip_model(valid_plays.filter(is_training)),
        )
        .groupBy("user_id", "track_id", "stream_source")
        .agg(*_skip_counts(), F.max("skip_probability").alias("skip_probability"))
    )
