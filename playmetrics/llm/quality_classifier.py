"""Score text quality with regularised quadratic discriminant analysis (Friedman 1989).

Each class (good and poor) is modelled as a Gaussian over the transformed text statistics. The log odds of a text
being good are the difference between the two log densities. Unlike a linear model, this detects poor texts at
both extremes of a feature, such as words that are too long or too short, or too much or too little punctuation.

Fitting is a single aggregation over all labelled rows, and scoring is a column expression.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.columns import unwrap_rows, wrap_rows
from playmetrics.llm.gaussians import (
    Gaussian,
    mean_and_covariance,
    moment_sums,
    squared_distance,
)
from playmetrics.llm.text_statistics import style_statistics

# Added to every variance to keep the covariance matrix invertible when a feature is constant.
MIN_VARIANCE = 1e-4


class Discriminant(NamedTuple):
    poor: Gaussian
    good: Gaussian
    prior_log_odds: float


def _feature_columns() -> list[Column]:
    return [F.log1p("n_words"), *style_statistics().values()]


def fit_discriminant(
    text_counts: DataFrame,
    label_col: str,
    pooling: float = 0.05,
    shrinkage: float = 0.05,
) -> Discriminant:
    """Fit the model on ``with_text_counts`` rows where ``label_col`` is 1 (good) or 0 (poor), ignoring other rows.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards its own diagonal by
    ``shrinkage``. Rows are not deduplicated. If either class is missing, the model falls back to the prior: every
    text's score is the proportion of good rows, with add-one (Laplace) smoothing.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("pooling and shrinkage must be from 0 to 1")
    n_features = len(features := _feature_columns())
    labelled = text_counts.select(
        F.col(label_col).cast("double").alias("label"),
        F.array(*features).alias("vector"),
    )
    moments = dict(
        labelled.filter(F.col("label").isin(0, 1))
        .groupBy("label")
        .agg(moment_sums(n_features))
        .collect()
    )
    class_counts = [moments.get(label, [0])[0] for label in (0, 1)]
    prior_log_odds = math.log((class_counts[1] + 1) / (class_counts[0] + 1))
    if not all(class_counts):
        standard_normal = Gaussian.of(np.zeros(n_features), np.eye(n_features))
        return Discriminant(standard_normal, standard_normal, prior_log_odds)

    class_stats = [
        mean_and_covariance(np.array(moments[label]), n_features) for label in (0, 1)
    ]
    pooled_covariance = np.average(
        [covariance for _, covariance in class_stats], axis=0, weights=class_counts
    )

    def regularise(mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        blended = (1 - pooling) * covariance + pooling * pooled_covariance
        diagonal = np.diag(shrinkage * blended.diagonal() + MIN_VARIANCE)
        return Gaussian.of(mean, (1 - shrinkage) * blended + diagonal)

    return Discriminant(
        regularise(*class_stats[0]), regularise(*class_stats[1]), prior_log_odds
    )


def score_quality(text_counts: DataFrame, model: Discriminant) -> DataFrame:
    """Add ``score`` (probability of being good) and ``predicted`` (1 if score >= 0.5) to ``with_text_counts`` rows.

    The score depends only on the counts. Null and empty texts are scored as texts with zero words.
    """
    n_features = len(features := _feature_columns())
    wrapped = wrap_rows(
        text_counts,
        vector=F.array(*features),
        poor=model.poor.literal(),
        good=model.good.literal(),
    )
    distance_diff = squared_distance("poor", n_features) - squared_distance(
        "good", n_features
    )
    log_odds = (
        model.prior_log_odds
        + (distance_diff + model.poor.log_determinant - model.good.log_determinant) / 2
    )
    scored = wrapped.withColumn("score", 1 / (1 + F.exp(-log_odds)))
    return unwrap_rows(
        scored, score=F.col("score"), predicted=(F.col("score") >= 0.5).cast("int")
    )
