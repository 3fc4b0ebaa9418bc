"""Listener segmentation using k-means clustering on listening behavior."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.plays import part_of_day
from playmetrics.schemas import ALGORITHMIC
from playmetrics.session import materialize, run_concurrently

MAX_ITERATIONS = 1000


def listening_shares(plays: DataFrame) -> DataFrame:
    """Compute each user's share of skipped, algorithmic, paid and evening plays."""
    conditions = {
        "skip_share": F.col("is_skipped"),
        "algorithmic_share": F.col("stream_source") == ALGORITHMIC,
        "paid_share": F.col("is_subscriber"),
        "evening_share": part_of_day() == "evening",
    }
    shares = [
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in conditions.items()
    ]
    return plays.dropna(subset="user_id").groupBy("user_id").agg(*shares)


def listener_segments(
    plays: DataFrame, k: int = 5, seed: int = 0, num_runs: int = 3
) -> DataFrame:
    """Return each user's ``listening_shares`` and ``segment``, using the k-means run with the lowest training cost."""
    users = materialize(listening_shares(plays))
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0).cast("bigint"))
    features = users.withColumn(
        "features", array_to_vector(F.array(*users.columns[1:]))
    )
    estimators = [
        KMeans(k=k, seed=seed + run, maxIter=MAX_ITERATIONS, tol=1e-3)
        for run in range(num_runs)
    ]
    models = run_concurrently(
        plays.sparkSession, lambda estimator: estimator.fit(features), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(f"the segments did not converge in {MAX_ITERATIONS} steps")
    return best_model.transform(features).select(
        *users.columns, F.col("prediction").cast("bigint").alias("segment")
    )
