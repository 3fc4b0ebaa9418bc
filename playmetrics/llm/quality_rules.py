"""Flag texts that fail fixed quality rules or are style outliers for their language and source.

Each group's baseline is its minimum covariance determinant (MCD) estimate (Rousseeuw and Van Driessen 1999):
the mean and covariance of the most tightly clustered 75% of its documents, which is robust to outliers. The
estimate is initialised from the medians, and each concentration step refits it on the nearest documents until
the determinant stops decreasing. The covariance is regularised (Boudt et al. 2020), so small groups and groups
containing only duplicates need no special handling.

Each step is a single aggregation over all documents that sums moments per group and distance bin. The task that
updates a group's estimate therefore receives a few hundred rows regardless of group size, and the estimates stay
in a DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playmetrics.llm.columns import group_key, unwrap_rows, wrap_rows
from playmetrics.llm.gaussians import (
    GAUSSIAN_TYPE,
    Gaussian,
    mean_and_covariance,
    moment_sums,
    squared_distance,
)
from playmetrics.llm.text_statistics import style_statistics
from playmetrics.operators.joins import SkewSafeJoiner, join_dimension
from playmetrics.session import IterationCheckpoint, materialized, shipped

# Minimum standard deviation per feature. Most prose has no digits, symbols or repetition at all,
# and a single phone number or repeated phrase must not make a document an outlier.
TOLERATED_SPREAD = {
    "word_length": 0.05,
    "variety": 0.02,
    "capitals": 0.05,
    "digits": 0.1,
    "symbols": 0.03,
    "punctuation": 0.04,
    "repeated_words": 0.15,
    "repeated_lines": 0.2,
}
# Squared distances from 2^-8 to 2^8 are binned on a log scale, with 16 bins per power of two.
BANDS_PER_DOUBLING, DOUBLINGS = 16, 8
# A group has converged once a step reduces its log determinant by less than this.
CONVERGENCE_TOLERANCE = 0.01
_ESTIMATES_SCHEMA = pa.schema(
    {"group": pa.string(), "estimate": GAUSSIAN_TYPE, "settled": pa.bool_()}
)


def _cube_root_of_chi_square(dof: int) -> NormalDist:
    """Return the Wilson-Hilferty normal approximation for ``dof`` degrees of freedom."""
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof))) * dof ** (1 / 3)


def _consistency_factor(support_fraction: float, n_features: int) -> float:
    """Return the ratio of a Gaussian's covariance to the covariance of its central ``support_fraction``."""
    quantile = _cube_root_of_chi_square(n_features).inv_cdf(support_fraction)
    return support_fraction / _cube_root_of_chi_square(n_features + 2).cdf(quantile)


def _concentration_step(
    bin_moments: np.ndarray, min_stds: Sequence[float], support_fraction: float
) -> Gaussian:
    """Refit a group's estimate on its nearest documents, given per-bin moments in ascending order of distance."""
    counts = bin_moments[:, 0]
    n_features = len(min_stds)
    n_support = math.ceil(support_fraction * counts.sum())
    # Documents in the cutoff bin are treated as ties and share the remaining weight equally.
    weights = np.clip((n_support - (np.cumsum(counts) - counts)) / counts, 0, 1)
    mean, covariance = mean_and_covariance(weights @ bin_moments, n_features)
    # Regularise small groups more strongly, since their variance estimates are less reliable.
    regularisation = np.diag(np.square(min_stds)) * (1 + n_features / n_support)
    return Gaussian.of(
        mean,
        _consistency_factor(support_fraction, n_features) * covariance + regularisation,
    )


def _initial_estimates(vectors: DataFrame, min_stds: Sequence[float]) -> DataFrame:
    # The exact median keeps every distinct value in memory, so round first to reduce cardinality.
    medians = F.array(
        *(
            F.median(F.round(F.col("vector")[i] / std, 1)) * std
            for i, std in enumerate(min_stds)
        )
    )
    initial = Gaussian.of(
        np.zeros(len(min_stds)), np.diag(np.square(min_stds))
    )._replace(log_determinant=math.inf)
    estimates = vectors.groupBy("group").agg(
        initial.literal().withField("centre", medians).alias("estimate")
    )
    return estimates.withColumn("settled", F.lit(False))


def robust_estimates(
    vectors: DataFrame, min_stds: Sequence[float], support_fraction: float = 0.75
) -> DataFrame:
    """Fit an MCD ``estimate`` per ``group`` on the most concentrated ``support_fraction`` of its ``vector`` values.

    ``vectors`` should already be materialised. The squares of ``min_stds`` are added to the variances, which bounds
    each determinant from below and guarantees termination.
    """
    if not 0.5 <= support_fraction < 1:
        raise ValueError("the support must be at least a half and less than all")

    def update_estimate(bins: pa.Table) -> pa.Table:
        estimate = _concentration_step(
            np.array(bins.sort_by("band")["moments"].to_pylist()),
            min_stds,
            support_fraction,
        )
        converged = (
            bins["before"][0].as_py() - estimate.log_determinant < CONVERGENCE_TOLERANCE
        )
        return pa.table(
            [bins["group"][:1], [estimate._asdict()], [converged]],
            schema=_ESTIMATES_SCHEMA,
        )

    log_squared_distance = F.log2(
        F.greatest(squared_distance("estimate", len(min_stds)), F.lit(2.0**-DOUBLINGS))
    )
    distance_bin = F.floor(
        BANDS_PER_DOUBLING * F.least(log_squared_distance, F.lit(DOUBLINGS))
    ).alias("band")
    joiner = SkewSafeJoiner(vectors)
    checkpoint = IterationCheckpoint()
    estimates = checkpoint.store(_initial_estimates(vectors, min_stds))
    while not (unconverged := estimates.where(~F.col("settled"))).isEmpty():
        updated = (
            joiner.join(vectors, unconverged, "group", "inner")
            .groupBy(
                "group", F.col("estimate.log_determinant").alias("before"), distance_bin
            )
            .agg(moment_sums(len(min_stds)).alias("moments"))
            .groupBy("group")
            .applyInArrow(
                shipped(update_estimate), from_arrow_schema(_ESTIMATES_SCHEMA)
            )
        )
        estimates = checkpoint.store(updated.unionByName(estimates.where("settled")))
    return estimates.drop("settled")


def apply_quality_rules(
    text_counts: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    min_words: int = 10,
    max_repeat_percent: int = 20,
    support_fraction: float = 0.75,
    false_positive_rate: float = 1e-5,
) -> DataFrame:
    """Add ``base_failed``, the Mahalanobis ``distance`` and the ``kept`` flag to ``with_text_counts`` rows.

    A text fails the base rules if it has fewer than ``min_words`` words (including null and empty texts), or if more
    than ``max_repeat_percent`` of its words are in repeated n-grams. All other rows, including duplicates, are used
    to fit their group's estimate. They are kept unless their distance exceeds the ``1 - false_positive_rate``
    quantile expected under a Gaussian. Null is a regular grouping value, and a group's only document is never an
    outlier. The distance is null when every row in the group fails the base rules.

    The input is scanned twice, so materialise the counts first.
    """
    features = style_statistics()
    n_words = F.col("n_words")
    wrapped = wrap_rows(
        text_counts,
        group=group_key(*group_cols),
        vector=F.array(*features.values()),
        base_failed=(n_words < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * n_words),
    )
    with materialized(
        wrapped.where(~F.col("base_failed")).select("group", "vector")
    ) as vectors:
        estimates = robust_estimates(
            vectors, [TOLERATED_SPREAD[name] for name in features], support_fraction
        )
    max_distance = (
        _cube_root_of_chi_square(len(features)).inv_cdf(1 - false_positive_rate) ** 1.5
    )
    distance = F.sqrt(squared_distance("estimate", len(features)))
    return unwrap_rows(
        join_dimension(wrapped, estimates, "group").withColumn("distance", distance),
        base_failed=F.col("base_failed"),
        distance=F.col("distance"),
        kept=~F.col("base_failed") & (F.col("distance") <= max_distance),
    )
