"""Means, covariances and Mahalanobis distances of the array column ``vector``.

Spark aggregates the moments and evaluates the distances. NumPy handles only the small intermediate matrices.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

GAUSSIAN_TYPE = pa.struct(
    {
        "centre": pa.list_(pa.float64()),
        "whitening": pa.list_(pa.float64()),
        "log_determinant": pa.float64(),
    }
)


class Gaussian(NamedTuple):
    """A multivariate normal distribution with its covariance factorised once for repeated distance calculations."""

    centre: list[float]
    whitening: list[float]
    """The inverse of the covariance's Cholesky factor, flattened in row-major order."""
    log_determinant: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean.tolist(),
            np.linalg.inv(factor).ravel().tolist(),
            2 * float(np.log(factor.diagonal()).sum()),
        )

    def literal(self) -> Column:
        """Return this distribution as a literal struct column."""
        return F.struct(
            *(F.lit(value).alias(name) for name, value in self._asdict().items())
        )


def moment_sums(dimensions: int) -> Column:
    """Aggregate the count, sums and sums of products into an array that is additive across disjoint sets of rows."""
    sums = [f"sum(vector[{i}])" for i in range(dimensions)]
    products = [
        f"sum(vector[{i}] * vector[{j}])"
        for i in range(dimensions)
        for j in range(i + 1)
    ]
    return F.expr(f"array(double(count(*)), {', '.join(sums + products)})")


def mean_and_covariance(
    moments: np.ndarray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the maximum likelihood mean and covariance from the output of ``moment_sums``."""
    mean, products = np.split(moments[1:] / moments[0], [dimensions])
    lower = np.zeros((dimensions, dimensions))
    lower[np.tril_indices(dimensions)] = products
    return mean, lower + np.tril(lower, -1).T - np.outer(mean, mean)


def squared_distance(gaussian_col: str, dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` from the ``Gaussian`` struct in ``gaussian_col``."""

    def build_whitened_expr(row: int) -> str:
        return " + ".join(
            f"{gaussian_col}.whitening[{row * dimensions + n}] * (vector[{n}] - {gaussian_col}.centre[{n}])"
            for n in range(row + 1)
        )

    return F.expr(
        " + ".join(f"pow({build_whitened_expr(row)}, 2)" for row in range(dimensions))
    )
