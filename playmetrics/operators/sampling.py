"""Reproducible sampling of the fact table."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.schemas import PLAY_FIELDS


def sample_plays(
    plays: DataFrame,
    seed: int,
    row_id: Column | None = None,
    downsample_factor: int = 12,
    at_most: int = 100_000,
) -> DataFrame:
    """Sample exactly one in ``downsample_factor`` plays, capped at ``at_most``, uniformly without replacement.

    Each play is hashed on the seed, its fields and ``row_id``, and the rows with the lowest hashes are selected.
    ``row_id`` distinguishes duplicate plays. With ``parquet_files.file_position()`` the same files give the
    same sample on any cluster; by default the sample is reproducible only if the partitioning is unchanged.
    """
    total_rows = plays.count()
    sample_size = min(math.ceil(total_rows / downsample_factor), at_most)
    # Only rows whose normalized hash is below this threshold are sorted. The margin is over ten standard deviations.
    threshold = (sample_size + 10 * math.sqrt(sample_size) + 100) / max(total_rows, 1)
    position = F.monotonically_increasing_id() if row_id is None else row_id
    return (
        plays.select(
            *PLAY_FIELDS,
            F.xxhash64(F.lit(seed), position, *PLAY_FIELDS).alias("ticket"),
        )
        .filter(F.col("ticket") / 2.0**64 + 0.5 <= threshold)
        .orderBy("ticket")
        .limit(sample_size)
        .drop("ticket")
    )
