"""Interpretable segments with high skip rates, taken from the leaves of a shallow decision tree.

Plays are scanned once and pre-aggregated by attribute combination. Each tree level then takes one
aggregation over those counts. By default, a quarter of the listeners are held out of training so that
every segment has an out-of-sample skip rate.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.functions.measures import (
    count_where,
    percent,
    ratio,
    share_pct,
    sum_columns,
)
from playmetrics.functions.plays import part_of_day
from playmetrics.operators.grouping import unpivot_factors, top_per_group
from playmetrics.operators.insights import SEGMENT_FACTORS, skip_cells

# Minimum difference in skip rates required for a split, in standard errors.
MIN_Z_SCORE = 4


class Condition(NamedTuple):
    factor: str
    value: str
    holds: bool

    def __str__(self) -> str:
        return f"{self.factor} {'is' if self.holds else 'is not'} {self.value!r}"


Rule = tuple[Condition, ...]


def _leaf_index(leaves: Sequence[Rule]) -> Column:
    """Return the index of the leaf whose rule matches each row."""
    cases = []
    for index, rule in enumerate(leaves):
        predicate = F.lit(True)
        for factor, value, holds in rule:
            predicate &= F.col(factor).cast("string").eqNullSafe(value) == holds
        cases.append(F.when(predicate, index))
    return F.coalesce(*cases)


def _split_leaves(
    counts: DataFrame, factors: Sequence[str], leaves: Sequence[Rule], min_share: float
) -> list[Rule]:
    """Split each leaf on the factor value that best separates skips from non-skips, if any split qualifies."""
    n_left, skips = F.col("streams"), F.col("skips")
    leaf_window = Window.partitionBy("leaf", "factor")
    n_right = F.sum(n_left).over(leaf_window) - n_left
    rate = F.sum(skips).over(leaf_window) / (n_left + n_right)
    z_score = ratio(
        F.abs(skips - n_left * rate),
        F.sqrt(rate * (1 - rate) * n_left * n_right / (n_left + n_right)),
    )
    smaller_share = F.least(n_left, n_right) / F.sum(n_left).over(
        Window.partitionBy("factor")
    )
    candidates = (
        unpivot_factors(
            counts.withColumn("leaf", _leaf_index(leaves)),
            factors,
            keep=["leaf", "streams", "skips"],
        )
        .groupBy("leaf", "factor", "factor_value")
        .agg(*sum_columns("streams", "skips"))
        # Both values of a boolean factor produce the same split, so round to make their scores tie.
        .withColumns({"z_score": F.round(z_score, 6), "smaller_share": smaller_share})
        .dropna(subset="factor_value")
        .filter(
            (F.col("z_score") >= MIN_Z_SCORE) & (F.col("smaller_share") >= min_share)
        )
    )
    best_splits = top_per_group(
        candidates, ["leaf"], [F.desc("z_score"), "factor", "factor_value"], 1, "choice"
    )
    splits_by_leaf = {
        row.leaf: (row.factor, row.factor_value) for row in best_splits.collect()
    }
    new_leaves = []
    for index, rule in enumerate(leaves):
        if index in splits_by_leaf:
            new_leaves += [
                (*rule, Condition(*splits_by_leaf[index], holds))
                for holds in (True, False)
            ]
        else:
            new_leaves.append(rule)
    return new_leaves


def skip_top_segments(
    plays: DataFrame,
    factors: Sequence[str] = SEGMENT_FACTORS,
    k: int = 5,
    max_depth: int = 3,
    min_share: float = 0.01,
    held_out_share: float = 0.25,
) -> DataFrame:
    """Return up to ``k`` disjoint segments with above-average skip rates, ranked highest first.

    ``plays`` must contain the ``factors`` columns; ``part_of_day`` is always added as a factor. Each rule
    has at most ``max_depth`` conditions and covers roughly ``min_share`` of the plays or more.

    About ``held_out_share`` of the listeners are excluded from training, selection and ranking, so
    ``held_out_skip_rate_pct`` is an out-of-sample estimate. The other metrics are computed over all plays.
    """
    held_out = F.col("held_out")
    unit_hash = F.xxhash64("user_id") / 2.0**64 + 0.5
    counts = skip_cells(
        plays,
        [*factors, part_of_day(), (unit_hash >= 1 - held_out_share).alias("held_out")],
    )
    leaves: list[Rule] = [()]
    for _ in range(max_depth):
        leaves = _split_leaves(
            counts.filter(~held_out), [*factors, "part_of_day"], leaves, min_share
        )

    def lift(skips: str, streams: str) -> Column:
        global_window = Window.partitionBy()
        return ratio(
            ratio(skips, streams),
            ratio(F.sum(skips).over(global_window), F.sum(streams).over(global_window)),
        )

    segments = (
        counts.groupBy(
            F.get(
                F.lit([" and ".join(map(str, rule)) for rule in leaves]),
                _leaf_index(leaves),
            ).alias("rule")
        )
        .agg(
            *sum_columns("streams", "skips"),
            *(
                count_where(~held_out, measure).alias(f"training_{measure}")
                for measure in ("streams", "skips")
            ),
            percent(F.sum("skips"), F.sum("streams")).alias("skip_rate_pct"),
            percent(
                count_where(held_out, "skips"), count_where(held_out, "streams")
            ).alias("held_out_skip_rate_pct"),
        )
        .withColumns(
            {"share_pct": share_pct("streams"), "lift": lift("skips", "streams")}
        )
        .withColumn("training_lift", lift("training_skips", "training_streams"))
        .filter(F.col("training_lift") > 1)
    )
    return top_per_group(
        segments, [], [F.desc("training_lift"), "rule"], k, "segment_rank"
    ).select(
        "segment_rank",
        "rule",
        "streams",
        "share_pct",
        "skip_rate_pct",
        "lift",
        "held_out_skip_rate_pct",
    )
