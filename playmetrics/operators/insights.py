"""Key influencer and drill-down analyses that identify which attributes explain a measure.

Input plays must already include the attributes; use ``joins.with_attributes`` to add them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.functions.measures import (
    count_plays,
    count_where,
    percent,
    ratio,
    sum_columns,
)
from playmetrics.operators.grouping import unpivot_factors
from playmetrics.schemas import INTEGER, NUMBER, TEXT, build_schema
from playmetrics.session import materialize, create_small_dataframe

SEGMENT_FACTORS = (
    "country",
    "is_frontline",
    "is_subscriber",
    "main_genre",
    "platform_id",
    "stream_source",
)
INFLUENCE_FACTORS = (*SEGMENT_FACTORS, "listen_hour")
INFLUENCE_TARGETS = ("is_skipped", "is_liked")
DRILL_PATH = ("stream_source", "main_genre", "country")
# Each additional factor in a grouping set multiplies the number of groups a task holds.
FACTORS_PER_CELL = 4

_PATH_STEP_SCHEMA = build_schema(
    step_no=INTEGER,
    factor=TEXT,
    factor_value=TEXT,
    streams=INTEGER,
    skip_rate_pct=NUMBER,
)


def influence_counts(
    cells: DataFrame,
    targets: Sequence[str],
    factors: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count plays where the target is non-null (``support``) and true (``hits``), per target and factor value.

    ``cells`` holds pre-aggregated ``streams`` for each combination of factors and targets, so the unpivot
    expands aggregates instead of individual plays.
    """

    def build_target_counts(target: str) -> Column:
        support = count_where(F.isnotnull(target), "streams")
        hits = count_where(target, "streams")
        return F.struct(
            F.lit(target).alias("target"), support.alias("support"), hits.alias("hits")
        )

    return (
        unpivot_factors(cells, factors, keep=[*by, *targets, "streams"])
        .groupBy(*by, "factor", "factor_value")
        .agg(F.array(*map(build_target_counts, targets)).alias("counts"))
        .select(*by, "factor", "factor_value", F.inline("counts"))
    )


def rank_influencers(
    counts: DataFrame, min_support: int = 100, by: Sequence[str] = ()
) -> DataFrame:
    """Rank factor values from ``influence_counts`` by lift: their target rate divided by that of all other plays."""
    factor_window = Window.partitionBy(*by, "target", "factor")
    lift_window = Window.partitionBy(*by, "target").orderBy(F.desc("lift"))
    hits, support = F.col("hits"), F.col("support")
    return (
        counts.withColumns(
            {
                "other_hits": F.sum(hits).over(factor_window) - hits,
                "others": F.sum(support).over(factor_window) - support,
            }
        )
        .filter(F.col("factor_value").isNotNull() & (support >= min_support))
        .select(
            *by,
            "target",
            "factor",
            "factor_value",
            "support",
            ratio(hits, support).alias("rate_inside"),
            ratio("other_hits", "others").alias("rate_outside"),
            # Divide only once so that floating-point rounding does not break ties between equal lifts.
            ratio(
                hits.cast("double") * F.col("others"),
                support.cast("double") * F.col("other_hits"),
            ).alias("lift"),
        )
        .withColumn(
            "lift_rank",
            F.when(
                F.col("lift").isNotNull(), F.rank().over(lift_window).cast("bigint")
            ),
        )
    )


def key_influencers(
    rows: DataFrame,
    targets: Sequence[str] = INFLUENCE_TARGETS,
    factors: Sequence[str] = INFLUENCE_FACTORS,
    min_support: int = 100,
) -> DataFrame:
    """Rank attribute values by their lift on each target flag, in a single pass over the plays.

    Factors are evaluated independently, so each grouping set includes only a few of them at a time.
    """
    factor_groups = [
        factors[start : start + FACTORS_PER_CELL]
        for start in range(0, len(factors), FACTORS_PER_CELL)
    ]
    cells = rows.groupingSets(
        [[*group, *targets] for group in factor_groups], *factors, *targets
    ).agg(
        F.array(*[F.when(F.grouping(name) == 0, name) for name in factors]).alias(
            "counted_by"
        ),
        F.count("*").alias("streams"),
    )
    counts = influence_counts(cells, targets, factors, by=["counted_by"])
    return rank_influencers(
        counts.filter(F.array_contains("counted_by", F.col("factor"))), min_support
    )


def decomposition_tree(
    rows: DataFrame,
    path: Sequence[str] = DRILL_PATH,
    measure: Column | None = None,
    name: str = "streams",
    by: Sequence[str] = (),
) -> DataFrame:
    """Roll up an additive measure (play count by default) along ``path``, with each node's share of its parent.

    Columns below a node's ``depth`` are null; use ``depth`` to distinguish them from null attribute values.
    """
    grouping_sets = [[*by, *path[:depth]] for depth in range(len(path) + 1)]
    nodes = (
        rows.groupBy(*by, *path)
        .agg((F.count("*") if measure is None else measure).alias(name))
        .groupingSets(grouping_sets, *by, *path)
        .agg(
            (len(path) - F.bit_count(F.grouping_id())).cast("bigint").alias("depth"),
            F.sum(name).alias(name),
        )
    )
    depth = F.col("depth")
    parent_key = F.struct(
        *[
            F.when(depth > level, F.col(factor)).alias(factor)
            for level, factor in enumerate(path, start=1)
        ]
    )
    sibling_window = Window.partitionBy(*by, depth, "parent")
    return nodes.withColumn("parent", parent_key).select(
        *by,
        depth,
        *path,
        name,
        F.when(depth > 0, percent(name, F.sum(name).over(sibling_window))).alias(
            "parent_share_pct"
        ),
        F.rank()
        .over(sibling_window.orderBy(F.desc(name)))
        .cast("bigint")
        .alias("sibling_rank"),
    )


def skip_cells(rows: DataFrame, factors: Sequence[Column | str]) -> DataFrame:
    """Count plays and skips per combination of factors, and materialize the result for reuse during a search."""
    return materialize(
        rows.dropna(subset="is_skipped")
        .groupBy(*factors)
        .agg(F.count("*").alias("streams"), F.count_if("is_skipped").alias("skips"))
    )


def decomposition_best_path(
    rows: DataFrame,
    factors: Sequence[str] = SEGMENT_FACTORS,
    min_streams: int = 30,
    min_share_pct: int = 5,
) -> DataFrame:
    """Drill down greedily, choosing the factor value with the highest skip rate at each step.

    A value needs at least ``min_streams`` plays and ``min_share_pct`` of the current segment. Plays are
    scanned once; each step then uses the aggregated counts.
    """
    cells = skip_cells(rows, factors)
    remaining_factors = list(factors)
    steps = []
    streams, (segment_streams,) = (
        F.col("streams"),
        cells.agg(count_plays("streams")).first(),
    )
    while remaining_factors:
        best = (
            unpivot_factors(cells, remaining_factors, keep=["streams", "skips"])
            .groupBy("factor", "factor_value")
            .agg(*sum_columns("streams", "skips"))
            .dropna(subset="factor_value")
            .filter(
                (streams >= min_streams)
                & (streams * 100 >= segment_streams * min_share_pct)
            )
            .orderBy(F.desc(F.col("skips") / streams), "factor", "factor_value")
            .first()
        )
        if best is None:
            break
        steps.append(
            (
                len(steps) + 1,
                best.factor,
                best.factor_value,
                best.streams,
                100 * best.skips / best.streams,
            )
        )
        cells = cells.filter(F.col(best.factor).cast("string") == best.factor_value)
        segment_streams = best.streams
        remaining_factors.remove(best.factor)
    return create_small_dataframe(rows.sparkSession, steps, _PATH_STEP_SCHEMA)
