"""Helpers for aggregating, ranking and combining DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from playmetrics.session import estimated_bytes, input_bytes, shuffle_partitions

# Target on-disk size of key columns per task: roughly two key columns for a million plays.
KEY_BYTES_PER_TASK = 2 * 2**20
# Minimum input size that justifies a task, even if cores are idle.
FEWEST_KEY_BYTES = 2**16
# Target on-disk size of full rows per sort task: roughly a million plays.
SORTED_BYTES_PER_TASK = 8 * 2**20
# Spark falls back to a very large size estimate when it has no statistics.
_UNKNOWN_SIZE = 2**50


def aggregation_task_count(keys_df: DataFrame) -> int:
    """Estimate the tasks needed to aggregate stored rows at a fixed size per task, assuming one group per row."""
    spark = keys_df.sparkSession
    size_bytes = estimated_bytes(keys_df)
    if size_bytes >= _UNKNOWN_SIZE:
        return shuffle_partitions(spark)
    min_tasks = min(
        spark.sparkContext.defaultParallelism, size_bytes // FEWEST_KEY_BYTES + 1
    )
    return max(min_tasks, math.ceil(size_bytes / KEY_BYTES_PER_TASK))


def sort_task_count(rows: DataFrame) -> int:
    """Estimate the fixed-size tasks needed to sort stored rows, with the shuffle partition count as the minimum."""
    size_bytes = input_bytes(rows)
    num_partitions = shuffle_partitions(rows.sparkSession)
    return (
        num_partitions
        if size_bytes >= _UNKNOWN_SIZE
        else max(num_partitions, math.ceil(size_bytes / SORTED_BYTES_PER_TASK))
    )


def repartition_and_group(rows: DataFrame, tasks: int, *keys: str) -> GroupedData:
    """Repartition and then group by high-cardinality keys.

    Map-side aggregation saves little for such keys, and makes each task hold a group for nearly every row of
    its input split. Repartitioning first limits each task to its own share of the groups.
    """
    return rows.repartition(tasks, *keys).groupBy(*keys)


def count_streams_by(plays: DataFrame, *keys: Column | str) -> DataFrame:
    """Count plays by ``keys`` as ``streams``, with partial aggregation before the shuffle."""
    return plays.groupBy(*keys).agg(F.count("*").alias("streams"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, adding each one's name in a leading ``label`` column."""
    return union_all(
        df.select(F.lit(name).alias(label), "*") for name, df in dfs_by_name.items()
    )


def unpivot_factors(
    rows: DataFrame, factors: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot ``factors`` into ``factor`` and ``factor_value`` (string), retaining the ``keep`` columns."""
    stack_args = [
        expr for name in factors for expr in (F.lit(name), F.col(name).cast("string"))
    ]
    return rows.select(
        *keep, F.stack(F.lit(len(factors)), *stack_args).alias("factor", "factor_value")
    )


def top_per_group(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    For ``k`` up to 1000, each task shuffles only its local top ``k``, so groups can be arbitrarily large.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )


def cross_join_values(rows: DataFrame, values_df: DataFrame) -> DataFrame:
    """Cross join ``rows`` with a small single-column DataFrame, such as the calendar's months.

    Use this to generate report rows that must appear even when they have no plays.
    """
    (name,) = values_df.columns
    with_values = rows.withColumn(name, values_df.agg(F.collect_list(name)).scalar())
    return with_values.withColumn(name, F.explode(name))
