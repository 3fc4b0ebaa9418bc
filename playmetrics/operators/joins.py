"""Skew-safe joins between plays and dimensions that grow with play volume.

Tracks and listeners are too large to broadcast at scale, and a single popular track or shared account can
make up a third of all plays. Both join strategies broadcast the dimension when it is small enough.
Otherwise, ``join_preaggregated`` aggregates plays by key before joining, while ``join_dimension``
salts the hot keys, for cases where each play needs its own attributes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import cache

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.measures import sum_columns
from playmetrics.operators.grouping import sort_task_count
from playmetrics.session import (
    estimated_bytes,
    requires_shuffle,
    observe_metrics,
    shuffle_partitions,
)

HOT_KEY_SAMPLE_FRACTION = 0.02
# Keys with fewer sampled rows than this are too small to cause skew, regardless of their share.
MIN_SAMPLED_ROWS = 4
# Salts are hash-partitioned, so using several per partition keeps the partitions balanced.
SALTS_PER_PARTITION = 4
# Maximum on-disk size of dimension data per task in a hash join, since the hash table cannot spill.
HASHED_BYTES_PER_TASK = 8 * 2**20
# A narrow row takes about 100 bytes in a hash table, even if it compresses to one byte on disk.
MOST_BROADCAST_ROWS = 4_000_000


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` is within the broadcast threshold; otherwise return it unchanged."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def select_with_unit_count(plays: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and add a ``streams`` count of 1 per play, as input for ``join_preaggregated``."""
    return plays.select(*columns, F.lit(1).alias("streams"))


def join_preaggregated(
    rows: DataFrame,
    dimension: DataFrame,
    how: str = "inner",
    totals: Sequence[str] = ("streams",),
) -> DataFrame:
    """Join ``rows`` to a dimension on its first column, assuming ``totals`` will be summed downstream.

    If the join requires a shuffle, ``totals`` are first aggregated by all other columns, which reduces
    even the hottest key to a few rows.
    """
    join_key = dimension.columns[0]
    if fits_broadcast(dimension):
        return rows.join(F.broadcast(dimension), join_key, how)
    return (
        rows.groupBy(*rows.drop(*totals).columns)
        .agg(*sum_columns(*totals))
        .join(dimension, join_key, how)
    )


def find_hot_keys(
    rows: DataFrame, key: str, key_counts: DataFrame | None = None
) -> dict:
    """Return the non-null keys that would fill at least half a shuffle partition, mapped to their share of rows.

    There are at most two per partition. Shares are estimated from a sample of the key column. They only affect
    partitioning, so false positives and negatives never change a result. If ``key_counts`` (a DataFrame of
    each key and its row count) is provided, ``rows`` is not scanned.
    """
    max_hot_keys = 2 * shuffle_partitions(rows.sparkSession)
    if key_counts is None:
        counts = (
            rows.select(F.col(key).alias("key"))
            .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
            .rollup("key")
            .count()
        )
        # Take two extra rows to allow for the null key and the grand total, which sorts first.
        top_counts = (
            counts.filter(F.col("count") >= MIN_SAMPLED_ROWS)
            .orderBy(F.desc("count"))
            .take(max_hot_keys + 2)
        )
        total = top_counts[0]["count"] if top_counts else 0
    else:
        counts, get_metrics = observe_metrics(
            key_counts.toDF("key", "count"), F.sum("count")
        )
        top_counts = counts.orderBy(F.desc("count")).take(max_hot_keys)
        (total,) = get_metrics()
    shares = {value: count / total for value, count in top_counts if value is not None}
    return {
        value: share for value, share in shares.items() if share * max_hot_keys >= 1
    }


def _salt_count(
    rows: DataFrame, key: str, key_counts: DataFrame | None = None
) -> Column:
    """Return the salt count per key: scaled by share for hot keys, the full range for nulls, and 1 otherwise."""
    full_salt_count = SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    keys_by_salt_count = defaultdict(list)
    for value, share in find_hot_keys(rows, key, key_counts).items():
        keys_by_salt_count[2 ** math.ceil(math.log2(share * full_salt_count))].append(
            value
        )
    num_salts = F.when(F.col(key).isNull(), full_salt_count)
    for count, values in keys_by_salt_count.items():
        num_salts = num_salts.when(F.col(key).isin(values), count)
    return num_salts.otherwise(1)


class SkewSafeJoiner:
    """Join dimensions to ``source``, or to DataFrames derived from it, salting hot keys to avoid skew.

    Hot keys are detected in ``source`` once per join key, so planning a chained join never requires
    executing the earlier joins. Inputs must have a deterministic read order, as files do.

    ``counts`` maps join keys to dimensions holding only the source's row count per key. These identify hot keys
    without scanning the source. Since they grow with the source, its size determines their join strategy.
    """

    def __init__(
        self, source: DataFrame, counts: Mapping[str, DataFrame] | None = None
    ):
        self._source = source
        self._counts = counts = counts or {}
        self._salts = cache(lambda key: _salt_count(source, key, counts.get(key)))

    def join(
        self,
        facts: DataFrame,
        dimension: DataFrame,
        key: str,
        how: str = "left",
        hashed: bool = False,
        tasks: int | None = None,
    ) -> DataFrame:
        """Perform a skew-safe ``facts.join(dimension, key, how)`` for a left, inner, semi or anti join.

        The dimension is broadcast if it is small enough. Otherwise a small job detects hot keys. Fact rows
        with hot or null keys are salted across the shuffle partitions, and only the dimension rows
        for hot keys are replicated.

        Set ``hashed`` when the dimension is much smaller than the facts. This uses a shuffle hash join to avoid
        sorting the facts if each dimension partition fits in memory, and falls back to a sort-merge join with
        fixed-size tasks otherwise. Since a small file can hold millions of rows, it also counts the dimension
        before broadcasting, and partitions it across enough tasks instead if it exceeds the row limit.

        If ``tasks`` is set, the facts are repartitioned by key into that many partitions, even for a broadcast
        join. Downstream aggregations by key then hold each group in one task instead of in every task.
        """
        if how not in ("left", "inner", "left_semi", "left_anti"):
            raise ValueError(f"a lookup cannot be a {how} join")

        def maybe_repartition(rows: DataFrame) -> DataFrame:
            return rows.repartition(tasks, key, "_salt") if tasks else rows

        sizing_df = self._source if dimension is self._counts.get(key) else dimension
        within_threshold = fits_broadcast(sizing_df)
        required_tasks = (
            math.ceil(dimension.count() / MOST_BROADCAST_ROWS)
            if hashed and within_threshold
            else 1
        )
        if within_threshold and required_tasks <= 1:
            facts = (
                maybe_repartition(self._salted(facts, key)).drop("_salt")
                if tasks
                else facts
            )
            return facts.join(F.broadcast(dimension), key, how)

        num_partitions = tasks or shuffle_partitions(facts.sparkSession)
        if (
            hashed
            and not within_threshold
            and estimated_bytes(sizing_df) > HASHED_BYTES_PER_TASK * num_partitions
        ):
            hashed = False
            required_tasks = sort_task_count(self._source)
        tasks = required_tasks if required_tasks > num_partitions else tasks
        if how in ("left_semi", "left_anti"):
            dimension = dimension.select(key).distinct()
        salt_values = F.explode(F.sequence(F.lit(0), self._salts(key) - 1))
        salted_dimension = maybe_repartition(
            dimension.dropna(subset=[key]).withColumn("_salt", salt_values)
        )
        salted_dimension = (
            salted_dimension.hint("shuffle_hash") if hashed else salted_dimension
        )
        return (
            maybe_repartition(self._salted(facts, key))
            .join(salted_dimension, [key, "_salt"], how)
            .drop("_salt")
        )

    def _salted(self, facts: DataFrame, key: str) -> DataFrame:
        # The salt must separate duplicate plays (unlike a hash) and be deterministic across task retries
        # (unlike a random number). A row's position in its file satisfies both. After a shuffle, row order is
        # nondeterministic but rows are already spread across partitions, so use the partition ID instead.
        salt_source = (
            F.spark_partition_id()
            if requires_shuffle(facts)
            else F.monotonically_increasing_id()
        )
        return facts.withColumn("_salt", (salt_source % self._salts(key)).cast("int"))


class IterativeJoiner(SkewSafeJoiner):
    """A ``SkewSafeJoiner`` for jobs that join the same materialized facts to new values on each iteration.

    The facts are shuffled and sorted once per join key and persisted to executor disk, so each iteration shuffles
    only its dimension. If an executor is lost, its partitions are recomputed from the materialized facts.
    """

    def __init__(self, source: DataFrame):
        super().__init__(source)
        self._kept: dict[tuple[DataFrame, str], DataFrame] = {}

    def _salted(self, facts: DataFrame, key: str) -> DataFrame:
        if (facts, key) not in self._kept:
            partitioned_facts = super()._salted(facts, key).repartition(key, "_salt")
            self._kept[facts, key] = partitioned_facts.sortWithinPartitions(
                key, "_salt"
            ).persist(StorageLevel.DISK_ONLY)
        return self._kept[facts, key]

    def close(self) -> None:
        for persisted_facts in self._kept.values():
            persisted_facts.unpersist()


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    hashed: bool = False,
    of_counts: bool = False,
) -> DataFrame:
    """Run a single ``SkewSafeJoiner`` join. Set ``of_counts`` if the dimension has only the key and its fact count."""
    return SkewSafeJoiner(facts, {key: dimension} if of_counts else None).join(
        facts, dimension, key, how, hashed
    )


def select_required_dimensions(
    plays: DataFrame, attributes: Iterable[str], dimensions: Iterable[DataFrame]
) -> list[DataFrame]:
    """Return the dimensions providing attributes missing from ``plays``, pruned to their key and those attributes."""
    missing_attributes = set(attributes).difference(plays.columns)
    return [
        dimension.select(dimension.columns[0], *matching_columns)
        for dimension in dimensions
        if (
            matching_columns := [
                name for name in dimension.columns if name in missing_attributes
            ]
        )
    ]


def with_attributes(
    plays: DataFrame, attributes: Sequence[str], *dimensions: DataFrame
) -> DataFrame:
    """Enrich plays with the given attributes, joining only the dimensions that provide them.

    A dimension's first column is its join key. A play appears once per matching dimension row, or once
    with null attributes if there is no match.
    """
    joiner = SkewSafeJoiner(plays)
    for dimension in select_required_dimensions(plays, attributes, dimensions):
        plays = joiner.join(plays, dimension, dimension.columns[0], hashed=True)
    return plays


def distinct_keys_with_flag(dimension: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Return a dimension's distinct keys with ``flag_col`` set to true, for flagging plays without join fan-out."""
    return dimension.select(key).distinct().withColumn(flag_col, F.lit(True))
