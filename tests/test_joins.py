from contextlib import closing

import pytest
from pyspark.sql import functions as F

from playmetrics.operators.joins import (
    IterativeJoiner,
    select_with_unit_count,
    find_hot_keys,
    join_preaggregated,
    join_dimension,
    with_attributes,
)
from playmetrics.session import requires_shuffle
from playmetrics.sources.parquet_files import read_tables
from tests.support import data_folder, physical_plan, rows, settings


@pytest.fixture
def facts(spark):
    """Skewed facts: a third of the rows have key 7, a sixth have a null key, and the rest are evenly distributed."""
    bucket = F.col("id") % 6
    key = F.when(bucket < 2, 7).when(bucket > 2, F.col("id") % 997)
    return spark.range(24_000, numPartitions=16).select(key.alias("key"))


@pytest.fixture
def dimension(spark):
    return spark.range(900).select(
        (F.col("id") % 800).alias("key"), F.col("id").alias("attribute")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, dimension, without_broadcasts, how):
    assert rows(join_dimension(facts, dimension, "key", how)) == rows(
        facts.join(dimension, "key", how)
    )


@pytest.mark.parametrize(
    "arrange",
    [
        lambda facts: facts,
        lambda facts: facts.coalesce(1),
        lambda facts: facts.repartition(16),
    ],
    ids=["in many splits", "all in one split", "after a shuffle"],
)
def test_hot_and_null_keys_are_distributed_across_partitions(
    spark, facts, dimension, without_broadcasts, arrange
):
    def max_partition_share(df):
        sizes = [
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        return max(sizes) / sum(sizes)

    assert 7 in find_hot_keys(facts, "key")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert max_partition_share(facts.join(dimension, "key", "left")) > 0.45
        assert (
            max_partition_share(join_dimension(arrange(facts), dimension, "key")) < 0.3
        )


def test_finds_hot_keys_from_counts_without_scanning_facts(
    spark, facts, without_broadcasts
):
    counts = facts.groupBy("key").count()
    unreadable_df = facts.select(F.raise_error("read").cast("long").alias("key"))
    assert find_hot_keys(unreadable_df, "key", counts) == {
        7: pytest.approx(1 / 3, abs=0.001)
    }
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_dimension(facts, counts, "key", hashed=True, of_counts=True)
        assert rows(joined_df) == rows(facts.join(counts, "key", "left"))
        assert (
            max(
                size
                for _, size in joined_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 0.3 * 24_000
        )


def test_hot_key_threshold_depends_on_shuffle_partition_count(spark):
    skewed_df = spark.range(400_000).select(
        F.when(F.col("id") % 1000 == 0, -1).otherwise(F.col("id")).alias("key")
    )
    assert find_hot_keys(skewed_df, "key") == {}
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert find_hot_keys(skewed_df, "key") == {-1: pytest.approx(0.001, abs=0.0007)}


def test_shuffle_detection_ignores_column_named_exchange(facts):
    assert not requires_shuffle(
        facts.select(F.lit("Exchange").alias("Exchange"), "key")
    )
    assert requires_shuffle(facts.distinct().filter("key > 1"))


def test_salt_does_not_depend_on_row_order_after_shuffle(
    facts, dimension, without_broadcasts
):
    assert "monotonically_increasing_id" in physical_plan(
        join_dimension(facts, dimension, "key")
    )
    assert "monotonically_increasing_id" not in physical_plan(
        join_dimension(facts.distinct(), dimension, "key")
    )


def test_iterative_joins_shuffle_only_the_dimension(
    spark, facts, dimension, without_broadcasts
):
    with closing(IterativeJoiner(facts)) as joiner:
        assert rows(joiner.join(facts, dimension, "key")) == rows(
            facts.join(dimension, "key", "left")
        )
        plan = physical_plan(
            joiner.join(facts, dimension.filter("key > 3"), "key", "inner")
        )
    assert "InMemoryTableScan" in plan
    assert plan.count("ENSURE_REQUIREMENTS") == 1


def test_iterative_joins_recover_from_lost_cache_and_shuffle_output(
    spark, facts, dimension, without_broadcasts
):
    expected = rows(facts.join(dimension, "key", "left"))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def has_cached_blocks():
        return (
            "rdd_"
            in spark_env.blockManager().diskBlockManager().getAllBlocks().mkString(" ")
        )

    with closing(IterativeJoiner(facts)) as joiner:
        assert rows(joiner.join(facts, dimension, "key")) == expected
        assert has_cached_blocks()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().removeRdd(rdd_id)
        assert not has_cached_blocks()
        assert rows(joiner.join(facts, dimension, "key")) == expected


@pytest.mark.parametrize("how", ["inner", "left"])
def test_preaggregated_join_aggregates_hot_key_before_shuffle(
    facts, dimension, without_broadcasts, how
):
    joined_df = join_preaggregated(select_with_unit_count(facts, "key"), dimension, how)
    assert joined_df.filter("key = 7").count() == dimension.filter("key = 7").count()
    expected = facts.join(dimension, "key", how).groupBy("attribute").count()
    assert rows(joined_df.groupBy("attribute").sum("streams")) == rows(expected)


def test_dimension_is_broadcast_only_within_size_threshold(spark, facts, dimension):
    assert "BroadcastHashJoin" in physical_plan(join_dimension(facts, dimension, "key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert "BroadcastHashJoin" not in physical_plan(
            join_dimension(facts, dimension, "key")
        )


def test_rejects_join_types_incompatible_with_salting(facts, dimension):
    with pytest.raises(ValueError, match="full"):
        join_dimension(facts, dimension, "key", "full")


def test_joins_only_dimensions_with_requested_attributes(spark):
    plays, *dimensions = read_tables(
        spark, data_folder("sf0.001"), "plays", "tracks", "listeners"
    )
    enriched_df = with_attributes(plays, ["stream_source", "country"], *dimensions)
    assert set(enriched_df.columns) == {*plays.columns, "country"}
    assert not any("tracks" in file for file in enriched_df.inputFiles())
