"""Tests that shuffle volume and per-task memory stay low as the plays table grows."""

import re
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from playmetrics.operators import (
    audience,
    breakouts,
    co_listening,
    engagement,
    grouping,
    insights,
    joins,
)
from playmetrics.queries import all_queries, sql_definition
from playmetrics.sources.parquet_files import read_table, read_tables
from playmetrics.sources.warehouse import FACT_LAYOUT
from tests.support import (
    add_files,
    assert_close,
    assert_matches_sql,
    day,
    physical_plan,
    make_play,
    rows,
    settings,
    table,
    make_track,
)


def get_shuffle_exchanges(df):
    """Return the partitioning scheme and keys of each shuffle in the physical plan, last shuffle first."""
    return re.findall(r"Exchange (\w+\(.*\))", re.sub(r"#\d+L?", "", physical_plan(df)))


def test_counts_monthly_users_from_one_bitmask_per_user_and_era(spark):
    dates = [
        day("1969-12-01"),
        day("2023-12-01"),
        day("2024-01-01"),
        day("2025-06-01"),
        day("2027-12-01"),
    ]
    plays = [
        make_play(user_id=user, listen_date=date)
        for user in (1, 1, 2, None)
        for date in dates
    ]
    plays_df = table(
        spark, "plays", [*plays, make_play(user_id=None, listen_date=day("2025-07-01"))]
    )
    users = (
        plays_df.withColumns(audience.month_bitmask_columns())
        .groupBy("user_id", "era")
        .agg(F.bit_or("months").alias("months"))
    )
    assert users.filter("user_id = 1").count() == 3
    monthly_streams = grouping.count_streams_by(
        plays_df, F.col("listen_date").alias("month_start")
    )
    user_counts = audience.active_users_by_grouping_sets(
        users, monthly_streams, [["month_start"], []], ["streams"]
    )
    expected = [
        (None, False, 2, 21),
        (day("2025-07-01"), True, 0, 1),
        *[(date, True, 2, 4) for date in dates],
    ]
    assert_close(user_counts.collect(), expected)


@pytest.fixture
def query(spark, awkward_folder, without_broadcasts):
    return lambda name: all_queries()[name](spark, awkward_folder)


@pytest.fixture
def first_stored(query):
    def capture_first_materialized(module, name):
        with mock.patch.object(
            module, "materialize", wraps=module.materialize
        ) as materialize_spy:
            query(name)
        return materialize_spy.call_args_list[0].args[0]

    return capture_first_materialized


def test_engagement_cube_does_not_materialize_user_month_rows(first_stored):
    per_user_df = first_stored(engagement, "engagement_cube").dropna(subset="user_id")
    assert rows(per_user_df.select("month_start").distinct()) == [(None,)]


@pytest.fixture
def tasks(spark, awkward_folder, monkeypatch):
    """Lower the bytes-per-task target so the plays need more tasks than the configured shuffle partitions."""
    keys = read_table(spark, awkward_folder, "plays").select("user_id", "listen_date")
    monkeypatch.setattr(
        grouping, "KEY_BYTES_PER_TASK", grouping.estimated_bytes(keys) / 10.5
    )
    return 11


def test_sessionization_partition_count_scales_with_input_size(query, tasks):
    expected = [
        f"hashpartitioning(user_id, {tasks})",
        f"hashpartitioning(user_id, clock_hour, {tasks})",
    ]
    assert get_shuffle_exchanges(query("listening_sessions")) == expected


def test_pairs_small_baskets_without_join_and_preaggregates_only_popular_tracks(
    spark, monkeypatch
):
    monkeypatch.setattr(co_listening, "MOST_UNCOUNTED_COPIES", 2)
    baskets = [(1, 2), (1, 2), (1, 2), (3, 4), (3, 4)]
    plays = [
        make_play(user_id=user, track_id=track_id)
        for user, basket in enumerate(baskets)
        for track_id in basket
    ]
    basket_items = table(spark, "plays", plays).withColumn(
        "baskets", F.when(F.col("track_id") < 3, 3).otherwise(2)
    )
    paired_df = co_listening.paired_pieces(
        basket_items, basket_items.groupBy("user_id", "listen_date").count(), blocks=4
    )
    assert (
        "Join"
        not in paired_df._jdf.queryExecution()
        .optimizedPlan()
        .children()
        .last()
        .toString()
    )
    assert rows(co_listening._with_copy_counts(paired_df), "copies") == [
        (1,),
        (1,),
        (3,),
    ]
    expected = [
        (1, 1, 2, 3, 1.0),
        (2, 1, 1, 3, 1.0),
        (3, 1, 4, 2, 1.0),
        (4, 1, 3, 2, 1.0),
    ]
    assert (
        rows(co_listening.co_listened_tracks(table(spark, "plays", plays))) == expected
    )


def test_best_path_does_not_sort_plays(first_stored):
    assert "Sort" not in physical_plan(
        first_stored(insights, "decomposition_best_path")
    )


def test_uses_sort_merge_join_when_dimension_is_too_large_to_hash(
    spark, awkward_folder, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(joins, "HASHED_BYTES_PER_TASK", 1)
    plays, tracks = read_tables(spark, awkward_folder, "plays", "tracks")
    assert "SortMergeJoin" in physical_plan(
        joins.with_attributes(plays, ["main_genre"], tracks)
    )


def test_track_days_partition_count_scales_with_input_size(
    spark, awkward_folder, tasks
):
    daily_counts = breakouts.track_days(
        *read_tables(spark, awkward_folder, "plays", "calendar_days")
    )
    assert (
        get_shuffle_exchanges(daily_counts)[0]
        == f"hashpartitioning(track_id, listen_date, {tasks})"
    )


def test_decomposition_tree_uses_shuffled_hash_join_for_both_dimensions(query):
    assert (
        re.findall(r"\w+Join", physical_plan(query("decomposition_tree")))
        == ["ShuffledHashJoin"] * 2
    )


def test_key_influencers_use_shuffled_hash_join_for_both_dimensions(query):
    assert (
        re.findall(r"\w+Join", physical_plan(query("key_influencers")))
        == ["ShuffledHashJoin"] * 2
    )


def test_derived_fact_columns_are_written_but_not_shuffled_or_sorted(spark, warehouse):
    plays = table(spark, "plays", [make_play(user_id=5), make_play(user_id=6)])
    key = F.col("user_id").cast("string")
    post_sort_plan, _, pre_sort_plan = physical_plan(
        FACT_LAYOUT.writer(plays, user_key=key)._df
    ).partition("Sort")
    assert (
        "user_key" in post_sort_plan
        and "user_key" not in pre_sort_plan
        and "Exchange" in pre_sort_plan
    )
    warehouse.write_fact("fact", plays, user_key=key)
    assert rows(warehouse.table("fact")) == rows(plays.withColumn("user_key", key))


@pytest.mark.parametrize(
    "threshold", ["-1", "10m"], ids=["shuffled listeners", "broadcast listeners"]
)
def test_engagement_cube_partition_count_scales_with_input_size(
    spark, first_stored, tasks, threshold
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            get_shuffle_exchanges(first_stored(engagement, "engagement_cube"))[1]
            == f"hashpartitioning(user_id, _salt, {tasks})"
        )


def test_users_are_shuffled_once_for_all_grouping_sets(spark, monkeypatch):
    monkeypatch.setattr(grouping, "FEWEST_KEY_BYTES", 1)
    plays = table(
        spark,
        "plays",
        [
            make_play(user_id=user, platform_id=platform)
            for user in (1, 2)
            for platform in (1, None)
        ],
    )
    users = plays.withColumns(audience.month_bitmask_columns())
    monthly_plays = plays.withColumn("month_start", F.lit(day("2025-01-01")))
    user_counts = audience.active_users_by_grouping_sets(
        users, monthly_plays, [["month_start", "platform_id"], ["platform_id"], []]
    )
    user_exchanges = [
        exchange
        for exchange in get_shuffle_exchanges(user_counts)
        if "user_id" in exchange
    ]
    assert user_exchanges == [
        f"hashpartitioning(user_id, {spark.sparkContext.defaultParallelism})"
    ]
    overall_counts = rows(
        user_counts.filter("NOT by_month_start"),
        "platform_id",
        "by_platform_id",
        "active_users",
    )
    assert overall_counts == [(None, False, 2), (None, True, 2), (1, True, 2)]


def test_sort_merge_joins_with_large_dimensions_use_target_partition_size(
    spark, awkward_folder, monkeypatch, first_stored
):
    expected = rows(first_stored(insights, "decomposition_best_path"))
    input_bytes = grouping.estimated_bytes(read_table(spark, awkward_folder, "plays"))
    monkeypatch.setattr(joins, "HASHED_BYTES_PER_TASK", 1)
    monkeypatch.setattr(
        grouping, "SORTED_BYTES_PER_TASK", input_bytes / 10.5, raising=False
    )
    aggregated_df = first_stored(insights, "decomposition_best_path")
    assert set(get_shuffle_exchanges(aggregated_df)[1:]) == {
        f"hashpartitioning({key}, _salt, 11)" for key in ("track_id", "user_id")
    }
    assert rows(aggregated_df) == expected


def test_decomposition_tree_sort_partition_count_scales_with_input_size(
    spark, awkward_folder, monkeypatch, query
):
    input_bytes = grouping.estimated_bytes(read_table(spark, awkward_folder, "plays"))
    monkeypatch.setattr(joins, "HASHED_BYTES_PER_TASK", 1)
    for num_partitions in (11, 22):
        monkeypatch.setattr(
            grouping,
            "SORTED_BYTES_PER_TASK",
            input_bytes / (num_partitions - 0.5),
            raising=False,
        )
        salted_exchanges = {
            exchange
            for exchange in get_shuffle_exchanges(query("decomposition_tree"))
            if "_salt" in exchange
        }
        assert salted_exchanges == {
            f"hashpartitioning({key}, _salt, {num_partitions})"
            for key in ("track_id", "user_id")
        }


def test_key_influencers_do_not_group_by_every_factor_combination(spark):
    digits = {
        name: F.floor(F.col("id") / 3**n) % 3
        for n, name in enumerate(insights.INFLUENCE_FACTORS)
    }
    plays = spark.range(3**7).withColumns(
        {name: F.nullif(digit, F.lit(2)) for name, digit in digits.items()}
    )
    with mock.patch.object(
        insights, "influence_counts", wraps=insights.influence_counts
    ) as counts_spy:
        influencers = insights.key_influencers(
            plays.withColumn("is_skipped", digits["country"] > 0), ["is_skipped"]
        )
    assert counts_spy.call_args.args[0].count() == 3**4 + 2 * 3**3
    by_country = rows(
        influencers.filter("factor = 'country'"),
        "factor_value",
        "support",
        "rate_inside",
        "rate_outside",
    )
    assert by_country == [("0", 3**6, 0.0, 1.0), ("1", 3**6, 1.0, 0.5)]


@pytest.mark.parametrize(("most_rows", "count"), [(200, 8), (20, 15)])
def test_decomposition_tree_shuffles_listeners_above_broadcast_row_limit(
    spark, tmp_path, monkeypatch, most_rows, count
):
    monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", most_rows, raising=False)
    users = [*range(310), None, *[7] * 300]
    folder = add_files(
        tmp_path,
        plays=[
            make_play(user_id=user, track_id=track_id)
            for user in users
            for track_id in (1, 2, 3, None)
        ],
        tracks=[make_track(1), make_track(2), make_track(2, main_genre="Folk")],
        listeners=[
            {"user_id": user, "country": ("US", "BR", None)[user % 3]}
            for user in range(300)
        ],
    )
    assert joins.fits_broadcast(read_table(spark, folder, "listeners"))
    tree = all_queries()["decomposition_tree"](spark, folder)
    join_strategies = re.findall(r"(\w+Join) \[(\w+)#", physical_plan(tree))
    assert join_strategies == [
        ("ShuffledHashJoin", "user_id"),
        ("BroadcastHashJoin", "track_id"),
    ]
    assert {
        exchange for exchange in get_shuffle_exchanges(tree) if "_salt" in exchange
    } == {f"hashpartitioning(user_id, _salt, {count})"}
    assert_matches_sql(tree, sql_definition("decomposition_tree"), folder)
