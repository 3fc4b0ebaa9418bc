"""Physical plan properties that queries need in order to scale to much larger inputs."""

import re
from unittest import mock

import pytest

from playmetrics.plans import dashboard
from playmetrics.queries import all_queries
from playmetrics.sources.parquet_files import read_table, read_tables
from tests.support import data_folder, physical_plan, settings

QUERIES = all_queries()


def get_play_scan_columns(plan):
    """Return the columns read by each scan of the plays table."""
    scans = re.findall(
        r"FileScan parquet \[([^\]]*)\].*Location: \S+ paths\)\[[^\]]*/plays\.parquet",
        plan,
    )
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]


@pytest.fixture
def plan_of(spark, awkward_folder, without_broadcasts):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return lambda name: physical_plan(QUERIES[name](spark, awkward_folder))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("discovery_efficiency", {"stream_source", "is_skipped", "is_liked"}),
        ("genre_quality", {"track_id", "is_skipped", "listen_duration_sec"}),
        ("viral_breakouts", {"track_id", "listen_date"}),
        ("streams_over_time", {"listen_date"}),
        ("active_users", {"user_id", "platform_id", "listen_date"}),
        ("rolling_active_users", {"user_id", "listen_date"}),
        ("growth_accounting", {"user_id", "listen_date"}),
        ("decomposition_tree", {"user_id", "track_id", "stream_source"}),
        ("frontline_as_of_play", {"track_id", "listen_date"}),
        ("catalog_concentration", {"track_id", "listen_date"}),
        ("platform_overlap", {"user_id", "platform_id"}),
        ("capacity_peaks", {"platform_id", "listen_date", "listen_hour"}),
        ("cohort_retention", {"user_id", "listen_date"}),
    ],
)
def test_scans_plays_once_with_column_pruning_and_no_cross_joins_or_python_udfs(
    plan_of, name, columns
):
    plan = plan_of(name)
    assert get_play_scan_columns(plan) == [columns]
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InArrow|InPandas", plan
    )


@pytest.mark.parametrize(
    "name",
    ["key_influencers", "weekly_discovery_kpis", "country_breakdown", "quality_gate"],
)
def test_does_not_force_broadcast_of_unbounded_dimensions(plan_of, name):
    assert "Broadcast" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["weekly_country_charts", "artist_leaderboard", "co_listened_tracks"]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan_of(name))


@pytest.mark.parametrize("name", ["viral_breakouts", "frontline_growth"])
def test_broadcasts_small_calendar_but_not_large_track_catalog(spark, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        plan = physical_plan(QUERIES[name](spark, data_folder("sf0.1")))
    assert re.findall(r"BroadcastHashJoin \[(\w+)#", plan) == ["listen_date"]
    assert "SortMergeJoin [track_id" in plan


def test_listener_profiles_scan_plays_twice_without_expand(plan_of):
    plan = plan_of("listener_profiles")
    assert len(get_play_scan_columns(plan)) == 2 and "Expand" not in plan


def test_key_influencers_aggregate_before_unpivot(plan_of):
    stack_input_plan = plan_of("key_influencers").partition("Generate stack")[2]
    assert stack_input_plan.index("HashAggregate") < stack_input_plan.index("Join")


def test_dashboard_materializes_only_aggregates_and_scans_plays_once(
    spark, awkward_folder, plan_of
):
    inputs = read_tables(
        spark,
        awkward_folder,
        "plays",
        "tracks",
        "listeners",
        "platforms",
        "calendar_days",
    )
    with mock.patch.object(
        dashboard, "materialize", wraps=dashboard.materialize
    ) as materialize_spy:
        dashboard.build_dashboard_datasets(*inputs)
    plans = [physical_plan(call.args[0]) for call in materialize_spy.call_args_list]
    assert all("HashAggregate" in plan for plan in plans if get_play_scan_columns(plan))
    assert sum(len(get_play_scan_columns(plan)) for plan in plans) == 1


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("slice_streams", "GreaterThanOrEqual(listen_date,2025-06-01)"),
        ("weekly_discovery_kpis", "GreaterThanOrEqual(listen_duration_sec,0)"),
    ],
)
def test_filters_are_pushed_down_to_file_scan(plan_of, name, condition):
    assert condition in plan_of(name)


def test_date_filter_prunes_fact_partitions(spark, awkward_folder, warehouse):
    warehouse.write_fact("fact", read_table(spark, awkward_folder, "plays"))
    plan = physical_plan(warehouse.table("fact").where("listen_date = '2025-06-01'"))
    assert re.search(r"PartitionFilters: \[.*listen_date#\d+ = 2025-06-01", plan)
