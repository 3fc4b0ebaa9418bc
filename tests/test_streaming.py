"""Check that streaming jobs match batch results regardless of micro-batch boundaries or crashes."""

import shutil
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from playmetrics.queries import sql_definition, streams
from playmetrics.sources.parquet_files import read_table, stream_table
from playmetrics.sources.releases import Output
from playmetrics.sources.warehouse import Warehouse
from playmetrics.streaming import active_users, ingest, micro_batches, monitors
from tests.support import (
    HEADER,
    Stopped,
    add_files,
    assert_matches_sql,
    calendar_days,
    day,
    make_file_lines,
    make_play,
    rows,
    stopping_before,
)

# (job, source table, tables written per micro-batch). A crash is simulated before each listed write.
JOBS = [
    (streams.stream_ingest_lines, "play_lines", ["fct_streams", "quarantined_lines"]),
    (
        streams.stream_discovery_mart,
        "plays",
        ["mart_discovery_efficiency_totals", "mart_discovery_efficiency"],
    ),
    (
        streams.stream_quality_monitor,
        "plays",
        ["arrival_quality_totals", "arrival_quality"],
    ),
    (streams.stream_hourly_load, "plays", ["hourly_load", "hourly_load"]),
    (streams.stream_daily_active_users, "plays", ["daily_active_users"] * 3),
    (streams.stream_breakout_alerts, "plays", ["track_days", "breakout_alerts"] * 2),
]


@pytest.mark.parametrize(
    ("job", "source", "stops"), JOBS, ids=[job.__name__ for job, _, _ in JOBS]
)
def test_matches_sql_across_micro_batches_and_crashes(
    spark, awkward_tables, tmp_path, monkeypatch, job, source, stops
):
    monkeypatch.setattr(micro_batches, "BATCHES_PER_COMPACTION", 3)
    folder = tmp_path / "data"
    target = str(tmp_path / "tables")
    add_files(
        folder,
        **{name: records for name, records in awkward_tables.items() if name != source},
    )
    for batch, table_name in enumerate(stops):
        add_files(folder, **{source: awkward_tables[source][batch :: len(stops)]})
        with stopping_before(table_name):
            job(spark, str(folder), target)
        result = job(spark, str(folder), target)
    assert_matches_sql(result, sql_definition(job.__name__), str(folder))
    assert rows(job(spark, str(folder), target)) == rows(result)


@pytest.mark.parametrize(
    ("job", "source"),
    [job[:2] for job in JOBS],
    ids=[job.__name__ for job, _, _ in JOBS],
)
def test_reads_partitioned_input_and_fails_on_lost_checkpoint(
    spark, awkward_tables, awkward_folder, tmp_path, job, source
):
    folder = add_files(
        tmp_path / "data",
        **{name: records for name, records in awkward_tables.items() if name != source},
    )
    partition_column = {"plays": "platform_id", "play_lines": "file_name"}[source]
    read_table(spark, awkward_folder, source).write.partitionBy(
        partition_column
    ).parquet(f"{folder}/{source}.parquet")
    assert_matches_sql(
        job(spark, folder, f"{tmp_path}/tables"),
        sql_definition(job.__name__),
        awkward_folder,
    )

    shutil.copytree(
        tmp_path / "tables",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("_checkpoints"),
    )
    with pytest.raises(StreamingQueryException, match="lost its checkpoint"):
        job(spark, folder, f"{tmp_path}/restored")


def test_streams_plays_partitioned_by_date(spark, tmp_path):
    plays = read_table(
        spark,
        add_files(tmp_path / "flat", plays=[make_play(), make_play(listen_date=None)]),
        "plays",
    )
    plays.write.partitionBy("listen_date").parquet(f"{tmp_path}/plays.parquet")
    assert rows(streams.stream_hourly_load(spark, str(tmp_path))) == [
        (day("2025-01-06"), 12, 1, 1, 150)
    ]


def test_compaction_bounds_active_folder_and_file_counts(spark, tmp_path, warehouse):
    for batch in range(20):
        # The last line is synthetic and intentionally malformed.
        lines = [
            HEADER,
            f"{batch},1,1,2025-01-0{1 + batch % 2},12,Radio,30,False,False,False",
            "cut",
        ]
        add_files(tmp_path, play_lines=make_file_lines({f"{batch:02}.csv": lines}))
    query = ingest.start_line_ingest(
        stream_table(spark, str(tmp_path), "play_lines", bytes_per_batch=1), warehouse
    )
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 19
    assert rows(ingest.summarize_ingest(warehouse)) == [
        (f"{batch:02}.csv", 1, 1, 30) for batch in range(20)
    ]
    for table_name, file_count in {"fct_streams": 3, "quarantined_lines": 2}.items():
        assert len(Output(spark, f"{warehouse.root}/{table_name}").current.folders) == 2
        assert len(warehouse.table(table_name).inputFiles()) == file_count


def test_micro_batch_overwrites_only_affected_alert_months(spark, tmp_path):
    add_files(tmp_path, calendar_days=calendar_days("2025-01-01", "2025-12-31"))

    def process_and_list_files(spike_date):
        folder = add_files(tmp_path, plays=[make_play(listen_date=day(spike_date))] * 5)
        streams.stream_breakout_alerts(spark, folder, f"{tmp_path}/tables")
        return set(
            Warehouse(spark, f"{tmp_path}/tables").table("breakout_alerts").inputFiles()
        )

    assert (
        set()
        < process_and_list_files("2025-03-01")
        < process_and_list_files("2025-09-01")
    )


def test_late_arriving_play_backdates_user_first_seen_date(spark, tmp_path):
    first_day = day("2025-01-31")
    second_day = day("2025-02-01")

    def process_batch(*plays):
        return rows(
            streams.stream_daily_active_users(
                spark, add_files(tmp_path, plays=plays), f"{tmp_path}/tables"
            )
        )

    assert process_batch(make_play(listen_date=second_day)) == [(second_day, 1, 1)]
    assert process_batch(
        make_play(listen_date=first_day), make_play(listen_date=second_day)
    ) == [(first_day, 1, 1), (second_day, 1, 0)]
    assert process_batch(make_play(listen_date=day("0001-01-08"))) == [
        (day("0001-01-08"), 1, 1),
        (first_day, 1, 0),
        (second_day, 1, 0),
    ]


def test_micro_batch_updates_only_affected_users_and_is_idempotent_after_commit(
    spark, tmp_path, warehouse
):
    def process_and_count_state_updates(*plays):
        stream = stream_table(spark, add_files(tmp_path, plays=plays), "plays")
        query = active_users.start_daily_active_users(stream, warehouse)
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]["numRowsUpdated"]

    def merge_and_crash(*args, merge=active_users.merge_delivery):
        merge(*args)
        raise Stopped

    with mock.patch.object(
        active_users, "merge_delivery", merge_and_crash
    ), pytest.raises(StreamingQueryException):
        process_and_count_state_updates(*[make_play(user_id=n) for n in range(1000)])
    assert (
        process_and_count_state_updates(make_play(user_id=7), make_play(user_id=1000))
        == 4
    )
    assert rows(warehouse.table(active_users.DAILY_ACTIVE_USERS)) == [
        (day("2025-01-06"), 1001, 1001)
    ]


def test_late_arriving_plays_update_then_retract_alert(spark, tmp_path):
    add_files(tmp_path, calendar_days=calendar_days("2025-01-01", "2025-03-31"))
    spike_date = day("2025-03-01")

    def process_batch(*plays):
        return rows(
            streams.stream_breakout_alerts(
                spark, add_files(tmp_path, plays=plays), f"{tmp_path}/tables"
            )
        )

    unaffected_alert = (2, spike_date, 5, 0, None)
    assert process_batch(
        *[make_play(listen_date=spike_date, track_id=n) for n in (1, 2)] * 5
    ) == [(1, spike_date, 5, 0, None), unaffected_alert]
    boundary_plays = make_play(listen_date=day("2025-01-31")), make_play(
        listen_date=day("2025-02-01")
    )
    assert process_batch(*boundary_plays) == [
        (1, spike_date, 5, 1, 140.0),
        unaffected_alert,
    ]
    assert process_batch(make_play(listen_date=None)) == [
        (1, spike_date, 5, 1, 140.0),
        unaffected_alert,
    ]
    assert process_batch(
        *[make_play(listen_date=day(f"2025-02-{n:02}")) for n in range(2, 25)] * 2
    ) == [unaffected_alert]


def test_running_query_picks_up_new_files(spark, tmp_path, warehouse):
    plays = stream_table(spark, add_files(tmp_path, plays=[make_play()]), "plays")
    query = monitors.start_hourly_load(plays, warehouse, every="100 milliseconds")
    try:
        query.processAllAvailable()
        add_files(tmp_path, plays=[make_play(listen_duration_sec=-1)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(warehouse.table(monitors.HOURLY_LOAD)) == [
        (day("2025-01-06"), 12, 1, 2, 150)
    ]
