"""Idempotency and crash recovery of jobs that update stored tables."""

import pytest
from pyspark.sql import functions as F

from playmetrics.operators.listeners import listener_totals
from playmetrics.plans import incremental, ingest
from playmetrics.plans.incremental import Batch
from playmetrics.queries import sql_definition
from playmetrics.queries.tracks import upsert_tracks
from playmetrics.schemas import PLAY_FIELDS
from playmetrics.sources.parquet_files import read_table, read_tables
from playmetrics.sources.warehouse import FACT_LAYOUT
from tests.support import (
    HEADER,
    add_files,
    assert_matches_sql,
    day,
    make_file_lines,
    make_play,
    rows,
    stopping_before,
    table,
)

VALID_LINE = "5,1,1,2025-01-02,12,Radio,30,False,False,False"
# Synthetic, intentionally malformed line.
TRUNCATED_LINE = "5,1,1,2025-01-03,12,Rad"


@pytest.fixture
def plays(spark, awkward_folder):
    return read_table(spark, awkward_folder, "plays")


@pytest.fixture
def deliveries(plays):
    return list(
        incremental.split_into_monthly_batches(plays, day("2025-12-01")).items()
    )


def test_splits_plays_into_history_and_monthly_arrival_batches(plays, deliveries):
    assert [batch.name for batch, _ in deliveries] == ["history", "2025-12", "2026-02"]
    assert sum(batch_df.count() for _, batch_df in deliveries) == plays.count()


@pytest.mark.parametrize(
    ("apply", "name", "rebuild"),
    [
        (
            incremental.refresh_fact,
            incremental.STAGED_FACT,
            lambda plays: plays.filter("listen_duration_sec >= 0"),
        ),
        (
            incremental.merge_listener_totals,
            incremental.LISTENER_TOTALS,
            listener_totals,
        ),
    ],
    ids=["fact", "totals"],
)
def test_matches_full_rebuild_after_crashes_and_replays(
    warehouse, plays, deliveries, apply, name, rebuild
):
    for batch, batch_df in deliveries:
        with stopping_before(name):
            apply(warehouse, batch_df, batch)
        assert apply(warehouse, batch_df, batch)
    assert not any(apply(warehouse, batch_df, batch) for batch, batch_df in deliveries)
    assert warehouse.deliveries(name) == [batch.name for batch, _ in deliveries]
    assert rows(warehouse.table(name).drop("delivery")) == rows(rebuild(plays))


def test_new_batch_does_not_rewrite_existing_files(spark, warehouse):
    incremental.refresh_fact(
        warehouse,
        table(spark, "plays", [make_play(), make_play(listen_date=None)]),
        Batch("001"),
    )
    existing_files = set(warehouse.table(incremental.STAGED_FACT).inputFiles())
    incremental.refresh_fact(
        warehouse,
        table(spark, "plays", [make_play(arrival_date=day("2025-02-01"))]),
        Batch("1"),
    )
    assert existing_files < set(warehouse.table(incremental.STAGED_FACT).inputFiles())
    assert rows(incremental.summarize_fact_days(warehouse)) == [
        (None, 1, 150, 0, 1),
        (day("2025-01-06"), 2, 300, 1, 2),
    ]


def test_append_rejects_table_not_partitioned_by_delivery(warehouse, plays):
    warehouse.create("fact", plays.schema, FACT_LAYOUT)
    with pytest.raises(ValueError, match="not partitioned by delivery"):
        incremental.append_batch(warehouse, "fact", plays, Batch("first"))


def test_restarted_batch_sequence_is_rejected_to_avoid_double_counting(
    spark, warehouse
):
    plays = table(spark, "plays", [make_play()])
    for name in ("batch-1", "batch-2", "batch-2"):
        incremental.merge_listener_totals(
            warehouse, plays, Batch(name, sequential=True)
        )
    with pytest.raises(ValueError, match="lost its checkpoint"):
        incremental.merge_listener_totals(
            warehouse, plays, Batch("batch-1", sequential=True)
        )
    assert rows(warehouse.table(incremental.LISTENER_TOTALS), "streams") == [(2,)]


def test_new_base_catalog_discards_updates_from_previous_run(
    spark, awkward_tables, awkward_folder, tmp_path
):
    no_updates_folder = add_files(
        tmp_path / "data", tracks=awkward_tables["tracks"], track_updates=[]
    )
    upsert_tracks(spark, awkward_folder, f"{tmp_path}/tables")
    result = upsert_tracks(spark, no_updates_folder, f"{tmp_path}/tables")
    assert_matches_sql(result, sql_definition("upsert_tracks"), no_updates_folder)


def test_track_upsert_is_order_independent_and_idempotent(
    spark, warehouse, awkward_folder
):
    tracks, updates = read_tables(spark, awkward_folder, "tracks", "track_updates")
    warehouse.replace("dim_track", tracks)
    is_recent = F.col("effective_date") >= "2025-07-01"
    with stopping_before("dim_track"):
        incremental.upsert_tracks(warehouse, updates.filter(is_recent))
    assert rows(warehouse.table("dim_track")) == rows(tracks)
    for batch_filter in (is_recent, ~is_recent, ~is_recent):
        incremental.upsert_tracks(warehouse, updates.filter(batch_filter))
    assert_matches_sql(
        warehouse.table("dim_track"), sql_definition("upsert_tracks"), awkward_folder
    )


def test_backfill_overwrites_only_redelivered_date_partitions(spark, warehouse):
    existing_plays = [
        make_play(listen_date=date)
        for date in (day("2025-01-02"), day("2025-01-03"), None)
    ]
    warehouse.write_fact(
        "fct_streams", table(spark, "plays", existing_plays).select(*PLAY_FIELDS)
    )
    unaffected_files = {
        file
        for file in warehouse.table("fct_streams").inputFiles()
        if "2025-01-02" not in file
    }
    lines = table(
        spark,
        "play_lines",
        make_file_lines(
            {"again.csv": [HEADER, VALID_LINE, VALID_LINE, TRUNCATED_LINE]}
        ),
    )
    with stopping_before("fct_streams"):
        ingest.backfill_days(lines, warehouse)
    assert rows(warehouse.table("fct_streams"), "user_id") == [(1,)] * 3
    for _ in range(2):
        assert rows(ingest.backfill_days(lines, warehouse)) == [(day("2025-01-02"),)]
        fact = warehouse.table("fct_streams")
        unchanged_rows = [(1, None), (1, day("2025-01-03"))]
        backfilled_rows = [(5, day("2025-01-02"))] * 2
        assert rows(fact, "user_id", "listen_date") == unchanged_rows + backfilled_rows
        assert unaffected_files < set(fact.inputFiles())
    assert rows(warehouse.table(ingest.QUARANTINED_LINES)) == [
        ("again.csv", 4, TRUNCATED_LINE, "bad_shape")
    ]


def test_backfill_without_valid_lines_leaves_fact_unchanged(spark, warehouse):
    warehouse.write_fact(
        "fct_streams", table(spark, "plays", [make_play()]).select(*PLAY_FIELDS)
    )
    ingest.backfill_days(
        table(
            spark, "play_lines", make_file_lines({"cut.csv": [HEADER, TRUNCATED_LINE]})
        ),
        warehouse,
    )
    assert warehouse.table("fct_streams").count() == 1


def test_load_rejects_files_with_invalid_lines_and_overwrites_on_rerun(
    spark, warehouse
):
    files = {
        "good.csv": [HEADER, VALID_LINE, VALID_LINE],
        "bad.csv": [HEADER, VALID_LINE, TRUNCATED_LINE, ""],
        "bare.csv": ["x"],
    }
    for _ in range(2):
        assert rows(
            ingest.load_play_files(
                table(spark, "play_lines", make_file_lines(files)), warehouse
            )
        ) == [
            ("bad.csv", "rejected", 3, 2, 3, 0, 0),
            ("bare.csv", "loaded", 0, 0, None, 0, 0),
            ("good.csv", "loaded", 2, 0, None, 2, 60),
        ]
    assert rows(warehouse.table("fct_streams"), "file_name", "line_no") == [
        ("good.csv", 2),
        ("good.csv", 3),
    ]


def test_every_line_is_either_stored_or_quarantined(spark, warehouse, awkward_folder):
    lines = read_table(spark, awkward_folder, "play_lines")
    ingest.parse_and_store_lines(lines, warehouse)
    parsed_df = warehouse.table(ingest.PARSED_PLAYS)
    quarantined_df = warehouse.table(ingest.QUARANTINED_LINES)
    combined_df = parsed_df.unionByName(quarantined_df, allowMissingColumns=True)
    assert rows(combined_df, "file_name", "line_no") == rows(
        lines.filter("line_no > 1"), "file_name", "line_no"
    )
    assert set(rows(quarantined_df.drop("reason"))) < set(rows(lines))
    assert set(rows(quarantined_df, "reason")) == {
        ("bad_shape",),
        ("bad_type",),
        ("missing_key",),
    }


def test_every_play_is_either_accepted_or_quarantined(
    spark, warehouse, awkward_folder, plays
):
    for _ in range(2):
        quarantined_df = ingest.quarantine_plays(
            plays, *read_tables(spark, awkward_folder, "tracks", "platforms"), warehouse
        )
    assert rows(
        warehouse.table(ingest.ACCEPTED_PLAYS).union(quarantined_df.drop("reasons"))
    ) == rows(plays, *PLAY_FIELDS)
