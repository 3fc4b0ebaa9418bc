from contextlib import suppress
from itertools import count
from types import SimpleNamespace
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playmetrics.schemas import DATE, INTEGER, TEXT, build_schema
from playmetrics.session import materialized, create_scratch_dir, create_small_dataframe
from playmetrics.sources.catalog import scan_table, unique_namespace
from playmetrics.sources.filesystem import SharedPath
from playmetrics.sources.warehouse import TableLayout, Warehouse
from tests.support import (
    Stopped,
    day,
    sort_rows,
    local,
    make_play,
    rows,
    settings,
    table,
)


def make_failing_df(spark):
    return spark.range(10).selectExpr("if(id = 7, raise_error('stop'), id) AS id")


def test_replace_overwrites_table_and_retains_files_for_active_readers(
    spark, warehouse
):
    previous_df = warehouse.materialize_table("numbers", spark.range(3))
    assert rows(warehouse.materialize_table("numbers", spark.range(5, 7))) == [
        (5,),
        (6,),
    ]
    assert previous_df.count() == 3
    assert [local(path) for path in warehouse.superseded()] == [
        local(previous_df.inputFiles()[0]).parent
    ]


def test_failed_write_preserves_previous_table_version(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        warehouse.replace("numbers", make_failing_df(spark))
    assert warehouse.table("numbers").count() == 3
    assert warehouse.materialize_table("numbers", spark.range(4)).count() == 4


def test_replace_bundle_is_atomic(spark, warehouse):
    warehouse.replace_bundle("pair", {"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(PySparkException):
        warehouse.replace_bundle(
            "pair", {"a": spark.range(2), "b": make_failing_df(spark)}
        )
    assert [df.count() for df in warehouse.bundle("pair").values()] == [1, 1]


def test_revise_does_not_overwrite_concurrent_commit(spark, warehouse):
    def simulate_concurrent_write(stored_df):
        warehouse.replace("numbers", spark.range(9))
        return stored_df

    warehouse.replace("numbers", spark.range(3))
    with pytest.raises(FileExistsError):
        warehouse.revise("numbers", simulate_concurrent_write)
    assert warehouse.table("numbers").count() == 9


def test_fact_table_is_partitioned_by_day_and_sorted_by_track_and_source(
    spark, warehouse
):
    days = [day("2025-01-01"), day("2025-01-02"), None]
    plays = [
        make_play(listen_date=d, track_id=t, stream_source=s)
        for s in "ba"
        for t in (3, 1, 2)
        for d in days
    ]
    plays_df = table(spark, "plays", plays)
    warehouse.write_fact("fact", plays_df)
    stored_df = warehouse.table("fact")
    assert (stored_df.columns, rows(stored_df)) == (plays_df.columns, rows(plays_df))
    assert (
        len({local(file).parent for file in stored_df.inputFiles()})
        == len(stored_df.inputFiles())
        == 3
    )
    for file in stored_df.inputFiles():
        keys = [
            (row["track_id"], row["stream_source"])
            for row in pq.ParquetFile(local(file)).read().to_pylist()
        ]
        assert keys == sorted(keys)


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, warehouse):
    plays_df = spark.range(50_000, numPartitions=8).select(
        F.lit(day("2025-01-01")).alias("listen_date"),
        F.col("id").alias("track_id"),
        F.lit("Radio").alias("stream_source"),
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}):
        warehouse.write_fact("fact", plays_df)
    assert len(warehouse.table("fact").inputFiles()) > 3


@pytest.mark.parametrize("named", [False, True], ids=["by folder", "by catalog"])
def test_partitions_are_added_and_replaced_without_deleting_files(
    spark, tmp_path, named
):
    def make_lots_df(*values):
        return create_small_dataframe(
            spark, values, build_schema(day=DATE, lot=TEXT, amount=INTEGER)
        )

    warehouse = Warehouse(
        spark, str(tmp_path / "a b"), unique_namespace("test") if named else None
    )
    monday = day("2025-01-06")
    special_chars = "it's 50%: a/b=c"
    warehouse.replace(
        "lots",
        make_lots_df((monday, "007", 1), (None, "007", 2)),
        TableLayout(("day", "lot")),
    )
    warehouse.add_partitions(
        "lots",
        make_lots_df((monday, special_chars, 3), (None, special_chars, 4)),
        ["second"],
    )
    input_files_before = warehouse.table("lots").inputFiles()
    all_files_before = set(tmp_path.rglob("*.parquet"))
    warehouse.replace_partitions("lots", make_lots_df((None, "007", 5)))
    unchanged_rows = [(None, special_chars, 4), (monday, special_chars, 3)]
    assert rows(warehouse.table("lots")) == sort_rows(
        [*unchanged_rows, (monday, "007", 1), (None, "007", 5)]
    )
    assert (
        len(input_files_before),
        warehouse.superseded(),
        warehouse.deliveries("lots"),
    ) == (4, [], ["second"])

    warehouse.replace_partitions("lots", make_lots_df((monday, "007", 6)))
    assert rows(warehouse.table("lots").filter(F.col("day") == monday), "amount") == [
        (3,),
        (6,),
    ]
    assert len(warehouse.superseded()) == 1
    assert all_files_before < set(tmp_path.rglob("*.parquet"))


def test_empty_fact_table_preserves_schema(spark, warehouse):
    plays_df = table(spark, "plays", [])
    warehouse.write_fact("fact", plays_df)
    assert (warehouse.table("fact").schema, warehouse.table("fact").count()) == (
        plays_df.schema,
        0,
    )


def test_opening_warehouse_syncs_catalog(spark, tmp_path):
    root = str(tmp_path / "it's here")
    namespace = unique_namespace("test")
    Warehouse(spark, root, namespace).replace("numbers", spark.range(3))
    assert scan_table(spark, namespace, "numbers").count() == 3
    Warehouse(spark, root).replace("numbers", spark.range(4))
    Warehouse(spark, root).write_fact(
        "fact", table(spark, "plays", [make_play(), make_play(listen_date=None)])
    )
    Warehouse(spark, root, namespace)
    assert [
        scan_table(spark, namespace, name).count() for name in ("numbers", "fact")
    ] == [4, 2]


def test_table_stays_queryable_by_name_after_crash_at_any_statement(
    spark, tmp_path, without_temporary_views
):
    namespace = unique_namespace("test")
    run_sql = spark.sql
    for crash_at in count():
        warehouse, statement_counter = (
            Warehouse(spark, str(tmp_path), namespace),
            count(),
        )
        warehouse.replace("numbers", spark.range(3))

        def run_sql_or_crash(
            statement, statement_counter=statement_counter, crash_at=crash_at
        ):
            if next(statement_counter) == crash_at:
                raise Stopped
            return run_sql(statement)

        with mock.patch.object(spark, "sql", run_sql_or_crash), suppress(Stopped):
            warehouse.replace("numbers", spark.range(4))
            break
        assert scan_table(spark, namespace, "numbers").count() in (3, 4)
        assert Warehouse(spark, str(tmp_path), namespace).table("numbers").count() == 4
    assert crash_at >= 3
    assert len(spark.catalog.listTables(namespace)) == 2


def test_add_partitions_registers_only_new_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), unique_namespace("test"))
    warehouse.replace(
        "lots", spark.range(5).withColumn("lot", F.col("id")), TableLayout(("lot",))
    )
    with mock.patch.object(spark, "sql", wraps=spark.sql) as sql_spy:
        warehouse.add_partitions(
            "lots", spark.range(5, 6).withColumn("lot", F.col("id")), ["second"]
        )
    assert (
        sum(call.args[0].count("PARTITION (") for call in sql_spy.call_args_list) == 1
    )
    assert warehouse.table("lots").count() == 6


def test_managed_table_with_same_name_is_not_dropped(spark, tmp_path):
    namespace = unique_namespace("test")
    spark.sql(f"CREATE DATABASE {namespace} LOCATION '{tmp_path}/theirs'")
    spark.range(3).write.saveAsTable(f"{namespace}.numbers")
    with pytest.raises(ValueError, match="not an external table"):
        Warehouse(spark, str(tmp_path / "ours"), namespace).replace(
            "numbers", spark.range(1)
        )
    assert scan_table(spark, namespace, "numbers").count() == 3


def test_only_application_owned_scratch_dirs_can_be_removed(spark, tmp_path):
    with materialized(spark.range(3)) as materialized_df:
        file = local(materialized_df.inputFiles()[0])
        assert file.exists()
    assert not file.exists()
    with pytest.raises(ValueError, match="not a temporary folder"):
        SharedPath(spark, str(tmp_path)).remove_temporary_folder()
    with pytest.raises(FileExistsError):
        SharedPath(spark, str(tmp_path)).make_temporary_folder()


def test_create_scratch_dir_fails_on_cluster_without_shared_dir():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(cluster)
