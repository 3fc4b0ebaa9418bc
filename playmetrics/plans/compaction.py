"""Compact the small files that deliveries create in a table, without changing its data."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.measures import sum_columns
from playmetrics.operators.joins import join_dimension
from playmetrics.session import materialized, shuffle_partitions
from playmetrics.sources.parquet_files import file_position
from playmetrics.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 256 * 2**20
# Name prefix of the delivery partitions that hold compacted rows.
COMPACTED_PREFIX = "merged-"


def compact(
    warehouse: Warehouse,
    table: str,
    target_bytes: int = TARGET_FILE_BYTES,
    spare: str | None = None,
) -> int:
    """Compact small deliveries into clustered files of about ``target_bytes``. Return the number of folders replaced.

    Each parent partition, such as a day, is evaluated by its file sizes and rewritten only if that reduces its
    file count. Deliveries whose files average at least half the target are skipped, as is the one named by
    ``spare``. All partitions are swapped atomically, and the table keeps its record of every ingested delivery.
    """
    *parent_keys, leaf_key = warehouse.layout(table).partition_by or [None]
    if leaf_key != "delivery":
        raise ValueError(f"{table} is not partitioned by delivery")
    partition_hash = F.xxhash64(F.lit(0), *parent_keys).alias("_partition")
    is_compacted = (F.count("*") == 1) & F.bool_and(
        F.col("delivery").startswith(COMPACTED_PREFIX)
    )
    partitions_to_compact = (
        warehouse.files(table)
        .filter(~F.col("delivery").eqNullSafe(spare))
        .groupBy(partition_hash, "delivery", "folder")
        .agg(F.count("*").alias("files"), *sum_columns("length"))
        .filter(2 * F.col("length") < F.col("files") * target_bytes)
        .groupBy("_partition")
        .agg(
            F.collect_list("folder").alias("folders"),
            F.when(~is_compacted, F.sum("files")).alias("files"),
            F.ceil(F.sum("length") / target_bytes).alias("_files_wanted"),
        )
        .filter(F.col("files") > F.col("_files_wanted"))
    )
    with materialized(partitions_to_compact) as plan:
        plan_rows = plan.select("folders", "_files_wanted").collect()
        folders = [
            folder for partition_folders, _ in plan_rows for folder in partition_folders
        ]
        num_tasks = max(
            [
                shuffle_partitions(warehouse.spark),
                *(num_files for _, num_files in plan_rows),
            ]
        )

        def compact_rows(df: DataFrame) -> DataFrame:
            # Salt by source file position so that even a partition of identical plays is distributed evenly.
            salted = df.select(
                "*", partition_hash, F.xxhash64(file_position()).alias("_place")
            )
            task_id = (
                F.pmod("_partition", F.lit(num_tasks))
                + F.pmod("_place", "_files_wanted")
            ) % num_tasks
            joined = join_dimension(
                salted, plan.select("_partition", "_files_wanted"), "_partition"
            )
            relabeled = joined.withColumn(
                "delivery", F.lit(COMPACTED_PREFIX + uuid.uuid4().hex[:8])
            )
            return relabeled.repartitionById(num_tasks, task_id.cast("int")).select(
                df.columns
            )

        if folders:
            warehouse.rewrite_folders(table, folders, compact_rows)
    return len(folders)
