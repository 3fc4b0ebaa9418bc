"""Shared micro-batch runner for the streaming jobs.

Plays can arrive months late and must still be counted, so there are no watermarks. Each micro-batch
is applied to stored tables as an incremental load. Spark's checkpoint fixes a batch's contents, and
the tables record their last committed batch. Together these give exactly-once semantics across restarts.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmetrics.plans.compaction import compact
from playmetrics.plans.incremental import Batch
from playmetrics.sources.filesystem import SharedPath
from playmetrics.sources.warehouse import TableLayout, Warehouse

# Partition history tables by month so that a batch reads only the months it needs.
MONTHLY_LAYOUT = TableLayout(partition_by=("month_start",))
BATCHES_PER_COMPACTION = 10


def start_job(
    job_name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame, Batch], None],
    every: str | None = None,
    appended: Sequence[str] = (),
) -> StreamingQuery:
    """Start or resume a streaming query that calls ``process_batch`` on each micro-batch.

    If ``every`` is a trigger interval, such as ``"5 minutes"``, the query runs until stopped. Otherwise it
    processes the available data and exits. The checkpoint is stored in the warehouse because it is only valid
    with those tables. The ``appended`` tables gain a directory per batch and are compacted periodically.
    """
    checkpoint = SharedPath(
        warehouse.spark, f"{warehouse.root}/_checkpoints/{job_name}"
    )

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads((checkpoint / "metadata").read_text())["id"]
        batch = Batch(f"{query_id}-{batch_id:09d}", sequential=True)
        process_batch(batch_df, batch)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table in appended:
                # Exclude the current batch: if it is replayed, it must be able to identify its own rows.
                compact(warehouse, table, spare=batch.name)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").foreachBatch(run_batch)
    return (
        writer.option("checkpointLocation", str(checkpoint)).trigger(**trigger).start()
    )
