"""SparkSession setup and helpers for scratch storage, small DataFrames and concurrent actions."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmetrics.sources.filesystem import SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 * 2**20

# These settings only reduce run time, resource usage and console output; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def start_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` master, or in local mode if ``local_cores`` is set."""
    builder = SparkSession.builder.appName("playmetrics").config(
        map=RECOMMENDED_SETTINGS
    )
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config(
                "spark.sql.sources.parallelPartitionDiscovery.parallelism", local_cores
            )
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def create_scratch_dir(spark: SparkSession) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that is removed when the application ends."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="playmetrics-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    scratch_dir = SharedPath(spark, checkpoint_dir) / f"playmetrics-{uuid.uuid4().hex}"
    scratch_dir.make_temporary_folder()
    return str(scratch_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, so they are computed only once.

    Unlike caching, this survives executor loss and truncates the lineage. It also gives the
    optimizer accurate size statistics and enables downstream column pruning.
    """
    return _read_checkpoint(create_scratch_dir(rows.sparkSession), rows)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on block exit so long-running jobs do not accumulate scratch data."""
    scratch_dir = create_scratch_dir(rows.sparkSession)
    try:
        yield _read_checkpoint(scratch_dir, rows)
    finally:
        SharedPath(rows.sparkSession, scratch_dir).remove_temporary_folder()


class IterationCheckpoint:
    """A checkpoint in scratch storage that retains only the latest iteration of a job."""

    def __init__(self):
        self._folder: SharedPath | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, which may depend on the previous checkpoint, then delete it. Do not read it again."""
        scratch_dir = create_scratch_dir(rows.sparkSession)
        checkpoint_df = _read_checkpoint(scratch_dir, rows)
        self.close()
        self._folder = SharedPath(rows.sparkSession, scratch_dir)
        return checkpoint_df

    def close(self) -> None:
        """Delete the latest checkpoint, which is otherwise retained until application exit."""
        if self._folder is not None:
            self._folder.remove_temporary_folder()
            self._folder = None


def _read_checkpoint(scratch_dir: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(f"{scratch_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")


def observe_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Callable[[], list]]:
    """Return ``rows`` with ``aggregates`` as observed metrics, and a function to fetch them after the write.

    Spark may skip the aggregates for empty input, in which case every value is ``None``.
    """
    observation = Observation()

    def get_metrics() -> list:
        return (
            list(observation.get.values())
            if observation._jo.getRow().length()
            else [None] * len(aggregates)
        )

    return (
        rows.observe(
            observation, *(agg.alias(f"value_{n}") for n, agg in enumerate(aggregates))
        ),
        get_metrics,
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes for stored data. Does not trigger a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the plan's inputs. Unlike ``estimated_bytes``, this is not inflated by joins."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaf_nodes.apply(n).stats().sizeInBytes() for n in range(leaf_nodes.size())
    )


def requires_shuffle(rows: DataFrame) -> bool:
    """Return whether the physical plan of ``rows`` contains a shuffle. Does not trigger a job."""
    stack = [rows._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type in ("ShuffleExchangeExec", "ShuffleQueryStageExec"):
            return True
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.initialPlan())
        elif node_type == "InMemoryTableScanExec":
            stack.append(node.relation().cachedPlan())
        children = node.children()
        stack += [children.apply(n) for n in range(children.size())]
    return False


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition input that has too few splits to use every core, ahead of expensive per-row work.

    Large inputs already have enough splits and are returned unchanged, as are very small ones.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(rows)
    return (
        rows.repartition(cores)
        if MIN_SPLIT_BYTES / 8 < size_bytes < MIN_SPLIT_BYTES * cores / 2
        else rows
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small jobs can use idle executors."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def shipped(function: Callable) -> Callable:
    """Register this package for pickling by value, so executors can run ``function`` without installing it."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return function
