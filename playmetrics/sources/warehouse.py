"""A warehouse of versioned Parquet tables that supports safe overwrites, appends and job reruns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType, TimestampType

from playmetrics.schemas import INTEGER, TEXT, build_schema
from playmetrics.session import (
    run_concurrently,
    create_scratch_dir,
    create_small_dataframe,
)
from playmetrics.sources import catalog
from playmetrics.sources.filesystem import SharedPath
from playmetrics.sources.releases import Output, Release


@dataclass(frozen=True)
class TableLayout:
    """A table's partition columns and the sort order within its files."""

    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()

    def writer(self, rows: DataFrame, **derived: Column) -> DataFrameWriter:
        """Return a writer that produces a few sorted files per partition.

        Unlike ``repartition``, the rebalance hint splits a skewed partition across tasks.
        """
        return self.task_writer(
            rows.hint("rebalance", *self.partition_by) if self.partition_by else rows,
            **derived,
        )

    def task_writer(self, rows: DataFrame, **derived: Column) -> DataFrameWriter:
        """Return a writer that produces one sorted file per task and partition, adding ``derived`` columns last."""
        if self.cluster_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.cluster_by)
        return (rows.withColumns(derived) if derived else rows).write.partitionBy(
            *self.partition_by
        )


UNPARTITIONED_LAYOUT = TableLayout()
# Enables partition pruning by date, and data skipping by track and source using Parquet statistics.
FACT_LAYOUT = TableLayout(
    partition_by=("listen_date",), cluster_by=("track_id", "stream_source")
)
# Schema of Spark's binaryFile data source.
_BINARY_FILE_SCHEMA = build_schema(
    path=TEXT, modificationTime=TimestampType(), length=INTEGER, content=BinaryType()
)


@dataclass(frozen=True)
class _TableMetadata:
    """Table metadata recorded in a release. The schema is included so that empty tables can be read."""

    schema: StructType
    layout: TableLayout
    deliveries: Sequence[str] = ()

    @classmethod
    def of(cls, release: Release) -> _TableMetadata:
        details = release.details
        layout = TableLayout(
            tuple(details["partition_by"]), tuple(details["cluster_by"])
        )
        return cls(
            StructType.fromJson(details["schema"]), layout, details["deliveries"]
        )

    def details(self) -> dict:
        return {
            "schema": self.schema.toNullable().jsonValue(),
            **asdict(self.layout),
            "deliveries": self.deliveries,
        }


class Warehouse:
    """Tables stored under ``root``, also registered in the session catalog if ``namespace`` is set.

    Writes are committed atomically, so an interrupted job leaves the previous version readable.
    Each table also tracks the deliveries that have been applied to it.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        self.spark = spark
        self.root = str(SharedPath(spark, root))
        self.namespace = namespace
        if namespace:
            catalog.create_namespace(spark, namespace, self.root)
            self._register_missing()

    def names(self) -> list[str]:
        """List the names of all published tables and bundles."""
        return [
            name
            for name in SharedPath(self.spark, self.root).children()
            if self.exists(name)
        ]

    def exists(self, name: str) -> bool:
        return self._output(name).current is not None

    def table(self, name: str) -> DataFrame:
        """Read the current version of the table, with columns in the order they were written."""
        output, metadata = self._open(name)
        if self.namespace:
            return catalog.scan_table(self.spark, self.namespace, name).select(
                *metadata.schema.names
            )
        return self._read(output.current, metadata.schema)

    def files(self, name: str) -> DataFrame:
        """List active data files with their partition values, table-relative ``folder`` and ``length`` in bytes."""
        output, metadata = self._open(name)
        partition_cols = metadata.layout.partition_by
        listing_schema = build_schema(
            _BINARY_FILE_SCHEMA,
            StructType([metadata.schema[col] for col in partition_cols]),
        )
        folder = F.array_join(
            F.slice(
                F.split("path", "/"), -len(partition_cols) - 2, len(partition_cols) + 1
            ),
            "/",
        )
        # Spark cannot discover the partition columns when there are no files.
        is_empty = self._read(output.current, metadata.schema).isEmpty()
        files_df = (
            create_small_dataframe(self.spark, [], listing_schema)
            if is_empty
            else self._read(output.current, listing_schema, "binaryFile")
        )
        return files_df.select(*partition_cols, folder.alias("folder"), "length")

    def layout(self, name: str) -> TableLayout:
        return self._open(name)[1].layout

    def deliveries(self, name: str) -> list[str]:
        """List the deliveries recorded as applied to the table."""
        return list(self._open(name)[1].deliveries)

    def superseded(self) -> list[str]:
        """List the data directories that are no longer referenced by any table."""
        return [
            path for name in self.names() for path in self._output(name).superseded()
        ]

    def create(
        self, name: str, schema: StructType, layout: TableLayout = UNPARTITIONED_LAYOUT
    ) -> None:
        """Create an empty table if it does not exist."""
        output = self._output(name)
        if output.current is None:
            folder = output.write(
                lambda path: SharedPath(self.spark, path).make_folder()
            )
            self._publish(name, output, [folder], _TableMetadata(schema, layout))

    def replace(
        self,
        name: str,
        rows: DataFrame,
        layout: TableLayout = UNPARTITIONED_LAYOUT,
        should_publish: Callable[[], bool] = lambda: True,
        **derived: Column,
    ) -> None:
        """Create or replace the table, committing only if ``should_publish`` returns true after the write.

        ``derived`` columns are computed at write time, so they are neither shuffled nor sorted.
        """
        output = self._output(name)
        folder = output.write(layout.writer(rows, **derived).parquet)
        if should_publish():
            self._publish(
                name,
                output,
                [folder],
                _TableMetadata(rows.withColumns(derived).schema, layout),
            )

    def write_fact(self, name: str, plays: DataFrame, **derived: Column) -> None:
        """Replace a fact table of plays, partitioned by date and clustered by track and source."""
        self.replace(name, plays, FACT_LAYOUT, **derived)

    def materialize_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Fully refresh an unpartitioned table and read it back."""
        self.replace(name, rows)
        return self.table(name)

    def revise(
        self,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        deliveries: Sequence[str] = (),
    ) -> None:
        """Rewrite the table by applying ``transform``, recording ``deliveries`` in the same commit."""
        output, metadata = self._open(name)
        rows = transform(self._read(output.current, metadata.schema))
        folder = output.write(metadata.layout.writer(rows).parquet)
        self._publish(
            name,
            output,
            [folder],
            _TableMetadata(
                rows.schema, metadata.layout, deliveries or metadata.deliveries
            ),
        )

    def add_partitions(
        self,
        name: str,
        rows: DataFrame,
        deliveries: Sequence[str],
        rebalance: bool = True,
    ) -> None:
        """Append rows whose partitions do not exist yet, recording ``deliveries`` in the same commit.

        Only the new partitions are listed and registered. Disable ``rebalance`` if tasks are already well sized.
        """
        output, metadata = self._open(name)
        writer = metadata.layout.writer if rebalance else metadata.layout.task_writer
        folder = output.write(writer(rows.to(metadata.schema)).parquet)
        previous_release = output.current
        new_paths = [
            f"{output.root}/{leaf}"
            for leaf in self._partitions(output.root, folder, metadata.layout)
        ]
        folders = (
            [*previous_release.folders, folder]
            if new_paths
            else previous_release.folders
        )
        output.publish(folders, **replace(metadata, deliveries=deliveries).details())
        if (
            self.namespace
            and catalog.registered_release(self.spark, self.namespace, name)
            == previous_release.number
        ):
            depth = len(metadata.layout.partition_by)
            catalog.register_partitions(
                self.spark,
                self.namespace,
                name,
                output.current.number,
                new_paths,
                depth,
            )
        elif self.namespace:
            self._register(name, output.current)

    def replace_partitions(
        self, name: str, rows: DataFrame, emptied: Sequence[str] = ()
    ) -> None:
        """Atomically overwrite the partitions present in ``rows``. Other partitions are neither read nor written.

        Partitions listed in ``emptied``, such as ``day=2025-01-06``, are cleared even if they receive no new rows.
        """
        output, metadata = self._open(name)
        if not metadata.layout.partition_by:
            raise ValueError(f"{name} has no partitions")
        folder = output.write(metadata.layout.writer(rows.to(metadata.schema)).parquet)
        written_partitions = self._partitions(output.root, folder, metadata.layout)
        replaced = {*emptied, *(leaf.partition("/")[2] for leaf in written_partitions)}
        retained = self._without(
            output.current,
            metadata.layout,
            lambda leaf: leaf.partition("/")[2] in replaced,
        )
        self._publish(name, output, [*retained, folder], metadata)

    def rewrite_folders(
        self,
        name: str,
        folders: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite ``folders``, as listed by ``files``, with ``transform``, which must also handle repartitioning."""
        output, metadata = self._open(name)
        rows = transform(
            self._read(replace(output.current, folders=folders), metadata.schema)
        )
        folder = output.write(metadata.layout.task_writer(rows).parquet)
        retained = self._without(
            output.current, metadata.layout, set(folders).__contains__
        )
        self._publish(name, output, [*retained, folder], metadata)

    def replace_bundle(self, name: str, tables: Mapping[str, DataFrame]) -> None:
        """Atomically replace a group of tables, so that readers never see a mix of versions."""

        def write_tables(path: str) -> None:
            run_concurrently(
                self.spark,
                lambda member: tables[member].write.parquet(f"{path}/{member}"),
                tables,
            )

        output = self._output(name)
        schemas = {member: df.schema.jsonValue() for member, df in tables.items()}
        output.publish([output.write(write_tables)], members=schemas)

    def bundle(self, name: str) -> dict[str, DataFrame]:
        """Read all tables in a bundle from the same release."""
        release = self._published(name).current
        return {
            member: self.spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{release.paths[0]}/{member}"
            )
            for member, schema in release.details["members"].items()
        }

    def _output(self, name: str) -> Output:
        return Output(self.spark, f"{self.root}/{name}")

    def _published(self, name: str) -> Output:
        output = self._output(name)
        if output.current is None:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        return output

    def _open(self, name: str) -> tuple[Output, _TableMetadata]:
        output = self._published(name)
        return output, _TableMetadata.of(output.current)

    def _read(
        self, release: Release, schema: StructType, file_format: str = "parquet"
    ) -> DataFrame:
        reader = (
            self.spark.read.format(file_format)
            .schema(schema)
            .option("basePath", release.root)
        )
        return reader.load(release.paths).select(*schema.names)

    def _partitions(self, root: str, folder: str, layout: TableLayout) -> list[str]:
        """List the leaf partition directories under ``folder``, or ``folder`` itself if it is a leaf."""
        if folder.count("/") == len(layout.partition_by):
            return [folder]
        subdirs = [
            name
            for name in SharedPath(self.spark, f"{root}/{folder}").children()
            if "=" in name
        ]
        return [
            leaf
            for name in subdirs
            for leaf in self._partitions(root, f"{folder}/{name}", layout)
        ]

    def _without(
        self, release: Release, layout: TableLayout, is_replaced: Callable[[str], bool]
    ) -> list[str]:
        """List a release's directories, excluding replaced partitions. Unaffected directories are not expanded."""
        retained = []
        for folder in release.folders:
            leaves = self._partitions(release.root, folder, layout)
            remaining_leaves = [leaf for leaf in leaves if not is_replaced(leaf)]
            retained += (
                [folder] if leaves and remaining_leaves == leaves else remaining_leaves
            )
        return retained

    def _publish(
        self,
        name: str,
        output: Output,
        folders: Sequence[str],
        metadata: _TableMetadata,
    ) -> None:
        output.publish(folders, **metadata.details())
        if self.namespace:
            self._register(name, output.current)

    def _register(self, name: str, release: Release) -> None:
        metadata = _TableMetadata.of(release)
        path = f"{release.root}/{release.newest}"
        partition_paths = []
        if release.paths != [path]:
            for folder in release.folders:
                partition_paths += [
                    f"{release.root}/{leaf}"
                    for leaf in self._partitions(release.root, folder, metadata.layout)
                ]
        partition_cols = metadata.layout.partition_by
        catalog.register_table(
            self.spark,
            self.namespace,
            name,
            release.number,
            path,
            metadata.schema,
            partition_cols,
            partition_paths,
        )

    def _register_missing(self) -> None:
        """Register missing or stale tables. The catalog may be new, or a job may have failed before updating it."""
        for name in self.names():
            release = self._output(name).current
            registered_number = catalog.registered_release(
                self.spark, self.namespace, name
            )
            if "members" not in release.details and registered_number != release.number:
                self._register(name, release)


def open_warehouse(
    spark: SparkSession, target: str | None, namespace_prefix: str | None = None
) -> Warehouse:
    """Open a warehouse for a one-off run at ``target`` or in scratch storage, optionally with a new namespace."""
    namespace = catalog.unique_namespace(namespace_prefix) if namespace_prefix else None
    return Warehouse(spark, target or create_scratch_dir(spark), namespace)
