"""Read input tables from a data directory, where each is a file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.schemas import INPUT_SCHEMAS, STAR_TABLES
from playmetrics.session import create_scratch_dir
from playmetrics.sources import catalog
from playmetrics.sources.filesystem import SharedPath

# Process a backlog in micro-batches of about this size to limit reprocessing after a restart.
BYTES_PER_MICRO_BATCH = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its explicit schema, avoiding a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table with the schema inferred from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_MICRO_BATCH,
) -> DataFrame:
    """Read an input table as a file stream. Supports a single file, a directory or a partitioned directory."""
    schema = INPUT_SCHEMAS[name]
    path = table_path(data_dir, name)
    if not SharedPath(spark, path).is_folder():
        # The streaming file source only accepts a single file through a glob pattern.
        path = table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(path).select(*schema.names)


def file_position() -> Column:
    """Return a Parquet record's file name and row index, which identify it regardless of input splits."""
    return F.struct("_metadata.file_name", "_metadata.row_index")


def register_star(spark: SparkSession, data_dir: str) -> str:
    """Register the star schema inputs as external tables in a new namespace and return its name."""
    namespace = catalog.unique_namespace("raw")
    data_path = SharedPath(spark, data_dir)
    # Use a separate location for the namespace, because dropping it deletes its directory.
    catalog.create_namespace(spark, namespace, create_scratch_dir(spark))
    for table in STAR_TABLES:
        path = table_path(str(data_path), table.input_name)
        if SharedPath(spark, path).exists():
            catalog.create_external_table(
                spark, catalog.qualified(namespace, table.name), path, table.schema
            )
    return namespace
