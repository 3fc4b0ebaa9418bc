"""File ingestion and export queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators import play_lines
from playmetrics.plans import export, ingest
from playmetrics.schemas import FACT, PLAY_FIELDS, STAR_TABLES
from playmetrics.session import materialize, create_scratch_dir
from playmetrics.sources.parquet_files import file_position, read_table
from playmetrics.sources.warehouse import open_warehouse


def parse_play_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse raw lines with the fixed schema, writing valid rows and quarantining the rest with a reason."""
    return ingest.parse_and_store_lines(
        read_table(spark, data_dir, "play_lines"), open_warehouse(spark, target)
    )


def load_play_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load or reject each input file as a whole, and report why any were rejected."""
    return ingest.load_play_files(
        read_table(spark, data_dir, "play_lines"), open_warehouse(spark, target)
    )


def stage_play_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage input files as the temporary view ``stg_play_files``, mapping columns by header name."""
    staged = play_lines.stage_play_files(read_table(spark, data_dir, "play_lines"))
    staged.createOrReplaceTempView("stg_play_files")
    return spark.table("stg_play_files")


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each input file's schema and list any expected columns that are missing."""
    return play_lines.infer_file_schemas(read_table(spark, data_dir, "play_lines"))


def reconcile_files_with_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile redelivered files with the stored plays and report differences by date."""
    parsed = play_lines.parse_play_lines(read_table(spark, data_dir, "play_lines"))
    return play_lines.reconcile(
        play_lines.filter_valid_lines(materialize(parsed)),
        read_table(spark, data_dir, "plays"),
    )


def backfill_days(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the fact table, backfill date partitions from redelivered files, and return daily totals."""
    warehouse = open_warehouse(spark, target)
    warehouse.write_fact(
        FACT.name, read_table(spark, data_dir, "plays").select(*PLAY_FIELDS)
    )
    replaced_days = ingest.backfill_days(
        read_table(spark, data_dir, "play_lines"), warehouse
    )
    return ingest.summarize_backfill(warehouse.table(FACT.name), replaced_days)


def export_star_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the star schema to CSV and profile the files to verify completeness."""
    output_dir = target or create_scratch_dir(spark)
    tables = {
        table.input_name: read_table(spark, data_dir, table.input_name)
        for table in STAR_TABLES
    }
    export.export_star(tables, output_dir)
    return export.profile_export(spark, output_dir)


def sample_plays(
    spark: SparkSession, data_dir: str, target: str | None = None, seed: int = 42
) -> DataFrame:
    """Write the reproducible CSV sample that the loader falls back to when the full fact table is missing."""
    plays = read_table(spark, data_dir, "plays")
    return export.export_sample(
        plays, target or create_scratch_dir(spark), seed, file_position()
    )
