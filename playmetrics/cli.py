"""Command-line interface. Each command prints its report and exits non-zero on failure."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators.staging import STAGED_STREAMS
from playmetrics.plans import (
    compaction,
    end_to_end,
    incremental,
    ingest,
    load,
    marts,
    reports,
)
from playmetrics.queries import all_queries
from playmetrics.schemas import DIM_TRACK
from playmetrics.session import create_small_dataframe, start_session
from playmetrics.sources.catalog import qualified
from playmetrics.sources.csv_files import csv_path, read_csv_named, read_fact
from playmetrics.sources.parquet_files import read_table
from playmetrics.sources.warehouse import Warehouse

Arguments = argparse.Namespace
Failures = list[str]

_OPTIONS = {
    "--data": {"required": True, "help": "the folder that holds the input tables"},
    "--fact": {"help": "the plays, if not the folder's full file or else its sample"},
    "--target": {
        "required": True,
        "help": "the folder that holds one folder of tables per namespace",
    },
    "--raw": {
        "default": "raw",
        "help": "the namespace of the loaded tables (default: %(default)s)",
    },
    "--marts": {
        "default": "marts",
        "help": "the namespace of the built models (default: %(default)s)",
    },
    "--reports": {
        "default": "reports",
        "help": "the namespace of the reports (default: %(default)s)",
    },
    "--lenient": {"action": "store_true", "help": "accept rows whose keys are missing"},
    "--file-mib": {
        "type": int,
        "default": compaction.TARGET_FILE_BYTES // 2**20,
        "help": "the size of merged files (default: %(default)s)",
    },
    "--rows": {
        "type": int,
        "default": 40,
        "help": "how many rows to print (default: %(default)s)",
    },
    "--output": {
        "help": "a new folder for the whole result as Parquet, instead of printing it"
    },
}


def _show_report(report_df: DataFrame, max_rows: int = 100) -> None:
    report_df.show(max_rows, truncate=120)


def _get_warehouse(spark: SparkSession, args: Arguments, namespace: str) -> Warehouse:
    return Warehouse(spark, f"{args.target}/{namespace}", namespace)


def _validate(spark: SparkSession, args: Arguments) -> Failures:
    """Run data quality checks on a batch of CSV files."""
    report_df = load.validate_delivery(spark, args.data, args.fact)
    checks = report_df.collect()
    _show_report(create_small_dataframe(spark, checks, report_df.schema))
    return [check.check_name for check in checks if not check.passed]


def _profile(spark: SparkSession, args: Arguments) -> None:
    """Profile a batch of CSV files, showing each column's inferred type and range."""
    _show_report(load.profile_delivery(spark, args.data, args.fact))


def _load(spark: SparkSession, args: Arguments) -> Failures:
    """Load a batch of CSV files into the four star schema tables."""
    results = load.load_star(
        _get_warehouse(spark, args, args.raw),
        args.data,
        args.fact,
        strict=not args.lenient,
    )
    _show_report(create_small_dataframe(spark, results, load.LOAD_REPORT))
    return [result.table_name for result in results if result.status == load.REJECTED]


def _build(spark: SparkSession, args: Arguments) -> Failures:
    """Build and test the staging views, the enriched fact table and the discovery mart."""
    results = marts.build_marts(
        _get_warehouse(spark, args, args.raw).namespace,
        _get_warehouse(spark, args, args.marts),
    )
    _show_report(create_small_dataframe(spark, results, marts.BUILD_REPORT))
    return [result.model_name for result in results if result.status == marts.FAILED]


def _run(spark: SparkSession, args: Arguments) -> Failures:
    """Validate, load and build, stopping at the first stage that fails."""
    warehouses = (
        _get_warehouse(spark, args, namespace) for namespace in (args.raw, args.marts)
    )
    results = end_to_end.validate_load_build(args.data, *warehouses, args.fact)
    _show_report(create_small_dataframe(spark, results, end_to_end.STAGE_REPORT))
    return [result.stage for result in results if result.status == marts.FAILED]


def _ingest_delivery(spark: SparkSession, args: Arguments) -> None:
    """Ingest a batch of plays into the staged fact table and lifetime totals. Idempotent per batch name."""
    warehouse = _get_warehouse(spark, args, args.marts)
    plays_df = read_table(spark, args.data, "plays")
    jobs = {
        incremental.STAGED_FACT: incremental.refresh_fact,
        incremental.LISTENER_TOTALS: incremental.merge_listener_totals,
    }
    for table, job in jobs.items():
        print(
            f"{table}: {'added' if job(warehouse, plays_df, incremental.Batch(args.name)) else 'already there'}"
        )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the small files left by incremental loads in the staged fact table."""
    num_compacted = compaction.compact(
        _get_warehouse(spark, args, args.marts),
        incremental.STAGED_FACT,
        args.file_mib * 2**20,
    )
    print(f"{incremental.STAGED_FACT}: {num_compacted} folders merged")


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the raw fact table, overwriting the dates present in the input play lines."""
    days_df = ingest.backfill_days(
        read_table(spark, args.data, "play_lines"),
        _get_warehouse(spark, args, args.raw),
    )
    _show_report(days_df.orderBy("listen_date"))


def _update_tracks(spark: SparkSession, args: Arguments) -> None:
    """Upsert track updates from the data directory into the track dimension."""
    incremental.upsert_tracks(
        _get_warehouse(spark, args, args.raw),
        read_table(spark, args.data, "track_updates"),
    )


def _answer_questions(spark: SparkSession, args: Arguments) -> None:
    """Answer the seven business questions from the loaded tables."""
    raw_warehouse = _get_warehouse(spark, args, args.raw)
    _show_report(
        reports.publish_business_answers(
            raw_warehouse.namespace, _get_warehouse(spark, args, args.reports)
        )
    )


def _build_charts(spark: SparkSession, args: Arguments) -> None:
    """Write the datasets for the four report charts directly from CSV, matching columns by header name."""
    tracks_df = read_csv_named(spark, csv_path(args.data, DIM_TRACK), DIM_TRACK.schema)
    output_dir = f"{args.target}/{args.reports}/charts"
    _show_report(
        reports.publish_charts_from_text(
            read_fact(spark, args.data, args.fact), tracks_df, output_dir
        )
    )


def _show_or_save(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show_report(df, args.rows)


def _run_sql(spark: SparkSession, args: Arguments) -> None:
    """Run one Spark SQL statement over the stored tables, such as raw.fct_streams."""
    raw_warehouse, marts_warehouse, _ = (
        _get_warehouse(spark, args, namespace)
        for namespace in (args.raw, args.marts, args.reports)
    )
    # Without a metastore, views from an earlier build do not persist across sessions.
    if marts_warehouse.exists(marts.ENRICHED_FACT) and not spark.catalog.tableExists(
        qualified(args.marts, STAGED_STREAMS.name)
    ):
        marts.publish_staging(raw_warehouse.namespace, marts_warehouse)
    _show_or_save(spark.sql(args.statement), args)


def _writes_tables(query_name: str) -> bool:
    return "target" in inspect.signature(all_queries()[query_name]).parameters


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query over a directory of Parquet tables."""
    query = all_queries()[args.name]
    _show_or_save(
        (
            query(spark, args.data, target=args.target)
            if args.target
            else query(spark, args.data)
        ),
        args,
    )


def _list_superseded(spark: SparkSession, args: Arguments) -> None:
    """List data directories no longer referenced by any table, for a retention job to expire."""
    for path in Warehouse(spark, args.folder).superseded():
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playmetrics", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *options: str, epilog: str | None = None
    ) -> argparse.ArgumentParser:
        help_kwargs = {
            "help": handler.__doc__,
            "description": handler.__doc__,
            "epilog": epilog,
        }
        subparser = subparsers.add_parser(
            name, formatter_class=argparse.RawDescriptionHelpFormatter, **help_kwargs
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    add_command("validate", _validate, "--data", "--fact")
    add_command("profile", _profile, "--data", "--fact")
    add_command("load", _load, "--data", "--fact", "--target", "--raw", "--lenient")
    add_command("build", _build, "--target", "--raw", "--marts")
    add_command("run", _run, "--data", "--fact", "--target", "--raw", "--marts")
    add_command(
        "add-delivery", _ingest_delivery, "--data", "--target", "--marts"
    ).add_argument("name", help="such as 2025-12")
    add_command("compact", _compact, "--target", "--marts", "--file-mib")
    add_command("backfill", _backfill, "--data", "--target", "--raw")
    add_command("update-tracks", _update_tracks, "--data", "--target", "--raw")
    add_command("answers", _answer_questions, "--target", "--raw", "--reports")
    add_command("charts", _build_charts, "--data", "--fact", "--target", "--reports")
    add_command(
        "sql",
        _run_sql,
        "--target",
        "--raw",
        "--marts",
        "--reports",
        "--rows",
        "--output",
    ).add_argument("statement")
    add_command("superseded", _list_superseded).add_argument(
        "folder", help="a folder of tables, such as TARGET/raw"
    )

    queries = all_queries()
    query_help = "\n".join(
        f"  {name:27}{query.__doc__.splitlines()[0]}" for name, query in queries.items()
    )
    query_parser = add_command(
        "query",
        _run_query,
        "--data",
        "--rows",
        "--output",
        epilog=f"queries:\n{query_help}",
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument(
        "--target",
        help="where to keep the tables that the query stores (default: scratch space)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.handler is _run_query and args.target and not _writes_tables(args.name):
        parser.error(f"{args.name} stores no tables; use --output to keep its result")
    logging.basicConfig(format="%(levelname)s: %(message)s")
    try:
        failures = args.handler(start_session(args.local), args)
    except (FileNotFoundError, AnalysisException) as exc:
        failures = [str(exc).splitlines()[0]]
    if failures:
        print(f"FAILED: {', '.join(failures)}", file=sys.stderr)
        return 1
    return 0
