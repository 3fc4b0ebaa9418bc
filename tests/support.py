"""Builders for small test tables and comparisons of results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from playmetrics.schemas import DAY_NAMES, INPUT_SCHEMAS, PLAY_FIELDS
from playmetrics.sources.releases import Output

HEADER = ",".join(PLAY_FIELDS)
day = dt.date.fromisoformat


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def local(uri: str) -> Path:
    return Path(unquote(urlparse(uri).path))


def make_play(**changes) -> dict:
    """A play that breaks no rule, with some fields changed."""
    return {
        "user_id": 1,
        "track_id": 1,
        "platform_id": 1,
        "listen_date": day("2025-01-06"),
        "listen_hour": 12,
        "stream_source": "Radio",
        "listen_duration_sec": 150,
        "is_skipped": False,
        "is_liked": False,
        "is_subscriber": False,
        "revenue": Decimal("0.001"),
        "arrival_date": day("2025-01-06"),
    } | changes


def make_track(track_id: int, **changes) -> dict:
    return {
        "track_id": track_id,
        "track_title": f"Title {track_id}",
        "artist_id": 1,
        "main_genre": "Jazz",
        "total_duration_sec": 200,
        "is_frontline": False,
    } | changes


def calendar_days(first: str, last: str) -> list[dict]:
    days = [
        day(first) + dt.timedelta(offset)
        for offset in range((day(last) - day(first)).days + 1)
    ]
    return [
        {
            "time_key": date,
            "year": date.year,
            "month": date.month,
            "day_of_week": DAY_NAMES[date.weekday()],
            "is_weekend": date.weekday() >= 5,
        }
        for date in days
    ]


def make_file_lines(files: Mapping[str, Iterable[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": number, "line_text": text}
        for name, lines in files.items()
        for number, text in enumerate(lines, start=1)
    ]


def arrow_table(name: str, records: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(INPUT_SCHEMAS[name]))


def table(spark: SparkSession, name: str, records: Iterable[dict]) -> DataFrame:
    """Records as a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(arrow_table(name, records), INPUT_SCHEMAS[name])


def add_files(folder: Path, **tables: Iterable[dict]) -> str:
    """Add one Parquet file to each named table of a data folder."""
    for name, records in tables.items():
        files = folder / f"{name}.parquet"
        files.mkdir(parents=True, exist_ok=True)
        # Written under a hidden name first, so that a running stream never sees half a file.
        pq.write_table(arrow_table(name, records), files / ".draft")
        (files / ".draft").rename(files / f"part-{len(list(files.iterdir()))}.parquet")
    return str(folder)


def sort_rows(records: Iterable[Iterable]) -> list[tuple]:
    """Tuples in a fixed order, nulls first. Floats decide last, so that noise in them does not reorder rows."""

    def key(record: tuple) -> list:
        exact = [
            (0, 0) if value is None or isinstance(value, float) else (1, value)
            for value in record
        ]
        return [
            exact,
            [round(value, 6) for value in record if isinstance(value, float)],
        ]

    return sorted(map(tuple, records), key=key)


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((result.select(*columns) if columns else result).collect())


def assert_close(
    actual: Iterable[Iterable], expected: Iterable[Iterable], tolerance: float = 1e-9
) -> None:
    """The two hold the same rows equally often, with floats equal within ``tolerance``."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        for a, b in zip(got, wanted, strict=True):
            floats = isinstance(a, float) and isinstance(b, float)
            assert (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if floats
                else a == b
            ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB, in this process, over a data folder."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql).arrow())


def _records(result: pa.Table) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in result.columns), strict=True)


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return sort_rows(_records(run_sql(sql, data_dir)))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """The result has the columns, types and rows that the SQL gives."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    got, wanted = (
        [(field.name, str(field.type)) for field in side.schema]
        for side in (actual, expected)
    )
    assert got == wanted, f"{got} != {wanted}"
    assert_close(_records(actual), _records(expected))


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """How many rows the tasks of ``action`` read from files."""
    context = spark.sparkContext._jsc.sc()
    first = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first, context.dagScheduler().numTotalJobs()),
    )
    stages = {stage for job in jobs for stage in job.stageIds}
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


class Stopped(Exception):
    """Stands for the loss of the application."""


@contextmanager
def stopping_before(table_name: str) -> Iterator[None]:
    """Expect a job to die at the worst moment: the table's rows are written, but not yet published."""
    publish = Output.publish

    def stop(output: Output, folders: list[str], **details) -> None:
        if output.root.endswith(f"/{table_name}") and output.current is not None:
            raise Stopped(Stopped.__name__)
        publish(output, folders, **details)

    with mock.patch.object(Output, "publish", stop), pytest.raises(
        Exception, match=Stopped.__name__
    ):
        yield
