"""Parse and validate delivered play files, given as rows of ``file_name``, ``line_no`` and ``line_text``.

Line 1 of a file is its header. Lines are processed independently, so a file is never collected into a single task.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.csv_text import inferred_type, parse_value, split_fields
from playmetrics.functions.plays import has_valid_duration
from playmetrics.operators.joins import broadcast_if_small, join_dimension
from playmetrics.schemas import PLAY_SCHEMA, PLAY_FIELDS, PLAY_KEYS, TEXT
from playmetrics.session import materialize, repartition_small_input

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_TYPE = "bad_type"
MISSING_KEY = "missing_key"


def _with_csv_fields(lines: DataFrame) -> DataFrame:
    """Add the ``fields`` array. Using a generator evaluates it once instead of inlining it into downstream filters."""
    return lines.withColumn(
        "fields", F.explode(F.array(split_fields(F.col("line_text"))))
    )


def is_header() -> Column:
    return F.col("line_no") == 1


def parse_play_lines(lines: DataFrame) -> DataFrame:
    """Parse non-header lines by position, adding a ``status`` and the ten play fields.

    A line is ``bad_shape`` unless it is valid CSV with ten fields, ``bad_type`` if a field cannot be
    parsed as its type, ``missing_key`` if one of the first four is empty, and otherwise ``ok``. Valid
    lines keep their typed fields and invalid lines keep their raw text.
    """
    typed = _with_csv_fields(
        repartition_small_input(lines.filter(~is_header()))
    ).withColumns(
        {
            field.name: parse_value(F.get("fields", i), field.dataType)
            for i, field in enumerate(PLAY_SCHEMA)
        }
    )
    parse_failures = [
        F.isnull(name) & (F.get("fields", i) != "")
        for i, name in enumerate(PLAY_FIELDS)
    ]
    status = (
        F.when(~F.array_size("fields").eqNullSafe(len(PLAY_FIELDS)), BAD_SHAPE)
        .when(reduce(or_, parse_failures), BAD_TYPE)
        .when(reduce(or_, map(F.isnull, PLAY_KEYS)), MISSING_KEY)
        .otherwise(OK)
    )
    is_valid = F.col("status") == OK
    return typed.withColumn("status", status).select(
        "file_name",
        "line_no",
        "status",
        *[F.when(is_valid, F.col(name)).alias(name) for name in PLAY_FIELDS],
        F.when(~is_valid, F.col("line_text")).alias("line_text"),
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid plays with their source file and line number."""
    return parsed.filter(F.col("status") == OK).select(
        "file_name", "line_no", *PLAY_FIELDS
    )


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their source file, line number, raw text and rejection reason."""
    status = F.col("status")
    return parsed.filter(status != OK).select(
        "file_name", "line_no", "line_text", status.alias("reason")
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return the column ``names`` of each file with a valid header, materialized for accurate size statistics."""
    headers = lines.filter(is_header()).select(
        "file_name", split_fields(F.col("line_text")).alias("names")
    )
    return materialize(headers.dropna(subset="names").dropDuplicates(["file_name"]))


def _parse_records(
    lines: DataFrame, headers: DataFrame, *header_columns: Column
) -> DataFrame:
    """Return the data lines that are valid CSV and match their header's field count."""
    layouts = headers.select(
        "file_name", F.array_size("names").alias("width"), *header_columns
    )
    joined = join_dimension(
        repartition_small_input(lines.filter(~is_header())),
        layouts,
        "file_name",
        "inner",
    )
    return _with_csv_fields(joined).filter(F.array_size("fields") == F.col("width"))


def parse_plays_by_header(lines: DataFrame) -> DataFrame:
    """Parse files by header name, tolerating schema drift that a strict load rejects.

    Columns may be reordered, extra or missing, and a value of the wrong type becomes null.
    """
    positions = [
        (F.array_position("names", name) - 1).cast("int").alias(f"{name}_at")
        for name in PLAY_FIELDS
    ]
    typed_columns = [
        parse_value(
            F.get("fields", f"{field.name}_at"), field.dataType, point_zero=True
        ).alias(field.name)
        for field in PLAY_SCHEMA
    ]
    records = _parse_records(lines, _parse_headers(lines), *positions)
    return records.select("file_name", "line_no", *typed_columns)


def stage_play_files(lines: DataFrame) -> DataFrame:
    """Apply ``parse_plays_by_header`` and drop plays without a valid duration, as all staging does."""
    return parse_plays_by_header(lines).filter(has_valid_duration())


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column of each file, and report missing play fields."""
    headers = _parse_headers(lines)
    value = F.col("value")
    inferred_types = (
        _parse_records(lines, headers)
        .select("file_name", F.posexplode("fields").alias("position", "value"))
        .filter(value != "")
        .groupBy("file_name", "position")
        .agg(inferred_type(value).alias("fitting"))
    )
    actual = headers.select(
        "file_name", F.posexplode("names").alias("position", "column_name")
    )
    expected = (
        lines.select("file_name")
        .distinct()
        .withColumn("column_name", F.explode(F.lit(list(PLAY_FIELDS))))
    )
    is_present = F.col("position").isNotNull()
    return (
        actual.unionByName(expected, allowMissingColumns=True)
        .groupBy("file_name", "column_name")
        .agg(F.min("position").alias("position"))
        .join(inferred_types, ["file_name", "position"], "left")
        .select(
            "file_name",
            "column_name",
            (F.col("position") + 1).cast("bigint").alias("field_no"),
            F.when(~is_present, "missing")
            .when(F.col("column_name").isin(*PLAY_FIELDS), "expected")
            .otherwise("extra")
            .alias("status"),
            F.when(is_present, F.coalesce("fitting", F.lit(TEXT.simpleString()))).alias(
                "inferred_type"
            ),
        )
    )


def reconcile(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """For each date in the delivered plays, count the plays that match a stored play and those on only one side.

    Plays have no id, so the two sides are compared as multisets of their ten fields. CSV cannot
    distinguish empty strings from nulls, so they are treated as equal.
    """
    delivered_dates = materialize(delivered.select("listen_date").distinct())
    # Broadcasting the dates also enables dynamic partition pruning on the fact table.
    stored_in_scope = stored.join(
        broadcast_if_small(delivered_dates), "listen_date", "left_semi"
    )
    combined = (
        delivered.select(*PLAY_FIELDS, F.lit(True).alias("in_files"))
        .unionByName(
            stored_in_scope.select(*PLAY_FIELDS, F.lit(False).alias("in_files"))
        )
        .withColumn("stream_source", F.nullif("stream_source", F.lit("")))
    )
    return (
        combined.groupBy(*PLAY_FIELDS)
        .agg(
            F.count_if("in_files").alias("delivered"),
            F.count_if(~F.col("in_files")).alias("stored"),
        )
        .groupBy("listen_date")
        .agg(
            F.sum("delivered").alias("file_rows"),
            F.sum("stored").alias("fact_rows"),
            F.sum(F.least("delivered", "stored")).alias("matched_rows"),
        )
        .withColumn("only_in_files", F.col("file_rows") - F.col("matched_rows"))
        .withColumn("only_in_fact", F.col("fact_rows") - F.col("matched_rows"))
    )
