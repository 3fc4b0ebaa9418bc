"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are separated by ASCII whitespace only.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def group_key(*columns: str) -> Column:
    """Build a null-safe composite join key from the columns. The key itself is never null."""
    return F.to_json(F.array(*(F.col(name).cast("string") for name in columns)))


def fold_number(id_col: str, num_folds: int) -> Column:
    """Assign a row to one of ``num_folds`` folds by the CRC-32 of its id as a string. A null id returns null."""
    return F.crc32(F.col(id_col).cast("string")) % num_folds


def row_hash(rows: DataFrame) -> Column:
    """Hash all columns to distinguish rows with duplicate or null ids."""
    # Spark cannot hash maps or variants, but it can cast any type to string.
    return F.xxhash64(
        *(
            F.col("`" + name.replace("`", "``") + "`").cast("string")
            for name in rows.columns
        )
    )


def wrap_rows(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_cols`` alongside it, avoiding name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by ``wrap_rows`` and add ``results``, overwriting columns with the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            columns | {name: column.alias(name) for name, column in results.items()}
        ).values()
    )


def with_struct_fields(rows: DataFrame, results: Column) -> DataFrame:
    """Add each field of the ``results`` struct to ``rows`` as a top-level column."""
    wrapped_df = wrap_rows(rows, results=results)
    return unwrap_rows(
        wrapped_df,
        **{
            name: F.col("results")[name]
            for name in wrapped_df.schema["results"].dataType.names
        },
    )
