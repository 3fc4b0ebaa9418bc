"""Register stored data in the session catalog so that it can be queried with SQL.

The catalog cannot swap tables in a single statement, but it can redefine a view. Each replaceable table is
therefore a view over a versioned table, such as ``fct_streams__v5f1c9e2a``, so its name always resolves.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's placeholder for a null value in a partition directory name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_RELEASE_PROPERTY = "playmetrics.release"


def qualified(*parts: str) -> str:
    """Build a qualified SQL identifier with each part quoted."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def unique_namespace(prefix: str) -> str:
    """Generate a unique namespace name to avoid collisions between runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the namespace if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {qualified(namespace)} LOCATION {_sql_string_literal(location)}"
    )


def _partition_clause(path: str, depth: int) -> str:
    """Build the ``PARTITION`` DDL clause for a path whose last ``depth`` segments are ``column=value``."""
    pairs = (segment.split("=", 1) for segment in path.split("/")[-depth:])
    specs = [
        f"{qualified(key)} = {'NULL' if value == _HIVE_DEFAULT_PARTITION else _sql_string_literal(unquote(value))}"
        for key, value in pairs
    ]
    return f"PARTITION ({', '.join(specs)}) LOCATION {_sql_string_literal(path)}"


def create_external_table(
    spark: SparkSession,
    table: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    release: int = 0,
) -> None:
    """Create an external Parquet table over ``path``. ``table`` must be a ``qualified`` name.

    No data is copied, and dropping the table does not delete the files.
    """
    partitioning = (
        f"PARTITIONED BY ({', '.join(map(qualified, partition_by))})"
        if partition_by
        else ""
    )
    storage = f"LOCATION {_sql_string_literal(path)} TBLPROPERTIES ('{_RELEASE_PROPERTY}' = '{release}')"
    spark.sql(
        f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet {partitioning} {storage}"
    )


def _add_partitions(
    spark: SparkSession, table: str, paths: Sequence[str], depth: int
) -> None:
    if paths:
        spark.sql(
            f"ALTER TABLE {table} ADD {' '.join(_partition_clause(path, depth) for path in paths)}"
        )


def _list_table_versions(spark: SparkSession, namespace: str, name: str) -> list[str]:
    """List the versioned tables backing ``name``. An interrupted registration can leave more than one."""
    table_names = [
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {qualified(namespace)}").collect()
    ]
    is_version = re.compile(re.escape(name) + "__v[0-9a-f]{8}", re.IGNORECASE).fullmatch
    return [qualified(namespace, table) for table in table_names if is_version(table)]


def register_table(
    spark: SparkSession,
    namespace: str,
    name: str,
    release: int,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    partition_paths: Sequence[str] = (),
) -> None:
    """Point ``namespace.name`` at a ``release`` of Parquet data in ``path``. No data is copied or deleted.

    Partitions are discovered under ``path`` unless ``partition_paths`` lists them.
    """
    view = qualified(namespace, name)
    new_version = qualified(namespace, f"{name}__v{uuid.uuid4().hex[:8]}")
    exists = spark.catalog.tableExists(view)
    old_versions = _list_table_versions(spark, namespace, name)
    if exists and not old_versions:
        raise ValueError(
            f"{namespace}.{name} exists and is not an external table of this warehouse"
        )
    create_external_table(spark, new_version, path, schema, partition_by, release)
    if partition_by and not partition_paths:
        spark.catalog.recoverPartitions(new_version)
    _add_partitions(spark, new_version, partition_paths, len(partition_by))
    spark.sql(
        f"{'ALTER' if exists else 'CREATE'} VIEW {view} AS SELECT * FROM {new_version}"
    )
    for table in old_versions:
        spark.sql(f"DROP TABLE {table}")


def register_partitions(
    spark: SparkSession,
    namespace: str,
    name: str,
    release: int,
    paths: Sequence[str],
    depth: int,
) -> None:
    """Advance a registered table to the next ``release``, which must only add the partitions in ``paths``."""
    (version,) = _list_table_versions(spark, namespace, name)
    _add_partitions(spark, version, paths, depth)
    spark.sql(
        f"ALTER TABLE {version} SET TBLPROPERTIES ('{_RELEASE_PROPERTY}' = '{release}')"
    )


def registered_release(spark: SparkSession, namespace: str, name: str) -> int | None:
    """Return the registered release number, or ``None`` if the table is missing or only partially registered."""
    versions = _list_table_versions(spark, namespace, name)
    if len(versions) != 1 or not spark.catalog.tableExists(qualified(namespace, name)):
        return None
    return int(
        dict(spark.sql(f"SHOW TBLPROPERTIES {versions[0]}").collect())[
            _RELEASE_PROPERTY
        ]
    )


def publish_view(
    spark: SparkSession, namespace: str, name: str, query: str
) -> DataFrame:
    """Publish ``query`` as a view that stays current when its underlying tables are replaced."""
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(namespace, name)} AS {query}")
    return scan_table(spark, namespace, name)


def scan_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Read a table or view by name."""
    return spark.table(qualified(namespace, name))
