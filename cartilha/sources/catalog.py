"""Catalog DDL helpers for namespaces, tables and views.

Spark cannot atomically replace a table's schema or partitions, but it can atomically replace a view's query.
Data files are therefore registered as ordinary external tables, and readers query a view over them.
"""

import re
from collections.abc import Mapping, Sequence
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_LABEL_PATTERN = re.compile(r"/\* definition (\S+) of (\S+) \*/")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def validate_identifier(name: str) -> str:
    """Require dot-separated ASCII identifiers, because names are interpolated into SQL statements and paths."""
    if not all(part.isascii() and part.isidentifier() for part in name.split(".")):
        raise ValueError(f"{name!r} is not a valid name for a namespace or table.")
    return name


def create_namespace(spark: SparkSession, name: str, folder: str | None = None) -> None:
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {name}"
        + (f" LOCATION {_sql_literal(folder)}" if folder else "")
    )


def create_table(
    spark: SparkSession,
    name: str,
    columns: str,
    file_format: str,
    folder: str,
    partition_by: Sequence[str],
    partitions: Mapping[str, str],
) -> None:
    """Create an external table. ``partitions`` maps partition names such as ``ano=2025`` to their locations."""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {file_format} {partition_clause} LOCATION {_sql_literal(folder)}"
    )
    if partitions:
        clauses = (
            f"PARTITION ({_partition_spec(partition)}) LOCATION {_sql_literal(path)}"
            for partition, path in partitions.items()
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}")


def set_table_location(spark: SparkSession, name: str, folder: str) -> None:
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_sql_literal(folder)}")


def point_view(
    spark: SparkSession, name: str, home: str, label: str, query: str
) -> None:
    """Create or redefine the view in one statement, recording its ``home`` path and ``label`` in a SQL comment."""
    command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(
        f"{command} VIEW {name} AS SELECT /* definition {label} of {quote(home, '/:')} */ * FROM ({query})"
    )


def get_view_label(spark: SparkSession, name: str, home: str) -> str | None:
    """Return the view's label, None if ``name`` does not exist, or an empty string if it was created externally."""
    if not spark.catalog.tableExists(name):
        return None
    try:
        match = _LABEL_PATTERN.search(
            spark.sql(f"SHOW CREATE TABLE {name}").collect()[0][0]
        )
    except AnalysisException:
        # SHOW CREATE TABLE supports all views, but not all table types.
        return ""
    if match and unquote(match[2]) != home:
        raise RuntimeError(
            f"{name} belongs to another lake, at {unquote(match[2])}; give this one a prefix."
        )
    return match[1] if match else ""


def parse_partition_values(name: str) -> dict[str, str | None]:
    """Parse a Hive-style partition path into a mapping of column names to string values, or None for nulls."""
    pairs = (segment.split("=", 1) for segment in name.split("/"))
    return {
        column: None if value == _NULL_PARTITION else unquote(value)
        for column, value in pairs
    }


def _partition_spec(name: str) -> str:
    return ", ".join(
        f"{column} = {_sql_literal(value)}"
        for column, value in parse_partition_values(name).items()
    )


def _sql_literal(text: str | None) -> str:
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
