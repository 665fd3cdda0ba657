"""Full loads of the batch sources."""

from collections.abc import Iterable
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.reshape import multiset_diff
from cartilha.session import run_concurrently
from cartilha.sources.manifest import Source
from cartilha.sources.scratch import create_local_df
from cartilha.sources.tables import Namespace, Table

LOADED_AT = "_ingerido_em"
SOURCE_TABLE = "_tabela_origem"
RUN = "_run"
SCHEMA_VERSION = "_schema_version"
LINEAGE_COLUMNS = (LOADED_AT, SOURCE_TABLE, RUN, SCHEMA_VERSION)


class LoadResult(NamedTuple):
    """Summary of a single table load."""

    table_name: str
    source_name: str
    row_count: int
    column_count: int
    loaded_at: datetime


LOAD_RESULT_SCHEMA = "table_name string, source_name string, row_count bigint, column_count int, loaded_at timestamp"


def ingest(manifest: Iterable[Source], location: str, bronze: Namespace) -> DataFrame:
    """Overwrite one Bronze table per manifest entry concurrently, and return a summary row for each."""
    spark = bronze.spark

    def load_source(source: Source) -> LoadResult:
        return load_table(
            source.read(spark, location), source.origin, bronze[source.table]
        )

    bronze.create()
    return create_local_df(
        spark,
        run_concurrently(spark, [partial(load_source, source) for source in manifest]),
        LOAD_RESULT_SCHEMA,
    )


def load_table(df: DataFrame, source_name: str, table: Table) -> LoadResult:
    """Overwrite a Bronze table with ``df`` plus lineage columns. Previous versions remain readable."""
    loaded_at = datetime.now(UTC)
    bronze_df = with_lineage(df, source_name, loaded_at)
    return LoadResult(
        table.short_name,
        source_name,
        table.overwrite(bronze_df),
        len(bronze_df.columns),
        loaded_at,
    )


def with_lineage(
    df: DataFrame, source_name: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Add source and ingestion time columns. ``loaded_at`` defaults to the query or micro-batch timestamp."""
    return df.withColumns(
        {
            LOADED_AT: F.lit(loaded_at or F.current_timestamp()),
            SOURCE_TABLE: F.lit(source_name),
        }
    )


def changes_since_previous_load(table: Table) -> DataFrame:
    """Return the raw rows that differ between the last two loads, comparing only their common source columns."""
    if len(table.versions()) < 2:
        raise LookupError(f"{table.name} has no earlier load to compare with.")
    previous_df = table.read_version(-2)
    current_df = table.read()
    common_cols = [
        name
        for name in previous_df.columns
        if name in current_df.columns and name not in LINEAGE_COLUMNS
    ]
    return multiset_diff(previous_df, current_df, common_cols)
