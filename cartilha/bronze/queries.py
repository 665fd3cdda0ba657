"""Built-in Bronze jobs that run on a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.bronze.ingest import changes_since_previous_load, ingest, load_table
from cartilha.operators.dedup import smallest_distinct_values
from cartilha.sources.folder import read_table
from cartilha.sources.lake import Lake
from cartilha.sources.manifest import DEFAULT_MANIFEST
from cartilha.workspace import Data, get_workspace


def batch_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the eight batch sources into Bronze and return a load summary per table."""
    return ingest(DEFAULT_MANIFEST, folder, Lake.scratch(spark).bronze)


def refresh_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Load the municipal indicators, overwrite them with a later snapshot, and return the changed rows."""
    table = Lake.scratch(spark).bronze["municipio"]
    for snapshot_name in ("municipio", "municipio_recarga"):
        load_table(
            read_table(spark, folder, snapshot_name), "avaliacao.municipio", table
        )
    return changes_since_previous_load(table)


def first_municipality_codes(
    spark: SparkSession, data: Data, how_many: int = 200
) -> DataFrame:
    """Return the smallest distinct municipality codes in the loaded indicators, as a deterministic sample."""
    indicators_df = (
        get_workspace(spark, data).raw("municipio").filter("id_municipio IS NOT NULL")
    )
    if indicators_df.isEmpty():
        raise LookupError(
            "The table municipio holds no municipality code; load the indicators first."
        )
    return smallest_distinct_values(indicators_df, "id_municipio", how_many)
