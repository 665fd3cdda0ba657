"""Entry point for running the full pipeline on a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.gold.build import INDICATOR
from cartilha.plans.medallion import MANIFEST_WITH_EARLIER_EVENTS, run_medallion
from cartilha.sources.folder import stream_table
from cartilha.sources.lake import Lake


def full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build a scratch lake from the sources, legacy events and landed files, and return its Gold indicator."""
    lake = Lake.scratch(spark)
    run_medallion(
        lake,
        folder,
        stream_table(spark, folder, "landing_eventos"),
        MANIFEST_WITH_EARLIER_EVENTS,
    )
    indicator = lake.gold[INDICATOR].read()
    return indicator.select(
        "id_municipio",
        "ano",
        "nome_municipio",
        "sigla_uf",
        "students",
        "literate",
        "rate",
    )
