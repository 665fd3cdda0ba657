"""Entry points for Silver jobs. ``data`` is a folder of source tables or a lake; see ``cartilha.workspace``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.bronze.ingest import ingest
from cartilha.domain import EXPECTED_KEYS, LITERACY_CUTOFF, TARGET_LEVELS, target_table
from cartilha.functions.times import parse_instant
from cartilha.silver import history, indicators
from cartilha.silver.build import (
    REJECTS,
    SILVER_INPUTS,
    build_silver,
    write_silver_tables,
    write_students_and_rejects,
)
from cartilha.silver.checks import check_silver
from cartilha.silver.student_table import backfill_year, summarize_years, write_students
from cartilha.silver.students import LITERATE, union_results
from cartilha.silver.targets import clean_targets
from cartilha.sources.lake import Lake
from cartilha.sources.manifest import DEFAULT_MANIFEST
from cartilha.workspace import Data, get_workspace


def states(spark: SparkSession, data: Data) -> DataFrame:
    """Write and return the state indicators, deduplicated by key, with name and region."""
    workspace = get_workspace(spark, data)
    return workspace.lake.silver["uf"].publish(
        indicators.clean_states(workspace.loaded("uf"), workspace.raw("diretorio_uf"))
    )


def municipalities(spark: SparkSession, data: Data) -> DataFrame:
    """Write and return the municipal indicators, deduplicated by key, with name, state and region."""
    workspace = get_workspace(spark, data)
    cleaned = indicators.clean_municipalities(
        workspace.loaded("municipio"), workspace.raw("diretorio_municipio")
    )
    return workspace.lake.silver["municipio"].publish(cleaned)


def municipalities_merge(
    spark: SparkSession, data: Data, download: str = "municipio_recarga"
) -> DataFrame:
    """Merge a newer snapshot into the stored municipal indicators and return the merge action for each key."""
    workspace = get_workspace(spark, data)
    table = workspace.lake.silver["municipio"]
    audit = workspace.lake.ops["municipio_merge"]
    if workspace.is_outdated(table, *{"municipio"} - {download}):
        municipalities(spark, workspace)
    merged = indicators.merge_municipalities(
        table, workspace.loaded(download), workspace.raw("diretorio_municipio"), audit
    )
    metric_cols = indicators.get_metric_columns(merged)
    return merged.select(
        *EXPECTED_KEYS["municipio"],
        *metric_cols,
        "nome_municipio",
        "sigla_uf",
        "merge_action",
    )


def targets(spark: SparkSession, data: Data) -> DataFrame:
    """Write and return the national, state and municipal targets with one row per target year."""
    workspace = get_workspace(spark, data)
    cleaned = clean_targets(
        {level: workspace.raw(target_table(level)) for level in TARGET_LEVELS}
    )
    return workspace.lake.silver["metas"].publish(cleaned, ["abrangencia"])


def students(
    spark: SparkSession, data: Data, cutoff: float = LITERACY_CUTOFF
) -> DataFrame:
    """Write and return one scored result per student and year, using batch results only."""
    workspace = get_workspace(spark, data)
    table = workspace.lake.silver["alunos"]
    results = workspace.loaded("alunos")
    write_students(union_results(results), table, cutoff)
    return table.read().select(*results.columns, LITERATE)


def students_with_stream(
    spark: SparkSession, data: Data, cutoff: float = LITERACY_CUTOFF
) -> DataFrame:
    """Write and return each student's best result across batch results and streaming events."""
    workspace = get_workspace(spark, data)
    table = workspace.lake.silver["alunos"]
    results = workspace.loaded("alunos")
    write_students(
        union_results(results, workspace.loaded("alunos_streaming")),
        table,
        cutoff,
        with_events=True,
    )
    return table.read().select(*results.columns, LITERATE, "origin")


def student_rejects(spark: SparkSession, data: Data) -> DataFrame:
    """Write the students and rejects tables from batch results and return the rejected rows with their reasons."""
    workspace = get_workspace(spark, data)
    write_students_and_rejects(
        workspace.lake.silver, workspace.loaded("alunos"), cutoff=workspace.cutoff
    )
    return workspace.lake.silver[REJECTS].read()


def student_history(
    spark: SparkSession, data: Data, as_of: str | None = None
) -> DataFrame:
    """Write each student's best-result history and return all versions, or those valid at the ISO time ``as_of``."""
    workspace = get_workspace(spark, data)
    versions = history.student_history(
        workspace.raw("alunos"), workspace.raw("alunos_streaming"), workspace.cutoff
    )
    stored = workspace.lake.silver["alunos_history"].publish(versions, ["ano"])
    if as_of is None:
        return stored
    as_of_ts = F.coalesce(
        parse_instant(F.lit(as_of)),
        F.raise_error(f"{as_of} is not an ISO-8601 date and time."),
    )
    return history.students_as_of(stored, as_of_ts)


def students_year_backfill(
    spark: SparkSession, data: Data, year: int = 2025
) -> DataFrame:
    """Backfill one year of the students table, including streamed corrections, and return a summary of every year."""
    workspace = get_workspace(spark, data)
    table = (
        workspace.lake.silver["alunos"]
        if workspace.lake.silver["alunos"].exists()
        else workspace.student_table()
    )
    backfill_year(
        table,
        union_results(workspace.loaded("alunos"), workspace.loaded("alunos_streaming")),
        year,
    )
    return summarize_years(table.read()).withColumn("rebuilt", F.col("ano") == year)


def quality_checks(spark: SparkSession, data: Data) -> DataFrame:
    """Build any missing or outdated Silver tables, then return the results of the four data quality checks."""
    workspace = get_workspace(spark, data)
    outdated = [
        name
        for name, inputs in SILVER_INPUTS.items()
        if workspace.is_outdated(workspace.lake.silver[name], *inputs)
    ]
    write_silver_tables(
        workspace.loaded,
        workspace.lake.silver,
        workspace.event_sources(),
        workspace.cutoff,
        outdated,
    )
    return check_silver(workspace.lake.silver, workspace.raw("diretorio_municipio"))


def build(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest into Bronze, run the full Silver job and return the input and output row counts per table."""
    lake = Lake.scratch(spark)
    ingest(DEFAULT_MANIFEST, folder, lake.bronze)
    return build_silver(lake.bronze, lake.silver).tables
