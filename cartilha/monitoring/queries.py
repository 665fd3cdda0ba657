"""Predefined monitoring reports. ``data`` is a folder of source tables or a lake; see ``cartilha.workspace``."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.monitoring import arrivals, costs
from cartilha.plans.medallion import MANIFEST_WITH_EARLIER_EVENTS, run_medallion
from cartilha.silver.students import union_results
from cartilha.workspace import Data, FolderWorkspace, get_workspace


def volume_alerts(spark: SparkSession, data: Data, **options) -> DataFrame:
    """Report the hourly volume of ingested events, flagging drops and surges."""
    return arrivals.volume_alerts(
        get_workspace(spark, data).raw("alunos_streaming"), **options
    )


def schema_drift(spark: SparkSession, data: Data) -> DataFrame:
    """Report how landed events differ from the declared schema."""
    return arrivals.detect_schema_drift(
        get_workspace(spark, data).landed_files(streaming=False)
    )


def score_drift(spark: SparkSession, data: Data, **options) -> DataFrame:
    """Report drift between streaming and historical score distributions per state and year."""
    workspace = get_workspace(spark, data)
    results = union_results(workspace.raw("alunos"), workspace.raw("alunos_streaming"))
    return arrivals.detect_score_drift(results, workspace.directory(), **options)


def storage_costs(spark: SparkSession, data: Data, **options) -> DataFrame:
    """Report file count, size, freshness and cost per table and layer. For a source folder, build the lake first."""
    workspace = get_workspace(spark, data)
    if isinstance(workspace, FolderWorkspace):
        run_medallion(
            workspace.lake, workspace.folder, manifest=MANIFEST_WITH_EARLIER_EVENTS
        )
    return costs.estimate_storage_costs(workspace.lake, **options)
