"""Built-in estimation jobs.

``data`` is a folder of source tables or a lake; see ``cartilha.workspace``. ``options`` are forwarded to the
underlying estimator.
"""

from pyspark.sql import DataFrame, SparkSession

from cartilha.estimates import adjustment, bootstrap, sketches
from cartilha.silver.students import union_results
from cartilha.workspace import Data, get_workspace


def distinct_students(
    spark: SparkSession, data: Data, increment: str | None = None
) -> DataFrame:
    """Store a HyperLogLog sketch per state and year, and estimate distinct student counts.

    The sketches are rebuilt from all results, unless ``increment`` names a source table to merge incrementally.
    """
    workspace = get_workspace(spark, data)
    table = workspace.lake.gold["student_sketches"]
    if increment:
        sketches.merge_student_sketches(
            table, workspace.raw(increment), workspace.directory()
        )
    else:
        results_df = union_results(
            workspace.raw("alunos"), workspace.raw("alunos_streaming")
        )
        table.overwrite(sketches.student_sketches(results_df, workspace.directory()))
    return sketches.distinct_students(table.read())


def score_quantiles(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate yearly score quantiles per state and nationally."""
    workspace = get_workspace(spark, data)
    return sketches.estimate_score_quantiles(
        workspace.students(), workspace.directory()
    )


def indicator_error(spark: SparkSession, data: Data, **options) -> DataFrame:
    """Compute each state's weighted indicator and its bootstrap standard error."""
    workspace = get_workspace(spark, data)
    return bootstrap.estimate_indicator_error(
        workspace.students(), workspace.directory(), **options
    )


def nonresponse_factors(spark: SparkSession, data: Data, **options) -> DataFrame:
    """Compute the nonresponse factors that weight scored students to represent all listed students."""
    return adjustment.compute_nonresponse_factors(
        get_workspace(spark, data).raw("alunos"), **options
    )


def municipality_effects(spark: SparkSession, data: Data, **options) -> DataFrame:
    """Estimate each municipality's effect on scores, adjusted for its mix of networks and years."""
    return adjustment.estimate_municipality_effects(
        get_workspace(spark, data).students("rede"), **options
    )
