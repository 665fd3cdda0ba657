"""Predefined Gold reports.

``data`` is a folder of source tables or a lake; see ``cartilha.workspace``. ``options`` are forwarded to the function
that computes the report.
"""

from pyspark.sql import DataFrame, SparkSession

from cartilha.gold import (
    build,
    indicator,
    inequality,
    rankings,
    scores,
    targets,
    trends,
)
from cartilha.gold.tallies import aggregate_by_municipality_year
from cartilha.workspace import Data, get_workspace


def municipality_indicator(spark: SparkSession, data: Data) -> DataFrame:
    """Write and return the percentage of literate students per municipality and year."""
    workspace = get_workspace(spark, data)
    df = indicator.municipality_indicator(workspace.students(), workspace.directory())
    return workspace.lake.gold[build.INDICATOR].publish(df, ["ano"])


def indicator_evolution(spark: SparkSession, data: Data) -> DataFrame:
    """Write and return the year-to-year change in each municipality's indicator."""
    workspace = get_workspace(spark, data)
    return workspace.lake.gold[build.EVOLUTION].publish(
        trends.indicator_evolution(aggregate_by_municipality_year(workspace.students()))
    )


def target_vs_actual(spark: SparkSession, data: Data) -> DataFrame:
    """Write and return each municipal target with its actual result."""
    workspace = get_workspace(spark, data)
    df = targets.target_vs_actual(
        workspace.students("rede"), workspace.targets("municipio")
    )
    return workspace.lake.gold[build.TARGET_COMPARISON].publish(df)


def risk_features(spark: SparkSession, data: Data) -> DataFrame:
    """Write and return the features and label for predicting missed targets."""
    workspace = get_workspace(spark, data)
    df = targets.risk_features(
        workspace.students("rede"), workspace.targets("municipio")
    )
    return workspace.lake.gold["risk_features"].publish(df)


def dashboard_table(spark: SparkSession, data: Data) -> DataFrame:
    """Write and return a wide dashboard table with one row per municipality."""
    workspace = get_workspace(spark, data)
    df = targets.dashboard(
        workspace.students("rede"),
        workspace.targets("municipio"),
        workspace.raw("municipio"),
        workspace.directory(),
    )
    return workspace.lake.gold["dashboard"].publish(df)


def incremental_refresh(spark: SparkSession, data: Data) -> DataFrame:
    """Upsert ingested events into the students table, refresh the indicator, and return the indicator changes."""
    workspace = get_workspace(spark, data)
    events = workspace.loaded("alunos_streaming")
    audit = workspace.lake.ops["indicator_refresh"]
    student_table = workspace.student_table()
    indicator_table = workspace.indicator_table()
    return build.refresh_indicator(
        events,
        student_table,
        indicator_table,
        workspace.directory(optional=True),
        audit,
    )


def indicator_rollup(spark: SparkSession, data: Data) -> DataFrame:
    """Return the indicator at the national, regional, state and municipal levels."""
    workspace = get_workspace(spark, data)
    return indicator.indicator_rollup(workspace.students(), workspace.directory())


def school_indicator(spark: SparkSession, data: Data, **options) -> DataFrame:
    """Compare each school's indicator with the rest of its municipality, suppressing rates for small groups."""
    return indicator.compute_school_indicator(
        get_workspace(spark, data).students("id_escola"), **options
    )


def weighted_indicator(spark: SparkSession, data: Data) -> DataFrame:
    """Return the indicator with sampling weights applied, and its effective sample size."""
    return indicator.compute_weighted_indicator(get_workspace(spark, data).students())


def smoothed_indicator(spark: SparkSession, data: Data) -> DataFrame:
    """Return the indicator with the rates of small municipalities shrunk toward their state's rate."""
    workspace = get_workspace(spark, data)
    return indicator.compute_smoothed_indicator(
        workspace.students(), workspace.directory()
    )


def cutoff_sensitivity(spark: SparkSession, data: Data, **options) -> DataFrame:
    """Return each state's indicator and rank under alternative cutoffs."""
    workspace = get_workspace(spark, data)
    return indicator.compute_cutoff_sensitivity(
        workspace.students(), workspace.directory(), **options
    )


def decline_streaks(spark: SparkSession, data: Data, **options) -> DataFrame:
    """Return the municipalities whose indicator declined for at least two consecutive years."""
    return trends.find_decline_streaks(
        aggregate_by_municipality_year(get_workspace(spark, data).students()), **options
    )


def change_decomposition(spark: SparkSession, data: Data) -> DataFrame:
    """Decompose each state's yearly change into within-municipality and composition effects."""
    workspace = get_workspace(spark, data)
    return trends.decompose_change(workspace.students(), workspace.directory())


def grade_repeaters(spark: SparkSession, data: Data) -> DataFrame:
    """Count each municipality's grade repeaters and how many of them become literate."""
    return trends.count_grade_repeaters(get_workspace(spark, data).students())


def trend_projection(spark: SparkSession, data: Data, **options) -> DataFrame:
    """Extrapolate the trend of each municipality and network to 2030 and compare it with that year's target."""
    workspace = get_workspace(spark, data)
    return trends.project_trends(
        workspace.students("rede"), workspace.targets("municipio"), **options
    )


def state_target_vs_actual(spark: SparkSession, data: Data) -> DataFrame:
    """Return each state and national target with its actual result."""
    workspace = get_workspace(spark, data)
    return targets.state_target_vs_actual(
        workspace.students("rede"),
        workspace.targets("brasil", "uf"),
        workspace.directory(),
    )


def effort_to_target(spark: SparkSession, data: Data) -> DataFrame:
    """Return the additional literate students and score points needed to meet each missed municipal target."""
    workspace = get_workspace(spark, data)
    return targets.compute_effort_to_target(
        workspace.students("rede"), workspace.targets("municipio"), workspace.cutoff
    )


def region_gap(spark: SparkSession, data: Data) -> DataFrame:
    """Return the literacy gaps between regions and between the municipalities of each region."""
    workspace = get_workspace(spark, data)
    return inequality.compute_region_gap(workspace.students(), workspace.directory())


def network_gap(spark: SparkSession, data: Data) -> DataFrame:
    """Return the literacy rates of the municipal, state and private networks in each state."""
    workspace = get_workspace(spark, data)
    return inequality.compute_network_gap(
        workspace.students("rede"), workspace.directory()
    )


def score_gini(spark: SparkSession, data: Data) -> DataFrame:
    """Return the Gini coefficient of scores per region and year."""
    workspace = get_workspace(spark, data)
    return inequality.compute_score_gini(workspace.students(), workspace.directory())


def inequality_decomposition(spark: SparkSession, data: Data) -> DataFrame:
    """Decompose each year's score variance by geographic level."""
    workspace = get_workspace(spark, data)
    return inequality.decompose_inequality(workspace.students(), workspace.directory())


def score_distribution(spark: SparkSession, data: Data, **options) -> DataFrame:
    """Return each region's score distribution in 25-point bands."""
    workspace = get_workspace(spark, data)
    return scores.compute_score_distribution(
        workspace.students(), workspace.directory(), cutoff=workspace.cutoff, **options
    )


def score_percentiles(spark: SparkSession, data: Data) -> DataFrame:
    """Return exact score percentiles per municipality and year."""
    return scores.score_percentiles(get_workspace(spark, data).students())


def student_percentile_ranks(spark: SparkSession, data: Data) -> DataFrame:
    """Return each student's national and municipal percentile rank."""
    return scores.student_percentile_ranks(get_workspace(spark, data).students())


def municipality_ranking(spark: SparkSession, data: Data, **options) -> DataFrame:
    """Return each municipality's national and state rank, with the year-over-year change in state rank."""
    workspace = get_workspace(spark, data)
    return rankings.rank_municipalities(
        workspace.students(), workspace.directory(), **options
    )


def priority_municipalities(spark: SparkSession, data: Data, **options) -> DataFrame:
    """Return the fewest municipalities that account for half of each state's students below the cutoff."""
    workspace = get_workspace(spark, data)
    return rankings.select_priority_municipalities(
        workspace.students(), workspace.directory(), **options
    )


def peer_comparison(spark: SparkSession, data: Data, **options) -> DataFrame:
    """Compare each municipality with those of similar size in its state."""
    workspace = get_workspace(spark, data)
    return rankings.compare_with_peers(
        workspace.students(), workspace.directory(), **options
    )
