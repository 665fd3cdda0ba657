"""Entry points for the data quality reports.

``data`` is a folder of source tables or a lake; see ``cartilha.workspace``. ``options`` are forwarded to the
function that computes the report.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartilha.domain import EXPECTED_KEYS
from cartilha.quality import gate, profiles, publications, students
from cartilha.session import run_concurrently
from cartilha.silver.student_table import filter_processed_events, has_processed_events
from cartilha.silver.students import union_results
from cartilha.workspace import Data, get_workspace

_FOREIGN_KEY_TABLES = {
    name for fk in profiles.FOREIGN_KEYS for name in (fk.table, fk.directory)
}


def null_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Count missing values in every column of the batch sources and streamed events."""
    return profiles.profile_nulls(_load_raw_tables(spark, data, EXPECTED_KEYS))


def duplicate_keys(spark: SparkSession, data: Data) -> DataFrame:
    """Count duplicate rows and keys in every source."""
    return profiles.count_duplicate_keys(_load_raw_tables(spark, data, EXPECTED_KEYS))


def orphan_keys(spark: SparkSession, data: Data) -> DataFrame:
    """Find municipality and state codes that are missing from the directories."""
    return profiles.find_orphan_keys(_load_raw_tables(spark, data, _FOREIGN_KEY_TABLES))


def code_repairs(spark: SparkSession, data: Data) -> DataFrame:
    """Suggest corrections for unknown codes that differ from valid ones only in formatting."""
    return profiles.suggest_code_repairs(
        _load_raw_tables(spark, data, _FOREIGN_KEY_TABLES)
    )


def value_ranges(spark: SparkSession, data: Data) -> DataFrame:
    """Count scores, weights, networks and percentages outside their expected domains."""
    return profiles.check_value_ranges(
        _load_raw_tables(spark, data, profiles.EXPECTED_DOMAINS)
    )


def layer_consistency(spark: SparkSession, data: Data) -> DataFrame:
    """Reconcile each year's raw results with the stored Silver students and Gold indicator.

    Raw results include the ingested events that were used to build, backfill or upsert the student table.
    """
    ws = get_workspace(spark, data)
    silver = ws.student_table()
    indicator = ws.indicator_table()
    events = (
        [filter_processed_events(silver, ws.raw("alunos_streaming"))]
        if has_processed_events(silver)
        else []
    )
    return students.layer_consistency(
        union_results(ws.raw("alunos"), *events), silver.read(), indicator.read()
    )


def gated_refresh(
    spark: SparkSession, data: Data, snapshot_name: str = "municipio_recarga"
) -> DataFrame:
    """Validate a new municipal indicator snapshot, publish the passing units, and report by municipality and year."""
    ws = get_workspace(spark, data)
    live = ws.lake.silver["municipio_live"]
    quarantine = ws.lake.silver["municipio_held"]
    audit = ws.lake.ops["municipio_checks"]
    if not live.exists():
        live.overwrite(gate.distinct_rows(ws.raw("municipio")))
    gate.gated_refresh(
        live, ws.raw(snapshot_name), ws.raw("diretorio_municipio"), quarantine, audit
    )
    return gate.summarize_units(audit.read(), live.read())


def orphan_students(spark: SparkSession, data: Data) -> DataFrame:
    """Find students excluded from state aggregates because their municipality is missing or unknown."""
    ws = get_workspace(spark, data)
    return students.find_orphan_students(ws.students("id_escola"), ws.directory())


def student_conflicts(spark: SparkSession, data: Data) -> DataFrame:
    """Find students with conflicting results for the same year across historical and streamed data."""
    ws = get_workspace(spark, data)
    return students.find_student_conflicts(
        union_results(ws.raw("alunos"), ws.raw("alunos_streaming")), ws.cutoff
    )


def score_participation(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the share of each municipality's listed students with a valid score."""
    return students.compute_score_participation(
        get_workspace(spark, data).raw("alunos")
    )


def school_outliers(spark: SparkSession, data: Data, **options) -> DataFrame:
    """Find schools whose mean score is an outlier, for audit."""
    return students.find_school_outliers(
        get_workspace(spark, data).students("id_escola"), **options
    )


def cutoff_bunching(spark: SparkSession, data: Data, **options) -> DataFrame:
    """Check each municipality for implausible bunching of scores at or just above the cutoff, for audit."""
    ws = get_workspace(spark, data)
    return students.detect_cutoff_bunching(ws.students(), ws.cutoff, **options)


def published_vs_computed(spark: SparkSession, data: Data, **options) -> DataFrame:
    """Reconcile published municipal rates with rates computed from student data."""
    ws = get_workspace(spark, data)
    return publications.reconcile_municipality_rates(
        ws.students("rede"), ws.raw("municipio"), **options
    )


def state_published_vs_computed(
    spark: SparkSession, data: Data, **options
) -> DataFrame:
    """Reconcile published state rates with rates computed from student data."""
    ws = get_workspace(spark, data)
    return publications.reconcile_state_rates(
        ws.students("rede"), ws.raw("uf"), ws.directory(), **options
    )


def target_coherence(spark: SparkSession, data: Data) -> DataFrame:
    """Check whether each state would meet its target if all its municipalities met theirs."""
    ws = get_workspace(spark, data)
    return publications.check_target_consistency(
        ws.students("rede"), ws.targets("uf", "municipio"), ws.directory()
    )


def target_revisions(spark: SparkSession, data: Data) -> DataFrame:
    """Find municipal targets that were revised or published with conflicting values."""
    return publications.find_target_revisions(
        get_workspace(spark, data).targets("municipio")
    )


def coverage_gaps(spark: SparkSession, data: Data, **options) -> DataFrame:
    """Find municipalities and years that lack students, a published rate or a target."""
    ws = get_workspace(spark, data)
    return publications.coverage_gaps(
        ws.directory(),
        ws.raw("alunos"),
        ws.raw("municipio"),
        ws.targets("municipio"),
        **options
    )


def _load_raw_tables(
    spark: SparkSession, data: Data, names: Iterable[str]
) -> dict[str, DataFrame]:
    ws, names = get_workspace(spark, data), list(names)
    return dict(
        zip(
            names,
            run_concurrently(spark, [partial(ws.raw, name) for name in names]),
            strict=True,
        )
    )
