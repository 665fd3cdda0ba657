"""The Silver job: build the four Silver tables from Bronze, then run the data quality checks."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.domain import EVENT_TABLES, LITERACY_CUTOFF, TARGET_LEVELS, target_table
from cartilha.operators.reshape import union_aligned
from cartilha.session import run_concurrently
from cartilha.silver.checks import report_checks
from cartilha.silver.indicators import clean_municipalities, clean_states
from cartilha.silver.student_table import RowCounts, write_students
from cartilha.silver.students import (
    get_rejected_results,
    build_duplicate_student_filter,
    union_raw_results,
    union_results,
)
from cartilha.silver.targets import clean_targets
from cartilha.sources.scratch import create_local_df
from cartilha.sources.tables import Namespace

# The upstream Bronze tables of each Silver table.
SILVER_INPUTS = {
    "alunos": ("alunos",),
    "uf": ("uf", "diretorio_uf"),
    "municipio": ("municipio", "diretorio_municipio"),
    "metas": tuple(map(target_table, TARGET_LEVELS)),
}

REJECTS = "alunos_rejects"


class SilverReport(NamedTuple):
    """Input and output row counts per table, and the result of each check."""

    tables: DataFrame
    checks: DataFrame


def build_silver(
    bronze: Namespace,
    silver: Namespace,
    event_tables: Sequence[str] = (),
    cutoff: float = LITERACY_CUTOFF,
) -> SilverReport:
    """Overwrite the Silver tables from Bronze and run the checks on the stored output. Bronze is not modified.

    Streaming events from the Bronze tables named in ``event_tables`` are included in the student results.
    """
    row_counts = write_silver_tables(
        lambda name: bronze[name].read(), silver, event_tables, cutoff
    )
    return SilverReport(
        row_counts, report_checks(silver, bronze["diretorio_municipio"].read())
    )


def list_event_tables(bronze: Namespace) -> list[str]:
    """Return the names of the event tables that currently exist in Bronze."""
    return [name for name in EVENT_TABLES if bronze[name].exists()]


def write_silver_tables(
    read_raw: Callable[[str], DataFrame],
    silver: Namespace,
    event_tables: Sequence[str] = (),
    cutoff: float = LITERACY_CUTOFF,
    names: Sequence[str] = tuple(SILVER_INPUTS),
) -> DataFrame:
    """Overwrite the named Silver tables (all four by default) concurrently and return input and output row counts."""

    def write_and_count(source: DataFrame, write: Callable[[], int]) -> RowCounts:
        # Count in a separate job: a metric observed before a shuffle overcounts when tasks rerun after executor loss.
        return RowCounts(*run_concurrently(silver.spark, [source.count, write]))

    def build_students() -> RowCounts:
        results = union_results(read_raw("alunos"), *map(read_raw, event_tables))
        return write_students(
            results, silver["alunos"], cutoff, with_events=bool(event_tables)
        )

    def build_states() -> RowCounts:
        indicators = read_raw("uf")
        return write_and_count(
            indicators,
            lambda: silver["uf"].overwrite(
                clean_states(indicators, read_raw("diretorio_uf"))
            ),
        )

    def build_municipalities() -> RowCounts:
        indicators = read_raw("municipio")
        raw_directory = read_raw("diretorio_municipio")
        return write_and_count(
            indicators,
            lambda: silver["municipio"].overwrite(
                clean_municipalities(indicators, raw_directory)
            ),
        )

    def build_targets() -> RowCounts:
        sources = {level: read_raw(target_table(level)) for level in TARGET_LEVELS}
        source_rows = union_aligned(
            source.select(F.lit(1)) for source in sources.values()
        )
        return write_and_count(
            source_rows,
            lambda: silver["metas"].overwrite(clean_targets(sources), ["abrangencia"]),
        )

    silver.create()
    builders = {
        "alunos": build_students,
        "uf": build_states,
        "municipio": build_municipalities,
        "metas": build_targets,
    }
    row_counts = run_concurrently(silver.spark, [builders[name] for name in names])
    report_rows = [
        (name, *counts) for name, counts in zip(names, row_counts, strict=True)
    ]
    return create_local_df(
        silver.spark,
        report_rows,
        "table_name string, bronze_rows bigint, silver_rows bigint",
    )


def write_students_and_rejects(
    silver: Namespace,
    batch_results: DataFrame,
    events: Sequence[DataFrame] = (),
    cutoff: float = LITERACY_CUTOFF,
) -> tuple[int, int]:
    """Overwrite the students and rejects tables from the same results and return both row counts."""
    results = union_results(batch_results, *events)
    raw_results = union_raw_results(batch_results, *events) if events else batch_results
    duplicate_filter = build_duplicate_student_filter(results)
    row_counts, rejected_count = run_concurrently(
        silver.spark,
        [
            lambda: write_students(
                results,
                silver["alunos"],
                cutoff,
                with_events=bool(events),
                repeated=duplicate_filter,
            ),
            lambda: silver[REJECTS].overwrite(
                get_rejected_results(raw_results, duplicate_filter)
            ),
        ],
    )
    return row_counts.rows_after, rejected_count
