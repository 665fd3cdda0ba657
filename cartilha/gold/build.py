"""Build the core Gold tables with a full overwrite or an incremental refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.domain import STUDENT_KEY
from cartilha.gold.indicator import build_indicator_rows, municipality_indicator
from cartilha.gold.tallies import (
    TOTALS_COLUMNS,
    mean_score,
    aggregate_by_municipality_year,
    rate,
)
from cartilha.gold.targets import target_vs_actual
from cartilha.gold.trends import indicator_evolution
from cartilha.operators.joins import (
    join_stored_table,
    build_key_filter,
    prefilter_by_keys,
)
from cartilha.operators.merge import DELETE, merge_changes
from cartilha.session import run_concurrently
from cartilha.silver.student_table import filter_unmerged_events, upsert_events
from cartilha.sources.scratch import materialize
from cartilha.sources.tables import BUILT, Namespace, Table

INDICATOR = "municipality_indicator"
EVOLUTION = "indicator_evolution"
TARGET_COMPARISON = "target_vs_actual"

_INDICATOR_KEY = ["id_municipio", "ano"]

# Floating-point tolerance: means of the same scores can differ slightly depending on summation order.
_SUM_TOLERANCE = 1e-9


def build_gold(
    silver: Namespace, gold: Namespace, directory: DataFrame
) -> dict[str, int]:
    """Overwrite the indicator, evolution and target comparison tables, and return the row count of each."""
    students = silver["alunos"].read()

    def write_indicator_and_evolution() -> dict[str, int]:
        return {
            INDICATOR: write_indicator(students, directory, gold[INDICATOR]),
            EVOLUTION: gold[EVOLUTION].overwrite(
                indicator_evolution(gold[INDICATOR].read())
            ),
        }

    def write_target_comparison() -> dict[str, int]:
        comparison = target_vs_actual(students, silver["metas"].read())
        return {TARGET_COMPARISON: gold[TARGET_COMPARISON].overwrite(comparison)}

    gold.create()
    indicator_counts, comparison_counts = run_concurrently(
        gold.spark, [write_indicator_and_evolution, write_target_comparison]
    )
    return indicator_counts | comparison_counts


def write_indicator(students: DataFrame, directory: DataFrame, table: Table) -> int:
    """Overwrite the indicator table, partitioned by year."""
    return table.overwrite(municipality_indicator(students, directory), ["ano"])


def refresh_indicator(
    events: DataFrame,
    students: Table,
    indicator: Table,
    directory: DataFrame,
    audit: Table,
) -> DataFrame:
    """Upsert new measurement events into the Silver students table and refresh the affected Gold rows.

    Returns the municipality-years whose counts changed, as recorded in ``audit``. The current and previous
    municipality-years of each upserted student are recomputed rather than incremented, so a rerun after a failure at
    any point matches a full rebuild. If the students table was rewritten since the last refresh, all are recomputed.
    """
    upsert_events(students, filter_unmerged_events(students, events))
    base_rows, upserts, stored = (
        students.read_stored(),
        students.read_added(),
        indicator.read(),
    )
    # Only students with an upserted result are shuffled for deduplication. The rest skip that shuffle.
    key_filter = build_key_filter(upserts, STUDENT_KEY, base_rows)
    candidate_matches = key_filter.possible(base_rows)
    current = key_filter.others(base_rows).unionByName(
        students.read_over(candidate_matches)
    )
    students_version = students.definition().version
    properties = indicator.properties()
    if students_version <= properties.get("students_written", properties[BUILT]):
        affected_keys = materialize(
            upserts.select(_INDICATOR_KEY)
            .union(candidate_matches.select(_INDICATOR_KEY))
            .distinct()
        )
        totals = aggregate_by_municipality_year(
            prefilter_by_keys(current, affected_keys, _INDICATOR_KEY)
        )
        totals, stored = (
            join_stored_table(df, affected_keys, _INDICATOR_KEY)
            for df in (totals, stored)
        )
    else:
        totals = aggregate_by_municipality_year(current)
    stale_rows = audit.publish(_find_stale_rows(stored, totals))
    is_insert = F.col("students_before") == 0
    is_delete = F.col("students") == 0
    merge_changes(
        indicator,
        build_indicator_rows(stale_rows, directory).withColumn(DELETE, is_delete),
        _INDICATOR_KEY,
    )
    indicator.alter(students_written=students_version)
    return stale_rows.filter("counts_differ").select(
        *_INDICATOR_KEY,
        "students_before",
        "literate_before",
        F.col("students").alias("students_after"),
        F.col("literate").alias("literate_after"),
        rate().alias("rate_after"),
        F.when(is_insert, "inserted")
        .when(is_delete, "deleted")
        .otherwise("updated")
        .alias("merge_action"),
    )


def _find_stale_rows(stored: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the stored values and recomputed totals of each municipality-year where they differ."""
    before_columns = [
        F.col(name).alias(f"{name}_before")
        for name in ("students", "literate", "mean_score")
    ]
    return (
        stored.select(*_INDICATOR_KEY, *before_columns)
        .join(totals, _INDICATOR_KEY, "full")
        .fillna(0, ["students_before", "literate_before", *TOTALS_COLUMNS])
        .withColumn(
            "counts_differ",
            F.expr("students != students_before OR literate != literate_before"),
        )
        .filter(
            F.col("counts_differ")
            | (F.abs(mean_score() - F.col("mean_score_before")) > _SUM_TOLERANCE)
        )
    )
