"""Rerunning a job that writes tables after a Bronze reload must give the same output as running it on a fresh lake.

The initial load omits the rows of one school network and includes some students that the reload removes.
"""

from functools import partial

import pytest
from pyspark.sql import functions as F

from cartilha.bronze.ingest import LINEAGE_COLUMNS, load_table
from cartilha.jobs import discover_jobs
from cartilha.sources.folder import read_table
from cartilha.sources.lake import Lake
from cartilha.workspace import FolderWorkspace
from tests.support import assert_same_rows, precompute_concurrently

# The backfill and the gated refresh are excluded because they retain part of the previous load by design.
WRITE_JOBS = [
    *[
        "silver.states",
        "silver.municipalities",
        "silver.municipalities_merge",
        "silver.targets",
        "silver.students",
    ],
    *[
        "silver.students_with_stream",
        "silver.student_rejects",
        "silver.student_history",
        "silver.quality_checks",
    ],
    *[
        "gold.municipality_indicator",
        "gold.indicator_evolution",
        "gold.target_vs_actual",
        "gold.risk_features",
    ],
    *[
        "gold.dashboard_table",
        "gold.incremental_refresh",
        "quality.layer_consistency",
        "estimates.distinct_students",
    ],
    *["streaming.student_upserts", "streaming.target_alerts"],
]
RELOADED_TABLES = ("alunos", "uf", "municipio", "meta_municipio")


class ReloadingWorkspace(FolderWorkspace):
    """Workspace that lazily loads each table in RELOADED_TABLES into Bronze on first access."""

    def __init__(self, spark, folder):
        super().__init__(spark, folder)
        self.lake = Lake.scratch(spark)
        self.in_bronze = []

    def loaded(self, name):
        final_df = super().loaded(name)
        if name in RELOADED_TABLES and name not in self.in_bronze:
            stale_df = final_df.withColumn("ano", F.col("ano") + 1)
            load_table(
                final_df.union(stale_df).filter("NOT rede <=> 'estadual'"),
                name,
                self.lake.bronze[name],
            )
            self.in_bronze.append(name)
        return (
            self.lake.bronze[name].read().drop(*LINEAGE_COLUMNS)
            if name in RELOADED_TABLES
            else final_df
        )

    def reload(self):
        for name in self.in_bronze:
            load_table(
                read_table(self.lake.spark, self.folder, name),
                name,
                self.lake.bronze[name],
            )


def outcome(spark, name, workspace):
    result = discover_jobs()[name](spark, workspace).toArrow()
    students = workspace.lake.silver["alunos"]
    return result, students.read().toArrow() if students.exists() else []


def second_and_fresh(spark, folder, name):
    workspace = ReloadingWorkspace(spark, folder)
    discover_jobs()[name](spark, workspace)
    workspace.reload()
    return outcome(spark, name, workspace), outcome(
        spark, name, FolderWorkspace(spark, folder)
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, hostile_folder):
    return precompute_concurrently(
        request, partial(second_and_fresh, spark, hostile_folder)
    )


@pytest.mark.parametrize("name", WRITE_JOBS)
def test_rerun_after_reload_matches_fresh_run(outcomes, name):
    for rerun_output, fresh_output in zip(*outcomes(name=name), strict=True):
        assert_same_rows(rerun_output, fresh_output)
