"""Reports must return the same rows whether they read the stored Bronze and Silver tables or the sources directly."""

import pytest

from cartilha.bronze.ingest import ingest
from cartilha.gold.build import build_gold
from cartilha.plans.medallion import MANIFEST_WITH_EARLIER_EVENTS
from cartilha.silver.build import build_silver
from cartilha.sources.lake import Lake
from cartilha.sources.landing import Landing
from cartilha.sources.manifest import Source
from cartilha.sql import load_statement
from cartilha.workspace import LakeWorkspace
from tests.support import (
    JOBS_WITH_SQL,
    assert_same_rows,
    run_duckdb,
    precompute_concurrently,
)

# These jobs write a table that other reports read, so they cannot run concurrently with those reports.
WRITE_JOBS = ("gold.municipality_indicator", "gold.incremental_refresh")
REPORT_JOBS = [
    name
    for name in JOBS_WITH_SQL
    if name.startswith(("gold", "quality", "monitoring")) and name not in WRITE_JOBS
]


@pytest.fixture(scope="module")
def result_of(request, spark, hostile_folder):
    lake = Lake.scratch(spark)
    workspace = LakeWorkspace(
        lake, Landing(f"{hostile_folder}/landing_eventos.parquet", bundled=True)
    )
    reload_source = Source("avaliacao", "municipio", "municipio_recarga")
    ingest([*MANIFEST_WITH_EARLIER_EVENTS, reload_source], hostile_folder, lake.bronze)
    build_silver(lake.bronze, lake.silver)
    build_gold(lake.silver, lake.gold, workspace.directory())
    return precompute_concurrently(
        request, lambda name: JOBS_WITH_SQL[name](spark, workspace).toArrow()
    )


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_lake_report_matches_reference_sql(result_of, hostile_folder, name):
    actual = result_of(name=name)
    expected = run_duckdb(hostile_folder, load_statement(*name.split(".")))
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
