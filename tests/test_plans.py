"""Tests for the physical plan properties that determine whether the core jobs scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cartilha.gold.indicator import municipality_indicator
from cartilha.gold.scores import score_percentiles, student_percentile_ranks
from cartilha.gold.targets import target_vs_actual
from cartilha.silver.student_table import write_students
from cartilha.silver.students import clean_students, get_rejected_results
from cartilha.sources.scratch import create_local_df
from cartilha.sources.tables import has_value
from cartilha.workspace import FolderWorkspace
from tests.support import assert_same_rows, executed_plan, largest_task_share

pytestmark = pytest.mark.usefixtures("no_automatic_broadcast")


@pytest.fixture
def work(spark, small_folder):
    return FolderWorkspace(spark, small_folder)


def extract_shuffles(plan):
    """Return the partitioning keys and child operator of each hash shuffle in the plan."""
    matches = re.findall(r"Exchange hashpartitioning\((.*), \d+\).*\n(.*)", plan)
    return [(re.sub(r"#\d+L?", "", keys), child) for keys, child in matches]


def test_clean_students_parses_once_and_partially_aggregates_before_single_shuffle(
    work,
):
    plan = executed_plan(clean_students(work.raw("alunos")))
    [(keys, child)] = extract_shuffles(plan)
    assert keys == "id_aluno, ano" and "partial_min" in child
    assert plan.count("RLIKE") == 1
    assert "PushedFilters: [IsNotNull(id_aluno), IsNotNull(ano)]" in plan


def test_silver_write_shuffles_only_students_with_duplicate_keys(
    work, lake, written_plans
):
    results = work.raw("alunos")
    table = lake.silver["alunos"]
    write_students(results, table)
    unique_plan, _, duplicate_plan = written_plans[-1].partition("LeftAnti")
    assert (
        not extract_shuffles(unique_plan)
        and "LeftSemi" in duplicate_plan.partition("Exchange hashpartitioning")[2]
    )
    assert_same_rows(
        table.read().select(results.columns),
        clean_students(results).select(results.columns),
    )


def test_indicator_prunes_unused_columns(work):
    plan = executed_plan(municipality_indicator(work.students(), work.directory()))
    assert not re.search(r"id_escola|rede|nome_uf", plan)


def test_students_are_aggregated_before_joining_targets(work):
    plan = executed_plan(
        target_vs_actual(work.students("rede"), work.targets("municipio"))
    )
    assert "partial_count" in dict(extract_shuffles(plan))["id_municipio, rede, ano"]
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_rejected_results_parse_score_once_for_validation_and_once_for_deduplication(
    work,
):
    assert executed_plan(get_rejected_results(work.raw("alunos"))).count("RLIKE") == 2


def test_rejected_results_do_not_shuffle_a_struct_copy_of_their_columns(work):
    assert "struct(" not in executed_plan(get_rejected_results(work.raw("alunos")))


def test_rejecting_duplicates_of_one_student_is_distributed_across_tasks(spark):
    student_columns = {
        "id_aluno": F.when(F.col("id") >= 0, "s"),
        "ano": F.lit(2026),
        "proficiencia": F.lit("750"),
    }
    duplicates = spark.range(0, 64_000, 1, 16).withColumns(
        student_columns | {"peso_aluno": F.lit(1.0)}
    )
    assert largest_task_share(get_rejected_results(duplicates)) <= 0.5


def test_filter_on_partition_column_prunes_partitions(spark, lake):
    table = lake.silver["figures"]
    table.overwrite(
        create_local_df(spark, [(1, 2024), (2, 2025), (3, None)], "value int, ano int"),
        ["ano"],
    )
    plan = executed_plan(table.read().filter(has_value("ano", ["2025", None])))
    assert "DataFilters: []" in plan and "PartitionFilters: []" not in plan


@pytest.mark.parametrize("report", [score_percentiles, student_percentile_ranks])
def test_percentiles_shuffle_student_rows_only_for_deduplication(
    work, monkeypatch, report
):
    write_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        write_plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    final_plan = executed_plan(report(work.students()))
    student_shuffles = [
        shuffle
        for plan in [*write_plans, final_plan]
        if "id_aluno" in plan
        for shuffle in extract_shuffles(plan)
    ]
    assert [
        keys for keys, child in student_shuffles if "partial_count" not in child
    ] == ["id_aluno, ano"]
    assert all("count" in plan for plan in write_plans if "rangepartitioning" in plan)
