"""CLI tests. Each command runs with a fresh catalog prefix to simulate a new process."""

import re
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartilha.cli import main
from cartilha.jobs import discover_jobs
from cartilha.sources.csv import write_csv
from cartilha.sources.folder import read_table
from cartilha.sources.manifest import CSV_MANIFEST
from cartilha.sql import load_statement
from tests.support import assert_same_rows, run_duckdb, make_event_json, rows

pytestmark = pytest.mark.usefixtures("spark")


def cartilha(*args):
    main([*map(str, args), "--prefix", f"cli_{uuid.uuid4().hex}_"])


def read_cli_output(tmp_dir, *args):
    output_dir = tmp_dir / uuid.uuid4().hex
    cartilha(*args, "--output", output_dir)
    return pq.read_table(output_dir)


@pytest.fixture(scope="module")
def built_lake(spark, hostile_folder, tmp_path_factory):
    root = tmp_path_factory.mktemp("lake")
    cartilha("bronze", "--lake", root, "--sources", hostile_folder)
    cartilha("silver", "--lake", root)
    cartilha("gold", "--lake", root)
    return root


@pytest.mark.parametrize(
    "name",
    [
        "gold.dashboard_table",
        "gold.state_target_vs_actual",
        "quality.layer_consistency",
        "quality.coverage_gaps",
    ],
)
def test_jobs_on_lake_tables_match_reference_sql(
    built_lake, hostile_folder, tmp_path, name
):
    expected = run_duckdb(hostile_folder, load_statement(*name.split(".")))
    assert_same_rows(
        read_cli_output(tmp_path, "job", name, "--lake", built_lake), expected
    )


def test_full_run_propagates_landing_files_and_cutoff_to_gold(small_folder, tmp_path):
    lake = tmp_path / "lake"
    landing = tmp_path / "landing"
    landing.mkdir()
    for student_id, score in {"first": 700, "second": 699}.items():
        (landing / f"{student_id}.json").write_text(
            make_event_json(id_aluno=student_id, id_municipio="new", proficiencia=score)
        )
    run_log = read_cli_output(
        tmp_path,
        "run",
        "--lake",
        lake,
        "--sources",
        small_folder,
        "--landing",
        landing,
        "--cutoff",
        700,
    )
    assert ("events", "succeeded", 2) in rows(run_log, "stage", "status", "row_count")
    assert_same_rows(read_cli_output(tmp_path, "history", "--lake", lake), run_log)
    assert ("new", 50.0) in rows(
        read_cli_output(tmp_path, "job", "gold.indicator_rollup", "--lake", lake),
        "place",
        "rate",
    )
    assert set(
        rows(
            read_cli_output(
                tmp_path, "job", "quality.layer_consistency", "--lake", lake
            ),
            "consistent",
        )
    ) == {(True,)}

    cartilha("compact", "--lake", lake)
    assert rows(
        read_cli_output(tmp_path, "superseded", "--lake", lake), "table_name"
    ) == [("eventos",)]
    (landing / "third.json").write_text(make_event_json())
    cartilha("events", "--lake", lake, "--landing", landing)
    assert rows(
        read_cli_output(tmp_path, "triggers", "--lake", lake), "batches", "total_rows"
    ) == [(1, 3)]
    assert (
        read_cli_output(
            tmp_path,
            "archive",
            "--lake",
            lake,
            "--landing",
            landing,
            "--older-than-days",
            0,
        ).num_rows
        == 3
    )
    assert (
        sum(
            read_cli_output(
                tmp_path, "job", "monitoring.volume_alerts", "--lake", lake
            )["received"].to_pylist()
        )
        == 3
    )
    activity = read_cli_output(
        tmp_path,
        "job",
        "streaming.hourly_activity",
        "--lake",
        lake,
        "--landing",
        landing,
    )
    assert rows(activity, "event_count", "literate") == [(3, 2)]


def test_reloading_same_sources_from_csv_reports_no_changes(
    spark, hostile_folder, tmp_path
):
    lake = tmp_path / "lake"
    downloads = tmp_path / "downloads"
    for source in CSV_MANIFEST:
        write_csv(
            read_table(spark, hostile_folder, source.table),
            f"{downloads}/{source.table}.csv",
        )
    cartilha("bronze", "--lake", lake, "--sources", hostile_folder)
    cartilha("bronze", "--lake", lake, "--sources", downloads, "--csv")
    for table in ("alunos", "meta_brasil", "diretorio_municipio"):
        assert read_cli_output(tmp_path, "changes", table, "--lake", lake).num_rows == 0


def test_managed_command_overwrites_only_tables_with_matching_names(
    spark, hostile_folder, tmp_path
):
    spark.sql("CREATE SCHEMA theirs")
    for name in ("uf", "other"):
        spark.range(3).write.saveAsTable(f"theirs.{name}", "json")
    options = (
        "--sources",
        hostile_folder,
        "--bronze",
        "spark_catalog.theirs",
        "--silver",
        "clean",
    )
    report = read_cli_output(tmp_path, "managed", *options, "--table-format", "orc")
    table_metadata = {
        (layer, name): metadata for layer, name, *metadata in rows(report)
    }
    assert len(table_metadata) == 8 + 1 + 4 and table_metadata["bronze", "other"] == [
        "json",
        True,
        3,
    ]
    assert table_metadata["bronze", "uf"] == [
        "orc",
        True,
        run_duckdb(hostile_folder, "FROM uf").num_rows,
    ]
    expected = run_duckdb(hostile_folder, load_statement("silver", "students"))
    assert_same_rows(
        spark.table("clean.alunos").select(expected.column_names), expected
    )


def test_job_accepts_parameters_and_runs_directly_on_sources(small_folder, capsys):
    cartilha(
        "job",
        "bronze.first_municipality_codes",
        "--sources",
        small_folder,
        "--set",
        "how_many=3",
    )
    assert (
        sum(line.startswith("|") for line in capsys.readouterr().out.splitlines())
        == 1 + 3
    )


def test_job_that_builds_its_own_lake_rejects_lake_option(tmp_path):
    with pytest.raises(SystemExit, match="--sources"):
        cartilha("job", "plans.full_run", "--lake", tmp_path)


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_jobs())


def test_documented_jobs_match_discovered_jobs():
    text = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `([\w.]+)`", text, re.MULTILINE)) == sorted(
        discover_jobs()
    )
