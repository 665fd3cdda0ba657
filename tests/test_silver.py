import math
from datetime import UTC, datetime

import pytest

from cartilha.bronze.ingest import LOADED_AT, SOURCE_TABLE, ingest
from cartilha.silver.build import build_silver
from cartilha.silver.history import student_history, students_as_of
from cartilha.silver.indicators import clean_municipalities, merge_municipalities
from cartilha.silver.student_table import backfill_year, upsert_events, write_students
from cartilha.silver.students import (
    LITERATE,
    clean_students,
    get_rejected_results,
    union_results,
)
from cartilha.silver.targets import unpivot_targets, get_effective_targets
from cartilha.sources.manifest import DEFAULT_MANIFEST
from tests.support import (
    assert_same_rows,
    run_duckdb,
    event,
    list_matching_files,
    register,
    result,
    rows,
    source,
)


def test_deduplication_keeps_best_result_per_student(spark):
    results = [
        *[result("heavier", 700, weight=2.0), result("heavier", 900, weight=1.0)],
        *[result("higher", 743), result("higher", 742.99)],
        *[
            result("nan_weight", 900, weight=math.nan),
            result("nan_weight", 500, weight=-1.0),
        ],
        *[result("nan_score", "NaN", weight=2.0), result("nan_score", 600)],
        *[
            result("tied", 750, town=None),
            result("tied", 750, town="C"),
            result("tied", 750, town="B"),
        ],
        *[
            result(None, 800),
            result(None, 801),
            result("no_year", 800, year=None),
            result("no_score", "743,5"),
        ],
    ]
    assert_same_rows(
        clean_students(source(spark, "alunos", results)).select(
            "id_aluno", "proficiencia", "id_municipio", LITERATE
        ),
        [
            ("heavier", 700.0, "A", False),
            ("higher", 743.0, "A", True),
            ("nan_weight", 500.0, "A", False),
            ("nan_score", 600.0, "A", False),
            ("tied", 750.0, "B", True),
        ],
    )


def test_every_rejected_row_has_a_reason(spark):
    results = [
        *[result("s1", " 750")] * 3,
        result(None, None),
        result("s2", "  "),
        result("s3", "ausente"),
    ]
    assert_same_rows(
        get_rejected_results(source(spark, "alunos", results)).select(
            "proficiencia", "reason"
        ),
        [
            *[(" 750", "duplicate")] * 2,
            (None, "missing_key"),
            ("  ", "missing_score"),
            ("ausente", "invalid_score"),
        ],
    )


def test_batch_takes_precedence_over_stream_only_on_exact_tie(spark):
    history = source(
        spark,
        "alunos",
        [
            result(student, 750, year=2026, school=None)
            for student in ("tied", "beaten")
        ],
    )
    events = source(
        spark,
        "alunos_streaming",
        [event("tied", 750.0), event("beaten", 751.0), event("new", 1.0)],
    )
    origins = rows(clean_students(union_results(history, events)), "id_aluno", "origin")
    assert origins == [("beaten", "stream"), ("new", "stream"), ("tied", "batch")]


def test_effective_target_uses_latest_revision(spark):
    def make_revision(base_year, target_2025):
        return "A", base_year, "municipal", None, None, target_2025, *[None] * 5

    revisions = [
        make_revision(None, 99.0),
        make_revision(2023, 90.0),
        make_revision(2024, 60.0),
        make_revision(2024, 65.0),
        make_revision(2025, 50.0),
    ]
    targets = unpivot_targets(
        {
            "municipio": source(
                spark, "meta_municipio", [*revisions, make_revision(2026, math.nan)]
            )
        }
    )
    assert rows(get_effective_targets(targets, "municipio"), "base_year", "target") == [
        (2025, 50.0)
    ]
    assert rows(
        get_effective_targets(targets, "municipio", issued_ahead=True),
        "base_year",
        "target",
    ) == [(2024, 65.0)]


def test_build_silver_keeps_lineage_logs_failed_checks_and_leaves_bronze_unchanged(
    lake, hostile_folder, caplog
):
    ingest(DEFAULT_MANIFEST, hostile_folder, lake.bronze)
    bronze_files = lake.bronze.files.matching(lake.bronze.location, "*/*/*/*")
    report = build_silver(lake.bronze, lake.silver)
    assert_same_rows(
        report.checks, run_duckdb(hostile_folder, "FROM ${silver.quality_checks}")
    )
    assert "check students_orphaned" in caplog.text
    assert all(
        {LOADED_AT, SOURCE_TABLE} <= set(lake.silver[name].read().columns)
        for name in ("uf", "municipio", "alunos")
    )
    assert lake.bronze.files.matching(lake.bronze.location, "*/*/*/*") == bronze_files


def test_merge_syncs_table_to_snapshot_and_rerun_is_noop(spark, lake):
    def make_snapshot(rates):
        return source(
            spark,
            "municipio",
            [
                (municipality, 2025, None, 2, rate, 700.0, "ZZ")
                for municipality, rate in rates.items()
            ],
        )

    table = lake.silver["municipio"]
    audit = lake.ops["audit"]
    directory = register(spark, A="AA")
    table.overwrite(
        clean_municipalities(
            make_snapshot({"A": 50.0, "B": None, "C": 1.0, None: math.nan}), directory
        )
    )
    new_snapshot = make_snapshot(
        {"A": 50.0, "B": 60.0, "D": 2.0, None: None}
    ).selectExpr("*", "90d AS percentual_participacao")
    actions = dict(
        rows(
            merge_municipalities(table, new_snapshot, directory, audit),
            "id_municipio",
            "merge_action",
        )
    )
    assert actions == {
        "A": "unchanged",
        "B": "updated",
        "C": "deleted",
        "D": "inserted",
        None: "unchanged",
    }
    merged_df = table.read().select(
        "id_municipio", "taxa_alfabetizacao", "percentual_participacao"
    )
    assert_same_rows(
        merged_df,
        [("A", 50.0, 90.0), ("B", 60.0, 90.0), ("D", 2.0, 90.0), (None, None, 90.0)],
    )
    merged_files = list_matching_files(table)
    assert set(
        rows(
            merge_municipalities(table, new_snapshot, directory, audit), "merge_action"
        )
    ) == {("unchanged",)}
    assert list_matching_files(table) == merged_files


@pytest.fixture
def history(spark):
    return source(
        spark,
        "alunos",
        [
            result(f"s{n}", 650 + n, year=year)
            for n in range(100)
            for year in (2025, 2026)
        ],
    )


@pytest.fixture
def stored(lake, history):
    table = lake.silver["alunos"]
    row_counts = write_students(
        union_results(history.union(history)), table, cutoff=700
    )
    assert (*row_counts, row_counts.rows_discarded) == (400, 200, 200)
    return table


def test_upsert_writes_at_most_one_row_per_event_and_matches_full_rebuild(
    spark, history, stored
):
    files_before = list_matching_files(stored)
    events = source(
        spark,
        "alunos_streaming",
        [event(f"s{n}", 700.0) for n in range(45, 55)] * 2 + [event("new", 1.0)],
    )
    rebuilt_df = clean_students(union_results(history, events), cutoff=700)
    for expected_added_rows in (11, 22):
        upsert_events(stored, events)
        assert_same_rows(
            spark.table(stored.name).select(rebuilt_df.columns), rebuilt_df
        )
        assert (
            stored.read_added().count() == expected_added_rows
            and list_matching_files(stored) == files_before
        )


def test_backfill_overwrites_only_target_year_partition(spark, stored):
    other_year_files = list_matching_files(stored, "ano = 2026")
    corrected_df = source(
        spark,
        "alunos",
        [result("only", 701, year=2025), result("ignored", 900, year=2026)],
    )
    backfill_year(stored, union_results(corrected_df), 2025)
    assert rows(stored.read().filter("ano = 2025"), "id_aluno", LITERATE) == [
        ("only", True)
    ]
    assert list_matching_files(stored, "ano = 2026") == other_year_files


def test_student_history_adds_version_only_for_better_result(spark):
    day1, day2, day3 = (datetime(2026, 10, day, tzinfo=UTC) for day in (1, 2, 3))
    arrivals = [
        (690.0, day1),
        (720.0, day2),
        (750.0, day2),
        (750.0, day3),
        (760.0, day3),
    ]
    events = source(
        spark,
        "alunos_streaming",
        [event("s", score, received=received_at) for score, received_at in arrivals],
    )
    versions = student_history(
        source(spark, "alunos", [result("s", 700, year=2026)]), events
    )
    validity_ranges = versions.selectExpr(
        "version", "proficiencia", "day(valid_from)", "day(valid_to)"
    )
    assert rows(validity_ranges) == [
        (1, 700.0, None, 2),
        (2, 750.0, 2, 3),
        (3, 760.0, 3, None),
    ]
    assert [
        rows(students_as_of(versions, as_of), LITERATE) for as_of in (day1, day2)
    ] == [[(False,)], [(True,)]]
