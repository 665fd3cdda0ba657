"""Tests for the contents of streaming output tables between batches, as events arrive over successive runs."""

import uuid
from datetime import UTC, datetime

import pytest

from cartilha.silver import queries as silver
from cartilha.silver.targets import clean_targets
from cartilha.sources.landing import CORRECTION_SCHEMA, Landing
from cartilha.sources.scratch import create_local_df
from cartilha.streaming import queries
from cartilha.workspace import LakeWorkspace
from tests.support import make_event_json, register, result, rows, source


@pytest.fixture
def after_landing(spark, lake, tmp_path):
    """Return a helper that lands events (given as overrides of a valid event), runs a job and returns its result."""
    lake.bronze["diretorio_municipio"].overwrite(register(spark, A="AA", B="BB"))

    def land_and_run(job, *events, **options):
        for overrides in events:
            (tmp_path / f"{uuid.uuid4().hex}.json").write_text(
                make_event_json(**overrides)
            )
        return job(spark, LakeWorkspace(lake, Landing(str(tmp_path))), **options)

    return land_and_run


def timestamp_field(event_time):
    return {"timestamp_evento": event_time}


def test_better_result_reassigns_student_to_another_state(after_landing):
    assert rows(after_landing(queries.live_indicator, {"proficiencia": 700})) == [
        ("AA", 2026, 1, 0, 0.0, 700.0)
    ]
    updated_indicator = after_landing(
        queries.live_indicator, {"proficiencia": 800, "id_municipio": "B"}
    )
    assert rows(updated_indicator) == [("BB", 2026, 1, 1, 100.0, 800.0)]


def test_alert_is_raised_then_cleared_by_later_events(spark, lake, after_landing):
    targets = source(
        spark, "meta_municipio", [("A", 2023, "municipal", None, *[50.0] * 7)]
    )
    lake.silver["metas"].overwrite(clean_targets({"municipio": targets}))
    assert rows(
        after_landing(queries.target_alerts, {"proficiencia": 700}, min_students=1),
        "shortfall",
    ) == [(50.0,)]
    assert after_landing(
        queries.target_alerts, {"id_aluno": "s2"}, min_students=1
    ).isEmpty()


def test_late_event_merges_sessions_at_exact_gap_boundary(after_landing):
    initial_sessions = after_landing(
        queries.assessment_sessions,
        timestamp_field("2025-10-01T12:00"),
        timestamp_field("2025-10-01T13:00"),
    )
    assert rows(initial_sessions, "event_count") == [(1,), (1,)]
    assert rows(
        after_landing(queries.assessment_sessions, timestamp_field("2025-10-01T12:30")),
        "event_count",
    ) == [(3,)]


def test_sessions_include_late_and_future_events_without_state_store(
    lake, after_landing
):
    after_landing(
        queries.assessment_sessions,
        timestamp_field("2025-01-01T12:00"),
        timestamp_field("2025-03-01T12:00"),
        timestamp_field("2999-01-01T12:00"),
    )
    sessions = after_landing(
        queries.assessment_sessions,
        timestamp_field("2025-01-01T12:00"),
        timestamp_field("2025-01-01T11:50"),
    )
    assert rows(sessions.selectExpr("year(first_event)", "event_count")) == [
        (2025, 1),
        (2025, 2),
        (2999, 1),
    ]
    assert not lake.silver.files.matching(
        lake.checkpoint("assessment_sessions"), "state"
    )


def test_upserts_restore_streamed_students_after_batch_only_silver_rebuild(
    spark, lake, after_landing
):
    lake.bronze["alunos"].overwrite(
        source(spark, "alunos", [result("from history", 700)])
    )
    after_landing(queries.student_upserts, {"id_aluno": "streamed"})
    assert rows(silver.students(spark, lake), "id_aluno") == [("from history",)]
    after_landing(queries.student_upserts)
    assert rows(spark.table(lake.silver["alunos"].name), "id_aluno") == [
        ("from history",),
        ("streamed",),
    ]


def test_zero_byte_file_is_quarantined_once(tmp_path, after_landing):
    (tmp_path / "nothing at all").touch()
    after_landing(queries.event_quarantine)
    statuses = after_landing(queries.event_quarantine, {})
    assert rows(statuses, "status") == [("accepted",), ("empty",)]
    assert rows(statuses.filter("status = 'empty'"), "arquivo") == [("nothing at all",)]


def test_replay_uses_earliest_correction_regardless_of_arrival_order(
    spark, lake, tmp_path_factory
):
    landing_dir = tmp_path_factory.mktemp("landing")
    corrections_dir = str(tmp_path_factory.mktemp("corrections"))

    def add_correction_and_replay(correction_id, day):
        correction = (
            correction_id,
            "cut off",
            datetime(2026, 12, day, tzinfo=UTC),
            make_event_json(proficiencia=correction_id),
        )
        create_local_df(spark, [correction], CORRECTION_SCHEMA).write.parquet(
            corrections_dir, "append"
        )
        workspace = LakeWorkspace(
            lake, Landing(str(landing_dir)), corrections=corrections_dir
        )
        return rows(
            queries.quarantine_replay(spark, workspace),
            "status",
            "id_correcao",
            "proficiencia",
            "copies",
        )

    (landing_dir / "sound").write_text(make_event_json())
    accepted_row = ("accepted", None, 750.5, 1)
    assert add_correction_and_replay(1, day=5) == [accepted_row]
    (landing_dir / "cut off").write_text("{")
    assert add_correction_and_replay(2, day=6) == [
        accepted_row,
        ("replayed", 1, 1.0, 1),
    ]
    assert add_correction_and_replay(3, day=4) == [
        accepted_row,
        ("replayed", 3, 3.0, 1),
    ]
    assert rows(lake.silver["eventos_quarantine"].read(), "conteudo") == [("{",)]
