import pytest

from cartilha.gold.build import EVOLUTION, INDICATOR, TARGET_COMPARISON
from cartilha.plans import medallion
from cartilha.plans.medallion import MANIFEST_WITH_EARLIER_EVENTS, run_medallion
from cartilha.plans.run_log import RUN_LOG, RunLog, run_history
from cartilha.sources.folder import read_table, stream_table
from tests.support import assert_same_rows, run_duckdb, reopen_lake, rows, stop


def test_failed_run_resumes_in_new_session_and_skips_completed_stages(
    spark, lake, hostile_folder, monkeypatch
):
    def run_pipeline(target_lake):
        events = stream_table(spark, hostile_folder, "landing_eventos")
        run_medallion(
            target_lake,
            hostile_folder,
            events,
            MANIFEST_WITH_EARLIER_EVENTS,
            run_id="nightly",
        )

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="planned"):
        patch.setattr(medallion, "write_silver_tables", stop)
        run_pipeline(lake)
    reopened_lake = reopen_lake(lake)
    run_pipeline(reopened_lake)

    expected = run_duckdb(hostile_folder, "FROM ${plans.full_run}")
    assert_same_rows(
        reopened_lake.gold[INDICATOR].read().select(expected.column_names), expected
    )
    assert len(reopened_lake.bronze["alunos"].versions()) == 1
    log = reopened_lake.ops[RUN_LOG].read()
    succeeded = {
        (stage, "succeeded")
        for stage in ("bronze", "events", "silver", "checks", "gold")
    }
    assert set(rows(log, "stage", "status")) == {("silver", "failed"), *succeeded}
    row_counts = {
        name: reopened_lake.gold[name].read().count()
        for name in (INDICATOR, EVOLUTION, TARGET_COMPARISON)
    }
    assert dict(rows(log.filter("stage = 'gold'"), "item", "row_count")) == row_counts


def test_run_history_reports_row_count_drop_across_failed_run(lake):
    table = lake.ops[RUN_LOG]
    RunLog(table, "first").stages(bronze=lambda: {"alunos": 200})
    with pytest.raises(RuntimeError, match="planned"):
        RunLog(table, "second").stages(bronze=stop)
    RunLog(table, "third").stages(bronze=lambda: {"alunos": 50})
    history = (
        run_history(table.read()).select("run_id", "change_pct", "error").collect()
    )
    assert history == [
        ("third", -75.0, None),
        ("second", None, "RuntimeError: planned stop"),
        ("first", None, None),
    ]
