"""Tests for event ingestion from a real landing folder. All files, including the malformed ones, are synthetic."""

import os
import time
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.types import StructType

from cartilha.bronze.compaction import compact
from cartilha.bronze.ingest import SCHEMA_VERSION
from cartilha.sources.files import HadoopFileSystem
from cartilha.sources.landing import EVENT_SCHEMA, Landing
from cartilha.streaming import runner
from cartilha.streaming.archive import archive_landed
from cartilha.streaming.ingest import (
    IngestReport,
    get_schema_history,
    ingest_landing,
    summarize_trigger_overhead,
)
from cartilha.streaming.runner import (
    MicroBatch,
    StreamConfig,
    run_and_monitor,
    start_append_stream,
)
from tests.support import (
    make_event_json,
    list_matching_files,
    delete_last_commit,
    reopen_lake,
    rows,
    stop,
)


@pytest.fixture
def table(lake):
    return lake.bronze["eventos"]


@pytest.fixture
def checkpoint(lake):
    return lake.checkpoint("eventos")


def write_event_files(folder, *names):
    for name in names:
        (folder / name).write_text(make_event_json())


def read_ingested_file_names(table):
    return [name for (name,) in rows(table.read(), "arquivo")]


def test_each_run_ingests_only_new_files(tmp_path, checkpoint, table):
    def run_ingest():
        report = ingest_landing(
            Landing(str(tmp_path), max_files_per_batch=2), checkpoint, table
        )
        return report.rows_processed, report.total_rows, report.batches

    assert ingest_landing(str(tmp_path), checkpoint, table) == IngestReport()
    write_event_files(tmp_path, "a", "b")
    (tmp_path / "blank").write_text(" ")
    (tmp_path / "broken").write_text('{"id_aluno": ')
    assert run_ingest() == (3, 3, 2)
    write_event_files(tmp_path, "dated_last_year")
    os.utime(tmp_path / "dated_last_year", (time.time() - 365 * 86400,) * 2)
    assert run_ingest() == (1, 4, 1)
    files_before = set(table.read().inputFiles())
    assert run_ingest() == (0, 4, 0)
    assert set(table.read().inputFiles()) == files_before
    assert read_ingested_file_names(table) == ["a", "b", "broken", "dated_last_year"]


def test_written_but_uncommitted_batch_is_not_duplicated_on_restart(
    tmp_path, lake, checkpoint
):
    write_event_files(tmp_path, "a", "b")
    ingest_landing(str(tmp_path), checkpoint, lake.bronze["eventos"])
    delete_last_commit(checkpoint)
    write_event_files(tmp_path, "c")
    table = reopen_lake(lake).bronze["eventos"]
    assert ingest_landing(str(tmp_path), checkpoint, table).rows_processed == 1
    assert read_ingested_file_names(table) == ["a", "b", "c"]


def test_ingest_raises_on_mismatched_table_and_checkpoint(
    tmp_path, lake, checkpoint, table
):
    write_event_files(tmp_path, "a")
    ingest_landing(str(tmp_path), checkpoint, table)
    with pytest.raises(RuntimeError, match="its checkpoint .* is missing"):
        ingest_landing(str(tmp_path), lake.checkpoint("another"), table)
    with pytest.raises(RuntimeError, match="its table .* is missing"):
        ingest_landing(str(tmp_path), checkpoint, lake.bronze["another"])


def test_interrupted_ingest_resumes_after_compaction(
    spark, tmp_path, checkpoint, table
):
    write_event_files(tmp_path, "a", "b", "c")
    ingest_landing(Landing(str(tmp_path), max_files_per_batch=1), checkpoint, table)
    delete_last_commit(checkpoint)
    compact(table)
    assert len(list_matching_files(table)) == 1
    write_event_files(tmp_path, "later")
    ingest_landing(str(tmp_path), checkpoint, table)
    assert rows(spark.table(table.name), "arquivo") == [
        ("a",),
        ("b",),
        ("c",),
        ("later",),
    ]


def test_continuous_mode_ingests_files_arriving_while_running(
    spark, tmp_path, checkpoint, table, monkeypatch
):
    def write_file_or_stop(progress):
        if progress.batchId:
            stop()
        write_event_files(tmp_path, "later")

    monkeypatch.setattr(runner, "CONTINUOUS_INTERVAL", "100 milliseconds")
    write_event_files(tmp_path, "first")
    stream_df = Landing(str(tmp_path)).stream(spark)
    config = StreamConfig(checkpoint, continuous=True)
    with pytest.raises(RuntimeError, match="planned"):
        run_and_monitor(
            spark,
            lambda: start_append_stream(stream_df, table, config),
            write_file_or_stop,
        )
    assert read_ingested_file_names(table) == ["first", "later"]


def test_metadata_calls_do_not_grow_with_batch_count(
    spark, tmp_path, lake, monkeypatch
):
    calls = []

    def spy(func):
        return lambda *args: calls.append(func) or func(*args)

    def count_calls(action):
        calls.clear()
        action()
        return len(calls)

    def ingest(num_batches):
        folder = tmp_path / str(num_batches)
        name = f"in_{num_batches}_batches"
        folder.mkdir()
        write_event_files(folder, *map(str, range(num_batches)))
        stream_df = Landing(str(folder), max_files_per_batch=1).stream(spark)
        start_append_stream(
            stream_df, lake.bronze[name], StreamConfig(lake.checkpoint(name))
        ).awaitTermination()
        assert lake.bronze[name].read().count() == num_batches

    lake.bronze.create()
    monkeypatch.setattr(spark, "sql", spy(spark.sql))
    monkeypatch.setattr(HadoopFileSystem, "matching", spy(HadoopFileSystem.matching))
    assert count_calls(lambda: ingest(50)) == count_calls(lambda: ingest(2))
    log_table = lake.bronze["log"]
    single_row_df = spark.range(0, 1, 1, 1)
    assert (
        len(
            {
                count_calls(
                    lambda: MicroBatch(batch_id, False).append(log_table, single_row_df)
                )
                for batch_id in range(12)
            }
        )
        == 2
    )


def test_each_batch_is_logged_once_with_total_trigger_duration(
    spark, tmp_path, lake, checkpoint, table
):
    landing = Landing(str(tmp_path), max_files_per_batch=1)
    batch_log = lake.ops["batches"]
    write_event_files(tmp_path, "never_reported")
    ingest_landing(landing, checkpoint, table)
    write_event_files(tmp_path, "a", "b", "c", "d")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        report = ingest_landing(landing, checkpoint, table, batch_log=batch_log)
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert rows(batch_log.read(), "batch_id", "rows") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (None, 1),
    ]
    (summary,) = summarize_trigger_overhead(batch_log.read()).collect()
    assert (summary.total_rows, summary.batches, summary.trigger_ms) == (
        5,
        4,
        report.duration_ms,
    )
    assert 0 < summary.overhead_ms < summary.trigger_ms


def test_schema_evolution_allows_adding_but_not_dropping_fields(
    spark, tmp_path, lake, checkpoint, table
):
    evolved_schema = StructType(
        [
            *EVENT_SCHEMA,
            *StructType.fromDDL("device struct<model: string, offline: boolean>"),
        ]
    )
    devices = {
        "old": {"model": "x"},
        "new": {"model": 7.0, "offline": "yes"},
        "newer": "no object",
    }
    for (name, device), schema in zip(
        devices.items(), [None, evolved_schema, None], strict=True
    ):
        (tmp_path / name).write_text(make_event_json(device=device))
        table = reopen_lake(lake).bronze["eventos"]
        assert (
            ingest_landing(
                str(tmp_path), checkpoint, table, schema=schema
            ).rows_processed
            == 1
        )
    stored = rows(spark.table(table.name), "arquivo", SCHEMA_VERSION, "ano", "device")
    new_device = {"model": "7.0", "offline": None}
    assert stored == [
        ("new", 2, 2026, new_device),
        ("newer", 2, 2026, None),
        ("old", 1, 2026, None),
    ]
    assert get_schema_history(table) == [EVENT_SCHEMA, evolved_schema]
    with pytest.raises(ValueError, match="drops or retypes"):
        ingest_landing(str(tmp_path), checkpoint, table, schema=EVENT_SCHEMA)


def test_archives_only_old_processed_files_exactly_once(
    tmp_path, lake, checkpoint, table
):
    archive = lake.bronze["archive"]
    cutoff = datetime.now(UTC) - timedelta(days=1)
    old_files = {
        "sound+1.json": make_event_json(),
        "broken": " {\u00e9\n",
        "zero bytes": "",
    }

    def write_backdated_files(file_contents):
        for name, text in file_contents.items():
            (tmp_path / name).write_text(text, encoding="utf-8")
            os.utime(tmp_path / name, (cutoff.timestamp() - 60,) * 2)

    def run_archive(run_id):
        return {
            name
            for (name,) in rows(
                archive_landed(
                    Landing(str(tmp_path)), checkpoint, archive, cutoff, run_id
                )
            )
        }

    write_backdated_files(old_files)
    write_event_files(tmp_path, "recent")
    assert run_archive("too early") == set()
    ingest_landing(str(tmp_path), checkpoint, table)
    write_backdated_files({"awaiting": make_event_json()})
    assert run_archive("first") == set(old_files)
    write_backdated_files({"broken": "changed since"})
    (tmp_path / "sound+1.json").unlink()
    assert run_archive("repeat") == {"zero bytes"}
    assert rows(archive.read().drop("recebido_em")) == rows(
        [(*file, "first") for file in old_files.items()]
    )
    assert ingest_landing(str(tmp_path), checkpoint, table).rows_processed == 1
