"""Ingest landed files into the Bronze event table."""

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from cartilha.bronze.ingest import RUN, SCHEMA_VERSION, with_lineage
from cartilha.sources.landing import (
    EVENT_SCHEMA,
    Landing,
    rebalance_by_size,
    parse_events,
)
from cartilha.sources.scratch import create_local_df
from cartilha.sources.tables import Table
from cartilha.streaming.runner import StreamConfig, run_and_monitor, start_append_stream

log = logging.getLogger(__name__)

EVENT_ORIGIN = "landing.eventos"

# Name of the table in a lake's ``ops`` layer that stores ingest batch metrics.
BATCH_LOG = "ingest_batches"

_BATCH_COLUMNS = "run_id string, batch_id bigint, started_at timestamp, rows bigint, trigger_ms bigint, write_ms bigint"


class BatchReport(NamedTuple):
    """Metrics for one micro-batch. ``trigger_ms`` is the time from file listing until progress is recorded.

    ``write_ms`` is the portion of that time spent parsing and writing rows.
    """

    run_id: str
    batch_id: int
    started_at: datetime
    rows: int
    trigger_ms: int
    write_ms: int


@dataclass
class IngestReport:
    """Metrics for one ingest run. ``duration_ms`` is the total trigger time of its batches."""

    rows_processed: int = 0
    total_rows: int = 0
    batches: int = 0
    duration_ms: int = 0


def ingest_landing(
    landing: Landing | str,
    checkpoint: str,
    table: Table,
    continuous: bool = False,
    **options,
) -> IngestReport:
    """Incrementally ingest new files from a landing folder, then stop unless ``continuous`` is set.

    ``options`` are passed to :func:`ingest_events`.
    """
    files = (landing if isinstance(landing, Landing) else Landing(landing)).stream(
        table.spark
    )
    return ingest_events(files, table, StreamConfig(checkpoint, continuous), **options)


def ingest_events(
    files: DataFrame,
    table: Table,
    config: StreamConfig,
    run_id: str | None = None,
    schema: StructType | None = None,
    batch_log: Table | None = None,
) -> IngestReport:
    """Parse a stream of landed files and append each to ``table`` exactly once, tagged with ``run_id``.

    ``schema`` defaults to the previous run's schema. Additive schema evolution is supported: new fields become
    columns that are null in existing rows, and the stream resumes from its checkpoint. Each batch's metrics are
    logged, and appended to ``batch_log`` if provided.
    """
    run_id, report = run_id or uuid.uuid4().hex, IngestReport()
    if not table.exists():
        log.info("%s does not exist yet and starts empty", table.name)
    schema_history = _add_schema_version(get_schema_history(table), schema)
    events = (
        with_lineage(
            parse_events(rebalance_by_size(files), schema_history[-1]), EVENT_ORIGIN
        )
        .withColumns({RUN: F.lit(run_id), SCHEMA_VERSION: F.lit(len(schema_history))})
        .observe("stored", F.count("*").alias("rows"))
    )

    def record_progress(progress: StreamingQueryProgress) -> None:
        metrics = progress.observedMetrics.get("stored")
        durations = progress.durationMs
        started_at = datetime.fromisoformat(progress.timestamp)
        row_count = metrics["rows"] if metrics else 0
        batch = BatchReport(
            run_id,
            progress.batchId,
            started_at,
            row_count,
            durations["triggerExecution"],
            durations["addBatch"],
        )
        log.info(
            "run %s, batch %d, started %s: %d rows in %d ms, %d of them writing", *batch
        )
        report.rows_processed += batch.rows
        report.batches += 1
        report.duration_ms += batch.trigger_ms
        if batch_log:
            batch_log.append(create_local_df(table.spark, [batch], _BATCH_COLUMNS))

    schema_ddls = [version.toDDL() for version in schema_history]
    run_and_monitor(
        table.spark,
        lambda: start_append_stream(events, table, config, schemas=schema_ddls),
        record_progress,
    )
    report.total_rows = table.read().count()
    log.info(
        "%s: %d rows added, %d in all",
        table.name,
        report.rows_processed,
        report.total_rows,
    )
    if batch_log:
        _log_unreported_rows(batch_log, run_id, report.total_rows)
    return report


def get_schema_history(table: Table) -> list[StructType]:
    """Return the schemas used to parse the table's events; ``_schema_version`` is a 1-based index into this list."""
    return [StructType.fromDDL(ddl) for ddl in table.properties().get("schemas", [])]


def summarize_trigger_overhead(batches: DataFrame) -> DataFrame:
    """Summarize a batch log per run: rows processed, running total, and trigger time not spent writing."""
    cumulative_window = Window.orderBy(F.asc_nulls_first("started_at"), "run_id")
    return (
        batches.groupBy("run_id")
        .agg(
            F.min("started_at").alias("started_at"),
            F.sum("rows").alias("rows_processed"),
            F.count("batch_id").alias("batches"),
            *[
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("trigger_ms", "write_ms")
            ],
        )
        .withColumn("total_rows", F.sum("rows_processed").over(cumulative_window))
        .withColumn("overhead_ms", F.col("trigger_ms") - F.col("write_ms"))
    )


def _add_schema_version(
    history: list[StructType], schema: StructType | None
) -> list[StructType]:
    if not history:
        return [schema or EVENT_SCHEMA]
    if schema is None or schema.toNullable() == history[-1].toNullable():
        return history
    if incompatible_fields := [
        field.name
        for field in history[-1].toNullable()
        if field not in schema.toNullable().fields
    ]:
        raise ValueError(
            f"A new declaration may only add fields, but it drops or retypes {incompatible_fields}."
        )
    return [*history, schema]


def _log_unreported_rows(batch_log: Table, run_id: str, total_rows: int) -> None:
    """Backfill a log entry, without timings, for rows written by a run that stopped before reporting its batch."""
    logged_rows = (
        batch_log.read().agg(F.zeroifnull(F.sum("rows"))).first()[0]
        if batch_log.exists()
        else 0
    )
    entries = (
        [(run_id, None, None, total_rows - logged_rows, None, None)]
        if logged_rows < total_rows
        else []
    )
    if entries or not batch_log.exists():
        batch_log.append(create_local_df(batch_log.spark, entries, _BATCH_COLUMNS))
