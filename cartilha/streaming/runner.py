"""Helpers for starting streaming queries that write to tables and monitoring their progress."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from queue import Empty, SimpleQueue
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress

from cartilha.operators.joins import join_null_safe
from cartilha.sources.tables import SINCE, Table
from cartilha.streaming.checkpoint import Checkpoint

CONTINUOUS_INTERVAL = "10 seconds"

# Column added to tables appended to via foreachBatch. Holds the ID of the micro-batch that wrote the row.
BATCH = "_batch"

# Defaults only: values already set on the session take precedence.
_STREAM_SETTINGS = {
    # State grows with the number of students, so keep it on disk instead of on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # This check only matters for chained stateful operators with a watermark, and no stream here uses one.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
    # Event parsing is expensive per byte, so even small batches benefit from multiple tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}
_STREAM_START_LOCK = threading.Lock()


class StreamConfig(NamedTuple):
    """Checkpoint location and trigger mode: run continuously, or stop after processing all available data."""

    checkpoint: str
    continuous: bool = False


class MicroBatch(NamedTuple):
    """Micro-batch metadata. ``is_repeat`` marks a replay of a batch that a previous run started but never committed."""

    number: int
    is_repeat: bool

    def append(
        self,
        table: Table,
        rows: DataFrame,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append the batch idempotently. The table is only read on replay, to skip rows already written.

        If a unique ``key`` is given, rows are matched on it, which tolerates floating-point differences in sums.
        """
        if self.is_repeat and table.exists():
            existing_df = (
                table.read().filter(F.col(BATCH) == self.number).select(rows.columns)
            )
            rows = (
                join_null_safe(rows, existing_df.select(*key), key, "left_anti")
                if key
                else rows.exceptAll(existing_df)
            )
        table.append(
            rows.withColumn(BATCH, F.lit(self.number).cast("bigint")), partition_by
        )


def start_append_stream(
    rows: DataFrame, table: Table, config: StreamConfig, **properties
) -> StreamingQuery:
    """Append a stream to a table with exactly-once semantics, using Spark's built-in file sink.

    Creates the table if it does not exist, sets its ``properties``, and adds any new columns from the stream's schema.
    """
    Checkpoint(table.spark, config.checkpoint).require_paired(table)
    sink = table.prepare_stream(rows.schema, **properties)
    writer = _build_stream_writer(rows.select("*", sink.since), config)
    with _apply_stream_settings(table.spark):
        return writer.toTable(sink.table, sink.file_format, "append", [SINCE])


def start_stream(
    rows: DataFrame,
    write_batch: Callable[[DataFrame, MicroBatch], object],
    config: StreamConfig,
    fills: Sequence[Table] = (),
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` for each micro-batch. The last batch may be replayed on restart.

    ``fills`` lists the tables written only by this stream; they are validated against the checkpoint first.
    """
    checkpoint = Checkpoint(rows.sparkSession, config.checkpoint)
    for table in fills:
        checkpoint.require_paired(table)
    last_started_id = checkpoint.last_begun()
    writer = _build_stream_writer(rows, config).outputMode(output_mode)
    with _apply_stream_settings(rows.sparkSession):
        return writer.foreachBatch(
            lambda df, batch_id: write_batch(
                df, MicroBatch(batch_id, batch_id <= last_started_id)
            )
        ).start()


def run_and_monitor(
    spark: SparkSession,
    start: Callable[[], StreamingQuery],
    on_batch: Callable[[StreamingQueryProgress], None],
) -> None:
    """Start a query and await termination, calling ``on_batch`` with the progress of each completed batch.

    Uses a listener because the query's ``recentProgress`` only retains the last 100 updates.
    """
    listener = _ProgressListener()
    spark.streams.addListener(listener)
    try:
        query = start()
        try:
            for progress in listener.of(query):
                if "addBatch" in progress.durationMs:
                    on_batch(progress)
            query.awaitTermination()
        finally:
            query.stop()
    finally:
        spark.streams.removeListener(listener)


class _ProgressListener(StreamingQueryListener):
    """Queues ``(run_id, progress)`` for each update from any query, and ``(run_id, None)`` on termination."""

    def __init__(self):
        self._received = SimpleQueue()

    def of(self, query: StreamingQuery) -> Iterator[StreamingQueryProgress]:
        """Yield progress updates for ``query`` until it terminates."""
        while True:
            try:
                run_id, progress = self._received.get(timeout=60)
            except Empty:
                if query.isActive:
                    continue
                return
            if run_id == query.runId:
                if progress is None:
                    return
                yield progress

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self._received.put((str(event.progress.runId), event.progress))

    def onQueryTerminated(self, event) -> None:
        self._received.put((str(event.runId), None))


def _build_stream_writer(rows: DataFrame, config: StreamConfig) -> DataStreamWriter:
    trigger = (
        {"processingTime": CONTINUOUS_INTERVAL}
        if config.continuous
        else {"availableNow": True}
    )
    return rows.writeStream.option("checkpointLocation", config.checkpoint).trigger(
        **trigger
    )


@contextmanager
def _apply_stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a query can copy them at startup."""
    with _STREAM_START_LOCK:
        unset_keys = [
            name for name in _STREAM_SETTINGS if spark.conf.get(name, None) is None
        ]
        for name in unset_keys:
            spark.conf.set(name, _STREAM_SETTINGS[name])
        try:
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)
