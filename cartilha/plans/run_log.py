"""Audit table that records the outcome of each stage of each pipeline run."""

import logging
import threading
import time
import uuid
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.functions.numbers import percent
from cartilha.session import run_concurrently
from cartilha.sources.scratch import create_local_df
from cartilha.sources.tables import Table

log = logging.getLogger(__name__)

RUN_LOG = "run_log"

# A stage is a callable that returns a count per table or check.
type Stage = Callable[[], Mapping[str, int]]

_SCHEMA = (
    "run_id string, stage string, status string, started_at timestamp, seconds double, "
    "item string, row_count bigint, error string"
)


class RunLog:
    """Executes and logs the stages of a run. Given an existing run ID, it skips the stages that already succeeded."""

    def __init__(self, table: Table, run_id: str | None = None):
        self.run_id = run_id or uuid.uuid4().hex
        self._table = table
        self._one_writer = threading.Lock()
        self._finished: set[str] = set()
        if run_id and table.exists():
            succeeded = table.read().filter(
                (F.col("run_id") == run_id) & (F.col("status") == "succeeded")
            )
            self._finished = {
                row.stage for row in succeeded.select("stage").distinct().collect()
            }

    def stages(self, **stages: Stage) -> None:
        """Run the named stages concurrently and log each one's counts or failure."""
        run_concurrently(
            self._table.spark,
            [partial(self._run, name, stage) for name, stage in stages.items()],
        )

    def _run(self, name: str, stage: Stage) -> None:
        if name in self._finished:
            log.info("run %s: stage %s is already done", self.run_id, name)
            return
        started_at = datetime.now(UTC)
        timer_start = time.monotonic()

        def log_outcome(
            status: str, counts: Mapping[str, int], error: str | None = None
        ) -> None:
            stage_fields = (
                self.run_id,
                name,
                status,
                started_at,
                round(time.monotonic() - timer_start, 3),
            )
            rows = [
                (*stage_fields, item, count, error)
                for item, count in counts.items() or [(None, None)]
            ]
            with self._one_writer:
                self._table.append(
                    create_local_df(self._table.spark, rows, _SCHEMA).coalesce(1)
                )
            log.info("run %s: stage %s %s %s", self.run_id, name, status, dict(counts))

        try:
            counts = stage()
        except Exception as error:
            log_outcome("failed", {}, f"{type(error).__name__}: {error}")
            raise
        log_outcome("succeeded", counts)


def run_history(log_df: DataFrame) -> DataFrame:
    """The log, newest first, with how each count changed since the run before, so that a shrunken load stands out."""
    previous = F.lag("row_count").over(
        Window.partitionBy("stage", "item").orderBy("started_at")
    )
    changes = log_df.withColumn(
        "change_pct", F.round(percent(F.col("row_count") - previous, previous), 1)
    )
    return changes.orderBy(F.desc("started_at"), "item")
