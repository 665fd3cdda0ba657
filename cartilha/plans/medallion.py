"""End-to-end medallion pipeline, from source tables and landed files to Gold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cartilha.bronze.ingest import ingest
from cartilha.domain import LEGACY_EVENTS, LANDED_EVENTS, LITERACY_CUTOFF
from cartilha.gold.build import build_gold
from cartilha.plans.run_log import RUN_LOG, RunLog
from cartilha.silver.build import list_event_tables, write_silver_tables
from cartilha.silver.checks import report_checks
from cartilha.silver.indicators import municipality_directory
from cartilha.sources.lake import Lake
from cartilha.sources.manifest import DEFAULT_MANIFEST, Source
from cartilha.streaming.ingest import ingest_events
from cartilha.streaming.runner import StreamConfig

MANIFEST_WITH_EARLIER_EVENTS = (
    *DEFAULT_MANIFEST,
    Source("landing", LEGACY_EVENTS, LEGACY_EVENTS),
)


def run_medallion(
    lake: Lake,
    sources: str,
    landing_stream: DataFrame | None = None,
    manifest: Sequence[Source] = DEFAULT_MANIFEST,
    run_id: str | None = None,
    cutoff: float = LITERACY_CUTOFF,
) -> str:
    """Load Bronze, ingest new files from ``landing_stream``, rebuild and check Silver, and rebuild Gold.

    Every stage is idempotent, so an interrupted run can be restarted. Reusing its ``run_id`` also skips the
    stages that already succeeded. Returns the run ID recorded in ``ops.run_log``.
    """
    run_log = RunLog(lake.ops[RUN_LOG], run_id)

    def read_bronze(name: str) -> DataFrame:
        return lake.bronze[name].read()

    def load_sources() -> dict[str, int]:
        return _collect_counts(
            ingest(manifest, sources, lake.bronze), "table_name", "row_count"
        )

    def load_events() -> dict[str, int]:
        if landing_stream is None:
            return {}
        stream_config = StreamConfig(lake.checkpoint(LANDED_EVENTS))
        report = ingest_events(
            landing_stream, lake.bronze[LANDED_EVENTS], stream_config, run_log.run_id
        )
        return {LANDED_EVENTS: report.rows_processed}

    def rebuild_silver() -> dict[str, int]:
        report = write_silver_tables(
            read_bronze, lake.silver, list_event_tables(lake.bronze), cutoff
        )
        return _collect_counts(report, "table_name", "silver_rows")

    def run_checks() -> dict[str, int]:
        return _collect_counts(
            report_checks(lake.silver, read_bronze("diretorio_municipio")),
            "check_name",
            "violations",
        )

    def rebuild_gold() -> dict[str, int]:
        return build_gold(
            lake.silver,
            lake.gold,
            municipality_directory(read_bronze("diretorio_municipio")),
        )

    run_log.stages(bronze=load_sources, events=load_events)
    run_log.stages(silver=rebuild_silver)
    run_log.stages(checks=run_checks, gold=rebuild_gold)
    return run_log.run_id


def _collect_counts(report: DataFrame, name: str, count: str) -> dict[str, int]:
    """Collect the ``name`` and ``count`` columns of a report (one row per table or check) into a dict."""
    return dict(report.select(name, count).collect())
