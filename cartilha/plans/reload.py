"""Reload only the student data from a new snapshot and the event stream, then rebuild the indicator."""

from pyspark.sql import DataFrame

from cartilha.bronze.ingest import load_table, with_lineage
from cartilha.domain import LEGACY_EVENTS, LITERACY_CUTOFF
from cartilha.gold.build import INDICATOR, write_indicator
from cartilha.plans.run_log import RUN_LOG, RunLog
from cartilha.silver.build import REJECTS, list_event_tables, write_students_and_rejects
from cartilha.silver.indicators import municipality_directory
from cartilha.sources.lake import Lake
from cartilha.streaming.runner import StreamConfig, start_append_stream


def reload_students(
    lake: Lake,
    snapshot: DataFrame,
    events: DataFrame,
    raw_directory: DataFrame,
    cutoff: float = LITERACY_CUTOFF,
) -> None:
    """Overwrite the Bronze students with ``snapshot``, ingest the ``events`` stream, and rebuild from both.

    Handles both initial and subsequent loads. Previously ingested events stay in Bronze and are not ingested
    again. The resulting Silver students, rejects and indicator match a build from scratch.
    """
    run_log = RunLog(lake.ops[RUN_LOG])
    history = lake.bronze["alunos"]
    event_table = lake.bronze[LEGACY_EVENTS]

    def load_snapshot() -> dict[str, int]:
        return {"alunos": load_table(snapshot, "avaliacao.alunos", history).row_count}

    def load_events() -> dict[str, int]:
        enriched = with_lineage(events, f"landing.{LEGACY_EVENTS}")
        start_append_stream(
            enriched, event_table, StreamConfig(lake.checkpoint(LEGACY_EVENTS))
        ).awaitTermination()
        return {LEGACY_EVENTS: event_table.read().count()}

    def rebuild_silver() -> dict[str, int]:
        event_dfs = [
            lake.bronze[name].read() for name in list_event_tables(lake.bronze)
        ]
        valid_count, rejected_count = write_students_and_rejects(
            lake.silver, history.read(), event_dfs, cutoff
        )
        return {"alunos": valid_count, REJECTS: rejected_count}

    def rebuild_indicator() -> dict[str, int]:
        students = lake.silver["alunos"].read()
        directory = municipality_directory(raw_directory)
        return {INDICATOR: write_indicator(students, directory, lake.gold[INDICATOR])}

    run_log.stages(bronze=load_snapshot, events=load_events)
    run_log.stages(silver=rebuild_silver)
    run_log.stages(gold=rebuild_indicator)


def summarize_reload(lake: Lake) -> DataFrame:
    """Return counts per municipality and year before and after the last run, plus the current ``from_stream`` count."""
    keys = ["id_municipio", "ano"]
    indicator = lake.gold[INDICATOR]

    def select_counts(df: DataFrame, suffix: str) -> DataFrame:
        return df.selectExpr(
            *keys,
            *[
                f"{name} AS {name}_{suffix}"
                for name in ("sigla_uf", "students", "literate")
            ],
        )

    stream_counts = (
        lake.silver["alunos"].read().filter("origin = 'stream'").groupBy(keys).count()
    )
    count_cols = [
        "students_before",
        "literate_before",
        "students_after",
        "literate_after",
        "from_stream",
    ]
    return (
        select_counts(indicator.read_version(-2), "before")
        .join(select_counts(indicator.read(), "after"), keys, "full")
        .join(stream_counts.withColumnRenamed("count", "from_stream"), keys, "left")
        .selectExpr(
            *keys, "coalesce(sigla_uf_after, sigla_uf_before) AS sigla_uf", *count_cols
        )
        .fillna(0, count_cols)
    )
