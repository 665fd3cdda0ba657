"""Incrementally maintain tables derived from each student's best result as events arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartilha.domain import LITERACY_CUTOFF
from cartilha.functions.nulls import all_not_null
from cartilha.gold.tallies import (
    roll_up,
    select_known_locations,
    mean_score,
    aggregate_net_changes,
    rate,
)
from cartilha.gold.targets import TARGET_KEY
from cartilha.operators.merge import DELETE, merge_changes
from cartilha.silver.student_table import get_last_rebuild, upsert_events
from cartilha.silver.targets import get_effective_targets
from cartilha.sources.scratch import cached, materialize
from cartilha.sources.tables import Table
from cartilha.streaming.best_results import stream_best_result_changes
from cartilha.streaming.runner import MicroBatch, StreamConfig, start_stream


def start_student_upserts(
    events: DataFrame, students: Table, config: StreamConfig
) -> StreamingQuery:
    """Upsert each micro-batch of events into the Silver student table.

    Each rebuild of the table gets its own checkpoint. A rebuild may be missing previously merged events, so the
    stream then reprocesses from the first event.
    """
    rebuild_config = config._replace(
        checkpoint=f"{config.checkpoint}/{get_last_rebuild(students)}"
    )
    return start_stream(
        events, lambda batch_df, _: upsert_events(students, batch_df), rebuild_config
    )


def start_live_indicator(
    events: DataFrame,
    directory: DataFrame,
    indicator: Table,
    config: StreamConfig,
    cutoff: float = LITERACY_CUTOFF,
) -> StreamingQuery:
    """Maintain the literacy indicator per state (null if unknown) and year, counting each streamed student once.

    Running totals are kept per municipality, so they stay correct if the directory reassigns one to another state.
    """

    def process_batch(municipality_totals: DataFrame, _: MicroBatch) -> None:
        enriched = municipality_totals.join(
            select_known_locations(directory, "sigla_uf"), "id_municipio", "left"
        )
        state_totals = roll_up(enriched, "sigla_uf", "ano").filter("students > 0")
        indicator.overwrite(
            state_totals.select(
                "sigla_uf", "ano", "students", "literate", rate(), mean_score()
            ).coalesce(1)
        )

    totals = aggregate_net_changes(
        stream_best_result_changes(events, cutoff), "id_municipio", "ano"
    )
    return start_stream(
        totals, process_batch, config, fills=[indicator], output_mode="complete"
    )


def start_target_alerts(
    events: DataFrame,
    targets: DataFrame,
    networks: Table,
    alerts: Table,
    config: StreamConfig,
    cutoff: float = LITERACY_CUTOFF,
    min_students: int = 10,
) -> StreamingQuery:
    """Maintain ``alerts`` for municipal networks that are below target with at least ``min_students`` streamed students.

    ``networks`` holds each network's running totals. Targets are resolved once, and all networks are checked
    against them at startup. Each batch then re-evaluates only the networks it changed.
    """
    effective_targets = materialize(get_effective_targets(targets, "municipio"))
    should_alert = (
        (F.col("students") >= min_students) & (F.col("rate") < F.col("target"))
    ).eqNullSafe(True)

    def compare_to_targets(totals: DataFrame) -> DataFrame:
        rates = totals.join(effective_targets, TARGET_KEY).select(
            *TARGET_KEY, "target", "students", rate()
        )
        return rates.withColumn("shortfall", F.col("target") - F.col("rate"))

    def process_batch(updated_totals: DataFrame, batch: MicroBatch) -> None:
        with cached(updated_totals):
            merge_changes(networks, updated_totals, TARGET_KEY, sequence=batch.number)
            merge_changes(
                alerts,
                compare_to_targets(updated_totals).withColumn(DELETE, ~should_alert),
                TARGET_KEY,
                sequence=batch.number,
            )

    if networks.exists():
        alerts.overwrite(compare_to_targets(networks.read()).filter(should_alert))
    changes = (
        stream_best_result_changes(events, cutoff)
        .withColumnRenamed("ano", "ano_meta")
        .filter(all_not_null(*TARGET_KEY))
    )
    return start_stream(
        aggregate_net_changes(changes, *TARGET_KEY),
        process_batch,
        config,
        [networks, alerts],
        output_mode="update",
    )
