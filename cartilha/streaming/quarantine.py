"""Quarantine invalid files and replay their corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartilha.operators.dedup import RowOrdering, deduplicate
from cartilha.operators.merge import merge_changes
from cartilha.operators.reshape import union_aligned
from cartilha.sources.landing import EVENT_FIELDS, rebalance_by_size, validate_events
from cartilha.sources.scratch import cached
from cartilha.sources.tables import Table
from cartilha.streaming.checkpoint import Checkpoint
from cartilha.streaming.runner import (
    MicroBatch,
    StreamConfig,
    start_append_stream,
    start_stream,
)

# Column holding the ID of the correction an accepted event came from; null if the original file was valid.
CORRECTION = "id_correcao"

_EARLIEST_CORRECTION = RowOrdering(lowest=("recebido_em", CORRECTION))
_EVENT_COLUMNS = ("arquivo", *EVENT_FIELDS, "recebido_em")


def start_quarantine(
    files: DataFrame,
    accepted: Table,
    quarantine: Table,
    config: StreamConfig,
    bundled: bool = True,
) -> StreamingQuery:
    """Append valid, typed events to ``accepted``, and invalid files with their raw content and status to ``quarantine``.

    Unless files are ``bundled``, zero-byte files produce no rows in the stream. They are detected from the
    checkpoint's file list for the batch and quarantined as empty.
    """
    checkpoint = Checkpoint(files.sparkSession, config.checkpoint)
    is_accepted = F.col("status") == "accepted"
    null_correction_id = F.lit(None).cast("bigint").alias(CORRECTION)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        content_if_invalid = F.when(~is_accepted, F.col("conteudo"))
        with cached(
            validate_events(rebalance_by_size(batch_df)).withColumn(
                "conteudo", content_if_invalid
            )
        ) as validated:
            invalid = validated.filter(~is_accepted)
            if not bundled:
                empty_files = checkpoint.files_taken(batch.number, batch.number).join(
                    validated, "arquivo", "left_anti"
                )
                invalid = union_aligned(
                    [
                        invalid,
                        empty_files.withColumns(
                            {"conteudo": F.lit(""), "status": F.lit("empty")}
                        ),
                    ]
                )
            batch.append(
                accepted,
                validated.filter(is_accepted).select(
                    *_EVENT_COLUMNS, null_correction_id
                ),
                ["arquivo"],
            )
            batch.append(
                quarantine,
                invalid.select(*files.columns, "status", "field_name"),
                ["arquivo"],
            )

    return start_stream(files, process_batch, config, fills=[accepted, quarantine])


def start_correction_ingest(
    corrections: DataFrame, corrections_table: Table, config: StreamConfig
) -> StreamingQuery:
    """Validate corrections like landed files, and append each to ``corrections_table`` with its fields and status."""
    return start_append_stream(
        validate_events(rebalance_by_size(corrections)), corrections_table, config
    )


def replay_corrections(
    corrections_table: Table, accepted: Table, quarantine: Table
) -> None:
    """Upsert the earliest valid correction of each quarantined file into ``accepted``.

    The quarantine retains the original content. A correction may arrive before its file, and a late-arriving
    correction with an earlier timestamp replaces the one already replayed. This operation is idempotent.
    """
    valid = (
        corrections_table.read()
        .filter("status = 'accepted'")
        .select(*_EVENT_COLUMNS, CORRECTION)
    )
    earliest = deduplicate(valid, ["arquivo"], _EARLIEST_CORRECTION).join(
        quarantine.read(), "arquivo", "left_semi"
    )
    replayed = accepted.read().filter(F.col(CORRECTION).isNotNull())
    merge_changes(
        accepted,
        earliest.join(replayed, CORRECTION, "left_anti"),
        ["arquivo"],
        _EARLIEST_CORRECTION,
    )


def get_file_outcomes(accepted: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return each file's status (``accepted``, ``replayed`` or ``quarantined``), event, and number of event ``copies``."""
    event = F.col("event")
    status = (
        F.when(event.isNull(), "quarantined")
        .when(event[CORRECTION].isNull(), "accepted")
        .otherwise("replayed")
    )
    events = accepted.select(
        "arquivo", F.struct(CORRECTION, *EVENT_FIELDS).alias("event")
    )
    return (
        union_aligned([events, quarantine.select("arquivo")])
        .groupBy("arquivo")
        .agg(F.max(event).alias("event"), F.count(event).alias("copies"))
        .select("arquivo", status.alias("status"), "event.*", "copies")
    )
