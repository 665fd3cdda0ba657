"""Deduplicate redelivered events and track delivery delays."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartilha.functions.nulls import all_not_null
from cartilha.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    period_number,
    utc_date,
)
from cartilha.operators.joins import join_null_safe, prefilter_by_keys
from cartilha.operators.reshape import union_aligned
from cartilha.silver.students import typed_results
from cartilha.sources.landing import EVENT_FIELDS, event_time
from cartilha.sources.scratch import cached
from cartilha.sources.tables import Table
from cartilha.streaming.runner import BATCH, MicroBatch, StreamConfig, start_stream

# Partition column of the deduplication tables: the test's day or week number modulo _SLOTS. Producers set the
# event times, so the modulo keeps a faulty clock from creating an unbounded number of partitions.
SLOT = "_slot"
_SLOTS = 512

_DELAY_COUNT_COLUMNS = ("event_count", "early", "on_time", "late")
_DELIVERY_COLUMNS = (*EVENT_FIELDS, "deliveries", "first_received")


def period_to_slot(period: Column) -> Column:
    return F.pmod(F.zeroifnull(period), _SLOTS).cast("int").alias(SLOT)


def build_slot_filter(rows: DataFrame) -> Column:
    """Build a partition-pruning predicate for the slots present in ``rows``."""
    return F.col(SLOT).isin(
        [slot for (slot,) in rows.select(SLOT).distinct().collect()]
    )


@contextmanager
def distinct_events(
    rows: DataFrame, seen: Table, batch: MicroBatch
) -> Iterator[DataFrame]:
    """Yield the batch's deduplicated events with ``deliveries``, ``first_received`` and ``is_new`` columns.

    ``seen`` has one row per event; new events are appended when the ``with`` block exits. Duplicates are therefore
    detected however late they arrive, the stream is stateless, and a batch reads only its own events' day partitions.
    """
    deduplicated = (
        rows.groupBy(*EVENT_FIELDS)
        .agg(
            F.count("*").alias("deliveries"),
            F.min("recebido_em").alias("first_received"),
        )
        .select("*", period_to_slot(period_number(event_time(), MICROS_PER_DAY)))
    )
    with cached(deduplicated):
        flagged = deduplicated.withColumn("is_new", F.lit(True))
        if seen.exists():
            previous_events = seen.read().filter(
                build_slot_filter(deduplicated) & (F.col(BATCH) < batch.number)
            )
            candidates = prefilter_by_keys(
                previous_events, deduplicated, EVENT_FIELDS
            ).select(*EVENT_FIELDS, BATCH)
            joined = join_null_safe(deduplicated, candidates, EVENT_FIELDS, "left")
            flagged = joined.withColumn("is_new", F.col(BATCH).isNull()).drop(BATCH)
        with cached(flagged):
            yield flagged
            batch.append(
                seen,
                flagged.filter("is_new").drop("is_new").hint("rebalance", SLOT),
                EVENT_FIELDS,
                [SLOT],
            )


def start_event_dedup(
    events: DataFrame, distinct: Table, duplicates: Table, config: StreamConfig
) -> StreamingQuery:
    """Deduplicate student events into ``distinct``, and count redeliveries from later batches in ``duplicates``.

    A retest differs in at least one field, so it is kept.
    """

    def process_batch(rows: DataFrame, batch: MicroBatch) -> None:
        with distinct_events(rows, distinct, batch) as deduplicated:
            batch.append(
                duplicates,
                deduplicated.filter("NOT is_new").select(*_DELIVERY_COLUMNS),
                EVENT_FIELDS,
            )

    return start_stream(
        typed_results(events.filter(all_not_null("id_aluno"))),
        process_batch,
        config,
        fills=[distinct, duplicates],
    )


def count_deliveries_per_event(distinct: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return each event with its total number of ``deliveries`` and its first arrival time."""
    grouped = union_aligned([distinct, duplicates]).groupBy(*EVENT_FIELDS)
    return grouped.agg(
        F.sum("deliveries").alias("deliveries"),
        F.min("first_received").alias("first_received"),
    )


def start_delay_tracking(
    events: DataFrame,
    counts: Table,
    late_rows: Table,
    config: StreamConfig,
    allowed_hours: float = 24,
) -> StreamingQuery:
    """Write rows arriving more than ``allowed_hours`` after their test to ``late_rows``, and count delays per test day.

    Each batch appends partial counts, so the job is stateless; :func:`summarize_daily_delays` sums them.
    """
    delay = F.col("delay_seconds")
    allowed_seconds = allowed_hours * 3600
    events_with_delay = events.withColumn("event_time", event_time()).withColumn(
        "delay_seconds",
        (F.unix_micros("recebido_em") - F.unix_micros("event_time"))
        / MICROS_PER_SECOND,
    )

    def process_batch(rows: DataFrame, batch: MicroBatch) -> None:
        with cached(rows):
            daily_counts = rows.groupBy(utc_date("event_time").alias("event_day")).agg(
                F.count("*").alias("event_count"),
                F.count_if(delay < 0).alias("early"),
                F.count_if(delay.between(0, allowed_seconds)).alias("on_time"),
                F.count_if(delay > allowed_seconds).alias("late"),
                F.max(delay).alias("max_delay_seconds"),
            )
            batch.append(late_rows, rows.filter(delay > allowed_seconds))
            batch.append(counts, daily_counts, ["event_day"])

    return start_stream(
        events_with_delay, process_batch, config, fills=[counts, late_rows]
    )


def summarize_daily_delays(counts: DataFrame) -> DataFrame:
    """Return the early, on-time and late row counts per test day (null for rows without a valid event time)."""
    return counts.groupBy("event_day").agg(
        *[F.sum(name).alias(name) for name in _DELAY_COUNT_COLUMNS],
        F.max("max_delay_seconds").alias("max_delay_seconds")
    )
