"""Event-time aggregations of testing activity: hourly, rolling weekly and per session.

Each micro-batch appends partial counts per location and period, which the reports sum at read time. The streams are
therefore stateless, and an event is counted no matter how late or early it arrives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartilha.domain import LITERACY_CUTOFF
from cartilha.functions.nulls import all_not_null, filter_parsed
from cartilha.functions.numbers import percent
from cartilha.functions.times import MICROS_PER_MINUTE
from cartilha.gold.tallies import select_known_locations
from cartilha.operators.joins import join_lookup
from cartilha.silver.students import typed_results
from cartilha.sources.landing import event_time
from cartilha.sources.tables import Table
from cartilha.streaming.deliveries import distinct_events
from cartilha.streaming.runner import MicroBatch, StreamConfig, start_stream

SESSION_PAUSE_MINUTES = 30

_COUNT_COLUMNS = ("event_count", "scored", "literate")


def start_hourly_counts(
    events: DataFrame,
    directory: DataFrame,
    counts: Table,
    config: StreamConfig,
    cutoff: float = LITERACY_CUTOFF,
) -> StreamingQuery:
    """Count events per state (null if unknown) and UTC hour of event time, including duplicates."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        _append_counts(counts, batch_df, "sigla_uf", "1 hour", cutoff, batch)

    enriched = join_lookup(
        _with_valid_event_time(typed_results(events)),
        select_known_locations(directory, "sigla_uf"),
        ["id_municipio"],
    )
    return start_stream(enriched, process_batch, config, fills=[counts])


def hourly_activity(counts: DataFrame) -> DataFrame:
    """Return the totals and mean score per state and hour."""
    return counts.groupBy("sigla_uf", F.col("period_start").alias("hour_start")).agg(
        *_total_aggregates()
    )


def start_daily_counts(
    events: DataFrame,
    directory: DataFrame,
    seen: Table,
    counts: Table,
    config: StreamConfig,
    cutoff: float = LITERACY_CUTOFF,
) -> StreamingQuery:
    """Count scored events per region and UTC day of event time, deduplicating against ``seen``."""
    regions = select_known_locations(directory, "nome_regiao")

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with distinct_events(batch_df, seen, batch) as deduplicated:
            enriched = join_lookup(
                _with_valid_event_time(deduplicated.filter("is_new")),
                regions,
                ["id_municipio"],
                "inner",
            )
            _append_counts(counts, enriched, "nome_regiao", "1 day", cutoff, batch)

    return start_stream(
        typed_results(events).filter(all_not_null("proficiencia")),
        process_batch,
        config,
        fills=[seen, counts],
    )


def rolling_indicator(daily_counts: DataFrame, days: int = 7) -> DataFrame:
    """Return each region's share of distinct events meeting the cutoff, in sliding windows starting each UTC midnight."""
    windows = daily_counts.groupBy(
        "nome_regiao", F.window("period_start", f"{days} days", "1 day")
    ).agg(*_total_aggregates())
    start = F.col("window.start").alias("window_start")
    rate = percent("literate", "event_count").alias("rate")
    return windows.select("nome_regiao", start, "event_count", "literate", rate)


def start_session_slots(
    events: DataFrame,
    seen: Table,
    slots: Table,
    config: StreamConfig,
    cutoff: float = LITERACY_CUTOFF,
    pause_minutes: int = SESSION_PAUSE_MINUTES,
) -> StreamingQuery:
    """Pre-aggregate each municipality's distinct events into tumbling windows (slots) of ``pause_minutes``.

    A session gap cannot fit inside a slot, so :func:`assessment_sessions` needs only these aggregates. Spark's
    ``session_window`` would shuffle all of a municipality's events to a single task, and requires a watermark.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with distinct_events(batch_df, seen, batch) as deduplicated:
            new_events = _with_valid_event_time(deduplicated.filter("is_new"))
            _append_counts(
                slots,
                new_events,
                "id_municipio",
                f"{pause_minutes} minutes",
                cutoff,
                batch,
            )

    return start_stream(
        typed_results(events.filter(all_not_null("id_municipio"))),
        process_batch,
        config,
        fills=[seen, slots],
    )


def assessment_sessions(
    slots: DataFrame, pause_minutes: int = SESSION_PAUSE_MINUTES
) -> DataFrame:
    """Sessionize each municipality's slots, splitting on inactivity gaps longer than ``pause_minutes``.

    ``pause_minutes`` must be at least the slot duration. The window holds one row per slot, regardless of event volume.
    """
    municipality_window = Window.partitionBy("id_municipio").orderBy("period_start")
    gap_micros = F.unix_micros("first_event") - F.unix_micros(
        F.lag("last_event").over(municipality_window)
    )
    time_bounds = F.min("first_event").alias("first_event"), F.max("last_event").alias(
        "last_event"
    )
    return (
        slots.groupBy("id_municipio", "period_start")
        .agg(
            *time_bounds,
            *[F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, "score_sum")],
        )
        .withColumn("after_pause", gap_micros > pause_minutes * MICROS_PER_MINUTE)
        .withColumn("session", F.count_if("after_pause").over(municipality_window))
        .groupBy("id_municipio", "session")
        .agg(*time_bounds, *_total_aggregates())
        .drop("session", "scored")
    )


def _with_valid_event_time(events: DataFrame) -> DataFrame:
    """Add an ``event_time`` column and drop events without a valid one."""
    return filter_parsed(events.withColumn("event_time", event_time()), "event_time")


def _append_counts(
    counts: Table,
    events: DataFrame,
    location_col: str,
    window_duration: str,
    cutoff: float,
    batch: MicroBatch,
) -> None:
    batch_counts = events.groupBy(
        location_col,
        F.window("event_time", window_duration).start.alias("period_start"),
    ).agg(
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count("*").alias("event_count"),
        F.count("proficiencia").alias("scored"),
        F.count_if(F.col("proficiencia") >= cutoff).alias("literate"),
        F.sum("proficiencia").alias("score_sum"),
    )
    batch.append(counts, batch_counts, [location_col, "period_start"])


def _total_aggregates() -> list[Column]:
    mean_score = F.try_divide(F.sum("score_sum"), F.sum("scored")).alias("mean_score")
    return [*[F.sum(name).alias(name) for name in _COUNT_COLUMNS], mean_score]
