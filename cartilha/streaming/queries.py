"""Streaming job entry points. Each processes new data, updates its output tables and returns their contents.

``data`` is a folder of source tables, or a lake with a landing folder; see ``cartilha.workspace``.
``options`` are passed to the function that starts the stream.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import LANDED_EVENTS, STUDENT_KEY
from cartilha.operators.reshape import union_aligned
from cartilha.silver.student_table import get_upsert_outcomes
from cartilha.silver.students import LITERATE
from cartilha.sources.landing import EVENT_FIELDS
from cartilha.sources.tables import Table
from cartilha.streaming import activity, deliveries, ingest, live, quarantine, retests
from cartilha.workspace import Data, Workspace, get_workspace


def event_ingest(spark: SparkSession, data: Data) -> DataFrame:
    """Ingest landed files using the declared schema and return the Bronze events."""
    workspace = get_workspace(spark, data)
    table = workspace.lake.bronze[LANDED_EVENTS]
    ingest.ingest_events(
        workspace.landed_files(streaming=True), table, workspace.schedule(LANDED_EVENTS)
    )
    return table.read().select("arquivo", *EVENT_FIELDS)


def event_quarantine(spark: SparkSession, data: Data) -> DataFrame:
    """Validate landed files and return each file's validation status."""
    accepted, quarantined = _validate_landed_files(get_workspace(spark, data))
    valid = (
        accepted.read()
        .filter(F.col(quarantine.CORRECTION).isNull())
        .withColumn("status", F.lit("accepted"))
    )
    return union_aligned([quarantined.read(), valid]).select(
        "arquivo", "status", "field_name"
    )


def quarantine_replay(spark: SparkSession, data: Data) -> DataFrame:
    """Validate landed files, replay corrections for quarantined ones, and return each file's outcome."""
    workspace = get_workspace(spark, data)
    if workspace.continuous:
        raise ValueError(
            "The replay follows the validation of the landed files, so it cannot run continuously."
        )
    corrections = workspace.corrections()
    corrections_table = workspace.lake.silver["eventos_corrections"]
    accepted, quarantined = _validate_landed_files(workspace)
    quarantine.start_correction_ingest(
        corrections, corrections_table, workspace.schedule("corrections")
    ).awaitTermination()
    quarantine.replay_corrections(corrections_table, accepted, quarantined)
    return quarantine.get_file_outcomes(accepted.read(), quarantined.read())


def event_dedup(spark: SparkSession, data: Data) -> DataFrame:
    """Return the deduplicated events with their delivery counts."""
    workspace = get_workspace(spark, data)
    events = workspace.events(streaming=True)
    config = workspace.schedule("event_dedup")
    distinct = workspace.lake.silver["eventos_distinct"]
    duplicates = workspace.lake.silver["eventos_repeated"]
    deliveries.start_event_dedup(
        events, distinct, duplicates, config
    ).awaitTermination()
    return deliveries.count_deliveries_per_event(distinct.read(), duplicates.read())


def late_events(spark: SparkSession, data: Data, **options) -> DataFrame:
    """Return the early, on-time and late event counts per test day."""
    workspace = get_workspace(spark, data)
    events = workspace.events(streaming=True)
    config = workspace.schedule("late_events")
    counts = workspace.lake.ops["event_delays"]
    late_rows = workspace.lake.silver["eventos_late"]
    deliveries.start_delay_tracking(
        events, counts, late_rows, config, **options
    ).awaitTermination()
    return deliveries.summarize_daily_delays(counts.read())


def hourly_activity(spark: SparkSession, data: Data) -> DataFrame:
    """Return the event counts and mean score per state and hour."""
    workspace = get_workspace(spark, data)
    events = workspace.events(streaming=True)
    config = workspace.schedule("hourly_activity")
    counts = workspace.lake.gold["hourly_counts"]
    activity.start_hourly_counts(
        events, workspace.directory(), counts, config, workspace.cutoff
    ).awaitTermination()
    return activity.hourly_activity(counts.read())


def rolling_indicator(spark: SparkSession, data: Data, days: int = 7) -> DataFrame:
    """Return each region's share of scores meeting the cutoff over sliding windows of ``days`` days."""
    workspace = get_workspace(spark, data)
    events = workspace.events(streaming=True)
    config = workspace.schedule("rolling_indicator")
    seen = workspace.lake.silver["daily_counts_events"]
    counts = workspace.lake.gold["daily_counts"]
    activity.start_daily_counts(
        events, workspace.directory(), seen, counts, config, workspace.cutoff
    ).awaitTermination()
    return activity.rolling_indicator(counts.read(), days)


def assessment_sessions(
    spark: SparkSession, data: Data, pause_minutes: int = activity.SESSION_PAUSE_MINUTES
) -> DataFrame:
    """Return each municipality's testing sessions."""
    workspace = get_workspace(spark, data)
    events = workspace.events(streaming=True)
    config = workspace.schedule("assessment_sessions")
    seen = workspace.lake.silver["session_events"]
    slots = workspace.lake.silver["session_slots"]
    activity.start_session_slots(
        events, seen, slots, config, workspace.cutoff, pause_minutes
    ).awaitTermination()
    return activity.assessment_sessions(slots.read(), pause_minutes)


def retest_pairs(spark: SparkSession, data: Data, **options) -> DataFrame:
    """Return pairs of a student's tests taken within a week of each other, with the change in literacy status."""
    workspace = get_workspace(spark, data)
    events = workspace.events(streaming=True)
    config = workspace.schedule("retest_pairs")
    tests = workspace.lake.silver["distinct_tests"]
    pairs = workspace.lake.gold["retest_pairs"]
    retests.start_retest_matching(
        events, tests, pairs, config, workspace.cutoff, **options
    ).awaitTermination()
    return pairs.read().select(
        *STUDENT_KEY,
        "first_time",
        "first_score",
        "second_time",
        "second_score",
        "verdict"
    )


def live_indicator(spark: SparkSession, data: Data) -> DataFrame:
    """Return each state's literacy indicator, computed from the streamed students."""
    workspace = get_workspace(spark, data)
    events = workspace.events(streaming=True)
    config = workspace.schedule("live_indicator")
    table = workspace.lake.gold["live_indicator"]
    live.start_live_indicator(
        events, workspace.directory(), table, config, workspace.cutoff
    ).awaitTermination()
    return table.read()


def target_alerts(spark: SparkSession, data: Data, **options) -> DataFrame:
    """Return the municipal networks whose literacy rate among streamed students is below target."""
    workspace = get_workspace(spark, data)
    events = workspace.events(streaming=True)
    targets = workspace.targets("municipio")
    config = workspace.schedule("target_alerts")
    networks = workspace.lake.gold["live_networks"]
    alerts = workspace.lake.gold["target_alerts"]
    live.start_target_alerts(
        events, targets, networks, alerts, config, workspace.cutoff, **options
    ).awaitTermination()
    return alerts.read()


def student_upserts(spark: SparkSession, data: Data) -> DataFrame:
    """Upsert streamed events into the student table and return the merge outcome for each student in the stream."""
    workspace = get_workspace(spark, data)
    events = workspace.events(streaming=True)
    config = workspace.schedule("student_upserts")
    table = workspace.student_table()
    live.start_student_upserts(events, table, config).awaitTermination()
    return get_upsert_outcomes(table, workspace.events(streaming=False)).select(
        *STUDENT_KEY,
        "id_municipio",
        "rede",
        "proficiencia",
        "peso_aluno",
        LITERATE,
        "merge_action"
    )


def _validate_landed_files(workspace: Workspace) -> tuple[Table, Table]:
    """Validate landed files and return the accepted and quarantine tables."""
    files = workspace.landed_files(streaming=True)
    config = workspace.schedule("event_quarantine")
    accepted = workspace.lake.silver["eventos_accepted"]
    quarantined = workspace.lake.silver["eventos_quarantine"]
    quarantine.start_quarantine(
        files, accepted, quarantined, config, workspace.lands_bundled
    ).awaitTermination()
    return accepted, quarantined
