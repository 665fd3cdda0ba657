"""Write and maintain the Silver students table.

The table is partitioned by year, so a backfill overwrites a single partition. Upserts are merge-on-read: new results
are appended without rewriting any files, and the table's view selects the best result for each student and year.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.domain import LITERACY_CUTOFF, STUDENT_KEY
from cartilha.operators.joins import KeyFilter, build_key_filter
from cartilha.operators.merge import merge_changes
from cartilha.operators.reshape import union_aligned
from cartilha.session import run_concurrently, set_default_conf
from cartilha.silver.students import (
    BEST_RESULT,
    LITERATE,
    clean_students,
    clean_wide_students,
    build_duplicate_student_filter,
    filter_valid_results,
)
from cartilha.sources.files import generate_timestamped_name
from cartilha.sources.tables import BUILT, Table

log = logging.getLogger(__name__)

_KEY = list(STUDENT_KEY)

# With one concurrent file writer per year partition, tasks can skip the sort before writing.
_OPEN_YEARS = 8


class RowCounts(NamedTuple):
    """Input and output row counts of a Silver table."""

    rows_before: int
    rows_after: int

    @property
    def rows_discarded(self) -> int:
        return self.rows_before - self.rows_after


def write_students(
    results: DataFrame,
    table: Table,
    cutoff: float = LITERACY_CUTOFF,
    with_events: bool = False,
    repeated: KeyFilter | None = None,
) -> RowCounts:
    """Overwrite the table with the cleaned ``results`` and return the row counts before and after cleaning.

    ``cutoff`` and ``with_events`` (whether the results include streaming events) are saved as table properties.
    Pass an existing duplicate key filter for these results as ``repeated`` to avoid recomputing it.
    """
    set_default_conf(
        table.spark, "spark.sql.maxConcurrentOutputFileWriters", _OPEN_YEARS
    )
    students = clean_wide_students(
        results, repeated or build_duplicate_student_filter(results), cutoff
    )
    properties = {"cutoff": cutoff, "with_events": with_events}
    row_counts = RowCounts(
        *run_concurrently(
            table.spark,
            [results.count, lambda: table.overwrite(students, ["ano"], properties)],
        )
    )
    log.info(
        "%s: %d rows before, %d after, %d discarded",
        table.name,
        *row_counts,
        row_counts.rows_discarded,
    )
    return row_counts


def backfill_year(table: Table, results: DataFrame, year: int) -> None:
    """Rebuild one year's partition from batch and streaming ``results``. Other partitions are not read or written."""
    years = sorted({*table.properties().get("backfilled_years", []), year})
    students = _conform_to_table(table, results.filter(F.col("ano") == year))
    table.replace_partitions(
        students,
        [str(year)],
        {"backfilled": generate_timestamped_name(), "backfilled_years": years},
    )


def get_last_rebuild(table: Table) -> str:
    """Return the timestamped identifier of the most recent full build or year backfill."""
    properties = table.properties()
    return properties.get("backfilled", properties[BUILT])


def upsert_events(table: Table, events: DataFrame) -> None:
    """Idempotently upsert streaming events into the table, keeping the best result per student and year.

    No existing rows are read, and at most one row is written per student key in ``events``.
    """
    table.alter(upserted=True)
    merge_changes(
        table,
        _conform_to_table(table, events.withColumn("origin", F.lit("stream"))),
        _KEY,
        BEST_RESULT,
    )


def filter_unmerged_events(table: Table, events: DataFrame) -> DataFrame:
    """Drop events for students whose best event has already been upserted since the table was last written."""
    if (upserted := table.read_added()) is None:
        return events
    result_struct = F.struct(*_KEY, *BEST_RESULT.highest, "id_municipio", "rede").alias(
        "_result"
    )
    best_results = _conform_to_table(table, events).select("*", result_struct)
    return best_results.join(
        upserted.select(result_struct), "_result", "left_anti"
    ).drop("_result")


def has_processed_events(table: Table) -> bool:
    """Return whether a build, upsert or backfill processed ingested events, even if none of them were retained."""
    return any(
        map(table.properties().get, ("with_events", "upserted", "backfilled_years"))
    )


def filter_processed_events(table: Table, events: DataFrame) -> DataFrame:
    """Return the ingested events that were processed by a build, upsert or backfill of the table."""
    properties = table.properties()
    if properties.get("with_events") or properties.get("upserted"):
        return events
    return events.filter(F.col("ano").isin(properties.get("backfilled_years", [])))


def get_upsert_outcomes(table: Table, events: DataFrame) -> DataFrame:
    """Return the current row of each student with a valid event, and its ``merge_action`` since the last full write.

    Other students are filtered out before stored rows are merged with upserted rows, to avoid shuffling them.
    """
    stored = table.read_stored()
    key_filter = build_key_filter(events, _KEY, stored)
    current = table.read_over(key_filter.possible(stored))
    baseline = key_filter.possible(table.read_version(-1))
    result_struct = F.struct([name for name in current.columns if name not in _KEY])
    before = F.col("_before")
    action = (
        F.when(before.isNull(), "inserted")
        .when(before == result_struct, "unchanged")
        .otherwise("updated")
    )
    return (
        current.join(
            filter_valid_results(events).select(_KEY).distinct(), _KEY, "left_semi"
        )
        .join(baseline.select(*_KEY, result_struct.alias("_before")), _KEY, "left")
        .select(*current.columns, action.alias("merge_action"))
    )


def summarize_years(students: DataFrame) -> DataFrame:
    """Return the total, literate and stream-sourced student counts and the mean score per year."""
    return students.groupBy("ano").agg(
        F.count("*").alias("students"),
        F.count_if(LITERATE).alias("literate"),
        F.count_if(F.col("origin") == "stream").alias("from_stream"),
        F.avg("proficiencia").alias("mean_score"),
    )


def _conform_to_table(table: Table, results: DataFrame) -> DataFrame:
    """Clean ``results`` using the table's stored cutoff and align them with its schema."""
    schema_df = table.read_stored().limit(0)
    projected = results.select(
        [name for name in schema_df.columns if name in results.columns]
    )
    return union_aligned(
        [clean_students(projected, table.properties()["cutoff"]), schema_df]
    )
