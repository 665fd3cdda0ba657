"""Match retests: pairs of tests taken by the same student within a short interval."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartilha.domain import LITERACY_CUTOFF, STUDENT_KEY
from cartilha.functions.nulls import filter_parsed
from cartilha.functions.times import MICROS_PER_DAY, MICROS_PER_WEEK, period_number
from cartilha.operators.joins import join_aggregate, band_join, prefilter_by_keys
from cartilha.silver.students import filter_valid_results
from cartilha.sources.landing import event_time
from cartilha.sources.scratch import cached
from cartilha.sources.tables import Table
from cartilha.streaming.deliveries import SLOT, build_slot_filter, period_to_slot
from cartilha.streaming.runner import BATCH, MicroBatch, StreamConfig, start_stream


def start_retest_matching(
    events: DataFrame,
    tests: Table,
    pairs: Table,
    config: StreamConfig,
    cutoff: float = LITERACY_CUTOFF,
    days: int = 7,
) -> StreamingQuery:
    """Append to ``pairs`` each pair of tests for the same student and year taken at most ``days`` apart.

    ``tests`` stores the deduplicated tests, partitioned by week. Each pair is emitted once, by the batch that
    completes it. A batch reads only the week partitions within matching range of its own tests.
    """
    max_gap_micros = days * MICROS_PER_DAY
    max_gap_weeks = math.ceil(days / 7)
    valid_tests = filter_parsed(
        filter_valid_results(events).withColumn("time", event_time()), "time"
    ).select(
        *STUDENT_KEY,
        F.unix_micros("time").alias("micros"),
        F.col("proficiencia").alias("score"),
        period_to_slot(period_number("time", MICROS_PER_WEEK)),
    )
    candidate_weeks = F.explode(
        F.sequence(F.col(SLOT) - max_gap_weeks, F.col(SLOT) + max_gap_weeks)
    ).alias("week")

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df.distinct()) as deduplicated:
            partition_filter = build_slot_filter(
                deduplicated.select(candidate_weeks).select(
                    period_to_slot(F.col("week"))
                )
            )

            def read_candidates() -> DataFrame:
                return prefilter_by_keys(
                    tests.read().filter(partition_filter), deduplicated, STUDENT_KEY
                )

            new_tests = (
                deduplicated.join(read_candidates(), valid_tests.columns, "left_anti")
                if tests.exists()
                else deduplicated
            )
            batch.append(tests, new_tests.hint("rebalance", SLOT), partition_by=[SLOT])
            with cached(
                _filter_retested_students(read_candidates().drop(SLOT))
            ) as retested:
                batch.append(
                    pairs,
                    _find_new_retest_pairs(
                        retested, batch.number, max_gap_micros, cutoff
                    ),
                )

    return start_stream(valid_tests, process_batch, config, fills=[tests, pairs])


def _filter_retested_students(tests: DataFrame) -> DataFrame:
    spans = tests.groupBy(*STUDENT_KEY).agg(
        (F.max("micros") - F.min("micros")).alias("span")
    )
    return join_aggregate(tests, spans.filter("span > 0"), STUDENT_KEY, "left_semi")


def _find_new_retest_pairs(
    tests: DataFrame, batch_id: int, max_gap_micros: int, cutoff: float
) -> DataFrame:
    new_tests = tests.filter(F.col(BATCH) == batch_id).drop(BATCH)
    other_tests = tests.withColumnsRenamed(
        {"micros": "other_micros", "score": "other_score"}
    )
    gap = F.col("other_micros") - F.col("micros")
    new_test = F.struct("micros", "score")
    other_test = F.struct(
        F.col("other_micros").alias("micros"), F.col("other_score").alias("score")
    )
    first = F.least(new_test, other_test)
    second = F.greatest(new_test, other_test)
    was_literate = first["score"] >= cutoff
    is_literate = second["score"] >= cutoff
    return (
        band_join(
            new_tests,
            other_tests,
            STUDENT_KEY,
            ("micros", "other_micros"),
            max_gap_micros,
        )
        # The self-join matches two new tests in both directions; keep only the row where the other test is later.
        .filter((gap > 0) | ((gap < 0) & (F.col(BATCH) < batch_id))).select(
            *STUDENT_KEY,
            F.timestamp_micros(first["micros"]).alias("first_time"),
            first["score"].alias("first_score"),
            F.timestamp_micros(second["micros"]).alias("second_time"),
            second["score"].alias("second_score"),
            F.when(was_literate == is_literate, "same")
            .when(is_literate, "gained")
            .otherwise("lost")
            .alias("verdict"),
        )
    )
