"""Approximate per-state statistics using mergeable sketches, which avoid shuffling student rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.domain import STUDENT_KEY
from cartilha.functions.nulls import all_not_null
from cartilha.gold.tallies import select_known_locations
from cartilha.operators.joins import join_lookup
from cartilha.sources.tables import Table

STATE_YEAR = ["sigla_uf", "ano"]

# 2**15 HyperLogLog registers: a standard error of 0.6 percent in at most 32 KB per state and year.
_REGISTER_BITS = 15

# A KLL sketch of this size has a rank error of about 0.15 percent.
_QUANTILE_SKETCH_SIZE = 2048


def with_state(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Look up each row's state by municipality, dropping rows with no known state."""
    return join_lookup(
        df, select_known_locations(directory, "sigla_uf"), ["id_municipio"], "inner"
    )


def student_sketches(results: DataFrame, directory: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of student IDs per state and year from raw results."""
    return (
        with_state(
            results.filter(all_not_null(*STUDENT_KEY)).select(
                *STUDENT_KEY, "id_municipio"
            ),
            directory,
        ).groupBy(*STATE_YEAR)
        # Hash the ID first: sketches ignore empty strings, which are valid IDs here.
        .agg(F.hll_sketch_agg(F.xxhash64("id_aluno"), _REGISTER_BITS).alias("sketch"))
    )


def merge_student_sketches(
    table: Table, new_results: DataFrame, directory: DataFrame
) -> None:
    """Merge new raw results into the stored sketches without double-counting students.

    Sketches do not support deletes, so a full refresh, which may remove students, must overwrite the table instead.
    """
    sketches_df = student_sketches(new_results, directory)
    if table.exists():
        combined_df = table.read().unionByName(sketches_df)
        sketches_df = combined_df.groupBy(*STATE_YEAR).agg(
            F.hll_union_agg("sketch").alias("sketch")
        )
    table.overwrite(sketches_df)


def distinct_students(sketches: DataFrame) -> DataFrame:
    """Estimate distinct students per state and year, with totals. A null state or year means all states or years."""
    return sketches.cube(*STATE_YEAR).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_students")
    )


def estimate_score_quantiles(students: DataFrame, directory: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 scores per state and year, and nationally per year (null state)."""
    state_sketches_df = (
        with_state(students, directory)
        .groupBy(*STATE_YEAR)
        .agg(
            F.kll_sketch_agg_double("proficiencia", _QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            )
        )
    )
    merged_df = state_sketches_df.groupingSets([STATE_YEAR, ["ano"]], *STATE_YEAR).agg(
        F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    quantiles = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}")
        for p in (10, 50, 90)
    ]
    return merged_df.select(
        *STATE_YEAR, F.kll_sketch_get_n_double("sketch").alias("students"), *quantiles
    )
