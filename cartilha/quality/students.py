"""Data quality checks on student results: row count reconciliation, conflicting records and anomaly detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.domain import LITERACY_CUTOFF, STUDENT_KEY
from cartilha.functions.nulls import all_not_null
from cartilha.functions.numbers import percent
from cartilha.operators.dedup import RowOrdering, deduplicate
from cartilha.operators.joins import join_aggregate, join_lookup
from cartilha.operators.ordering import exact_percentiles
from cartilha.operators.reshape import union_aligned
from cartilha.silver.students import get_duplicate_candidates, typed_results
from cartilha.sources.scratch import materialize


def layer_consistency(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Reconcile row counts per year across the Bronze results, the Silver students and the Gold indicator.

    Each layer is counted independently, so ``consistent`` is false if a stored table lost or gained rows.
    """
    has_key = all_not_null(*STUDENT_KEY)
    is_valid = all_not_null(*STUDENT_KEY, "proficiencia")
    per_student = (
        typed_results(bronze)
        .groupBy(
            "ano",
            F.when(is_valid, F.col("id_aluno")).alias("student"),
            has_key.alias("keyed"),
        )
        .agg(F.count("*").alias("rows"))
    )
    row_count = F.col("rows")
    has_score = F.col("student").isNotNull()
    counts = union_aligned(
        [
            per_student.groupBy("ano").agg(
                F.sum(row_count).alias("bronze_rows"),
                F.sum(F.when(~F.col("keyed"), row_count)).alias("no_key"),
                F.sum(F.when(F.col("keyed") & ~has_score, row_count)).alias("no_score"),
                F.sum(F.when(has_score, row_count - 1)).alias("duplicates"),
            ),
            silver.groupBy("ano").agg(
                F.count("*").alias("silver_rows"),
                F.count_if(~all_not_null("id_municipio")).alias("no_municipality"),
            ),
            gold.groupBy("ano").agg(F.sum("students").alias("gold_students")),
        ]
    )
    is_consistent = F.expr(
        "bronze_rows = no_key + no_score + duplicates + silver_rows AND silver_rows = no_municipality + gold_students"
    )
    totals = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in counts.columns
        if name != "ano"
    ]
    return counts.groupBy("ano").agg(*totals).withColumn("consistent", is_consistent)


def find_orphan_students(students: DataFrame, directory: DataFrame) -> DataFrame:
    """Return students whose municipality is missing from the directory, with a ``likely_municipality`` if available.

    The likely municipality is the most frequent valid one among students of the same school and year.
    """
    school_key = ["id_escola", "ano"]
    valid_ids = directory.select("id_municipio")
    school_counts = (
        students.filter(all_not_null("id_escola"))
        .groupBy(*school_key, "id_municipio")
        .agg(F.count("*").alias("schoolmates"))
        .join(valid_ids, "id_municipio", "left_semi")
        .withColumnRenamed("id_municipio", "likely_municipality")
    )
    most_frequent = deduplicate(
        school_counts, school_key, RowOrdering(highest=["schoolmates"])
    )
    return join_aggregate(
        join_lookup(students, valid_ids, ["id_municipio"], "left_anti"),
        most_frequent,
        school_key,
        "left",
    ).select(
        *STUDENT_KEY, "id_municipio", "id_escola", "likely_municipality", "schoolmates"
    )


def find_student_conflicts(
    results: DataFrame, cutoff: float = LITERACY_CUTOFF
) -> DataFrame:
    """Return students with multiple distinct results in one year. Expects ``results`` from ``union_results``."""
    distinct_results = (
        get_duplicate_candidates(results)
        .groupBy(*STUDENT_KEY, "id_municipio", "proficiencia", "peso_aluno")
        .agg(
            *[
                F.bool_or(F.col("origin") == origin).alias(origin)
                for origin in ("batch", "stream")
            ]
        )
    )
    min_score = F.min("proficiencia")
    max_score = F.max("proficiencia")
    return (
        distinct_results.groupBy(*STUDENT_KEY)
        .agg(
            F.count("*").alias("results"),
            F.count_distinct("id_municipio").alias("municipalities"),
            min_score.alias("lowest_score"),
            max_score.alias("highest_score"),
            ((min_score < cutoff) & (max_score >= cutoff)).alias("verdict_differs"),
            (F.bool_or("batch") & F.bool_or("stream")).alias("in_both_sources"),
        )
        .filter("results > 1")
    )


def count_listed_and_scored(results: DataFrame, *group_cols: str) -> DataFrame:
    """Count distinct students (``listed``) and those with at least one valid score (``scored``) per non-null group."""
    return (
        typed_results(results.filter(all_not_null("id_aluno", *group_cols)))
        .groupBy(*group_cols, "id_aluno")
        .agg(F.bool_or(all_not_null("proficiencia")).alias("has_score"))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("listed"), F.count_if("has_score").alias("scored"))
    )


def compute_score_participation(results: DataFrame) -> DataFrame:
    """Compute the yearly percentage of listed students with a valid score, per municipality and nationally."""
    municipalities = count_listed_and_scored(results, "id_municipio", "ano")
    national = municipalities.groupBy("ano").agg(
        percent(F.sum("scored"), F.sum("listed")).alias("national_participation")
    )
    return join_aggregate(municipalities, national, ["ano"]).select(
        *municipalities.columns,
        percent("scored", "listed").alias("participation"),
        "national_participation"
    )


def find_school_outliers(
    students: DataFrame, min_students: int = 10, threshold: float = 4
) -> DataFrame:
    """Return schools whose mean score is more than ``threshold`` median absolute deviations from the yearly median.

    Medians are used because, unlike means, they are robust to the outliers being detected.
    """
    score = F.col("proficiencia")
    # Averaging identical scores can introduce floating-point error, turning a MAD of 0 into a tiny divisor.
    mean = F.when(F.min(score) == F.max(score), F.min(score)).otherwise(F.avg(score))
    schools = materialize(
        students.filter(all_not_null("id_escola"))
        .groupBy("id_escola", "ano")
        .agg(F.count("*").alias("students"), mean.alias("mean_score"))
        .filter(F.col("students") >= min_students)
    )
    residual = F.col("mean_score") - F.col("median_score")
    with_median = join_aggregate(
        schools, _median(schools, ["ano"], "mean_score", "median_score"), ["ano"]
    )
    yearly_mad = _median(
        with_median.withColumn("distance", F.abs(residual)),
        ["ano", "median_score"],
        "distance",
        "mad",
    )
    return (
        join_aggregate(schools, yearly_mad, ["ano"])
        .select(
            *schools.columns,
            "median_score",
            "mad",
            F.try_divide(residual, "mad").alias("deviation")
        )
        .filter(F.abs("deviation") > threshold)
    )


def detect_cutoff_bunching(
    students: DataFrame,
    cutoff: float = LITERACY_CUTOFF,
    bin_width: float = 10,
    threshold: float = 3,
) -> DataFrame:
    """Test each municipality and year for an excess of scores less than ``bin_width`` points above the cutoff.

    Scores should be smoothly distributed, so a discontinuity at the cutoff suggests rounding up (McCrary, 2008).
    ``excess`` is that discontinuity minus the trend estimated from the two outer bins. ``z_score`` is the excess in
    standard errors; it is null only when all four bins are empty, and cannot be large for a small sample.
    """
    score = F.col("proficiencia")
    bins = {"further_below": -2, "just_below": -1, "just_above": 0, "further_above": 1}
    further_below, just_below, just_above, further_above = map(F.col, bins)

    def in_bin(offset: int) -> Column:
        return (score >= cutoff + offset * bin_width) & (
            score < cutoff + (offset + 1) * bin_width
        )

    excess = just_above - just_below - (further_above - further_below) / 3
    z_score = F.try_divide(
        excess, F.sqrt(just_above + just_below + (further_above + further_below) / 9)
    )
    return (
        students.filter(all_not_null("id_municipio"))
        .groupBy("id_municipio", "ano")
        .agg(*[F.count_if(in_bin(offset)).alias(name) for name, offset in bins.items()])
        .select(
            "id_municipio",
            "ano",
            just_below,
            just_above,
            excess.alias("excess"),
            z_score.alias("z_score"),
        )
        .withColumn("suspicious", F.col("z_score") > threshold)
    )


def _median(
    df: DataFrame, group_cols: list[str], value_col: str, output_col: str
) -> DataFrame:
    return exact_percentiles(df, group_cols, value_col, [50]).select(
        *group_cols, F.col("p50").alias(output_col)
    )
