"""Bootstrap estimation of the weighted indicator's sampling error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.estimates.sketches import STATE_YEAR, with_state
from cartilha.functions.numbers import percent
from cartilha.session import get_shuffle_partitions
from cartilha.silver.students import LITERATE

_HASH_BITS = 64


def estimate_indicator_error(
    students: DataFrame, directory: DataFrame, resamples: int = 320, seed: int = 0
) -> DataFrame:
    """Compute the weighted indicator and its bootstrap standard error per state and year.

    Uses the double-or-nothing bootstrap (Owen and Eckles, 2012): each resample includes a student twice or not at
    all with equal probability. Unlike sampling with replacement, this needs no coordination between tasks.
    Students with the same weight and literacy flag are interchangeable, so they are pre-aggregated and resampled
    in blocks of up to 64, using one hash bit each. The result is therefore independent of partitioning and task
    retries.
    """
    group_cols = [*STATE_YEAR, "peso_aluno", LITERATE]
    student_count = F.col("alike")
    resample_id = F.col("resample")
    is_original = resample_id == 0
    random_bits = F.call_function(
        "shiftrightunsigned",
        F.xxhash64("hand", resample_id),
        (_HASH_BITS - student_count).cast("int"),
    )
    resampled_count = F.when(is_original, student_count).otherwise(
        2 * F.bit_count(random_bits)
    )
    weight = F.col("copies") * F.col("peso_aluno")
    return (
        with_state(students.filter("peso_aluno > 0"), directory)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("alike"))
        .withColumn(
            "left", F.explode(F.sequence(student_count, F.lit(1), F.lit(-_HASH_BITS)))
        )
        .withColumns(
            {
                "hand": F.xxhash64(F.lit(seed), *group_cols, "left"),
                "alike": F.least("left", F.lit(_HASH_BITS)),
            }
        )
        # The data is small until the explode below; an explicit partition count stops Spark from coalescing it.
        # Range partitioning gives each task few states, and so few partial aggregates to shuffle.
        .repartitionByRange(
            get_shuffle_partitions(students.sparkSession), *STATE_YEAR, "hand"
        )
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(resamples))))
        .withColumn("copies", resampled_count)
        .groupBy(*STATE_YEAR, "resample")
        .agg(
            F.sum(student_count).alias("students"),
            percent(F.sum(weight * F.col(LITERATE).cast("int")), F.sum(weight)).alias(
                "rate"
            ),
        )
        .groupBy(*STATE_YEAR)
        .agg(
            F.max("students").alias("students"),
            F.max(F.when(is_original, F.col("rate"))).alias("weighted_rate"),
            F.zeroifnull(F.stddev_samp(F.when(~is_original, F.col("rate")))).alias(
                "std_error"
            ),
        )
    )
