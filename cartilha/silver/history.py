"""SCD Type 2 history of each student's best result, for point-in-time queries on Silver."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.domain import LITERACY_CUTOFF, STUDENT_KEY
from cartilha.operators.reshape import union_aligned
from cartilha.silver.students import (
    BEST_RESULT,
    LITERATE,
    flag_literate,
    filter_valid_results,
)

_RESULT_COLUMNS = ["id_municipio", "rede", "proficiencia", "peso_aluno"]


def student_history(
    results: DataFrame, events: DataFrame, cutoff: float = LITERACY_CUTOFF
) -> DataFrame:
    """Return one row per ``version`` of the best result for each student and year, with its validity interval.

    Batch ``results`` are valid from the start, so their ``valid_from`` is null; events are valid from their arrival.
    ``valid_to`` is exclusive, and null for the current version. Results sharing a timestamp yield at most one version.
    """
    all_results = union_aligned(
        [
            filter_valid_results(results).select(*STUDENT_KEY, *_RESULT_COLUMNS),
            filter_valid_results(events).select(
                *STUDENT_KEY, *_RESULT_COLUMNS, F.col("recebido_em").alias("valid_from")
            ),
        ]
    )
    # Pre-filter per input partition to mitigate skew: a result that is no improvement locally cannot be one globally.
    # Few rows remain, so no single task receives all the results of a heavily skewed student key.
    candidates = _filter_improved_results(
        all_results.withColumn("_heat", F.spark_partition_id()), "_heat"
    )
    window = Window.partitionBy(*STUDENT_KEY).orderBy("valid_from")
    return flag_literate(_filter_improved_results(candidates), cutoff).select(
        *STUDENT_KEY,
        F.row_number().over(window).alias("version"),
        *_RESULT_COLUMNS,
        LITERATE,
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
    )


def students_as_of(history: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Return the student snapshot at ``as_of``. It can replace the current students as input to the indicator."""
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of)
    return history.filter(
        has_started & (F.col("valid_to").isNull() | (F.col("valid_to") > as_of))
    )


def _filter_improved_results(
    results: DataFrame, *extra_partition_cols: str
) -> DataFrame:
    """Keep results that outrank all earlier ones for the same student and year, retaining the best per timestamp."""
    sort_key = BEST_RESULT.sort_key(_RESULT_COLUMNS)
    window = Window.partitionBy(*STUDENT_KEY, *extra_partition_cols).orderBy(
        "valid_from", sort_key
    )
    previous_best = F.min(sort_key).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return results.withColumn(
        "_improves", F.coalesce(sort_key < previous_best, F.lit(True))
    ).filter("_improves")
