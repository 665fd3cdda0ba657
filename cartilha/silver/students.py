"""From raw test results to one result per student and year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.domain import LITERACY_CUTOFF, STUDENT_KEY
from cartilha.functions.nulls import with_pushdown_barrier, all_not_null, filter_parsed
from cartilha.functions.numbers import cast_to_finite_doubles
from cartilha.operators.dedup import RowOrdering, find_duplicates, deduplicate
from cartilha.operators.joins import KeyFilter, build_duplicate_key_filter
from cartilha.operators.reshape import union_aligned

LITERATE = "atingiu_ponto_corte"

# Of a student's results in a year, the one with the highest sampling weight counts, then the highest score.
# The rest only makes the choice repeatable; "batch" sorts before "stream", so history wins a full tie.
BEST_RESULT = RowOrdering(
    highest=("peso_aluno", "proficiencia"),
    lowest=("id_municipio", "rede", "id_escola", "origin"),
)


def typed_results(results: DataFrame) -> DataFrame:
    """All rows, with score and weight as finite doubles or null."""
    return cast_to_finite_doubles(results, "proficiencia", "peso_aluno")


def filter_valid_results(results: DataFrame) -> DataFrame:
    """The typed rows that have a student, a year and a score, repeats included."""
    return filter_parsed(
        typed_results(results.filter(all_not_null(*STUDENT_KEY))), "proficiencia"
    )


def build_duplicate_student_filter(results: DataFrame) -> KeyFilter:
    """The students and years that have several rows. Calling this runs jobs."""
    return build_duplicate_key_filter(
        results.filter(all_not_null(*STUDENT_KEY)), STUDENT_KEY
    )


def get_duplicate_candidates(
    results: DataFrame, repeated: KeyFilter | None = None
) -> DataFrame:
    """The usable results that may have a rival. Most students have one row a year, which is never even parsed."""
    return filter_valid_results(
        (repeated or build_duplicate_student_filter(results)).possible(results)
    )


def union_results(history: DataFrame, *events: DataFrame) -> DataFrame:
    """Historical results and streamed events, typed, under the history's columns and told apart by ``origin``."""
    sources = [(history, "batch"), *((frame, "stream") for frame in events)]
    united = union_aligned(
        typed_results(rows).withColumn("origin", F.lit(origin))
        for rows, origin in sources
    )
    return united.select(*history.columns, "origin")


def union_raw_results(history: DataFrame, *events: DataFrame) -> DataFrame:
    """Like :func:`unite_results`, but with every score as text, so that the faulty ones can still be shown."""
    sources = [(history, "batch"), *((frame, "stream") for frame in events)]
    as_text = F.col("proficiencia").cast("string")
    tagged = (
        rows.withColumns({"proficiencia": as_text, "origin": F.lit(origin)})
        for rows, origin in sources
    )
    return union_aligned(tagged).select(*history.columns, "origin")


def clean_students(results: DataFrame, cutoff: float = LITERACY_CUTOFF) -> DataFrame:
    """The best usable result of each student and year, flagged as literate or not."""
    return flag_literate(
        deduplicate(filter_valid_results(results), STUDENT_KEY, BEST_RESULT), cutoff
    )


def clean_wide_students(
    results: DataFrame, repeated: KeyFilter, cutoff: float = LITERACY_CUTOFF
) -> DataFrame:
    """The rows of :func:`clean_students`, for which only those of ``repeated`` students are sorted and shuffled."""
    unrivalled = flag_literate(filter_valid_results(repeated.others(results)), cutoff)
    return unrivalled.unionByName(clean_students(repeated.possible(results), cutoff))


def flag_literate(scored: DataFrame, cutoff: float = LITERACY_CUTOFF) -> DataFrame:
    """Add whether the score reaches the cutoff; null without a score."""
    return scored.withColumn(LITERATE, F.col("proficiencia") >= cutoff)


def get_rejected_results(
    results: DataFrame, repeated: KeyFilter | None = None
) -> DataFrame:
    """Every row that :func:`clean_students` discards, with its score as the source wrote it and the ``reason``."""
    as_written = F.col("_as_written")
    raw = results.withColumn("_as_written", F.col("proficiencia"))
    fault = (
        F.when(~all_not_null(*STUDENT_KEY), "missing_key")
        .when(
            as_written.isNull() | (F.trim(as_written.cast("string")) == ""),
            "missing_score",
        )
        .otherwise("invalid_score")
    )
    unusable = with_pushdown_barrier(typed_results(raw), "proficiencia").filter(
        ~all_not_null(*STUDENT_KEY, "proficiencia")
    )
    outdone = find_duplicates(
        get_duplicate_candidates(raw, repeated), STUDENT_KEY, BEST_RESULT
    )
    rejects = unusable.withColumn("reason", fault).unionByName(
        outdone.withColumn("reason", F.lit("duplicate"))
    )
    return rejects.withColumn("proficiencia", as_written).drop("_as_written")
