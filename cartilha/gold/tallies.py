"""Base aggregations shared by all indicators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.nulls import all_not_null
from cartilha.functions.numbers import percent
from cartilha.silver.students import LITERATE

TOTALS_COLUMNS = ("students", "literate", "score_sum")


def aggregate_students(students: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Compute the ``students`` count, ``literate`` count and ``score_sum`` per group."""
    return students.groupBy(*group_keys).agg(
        F.count("*").alias("students"),
        F.count_if(LITERATE).alias("literate"),
        F.sum("proficiencia").alias("score_sum"),
    )


def aggregate_net_changes(changes: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Compute the net change in each group's totals, adding or subtracting each row according to its ``sign``."""
    sign = F.col("sign")
    return changes.groupBy(*group_keys).agg(
        F.sum(sign).alias("students"),
        F.sum(sign * F.col(LITERATE).cast("int")).alias("literate"),
        F.sum(sign * F.col("proficiencia")).alias("score_sum"),
    )


def roll_up(totals: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Roll up totals to a coarser grain."""
    return totals.groupBy(*group_keys).agg(
        *[F.sum(name).alias(name) for name in TOTALS_COLUMNS]
    )


def rate() -> Column:
    """Return the literacy indicator of an aggregated row: the percentage of students who are literate."""
    return percent("literate", "students").alias("rate")


def mean_score() -> Column:
    return F.try_divide("score_sum", "students").alias("mean_score")


def select_known_locations(directory: DataFrame, *location_columns: str) -> DataFrame:
    """Select the municipality ID and ``location_columns``, keeping rows where all location columns are non-null."""
    return directory.select("id_municipio", *location_columns).filter(
        all_not_null(*location_columns)
    )


def join_locations(
    municipal_totals: DataFrame, directory: DataFrame, *location_columns: str
) -> DataFrame:
    """Join ``location_columns`` such as the state onto aggregated rows, dropping rows where any is unknown."""
    return municipal_totals.join(
        select_known_locations(directory, *location_columns), "id_municipio"
    )


def aggregate_by_municipality_year(students: DataFrame) -> DataFrame:
    """Compute totals per municipality and year, excluding students with a null municipality."""
    return aggregate_students(
        students.filter(all_not_null("id_municipio")), "id_municipio", "ano"
    )


def aggregate_by_network_year(students: DataFrame) -> DataFrame:
    """Compute totals per municipality, network and year, excluding students with a null municipality or network."""
    return aggregate_students(
        students.filter(all_not_null("id_municipio", "rede")),
        "id_municipio",
        "rede",
        "ano",
    )
