"""Distributions and percentiles of the scores underlying the indicator."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.domain import LITERACY_CUTOFF
from cartilha.functions.numbers import percent
from cartilha.gold.tallies import select_known_locations
from cartilha.operators.joins import join_stored_table, join_lookup
from cartilha.operators.ordering import exact_percentiles, rank_distinct_values
from cartilha.sources.scratch import materialize, release_materialized


def compute_score_distribution(
    students: DataFrame,
    directory: DataFrame,
    band_width: int = 25,
    cutoff: float = LITERACY_CUTOFF,
) -> DataFrame:
    """Compute each region's yearly share of students per score band. One band starts exactly at the cutoff."""
    score = F.col("proficiencia")
    nearest_edge = cutoff + band_width * F.rint((score - cutoff) / band_width)
    band_start = F.when(nearest_edge > score, nearest_edge - band_width).otherwise(
        nearest_edge
    )
    banded = students.select("id_municipio", "ano", band_start.alias("band_start"))
    region_window = Window.partitionBy("nome_regiao", "ano")
    region_total = F.sum("students").over(region_window)
    return (
        join_lookup(
            banded,
            select_known_locations(directory, "nome_regiao"),
            ["id_municipio"],
            "inner",
        )
        .groupBy("nome_regiao", "ano", "band_start")
        .agg(F.count("*").alias("students"))
        .withColumn("share", percent("students", region_total))
        .withColumn(
            "cumulative_share",
            percent(
                F.sum("students").over(region_window.orderBy("band_start")),
                region_total,
            ),
        )
    )


def score_percentiles(students: DataFrame) -> DataFrame:
    """Compute exact score percentiles and the ``spread`` (p90 - p10) per municipality and year."""
    with_municipality = students.filter("id_municipio IS NOT NULL")
    return (
        exact_percentiles(
            with_municipality,
            ["id_municipio", "ano"],
            "proficiencia",
            [10, 25, 50, 75, 90],
        )
        .withColumnRenamed("count", "students")
        .withColumn("spread", F.col("p90") - F.col("p10"))
    )


def student_percentile_ranks(students: DataFrame) -> DataFrame:
    """Compute each student's exact national and municipal percentile rank, using the midrank for ties.

    Ranks are computed from per-score counts. As long as those can be broadcast, the student rows are not shuffled.
    """
    scores = materialize(
        students.select(
            "id_aluno", "ano", "id_municipio", F.col("proficiencia").alias("score")
        )
    )
    counts = materialize(scores.groupBy("id_municipio", "ano", "score").count())
    ranked = scores
    groupings = {
        "national_percentile": ["ano"],
        "municipal_percentile": ["id_municipio", "ano"],
    }
    for name, group_keys in groupings.items():
        rank_counts = rank_distinct_values(counts, group_keys, "score", copies="count")
        percentiles = materialize(
            rank_counts.select(*group_keys, "score", _midrank_percentile().alias(name))
        )
        ranked = join_stored_table(ranked, percentiles, [*group_keys, "score"], "left")
    release_materialized(counts)
    return ranked.select(*scores.columns, *groupings)


def _midrank_percentile() -> Column:
    return percent(
        F.col("lower") + F.col("same") / 2,
        F.col("lower") + F.col("same") + F.col("higher"),
    )
