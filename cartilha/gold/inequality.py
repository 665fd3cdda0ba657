"""Literacy inequality metrics across regions, municipalities, school networks and students."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.domain import LITERACY_CUTOFF, NETWORKS
from cartilha.functions.numbers import percent
from cartilha.gold.tallies import (
    select_known_locations,
    join_locations,
    aggregate_by_municipality_year,
    rate,
    aggregate_students,
)
from cartilha.operators.joins import join_lookup
from cartilha.operators.ordering import rank_distinct_values


def compute_region_gap(students: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute each region's yearly rate, the range of its municipal rates, and its gap to the best region."""
    regions = (
        join_locations(
            aggregate_by_municipality_year(students), directory, "nome_regiao"
        )
        .groupBy("nome_regiao", "ano")
        .agg(
            F.count("*").alias("municipalities"),
            F.sum("students").alias("students"),
            percent(F.sum("literate"), F.sum("students")).alias("rate"),
            F.min(rate()).alias("lowest"),
            F.max(rate()).alias("highest"),
        )
    )
    best_rate = F.max("rate").over(Window.partitionBy("ano"))
    return regions.withColumns(
        {
            "spread": F.col("highest") - F.col("lowest"),
            "gap_to_best": best_rate - F.col("rate"),
        }
    )


def compute_network_gap(students: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute each school network's rate and the private-minus-public gap per state and year."""
    network = F.lower(F.trim("rede"))

    def sum_for_networks(column: str, *networks: str) -> Column:
        return F.sum(
            F.when(F.col("network").isin(*networks), F.col(column)).otherwise(0)
        )

    def rate_for_networks(*networks: str) -> Column:
        return percent(
            sum_for_networks("literate", *networks),
            sum_for_networks("students", *networks),
        )

    return (
        join_locations(
            aggregate_students(
                students, "id_municipio", "ano", network.alias("network")
            ),
            directory,
            "sigla_uf",
        )
        .groupBy("sigla_uf", "ano")
        .agg(
            F.sum("students").alias("students"),
            *[rate_for_networks(name).alias(f"rate_{name}") for name in NETWORKS],
            (F.sum("students") - sum_for_networks("students", *NETWORKS)).alias(
                "unclassified"
            ),
            (
                rate_for_networks("privada")
                - rate_for_networks("municipal", "estadual")
            ).alias("private_gap"),
        )
    )


def compute_score_gini(students: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute the exact Gini coefficient of positive scores per region and year.

    In the sum of pairwise differences, a score is added once for each lower score and subtracted once
    for each higher one, so the sum can be computed from ranks without a self-join.
    """
    group_keys = ["nome_regiao", "ano"]
    score = F.col("proficiencia")
    count = F.col("same")
    positive_scores = students.filter(score > 0).select("id_municipio", "ano", score)
    regional_scores = join_lookup(
        positive_scores,
        select_known_locations(directory, "nome_regiao"),
        ["id_municipio"],
        "inner",
    )
    score_sum = F.sum(count * score)
    return (
        rank_distinct_values(regional_scores, group_keys, "proficiencia")
        .groupBy(*group_keys)
        .agg(
            F.sum(count).alias("students"),
            (score_sum / F.sum(count)).alias("mean_score"),
            (
                F.sum(count * score * (F.col("lower") - F.col("higher")))
                / (F.sum(count) * score_sum)
            ).alias("gini"),
        )
    )


def decompose_inequality(students: DataFrame, directory: DataFrame) -> DataFrame:
    """Decompose yearly score variance between regions, states and municipalities, and within municipalities.

    Each rollup step takes the weighted average of the existing components and adds the variance of the subgroup means.
    """
    # Variance is shift-invariant, so center scores on the cutoff to keep the squares small and numerically stable.
    centered_score = F.col("proficiencia") - LITERACY_CUTOFF
    components = ["within_municipalities"]
    municipalities = students.groupBy("id_municipio", "ano").agg(
        F.count("*").alias("students"),
        F.avg(centered_score).alias("mean"),
        F.var_pop(centered_score).alias(components[0]),
    )

    def weighted_avg(value: Column) -> Column:
        return F.sum(F.col("students") * value) / F.sum("students")

    mean = F.col("mean")
    variance_of_means = F.greatest(
        weighted_avg(mean * mean) - weighted_avg(mean) ** 2, F.lit(0.0)
    )
    level_stats = join_locations(municipalities, directory, "nome_regiao", "sigla_uf")
    for component, location_columns in (
        ("between_municipalities", ["nome_regiao", "sigla_uf"]),
        ("between_states", ["nome_regiao"]),
        ("between_regions", []),
    ):
        level_stats = level_stats.groupBy("ano", *location_columns).agg(
            F.sum("students").alias("students"),
            weighted_avg(mean).alias("mean"),
            variance_of_means.alias(component),
            *[weighted_avg(F.col(name)).alias(name) for name in components],
        )
        components.insert(0, component)
    return level_stats.select(
        "ano",
        "students",
        sum(map(F.col, components)).alias("total_variance"),
        *components,
    )
