"""The literacy indicator by municipality and other aggregation levels, with weighted and smoothed variants."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.functions.nulls import all_not_null
from cartilha.functions.numbers import percent
from cartilha.gold.tallies import (
    roll_up,
    join_locations,
    mean_score,
    aggregate_by_municipality_year,
    rate,
    aggregate_students,
)
from cartilha.operators.joins import join_aggregate
from cartilha.silver.students import LITERATE

SENSITIVITY_CUTOFFS = (723, 733, 743, 753, 763)


def municipality_indicator(students: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute the indicator and mean score per municipality and year, across all school networks."""
    return build_indicator_rows(aggregate_by_municipality_year(students), directory)


def build_indicator_rows(totals: DataFrame, directory: DataFrame) -> DataFrame:
    """Convert municipal totals to indicator rows. Municipalities not in the directory are kept with null names."""
    name_columns = ["nome_municipio", "sigla_uf", "nome_regiao"]
    return totals.join(directory, "id_municipio", "left").select(
        "id_municipio",
        "ano",
        *name_columns,
        "students",
        "literate",
        rate(),
        mean_score()
    )


def indicator_rollup(students: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute the yearly indicator at the national, regional, state and municipal levels.

    Students whose location is unknown at a level are grouped under a null ``place``, so all levels have equal totals.
    """
    location_by_level = {
        "brasil": F.lit(None).cast("string"),
        "regiao": F.col("nome_regiao"),
        "uf": F.col("sigla_uf"),
        "municipio": F.col("id_municipio"),
    }
    levels = [
        F.struct(F.lit(level).alias("abrangencia"), location.alias("place"))
        for level, location in location_by_level.items()
    ]
    totals_by_level = (
        aggregate_students(students, "id_municipio", "ano")
        .join(directory, "id_municipio", "left")
        .select("*", F.inline(F.array(levels)))
    )
    group_keys = ["abrangencia", "place", "ano"]
    return roll_up(totals_by_level, *group_keys).select(
        *group_keys, "students", "literate", rate(), mean_score()
    )


def compute_school_indicator(students: DataFrame, min_students: int = 10) -> DataFrame:
    """Compare each school's yearly indicator with that of the other students in its municipality.

    Rates based on fewer than ``min_students`` students are suppressed (null) because they are noisy and can identify
    individuals. They can still be derived from the municipality's totals, so this does not guarantee privacy.
    """
    group_keys = ["id_municipio", "ano"]
    schools = aggregate_students(
        students.filter(all_not_null("id_municipio")), "id_escola", *group_keys
    )
    totals = schools.groupBy(*group_keys).agg(
        F.sum("students").alias("all"), F.sum("literate").alias("all_literate")
    )

    def rate_with_suppression(literate: Column, assessed: Column) -> Column:
        return F.when(assessed >= min_students, percent(literate, assessed))

    school_rate = rate_with_suppression(F.col("literate"), F.col("students"))
    others_rate = rate_with_suppression(
        F.col("all_literate") - F.col("literate"), F.col("all") - F.col("students")
    )
    return (
        join_aggregate(schools.filter(all_not_null("id_escola")), totals, group_keys)
        .select(
            "id_escola",
            *group_keys,
            "students",
            school_rate.alias("rate"),
            others_rate.alias("others_rate")
        )
        .withColumn("gap", F.col("rate") - F.col("others_rate"))
    )


def compute_weighted_indicator(students: DataFrame) -> DataFrame:
    """Compute the indicator with and without sampling weights per municipality and year.

    Only positive weights are used. ``effective_size`` is Kish's effective sample size: the size of an equally
    precise unweighted sample.
    """
    weight = F.when(F.col("peso_aluno") > 0, F.col("peso_aluno"))
    total_weight = F.sum(weight)
    return (
        students.filter("id_municipio IS NOT NULL")
        .groupBy("id_municipio", "ano")
        .agg(
            F.count("*").alias("students"),
            percent(F.count_if(LITERATE), F.count("*")).alias("rate"),
            F.count(weight).alias("weighted_students"),
            percent(F.sum(weight * F.col(LITERATE).cast("int")), total_weight).alias(
                "weighted_rate"
            ),
            F.try_divide(F.sum(weight * F.col("proficiencia")), total_weight).alias(
                "weighted_mean"
            ),
            F.try_divide(total_weight * total_weight, F.sum(weight * weight)).alias(
                "effective_size"
            ),
        )
    )


def compute_smoothed_indicator(students: DataFrame, directory: DataFrame) -> DataFrame:
    """Shrink each municipality's rate toward its state's using Marshall's (1991) empirical Bayes estimator.

    Shrinkage is stronger for municipalities with fewer students and in states with less between-municipality variance.
    """
    state_keys = ["sigla_uf", "ano"]
    n = F.col("students")
    raw_rate = F.col("literate") / F.col("students")
    prior_mean = F.col("p")
    municipalities = join_locations(
        aggregate_by_municipality_year(students), directory, "sigla_uf"
    )
    priors = municipalities.groupBy(*state_keys).agg(
        (F.sum("literate") / F.sum(n)).alias("p"),
        (F.sum(n * raw_rate * raw_rate) / F.sum(n)).alias("mean_square"),
        F.avg(n).alias("mean_size"),
    )
    bernoulli_variance = prior_mean * (1 - prior_mean)
    prior_variance = (
        F.col("mean_square")
        - prior_mean * prior_mean
        - bernoulli_variance / F.col("mean_size")
    )
    weight = F.when(
        prior_variance > 0, prior_variance / (prior_variance + bernoulli_variance / n)
    ).otherwise(0.0)
    return join_aggregate(municipalities, priors, state_keys).select(
        "id_municipio",
        "ano",
        "sigla_uf",
        "students",
        rate(),
        (100 * (prior_mean + (raw_rate - prior_mean) * weight)).alias("smoothed_rate"),
    )


def compute_cutoff_sensitivity(
    students: DataFrame,
    directory: DataFrame,
    cutoffs: Sequence[int] = SENSITIVITY_CUTOFFS,
) -> DataFrame:
    """Compute each state's yearly indicator and rank for each cutoff in a single pass over the students."""
    literate_counts = {
        str(cutoff): F.count_if(F.col("proficiencia") >= cutoff) for cutoff in cutoffs
    }
    municipalities = students.groupBy("id_municipio", "ano").agg(
        F.count("*").alias("students"),
        *[count.alias(name) for name, count in literate_counts.items()]
    )
    rank_window = Window.partitionBy("ano", "cutoff").orderBy(F.desc("rate"))
    return (
        join_locations(municipalities, directory, "sigla_uf")
        .groupBy("sigla_uf", "ano")
        .agg(*[F.sum(name).alias(name) for name in ("students", *literate_counts)])
        .unpivot(
            ["sigla_uf", "ano", "students"], list(literate_counts), "cutoff", "literate"
        )
        .select(
            "sigla_uf",
            "ano",
            F.col("cutoff").cast("int"),
            "students",
            "literate",
            rate(),
        )
        .withColumn("state_rank", F.rank().over(rank_window).cast("bigint"))
    )
