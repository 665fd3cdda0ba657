"""Indicator trends over time. Window partitions in this module hold one row per year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.domain import TARGET_YEARS
from cartilha.functions.nulls import all_not_null
from cartilha.functions.numbers import clamp, percent
from cartilha.functions.years import previous_year_value
from cartilha.gold.tallies import (
    join_locations,
    aggregate_by_municipality_year,
    aggregate_by_network_year,
    rate,
)
from cartilha.silver.students import LITERATE
from cartilha.silver.targets import get_effective_targets


def indicator_evolution(yearly_totals: DataFrame) -> DataFrame:
    """Compute each municipality's rate change since its first year and since its previous year with students.

    ``yearly_totals`` is the indicator table or the output of ``aggregate_by_municipality_year``. Missing years are
    skipped, not imputed, and ``yearly_change`` divides each change by the number of years elapsed.
    """
    municipality_window = Window.partitionBy("id_municipio").orderBy("ano")
    previous_year = F.lag("ano").over(municipality_window)
    rate_change = F.col("rate") - F.lag("rate").over(municipality_window)
    return yearly_totals.select("id_municipio", "ano", "students", rate()).withColumns(
        {
            "previous_year": previous_year,
            "rate_change": rate_change,
            "yearly_change": rate_change / (F.col("ano") - previous_year),
            "change_since_first": F.col("rate")
            - F.first("rate").over(municipality_window),
        }
    )


def find_decline_streaks(yearly_totals: DataFrame, min_falls: int = 2) -> DataFrame:
    """Find each municipality's maximal streaks of at least ``min_falls`` consecutive year-over-year rate declines."""
    municipality_window = Window.partitionBy("id_municipio").orderBy("ano")
    declines = (
        yearly_totals.select("id_municipio", "ano", rate())
        .withColumn("rate_before", previous_year_value("rate", "id_municipio"))
        .filter("rate < rate_before")
    )
    # Gaps and islands: year minus row number is constant within a streak, so it serves as the streak ID.
    return (
        declines.withColumn(
            "streak", F.col("ano") - F.row_number().over(municipality_window)
        )
        .groupBy("id_municipio", "streak")
        .agg(
            (F.min("ano") - 1).alias("start_year"),
            F.max("ano").alias("end_year"),
            F.count("*").alias("falls"),
            F.max("rate_before").alias("start_rate"),
            F.min("rate").alias("end_rate"),
        )
        .filter(F.col("falls") >= min_falls)
        .drop("streak")
    )


def project_trends(
    students: DataFrame,
    targets: DataFrame,
    horizon: int = TARGET_YEARS[-1],
    min_years: int = 3,
) -> DataFrame:
    """Fit a linear rate trend per municipality and network, and compare its ``horizon`` projection with the target."""
    group_keys = ["id_municipio", "rede"]
    years_from_horizon = F.col("ano") - horizon
    projections = (
        aggregate_by_network_year(students)
        .withColumn("rate", rate())
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("years_observed"),
            F.regr_slope("rate", years_from_horizon).alias("slope"),
            clamp(F.regr_intercept("rate", years_from_horizon), 0, 100).alias(
                "projected_rate"
            ),
        )
        .filter(F.col("years_observed") >= min_years)
    )
    horizon_targets = (
        get_effective_targets(targets, "municipio")
        .filter(F.col("ano_meta") == horizon)
        .select(*group_keys, "target")
    )
    return projections.join(horizon_targets, group_keys, "left").withColumn(
        "gap", F.col("projected_rate") - F.col("target")
    )


def decompose_change(students: DataFrame, directory: DataFrame) -> DataFrame:
    """Decompose each state's year-over-year indicator change into two effects using Kitagawa's (1955) method.

    ``within_municipalities`` sums the municipal changes, each weighted by the municipality's mean share of the state's
    students. ``from_composition`` is the residual: students shifting between municipalities, or some going untested.
    """
    municipalities = aggregate_by_municipality_year(students).withColumns(
        {
            "change": rate() - previous_year_value(rate(), "id_municipio"),
            "students_before": previous_year_value("students", "id_municipio"),
        }
    )
    rate_change = rate() - previous_year_value(rate(), "sigla_uf")
    within_effect = (
        F.col("by_new_size") / F.col("students")
        + F.col("by_old_size") / previous_year_value("students", "sigla_uf")
    ) / 2
    return (
        join_locations(municipalities, directory, "sigla_uf")
        .groupBy("sigla_uf", "ano")
        .agg(
            F.sum("students").alias("students"),
            F.sum("literate").alias("literate"),
            F.zeroifnull(F.sum(F.col("change") * F.col("students"))).alias(
                "by_new_size"
            ),
            F.zeroifnull(F.sum(F.col("change") * F.col("students_before"))).alias(
                "by_old_size"
            ),
        )
        .select(
            "sigla_uf",
            "ano",
            rate(),
            rate_change.alias("rate_change"),
            within_effect.alias("within_municipalities"),
        )
        .filter(all_not_null("rate_change"))
        .withColumn(
            "from_composition", F.col("rate_change") - F.col("within_municipalities")
        )
    )


def count_grade_repeaters(students: DataFrame) -> DataFrame:
    """Count ``repeaters`` per municipality and year: students who were also assessed, anywhere, the previous year.

    ``below_before`` counts repeaters who were below the cutoff then; ``recovered`` counts those of them now literate.
    """
    with_previous_year = students.withColumns(
        {
            "gain": F.col("proficiencia")
            - previous_year_value("proficiencia", "id_aluno"),
            "was_below": ~previous_year_value(LITERATE, "id_aluno"),
        }
    )
    return (
        with_previous_year.filter(all_not_null("id_municipio", "gain"))
        .groupBy("id_municipio", "ano")
        .agg(
            F.count("*").alias("repeaters"),
            F.avg("gain").alias("mean_gain"),
            F.count_if("was_below").alias("below_before"),
            F.count_if(F.col("was_below") & F.col(LITERATE)).alias("recovered"),
        )
        .withColumn("recovery_rate", percent("recovered", "below_before"))
    )
