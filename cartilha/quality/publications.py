"""Check the published indicators and targets against each other and against the student data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.domain import ASSESSMENT_YEARS, TARGET_YEARS
from cartilha.functions.nulls import all_not_null
from cartilha.functions.numbers import clamp, finite
from cartilha.gold.tallies import (
    roll_up,
    join_locations,
    aggregate_by_network_year,
    rate,
)
from cartilha.silver.indicators import get_published_rates
from cartilha.silver.students import filter_valid_results
from cartilha.silver.targets import get_effective_targets


def reconcile_municipality_rates(
    students: DataFrame, indicators: DataFrame, tolerance: float = 5
) -> DataFrame:
    """Compare published rates with rates computed from student data, by municipality, year and network."""
    return _reconcile(
        aggregate_by_network_year(students), indicators, "id_municipio", tolerance
    )


def reconcile_state_rates(
    students: DataFrame,
    indicators: DataFrame,
    directory: DataFrame,
    tolerance: float = 5,
) -> DataFrame:
    """Compare published rates with rates computed from student data, by state, year and network."""
    states = roll_up(
        join_locations(aggregate_by_network_year(students), directory, "sigla_uf"),
        "sigla_uf",
        "ano",
        "rede",
    )
    return _reconcile(states, indicators, "sigla_uf", tolerance)


def check_target_consistency(
    students: DataFrame, targets: DataFrame, directory: DataFrame
) -> DataFrame:
    """Compare each state target with ``implied_target``, the state's rate if every municipality exactly met its own.

    Each municipality and network is weighted by its student count in its latest assessed year. Targets are capped
    at 100, the highest achievable rate.
    """
    join_keys = ["sigla_uf", "rede", "ano_meta"]
    weights = (
        aggregate_by_network_year(students)
        .groupBy("id_municipio", "rede")
        .agg(F.max_by("students", "ano").alias("students"))
    )
    weight = F.col("students")
    implied_targets = (
        join_locations(
            get_effective_targets(targets, "municipio").join(
                weights, ["id_municipio", "rede"]
            ),
            directory,
            "sigla_uf",
        )
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("municipalities"),
            (F.sum(weight * clamp(F.col("target"), 0, 100)) / F.sum(weight)).alias(
                "implied_target"
            ),
        )
    )
    return (
        get_effective_targets(targets, "uf")
        .join(implied_targets, join_keys, "left")
        .select(
            *join_keys,
            "target",
            F.zeroifnull("municipalities").alias("municipalities"),
            "implied_target",
        )
        .withColumn("gap", F.col("implied_target") - F.col("target"))
    )


def find_target_revisions(targets: DataFrame) -> DataFrame:
    """Return the versions of municipal targets that have conflicting values or differ from the previous version."""
    keys = ["id_municipio", "rede", "ano_meta"]
    window = Window.partitionBy(*keys).orderBy("ano")
    return (
        targets.filter(
            (F.col("abrangencia") == "municipio")
            & all_not_null(*keys, "ano", "meta_percentual")
        )
        .groupBy(*keys, "ano")
        .agg(
            F.max("meta_percentual").alias("target"),
            F.count_distinct("meta_percentual").alias("stated_values"),
        )
        .withColumns(
            {
                "previous_base_year": F.lag("ano").over(window),
                "previous_target": F.lag("target").over(window),
            }
        )
        .withColumn("revision", F.col("target") - F.col("previous_target"))
        .filter("stated_values > 1 OR revision != 0")
    )


def coverage_gaps(
    directory: DataFrame,
    results: DataFrame,
    indicators: DataFrame,
    targets: DataFrame,
    years: Sequence[int] = ASSESSMENT_YEARS,
) -> DataFrame:
    """Return the years in which each municipality in the directory lacks scored students, a published rate or a target.

    ``has_target`` is null for years outside ``TARGET_YEARS``.
    """
    flag_sources = {
        "has_students": (filter_valid_results(results), "ano"),
        "has_indicator": (
            indicators.filter(finite("taxa_alfabetizacao").isNotNull()),
            "ano",
        ),
        "has_target": (targets.filter(all_not_null("meta_percentual")), "ano_meta"),
    }
    coverage = directory.select("id_municipio")
    for flag, (df, year_col) in flag_sources.items():
        year_flags = [
            F.bool_or(F.col(year_col) == year).alias(f"{flag}_{year}") for year in years
        ]
        coverage = coverage.join(
            df.groupBy("id_municipio").agg(*year_flags), "id_municipio", "left"
        )

    def get_flag(flag: str, year: int) -> Column:
        is_applicable = flag != "has_target" or year in TARGET_YEARS
        return F.when(
            F.lit(is_applicable), F.coalesce(f"{flag}_{year}", F.lit(False))
        ).alias(flag)

    structs = [
        F.struct(
            F.lit(y).cast("bigint").alias("ano"),
            *[get_flag(flag, y) for flag in flag_sources],
        )
        for y in years
    ]
    return coverage.select("id_municipio", F.inline(F.array(structs))).filter(
        "NOT has_students OR NOT has_indicator OR NOT has_target"
    )


def _reconcile(
    aggregates: DataFrame, indicators: DataFrame, location_col: str, tolerance: float
) -> DataFrame:
    join_keys = [location_col, "ano", "rede"]
    computed = aggregates.select(*join_keys, "students", rate().alias("computed_rate"))
    difference = F.col("computed_rate") - F.col("published_rate")
    status = (
        F.when(~all_not_null("computed_rate"), "only_published")
        .when(~all_not_null("published_rate"), "only_computed")
        .when(F.abs(difference) <= tolerance, "close")
        .otherwise("differs")
    )
    return computed.join(
        get_published_rates(indicators, location_col), join_keys, "full"
    ).withColumns(
        {
            "students": F.zeroifnull("students"),
            "difference": difference,
            "status": status,
        }
    )
