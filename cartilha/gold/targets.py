"""Comparisons of actual results with literacy targets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.domain import ASSESSMENT_YEARS, LITERACY_CUTOFF, TARGET_YEARS
from cartilha.functions.numbers import percent
from cartilha.gold.tallies import (
    roll_up,
    aggregate_by_network_year,
    rate,
    aggregate_students,
)
from cartilha.operators.joins import join_null_safe, join_lookup
from cartilha.operators.ordering import with_running_totals
from cartilha.operators.reshape import union_aligned
from cartilha.silver.indicators import get_published_rates
from cartilha.silver.students import LITERATE
from cartilha.silver.targets import get_effective_targets
from cartilha.sources.scratch import materialize

TARGET_KEY = ["id_municipio", "rede", "ano_meta"]


def target_vs_actual(students: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each effective municipal target to the actual result for its network and year, if available."""
    actuals = aggregate_by_network_year(students).withColumnRenamed("ano", "ano_meta")
    effective_targets = get_effective_targets(targets, "municipio")
    return _with_outcome(
        effective_targets.join(actuals, TARGET_KEY, "left"), [*TARGET_KEY, "base_year"]
    )


def state_target_vs_actual(
    students: DataFrame, targets: DataFrame, directory: DataFrame
) -> DataFrame:
    """Join each effective state and national target to the actual result for its network and year, if available."""
    join_keys = ["abrangencia", "sigla_uf", "rede", "ano_meta"]
    totals_by_level = (
        aggregate_students(
            students, "id_municipio", "rede", F.col("ano").alias("ano_meta")
        )
        .join(directory.select("id_municipio", "sigla_uf"), "id_municipio", "left")
        .withColumn("abrangencia", F.explode(F.lit(["brasil", "uf"])))
        .withColumn("sigla_uf", F.when(F.col("abrangencia") == "uf", F.col("sigla_uf")))
    )
    effective_targets = union_aligned(
        get_effective_targets(targets, level).withColumn("abrangencia", F.lit(level))
        for level in ("uf", "brasil")
    )
    return _with_outcome(
        join_null_safe(
            effective_targets, roll_up(totals_by_level, *join_keys), join_keys, "left"
        ),
        join_keys,
    )


def compute_effort_to_target(
    students: DataFrame, targets: DataFrame, cutoff: float = LITERACY_CUTOFF
) -> DataFrame:
    """Compute the additional literate students and score points needed to meet each missed, reachable target.

    Students below the cutoff are sorted by descending score. A student is counted if and only if the
    literate students plus those earlier in the sort order would still miss the target.
    """
    group_keys = ["id_municipio", "rede", "ano"]
    score = F.col("proficiencia")
    scores = materialize(students.select(*group_keys, score, LITERATE))
    missed_targets = materialize(
        get_effective_targets(targets, "municipio")
        .withColumn("ano", F.col("ano_meta"))
        .join(aggregate_by_network_year(scores), group_keys)
        .filter((rate() < F.col("target")) & (F.col("target") <= 100))
        .drop("base_year", "score_sum")
    )
    candidates = join_lookup(
        scores.filter(~F.col(LITERATE)), missed_targets, group_keys, "inner"
    )
    return (
        with_running_totals(
            candidates, group_keys, [score.desc()], {"children": F.lit(1)}
        )
        .filter(
            percent(F.col("literate") + F.col("children_so_far") - 1, "students")
            < F.col("target")
        )
        .groupBy(*TARGET_KEY, "target", "students", "literate")
        .agg(
            F.count("*").alias("students_needed"),
            F.sum(cutoff - score).alias("points_needed"),
        )
    )


def risk_features(students: DataFrame, targets: DataFrame) -> DataFrame:
    """Build lagged features and the ``missed`` label for each municipal target.

    To prevent data leakage, only targets issued before their year are included, and only the label uses that year's data.
    """
    years_back = F.col("years_back")

    def lagged_value(lag_years: int, column: str) -> Column:
        return F.max(F.when(years_back == lag_years, F.col(column)))

    history = (
        aggregate_by_network_year(students)
        .select("*", rate(), F.explode(F.lit([0, 1, 2])).alias("years_back"))
        .groupBy("id_municipio", "rede", (F.col("ano") + years_back).alias("ano_meta"))
        .agg(
            lagged_value(1, "students").alias("students_prev"),
            lagged_value(1, "rate").alias("rate_prev"),
            lagged_value(2, "rate").alias("rate_prev2"),
            lagged_value(0, "rate").alias("outcome"),
        )
        .filter("rate_prev IS NOT NULL")
    )
    return (
        get_effective_targets(targets, "municipio", issued_ahead=True)
        .join(history, TARGET_KEY)
        .withColumn("needed_gain", F.col("target") - F.col("rate_prev"))
        .withColumn("missed", F.col("outcome") < F.col("target"))
        .drop("base_year", "outcome")
    )


def dashboard(
    students: DataFrame,
    targets: DataFrame,
    indicators: DataFrame,
    directory: DataFrame,
    network: str = "municipal",
    years: Sequence[int] = ASSESSMENT_YEARS,
    horizon: int = TARGET_YEARS[-1],
) -> DataFrame:
    """Build one wide row per directory municipality with a network's yearly rates, latest published rate and targets."""
    latest_year = years[-1]
    in_network = F.col("rede") == network
    rates = aggregate_students(
        students.filter(in_network), "id_municipio", "ano"
    ).withColumn("rate", rate())
    published_rates = get_published_rates(
        indicators.filter(in_network)
    ).withColumnRenamed("published_rate", "published")
    effective_targets = get_effective_targets(
        targets.filter(in_network), "municipio"
    ).withColumnRenamed("ano_meta", "ano")
    return (
        directory.select("id_municipio", "nome_municipio", "sigla_uf")
        .join(_pivot_by_year(rates, "rate", years), "id_municipio", "left")
        .join(
            _pivot_by_year(published_rates, "published", [latest_year]),
            "id_municipio",
            "left",
        )
        .join(
            _pivot_by_year(effective_targets, "target", sorted({latest_year, horizon})),
            "id_municipio",
            "left",
        )
        .withColumn(
            f"met_{latest_year}",
            F.col(f"rate_{latest_year}") >= F.col(f"target_{latest_year}"),
        )
    )


def _pivot_by_year(df: DataFrame, value_column: str, years: Sequence[int]) -> DataFrame:
    columns = [
        F.max(F.when(F.col("ano") == year, F.col(value_column))).alias(
            f"{value_column}_{year}"
        )
        for year in years
    ]
    return df.filter(F.col("ano").isin(*years)).groupBy("id_municipio").agg(*columns)


def _with_outcome(targets_with_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return targets_with_totals.select(
        *keys, "target", F.zeroifnull("students").alias("students"), rate()
    ).withColumns(
        {
            "gap": F.col("rate") - F.col("target"),
            "met": F.col("rate") >= F.col("target"),
        }
    )
