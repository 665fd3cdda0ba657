"""Sample composition adjustments: nonresponse weights, and effects controlling for school network and year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.gold.tallies import aggregate_by_network_year
from cartilha.operators.alternating import Margin, fit_alternately
from cartilha.quality.students import count_listed_and_scored


def compute_nonresponse_factors(results: DataFrame, passes: int = 10) -> DataFrame:
    """Compute the ``factor`` that weights scored students up to listed totals, per year, municipality and network.

    Uses raking (iterative proportional fitting): each pass scales the factors to match the listed totals by
    municipality, then by network. Each cell's factor is therefore the product of a municipality and a network factor.
    """
    cells_df = count_listed_and_scored(results, "ano", "id_municipio", "rede").filter(
        "scored > 0"
    )
    listed_count = F.col("listed")
    scored_count = F.col("scored")
    fitted_df = fit_alternately(
        cells_df,
        fine=Margin(
            "by_municipality",
            ["ano", "id_municipio"],
            listed_count,
            scored_count * F.col("by_network"),
        ),
        coarse=Margin(
            "by_network",
            ["ano", "rede"],
            listed_count,
            scored_count * F.col("by_municipality"),
        ),
        start=1.0,
        passes=passes,
        fine_first=True,
    )
    return fitted_df.select(
        *cells_df.columns,
        (F.col("by_municipality") * F.col("by_network")).alias("factor")
    )


def estimate_municipality_effects(students: DataFrame, passes: int = 10) -> DataFrame:
    """Estimate each municipality's deviation from the national mean score, raw and adjusted for network and year.

    Fits ``score = network-year level + municipality effect`` by backfitting. The levels are fitted first, so
    they absorb the national mean and the effects are deviations from it.
    """
    student_count = F.col("students")
    score_sum = F.col("score_sum")
    fitted_df = fit_alternately(
        aggregate_by_network_year(students).drop("literate"),
        fine=Margin(
            "effect",
            ["id_municipio"],
            score_sum - student_count * F.col("level"),
            student_count,
        ),
        coarse=Margin(
            "level",
            ["rede", "ano"],
            score_sum - student_count * F.col("effect"),
            student_count,
        ),
        start=0.0,
        passes=passes,
        fine_first=False,
    )
    mean_score = F.sum(score_sum) / F.sum(student_count)
    national_mean = F.lit(fitted_df.agg(mean_score).first()[0])
    return fitted_df.groupBy("id_municipio").agg(
        F.sum(student_count).alias("students"),
        (mean_score - national_mean).alias("raw_effect"),
        F.max("effect").alias("adjusted_effect"),
    )
