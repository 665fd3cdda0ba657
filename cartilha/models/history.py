"""Point-in-time features shared by the predictive models, built from data available before each year began."""

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.domain import LITERACY_CUTOFF
from cartilha.functions.numbers import clamp, percent
from cartilha.gold.tallies import rate

RECENT_YEARS = 4


def build_history_features(
    aggregates: DataFrame, key_cols: Sequence[str], cutoff: float = LITERACY_CUTOFF
) -> DataFrame:
    """Build features from yearly aggregates, with one row per key and ``year`` that follows a year with students.

    The ``_prev`` columns cover the previous year and the ``_recent`` columns a rolling window of ``RECENT_YEARS``;
    ``margin_recent`` is that window's mean score minus the cutoff. Only ``actual_rate`` comes from ``year`` itself.
    """
    year_window = Window.partitionBy(*key_cols).orderBy("ano")

    def rolling_sum(column: str) -> Column:
        return F.sum(column).over(year_window.rangeBetween(1 - RECENT_YEARS, 0))

    year = F.col("ano") + 1
    return aggregates.select(
        *key_cols,
        year.alias("year"),
        F.col("students").alias("students_prev"),
        rate().alias("rate_prev"),
        rolling_sum("students").alias("students_recent"),
        percent(rolling_sum("literate"), rolling_sum("students")).alias("rate_recent"),
        # Clamp so that a single outlier score cannot dominate a model.
        clamp(
            rolling_sum("score_sum") / rolling_sum("students") - cutoff, -100, 100
        ).alias("margin_recent"),
        F.when(
            F.lead("ano").over(year_window) == year, F.lead(rate()).over(year_window)
        ).alias("actual_rate"),
    )


def assemble_features(features: Mapping[str, Column]) -> Column:
    return array_to_vector(
        F.array([value.cast("double") for value in features.values()])
    ).alias("features")
