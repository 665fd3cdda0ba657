"""Forecast each municipality's indicator one year ahead using weighted ridge regression.

Most of a small municipality's year-over-year change is noise. The model learns how much to shrink last year's
rate toward the municipality's multi-year rate, and that rate toward the national rate.
"""

import logging

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.domain import LITERACY_CUTOFF
from cartilha.functions.numbers import clamp
from cartilha.gold.tallies import aggregate_by_municipality_year
from cartilha.models.history import assemble_features, build_history_features

log = logging.getLogger(__name__)


def build_forecast_cases(
    students: DataFrame, cutoff: float = LITERACY_CUTOFF
) -> DataFrame:
    """Build historical features for each municipality and ``year`` from the preceding years."""
    return build_history_features(
        aggregate_by_municipality_year(students), ["id_municipio"], cutoff
    )


def train(cases: DataFrame, before_year: int) -> LinearRegressionModel | None:
    """Fit the yearly rate change on years before ``before_year``, down-weighting small, noisy municipalities.

    Logs a warning and returns None if the training data has fewer than two distinct label values.
    """
    n_students = F.col("students_prev")
    examples = cases.filter(
        (F.col("year") < before_year) & F.col("actual_rate").isNotNull()
    ).select(
        assemble_features(_build_features()),
        (F.col("actual_rate") - F.col("rate_prev")).alias("label"),
        (n_students / (n_students + 20)).alias("weight"),
    )
    if not examples.agg(F.min("label") < F.max("label")).first()[0]:
        log.warning(
            "Too little history before %d for a model; the forecast repeats the previous rate.",
            before_year,
        )
        return None
    return LinearRegression(solver="normal", regParam=0.1, weightCol="weight").fit(
        examples
    )


def predict(model: LinearRegressionModel | None, cases: DataFrame) -> DataFrame:
    """Return each case's ``previous_rate``, ``forecast_rate`` and ``actual_rate`` (null until known)."""
    featurized = cases.select("*", assemble_features(_build_features()))
    return (
        model.transform(featurized)
        if model
        else featurized.withColumn("prediction", F.lit(0.0))
    ).select(
        "id_municipio",
        F.col("rate_prev").alias("previous_rate"),
        "actual_rate",
        clamp(F.col("rate_prev") + F.col("prediction"), 0, 100).alias("forecast_rate"),
    )


def evaluate(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the RMSE of the forecast and of a naive baseline that repeats the previous rate."""

    def rmse(pred_col: str) -> Column:
        return F.sqrt(F.avg((F.col(pred_col) - F.col("actual_rate")) ** 2)).alias(
            f"{pred_col}_rmse"
        )

    return forecasts.agg(rmse("forecast_rate"), rmse("previous_rate")).first().asDict()


def _build_features() -> dict[str, Column]:
    rate_deviation = F.col("rate_prev") - F.col("rate_recent")
    centered_rate = F.col("rate_recent") - 50
    shrinkage_prev = 50 / (50 + F.col("students_prev"))
    shrinkage_recent = 10 / (10 + F.col("students_recent"))
    return {
        "swing": rate_deviation,
        "doubtful_swing": rate_deviation * shrinkage_prev,
        "lead": centered_rate,
        "doubtful_lead": centered_rate * shrinkage_recent,
        "doubt": shrinkage_recent,
        "score_margin": F.col("margin_recent") * (1 - shrinkage_recent),
    }
