"""Logistic regression model for the risk that a municipal school network misses its literacy target."""

import json
import logging
from posixpath import dirname
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import LITERACY_CUTOFF
from cartilha.gold.tallies import aggregate_by_network_year
from cartilha.models.history import assemble_features, build_history_features
from cartilha.silver.targets import get_effective_targets
from cartilha.sources.files import HadoopFileSystem, generate_timestamped_name

log = logging.getLogger(__name__)

NETWORK_KEY = ["id_municipio", "rede"]

# Human-readable description of each factor, formatted with its unscaled value.
FACTOR_DESCRIPTIONS = {
    "needed_gain": "target is %+.1f points from last year's rate",
    "last_year_swing": "last year's rate was %+.1f points from that of recent years",
    "score_margin": "recent mean score is %+.1f points from the cutoff",
    "network_size": "%.0f students were assessed last year",
}

# Predicted risk must track the gain needed to reach the target. While their correlation is below this threshold,
# the model is refit with the other coefficients bounded to decreasing fractions of their unconstrained values.
MIN_RISK_GAIN_CORRELATION = 0.8
_WEIGHT_SHRINKAGE_FACTORS = (0.5, 0.25, 0.1, 0.001)

_BASE_RATE_FILE = "base_rate.json"


class BaseRate(NamedTuple):
    """Fallback model for training data that lacks one of the two classes. ``risk`` is None if there is no data."""

    risk: float | None


type RiskModel = LogisticRegressionModel | BaseRate


def build_risk_cases(
    students: DataFrame, targets: DataFrame, cutoff: float = LITERACY_CUTOFF
) -> DataFrame:
    """Build one case per target issued before its ``year``, for networks with students in the previous year.

    ``missed`` is the label, null until the outcome is known. No feature uses data from the target year.
    """
    targets_df = get_effective_targets(
        targets, "municipio", issued_ahead=True
    ).withColumnRenamed("ano_meta", "year")
    return targets_df.join(
        build_history_features(
            aggregate_by_network_year(students), NETWORK_KEY, cutoff
        ),
        [*NETWORK_KEY, "year"],
    ).withColumns(
        {
            "needed_gain": F.col("target") - F.col("rate_prev"),
            "missed": F.col("actual_rate") < F.col("target"),
        }
    )


def training_cases(cases: DataFrame, before_year: int) -> DataFrame:
    """Return the labeled cases from years before ``before_year``."""
    return cases.filter((F.col("year") < before_year) & F.col("missed").isNotNull())


def train(cases: DataFrame, before_year: int) -> RiskModel:
    """Fit the model to the :func:`training_cases`.

    If the training set has a single class or is empty, log a warning and return a :class:`BaseRate`
    holding the Laplace-smoothed miss rate, or None for an empty set.
    """
    labeled_df = training_cases(cases, before_year)
    case_count, missed_count = labeled_df.agg(
        F.count("*"), F.count_if("missed")
    ).first()
    if missed_count in (0, case_count):
        log.warning(
            "No risk model: %d of the %d known cases before %d were missed.",
            missed_count,
            case_count,
            before_year,
        )
        return BaseRate((missed_count + 1) / (case_count + 2) if case_count else None)

    train_df = labeled_df.select(
        assemble_features(_build_features()),
        F.col("missed").cast("double").alias("label"),
    )
    estimator = LogisticRegression(regParam=0.002, tol=1e-5)
    model = unconstrained_model = estimator.fit(train_df)
    for shrinkage in _WEIGHT_SHRINKAGE_FACTORS:
        if (
            _risk_gain_correlation(score(model, labeled_df))
            >= MIN_RISK_GAIN_CORRELATION
        ):
            break
        bounds = [
            shrinkage * abs(weight) + 1e-9
            for weight in unconstrained_model.coefficients.toArray()[1:]
        ]
        lower = [0.05, *(-bound for bound in bounds)]
        upper = [100.0, *bounds]
        estimator.setLowerBoundsOnCoefficients(Matrices.dense(1, len(lower), lower))
        model = estimator.setUpperBoundsOnCoefficients(
            Matrices.dense(1, len(upper), upper)
        ).fit(train_df)
    return model


def save(spark: SparkSession, model: RiskModel, folder: str) -> None:
    """Save the model as a new version in ``folder``, keeping earlier versions."""
    version_path = f"{folder}/{generate_timestamped_name()}"
    if isinstance(model, BaseRate):
        HadoopFileSystem(spark, folder).write_text(
            f"{version_path}/data/{_BASE_RATE_FILE}", json.dumps(model.risk)
        )
    else:
        model.save(version_path)


def load_latest(spark: SparkSession, folder: str) -> RiskModel:
    """Load the latest model version in ``folder``, ignoring incomplete saves."""
    fs = HadoopFileSystem(spark, folder)
    completion_markers = fs.matching(folder, f"*/data/{{_SUCCESS,{_BASE_RATE_FILE}}}")
    if not completion_markers:
        raise LookupError(f"No model has been saved in {folder}.")
    if completion_markers[-1].endswith(_BASE_RATE_FILE):
        return BaseRate(json.loads(fs.read_text(completion_markers[-1])))
    return LogisticRegressionModel.load(dirname(dirname(completion_markers[-1])))


def score(model: RiskModel, cases: DataFrame) -> DataFrame:
    """Add a ``risk`` column with the predicted probability of missing the target."""
    if isinstance(model, BaseRate):
        return cases.withColumn("risk", F.lit(model.risk).cast("double"))
    predictions = model.transform(
        cases.select("*", assemble_features(_build_features()))
    )
    return predictions.select(
        *cases.columns, vector_to_array("probability")[1].alias("risk")
    )


def evaluate(scored_df: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC, Brier score and miss rate for scored, labeled cases. Undefined metrics are None."""
    outcomes = scored_df.select("risk", F.col("missed").cast("double").alias("label"))
    brier_score, miss_rate = outcomes.agg(
        F.avg((F.col("risk") - F.col("label")) ** 2), F.avg("label")
    ).first()
    has_both_classes = brier_score is not None and miss_rate not in (0, 1)
    roc_auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(outcomes)
        if has_both_classes
        else None
    )
    return {
        "roc_area": roc_auc,
        "squared_error": brier_score,
        "missed_share": miss_rate,
    }


def explain(model: RiskModel, cases: DataFrame) -> DataFrame:
    """Return one row per case and factor, with the factor's log-odds contribution relative to the average case.

    The model is linear in the log-odds, so the contributions are exact: adding them to the log-odds of
    ``baseline_risk`` gives the log-odds of ``risk``. ``factor_rank`` 1 has the largest absolute contribution.
    For a :class:`BaseRate`, all contributions are zero.
    """
    features = _build_features()
    raw_values = _factor_values()
    means = [
        value or 0.0 for value in cases.agg(*map(F.avg, features.values())).first()
    ]
    if isinstance(model, BaseRate):
        weights = [0.0] * len(features)
        baseline = F.lit(model.risk).cast("double")
    else:
        log_odds = model.intercept + float(model.coefficients.dot(means))
        weights = model.coefficients
        baseline = 1 / (1 + F.exp(F.lit(-log_odds)))
    factor_structs = []
    for (name, feature), weight, mean in zip(
        features.items(), weights, means, strict=True
    ):
        contribution = (feature - mean) * float(weight)
        factor_structs.append(
            F.struct(
                F.abs(contribution).alias("strength"),
                F.lit(name).alias("factor"),
                F.format_string(FACTOR_DESCRIPTIONS[name], raw_values[name]).alias(
                    "finding"
                ),
                contribution.alias("contribution"),
            )
        )
    ranked_factors = F.posexplode(
        F.sort_array(F.array(factor_structs), asc=False)
    ).alias("index", "part")
    return (
        score(model, cases)
        .select("*", ranked_factors)
        .select(
            *NETWORK_KEY,
            "target",
            "risk",
            baseline.alias("baseline_risk"),
            (F.col("index") + 1).alias("factor_rank"),
            "part.factor",
            "part.finding",
            "part.contribution",
        )
    )


def _risk_gain_correlation(scored_df: DataFrame) -> float:
    """Return the Pearson correlation between risk and needed gain, or 1 if either is constant."""
    stddev_product = F.stddev_pop("risk") * F.stddev_pop("needed_gain")
    return scored_df.agg(
        F.coalesce(
            F.try_divide(F.covar_pop("risk", "needed_gain"), stddev_product), F.lit(1.0)
        )
    ).first()[0]


def _factor_values() -> dict[str, Column]:
    return {
        "needed_gain": F.col("needed_gain"),
        "last_year_swing": F.col("rate_prev") - F.col("rate_recent"),
        "score_margin": F.col("margin_recent"),
        "network_size": F.col("students_prev").cast("double"),
    }


def _build_features() -> dict[str, Column]:
    """Build the scaled feature expressions, with ``needed_gain`` first.

    A ten-point gap is significant for a large network but within noise for a small one, so rate differences are
    divided by their standard error: historical and target-year sampling error combined with 5 points of drift.
    """
    raw_values = _factor_values()
    std_error = F.sqrt(
        50**2 / F.col("students_recent") + 50**2 / F.col("students_prev") + 5**2
    )
    return {
        "needed_gain": raw_values["needed_gain"] / std_error,
        "last_year_swing": raw_values["last_year_swing"] / std_error,
        "score_margin": raw_values["score_margin"] / 50,
        "network_size": F.log(raw_values["network_size"] / 20),
    }
