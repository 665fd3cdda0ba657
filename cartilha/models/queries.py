"""Entry points for running the models. ``data`` is a folder of source tables or a lake; see ``cartilha.workspace``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import ASSESSMENT_YEARS
from cartilha.functions.nulls import all_not_null
from cartilha.models import forecast, profiles, risk
from cartilha.models.metrics import report_metrics
from cartilha.session import run_concurrently
from cartilha.sources.scratch import materialize
from cartilha.workspace import Data, Workspace, get_workspace

LATEST_YEAR = ASSESSMENT_YEARS[-1]


def target_risk_backtest(
    spark: SparkSession, data: Data, year: int = LATEST_YEAR
) -> DataFrame:
    """Train the risk model on the years before ``year``, save it and evaluate it on that year's outcomes."""
    workspace = get_workspace(spark, data)
    lake = workspace.lake
    cases = _materialize_risk_cases(workspace)
    model = risk.train(cases, before_year=year)
    scored = risk.score(
        model, cases.filter((F.col("year") == year) & all_not_null("missed"))
    )
    training_metrics = {
        "training_cases": float(risk.training_cases(cases, year).count())
    }
    run_concurrently(
        spark,
        [
            lambda: risk.save(spark, model, lake.model_folder("target_risk_backtest")),
            lambda: report_metrics(
                lake, "target_risk", year, risk.evaluate(scored) | training_metrics
            ),
        ],
    )
    return scored.select(*risk.NETWORK_KEY, "target", "needed_gain", "missed", "risk")


def target_risk_next_year(
    spark: SparkSession, data: Data, year: int = LATEST_YEAR + 1
) -> DataFrame:
    """Train and save the risk model on all known outcomes; publish and return the saved model's scores for ``year``."""
    workspace = get_workspace(spark, data)
    cases = _materialize_risk_cases(workspace)
    model_dir = workspace.lake.model_folder("target_risk")
    risk.save(spark, risk.train(cases, before_year=year), model_dir)
    scored = risk.score(
        risk.load_latest(spark, model_dir), cases.filter(F.col("year") == year)
    )
    return workspace.lake.gold["target_risk"].publish(
        scored.select(*risk.NETWORK_KEY, "target", "needed_gain", "risk")
    )


def target_risk_explanations(
    spark: SparkSession, data: Data, year: int = LATEST_YEAR + 1
) -> DataFrame:
    """Return each municipal network's risk factors for ``year`` as human-readable text, strongest first."""
    workspace = get_workspace(spark, data)
    cases = _materialize_risk_cases(workspace)
    explained = risk.explain(
        risk.train(cases, before_year=year), cases.filter(F.col("year") == year)
    )
    return explained.join(
        workspace.directory().select("id_municipio", "nome_municipio", "sigla_uf"),
        "id_municipio",
        "left",
    )


def indicator_forecast(
    spark: SparkSession, data: Data, year: int = LATEST_YEAR
) -> DataFrame:
    """Forecast each municipality's indicator for ``year`` from earlier years only, alongside the actual value."""
    workspace = get_workspace(spark, data)
    cases = materialize(
        forecast.build_forecast_cases(workspace.students(), workspace.cutoff)
    )
    held_out = cases.filter((F.col("year") == year) & all_not_null("actual_rate"))
    forecasts = forecast.predict(forecast.train(cases, before_year=year), held_out)
    report_metrics(
        workspace.lake, "indicator_forecast", year, forecast.evaluate(forecasts)
    )
    return forecasts


def municipality_profiles(spark: SparkSession, data: Data) -> DataFrame:
    """Cluster the municipalities into five profiles."""
    return profiles.cluster_municipalities(get_workspace(spark, data).students())


def _materialize_risk_cases(workspace: Workspace) -> DataFrame:
    return materialize(
        risk.build_risk_cases(
            workspace.students("rede"), workspace.targets("municipio"), workspace.cutoff
        )
    )
