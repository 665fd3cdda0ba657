"""Test the models on a held-out year of synthetic data in which each municipality has a constant true rate."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartilha.domain import EXPECTED_KEYS
from cartilha.models import forecast, queries, risk
from cartilha.models.metrics import MODEL_METRICS
from cartilha.models.profiles import cluster_municipalities
from cartilha.silver.students import clean_students
from cartilha.silver.targets import unpivot_targets
from cartilha.workspace import FolderWorkspace
from tests.support import (
    assert_same_rows,
    run_duckdb,
    result,
    rows,
    source,
    make_students_df,
)


@pytest.fixture(scope="module")
def country(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("country")
    rng = np.random.default_rng(3)
    results = [
        result(None, 800),
        result("absurd", 1e9, town="0"),
        result("nowhere", 800, town=None),
    ]
    target_rows = [("0", None, None, *[np.nan] * 8)]
    for town in map(str, range(250)):
        mean_score = rng.normal(750, 25)
        num_students = int(rng.lognormal(2.6, 0.7)) + 1
        target_rows.append((town, 2023, "municipal", None, *[rng.uniform(25, 85)] * 7))
        for year in range(2022, 2027):
            scores = rng.normal(mean_score, 50, num_students).round(1)
            results += [
                result(f"{town} {n}", score, town=town, year=year)
                for n, score in enumerate(scores)
            ]
    for table, records in (
        dict.fromkeys(EXPECTED_KEYS, [])
        | {"alunos": results, "meta_municipio": target_rows}
    ).items():
        source(spark, table, records).write.parquet(str(folder / f"{table}.parquet"))
    return str(folder)


def roc_area(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def log_odds(probability):
    return np.log(probability / (1 - probability))


def test_risk_backtest_beats_base_rate_and_records_metrics(spark, country):
    workspace = FolderWorkspace(spark, country)
    cases = run_duckdb(country, "FROM ${gold.risk_features}").to_pandas()
    scored = queries.target_risk_backtest(spark, workspace).toArrow().to_pandas()
    held_out = cases[cases.ano_meta == 2026][scored.columns[:-1]]
    assert_same_rows(
        list(scored[held_out.columns].itertuples(index=False)),
        list(held_out.itertuples(index=False)),
    )
    brier_score = ((scored.risk - scored.missed) ** 2).mean()
    base_rate = cases[cases.ano_meta < 2026].missed.mean()
    assert brier_score < ((base_rate - scored.missed) ** 2).mean()
    assert roc_area(scored.risk, scored.missed) >= roc_area(
        scored.needed_gain, scored.missed
    )
    metrics = dict(rows(workspace.lake.ops[MODEL_METRICS].read(), "metric", "value"))
    assert metrics["squared_error"] == pytest.approx(brier_score)
    assert metrics["roc_area"] == pytest.approx(
        roc_area(scored.risk, scored.missed), abs=1e-3
    )


def test_next_year_risk_correlates_with_needed_gain_and_contributions_sum_to_log_odds(
    spark, country
):
    workspace = FolderWorkspace(spark, country)
    risks = (
        queries.target_risk_next_year(spark, workspace)
        .toArrow()
        .to_pandas()
        .set_index("id_municipio")
    )
    assert len(risks) == workspace.lake.gold["target_risk"].read().count() == 250
    assert risks.risk.rank().corr(risks.needed_gain.rank()) > 0.6
    factors = (
        queries.target_risk_explanations(spark, workspace)
        .toArrow()
        .to_pandas()
        .sort_values("factor_rank")
    )
    for town, town_factors in factors.groupby("id_municipio"):
        assert town_factors.contribution.abs().is_monotonic_decreasing
        explained_log_odds = (
            log_odds(town_factors.baseline_risk.iloc[0])
            + town_factors.contribution.sum()
        )
        assert explained_log_odds == pytest.approx(log_odds(risks.risk[town]), abs=1e-6)


def test_load_latest_raises_without_saved_model(spark, lake):
    with pytest.raises(LookupError, match="No model"):
        risk.load_latest(spark, lake.model_folder("target_risk"))


def test_forecast_beats_previous_year_baseline(spark, country):
    forecasts = queries.indicator_forecast(spark, country).toArrow().to_pandas()
    mse = (
        forecasts[["forecast_rate", "previous_rate"]]
        .sub(forecasts.actual_rate, axis=0)
        .pow(2)
        .mean()
    )
    assert len(forecasts) == 250 and forecasts.forecast_rate.between(0, 100).all()
    assert mse.forecast_rate < 0.9 * mse.previous_rate


def test_forecast_has_no_target_leakage_and_works_without_training_history(spark):
    def run_forecast(scores_2026):
        cases = forecast.build_forecast_cases(
            make_students_df(spark, {("A", 2025): [700, 800], ("A", 2026): scores_2026})
        )
        return rows(
            forecast.predict(forecast.train(cases, 2026), cases.where("year = 2026")),
            "forecast_rate",
        )

    assert run_forecast([400]) == run_forecast([900] * 5) == [(50.0,)]


def test_clusters_are_compact_and_numbered_by_rate(spark, country):
    profiles = queries.municipality_profiles(spark, country).toArrow().to_pandas()
    features = pd.concat(
        [profiles.rate, profiles.score_sd, np.log(profiles.students)], axis=1
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(profiles.profile_id).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.rate.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == profiles.profile_id).mean() >= 0.9
    assert (
        squared_distances[np.arange(len(profiles)), profiles.profile_id].sum()
        <= 0.55 * (scaled**2).to_numpy().sum()
    )


def test_clustering_handles_identical_or_no_eligible_municipalities(spark):
    students = make_students_df(spark, {(town, 2025): [700, 800] * 15 for town in "AB"})
    assert rows(cluster_municipalities(students), "profile_id") == [(0,), (0,)]
    assert cluster_municipalities(students, min_students=31).isEmpty()


def test_risk_correlates_with_needed_gain_when_a_third_of_scores_are_tied(
    spark, sample_folder
):
    workspace = FolderWorkspace(spark, sample_folder)
    score_with_ties = F.when(F.pmod(F.xxhash64("id_aluno"), 3) == 0, "700").otherwise(
        F.col("proficiencia")
    )
    students = clean_students(
        workspace.raw("alunos").withColumn("proficiencia", score_with_ties)
    )
    cases = risk.build_risk_cases(students, workspace.targets("municipio")).checkpoint()
    risks = (
        risk.score(risk.train(cases, 2027), cases.where("year = 2027"))
        .toArrow()
        .to_pandas()
    )
    assert risks.risk.rank().corr(risks.needed_gain.rank()) >= 0.6
    missed_share = (
        cases.where("year = 2026").agg(F.avg(F.col("missed").cast("int"))).first()[0]
    )
    assert risks.risk.mean() == pytest.approx(missed_share, abs=0.15)


@pytest.mark.parametrize(
    "years, expected", [([2026], None), ([2024, 2025, 2026], 0.75)]
)
def test_training_warns_and_fits_no_model_without_both_classes(
    spark, lake, caplog, years, expected
):
    target_row = "A", 2023, "municipal", None, *[80.0] * 7
    targets = unpivot_targets(
        {"municipio": source(spark, "meta_municipio", [target_row])}
    )
    cases = risk.build_risk_cases(
        make_students_df(spark, {("A", year): [710] for year in years}),
        targets,
        cutoff=720,
    )
    risk.save(spark, risk.train(cases, 2027), lake.model_folder("risk"))
    explanations = risk.explain(
        risk.load_latest(spark, lake.model_folder("risk")), cases.where("year = 2027")
    )
    assert (
        set(rows(explanations, "risk", "contribution")) == {(expected, 0.0)}
        and "No risk model" in caplog.text
    )
    assert ("recent mean score is -10.0 points from the cutoff",) in rows(
        explanations, "finding"
    )
