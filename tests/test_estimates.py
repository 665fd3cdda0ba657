"""Test estimates against exact values, and iterative fits against row-level reference implementations."""

import numpy as np
import pytest

from cartilha.estimates import queries
from cartilha.estimates.bootstrap import estimate_indicator_error
from cartilha.estimates.sketches import distinct_students, merge_student_sketches
from cartilha.silver.indicators import municipality_directory
from tests.support import (
    assert_same_rows,
    run_duckdb,
    register,
    result,
    rows,
    source,
    make_students_df,
)

parametrize_folders = pytest.mark.parametrize(
    "folder", ["sample_folder", "hostile_folder"], indirect=True
)


@parametrize_folders
def test_distinct_student_estimates_are_within_five_percent(spark, folder):
    exact = run_duckdb(
        folder,
        """SELECT sigla_uf, ano, count(DISTINCT id_aluno) FROM ${silver.typed_results}
        JOIN diretorio_municipio USING (id_municipio)
        WHERE id_aluno IS NOT NULL AND ano IS NOT NULL AND sigla_uf IS NOT NULL GROUP BY CUBE (sigla_uf, ano)""",
    )
    expected = [
        (state, year, pytest.approx(count, rel=0.05, abs=2))
        for state, year, count in rows(exact)
    ]
    assert rows(queries.distinct_students(spark, folder)) == expected


def test_overlapping_loads_merge_into_stored_sketches(spark, lake):
    table = lake.gold["sketches"]
    directory = municipality_directory(register(spark, A="AA"))
    for ids in (range(0, 60), range(40, 100)):
        merge_student_sketches(
            table,
            source(spark, "alunos", [result(f"s{n}", None) for n in ids]),
            directory,
        )
    assert rows(distinct_students(table.read()), "distinct_students") == [(100,)] * 4


@parametrize_folders
def test_quantile_rank_error_is_within_one_percent(spark, folder):
    groups = run_duckdb(
        folder,
        """SELECT sigla_uf, ano, list(score) FROM ${gold.placed_students}
        WHERE sigla_uf IS NOT NULL GROUP BY GROUPING SETS ((sigla_uf, ano), ano)""",
    )
    for estimate, (*group, scores) in zip(
        rows(queries.score_quantiles(spark, folder)), rows(groups), strict=True
    ):
        scores, count = np.array(scores), len(scores)
        assert estimate[:3] == (*group, count)
        for probability, quantile in zip((0.1, 0.5, 0.9), estimate[3:], strict=True):
            assert sum(scores < quantile) <= (probability + 0.01) * count + 1
            assert sum(scores <= quantile) >= (probability - 0.01) * count - 1


def weighted_rates(folder):
    """Return the student count, weighted rate and linearised standard error per state and year.

    The error is null where a small sample or a dominant weight makes it unreliable.
    """
    exact = run_duckdb(
        folder,
        """WITH weighted AS (
            SELECT sigla_uf, ano, peso_aluno AS w, is_literate::INT AS y,
                sum(w * y) OVER state / sum(w) OVER state AS p
            FROM ${gold.placed_students} WHERE w > 0 AND sigla_uf IS NOT NULL
            WINDOW state AS (PARTITION BY sigla_uf, ano)
        )
        SELECT sigla_uf, ano, count(*), 100 * max(p),
            CASE WHEN count(*) >= 100 AND max(w) <= sum(w) / 20 THEN 100 * sqrt(sum((w * (y - p)) ** 2)) / sum(w) END
        FROM weighted GROUP BY ALL""",
    )
    return rows(exact)


def test_bootstrap_error_is_close_to_linearised_error(spark, sample_folder):
    pairs = zip(
        rows(queries.indicator_error(spark, sample_folder)),
        weighted_rates(sample_folder),
        strict=True,
    )
    ratios = [estimate[-1] / exact[-1] for estimate, exact in pairs if exact[-1]]
    assert ratios and all(0.7 <= ratio <= 1.3 for ratio in ratios)


def test_edge_case_weights_give_exact_rates_and_non_null_errors(spark, hostile_folder):
    estimates = rows(queries.indicator_error(spark, hostile_folder))
    assert_same_rows(
        [row[:-1] for row in estimates],
        [row[:-1] for row in weighted_rates(hostile_folder)],
    )
    assert all(error >= 0 for *_, error in estimates)


def test_bootstrap_is_deterministic_and_accurate_for_large_equal_weight_sample(spark):
    students = make_students_df(spark, {("A", 2025): [700, 800] * 1250})
    directory = municipality_directory(register(spark, A="AA"))
    first, second = (
        rows(estimate_indicator_error(students.repartition(n), directory), "std_error")
        for n in (1, 5)
    )
    assert_same_rows(first, second)
    assert first == [(pytest.approx(1.0, rel=0.15),)]


def test_raking_matches_iterative_proportional_fitting(spark, hostile_folder):
    cells = run_duckdb(
        hostile_folder,
        """SELECT ano, id_municipio, rede, count(DISTINCT id_aluno) AS listed,
            count(DISTINCT id_aluno) FILTER (proficiencia IS NOT NULL) AS scored, 1e0 AS factor
        FROM ${silver.typed_results}
        WHERE origin = 'batch' AND ano IS NOT NULL AND id_municipio IS NOT NULL AND rede IS NOT NULL
        GROUP BY ano, id_municipio, rede HAVING scored > 0""",
    ).to_pandas()
    for margin in ["id_municipio", "rede"] * 10:
        groups = cells.assign(standing_for=cells.factor * cells.scored).groupby(
            ["ano", margin]
        )
        cells["factor"] *= groups.listed.transform(
            "sum"
        ) / groups.standing_for.transform("sum")
    assert_same_rows(
        queries.nonresponse_factors(spark, hostile_folder),
        list(cells.itertuples(index=False)),
    )


def test_municipality_effects_match_student_level_backfitting(spark, hostile_folder):
    students = run_duckdb(
        hostile_folder,
        "FROM ${gold.placed_students} WHERE id_municipio IS NOT NULL AND rede IS NOT NULL",
    ).to_pandas()
    deviation = students.score - students.score.mean()
    effect = 0
    for _ in range(10):
        network_effect = (
            (deviation - effect)
            .groupby([students.rede, students.ano])
            .transform("mean")
        )
        effect = (
            (deviation - network_effect)
            .groupby(students.id_municipio)
            .transform("mean")
        )
    by_municipality = students.assign(deviation=deviation, effect=effect).groupby(
        "id_municipio"
    )
    expected = by_municipality.agg(
        {"score": "size", "deviation": "mean", "effect": "max"}
    )
    assert_same_rows(
        queries.municipality_effects(spark, hostile_folder), list(expected.itertuples())
    )
