"""Tests for gold metrics on small, hand-checkable cases, and for incremental refresh of the indicator table."""

import pytest

from cartilha.gold import build
from cartilha.gold.indicator import municipality_indicator, compute_school_indicator
from cartilha.gold.inequality import compute_score_gini
from cartilha.gold.rankings import rank_municipalities, select_priority_municipalities
from cartilha.gold.tallies import aggregate_by_municipality_year
from cartilha.gold.targets import (
    compute_effort_to_target,
    risk_features,
    target_vs_actual,
)
from cartilha.gold.trends import (
    decompose_change,
    find_decline_streaks,
    count_grade_repeaters,
    indicator_evolution,
)
from cartilha.silver.indicators import municipality_directory
from cartilha.silver.student_table import write_students
from cartilha.silver.students import clean_students, union_results
from cartilha.silver.targets import unpivot_targets
from tests.support import (
    assert_same_rows,
    event,
    list_matching_files,
    register,
    result,
    rows,
    source,
    stop,
    make_students_df,
)

PASS, FAIL = 800, 700


@pytest.fixture
def directory(spark):
    return municipality_directory(register(spark, A="AA", B="AA", C="AA", D="DD"))


def make_targets_df(spark, **percentages):
    """Build targets issued in 2023, using each municipality's given percentage for every year."""
    records = [
        (town, 2023, "municipal", None, *[float(target)] * 7)
        for town, target in percentages.items()
    ]
    return unpivot_targets({"municipio": source(spark, "meta_municipio", records)})


def test_target_met_is_true_at_exact_target_and_null_without_students(spark):
    students = make_students_df(spark, {("A", 2025): [PASS] * 29 + [FAIL] * 21})
    comparison = target_vs_actual(students, make_targets_df(spark, A=58)).filter(
        "ano_meta IN (2025, 2026)"
    )
    assert rows(comparison, "ano_meta", "students", "gap", "met") == [
        (2025, 50, 0.0, True),
        (2026, 0, None, None),
    ]


def test_effort_counts_only_required_students_closest_to_cutoff(spark):
    students = make_students_df(
        spark, {(town, 2025): [PASS, 740, 733, 733, 500] for town in "ABC"}
    )
    effort = compute_effort_to_target(
        students, make_targets_df(spark, A=60, B=20, C=101)
    )
    assert rows(effort, "id_municipio", "students_needed", "points_needed") == [
        ("A", 2, 3.0 + 10.0)
    ]


def test_target_year_results_do_not_leak_into_risk_features(spark):
    prior_year = {(town, 2024): [PASS, FAIL] for town in "AB"}
    students = make_students_df(
        spark, prior_year | {("A", 2025): [PASS], ("B", 2025): [FAIL] * 3}
    )
    features = (
        risk_features(students, make_targets_df(spark, A=70, B=70))
        .filter("ano_meta = 2025")
        .drop("id_municipio")
    )
    assert rows(features) == [
        ("municipal", 2025, 70.0, 2, 50.0, None, 20.0, missed)
        for missed in (False, True)
    ]


def test_evolution_annualises_change_across_missing_years(spark):
    students = make_students_df(spark, {("A", 2022): [FAIL], ("A", 2026): [PASS]})
    evolution = indicator_evolution(aggregate_by_municipality_year(students))
    assert rows(evolution, "previous_year", "rate_change", "yearly_change") == [
        (2022, 100.0, 25.0),
        (None, None, None),
    ]


def test_unchanged_rate_or_missing_year_ends_decline_streak(spark):
    pass_counts = {"A": [4, 3, 2, 2, 1], "B": [4, 3, None, 2, 1]}
    scores = {
        (town, year): [PASS] * passed + [FAIL] * (4 - passed)
        for town, yearly_counts in pass_counts.items()
        for year, passed in enumerate(yearly_counts, start=2022)
        if passed
    }
    assert rows(
        find_decline_streaks(
            aggregate_by_municipality_year(make_students_df(spark, scores))
        )
    ) == [("A", 2022, 2024, 2, 100, 50)]


def test_tied_rates_share_a_rank_and_leave_a_gap(spark, directory):
    scores_by_town = {
        "A": [PASS, FAIL, FAIL],
        "B": [PASS, FAIL, FAIL] * 7,
        "C": [FAIL],
        "D": [PASS],
        "unlisted": [PASS],
    }
    students = make_students_df(
        spark, {(town, 2025): scores for town, scores in scores_by_town.items()}
    )
    ranks = rows(
        rank_municipalities(students, directory, 1),
        "id_municipio",
        "national_rank",
        "state_rank",
    )
    assert ranks == [("A", 2, 1), ("B", 2, 1), ("C", 4, 3), ("D", 1, 1)]


def test_priority_list_stops_when_cumulative_share_is_exactly_half(spark, directory):
    students = make_students_df(
        spark, {("A", 2025): [FAIL], ("B", 2025): [FAIL] * 3, ("C", 2025): [FAIL] * 2}
    )
    assert rows(
        select_priority_municipalities(students, directory),
        "id_municipio",
        "cumulative_share",
    ) == [("B", 50.0)]


def test_gini_matches_pairwise_definition(spark, directory):
    scores = [1, 400, 400, 743, 950, 950, 950]
    abs_diff_sum = sum(abs(x - y) for x in scores for y in scores)
    gini = compute_score_gini(
        make_students_df(spark, {("A", 2025): [*scores, 0, -5]}), directory
    ).select("students", "gini")
    assert_same_rows(
        gini, [(len(scores), abs_diff_sum / (2 * len(scores) * sum(scores)))]
    )


def test_state_rate_can_rise_from_composition_effect_alone(spark, directory):
    scores = {
        ("A", 2024): [PASS],
        ("B", 2024): [FAIL] * 3,
        ("A", 2025): [PASS] * 3,
        ("B", 2025): [FAIL],
    }
    decomposition = decompose_change(make_students_df(spark, scores), directory)
    assert rows(
        decomposition, "rate_change", "within_municipalities", "from_composition"
    ) == [(50.0, 0.0, 50.0)]


def test_small_group_rates_are_suppressed_for_school_and_rest_of_municipality(spark):
    results = [result(f"s{n}", PASS, school=1) for n in range(10)] + [
        result("alone", FAIL, school=2)
    ]
    schools = compute_school_indicator(clean_students(source(spark, "alunos", results)))
    assert rows(schools, "id_escola", "rate", "others_rate") == [
        (1, 100.0, None),
        (2, None, 100.0),
    ]


def test_repeaters_are_counted_in_municipality_of_repeated_grade(spark):
    moved = [
        result("moved", 700, town=None, year=2024),
        result("moved", 760, town="B", year=2025),
    ]
    skipped_year = [result("paused", 700, year=2023), result("paused", 760, year=2025)]
    assert rows(
        count_grade_repeaters(
            clean_students(source(spark, "alunos", moved + skipped_year))
        )
    ) == [("B", 2025, 1, 60.0, 1, 1, 100.0)]


def test_retry_of_interrupted_refresh_matches_full_rebuild(
    spark, lake, directory, monkeypatch
):
    students = lake.silver["alunos"]
    indicator = lake.gold[build.INDICATOR]
    audit = lake.ops["audit"]
    results = [
        result("moves", FAIL, year=2026),
        result("improves", 750, town="C", year=2026),
        result("earlier", PASS),
    ]
    history = source(spark, "alunos", results)
    events = source(
        spark,
        "alunos_streaming",
        [event("moves", 800.0, town="B"), event("improves", 900.0, town="C")],
    )
    write_students(union_results(history), students)
    build.write_indicator(students.read(), directory, indicator)
    unaffected_files = list_matching_files(indicator, "ano = 2025")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="planned"):
        patch.setattr(build, "merge_changes", stop)
        build.refresh_indicator(events, students, indicator, directory, audit)
    changes = build.refresh_indicator(events, students, indicator, directory, audit)

    assert rows(changes, "id_municipio", "merge_action") == [
        ("A", "deleted"),
        ("B", "inserted"),
    ]
    rebuilt = municipality_indicator(
        clean_students(union_results(history, events)), directory
    )
    assert_same_rows(indicator.read().select(rebuilt.columns), rebuilt)
    assert list_matching_files(indicator, "ano = 2025") == unaffected_files
    assert build.refresh_indicator(
        events, students, indicator, directory, audit
    ).isEmpty()
