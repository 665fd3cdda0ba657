"""Verify that each data quality report detects the injected issues without false positives."""

import math

from cartilha.gold.tallies import aggregate_by_municipality_year
from cartilha.quality import queries
from cartilha.quality.gate import gated_refresh
from cartilha.quality.profiles import (
    FOREIGN_KEYS,
    suggest_code_repairs,
    profile_content,
    count_duplicate_keys,
    profile_nulls,
)
from cartilha.quality.publications import (
    reconcile_state_rates,
    check_target_consistency,
)
from cartilha.quality.students import (
    detect_cutoff_bunching,
    layer_consistency,
    find_orphan_students,
    find_school_outliers,
)
from cartilha.silver.indicators import municipality_directory
from cartilha.silver.queries import students_with_stream
from cartilha.silver.students import clean_students
from cartilha.silver.targets import unpivot_targets
from cartilha.sources.scratch import create_local_df
from tests.support import (
    assert_same_rows,
    event,
    executed_plan,
    register,
    result,
    rows,
    source,
    make_students_df,
)


def test_layer_consistency_flags_row_count_mismatches(spark):
    bronze = source(
        spark,
        "alunos",
        [
            result(f"s{n}", 750, year=year)
            for n in (1, 2)
            for year in (2023, 2024, 2025)
        ],
    )
    silver = clean_students(bronze).filter("ano != 2023 OR id_aluno = 's1'")
    gold = aggregate_by_municipality_year(silver.union(silver.filter("ano = 2024")))
    actual = rows(layer_consistency(bronze, silver, gold), "ano", "consistent")
    assert actual == [(2023, False), (2024, False), (2025, True)]


def test_empty_table_reports_zero_counts(spark):
    tables = {"diretorio_uf": source(spark, "diretorio_uf", [])}
    assert rows(count_duplicate_keys(tables)) == [("diretorio_uf", 0, 0, 0, 0, 0, 0)]
    assert (
        rows(profile_nulls(tables), "row_count", "null_count", "missing_pct")
        == [(0, 0, None)] * 4
    )


def test_content_profile_counts_nan_once_and_measures_text_in_code_points(spark):
    records = [
        ("é\U0001f600", math.nan, 1),
        ("", math.nan, 1),
        (None, None, 1),
        ("", 1.0, 1),
    ]
    profile = profile_content(
        {"t": create_local_df(spark, records, "text string, real double, whole bigint")}
    )
    assert rows(profile) == [
        ("t", "real", 4, 1, 2, None),
        ("t", "text", 4, 1, 2, 2),
        ("t", "whole", 4, 0, 1, None),
    ]


def test_suggests_repairs_only_for_codes_that_normalize_to_a_valid_key(spark):
    codes = ["100", "100.0", "100.0", " 100", "1000", "200.0", None]
    tables = {
        "alunos": source(
            spark, "alunos", [result("s", 1, town=code) for code in codes]
        ),
        "diretorio_municipio": register(spark, **{"100": "AA"}),
    }
    repairs = rows(
        suggest_code_repairs(tables, FOREIGN_KEYS[:1]),
        "code",
        "proposed_code",
        "row_count",
    )
    assert repairs == [(" 100", "100", 1), ("100.0", "100", 2)]


def test_flags_school_outliers_unless_mad_is_zero(spark):
    varied_scores = {
        (f"T{n}", 2025): [mean] * 10 for n, mean in enumerate([700, 710, 720, 730, 940])
    }
    zero_mad_scores = {
        (f"T{n}", 2026): [mean] * (10 + n)
        for n, mean in enumerate([700.1, 700.1, 700.1, 940])
    }
    outliers = find_school_outliers(
        make_students_df(
            spark, varied_scores | zero_mad_scores | {("tiny", 2025): [400] * 9}
        )
    )
    assert rows(outliers, "ano", "mean_score", "median_score", "mad", "deviation") == [
        (2025, 940, 720, 10, 22)
    ]


def test_bunching_flags_rounded_up_scores_but_not_a_steep_distribution(spark):
    unadjusted_scores = [
        score for score in range(723, 763) for _ in range(3 * (score - 722))
    ]
    rounded_up_scores = [
        743 if 738 <= score < 743 else score for score in range(723, 763)
    ] * 5
    students = make_students_df(
        spark,
        {("honest", 2025): unadjusted_scores, ("lenient", 2025): rounded_up_scores},
    )
    assert rows(detect_cutoff_bunching(students), "id_municipio", "suspicious") == [
        ("honest", False),
        ("lenient", True),
    ]


def test_bunching_reports_even_the_smallest_municipality(spark):
    students = make_students_df(
        spark, {("one near", 2025): [743], ("none near", 2025): [500, 900]}
    )
    actual = rows(
        detect_cutoff_bunching(students),
        "id_municipio",
        "just_above",
        "z_score",
        "suspicious",
    )
    assert actual == [("none near", 0, None, None), ("one near", 1, 1.0, False)]


def test_layers_reconcile_when_all_streaming_events_are_dropped(spark, lake):
    lake.bronze["alunos"].overwrite(
        source(spark, "alunos", [result("s", 800, year=2026)])
    )
    lake.bronze["alunos_streaming"].overwrite(
        source(spark, "alunos_streaming", [event("s", 700.0), event("s", None)])
    )
    students_with_stream(spark, lake)
    actual = rows(
        queries.layer_consistency(spark, lake),
        "bronze_rows",
        "no_score",
        "duplicates",
        "consistent",
    )
    assert actual == [(3, 1, 1, True)]


def test_infers_orphan_municipality_from_most_common_value_in_school(spark):
    locations = [("A", 1), ("A", 1), ("B", 1), ("unknown", 1), (None, 2)]
    records = [
        result(f"s{n}", 750, town=municipality, school=school)
        for n, (municipality, school) in enumerate(locations)
    ]
    orphans = find_orphan_students(
        clean_students(source(spark, "alunos", records)),
        register(spark, A="AA", B="AA"),
    )
    assert rows(orphans, "id_aluno", "likely_municipality", "schoolmates") == [
        ("s3", "A", 2),
        ("s4", None, None),
    ]


def test_state_metrics_aggregate_students_across_municipalities(spark):
    students = make_students_df(
        spark, {("A", 2025): [800, 800, 700], ("B", 2025): [800]}
    )
    directory = municipality_directory(register(spark, A="AA", B="AA"))
    published = source(spark, "uf", [("AA", 2025, "municipal", 2, 82.0, None, None)])
    reconciliation = reconcile_state_rates(students, published, directory)
    assert rows(reconciliation, "students", "computed_rate", "published_rate") == [
        (4, 75.0, 82.0)
    ]

    def targets(table, **rates):
        return source(
            spark,
            table,
            [
                (location, 2023, "municipal", None, *[rate] * 7)
                for location, rate in rates.items()
            ],
        )

    unpivoted_targets = unpivot_targets(
        {
            "uf": targets("meta_uf", AA=80.0),
            "municipio": targets("meta_municipio", A=60.0, B=120.0),
        }
    )
    # Weighted average: three students at a 60% target and one at a target capped at 100%.
    consistency = check_target_consistency(
        students, unpivoted_targets, directory
    ).filter("ano_meta = 2030")
    assert_same_rows(
        consistency.select("municipalities", "implied_target", "gap"),
        [(2, 70.0, -10.0)],
    )


def test_gated_refresh_publishes_only_valid_data_and_is_idempotent(spark, lake):
    def make_batch(*records):
        return source(
            spark,
            "municipio",
            [
                (municipality, 2025, rede, 2, rate, 700.0, "AA")
                for municipality, rede, rate in records
            ],
        )

    live_table = lake.silver["live"]
    quarantine_table = lake.silver["held"]
    audit_table = lake.ops["verdicts"]
    live_table.overwrite(
        make_batch(
            ("A", "municipal", 1.0), ("B", "municipal", 1.0), ("B", "privada", 1.0)
        )
    )
    incoming = make_batch(
        ("A", "municipal", 2.0),
        ("B", "municipal", 2.0),
        ("unknown", "municipal", math.nan),
    )
    for _ in range(2):
        gated_refresh(
            live_table,
            incoming.selectExpr("*", "9 AS added"),
            register(spark, A="AA", B="AA"),
            quarantine_table,
            audit_table,
        )
        stored = rows(
            spark.table(live_table.name), "id_municipio", "taxa_alfabetizacao", "added"
        )
        assert stored == [("A", 2.0, 9), ("B", 1.0, None), ("B", 1.0, None)]
    failures = dict(rows(quarantine_table.read(), "id_municipio", "failed_checks"))
    assert failures == {"B": ["lost_keys"], "unknown": ["missing_values", "orphans"]}


def test_high_cardinality_columns_get_exact_distinct_counts_without_expand(spark):
    edge_cases = [None, float("nan"), -float("nan"), 0.0, -0.0]
    records = [
        (
            f"{n % 150} " if n % 7 else None,
            edge_cases[n] if n < 5 else float(n),
            [n // 2],
            n % 2,
        )
        for n in range(300)
    ]
    tables = {
        "t": create_local_df(
            spark, records, "text string, real double, list array<int>, flag int"
        ).repartition(3)
    }
    profile = profile_content(tables, values_per_task=40)
    assert "Expand" not in executed_plan(profile)
    assert rows(profile) == rows(profile_content(tables))
