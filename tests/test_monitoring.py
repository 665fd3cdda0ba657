import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from cartilha.monitoring import queries
from cartilha.monitoring.arrivals import detect_score_drift, volume_alerts
from cartilha.monitoring.costs import (
    allocate_write_seconds,
    estimate_storage_costs,
    list_superseded_folders,
)
from cartilha.silver.indicators import municipality_directory
from cartilha.silver.students import union_results
from cartilha.sources.scratch import create_local_df
from tests.support import assert_same_rows, event, register, result, rows, source


def test_volume_alerts_flag_drop_and_surge_against_previous_weeks(spark):
    start = datetime(2026, 9, 28, 12, tzinfo=UTC)
    arrivals = [
        start + timedelta(weeks=week)
        for week, count in enumerate([8, 8, 0, 40])
        for _ in range(count)
    ]
    hourly_volume = volume_alerts(
        source(
            spark, "alunos_streaming", [event("s", 1.0, received=ts) for ts in arrivals]
        )
    )
    assert hourly_volume.count() == 3 * 7 * 24 + 1
    assert rows(hourly_volume.filter("alert != 'none'"), "received", "alert") == [
        (0, "drop"),
        (40, "surge"),
    ]


def test_drift_requires_distribution_shift_and_sufficient_sample_size(spark):
    baseline = range(600, 900)
    streamed = {
        "same": baseline,
        "shifted": [score - 150 for score in baseline],
        "few": [900, 901],
    }
    history = [
        result("s", score, town=town, year=2026)
        for town in streamed
        for score in baseline
    ]
    events = [
        event("s", float(score), town=town)
        for town, scores in streamed.items()
        for score in scores
    ]
    directory = municipality_directory(
        register(spark, **{town: town for town in streamed})
    )
    results = union_results(
        source(spark, "alunos", history), source(spark, "alunos_streaming", events)
    )
    drift = detect_score_drift(results, directory)
    assert dict(rows(drift, "sigla_uf", "drifted")) == {
        "same": False,
        "shifted": True,
        "few": False,
    }


def test_storage_cost_report_matches_files_on_disk(spark, lake):
    def get_size_on_disk(folder):
        return sum(
            path.stat().st_size
            for path in Path(lake.root, folder).rglob("part-*.parquet")
        )

    lake.bronze["scattered"].append(spark.range(0, 400, 1, 40))
    lake.silver["finely_written"].overwrite(spark.range(0, 400, 1, 40))
    lake.ops["log"].append(spark.range(1))
    for _ in range(4):
        lake.gold["rewritten"].overwrite(
            spark.range(0, 10, 1, 1).selectExpr("id", "id % 2 AS ano"), ["ano"]
        )
    report = {
        row.table_name or row.layer: row
        for row in estimate_storage_costs(lake).collect()
    }
    fragmented = report["scattered"]
    rewritten = report["rewritten"]
    assert (fragmented.row_count, fragmented.file_count, fragmented.advice) == (
        400,
        40,
        "compact",
    )
    assert fragmented.bytes == report["bronze"].bytes == get_size_on_disk("bronze")
    assert report["finely_written"].advice == "write fewer files"
    assert (rewritten.file_count, rewritten.advice) == (2, "expire earlier versions")
    assert rewritten.bytes + rewritten.superseded_bytes == get_size_on_disk("gold")
    assert all(0 <= row.age_hours < 1 for row in report.values())
    assert {row.layer for row in report.values() if row.run_cost == 0} == {
        "bronze",
        "ops",
    }
    superseded = {folder for (folder,) in rows(list_superseded_folders(lake), "folder")}
    assert len(superseded) == 6 and superseded.isdisjoint(
        lake.gold["rewritten"].current_folders()
    )


def test_storage_cost_report_raises_for_empty_lake(lake):
    with pytest.raises(LookupError, match="no tables"):
        estimate_storage_costs(lake)


def test_layer_runtime_is_allocated_proportionally_across_overlapping_writes(spark):
    def make_write_record(layer, table, *seconds):
        return (
            layer,
            table,
            *(datetime(2026, 1, 1, 0, 0, second, tzinfo=UTC) for second in seconds),
        )

    spans = [("a", 0, 6), ("b", 2, 4), ("c", 10, 12)]
    writes = [
        make_write_record(layer, *span)
        for layer in ("logged", "unlogged")
        for span in spans
    ]
    allocated = allocate_write_seconds(
        create_local_df(
            spark,
            writes,
            "layer string, table_name string, began timestamp, ended timestamp",
        ),
        create_local_df(spark, [("logged", 20.0)], "layer string, seconds double"),
    )
    expected = {"logged": [12.0, 4.0, 4.0], "unlogged": [4.8, 1.6, 1.6]}
    assert_same_rows(
        allocated,
        [(layer, *pair) for layer in expected for pair in zip("abc", expected[layer])],
    )


def test_stability_index_for_two_bins_with_swapped_counts(spark):
    history = source(
        spark, "alunos", [result("s", score, year=2026) for score in [700] * 4 + [800]]
    )
    events = source(
        spark,
        "alunos_streaming",
        [event("s", score) for score in [700.0] + [800.0] * 4],
    )
    drift = detect_score_drift(
        union_results(history, events), municipality_directory(register(spark, A="AA"))
    )
    # Smoothing adds 0.5 to each bin count, giving proportions (3/4, 1/4) vs. (1/4, 3/4), so PSI = 2 * (1/2) * ln 3.
    assert_same_rows(drift.select("stability_index"), [(math.log(3),)])
