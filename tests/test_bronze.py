import math

import pytest
from pyspark.sql import functions as F

from cartilha.bronze import compaction, queries
from cartilha.bronze.compaction import compact, describe_event_years
from cartilha.bronze.ingest import (
    LOADED_AT,
    SOURCE_TABLE,
    changes_since_previous_load,
    ingest,
    load_table,
)
from cartilha.sources.manifest import DEFAULT_MANIFEST
from tests.support import (
    assert_same_rows,
    run_duckdb,
    event,
    list_matching_files,
    result,
    rows,
    source,
)


def test_ingest_preserves_source_rows_and_adds_lineage(lake, hostile_folder):
    report = ingest(DEFAULT_MANIFEST, hostile_folder, lake.bronze)
    assert (
        dict(rows(report, "table_name", "source_name"))["diretorio_uf"]
        == "diretorios.uf"
    )
    assert report.count() == 8
    for name, source_name, row_count, column_count, loaded_at in rows(report):
        stored = lake.bronze[name].read().toArrow()
        original = run_duckdb(hostile_folder, f"FROM {name}")
        assert rows(stored, *original.column_names) == rows(original)
        assert set(rows(stored, LOADED_AT, SOURCE_TABLE)) == {(loaded_at, source_name)}
        assert (row_count, column_count) == (
            original.num_rows,
            original.num_columns + 2,
        )


def test_batch_ingest_reports_row_count_per_source(spark, hostile_folder):
    counts = {
        entry.table: run_duckdb(hostile_folder, f"FROM {entry.table}").num_rows
        for entry in DEFAULT_MANIFEST
    }
    assert (
        dict(
            rows(queries.batch_ingest(spark, hostile_folder), "table_name", "row_count")
        )
        == counts
    )


def test_reload_overwrites_table_and_supports_diff_with_previous_load(spark, lake):
    table = lake.bronze["alunos"]
    load_table(source(spark, "alunos", [result("s1", 700)]), "avaliacao.alunos", table)
    with pytest.raises(LookupError, match="no earlier load"):
        changes_since_previous_load(table)
    assert (
        load_table(
            source(spark, "alunos", []).withColumn("new", F.lit(1)),
            "avaliacao.alunos",
            table,
        ).row_count
        == 0
    )
    assert "new" in table.read().columns
    assert rows(changes_since_previous_load(table), "id_aluno", "change_kind") == [
        ("s1", "removed")
    ]


def test_first_municipality_codes_raises_when_all_codes_are_null(spark, tmp_path):
    source(spark, "municipio", [(None,) * 7]).write.parquet(
        str(tmp_path / "municipio.parquet")
    )
    with pytest.raises(LookupError, match="no municipality code"):
        queries.first_municipality_codes(spark, str(tmp_path))


@pytest.fixture
def scattered(spark, lake):
    records = [
        event(f"s{n % 40}", math.nan if n % 2 else None, year=(2025, 2026, None)[n % 3])
        for n in range(240)
    ]
    table = lake.bronze["eventos"]
    table.overwrite(source(spark, "alunos_streaming", records).repartition(20))
    return table


def test_compaction_writes_one_file_per_small_partition_and_preserves_rows(scattered):
    before = scattered.read().toArrow()
    compact(scattered)
    assert rows(scattered.read(), *before.column_names) == rows(before)
    year_stats_df = describe_event_years(scattered.read()).select(
        "ano", "row_count", "distinct_rows", "file_count"
    )
    assert_same_rows(year_stats_df, [(year, 80, 40, 1) for year in (2025, 2026, None)])


def test_compaction_splits_large_partition_into_files_near_target_size(spark, lake):
    table = lake.bronze["eventos"]
    target_bytes = 400_000
    table.overwrite(
        spark.range(0, 60_000, 1, 30).selectExpr(
            "md5(string(id)) AS text", "if(id < 9, 1, 2) AS ano"
        )
    )
    compact(table, target_file_bytes=target_bytes)
    file_sizes = [
        table.namespace.files.size(path)
        for (path,) in list_matching_files(table, "ano = 2")
    ]
    assert len(file_sizes) > 2 and all(
        target_bytes / 2 < size < target_bytes * 1.2 for size in file_sizes
    )
    assert len(list_matching_files(table, "ano = 1")) == 1


def test_compaction_file_count_accounts_for_row_size_per_partition(spark, lake):
    table = lake.bronze["eventos"]
    is_long = "id % 2 = 0"
    columns = (
        f"if({is_long}, sha2(string(id), 256), '') AS text",
        f"if({is_long}, 2026, NULL) AS ano",
    )
    table.overwrite(spark.range(0, 40_000, 1, 8).selectExpr(*columns))
    compact(table, target_file_bytes=200_000)
    assert (
        len(list_matching_files(table, "ano IS NULL"))
        == 1
        < len(list_matching_files(table, "ano = 2026"))
    )


def test_compaction_aborts_if_rewrite_loses_rows(scattered, monkeypatch):
    original_files = list_matching_files(scattered)
    monkeypatch.setattr(
        compaction,
        "_one_task_per_file",
        lambda events, *_: events.filter("id_aluno != 's1'"),
    )
    with pytest.raises(RuntimeError, match="left as it is"):
        compact(scattered)
    assert list_matching_files(scattered) == original_files


def test_compaction_preserves_existing_partitioning(scattered):
    scattered.overwrite(scattered.read().coalesce(1), ["rede"])
    with pytest.raises(ValueError, match="rely on its partitions"):
        compact(scattered, "ano")
    compact(scattered)
    assert scattered.definition().partition_by == ["rede"]


def test_repeated_compaction_rewrites_only_partitions_with_small_files(scattered):
    compact(scattered)
    compacted_files = list_matching_files(scattered)
    other_year_files = list_matching_files(scattered, "NOT ano <=> 2026")
    compact(scattered)
    assert list_matching_files(scattered) == compacted_files
    scattered.replace_partitions(scattered.read().repartition(5), ["2026"])
    assert len(list_matching_files(scattered, "ano = 2026")) == 5
    compact(scattered)
    assert (
        len(list_matching_files(scattered, "ano = 2026")) == 1
        and list_matching_files(scattered, "NOT ano <=> 2026") == other_year_files
    )
    assert scattered.read().count() == 240
